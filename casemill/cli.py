"""The command line: ``python -m casemill <command> ...``. Run it with ``--help`` for the commands."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from casemill.jobs import (
    collection,
    discovery,
    enrichment,
    extraction,
    merging,
    publishing,
    training,
)
from casemill.models.questions import build_hospitalization_examples
from casemill.operators.checks import Requirements
from casemill.plans.catalog import QUERIES
from casemill.schemas import (
    CALL_SCHEMA,
    DATASET_ROW_SCHEMA,
    LABEL_SCHEMA,
    PAGE_SIZE,
    STORED_REPORT_SCHEMA,
)
from casemill.session import build_session
from casemill.sources.call_log import CallLog
from casemill.sources.checkpoint_csv import read_csv_lines
from casemill.sources.dataset_files import (
    FORMATS,
    UNENRICHED_DATASET,
    load_dataset,
    with_row_ids,
)
from casemill.sources.endpoint import (
    REQUESTS_PER_MINUTE,
    Endpoint,
    HttpTransport,
    RequestFailed,
)
from casemill.sources.lookup_cache import (
    LookupCache,
    Resolver,
    UnansweredKeys,
    read_cache_files,
)
from casemill.sources.outputs import SUCCESS_MARKER, Outputs
from casemill.sources.page_folder import read_page_folder, stream_page_folder
from casemill.streaming import monitors, runner
from casemill.streaming.enrichment import ReportEnrichment, ReportTriage
from casemill.streaming.ingest import PageIngest

API_KEY_ENV_VAR = "CASEMILL_API_KEY"
EXIT_NOT_READY = 3

MONITORS = {
    "class-balance": (monitors.ClassBalance, STORED_REPORT_SCHEMA),
    "drug-totals": (monitors.DrugKeyTotals, STORED_REPORT_SCHEMA),
    "duplicates": (monitors.DuplicateRows, DATASET_ROW_SCHEMA),
    "call-health": (monitors.CallHealth, CALL_SCHEMA),
}

Options = argparse.Namespace


def _create_endpoint(url: str, options: Options) -> Endpoint:
    api_key = os.environ.get(API_KEY_ENV_VAR)
    return Endpoint(
        HttpTransport(url), api_key, options.requests_per_minute, options.connections
    )


def _create_cache_and_resolver(
    spark: SparkSession, options: Options
) -> tuple[LookupCache, Resolver]:
    if options.labels:
        labels = spark.read.schema(LABEL_SCHEMA).parquet(options.labels)
        return LookupCache(spark, options.cache), enrichment.label_table_resolver(
            labels, reused=True
        )
    call_log = CallLog(spark, options.call_log or f"{options.cache}/calls")
    resolve = enrichment.remote_resolver(
        _create_endpoint(options.label_url, options), call_log
    )
    return LookupCache(spark, options.cache, options.keys_per_save), resolve


def _read_pages(spark: SparkSession, path: str) -> DataFrame:
    archive = extraction.PageArchive(spark, path)
    return archive.files() if archive.exists() else read_page_folder(spark, path)


def _read_reports(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORED_REPORT_SCHEMA).parquet(path)


def _batch_limit_options(options: Options) -> dict[str, str]:
    return (
        {"maxBytesPerTrigger": str(options.batch_gigabytes * 2**30)}
        if options.batch_gigabytes
        else {}
    )


def collect(spark: SparkSession, options: Options) -> None:
    """Fetch report pages into a folder, continuing from what it already holds."""
    endpoint = _create_endpoint(options.url, options)
    arguments = (options.pages, options.call_log, options.rows, options.page_size)
    print(
        collection.collect_pages(
            spark, endpoint, *arguments, reopen_tail=not options.keep_tail
        )
    )


def publish(spark: SparkSession, options: Options) -> None:
    """Go all the way from the endpoints to the final dataset. Run it again to resume or to bring it up to date."""
    endpoint = _create_endpoint(options.url, options)
    publishing.collect_and_publish(
        endpoint,
        *_create_cache_and_resolver(spark, options),
        options.output,
        options.rows,
        options.page_size,
    )


def repair(spark: SparkSession, options: Options) -> None:
    """Fetch only the absent and damaged pages of a folder."""
    endpoint = _create_endpoint(options.url, options)
    repaired = collection.repair_gaps(
        spark, endpoint, options.pages, options.call_log, options.page_size
    )
    repaired.groupBy("repair_action").count().show()


def archive(spark: SparkSession, options: Options) -> None:
    """Store the pages of a folder in a Parquet archive, which "build" also reads."""
    extraction.PageArchive(spark, options.output).save_pages(
        read_page_folder(spark, options.pages)
    )


def build(spark: SparkSession, options: Options) -> None:
    """Build the final dataset, its sample and a summary from a page folder or archive."""
    enrichment.build_dataset(
        _read_pages(spark, options.pages),
        *_create_cache_and_resolver(spark, options),
        options.output,
    )


def enrich_csv(spark: SparkSession, options: Options) -> None:
    """Build the final dataset from an unenriched CSV. In one from elsewhere, bad lines are set aside."""
    if any(map(Outputs(spark, options.csv).has, (SUCCESS_MARKER, UNENRICHED_DATASET))):
        enrichment.enrich_unenriched(
            options.csv, *_create_cache_and_resolver(spark, options), options.output
        )
    else:
        enrichment.enrich_checkpoint(
            read_csv_lines(spark, options.csv),
            *_create_cache_and_resolver(spark, options),
            options.output,
        )


def enrich_reports(spark: SparkSession, options: Options) -> None:
    """Build a dataset table from nested reports stored as Parquet."""
    enrichment.enrich_reports(
        _read_reports(spark, options.reports),
        *_create_cache_and_resolver(spark, options),
        options.table,
    )


def refresh(spark: SparkSession, options: Options) -> None:
    """Look all cached keys up again and correct the table that "enrich-reports" wrote."""
    reports = _read_reports(spark, options.reports)
    enrichment.refresh_warning_flags(
        reports,
        *_create_cache_and_resolver(spark, options),
        options.table,
        options.output,
    )


def import_cache(spark: SparkSession, options: Options) -> None:
    """Add the entries of JSON cache files to the stored lookup cache."""
    added = merging.merge_cache_files(
        read_cache_files(spark, options.files), LookupCache(spark, options.cache)
    )
    print(f"Added {added.count()} keys")


def export_cache(spark: SparkSession, options: Options) -> None:
    """Write the stored lookup cache as JSON files that other runs can load."""
    merging.export_cache_files(LookupCache(spark, options.cache).read(), options.files)


def discover(spark: SparkSession, options: Options) -> int:
    """Profile a dataset. The exit status is 3 if it is not ready for modelling."""
    required = Requirements(min_rows=options.min_rows)
    verdict = discovery.discover(
        spark,
        options.dataset,
        options.output,
        options.format,
        options.id_column,
        required=required,
    ).first()
    print(verdict.asDict())
    return 0 if verdict.ready else EXIT_NOT_READY


def train(spark: SparkSession, options: Options) -> None:
    """Train and publish the hospitalization classifier."""
    dataset = with_row_ids(
        load_dataset(spark, options.dataset, options.format), options.id_column
    )
    training.train_alert_model(
        build_hospitalization_examples(dataset, options.id_column),
        options.output,
        options.id_column,
    )


def watch_pages(spark: SparkSession, options: Options) -> None:
    """Flatten pages as they land in a folder. Also take in those that were repaired or have grown."""
    files = stream_page_folder(
        spark,
        options.pages,
        **runner.FILE_SOURCE_OPTIONS,
        **_batch_limit_options(options),
    )
    ingest = PageIngest(spark, options.output, options.page_size)
    ingest.watch(ingest.start(files, options.every), options.pages)


def watch_reports(spark: SparkSession, options: Options) -> None:
    """Enrich nested reports as their Parquet files land in a folder; with a model, also score them."""
    arguments = (*_create_cache_and_resolver(spark, options), options.output)
    if options.model:
        job = ReportTriage(training.load_model(spark, options.model), *arguments)
    else:
        job = ReportEnrichment(*arguments)
    reports = runner.stream_parquet_folder(
        spark, options.inbox, STORED_REPORT_SCHEMA, **_batch_limit_options(options)
    )
    job.start(reports, options.every).awaitTermination()


def monitor(spark: SparkSession, options: Options) -> None:
    """Keep running totals over Parquet files that land in a folder."""
    monitor_type, schema = MONITORS[options.kind]
    rows = runner.stream_parquet_folder(
        spark, options.inbox, schema, **_batch_limit_options(options)
    )
    monitor_type(spark, options.output).start(rows, options.every).awaitTermination()


def query(spark: SparkSession, options: Options) -> None:
    """Run a named query over a folder of the standard tables, and show or write its result."""
    result = QUERIES[options.name](spark, options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="casemill", epilog=f"An API key is taken from {API_KEY_ENV_VAR}."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *paths: str, parents: Sequence[argparse.ArgumentParser] = ()
    ) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        summary = inspect.getdoc(run)
        arguments = commands.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        arguments.set_defaults(run=run)
        for path in paths:
            arguments.add_argument(path)
        return arguments

    quota = argparse.ArgumentParser(add_help=False)
    quota.add_argument(
        "--requests-per-minute",
        type=int,
        default=REQUESTS_PER_MINUTE,
        help="over all connections",
    )
    quota.add_argument("--connections", type=int, default=Endpoint.connections)

    lookups = argparse.ArgumentParser(add_help=False, parents=[quota])
    lookups.add_argument(
        "--cache", required=True, help="folder of the lookup cache; created if absent"
    )
    lookups.add_argument(
        "--keys-per-save",
        type=int,
        default=500,
        help="remote lookups between saves of the cache",
    )
    lookups.add_argument(
        "--call-log",
        help="folder of the log of label calls; by default inside the cache",
    )
    label_source = lookups.add_mutually_exclusive_group(required=True)
    label_source.add_argument("--labels", help="Parquet table of drug labels")
    label_source.add_argument("--label-url", help="remote label search")

    file_format = argparse.ArgumentParser(add_help=False)
    file_format.add_argument("--format", choices=FORMATS, default="csv")
    file_format.add_argument(
        "--id-column",
        default="row_id",
        help="if absent, rows are numbered as they are read",
    )

    trigger = argparse.ArgumentParser(add_help=False)
    trigger.add_argument(
        "--every", help='interval such as "1 minute"; without it, stop once caught up'
    )
    trigger.add_argument(
        "--batch-gigabytes", type=int, help="work off a backlog in batches of this size"
    )

    paging = argparse.ArgumentParser(add_help=False)
    paging.add_argument("--page-size", type=int, default=PAGE_SIZE)

    target = argparse.ArgumentParser(add_help=False, parents=[paging])
    target.add_argument(
        "--rows", type=int, help="stop once the folder holds this many reports"
    )

    command(publish, "url", "output", parents=[target, lookups])
    collecting = command(collect, "url", "pages", "call_log", parents=[target, quota])
    collecting.add_argument(
        "--keep-tail",
        action="store_true",
        help="do not ask again for the short pages at the end",
    )
    command(repair, "url", "pages", "call_log", parents=[paging, quota])
    command(archive, "pages", "output")
    command(build, "pages", "output", parents=[lookups])
    command(enrich_csv, "csv", "output", parents=[lookups])
    command(enrich_reports, "reports", "table", parents=[lookups])
    command(refresh, "reports", "table", "output", parents=[lookups])
    command(import_cache, "files", "cache")
    command(export_cache, "cache", "files")
    discovering = command(discover, "dataset", "output", parents=[file_format])
    discovering.add_argument("--min-rows", type=int, default=Requirements.min_rows)
    command(train, "dataset", "output", parents=[file_format])
    command(watch_pages, "pages", "output", parents=[paging, trigger])
    watching = command(watch_reports, "inbox", "output", parents=[lookups, trigger])
    watching.add_argument("--model", help='output folder of "train"')
    command(monitor, "inbox", "output", parents=[trigger]).add_argument(
        "--kind", choices=MONITORS, required=True
    )

    querying = command(query)
    querying.formatter_class = argparse.RawDescriptionHelpFormatter
    querying.epilog = "\n".join(
        f"{name}: {inspect.getdoc(function)}" for name, function in QUERIES.items()
    )
    querying.add_argument("name", choices=QUERIES, metavar="name")
    querying.add_argument("data_dir")
    querying.add_argument("--output", help="new folder for the result as Parquet")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("casemill").setLevel(logging.INFO)
    try:
        return options.run(build_session(), options) or 0
    except (FileNotFoundError, RequestFailed, UnansweredKeys) as error:
        print(f"casemill: {error}", file=sys.stderr)
        return 1
