"""Queries that replay a standard table through a streaming job and return the job's final table.

The job is stopped after each input batch and restarted from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casemill.jobs import training
from casemill.models.classifier import RiskModel
from casemill.models.questions import build_hospitalization_examples
from casemill.plans.inputs import build_label_resolver, create_working_cache
from casemill.schemas import TARGET
from casemill.sources.tables import read_table
from casemill.streaming import monitors
from casemill.streaming.enrichment import ReportEnrichment, ReportTriage
from casemill.streaming.ingest import PageIngest
from casemill.streaming.replay import replay_pages, replay_table
from casemill.workspace import new_temp_path


def _compute_final_totals(
    monitor_cls: type[monitors.Monitor], rows: DataFrame
) -> DataFrame:
    monitor = monitor_cls(
        rows.sparkSession, new_temp_path(rows.sparkSession, "monitor")
    )
    replay_table(rows, monitor.start)
    return monitor.table.read()


def stream_ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest page files as they arrive in the landing directory and return the flattened rows."""
    ingest = PageIngest(spark, new_temp_path(spark, "ingest"))
    page_dir = replay_pages(read_table(spark, data_dir, "report_pages"), ingest.start)
    ingest.revisit_open_pages(page_dir)
    return ingest.rows()


def stream_enrich_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich reports as they arrive, reusing the lookup cache across micro-batches."""
    cache = create_working_cache(spark, data_dir)
    resolver = build_label_resolver(spark, data_dir, reused=True)
    job = ReportEnrichment(cache, resolver, new_temp_path(spark, "enrichment"))
    replay_table(read_table(spark, data_dir, "safety_reports"), job.start)
    return job.rows.read()


def stream_triage_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming reports with the saved hospitalization model and flag alerts for human review."""
    model_dir = new_temp_path(spark, "hospitalization-model")
    examples = build_hospitalization_examples(
        read_table(spark, data_dir, "dataset_rows")
    )
    training.fit_alert_model(examples).save(spark, model_dir)
    cache = create_working_cache(spark, data_dir)
    resolver = build_label_resolver(spark, data_dir, reused=True)
    job = ReportTriage(
        RiskModel.load(spark, model_dir),
        cache,
        resolver,
        new_temp_path(spark, "triage"),
    )
    replay_table(read_table(spark, data_dir, "safety_reports"), job.start)
    return job.rows.read()


def stream_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the monthly hospitalization rate as reports arrive."""
    reports = read_table(spark, data_dir, "safety_reports").select(
        "receivedate", TARGET
    )
    return _compute_final_totals(monitors.ClassBalance, reports)


def stream_drug_key_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate totals per drug key as reports arrive."""
    reports = read_table(spark, data_dir, "safety_reports").select(
        "receivedate", TARGET, "patient"
    )
    return _compute_final_totals(monitors.DrugKeyTotals, reports)


def stream_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group identical dataset rows across all micro-batches."""
    groups = _compute_final_totals(
        monitors.DuplicateRows, read_table(spark, data_dir, "dataset_rows")
    )
    return groups.select("first_row_id", "last_row_id", "n_rows")


def stream_call_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count total, throttled and failed API calls per endpoint and minute."""
    return _compute_final_totals(
        monitors.CallHealth, read_table(spark, data_dir, "api_calls")
    )
