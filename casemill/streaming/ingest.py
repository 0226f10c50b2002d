"""Streaming ingestion that flattens page files as they land in the page folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casemill.functions.pages import page_offset
from casemill.jobs.extraction import flatten_pages
from casemill.schemas import DATASET_TYPES, PAGE_SIZE, to_ddl
from casemill.sources.outputs import Outputs
from casemill.sources.page_folder import files_without_content, read_named_pages
from casemill.sources.stored_table import AppendTable
from casemill.streaming import runner
from casemill.workspace import scratch, stage

# A page with no reports produces one row with a null ``report_id``. ``n_reports`` is null for unreadable pages.
_INGEST_SCHEMA = f"report_id long, page_offset long, {to_ddl(DATASET_TYPES)}, drug_keys string, file_name string, n_reports int"
_STREAMED_MARKER = "streamed"


class PageIngest:
    """Appends the flattened rows of each new page using Spark's exactly-once Parquet sink.

    The file source reads each file name only once, but a corrupt or incomplete page may be refetched.
    These "open" pages are stored in a separate partition, so ``revisit_open_pages`` rereads only them.
    """

    def __init__(self, spark: SparkSession, output: str, page_size: int = PAGE_SIZE):
        self._outputs = Outputs(spark, output)
        self._is_open = F.coalesce("n_reports", F.lit(0)) < page_size
        self._revisited = AppendTable(
            spark, self._outputs.path("revisited"), _INGEST_SCHEMA
        )

    def start(self, files_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query on a streaming DataFrame from ``stream_page_folder``."""
        flat_df = (
            flatten_pages(files_df).drop("status").withColumn("is_open", self._is_open)
        )
        writer = (
            flat_df.writeStream.format("parquet")
            .partitionBy("is_open")
            .option("path", self._outputs.path(_STREAMED_MARKER))
        )
        return runner.start_writer(
            files_df.sparkSession, writer, self._outputs.folder, every
        )

    def watch(
        self,
        query: StreamingQuery,
        page_folder: str,
        poll_interval_seconds: float = 300,
    ) -> None:
        """Block until the query terminates, reprocessing open pages periodically and once more at the end."""
        terminated = False
        while not terminated:
            terminated = query.awaitTermination(poll_interval_seconds)
            self.revisit_open_pages(page_folder)

    def revisit_open_pages(self, page_folder: str) -> None:
        """Ingest new reports from open pages and record zero-byte pages, which never appear in a micro-batch.

        This is idempotent and safe to run while the stream is active.
        """
        spark = self._outputs.spark
        with scratch(spark):
            prev_counts_df = stage(
                self._open_pages().select(
                    "file_name", F.coalesce("n_reports", F.lit(-1)).alias("had")
                )
            )
            file_names_df = prev_counts_df.select("file_name").union(
                files_without_content(spark, page_folder).select("file_name")
            )
            current_df = flatten_pages(
                read_named_pages(file_names_df.distinct(), page_folder)
            ).join(prev_counts_df, "file_name", "left")
            is_new_or_updated = F.isnull("had") | (F.col("n_reports") > F.col("had"))
            is_already_ingested = F.coalesce(
                F.col("report_id") - F.col("page_offset") < F.col("had"), F.lit(False)
            )
            new_rows_df = stage(
                current_df.filter(is_new_or_updated & ~is_already_ingested)
            )
            if not new_rows_df.isEmpty():
                self._revisited.append(new_rows_df)

    def rows(self) -> DataFrame:
        """Return one row per report ingested so far."""
        revisited_df = (
            self._revisited.read()
            .dropna(subset="report_id")
            .dropDuplicates(["file_name", "report_id"])
        )
        streamed_df = (
            self._streamed()
            .dropna(subset="report_id")
            .join(revisited_df, ["file_name", "report_id"], "left_anti")
        )
        return revisited_df.unionByName(streamed_df.drop("is_open")).drop(
            "file_name", "n_reports"
        )

    def unreadable_pages(self) -> DataFrame:
        """Return the pages that could not be parsed and must be refetched."""
        file_names_df = (
            self._open_pages().filter(F.isnull("n_reports")).select("file_name")
        )
        return file_names_df.withColumn("page_offset", page_offset(F.col("file_name")))

    def _streamed(self) -> DataFrame:
        reader = self._outputs.spark.read.schema(f"{_INGEST_SCHEMA}, is_open boolean")
        return (
            reader.parquet(self._outputs.path(_STREAMED_MARKER))
            if self._outputs.has(_STREAMED_MARKER)
            else reader.parquet()
        )

    def _open_pages(self) -> DataFrame:
        ingested_df = (
            self._streamed()
            .filter("is_open")
            .drop("is_open")
            .unionByName(self._revisited.read())
        )
        return (
            ingested_df.groupBy("file_name")
            .agg(F.max("n_reports").alias("n_reports"))
            .filter(self._is_open)
        )
