"""Stateful streaming aggregations, each stored in a table that is updated after every micro-batch.

Spark keeps the aggregates in its state store and emits only the groups that a batch changes. These rows
hold running totals rather than increments, so upserts are idempotent. No watermark is set, so late data
is always counted in its group.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casemill.functions.values import format_year_month, named, nan_as_null, total
from casemill.operators.call_audits import health_by_minute
from casemill.operators.checks import REQUIREMENTS, Requirements
from casemill.operators.features import (
    hospitalized,
    extract_keyed_reports,
    explode_drug_keys,
)
from casemill.schemas import DATASET_COLUMNS, LOADED_DATASET_SCHEMA, TARGET
from casemill.sources.stored_table import AppendTable, KeyedTable
from casemill.streaming import runner


class Monitor(ABC):
    """Base class for aggregations that upsert each micro-batch's updated groups into ``table``."""

    schema: str
    key: tuple[str, ...]
    table_type: type[KeyedTable] = KeyedTable

    def __init__(self, spark: SparkSession, output: str):
        self._output = output
        self.table = self.table_type(spark, f"{output}/totals", self.key, self.schema)

    @abstractmethod
    def aggregate(self, df: DataFrame) -> DataFrame:
        """Aggregate a streaming or batch DataFrame."""

    def start(self, df: DataFrame, every: str | None = None) -> StreamingQuery:
        return runner.start(self.aggregate(df), self.write_batch, self._output, every)

    def write_batch(self, updates_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(updates_df)


class ClassBalance(Monitor):
    """Tracks the monthly hospitalization rate of nested reports and whether it is in the required range."""

    schema = "received_month string, n_reports bigint, n_hospitalized bigint, minority_share double, in_range boolean"
    key = ("received_month",)

    def __init__(
        self, spark: SparkSession, output: str, required: Requirements = REQUIREMENTS
    ):
        super().__init__(spark, output)
        self._required = required

    def aggregate(self, df: DataFrame) -> DataFrame:
        minority_share = F.col("n_hospitalized") / F.col("n_reports")
        return (
            df.groupBy(F.trunc("receivedate", "month").alias("month"))
            .agg(
                F.count("*").alias("n_reports"),
                F.sum(hospitalized()).alias("n_hospitalized"),
            )
            .withColumn("received_month", format_year_month(F.col("month")))
            .withColumns(
                {
                    "minority_share": minority_share,
                    "in_range": self._required.share_in_range(minority_share),
                }
            )
        )


class DrugKeyTotals(Monitor):
    """Tracks the report count, hospitalization count and received date range per drug key in nested reports."""

    schema = "drug_key string, n_reports bigint, n_hospitalized bigint, first_received date, last_received date"
    key = ("drug_key",)

    def aggregate(self, df: DataFrame) -> DataFrame:
        return (
            explode_drug_keys(extract_keyed_reports(df, keep=["receivedate"]))
            .groupBy("drug_key")
            .agg(
                F.count("*").alias("n_reports"),
                F.sum(TARGET).alias("n_hospitalized"),
                F.min("receivedate").alias("first_received"),
                F.max("receivedate").alias("last_received"),
            )
        )


class CallHealth(Monitor):
    """Counts deduplicated API calls by response status, per endpoint and minute.

    Every call is retained in the state store. If lateness is bounded, apply
    ``withWatermark("called_at", limit)`` to the stream first to evict state for older calls and minutes.
    """

    schema = (
        "endpoint string, minute_start timestamp, n_calls bigint, n_ok bigint, n_not_found bigint, "
        "n_throttled bigint, n_other_failures bigint"
    )
    key = ("endpoint", "minute_start")

    def aggregate(self, df: DataFrame) -> DataFrame:
        return health_by_minute(df)


class _RowGroupMonitor(KeyedTable):
    """Stores groups of identical rows. Groups only grow, so the min/max over all versions gives the latest totals."""

    def read(self) -> DataFrame:
        folders = self.folders()
        if not self._is_mostly_changes(folders):
            return super().read()
        versions_df = self.spark.read.schema(self._schema).parquet(*folders)
        agg_exprs = {
            "first_row_id": F.min("first_row_id"),
            "last_row_id": F.max("last_row_id"),
            "n_rows": F.max("n_rows"),
        }
        return (
            versions_df.groupBy(*self._key)
            .agg(*named(agg_exprs))
            .select(*self._schema.names)
        )

    def _is_mostly_changes(self, folders: list[str]) -> bool:
        """Return whether there are multiple deltas whose total size exceeds the snapshot's.

        Below that threshold a join is cheaper, because it can broadcast the deltas.
        """
        return len(folders) > 2 and sum(
            map(self._storage.size, folders[1:])
        ) > self._storage.size(folders[0])


class DuplicateRows(Monitor):
    """Tracks the minimum and maximum ``row_id`` and the row count for each group of identical dataset rows.

    Each micro-batch appends a row to ``history`` with the cumulative row and duplicate counts from ``table``.
    """

    schema = f"first_row_id bigint, last_row_id bigint, n_rows bigint, {LOADED_DATASET_SCHEMA}"
    key = DATASET_COLUMNS
    table_type = _RowGroupMonitor

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.history = AppendTable(
            spark,
            f"{output}/history",
            "batch_id bigint, n_rows bigint, n_duplicates bigint",
        )

    def aggregate(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*named(nan_as_null(df, DATASET_COLUMNS))).agg(
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
            F.count("*").alias("n_rows"),
        )

    def write_batch(self, updates_df: DataFrame, batch_id: int) -> None:
        super().write_batch(updates_df, batch_id)
        totals_df = (
            self.table.read()
            .agg(total("n_rows"), total(F.col("n_rows") - 1))
            .toDF("n_rows", "n_duplicates")
        )
        self.history.write_batch(
            totals_df.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id
        )
