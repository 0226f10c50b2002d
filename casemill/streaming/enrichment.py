"""Streaming enrichment and optional scoring of nested reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casemill.jobs.enrichment import flag_through_cache
from casemill.models.classifier import RiskModel
from casemill.operators.features import flatten_reports
from casemill.schemas import DATASET_TYPES, TARGET, to_ddl
from casemill.sources.lookup_cache import LookupCache, Resolver
from casemill.sources.stored_table import AppendTable
from casemill.streaming import runner
from casemill.workspace import scratch


class ReportEnrichment:
    """Enriches each micro-batch and appends the resulting dataset rows to the ``rows`` table.

    New keys are cached before the batch is written, so each key is resolved once over the lifetime
    of the stream, and a replayed batch triggers no lookups and adds no rows. If a key cannot be
    resolved, the stream stops before writing the batch and retries it on restart.
    """

    schema = f"report_id bigint, {to_ddl(DATASET_TYPES)}"

    def __init__(self, cache: LookupCache, resolver: Resolver, output: str):
        self._cache = cache
        self._resolve = resolver
        self._output = output
        self.rows = AppendTable(cache.spark, f"{output}/rows", self.schema)

    def start(self, reports_df: DataFrame, every: str | None = None) -> StreamingQuery:
        return runner.start(
            flatten_reports(reports_df), self.write_batch, self._output, every
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with runner.held(batch_df), scratch(self._cache.spark):
            enriched_df, _ = flag_through_cache(batch_df, self._cache, self._resolve)
            self.rows.write_batch(self._finish(enriched_df), batch_id)

    def _finish(self, enriched_df: DataFrame) -> DataFrame:
        return enriched_df


class ReportTriage(ReportEnrichment):
    """Enriches and scores each micro-batch, then appends the scores and alerts to the ``rows`` table."""

    schema = "report_id bigint, target int, score double, threshold double, alert int"

    def __init__(
        self, model: RiskModel, cache: LookupCache, resolver: Resolver, output: str
    ):
        if model.threshold is None:
            raise ValueError("Alerts need a model with a threshold")
        super().__init__(cache, resolver, output)
        self._model = model

    def _finish(self, enriched_df: DataFrame) -> DataFrame:
        return self._model.score(enriched_df).withColumns(
            {"target": F.col(TARGET), "alert": F.col("predicted")}
        )
