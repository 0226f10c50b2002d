"""Skew-tolerant running sums and ranks.

A regular window processes each group in a single task. Here rows are range-partitioned on both the
group and sort keys, so a large group spans many partitions. Each partition computes a local window
sum and adds the offset accumulated by the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casemill.operators.joins import LookupTable, join_null_safe
from casemill.workspace import materialize, stage

# ``running_sums_by_group`` range-partitions groups with more rows than this.
LARGE_GROUP_THRESHOLD = 100_000

_RANGE_COLUMN = "_range"
_GLOBAL_GROUP_COLUMN = "_whole_table"


def running_sums(
    rows: DataFrame,
    order: Sequence[Column | str],
    running: Mapping[str, Column],
    totals: Mapping[str, Column] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add running sums and totals within each ``by`` group, or globally if ``by`` is empty.

    Expressions in ``running`` are summed through the current row in ``order``, which must have no
    ties. Expressions in ``totals`` are summed over the whole group. All must be non-null.
    """
    totals = totals or {}
    group_columns = list(by) or [_GLOBAL_GROUP_COLUMN]
    # The first checkpoint avoids recomputing the input when sampling range boundaries. The second
    # pins those boundaries for both consumers below. A single partition needs no repartitioning.
    partitioned = materialize(
        rows.withColumns({_RANGE_COLUMN: F.lit(0), _GLOBAL_GROUP_COLUMN: F.lit(0)})
    )
    is_multi_partition = partitioned.rdd.getNumPartitions() > 1
    if is_multi_partition:
        partitioned = materialize(
            partitioned.repartitionByRange(*by, *order).withColumn(
                _RANGE_COLUMN, F.spark_partition_id()
            )
        )
    local_sums = _with_window_sums(
        partitioned, order, running, totals, [_RANGE_COLUMN, *group_columns]
    )
    if not is_multi_partition:
        return local_sums.drop(_RANGE_COLUMN, _GLOBAL_GROUP_COLUMN)
    offsets = F.broadcast(
        _compute_range_offsets(partitioned, group_columns, running, totals)
    )
    return (
        join_null_safe(local_sums, offsets, [_RANGE_COLUMN, *group_columns], "left")
        .withColumns(
            {
                name: F.col(name) + F.coalesce(f"_carried.{name}", F.lit(0))
                for name in running
            }
            | {name: F.coalesce(f"_carried.{name}", name) for name in totals}
        )
        .drop(_RANGE_COLUMN, _GLOBAL_GROUP_COLUMN, "_carried")
    )


def running_sums_by_group(
    rows: DataFrame,
    order: Sequence[Column | str],
    running: Mapping[str, Column],
    totals: Mapping[str, Column],
    by: Sequence[str],
    large_group: int = LARGE_GROUP_THRESHOLD,
) -> DataFrame:
    """Compute ``running_sums`` for mostly small groups, range-partitioning only the large ones."""
    rows = stage(rows)
    large_groups = LookupTable(
        rows.groupBy(*by)
        .agg(F.count("*").alias("_size"))
        .filter(F.col("_size") > large_group),
        by,
    )
    if large_groups.entries.isEmpty():
        return _with_window_sums(rows, order, running, totals, by)
    with_size = large_groups.attach(rows)
    small_df, large_df = (
        with_size.filter(F.isnull("_size") == is_small).drop("_size")
        for is_small in (True, False)
    )
    return _with_window_sums(small_df, order, running, totals, by).union(
        running_sums(large_df, order, running, totals, by)
    )


def _with_window_sums(
    rows: DataFrame,
    order: Sequence[Column | str],
    running: Mapping[str, Column],
    totals: Mapping[str, Column],
    by: Sequence[str],
) -> DataFrame:
    group_window = Window.partitionBy(*by).orderBy(*order)
    running_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.withColumns(
        {name: F.sum(expr).over(running_window) for name, expr in running.items()}
        | {name: F.sum(expr).over(total_window) for name, expr in totals.items()}
    )


def _compute_range_offsets(
    partitioned: DataFrame,
    group_columns: Sequence[str],
    running: Mapping[str, Column],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Compute the sums of preceding partitions and the overall totals, per range partition and group.

    Only the first and last group of a partition can span a boundary, so the result has at most
    two rows per partition regardless of data size.
    """
    exprs = {**running, **totals}
    sums = partitioned.groupBy(_RANGE_COLUMN, *group_columns).agg(
        *[F.sum(expr).alias(name) for name, expr in exprs.items()]
    )
    entry = F.struct(*group_columns, *exprs)
    boundary_groups = (
        sums.groupBy(_RANGE_COLUMN)
        .agg(F.array_distinct(F.array(F.min(entry), F.max(entry))).alias("ends"))
        .select(_RANGE_COLUMN, F.inline("ends"))
    )
    group_window = Window.partitionBy(*group_columns)
    preceding_window = group_window.orderBy(_RANGE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = [
        F.sum(name)
        .over(preceding_window if name in running else group_window)
        .alias(name)
        for name in exprs
    ]
    return boundary_groups.select(
        _RANGE_COLUMN, *group_columns, F.struct(*offsets).alias("_carried")
    )


def rank_rows(
    rows: DataFrame,
    order: Sequence[Column | str],
    output_column: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add consecutive 1-based row numbers within each group as ``output_column``."""
    return running_sums(rows, order, {output_column: F.lit(1)}, by=by)
