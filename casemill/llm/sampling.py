"""Bounded, deterministic stratified sampling of labelled rows for model training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HASH_BUCKETS = 1 << 40


def sample_per_class(
    df: DataFrame,
    label_column: str,
    class_counts: dict,
    max_per_class: int,
    key: Column,
) -> DataFrame:
    """Sample up to ``max_per_class`` rows per class by a hash of ``key``, which also deduplicates them.

    ``class_counts`` maps each label to its approximate distinct row count and is used to downsample before the shuffle.
    """
    rates = [2 * max_per_class / max(count, 1) for count in class_counts.values()]
    rate_by_label = F.map_from_arrays(F.lit(list(class_counts)), F.lit(rates))
    sampled = df.withColumn("_lot", F.pmod(F.xxhash64(key), F.lit(_HASH_BUCKETS)))
    sampled = sampled.filter(
        F.col("_lot") < rate_by_label[F.col(label_column)] * _HASH_BUCKETS
    ).dropDuplicates([label_column, "_lot"])
    rank = F.row_number().over(Window.partitionBy(label_column).orderBy("_lot"))
    return (
        sampled.withColumn("_lot", rank)
        .filter(F.col("_lot") <= max_per_class)
        .drop("_lot")
    )
