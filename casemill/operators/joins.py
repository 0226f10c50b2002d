"""Skew-resistant many-to-one joins, for data where a single key may account for most rows."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casemill.workspace import materialize

# With this many of the most frequent keys handled separately, no other key exceeds 0.01% of the rows.
MAX_HOT_KEYS = 10_000
# Larger keys or entries are never treated as hot, which keeps the hot-key broadcast within 40 MB.
HOT_ENTRY_BYTES = 4_000

# Target number of rows per salt bucket for a hot key in a salted join.
ROWS_PER_SALT = 64

_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 16


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if switched off."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the size in bytes of a row of scalar values and numeric arrays."""
    row_bytes = F.lit(_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(df.columns)).cast(
        "bigint"
    )
    for name, data_type in df.dtypes:
        if data_type in ("string", "binary"):
            row_bytes += F.coalesce(F.octet_length(name), F.lit(0))
        elif data_type.startswith("array"):
            row_bytes += F.coalesce(F.array_size(name), F.lit(0)) * _FIELD_BYTES
    return row_bytes


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` and return whether its estimated size is within the broadcast threshold."""
    return (
        df.agg(F.sum(_estimate_row_bytes(df))).first()[0] or 0
    ) <= get_broadcast_threshold(df.sparkSession)


class LookupTable:
    """A lookup table with one row per key, materialized and sized once for joining to other DataFrames.

    If it fits the broadcast threshold, it is broadcast and the other side is not shuffled. Otherwise
    only the entries for hot keys are broadcast, and the remaining rows go through a shuffle join
    that is no longer skewed. Joins are null-safe: a null key matches a null key.
    """

    def __init__(
        self, entries: DataFrame, key: Sequence[str], hot_keys: int = MAX_HOT_KEYS
    ):
        self.entries = materialize(entries)
        self._key = tuple(key)
        self._hot_keys = hot_keys
        self.is_broadcast = fits_broadcast(self.entries)

    def attach(self, df: DataFrame) -> DataFrame:
        """Left-join the lookup columns onto ``df``, leaving them null for unmatched rows.

        Above the broadcast threshold ``df`` is read three times, so stage it if it is expensive to compute.
        """
        join = partial(join_null_safe, key=self._key)
        if self.is_broadcast:
            return join(df, F.broadcast(self.entries), how="left")
        key_counts = df.groupBy(*self._key).agg(F.count("*").alias("_rows"))
        frequent_keys = (
            key_counts.filter(_estimate_row_bytes(key_counts) <= HOT_ENTRY_BYTES)
            .orderBy(F.desc("_rows"))
            .limit(self._hot_keys)
        )
        oversized_entries = self.entries.filter(
            _estimate_row_bytes(self.entries) > HOT_ENTRY_BYTES
        ).hint("merge")
        hot_keys_df = F.broadcast(
            materialize(
                join(frequent_keys.drop("_rows"), oversized_entries, how="left_anti")
            )
        )
        hot_entries = F.broadcast(join(self.entries, hot_keys_df, how="left_semi"))
        hot_rows = join(join(df, hot_keys_df, how="left_semi"), hot_entries, how="left")
        other_rows = join(
            join(df, hot_keys_df, how="left_anti"),
            self.entries.hint("merge"),
            how="left",
        )
        return hot_rows.unionByName(other_rows)


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    count_column: str,
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, salting hot keys based on the per-key row counts in its ``count_column``.

    Rows with a hot key are distributed across salt buckets by hashing ``salt_by``, and the lookup row is
    replicated to each bucket. Only the hashes of the ``MAX_HOT_KEYS`` most frequent keys are broadcast.
    ``df`` is read once and ``lookup_df`` twice. ``how`` is an inner, left, semi or anti join. The join key
    must have the same types on both sides, and null keys never match.
    """
    max_salts = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_hashes = lookup_df.filter(F.col(count_column) > ROWS_PER_SALT).groupBy(
        F.xxhash64(*key).alias("_hot")
    )
    hot_hashes = F.broadcast(
        hot_hashes.agg(F.max(count_column).alias("_rows"))
        .orderBy(F.desc("_rows"), "_hot")
        .limit(MAX_HOT_KEYS)
    )

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        return (
            side_df.join(hot_hashes, F.xxhash64(*key) == F.col("_hot"), "left")
            .withColumn("_salt", salt)
            .drop(*hot_hashes.columns)
        )

    n_salts = F.least(
        F.ceil(F.coalesce("_rows", F.lit(1)) / ROWS_PER_SALT), F.lit(max_salts)
    )
    df = add_salt(df, F.pmod(F.xxhash64(salt_by), n_salts))
    lookup_df = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return df.join(lookup_df, [*key, "_salt"], how).drop("_salt")


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the left side's key columns."""
    right_aliases = {name: f"_right_{name}" for name in key}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )
