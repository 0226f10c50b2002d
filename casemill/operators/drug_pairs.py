"""Co-occurrence statistics for pairs of suspect drugs.

There is no self-join on reports, and three exact optimizations are applied before generating pairs:

- Reports with the same keys are aggregated into one weighted combination.
- Keys too rare to appear in a frequent pair are pruned.
- A pair from a rare combination is only frequent if another combination also contains it. Each key
  therefore skips pair generation in the widest rare combination that contains it, and the pairs
  generated elsewhere are looked up in that combination afterwards.
  This makes the cost of a report with thousands of drugs linear rather than quadratic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.operators.features import explode_drug_keys
from casemill.operators.joins import LookupTable
from casemill.schemas import TARGET
from casemill.workspace import materialize

# A combination with more keys than this is wide. Its remaining pairs are generated in blocks of
# this many first keys, and the blocks are distributed across tasks.
WIDE_COMBINATION_THRESHOLD = 32

_WEIGHT_COLUMNS = ("n_reports", "n_hospitalized")


def compute_pair_hospitalization_rates(
    keyed_reports: DataFrame, min_reports: int = 2
) -> DataFrame:
    """Return key pairs that co-occur in at least ``min_reports`` reports, with pair and per-key hospitalization rates.

    ``keyed_reports`` has one row per report, with the target and the ``drug_keys`` array.
    """
    n_reports = F.col("n_reports")
    n_keys = F.array_size("drug_keys")
    rate = F.col("n_hospitalized") / n_reports
    combinations = materialize(
        keyed_reports.groupBy(F.sort_array("drug_keys").alias("drug_keys"))
        .agg(F.count("*").alias("n_reports"), F.sum(TARGET).alias("n_hospitalized"))
        .withColumn("combination", F.monotonically_increasing_id())
        .withColumn(
            "width_if_rare",
            F.when(
                (n_keys > WIDE_COMBINATION_THRESHOLD) & (n_reports < min_reports),
                n_keys,
            ),
        )
    )
    frequent_keys = (
        explode_drug_keys(combinations)
        .groupBy("drug_key")
        .agg(
            *_sum_weights(),
            F.max_by("combination", "width_if_rare").alias("skipped_combination"),
        )
        .filter(n_reports >= min_reports)
        .select("drug_key", rate.alias("rate"), "skipped_combination")
    )
    pruned_combinations = (
        LookupTable(frequent_keys, ["drug_key"])
        .attach(explode_drug_keys(combinations.filter(n_keys > 1)))
        .dropna(subset="rate")
        .groupBy("combination", *_WEIGHT_COLUMNS)
        .agg(
            F.sort_array(F.collect_list(F.struct(*frequent_keys.columns))).alias("keys")
        )
    )
    return (
        _add_skipped_pair_counts(
            _count_pairs(pruned_combinations),
            combinations.dropna(subset="width_if_rare"),
        )
        .filter(n_reports >= min_reports)
        .select(
            "key_a",
            "key_b",
            *_WEIGHT_COLUMNS,
            rate.alias("pair_rate"),
            "rate_a",
            "rate_b",
        )
    )


def _sum_weights() -> list[Column]:
    return [F.sum(name).alias(name) for name in _WEIGHT_COLUMNS]


def _count_pairs(combinations: DataFrame) -> DataFrame:
    """Count the pairs of each key in the sorted ``keys`` with later keys, excluding its skipped combination."""
    n_keys = F.array_size("keys")
    n_partitions = int(
        combinations.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    def should_generate_pairs(key: Column) -> Column:
        return ~key["skipped_combination"].eqNullSafe(F.col("combination"))

    def block_has_pairs(start: Column) -> Column:
        return F.exists(
            F.slice("keys", start, WIDE_COMBINATION_THRESHOLD), should_generate_pairs
        )

    return (
        combinations.filter(n_keys > 1)
        .withColumn(
            "start",
            F.explode(
                F.filter(
                    F.sequence(F.lit(1), n_keys - 1, F.lit(WIDE_COMBINATION_THRESHOLD)),
                    block_has_pairs,
                )
            ),
        )
        .withColumn("keys", F.slice("keys", F.col("start"), n_keys))
        .repartition(n_partitions, "combination", "start")
        .select(
            "*",
            F.posexplode(F.slice("keys", 1, WIDE_COMBINATION_THRESHOLD)).alias(
                "place", "a"
            ),
        )
        .filter(should_generate_pairs(F.col("a")))
        .withColumn("b", F.explode(F.slice("keys", F.col("place") + 2, n_keys)))
        .groupBy(
            F.col("a.drug_key").alias("key_a"),
            F.col("b.drug_key").alias("key_b"),
            "a.skipped_combination",
        )
        .agg(
            *_sum_weights(),
            F.max("a.rate").alias("rate_a"),
            F.max("b.rate").alias("rate_b"),
        )
    )


def _add_skipped_pair_counts(
    pairs: DataFrame, wide_combinations: DataFrame
) -> DataFrame:
    """Add the counts of the combination skipped by a pair's first key, if it also contains the second key."""
    combination_keys = explode_drug_keys(wide_combinations).select(
        F.col("combination").alias("skipped_combination"),
        F.col("drug_key").alias("key_b"),
        F.struct(*_WEIGHT_COLUMNS).alias("skipped"),
    )
    totals = {
        name: F.col(name) + F.coalesce(f"skipped.{name}", F.lit(0))
        for name in _WEIGHT_COLUMNS
    }
    # Most first keys have no skipped combination. A negative per-key sentinel never matches either, and
    # unlike null it avoids the skew of sending all pairs with a common second drug to one task.
    skipped_join_key = F.coalesce(
        "skipped_combination", -1 - F.abs(F.hash("key_a").cast("bigint"))
    )
    pairs = pairs.withColumn("skipped_combination", skipped_join_key)
    return pairs.join(
        combination_keys, ["skipped_combination", "key_b"], "left"
    ).withColumns(totals)
