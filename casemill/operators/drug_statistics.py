"""Statistics per drug key, computed from rows with ``report_id``, the target and the ``drug_keys`` array."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemill.functions.values import make_struct, total
from casemill.operators.features import explode_drug_keys
from casemill.operators.joins import join_salted
from casemill.operators.ordering import running_sums_by_group
from casemill.schemas import TARGET
from casemill.workspace import stage


def compute_key_usage(keyed_reports: DataFrame) -> DataFrame:
    """Compute ``n_reports``, ``n_hospitalized`` and ``first_report_id`` for each key."""
    return (
        explode_drug_keys(keyed_reports)
        .groupBy("drug_key")
        .agg(
            F.count("*").alias("n_reports"),
            F.sum(TARGET).alias("n_hospitalized"),
            F.min("report_id").alias("first_report_id"),
        )
    )


def find_frequent_keys(
    keyed_reports: DataFrame, min_support: float = 0.01
) -> DataFrame:
    """Return the keys that appear in at least a ``min_support`` fraction of the reports.

    The counts are exact. A sketch's error grows with the number of keys per report, which is unbounded,
    and partial aggregation already reduces the shuffle to one small row per task and key.
    """
    counts = compute_key_usage(keyed_reports).select(
        "drug_key", F.col("n_reports").alias("approx_reports")
    )
    counts = counts.withColumn(
        "total_reports", keyed_reports.agg(F.count("*")).scalar()
    )
    return counts.filter(
        F.col("approx_reports") / F.col("total_reports") >= min_support
    )


def compute_reaction_signals(keyed_reports: DataFrame) -> DataFrame:
    """Compute the observed-to-expected ratio, assuming independence, of each co-occurring key and reaction.

    ``keyed_reports`` must also have the ``reactions`` array. Both counts are smoothed by adding 0.5, which
    shrinks the ratio of rare pairs. Pair and marginal counts are computed in one pass, with null meaning "any".
    """
    key = F.col("drug_key")
    reaction = F.col("reaction")
    n_reports = F.col("n_reports")
    counts = stage(
        keyed_reports.withColumn(
            "drug_key", F.explode(F.array_append("drug_keys", None))
        )
        .withColumn(
            "reaction",
            F.explode(
                F.array_union(F.coalesce("reactions", F.array()), F.array(F.lit(None)))
            ),
        )
        .groupBy(key, reaction)
        .agg(F.count("*").alias("n_reports"), F.sum(TARGET).alias("n_hospitalized"))
    )
    key_totals = counts.filter(key.isNotNull() & reaction.isNull()).select(
        key, n_reports.alias("with_key")
    )
    reaction_totals = counts.filter(key.isNull() & reaction.isNotNull()).select(
        reaction, n_reports.alias("with_reaction")
    )
    total_reports = (
        counts.filter(key.isNull() & reaction.isNull()).select(n_reports).scalar()
    )
    pairs = join_salted(
        counts.dropna(), key_totals, ["drug_key"], "with_key", "reaction"
    )
    pairs = join_salted(
        pairs, reaction_totals, ["reaction"], "with_reaction", "drug_key"
    )
    expected = F.col("with_key").cast("double") * F.col("with_reaction") / total_reports
    signals = pairs.select(*counts.columns, expected.alias("expected_reports"))
    return signals.withColumn(
        "signal_ratio", (n_reports + 0.5) / (F.col("expected_reports") + 0.5)
    )


def build_inverted_index(keyed_reports: DataFrame) -> DataFrame:
    """Build an inverted index with one row per key and report, ranked by report id within each key.

    Postings are never collected into an array, so a drug that appears in most reports causes no oversized task.
    """
    postings = explode_drug_keys(keyed_reports).select("drug_key", "report_id")
    one = F.lit(1)
    return running_sums_by_group(
        postings,
        ["report_id"],
        {"report_rank": one},
        {"n_reports": one},
        by=["drug_key"],
    )


def compute_hospitalization_odds(
    key_usage: DataFrame, keyed_reports: DataFrame
) -> DataFrame:
    """Add each key's hospitalization rate and odds ratio versus all other reports to ``compute_key_usage`` output."""
    overall = keyed_reports.agg(
        make_struct(n_reports=F.count("*"), n_hospitalized=total(TARGET))
    ).scalar()
    exposed_hospitalized = F.col("n_hospitalized").cast("double")
    exposed_not_hospitalized = F.col("n_reports") - exposed_hospitalized
    unexposed_hospitalized = F.col("overall.n_hospitalized") - exposed_hospitalized
    unexposed_not_hospitalized = (
        F.col("overall.n_reports")
        - F.col("overall.n_hospitalized")
        - exposed_not_hospitalized
    )
    metrics = {
        "rate": exposed_hospitalized / F.col("n_reports"),
        "odds_ratio": F.try_divide(
            exposed_hospitalized * unexposed_not_hospitalized,
            exposed_not_hospitalized * unexposed_hospitalized,
        ),
    }
    return key_usage.withColumn("overall", overall).withColumns(metrics).drop("overall")
