"""Flag reports whose drugs carry a boxed warning.

Labels are looked up once per distinct key, never per report. The functions take flattened rows with a
``drug_keys`` array of distinct keys, and flags as ``(drug_key, has_warning)`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemill.functions.values import percent, make_struct
from casemill.operators.features import explode_drug_keys
from casemill.operators.joins import LookupTable, join_salted
from casemill.operators.label_matching import lookup_labels
from casemill.schemas import TARGET, WARNING_FLAG
from casemill.workspace import stage


def get_distinct_keys(df: DataFrame) -> DataFrame:
    return explode_drug_keys(df.select("drug_keys")).distinct()


def count_rows_per_key(df: DataFrame) -> DataFrame:
    """Return each distinct key with its row count ``n_rows``, which downstream joins use to detect hot keys."""
    return (
        explode_drug_keys(df.select("drug_keys"))
        .groupBy("drug_key")
        .agg(F.count("*").alias("n_rows"))
    )


def filter_uncached_keys(keys: DataFrame, cache: DataFrame) -> DataFrame:
    """Return the keys missing from the cache. A cached 0 counts as a cache hit."""
    return keys.join(cache, "drug_key", "left_anti")


def cache_coverage(df: DataFrame, cache: DataFrame) -> DataFrame:
    """Return a one-row summary for sizing a run: counts of reports and of distinct, cached and uncached keys."""
    return (
        get_distinct_keys(df)
        .join(cache, "drug_key", "left")
        .agg(F.count("*").alias("n_keys"), F.count("has_warning").alias("n_cached"))
        .select(
            df.agg(F.count("*")).scalar().alias("n_reports"),
            "n_keys",
            "n_cached",
            (F.col("n_keys") - F.col("n_cached")).alias("n_needed"),
        )
    )


def count_flagged_keys(
    df: DataFrame, key_flags: DataFrame, id_column: str, keys: DataFrame | None = None
) -> DataFrame:
    """Replace ``drug_keys`` with the number of keys for which each boolean column of ``key_flags`` is true.

    ``key_flags`` has one row per ``drug_key``, and ``keys`` is an optional precomputed ``count_rows_per_key(df)``.
    Only (unique id, key) pairs are joined to the flags; the full rows are joined once, by id.
    """
    flag_columns = key_flags.drop("drug_key").columns
    used_flags = stage(
        key_flags.join(count_rows_per_key(df) if keys is None else keys, "drug_key")
    )
    pairs = explode_drug_keys(df.select(id_column, "drug_keys"))
    flagged_pairs = join_salted(pairs, used_flags, ["drug_key"], "n_rows", id_column)
    counts = flagged_pairs.groupBy(id_column).agg(
        *[F.count_if(name).cast("int").alias(name) for name in flag_columns]
    )
    return (
        df.join(counts, id_column, "left")
        .fillna(0, flag_columns)
        .select(*df.drop("drug_keys").columns, *flag_columns)
    )


def count_warning_keys(
    df: DataFrame,
    flags: DataFrame,
    id_column: str = "report_id",
    keys: DataFrame | None = None,
) -> DataFrame:
    """Flag rows like ``flag_reports`` and also add ``n_warning_keys``, the number of keys with a warning."""
    has_warning = F.col("has_warning") == 1
    key_flags = flags.filter(has_warning).select(
        "drug_key", has_warning.alias("n_warning_keys")
    )
    counted_df = count_flagged_keys(df, key_flags, id_column, keys)
    return counted_df.withColumn(
        WARNING_FLAG,
        F.when(F.col("n_warning_keys") > 0, 1).otherwise(F.col(WARNING_FLAG)),
    )


def flag_reports(
    df: DataFrame,
    flags: DataFrame,
    id_column: str = "report_id",
    keys: DataFrame | None = None,
) -> DataFrame:
    """Set the warning flag on rows where any key has a warning, and drop ``drug_keys``.

    Unknown keys count as 0, an existing flag is never cleared, and no rows are added or dropped.
    """
    return count_warning_keys(df, flags, id_column, keys).drop("n_warning_keys")


def enrich_with_warnings(
    df: DataFrame, label_names: DataFrame, cache: DataFrame
) -> DataFrame:
    """Flag rows from the cache, falling back to ``label_names`` on a cache miss.

    The cache is not updated. Select only the required columns first: ``df`` is staged so that the
    source reports are flattened only once.
    """
    staged_df = stage(df)
    keys = stage(count_rows_per_key(staged_df))
    lookup_results = lookup_labels(filter_uncached_keys(keys, cache), label_names)
    return flag_reports(
        staged_df, cache.unionByName(lookup_results.select(*cache.columns)), keys=keys
    )


def recompute_affected_flags(
    df: DataFrame, flag_updates: DataFrame, id_column: str = "report_id"
) -> DataFrame:
    """Return only the rows with a key whose value changed, recomputing their flag, which may clear it.

    ``flag_updates`` has the columns ``(drug_key, old_value, new_value)``. Adds ``n_changed_keys``.
    """
    has_warning = F.col("new_value") == 1
    is_changed = F.col("old_value") != F.col("new_value")
    key_flags = flag_updates.filter(has_warning | is_changed).select(
        "drug_key", has_warning.alias("_warns"), is_changed.alias("n_changed_keys")
    )
    affected_df = count_flagged_keys(df, key_flags, id_column).filter(
        F.col("n_changed_keys") > 0
    )
    return affected_df.withColumn(WARNING_FLAG, (F.col("_warns") > 0).cast("int")).drop(
        "_warns"
    )


def flag_main_drug(df: DataFrame, label_names: DataFrame) -> DataFrame:
    """Replace each row's single ``drug_key`` with ``main_drug_warning``, looked up directly in the labels."""
    staged_df = stage(df)
    lookup_results = lookup_labels(
        staged_df.select("drug_key").dropna().distinct(), label_names
    )
    warning_lookup = LookupTable(
        lookup_results.filter(F.col("has_warning") == 1).select(
            "drug_key", "has_warning"
        ),
        ["drug_key"],
    )
    flagged_df = warning_lookup.attach(staged_df).withColumn(
        "main_drug_warning", F.coalesce("has_warning", F.lit(0))
    )
    return flagged_df.drop("drug_key", "has_warning")


def compute_warning_rate(dataset: DataFrame) -> DataFrame:
    """Return a one-row summary of total and flagged reports. Zero flagged reports suggests a problem."""
    n_reports = F.count("*")
    n_flagged = F.count_if(F.col(WARNING_FLAG) == 1)
    return dataset.agg(
        n_reports.alias("n_reports"),
        n_flagged.alias("n_flagged"),
        percent(n_flagged, n_reports).alias("flagged_pct"),
    )


def hospitalization_by_warning(dataset: DataFrame) -> DataFrame:
    """Return the 2x2 contingency table of warning flag and target, including empty cells."""
    cells = []
    for flag in (0, 1):
        has_flag = F.col(WARNING_FLAG) == flag
        for target in (0, 1):
            n_reports = F.count_if(has_flag & (F.col(TARGET) == target))
            pct_of_flag = percent(n_reports, F.count_if(has_flag))
            cells.append(
                make_struct(
                    **{WARNING_FLAG: flag, TARGET: target},
                    n_reports=n_reports,
                    pct_of_flag=pct_of_flag,
                )
            )
    return dataset.agg(F.array(*cells).alias("cells")).select(F.inline("cells"))
