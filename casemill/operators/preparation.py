"""Missing value imputation, outlier capping and categorical encoding.

Each step is a fit/transform pair: one function fits a small parameter table on a dataset, and the
other applies it to any DataFrame, so new data is preprocessed the same way as the training data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from casemill.functions.values import nan_as_null
from casemill.operators import profile, quantiles
from casemill.operators.joins import LookupTable
from casemill.operators.ordering import rank_rows
from casemill.schemas import ROLES

MEDIAN_IMPUTED_COLUMNS = ("patient_age",)
MODE_IMPUTED_COLUMNS = ("worst_reaction_outcome", "route_of_admin")
MISSING_INDICATORS = {
    "patient_age": "age_missing",
    "worst_reaction_outcome": "outcome_missing",
    "route_of_admin": "route_missing",
}
LONG_TAILED_COLUMNS = ("nb_drugs", "nb_reactions")


def _pivot_value(name: str, value_column: str) -> Column:
    """Return an aggregate that pivots ``value_column`` into ``name`` where ``column_name`` matches it."""
    return F.max(F.when(F.col("column_name") == name, F.col(value_column))).alias(name)


def fit_imputation_values(
    dataset: DataFrame,
    median_columns: Sequence[str] = MEDIAN_IMPUTED_COLUMNS,
    mode_columns: Sequence[str] = MODE_IMPUTED_COLUMNS,
) -> DataFrame:
    """Return one row of fill values: exact medians, and modes with ties broken by the smallest value."""
    modes = [
        dataset.select(value.alias("value"))
        .dropna()
        .groupBy("value")
        .count()
        .agg(F.min_by("value", F.struct(-F.col("count"), "value")))
        .scalar()
        .alias(name)
        for name, value in nan_as_null(dataset, mode_columns).items()
    ]
    return (
        profile.compute_numeric_distribution(dataset, median_columns)
        .groupBy("column_name")
        .agg(quantiles.quantile(0.5).alias("median"))
        .agg(*[_pivot_value(name, "median") for name in median_columns])
        .select("*", *modes)
    )


def impute_missing(
    df: DataFrame,
    fill_values: DataFrame,
    indicators: Mapping[str, str] = MISSING_INDICATORS,
) -> DataFrame:
    """Replace missing values with the fitted fill values and add a missing indicator per column."""
    dtypes = dict(fill_values.dtypes)
    fills = fill_values.first().asDict()
    values = nan_as_null(df, fills)
    imputed = {
        name: F.coalesce(values[name], F.lit(fill).cast(dtypes[name]))
        for name, fill in fills.items()
    }
    missing_flags = {
        indicators.get(name, f"{name}_missing"): value.isNull()
        for name, value in values.items()
    }
    return df.withColumns(imputed | missing_flags)


def fit_outlier_bounds(
    dataset: DataFrame,
    columns: Sequence[str] = LONG_TAILED_COLUMNS,
    iqr_factor: float = 1.5,
) -> DataFrame:
    """Compute per-column bounds ``iqr_factor`` interquartile ranges beyond the exact quartiles."""
    q1, q3 = F.col("q1"), F.col("q3")
    return profile.describe_numeric(
        profile.compute_numeric_distribution(dataset, columns), columns
    ).select(
        "column_name",
        (q1 - iqr_factor * (q3 - q1)).alias("lower_bound"),
        (q3 + iqr_factor * (q3 - q1)).alias("upper_bound"),
    )


def cap_outliers(df: DataFrame, bounds: DataFrame) -> DataFrame:
    """Add ``<column>_capped`` for each bounded column, and ``is_outlier`` to flag rows with a capped value."""
    capped = {}
    is_outlier = F.lit(False)
    for name, lower, upper in sorted(bounds.collect()):
        value = nan_as_null(df, [name])[name].cast("double")
        capped[f"{name}_capped"] = (
            F.when(value < lower, lower).when(value > upper, upper).otherwise(value)
        )
        is_outlier |= ~capped[f"{name}_capped"].eqNullSafe(value)
    return df.withColumns({**capped, "is_outlier": is_outlier})


def _get_distinct_categories(dataset: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return distinct non-null values as strings, with the sort keys ``column_no`` and ``number``."""
    integer_columns = [
        name
        for name in columns
        if isinstance(dataset.schema[name].dataType, IntegralType)
    ]
    column_name = F.col("column_name")
    return (
        profile.count_categories(dataset, columns)
        .dropna(subset="category")
        .select(
            column_name,
            "category",
            F.array_position(F.lit(list(columns)), column_name).alias("column_no"),
            F.when(
                column_name.isin(integer_columns), F.col("category").try_cast("bigint")
            ).alias("number"),
        )
    )


def fit_category_codes(
    dataset: DataFrame, columns: Sequence[str] = ROLES.coded
) -> DataFrame:
    """Return ``(column_name, category, code)``, with 0-based codes in each column's sort order."""
    ranked = rank_rows(
        _get_distinct_categories(dataset, columns),
        ["number", "category"],
        "rank",
        by=["column_name"],
    )
    return ranked.select(
        "column_name", "category", (F.col("rank") - 1).cast("int").alias("code")
    )


def encode_ordinal(
    df: DataFrame,
    codes: DataFrame,
    id_column: str = "row_id",
    columns: Sequence[str] = ROLES.coded,
) -> DataFrame:
    """Return the unique ID and ``<column>_code`` for each column, encoding null and unseen values as -1."""
    lookup = LookupTable(codes, ["column_name", "category"])
    string_df = df.select(id_column, *[F.col(name).cast("string") for name in columns])
    if lookup.is_broadcast:
        # The joins reuse a single broadcast, so the input is not shuffled.
        encoded = string_df
        for name in columns:
            joined = lookup.attach(
                encoded.withColumns(
                    {"column_name": F.lit(name), "category": F.col(name)}
                )
            )
            encoded = joined.withColumn(name, F.col("code")).select(*string_df.columns)
    else:
        unpivoted = lookup.attach(
            string_df.unpivot(id_column, list(columns), "column_name", "category")
        )
        encoded = unpivoted.groupBy(id_column).agg(
            *[_pivot_value(name, "code") for name in columns]
        )
    return encoded.select(
        id_column,
        *[F.coalesce(name, F.lit(-1)).alias(f"{name}_code") for name in columns],
    )


def fit_one_hot_indicators(
    dataset: DataFrame, columns: Sequence[str] = ROLES.categorical
) -> DataFrame:
    """Return ``(feature_index, feature_name)`` with one indicator per column and value, indexed from 0."""
    ranked = rank_rows(
        _get_distinct_categories(dataset, columns),
        ["column_no", "number", "category"],
        "rank",
    )
    return ranked.select(
        (F.col("rank") - 1).cast("int").alias("feature_index"),
        F.concat_ws("=", "column_name", "category").alias("feature_name"),
    )


def encode_one_hot(
    df: DataFrame,
    indicators: DataFrame,
    id_column: str = "row_id",
    columns: Sequence[str] = ROLES.categorical,
) -> DataFrame:
    """Return a sparse one-hot matrix with a row per ID and active indicator, skipping null and unseen values."""
    feature_names = F.array(
        *[F.concat(F.lit(f"{name}="), F.col(name).cast("string")) for name in columns]
    )
    exploded = df.select(
        id_column, F.explode(feature_names).alias("feature_name")
    ).dropna(subset="feature_name")
    encoded = (
        LookupTable(indicators, ["feature_name"])
        .attach(exploded)
        .dropna(subset="feature_index")
    )
    return encoded.select(id_column, "feature_index", "feature_name")
