"""Data profiling for flat tables. Null and NaN count as missing; empty strings do not.

Statistics for all columns are derived from a single pass that counts distinct values, so only the
value counts are shuffled, not the input rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from casemill.functions.values import named, nan_as_null, percent, make_struct
from casemill.operators import quantiles
from casemill.schemas import ROLES, ColumnRoles

MISSING_CATEGORY = "nan"
HISTOGRAM_BINS = 30
TOP_CATEGORIES = 12


def _aggregate_to_rows(df: DataFrame, agg_structs: Sequence[Column]) -> DataFrame:
    """Evaluate structs of aggregates in a single pass and return one row per struct."""
    return df.agg(F.array(*agg_structs).alias("records")).select(F.inline("records"))


def _reindex_by_columns(statistics: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per requested column, with nulls for columns that have no statistics."""
    column_names = statistics.sparkSession.tvf.explode(F.lit(list(columns))).toDF(
        "column_name"
    )
    return column_names.join(statistics, "column_name", "left")


def schema_info(
    dataset: DataFrame, roles: ColumnRoles = ROLES, summary: DataFrame | None = None
) -> DataFrame:
    """Return each column's position, role, data type and non-missing count, plus the total row count.

    Pass the output of ``checks.dataset_summary`` as ``summary`` to avoid rescanning the dataset.
    """
    if summary is None:
        missing_counts = [
            F.count_if(value.isNull())
            for value in nan_as_null(dataset, roles.columns).values()
        ]
        summary = dataset.agg(
            F.count("*").alias("n_rows"), F.array(*missing_counts).alias("n_missing")
        )
    dtypes = dict(dataset.dtypes)
    records = [
        make_struct(
            column_name=name,
            column_position=position,
            column_role=roles.role_of(name),
            data_type=dtypes[name],
            n_present=F.col("n_rows") - F.col("n_missing")[position],
            n_rows=F.col("n_rows"),
        )
        for position, name in enumerate(roles.columns)
    ]
    return summary.select(F.inline(F.array(*records)))


def missing_profile(column_info: DataFrame) -> DataFrame:
    """Rank the columns in ``schema_info`` output by missing count, descending.

    ``chart_rank`` is the ascending bar chart order and is only set for columns with missing values.
    """
    n_missing = F.col("n_missing")
    name = F.col("column_name")

    def sorts_at_or_before(other: Column, direction: int) -> Column:
        sort_key = make_struct(
            count=other["n_missing"] * direction, name=other["column_name"]
        )
        return sort_key <= make_struct(count=n_missing * direction, name=name)

    entry = make_struct(
        column_name=name, n_missing=F.col("n_rows") - F.col("n_present")
    )
    chart_entries = F.filter(
        "columns", lambda other: (other["n_missing"] > 0) & sorts_at_or_before(other, 1)
    )
    return (
        column_info.groupBy("n_rows")
        .agg(F.collect_list(entry).alias("columns"))
        .select("*", F.inline("columns"))
        .select(
            name,
            n_missing,
            percent(n_missing, F.col("n_rows")).alias("missing_pct"),
            F.array_size(
                F.filter("columns", lambda other: sorts_at_or_before(other, -1))
            ).alias("missing_rank"),
            F.when(n_missing > 0, F.array_size(chart_entries)).alias("chart_rank"),
        )
    )


def _count_values(
    dataset: DataFrame,
    values: dict[str, Column],
    by: Sequence[str],
    weight_column: str | None,
) -> DataFrame:
    """Return optionally weighted value counts ``(*by, column_name, value, n)`` for columns of the same type."""
    return (
        dataset.select(
            *by,
            (F.col(weight_column) if weight_column else F.lit(1)).alias("_n"),
            *named(values),
        )
        .unpivot([*by, "_n"], list(values), "column_name", "value")
        .groupBy(*by, "column_name", "value")
        .agg(F.sum("_n").alias("n"))
    )


def compute_numeric_distribution(
    dataset: DataFrame,
    columns: Sequence[str] = ROLES.numeric,
    weight_column: str | None = None,
) -> DataFrame:
    """Compute cumulative value counts per column, from which exact statistics can be derived."""
    values = {
        name: value.cast("double")
        for name, value in nan_as_null(dataset, columns).items()
    }
    return quantiles.with_cumulative_counts(
        _count_values(dataset, values, (), weight_column).dropna(subset="value"),
        ["column_name"],
    )


def describe_numeric(
    distribution: DataFrame, columns: Sequence[str] = ROLES.numeric
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles per column."""
    statistics = distribution.groupBy("column_name").agg(
        F.sum("n").alias("n_values"),
        quantiles.mean().alias("mean"),
        quantiles.sample_std().alias("std"),
        F.min("value").alias("min_value"),
        quantiles.quantile(0.25).alias("q1"),
        quantiles.quantile(0.5).alias("median"),
        quantiles.quantile(0.75).alias("q3"),
        F.max("value").alias("max_value"),
    )
    return _reindex_by_columns(statistics, columns).fillna({"n_values": 0})


def numeric_histogram(distribution: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Compute an equal-width histogram from each column's minimum to its maximum, along with its median.

    Bins include their lower edge; the last bin also includes its upper edge. Empty bins have a
    count of 0. The range of a constant column is padded by 0.5 on both sides.
    """
    padding = F.when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    low, high = F.col("low"), F.col("high")
    lower_edges = F.transform(
        F.sequence(F.lit(0), F.lit(bins - 1)), lambda i: low + i * ((high - low) / bins)
    )
    bin_edges = (
        distribution.groupBy("column_name")
        .agg(
            (F.min("value") - padding).alias("low"),
            (F.max("value") + padding).alias("high"),
            quantiles.quantile(0.5).alias("median"),
        )
        .select(
            "column_name", "median", F.array_append(lower_edges, high).alias("edges")
        )
    )
    # Compare against the edges directly, since dividing can cause rounding errors at bin boundaries.
    n_edges_at_or_below = F.array_size(
        F.filter("edges", lambda edge: edge <= F.col("value"))
    )
    return (
        distribution.select("column_name", "value", "n")
        # Safe to broadcast: one row per column.
        .join(F.broadcast(bin_edges), "column_name")
        .groupBy(
            "column_name",
            "median",
            "edges",
            (F.least(n_edges_at_or_below, F.lit(bins)) - 1).alias("bin_no"),
        )
        .agg(F.sum("n").alias("n"))
        .groupBy("column_name", "median", "edges")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin_no", "n"))).alias("counts")
        )
        .withColumn("bin_no", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
        .select(
            "column_name",
            "bin_no",
            F.get("edges", "bin_no").alias("lower_edge"),
            F.get("edges", F.col("bin_no") + 1).alias("upper_edge"),
            F.coalesce(F.try_element_at("counts", "bin_no"), F.lit(0)).alias(
                "n_values"
            ),
            "median",
        )
    )


def compute_approx_quantiles(
    dataset: DataFrame,
    columns: Sequence[str] = ROLES.numeric,
    percentiles: Sequence[int] = (25, 50, 75, 99),
    rank_error: float = 0.0002,
) -> DataFrame:
    """Estimate the given percentiles in a single pass, using a fixed-size sketch per column."""
    probabilities = [pct / 100 for pct in percentiles]
    sketches = [
        make_struct(
            column_name=name,
            n_values=F.count(value),
            estimates=F.percentile_approx(
                value.cast("double"), probabilities, round(1 / rank_error)
            ),
        )
        for name, value in nan_as_null(dataset, columns).items()
    ]
    return (
        _aggregate_to_rows(dataset, sketches)
        .select("*", F.posexplode(F.lit(list(percentiles))).alias("place", "pct"))
        .select(
            "column_name",
            "pct",
            "n_values",
            F.get("estimates", "place").alias("estimate"),
        )
    )


def compute_correlations(
    dataset: DataFrame, columns: Sequence[str] = ROLES.numeric
) -> DataFrame:
    """Compute the Pearson correlation for each column pair, over rows where neither value is missing."""
    values = {
        name: value.cast("double")
        for name, value in nan_as_null(dataset, columns).items()
    }
    column_pairs = [
        make_struct(column_a=a, column_b=b) for a, b in combinations(columns, 2)
    ]
    value_pairs = F.array(
        *[make_struct(a=values[a], b=values[b]) for a, b in combinations(columns, 2)]
    )
    both_non_constant = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    coefficient = F.try_divide(
        F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b")
    )
    correlations = (
        dataset.select(F.posexplode(value_pairs).alias("pos", "point"))
        .select("pos", "point.*")
        .dropna()
        .groupBy("pos")
        .agg(
            F.count("*").alias("n_rows"),
            F.when(both_non_constant, coefficient).alias("correlation"),
        )
    )
    return (
        dataset.sparkSession.tvf.posexplode(F.array(*column_pairs))
        .join(correlations, "pos", "left")
        .select("col.*", F.coalesce("n_rows", F.lit(0)).alias("n_rows"), "correlation")
    )


def count_categories(
    dataset: DataFrame,
    columns: Sequence[str] = ROLES.coded,
    by: Sequence[str] = (),
    weight_column: str | None = None,
) -> DataFrame:
    """Return value counts ``(*by, column_name, category, n)``, with values cast to strings."""
    float_columns = {
        name for name, data_type in dataset.dtypes if data_type in ("float", "double")
    }
    string_values = {
        # Adding zero normalizes -0.0 to 0.0 before the cast.
        name: (value + 0.0 if name in float_columns else value).cast("string")
        for name, value in nan_as_null(dataset, columns).items()
    }
    return _count_values(dataset, string_values, by, weight_column).withColumnRenamed(
        "value", "category"
    )


def describe_categorical(
    counts: DataFrame, columns: Sequence[str] = ROLES.coded
) -> DataFrame:
    """Summarize ``count_categories`` output: non-missing count, distinct count and mode (smallest on ties)."""
    mode = F.min(make_struct(fewer=-F.col("n"), category=F.col("category")))
    statistics = (
        counts.dropna(subset="category")
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("n_values"),
            F.count("*").alias("n_distinct"),
            mode["category"].alias("top_value"),
            F.max("n").alias("top_count"),
        )
    )
    return _reindex_by_columns(statistics, columns).fillna(
        {"n_values": 0, "n_distinct": 0}
    )


def top_categories(
    counts: DataFrame,
    columns: Sequence[str] = ROLES.categorical,
    k: int = TOP_CATEGORIES,
) -> DataFrame:
    """Return each column's ``k`` most frequent values from ``count_categories``, with null shown as "nan"."""
    frequency_window = Window.partitionBy("column_name").orderBy(
        F.desc("n_rows"), "category"
    )
    return (
        counts.filter(F.col("column_name").isin(*columns))
        .fillna({"category": MISSING_CATEGORY})
        .groupBy("column_name", "category")
        .agg(F.sum("n").alias("n_rows"))
        # Spark pushes this top-k limit down to each task, ahead of the window shuffle.
        .withColumn("category_rank", F.row_number().over(frequency_window))
        .filter(F.col("category_rank") <= k)
        .select("column_name", "category_rank", "category", "n_rows")
    )


def compute_target_rate_by_category(
    dataset: DataFrame, roles: ColumnRoles = ROLES
) -> DataFrame:
    """Compute the target rate and lift for each value of each categorical column, using labelled rows only."""
    target = F.col(roles.target)
    labelled = dataset.filter(target.isin(0, 1))
    rate = F.col("n_hospitalized") / F.col("n_rows")
    return (
        count_categories(labelled, roles.categorical, by=[roles.target])
        .fillna({"category": MISSING_CATEGORY})
        .groupBy("column_name", "category")
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum(F.col("n") * target).alias("n_hospitalized"),
        )
        .withColumns(
            {
                "rate": rate,
                "lift": F.try_divide(rate, labelled.agg(F.avg(target)).scalar()),
            }
        )
    )


def group_identical_rows(
    dataset: DataFrame, columns: Sequence[str] = ROLES.columns, by: Sequence[str] = ()
) -> GroupedData:
    """Group rows by ``by`` and ``columns``, treating missing values in ``columns`` as equal."""
    return dataset.groupBy(*by, *named(nan_as_null(dataset, columns)))


def duplicate_rows(
    dataset: DataFrame,
    id_column: str = "row_id",
    columns: Sequence[str] = ROLES.columns,
) -> DataFrame:
    """Return the lowest ID and the number of extra copies for each group of duplicate rows."""
    return (
        group_identical_rows(dataset, columns)
        .agg(
            F.min(id_column).alias("first_row_id"),
            (F.count("*") - 1).alias("n_duplicates"),
        )
        .filter(F.col("n_duplicates") > 0)
        .select("first_row_id", "n_duplicates")
    )
