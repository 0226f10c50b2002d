import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from casemill.jobs import discovery
from casemill.jobs import preparation as preparation_jobs
from casemill.operators import preparation, profile
from casemill.plans.catalog import get_sql_statement
from casemill.schemas import DATASET_COLUMNS, TARGET
from casemill.sources.dataset_files import load_dataset
from casemill.sources.outputs import Outputs
from casemill.sources.tables import read_table, table_path
from tests.support import (
    collect_result,
    assert_same_result,
    make_dataset_df,
    make_df,
    get_physical_plan,
    run_sql,
    values,
)

NAN = float("nan")
SUMMARY_SCHEMA = "n_rows bigint, n_hospitalized bigint, minority_share double, max_missing_pct double, n_duplicates bigint"


def test_histogram_matches_numpy_at_bin_edges_and_for_constant_column(spark):
    df = make_df(
        spark,
        [(i, 7.0, NAN) for i in range(63)],
        "steps int, constant double, blank double",
    )
    histogram_df = profile.numeric_histogram(
        profile.compute_numeric_distribution(df, df.columns)
    )
    expected = []
    for name, column_values in (("constant", [7.0] * 63), ("steps", range(63))):
        counts, edges = np.histogram(column_values, 30)
        expected += [
            (name, n, edges[n], edges[n + 1], counts[n], np.median(column_values))
            for n in range(30)
        ]
    assert values(histogram_df) == expected


def test_describe_numeric_handles_single_value_and_all_missing_columns(spark):
    df = make_df(
        spark,
        [(1, 5, None), (2, None, None), (3, None, NAN), (10, None, None)],
        "a int, b int, c double",
    )
    stats_df = profile.describe_numeric(
        profile.compute_numeric_distribution(df, df.columns), df.columns
    )
    assert values(stats_df) == [
        (
            "a",
            4,
            4.0,
            pytest.approx(np.std([1, 2, 3, 10], ddof=1)),
            1.0,
            1.75,
            2.5,
            4.75,
            10.0,
        ),
        ("b", 1, 5.0, None, 5.0, 5.0, 5.0, 5.0, 5.0),
        ("c", 0, *[None] * 7),
    ]


def test_approx_quantiles_are_within_rank_error_tolerance(spark):
    samples = np.random.default_rng(4).lognormal(size=60_000)
    df = make_df(
        spark,
        [(value, None) for value in [*samples.tolist(), NAN]],
        "x double, blank double",
    ).repartition(16)
    for name, pct, n_values, estimate in values(
        profile.compute_approx_quantiles(df, df.columns)
    ):
        if name == "blank":
            assert (n_values, estimate) == (0, None)
        else:
            assert n_values == len(samples) and estimate in samples
            assert abs((samples <= estimate).mean() - pct / 100) <= 0.001


def test_top_categories_applies_partial_limit_before_shuffle(spark, small_tables):
    top_df = profile.top_categories(
        profile.count_categories(read_table(spark, small_tables, "dataset_rows"))
    )
    assert "12, Partial" in get_physical_plan(top_df)


def test_exported_sample_matches_returned_rows(spark, output):
    dataset_df = make_dataset_df(spark, *[{"nb_drugs": n} for n in range(30)])
    sample_df = discovery.export_sample(dataset_df, output, size=5, seed=1)
    assert sample_df.count() == 5 and values(load_dataset(spark, output)) == values(
        sample_df, *DATASET_COLUMNS
    )


def test_discovery_publishes_every_profile_table(spark, small_tables, output):
    discovery.discover(
        spark, table_path(small_tables, "dataset_rows"), output, "parquet"
    )
    outputs = Outputs(spark, output)
    table_names = set(os.listdir(outputs.folder)) - {"summary"}
    assert len(table_names) == 10
    for name in table_names:
        assert_same_result(
            collect_result(outputs.read(name)),
            run_sql(get_sql_statement(name), small_tables),
        )


def test_discovery_scans_each_column_three_times_and_counts_nan_as_missing(
    spark, tmp_path, output, computed_plans
):
    rows = [
        {},
        {},
        {"patient_age": NAN, TARGET: 1},
        {"patient_age": None, TARGET: None},
    ]
    make_dataset_df(spark, *rows).write.parquet(source_path := str(tmp_path / "rows"))
    discovery.discover(spark, source_path, output, "parquet")
    scans = re.findall(r"FileScan parquet \[([^]]*)]", "".join(computed_plans))
    assert len(scans) == 4 and all(
        sum(f"{name}#" in scan for scan in scans) == 3 for name in DATASET_COLUMNS
    )
    outputs = Outputs(spark, output)
    missing_df = outputs.read("missing_profile").filter("n_missing > 0")
    assert values(missing_df, "column_name", "n_missing") == [
        ("patient_age", 2),
        (TARGET, 1),
    ]
    assert values(outputs.read("class_distribution"), "target_class", "n_rows") == [
        ("0", 2),
        ("1", 1),
        ("missing", 1),
    ]


def test_every_row_is_either_valid_or_quarantined(spark, small_tables, output):
    dataset_df = read_table(spark, small_tables, "dataset_rows")
    quarantine_df = discovery.validate_domains(dataset_df, output)
    outputs = Outputs(spark, output)
    written_ids = values(outputs.read("valid_rows"), "row_id") + values(
        quarantine_df, "row_id"
    )
    assert sorted(written_ids) == values(dataset_df, "row_id")
    violation_counts_df = (
        quarantine_df.select(F.explode("broken_rules")).groupBy("col").count()
    )
    assert (
        values(outputs.read("rows_per_rule").filter("n_rows > 0"))
        == values(violation_counts_df)
        != []
    )


def test_saved_fill_values_apply_to_new_rows(spark, output):
    ages_and_routes = [(10.0, "b"), (21.0, "a"), (NAN, None)]
    training_rows = [
        {"patient_age": age, "route_of_admin": route} for age, route in ages_and_routes
    ]
    preparation_jobs.impute(make_dataset_df(spark, *training_rows), output)
    new_df = make_dataset_df(
        spark,
        {"patient_age": NAN, "worst_reaction_outcome": 4.0, "route_of_admin": None},
    )
    imputed_df = preparation.impute_missing(
        new_df, Outputs(spark, output).read("fill_values")
    )
    columns = (
        *preparation.MISSING_INDICATORS,
        *preparation.MISSING_INDICATORS.values(),
    )
    assert values(imputed_df, *columns) == [(15.5, 4.0, "a", True, False, True)]


def test_saved_outlier_bounds_apply_to_new_rows(spark, output):
    preparation_jobs.cap_outliers(
        make_dataset_df(spark, *[{"nb_drugs": n} for n in (1, 2, 3, 4, 5)]), output
    )
    new_df = make_dataset_df(spark, *[{"nb_drugs": n} for n in (None, -5, 7, 8)])
    capped_df = preparation.cap_outliers(new_df, Outputs(spark, output).read("bounds"))
    assert values(capped_df, "nb_drugs_capped", "is_outlier") == [
        (None, False),
        (-1.0, True),
        (7.0, False),
        (7.0, True),
    ]


def test_saved_one_hot_indicators_apply_to_new_rows(spark, output):
    preparation_jobs.one_hot_encode(
        make_dataset_df(spark, {}, {"country": "FR"}), output
    )
    new_df = make_dataset_df(spark, {"country": "unseen", "patient_sex": None})
    encoded_df = preparation.encode_one_hot(
        new_df, Outputs(spark, output).read("indicators")
    )
    assert values(encoded_df, "feature_index") == [(1,), (2,), (5,), (6,)]
