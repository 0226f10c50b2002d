"""Check each query's schema and compare its result with the DuckDB SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from casemill.plans.catalog import QUERIES, get_sql_statement
from tests.awkward_tables import generate_edge_case_rows, write_tables
from tests.support import collect_result, assert_same_result, run_sql

EXPECTED_COLUMNS = dict(
    line.split(": ")
    for line in Path(__file__).with_name("query_columns.txt").read_text().splitlines()
)
QUERIES_WITH_SQL = [name for name in QUERIES if get_sql_statement(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if not get_sql_statement(name)]


@pytest.fixture(scope="module")
def settings(spark, spark_at_scale, small_tables, tmp_path_factory):
    return {
        "sample": (spark, small_tables),
        "awkward": (
            spark_at_scale,
            write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_rows()),
        ),
        "empty": (spark, write_tables(tmp_path_factory.mktemp("empty"), {})),
    }


@pytest.fixture(scope="module")
def results(request, settings):
    """Run the selected queries concurrently, since each leaves most cores idle on such small inputs."""

    def run_query(tables, name):
        session, data_dir = settings[tables]
        result_df = QUERIES[name](session, data_dir)
        assert ", ".join(map(" ".join, result_df.dtypes)) == EXPECTED_COLUMNS[name]
        return collect_result(result_df)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["tables"], case["name"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_query_matches_reference_sql(tables, name, settings, results):
    _, data_dir = settings[tables]
    assert_same_result(
        results[tables, name].result(), run_sql(get_sql_statement(name), data_dir)
    )


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
@pytest.mark.parametrize("tables", ["empty"])
def test_approximate_and_model_queries_handle_empty_input(tables, name, results):
    _, rows = results[tables, name].result()
    assert len(rows) == (20 if name == "approx_numeric_quantiles" else 0)
