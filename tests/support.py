"""Helpers for building small test inputs and comparing results."""

import json
import math
from datetime import datetime, timezone

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from casemill.schemas import DATASET_ROW_SCHEMA, LABEL_SCHEMA, STORED_REPORT_SCHEMA
from casemill.sources.tables import TABLE_SCHEMAS, table_path


def make_arrow_table(rows, schema):
    """Build an Arrow table from tuples or dicts. Fields omitted from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema))


def values(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        (tuple(row) for row in rows),
        key=lambda row: [(cell is not None, cell) for cell in row],
    )


def drug(name=None, role="1", route=None, **openfda_fields):
    return {
        "drugcharacterization": role,
        "drugadministrationroute": route,
        "medicinalproduct": name,
        "openfda": openfda_fields or None,
    }


def report(report_id, *drugs, outcomes=(), age=None, unit=None, **fields):
    drug_entries = [drug(entry) if isinstance(entry, str) else entry for entry in drugs]
    reactions = [{"reactionoutcome": outcome} for outcome in outcomes]
    patient = {
        "patientonsetage": age,
        "patientonsetageunit": unit,
        "drug": drug_entries,
        "reaction": reactions,
    }
    return {"report_id": report_id, "patient": patient, **fields}


def make_reports_df(spark, *reports):
    return make_df(spark, reports, STORED_REPORT_SCHEMA)


def make_labels_df(spark, *documents):
    return make_df(
        spark,
        [
            (label_id, json.dumps(document))
            for label_id, document in enumerate(documents)
        ],
        LABEL_SCHEMA,
    )


def make_page_json(*reports):
    return json.dumps({"meta": {}, "results": list(reports)})


def make_files_df(spark, files):
    return make_df(spark, files.items(), "file_name string, body string")


def make_dataset_row(row_id, **overrides):
    defaults = {
        "patient_age": 50.0,
        "nb_drugs": 2,
        "nb_reactions": 1,
        "worst_reaction_outcome": 1.0,
        "nb_suspect_drugs": 1,
        "patient_sex": "1",
        "reporter_qualification": "5",
        "route_of_admin": "048",
        "country": "US",
        "has_black_box_warning": 0,
        "is_concomitant_present": 1,
        "seriousnesshospitalization": 0,
    }
    return {"row_id": row_id, **defaults, **overrides}


def make_dataset_df(spark, *row_overrides):
    """Build a dataset DataFrame with one row per dict, each overriding the default column values."""
    return make_df(
        spark,
        [
            make_dataset_row(row_id, **overrides)
            for row_id, overrides in enumerate(row_overrides)
        ],
        DATASET_ROW_SCHEMA,
    )


def run_sql(statement, data_dir):
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def collect_result(df):
    """Return a DataFrame's column names and rows in the same format as ``run_sql``."""

    def to_naive_utc(cell):
        return (
            cell.astimezone(timezone.utc).replace(tzinfo=None)
            if isinstance(cell, datetime)
            else cell
        )

    return df.columns, [tuple(map(to_naive_utc, row)) for row in df.collect()]


def _cells_equal(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected


def assert_same_result(actual, expected):
    """Assert that columns and rows match, ignoring row order and floating-point rounding error."""

    def sort_key(row):
        return [
            f"{cell + 0.0:.7g}" if isinstance(cell, float) else repr(cell)
            for cell in row
        ]

    (actual_columns, actual_rows), (expected_columns, expected_rows) = actual, expected
    assert actual_columns == expected_columns
    for actual_row, expected_row in zip(
        sorted(actual_rows, key=sort_key), sorted(expected_rows, key=sort_key)
    ):
        assert all(
            map(_cells_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
