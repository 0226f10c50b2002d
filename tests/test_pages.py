import os

import pyarrow.parquet as pq
import pytest
from casemill.operators import pages
from tests.support import make_files_df, make_df, make_page_json, report, values

# Synthetic page files, including deliberately truncated or concatenated JSON bodies and non-page files.
FILES = {
    "batch_0.json": make_page_json({}, None),
    "batch_300.json": make_page_json({}, {})[:-2],
    "batch_900.json": "",
    "batch_1200.json": make_page_json(),
    "batch_1500.json": make_page_json({}) + make_page_json({}),
    "batch_skip600.json": make_page_json({}),
    ".notes": "kept by hand",
}


def make_inventory_df(spark, page_sizes):
    rows = [
        (300 * page_index, "ok" if size else "empty", size)
        for page_index, size in enumerate(page_sizes)
    ]
    return make_df(spark, rows, "page_offset bigint, status string, n_reports int")


def test_computes_resume_cursor_and_page_gaps(spark):
    inventory_df = pages.page_inventory(make_files_df(spark, FILES))
    assert values(pages.compute_resume_cursor(inventory_df)) == [(2, 2, 1500)]
    assert values(pages.find_page_gaps(inventory_df)) == [
        (300, 900, 3, 2),
        (1500, 1500, 1, 1),
    ]


def test_large_gap_is_reported_without_enumerating_offsets(spark):
    inventory_df = pages.page_inventory(
        make_files_df(spark, {f"batch_{3 * 10**15}.json": make_page_json()})
    )
    assert values(pages.find_page_gaps(inventory_df)) == [
        (0, 3 * 10**15 - 300, 10**13, 0)
    ]


def test_row_budget_rounds_up_to_whole_pages_and_snapshots_every_3000_rows(
    spark_at_scale,
):
    inventory_df = make_inventory_df(spark_at_scale, [300] * 39)
    assert pages.compute_page_row_budget(inventory_df).filter("taken").count() == 34
    assert values(pages.find_snapshot_points(inventory_df).dropna()) == [
        (n_rows - 300, n_rows, f"checkpoint_{n_rows}.csv")
        for n_rows in (3000, 6000, 9000)
    ]


def test_row_budget_stops_at_first_empty_page(spark):
    budget_df = pages.compute_page_row_budget(make_inventory_df(spark, [5, 0, 5]))
    assert values(budget_df) == [
        (0, 5, 0, True),
        (300, 0, 5, False),
        (600, 5, 5, False),
    ]
