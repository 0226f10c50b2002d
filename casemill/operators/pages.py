"""Parse saved response pages, given as ``(file_name, body)``, and track collection progress."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.functions.pages import page_offset, parse_page_results
from casemill.functions.values import make_struct, total
from casemill.operators.ordering import running_sums
from casemill.schemas import PAGE_REPORT_SCHEMA, PAGE_SIZE

OK = "ok"
STATUS_EMPTY = "empty"
STATUS_UNREADABLE = "unreadable"
STATUS_IGNORED = "ignored"

ROW_TARGET = 10_000
SNAPSHOT_INTERVAL = 1_000


@cache
def _parse_page_body(report_schema: str) -> Column:
    return F.when(
        F.isnotnull("page_offset"), parse_page_results(F.col("body"), report_schema)
    )


def parse_pages(files: DataFrame, report_schema: str = PAGE_REPORT_SCHEMA) -> DataFrame:
    """Parse each file into ``file_name``, ``page_offset``, ``status``, ``n_reports`` and ``reports``.

    A file is "ignored" unless its name matches the page pattern, and "unreadable" unless its body is
    one complete JSON object whose results are a list or missing. Such files yield no partial results.
    """
    offset = F.col("page_offset")
    reports = F.col("reports")
    status = (
        F.when(offset.isNull(), STATUS_IGNORED)
        .when(reports.isNull(), STATUS_UNREADABLE)
        .when(F.array_size(reports) == 0, STATUS_EMPTY)
        .otherwise(OK)
    )
    return (
        files.withColumn("page_offset", page_offset(F.col("file_name")))
        # The generator blocks predicate pushdown, so downstream filters do not re-parse the body.
        .select(
            "file_name",
            "page_offset",
            F.explode(F.array(_parse_page_body(report_schema))).alias("reports"),
        ).select(
            "file_name",
            offset,
            status.alias("status"),
            F.array_size(reports).alias("n_reports"),
            reports,
        )
    )


def page_inventory(files: DataFrame) -> DataFrame:
    """Return ``parse_pages`` metadata only, using a minimal schema to validate and count reports."""
    return parse_pages(files, "safetyreportid string").drop("reports")


def unnest_pages(
    pages: DataFrame, id_column: str = "report_id", outer: bool = False
) -> DataFrame:
    """Explode parsed pages into one row per report, with the page offset plus position as its ID.

    With ``outer``, each file without reports is kept as one row with a null ID.
    """
    explode = F.posexplode_outer if outer else F.posexplode
    page_columns = ("file_name", "page_offset", "status", "n_reports")
    return pages.select(
        *page_columns, explode("reports").alias("page_position", "report")
    ).select(
        (F.col("page_offset") + F.col("page_position")).alias(id_column),
        *page_columns,
        "page_position",
        "report.*",
    )


def parse_page_reports(
    files: DataFrame, report_schema: str = PAGE_REPORT_SCHEMA
) -> DataFrame:
    """Return the nested reports from all readable pages."""
    return unnest_pages(parse_pages(files, report_schema))


def is_readable() -> Column:
    return F.col("status").isin(OK, STATUS_EMPTY)


def unreadable_pages(inventory: DataFrame) -> DataFrame:
    """Return the pages that must be refetched because their files are corrupt."""
    return inventory.filter(F.col("status") == STATUS_UNREADABLE).select(
        "file_name", "page_offset"
    )


def compute_resume_cursor(
    inventory: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return one row with the page count, report count and next offset, based on readable pages."""
    return inventory.filter(is_readable()).agg(
        F.count("*").alias("n_pages"),
        total("n_reports").alias("n_reports"),
        F.coalesce(F.max("page_offset") + page_size, F.lit(0)).alias("next_offset"),
    )


def find_page_gaps(inventory: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Find contiguous offset ranges with no readable page, from 0 up to the highest page.

    Missing offsets are never enumerated. Gap g follows the g-th readable page: that page
    determines its start, and the pages up to the next readable one determine its end.
    """
    pages = inventory.filter(F.col("status") != STATUS_IGNORED).select(
        "page_offset", is_readable().alias("readable")
    )
    offset = F.col("page_offset")
    readable = F.col("readable")
    gap_id = F.col("gap")
    gap_end = make_struct(
        gap=gap_id - readable.cast("int"),
        first_offset=0,
        last_offset=F.when(readable, offset - page_size).otherwise(offset),
        damaged=~readable,
    )
    gap_start = make_struct(
        gap=gap_id, first_offset=offset + page_size, last_offset=-1, damaged=False
    )
    first_offset = F.col("first_offset")
    last_offset = F.col("last_offset")
    return (
        running_sums(pages, ["page_offset"], {"gap": readable.cast("int")})
        .select(
            F.inline(
                F.when(readable, F.array(gap_end, gap_start)).otherwise(
                    F.array(gap_end)
                )
            )
        )
        .groupBy("gap")
        .agg(
            F.max(first_offset).alias("first_offset"),
            F.max(last_offset).alias("last_offset"),
            F.count_if("damaged").alias("n_unreadable"),
        )
        .filter(last_offset >= first_offset)
        .withColumn(
            "n_pages",
            F.call_function("div", last_offset - first_offset, F.lit(page_size)) + 1,
        )
        .select(first_offset, last_offset, "n_pages", "n_unreadable")
    )


def compute_page_row_budget(
    inventory: DataFrame, row_target: int = ROW_TARGET
) -> DataFrame:
    """Return each readable page's preceding row count and whether it is included under ``row_target``.

    Whole pages are included in offset order until the target is reached or a page is empty.
    """
    n_reports = F.col("n_reports")
    pages = inventory.filter(is_readable()).select("page_offset", n_reports)
    cumulative = running_sums(
        pages,
        ["page_offset"],
        {"rows_so_far": n_reports, "empty_so_far": (n_reports == 0).cast("int")},
    )
    rows_before = F.col("rows_so_far") - n_reports
    is_included = (rows_before < row_target) & (F.col("empty_so_far") == 0)
    return cumulative.select(
        "page_offset",
        n_reports,
        rows_before.alias("rows_before"),
        is_included.alias("taken"),
    )


def find_snapshot_points(
    inventory: DataFrame, interval: int = SNAPSHOT_INTERVAL, rows_before: int = 0
) -> DataFrame:
    """Return each non-empty page's cumulative row count, with a snapshot name at multiples of ``interval``.

    ``rows_before`` is the number of reports on earlier pages that are not in the inventory.
    """
    pages = inventory.filter(F.col("status") == OK).select("page_offset", "n_reports")
    cumulative_rows = F.col("rows_so_far")
    snapshot_name = F.when(
        cumulative_rows % interval == 0,
        F.format_string("checkpoint_%d.csv", cumulative_rows),
    )
    cumulative = running_sums(
        pages, ["page_offset"], {"rows_so_far": F.col("n_reports")}
    )
    cumulative = cumulative.withColumn("rows_so_far", cumulative_rows + rows_before)
    return cumulative.select(
        "page_offset", cumulative_rows, snapshot_name.alias("snapshot_name")
    )
