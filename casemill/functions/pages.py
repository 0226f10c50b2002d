"""Column expressions for the file name and body of a saved API response page."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from casemill.functions.documents import parse_json_strict
from casemill.functions.values import evaluate_once

# A page is saved as batch_<offset>.json.
PAGE_NAME_FORMAT = "batch_%d.json"
MAX_NAME_BYTES = 255
_MAX_OFFSET_DIGITS = MAX_NAME_BYTES - len("batch_.json")
# Equivalent regex and glob for any offset that fits in a file name. The glob emulates "one or more" with nested braces.
PAGE_NAME_PATTERN = rf"batch_([0-9]{{1,{_MAX_OFFSET_DIGITS}}})\.json"
PAGE_NAME_GLOB = (
    "batch_[0-9]"
    + "{,[0-9]" * (_MAX_OFFSET_DIGITS - 1)
    + "}" * (_MAX_OFFSET_DIGITS - 1)
    + ".json"
)


def page_file_name(offset: Column) -> Column:
    return F.format_string(PAGE_NAME_FORMAT, offset)


def page_offset(file_name: Column) -> Column:
    """Extract the offset from a page file name, or return null if the name does not match."""
    return F.regexp_extract(file_name, rf"\A{PAGE_NAME_PATTERN}\z", 1).try_cast(
        "bigint"
    )


def parse_page_results(body: Column, report_schema: str) -> Column:
    """Parse a page's reports into an array of structs: empty if it has none, null if it is unreadable.

    A well-formed page is parsed in a single pass. If that fails, its reports are parsed individually,
    so that a type mismatch nulls only the affected value rather than the whole page.
    """
    typed_page = parse_json_strict(
        body, f"struct<results: array<struct<{report_schema}>>>"
    )
    raw_page = parse_json_strict(body, "struct<results: array<string>>")
    fallback_reports = F.transform(
        _extract_results(raw_page),
        lambda report_json: F.from_json(report_json, report_schema),
    )
    return F.coalesce(_extract_results(typed_page), fallback_reports)


def _extract_results(page: Column) -> Column:
    def get_results(parsed: Column) -> Column:
        return F.when(parsed.isNotNull(), F.coalesce(parsed["results"], F.array()))

    return evaluate_once(page, get_results)
