"""Line-by-line parser for the unenriched CSV, so that a malformed line cannot corrupt adjacent records.

Spark's CSV reader silently repairs stray quotes. Such lines are malformed and must be rejected, so
the fields are split with a strict regex and then cast to their declared types.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casemill.functions.text import has_text, parse_decimal, parse_int
from casemill.functions.values import make_struct
from casemill.schemas import DATASET_COLUMNS, DATASET_TYPES
from casemill.sources.dataset_files import PACKED_KEYS_HEADER
from casemill.workspace import stage

FIELD_TYPES = {**DATASET_TYPES, "drug_keys": "string"}
HEADER = ",".join((*DATASET_COLUMNS, PACKED_KEYS_HEADER))

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``(line_id, line)`` rows. IDs are unique and increase within a file split."""
    lines = spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line")
    )
    return stage(lines)


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def _split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if it has an unclosed or stray quote."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), F.transform(quoted_fields, _unquote)
    )


def _cast_field(raw_value: Column, data_type: str) -> Column:
    if data_type == "double":
        return parse_decimal(raw_value)
    if data_type == "int":
        return parse_int(raw_value, allow_point_zero=True)
    return F.when(raw_value != "", raw_value)


@cache
def _build_parsing_steps() -> tuple[Column, Column, Column]:
    """Build the expressions that split ``line`` into ``fields``, cast them, and derive the rejection reason.

    The first two are single-row generators, which stop downstream filters from re-evaluating them.
    """
    fields = F.col("fields")
    raw_values = {name: F.get(fields, index) for index, name in enumerate(FIELD_TYPES)}
    typed_values = {
        name: _cast_field(raw_values[name], data_type)
        for name, data_type in FIELD_TYPES.items()
    }
    reason = F.when(fields.isNull(), "bad_quoting").when(
        F.array_size(fields) != len(FIELD_TYPES), "wrong_field_count"
    )
    for name, data_type in FIELD_TYPES.items():
        if data_type != "string":
            reason = reason.when(
                F.isnull(name) & (raw_values[name] != ""), f"bad_number:{name}"
            )
    split_expr = F.explode(F.array(_split_fields(F.col("line"))))
    return (
        split_expr.alias("fields"),
        F.inline(F.array(make_struct(**typed_values))),
        reason.alias("reason"),
    )


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into 13 typed fields and a rejection ``reason``, which is null for valid lines.

    Blank lines and repeated headers are skipped. Empty fields become null.
    """
    fields, typed_columns, reason = _build_parsing_steps()
    line = F.col("line")
    return (
        lines.filter(has_text(line) & (line != HEADER))
        .select("line_id", line, fields)
        .select("*", typed_columns)
        .select("line_id", line, *FIELD_TYPES, reason)
    )


def get_accepted_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNull()).select("line_id", *FIELD_TYPES)


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull()).select(
        "line_id", "reason", "line"
    )
