"""General-purpose expressions for missing values, structs, ratios and time periods."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
UNKNOWN_PERIOD = "unknown"


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` only once however often ``func`` references it."""
    return F.get(F.transform(F.array(value), func), 0)


def nan_as_null(df: DataFrame, column_names: Iterable[str]) -> dict[str, Column]:
    """Return the given columns with NaN replaced by null, so missing values have a single representation."""
    float_columns = {
        name for name, data_type in df.dtypes if data_type in ("float", "double")
    }
    return {
        name: (
            F.when(~F.isnan(name), F.col(name))
            if name in float_columns
            else F.col(name)
        )
        for name in column_names
    }


def named(columns: dict[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in ``select``, ``groupBy`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def make_struct(**fields: object) -> Column:
    """Build a struct from the given columns and literals."""
    return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(column), F.lit(0))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as an unrounded percentage of ``denominator``, or null if the denominator is 0."""
    return F.try_divide(numerator * 100.0, denominator)


def format_year_month(date: Column) -> Column:
    """Format a date as YYYY-MM, or return "unknown" for null."""
    return F.coalesce(F.date_format(date, "yyyy-MM"), F.lit(UNKNOWN_PERIOD))


def minute_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the UTC minute, regardless of the session time zone."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_MINUTE)))
