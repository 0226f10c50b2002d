"""Helpers for adding an operator's result columns to a DataFrame with arbitrary column names."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_COLUMN = "row"


def wrap_columns(
    df: DataFrame, passthrough: Sequence[str] = ("*",), **temp_columns: Column
) -> DataFrame:
    """Nest the passthrough columns in one struct, so the temporary columns can be added without name collisions."""
    return df.select(
        F.struct(*passthrough).alias(ROW_COLUMN),
        *[value.alias(name) for name, value in temp_columns.items()],
    )


def unwrap_columns(
    df: DataFrame, results: Mapping[str, Column], without: Sequence[str] = ()
) -> DataFrame:
    """Restore the columns nested by ``wrap_columns`` and add the results, replacing columns of the same name."""
    original = {
        name: F.col(ROW_COLUMN)[name]
        for name in df.schema[ROW_COLUMN].dataType.names
        if name not in without
    }
    columns = {
        name.lower(): value.alias(name)
        for name, value in (*original.items(), *results.items())
    }
    return df.select(*columns.values())


def optimizer_barrier(value: Column) -> Column:
    """Wrap an expression in a generator, which Spark cannot inline into downstream filters and projections."""
    return F.explode(F.array(value))


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))
