"""Read and write the dataset as CSV or Parquet files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casemill.functions.values import named, nan_as_null
from casemill.schemas import (
    DATASET_COLUMNS,
    DATASET_TYPES,
    LOADED_DATASET_SCHEMA,
    to_ddl,
)
from casemill.sources.filesystem import FileSystem
from casemill.sources.outputs import Outputs, overwrite_part_files
from casemill.workspace import stage

FORMATS = ("csv", "parquet")

# Job output name of the dataset for each file format.
DATASET_NAMES = {file_format: f"dataset.{file_format}" for file_format in FORMATS}
UNENRICHED_DATASET = "unenriched.csv"
# Header of the pipe-delimited drug keys column in the unenriched CSV.
PACKED_KEYS_HEADER = "_drug_keys"

# Quotes are escaped by doubling, whitespace is preserved, and nulls are written as empty fields.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Values may contain line breaks, so the files are not splittable. Limit their size to keep read tasks small.
_ROWS_PER_CSV_FILE = 2_000_000
# Enough digits to represent the smallest double.
_MAX_FRACTION_DIGITS = 340


def _check_format(file_format: str) -> None:
    if file_format not in FORMATS:
        raise ValueError(f"The format must be one of {FORMATS}, not {file_format!r}")


def _write_csv(df: DataFrame, output_dir: str) -> None:
    cleaned = df.select(named(nan_as_null(df, df.columns)))
    options = _CSV_DIALECT | {"maxRecordsPerFile": _ROWS_PER_CSV_FILE}
    overwrite_part_files(
        cleaned,
        output_dir,
        lambda output_df, path: output_df.write.options(**options).csv(path),
    )


def _read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    strict_options = {"multiLine": "true", "mode": "FAILFAST", "enforceSchema": "false"}
    return spark.read.schema(schema).options(**_CSV_DIALECT, **strict_options).csv(path)


def _resolve_path(spark: SparkSession, path: str, output_name: str) -> str:
    """Return the named output's path if ``path`` is a job output directory containing it, otherwise ``path``."""
    if not FileSystem(spark, path).exists(path):
        raise FileNotFoundError(
            f"There is no dataset at {path}; build or export one first"
        )
    outputs = Outputs(spark, path)
    return outputs.path(output_name) if outputs.has(output_name) else path


def write_dataset(df: DataFrame, output_dir: str, file_format: str = "csv") -> None:
    """Write only the twelve dataset columns, in order, overwriting the data in ``output_dir``."""
    _check_format(file_format)
    dataset = df.select(*DATASET_COLUMNS)
    if file_format == "csv":
        _write_csv(dataset, output_dir)
    else:
        overwrite_part_files(dataset, output_dir)


def _format_plain_decimal(number: Column) -> Column:
    """Format a double without scientific notation, which the strict line parser would reject."""
    text = number.cast("string")
    fixed_point = F.call_function(
        "format_number", number, F.lit("0." + "#" * _MAX_FRACTION_DIGITS)
    )
    return F.when(text.contains("E"), fixed_point).otherwise(text)


def write_unenriched_csv(df: DataFrame, output_dir: str) -> None:
    """Write the twelve dataset columns and the pipe-delimited ``drug_keys``, overwriting the data in ``output_dir``."""
    output_df = df.select(
        *DATASET_COLUMNS, F.col("drug_keys").alias(PACKED_KEYS_HEADER)
    )
    _write_csv(
        output_df.withColumn(
            "patient_age", _format_plain_decimal(F.col("patient_age"))
        ),
        output_dir,
    )


def load_dataset(spark: SparkSession, path: str, file_format: str = "csv") -> DataFrame:
    """Load a dataset from a file, a directory of files, or a job's output directory.

    CSV is read with an explicit schema, so that the route "048" and the country "NA" remain strings.
    """
    _check_format(file_format)
    resolved_path = _resolve_path(spark, path, DATASET_NAMES[file_format])
    if file_format == "parquet":
        return spark.read.parquet(resolved_path)
    return _read_csv(spark, resolved_path, LOADED_DATASET_SCHEMA)


def load_unenriched_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load the output of ``write_unenriched_csv`` in multiline mode, since values may contain line breaks."""
    schema = f"{to_ddl(DATASET_TYPES)}, {PACKED_KEYS_HEADER} string"
    df = _read_csv(spark, _resolve_path(spark, path, UNENRICHED_DATASET), schema)
    return df.withColumnRenamed(PACKED_KEYS_HEADER, "drug_keys")


def with_row_ids(dataset: DataFrame, id_column: str = "row_id") -> DataFrame:
    """Add a unique ID column if it is missing. Exported files have no IDs, so they are assigned in scan order."""
    if id_column in dataset.columns:
        return dataset
    return stage(dataset.withColumn(id_column, F.monotonically_increasing_id()))
