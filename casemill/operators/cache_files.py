"""Parse and serialize JSON lookup cache files. Files from other runs are given as ``(file_name, saved_at, body)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.functions.documents import parse_json_strict

KEYS_PER_FILE = 20_000
CACHE_FILE_NAME_PATTERN = r"\Alabel_cache_[0-9]+\.json\z"

# JSON values that mean "has a warning". Any other value is treated as a cached 0.
_TRUTHY_VALUES = ("1", "1.0", "true")


def _parse_entries() -> Column:
    return parse_json_strict(F.col("body"), "map<string, variant>")


def parse_cache_files(files: DataFrame) -> DataFrame:
    """Return one ``(file_name, saved_at, drug_key, has_warning)`` row per file and key.

    A malformed file is treated as an empty cache. For duplicate keys within a file, the last value is used.
    """
    has_warning = F.when(F.to_json("value").isin(*_TRUTHY_VALUES), 1).otherwise(0)
    return (
        files.select(
            "file_name",
            "saved_at",
            F.posexplode(_parse_entries()).alias("position", "drug_key", "value"),
        )
        .groupBy("file_name", "saved_at", "drug_key")
        .agg(F.max_by(has_warning, "position").alias("has_warning"))
    )


def find_unreadable_cache_files(files: DataFrame) -> DataFrame:
    """Return the files whose body is not a single complete JSON object."""
    return files.filter(_parse_entries().isNull()).select(
        "file_name", F.octet_length("body").alias("body_bytes")
    )


def get_earliest_entries(entries: DataFrame) -> DataFrame:
    """Return the earliest saved entry for each key, with its file name in ``source_file``."""
    earliest = F.min(F.struct("saved_at", "file_name", "has_warning")).alias("first")
    return (
        entries.groupBy("drug_key")
        .agg(earliest)
        .select(
            "drug_key",
            "first.has_warning",
            F.col("first.file_name").alias("source_file"),
        )
    )


def serialize_cache_files(entries: DataFrame, n_files: int) -> DataFrame:
    """Hash-partition entries into up to ``n_files`` ``(file_name, body)`` rows of JSON with two-space indentation."""
    key_json_array = F.to_json(F.array("drug_key"))
    entry_line = F.format_string(
        "  %s: %d",
        F.substring(key_json_array, 2, F.length(key_json_array) - 2),
        "has_warning",
    )
    file_name = F.format_string(
        "label_cache_%05d.json", F.pmod(F.xxhash64("drug_key"), F.lit(n_files))
    )
    entry_lines = F.array_join(F.sort_array(F.collect_list(entry_line)), ",\n")
    return entries.groupBy(file_name.alias("file_name")).agg(
        F.concat(F.lit("{\n"), entry_lines, F.lit("\n}")).alias("body")
    )
