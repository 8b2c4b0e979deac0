"""The all-text CSV exports: headerless data files whose column names live in a header file.

The dialect is the common spreadsheet one: fields quoted with ``"`` and a
quote inside a field doubled, UTF-8 text, blank lines skipped, short rows
padded with nulls and extra fields ignored. Blank fields read as null. Names
with commas, quotes, outer spaces or accents survive a write and a read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlane.schemas import SC_COLUMNS, SYSTEM_COLUMNS, all_text

_READ_OPTIONS = {"escape": '"', "quote": '"', "mode": "PERMISSIVE", "header": "false",
                 "encoding": "UTF-8"}
_WRITE_OPTIONS = {"escape": '"', "quote": '"', "header": "false", "emptyValue": "",
                  "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                  "encoding": "UTF-8"}


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """A file or folder as one row per line, in a ``value`` column."""
    return spark.read.text(path)


def read_header_file(spark: SparkSession, path: str) -> list[str]:
    """Column names from a one-line header file, each name trimmed (a trailing CRLF included)."""
    first = scan_text_lines(spark, path).where(F.length(F.trim("value")) > 0).first()
    if first is None:
        raise ValueError(f"header file {path!r} is empty")
    return [name.strip() for name in first["value"].split(",")]


def scan_csv_with_columns(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """A headerless CSV export read as all-text columns in the given order."""
    return spark.read.schema(all_text(columns)).options(**_READ_OPTIONS).csv(path)


def scan_csv_with_header_file(spark: SparkSession, path: str, header_path: str) -> DataFrame:
    """A headerless CSV export named by its header file, every field a string."""
    return scan_csv_with_columns(spark, path, read_header_file(spark, header_path))


def scan_system_csv(spark: SparkSession, path: str, header_path: str | None = None) -> DataFrame:
    columns = read_header_file(spark, header_path) if header_path else SYSTEM_COLUMNS
    return scan_csv_with_columns(spark, path, columns)


def scan_sc_csv(spark: SparkSession, path: str, header_path: str | None = None) -> DataFrame:
    columns = read_header_file(spark, header_path) if header_path else SC_COLUMNS
    return scan_csv_with_columns(spark, path, columns)


def write_export_csv(rows: DataFrame, path: str) -> None:
    """Write rows as a headerless CSV export, replacing earlier output; all values as text."""
    text = rows.select(*[F.col(c).cast("string").alias(c) for c in rows.columns])
    text.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)


def sink_systems_csv(systems: DataFrame, path: str) -> None:
    """Write the 6-column System layout."""
    write_export_csv(systems.select(*SYSTEM_COLUMNS), path)


def sink_listings_csv(sc_rows: DataFrame, path: str) -> None:
    """Write the 31-column SC layout."""
    write_export_csv(sc_rows.select(*SC_COLUMNS), path)
