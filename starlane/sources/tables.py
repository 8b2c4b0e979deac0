"""Reading the market tables from a folder of Parquet files.

A folder holds one Parquet file (or folder) per table, named ``<table>.parquet``:
the System and SC exports as all-text columns (``system_rows``,
``market_rows``, ``commod_rows``), the nested JSON feeds already loaded
(``star_systems``, ``stations``, ``commodities``) and the price message log
(``price_updates``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One market table from a folder; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(folder, name))


def stream_path(folder: str, name: str) -> str:
    """One market table as the source of a file stream, be it a single file or a folder of files.

    A stream takes a single file only where a pattern finds it.
    """
    return table_path(folder, name)[:-1] + "[t]"


def system_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "system_rows")


def market_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "market_rows")


def commod_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "commod_rows")


def star_systems(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "star_systems")


def stations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stations")


def commodities(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "commodities")


def price_updates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "price_updates")
