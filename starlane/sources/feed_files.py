"""The JSON market feeds, read with declared nested schemas.

A feed is either one whole-file JSON array per file (the published dump
format) or JSON Lines. A whole-file array is read by one task per file, so it
is spread over the cluster right after the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starlane.schemas import COMMODITIES_FEED, STATIONS_FEED, SYSTEMS_FEED


def _scan(spark: SparkSession, path: str, schema: StructType, whole_file: bool) -> DataFrame:
    frame = spark.read.schema(schema).option("multiLine", str(whole_file).lower()).json(path)
    if whole_file:
        frame = frame.repartition(spark.sparkContext.defaultParallelism)
    return frame


def scan_systems_json(spark: SparkSession, path: str, whole_file: bool = True) -> DataFrame:
    return _scan(spark, path, SYSTEMS_FEED, whole_file)


def scan_stations_json(spark: SparkSession, path: str, whole_file: bool = True) -> DataFrame:
    return _scan(spark, path, STATIONS_FEED, whole_file)


def scan_commodities_json(spark: SparkSession, path: str, whole_file: bool = True) -> DataFrame:
    return _scan(spark, path, COMMODITIES_FEED, whole_file)
