"""Round trips through the file formats the project writes: CSV exports and route JSON Lines.

Each job writes a table with a sink into a fresh folder under the shared
checkpoint root and reads it back with the matching reader, so the result
equals the written table exactly when the format keeps every value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlane.operators import feeds
from starlane.plans import export_queries
from starlane.schemas import SC_COLUMNS, SYSTEM_COLUMNS
from starlane.session import scratch_folder
from starlane.sources import export_files, sinks, tables


def sink_systems_csv_query(spark: SparkSession, folder: str) -> DataFrame:
    """The System table of the feed conversion, written as a CSV export and read back."""
    path = scratch_folder(spark, "systems-csv")
    systems = feeds.converted_systems(tables.star_systems(spark, folder), tables.stations(spark, folder))
    export_files.sink_systems_csv(systems, path)
    return export_files.scan_csv_with_columns(spark, path, SYSTEM_COLUMNS)


def sink_listings_csv_query(spark: SparkSession, folder: str) -> DataFrame:
    """The SC table of the feed conversion, written as a CSV export and read back."""
    path = scratch_folder(spark, "sc-csv")
    sc_rows = feeds.sc_rows_from_feeds(tables.star_systems(spark, folder), tables.stations(spark, folder),
                                       tables.commodities(spark, folder))
    export_files.sink_listings_csv(sc_rows, path)
    return export_files.scan_csv_with_columns(spark, path, SC_COLUMNS)


def sink_routes_json_query(spark: SparkSession, folder: str) -> DataFrame:
    """The ranked route records, written as JSON Lines in rank order and read back."""
    path = scratch_folder(spark, "routes-json")
    records = export_queries.route_records_query(spark, folder)
    sinks.sink_routes_json(records, path)
    return spark.read.schema(records.schema).json(path)
