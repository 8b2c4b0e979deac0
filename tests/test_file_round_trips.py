"""The CSV and JSON sinks write tables that read back unchanged."""

from __future__ import annotations

from pyspark.sql import functions as F

from starlane.operators import feeds
from starlane.plans import export_queries, file_queries
from starlane.sources import tables
from tests.oracle import assert_same_rows, rows_of_spark


def _as_text(frame):
    return frame.select(*[F.col(c).cast("string").alias(c) for c in frame.columns])


def test_systems_csv_reads_back_as_written(spark, sf001):
    written = feeds.converted_systems(tables.star_systems(spark, sf001), tables.stations(spark, sf001))
    back = file_queries.sink_systems_csv_query(spark, sf001)
    assert back.columns == written.columns
    assert_same_rows(rows_of_spark(back), rows_of_spark(_as_text(written)))


def test_sc_csv_reads_back_as_written(spark, sf001):
    written = feeds.sc_rows_from_feeds(tables.star_systems(spark, sf001), tables.stations(spark, sf001),
                                       tables.commodities(spark, sf001))
    back = file_queries.sink_listings_csv_query(spark, sf001)
    assert back.columns == written.columns
    assert_same_rows(rows_of_spark(back), rows_of_spark(written))


def test_route_json_reads_back_in_rank_order(spark, sf001):
    written = export_queries.route_records_query(spark, sf001)
    back = file_queries.sink_routes_json_query(spark, sf001)
    assert rows_of_spark(back) == rows_of_spark(written.orderBy("rank"))
