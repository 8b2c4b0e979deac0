"""Stored markets, price history, running values and price checks."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from starlane.operators import history, updates
from starlane.plans import market_queries as m
from starlane.plans import price_queries_sql as sql
from starlane.sources import tables
from tests.oracle import assert_same_rows, rows_of_spark, rows_of_sql


@pytest.fixture
def many_parts(spark):
    """Small tables keep all of their shuffle partitions."""
    previous = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", previous)


def test_late_messages_merged_piece_by_piece_equal_a_full_rebuild(spark, sf001, scratch):
    entries = m.feed_entries(spark, sf001).unionByName(m.message_entries(spark, sf001))
    for piece in range(3):  # in no order of time
        history.merge_history(spark, scratch, entries.where(F.pmod(F.xxhash64("origin_id", "origin"), F.lit(3)) == piece))
    stored = history.read_history(spark, scratch)
    assert_same_rows(rows_of_spark(stored), rows_of_sql(sf001, sql.PRICE_HISTORY_SQL))
    latest = history.prices_as_of(stored, dt.datetime(2100, 1, 1)).select("station_id", "commodity_id", "buy_price", "sell_price")
    assert_same_rows(rows_of_spark(latest), rows_of_spark(m.merge_price_updates_query(spark, sf001).select(*latest.columns)))


def test_a_late_message_splits_a_version(spark, scratch):
    at = lambda day: dt.datetime(2026, 1, day)
    entry = lambda day, price, i: (1, 2, at(day), price, 5, "update", i)
    schema = "station_id bigint, commodity_id bigint, collected_at timestamp, buy_price bigint, sell_price bigint, origin string, origin_id bigint"
    history.merge_history(spark, scratch, spark.createDataFrame([entry(1, 7, 1), entry(5, 7, 2)], schema))
    assert [tuple(r)[2:5] for r in history.read_history(spark, scratch).collect()] == [(at(1), None, 7)]
    history.merge_history(spark, scratch, spark.createDataFrame([entry(3, 8, 3)], schema))
    assert sorted(tuple(r)[2:5] for r in history.read_history(spark, scratch).orderBy("valid_from").collect()) == [
        (at(1), at(3), 7), (at(3), at(5), 8), (at(5), None, 7)]


def test_forecast_beats_the_last_known_price(spark, sf01):
    messages = updates.dedupe_price_updates(tables.price_updates(spark, sf01)).collect()
    departure = max(r["collected_at"] for r in messages) - dt.timedelta(days=3)
    known = [(r["collected_at"], 1, r["update_id"], r["station_id"], r["commodity_id"], r["sell_price"]) for r in messages
             if r["collected_at"] <= departure and r["received_at"] <= departure]
    known += [(r["collected_at"], 0, r["listing_id"], r["station_id"], r["commodity_id"], r["sell_price"])
              for r in m.feed_listings_query(spark, sf01).collect() if r["collected_at"] and r["sell_price"] is not None]
    last, by_commodity = {}, {}
    for row in sorted(known):
        last[row[3:5]] = row[5]
        by_commodity.setdefault(row[4], []).append(row[5])
    overall = statistics.median(row[5] for row in known)
    forecasts = {r["update_id"]: r["predicted_sell"] for r in m.sell_price_forecast_query(spark, sf01).collect()}
    asked = [r for r in messages if r["collected_at"] > departure]
    assert forecasts.keys() == {r["update_id"] for r in asked} and None not in forecasts.values()
    error = lambda guess: statistics.median(abs(guess(r) - r["sell_price"]) / r["sell_price"] for r in asked if r["sell_price"] > 0)
    plain = lambda r: last.get((r["station_id"], r["commodity_id"]), statistics.median(by_commodity.get(r["commodity_id"], [overall])))
    assert error(lambda r: forecasts[r["update_id"]]) < 0.9 * error(plain)
