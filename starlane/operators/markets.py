"""Nested market views: each system's stations and their listings as one value.

The route search itself stays on flat rows; these views exist for consumers
that want a system's whole market in one record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def nest_markets(listings: DataFrame) -> DataFrame:
    """Per system, a map from station name to its listings, ascending by commodity.

    Built in two grouped steps (station, then system), so each step only holds
    one station's or one system's entries.
    """
    per_station = listings.groupBy("system_name", "station").agg(
        F.sort_array(F.collect_list(F.struct("commodity", "buy_price", "sell_price", "stock")))
        .alias("entries"))
    return per_station.groupBy("system_name").agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("station", "entries"))))
        .alias("market"))


def attach_markets(pairs: DataFrame, markets: DataFrame) -> DataFrame:
    """System pairs with both systems' nested markets."""
    ma = markets.select(F.col("system_name").alias("system_a"), F.col("market").alias("market_a"))
    mb = markets.select(F.col("system_name").alias("system_b"), F.col("market").alias("market_b"))
    return (pairs.select("system_a", "system_b", "distance")
            .join(ma, "system_a").join(mb, "system_b")
            .select("system_a", "system_b", "distance", "market_a", "market_b"))
