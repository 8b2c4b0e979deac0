"""Round trips with a full cargo hold, loaded with several commodities where stocks run out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlane.functions.columns import leg_profit
from starlane.operators.trade import STATION_PAIR_KEY, commodity_matches

LOAD_TYPE = "array<struct<commodity:string,units:bigint,buy_price:bigint,unit_profit:bigint>>"


def _offer(buy: str, stock: str, sell: str) -> Column:
    """A profitable commodity as a struct that sorts from the best to load to the worst; else null."""
    profit = leg_profit(sell, buy)
    return F.when((F.col(buy) > 0) & (F.col(stock) > 0) & (profit > 0), F.struct(
        (-profit).alias("loss"), F.col(buy).alias("buy_price"), "commodity", F.col(stock).alias("stock")))


def fill_hold(offers: Column, hold: int) -> Column:
    """Load sorted offers until the hold is full: a struct of room ``left``, ``profit`` and ``load``."""
    def take(state: Column, offer: Column) -> Column:
        units = F.least(state["left"], offer["stock"])
        entry = F.struct(offer["commodity"].alias("commodity"), units.alias("units"),
                         offer["buy_price"].alias("buy_price"), (-offer["loss"]).alias("unit_profit"))
        loaded = F.struct((state["left"] - units).alias("left"), (state["profit"] - units * offer["loss"]).alias("profit"),
                          F.concat(state["load"], F.array(entry)).alias("load"))
        return F.when(state["left"] > 0, loaded).otherwise(state)

    empty = F.struct(F.lit(hold).cast("bigint").alias("left"), F.lit(0).cast("bigint").alias("profit"),
                     F.array().cast(LOAD_TYPE).alias("load"))
    return F.aggregate(offers, empty, take)


def full_hold_trips(pairs: DataFrame, listings: DataFrame, hold: int) -> DataFrame:
    """Station pairs with something to load both ways, with both loads and what they earn.

    A station pair's offers are gathered in one row; there are at most as many
    as there are kinds of commodities.
    """
    offers = (commodity_matches(pairs, listings)
              .select(*STATION_PAIR_KEY, "distance", _offer("buy_a", "stock_a", "sell_b").alias("a"),
                      _offer("buy_b", "stock_b", "sell_a").alias("b"))
              .where(F.col("a").isNotNull() | F.col("b").isNotNull())
              .groupBy(*STATION_PAIR_KEY)
              .agg(F.first("distance").alias("distance"), F.collect_list("a").alias("a"), F.collect_list("b").alias("b"))
              .where((F.size("a") > 0) & (F.size("b") > 0)))
    return (offers.withColumn("a", fill_hold(F.sort_array("a"), hold)).withColumn("b", fill_hold(F.sort_array("b"), hold))
            .select(*STATION_PAIR_KEY, "distance", F.col("a.load").alias("load_a"), F.col("a.profit").alias("profit_a"),
                    F.col("b.load").alias("load_b"), F.col("b.profit").alias("profit_b"),
                    (F.col("a.profit") + F.col("b.profit")).alias("profit")))


def best_full_hold_routes(pairs: DataFrame, listings: DataFrame, hold: int = 500) -> DataFrame:
    """Per system pair, the station pair whose two full loads earn most; ties to the smaller stations."""
    rest = ["distance", "load_a", "profit_a", "load_b", "profit_b", "profit"]
    best = full_hold_trips(pairs, listings, hold).groupBy("system_a", "system_b").agg(
        F.min_by(F.struct("station_a", "station_b", *rest), F.struct(-F.col("profit"), "station_a", "station_b")).alias("r"))
    return best.select("system_a", "system_b", *[F.col(f"r.{c}").alias(c) for c in
                       ("distance", "station_a", "load_a", "profit_a", "station_b", "load_b", "profit_b", "profit")])
