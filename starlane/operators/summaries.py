"""Market-wide summaries over the latest listings and data-quality reports on the export.

All of these are grouped aggregates that combine map-side before shuffling,
so a commodity or system holding a large share of the rows costs no more than
any other.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlane.functions.columns import is_integer_text, parse_utc_timestamp
from starlane.operators.listings import LISTING_KEY, is_purchasable, latest_listing, typed_listings
from starlane.operators.systems import DEFAULT_BLACKLIST


def commodity_market_summary(latest: DataFrame) -> DataFrame:
    """Per commodity: listings, stations selling, lowest buy price, sell price range and stock."""
    buyable = is_purchasable()
    return latest.groupBy("commodity").agg(
        F.count("*").alias("listings"),
        F.count(F.when(buyable, 1)).alias("stations_selling"),
        F.min(F.when(buyable, F.col("buy_price"))).alias("min_buy_price"),
        F.max("sell_price").alias("max_sell_price"),
        F.avg("sell_price").alias("avg_sell_price"),
        F.sum("stock").cast("bigint").alias("total_stock"),
    )


def system_market_summary(latest: DataFrame) -> DataFrame:
    """Per system: distinct stations, listings, distinct commodities and purchasable listings."""
    return latest.groupBy("system_name").agg(
        F.countDistinct("station").alias("stations"),
        F.count("*").alias("listings"),
        F.countDistinct("commodity").alias("commodities"),
        F.count(F.when(is_purchasable(), 1)).alias("purchasable"),
    )


def best_buy_sell_per_commodity(latest: DataFrame,
                                blacklist: Iterable[str] = DEFAULT_BLACKLIST) -> DataFrame:
    """Per commodity, the cheapest purchasable listing and the best-paying listing anywhere."""
    names = list(blacklist or [])
    rows = latest.where(~F.col("system_name").isin(names)) if names else latest
    cheapest = F.min(F.when(is_purchasable(), F.struct("buy_price", "system_name", "station")))
    best_pay = F.min(F.struct((-F.col("sell_price")).alias("neg_sell"), "system_name", "station"))
    agg = (rows.groupBy("commodity")
           .agg(cheapest.alias("b"), best_pay.alias("s"))
           .where(F.col("b").isNotNull()))
    return agg.select(
        "commodity",
        F.col("b.system_name").alias("buy_system"), F.col("b.station").alias("buy_station"),
        F.col("b.buy_price").alias("buy_price"),
        F.col("s.system_name").alias("sell_system"), F.col("s.station").alias("sell_station"),
        (-F.col("s.neg_sell")).alias("sell_price"),
        ((-F.col("s.neg_sell")) - F.col("b.buy_price")).alias("spread"),
    )


def unknown_commodities(listings: DataFrame, commod_rows: DataFrame) -> DataFrame:
    """Commodity names of the listings that the Commod export does not know, with listing counts."""
    known = commod_rows.select(F.col("Name").alias("commodity"))
    return (listings.join(known, "commodity", "left_anti")
            .groupBy("commodity").agg(F.count("*").alias("listings")))


def last_update():
    """When an SC row's prices were seen; null where the text is missing or unreadable."""
    return parse_utc_timestamp("SCStationLastUpdate").alias("last_update")


def stale_listings(valid_market_rows: DataFrame, days: int = 30) -> DataFrame:
    """Latest listings whose update time is missing, unreadable, or older than the newest minus ``days``.

    The newest update time is a scalar subquery, computed once and used as a
    constant.
    """
    newest = valid_market_rows.select(last_update()).agg(F.max("last_update")).scalar()
    cutoff = newest - F.make_dt_interval(F.lit(int(days)))
    return (latest_listing(typed_listings(valid_market_rows, others=[last_update()]))
            .where(F.col("last_update").isNull() | (F.col("last_update") < cutoff))
            .select("seq", *LISTING_KEY, "last_update"))


def commodity_averages(commod_rows: DataFrame) -> DataFrame:
    """Published average price per commodity name, where it is integer text."""
    return (commod_rows.where(is_integer_text("Avg"))
            .select(F.col("Name").alias("commodity"), F.col("Avg").try_cast("bigint").alias("avg_price")))


def price_outliers(latest: DataFrame, commod_rows: DataFrame, factor: int = 3) -> DataFrame:
    """Latest listings whose sell price is over ``factor`` times, or under 1/``factor`` of, the average."""
    f = F.lit(int(factor))
    return (latest.join(commodity_averages(commod_rows), "commodity")
            .where((F.col("sell_price") > f * F.col("avg_price"))
                   | (F.col("sell_price") * f < F.col("avg_price")))
            .select("seq", "system_name", "station", "commodity", "sell_price", "avg_price"))


def approx_distinct_commodities_per_system(listings: DataFrame) -> DataFrame:
    """Distinct commodities per system, counted exactly.

    A system trades at most the commodities there are, about a hundred, so
    counting names is cheaper than keeping a sketch of kilobytes per system.
    """
    return listings.groupBy("system_name").agg(
        F.count_distinct("commodity").cast("double").alias("commodities_estimate"))


def approx_sell_price_quantiles(latest: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of sell price per commodity.

    Each value is one of the commodity's sell prices; with the default accuracy
    the rank error is at most 1/10000 of the group.
    """
    q = F.percentile_approx("sell_price", [0.5, 0.9, 0.99], accuracy)
    return (latest.groupBy("commodity").agg(q.alias("q"))
            .select("commodity", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))
