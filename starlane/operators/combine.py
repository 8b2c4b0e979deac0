"""One market out of two sources: the feeds and the exported tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlane.operators.feeds import distinct_by_id
from starlane.operators.listings import LISTING_KEY
from starlane.schemas import SC_COLUMNS, SYSTEM_COLUMNS

PRICED = [*LISTING_KEY, "buy_price", "sell_price", "stock", "price_time", "origin", "origin_id"]


def combined_market(feed_listings: DataFrame, export_listings: DataFrame) -> DataFrame:
    """Per system, station and commodity the entry with the latest price time.

    ``export_listings`` are latest listings with their ``last_update``. A
    missing time is oldest; ties go to the feed, then to the higher id.
    """
    feed = feed_listings.select(*LISTING_KEY, "buy_price", "sell_price", F.col("supply").alias("stock"),
                                F.col("collected_at").alias("price_time"), F.lit("feed").alias("origin"),
                                F.col("listing_id").alias("origin_id")).dropna(subset=["buy_price", "sell_price", "stock"])
    export = export_listings.select(*LISTING_KEY, "buy_price", "sell_price", "stock", F.col("last_update").alias("price_time"),
                                    F.lit("export").alias("origin"), F.col("seq").alias("origin_id"))
    rest = PRICED[len(LISTING_KEY):]
    best = feed.unionByName(export).groupBy(*LISTING_KEY).agg(F.max_by(
        F.struct(*rest), F.struct("price_time", F.col("origin") == "feed", "origin_id")).alias("e"))
    return best.select(*LISTING_KEY, *[F.col(f"e.{c}").alias(c) for c in rest])


def market_as_export(market: DataFrame) -> DataFrame:
    """A combined market in the columns of the SC export, all text, with a new unique SCId for each row."""
    filled = {
        "SCId": F.monotonically_increasing_id() + 1, "SCStationSystem": F.col("system_name"), "SCStationName": F.col("station"),
        "SCStationCommod": F.col("commodity"), "SCStationPrice": F.col("buy_price"), "SCStationSell": F.col("sell_price"),
        "SCStationSupply": F.col("stock"), "SCStationStock": F.col("stock"),
        "SCStationLastUpdate": F.date_format(F.to_utc_timestamp("price_time", F.current_timezone()), "yyyy-MM-dd HH:mm:ss")}
    return market.select(*[filled.get(c, F.lit(None)).cast("string").alias(c) for c in SC_COLUMNS])


def combined_systems(star_systems: DataFrame, system_rows: DataFrame) -> DataFrame:
    """The System export of both sources: one row per id and name, with the feed's coordinates where it has them."""
    feed = distinct_by_id(star_systems).select(
        F.col("id").cast("string").alias("SystemId"), F.col("name").alias("SystemName"),
        *[F.col(a).cast("string").alias(f"System{a.upper()}") for a in "xyz"], F.lit(None).cast("string").alias("SystemSize"), F.lit(0).alias("_source"))
    both = feed.unionByName(system_rows.select(*SYSTEM_COLUMNS).withColumn("_source", F.lit(1)))
    rest = [c for c in SYSTEM_COLUMNS if c not in ("SystemId", "SystemName")]
    best = both.groupBy("SystemId", "SystemName").agg(F.min_by(F.struct(*rest), F.struct("_source", *rest)).alias("r"))
    return best.select("SystemId", "SystemName", *[F.col(f"r.{c}").alias(c) for c in rest])
