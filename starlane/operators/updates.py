"""Price messages: deduplication, validation, late arrivals, change logs and merging.

A price message reports one station's prices for one commodity at the time
the price was seen (``collected_at``); it reaches us at ``received_at``.
Redelivered messages are exact copies under the same ``update_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlane.functions.columns import seconds_between, utc_day
from starlane.operators.feeds import distinct_by_id
from starlane.operators.ranking import rank_rows
from starlane.sources import keyed_tables

UPDATE_COLUMNS = ["update_id", "station_id", "commodity_id", "buy_price", "sell_price", "supply",
                  "demand", "collected_at", "received_at", "source"]
LATE_AFTER_SECONDS = 3600.0


def dedupe_price_updates(updates: DataFrame) -> DataFrame:
    """One row per update_id; copies are identical, so any one is kept."""
    return updates.dropDuplicates(["update_id"]).select(*UPDATE_COLUMNS)


def delay_seconds():
    return seconds_between("received_at", "collected_at")


def is_late(limit_seconds: float = LATE_AFTER_SECONDS):
    """True when a message arrived more than ``limit_seconds`` after its price was seen."""
    return delay_seconds() > F.lit(float(limit_seconds))


def late_price_updates(updates: DataFrame, limit_seconds: float = LATE_AFTER_SECONDS) -> DataFrame:
    """Deduplicated messages that arrived late, with their delay in seconds."""
    return (dedupe_price_updates(updates).where(is_late(limit_seconds))
            .select("update_id", "station_id", "commodity_id", "collected_at", "received_at",
                    delay_seconds().alias("delay_seconds")))


def known_update_keys(updates: DataFrame, stations: DataFrame, commodities: DataFrame) -> DataFrame:
    """Messages whose station and commodity both exist in the feeds."""
    return (updates
            .join(stations.select(F.col("id").alias("station_id")).distinct(), "station_id", "left_semi")
            .join(commodities.select(F.col("id").alias("commodity_id")), "commodity_id", "left_semi")
            .select(*updates.columns))


def unknown_update_key_rows(updates: DataFrame, stations: DataFrame, commodities: DataFrame) -> DataFrame:
    """Deduplicated messages naming an unknown station, or else an unknown commodity; all columns and a reason."""
    deduped = dedupe_price_updates(updates)
    station_ids = stations.select(F.col("id").alias("station_id"), F.lit(True).alias("_station")).distinct()
    commodity_ids = commodities.select(F.col("id").alias("commodity_id"), F.lit(True).alias("_commodity"))
    tagged = (deduped.join(station_ids, "station_id", "left")
              .join(commodity_ids, "commodity_id", "left"))
    reason = (F.when(F.col("_station").isNull(), F.lit("unknown_station"))
              .when(F.col("_commodity").isNull(), F.lit("unknown_commodity")))
    return (tagged.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select(*UPDATE_COLUMNS, "reason"))


def unknown_update_keys(updates: DataFrame, stations: DataFrame, commodities: DataFrame) -> DataFrame:
    return unknown_update_key_rows(updates, stations, commodities).select(
        "update_id", "station_id", "commodity_id", "reason")


def price_change_log(updates: DataFrame) -> DataFrame:
    """For each message, the previous message of the same station and commodity and the price changes.

    "Previous" orders by (collected_at, update_id). Messages are numbered in
    the global order (station_id, commodity_id, collected_at, update_id) and
    each is joined to the message numbered one lower, which is its predecessor
    when it has the same station and commodity. The join key is unique, so a
    station and commodity with a large share of the messages is spread over
    the cluster like any other, where a window per key would give it to one
    task.
    """
    deduped = dedupe_price_updates(updates).select(
        "update_id", "station_id", "commodity_id", "collected_at", "buy_price", "sell_price")
    order = [F.asc("station_id"), F.asc("commodity_id"), F.asc("collected_at"), F.asc("update_id")]
    numbered = rank_rows(deduped, order, "n")
    before = numbered.select(
        (F.col("n") + 1).alias("n"), F.col("update_id").alias("previous_update_id"),
        F.col("station_id").alias("p_station"), F.col("commodity_id").alias("p_commodity"),
        F.col("sell_price").alias("prev_sell"), F.col("buy_price").alias("prev_buy"))
    joined = numbered.join(before, "n", "left")
    same_key = ((F.col("p_station") == F.col("station_id"))
                & (F.col("p_commodity") == F.col("commodity_id")))
    has_prev = F.coalesce(same_key, F.lit(False))
    return joined.select(
        "update_id",
        F.when(has_prev, F.col("previous_update_id")).alias("previous_update_id"),
        F.when(has_prev, F.col("sell_price") - F.col("prev_sell")).alias("sell_change"),
        F.when(has_prev, F.col("buy_price") - F.col("prev_buy")).alias("buy_change"))


def daily_commodity_prices(updates: DataFrame, commodities: DataFrame) -> DataFrame:
    """Per UTC day and known commodity: messages, distinct stations, mean and max sell, lowest buy above 0."""
    deduped = dedupe_price_updates(updates).join(
        commodities.select(F.col("id").alias("commodity_id")), "commodity_id", "left_semi")
    return (deduped.groupBy(utc_day("collected_at").alias("day"), "commodity_id")
            .agg(F.count("*").alias("messages"),
                 F.countDistinct("station_id").alias("stations"),
                 F.avg("sell_price").alias("avg_sell_price"),
                 F.max("sell_price").alias("max_sell_price"),
                 F.min(F.when(F.col("buy_price") > 0, F.col("buy_price"))).alias("min_buy_price")))


def approx_distinct_stations_per_day(updates: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct reporting stations per UTC day, one HyperLogLog++ sketch per day."""
    return (updates.groupBy(utc_day("collected_at").alias("day"))
            .agg(F.approx_count_distinct("station_id", rsd).cast("double").alias("stations_estimate")))


def top_update_commodities(updates: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` commodities with the most distinct messages; counts combine map-side in one pass."""
    counts = (dedupe_price_updates(updates).groupBy("commodity_id")
              .agg(F.count("*").cast("double").alias("updates_estimate")))
    return counts.orderBy(F.desc("updates_estimate"), F.asc("commodity_id")).limit(int(k))


def stations_without_updates(stations: DataFrame, updates: DataFrame) -> DataFrame:
    """Distinct feed stations that no price message names, with their listing count."""
    reporting = updates.select(F.col("station_id").alias("id"))
    n = F.when(F.col("listings").isNull(), F.lit(0)).otherwise(F.size("listings")).cast("bigint")
    return (distinct_by_id(stations).join(reporting, "id", "left_anti")
            .select(F.col("id").alias("station_id"), "system_id", n.alias("listings"), "updated_at"))


MARKET_ENTRY_COLUMNS = ["station_id", "commodity_id", "buy_price", "sell_price", "supply", "demand",
                        "collected_at", "origin", "origin_id"]


def snapshot_entries(feed_listings: DataFrame) -> DataFrame:
    """Feed listings as market entries keyed by (station_id, commodity_id)."""
    return feed_listings.select(
        "station_id", "commodity_id", "buy_price", "sell_price", "supply", "demand", "collected_at",
        F.lit("snapshot").alias("origin"), F.col("listing_id").alias("origin_id"))


def update_entries(updates: DataFrame) -> DataFrame:
    """Price messages as market entries."""
    return updates.select(
        "station_id", "commodity_id", "buy_price", "sell_price", "supply", "demand", "collected_at",
        F.lit("update").alias("origin"), F.col("update_id").alias("origin_id"))


def newest_entries(entries: DataFrame) -> DataFrame:
    """One entry per (station_id, commodity_id): the latest collected_at, then an update over a
    snapshot entry, then the higher id. Merging is idempotent and order-independent."""
    best = entries.groupBy("station_id", "commodity_id").agg(F.max(F.struct(
        "collected_at", (F.col("origin") == "update").alias("is_update"), "origin_id",
        "buy_price", "sell_price", "supply", "demand", "origin")).alias("e"))
    return best.select(
        "station_id", "commodity_id", F.col("e.buy_price").alias("buy_price"),
        F.col("e.sell_price").alias("sell_price"), F.col("e.supply").alias("supply"),
        F.col("e.demand").alias("demand"), F.col("e.collected_at").alias("collected_at"),
        F.col("e.origin").alias("origin"), F.col("e.origin_id").alias("origin_id"))


def merge_price_updates(market: DataFrame, updates: DataFrame, stations: DataFrame,
                        commodities: DataFrame) -> DataFrame:
    """Upsert known, deduplicated price messages into a market of entries."""
    accepted = known_update_keys(dedupe_price_updates(updates), stations, commodities)
    return newest_entries(market.select(*MARKET_ENTRY_COLUMNS).unionByName(update_entries(accepted)))


def merge_into_market(market: str, entries: DataFrame) -> list[int]:
    """Upsert market entries into the stored table ``market``; returns the buckets that changed.

    A newer entry replaces the stored one of its key, an older one is dropped,
    and entries merged before change nothing.
    """
    return keyed_tables.merge_rows(market, entries.select(*MARKET_ENTRY_COLUMNS), ["station_id", "commodity_id"], newest_entries)


def read_market(spark: SparkSession, market: str) -> DataFrame:
    """The stored market's entries; none before the first merge."""
    stored = keyed_tables.read_keyed(spark, market)
    if stored is None:
        return spark.createDataFrame([], "station_id bigint, commodity_id bigint, buy_price bigint, sell_price bigint, "
                                         "supply bigint, demand bigint, collected_at timestamp, origin string, origin_id bigint")
    return stored.select(*MARKET_ENTRY_COLUMNS)
