"""Flattening the nested market feeds into the System and SC export layouts.

The feeds are systems (id, name, coordinates), stations (with a nested array
of listings) and commodities (with a nested category). Station and system
rows repeated under one id are identical copies and count once. References
are resolved with joins; a reference that matches nothing is reported by
``feed_orphan_check`` rather than dropped silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlane.schemas import SC_COLUMNS

# SC columns filled from the feeds; every other SC column is written blank.
_FILLED_SC = {
    "SCId": "listing_id",
    "SCStationSystem": "system_name",
    "SCStationName": "station",
    "SCStationCommodGroup": "category",
    "SCStationCommod": "commodity",
    "SCStationCommodAvg": "average_price",
    "SCStationPrice": "buy_price",
    "SCStationSell": "sell_price",
    "SCStationDemand": "demand",
    "SCStationSupply": "supply",
    "SCStationStock": "supply",
}


def distinct_by_id(feed: DataFrame, key: str = "id") -> DataFrame:
    """One row per id of a feed whose repeated rows are identical copies."""
    return feed.dropDuplicates([key])


def lookup_by_id(feed: DataFrame, key: str = "id", latest: str | None = None) -> DataFrame:
    """One record per id; with ``latest`` the record with the highest value of that column wins.

    Without ``latest`` the repeated rows of an id must be identical copies and
    any one is kept. With it, the choice is a grouped ``max_by`` over the whole
    record, combined map-side, so an id repeated many times is never gathered
    in one place; ties on ``latest`` go to the larger record.
    """
    if latest is None:
        return distinct_by_id(feed, key)
    others = [c for c in feed.columns if c != key]
    order = F.struct(F.col(latest), F.struct(*others))
    best = feed.groupBy(key).agg(F.max_by(F.struct(*others), order).alias("_r"))
    return best.select(key, *[F.col(f"_r.{c}").alias(c) for c in others]).select(*feed.columns)


def commodity_lookup(commodities: DataFrame) -> DataFrame:
    """One flat row per commodity with its category name read out of the nested record."""
    return commodities.select(
        "id", "name", F.col("category.name").alias("category"), "average_price")


def commodity_category(commodities: DataFrame) -> DataFrame:
    """(id, name, category): each commodity's category name read out of its nested record."""
    return commodities.select("id", "name", F.col("category.name").alias("category"))


def systems_with_stations(star_systems: DataFrame, stations: DataFrame) -> DataFrame:
    """Distinct feed systems that some station names by id, even a station without listings."""
    used = stations.select(F.col("system_id").alias("id"))
    return distinct_by_id(star_systems).join(used, "id", "left_semi")


def resolve_station_system(stations: DataFrame, star_systems: DataFrame) -> DataFrame:
    """Distinct stations with the name of their system; a station naming no known system is left out.

    Each station matches at most one system, so the join never multiplies rows;
    ``feed_orphan_check`` reports the stations it leaves out.
    """
    return (distinct_by_id(stations)
            .select(F.col("id").alias("station_id"), F.col("name").alias("station"), "system_id")
            .join(system_names(star_systems), "system_id")
            .select("station_id", "station", "system_id", "system_name"))


def resolve_listing_commodity(listings: DataFrame, commodities: DataFrame) -> DataFrame:
    """Feed listings with their commodity's name, category and average price (inner join on id).

    The commodity feed is one row per kind of good, so it is the small side of
    this join; the planner broadcasts it when its measured size allows.
    """
    commods = commodity_lookup(commodities).select(
        F.col("id").alias("commodity_id"), F.col("name").alias("commodity"), "category",
        "average_price")
    return listings.join(commods, "commodity_id")


def system_names(star_systems: DataFrame) -> DataFrame:
    return distinct_by_id(star_systems).select(F.col("id").alias("system_id"),
                                               F.col("name").alias("system_name"))


def explode_listings(stations: DataFrame) -> DataFrame:
    """One row per listing element of each distinct station; empty or null arrays give none."""
    return (distinct_by_id(stations)
            .select(F.col("id").alias("station_id"), F.col("name").alias("station"), "system_id",
                    F.explode("listings").alias("l"))
            .select("station_id", "station", "system_id",
                    F.col("l.id").alias("listing_id"),
                    F.col("l.commodity_id").alias("commodity_id"),
                    F.col("l.buy_price").alias("buy_price"),
                    F.col("l.sell_price").alias("sell_price"),
                    F.col("l.supply").alias("supply"),
                    F.col("l.demand").alias("demand"),
                    F.col("l.collected_at").alias("collected_at")))


def feed_listings(star_systems: DataFrame, stations: DataFrame, commodities: DataFrame) -> DataFrame:
    """Typed flat listings resolved to system and commodity names; unknown references left out."""
    located = explode_listings(stations).join(system_names(star_systems), "system_id")
    return (resolve_listing_commodity(located, commodities)
            .select("listing_id", "station_id", "station", "system_id", "system_name",
                    "commodity_id", "commodity", "category", "average_price",
                    "buy_price", "sell_price", "supply", "demand", "collected_at"))


def converted_systems(star_systems: DataFrame, stations: DataFrame) -> DataFrame:
    """The System table: distinct systems that have at least one station, size blank."""
    return (systems_with_stations(star_systems, stations)
            .select(F.col("id").alias("SystemId"), F.col("name").alias("SystemName"),
                    F.col("x").alias("SystemX"), F.col("y").alias("SystemY"),
                    F.col("z").alias("SystemZ"), F.lit(None).cast("string").alias("SystemSize")))


def feed_orphan_check(star_systems: DataFrame, stations: DataFrame, commodities: DataFrame) -> DataFrame:
    """Stations naming an unknown system and listings naming an unknown commodity."""
    known_systems = star_systems.select(F.col("id").alias("system_id"))
    bad_stations = (distinct_by_id(stations)
                    .join(known_systems, "system_id", "left_anti")
                    .select(F.col("id").alias("station_id"),
                            F.lit(None).cast("bigint").alias("listing_id"),
                            F.lit("system").alias("kind"),
                            F.col("system_id").alias("ref_id")))
    known_commodities = commodities.select(F.col("id").alias("commodity_id"))
    bad_listings = (explode_listings(stations)
                    .join(known_commodities, "commodity_id", "left_anti")
                    .select("station_id", "listing_id", F.lit("commodity").alias("kind"),
                            F.col("commodity_id").alias("ref_id")))
    return bad_stations.unionByName(bad_listings)


def listings_export_layout(resolved: DataFrame) -> DataFrame:
    """Resolved feed listings laid out as the 31 all-text SC columns, blanks as null."""
    cols = []
    for name in SC_COLUMNS:
        source = _FILLED_SC.get(name)
        value = F.col(source).cast("string") if source else F.lit(None).cast("string")
        cols.append(value.alias(name))
    return resolved.select(*cols)


def sc_rows_from_feeds(star_systems: DataFrame, stations: DataFrame, commodities: DataFrame) -> DataFrame:
    """The SC table written by the feed conversion (unknown references excluded)."""
    return listings_export_layout(feed_listings(star_systems, stations, commodities))


def duplicate_system_names(star_systems: DataFrame) -> DataFrame:
    """Exact names held by two or more distinct system ids, with those ids ascending."""
    return (distinct_by_id(star_systems)
            .groupBy("name")
            .agg(F.sort_array(F.collect_list("id")).alias("ids"), F.count("*").alias("copies"))
            .where(F.col("copies") >= 2))


def systems_from_feed(converted: DataFrame) -> DataFrame:
    """The route search's systems from the converted System table."""
    return converted.select(F.col("SystemName").alias("system_name"), F.col("SystemX").alias("x"),
                            F.col("SystemY").alias("y"), F.col("SystemZ").alias("z"))


def listings_from_feed(resolved: DataFrame) -> DataFrame:
    """The route search's listings from resolved feed listings.

    ``seq`` is the listing id; a null supply counts as no stock; a listing
    without a buy or sell price cannot be priced and is dropped.
    """
    return (resolved
            .where(F.col("buy_price").isNotNull() & F.col("sell_price").isNotNull())
            .select(F.col("listing_id").alias("seq"), "system_name", "station", "commodity",
                    "buy_price", "sell_price",
                    F.coalesce(F.col("supply"), F.lit(0)).cast("bigint").alias("stock")))
