"""Route-search jobs over the exported System and SC tables in a folder of Parquet files.

Each function takes a session and the folder and returns a DataFrame; the
parameters default to the route search's own defaults.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlane.functions.columns import distance_3d, is_finite, truncate_stock
from starlane.operators import validate
from starlane.operators.listings import (
    latest_listing,
    listings_from_export,
    purchasable_listings,
)
from starlane.operators.markets import attach_markets, nest_markets
from starlane.operators.spatial import (
    ordered_system_pairs,
    system_pairs_within_jump,
    unordered_system_pairs,
    with_pair_token,
)
from starlane.operators.systems import (
    DEFAULT_BLACKLIST,
    distinct_system_keys,
    exclude_blacklisted,
    lookup_system,
    centre_of,
    systems_from_export,
    systems_with_listings,
    systems_within_radius,
)
from starlane.operators.trade import (
    best_commodity_per_leg,
    candidate_legs,
    common_commodities,
    profitable_legs,
    round_trips,
    station_pairs,
    trade_legs,
)
from starlane.plans import routes as route_plan
from starlane.sources import tables

BLACKLIST = DEFAULT_BLACKLIST
MAX_JUMP = route_plan.DEFAULT_MAX_JUMP
SEARCH_RADIUS = route_plan.DEFAULT_SEARCH_RADIUS
# Stands for the busiest trading system; a null or empty name means no current system.
BUSIEST = "(busiest trading system)"


def export_systems(spark: SparkSession, folder: str) -> DataFrame:
    return systems_from_export(tables.system_rows(spark, folder))


def export_listings(spark: SparkSession, folder: str) -> DataFrame:
    return listings_from_export(tables.market_rows(spark, folder))


def busiest_trading_system(spark: SparkSession, folder: str,
                           blacklist: Iterable[str] = BLACKLIST) -> str:
    """A default current system: the trading system with the most latest listings, ties to the smaller name.

    A system's latest listings are one per distinct (station, commodity) of
    its valid entries, so they are counted as distinct keys, without building
    the latest listings themselves; the count is a two-level aggregate that
    combines map-side. Only names of non-blacklisted systems count.
    """
    systems = exclude_blacklisted(export_systems(spark, folder), blacklist)
    counts = (export_listings(spark, folder)
              .groupBy("system_name")
              .agg(F.count_distinct(F.struct("station", "commodity")).alias("count"))
              .join(systems.select("system_name"), "system_name", "left_semi"))
    row = counts.orderBy(F.desc("count"), F.asc("system_name")).select("system_name").first()
    if row is None:
        raise ValueError("no trading system in the tables")
    return row["system_name"]


def search_scope(spark: SparkSession, folder: str, max_jump: float = MAX_JUMP,
                 current_system: str | None = None, search_radius: float = SEARCH_RADIUS,
                 blacklist: Iterable[str] = BLACKLIST) -> route_plan.SearchScope:
    return route_plan.search_scope(export_systems(spark, folder), export_listings(spark, folder),
                                   max_jump, current_system, search_radius, blacklist)


# Validation and typing

def validate_system_rows_query(spark: SparkSession, folder: str) -> DataFrame:
    return validate.validate_system_rows(tables.system_rows(spark, folder))


def validate_market_rows_query(spark: SparkSession, folder: str) -> DataFrame:
    return validate.validate_market_rows(tables.market_rows(spark, folder))


def typed_systems_query(spark: SparkSession, folder: str) -> DataFrame:
    return export_systems(spark, folder)


def typed_listings_query(spark: SparkSession, folder: str) -> DataFrame:
    return export_listings(spark, folder)


def latest_listing_query(spark: SparkSession, folder: str) -> DataFrame:
    return latest_listing(export_listings(spark, folder))


def purchasable_listings_query(spark: SparkSession, folder: str) -> DataFrame:
    return purchasable_listings(latest_listing(export_listings(spark, folder)))


def truncate_stock_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each SC row's stock text next to its whole-number stock, truncated toward zero."""
    rows = validate.split_market_rows(tables.market_rows(spark, folder))[0]
    return rows.select("SCId", "SCStationStock", truncate_stock("SCStationStock").alias("stock"))


# Systems

def exclude_blacklisted_query(spark: SparkSession, folder: str,
                              blacklist: Iterable[str] = BLACKLIST) -> DataFrame:
    return exclude_blacklisted(export_systems(spark, folder), blacklist)


def lookup_system_query(spark: SparkSession, folder: str, name: str | None = None,
                        blacklist: Iterable[str] = BLACKLIST) -> DataFrame:
    """The current system's row; by default the busiest trading system."""
    name = name or busiest_trading_system(spark, folder, blacklist)
    systems = exclude_blacklisted(export_systems(spark, folder), blacklist)
    centre_of(systems, name)
    return lookup_system(systems, name)


def systems_within_radius_query(spark: SparkSession, folder: str, current: str | None = BUSIEST,
                                radius: float = SEARCH_RADIUS,
                                blacklist: Iterable[str] = BLACKLIST) -> DataFrame:
    if current == BUSIEST:
        current = busiest_trading_system(spark, folder, blacklist)
    systems = exclude_blacklisted(export_systems(spark, folder), blacklist)
    return systems_within_radius(systems, current, radius)


def distance_3d_query(spark: SparkSession, folder: str, current: str | None = None,
                      blacklist: Iterable[str] = BLACKLIST) -> DataFrame:
    """Every distinct finite system copy with its straight-line distance to the current system.

    The current system defaults to the busiest trading system; its coordinates
    enter the plan as literals, so this is a single map over the systems.
    """
    current = current or busiest_trading_system(spark, folder, blacklist)
    systems = exclude_blacklisted(export_systems(spark, folder), blacklist)
    cx, cy, cz = centre_of(systems, current)
    return (systems.where(is_finite("x", "y", "z")).select("system_name", "x", "y", "z").distinct()
            .withColumn("distance", distance_3d("x", "y", "z", F.lit(cx), F.lit(cy), F.lit(cz))))


def distinct_system_keys_query(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct system names of the valid System rows."""
    return distinct_system_keys(export_systems(spark, folder))


def systems_with_listings_query(spark: SparkSession, folder: str,
                                blacklist: Iterable[str] = BLACKLIST) -> DataFrame:
    systems = exclude_blacklisted(export_systems(spark, folder), blacklist)
    return systems_with_listings(systems, export_listings(spark, folder))


def listings_in_scope_query(spark: SparkSession, folder: str,
                            blacklist: Iterable[str] = BLACKLIST) -> DataFrame:
    return search_scope(spark, folder, blacklist=blacklist).listings


def system_pairs_within_jump_query(spark: SparkSession, folder: str,
                                   max_jump: float = MAX_JUMP) -> DataFrame:
    scope = search_scope(spark, folder, max_jump)
    return with_pair_token(system_pairs_within_jump(scope.systems, max_jump))


def unordered_system_pairs_query(spark: SparkSession, folder: str,
                                 max_jump: float = MAX_JUMP) -> DataFrame:
    """Both orders of every near pair of trading-system copies, reduced to one row per pair."""
    scope = search_scope(spark, folder, max_jump)
    return unordered_system_pairs(ordered_system_pairs(scope.systems, max_jump))


def pair_token_query(spark: SparkSession, folder: str, max_jump: float = MAX_JUMP) -> DataFrame:
    """Each system pair within one jump with its order-independent label."""
    scope = search_scope(spark, folder, max_jump)
    return with_pair_token(scope.pairs).select("system_a", "system_b", "pair_token")


# Station pairs and trades

def station_pairs_query(spark: SparkSession, folder: str, max_jump: float = MAX_JUMP) -> DataFrame:
    scope = search_scope(spark, folder, max_jump)
    return station_pairs(scope.pairs, scope.latest)


def common_commodities_query(spark: SparkSession, folder: str, max_jump: float = MAX_JUMP) -> DataFrame:
    scope = search_scope(spark, folder, max_jump)
    return common_commodities(scope.pairs, scope.latest)


def trade_legs_query(spark: SparkSession, folder: str, max_jump: float = MAX_JUMP) -> DataFrame:
    scope = search_scope(spark, folder, max_jump)
    return trade_legs(scope.pairs, scope.latest)


def leg_profit_query(spark: SparkSession, folder: str, max_jump: float = MAX_JUMP) -> DataFrame:
    """Every one-way leg from a purchasable listing to a station listing the same commodity,
    with its profit per unit, gainful or not."""
    scope = search_scope(spark, folder, max_jump)
    return candidate_legs(scope.pairs, scope.latest)


def profitable_legs_query(spark: SparkSession, folder: str, max_jump: float = MAX_JUMP) -> DataFrame:
    """The legs of ``leg_profit_query`` that gain money."""
    scope = search_scope(spark, folder, max_jump)
    return profitable_legs(candidate_legs(scope.pairs, scope.latest))


def best_commodity_per_leg_query(spark: SparkSession, folder: str,
                                 max_jump: float = MAX_JUMP) -> DataFrame:
    scope = search_scope(spark, folder, max_jump)
    return best_commodity_per_leg(scope.pairs, scope.latest)


def round_trips_query(spark: SparkSession, folder: str, max_jump: float = MAX_JUMP) -> DataFrame:
    scope = search_scope(spark, folder, max_jump)
    return round_trips(scope.pairs, scope.latest)


def round_trip_profit_query(spark: SparkSession, folder: str,
                            max_jump: float = MAX_JUMP) -> DataFrame:
    """Per round trip, the profit of each direction and their sum."""
    scope = search_scope(spark, folder, max_jump)
    return round_trips(scope.pairs, scope.latest).select(
        "system_a", "system_b", "station_a", "station_b", "profit_a", "profit_b", "profit")


def best_route_per_system_pair_query(spark: SparkSession, folder: str,
                                     max_jump: float = MAX_JUMP) -> DataFrame:
    """The best round trip of every system pair within one jump, before ranking."""
    return route_plan.unranked_routes(export_systems(spark, folder), export_listings(spark, folder),
                                      max_jump)


def rank_routes_query(spark: SparkSession, folder: str, max_jump: float = MAX_JUMP) -> DataFrame:
    """The best routes numbered 1.. in profit order, names breaking ties."""
    return route_plan.rank_routes(best_route_per_system_pair_query(spark, folder, max_jump))


def nest_markets_query(spark: SparkSession, folder: str) -> DataFrame:
    return nest_markets(search_scope(spark, folder).listings)


def attach_markets_query(spark: SparkSession, folder: str, max_jump: float = MAX_JUMP) -> DataFrame:
    scope = search_scope(spark, folder, max_jump)
    return attach_markets(scope.pairs, nest_markets(scope.listings))


# Ranked routes

def best_routes_query(spark: SparkSession, folder: str, max_jump: float = MAX_JUMP,
                      blacklist: Iterable[str] = BLACKLIST) -> DataFrame:
    return route_plan.best_routes(export_systems(spark, folder), export_listings(spark, folder),
                                  max_jump, None, SEARCH_RADIUS, blacklist)


def best_routes_near_query(spark: SparkSession, folder: str, current: str | None = BUSIEST,
                           radius: float = SEARCH_RADIUS, max_jump: float = MAX_JUMP,
                           blacklist: Iterable[str] = BLACKLIST) -> DataFrame:
    """Routes around a current system; by default the busiest trading system."""
    if current == BUSIEST:
        current = busiest_trading_system(spark, folder, blacklist)
    return route_plan.best_routes(export_systems(spark, folder), export_listings(spark, folder),
                                  max_jump, current, radius, blacklist)


def top_routes_query(spark: SparkSession, folder: str, n: int = route_plan.DEFAULT_TOP,
                     max_jump: float = MAX_JUMP) -> DataFrame:
    routes = route_plan.unranked_routes(export_systems(spark, folder), export_listings(spark, folder),
                                        max_jump)
    return route_plan.top_routes(routes, n)


def route_records_query(spark: SparkSession, folder: str, max_jump: float = MAX_JUMP) -> DataFrame:
    return route_plan.route_records(best_routes_query(spark, folder, max_jump))
