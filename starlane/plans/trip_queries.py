"""Trip planning over the exported System and SC tables in a folder of Parquet files.

Like the other query modules, each function takes a session and the folder
and returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlane.operators import cargo, chains, choices, cuts, sellers
from starlane.operators.listings import latest_listing
from starlane.operators.ranking import rank_rows
from starlane.operators.systems import centre_of, exclude_blacklisted
from starlane.operators.trade import round_trips
from starlane.plans import routes
from starlane.plans.export_queries import (
    BLACKLIST,
    MAX_JUMP,
    best_routes_query,
    busiest_trading_system,
    export_listings,
    export_systems,
    search_scope,
)


def full_hold_routes_query(spark: SparkSession, folder: str, hold: int = 500, max_jump: float = MAX_JUMP,
                           blacklist: Iterable[str] = BLACKLIST) -> DataFrame:
    """Round trips ranked by what a hold of ``hold`` units earns, several commodities to a load."""
    scope = search_scope(spark, folder, max_jump, blacklist=blacklist)
    return routes.rank_routes(cargo.best_full_hold_routes(scope.pairs, scope.latest, hold))


def route_chains_along_path_query(spark: SparkSession, folder: str, current: str | None = None,
                                  target: str | None = None, max_jump: float = MAX_JUMP,
                                  blacklist: Iterable[str] = BLACKLIST) -> DataFrame:
    """The best trade on each jump of the richest shortest chain between two systems.

    By default from the busiest trading system to the one farthest from it in
    jumps. An unknown or blacklisted name at either end is an error.
    """
    systems = exclude_blacklisted(export_systems(spark, folder), blacklist)
    current = current or busiest_trading_system(spark, folder, blacklist)
    for name in (current, target):
        if name is not None:
            centre_of(systems, name)
    return chains.route_chain(systems, latest_listing(export_listings(spark, folder)), current, target, max_jump)


def nearest_sellers_query(spark: SparkSession, folder: str, count: int = 3, blacklist: Iterable[str] = BLACKLIST) -> DataFrame:
    """For every trading system and commodity, the ``count`` nearest stations to buy it from."""
    scope = search_scope(spark, folder, blacklist=blacklist)
    return sellers.nearest_sellers(scope.systems, scope.latest, count)


def undominated_routes_query(spark: SparkSession, folder: str, max_jump: float = MAX_JUMP,
                             blacklist: Iterable[str] = BLACKLIST) -> DataFrame:
    """For every system, the round trips that no other beats on profit, distance and outlay at once."""
    scope = search_scope(spark, folder, max_jump, blacklist=blacklist)
    return choices.undominated_routes(round_trips(scope.pairs, scope.latest))


def fleet_routes_query(spark: SparkSession, folder: str, max_jump: float = MAX_JUMP,
                       blacklist: Iterable[str] = BLACKLIST) -> DataFrame:
    """The best routes for a fleet whose ships never buy from the same stock, one ship to each."""
    chosen = choices.fleet_routes(best_routes_query(spark, folder, max_jump, blacklist))
    return rank_rows(chosen, [F.asc("rank")], "ship").select(
        "ship", "rank", "system_a", "station_a", "commodity_a", "system_b", "station_b", "commodity_b", "profit")


def region_cut_systems_query(spark: SparkSession, folder: str, max_jump: float = MAX_JUMP,
                             blacklist: Iterable[str] = BLACKLIST) -> DataFrame:
    """Systems whose loss would split a jump region, and how much it would cut off."""
    return cuts.region_cut_systems(exclude_blacklisted(export_systems(spark, folder), blacklist), max_jump)
