"""The route search: the most profitable two-way trade of every system pair within one jump.

Steps, in order: drop blacklisted systems; when a current system is given,
keep the system copies inside the search radius around it; keep the latest
listing per station and commodity; keep systems that have a listing and the
listings of those systems; pair systems closer than the maximum jump; find the
best leg each way for every station pair; keep station pairs profitable both
ways; keep the best round trip per system pair; rank by profit.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlane.operators.listings import latest_listing, listings_in_scope
from starlane.operators.ranking import rank_rows, top_rows
from starlane.operators.spatial import system_pairs_within_jump
from starlane.operators.systems import (
    DEFAULT_BLACKLIST,
    exclude_blacklisted,
    restrict_to_radius,
    systems_with_listings,
)
from starlane.operators.trade import best_route_per_system_pair, round_trips
from starlane.schemas import ROUTE_COLUMNS

DEFAULT_MAX_JUMP = 30.0
DEFAULT_SEARCH_RADIUS = 100.0
DEFAULT_TOP = 50


def route_order():
    """Rank order of routes: profit descending, then system_a, then system_b."""
    return [F.desc("profit"), F.asc("system_a"), F.asc("system_b")]


@dataclass
class SearchScope:
    """The inputs the route search reads once the scope rules are applied."""

    systems: DataFrame   # distinct system copies with listings, inside the radius
    listings: DataFrame  # latest listings of those systems
    pairs: DataFrame     # system pairs within one jump
    latest: DataFrame    # latest listings of all systems


def search_scope(systems: DataFrame, listings: DataFrame, max_jump: float = DEFAULT_MAX_JUMP,
                 current_system: str | None = None, search_radius: float = DEFAULT_SEARCH_RADIUS,
                 blacklist: Iterable[str] = DEFAULT_BLACKLIST) -> SearchScope:
    """Apply blacklist, radius and listing checks and pair the remaining systems.

    ``systems`` has (system_name, x, y, z); ``listings`` the seven listing
    columns. The current system is looked up after the blacklist, so a
    blacklisted or unknown name raises ``UnknownSystemError``; it needs no
    listings itself.
    """
    kept = exclude_blacklisted(systems, blacklist)
    kept = restrict_to_radius(kept, current_system, search_radius)
    latest = latest_listing(listings)
    # The latest entries carry the same system names as all entries, so the
    # cheaper distinct names of all entries decide which systems trade.
    trading = systems_with_listings(kept, listings)
    scoped = listings_in_scope(latest, trading)
    pairs = system_pairs_within_jump(trading, max_jump)
    return SearchScope(trading, scoped, pairs, latest)


def routes_of_scope(scope: SearchScope) -> DataFrame:
    """Unranked best route per system pair of a scope.

    The pairs already limit the listings to systems in scope, so the joins
    start from all latest listings; a semi-join before them would keep Spark
    from splitting a hub system's listings.
    """
    return best_route_per_system_pair(round_trips(scope.pairs, scope.latest)).select(*ROUTE_COLUMNS)


def unranked_routes(systems: DataFrame, listings: DataFrame, max_jump: float = DEFAULT_MAX_JUMP,
                    current_system: str | None = None, search_radius: float = DEFAULT_SEARCH_RADIUS,
                    blacklist: Iterable[str] = DEFAULT_BLACKLIST) -> DataFrame:
    """The best route of every system pair, without a rank column."""
    return routes_of_scope(search_scope(systems, listings, max_jump, current_system,
                                        search_radius, blacklist))


def rank_routes(routes: DataFrame) -> DataFrame:
    """Rank routes 1.. by profit descending, then system_a, then system_b."""
    return rank_rows(routes, route_order())


def best_routes(systems: DataFrame, listings: DataFrame, max_jump: float = DEFAULT_MAX_JUMP,
                current_system: str | None = None, search_radius: float = DEFAULT_SEARCH_RADIUS,
                blacklist: Iterable[str] = DEFAULT_BLACKLIST) -> DataFrame:
    """Ranked best routes; with ``current_system``, only systems inside ``search_radius`` of it."""
    return rank_routes(unranked_routes(systems, listings, max_jump, current_system,
                                       search_radius, blacklist))


def top_routes(routes: DataFrame, n: int = DEFAULT_TOP) -> DataFrame:
    """The ``n`` best routes of an unranked route table, ranked 1..n."""
    return top_rows(routes.select(*ROUTE_COLUMNS), route_order(), n)


def route_records(ranked: DataFrame) -> DataFrame:
    """Ranked routes as nested trade records: what to buy at each end and sell at the other."""
    def end(side: str):
        return F.struct(
            F.col(f"system_{side}").alias("System"),
            F.col(f"station_{side}").alias("Station"),
            F.struct(
                F.col(f"profit_{side}").alias("Profit"),
                F.col(f"buy_price_{side}").alias("BuyPrice"),
                F.col(f"commodity_{side}").alias("Commodity"),
            ).alias("Trade"),
        )
    return ranked.select(
        "rank",
        F.col("distance").alias("Distance"),
        F.array(end("a"), end("b")).alias("Trade"),
        F.col("profit").alias("Profit"),
    )


def routes_from_records(records: DataFrame) -> DataFrame:
    """The ranked routes behind nested trade records, one flat row each."""
    def end(side: str, at: int):
        stop = F.col("Trade")[at]
        return [stop["System"].alias(f"system_{side}"), stop["Station"].alias(f"station_{side}"),
                stop["Trade"]["Commodity"].alias(f"commodity_{side}"),
                stop["Trade"]["BuyPrice"].alias(f"buy_price_{side}"), stop["Trade"]["Profit"].alias(f"profit_{side}")]
    return records.select("rank", *end("a", 0), *end("b", 1), F.col("Distance").alias("distance"),
                          F.col("Profit").alias("profit")).select("rank", *ROUTE_COLUMNS)
