"""The route-search jobs equal their brute-force reference SQL on the small tables."""

from __future__ import annotations

import pytest

from starlane.plans import export_queries as q
from starlane.plans import route_search_sql as sql
from tests.oracle import assert_same_rows, rows_of_spark, rows_of_sql

CASES = {
    "truncate_stock": (q.truncate_stock_query, sql.TRUNCATE_STOCK_SQL),
    "distinct_system_keys": (q.distinct_system_keys_query, sql.DISTINCT_SYSTEM_KEYS_SQL),
    "distance_3d": (q.distance_3d_query, sql.DISTANCE_3D_SQL),
    "unordered_system_pairs": (q.unordered_system_pairs_query, sql.UNORDERED_SYSTEM_PAIRS_SQL),
    "pair_token": (q.pair_token_query, sql.PAIR_TOKEN_SQL),
    "leg_profit": (q.leg_profit_query, sql.LEG_PROFIT_SQL),
    "profitable_legs": (q.profitable_legs_query, sql.PROFITABLE_LEGS_SQL),
    "round_trip_profit": (q.round_trip_profit_query, sql.ROUND_TRIP_PROFIT_SQL),
    "best_route_per_system_pair": (q.best_route_per_system_pair_query,
                                   sql.BEST_ROUTE_PER_SYSTEM_PAIR_SQL),
    "rank_routes": (q.rank_routes_query, sql.RANK_ROUTES_SQL),
    "validate_system_rows": (q.validate_system_rows_query, sql.VALIDATE_SYSTEM_ROWS_SQL),
    "validate_market_rows": (q.validate_market_rows_query, sql.VALIDATE_MARKET_ROWS_SQL),
    "typed_systems": (q.typed_systems_query, sql.TYPED_SYSTEMS_SQL),
    "typed_listings": (q.typed_listings_query, sql.TYPED_LISTINGS_SQL),
    "latest_listing": (q.latest_listing_query, sql.LATEST_LISTING_SQL),
    "purchasable_listings": (q.purchasable_listings_query, sql.PURCHASABLE_LISTINGS_SQL),
    "exclude_blacklisted": (q.exclude_blacklisted_query, sql.EXCLUDE_BLACKLISTED_SQL),
    "systems_with_listings": (q.systems_with_listings_query, sql.SYSTEMS_WITH_LISTINGS_SQL),
    "listings_in_scope": (q.listings_in_scope_query, sql.LISTINGS_IN_SCOPE_SQL),
    "lookup_system": (q.lookup_system_query, sql.LOOKUP_SYSTEM_SQL),
    "systems_within_radius": (q.systems_within_radius_query, sql.SYSTEMS_WITHIN_RADIUS_SQL),
    "system_pairs_within_jump": (q.system_pairs_within_jump_query, sql.SYSTEM_PAIRS_WITHIN_JUMP_SQL),
    "station_pairs": (q.station_pairs_query, sql.STATION_PAIRS_SQL),
    "common_commodities": (q.common_commodities_query, sql.COMMON_COMMODITIES_SQL),
    "trade_legs": (q.trade_legs_query, sql.TRADE_LEGS_SQL),
    "best_commodity_per_leg": (q.best_commodity_per_leg_query, sql.BEST_COMMODITY_PER_LEG_SQL),
    "round_trips": (q.round_trips_query, sql.ROUND_TRIPS_SQL),
    "best_routes": (q.best_routes_query, sql.BEST_ROUTES_SQL),
    "best_routes_near": (q.best_routes_near_query, sql.BEST_ROUTES_NEAR_SQL),
    "top_routes": (q.top_routes_query, sql.TOP_ROUTES_SQL),
    "nest_markets": (q.nest_markets_query, sql.NEST_MARKETS_SQL),
    "attach_markets": (q.attach_markets_query, sql.ATTACH_MARKETS_SQL),
    "route_records": (q.route_records_query, sql.ROUTE_RECORDS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    job, statement = CASES[name]
    assert_same_rows(rows_of_spark(job(spark, sf001)), rows_of_sql(sf001, statement))


@pytest.mark.parametrize("name", ["best_routes", "best_routes_near", "trade_legs"])
def test_matches_reference_sql_larger(spark, sf01, name):
    job, statement = CASES[name]
    assert_same_rows(rows_of_spark(job(spark, sf01)), rows_of_sql(sf01, statement))
