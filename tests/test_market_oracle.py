"""Feed, price-message and market-analysis jobs equal their reference SQL."""

from __future__ import annotations

import pytest

from starlane.plans import market_queries as q
from starlane.plans import market_queries_sql as sql
from tests.oracle import assert_same_rows, rows_of_spark, rows_of_sql

CASES = {
    "commodity_category": (q.commodity_category_query, sql.COMMODITY_CATEGORY_SQL),
    "lookup_by_id": (q.lookup_by_id_query, sql.LOOKUP_BY_ID_SQL),
    "systems_with_stations": (q.systems_with_stations_query, sql.SYSTEMS_WITH_STATIONS_SQL),
    "resolve_station_system": (q.resolve_station_system_query, sql.RESOLVE_STATION_SYSTEM_SQL),
    "explode_listings": (q.explode_listings_query, sql.EXPLODE_LISTINGS_SQL),
    "resolve_listing_commodity": (q.resolve_listing_commodity_query,
                                  sql.RESOLVE_LISTING_COMMODITY_SQL),
    "listings_export_layout": (q.listings_export_layout_query, sql.LISTINGS_EXPORT_LAYOUT_SQL),
    "commodity_lookup": (q.commodity_lookup_query, sql.COMMODITY_LOOKUP_SQL),
    "feed_listings": (q.feed_listings_query, sql.FEED_LISTINGS_SQL),
    "converted_systems": (q.converted_systems_query, sql.CONVERTED_SYSTEMS_SQL),
    "feed_orphan_check": (q.feed_orphan_check_query, sql.FEED_ORPHAN_CHECK_SQL),
    "convert_feeds": (q.convert_feeds_query, sql.CONVERT_FEEDS_SQL),
    "duplicate_system_names": (q.duplicate_system_names_query, sql.DUPLICATE_SYSTEM_NAMES_SQL),
    "best_routes_from_feeds": (q.best_routes_from_feeds_query, sql.BEST_ROUTES_FROM_FEEDS_SQL),
    "source_system_comparison": (q.source_system_comparison_query, sql.SOURCE_SYSTEM_COMPARISON_SQL),
    "source_price_comparison": (q.source_price_comparison_query, sql.SOURCE_PRICE_COMPARISON_SQL),
    "unknown_commodities": (q.unknown_commodities_query, sql.UNKNOWN_COMMODITIES_SQL),
    "stale_listings": (q.stale_listings_query, sql.STALE_LISTINGS_SQL),
    "price_outliers": (q.price_outliers_query, sql.PRICE_OUTLIERS_SQL),
    "commodity_market_summary": (q.commodity_market_summary_query, sql.COMMODITY_MARKET_SUMMARY_SQL),
    "system_market_summary": (q.system_market_summary_query, sql.SYSTEM_MARKET_SUMMARY_SQL),
    "best_buy_sell_per_commodity": (q.best_buy_sell_per_commodity_query,
                                    sql.BEST_BUY_SELL_PER_COMMODITY_SQL),
    "best_route_per_system": (q.best_route_per_system_query, sql.BEST_ROUTE_PER_SYSTEM_SQL),
    "one_way_best_legs": (q.one_way_best_legs_query, sql.ONE_WAY_BEST_LEGS_SQL),
    "best_leg_per_commodity": (q.best_leg_per_commodity_query, sql.BEST_LEG_PER_COMMODITY_SQL),
    "routes_by_max_jump": (q.routes_by_max_jump_query, sql.ROUTES_BY_MAX_JUMP_SQL),
    "route_profit_by_distance": (q.route_profit_by_distance_query, sql.ROUTE_PROFIT_BY_DISTANCE_SQL),
    "system_neighbour_counts": (q.system_neighbour_counts_query, sql.SYSTEM_NEIGHBOUR_COUNTS_SQL),
    "best_route_near_each_system": (q.best_route_near_each_system_query,
                                    sql.BEST_ROUTE_NEAR_EACH_SYSTEM_SQL),
    "dedupe_price_updates": (q.dedupe_price_updates_query, sql.DEDUPE_PRICE_UPDATES_SQL),
    "unknown_update_keys": (q.unknown_update_keys_query, sql.UNKNOWN_UPDATE_KEYS_SQL),
    "late_price_updates": (q.late_price_updates_query, sql.LATE_PRICE_UPDATES_SQL),
    "price_change_log": (q.price_change_log_query, sql.PRICE_CHANGE_LOG_SQL),
    "daily_commodity_prices": (q.daily_commodity_prices_query, sql.DAILY_COMMODITY_PRICES_SQL),
    "approx_top_update_commodities": (q.approx_top_update_commodities_query,
                                      sql.APPROX_TOP_UPDATE_COMMODITIES_SQL),
    "stations_without_updates": (q.stations_without_updates_query, sql.STATIONS_WITHOUT_UPDATES_SQL),
    "merge_price_updates": (q.merge_price_updates_query, sql.MERGE_PRICE_UPDATES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    job, statement = CASES[name]
    assert_same_rows(rows_of_spark(job(spark, sf001)), rows_of_sql(sf001, statement))


@pytest.mark.parametrize("name", ["best_routes_from_feeds", "merge_price_updates",
                                  "best_route_near_each_system", "routes_by_max_jump"])
def test_matches_reference_sql_larger(spark, sf01, name):
    job, statement = CASES[name]
    assert_same_rows(rows_of_spark(job(spark, sf01)), rows_of_sql(sf01, statement))
