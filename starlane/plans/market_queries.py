"""Feed, price-message and market-analysis jobs over a folder of Parquet tables.

Each function takes a session and the folder and returns a DataFrame; the
parameters default to the values the reports are designed around.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from starlane.operators import compare, feeds, forecast, history, loops, models, route_views, summaries, updates
from starlane.operators.listings import latest_listing
from starlane.operators.spatial import system_neighbour_counts
from starlane.operators.systems import exclude_blacklisted
from starlane.operators.trade import trade_legs
from starlane.operators.validate import split_market_rows
from starlane.plans import jobs
from starlane.plans import routes as route_plan
from starlane.plans.export_queries import (
    BLACKLIST,
    MAX_JUMP,
    export_listings,
    export_systems,
    search_scope,
)
from starlane.session import scratch_folder
from starlane.sources import tables
from starlane.sources.sinks import write_quarantine

JUMP_RANGES = (5.0, 10.0, 15.0, 20.0, 25.0, 30.0, 40.0)
NEAR_RADIUS = 50.0


def _feeds(spark: SparkSession, folder: str):
    return (tables.star_systems(spark, folder), tables.stations(spark, folder),
            tables.commodities(spark, folder))


# Feeds

def commodity_lookup_query(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.commodity_lookup(tables.commodities(spark, folder))


def commodity_category_query(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.commodity_category(tables.commodities(spark, folder))


def lookup_by_id_query(spark: SparkSession, folder: str) -> DataFrame:
    """One station record per id, the most recently updated copy winning."""
    return feeds.lookup_by_id(tables.stations(spark, folder), "id", latest="updated_at")


def systems_with_stations_query(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.systems_with_stations(tables.star_systems(spark, folder),
                                       tables.stations(spark, folder))


def resolve_station_system_query(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.resolve_station_system(tables.stations(spark, folder),
                                        tables.star_systems(spark, folder))


def explode_listings_query(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.explode_listings(tables.stations(spark, folder))


def resolve_listing_commodity_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's listings with their commodity's name, category and average price."""
    return feeds.resolve_listing_commodity(feeds.explode_listings(tables.stations(spark, folder)),
                                           tables.commodities(spark, folder))


def listings_export_layout_query(spark: SparkSession, folder: str) -> DataFrame:
    """Resolved feed listings in the 31 all-text SC columns (unknown references left out)."""
    return feeds.sc_rows_from_feeds(*_feeds(spark, folder))


def feed_listings_query(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.feed_listings(*_feeds(spark, folder))


def converted_systems_query(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.converted_systems(tables.star_systems(spark, folder), tables.stations(spark, folder))


def feed_orphan_check_query(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.feed_orphan_check(*_feeds(spark, folder))


def convert_feeds_query(spark: SparkSession, folder: str) -> DataFrame:
    """The SC rows of the feed conversion; fails when a reference is unknown."""
    star_systems, stations, commodities = _feeds(spark, folder)
    jobs.check_feed_references(star_systems, stations, commodities)
    return feeds.sc_rows_from_feeds(star_systems, stations, commodities)


def duplicate_system_names_query(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.duplicate_system_names(tables.star_systems(spark, folder))


def best_routes_from_feeds_query(spark: SparkSession, folder: str, max_jump: float = MAX_JUMP,
                                 blacklist: Iterable[str] = BLACKLIST) -> DataFrame:
    star_systems, stations, commodities = _feeds(spark, folder)
    jobs.check_feed_references(star_systems, stations, commodities)
    return jobs.best_routes_from_feeds(star_systems, stations, commodities, max_jump, blacklist)


def source_system_comparison_query(spark: SparkSession, folder: str) -> DataFrame:
    return compare.source_system_comparison(tables.star_systems(spark, folder),
                                            tables.system_rows(spark, folder))


def source_price_comparison_query(spark: SparkSession, folder: str) -> DataFrame:
    return compare.source_price_comparison(feeds.feed_listings(*_feeds(spark, folder)),
                                           latest_listing(export_listings(spark, folder)))


# Export quality and market summaries

def unknown_commodities_query(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.unknown_commodities(export_listings(spark, folder), tables.commod_rows(spark, folder))


def stale_listings_query(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    valid = split_market_rows(tables.market_rows(spark, folder))[0]
    return summaries.stale_listings(valid, days)


def price_outliers_query(spark: SparkSession, folder: str, factor: int = 3) -> DataFrame:
    return summaries.price_outliers(latest_listing(export_listings(spark, folder)),
                                    tables.commod_rows(spark, folder), factor)


def commodity_market_summary_query(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.commodity_market_summary(latest_listing(export_listings(spark, folder)))


def system_market_summary_query(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.system_market_summary(latest_listing(export_listings(spark, folder)))


def best_buy_sell_per_commodity_query(spark: SparkSession, folder: str,
                                      blacklist: Iterable[str] = BLACKLIST) -> DataFrame:
    return summaries.best_buy_sell_per_commodity(latest_listing(export_listings(spark, folder)),
                                                 blacklist)


def approx_distinct_commodities_per_system_query(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.approx_distinct_commodities_per_system(export_listings(spark, folder))


def approx_sell_price_quantiles_query(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.approx_sell_price_quantiles(latest_listing(export_listings(spark, folder)))


# Route views

def _routes(spark: SparkSession, folder: str, max_jump: float = MAX_JUMP) -> DataFrame:
    return route_plan.unranked_routes(export_systems(spark, folder), export_listings(spark, folder),
                                      max_jump)


def best_route_per_system_query(spark: SparkSession, folder: str, max_jump: float = MAX_JUMP) -> DataFrame:
    return route_views.best_route_per_system(_routes(spark, folder, max_jump))


def one_way_best_legs_query(spark: SparkSession, folder: str, max_jump: float = MAX_JUMP) -> DataFrame:
    scope = search_scope(spark, folder, max_jump)
    return route_views.one_way_best_legs(trade_legs(scope.pairs, scope.latest))


def best_leg_per_commodity_query(spark: SparkSession, folder: str, max_jump: float = MAX_JUMP) -> DataFrame:
    scope = search_scope(spark, folder, max_jump)
    return route_views.best_leg_per_commodity(trade_legs(scope.pairs, scope.latest))


def routes_by_max_jump_query(spark: SparkSession, folder: str,
                             jumps: Iterable[float] = JUMP_RANGES) -> DataFrame:
    jumps = list(jumps)
    return route_views.routes_by_max_jump(_routes(spark, folder, max(jumps)), jumps)


def route_profit_by_distance_query(spark: SparkSession, folder: str, band: float = 5.0) -> DataFrame:
    return route_views.route_profit_by_distance(_routes(spark, folder), band)


def system_neighbour_counts_query(spark: SparkSession, folder: str, max_jump: float = MAX_JUMP) -> DataFrame:
    return system_neighbour_counts(exclude_blacklisted(export_systems(spark, folder), BLACKLIST),
                                   max_jump)


def best_route_near_each_system_query(spark: SparkSession, folder: str, radius: float = NEAR_RADIUS,
                                      max_jump: float = MAX_JUMP) -> DataFrame:
    scope = search_scope(spark, folder, max_jump)
    ranked = route_plan.rank_routes(route_plan.routes_of_scope(scope))
    return route_views.best_route_near_each_system(ranked, scope.systems, radius)


# Price messages

def dedupe_price_updates_query(spark: SparkSession, folder: str) -> DataFrame:
    return updates.dedupe_price_updates(tables.price_updates(spark, folder))


def unknown_update_keys_query(spark: SparkSession, folder: str) -> DataFrame:
    """Messages naming an unknown station or commodity, set aside whole in a quarantine folder."""
    quarantine = scratch_folder(spark, "unknown-update-keys")
    write_quarantine(updates.unknown_update_key_rows(
        tables.price_updates(spark, folder), tables.stations(spark, folder), tables.commodities(spark, folder)), quarantine)
    return spark.read.parquet(quarantine).select("update_id", "station_id", "commodity_id", "reason")


def late_price_updates_query(spark: SparkSession, folder: str) -> DataFrame:
    return updates.late_price_updates(tables.price_updates(spark, folder))


def price_change_log_query(spark: SparkSession, folder: str) -> DataFrame:
    return updates.price_change_log(tables.price_updates(spark, folder))


def daily_commodity_prices_query(spark: SparkSession, folder: str) -> DataFrame:
    return updates.daily_commodity_prices(tables.price_updates(spark, folder),
                                          tables.commodities(spark, folder))


def approx_distinct_stations_per_day_query(spark: SparkSession, folder: str) -> DataFrame:
    return updates.approx_distinct_stations_per_day(tables.price_updates(spark, folder))


def approx_top_update_commodities_query(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return updates.top_update_commodities(tables.price_updates(spark, folder), k)


def stations_without_updates_query(spark: SparkSession, folder: str) -> DataFrame:
    return updates.stations_without_updates(tables.stations(spark, folder),
                                            tables.price_updates(spark, folder))


def feed_entries(spark: SparkSession, folder: str) -> DataFrame:
    """The feed's listings as market entries."""
    return updates.snapshot_entries(feeds.feed_listings(*_feeds(spark, folder)))


def message_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated price messages with known station and commodity as market entries."""
    return updates.update_entries(updates.known_update_keys(
        updates.dedupe_price_updates(tables.price_updates(spark, folder)),
        tables.stations(spark, folder), tables.commodities(spark, folder)))


def merge_price_updates_query(spark: SparkSession, folder: str) -> DataFrame:
    """The feed market stored as a table, with the price messages merged into it."""
    market = scratch_folder(spark, "stored-market")
    for entries in (feed_entries(spark, folder), message_entries(spark, folder)):
        updates.merge_into_market(market, entries)
    return updates.read_market(spark, market)


def price_history_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every price that a listing has had and when it held: the feed's prices, then all messages merged in."""
    stored = scratch_folder(spark, "price-history")
    for entries in (feed_entries(spark, folder), message_entries(spark, folder)):
        history.merge_history(spark, stored, entries)
    return history.read_history(spark, stored)


def sell_price_forecast_query(spark: SparkSession, folder: str, days: int = 3) -> DataFrame:
    """What each message of the last ``days`` would report, forecast from what was known before them."""
    return forecast.forecast_sell_prices(updates.dedupe_price_updates(tables.price_updates(spark, folder)),
                                         feeds.feed_listings(*_feeds(spark, folder)), days)


# Models and loops

def sell_price_model_query(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted sell prices of the held-out listings from a per-commodity model."""
    return models.sell_price_model(latest_listing(export_listings(spark, folder)))


def price_anomaly_model_query(spark: SparkSession, folder: str) -> DataFrame:
    """Listing and message sell prices far from normal for their commodity."""
    return models.price_anomalies(latest_listing(export_listings(spark, folder)),
                                  tables.price_updates(spark, folder))


def multi_hop_trade_loop_query(spark: SparkSession, folder: str, max_jump: float = MAX_JUMP) -> DataFrame:
    """Per station, the best loop through two other stations within one jump of each other."""
    scope = search_scope(spark, folder, max_jump)
    return loops.best_three_stop_loops(loops.directed_best_legs(scope.pairs, scope.latest))
