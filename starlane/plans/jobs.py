"""End-to-end jobs with file inputs and outputs.

``convert_feeds_job`` turns the three JSON feeds into the System and SC CSV
exports. ``route_search_job`` reads those exports, sets malformed rows aside
in a quarantine folder, and writes the ranked routes as JSON Lines.
``routes_from_feeds_job`` runs the search straight from the feeds.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starlane.operators import feeds
from starlane.operators.listings import typed_listings
from starlane.operators.systems import DEFAULT_BLACKLIST, centre_of, exclude_blacklisted, typed_systems
from starlane.operators.validate import split_market_rows, split_system_rows
from starlane.plans import routes as route_plan
from starlane.sources import export_files, feed_files, sinks


class OrphanReferenceError(ValueError):
    """A station names an unknown system, or a listing an unknown commodity."""


def check_feed_references(star_systems: DataFrame, stations: DataFrame, commodities: DataFrame,
                          sample: int = 20) -> None:
    """Raise ``OrphanReferenceError`` with a sample of bad references when any exist."""
    orphans = feeds.feed_orphan_check(star_systems, stations, commodities)
    found = orphans.limit(sample).collect()
    if found:
        shown = ", ".join(f"{r['kind']} {r['ref_id']} (station {r['station_id']})" for r in found)
        raise OrphanReferenceError(f"unknown references in the feeds: {shown}")


def convert_feeds(star_systems: DataFrame, stations: DataFrame, commodities: DataFrame,
                  system_out: str, sc_out: str) -> None:
    """Write the System and SC exports of the feeds; fails before writing on unknown references."""
    check_feed_references(star_systems, stations, commodities)
    export_files.sink_systems_csv(feeds.converted_systems(star_systems, stations), system_out)
    export_files.sink_listings_csv(feeds.sc_rows_from_feeds(star_systems, stations, commodities),
                                   sc_out)


def convert_feeds_job(spark: SparkSession, systems_json: str, stations_json: str,
                      commodities_json: str, system_out: str, sc_out: str,
                      whole_file: bool = True) -> None:
    """JSON feeds in, System and SC CSV exports out."""
    convert_feeds(feed_files.scan_systems_json(spark, systems_json, whole_file),
                  feed_files.scan_stations_json(spark, stations_json, whole_file),
                  feed_files.scan_commodities_json(spark, commodities_json, whole_file),
                  system_out, sc_out)


def feed_search_inputs(star_systems: DataFrame, stations: DataFrame,
                       commodities: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(systems, listings) of the route search taken straight from the feeds."""
    systems = feeds.systems_from_feed(feeds.converted_systems(star_systems, stations))
    listings = feeds.listings_from_feed(feeds.feed_listings(star_systems, stations, commodities))
    return systems, listings


def best_routes_from_feeds(star_systems: DataFrame, stations: DataFrame, commodities: DataFrame,
                           max_jump: float = route_plan.DEFAULT_MAX_JUMP,
                           blacklist: Iterable[str] = DEFAULT_BLACKLIST) -> DataFrame:
    """Ranked best routes computed from the three feeds."""
    systems, listings = feed_search_inputs(star_systems, stations, commodities)
    return route_plan.best_routes(systems, listings, max_jump, None,
                                  route_plan.DEFAULT_SEARCH_RADIUS, blacklist)


def _write_routes(ranked: DataFrame, path: str) -> DataFrame:
    """Publish ranked routes as nested trade records, one JSON line each in rank order; read back flat."""
    records = route_plan.route_records(ranked)
    sinks.sink_routes_json(records, path)
    return route_plan.routes_from_records(ranked.sparkSession.read.schema(records.schema).json(path))


def routes_from_feeds_job(spark: SparkSession, systems_json: str, stations_json: str,
                          commodities_json: str, routes_out: str,
                          max_jump: float = route_plan.DEFAULT_MAX_JUMP,
                          blacklist: Iterable[str] = DEFAULT_BLACKLIST,
                          whole_file: bool = True) -> DataFrame:
    """Feeds in, ranked routes out as JSON Lines; fails before writing on unknown references."""
    star_systems = feed_files.scan_systems_json(spark, systems_json, whole_file)
    stations = feed_files.scan_stations_json(spark, stations_json, whole_file)
    commodities = feed_files.scan_commodities_json(spark, commodities_json, whole_file)
    check_feed_references(star_systems, stations, commodities)
    ranked = best_routes_from_feeds(star_systems, stations, commodities, max_jump, blacklist)
    return _write_routes(ranked, routes_out)


@dataclass
class RouteSearchOutput:
    routes: DataFrame
    rejected_systems: DataFrame
    rejected_listings: DataFrame


def route_search_job(spark: SparkSession, system_csv: str, sc_csv: str, routes_out: str,
                     quarantine_out: str, system_header: str | None = None,
                     sc_header: str | None = None,
                     max_jump: float = route_plan.DEFAULT_MAX_JUMP,
                     current_system: str | None = None,
                     search_radius: float = route_plan.DEFAULT_SEARCH_RADIUS,
                     blacklist: Iterable[str] = DEFAULT_BLACKLIST) -> RouteSearchOutput:
    """System and SC exports in; quarantined rows and ranked routes (JSON Lines) out.

    An unknown or blacklisted current system fails the job before anything is
    written. Outputs replace earlier ones.
    """
    system_rows = export_files.scan_system_csv(spark, system_csv, system_header)
    market_rows = export_files.scan_sc_csv(spark, sc_csv, sc_header)
    valid_systems, bad_systems = split_system_rows(system_rows)
    valid_market, bad_market = split_market_rows(market_rows)
    systems = typed_systems(valid_systems)
    listings = typed_listings(valid_market)
    if current_system:
        centre_of(exclude_blacklisted(systems, blacklist), current_system)
    sinks.write_quarantine(bad_systems, f"{quarantine_out.rstrip('/')}/system_rows")
    sinks.write_quarantine(bad_market, f"{quarantine_out.rstrip('/')}/market_rows")
    ranked = route_plan.best_routes(systems, listings, max_jump, current_system, search_radius,
                                    blacklist)
    return RouteSearchOutput(
        _write_routes(ranked, routes_out),
        spark.read.parquet(f"{quarantine_out.rstrip('/')}/system_rows"),
        spark.read.parquet(f"{quarantine_out.rstrip('/')}/market_rows"),
    )
