"""Searches do their costly steps once, on no more rows and on no longer keys than they need."""

from __future__ import annotations

import datetime as dt

from starlane.operators import cuts, loops, route_views
from starlane.operators.spatial import name_neighbours
from starlane.schemas import ROUTE_COLUMNS


def _plan(frame) -> str:
    return frame._jdf.queryExecution().optimizedPlan().toString()


def _routes(spark):
    rows = [("A", "Dock", "Tea", 1, 5, "B", "Port", "Fish", 2, 4, 3.0, 9), ("B", "Port", "Fish", 2, 4, "B", "Yard", "Tea", 1, 3, 0.0, 7)]
    named = "system_a station_a commodity_a buy_price_a profit_a system_b station_b commodity_b buy_price_b profit_b distance profit".split()
    return spark.createDataFrame(rows, named).select(*ROUTE_COLUMNS)


def test_both_ends_of_a_route_come_from_one_search(spark):
    best = route_views.best_route_per_system(_routes(spark))
    assert _plan(best).count("LogicalRDD") == 1
    assert {(r["system_name"], r["partner"], r["profit"]) for r in best.collect()} == {("A", "B", 9), ("B", "A", 9)}


def test_both_directions_of_a_jump_come_from_one_search(spark):
    systems = spark.createDataFrame([("A", 0.0, 0.0, 0.0), ("B", 3.0, 0.0, 0.0), ("C", 50.0, 0.0, 0.0)], ["system_name", "x", "y", "z"])
    near = name_neighbours(systems, 10.0)
    assert _plan(near).count("Join") == 1
    assert {tuple(r) for r in near.collect()} == {("A", "B"), ("B", "A")}


def test_cut_systems_are_searched_by_number(spark, monkeypatch):
    seen, levels = [], cuts.spanning_levels
    monkeypatch.setattr(cuts, "spanning_levels", lambda roots, edges: seen.append(dict(edges.dtypes)) or levels(roots, edges))
    systems = spark.createDataFrame([(n, 8.0 * i, 0.0, 0.0) for i, n in enumerate("CAB")], ["system_name", "x", "y", "z"])
    assert [tuple(r) for r in cuts.region_cut_systems(systems, 10.0).collect()] == [("A", "A", 2, 1)]
    assert seen == [{"src": "bigint", "dst": "bigint"}]


def test_loops_are_searched_by_number(spark, monkeypatch):
    seen, triangles = [], loops.station_triangles
    monkeypatch.setattr(loops, "station_triangles", lambda hops: seen.append(dict(hops.dtypes)["src"]) or triangles(hops))
    legs = spark.createDataFrame([(a, "Dock", b, "Dock", "Tea", 1, 5) for a, b in ("AB", "BC", "CA")],
                                 ["from_system", "from_station", "to_system", "to_station", "commodity", "buy_price", "profit"])
    found = {(r["system_name"], r["second_system"], r["third_system"], r["profit"]) for r in loops.best_three_stop_loops(legs).collect()}
    assert found == {("A", "B", "C", 15), ("B", "C", "A", 15), ("C", "A", "B", 15)}
    assert seen == ["bigint"]
