"""Trip planning against reference SQL and plain searches."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from math import dist

import pandas as pd
import pytest

from starlane.operators import chains, choices, cuts, sellers
from starlane.operators.graph import jump_edges
from starlane.operators.systems import UnknownSystemError
from starlane.plans import export_queries as e
from starlane.plans import graph_queries as g
from starlane.plans import trip_queries as t
from starlane.plans import trip_queries_sql as sql
from starlane.session import materialize
from tests.oracle import assert_same_rows, rows_of_spark, rows_of_sql

CASES = {
    "full_hold_routes": (t.full_hold_routes_query, sql.FULL_HOLD_ROUTES_SQL),
    "nearest_sellers": (t.nearest_sellers_query, sql.NEAREST_SELLERS_SQL),
    "undominated_routes": (t.undominated_routes_query, sql.UNDOMINATED_ROUTES_SQL),
}
POINTS = "system_name string, x double, y double, z double"
LISTINGS = "seq bigint, system_name string, station string, commodity string, buy_price bigint, sell_price bigint, stock bigint"


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf01, name):
    job, statement = CASES[name]
    assert_same_rows(rows_of_spark(job(spark, sf01)), rows_of_sql(sf01, statement))


def test_a_hold_of_one_unit_gives_the_best_routes(spark, sf001):
    columns = ["rank", "system_a", "system_b", "station_a", "station_b", "profit"]
    assert_same_rows(rows_of_spark(t.full_hold_routes_query(spark, sf001, hold=1).select(*columns)),
                     rows_of_spark(e.best_routes_query(spark, sf001).select(*columns)))


def _diamond(spark):
    """Start and end with two ways between them, 10 apart each; only neighbours within 12 are joined."""
    points = [("start", 0.0, 0.0, 0.0), ("left", 8.0, 6.0, 0.0), ("right", 8.0, -6.0, 0.0), ("end", 16.0, 0.0, 0.0),
              ("far", 500.0, 0.0, 0.0)]
    return spark.createDataFrame(points, POINTS)


def _listing(system, buy, sell, commodity="tea"):
    return (0, system, f"{system} dock", commodity, buy, sell, 9)


def test_the_richest_of_equally_short_chains_is_taken(spark):
    systems = _diamond(spark)
    listings = spark.createDataFrame([_listing("start", 10, 5), _listing("left", 12, 15), _listing("right", 50, 30),
                                      _listing("end", 90, 60)], LISTINGS)
    rows = chains.route_chain(systems, listings, "start", "end", 12.0).collect()
    assert [(r["hop"], r["from_system"], r["to_system"], r["from_station"], r["buy_price"], r["profit"]) for r in rows] == [
        (1, "start", "left", "start dock", 10, 5), (2, "left", "end", "left dock", 12, 48)]
    # Without trades both ways are equal, and the smaller name decides.
    rows = chains.route_chain(systems, listings.limit(0), "start", "end", 12.0).collect()
    assert [(r["to_system"], r["commodity"], r["profit"]) for r in rows] == [("left", None, None), ("end", None, None)]
    for target in ("start", "far"):
        assert chains.route_chain(systems, listings, "start", target, 12.0).isEmpty()


def test_chain_is_as_short_as_the_fewest_jumps_and_no_chain_earns_more(spark, sf001):
    current = e.busiest_trading_system(spark, sf001)
    rows = t.route_chains_along_path_query(spark, sf001).collect()
    path = g.fewest_jumps_path_query(spark, sf001).collect()
    assert len(rows) == len(path) - 1 and rows[0]["from_system"] == current and rows[-1]["to_system"] == path[-1]["system_name"]
    best = defaultdict(int)
    for leg in e.trade_legs_query(spark, sf001).collect():
        ends = (leg["system_a"], leg["system_b"])
        ends = ends if leg["side"] == "a" else ends[::-1]
        best[ends] = max(best[ends], leg["profit"])
    assert all((r["profit"] or 0) == best[r["from_system"], r["to_system"]] for r in rows)
    near = defaultdict(set)
    for edge in jump_edges(g._systems(spark, sf001, e.BLACKLIST), e.MAX_JUMP).collect():
        near[edge["src"]].add(edge["dst"])
    earned = {current: 0}
    for _ in rows:
        step = defaultdict(int)
        for at, sum_so_far in earned.items():
            for to in near[at]:
                step[to] = max(step[to], sum_so_far + best[at, to])
        earned = step
    assert sum(r["profit"] or 0 for r in rows) == earned[rows[-1]["to_system"]]


def test_unknown_ends_fail(spark, sf001):
    for ends in ({"current": "No Such System"}, {"target": "LHS 3447"}):
        with pytest.raises(UnknownSystemError):
            t.route_chains_along_path_query(spark, sf001, **ends)


def test_fleet_takes_the_ranks_in_order(spark, sf01):
    taken, expected = set(), []
    for r in sorted(e.best_routes_query(spark, sf01).collect(), key=lambda r: r["rank"]):
        purchases = {(r[f"system_{s}"], r[f"station_{s}"], r[f"commodity_{s}"]) for s in "ab"}
        if not purchases & taken:
            taken |= purchases
            expected.append((len(expected) + 1, r["rank"]))
    assert sorted((r["ship"], r["rank"]) for r in t.fleet_routes_query(spark, sf01).collect()) == expected
    assert choices.fleet_routes(e.best_routes_query(spark, sf01).limit(0)).isEmpty()


def _cuts(near):
    """Each node whose removal leaves several parts: (parts, nodes outside the largest)."""
    found = {}
    for removed in near:
        left, parts = set(near), []
        left.discard(removed)
        while left:
            queue, size = [left.pop()], 1
            while queue:
                for other in near[queue.pop()] & left:
                    left.discard(other)
                    queue.append(other)
                    size += 1
            parts.append(size)
        found[removed] = (len(parts), sum(parts) - max(parts, default=0))
    return found


def test_cut_systems_match_removing_each_system(spark):
    # Two rings that share a system, a tail of three, and a pair far away.
    ring = [(f"a{i}", 10.0 * x, 10.0 * y, 0.0) for i, (x, y) in enumerate([(0, 0), (1, 0), (1, 1), (0, 1), (-1, 0), (-1, -1), (0, -1)])]
    tail = [(f"t{i}", 20.0 + 10 * i, 10.0, 0.0) for i in range(3)]
    points = ring + tail + [("p0", 900.0, 0.0, 0.0), ("p1", 905.0, 0.0, 0.0), ("p1", 905.0, 0.0, 0.0), ("nowhere", None, None, None)]
    systems = spark.createDataFrame(points, POINTS)
    near = {name: set() for name, *_ in points[:10]}
    for edge in jump_edges(systems, 11.0).collect():
        if edge["src"] in near:
            near[edge["src"]].add(edge["dst"])
    expected = {(name, "a0", *cut) for name, cut in _cuts(near).items() if cut[0] > 1}
    assert len(expected) == 4
    assert {tuple(r) for r in cuts.region_cut_systems(systems, 11.0).collect()} == expected


def test_distant_sellers_are_found(spark):
    systems = spark.createDataFrame([("home", 0.0, 0.0, 0.0), ("far", 9e4, 0.0, 0.0), ("far", 7e4, 0.0, 0.0), ("near", 1.0, 0.0, 0.0)], POINTS)
    listings = spark.createDataFrame([_listing("far", 5, 1), _listing("home", 0, 1), _listing("near", 0, 9), _listing("near", 3, 1, "ore")], LISTINGS)
    rows = sellers.nearest_sellers(systems, listings).where("system_name = 'home'").collect()
    assert sorted((r["commodity"], r["position"], r["seller_system"], r["distance"]) for r in rows) == [
        ("ore", 1, "near", 1.0), ("tea", 1, "far", 7e4)]
    assert sellers.nearest_sellers(systems, listings.limit(0)).isEmpty()


def test_sellers_are_stored_once_for_each_question(spark, monkeypatch):
    stored = []

    def spy(frame, purpose):
        stored.append((purpose, materialize(frame, purpose)))
        return stored[-1][1]

    monkeypatch.setattr(sellers, "materialize", spy)
    systems = spark.createDataFrame([("home", 0.0, 0.0, 0.0), ("twin", 1.0, 0.0, 0.0), ("twin", 5.0, 0.0, 0.0), ("lost", None, 0.0, 0.0)], POINTS)
    listings = spark.createDataFrame([_listing("home", 5, 1), _listing("twin", 5, 2), _listing("lost", 5, 1), _listing("unknown", 5, 1),
                                      _listing("home", 5, 1, None)], LISTINGS)
    found = sellers.nearest_sellers(systems, listings, 2).collect()
    assert sorted((r["system_name"], r["position"], r["seller_system"], r["distance"]) for r in found) == [
        ("home", 1, "home", 0.0), ("home", 2, "twin", 1.0), ("twin", 1, "twin", 0.0), ("twin", 2, "home", 1.0)]
    answers = [frame.where("commodity = 'tea'").count() for purpose, frame in stored if purpose == "nearest-sellers"]
    assert answers == [3]  # one for each copy of a place


def test_the_search_for_sellers_looks_for_trading_systems_once(spark, sf001, monkeypatch):
    plans = []

    def spy(frame, purpose):
        plans.append(frame._jdf.queryExecution().optimizedPlan().collectLeaves().mkString(" ").count("SystemX"))
        return materialize(frame, purpose)

    monkeypatch.setattr(sellers, "materialize", spy)
    t.nearest_sellers_query(spark, sf001)
    assert sum(n > 0 for n in plans) == 1  # the sellers join the stored places, not the systems again


def test_nearest_sellers_match_a_plain_search_over_several_rounds(spark, monkeypatch):
    # Dense clusters far apart; some names have copies in two clusters, and some goods are rare.
    chance = random.Random(5)
    points = [(f"s{chance.randrange(150)}", *[float(9000 * c * (a == 0) + chance.randrange(60)) for a in range(3)])
              for c in range(3) for _ in range(60)]
    listed = [(0, name, f"dock {k}", good, chance.randrange(1, 4), 1, 1) for name in sorted({p[0] for p in points}) for k in range(2)
              for good, share in (("tea", 0.8), ("ore", 0.2), ("gem", 0.02)) if chance.random() < share]
    copies = defaultdict(set)
    for name, *at in points:
        copies[name].add(tuple(at))
    expected = set()
    for name, here in copies.items():
        for good in ("tea", "ore", "gem"):
            offers = sorted((min(dist(a, b) for a in here for b in copies[r[1]]), r[4], r[1], r[2]) for r in listed if r[3] == good)
            expected |= {(name, good, k, system, dock, away, price) for k, (away, price, system, dock) in enumerate(offers[:3], 1)}
    monkeypatch.setattr(sellers, "CROWD", 4)
    monkeypatch.setattr(sellers, "FEW", 0)
    plans = []

    def spy(frame, purpose):
        plans.append(frame._jdf.queryExecution().executedPlan().toString())
        return materialize(frame, purpose)

    monkeypatch.setattr(sellers, "materialize", spy)
    found = sellers.nearest_sellers(spark.createDataFrame(points, POINTS), spark.createDataFrame(listed, LISTINGS)).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert len(plans) > 4
    # Only sellers and questions are shuffled, never the pairs of both.
    assert not [p for p in plans if re.search(r"hashpartitioning\([^)]*seller_system", p)]


def test_unbeaten_trips_stream_through_few_python_calls(spark):
    chance = random.Random(3)
    trips = [(f"s{k % 4}", "hub", f"dock {k}", "port", float(chance.randrange(9)), "tea", chance.randrange(9), "ore", 1, chance.randrange(1, 12))
             for k in range(300)]
    frame = spark.createDataFrame(trips, "system_a string, system_b string, station_a string, station_b string, distance double, "
                                         "commodity_a string, buy_price_a bigint, commodity_b string, buy_price_b bigint, profit bigint")
    expected = []
    for system in ("hub", "s0", "s1", "s2", "s3"):
        merits = {(r[2], r[4], max(r[6], r[8]), -r[9]) for r in trips if system in r[:2]}
        expected += [(system, m[0]) for m in merits
                     if not any(o[1:] != m[1:] and all(x <= y for x, y in zip(o[1:], m[1:])) for o in merits)]
    previous = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        found = choices.undominated_routes(frame)
        assert sorted((r["system_name"], r["station_a"]) for r in found.collect()) == sorted(expected)
        # A call for each system and part would take longer than the comparison.
        assert "FlatMapGroupsInPandas" not in found._jdf.queryExecution().executedPlan().toString()
        assert choices.undominated_routes(frame.limit(0)).isEmpty()
        assert list(next(choices.unbeaten(iter([pd.DataFrame(columns=["system_name", "part", *choices.MERITS])])))) == [
            "system_name", "part", *choices.MERITS]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", previous)
