"""Edge cases of the search rules and of the file formats, on small made-up frames."""

from __future__ import annotations

import itertools
import math
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starlane.operators.feeds import feed_orphan_check
from starlane.operators.listings import latest_listing, purchasable_listings, typed_listings
from starlane.operators.spatial import near_point_pairs, system_pairs_within_jump
from starlane.plans import jobs
from starlane.plans import routes as route_plan
from starlane.schemas import SC_COLUMNS, SYSTEM_COLUMNS
from starlane.sources import export_files
from starlane.sources.tables import commodities, star_systems, stations

SYS = "system_name string, x double, y double, z double"
LST = "seq bigint, system_name string, station string, commodity string, buy_price bigint, sell_price bigint, stock bigint"


def test_equal_names_share_one_market_and_the_smaller_distance(spark):
    systems = spark.createDataFrame([("A", 0.0, 0.0, 0.0), ("A", 100.0, 0.0, 0.0),
                                     ("B", 95.0, 0.0, 0.0)], SYS)
    pairs = {(r["system_a"], r["system_b"]): r["distance"]
             for r in system_pairs_within_jump(systems, 30.0).collect()}
    assert pairs == {("A", "A"): 0.0, ("A", "B"): 5.0, ("B", "B"): 0.0}


def test_pair_labels_do_not_collide(spark):
    names = ["A", "A__B", "B__C", "C"]
    systems = spark.createDataFrame([(n, float(i), 0.0, 0.0) for i, n in enumerate(names)], SYS)
    pairs = {(r["system_a"], r["system_b"]) for r in system_pairs_within_jump(systems, 30.0).collect()}
    assert pairs == {(a, b) for a, b in itertools.combinations_with_replacement(sorted(names), 2)}


def test_non_finite_coordinates_pair_with_nothing(spark):
    systems = spark.createDataFrame([("A", 0.0, 0.0, 0.0), ("N", float("nan"), 0.0, 0.0),
                                     ("I", float("inf"), 0.0, 0.0), ("M", 0.0, float("-inf"), 1.0)], SYS)
    pairs = {(r["system_a"], r["system_b"]) for r in system_pairs_within_jump(systems, 30.0).collect()}
    assert pairs == {("A", "A")}


def test_later_entry_with_no_stock_hides_earlier_in_stock(spark):
    listings = spark.createDataFrame([(1, "A", "S", "Tea", 10, 9, 5), (2, "A", "S", "Tea", 10, 9, 0)], LST)
    assert purchasable_listings(latest_listing(listings)).count() == 0


def test_equal_profit_and_price_goes_to_the_smaller_commodity(spark):
    systems = spark.createDataFrame([("A", 0.0, 0.0, 0.0)], SYS)
    listings = spark.createDataFrame([
        (1, "A", "S1", "Zinc", 10, 5, 3), (2, "A", "S1", "Iron", 10, 5, 3),
        (3, "A", "S2", "Zinc", 10, 20, 3), (4, "A", "S2", "Iron", 10, 20, 3)], LST)
    # Only S2 with itself is profitable both ways; Iron and Zinc tie on profit and price there.
    routes = route_plan.unranked_routes(systems, listings).collect()
    assert [(r["station_a"], r["commodity_a"], r["commodity_b"]) for r in routes] == [("S2", "Iron", "Iron")]


def test_empty_inputs_give_no_rows_and_full_schema(spark):
    systems = spark.createDataFrame([], SYS)
    listings = spark.createDataFrame([], LST)
    ranked = route_plan.best_routes(systems, listings)
    assert ranked.count() == 0
    assert ranked.columns == ["rank"] + [c for c in ranked.columns if c != "rank"]
    assert len(ranked.columns) == 13


def test_text_survives_a_csv_write_and_read(spark, scratch):
    # Made-up awkward names: a comma, quotes, outer spaces and an accent.
    names = ['Comma, Inc', 'Say "hi"', '  spaced  ', 'Écluse']
    rows = [tuple([str(i), n, "1.5", "nan", "-inf", None]) for i, n in enumerate(names)]
    frame = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in SYSTEM_COLUMNS))
    path = os.path.join(scratch, "systems")
    export_files.sink_systems_csv(frame, path)
    back = export_files.scan_system_csv(spark, path).collect()
    assert sorted(r["SystemName"] for r in back) == sorted(names)
    assert all(r["SystemSize"] is None for r in back)


def test_header_file_with_crlf_and_blank_lines(spark, scratch):
    header = os.path.join(scratch, "SC.hcsv")
    with open(header, "w", newline="") as f:
        f.write(",".join(SC_COLUMNS) + "\r\n")
    data = os.path.join(scratch, "SC.csv")
    with open(data, "w", newline="") as f:
        f.write("1,Alpha,,A1,Metals,Gold,110,100,90,,0,,10,,10\n\n")
    rows = export_files.scan_csv_with_header_file(spark, data, header)
    assert rows.columns[-1] == "SCUNIQUE"
    got = rows.collect()
    assert len(got) == 1 and got[0]["SCStationStock"] == "10" and got[0]["SCUNIQUE"] is None


def test_repeated_listings_split_over_files_keep_the_last(spark, scratch):
    folder = os.path.join(scratch, "sc")
    os.makedirs(folder)
    for part, (lid, price) in enumerate([(1, "10"), (2, "20"), (3, "30")]):
        with open(os.path.join(folder, f"part-{part}.csv"), "w") as f:
            f.write(f"{lid},Alpha,,A1,,Gold,,{price},5,,,,,,1\n")
    listings = typed_listings(export_files.scan_sc_csv(spark, folder))
    assert [r["buy_price"] for r in latest_listing(listings).collect()] == [30]


def test_unknown_feed_references_fail_before_writing(spark, scratch):
    systems = spark.createDataFrame([(1, "A", 0.0, 0.0, 0.0)], "id bigint, name string, x double, y double, z double")
    stations_ = spark.createDataFrame(
        [(10, "S", 2, None, [(100, 7, 1, 5, 4, 0, None)])],
        "id bigint, name string, system_id bigint, updated_at timestamp, listings array<struct<id bigint, "
        "commodity_id bigint, supply bigint, buy_price bigint, sell_price bigint, demand bigint, "
        "collected_at timestamp>>")
    commods = spark.createDataFrame([(8, "Tea", 10, ("Foods",))],
                                    "id bigint, name string, average_price bigint, category struct<name string>")
    kinds = sorted(r["kind"] for r in feed_orphan_check(systems, stations_, commods).collect())
    assert kinds == ["commodity", "system"]
    with pytest.raises(jobs.OrphanReferenceError):
        jobs.convert_feeds(systems, stations_, commods, os.path.join(scratch, "sys"), os.path.join(scratch, "sc"))
    assert not os.path.exists(os.path.join(scratch, "sys"))
    assert not os.path.exists(os.path.join(scratch, "sc"))


def test_feeds_converted_then_searched_equal_search_on_feeds(spark, sf001, scratch):
    feeds = [os.path.join(scratch, n) for n in ("systems", "stations", "commodities")]
    for frame, path in zip([star_systems(spark, sf001), stations(spark, sf001), commodities(spark, sf001)], feeds):
        frame.write.json(path)
    jobs.convert_feeds_job(spark, *feeds, os.path.join(scratch, "System"), os.path.join(scratch, "SC"),
                           whole_file=False)
    via_files = jobs.route_search_job(spark, os.path.join(scratch, "System"), os.path.join(scratch, "SC"),
                                      os.path.join(scratch, "routes"), os.path.join(scratch, "quarantine"))
    direct = jobs.best_routes_from_feeds(star_systems(spark, sf001), stations(spark, sf001),
                                         commodities(spark, sf001))
    got = sorted(((r["system_a"], r["system_b"], r["station_a"], r["station_b"], r["profit"])
                  for r in via_files.routes.collect()), key=str)
    want = sorted(((r["system_a"], r["system_b"], r["station_a"], r["station_b"], r["profit"])
                   for r in direct.collect()), key=str)
    assert got == want


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(-60, 60), st.integers(-60, 60),
                          st.integers(-60, 60)), min_size=0, max_size=25),
       st.sampled_from([0.5, 7.0, 13.25, 30.0]))
def test_grid_join_equals_all_pairs(spark, points, limit):
    rows = [(f"S{n}", x / 4.0, y / 4.0, z / 4.0) for n, x, y, z in points]
    frame = spark.createDataFrame(rows, SYS)
    got = sorted((r["name_1"], r["name_2"], round(r["distance"], 9))
                 for r in near_point_pairs(frame.distinct(), limit).collect())
    unique = sorted(set(rows))
    want = []
    for i, p in enumerate(unique):
        for q in unique[i:]:
            d = math.dist(p[1:], q[1:])
            if d < limit:
                want.append((min(p[0], q[0]), max(p[0], q[0]), round(d, 9)))
    assert got == sorted(want)


def test_lookup_by_id_keeps_the_newest_copy(spark):
    import datetime as dt
    from starlane.operators.feeds import lookup_by_id
    rows = [(1, "Old Port", 10, dt.datetime(2020, 1, 1)), (1, "New Port", 10, dt.datetime(2021, 1, 1)),
            (2, "Solo", 11, None), (3, "Tied", 12, dt.datetime(2020, 5, 5)),
            (3, "Tied", 12, dt.datetime(2020, 5, 5))]
    frame = spark.createDataFrame(rows, "id bigint, name string, system_id bigint, updated_at timestamp")
    got = {r["id"]: r["name"] for r in lookup_by_id(frame, "id", latest="updated_at").collect()}
    assert got == {1: "New Port", 2: "Solo", 3: "Tied"}


def test_unordered_pairs_from_both_orders_and_copies(spark):
    from starlane.operators.spatial import ordered_system_pairs, unordered_system_pairs
    systems = spark.createDataFrame([("B", 0.0, 0.0, 0.0), ("A", 3.0, 0.0, 0.0), ("A", 1.0, 0.0, 0.0),
                                     ("A__B", 2.0, 0.0, 0.0), ("C", 500.0, 0.0, 0.0)], SYS)
    ordered = ordered_system_pairs(systems, 30.0)
    assert ordered.where("system_a = 'B' AND system_b = 'A'").count() == 2
    got = {(r["system_a"], r["system_b"]): r["distance"]
           for r in unordered_system_pairs(ordered).collect()}
    assert got == system_pairs_dict(system_pairs_within_jump(systems, 30.0))
    assert got[("A", "B")] == 1.0 and got[("A", "A")] == 0.0 and ("C", "C") in got


def system_pairs_dict(pairs):
    return {(r["system_a"], r["system_b"]): r["distance"] for r in pairs.collect()}
