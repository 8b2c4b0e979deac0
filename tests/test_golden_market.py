"""A hand-worked market run end to end: CSV exports in, ranked routes out as JSON Lines.

The systems and listings below are made up for the test. Expected routes were
worked out by hand from the search rules: strict distance limits, the latest
listing per station and commodity, purchasable origins only, both directions
profitable, and ties broken by buy price, then names.
"""

from __future__ import annotations

import csv
import os

import pytest

from starlane.operators.systems import UnknownSystemError
from starlane.plans.jobs import route_search_job
from starlane.schemas import SC_COLUMNS, SYSTEM_COLUMNS

SYSTEMS = [
    ("1", "Alpha", "0", "0", "0", ""),
    ("2", "Beta", "3", "4", "0", ""),
    ("3", "Gamma", "0", "0", "30", ""),
    ("4", "Delta", "-6", "-8", "0", ""),
    ("5", "LHS 3447", "1", "0", "0", ""),
    ("6", "Empty", "0", "1", "0", ""),
]

# (id, system, station, commodity, buy, sell, stock)
LISTINGS = [
    (1, "Alpha", "A1", "Gold", "100", "90", "10"),
    (2, "Alpha", "A1", "Tea", "20", "15", "10"),
    (3, "Alpha", "A1", "Fish", "0", "60", "7"),
    (4, "Alpha", "A2", "Gold", "0", "120", "0"),
    (5, "Alpha", "A2", "Fish", "50", "45", "5"),
    (6, "Beta", "B1", "Gold", "0", "150", "0"),
    (7, "Beta", "B1", "Tea", "0", "70", "0"),
    (8, "Beta", "B1", "Fish", "10", "5", "5"),
    (9, "Beta", "B1", "Fish", "30", "25", "5.0"),
    (10, "Beta", "B2", "Gold", "0", "110", "0"),
    (11, "Beta", "B2", "Fish", "55", "40", "2"),
    (12, "Gamma", "G1", "Gold", "0", "900", "0"),
    (13, "Gamma", "G1", "Fish", "10", "14", "5"),
    (14, "Delta", "D1", "Gold", "0", "500", "0"),
    (15, "Delta", "D1", "Fish", "5", "1", "0.9"),
    (16, "Delta", "D1", "Tea", "15", "10", "3"),
    (17, "LHS 3447", "L1", "Gold", "0", "9999", "0"),
    (18, "LHS 3447", "L1", "Fish", "1", "1", "9"),
    (19, "Nowhere", "N1", "Gold", "1", "1", "1"),
]

# Routes as (system_a, station_a, commodity_a, buy_a, profit_a,
#            system_b, station_b, commodity_b, buy_b, profit_b, distance, profit)
AG = ("Alpha", "A1", "Gold", 100, 800, "Gamma", "G1", "Fish", 10, 50, 30.0, 850)
AB = ("Alpha", "A1", "Tea", 20, 50, "Beta", "B1", "Fish", 30, 30, 5.0, 80)
AA = ("Alpha", "A1", "Gold", 100, 20, "Alpha", "A2", "Fish", 50, 10, 0.0, 30)
GG = ("Gamma", "G1", "Fish", 10, 4, "Gamma", "G1", "Fish", 10, 4, 0.0, 8)


def write_exports(folder: str, extra_systems=(), extra_listings=()) -> dict:
    paths = {name: os.path.join(folder, name) for name in
             ["System.hcsv", "SC.hcsv", "System.csv", "SC.csv"]}
    with open(paths["System.hcsv"], "w", newline="") as f:
        f.write(",".join(SYSTEM_COLUMNS) + "\r\n")
    with open(paths["SC.hcsv"], "w", newline="") as f:
        f.write(",".join(SC_COLUMNS) + "\r\n")
    with open(paths["System.csv"], "w", newline="", encoding="utf-8") as f:
        writer = csv.writer(f)
        for row in list(SYSTEMS) + list(extra_systems):
            writer.writerow(row)
        f.write("\r\n")
    with open(paths["SC.csv"], "w", newline="", encoding="utf-8") as f:
        writer = csv.writer(f)
        for lid, system, station, commodity, buy, sell, stock in list(LISTINGS) + list(extra_listings):
            row = [""] * len(SC_COLUMNS)
            row[0], row[1], row[3], row[5], row[7], row[8], row[14] = (
                str(lid), system, station, commodity, buy, sell, stock)
            writer.writerow(row)
    return paths


def run_search(spark, folder, **kwargs):
    paths = write_exports(folder)
    out = route_search_job(spark, paths["System.csv"], paths["SC.csv"],
                           os.path.join(folder, "routes"), os.path.join(folder, "quarantine"),
                           paths["System.hcsv"], paths["SC.hcsv"], **kwargs)
    rows = sorted(out.routes.collect(), key=lambda r: r["rank"])
    return [(r["system_a"], r["station_a"], r["commodity_a"], r["buy_price_a"], r["profit_a"],
             r["system_b"], r["station_b"], r["commodity_b"], r["buy_price_b"], r["profit_b"],
             r["distance"], r["profit"]) for r in rows], rows


@pytest.mark.parametrize("kwargs, expected", [
    ({"max_jump": 30.0}, [AB, AA, GG]),
    ({"max_jump": 30.25}, [AG, AB, AA, GG]),
    ({"max_jump": 5.0}, [AA, GG]),
    ({"max_jump": 0.0}, []),
    ({"max_jump": 30.0, "current_system": "Alpha", "search_radius": 5.0}, [AA]),
    ({"max_jump": 30.0, "current_system": "Empty", "search_radius": 10.0}, [AB, AA]),
    ({"max_jump": 30.0, "current_system": "", "search_radius": 1.0}, [AB, AA, GG]),
])
def test_golden_routes(spark, scratch, kwargs, expected):
    routes, rows = run_search(spark, scratch, **kwargs)
    assert routes == expected
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))


def test_routes_file_is_json_lines_in_rank_order(spark, scratch):
    run_search(spark, scratch)
    folder = os.path.join(scratch, "routes")
    lines = []
    for name in sorted(os.listdir(folder)):
        if name.endswith(".json"):
            with open(os.path.join(folder, name)) as f:
                lines.extend(line for line in f if line.strip())
    assert [line.split('"rank":')[1].split(",")[0] for line in lines] == ["1", "2", "3"]


@pytest.mark.parametrize("name", ["Nowhere", "LHS 3447"])
def test_unknown_or_blacklisted_current_system_fails_before_output(spark, scratch, name):
    with pytest.raises(UnknownSystemError, match=name):
        run_search(spark, scratch, current_system=name)
    assert not os.path.exists(os.path.join(scratch, "routes"))
    assert not os.path.exists(os.path.join(scratch, "quarantine"))


def test_malformed_rows_are_quarantined_not_fatal(spark, scratch):
    bad_systems = [("7", "Broken", "n/a", "0", "0", "")]
    bad_listings = [(20, "Alpha", "A1", "Salt", "12.5", "9", "1"),
                    (21, "Alpha", "A1", "Salt", "3", "1,200", "1"),
                    (22, "Alpha", "A1", "Salt", "3", "4", "")]
    paths = write_exports(scratch, bad_systems, bad_listings)
    out = route_search_job(spark, paths["System.csv"], paths["SC.csv"],
                           os.path.join(scratch, "routes"), os.path.join(scratch, "quarantine"),
                           paths["System.hcsv"], paths["SC.hcsv"])
    assert [r["SystemName"] for r in out.rejected_systems.collect()] == ["Broken"]
    reasons = {r["SCId"]: r["reason"] for r in out.rejected_listings.collect()}
    assert reasons == {"20": "bad_price", "21": "bad_sell", "22": "bad_stock"}
    assert len(out.rejected_listings.columns) == len(SC_COLUMNS) + 1
    assert out.routes.count() == 3
