"""Held-out quality of the sell-price model, the anomaly flags, and loops against brute force."""

from __future__ import annotations

from collections import defaultdict

from starlane.operators import loops, models
from starlane.operators.listings import latest_listing
from starlane.plans import market_queries as mq
from starlane.plans.export_queries import export_listings, search_scope


def test_sell_price_model_beats_commodity_median(spark, sf01):
    latest = latest_listing(export_listings(spark, sf01))
    predictions = mq.sell_price_model_query(spark, sf01)
    held_out = latest.where(models.is_held_out())
    assert predictions.count() == held_out.count()
    assert predictions.select("seq").distinct().count() == predictions.count()
    model_error = models.median_relative_error(predictions, latest)
    baseline_error = models.median_relative_error(models.commodity_median_baseline(latest), latest)
    assert model_error <= baseline_error
    assert model_error <= 0.25


def test_anomalies_are_far_from_their_commodity_centre(spark, sf001):
    flagged = mq.price_anomaly_model_query(spark, sf001).collect()
    assert all(r["score"] > 4.0 for r in flagged)
    assert {r["source"] for r in flagged} <= {"listing", "update"}


def test_price_anomaly_flags_a_planted_price(spark):
    # Made-up prices for the test: nine normal prices and one a hundred times higher.
    rows = [("Tea", i, 100 + i) for i in range(9)] + [("Tea", 99, 10_000)]
    prices = spark.createDataFrame(rows, "commodity string, record_id bigint, price bigint")
    flagged = models.flag_price_anomalies(prices, "commodity").collect()
    assert [r["record_id"] for r in flagged] == [99]


def test_loops_match_brute_force(spark, sf001):
    scope = search_scope(spark, sf001)
    legs = loops.directed_best_legs(scope.pairs, scope.listings).collect()
    out = defaultdict(dict)
    for leg in legs:
        out[(leg["from_system"], leg["from_station"])][(leg["to_system"], leg["to_station"])] = leg["profit"]
    expected = {}
    for s1, nexts in out.items():
        best = None
        for s2, p1 in nexts.items():
            for s3, p2 in out.get(s2, {}).items():
                if s3 == s1 or s3 == s2:
                    continue
                p3 = out.get(s3, {}).get(s1)
                if p3 is not None:
                    candidate = (-(p1 + p2 + p3), s2, s3)
                    best = candidate if best is None or candidate < best else best
        if best is not None:
            expected[s1] = (-best[0], best[1], best[2])
    got = {(r["system_name"], r["station"]): (r["profit"], (r["second_system"], r["second_station"]),
                                              (r["third_system"], r["third_station"]))
           for r in loops.best_three_stop_loops(spark.createDataFrame(legs)).collect()}
    assert got == expected
    assert len(got) > 0


def test_loops_around_a_hub_and_one_way_edges(spark):
    # Made-up legs: a hub H trades both ways with spokes S0..S5; only S0-S1 and S2-S3 close
    # triangles, and S2 -> S3 runs one way, so the loops around it go in one direction only.
    cols = "from_system string, from_station string, to_system string, to_station string, " \
           "commodity string, buy_price bigint, profit bigint"
    rows = []
    for i in range(6):
        rows += [("X", "H", "X", f"S{i}", "Ore", 10, 5 + i), ("X", f"S{i}", "X", "H", "Tea", 10, 3)]
    rows += [("X", "S0", "X", "S1", "Gold", 10, 20), ("X", "S1", "X", "S0", "Gold", 10, 2),
             ("X", "S2", "X", "S3", "Gold", 10, 17)]
    got = {r["station"]: (r["profit"], r["second_station"], r["third_station"])
           for r in loops.best_three_stop_loops(spark.createDataFrame(rows, cols)).collect()}
    # From H: H->S0->S1->H = 5 + 20 + 3 = 28 and H->S2->S3->H = 7 + 17 + 3 = 27.
    assert got["H"] == (28, "S0", "S1")
    assert got["S0"] == (20 + 3 + 5, "S1", "H")
    assert got["S2"] == (17 + 3 + 7, "S3", "H")
    assert got["S3"] == (3 + 7 + 17, "H", "S2")
    assert set(got) == {"H", "S0", "S1", "S2", "S3"}
