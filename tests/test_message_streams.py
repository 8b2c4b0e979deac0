"""Trade alerts and reporting spells: the same whatever the batch sizes and restarts."""

from __future__ import annotations

import datetime as dt
import math
import os

from starlane.operators import updates
from starlane.plans import market_queries as m
from starlane.plans.price_queries_sql import REPORTING_SPELLS_SQL
from starlane.schemas import PRICE_UPDATES
from starlane.sources import tables
from starlane.streaming import spells
from tests.oracle import assert_same_rows, rows_of_spark, rows_of_sql
from tests.test_streaming import split_table


def _plain_alerts(spark, folder, min_profit=500, max_jump=30.0):
    """Alerts from going through the messages one by one."""
    systems = {r["id"]: r for r in tables.star_systems(spark, folder).collect()}
    stations = {r["id"]: systems.get(r["system_id"]) for r in tables.stations(spark, folder).collect()}
    goods = {r["id"] for r in tables.commodities(spark, folder).collect()}
    places = {i: (s["x"], s["y"], s["z"]) for i, s in stations.items() if s and s["name"] != "LHS 3447"
              and all(v is not None and math.isfinite(v) for v in (s["x"], s["y"], s["z"]))}
    market, found = {}, []
    for r in sorted(m.feed_listings_query(spark, folder).collect(), key=lambda r: (r["collected_at"] or dt.datetime.min, r["listing_id"])):
        market.setdefault(r["commodity_id"], {})[r["station_id"]] = (r["collected_at"] or dt.datetime.min, r["buy_price"], r["sell_price"], r["supply"])
    accepted = updates.dedupe_price_updates(tables.price_updates(spark, folder)).where(~updates.is_late()).collect()
    for r in sorted(accepted, key=lambda r: (r["received_at"], r["update_id"])):
        here, listed = r["station_id"], market.setdefault(r["commodity_id"], {})
        if here not in stations or r["commodity_id"] not in goods or (here in listed and listed[here][0] > r["collected_at"]):
            continue
        mine = listed[here] = (r["collected_at"], r["buy_price"], r["sell_price"], r["supply"])
        trades = []
        for other, theirs in listed.items():
            if other != here and here in places and other in places and math.dist(places[here], places[other]) < max_jump:
                for seller, buyer, source, target in ((mine, theirs, here, other), (theirs, mine, other, here)):
                    if (seller[1] or 0) > 0 and (seller[3] or 0) > 0 and buyer[2] is not None and buyer[2] - seller[1] >= min_profit:
                        trades.append((seller[1] - buyer[2], seller[1], source, target))
        if trades:
            loss, price, source, target = min(trades)
            found.append((r["update_id"], r["commodity_id"], source, target, price, -loss))
    return found


def test_spells_in_small_batches(spark, sf001, scratch):
    source, folders = os.path.join(scratch, "messages"), [f"{scratch}/{name}" for name in ("marks", "spells", "checkpoint")]
    spells.prepare_marks(spark, folders[0])
    for first in (2, 6):
        split_table(sf001, "price_updates", source, 6, first=first)
        spells.reporting_spells_stream(spark, source, *folders, max_files_per_trigger=1)
    newest = max(r["collected_at"] for r in tables.price_updates(spark, sf001).collect())
    spells.mark_input_complete(spark, folders[0], newest)
    spells.reporting_spells_stream(spark, source, *folders)
    assert_same_rows(rows_of_spark(spells.read_spells(spark, folders[1])), rows_of_sql(sf001, REPORTING_SPELLS_SQL))


def test_a_pause_of_exactly_the_gap_continues_a_spell(spark):
    start = dt.datetime(2026, 3, 1)
    moments = [start, start + dt.timedelta(hours=24), start + dt.timedelta(hours=48, microseconds=1)]
    rows = spark.createDataFrame([(i, 1, 1, 1, 1, 1, 1, at, at, "made up") for i, at in enumerate(moments)], PRICE_UPDATES)
    found = sorted((r["first_seen"], r["messages"]) for r in spells.reporting_spells(rows).collect())
    assert found == [(moments[0], 2), (moments[2], 1)]
