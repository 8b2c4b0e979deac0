"""Choosing among routes: those that no other beats, and those a whole fleet can fly at once."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlane.session import materialize

MERITS = ["distance", "outlay", "profit"]
PARTS = 16


def unbeaten(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows that no other of the same group beats, from groups of rows that differ in ``MERITS``.

    The rows of a group follow one another in order of distance, so a row is
    beaten if some earlier one costs no more and earns no less. The earlier
    rows' best profits form a staircase over the outlay, which is searched by
    halving. Nothing else is kept between rows.
    """
    group, outlays, profits = None, [], []
    for batch in batches:
        kept = []
        for *key, outlay, profit in zip(*[batch[c].tolist() for c in ("system_name", "part", "outlay", "profit")]):
            if key != group:
                group, outlays, profits = key, [], []
            at = bisect_right(outlays, outlay)
            better = at == 0 or profits[at - 1] < profit
            kept.append(better)
            if better:
                end = at
                while end < len(outlays) and profits[end] <= profit:
                    end += 1
                start = at - 1 if at and outlays[at - 1] == outlay else at
                outlays[start:end], profits[start:end] = [outlay], [profit]
        yield batch.loc[kept]


def _unbeaten_in_groups(merits: DataFrame) -> DataFrame:
    order = ["system_name", "part", "distance", "outlay", F.desc("profit")]
    return merits.repartition("system_name", "part").sortWithinPartitions(*order).mapInPandas(unbeaten, merits.schema)


def undominated_routes(trips: DataFrame) -> DataFrame:
    """Per system, the round trips from or to it that no other beats on profit, distance and outlay at once.

    ``outlay`` is the greater of the two buying prices. Equal trips all stay.
    The comparison runs over distinct merits, first within parts of a system's
    trips, then among the parts' survivors, so a hub's trips never meet in one
    task unless they are good.
    """
    stored = materialize(trips.withColumn("outlay", F.greatest("buy_price_a", "buy_price_b")), "round-trips")
    ends = stored.withColumn("system_name", F.explode(F.array_distinct(F.array("system_a", "system_b"))))
    merits = ends.select("system_name", *MERITS).distinct().withColumn("part", F.pmod(F.xxhash64(*MERITS), F.lit(PARTS)))
    best = _unbeaten_in_groups(_unbeaten_in_groups(merits).withColumn("part", F.lit(0).cast("bigint"))).drop("part")
    return ends.join(best, ["system_name", *MERITS], "left_semi").select(
        "system_name", "system_a", "system_b", "station_a", "station_b", "distance", "commodity_a", "commodity_b", "outlay", "profit")


def fleet_routes(ranked: DataFrame) -> DataFrame:
    """Ranked routes in which no two buy the same commodity at the same station, best ranks first.

    Equal to going through the ranks one by one: a route whose rank is the
    lowest among the open routes for both of its purchases is assigned, the
    routes that share a purchase with it are closed, and so on, many at a time.
    """
    purchases = F.array(*[F.struct(F.col(f"system_{s}").alias("system"), F.col(f"station_{s}").alias("station"),
                                   F.col(f"commodity_{s}").alias("commodity")) for s in "ab"])
    ranked = materialize(ranked, "ranked-routes")
    still_open = materialize(ranked.select("rank", F.explode(F.array_distinct(purchases)).alias("purchase")), "open-purchases")
    assigned = []
    while not still_open.isEmpty():
        first = still_open.groupBy("purchase").agg(F.min("rank").alias("first"))
        chosen = materialize(still_open.join(first, "purchase").groupBy("rank")
                             .agg(F.bool_and(F.col("rank") == F.col("first")).alias("free")).where("free").select("rank"), "assigned-routes")
        assigned.append(chosen)
        taken = still_open.join(chosen, "rank", "left_semi").select("purchase")
        closed = still_open.join(taken, "purchase", "left_semi").select("rank").distinct()
        still_open = materialize(still_open.join(closed, "rank", "left_anti"), "open-purchases")
    if not assigned:
        return ranked.limit(0)
    return ranked.join(reduce(DataFrame.unionByName, assigned), "rank", "left_semi")
