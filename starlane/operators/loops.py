"""Trade loops through three stations, each hop within one jump.

A loop starts at station s1, carries the best commodity to s2, then to s3,
then back to s1; its profit is the sum of the three legs. Every loop runs
around a triangle of stations that are pairwise joined by a leg, so the job
enumerates triangles, then scores the six directed loops of each (two
directions, three starting stations) and keeps the best per starting station.

Triangles are found without pairing all neighbours of a busy station: each
station edge points from the end with the smaller (degree, name) to the
other, which leaves every station at most about sqrt(2m) outgoing edges for
m edges. Pairs of outgoing edges of a station (wedges) are then bounded per
station, and each triangle is found once, from its lowest station, by
checking the wedge's closing edge. Each hop uses the best single leg between
two stations, as the two-way routes do.

Stations are numbered in the order of their names, so that the many rows of
the search carry short numbers; the names return at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlane.operators.ranking import rank_rows
from starlane.operators.trade import best_legs
from starlane.session import materialize


def directed_best_legs(pairs: DataFrame, listings: DataFrame) -> DataFrame:
    """Best leg from one station to another station within one jump, different stations only.

    Columns: from_system, from_station, to_system, to_station, commodity, buy_price, profit.
    """
    best = best_legs(pairs, listings)

    def leg(src: str, dst: str, leg_col: str):
        return F.struct(
            F.col(f"system_{src}").alias("from_system"), F.col(f"station_{src}").alias("from_station"),
            F.col(f"system_{dst}").alias("to_system"), F.col(f"station_{dst}").alias("to_station"),
            F.col(f"{leg_col}.commodity").alias("commodity"),
            F.col(f"{leg_col}.buy_price").alias("buy_price"),
            (-F.col(f"{leg_col}.neg_profit")).alias("profit"))

    # Inside one system every ordered station pair is present, so its side 'a' covers both directions.
    both = F.array(
        F.when(F.col("best_a").isNotNull(), leg("a", "b", "best_a")),
        F.when(F.col("best_b").isNotNull() & (F.col("system_a") != F.col("system_b")), leg("b", "a", "best_b")))
    return (best.select(F.explode(both).alias("l")).where(F.col("l").isNotNull()).select("l.*")
            .where((F.col("from_system") != F.col("to_system")) | (F.col("from_station") != F.col("to_station"))))


def _station(system: str, station: str):
    return F.struct(F.col(system).alias("system"), F.col(station).alias("station"))


def station_triangles(hops: DataFrame) -> DataFrame:
    """(a, b, c) once per triangle of stations pairwise joined by a leg in either direction.

    ``hops`` has stations ``src`` and ``dst`` of any ordered type. Edges are oriented by
    (degree, station), so a station's wedges are pairs of its few outgoing
    edges; ``a`` is the triangle's lowest station in that order.
    """
    edges = hops.select(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v")).distinct()
    ends = edges.select(F.col("u").alias("node")).unionAll(edges.select(F.col("v").alias("node")))
    rank = ends.groupBy("node").agg(F.struct(F.count("*").alias("degree"), F.col("node").alias("key"))
                                    .alias("rank"))
    ranked = (edges
              .join(rank.select(F.col("node").alias("u"), F.col("rank").alias("ru")), "u")
              .join(rank.select(F.col("node").alias("v"), F.col("rank").alias("rv")), "v"))
    u_low = F.col("ru") < F.col("rv")
    oriented = ranked.select(
        F.when(u_low, F.col("u")).otherwise(F.col("v")).alias("a"),
        F.when(u_low, F.col("v")).otherwise(F.col("u")).alias("b"),
        F.when(u_low, F.col("rv")).otherwise(F.col("ru")).alias("rb"))
    wedges = (oriented.join(oriented.select("a", F.col("b").alias("c"), F.col("rb").alias("rc")), "a")
              .where(F.col("rb") < F.col("rc")))
    closing = oriented.select(F.col("a").alias("b"), F.col("b").alias("c"))
    return wedges.join(closing, ["b", "c"], "left_semi").select("a", "b", "c")


def best_three_stop_loops(legs: DataFrame) -> DataFrame:
    """Per starting station, the most profitable loop through two other stations and back.

    Ties go to the smaller second station, then the smaller third station.
    """
    named = materialize(legs.select(_station("from_system", "from_station").alias("src"),
                                    _station("to_system", "to_station").alias("dst"), "commodity", "profit"), "station-legs")
    stations = materialize(rank_rows(named.select(F.explode(F.array("src", "dst")).alias("stop")).distinct(),
                                     [F.asc("stop")], "number"), "station-numbers")
    numbers = lambda number, stop: stations.select(F.col("number").alias(number), F.col("stop").alias(stop))
    hops = materialize(named.join(numbers("from", "src"), "src").join(numbers("to", "dst"), "dst")
                       .select(F.col("from").alias("src"), F.col("to").alias("dst"), "commodity", "profit"), "station-hops")
    tri = station_triangles(hops)
    # The six orders of a triangle are its two directions of travel from each of its stations.
    orders = F.array(*[F.struct(F.col(x).alias("s1"), F.col(y).alias("s2"), F.col(z).alias("s3"))
                       for x, y, z in [("a", "b", "c"), ("b", "c", "a"), ("c", "a", "b"),
                                       ("a", "c", "b"), ("c", "b", "a"), ("b", "a", "c")]])
    loops = tri.select(F.explode(orders).alias("o")).select("o.*")

    def hop(n: int, src: str, dst: str) -> DataFrame:
        return hops.select(F.col("src").alias(src), F.col("dst").alias(dst),
                           F.col("commodity").alias(f"commodity_{n}"), F.col("profit").alias(f"profit_{n}"))

    scored = (loops.join(hop(1, "s1", "s2"), ["s1", "s2"])
              .join(hop(2, "s2", "s3"), ["s2", "s3"])
              .join(hop(3, "s3", "s1"), ["s3", "s1"]))
    total = F.col("profit_1") + F.col("profit_2") + F.col("profit_3")
    best = scored.groupBy("s1").agg(F.min(F.struct(
        (-total).alias("neg_profit"), "s2", "s3", "commodity_1", "profit_1",
        "commodity_2", "profit_2", "commodity_3", "profit_3")).alias("b"))
    stops = (best.select("s1", "b.s2", "b.s3", "b")
             .join(numbers("s1", "first"), "s1").join(numbers("s2", "second"), "s2").join(numbers("s3", "third"), "s3"))
    return stops.select(
        F.col("first.system").alias("system_name"), F.col("first.station").alias("station"),
        F.col("second.system").alias("second_system"), F.col("second.station").alias("second_station"),
        F.col("third.system").alias("third_system"), F.col("third.station").alias("third_station"),
        F.col("b.commodity_1").alias("commodity_1"), F.col("b.profit_1").alias("profit_1"),
        F.col("b.commodity_2").alias("commodity_2"), F.col("b.profit_2").alias("profit_2"),
        F.col("b.commodity_3").alias("commodity_3"), F.col("b.profit_3").alias("profit_3"),
        (-F.col("b.neg_profit")).alias("profit"))
