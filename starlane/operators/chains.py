"""The most profitable of all shortest chains of jumps between two systems.

A breadth-first search gives every system its number of jumps from the start.
Walking back from the target one jump at a time keeps the systems that lie on
some shortest chain. One trade search prices all jumps between them. A second
walk back then gives each system the most that can still be earned from it,
so the best chain is read off from the start, jump by jump.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlane.operators.graph import breadth_first, farthest_node, jump_nodes
from starlane.operators.spatial import system_pairs_within_jump
from starlane.operators.trade import trade_legs
from starlane.session import materialize

CHAIN_SCHEMA = ("hop bigint, from_system string, to_system string, distance double, from_station string, "
                "to_station string, commodity string, buy_price bigint, profit bigint")


def both_directions(pairs: DataFrame) -> DataFrame:
    """(src, dst, distance) in both directions from pairs of different systems."""
    apart = pairs.where(F.col("system_a") != F.col("system_b"))
    return (apart.select(F.col("system_a").alias("src"), F.col("system_b").alias("dst"), "distance")
            .unionByName(apart.select(F.col("system_b").alias("src"), F.col("system_a").alias("dst"), "distance")))


def shortest_chain_jumps(edges: DataFrame, search: DataFrame, target: str, jumps: int) -> DataFrame:
    """(hop, src, dst, distance) of every jump that lies on a shortest chain to ``target``.

    ``search`` holds (node, hops) from the start; each step back reads two of
    its levels.
    """
    spark = edges.sparkSession
    ends, steps = spark.createDataFrame([(target,)], "dst string"), []
    for hop in range(jumps, 0, -1):
        before = search.where(F.col("hops") == hop - 1).select(F.col("node").alias("src"))
        step = materialize(edges.join(ends, "dst").join(before, "src").select(F.lit(hop).alias("hop"), "src", "dst", "distance"),
                           "chain-jumps")
        steps.append(step)
        ends = step.select(F.col("src").alias("dst")).distinct()
    found = steps[0]
    for step in steps[1:]:
        found = found.unionByName(step)
    return found


def best_directed_trades(jumps: DataFrame, listings: DataFrame) -> DataFrame:
    """Add ``trade`` to (src, dst, ...) rows: the best one bought in src and sold in dst, or null.

    Each unordered pair of systems appears in one direction only.
    """
    pairs = jumps.select(F.least("src", "dst").alias("system_a"), F.greatest("src", "dst").alias("system_b"), "distance")
    out = F.col("side") == "a"
    legs = trade_legs(pairs, listings).select(
        F.when(out, F.col("system_a")).otherwise(F.col("system_b")).alias("src"),
        F.when(out, F.col("system_b")).otherwise(F.col("system_a")).alias("dst"),
        F.struct((-F.col("profit")).alias("loss"), "buy_price",
                 F.when(out, F.col("station_a")).otherwise(F.col("station_b")).alias("from_station"),
                 F.when(out, F.col("station_b")).otherwise(F.col("station_a")).alias("to_station"), "commodity").alias("leg"))
    return jumps.join(legs.groupBy("src", "dst").agg(F.min("leg").alias("trade")), ["src", "dst"], "left")


def richest_chain(priced: DataFrame, start: str, jumps: int) -> list:
    """Rows of the chain with the highest summed profit; equal sums go to the smaller names from the start on."""
    ahead, choices = None, {}
    for hop in range(jumps, 0, -1):
        options = priced.where(F.col("hop") == hop).withColumn("_loss", F.coalesce("trade.loss", F.lit(0)))
        if ahead is not None:
            options = options.join(ahead, "dst").withColumn("_loss", F.col("_loss") + F.col("_ahead"))
        choices[hop] = materialize(options.groupBy("src").agg(F.min(F.struct("_loss", "dst", "distance", "trade")).alias("best")),
                                   "chain-choices")
        ahead = choices[hop].select(F.col("src").alias("dst"), F.col("best._loss").alias("_ahead"))
    chain, at = [], start
    for hop in range(1, jumps + 1):
        best = choices[hop].where(F.col("src") == F.lit(at)).first()["best"]
        trade = best["trade"]
        chain.append((hop, at, best["dst"], best["distance"], *(
            (trade["from_station"], trade["to_station"], trade["commodity"], trade["buy_price"], -trade["loss"])
            if trade else (None,) * 5)))
        at = best["dst"]
    return chain


def route_chain(systems: DataFrame, listings: DataFrame, start: str, target: str | None, max_jump: float) -> DataFrame:
    """One row per jump of the richest shortest chain from ``start`` to ``target``, with the best trade on it.

    ``listings`` holds the latest listings. Without a target, the reachable
    system farthest in jumps is used. There are no rows when the target is the
    start or cannot be reached. Only the chain itself reaches the driver.
    """
    spark = systems.sparkSession
    nothing = spark.createDataFrame([], CHAIN_SCHEMA)
    if target == start or jump_nodes(systems).where(F.col("node") == F.lit(start)).isEmpty():
        return nothing
    edges = materialize(both_directions(system_pairs_within_jump(systems, max_jump)), "jump-distances")
    search = breadth_first(edges.select("src", "dst"), start, stop_at=target)
    target = farthest_node(search) if target is None else target
    reached = search.where(F.col("node") == F.lit(target)).select("hops").first()
    if reached is None or reached["hops"] == 0:
        return nothing
    jumps = shortest_chain_jumps(edges, search, target, reached["hops"])
    priced = materialize(best_directed_trades(jumps, listings), "priced-jumps")
    return spark.createDataFrame(richest_chain(priced, start, reached["hops"]), CHAIN_SCHEMA)
