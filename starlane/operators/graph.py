"""The jump graph: systems joined when some copies lie strictly closer than the jump range.

Nodes are distinct system names with a finite copy; edges come from the grid
join of ``spatial``. The algorithms are iterative DataFrame jobs: each round
is a join and a grouped minimum, its result is written to the shared
checkpoint folder (so a lost executor never replays earlier rounds), and a
single check decides whether to go on.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlane.functions.columns import is_finite
from starlane.operators.spatial import name_neighbours
from starlane.session import materialize, scratch_folder


def jump_nodes(systems: DataFrame) -> DataFrame:
    """Distinct names with at least one finite copy."""
    return systems.where(is_finite("x", "y", "z")).select(F.col("system_name").alias("node")).distinct()


def jump_edges(systems: DataFrame, max_jump: float) -> DataFrame:
    """Directed (src, dst) edges, both directions, between different names within ``max_jump``."""
    return name_neighbours(systems, max_jump).select(
        F.col("system_name").alias("src"), F.col("neighbour").alias("dst"))


def _star_round(edges: DataFrame, large: bool) -> DataFrame:
    """Tie neighbours to the smallest node around each ``src``.

    ``edges`` holds (src, dst) with dst < src. The large round looks at both
    directions and moves every larger neighbour to the minimum; the small
    round moves the smaller neighbours and ``src`` itself. The minimums are
    stored before they are joined back, so both join inputs are plain
    shuffles and a hub's edges can be split over many tasks.
    """
    around = edges
    if large:
        around = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    lows = materialize(around.groupBy("src").agg(F.min("dst").alias("low"))
                       .select("src", F.least("src", "low").alias("low")), "graph-minimums")
    joined = around.join(lows, "src")
    if large:
        moved = joined.where(F.col("dst") > F.col("src")).select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    else:
        moved = (joined.where(F.col("dst") > F.col("low"))
                 .select(F.col("dst").alias("src"), F.col("low").alias("dst"))
                 .unionByName(lows.select("src", F.col("low").alias("dst"))))
    return materialize(moved.distinct(), "graph-edges")


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and an order-free sum of row hashes: equal for equal edge sets."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first())


def component_labels(edges: DataFrame) -> DataFrame:
    """(node, component) for every connected node except the smallest of each component.

    ``edges`` has columns (src, dst) in any direction; ``component`` is the
    smallest node that a chain of edges reaches. Large and small star rounds
    alternate until every node hangs directly on its minimum, which takes a
    number of rounds that grows with the logarithm of the longest chain.
    Edges with a null end and self-links are ignored.
    """
    current = materialize(
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct(), "graph-edges")
    before = _fingerprint(current)
    while before[0]:
        current = _star_round(_star_round(current, large=True), large=False)
        after = _fingerprint(current)
        if after == before:
            break
        before = after
    return current.select(F.col("src").alias("node"), F.col("dst").alias("component"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) for every node; a node without edges is its own component."""
    labels = component_labels(edges)
    return (nodes.select("node").join(labels, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))


def jump_components(systems: DataFrame, max_jump: float) -> DataFrame:
    """Per node: its component (smallest connected name) and the component's size."""
    comp = connected_components(jump_nodes(systems), jump_edges(systems, max_jump))
    sizes = comp.groupBy("component").agg(F.count("*").alias("size"))
    return comp.join(sizes, "component").select(F.col("node").alias("system_name"), "component", "size")


def breadth_first(edges: DataFrame, start: str, stop_at: str | None = None) -> DataFrame:
    """(node, hops, parent) for every node reachable from ``start``.

    ``parent`` is the smallest-named neighbour one hop closer, null for the
    start. With ``stop_at`` the search ends once that node is reached.

    ``edges`` must hold both directions of every edge. Then a neighbour of a
    node at level k lies at level k - 1, k or k + 1, so the nodes first
    reached from level k are its neighbours minus levels k - 1 and k. Each
    round reads only the frontier and the level before it, never the whole
    visited set, and writes its level once as the folder ``hops=k`` of one
    table, which is read back whole at the end.
    """
    spark = edges.sparkSession
    edges = materialize(edges.select("src", "dst"), "graph-edges")
    levels = scratch_folder(spark, "search-levels")
    first = spark.createDataFrame([(start, None)], "node string, parent string")
    first.write.parquet(f"{levels}/hops=0")
    previous = spark.createDataFrame([], "node string")
    frontier = spark.read.parquet(f"{levels}/hops=0").select("node")
    for hops in itertools.count(1):
        reached = (edges.join(frontier.withColumnRenamed("node", "src"), "src")
                   .groupBy(F.col("dst").alias("node")).agg(F.min("src").alias("parent"))
                   .join(frontier, "node", "left_anti")
                   .join(previous, "node", "left_anti"))
        path = f"{levels}/hops={hops}"
        reached.write.parquet(path)
        new = spark.read.parquet(path)
        if new.isEmpty():
            break
        previous, frontier = frontier, new.select("node")
        if stop_at is not None and not new.where(F.col("node") == F.lit(stop_at)).isEmpty():
            break
    return (spark.read.parquet(levels)
            .select("node", F.col("hops").cast("bigint").alias("hops"), "parent"))


def jump_hops(systems: DataFrame, max_jump: float, start: str) -> DataFrame:
    """Fewest jumps from ``start`` to every reachable node; none when start has no finite copy."""
    nodes = jump_nodes(systems)
    if nodes.where(F.col("node") == F.lit(start)).isEmpty():
        return systems.sparkSession.createDataFrame([], "system_name string, hops bigint")
    bfs = breadth_first(jump_edges(systems, max_jump), start)
    return bfs.select(F.col("node").alias("system_name"), "hops")


def path_from_search(search: DataFrame, target: str) -> list[str]:
    """Names from the search start to ``target`` along parent links; empty when unreached.

    Each step back reads only the level one hop closer to the start, which
    the search stores as its own folder, so a step scans one level, not the
    whole search.
    """
    row = search.where(F.col("node") == F.lit(target)).select("parent", "hops").first()
    if row is None:
        return []
    path = [target]
    parent, level = row["parent"], row["hops"]
    while parent is not None:
        path.append(parent)
        level -= 1
        row = (search.where((F.col("hops") == F.lit(level)) & (F.col("node") == F.lit(parent)))
               .select("parent").first())
        parent = row["parent"] if row else None
    path.reverse()
    return path


def farthest_node(search: DataFrame) -> str | None:
    """The reachable node with the most hops, ties to the smaller name."""
    row = search.orderBy(F.desc("hops"), F.asc("node")).select("node").first()
    return row["node"] if row else None


def fewest_jumps_path(systems: DataFrame, max_jump: float, start: str,
                      target: str | None = None) -> DataFrame:
    """(step, system_name) along one shortest chain of jumps from ``start`` to ``target``.

    Without a target, the reachable system farthest in jumps is used. The
    search stops at the target's level; the chain is then read back along
    parent links, so only the path itself reaches the driver.
    """
    spark = systems.sparkSession
    schema = "step bigint, system_name string"
    nodes = jump_nodes(systems)
    if nodes.where(F.col("node") == F.lit(start)).isEmpty():
        return spark.createDataFrame([], schema)
    search = breadth_first(jump_edges(systems, max_jump), start, stop_at=target)
    if target is None:
        target = farthest_node(search)
    path = path_from_search(search, target)
    return spark.createDataFrame([(i, name) for i, name in enumerate(path)], schema)
