"""Systems whose loss would split their jump region.

A breadth-first tree spans each region. Every jump outside the tree closes a
loop with it, and the tree jumps on one loop survive the loss of any single
system on it together. Joining the jumps of overlapping loops gives blocks; a
system that belongs to several blocks is all that holds them together. A tree
jump is named after its lower end.

The rounds send the same systems many times, so they work on numbers given in
the order of the names, and the names return at the end.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlane.operators.graph import connected_components, jump_edges, jump_nodes
from starlane.operators.ranking import rank_rows
from starlane.session import materialize


def spanning_levels(roots: DataFrame, edges: DataFrame) -> list[DataFrame]:
    """(node, parent, depth) by levels of breadth-first trees from all roots at once; edges in both directions."""
    levels = [materialize(roots.select("node", F.lit(None).cast(roots.schema["node"].dataType).alias("parent"), F.lit(0).alias("depth")), "tree-level")]
    while True:
        reached = (edges.join(levels[-1].select(F.col("node").alias("src")), "src")
                   .groupBy(F.col("dst").alias("node")).agg(F.min("src").alias("parent")))
        for level in levels[-2:]:
            reached = reached.join(level.select("node"), "node", "left_anti")
        level = materialize(reached.withColumn("depth", F.lit(len(levels))), "tree-level")
        if level.isEmpty():
            return levels
        levels.append(level)


def loop_links(levels: list[DataFrame], edges: DataFrame) -> DataFrame:
    """(src, dst) pairs of tree jumps that lie side by side on some loop.

    Every jump outside the tree is followed up the tree from both ends, level
    by level from the deepest, until they meet. Pairs of ends that have
    reached the same two systems go on as one.
    """
    tree = reduce(DataFrame.unionByName, levels)
    at = lambda end: tree.select(F.col("node").alias(end), F.col("parent").alias(f"{end}_up"), F.col("depth").alias(f"{end}_depth"))
    outside = materialize(edges.where(F.col("src") < F.col("dst")).join(at("src"), "src").join(at("dst"), "dst")
                          .where(~F.col("dst").eqNullSafe(F.col("src_up")) & ~F.col("src").eqNullSafe(F.col("dst_up"))), "outside-jumps")
    links = []
    # Ends differ by one level at most; the deeper one goes first, so that all pairs become level.
    deeper = F.col("src_depth") > F.col("dst_depth")
    uneven = (outside.where(F.col("src_depth") != F.col("dst_depth"))
              .select(F.when(deeper, F.col("src")).otherwise(F.col("dst")).alias("low"),
                      F.when(deeper, F.col("src_up")).otherwise(F.col("dst_up")).alias("a"),
                      F.when(deeper, F.col("dst")).otherwise(F.col("src")).alias("b"),
                      F.least("src_depth", "dst_depth").alias("depth")))
    links.append(uneven.select(F.col("low").alias("src"), F.col("a").alias("dst")))
    level_pairs = materialize(uneven.select("a", "b", "depth").unionByName(
        outside.where(F.col("src_depth") == F.col("dst_depth")).select(F.col("src").alias("a"), F.col("dst").alias("b"), F.col("src_depth").alias("depth")))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "depth").distinct(), "loop-ends")
    climbing = level_pairs.limit(0).select("a", "b")
    for depth in range(len(levels) - 1, 0, -1):
        up = levels[depth].select("node", "parent")
        here = (climbing.unionByName(level_pairs.where(F.col("depth") == depth).select("a", "b")).distinct()
                .join(up.select(F.col("node").alias("a"), F.col("parent").alias("a_up")), "a")
                .join(up.select(F.col("node").alias("b"), F.col("parent").alias("b_up")), "b"))
        here = materialize(here, "loop-ends")
        met = F.col("a_up") == F.col("b_up")
        links += [here.where(met).select(F.col("a").alias("src"), F.col("b").alias("dst")),
                  here.where(~met).select(F.col("a").alias("src"), F.col("a_up").alias("dst")),
                  here.where(~met).select(F.col("b").alias("src"), F.col("b_up").alias("dst"))]
        climbing = here.where(~met).select(F.least("a_up", "b_up").alias("a"), F.greatest("a_up", "b_up").alias("b"))
    return reduce(DataFrame.unionByName, links)


def subtree_sizes(levels: list[DataFrame]) -> DataFrame:
    """(node, parent, size) for every node, counting the node and all below it."""
    below, sizes = None, []
    for level in reversed(levels):
        own = level.select("node", "parent", F.lit(1).cast("bigint").alias("size"))
        if below is not None:
            sums = below.groupBy(F.col("parent").alias("node")).agg(F.sum("size").alias("below"))
            own = own.join(sums, "node", "left").select("node", "parent", (F.col("size") + F.coalesce("below", F.lit(0))).alias("size"))
        below = materialize(own, "subtree-sizes")
        sizes.append(below)
    return reduce(DataFrame.unionByName, sizes)


def region_cut_systems(systems: DataFrame, max_jump: float) -> DataFrame:
    """(system_name, component, parts, cut_off) of every system whose removal splits its region.

    ``parts`` is the number of parts left, ``cut_off`` the number of systems
    outside the largest. The rounds follow the depth of the regions.
    """
    names = materialize(rank_rows(jump_nodes(systems), [F.asc("node")], "number"), "system-numbers")
    numbered = (systems.join(names.withColumnRenamed("node", "system_name"), "system_name")
                .select(F.col("number").alias("system_name"), "x", "y", "z"))
    edges = materialize(jump_edges(numbered, max_jump), "jump-edges")
    regions = materialize(connected_components(names.select(F.col("number").alias("node")), edges), "jump-regions")
    levels = spanning_levels(regions.where(F.col("node") == F.col("component")).select("node"), edges)
    sizes = materialize(subtree_sizes(levels), "subtree-sizes")
    jumps = sizes.where(F.col("parent").isNotNull())
    blocks = materialize(connected_components(jumps.select("node"), loop_links(levels, edges))
                         .withColumnRenamed("component", "block"), "jump-blocks")
    # Below a system hang the parts that it joins, one for each block of the jumps down from it ...
    down = (jumps.join(blocks, "node").groupBy(F.col("parent").alias("node"), "block").agg(F.sum("size").alias("part"))
            .join(blocks.withColumnRenamed("block", "own"), "node", "left")
            .where(~F.col("block").eqNullSafe(F.col("own"))))
    below = down.groupBy("node").agg(F.count("*").alias("hanging"), F.sum("part").alias("hanging_size"), F.max("part").alias("largest"))
    # ... and the rest of the region, unless it is the root, is the part above.
    totals = sizes.where(F.col("parent").isNull()).select(F.col("node").alias("component"), F.col("size").alias("total"))
    above = F.col("total") - 1 - F.col("hanging_size")
    found = (below.join(regions, "node").join(totals, "component")
             .select("node", "component",
                     (F.col("hanging") + (above > 0).cast("bigint")).alias("parts"),
                     (F.col("total") - 1 - F.greatest("largest", above)).alias("cut_off"))
             .where(F.col("parts") >= 2))
    named = lambda number, name: names.select(F.col("number").alias(number), F.col("node").alias(name))
    return (found.join(named("node", "system_name"), "node").join(named("component", "region"), "component")
            .select("system_name", F.col("region").alias("component"), "parts", "cut_off"))
