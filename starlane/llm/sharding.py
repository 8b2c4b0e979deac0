"""Shards drawn down a weighted tree of regions, racks and shards."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlane.llm.numbering import number_within

ROOT = "root"


def shard_tree(shards: int, planned: int = 16, racks_of: int = 4, regions_of: int = 2) -> list[tuple[str, str, int, float]]:
    """(region, rack, shard, weight) for ``shards`` equal shards.

    The first ``planned`` shards fill racks and regions evenly; each later
    one comes as a region of its own, so that rows move only into it. A shard
    added to an existing rack would also deal that rack's rows anew.
    """
    tree = []
    for shard in range(shards):
        rack = shard // racks_of if shard < planned else shard
        region = rack // regions_of if shard < planned else shard
        tree.append((f"region-{region}", f"rack-{rack}", shard, 1.0))
    return tree


def _children(tree: list[tuple[str, str, int, float]]) -> dict[str, dict[str, float]]:
    """Each inner node's children with the weight below them."""
    below: dict[str, dict[str, float]] = defaultdict(lambda: defaultdict(float))
    for region, rack, shard, weight in tree:
        for parent, child in ((ROOT, region), (region, rack), (rack, str(shard))):
            below[parent][child] += weight
    return below


def drawn_shard(key: Column, tree: list[tuple[str, str, int, float]]) -> Column:
    """The shard that ``key`` reaches: at each level the child with the smallest weighted draw.

    A child's draw is -ln(u) / weight with u hashed from the key and the
    child's name, so each child gets its weight's share, and a changed weight
    only moves keys into or out of the subtree that it belongs to.
    """
    nodes = F.create_map(*[x for parent, children in _children(tree).items() for x in (
        F.lit(parent), F.array(*[F.struct(F.lit(c).alias("name"), F.lit(w).alias("weight"))
                                 for c, w in sorted(children.items())]))])

    def draw(child: Column) -> Column:
        u = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + 0.5) / float(1 << 53)
        return F.struct((-F.log(u) / child["weight"]).alias("draw"), child["name"].alias("name"))

    at: Column = F.lit(ROOT)
    for _ in range(3):
        at = F.array_min(F.transform(F.element_at(nodes, at), draw))["name"]
    return at.cast("int")


def shard_documents(documents: DataFrame, shards: int = 16) -> DataFrame:
    """Each document's shard, its place there, and its shard if there were one more.

    Takes ``doc_id`` and ``text``. The shard depends on doc_id and the number
    of shards alone: repeated ids share a shard, and rows without an id all
    go to one. ``size`` is the text's UTF-8 bytes plus 1; a null text has none.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = documents.select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), drawn_shard(F.col("doc_id"), shard_tree(shards)).alias("shard"),
        drawn_shard(F.col("doc_id"), shard_tree(shards + 1)).alias("grown_shard"))
    return number_within(placed, "shard", "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def write_shards(documents: DataFrame, path: str, shards: int = 16) -> None:
    """Write whole documents into one folder per shard, in one pass without a shuffle."""
    (documents.withColumn("shard", drawn_shard(F.col("doc_id"), shard_tree(shards)))
     .write.partitionBy("shard").parquet(path))
