"""Near duplicates among embeddings through an inverted multi-index.

Each half of the vectors has its own codebook; a pair of codewords is a cell
of the grid that they span. A vector is stored in its own cell and looks for
neighbours in the cells nearest to it, in order of distance, as many as a
trial on a sample needs for the wanted recall. Every candidate is verified in
double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlane.operators.graph import component_labels
from starlane.session import materialize

CELLS_SCHEMA = "node bigint, weight bigint, home int, visits array<int>, vector binary"
LINKS_SCHEMA = "node bigint, linked bigint, leader bigint"


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points ** 2).sum(1)[:, None] - 2 * points @ centres.T + (centres ** 2).sum(1)


def _codebook(points: np.ndarray, words: int, rng: np.random.Generator) -> np.ndarray:
    """Centres of ``words`` clusters by k-means."""
    centres = points[rng.choice(len(points), min(words, len(points)), replace=False)]
    for _ in range(10):
        nearest = _distances(points, centres).argmin(1)
        for k in np.unique(nearest):
            centres[k] = points[nearest == k].mean(0)
    return centres


@dataclass
class MultiIndex:
    """Two codebooks and the number of cells that a search visits."""

    left: np.ndarray
    right: np.ndarray
    visited: int = 1

    def nearest_cells(self, vectors: np.ndarray, many: int) -> np.ndarray:
        """The ``many`` nearest cells of each vector, nearest first.

        A cell's distance is the sum of its halves' distances, so only
        codewords among the ``many`` nearest of their half can take part.
        """
        half = self.left.shape[1]
        left, right = _distances(vectors[:, :half], self.left), _distances(vectors[:, half:], self.right)
        by_left, by_right = left.argsort(1)[:, :many], right.argsort(1)[:, :many]
        sums = (np.take_along_axis(left, by_left, 1)[:, :, None] + np.take_along_axis(right, by_right, 1)[:, None, :])
        cells = by_left[:, :, None] * len(self.right) + by_right[:, None, :]
        order = sums.reshape(len(vectors), -1).argsort(1, kind="stable")[:, :many]
        return np.take_along_axis(cells.reshape(len(vectors), -1), order, 1)


def fit_index(sample: np.ndarray, words: int, cosine: float, recall: float, seed: int = 3) -> MultiIndex:
    """Codebooks from unit vectors, and the cells to visit so that ``recall`` of neighbours are met.

    The trial places a neighbour at exactly the smallest linking cosine from
    up to 1000 vectors drawn from the whole sample, in a random direction, and notes how many cells a
    search visits before it reaches the neighbour's own.
    """
    rng = np.random.default_rng(seed)
    half = sample.shape[1] // 2
    index = MultiIndex(_codebook(sample[:, :half], words, rng), _codebook(sample[:, half:], words, rng))
    tried = sample[rng.choice(len(sample), min(1000, len(sample)), replace=False)]
    aside = rng.normal(size=tried.shape)
    aside -= (aside * tried).sum(1, keepdims=True) * tried
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    near = cosine * tried + (1 - cosine ** 2) ** 0.5 * aside
    cells = len(index.left) * len(index.right)
    order = np.concatenate([index.nearest_cells(part, cells) for part in np.array_split(tried, 20) if len(part)])
    steps = (order == index.nearest_cells(near, 1)).argmax(1) + 1
    index.visited = int(np.quantile(steps, recall, method="higher"))
    return index


def links_in_cell(group: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Links of the vectors stored in or visiting one cell: a count and a leader for each linked vector.

    A pair needs one vector that is stored here. If each visits the other's
    cell, the pair is met twice and counts where the stored one has the
    smaller id.
    """
    vectors = np.stack([np.frombuffer(v) for v in group["vector"]])
    node, weight, home = (group[c].to_numpy() for c in ("node", "weight", "home"))
    cell, block, other = (int(group[c].iloc[0]) for c in ("cell", "block", "other"))
    own = group["own"].to_numpy()
    stored = np.flatnonzero(home == cell)
    a, b = np.nonzero(vectors[stored] @ vectors.T >= cosine)
    a = stored[a]
    fits = (a != b) & ((own[a] != own[b]) | (block == other))
    a, b = a[fits], b[fits]
    if len(a):
        visits = np.stack(group["visits"].to_numpy())
        mutual = np.concatenate([(visits[x] == home[y][:, None]).any(1) for x, y in zip(
            np.array_split(a, len(a) // 100_000 + 1), np.array_split(b, len(a) // 100_000 + 1))])
        once = (home[b] == cell) | ~mutual | (node[a] < node[b])
        a, b = a[once], b[once]
    linked = np.zeros(len(node), np.int64)
    np.add.at(linked, a, weight[b])
    visitor = home[b] != cell  # pairs stored here come up from both sides
    np.add.at(linked, b[visitor], weight[a[visitor]])
    leader = node.copy()
    while len(a):
        before = leader.copy()
        np.minimum.at(leader, a, leader[b])
        np.minimum.at(leader, b, leader[a])
        if (leader == before).all():
            break
    return pd.DataFrame({"node": node, "linked": linked, "leader": leader})[linked > 0]


def link_embeddings(embeddings: DataFrame, cosine: float = 0.95, recall: float = 0.99, cell_size: int = 500,
                    block_size: int = 2000, sample_size: int = 8192) -> DataFrame:
    """Per vector: how many others it links with, and the smallest vec_id that links reach.

    Takes ``vec_id`` and ``embedding``. The codebooks are learned from about
    ``sample_size`` vectors; every vector is indexed and searched. Equal
    vectors are compared once and counted as often as they occur. Vectors
    that are null, zero, not finite or not of the table's usual length link
    with nothing. An empty table gives no rows.
    """
    vector = F.col("embedding").cast("array<double>")
    norm = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x))
    rows = materialize(embeddings.select("vec_id", vector.alias("_vector"), norm.alias("_norm"))
                       .withColumn("_key", F.when((F.col("_norm") > 0) & (F.col("_norm") < float("inf")) & F.col("vec_id").isNotNull(),
                                                  F.xxhash64("_vector"))), "vectors")
    usual = rows.where(F.col("_key").isNotNull()).groupBy(F.size("_vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if usual is None:
        return rows.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    distinct = materialize(rows.where(F.col("_key").isNotNull() & (F.size("_vector") == usual["n"])).groupBy("_key").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("weight"),
        F.first(F.transform("_vector", lambda x: x / F.col("_norm"))).alias("vector")), "distinct-vectors")
    total = distinct.count()
    words = int(min(1024, max(1, round((total / cell_size) ** 0.5))))
    chance = F.shiftrightunsigned(F.xxhash64(F.lit("sample"), "node"), 11) / float(1 << 53)
    sample = distinct.where(chance < sample_size / total).select("node", "vector").toPandas().sort_values("node")
    index = fit_index(np.stack(sample["vector"].to_numpy()), words, cosine, recall)
    shared = embeddings.sparkSession.sparkContext.broadcast(index)

    def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                vectors = np.stack(part["vector"].to_numpy())
                visits = shared.value.nearest_cells(vectors, shared.value.visited).astype(np.int32)
                yield pd.DataFrame({"node": part["node"].to_numpy(), "weight": part["weight"].to_numpy(), "home": visits[:, 0],
                                    "visits": list(visits), "vector": [v.tobytes() for v in vectors]})

    placed = materialize(distinct.select("node", "weight", "vector").mapInPandas(cells, CELLS_SCHEMA), "vector-cells")
    # One row per cell, at most 1024 x 1024 of them.
    sizes = placed.select(F.explode("visits").alias("cell")).groupBy("cell").agg(
        F.ceil(F.count("*") / block_size).cast("int").alias("_blocks"))
    met = (placed.withColumn("cell", F.explode("visits")).join(sizes, "cell")
           .withColumn("own", F.pmod(F.xxhash64("node"), F.col("_blocks")).cast("int"))
           .withColumn("_pair", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
           .withColumn("block", F.least("own", "_pair")).withColumn("other", F.greatest("own", "_pair")))
    links = materialize(met.drop("_pair", "_blocks").groupBy("cell", "block", "other").applyInPandas(
        lambda group: links_in_cell(group, cosine), LINKS_SCHEMA), "vector-links")
    labels = component_labels(links.select(F.col("node").alias("src"), F.col("leader").alias("dst")))
    known = (distinct.select("_key", "node", "weight").join(links.groupBy("node").agg(F.sum("linked").alias("linked")), "node", "left")
             .join(labels, "node", "left")
             .select(F.col("_key").alias("_class"), (F.col("weight") - 1 + F.coalesce("linked", F.lit(0))).alias("_links"),
                     F.coalesce("component", "node").alias("_component")))
    return (rows.join(materialize(known, "vector-classes"), F.col("_key") == F.col("_class"), "left")
            .select("vec_id", F.coalesce("_links", F.lit(0)).cast("bigint").alias("n_links"),
                    F.coalesce("_component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
