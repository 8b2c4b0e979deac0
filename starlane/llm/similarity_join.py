"""Exact Jaccard join of word n-gram sets through prefix trees.

Finding who to compare: the n-grams of a set are dealt into a number of parts
by their hash. Two sets that are similar enough differ in fewer n-grams than
there are parts, so at least one part is equal on both sides; the checksum of
each part is a signature, and only sets that share one are compared. Passages
that many documents share do not fill a whole part, so they cause no work.

The lower the threshold, the smaller the parts, until shared passages do fill
them. Then it is better to sign a set by its rarest n-grams: of two similar
sets ordered alike, the first few n-grams are never all different. Sets that
share one are compared only if their outlines, short bit patterns that differ
in no more places than the sets do, are close enough.

Comparing: the sets behind a signature are stored in a prefix tree in one
order of n-grams. A walk down the tree counts the overlap of every set with a
node once for all sets below it, and leaves a subtree when the n-grams that
remain could no longer make a link.

Equal sets are one node of the link graph, so copies are never paired.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlane.operators.graph import component_labels
from starlane.session import materialize

SHINGLED_SCHEMA = "doc_id bigint, text_key bigint, n_shingles bigint, set_key bigint, signatures array<bigint>"
RARE_SCHEMA = "doc_id bigint, text_key bigint, n_shingles bigint, set_key bigint, signatures array<bigint>, outline binary"
OUTLINE_WORDS = 16  # 64-bit words of an outline
COUNTERS = 1 << 20  # n-grams whose hashes have the same remainder are counted together
SLICES = 64  # parts of the table of counters
SETS_SCHEMA = "set_key bigint, node bigint, shingles binary"


def _mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit hashes so that sums and remainders of them are evenly spread."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def shingle_hashes(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word n-grams.

    A to Z are lower-cased; words end at ASCII white space. A text with fewer
    words than ``width`` is one n-gram, one without words has none.
    """
    from xxhash import xxh3_64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(width, len(words))
    found = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        found = _mixed(found + hashes[i:len(hashes) - size + 1 + i])
    return np.unique(found)


@dataclass(frozen=True)
class Threshold:
    """Sets link when 100 * intersection >= percent * union."""

    percent: int

    def rungs(self, size: int) -> list[int]:
        """Numbers of parts under which a set of ``size`` is signed.

        A pair is compared under the number that its smaller set needs: more
        than the two can differ in. Rounding up to few numbers lets most sets
        do with one; sets near a step are signed for both sides of it.
        """
        least = -(-self.percent * size // 100)
        return sorted({self._parts(least), self._parts(size)})

    def _parts(self, smaller: int) -> int:
        larger = 100 * smaller // self.percent
        needed = (100 - self.percent) * (smaller + larger) // (100 + self.percent) + 1
        rung = 1
        while rung - self.spare(rung) < needed:
            rung = max(rung + 1, rung * 3 // 2)
        return rung

    @staticmethod
    def spare(parts: int) -> int:
        """How many parts, equal or not, may go unsigned without losing a link."""
        return parts // 8 + (parts >= 4)

    def similar(self, overlap: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Whether ``overlap`` is enough for two sets with ``sizes`` elements together."""
        return (100 + self.percent) * overlap >= self.percent * sizes


def signatures(shingles: np.ndarray, threshold: Threshold) -> np.ndarray:
    """A checksum for each part of the set, under each number of parts.

    Parts of one or two n-grams, or none, say little and would bring unlike
    sets together. They are left out where a set has few enough of them that
    similar sets still share another part.
    """
    spread, found = _mixed(shingles), []
    for parts in threshold.rungs(len(shingles)):
        sums = np.zeros(parts, np.uint64)
        part = ((spread >> np.uint64(20)) % np.uint64(parts)).astype(np.int64)
        np.add.at(sums, part, spread)
        sums = _mixed(sums + np.arange(parts, dtype=np.uint64) + np.uint64(parts << 32))
        small = np.bincount(part, minlength=parts) < 3
        found.append(sums[~small] if small.sum() <= threshold.spare(parts) else sums)
    return np.concatenate(found).view(np.int64)


def ngram_levels(documents: DataFrame, width: int, counters: int = COUNTERS) -> np.ndarray:
    """How common the n-grams of each of ``counters`` hash remainders are over all texts, as ranks.

    The table has the same size for any corpus. It only orders the n-grams:
    a rare one that shares its counter with a common one costs time, not links.
    Counts travel as packed slices of the table, not as a row for each counter.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(counters, np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(counts, counter_of(shingle_hashes(text, width), counters), 1)
        slices = np.array_split(counts, SLICES)
        yield pd.DataFrame({"slice": range(SLICES), "counts": [zlib.compress(s.tobytes(), 1) for s in slices]})

    def added(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {}
        for batch in batches:
            for at, packed in zip(batch["slice"], batch["counts"]):
                sums[at] = sums.get(at, 0) + np.frombuffer(zlib.decompress(packed), np.int64)
        yield pd.DataFrame({"slice": list(sums), "counts": [s.tobytes() for s in sums.values()]})

    schema = "slice int, counts binary"
    found = (documents.select("text").where(F.col("text").isNotNull()).mapInPandas(counted, schema)
             .repartition("slice").mapInPandas(added, schema).collect())
    sums = {r["slice"]: np.frombuffer(r["counts"], np.int64) for r in found}
    counts = np.concatenate([sums[i] for i in range(SLICES)]) if sums else np.zeros(counters, np.int64)
    return np.unique(counts, return_inverse=True)[1].astype(np.uint32)


def counter_of(shingles: np.ndarray, counters: int) -> np.ndarray:
    return (shingles % np.uint64(counters)).astype(np.int64)


def rarest(shingles: np.ndarray, levels: np.ndarray, threshold: Threshold) -> np.ndarray:
    """The first n-grams from rare to common: so many that a similar set cannot lack them all."""
    needed = len(shingles) + (-threshold.percent * len(shingles)) // 100 + 1
    return shingles[np.argsort(levels[counter_of(shingles, len(levels))], kind="stable")[:needed]].view(np.int64)


def outline(shingles: np.ndarray) -> np.ndarray:
    """Bits that each n-gram flips one of, so that one n-gram more or less changes one bit."""
    place = (_mixed(shingles) >> np.uint64(20)) % np.uint64(64 * OUTLINE_WORDS)
    flips = np.bincount(place.astype(np.int64), minlength=64 * OUTLINE_WORDS)
    return np.packbits((flips % 2).astype(np.uint8)).view(np.uint64)


def close_outlines(sets: np.ndarray, threshold: Threshold) -> list[np.ndarray]:
    """(key, key) pairs that connect all sets whose sizes and outlines allow a link.

    Rows of ``sets`` are key, size and outline. A set that is connected is
    not compared again, so a group of near copies takes few comparisons.
    """
    sizes, left, pairs = sets[:, 1].astype(np.int64), np.arange(len(sets)), []
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            apart = np.bitwise_count(sets[left, 2:] ^ sets[at, 2:]).sum(1, dtype=np.int64)
            apart = np.maximum(apart, abs(sizes[left] - sizes[at]))
            together = sizes[left] + sizes[at]
            near = threshold.similar((together - apart) // 2, together)
            found = left[near]
            pairs.append(np.stack([np.full(len(found), sets[at, 0]), sets[found, 0]], 1))
            reached += found.tolist()
            left = left[~near]
    return pairs


def linked_sets(sets: list[np.ndarray], threshold: Threshold) -> np.ndarray:
    """For each of the distinct ``sets``, the first one that links lead to.

    The sets are put in a prefix tree with their commonest n-grams first.
    Every node is one range of the sorted sets; ``alive`` are the sets that
    can still be similar to some set below it, ``overlap`` what they share
    with the path so far.
    """
    sizes = np.array([len(s) for s in sets])
    tokens, place, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    position = np.empty(len(tokens), np.int64)
    position[np.argsort(-counts, kind="stable")] = np.arange(len(tokens))
    shared = int((counts > 1).sum())  # only these can add to an overlap
    paths = [np.sort(p) for p in np.split(position[place], np.cumsum(sizes)[:-1])]
    order = sorted(range(len(sets)), key=lambda i: paths[i].astype(">u4").tobytes())
    leader = np.arange(len(sets))

    def find(i: int) -> int:
        while leader[i] != i:
            leader[i] = leader[leader[i]]
            i = leader[i]
        return i

    # The membership table is made for some sets at a time to bound its size.
    step = max(1, 32_000_000 // max(1, shared))
    for first in range(0, len(sets), step):
        some = np.arange(first, min(first + step, len(sets)))
        member = np.zeros((shared, len(some)), np.uint8)
        for column, i in enumerate(some):
            member[paths[i][:np.searchsorted(paths[i], shared)], column] = 1
        nodes = [(0, len(order), 0, np.arange(len(some)), np.zeros(len(some), np.int64))]
        while nodes:
            low, high, depth, alive, overlap = nodes.pop()
            start, end = paths[order[low]], paths[order[high - 1]]
            common = min(len(start), len(end))
            differ = np.flatnonzero(start[depth:common] != end[depth:common])
            reach = depth + int(differ[0]) if len(differ) else common
            segment = start[depth:reach]
            segment = segment[:np.searchsorted(segment, shared)]
            if len(segment):
                overlap = overlap + member[segment][:, alive].sum(0, dtype=np.int64)
            below = sizes[order[low:high]]
            smallest, largest, own = below.min(), below.max(), sizes[some[alive]]
            open_ = threshold.similar(own, own + smallest) & threshold.similar(overlap + largest - reach, own + largest)
            alive, overlap = alive[open_], overlap[open_]
            if not len(alive):
                continue
            if len(start) == reach:
                for i in some[alive[threshold.similar(overlap, sizes[some[alive]] + len(start))]]:
                    a, b = sorted((find(int(i)), find(order[low])))
                    leader[b] = a
                low += 1
            if low < high:
                branch = np.array([paths[i][reach] for i in order[low:high]])
                cuts = [low, *(np.flatnonzero(np.diff(branch)) + low + 1).tolist(), high]
                nodes += [(a, b, reach, alive, overlap) for a, b in zip(cuts, cuts[1:])]
    return np.array([find(i) for i in range(len(sets))])


def set_keys(sets: list[np.ndarray]) -> pd.array:
    """A 64-bit key of each set; null for an empty one."""
    return pd.array([int(_mixed(s + np.uint64(len(s))).sum().view(np.int64)) if len(s) else None for s in sets], "Int64")


def shingled_documents(documents: DataFrame, width: int, threshold: Threshold) -> DataFrame:
    """Per row: set size, a 64-bit key of the set (null when empty) and its signatures."""

    def shingled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_hashes(t if isinstance(t, str) else None, width) for t in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].astype("Int64"), "text_key": batch["text_key"],
                "n_shingles": [len(s) for s in sets],
                "set_key": set_keys(sets),
                "signatures": [signatures(s, threshold) if len(s) else [] for s in sets]})

    return documents.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInPandas(shingled, SHINGLED_SCHEMA)


def rare_signed_documents(documents: DataFrame, width: int, threshold: Threshold) -> DataFrame:
    """As ``shingled_documents``, with the rarest n-grams as signatures and the set's outline."""
    levels = documents.sparkSession.sparkContext.broadcast(ngram_levels(documents, width))

    def shingled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_hashes(t if isinstance(t, str) else None, width) for t in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].astype("Int64"), "text_key": batch["text_key"],
                "n_shingles": [len(s) for s in sets], "set_key": set_keys(sets),
                "signatures": [rarest(s, levels.value, threshold) if len(s) else [] for s in sets],
                "outline": [outline(s).tobytes() for s in sets]})

    return documents.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInPandas(shingled, RARE_SCHEMA)


def block_pairs(key: Column, n: Column, most: int) -> Column:
    """The blocks in which a member of a group of ``n`` meets all others, ``most`` or so at a time.

    The group is cut into blocks by hash, and every two blocks meet in one of their own.
    """
    blocks = F.ceil(n / most).cast("int")
    own = F.pmod(F.xxhash64(key), blocks).cast("int")
    return F.transform(F.filter(F.sequence(F.lit(0), blocks - 1), lambda b: (blocks == 1) | (b != own)),
                       lambda b: F.least(b, own) * blocks + F.greatest(b, own))


def rare_links(rows: DataFrame, threshold: Threshold, group_size: int = 10_000) -> DataFrame:
    """(src, dst) set keys that connect all sets with a rare n-gram in common and close outlines."""
    sets = rows.where(F.col("doc_id").isNotNull() & F.col("set_key").isNotNull()).dropDuplicates(["set_key"])
    sets = materialize(sets.select("set_key", "n_shingles", "signatures", "outline"), "distinct-sets")
    signed = sets.select("set_key", F.explode("signatures").alias("signature"))
    shared = signed.groupBy("signature").agg(F.count("*").alias("_n")).where(F.col("_n") > 1)
    met = (signed.join(shared, "signature")
           .select("set_key", "signature", F.explode(block_pairs(F.col("set_key"), F.col("_n"), group_size)).alias("block"))
           .join(sets.select("set_key", "n_shingles", "outline"), "set_key")
           .groupBy("signature", "block").agg(F.collect_list(F.struct("set_key", "n_shingles", "outline")).alias("sets"))
           .select("sets.set_key", "sets.n_shingles", "sets.outline"))

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = [np.zeros((0, 2), np.uint64)]
            for keys, sizes, outlines in zip(batch["set_key"], batch["n_shingles"], batch["outline"]):
                bits = np.frombuffer(b"".join(outlines), np.uint64).reshape(-1, OUTLINE_WORDS)
                pairs += close_outlines(np.column_stack([keys.view(np.uint64), sizes.view(np.uint64), bits]), threshold)
            found = np.unique(np.concatenate(pairs), axis=0).view(np.int64)
            yield pd.DataFrame({"src": found[:, 0], "dst": found[:, 1]})

    return met.mapInPandas(links, "src bigint, dst bigint").distinct()


def part_links(rows: DataFrame) -> DataFrame:
    """(src, dst) set keys that connect all sets with the checksum of a part in common."""
    signed = rows.where(F.col("doc_id").isNotNull()).select("set_key", F.explode("signatures").alias("signature"))
    shared = (signed.groupBy("signature").agg(F.min("set_key").alias("dst"), F.max("set_key").alias("_high"))
              .where(F.col("dst") != F.col("_high")).drop("_high"))
    return signed.join(shared, "signature").select(F.col("set_key").alias("src"), "dst")


def compared_groups(links: DataFrame, group_size: int) -> DataFrame:
    """(set_key, cluster, block): the groups in which sets are compared.

    Sets that ``links`` connect, directly or through others, are one cluster,
    so that each set is sent to one place. A cluster of more than
    ``group_size`` sets is cut into blocks, and every two blocks are compared
    in a task of their own, so no task holds a large cluster.
    """
    labels = materialize(component_labels(links), "compared-clusters")
    clusters = labels.unionByName(labels.select(F.col("component").alias("node"), "component").distinct())
    sizes = labels.groupBy("component").agg((F.count("*") + 1).alias("_n"))
    return clusters.join(sizes, "component").select(
        F.col("node").alias("set_key"), F.col("component").alias("cluster"),
        F.explode(block_pairs(F.col("node"), F.col("_n"), group_size)).alias("block"))


def set_links(documents: DataFrame, rows: DataFrame, candidates: DataFrame, width: int, threshold: Threshold,
              group_size: int) -> DataFrame:
    """(src, dst) links, enough to connect all sets that links connect; a set goes by its smallest doc_id."""
    groups = materialize(compared_groups(candidates, group_size), "compared-groups")
    chosen = (rows.where(F.col("doc_id").isNotNull()).groupBy("set_key")
              .agg(F.min(F.struct("doc_id", "text_key")).alias("_first"))
              .join(groups.select("set_key").distinct(), "set_key")
              .select("set_key", F.col("_first.doc_id").alias("node"), F.col("_first.text_key").alias("_text_key")))

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"set_key": batch["set_key"], "node": batch["node"],
                                "shingles": [shingle_hashes(t, width).tobytes() for t in batch["text"]]})

    def links(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("set_key").sort_values("node", ignore_index=True)
        node = group["node"].to_numpy()
        first = linked_sets([np.frombuffer(s, np.uint64) for s in group["shingles"]], threshold)
        moved = first != np.arange(len(first))
        return pd.DataFrame({"src": node[moved], "dst": node[first[moved]]})

    texts = documents.select(F.col("doc_id").alias("_doc_id"), F.xxhash64("text").alias("_key"), "text")
    found = (texts.join(chosen, (F.col("_doc_id") == F.col("node")) & (F.col("_key") == F.col("_text_key")))
             .select("set_key", "node", "text").mapInPandas(sets, SETS_SCHEMA))
    return found.join(groups, "set_key").groupBy("cluster", "block").applyInPandas(links, "src bigint, dst bigint")


def similar_components(documents: DataFrame, width: int = 3, percent: int = 90, group_size: int = 1000,
                       by_rarest: bool = False) -> DataFrame:
    """Per document: the size of its n-gram set and the smallest doc_id that links reach.

    Takes ``doc_id`` and ``text``. Documents link when 100 * intersection is
    at least ``percent`` * union; every link counts, however large the group
    of copies. Null and blank texts have an empty set and link with nothing.
    Rows that share a doc_id count as linked; rows without one get a null
    component and link nothing. An empty table gives no rows.

    ``by_rarest`` finds whom to compare by rare n-grams instead of parts, which
    is faster below some 85 %. The result is the same.
    """
    threshold = Threshold(percent)
    signed = rare_signed_documents if by_rarest else shingled_documents
    rows = materialize(signed(documents, width, threshold), "shingled-documents")
    candidates = rare_links(rows, threshold) if by_rarest else part_links(rows)
    labels = component_labels(set_links(documents, rows, candidates, width, threshold, group_size))
    nodes = (rows.where(F.col("doc_id").isNotNull() & F.col("set_key").isNotNull())
             .groupBy("set_key").agg(F.min("doc_id").alias("node")))
    known = materialize(nodes.join(labels, "node", "left").select(
        F.col("set_key").alias("_set"), F.coalesce("component", "node").alias("_component")), "set-components")
    return (rows.join(known, F.col("set_key") == F.col("_set"), "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("_component", "doc_id"))
                    .alias("component_id")))


def keep_one_of_each(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents with one left of each group of near copies: the one with the smallest doc_id.

    Near copies share ``percent`` or more of their ``width``-word n-grams. Of
    repeated rows with the kept id one stays. Rows without an id all stay.
    """
    kept = (similar_components(documents, width, percent, by_rarest=True).where(F.col("doc_id") == F.col("component_id"))
            .select(F.col("doc_id").alias("_kept")).distinct())
    with_id = documents.join(kept, F.col("doc_id") == F.col("_kept"), "left_semi").dropDuplicates(["doc_id"])
    return with_id.unionByName(documents.where(F.col("doc_id").isNull()))
