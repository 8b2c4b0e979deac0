"""Exact BM25 top-k search over sharded inverted indexes, for many queries at once.

Each shard holds the postings of its documents. It scores a block of queries
together: common terms by a product of matrices in single precision, the
others along their postings. Documents that may be among a query's best k
within that precision are then scored exactly. Shards weigh terms with
statistics of the whole corpus, so merging their best k is exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from starlane.session import materialize

K1, B = 1.2, 0.75
TOGETHER = 32  # queries that are scored at once
COMMON_SHARE, MOST_COMMON = 20, 1024  # common terms stand in a 20th of all documents or more; at most so many
MARGIN = 2e-4  # above the relative error of a sum of MOST_COMMON products in single precision
INDEX_SCHEMA = "n_words bigint, doc_ids binary, sizes binary, terms binary, counts binary, posted binary, times binary"
HITS_SCHEMA = "query_id bigint, doc_id bigint, score double"


def term_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of a text's words: ASCII white space separates, A to Z are lower-cased."""
    from xxhash import xxh3_64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)).view(np.int64)


def build_shards(documents: DataFrame, shard_size: int = 5000) -> DataFrame:
    """One row for each shard of up to ``shard_size`` documents: ids, sizes, and postings by term."""

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, shard_size):
                part = batch.slice(at, shard_size)
                distinct = [np.unique(term_hashes(t.as_py()), return_counts=True) for t in part["text"]]
                sizes = np.array([d[1].sum() for d in distinct], np.int32)
                owner = np.repeat(np.arange(len(distinct), dtype=np.int32), [len(d[0]) for d in distinct])
                flat = np.concatenate([d[0] for d in distinct])
                order = np.argsort(flat, kind="stable")
                terms, counts = np.unique(flat, return_counts=True)
                times = np.concatenate([d[1] for d in distinct]).astype(np.int32)
                found = {"doc_ids": part["doc_id"].to_numpy(), "sizes": sizes, "terms": terms, "counts": counts.astype(np.int32),
                         "posted": owner[order], "times": times[order]}
                yield pa.RecordBatch.from_pydict({"n_words": [int(sizes.sum())], **{k: [v.tobytes()] for k, v in found.items()}})

    return documents.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("bigint"), "text").mapInArrow(shards, INDEX_SCHEMA)


def term_frequencies(index: DataFrame) -> DataFrame:
    """(term, df): the number of documents with each term, over all shards."""

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for terms, counts in zip(batch["terms"], batch["counts"]):
                yield pa.RecordBatch.from_pydict({"term": np.frombuffer(terms.as_buffer(), np.int64),
                                                  "df": np.frombuffer(counts.as_buffer(), np.int32).astype(np.int64)})

    return (index.select("terms", "counts").mapInArrow(frequencies, "term bigint, df bigint")
            .groupBy("term").agg(F.sum("df").alias("df")))


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the ranges that begin at ``starts``, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


@dataclass
class Questions:
    """Queries that are searched together: the weight of each (query, term), ordered by query and term."""

    ids: np.ndarray
    first: np.ndarray   # per query, its first entry below; one more at the end
    term: np.ndarray    # position in ``terms``
    weight: np.ndarray
    terms: np.ndarray   # different terms in order
    column: np.ndarray  # per term, its column among the common terms, or -1

    @classmethod
    def of(cls, queries: Iterable[Row], documents: int) -> Questions:
        """From rows of query_id, terms, weights and dfs, for a corpus of so many documents."""
        rows = [(q["query_id"], np.array(q["terms"], np.int64), np.array(q["weights"], np.float64), np.array(q["dfs"], np.int64))
                for q in queries]
        terms, weights, dfs = (np.concatenate([r[i] for r in rows]) if rows else np.zeros(0, np.int64) for i in (1, 2, 3))
        terms, at, term = np.unique(terms, return_index=True, return_inverse=True)
        often = np.flatnonzero(dfs[at] * COMMON_SHARE >= documents)
        often = np.sort(often[np.argsort(-dfs[at][often], kind="stable")[:MOST_COMMON]])
        column = np.full(len(terms), -1, np.int32)
        column[often] = np.arange(len(often))
        return cls(np.array([r[0] for r in rows], np.int64), np.cumsum([0] + [len(r[1]) for r in rows]),
                   term.astype(np.int32), weights, terms, column)


@dataclass
class Shard:
    """A shard's postings, ordered by term, with their BM25 share."""

    doc_ids: np.ndarray
    terms: np.ndarray
    first: np.ndarray  # per term, its first posting; one more at the end
    posted: np.ndarray
    share: np.ndarray

    @classmethod
    def load(cls, index: pa.RecordBatch, row: int, mean_size: float) -> Shard:
        doc_ids, terms = (np.frombuffer(index[c][row].as_buffer(), np.int64) for c in ("doc_ids", "terms"))
        sizes, counts, posted, times = (np.frombuffer(index[c][row].as_buffer(), np.int32) for c in ("sizes", "counts", "posted", "times"))
        share = times * (K1 + 1) / (times + (K1 * (1 - B + B * sizes / mean_size))[posted])
        return cls(doc_ids, terms, np.concatenate([[0], np.cumsum(counts)]), posted, share)

    def best(self, asked: Questions, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """query_ids, doc_ids and scores of each query's k best documents, ties to the smaller id."""
        if not len(self.terms) or not len(asked.terms):
            return
        place = np.minimum(np.searchsorted(self.terms, asked.terms), len(self.terms) - 1)
        length = np.where(self.terms[place] == asked.terms, self.first[place + 1] - self.first[place], 0)
        often = np.flatnonzero(asked.column >= 0)
        at = _ranges(self.first[place[often]], length[often])
        common = np.zeros((len(self.doc_ids), len(often)))
        common[self.posted[at], np.repeat(np.arange(len(often)), length[often])] = self.share[at]
        rough = common.astype(np.float32)
        for start in range(0, len(asked.ids), TOGETHER):
            yield self._best_of(asked, start, min(start + TOGETHER, len(asked.ids)), k, place, length, common, rough)

    def _best_of(self, asked: Questions, start: int, end: int, k: int, place: np.ndarray, length: np.ndarray,
                 common: np.ndarray, rough: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The same for the queries from ``start`` to ``end``; ``common`` and ``rough`` hold the common terms' shares by document."""
        many, size = end - start, len(self.doc_ids)
        entries = slice(asked.first[start], asked.first[end])
        term, weight = asked.term[entries], asked.weight[entries]
        query = np.repeat(np.arange(many), np.diff(asked.first[start:end + 1]))
        column = asked.column[term]
        weights = np.zeros((many, common.shape[1]))
        weights[query[column >= 0], column[column >= 0]] = weight[column >= 0]
        rare = (column < 0) & (length[term] > 0)
        times = length[term[rare]]
        at = _ranges(self.first[place[term[rare]]], times)
        posted, share = self.posted[at], self.share[at]
        share *= np.repeat(weight[rare], times)
        ends = np.concatenate([[0], np.cumsum(times)])[np.searchsorted(query[rare], np.arange(many + 1))]
        of_rare = np.zeros((many, size))
        for row, a, b in zip(of_rare, ends[:-1], ends[1:]):
            row[:] = np.bincount(posted[a:b], share[a:b], size)
        scores = weights.astype(np.float32) @ rough.T
        scores += of_rare
        # All shares are positive, so single precision is off by less than MARGIN of a score.
        found_in, found = np.nonzero(scores >= np.maximum(_kth_or_less(scores, k) * (1 - MARGIN), np.finfo(np.float32).tiny)[:, None])
        exact = of_rare[found_in, found]
        for i in range(0, len(found), 4096):
            part = slice(i, i + 4096)
            exact[part] += (weights[found_in[part]] * common[found[part]]).sum(1)
        exact = np.round(exact, 9)
        order = np.lexsort((self.doc_ids[found], -exact, found_in))
        found_in, found, exact = found_in[order], found[order], exact[order]
        rank = np.arange(len(found_in)) - np.searchsorted(found_in, found_in)
        kept = (rank < k) & (exact > 0)
        return asked.ids[start:end][found_in[kept]], self.doc_ids[found[kept]], exact[kept]


def _kth_or_less(scores: np.ndarray, k: int) -> np.ndarray:
    """Per row, a value that at least k scores reach: the k-th largest of the maxima of up to 16 scores each."""
    many, size = scores.shape
    groups = size // 16 if size >= 32 * k else size
    if groups < k:
        return np.zeros(many, scores.dtype)
    whole = scores[:, :size // groups * groups].reshape(many, -1, groups).max(1)
    return np.partition(whole, -k, axis=1)[:, -k]


def search_documents(documents: DataFrame, queries: DataFrame, k: int = 10, query_block: int = 4000) -> DataFrame:
    """(query_id, rank, doc_id, score): the k best documents for each query by BM25.

    ``documents`` has ``doc_id`` and ``text``, ``queries`` has ``query_id``
    and ``text``. Queries go to all shards in blocks of about ``query_block``.
    Documents and queries without an id or words are not found and find
    nothing; ties go to the smaller doc_id; of repeated ids each row counts.
    """
    index = materialize(build_shards(documents), "search-index")
    size = index.agg(F.sum(F.length("doc_ids") / 8), F.sum("n_words")).first()
    total, words = size[0] or 0, size[1] or 0

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query, text in zip(batch["query_id"], batch["text"]):
                terms, times = np.unique(term_hashes(text.as_py()), return_counts=True)
                yield pa.RecordBatch.from_pydict({"query_id": np.full(len(terms), query.as_py()), "term": terms, "times": times})

    asked = (queries.where(F.col("query_id").isNotNull() & F.col("text").isNotNull()).select(F.col("query_id").cast("bigint"), "text")
             .mapInArrow(weighed, "query_id bigint, term bigint, times bigint"))
    weight = F.col("times") * F.log(1 + (total - F.col("df") + 0.5) / (F.col("df") + 0.5))
    blocks = max(1, -(-queries.count() // query_block))
    terms = materialize(asked.join(term_frequencies(index), "term").select("query_id", "term", weight.alias("weight"), "df")
                        .groupBy("query_id").agg(F.sort_array(F.collect_list(F.struct("term", "weight", "df"))).alias("_terms"))
                        .select("query_id", F.col("_terms.term").alias("terms"), F.col("_terms.weight").alias("weights"),
                                F.col("_terms.df").alias("dfs"), F.pmod(F.xxhash64("query_id"), F.lit(blocks)).alias("block")), "search-queries")
    found = [_search_block(index, Questions.of(terms.where(F.col("block") == b).toLocalIterator(), total), words / max(total, 1), k)
             for b in range(blocks)]
    hits = found[0]
    for more in found[1:]:
        hits = hits.unionByName(more)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return (hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("bigint").alias("rank"), "doc_id", "score"))


def _search_block(index: DataFrame, asked: Questions, mean_size: float, k: int) -> DataFrame:
    """The k best documents of every shard for one block of queries."""
    shared = index.sparkSession.sparkContext.broadcast(asked)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                for query_ids, doc_ids, scores in Shard.load(batch, row, mean_size).best(shared.value, k):
                    yield pa.RecordBatch.from_pydict({"query_id": query_ids, "doc_id": doc_ids, "score": scores})

    return index.drop("n_words").mapInArrow(search, HITS_SCHEMA)
