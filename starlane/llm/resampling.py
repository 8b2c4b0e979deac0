"""Importance resampling of documents towards a target text distribution.

Words fall into hashed buckets. A bucket's gain says how much more frequent it
is in the target texts than in the documents; a document weighs the sum of its
words' gains, and a random draw added to the weight makes the highest scores a
weighted sample without replacement. The score of the last document drawn is
found by weighted median-of-medians selection: each partition names the median
of what it has left, the median of those, weighted by the partitions' sizes,
splits the rest, and at least a quarter of it is discarded each time. Only the
winners are sorted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlane.llm.words import words_of
from starlane.operators.ranking import rank_rows
from starlane.session import materialize


class Buckets(dict):
    """Bucket of each feature, remembered up to a limit; asking for a new feature adds it."""

    def __init__(self, count: int, remembered: int = 200_000):
        super().__init__()
        self.count, self.remembered = count, remembered

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= self.remembered:
            self.clear()
        bucket = self[feature] = zlib.crc32(feature) % self.count
        return bucket

    def of_words(self, words: list[bytes], longest: int) -> np.ndarray:
        """Buckets of all runs of 1 to ``longest`` consecutive words, repeats included."""
        runs = words + [b" ".join(words[i:i + n]) for n in range(2, longest + 1) for i in range(len(words) - n + 1)]
        return np.fromiter(map(self.__getitem__, runs), np.int64, len(runs))


def bucket_counts(texts: DataFrame, buckets: int, longest: int) -> np.ndarray:
    """How many features of all texts fall into each bucket; one array of ``buckets`` numbers."""
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = Buckets(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(known.of_words(words_of(text.as_py()), longest), minlength=buckets)
        used = total.nonzero()[0]
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})

    found = (texts.select(F.col("text").cast("binary")).mapInArrow(counts, "bucket bigint, n bigint")
             .groupBy("bucket").agg(F.sum("n")).collect())
    total = np.zeros(buckets, np.int64)
    for bucket, n in found:
        total[bucket] = n
    return total


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed bucket frequencies, target over documents, rounded down."""
    s, t, buckets = documents.astype(float), target.astype(float), len(documents)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets)))).astype(np.int64)


def weigh_documents(documents: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of every document."""
    shared = documents.sparkSession.sparkContext.broadcast(gains)

    def weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, of_bucket = Buckets(len(shared.value)), shared.value
        for batch in batches:
            rows = []
            for text in batch.column(1):
                words = words_of(text.as_py())
                found = known.of_words(words, longest)
                rows.append((len(words), len(found), int(of_bucket[found].sum())))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in zip(*rows))],
                                             names=["doc_id", "n_words", "n_features", "weight"])

    return documents.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        weights, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_words bigint, n_features bigint, weight bigint")


def random_part(seed: int, key: Column) -> Column:
    """Thousandths of a standard Gumbel draw fixed by the seed and the key, rounded down."""
    bits = F.conv(F.substring(F.sha2(F.concat_ws(":", F.lit(str(seed)), key.cast("string")), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.log(-F.log((bits.cast("double") + 0.5) / 4294967296.0)))


def smallest(values: DataFrame, column: str, k: int) -> tuple[int, int]:
    """The ``k``-th smallest number of a stored column, and how many are smaller than it.

    Each round sends one median and one size per partition to the driver.
    """
    def median(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = np.concatenate([np.empty(0, np.int64), *(batch.column(0).to_numpy() for batch in batches)])
        if len(left):
            middle = int(np.partition(left, len(left) // 2)[len(left) // 2])
            yield pa.RecordBatch.from_pydict({"median": [middle], "size": [len(left)]})

    value = F.col(column)
    left = values.select(column).where(value.isNotNull())
    while True:
        medians = sorted(left.mapInArrow(median, "median bigint, size bigint").collect())
        reached = np.cumsum([size for _, size in medians])
        pivot = medians[int(np.searchsorted(reached, reached[-1] / 2))][0]
        smaller, equal = values.agg(F.count_if(value < pivot), F.count_if(value == pivot)).first()
        if smaller < k <= smaller + equal:
            return pivot, smaller
        left = left.where(value < pivot if k <= smaller else value > pivot)


def first_in_order(stored: DataFrame, order: list[str], k: int) -> DataFrame:
    """The first ``k`` rows of a stored table by the whole-number columns ``order``, unsorted.

    The last column must be unique, so that exactly ``k`` rows are returned.
    """
    taken, tied = [], F.lit(True)
    for column in order:
        if k <= 0:
            break
        cutoff, smaller = smallest(stored.where(tied), column, k)
        taken.append(tied & (F.col(column) < cutoff))
        tied, k = tied & (F.col(column) == cutoff), k - smaller
    else:
        taken.append(tied)
    return stored.where(reduce(Column.__or__, taken, F.lit(False)))


def resample_documents(documents: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20,
                       longest: int = 1, buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents of ``least_words`` words or more, weighted towards ``target``.

    Takes ``doc_id`` (a whole number) and ``text`` of both tables' rows; other
    columns are ignored. Features are runs of 1 to ``longest`` words. Returns
    every document with ``n_features``, ``weight``, ``score`` and ``rank``, its
    place among the drawn ones or null. Ties go to the smaller doc_id. A null or empty text weighs 0 and is never drawn,
    repeated rows are weighed and drawn one by one, an empty target table
    counts as evenly spread text, and no documents give no rows.
    """
    gains = bucket_gains(bucket_counts(documents, buckets, longest), bucket_counts(target, buckets, longest))
    scored = materialize(
        weigh_documents(documents, gains, longest)
        .withColumn("score", F.col("weight") + random_part(seed, F.col("doc_id")))
        .withColumn("_row", F.monotonically_increasing_id()), "scored-documents")
    able = scored.where(F.col("n_words") >= least_words).select(
        (-F.col("score")).alias("_falling"), F.coalesce("doc_id", F.lit(2 ** 63 - 1)).alias("_id"), "_row")
    drawn = first_in_order(able, ["_falling", "_id", "_row"], able.count() * percent // 100)
    ranked = rank_rows(drawn, [F.asc("_falling"), F.asc("_id"), F.asc("_row")]).select("_row", "rank")
    return scored.join(ranked, "_row", "left").select("doc_id", "n_features", "weight", "score", "rank")
