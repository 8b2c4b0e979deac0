"""Importance resampling against a plain computation over lists."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from starlane.llm import resampling

SCHEMA = "doc_id bigint, text string, score string"


def _plain(documents, target, percent, least_words, longest, buckets, seed):
    """(doc_id, n_features, weight, score, rank) of every row, one list at a time."""
    def features(text):
        words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    found = [(doc_id, *features(text)) for doc_id, text, _ in documents]
    s = Counter(b for _, _, f in found for b in f)
    t = Counter(b for _, text, _ in target for b in features(text)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)]
    rows = []
    for doc_id, words, f in found:
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f)
        rows.append([doc_id, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None, words])
    able = sorted((r for r in rows if r[5] >= least_words), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[:len(able) * percent // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in rows), key=str)


@pytest.mark.parametrize("longest", [1, 2])
def test_matches_a_plain_computation(spark, longest):
    words = ["star", "Trade", "zoë", "17", "jump", "hold", "cargo", "fuel"]
    documents = [(i, " ".join(words[(i * j) % 8] for j in range(i % 40)), "x") for i in range(400)]
    documents += [(1000, None, "x"), (1001, "", "x"), (1002, "Cargo-hold; " * 20_000, "x"), (7, documents[39][1], "x"), (7, documents[39][1], "x")]
    target = [(0, "cargo hold cargo fuel zoë", None), (1, None, None)]
    settings = dict(percent=25, least_words=5, longest=longest, buckets=50, seed=3)
    got = resampling.resample_documents(spark.createDataFrame(documents, SCHEMA).repartition(7),
                                        spark.createDataFrame(target, SCHEMA), **settings).collect()
    assert sorted(map(tuple, got), key=str) == _plain(documents, target, **settings)


def test_selection_finds_the_cutoff_among_ties(spark):
    values = [(v % 10, i) for i, v in enumerate(range(1000))]
    stored = spark.createDataFrame(values, "v bigint, i bigint").repartition(6)
    for k in (0, 1, 99, 100, 101, 1000):
        first = resampling.first_in_order(stored, ["v", "i"], k)
        assert sorted(map(tuple, first.collect())) == sorted(values)[:k]


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    one = spark.createDataFrame([(5, "a few words", "x")], SCHEMA)
    assert resampling.resample_documents(nothing, one).collect() == []
    assert resampling.resample_documents(one, nothing).select("doc_id", "n_features", "rank").collect() == [(5, 3, None)]
