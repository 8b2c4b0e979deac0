"""Toxicity scores on texts that the labels do not cover, and on odd tables. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

from starlane.llm import toxicity
from starlane.llm.queries import toxicity_query

DOCUMENTS, LABELS = "doc_id bigint, text string, score string, toxic string", "doc_id bigint, toxic int, text string"
PLAIN = "ship orbit trade market fuel cargo route dock you hold".split()


def _text(toxic: bool, seed: int, insults=("blorknog", "zunfel")) -> str:
    draw = random.Random(seed)
    words = [draw.choice(PLAIN) for _ in range(60)]
    if toxic:
        for at in draw.sample(range(60), 4):
            words[at] = draw.choice(insults)
    return " ".join(words)


def test_held_out_texts_and_odd_rows(spark):
    documents = [(i, _text(i % 3 == 0, i), "x", "y") for i in range(600)]
    odd = [(1000, None, "x", "y"), (1001, "", "x", "y"), (1002, "... !!!", "x", "y"), (1003, _text(False, 1) * 2000, "x", "y"),
           (1004, "You bl0rkn0g, you ZUNFEL! " * 5, "x", "y"), (None, _text(True, 3), "x", "y"), (1, documents[1][1], "x", "y")]
    labels = [(i, int(i % 3 == 0), "z") for i in range(400)] + [(401, None, "z"), (None, 1, "z"), (1, 0, "z")]
    scored = toxicity.score_toxicity(spark.createDataFrame(documents + odd, DOCUMENTS), spark.createDataFrame(labels, LABELS)).collect()
    assert len(scored) == len(documents) + len(odd)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in scored)
    predicted = {r["doc_id"]: r["predicted"] for r in scored}
    unseen = range(400, 600)
    assert sum(predicted[i] == (i % 3 == 0) for i in unseen) >= 195
    assert [predicted[i] for i in (1000, 1001, 1002, 1003, 1004, None)] == [0, 0, 0, 0, 1, 1]


def test_labels_of_one_kind_or_none(spark):
    documents = spark.createDataFrame([(i, _text(False, i), "x", "y") for i in range(5)], DOCUMENTS)
    nothing = spark.createDataFrame([], LABELS)
    clean = spark.createDataFrame([(1, 0, "z"), (2, 0, "z")], LABELS)
    for labels in (nothing, clean):
        assert {(r["score"], r["predicted"]) for r in toxicity.score_toxicity(documents, labels).collect()} == {(0.0, 0)}
    assert toxicity.score_toxicity(documents.limit(0), clean).collect() == []


def test_held_out_labels_of_the_tables(spark, sf01):
    labels = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(os.path.join(sf01, "labels.parquet")).collect()}
    rows = [r for r in toxicity_query(spark, sf01).collect() if r["held_out"] and r["doc_id"] in labels]
    toxic = [r["predicted"] for r in rows if labels[r["doc_id"]] == 1]
    clean = [r["predicted"] for r in rows if labels[r["doc_id"]] == 0]
    assert sum(toxic) >= 0.6 * len(toxic) and sum(clean) <= 0.03 * len(clean)
