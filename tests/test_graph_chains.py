"""Connected components on long chains and graphs with a hub."""

from __future__ import annotations

import random

from starlane.operators import graph


def test_long_chain_with_smallest_nodes_at_its_ends_settles_in_few_rounds(spark, monkeypatch):
    inner = list(range(2, 2000))
    random.Random(3).shuffle(inner)
    chain = [0, *inner, 1]
    edges = spark.createDataFrame(list(zip(chain, chain[1:])), "src bigint, dst bigint")
    rounds = []
    star_round = graph._star_round
    monkeypatch.setattr(graph, "_star_round", lambda e, large: rounds.append(large) or star_round(e, large))
    labels = graph.component_labels(edges).collect()
    assert {r["component"] for r in labels} == {0} and len(labels) == len(chain) - 1
    assert len(rounds) < 30


def test_components_ignore_self_links_and_nulls_and_keep_lone_nodes(spark):
    nodes = spark.createDataFrame([(n,) for n in "abcdefg"], "node string")
    edges = spark.createDataFrame([("c", "b"), ("b", "a"), ("d", "d"), ("e", None), ("g", "f"), ("f", "g")],
                                  "src string, dst string")
    got = {r["node"]: r["component"] for r in graph.connected_components(nodes, edges).collect()}
    assert got == dict(a="a", b="a", c="a", d="d", e="e", f="f", g="f")
