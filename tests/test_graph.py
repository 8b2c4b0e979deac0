"""Jump-graph jobs against a recursive SQL reference and a plain breadth-first search."""

from __future__ import annotations

from collections import defaultdict, deque

import pytest

from starlane.operators.systems import UnknownSystemError
from starlane.plans import graph_queries as g
from starlane.plans.export_queries import busiest_trading_system
from starlane.plans.graph_queries_sql import JUMP_COMPONENTS_SQL, JUMP_EDGES_SQL
from tests.oracle import assert_same_rows, duck, rows_of_spark, rows_of_sql


def _adjacency(folder):
    adj = defaultdict(set)
    for src, dst in duck(folder).execute(JUMP_EDGES_SQL).fetchall():
        adj[src].add(dst)
    return adj


def _bfs(adj, start):
    hops = {start: 0}
    queue = deque([start])
    while queue:
        u = queue.popleft()
        for v in adj[u]:
            if v not in hops:
                hops[v] = hops[u] + 1
                queue.append(v)
    return hops


def test_components_match_reference_sql(spark, sf001):
    got = rows_of_spark(g.jump_components_query(spark, sf001))
    assert_same_rows(got, rows_of_sql(sf001, JUMP_COMPONENTS_SQL))


def test_hops_match_plain_search(spark, sf001):
    start = busiest_trading_system(spark, sf001)
    got = {r["system_name"]: r["hops"] for r in g.jump_hops_from_system_query(spark, sf001).collect()}
    assert got == _bfs(_adjacency(sf001), start)


def test_path_is_a_shortest_chain(spark, sf001):
    start = busiest_trading_system(spark, sf001)
    adj = _adjacency(sf001)
    hops = _bfs(adj, start)
    rows = sorted(g.fewest_jumps_path_query(spark, sf001).collect(), key=lambda r: r["step"])
    names = [r["system_name"] for r in rows]
    assert names[0] == start
    assert len(names) - 1 == max(hops.values())
    assert hops[names[-1]] == len(names) - 1
    for a, b in zip(names, names[1:]):
        assert b in adj[a]


def test_unknown_or_blacklisted_start_fails(spark, sf001):
    for name in ["No Such System", "LHS 3447"]:
        with pytest.raises(UnknownSystemError, match=name):
            g.jump_hops_from_system_query(spark, sf001, current=name)
