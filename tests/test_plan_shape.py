"""The route search plans as equi-joins and grouped aggregates, with no Python in the plan."""

from __future__ import annotations

import re

import pytest

from starlane.plans import export_queries as q
from starlane.plans import routes as rp

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("broadcast_limit", ["-1", "10485760"])
def test_route_search_plan_has_no_pairwise_or_python_steps(spark, sf001, broadcast_limit):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    try:
        routes = rp.unranked_routes(q.export_systems(spark, sf001), q.export_listings(spark, sf001))
        routes.count()
        plan = _plan(routes)
        for name in FORBIDDEN:
            assert name not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_scans_read_only_needed_columns(spark, sf001):
    routes = rp.unranked_routes(q.export_systems(spark, sf001), q.export_listings(spark, sf001))
    plan = routes._jdf.queryExecution().sparkPlan().toString()
    assert "SCStationLastUpdate" not in plan
    assert "SCStationCommodGroup" not in plan
    assert "SystemSize" not in plan


@pytest.mark.parametrize("query", [q.best_commodity_per_leg_query, q.common_commodities_query, q.round_trips_query,
                                   q.best_route_per_system_pair_query])
def test_matches_of_a_station_pair_are_never_shuffled(spark, sf001, query):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert re.search(r"hashpartitioning\(system_a#\d+, system_b#\d+, station_a", _plan(query(spark, sf001))) is None
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
