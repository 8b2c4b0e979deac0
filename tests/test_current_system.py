"""A null or empty current system means no current system."""

from __future__ import annotations

from starlane.plans import export_queries as q
from tests.oracle import assert_same_rows, rows_of_spark


def test_no_current_system_searches_everywhere(spark, sf001):
    assert_same_rows(rows_of_spark(q.best_routes_near_query(spark, sf001, current=None)),
                     rows_of_spark(q.best_routes_query(spark, sf001)))
    rows = q.systems_within_radius_query(spark, sf001, current="").collect()
    assert rows and all(r["distance"] is None for r in rows)
