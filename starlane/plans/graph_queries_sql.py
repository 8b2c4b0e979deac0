"""Reference SQL for the jump-graph jobs, for DuckDB: components by recursive reachability."""

from starlane.plans.route_search_sql import _SYSTEMS

# Directed edges between different names with some copies closer than 30.
_GRAPH = """,
finite AS (SELECT DISTINCT system_name, x, y, z FROM systems
           WHERE isfinite(x) AND isfinite(y) AND isfinite(z)),
nodes AS (SELECT DISTINCT system_name AS node FROM finite),
edges AS (
    SELECT DISTINCT a.system_name AS src, b.system_name AS dst
    FROM finite a JOIN finite b ON a.system_name <> b.system_name
    WHERE sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) + (a.z - b.z) * (a.z - b.z)) < 30
)
"""

JUMP_EDGES_SQL = "WITH " + _SYSTEMS + _GRAPH + "SELECT src, dst FROM edges"

JUMP_COMPONENTS_SQL = "WITH RECURSIVE " + _SYSTEMS + _GRAPH + """,
reach(node, other) AS (
    SELECT node, node FROM nodes
    UNION
    SELECT r.node, e.dst FROM reach r JOIN edges e ON e.src = r.other
),
comp AS (SELECT node, min(other) AS component FROM reach GROUP BY node)
SELECT node AS system_name, component, CAST(count(*) OVER (PARTITION BY component) AS BIGINT) AS size
FROM comp
"""
