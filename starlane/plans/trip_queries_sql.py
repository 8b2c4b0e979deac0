"""Reference SQL for trip planning, for DuckDB over the same tables.

Each statement compares everything with everything: all sellers with all
places, and all round trips of a system with each other.
"""

from starlane.plans.route_search_sql import _WITH_ALL

FULL_HOLD_ROUTES_SQL = _WITH_ALL + """,
offers AS (
    SELECT system_a, system_b, station_a, station_b, distance, 'a' AS side, commodity, buy_a AS buy_price,
           sell_b - buy_a AS unit_profit, stock_a AS stock
    FROM matches WHERE buy_a > 0 AND stock_a > 0 AND sell_b > buy_a
    UNION ALL
    SELECT system_a, system_b, station_a, station_b, distance, 'b', commodity, buy_b, sell_a - buy_b, stock_b
    FROM matches WHERE buy_b > 0 AND stock_b > 0 AND sell_a > buy_b
),
taken AS (
    SELECT *, CAST(least(stock, 500 - coalesce(sum(stock) OVER (
                  PARTITION BY system_a, system_b, station_a, station_b, side
                  ORDER BY unit_profit DESC, buy_price, commodity
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS BIGINT) AS units
    FROM offers
),
loads AS (
    SELECT system_a, system_b, station_a, station_b, distance, side, CAST(sum(units * unit_profit) AS BIGINT) AS earned,
           list(struct_pack(commodity := commodity, units := units, buy_price := buy_price, unit_profit := unit_profit)
                ORDER BY unit_profit DESC, buy_price, commodity) AS load
    FROM taken WHERE units > 0 GROUP BY 1, 2, 3, 4, 5, 6
),
full_trips AS (
    SELECT a.system_a, a.system_b, a.distance, a.station_a, a.load AS load_a, a.earned AS profit_a,
           a.station_b, b.load AS load_b, b.earned AS profit_b, a.earned + b.earned AS profit
    FROM loads a JOIN loads b USING (system_a, system_b, station_a, station_b) WHERE a.side = 'a' AND b.side = 'b'
),
best AS (
    SELECT * FROM full_trips
    QUALIFY row_number() OVER (PARTITION BY system_a, system_b ORDER BY profit DESC, station_a, station_b) = 1
)
SELECT row_number() OVER (ORDER BY profit DESC, system_a, system_b) AS rank, * FROM best
"""

NEAREST_SELLERS_SQL = _WITH_ALL + """,
places AS (SELECT DISTINCT system_name, x, y, z FROM trading WHERE isfinite(x) AND isfinite(y) AND isfinite(z)),
apart AS (
    SELECT a.system_name, b.system_name AS seller_system,
           min(sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) + (a.z - b.z) * (a.z - b.z))) AS distance
    FROM places a, places b GROUP BY 1, 2
)
SELECT a.system_name, l.commodity,
       row_number() OVER (PARTITION BY a.system_name, l.commodity
                          ORDER BY a.distance, l.buy_price, l.system_name, l.station) AS position,
       a.seller_system, l.station AS seller_station, a.distance, l.buy_price
FROM apart a JOIN latest l ON l.system_name = a.seller_system
WHERE l.buy_price > 0 AND l.stock > 0
QUALIFY position <= 3
"""

UNDOMINATED_ROUTES_SQL = _WITH_ALL + """,
ends AS (
    SELECT system_a AS system_name, *, greatest(buy_price_a, buy_price_b) AS outlay FROM trips
    UNION ALL
    SELECT system_b, *, greatest(buy_price_a, buy_price_b) FROM trips WHERE system_a <> system_b
)
SELECT system_name, system_a, system_b, station_a, station_b, distance, commodity_a, commodity_b, outlay, profit
FROM ends e
WHERE NOT EXISTS (
    SELECT 1 FROM ends o
    WHERE o.system_name = e.system_name AND o.profit >= e.profit AND o.distance <= e.distance AND o.outlay <= e.outlay
      AND (o.profit > e.profit OR o.distance < e.distance OR o.outlay < e.outlay))
"""
