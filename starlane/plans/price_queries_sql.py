"""Reference SQL for price history, price checks and the combined market, for DuckDB over the same tables."""

from starlane.plans.market_queries_sql import _DEDUPED, _FEED
from starlane.plans.route_search_sql import _LISTINGS

PRICE_HISTORY_SQL = "WITH " + ",".join([_FEED, _DEDUPED]) + """,
entries AS (
    SELECT station_id, commodity_id, collected_at, buy_price, sell_price, 0 AS is_update, listing_id AS id FROM feed_listings
    UNION ALL
    SELECT station_id, commodity_id, collected_at, buy_price, sell_price, 1, update_id FROM deduped
    WHERE station_id IN (SELECT id FROM stations) AND commodity_id IN (SELECT id FROM commodities)
),
moments AS (
    SELECT * FROM entries
    QUALIFY row_number() OVER (PARTITION BY station_id, commodity_id, collected_at ORDER BY is_update DESC, id DESC) = 1
),
starts AS (
    SELECT * FROM moments
    WINDOW w AS (PARTITION BY station_id, commodity_id ORDER BY collected_at NULLS FIRST)
    QUALIFY row_number() OVER w = 1 OR buy_price IS DISTINCT FROM lag(buy_price) OVER w
         OR sell_price IS DISTINCT FROM lag(sell_price) OVER w
)
SELECT station_id, commodity_id, collected_at AS valid_from,
       lead(collected_at) OVER (PARTITION BY station_id, commodity_id ORDER BY collected_at NULLS FIRST) AS valid_to,
       buy_price, sell_price
FROM starts
"""

NEIGHBOUR_PRICE_CHECK_SQL = "WITH " + ",".join([_FEED, _DEDUPED]) + """,
known AS (
    SELECT station_id, commodity_id, collected_at, sell_price, 0 AS is_update, listing_id AS id
    FROM feed_listings WHERE sell_price IS NOT NULL
    UNION ALL
    SELECT station_id, commodity_id, collected_at, sell_price, 1, update_id FROM deduped
),
located AS (
    SELECT t.id AS station_id, s.x, s.y, s.z FROM feed_stations t JOIN feed_systems s ON s.id = t.system_id
    WHERE isfinite(s.x) AND isfinite(s.y) AND isfinite(s.z)
),
near AS (
    SELECT a.station_id, b.station_id AS neighbour_id FROM located a JOIN located b ON a.station_id <> b.station_id
    WHERE sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) + (a.z - b.z) * (a.z - b.z)) < 30
),
latest_known AS (
    SELECT m.update_id, k.sell_price
    FROM deduped m JOIN near n ON n.station_id = m.station_id
    JOIN known k ON k.station_id = n.neighbour_id AND k.commodity_id = m.commodity_id
                AND (k.collected_at IS NULL OR k.collected_at < m.collected_at)
    QUALIFY row_number() OVER (PARTITION BY m.update_id, n.neighbour_id
                               ORDER BY k.collected_at DESC NULLS LAST, k.is_update DESC, k.id DESC) = 1
),
means AS (SELECT update_id, count(*) AS neighbours, avg(sell_price) AS neighbour_sell FROM latest_known GROUP BY update_id)
SELECT update_id, CAST(coalesce(neighbours, 0) AS BIGINT) AS neighbours, neighbour_sell, sell_price - neighbour_sell AS difference
FROM deduped LEFT JOIN means USING (update_id)
"""

COMBINED_MARKET_SQL = "WITH " + ",".join([_FEED, _LISTINGS]) + """,
entries AS (
    SELECT system_name, station, commodity, buy_price, sell_price, supply AS stock, collected_at AS price_time,
           'feed' AS origin, listing_id AS origin_id
    FROM feed_listings WHERE buy_price IS NOT NULL AND sell_price IS NOT NULL AND supply IS NOT NULL
    UNION ALL
    SELECT l.system_name, l.station, l.commodity, l.buy_price, l.sell_price, l.stock,
           timezone('UTC', try_strptime(m.SCStationLastUpdate, '%Y-%m-%d %H:%M:%S')), 'export', l.seq
    FROM latest l JOIN market_checked m ON m.reason IS NULL AND TRY_CAST(m.SCId AS BIGINT) = l.seq
)
SELECT * FROM entries
QUALIFY row_number() OVER (PARTITION BY system_name, station, commodity
                           ORDER BY price_time DESC NULLS LAST, origin = 'feed' DESC, origin_id DESC) = 1
"""

REPORTING_SPELLS_SQL = "WITH " + _DEDUPED + """,
accepted AS (
    SELECT *, lag(collected_at) OVER (PARTITION BY station_id ORDER BY collected_at, update_id) AS before
    FROM deduped WHERE (epoch_us(received_at) - epoch_us(collected_at)) / 1e6 <= 3600
),
numbered AS (
    SELECT *, sum(CASE WHEN collected_at - before <= INTERVAL 24 HOUR THEN 0 ELSE 1 END)
                  OVER (PARTITION BY station_id ORDER BY collected_at, update_id) AS spell
    FROM accepted
)
SELECT station_id, min(collected_at) AS first_seen, max(collected_at) AS last_seen, CAST(count(*) AS BIGINT) AS messages,
       CAST(count(DISTINCT commodity_id) AS BIGINT) AS commodities
FROM numbered GROUP BY station_id, spell
"""
