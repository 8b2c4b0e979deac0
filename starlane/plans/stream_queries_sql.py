"""Reference SQL for the final results of the streaming jobs, for DuckDB over the whole tables."""

from starlane.plans.market_queries_sql import CONVERT_FEEDS_SQL, _DEDUPED

_ACCEPTED = "WITH " + _DEDUPED + """,
accepted AS (
    SELECT * FROM deduped WHERE (epoch_us(received_at) - epoch_us(collected_at)) / 1e6 <= 3600
)
"""

STREAM_CONVERT_STATIONS_SQL = CONVERT_FEEDS_SQL

STREAM_MARKET_SNAPSHOT_SQL = _ACCEPTED + """
SELECT station_id, commodity_id, update_id, buy_price, sell_price, supply, demand, collected_at
FROM (SELECT *, row_number() OVER (PARTITION BY station_id, commodity_id
                                   ORDER BY collected_at DESC, update_id DESC) AS rn FROM accepted)
WHERE rn = 1
"""

STREAM_UPDATE_COUNTS_SQL = _ACCEPTED + """
SELECT time_bucket(INTERVAL 1 HOUR, collected_at) AS window_start, commodity_id,
       CAST(count(*) AS BIGINT) AS updates, avg(sell_price) AS avg_sell_price,
       min(buy_price) FILTER (WHERE buy_price > 0) AS min_buy_price
FROM accepted GROUP BY 1, 2
"""
