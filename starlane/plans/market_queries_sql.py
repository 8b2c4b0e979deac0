"""Reference SQL for the feed, price-message and market-analysis jobs, for DuckDB.

Each statement restates a job directly over the tables, registered as views
under their own names; the tests compare the Spark jobs with them.
"""

from starlane.plans.route_search_sql import _LISTINGS, _RANKED, _ROUTES, _SCOPE, _SYSTEMS

_FEED = """
feed_systems AS (SELECT DISTINCT ON (id) id, name, x, y, z FROM star_systems),
feed_stations AS (SELECT DISTINCT ON (id) * FROM stations),
feed_exploded AS (
    SELECT id AS station_id, name AS station, system_id, unnest(listings) AS l FROM feed_stations
),
feed_listings AS (
    SELECT e.l.id AS listing_id, e.station_id, e.station, e.system_id, s.name AS system_name,
           e.l.commodity_id AS commodity_id, c.name AS commodity, c.category.name AS category,
           c.average_price, e.l.buy_price AS buy_price, e.l.sell_price AS sell_price,
           e.l.supply AS supply, e.l.demand AS demand, e.l.collected_at AS collected_at
    FROM feed_exploded e
    JOIN feed_systems s ON s.id = e.system_id
    JOIN commodities c ON c.id = e.l.commodity_id
)
"""

COMMODITY_LOOKUP_SQL = """
SELECT id, name, category.name AS category, average_price FROM commodities
"""

FEED_LISTINGS_SQL = "WITH " + _FEED + "SELECT * FROM feed_listings"

CONVERTED_SYSTEMS_SQL = "WITH " + _FEED + """
SELECT id AS SystemId, name AS SystemName, x AS SystemX, y AS SystemY, z AS SystemZ,
       CAST(NULL AS VARCHAR) AS SystemSize
FROM feed_systems WHERE id IN (SELECT system_id FROM stations)
"""

FEED_ORPHAN_CHECK_SQL = "WITH " + _FEED + """
SELECT id AS station_id, CAST(NULL AS BIGINT) AS listing_id, 'system' AS kind, system_id AS ref_id
FROM feed_stations WHERE system_id NOT IN (SELECT id FROM star_systems)
UNION ALL
SELECT station_id, l.id AS listing_id, 'commodity' AS kind, l.commodity_id AS ref_id
FROM feed_exploded WHERE l.commodity_id NOT IN (SELECT id FROM commodities)
"""

CONVERT_FEEDS_SQL = "WITH " + _FEED + """
SELECT CAST(listing_id AS VARCHAR) AS SCId, system_name AS SCStationSystem,
       CAST(NULL AS VARCHAR) AS SCStationLocal, station AS SCStationName,
       category AS SCStationCommodGroup, commodity AS SCStationCommod,
       CAST(average_price AS VARCHAR) AS SCStationCommodAvg, CAST(buy_price AS VARCHAR) AS SCStationPrice,
       CAST(sell_price AS VARCHAR) AS SCStationSell, CAST(NULL AS VARCHAR) AS SCStationFence,
       CAST(demand AS VARCHAR) AS SCStationDemand, CAST(NULL AS VARCHAR) AS SCStationDemandCode,
       CAST(supply AS VARCHAR) AS SCStationSupply, CAST(NULL AS VARCHAR) AS SCStationSupplyCode,
       CAST(supply AS VARCHAR) AS SCStationStock, CAST(NULL AS VARCHAR) AS SCStationIllegal,
       CAST(NULL AS VARCHAR) AS SCStationConsumer, CAST(NULL AS VARCHAR) AS SCStationProducer,
       CAST(NULL AS VARCHAR) AS SCStationLastUpdate, CAST(NULL AS VARCHAR) AS SCStationForSale,
       CAST(NULL AS VARCHAR) AS S1, CAST(NULL AS VARCHAR) AS S2, CAST(NULL AS VARCHAR) AS S3,
       CAST(NULL AS VARCHAR) AS S4, CAST(NULL AS VARCHAR) AS N1, CAST(NULL AS VARCHAR) AS N2,
       CAST(NULL AS VARCHAR) AS N3, CAST(NULL AS VARCHAR) AS N4, CAST(NULL AS VARCHAR) AS B1,
       CAST(NULL AS VARCHAR) AS B2, CAST(NULL AS VARCHAR) AS SCUNIQUE
FROM feed_listings
"""

DUPLICATE_SYSTEM_NAMES_SQL = "WITH " + _FEED + """
SELECT name, list_sort(list(id)) AS ids, CAST(count(*) AS BIGINT) AS copies
FROM feed_systems GROUP BY name HAVING count(*) >= 2
"""

# Routes straight from the feeds: converted systems and feed listings, then the same search.
BEST_ROUTES_FROM_FEEDS_SQL = "WITH " + ",".join([_FEED, """
systems AS (
    SELECT name AS system_name, x, y, z FROM feed_systems
    WHERE id IN (SELECT system_id FROM stations) AND name <> 'LHS 3447'
),
listings AS (
    SELECT listing_id AS seq, system_name, station, commodity, buy_price, sell_price,
           coalesce(supply, 0) AS stock
    FROM feed_listings WHERE buy_price IS NOT NULL AND sell_price IS NOT NULL
),
latest AS (
    SELECT seq, system_name, station, commodity, buy_price, sell_price, stock FROM (
        SELECT *, row_number() OVER (PARTITION BY system_name, station, commodity ORDER BY seq DESC) AS rn
        FROM listings) WHERE rn = 1
)""", _SCOPE, _ROUTES]) + _RANKED

SOURCE_SYSTEM_COMPARISON_SQL = "WITH " + _SYSTEMS + r""",
feed AS (SELECT DISTINCT ON (id) id, name, x, y, z FROM star_systems),
export AS (
    SELECT DISTINCT ON (id) id, SystemName AS export_name,
           CASE WHEN ok_x THEN TRY_CAST(SystemX AS DOUBLE) END AS ex,
           CASE WHEN ok_y THEN TRY_CAST(SystemY AS DOUBLE) END AS ey,
           CASE WHEN ok_z THEN TRY_CAST(SystemZ AS DOUBLE) END AS ez
    FROM (SELECT *, TRY_CAST(SystemId AS BIGINT) AS id FROM number_ok
          WHERE regexp_full_match(SystemId, '[+-]?[0-9]+'))
    WHERE id IS NOT NULL
)
SELECT coalesce(f.id, e.id) AS id,
       CASE WHEN f.id IS NOT NULL AND e.id IS NOT NULL THEN 'both'
            WHEN f.id IS NOT NULL THEN 'feed_only' ELSE 'export_only' END AS presence,
       f.name AS feed_name, e.export_name,
       CASE WHEN isfinite(f.x) AND isfinite(f.y) AND isfinite(f.z)
                 AND isfinite(e.ex) AND isfinite(e.ey) AND isfinite(e.ez)
            THEN greatest(abs(f.x - e.ex), abs(f.y - e.ey), abs(f.z - e.ez)) END AS max_coord_diff
FROM feed f FULL OUTER JOIN export e ON f.id = e.id
"""

SOURCE_PRICE_COMPARISON_SQL = "WITH " + ",".join([_FEED, _LISTINGS]) + """,
feed_side AS (
    SELECT system_name, station, commodity, buy_price AS feed_buy, sell_price AS feed_sell FROM (
        SELECT *, row_number() OVER (PARTITION BY system_name, station, commodity
                                     ORDER BY listing_id DESC) AS rn FROM feed_listings) WHERE rn = 1
)
SELECT coalesce(f.system_name, e.system_name) AS system_name, coalesce(f.station, e.station) AS station,
       coalesce(f.commodity, e.commodity) AS commodity,
       CASE WHEN f.system_name IS NOT NULL AND e.system_name IS NOT NULL THEN 'both'
            WHEN f.system_name IS NOT NULL THEN 'feed_only' ELSE 'export_only' END AS presence,
       f.feed_buy, f.feed_sell, e.buy_price AS export_buy, e.sell_price AS export_sell
FROM feed_side f FULL OUTER JOIN latest e
  ON f.system_name = e.system_name AND f.station = e.station AND f.commodity = e.commodity
"""

UNKNOWN_COMMODITIES_SQL = "WITH " + _LISTINGS + """
SELECT commodity, CAST(count(*) AS BIGINT) AS listings FROM listings
WHERE commodity NOT IN (SELECT Name FROM commod_rows) GROUP BY commodity
"""

STALE_LISTINGS_SQL = "WITH " + _LISTINGS + """,
stamped AS (
    SELECT TRY_CAST(SCId AS BIGINT) AS seq,
           try_strptime(SCStationLastUpdate, '%Y-%m-%d %H:%M:%S') AS last_update
    FROM market_checked WHERE reason IS NULL
)
SELECT l.seq, l.system_name, l.station, l.commodity, s.last_update
FROM latest l JOIN stamped s ON s.seq = l.seq
WHERE s.last_update IS NULL
   OR s.last_update < (SELECT max(last_update) FROM stamped) - INTERVAL 30 DAY
"""

PRICE_OUTLIERS_SQL = "WITH " + _LISTINGS + """,
averages AS (
    SELECT Name AS commodity, TRY_CAST(Avg AS BIGINT) AS avg_price FROM commod_rows
    WHERE regexp_full_match(Avg, '[+-]?[0-9]+') AND TRY_CAST(Avg AS BIGINT) IS NOT NULL
)
SELECT l.seq, l.system_name, l.station, l.commodity, l.sell_price, a.avg_price
FROM latest l JOIN averages a ON a.commodity = l.commodity
WHERE l.sell_price > 3 * a.avg_price OR l.sell_price * 3 < a.avg_price
"""

COMMODITY_MARKET_SUMMARY_SQL = "WITH " + _LISTINGS + """
SELECT commodity, CAST(count(*) AS BIGINT) AS listings,
       CAST(count(*) FILTER (WHERE buy_price > 0 AND stock > 0) AS BIGINT) AS stations_selling,
       min(buy_price) FILTER (WHERE buy_price > 0 AND stock > 0) AS min_buy_price,
       max(sell_price) AS max_sell_price, avg(sell_price) AS avg_sell_price,
       CAST(sum(stock) AS BIGINT) AS total_stock
FROM latest GROUP BY commodity
"""

SYSTEM_MARKET_SUMMARY_SQL = "WITH " + _LISTINGS + """
SELECT system_name, CAST(count(DISTINCT station) AS BIGINT) AS stations,
       CAST(count(*) AS BIGINT) AS listings, CAST(count(DISTINCT commodity) AS BIGINT) AS commodities,
       CAST(count(*) FILTER (WHERE buy_price > 0 AND stock > 0) AS BIGINT) AS purchasable
FROM latest GROUP BY system_name
"""

BEST_BUY_SELL_PER_COMMODITY_SQL = "WITH " + _LISTINGS + """,
rows AS (SELECT * FROM latest WHERE system_name <> 'LHS 3447'),
buys AS (
    SELECT commodity, system_name AS buy_system, station AS buy_station, buy_price FROM (
        SELECT *, row_number() OVER (PARTITION BY commodity ORDER BY buy_price, system_name, station) AS rn
        FROM rows WHERE buy_price > 0 AND stock > 0) WHERE rn = 1
),
sells AS (
    SELECT commodity, system_name AS sell_system, station AS sell_station, sell_price FROM (
        SELECT *, row_number() OVER (PARTITION BY commodity ORDER BY sell_price DESC, system_name, station) AS rn
        FROM rows) WHERE rn = 1
)
SELECT b.commodity, b.buy_system, b.buy_station, b.buy_price, s.sell_system, s.sell_station,
       s.sell_price, s.sell_price - b.buy_price AS spread
FROM buys b JOIN sells s ON s.commodity = b.commodity
"""

_WITH_ROUTES = "WITH " + ",".join([_SYSTEMS, _LISTINGS, _SCOPE, _ROUTES])

BEST_ROUTE_PER_SYSTEM_SQL = _WITH_ROUTES + """,
ends AS (
    SELECT system_a AS system_name, system_b AS partner, distance, station_a AS station,
           commodity_a AS commodity, buy_price_a AS buy_price, profit_a AS profit_out,
           station_b AS partner_station, profit FROM routes
    UNION ALL
    SELECT system_b, system_a, distance, station_b, commodity_b, buy_price_b, profit_b, station_a, profit
    FROM routes WHERE system_a <> system_b
)
SELECT system_name, partner, distance, station, commodity, buy_price, profit_out, partner_station, profit
FROM (SELECT *, row_number() OVER (PARTITION BY system_name ORDER BY profit DESC, partner) AS rn FROM ends)
WHERE rn = 1
"""

_DIRECTED_LEGS = """,
directed AS (
    SELECT system_a, system_b, distance, commodity, buy_price, profit,
           CASE WHEN side = 'a' THEN system_a ELSE system_b END AS from_system,
           CASE WHEN side = 'a' THEN station_a ELSE station_b END AS from_station,
           CASE WHEN side = 'a' THEN system_b ELSE system_a END AS to_system,
           CASE WHEN side = 'a' THEN station_b ELSE station_a END AS to_station
    FROM legs
)
"""

ONE_WAY_BEST_LEGS_SQL = _WITH_ROUTES + _DIRECTED_LEGS + """
SELECT system_a, system_b, distance, from_system, from_station, to_station, commodity, buy_price, profit
FROM (SELECT *, row_number() OVER (PARTITION BY system_a, system_b
                                   ORDER BY profit DESC, buy_price, from_system, from_station,
                                            to_station, commodity) AS rn FROM directed)
WHERE rn = 1
"""

BEST_LEG_PER_COMMODITY_SQL = _WITH_ROUTES + _DIRECTED_LEGS + """
SELECT commodity, from_system, from_station, to_system, to_station, distance, buy_price, profit
FROM (SELECT *, row_number() OVER (PARTITION BY commodity
                                   ORDER BY profit DESC, buy_price, from_system, from_station,
                                            to_system, to_station) AS rn FROM directed)
WHERE rn = 1
"""

ROUTES_BY_MAX_JUMP_SQL = "WITH " + ",".join([_SYSTEMS, _LISTINGS, _SCOPE.replace("< 30", "< 40"), _ROUTES]) + """,
jumps AS (SELECT unnest([5.0, 10.0, 15.0, 20.0, 25.0, 30.0, 40.0]) AS max_jump)
SELECT CAST(j.max_jump AS DOUBLE) AS max_jump, CAST(count(r.profit) AS BIGINT) AS routes,
       CAST(coalesce(sum(r.profit), 0) AS BIGINT) AS total_profit, max(r.profit) AS best_profit
FROM jumps j LEFT JOIN routes r ON r.distance < j.max_jump
GROUP BY j.max_jump
"""

ROUTE_PROFIT_BY_DISTANCE_SQL = _WITH_ROUTES + """
SELECT CAST(floor(distance / 5) * 5 AS DOUBLE) AS band_start, CAST(count(*) AS BIGINT) AS routes,
       CAST(sum(profit) AS BIGINT) AS total_profit, avg(profit) AS avg_profit
FROM routes GROUP BY 1
"""

SYSTEM_NEIGHBOUR_COUNTS_SQL = "WITH " + _SYSTEMS + """,
finite AS (SELECT DISTINCT system_name, x, y, z FROM systems
           WHERE isfinite(x) AND isfinite(y) AND isfinite(z)),
near AS (
    SELECT DISTINCT a.system_name AS system_name, b.system_name AS neighbour
    FROM finite a JOIN finite b ON a.system_name <> b.system_name
    WHERE sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) + (a.z - b.z) * (a.z - b.z)) < 30
)
SELECT n.system_name, CAST(count(near.neighbour) AS BIGINT) AS neighbours
FROM (SELECT DISTINCT system_name FROM finite) n LEFT JOIN near ON near.system_name = n.system_name
GROUP BY n.system_name
"""

BEST_ROUTE_NEAR_EACH_SYSTEM_SQL = _WITH_ROUTES + """,
ranked AS (""" + _RANKED + """),
finite AS (SELECT * FROM trading WHERE isfinite(x) AND isfinite(y) AND isfinite(z)),
near AS (
    SELECT DISTINCT c.system_name AS centre, m.system_name AS member
    FROM finite c JOIN finite m
      ON sqrt((c.x - m.x) * (c.x - m.x) + (c.y - m.y) * (c.y - m.y) + (c.z - m.z) * (c.z - m.z)) < 50
)
SELECT centre AS system_name, system_a, system_b, profit, rank FROM (
    SELECT na.centre, r.*, row_number() OVER (PARTITION BY na.centre ORDER BY r.rank) AS rn
    FROM ranked r
    JOIN near na ON na.member = r.system_a
    JOIN near nb ON nb.member = r.system_b AND nb.centre = na.centre
) WHERE rn = 1
"""

_DEDUPED = """
deduped AS (SELECT DISTINCT ON (update_id) * FROM price_updates)
"""

DEDUPE_PRICE_UPDATES_SQL = "WITH " + _DEDUPED + "SELECT * FROM deduped"

UNKNOWN_UPDATE_KEYS_SQL = "WITH " + _DEDUPED + """
SELECT update_id, station_id, commodity_id,
       CASE WHEN station_id NOT IN (SELECT id FROM stations) THEN 'unknown_station'
            ELSE 'unknown_commodity' END AS reason
FROM deduped
WHERE station_id NOT IN (SELECT id FROM stations) OR commodity_id NOT IN (SELECT id FROM commodities)
"""

LATE_PRICE_UPDATES_SQL = "WITH " + _DEDUPED + """
SELECT update_id, station_id, commodity_id, collected_at, received_at,
       (epoch_us(received_at) - epoch_us(collected_at)) / 1e6 AS delay_seconds
FROM deduped WHERE (epoch_us(received_at) - epoch_us(collected_at)) / 1e6 > 3600
"""

PRICE_CHANGE_LOG_SQL = "WITH " + _DEDUPED + """
SELECT update_id, previous_update_id,
       CASE WHEN previous_update_id IS NOT NULL THEN sell_price - prev_sell END AS sell_change,
       CASE WHEN previous_update_id IS NOT NULL THEN buy_price - prev_buy END AS buy_change
FROM (
    SELECT update_id, sell_price, buy_price,
           lag(update_id) OVER w AS previous_update_id, lag(sell_price) OVER w AS prev_sell,
           lag(buy_price) OVER w AS prev_buy
    FROM deduped
    WINDOW w AS (PARTITION BY station_id, commodity_id ORDER BY collected_at, update_id)
)
"""

DAILY_COMMODITY_PRICES_SQL = "WITH " + _DEDUPED + """
SELECT CAST(timezone('UTC', collected_at) AS DATE) AS day, commodity_id,
       CAST(count(*) AS BIGINT) AS messages, CAST(count(DISTINCT station_id) AS BIGINT) AS stations,
       avg(sell_price) AS avg_sell_price, max(sell_price) AS max_sell_price,
       min(buy_price) FILTER (WHERE buy_price > 0) AS min_buy_price
FROM deduped WHERE commodity_id IN (SELECT id FROM commodities)
GROUP BY 1, 2
"""

APPROX_TOP_UPDATE_COMMODITIES_SQL = "WITH " + _DEDUPED + """
SELECT commodity_id, CAST(count(*) AS DOUBLE) AS updates_estimate
FROM deduped GROUP BY commodity_id ORDER BY count(*) DESC, commodity_id LIMIT 10
"""

STATIONS_WITHOUT_UPDATES_SQL = """
SELECT id AS station_id, system_id, CAST(coalesce(len(listings), 0) AS BIGINT) AS listings, updated_at
FROM (SELECT DISTINCT ON (id) * FROM stations)
WHERE id NOT IN (SELECT station_id FROM price_updates)
"""

MERGE_PRICE_UPDATES_SQL = "WITH " + ",".join([_FEED, _DEDUPED]) + """,
entries AS (
    SELECT station_id, commodity_id, buy_price, sell_price, supply, demand, collected_at,
           'snapshot' AS origin, listing_id AS origin_id, 0 AS is_update
    FROM feed_listings
    UNION ALL
    SELECT station_id, commodity_id, buy_price, sell_price, supply, demand, collected_at,
           'update' AS origin, update_id AS origin_id, 1 AS is_update
    FROM deduped
    WHERE station_id IN (SELECT id FROM stations) AND commodity_id IN (SELECT id FROM commodities)
)
SELECT station_id, commodity_id, buy_price, sell_price, supply, demand, collected_at, origin, origin_id
FROM (SELECT *, row_number() OVER (PARTITION BY station_id, commodity_id
                                   ORDER BY collected_at DESC NULLS LAST, is_update DESC,
                                            origin_id DESC) AS rn FROM entries)
WHERE rn = 1
"""

COMMODITY_CATEGORY_SQL = "SELECT id, name, category.name AS category FROM commodities"

LOOKUP_BY_ID_SQL = """
SELECT id, name, system_id, updated_at, listings FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM stations
) WHERE rn = 1
"""

SYSTEMS_WITH_STATIONS_SQL = "WITH " + _FEED + """
SELECT id, name, x, y, z FROM feed_systems WHERE id IN (SELECT system_id FROM stations)
"""

RESOLVE_STATION_SYSTEM_SQL = "WITH " + _FEED + """
SELECT st.id AS station_id, st.name AS station, st.system_id, s.name AS system_name
FROM feed_stations st JOIN feed_systems s ON s.id = st.system_id
"""

EXPLODE_LISTINGS_SQL = "WITH " + _FEED + """
SELECT station_id, station, system_id, l.id AS listing_id, l.commodity_id AS commodity_id,
       l.buy_price AS buy_price, l.sell_price AS sell_price, l.supply AS supply,
       l.demand AS demand, l.collected_at AS collected_at
FROM feed_exploded
"""

RESOLVE_LISTING_COMMODITY_SQL = "WITH " + _FEED + """
SELECT e.l.commodity_id AS commodity_id, e.station_id, e.station, e.system_id, e.l.id AS listing_id,
       e.l.buy_price AS buy_price, e.l.sell_price AS sell_price, e.l.supply AS supply,
       e.l.demand AS demand, e.l.collected_at AS collected_at,
       c.name AS commodity, c.category.name AS category, c.average_price
FROM feed_exploded e JOIN commodities c ON c.id = e.l.commodity_id
"""

LISTINGS_EXPORT_LAYOUT_SQL = CONVERT_FEEDS_SQL
