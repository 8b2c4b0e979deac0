"""Reference SQL for the route-search jobs, for DuckDB over the same tables.

These statements restate each job by brute force: every pair of systems is
compared, and each "best of a group" is a ``row_number`` window. The tests run
them in DuckDB with the tables registered as views under their own names and
compare the results with the Spark jobs. Defaults: max jump 30, search radius
100, blacklist ['LHS 3447'].
"""

# Valid System rows typed to (system_name, x, y, z), blacklist applied.
_SYSTEMS = r"""
number_ok AS (
    SELECT *,
           coalesce(regexp_full_match(SystemX, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                    OR regexp_full_match(lower(SystemX), '[+-]?(nan|inf|infinity)'), false) AS ok_x,
           coalesce(regexp_full_match(SystemY, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                    OR regexp_full_match(lower(SystemY), '[+-]?(nan|inf|infinity)'), false) AS ok_y,
           coalesce(regexp_full_match(SystemZ, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                    OR regexp_full_match(lower(SystemZ), '[+-]?(nan|inf|infinity)'), false) AS ok_z
    FROM system_rows
),
typed_systems AS (
    SELECT SystemName AS system_name, TRY_CAST(SystemX AS DOUBLE) AS x,
           TRY_CAST(SystemY AS DOUBLE) AS y, TRY_CAST(SystemZ AS DOUBLE) AS z
    FROM number_ok WHERE ok_x AND ok_y AND ok_z
),
systems AS (SELECT * FROM typed_systems WHERE system_name <> 'LHS 3447')
"""

# Valid SC rows typed to the listing columns, and the latest entry per key.
_LISTINGS = r"""
market_checked AS (
    SELECT *,
           CASE WHEN NOT coalesce(regexp_full_match(SCStationPrice, '[+-]?[0-9]+')
                                  AND TRY_CAST(SCStationPrice AS BIGINT) IS NOT NULL, false) THEN 'bad_price'
                WHEN NOT coalesce(regexp_full_match(SCStationSell, '[+-]?[0-9]+')
                                  AND TRY_CAST(SCStationSell AS BIGINT) IS NOT NULL, false) THEN 'bad_sell'
                WHEN NOT coalesce(regexp_full_match(SCStationStock, '[+-]?[0-9]+(\.[0-9]+)?'), false) THEN 'bad_stock'
           END AS reason
    FROM market_rows
),
listings AS (
    SELECT TRY_CAST(SCId AS BIGINT) AS seq, SCStationSystem AS system_name, SCStationName AS station,
           SCStationCommod AS commodity, TRY_CAST(SCStationPrice AS BIGINT) AS buy_price,
           TRY_CAST(SCStationSell AS BIGINT) AS sell_price,
           TRY_CAST(regexp_extract(SCStationStock, '^([+-]?[0-9]+)', 1) AS BIGINT) AS stock
    FROM market_checked WHERE reason IS NULL
),
latest AS (
    SELECT seq, system_name, station, commodity, buy_price, sell_price, stock FROM (
        SELECT *, row_number() OVER (PARTITION BY system_name, station, commodity ORDER BY seq DESC) AS rn
        FROM listings) WHERE rn = 1
)
"""

# Trading systems, their latest listings and the system pairs within 30.
_SCOPE = r"""
trading AS (
    SELECT DISTINCT system_name, x, y, z FROM systems
    WHERE system_name IN (SELECT system_name FROM listings)
),
scoped AS (SELECT * FROM latest WHERE system_name IN (SELECT system_name FROM trading)),
pairs AS (
    SELECT s1.system_name AS system_a, s2.system_name AS system_b,
           min(sqrt((s1.x - s2.x) * (s1.x - s2.x) + (s1.y - s2.y) * (s1.y - s2.y)
                    + (s1.z - s2.z) * (s1.z - s2.z))) AS distance
    FROM trading s1 JOIN trading s2 ON s1.system_name <= s2.system_name
    WHERE isfinite(s1.x) AND isfinite(s1.y) AND isfinite(s1.z)
      AND isfinite(s2.x) AND isfinite(s2.y) AND isfinite(s2.z)
      AND sqrt((s1.x - s2.x) * (s1.x - s2.x) + (s1.y - s2.y) * (s1.y - s2.y)
               + (s1.z - s2.z) * (s1.z - s2.z)) < 30
    GROUP BY 1, 2
)
"""

# Legs, best legs, round trips and the best route per system pair.
_ROUTES = r"""
matches AS (
    SELECT p.system_a, p.system_b, p.distance, la.station AS station_a, lb.station AS station_b,
           la.commodity, la.buy_price AS buy_a, la.sell_price AS sell_a, la.stock AS stock_a,
           lb.buy_price AS buy_b, lb.sell_price AS sell_b, lb.stock AS stock_b
    FROM pairs p
    JOIN scoped la ON la.system_name = p.system_a
    JOIN scoped lb ON lb.system_name = p.system_b AND lb.commodity = la.commodity
),
legs AS (
    SELECT system_a, system_b, station_a, station_b, distance, 'a' AS side, commodity,
           buy_a AS buy_price, sell_b - buy_a AS profit
    FROM matches WHERE buy_a > 0 AND stock_a > 0 AND sell_b - buy_a > 0
    UNION ALL
    SELECT system_a, system_b, station_a, station_b, distance, 'b' AS side, commodity,
           buy_b AS buy_price, sell_a - buy_b AS profit
    FROM matches WHERE buy_b > 0 AND stock_b > 0 AND sell_a - buy_b > 0
),
best_legs AS (
    SELECT system_a, system_b, station_a, station_b, distance, side, commodity, buy_price, profit FROM (
        SELECT *, row_number() OVER (PARTITION BY system_a, system_b, station_a, station_b, side
                                     ORDER BY profit DESC, buy_price, commodity) AS rn
        FROM legs) WHERE rn = 1
),
trips AS (
    SELECT a.system_a, a.system_b, a.station_a, a.station_b, a.distance,
           a.commodity AS commodity_a, a.buy_price AS buy_price_a, a.profit AS profit_a,
           b.commodity AS commodity_b, b.buy_price AS buy_price_b, b.profit AS profit_b,
           a.profit + b.profit AS profit
    FROM best_legs a JOIN best_legs b
      ON a.system_a = b.system_a AND a.system_b = b.system_b
     AND a.station_a = b.station_a AND a.station_b = b.station_b
    WHERE a.side = 'a' AND b.side = 'b'
),
routes AS (
    SELECT system_a, system_b, distance, station_a, commodity_a, buy_price_a, profit_a,
           station_b, commodity_b, buy_price_b, profit_b, profit FROM (
        SELECT *, row_number() OVER (PARTITION BY system_a, system_b
                                     ORDER BY profit DESC, station_a, station_b) AS rn
        FROM trips) WHERE rn = 1
)
"""

_RANKED = """
SELECT CAST(row_number() OVER (ORDER BY profit DESC, system_a, system_b) AS BIGINT) AS rank,
       system_a, system_b, distance, station_a, commodity_a, buy_price_a, profit_a,
       station_b, commodity_b, buy_price_b, profit_b, profit
FROM routes
"""

_WITH_ALL = "WITH " + ",".join([_SYSTEMS, _LISTINGS, _SCOPE, _ROUTES])

VALIDATE_SYSTEM_ROWS_SQL = "WITH " + _SYSTEMS + """
SELECT SystemId, SystemName, 'bad_coordinate' AS reason FROM number_ok WHERE NOT (ok_x AND ok_y AND ok_z)
"""

VALIDATE_MARKET_ROWS_SQL = "WITH " + _LISTINGS + """
SELECT SCId, reason FROM market_checked WHERE reason IS NOT NULL
"""

TYPED_SYSTEMS_SQL = "WITH " + _SYSTEMS + "SELECT * FROM typed_systems"

TYPED_LISTINGS_SQL = "WITH " + _LISTINGS + "SELECT * FROM listings"

LATEST_LISTING_SQL = "WITH " + _LISTINGS + "SELECT * FROM latest"

PURCHASABLE_LISTINGS_SQL = "WITH " + _LISTINGS + "SELECT * FROM latest WHERE buy_price > 0 AND stock > 0"

EXCLUDE_BLACKLISTED_SQL = "WITH " + _SYSTEMS + "SELECT * FROM systems"

SYSTEMS_WITH_LISTINGS_SQL = _WITH_ALL + "SELECT * FROM trading"

LISTINGS_IN_SCOPE_SQL = _WITH_ALL + "SELECT * FROM scoped"

SYSTEM_PAIRS_WITHIN_JUMP_SQL = _WITH_ALL + """
SELECT system_a, system_b, distance, system_a || '__' || system_b AS pair_token FROM pairs
"""

STATION_PAIRS_SQL = _WITH_ALL + """,
stations AS (SELECT DISTINCT system_name, station FROM scoped)
SELECT p.system_a, p.system_b, sa.station AS station_a, sb.station AS station_b, p.distance
FROM pairs p JOIN stations sa ON sa.system_name = p.system_a JOIN stations sb ON sb.system_name = p.system_b
"""

COMMON_COMMODITIES_SQL = _WITH_ALL + """
SELECT system_a, system_b, station_a, station_b, list_sort(list(commodity)) AS commodities,
       CAST(count(*) AS BIGINT) AS n
FROM matches GROUP BY 1, 2, 3, 4
"""

TRADE_LEGS_SQL = _WITH_ALL + "SELECT * FROM legs"

BEST_COMMODITY_PER_LEG_SQL = _WITH_ALL + "SELECT * FROM best_legs"

ROUND_TRIPS_SQL = _WITH_ALL + """
SELECT system_a, system_b, station_a, station_b, distance, commodity_a, buy_price_a, profit_a,
       commodity_b, buy_price_b, profit_b, profit FROM trips
"""

BEST_ROUTES_SQL = _WITH_ALL + _RANKED

TOP_ROUTES_SQL = _WITH_ALL + ", ranked AS (" + _RANKED + ") SELECT * FROM ranked WHERE rank <= 50"

# The current system defaults to the trading system with the most latest listings.
_BUSIEST = """
busiest AS (
    SELECT system_name FROM scoped GROUP BY system_name ORDER BY count(*) DESC, system_name LIMIT 1
),
centre AS (
    SELECT x AS cx, y AS cy, z AS cz FROM systems WHERE system_name = (SELECT system_name FROM busiest)
    ORDER BY x, y, z LIMIT 1
)
"""

LOOKUP_SYSTEM_SQL = "WITH " + ",".join([_SYSTEMS, _LISTINGS, _SCOPE, _BUSIEST]) + """
SELECT system_name, x, y, z FROM systems WHERE system_name = (SELECT system_name FROM busiest)
ORDER BY x, y, z LIMIT 1
"""

SYSTEMS_WITHIN_RADIUS_SQL = "WITH " + ",".join([_SYSTEMS, _LISTINGS, _SCOPE, _BUSIEST]) + """,
dist AS (
    SELECT DISTINCT system_name, x, y, z,
           sqrt((x - cx) * (x - cx) + (y - cy) * (y - cy) + (z - cz) * (z - cz)) AS distance
    FROM systems, centre WHERE isfinite(x) AND isfinite(y) AND isfinite(z)
)
SELECT * FROM dist WHERE distance < 100
"""

# best_routes_near: the same search over the system copies within 100 of the centre.
BEST_ROUTES_NEAR_SQL = "WITH " + ",".join([
    _SYSTEMS.replace("systems AS (SELECT * FROM typed_systems WHERE system_name <> 'LHS 3447')",
                     "all_systems AS (SELECT * FROM typed_systems WHERE system_name <> 'LHS 3447')"),
    _LISTINGS,
    """
all_trading AS (
    SELECT DISTINCT system_name FROM all_systems WHERE system_name IN (SELECT system_name FROM listings)
),
busiest AS (
    SELECT system_name FROM latest WHERE system_name IN (SELECT system_name FROM all_trading)
    GROUP BY system_name ORDER BY count(*) DESC, system_name LIMIT 1
),
centre AS (
    SELECT x AS cx, y AS cy, z AS cz FROM all_systems
    WHERE system_name = (SELECT system_name FROM busiest) ORDER BY x, y, z LIMIT 1
),
systems AS (
    SELECT system_name, x, y, z FROM all_systems, centre
    WHERE isfinite(x) AND isfinite(y) AND isfinite(z)
      AND sqrt((x - cx) * (x - cx) + (y - cy) * (y - cy) + (z - cz) * (z - cz)) < 100
)""",
    _SCOPE, _ROUTES]) + _RANKED

_NESTED = """,
per_station AS (
    SELECT system_name, station,
           list(struct_pack(commodity := commodity, buy_price := buy_price, sell_price := sell_price,
                            stock := stock) ORDER BY commodity) AS entries
    FROM scoped GROUP BY system_name, station
),
markets AS (
    SELECT system_name, map_from_entries(list(struct_pack(k := station, v := entries) ORDER BY station)) AS market
    FROM per_station GROUP BY system_name
)
"""

NEST_MARKETS_SQL = _WITH_ALL + _NESTED + "SELECT system_name, market FROM markets"

ATTACH_MARKETS_SQL = _WITH_ALL + _NESTED + """
SELECT p.system_a, p.system_b, p.distance, ma.market AS market_a, mb.market AS market_b
FROM pairs p JOIN markets ma ON ma.system_name = p.system_a JOIN markets mb ON mb.system_name = p.system_b
"""

ROUTE_RECORDS_SQL = _WITH_ALL + ", ranked AS (" + _RANKED + """)
SELECT rank, distance AS Distance,
       [struct_pack(System := system_a, Station := station_a,
                    Trade := struct_pack(Profit := profit_a, BuyPrice := buy_price_a, Commodity := commodity_a)),
        struct_pack(System := system_b, Station := station_b,
                    Trade := struct_pack(Profit := profit_b, BuyPrice := buy_price_b, Commodity := commodity_b))]
       AS Trade,
       profit AS Profit
FROM ranked
"""

TRUNCATE_STOCK_SQL = "WITH " + _LISTINGS + r"""
SELECT SCId, SCStationStock, CAST(regexp_extract(SCStationStock, '^([+-]?[0-9]+)', 1) AS BIGINT) AS stock
FROM market_checked WHERE reason IS NULL
"""

DISTINCT_SYSTEM_KEYS_SQL = "WITH " + _SYSTEMS + "SELECT DISTINCT system_name FROM typed_systems"

DISTANCE_3D_SQL = "WITH " + ",".join([_SYSTEMS, _LISTINGS, _SCOPE, _BUSIEST]) + """
SELECT DISTINCT system_name, x, y, z,
       sqrt((x - cx) * (x - cx) + (y - cy) * (y - cy) + (z - cz) * (z - cz)) AS distance
FROM systems, centre WHERE isfinite(x) AND isfinite(y) AND isfinite(z)
"""

UNORDERED_SYSTEM_PAIRS_SQL = _WITH_ALL + "SELECT system_a, system_b, distance FROM pairs"

PAIR_TOKEN_SQL = _WITH_ALL + "SELECT system_a, system_b, system_a || '__' || system_b AS pair_token FROM pairs"

LEG_PROFIT_SQL = _WITH_ALL + """
SELECT system_a, system_b, station_a, station_b, distance, 'a' AS side, commodity,
       buy_a AS buy_price, sell_b - buy_a AS profit
FROM matches WHERE buy_a > 0 AND stock_a > 0
UNION ALL
SELECT system_a, system_b, station_a, station_b, distance, 'b' AS side, commodity,
       buy_b AS buy_price, sell_a - buy_b AS profit
FROM matches WHERE buy_b > 0 AND stock_b > 0
"""

PROFITABLE_LEGS_SQL = TRADE_LEGS_SQL

ROUND_TRIP_PROFIT_SQL = _WITH_ALL + """
SELECT system_a, system_b, station_a, station_b, profit_a, profit_b, profit FROM trips
"""

BEST_ROUTE_PER_SYSTEM_PAIR_SQL = _WITH_ALL + "SELECT * FROM routes"

RANK_ROUTES_SQL = BEST_ROUTES_SQL
