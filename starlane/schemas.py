"""Table layouts used by the jobs.

The export tables (System, SC, Commod) are all-text and positional: their
column names come from one-line header files. The JSON feeds are nested and
read with declared schemas so that nothing is inferred at scan time.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Column names of the System export, in header order.
SYSTEM_COLUMNS = ["SystemId", "SystemName", "SystemX", "SystemY", "SystemZ", "SystemSize"]

# Column names of the SC (station commodity) export, in header order.
SC_COLUMNS = [
    "SCId", "SCStationSystem", "SCStationLocal", "SCStationName", "SCStationCommodGroup",
    "SCStationCommod", "SCStationCommodAvg", "SCStationPrice", "SCStationSell", "SCStationFence",
    "SCStationDemand", "SCStationDemandCode", "SCStationSupply", "SCStationSupplyCode",
    "SCStationStock", "SCStationIllegal", "SCStationConsumer", "SCStationProducer",
    "SCStationLastUpdate", "SCStationForSale", "S1", "S2", "S3", "S4", "N1", "N2", "N3", "N4",
    "B1", "B2", "SCUNIQUE",
]

# Column names of the Commod export, in header order.
COMMOD_COLUMNS = ["Name", "Type", "Avg"]


def all_text(columns: list[str]) -> T.StructType:
    """An all-string schema for a positional export."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


SYSTEMS_FEED = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("z", T.DoubleType()),
])

LISTING_ELEMENT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("commodity_id", T.LongType()),
    T.StructField("supply", T.LongType()),
    T.StructField("buy_price", T.LongType()),
    T.StructField("sell_price", T.LongType()),
    T.StructField("demand", T.LongType()),
    T.StructField("collected_at", T.TimestampType()),
])

STATIONS_FEED = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("system_id", T.LongType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("listings", T.ArrayType(LISTING_ELEMENT)),
])

COMMODITIES_FEED = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("average_price", T.LongType()),
    T.StructField("category", T.StructType([T.StructField("name", T.StringType())])),
])

PRICE_UPDATES = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("station_id", T.LongType()),
    T.StructField("commodity_id", T.LongType()),
    T.StructField("buy_price", T.LongType()),
    T.StructField("sell_price", T.LongType()),
    T.StructField("supply", T.LongType()),
    T.StructField("demand", T.LongType()),
    T.StructField("collected_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
])

# Flat frames exchanged by the route search.
LISTING_COLUMNS = ["seq", "system_name", "station", "commodity", "buy_price", "sell_price", "stock"]
SYSTEM_FRAME_COLUMNS = ["system_name", "x", "y", "z"]

ROUTE_COLUMNS = [
    "system_a", "system_b", "distance",
    "station_a", "commodity_a", "buy_price_a", "profit_a",
    "station_b", "commodity_b", "buy_price_b", "profit_b",
    "profit",
]

MARKET_ENTRY = T.StructType([
    T.StructField("commodity", T.StringType()),
    T.StructField("buy_price", T.LongType()),
    T.StructField("sell_price", T.LongType()),
    T.StructField("stock", T.LongType()),
])

# The published route record: what to buy at each end of a route.
ROUTE_RECORD_TRADE = T.StructType([
    T.StructField("System", T.StringType()),
    T.StructField("Station", T.StringType()),
    T.StructField("Trade", T.StructType([
        T.StructField("Profit", T.LongType()),
        T.StructField("BuyPrice", T.LongType()),
        T.StructField("Commodity", T.StringType()),
    ])),
])
