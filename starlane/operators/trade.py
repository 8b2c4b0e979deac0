"""Trades between the stations of system pairs.

For a system pair (a, b), every station of a meets every station of b (all
ordered station pairs when a = b). A leg buys one commodity at one station,
where it is on sale and in stock, and sells it at the other station, which
only has to list it. Side 'a' buys at station_a, side 'b' at station_b.

The search joins pairs to whole station markets twice (on system a, then on
system b). Both markets of a station pair then lie in one row, where they are
matched by commodity; each match yields both directions at once. Best legs,
round trips and the best route per system pair are grouped aggregates over
ordered structs. The rows of a system pair are in one partition after the
joins, so matches are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlane.functions.columns import leg_profit, round_trip_profit

STATION_PAIR_KEY = ["system_a", "system_b", "station_a", "station_b"]


def _station_markets(listings: DataFrame) -> DataFrame:
    """Per station, all its listings in one row, placed by system."""
    return (listings.select("system_name", "station", "commodity", "buy_price", "sell_price", "stock")
            .repartition("system_name").groupBy("system_name", "station")
            .agg(F.collect_list(F.struct("commodity", "buy_price", "sell_price", "stock")).alias("market")))


def station_pairs(pairs: DataFrame, listings: DataFrame) -> DataFrame:
    """Every station of system_a with every station of system_b, per system pair."""
    stations = listings.select("system_name", "station").distinct()
    sa = stations.select(F.col("system_name").alias("system_a"), F.col("station").alias("station_a"))
    sb = stations.select(F.col("system_name").alias("system_b"), F.col("station").alias("station_b"))
    return (pairs.select("system_a", "system_b", "distance")
            .join(sa, "system_a").join(sb, "system_b")
            .select(*STATION_PAIR_KEY, "distance"))


def commodity_matches(pairs: DataFrame, listings: DataFrame) -> DataFrame:
    """One row per station pair and commodity listed at both stations, with both listings."""
    markets = _station_markets(listings)

    def side(name: str) -> DataFrame:
        return markets.select(*[F.col(c).alias(f"{to}_{name}") for c, to in
                                (("system_name", "system"), ("station", "station"), ("market", "market"))])

    return (pairs.select("system_a", "system_b", "distance")
            .join(side("a"), "system_a").join(side("b"), "system_b")
            .select(*STATION_PAIR_KEY, "distance", "market_b", F.explode("market_a").alias("a"))
            .select(*STATION_PAIR_KEY, "distance", "a", F.explode(
                F.filter("market_b", lambda b: b["commodity"] == F.col("a.commodity"))).alias("b"))
            .select(*STATION_PAIR_KEY, "distance", F.col("a.commodity").alias("commodity"),
                    *[F.col(f"{x}.{c}").alias(f"{to}_{x}") for x in "ab" for c, to in
                      (("buy_price", "buy"), ("sell_price", "sell"), ("stock", "stock"))]))


def common_commodities(pairs: DataFrame, listings: DataFrame) -> DataFrame:
    """Per station pair, the commodities listed at both stations, ascending, and their number."""
    return (commodity_matches(pairs, listings)
            .groupBy(*STATION_PAIR_KEY)
            .agg(F.sort_array(F.collect_list("commodity")).alias("commodities"))
            .withColumn("n", F.size("commodities").cast("bigint")))


def _leg(buy_col: str, stock_col: str, dest_sell_col: str):
    profit = leg_profit(dest_sell_col, buy_col)
    ok = (F.col(buy_col) > 0) & (F.col(stock_col) > 0) & (profit > 0)
    return F.when(ok, F.struct(profit.alias("profit"), F.col(buy_col).alias("buy_price")))


def matched_legs(pairs: DataFrame, listings: DataFrame) -> DataFrame:
    """Commodity matches with the profitable leg of each direction (null when none)."""
    return (commodity_matches(pairs, listings)
            .select(*STATION_PAIR_KEY, "distance", "commodity",
                    _leg("buy_a", "stock_a", "sell_b").alias("leg_a"),
                    _leg("buy_b", "stock_b", "sell_a").alias("leg_b"))
            .where(F.col("leg_a").isNotNull() | F.col("leg_b").isNotNull()))


def candidate_legs(pairs: DataFrame, listings: DataFrame) -> DataFrame:
    """Every one-way leg of a station pair: bought where on sale and in stock, sold where listed.

    The profit per unit may be zero or negative here; ``profitable_legs`` keeps
    the legs that gain money.
    """
    buyable_a = (F.col("buy_a") > 0) & (F.col("stock_a") > 0)
    buyable_b = (F.col("buy_b") > 0) & (F.col("stock_b") > 0)
    sides = F.array(
        F.when(buyable_a, F.struct(F.lit("a").alias("side"), F.col("buy_a").alias("buy_price"),
                                   leg_profit("sell_b", "buy_a").alias("profit"))),
        F.when(buyable_b, F.struct(F.lit("b").alias("side"), F.col("buy_b").alias("buy_price"),
                                   leg_profit("sell_a", "buy_b").alias("profit"))),
    )
    return (commodity_matches(pairs, listings)
            .select(*STATION_PAIR_KEY, "distance", "commodity", F.explode(sides).alias("s"))
            .where(F.col("s").isNotNull())
            .select(*STATION_PAIR_KEY, "distance", F.col("s.side").alias("side"), "commodity",
                    F.col("s.buy_price").alias("buy_price"), F.col("s.profit").alias("profit")))


def profitable_legs(legs: DataFrame) -> DataFrame:
    """Legs that gain money: profit per unit above zero."""
    return legs.where(F.col("profit") > 0)


def trade_legs(pairs: DataFrame, listings: DataFrame) -> DataFrame:
    """All profitable one-way trades per station pair, side and commodity."""
    legs = matched_legs(pairs, listings)
    sides = F.array(
        F.struct(F.lit("a").alias("side"), F.col("leg_a").alias("leg")),
        F.struct(F.lit("b").alias("side"), F.col("leg_b").alias("leg")),
    )
    return (legs.select(*STATION_PAIR_KEY, "distance", "commodity", F.explode(sides).alias("s"))
            .where(F.col("s.leg").isNotNull())
            .select(*STATION_PAIR_KEY, "distance", F.col("s.side").alias("side"), "commodity",
                    F.col("s.leg.buy_price").alias("buy_price"),
                    F.col("s.leg.profit").alias("profit")))


def _leg_rank(leg: str):
    """Orders legs so that min() is the best: most profit, then lower buy price, then name."""
    return F.when(F.col(leg).isNotNull(), F.struct(
        (-F.col(f"{leg}.profit")).alias("neg_profit"),
        F.col(f"{leg}.buy_price").alias("buy_price"),
        F.col("commodity").alias("commodity")))


def best_legs(pairs: DataFrame, listings: DataFrame) -> DataFrame:
    """Per station pair, the best leg of each side (either may be null)."""
    return (matched_legs(pairs, listings)
            .groupBy(*STATION_PAIR_KEY)
            .agg(F.min("distance").alias("distance"),
                 F.min(_leg_rank("leg_a")).alias("best_a"),
                 F.min(_leg_rank("leg_b")).alias("best_b")))


def best_commodity_per_leg(pairs: DataFrame, listings: DataFrame) -> DataFrame:
    """Per station pair and side, the most profitable commodity; ties to the lower price, then name."""
    best = best_legs(pairs, listings)
    sides = F.array(
        F.struct(F.lit("a").alias("side"), F.col("best_a").alias("leg")),
        F.struct(F.lit("b").alias("side"), F.col("best_b").alias("leg")),
    )
    return (best.select(*STATION_PAIR_KEY, "distance", F.explode(sides).alias("s"))
            .where(F.col("s.leg").isNotNull())
            .select(*STATION_PAIR_KEY, "distance", F.col("s.side").alias("side"),
                    F.col("s.leg.commodity").alias("commodity"),
                    F.col("s.leg.buy_price").alias("buy_price"),
                    (-F.col("s.leg.neg_profit")).alias("profit")))


def round_trips(pairs: DataFrame, listings: DataFrame) -> DataFrame:
    """Station pairs with a profitable leg in both directions, and the combined profit."""
    best = best_legs(pairs, listings).where(F.col("best_a").isNotNull() & F.col("best_b").isNotNull())
    profit_a = -F.col("best_a.neg_profit")
    profit_b = -F.col("best_b.neg_profit")
    return best.select(
        *STATION_PAIR_KEY, "distance",
        F.col("best_a.commodity").alias("commodity_a"),
        F.col("best_a.buy_price").alias("buy_price_a"),
        profit_a.alias("profit_a"),
        F.col("best_b.commodity").alias("commodity_b"),
        F.col("best_b.buy_price").alias("buy_price_b"),
        profit_b.alias("profit_b"),
        round_trip_profit(profit_a, profit_b).alias("profit"),
    )


def best_route_per_system_pair(trips: DataFrame) -> DataFrame:
    """Per system pair, the round trip with the highest profit; ties to the smaller stations."""
    best = trips.groupBy("system_a", "system_b").agg(F.min(F.struct(
        (-F.col("profit")).alias("neg_profit"), "station_a", "station_b", "distance",
        "commodity_a", "buy_price_a", "profit_a", "commodity_b", "buy_price_b", "profit_b",
    )).alias("r"))
    return best.select(
        "system_a", "system_b", F.col("r.distance").alias("distance"),
        F.col("r.station_a").alias("station_a"), F.col("r.commodity_a").alias("commodity_a"),
        F.col("r.buy_price_a").alias("buy_price_a"), F.col("r.profit_a").alias("profit_a"),
        F.col("r.station_b").alias("station_b"), F.col("r.commodity_b").alias("commodity_b"),
        F.col("r.buy_price_b").alias("buy_price_b"), F.col("r.profit_b").alias("profit_b"),
        (-F.col("r.neg_profit")).alias("profit"),
    )
