"""Views derived from the route search: per system, per commodity, by range and by distance."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlane.operators.spatial import near_point_pairs


def best_route_per_system(routes: DataFrame) -> DataFrame:
    """Per system at either end of a route, its most profitable route; ties to the smaller partner."""
    def end(here: str, there: str):
        return F.struct(
            F.col(f"system_{here}").alias("system_name"), F.col(f"system_{there}").alias("partner"), "distance",
            F.col(f"station_{here}").alias("station"), F.col(f"commodity_{here}").alias("commodity"),
            F.col(f"buy_price_{here}").alias("buy_price"), F.col(f"profit_{here}").alias("profit_out"),
            F.col(f"station_{there}").alias("partner_station"), "profit")

    # Both ends come from one row, so the routes are searched once; a route inside a system has one end.
    inside = F.col("system_a") == F.col("system_b")
    ends = routes.select(F.inline(F.when(inside, F.array(end("a", "b"))).otherwise(F.array(end("a", "b"), end("b", "a")))))
    best = ends.groupBy("system_name").agg(F.min(F.struct(
        (-F.col("profit")).alias("neg_profit"), "partner", "distance", "station", "commodity",
        "buy_price", "profit_out", "partner_station")).alias("r"))
    return best.select(
        "system_name", F.col("r.partner").alias("partner"), F.col("r.distance").alias("distance"),
        F.col("r.station").alias("station"), F.col("r.commodity").alias("commodity"),
        F.col("r.buy_price").alias("buy_price"), F.col("r.profit_out").alias("profit_out"),
        F.col("r.partner_station").alias("partner_station"),
        (-F.col("r.neg_profit")).alias("profit"))


def _directed_legs(legs: DataFrame) -> DataFrame:
    """Trade legs with where they are bought (from) and sold (to)."""
    side_a = F.col("side") == "a"
    return legs.select(
        "system_a", "system_b", "distance", "commodity", "buy_price", "profit",
        F.when(side_a, F.col("system_a")).otherwise(F.col("system_b")).alias("from_system"),
        F.when(side_a, F.col("station_a")).otherwise(F.col("station_b")).alias("from_station"),
        F.when(side_a, F.col("system_b")).otherwise(F.col("system_a")).alias("to_system"),
        F.when(side_a, F.col("station_b")).otherwise(F.col("station_a")).alias("to_station"))


def one_way_best_legs(legs: DataFrame) -> DataFrame:
    """Per system pair, the best one-way trade in either direction."""
    best = _directed_legs(legs).groupBy("system_a", "system_b").agg(F.min(F.struct(
        (-F.col("profit")).alias("neg_profit"), "buy_price", "from_system", "from_station",
        "to_station", "commodity", "distance")).alias("r"))
    return best.select(
        "system_a", "system_b", F.col("r.distance").alias("distance"),
        F.col("r.from_system").alias("from_system"), F.col("r.from_station").alias("from_station"),
        F.col("r.to_station").alias("to_station"), F.col("r.commodity").alias("commodity"),
        F.col("r.buy_price").alias("buy_price"), (-F.col("r.neg_profit")).alias("profit"))


def best_leg_per_commodity(legs: DataFrame) -> DataFrame:
    """Per commodity, the most profitable one-way haul between stations within one jump."""
    best = _directed_legs(legs).groupBy("commodity").agg(F.min(F.struct(
        (-F.col("profit")).alias("neg_profit"), "buy_price", "from_system", "from_station",
        "to_system", "to_station", "distance")).alias("r"))
    return best.select(
        "commodity", F.col("r.from_system").alias("from_system"),
        F.col("r.from_station").alias("from_station"), F.col("r.to_system").alias("to_system"),
        F.col("r.to_station").alias("to_station"), F.col("r.distance").alias("distance"),
        F.col("r.buy_price").alias("buy_price"), (-F.col("r.neg_profit")).alias("profit"))


def routes_by_max_jump(routes_at_longest: DataFrame, jumps: Iterable[float]) -> DataFrame:
    """Route count and profit for each jump range.

    A system pair's best route does not depend on the jump range, only whether
    the pair is within it; so the routes are searched once at the longest
    range and each range keeps the routes strictly shorter than it.
    """
    values = sorted({float(j) for j in jumps})
    ranges = routes_at_longest.sparkSession.createDataFrame([(v,) for v in values], "max_jump double")
    per_range = (routes_at_longest.select("distance", "profit")
                 .withColumn("max_jump", F.explode(F.array(*[F.lit(v) for v in values])))
                 .where(F.col("distance") < F.col("max_jump"))
                 .groupBy("max_jump")
                 .agg(F.count("*").alias("routes"), F.sum("profit").alias("total_profit"),
                      F.max("profit").alias("best_profit")))
    return (ranges.join(per_range, "max_jump", "left")
            .select("max_jump", F.coalesce("routes", F.lit(0)).cast("bigint").alias("routes"),
                    F.coalesce("total_profit", F.lit(0)).cast("bigint").alias("total_profit"),
                    F.col("best_profit").cast("bigint").alias("best_profit")))


def route_profit_by_distance(routes: DataFrame, band: float = 5.0) -> DataFrame:
    """Route count, total and mean profit per distance band of width ``band``."""
    start = (F.floor(F.col("distance") / F.lit(float(band))) * F.lit(float(band))).cast("double")
    return (routes.groupBy(start.alias("band_start"))
            .agg(F.count("*").alias("routes"), F.sum("profit").cast("bigint").alias("total_profit"),
                 F.avg("profit").alias("avg_profit")))


def best_route_near_each_system(ranked: DataFrame, trading_systems: DataFrame,
                                radius: float) -> DataFrame:
    """Per trading system, the best-ranked route with both ends within ``radius`` of it.

    The systems near each centre come from the same grid join as the jump
    pairs; a route qualifies for a centre when both its ends are near it, and
    the lowest rank is kept per centre with a map-side combined minimum.
    """
    near = near_point_pairs(trading_systems.select("system_name", "x", "y", "z").distinct(), radius)
    near_names = (near.select(F.col("name_1").alias("centre"), F.col("name_2").alias("member"))
                  .unionByName(near.select(F.col("name_2").alias("centre"),
                                           F.col("name_1").alias("member")))
                  .distinct())
    by_a = ranked.select("rank", "system_a", "system_b", "profit").join(
        near_names.withColumnRenamed("member", "system_a"), "system_a")
    both = by_a.join(near_names.withColumnRenamed("member", "system_b"), ["centre", "system_b"])
    best = both.groupBy("centre").agg(F.min(F.struct("rank", "system_a", "system_b", "profit")).alias("r"))
    return best.select(F.col("centre").alias("system_name"), F.col("r.system_a").alias("system_a"),
                       F.col("r.system_b").alias("system_b"), F.col("r.profit").alias("profit"),
                       F.col("r.rank").alias("rank"))

