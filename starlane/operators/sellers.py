"""The nearest sellers of every commodity around every trading system, at any distance.

The map is cut into cubic cells. The places of a cell meet every seller that
may lie within half a cell's width of any of them, in one group, and only
the nearest sellers leave it. Questions without enough sellers that near are
asked again in cells three times as wide, in the end over the whole map.
Answers are stored as one row for each question, with all of its sellers.
"""

from __future__ import annotations

from functools import partial, reduce
from math import dist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlane.functions.columns import is_finite
from starlane.operators.listings import listings_in_scope, purchasable_listings
from starlane.session import materialize

RESULT = ["system_name", "commodity", "position", "seller_system", "seller_station", "distance", "buy_price"]
QUESTION = ["system_name", "copies", "x", "y", "z", "commodity"]
QUESTION_TYPES = "system_name string, copies bigint, x double, y double, z double, commodity string"
SELLER = {"seller_system": "string", "seller_station": "string", "distance": "double", "buy_price": "bigint"}
CELL = ["_x", "_y", "_z", "_part"]
FIRST_CELL = 15.0
GROWTH = 3
WIDTHS = 12
WHOLE_MAP = float("inf")
# Places that a cell of the first round should hold on average.
CROWD = 64
# So few open questions are asked over the whole map at once.
FEW = 10_000
# A little less than half a cell's width, so that rounding at a cell's border loses no seller.
REACH = 0.499
# Distances computed at a time.
BLOCK = 2_000_000


def closest_sellers(questions: pd.DataFrame, offers: pd.DataFrame, count: int, reach: float) -> pd.DataFrame:
    """Each question with the ``count`` nearest offers within ``reach``; one with fewer stays open.

    The nearest offer is in the columns that end in ``_1``, the next in those
    that end in ``_2``. They are all null for an open question; if ``reach`` is
    infinite none stays open. An offer made at several copies of its system
    counts from the nearest. Equal distances go to the lower price, then to the
    smaller names.
    """
    offer = ["commodity", "buy_price", "seller_system", "seller_station"]
    offers = offers.sort_values(offer, ignore_index=True).astype({"buy_price": "Int64"})
    first_copy = ~offers.duplicated(offer).to_numpy()
    on_sale = offers.groupby("commodity").indices
    places, points = (frame[["x", "y", "z"]].to_numpy() for frame in (questions, offers))
    chosen, away = np.full((len(questions), count), -1), np.full((len(questions), count), np.nan)
    for commodity, asked in questions.groupby("commodity").indices.items():
        sold = on_sale.get(commodity)
        if sold is None:
            continue
        starts = np.flatnonzero(first_copy[sold])
        enough = min(count, len(starts))
        step = max(1, BLOCK // len(sold))
        for block in (asked[at:at + step] for at in range(0, len(asked), step)):
            dx, dy, dz = (places[block, None, axis] - points[None, sold, axis] for axis in range(3))
            distance = np.minimum.reduceat(np.sqrt(dx * dx + dy * dy + dz * dz), starts, axis=1)
            limit = np.partition(distance, enough - 1, axis=1)[:, enough - 1:enough]
            row, column = np.nonzero(distance <= np.minimum(limit, reach))
            near = distance[row, column]
            order = np.lexsort((column, near, row))
            row, column, near = row[order], column[order], near[order]
            place = np.arange(len(row)) - np.searchsorted(row, row)
            answered = np.bincount(row, minlength=len(block)) >= (count if np.isfinite(reach) else 1)
            kept = answered[row] & (place < count)
            to = block[row[kept]], place[kept]
            chosen[to], away[to] = sold[starts[column[kept]]], near[kept]
    answers = questions[QUESTION].reset_index(drop=True)
    for place in range(count):
        # No offer has the number -1, so a question without a seller gets nulls.
        seller = offers[["seller_system", "seller_station", "buy_price"]].reindex(chosen[:, place]).reset_index(drop=True)
        answers = answers.join(seller.assign(distance=away[:, place])[list(SELLER)].add_suffix(f"_{place + 1}"))
    return answers if np.isfinite(reach) else answers[chosen[:, 0] >= 0]


def _row_per_seller(answers: DataFrame, count: int) -> DataFrame:
    """The answers with a row for each seller and its ``position``."""
    sellers = F.array(*[F.struct(F.lit(n).cast("bigint").alias("position"), *[F.col(f"{c}_{n}").alias(c) for c in SELLER])
                        for n in range(1, count + 1)])
    return answers.select("system_name", "commodity", F.inline(sellers)).where(F.col("distance").isNotNull()).select(*RESULT)


def _first_width(places: DataFrame) -> float:
    """The narrowest cells that hold ``CROWD`` places on average, by an estimate of the cells in use."""
    widths = [FIRST_CELL * GROWTH ** k for k in range(WIDTHS)]
    used = places.agg(F.count("*"), *[F.approx_count_distinct(F.struct(*[F.floor(F.col(a) / w) for a in "xyz"])) for w in widths]).first()
    return next((w for w, cells in zip(widths, used[1:]) if used[0] >= CROWD * cells), WHOLE_MAP)


def _merge_copies(answers: DataFrame, count: int) -> DataFrame:
    """One answer for each name from the answers at all its copies."""
    order = Window.partitionBy("system_name", "commodity").orderBy("distance", "buy_price", "seller_system", "seller_station")
    return (answers.groupBy("system_name", "commodity", "seller_system", "seller_station", "buy_price")
            .agg(F.min("distance").alias("distance"))
            .withColumn("position", F.row_number().over(order).cast("bigint")).where(F.col("position") <= count))


def nearest_sellers(systems: DataFrame, listings: DataFrame, count: int = 3) -> DataFrame:
    """Per system, commodity and ``position``, the ``count`` nearest stations that sell it.

    ``systems`` are copies of trading systems, ``listings`` the latest
    listings, also those of other systems. The distance between two names is the smallest between finite
    copies, 0 within a system. Equal distances go to the lower price, then to
    the smaller names. The names of the commodities pass through the driver;
    the game has about a hundred.
    """
    places = systems.where(is_finite("x", "y", "z")).select("system_name", "x", "y", "z").distinct()
    places = materialize(places.withColumn("copies", F.count("*").over(Window.partitionBy("system_name"))), "places")
    cheapest = Window.partitionBy("system_name", "commodity").orderBy("buy_price", "station")
    offers = (purchasable_listings(listings_in_scope(listings, places)).select("system_name", "commodity", "buy_price", "station")
              .withColumn("_n", F.row_number().over(cheapest)).where(F.col("_n") <= count).drop("_n"))
    sellers = materialize(offers.join(places.drop("copies"), "system_name")
                          .withColumnsRenamed({"system_name": "seller_system", "station": "seller_station"}), "sellers")
    goods = [r[0] for r in sellers.select("commodity").distinct().collect()]
    if not goods or count < 1:
        return places.sparkSession.createDataFrame([], "system_name string, commodity string, position bigint, "
                                                       "seller_system string, seller_station string, distance double, buy_price bigint")
    corners = places.agg(*[end(a) for end in (F.min, F.max) for a in "xyz"]).first()
    span = dist(corners[:3], corners[3:])
    questions = places.withColumn("commodity", F.explode(F.lit(goods))).select(*QUESTION)
    width, parts, found = _first_width(places), 1, []
    answer_types = ", ".join([QUESTION_TYPES, *[f"{c}_{n} {kind}" for n in range(1, count + 1) for c, kind in SELLER.items()]])
    while goods:
        if width * REACH >= span:
            width, parts = WHOLE_MAP, 4096
        asked, offered = questions, sellers.where(F.col("commodity").isin(goods))
        for axis in "xyz":
            cell = lambda shift: F.lit(0).cast("bigint") if width == WHOLE_MAP else F.floor(F.col(axis) / width + shift)
            asked = asked.withColumn(f"_{axis}", cell(0))
            offered = offered.withColumn(f"_{axis}", F.explode(F.array_distinct(F.array(cell(-0.5), cell(0.5)))))
        # Wider cells hold more sellers, so their goods are dealt to more groups.
        part = F.pmod(F.xxhash64("commodity"), F.lit(parts))
        ask = partial(closest_sellers, count=count, reach=width * REACH)
        answers = materialize(asked.withColumn("_part", part).groupBy(*CELL).cogroup(offered.withColumn("_part", part).groupBy(*CELL))
                              .applyInPandas(lambda q, o: ask(q, o), answer_types), "nearest-sellers")
        found.append(answers.where(F.col("distance_1").isNotNull()))
        questions = answers.where(F.col("distance_1").isNull()).select(*QUESTION)
        left = questions.groupBy("commodity").count().collect()
        goods = [r["commodity"] for r in left]
        width, parts = width * GROWTH if sum(r["count"] for r in left) > FEW else WHOLE_MAP, parts * 8
    answers = reduce(DataFrame.unionByName, found)
    return (_row_per_seller(answers.where(F.col("copies") == 1), count)
            .unionByName(_merge_copies(_row_per_seller(answers.where(F.col("copies") > 1), count), count).select(*RESULT)))
