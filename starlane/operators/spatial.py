"""Pairs of systems closer than a distance, found with a grid join.

A distance predicate alone plans as a nested-loop join over all pairs. Instead
every system gets a cubic cell a hair wider than the distance; two points
closer than the distance then lie in the same or in adjacent cells. One side
is copied to its own cell and the 13 "forward" neighbours, so each unordered
pair of cells meets exactly once, and an equi-join on the cell finds every
candidate. The exact test is applied afterwards, on the square root, with a
strict ``<``. Candidates stay within a constant factor of true pairs at any
density, and a hot cell is split by adaptive skew-join handling.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlane.functions.columns import distance_3d, is_finite, pair_token

# The 13 neighbour offsets that come after (0, 0, 0) in lexicographic order.
_FORWARD_OFFSETS = [
    (dx, dy, dz)
    for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)
    if (dx, dy, dz) > (0, 0, 0)
]


def _with_cell(points: DataFrame, cell: float) -> DataFrame:
    c = F.lit(float(cell))
    return (points
            .withColumn("_cx", F.floor(F.col("x") / c))
            .withColumn("_cy", F.floor(F.col("y") / c))
            .withColumn("_cz", F.floor(F.col("z") / c)))


def near_point_pairs(points: DataFrame, max_distance: float) -> DataFrame:
    """Unordered pairs of finite points strictly closer than ``max_distance``.

    ``points`` has (system_name, x, y, z). The result has (name_1, name_2,
    distance) with one row per unordered pair of rows, a row with itself
    included; rows with equal names pair with each other as well.
    """
    if max_distance is None or not max_distance > 0:
        return points.sparkSession.createDataFrame(
            [], "name_1 string, name_2 string, distance double")
    cell = float(max_distance) * (1.0 + 1e-9)
    finite = points.where(is_finite("x", "y", "z")).select("system_name", "x", "y", "z")
    celled = _with_cell(finite, cell)
    offsets = F.array(*[
        F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dz).alias("dz"))
        for dx, dy, dz in [(0, 0, 0)] + _FORWARD_OFFSETS
    ])
    probe = (celled
             .select("system_name", "x", "y", "z", "_cx", "_cy", "_cz",
                     F.explode(offsets).alias("_o"))
             .select(
                 F.col("system_name").alias("n1"), F.col("x").alias("x1"),
                 F.col("y").alias("y1"), F.col("z").alias("z1"),
                 F.try_add("_cx", "_o.dx").alias("_cx"),
                 F.try_add("_cy", "_o.dy").alias("_cy"),
                 F.try_add("_cz", "_o.dz").alias("_cz"),
                 ((F.col("_o.dx") == 0) & (F.col("_o.dy") == 0) & (F.col("_o.dz") == 0)).alias("_same"),
             ))
    build = celled.select(
        F.col("system_name").alias("n2"), F.col("x").alias("x2"),
        F.col("y").alias("y2"), F.col("z").alias("z2"), "_cx", "_cy", "_cz")
    joined = probe.join(build, ["_cx", "_cy", "_cz"])
    d = distance_3d("x1", "y1", "z1", "x2", "y2", "z2")
    # Inside one cell both orders of a pair meet; keep one by name, then by coordinates.
    same_cell_once = (F.col("n1") < F.col("n2")) | (
        (F.col("n1") == F.col("n2"))
        & (F.struct("x1", "y1", "z1") <= F.struct("x2", "y2", "z2")))
    return (joined
            .where(~F.col("_same") | same_cell_once)
            .withColumn("distance", d)
            .where(F.col("distance") < F.lit(float(max_distance)))
            .select(F.least("n1", "n2").alias("name_1"), F.greatest("n1", "n2").alias("name_2"),
                    "distance"))


def system_pairs_within_jump(systems: DataFrame, max_jump: float) -> DataFrame:
    """One row per pair of names a <= b whose closest copies lie strictly within ``max_jump``.

    A name with a finite copy pairs with itself at distance 0. The result has
    (system_a, system_b, distance).
    """
    distinct = systems.select("system_name", "x", "y", "z").distinct()
    return unordered_system_pairs(near_point_pairs(distinct, max_jump), "name_1", "name_2")


def unordered_system_pairs(pairs: DataFrame, first: str = "system_a",
                           second: str = "system_b") -> DataFrame:
    """One row per unordered pair of names, with the smallest distance among its rows.

    ``pairs`` may hold either order of a pair and several rows per pair (one
    per pair of copies). The smaller name becomes ``system_a``; grouping on
    both names, not on a joined label, keeps names containing the label's
    separator apart. The minimum is combined map-side before the shuffle.
    """
    return (pairs
            .groupBy(F.least(first, second).alias("system_a"),
                     F.greatest(first, second).alias("system_b"))
            .agg(F.min("distance").alias("distance")))


def ordered_system_pairs(systems: DataFrame, max_jump: float) -> DataFrame:
    """Both orders of every pair of copies within ``max_jump``, and each copy with itself once.

    This is the raw form the unordered pairs are reduced from; it has
    (system_a, system_b, distance) with possibly repeated name pairs.
    """
    distinct = systems.select("system_name", "x", "y", "z").distinct()
    near = near_point_pairs(distinct, max_jump)
    forward = near.select(F.col("name_1").alias("system_a"), F.col("name_2").alias("system_b"),
                          "distance")
    backward = (near.where(F.col("name_1") != F.col("name_2"))
                .select(F.col("name_2").alias("system_a"), F.col("name_1").alias("system_b"),
                        "distance"))
    return forward.unionByName(backward)


def with_pair_token(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("pair_token", pair_token("system_a", "system_b"))


def name_neighbours(systems: DataFrame, max_distance: float) -> DataFrame:
    """Directed (system_name, neighbour) rows for distinct names within ``max_distance``.

    Both directions of every pair of different names appear, self-pairs do not.
    """
    pairs = system_pairs_within_jump(systems, max_distance).where(
        F.col("system_a") != F.col("system_b"))
    # Both directions come from one row, so the pairs are searched once.
    return pairs.select(F.inline(F.array(*[
        F.struct(F.col(here).alias("system_name"), F.col(there).alias("neighbour"))
        for here, there in (("system_a", "system_b"), ("system_b", "system_a"))])))


def system_neighbour_counts(systems: DataFrame, max_jump: float) -> DataFrame:
    """Per distinct finite name, how many other names lie strictly within ``max_jump``."""
    names = systems.where(is_finite("x", "y", "z")).select("system_name").distinct()
    counts = name_neighbours(systems, max_jump).groupBy("system_name").agg(
        F.count("*").alias("neighbours"))
    return (names.join(counts, "system_name", "left")
            .select("system_name", F.coalesce("neighbours", F.lit(0)).cast("bigint").alias("neighbours")))


def station_neighbours(stations: DataFrame, star_systems: DataFrame, max_distance: float,
                       blacklist: Iterable[str] = ()) -> DataFrame:
    """Directed (station_id, neighbour_id) rows of different stations whose systems lie within ``max_distance``.

    ``stations`` and ``star_systems`` hold one row per id. Stations of one
    system are neighbours; stations of unknown or blacklisted systems, and of
    systems without finite coordinates, have none.
    """
    points = (star_systems.where(~F.col("name").isin(list(blacklist)))
              .join(stations.select(F.col("system_id").alias("id")), "id", "left_semi")
              .select(F.col("id").alias("system_name"), "x", "y", "z"))
    near = near_point_pairs(points, max_distance).select(F.col("name_1").alias("_a"), F.col("name_2").alias("_b"))
    both = near.unionByName(near.where(F.col("_a") != F.col("_b")).select(F.col("_b").alias("_a"), F.col("_a").alias("_b")))
    here = stations.select(F.col("system_id").alias("_a"), F.col("id").alias("station_id"))
    there = stations.select(F.col("system_id").alias("_b"), F.col("id").alias("neighbour_id"))
    return (both.join(here, "_a").join(there, "_b").where(F.col("station_id") != F.col("neighbour_id"))
            .select("station_id", "neighbour_id"))
