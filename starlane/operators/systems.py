"""Systems: typing, the blacklist, the trader's current system and the radius filter.

A system is identified by its exact name (case, spaces and accents count).
Names can repeat with different coordinates; each copy is kept as its own row
and tested on its own, and a name takes part when any copy does.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlane.functions.columns import distance_3d, is_finite, number_text_to_double
from starlane.operators.validate import split_system_rows

DEFAULT_BLACKLIST = ("LHS 3447",)


class UnknownSystemError(ValueError):
    """The named system is not in the table, or it is blacklisted."""

    def __init__(self, name: str):
        super().__init__(f"unknown or blacklisted system: {name!r}")
        self.name = name


def typed_systems(valid_system_rows: DataFrame) -> DataFrame:
    """System rows to (system_name, x, y, z); id and size dropped, repeats kept."""
    return valid_system_rows.select(
        F.col("SystemName").alias("system_name"),
        number_text_to_double("SystemX").alias("x"),
        number_text_to_double("SystemY").alias("y"),
        number_text_to_double("SystemZ").alias("z"),
    )


def systems_from_export(system_rows: DataFrame) -> DataFrame:
    """Typed systems from the valid rows of a System export."""
    return typed_systems(split_system_rows(system_rows)[0])


def exclude_blacklisted(systems: DataFrame, blacklist: Iterable[str] = DEFAULT_BLACKLIST) -> DataFrame:
    """Drop systems whose name equals a blacklisted name exactly."""
    names = list(blacklist or [])
    if not names:
        return systems
    return systems.where(~F.col("system_name").isin(names))


def lookup_system(systems: DataFrame, name: str) -> DataFrame:
    """The copy of ``name`` with the lowest (x, y, z), NaN above every number.

    Raises ``UnknownSystemError`` when no copy exists. Only this one row reaches
    the driver; callers use its coordinates as literals.
    """
    return systems.where(F.col("system_name") == F.lit(name)).orderBy("x", "y", "z").limit(1)


def centre_of(systems: DataFrame, name: str) -> tuple[float, float, float]:
    """Coordinates of ``lookup_system(name)``; raises when the name is unknown."""
    row = lookup_system(systems, name).select("x", "y", "z").first()
    if row is None:
        raise UnknownSystemError(name)
    return float(row["x"]), float(row["y"]), float(row["z"])


def systems_within_radius(systems: DataFrame, current: str | None, radius: float) -> DataFrame:
    """Distinct system copies strictly closer than ``radius`` to the current system.

    With no current system every distinct finite copy is returned with a null
    distance.
    """
    finite = systems.where(is_finite("x", "y", "z")).select("system_name", "x", "y", "z").distinct()
    if not current:
        return finite.withColumn("distance", F.lit(None).cast("double"))
    cx, cy, cz = centre_of(systems, current)
    d = distance_3d("x", "y", "z", F.lit(cx), F.lit(cy), F.lit(cz))
    return finite.withColumn("distance", d).where(F.col("distance") < F.lit(float(radius)))


def restrict_to_radius(systems: DataFrame, current: str | None, radius: float) -> DataFrame:
    """Keep the copies inside the search radius; all copies when there is no current system."""
    if not current:
        return systems
    cx, cy, cz = centre_of(systems, current)
    d = distance_3d("x", "y", "z", F.lit(cx), F.lit(cy), F.lit(cz))
    return systems.where(is_finite("x", "y", "z") & (d < F.lit(float(radius))))


def distinct_system_keys(frame: DataFrame, key: str = "system_name") -> DataFrame:
    """Distinct values of a system key column."""
    return frame.select(key).distinct()


def systems_with_listings(systems: DataFrame, listings: DataFrame) -> DataFrame:
    """Distinct system copies whose name has at least one listing (semi-join on name)."""
    names = listings.select("system_name").distinct()
    return (systems.select("system_name", "x", "y", "z").distinct()
            .join(names, "system_name", "left_semi"))
