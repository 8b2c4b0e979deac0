"""Jump-graph jobs over the exported System table in a folder of Parquet files."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from starlane.operators import graph
from starlane.operators.systems import centre_of, exclude_blacklisted
from starlane.plans.export_queries import BLACKLIST, MAX_JUMP, busiest_trading_system, export_systems


def _systems(spark: SparkSession, folder: str, blacklist: Iterable[str]) -> DataFrame:
    return exclude_blacklisted(export_systems(spark, folder), blacklist)


def _checked(systems: DataFrame, name: str) -> str:
    centre_of(systems, name)
    return name


def jump_components_query(spark: SparkSession, folder: str, max_jump: float = MAX_JUMP,
                          blacklist: Iterable[str] = BLACKLIST) -> DataFrame:
    return graph.jump_components(_systems(spark, folder, blacklist), max_jump)


def jump_hops_from_system_query(spark: SparkSession, folder: str, current: str | None = None,
                                max_jump: float = MAX_JUMP,
                                blacklist: Iterable[str] = BLACKLIST) -> DataFrame:
    """Jumps from the current system; by default the busiest trading system."""
    systems = _systems(spark, folder, blacklist)
    start = _checked(systems, current or busiest_trading_system(spark, folder, blacklist))
    return graph.jump_hops(systems, max_jump, start)


def fewest_jumps_path_query(spark: SparkSession, folder: str, current: str | None = None,
                            target: str | None = None, max_jump: float = MAX_JUMP,
                            blacklist: Iterable[str] = BLACKLIST) -> DataFrame:
    """A shortest chain of jumps; by default from the busiest trading system to the system
    farthest from it in jumps."""
    systems = _systems(spark, folder, blacklist)
    start = _checked(systems, current or busiest_trading_system(spark, folder, blacklist))
    if target is not None:
        _checked(systems, target)
    return graph.fewest_jumps_path(systems, max_jump, start, target)

