"""Consecutive numbers within groups, without bringing a group to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlane.session import materialize


def number_within(frame: DataFrame, key: str, name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... without gaps within each value of ``key`` (nulls form one group).

    The rows are stored once together with the partition that held them. Each
    (partition, key) part is numbered on its own, and starts where the parts
    of earlier partitions end, so a key that holds most rows is still numbered
    by as many tasks as there are partitions.
    """
    parts = [key, "_part"]
    stored = materialize(frame.withColumn("_part", F.spark_partition_id())
                         .withColumn("_row", F.monotonically_increasing_id()), "numbered")
    sizes = stored.groupBy(*parts).agg(F.count("*").alias("_n"))
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.col(key).alias("_key"), F.col("_part").alias("_from"),
                          F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    local = stored.withColumn("_local", F.row_number().over(Window.partitionBy(*parts).orderBy("_row")) - 1)
    return (local.join(starts, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_part") == F.col("_from")))
            .withColumn(name, (F.col("_start") + F.col("_local")).cast("bigint"))
            .drop("_part", "_row", "_key", "_from", "_start", "_local"))
