"""Hourly market activity per commodity from the price message stream.

Windows are tumbling hours of ``collected_at``. Deduplication and the window
aggregation share one watermark on ``collected_at`` one hour behind the newest
price seen: an accepted message is at most an hour older than its arrival,
and arrivals come in order, so no accepted message is ever behind the
watermark. A window is emitted once, in append mode, when the watermark
passes its end; the file sink and the checkpoint make that exactly-once across
restarts. When the input is complete, ``close_windows`` emits the windows the
watermark has not yet passed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlane.operators.updates import dedupe_price_updates, is_late
from starlane.schemas import PRICE_UPDATES
from starlane.streaming.common import file_stream, run

WINDOW_COLUMNS = ["window_start", "commodity_id", "updates", "avg_sell_price", "min_buy_price"]


def hourly_activity(accepted: DataFrame) -> DataFrame:
    """Per hour of collected_at and commodity: messages, mean sell price, lowest buy price above 0."""
    return (accepted.groupBy(F.window("collected_at", "1 hour").alias("w"), "commodity_id")
            .agg(F.count("*").alias("updates"), F.avg("sell_price").alias("avg_sell_price"),
                 F.min(F.when(F.col("buy_price") > 0, F.col("buy_price"))).alias("min_buy_price"))
            .select(F.col("w.start").alias("window_start"), "commodity_id", "updates",
                    "avg_sell_price", "min_buy_price"))


def hourly_activity_of_table(updates: DataFrame) -> DataFrame:
    """The windows the stream emits once all of ``updates`` has arrived."""
    return hourly_activity(dedupe_price_updates(updates).where(~is_late()))


def update_counts_stream(spark: SparkSession, folder: str, output: str, checkpoint: str,
                         file_filter: str | None = None,
                         max_files_per_trigger: int | None = None) -> None:
    """Append each finished hourly window to ``output``; process what is available, then stop."""
    stream = file_stream(spark, folder, PRICE_UPDATES, file_filter, max_files_per_trigger)
    accepted = (stream.withWatermark("collected_at", "1 hour")
                .dropDuplicatesWithinWatermark(["update_id"])
                .where(~is_late()))
    query = (hourly_activity(accepted).writeStream.outputMode("append").format("parquet")
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(output))
    run(query)


def read_windows(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).select(*WINDOW_COLUMNS)


def close_windows(spark: SparkSession, updates: DataFrame, output: str, closing: str) -> DataFrame:
    """At the end of a complete input, write the windows not yet emitted to ``closing``.

    Nothing can change them any more, because no message will follow. The
    stream's own output folder is left to its sink; the result is both
    folders together.
    """
    emitted = read_windows(spark, output)
    remaining = hourly_activity_of_table(updates).join(
        emitted.select("window_start", "commodity_id"), ["window_start", "commodity_id"], "left_anti")
    remaining.select(*WINDOW_COLUMNS).write.mode("overwrite").parquet(closing)
    return emitted.unionByName(spark.read.parquet(closing).select(*WINDOW_COLUMNS))
