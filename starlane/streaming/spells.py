"""Spells in which a station's market was reported without a long pause, from the price message stream.

A spell is a session window of a station's accepted messages. It is written
once, when the watermark has passed its last message by more than the gap, as
no accepted message can then change it. When the input is complete, a closing
mark with a far later time is sent through the same stream: it counts in no
spell, but moves the watermark past all that are still open.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlane.operators.updates import is_late
from starlane.schemas import PRICE_UPDATES
from starlane.streaming.common import file_stream, run

# Accepted messages are at most an hour old on arrival, so none is ever behind this.
WATERMARK = "61 minutes"
SPELL_SCHEMA = "station_id bigint, first_seen timestamp, last_seen timestamp, messages bigint, commodities bigint"


def reporting_spells(accepted: DataFrame, gap_hours: int = 24) -> DataFrame:
    """Per station and spell: first and last message, their number, and the number of different commodities.

    A message continues a spell if at most ``gap_hours`` lie between it and
    the one before; a session window includes its end.
    """
    window = F.session_window("collected_at", f"{int(gap_hours)} hours")
    return accepted.groupBy("station_id", window.alias("w")).agg(
        F.min("collected_at").alias("first_seen"), F.max("collected_at").alias("last_seen"), F.count("*").alias("messages"),
        F.size(F.collect_set("commodity_id")).cast("bigint").alias("commodities")).drop("w")


def reporting_spells_stream(spark: SparkSession, folder: str, marks: str, output: str, checkpoint: str,
                            gap_hours: int = 24, file_filter: str | None = None,
                            max_files_per_trigger: int | None = None) -> None:
    """Append each finished spell to ``output``; process what is available in ``folder`` and ``marks``, then stop."""
    messages = file_stream(spark, folder, PRICE_UPDATES, file_filter, max_files_per_trigger)
    accepted = (messages.unionByName(file_stream(spark, marks, PRICE_UPDATES))
                .withWatermark("collected_at", WATERMARK)
                .dropDuplicatesWithinWatermark(["update_id"])
                .where(~is_late() & F.col("station_id").isNotNull()))
    query = (reporting_spells(accepted, gap_hours).writeStream.outputMode("append").format("parquet")
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(output))
    run(query)


def prepare_marks(spark: SparkSession, marks: str) -> None:
    """Make the folder of closing marks, so that a stream can watch it."""
    spark.createDataFrame([], PRICE_UPDATES).write.mode("ignore").parquet(marks)


def mark_input_complete(spark: SparkSession, marks: str, newest: dt.datetime, gap_hours: int = 24) -> None:
    """Send the closing mark, later than ``newest`` by more than the gap and the watermark's delay."""
    after = newest + dt.timedelta(hours=gap_hours + 2)
    row = [after if field.name in ("collected_at", "received_at") else -1 if field.name == "update_id" else None for field in PRICE_UPDATES]
    spark.createDataFrame([tuple(row)], PRICE_UPDATES).write.mode("append").parquet(marks)


def read_spells(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(SPELL_SCHEMA).parquet(output)
