"""Streaming jobs: final results equal the batch definitions, whatever the batch sizes or restarts."""

from __future__ import annotations

import os
import time

import pyarrow.parquet as pq
from starlane.plans.stream_queries_sql import (
    STREAM_UPDATE_COUNTS_SQL,
)
from starlane.sources import tables
from starlane.streaming import activity
from tests.oracle import assert_same_rows, rows_of_spark, rows_of_sql


def split_table(folder: str, name: str, target: str, parts: int, first: int | None = None) -> None:
    """Write a table's rows, in their stored order, as ``parts`` files; only the first ``first`` of them."""
    table = pq.read_table(os.path.join(folder, f"{name}.parquet"))
    size = -(-table.num_rows // parts)
    os.makedirs(target, exist_ok=True)
    stop = parts if first is None else first
    for i in range(stop):
        path = os.path.join(target, f"part-{i:04d}.parquet")
        if not os.path.exists(path):
            pq.write_table(table.slice(i * size, size), path)
            stamp = 1_700_000_000 + i
            os.utime(path, (stamp, stamp))
            time.sleep(0.01)


def test_update_counts_emit_each_window_once_across_restarts(spark, sf001, scratch):
    source = os.path.join(scratch, "updates")
    output = os.path.join(scratch, "windows")
    checkpoint = os.path.join(scratch, "checkpoint")
    split_table(sf001, "price_updates", source, 8, first=3)
    activity.update_counts_stream(spark, source, output, checkpoint, max_files_per_trigger=1)
    split_table(sf001, "price_updates", source, 8)
    activity.update_counts_stream(spark, source, output, checkpoint, max_files_per_trigger=2)
    emitted = activity.read_windows(spark, output)
    keys = emitted.select("window_start", "commodity_id")
    assert keys.count() == keys.distinct().count()
    final = activity.close_windows(spark, tables.price_updates(spark, sf001), output,
                                   os.path.join(scratch, "closing"))
    assert_same_rows(rows_of_spark(final), rows_of_sql(sf001, STREAM_UPDATE_COUNTS_SQL))
