"""Global ranks and top-k without moving a table through one task.

``rank_rows`` numbers rows 1..n in a total order. The table is range-sorted
across partitions; each row gets its position inside its partition from
``monotonically_increasing_id`` (partition index in the upper bits, row number
in the lower 33), the tagged table is written once to the shared checkpoint
folder so both uses see the same tags, and each partition's offset is the sum
of the sizes of the partitions before it. The input is written first as well,
so the range sort samples stored rows instead of recomputing the input. Only
one row per partition is combined in a single place, and that table is
bounded by the partition count, so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlane.session import materialize

_ROW_BITS = 33
_ROW_MASK = (1 << _ROW_BITS) - 1


def rank_rows(frame: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Add a 1-based rank in the total order ``order`` (which must break every tie)."""
    stored = materialize(frame, "rank-input")
    tagged = materialize(stored.orderBy(*order).withColumn("_tag", F.monotonically_increasing_id()),
                         "rank-tagged")
    part = F.shiftright(F.col("_tag"), _ROW_BITS)
    sizes = tagged.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_n").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"))
    ranked = (tagged.join(F.broadcast(offsets), part == F.col("_part"))
              .withColumn(rank_col, (F.col("_offset") + (F.col("_tag").bitwiseAND(F.lit(_ROW_MASK))) + 1)
                          .cast("bigint"))
              .drop("_tag", "_part", "_offset"))
    return ranked.select(rank_col, *[c for c in frame.columns])


def top_rows(frame: DataFrame, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in a total order, ranked 1..n.

    Planned as a per-partition top-n followed by a merge of at most n rows per
    partition, never a full sort.
    """
    top = frame.orderBy(*order).limit(int(n))
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("bigint").alias(rank_col), *frame.columns)
