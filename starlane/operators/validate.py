"""Row checks for the all-text exports.

Instead of stopping on the first malformed value, each check splits a table
into valid rows and rejected rows carrying a reason; valid plus rejected rows
are exactly the input. Both halves come from one pass of column expressions,
so a check adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlane.functions.columns import is_integer_text, is_number_text, is_plain_decimal_text

REASON = "reason"


def system_row_reason(rows: DataFrame) -> Column:
    """'bad_coordinate' when any coordinate is null or not number text, else null."""
    ok = is_number_text("SystemX") & is_number_text("SystemY") & is_number_text("SystemZ")
    return F.when(~ok, F.lit("bad_coordinate"))


def market_row_reason(rows: DataFrame) -> Column:
    """The first failed check of a SC row, in the order price, sell, stock; null when valid."""
    return (
        F.when(~is_integer_text("SCStationPrice"), F.lit("bad_price"))
        .when(~is_integer_text("SCStationSell"), F.lit("bad_sell"))
        .when(~is_plain_decimal_text("SCStationStock"), F.lit("bad_stock"))
    )


def _split(rows: DataFrame, reason: Column) -> tuple[DataFrame, DataFrame]:
    tagged = rows.withColumn(REASON, reason)
    valid = tagged.where(F.col(REASON).isNull()).drop(REASON)
    rejected = tagged.where(F.col(REASON).isNotNull())
    return valid, rejected


def split_system_rows(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows with all columns and a reason) of a System export."""
    return _split(rows, system_row_reason(rows))


def split_market_rows(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows with all columns and a reason) of a SC export."""
    return _split(rows, market_row_reason(rows))


def validate_system_rows(rows: DataFrame) -> DataFrame:
    """Rejected System rows: id, name and reason."""
    return split_system_rows(rows)[1].select("SystemId", "SystemName", REASON)


def validate_market_rows(rows: DataFrame) -> DataFrame:
    """Rejected SC rows: id and the first failed check."""
    return split_market_rows(rows)[1].select("SCId", REASON)
