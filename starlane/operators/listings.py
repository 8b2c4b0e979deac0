"""Listings: typing the SC export, keeping the latest entry, and what can be bought.

A listing is one station's prices for one commodity. Station names are scoped
to their system. ``seq`` orders entries: a higher ``seq`` is a later entry.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlane.functions.columns import integer_text_to_long, truncate_stock
from starlane.operators.validate import split_market_rows
from starlane.schemas import LISTING_COLUMNS

LISTING_KEY = ["system_name", "station", "commodity"]


def typed_listings(valid_market_rows: DataFrame, seq: str = "SCId", others: Iterable[Column] = ()) -> DataFrame:
    """Valid SC rows to the seven listing columns and any ``others``; ``seq`` is the named order column as bigint."""
    return valid_market_rows.select(
        integer_text_to_long(seq).alias("seq"),
        F.col("SCStationSystem").alias("system_name"),
        F.col("SCStationName").alias("station"),
        F.col("SCStationCommod").alias("commodity"),
        integer_text_to_long("SCStationPrice").alias("buy_price"),
        integer_text_to_long("SCStationSell").alias("sell_price"),
        truncate_stock("SCStationStock").alias("stock"),
        *others,
    )


def listings_from_export(market_rows: DataFrame) -> DataFrame:
    """Typed listings from the valid rows of a SC export."""
    return typed_listings(split_market_rows(market_rows)[0])


def latest_listing(listings: DataFrame) -> DataFrame:
    """One listing per (system_name, station, commodity): the one with the highest ``seq``.

    Written as a grouped aggregate rather than a window so that a hot key is
    combined map-side before the shuffle. ``seq`` is unique, so the separate
    ``max_by`` columns all come from the same entry, and each keeps a
    fixed-width buffer that the hash aggregate can hold. Further columns of
    the listings come from that entry too.
    """
    others = [c for c in listings.columns if c not in LISTING_COLUMNS]
    return (
        listings.groupBy(*LISTING_KEY)
        .agg(
            F.max("seq").alias("seq"),
            F.max_by("buy_price", "seq").alias("buy_price"),
            F.max_by("sell_price", "seq").alias("sell_price"),
            F.max_by("stock", "seq").alias("stock"),
            *[F.max_by(c, "seq").alias(c) for c in others],
        )
        .select(*LISTING_COLUMNS, *others)
    )


def is_purchasable():
    return (F.col("buy_price") > 0) & (F.col("stock") > 0)


def purchasable_listings(listings: DataFrame) -> DataFrame:
    """Listings a trader can buy from: a positive price and stock on hand."""
    return listings.where(is_purchasable())


def listings_in_scope(listings: DataFrame, systems: DataFrame) -> DataFrame:
    """Listings of systems that take part in the search (semi-join on name)."""
    return (listings.join(systems.select("system_name"), "system_name", "left_semi")
            .select(*listings.columns))
