"""Comparing the feed market with the export market, key by key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlane.functions.columns import is_finite, is_integer_text, is_number_text
from starlane.operators.feeds import distinct_by_id


def _presence():
    """'both', 'feed_only' or 'export_only' from the side markers of a full outer join."""
    in_feed = F.col("_in_feed").isNotNull()
    in_export = F.col("_in_export").isNotNull()
    return (F.when(in_feed & in_export, F.lit("both"))
            .when(in_feed, F.lit("feed_only"))
            .otherwise(F.lit("export_only")))


def source_system_comparison(star_systems: DataFrame, system_rows: DataFrame) -> DataFrame:
    """Per system id on either side: presence, both names, and the largest coordinate difference."""
    feed = distinct_by_id(star_systems).select(
        "id", F.col("name").alias("feed_name"),
        F.col("x").alias("fx"), F.col("y").alias("fy"), F.col("z").alias("fz"),
        F.lit(True).alias("_in_feed"))

    def coord(c: str):
        return F.when(is_number_text(c), F.col(c).try_cast("double"))

    export = (system_rows.where(is_integer_text("SystemId"))
              .select(F.col("SystemId").try_cast("bigint").alias("id"),
                      F.col("SystemName").alias("export_name"),
                      coord("SystemX").alias("ex"), coord("SystemY").alias("ey"),
                      coord("SystemZ").alias("ez"))
              .dropDuplicates(["id"])
              .withColumn("_in_export", F.lit(True)))
    joined = feed.join(export, "id", "full_outer")
    both_finite = is_finite("fx", "fy", "fz", "ex", "ey", "ez")
    diff = F.greatest(F.abs(F.col("fx") - F.col("ex")), F.abs(F.col("fy") - F.col("ey")),
                      F.abs(F.col("fz") - F.col("ez")))
    return joined.select(
        "id",
        _presence().alias("presence"),
        "feed_name", "export_name",
        F.when(both_finite, diff).alias("max_coord_diff"),
    )


def source_price_comparison(feed_listings: DataFrame, export_latest: DataFrame) -> DataFrame:
    """Per (system_name, station, commodity) on either side: presence and both sides' prices."""
    key = ["system_name", "station", "commodity"]
    feed = (feed_listings.groupBy(*key)
            .agg(F.max_by("buy_price", "listing_id").alias("feed_buy"),
                 F.max_by("sell_price", "listing_id").alias("feed_sell"))
            .withColumn("_in_feed", F.lit(True)))
    export = export_latest.select(*key, F.col("buy_price").alias("export_buy"),
                                  F.col("sell_price").alias("export_sell"),
                                  F.lit(True).alias("_in_export"))
    joined = feed.join(export, key, "full_outer")
    return joined.select(*key, _presence().alias("presence"), "feed_buy", "feed_sell",
                         "export_buy", "export_sell")
