"""Forecasts of what a station will pay, from the prices known at departure.

A price is described by how far the station's known prices for the commodity
lie from the commodity's usual price. How much to trust the feed, the messages
and the station's general level is learned from an earlier departure, whose
outcome is known by now.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlane.session import materialize

FEATURES = ["feed_alone", "feed_beside", "messages_alone", "messages_beside", "place"]
LEAST_LESSONS = 50


def known_prices(messages: DataFrame, listings: DataFrame, moment: dt.datetime) -> DataFrame:
    """Log sell prices above 0 that had been collected, and for messages received, by ``moment``."""
    at = F.lit(moment)
    columns = ["station_id", "commodity_id", F.log(F.col("sell_price").cast("double")).alias("price")]
    priced = F.col("sell_price") > 0
    return (messages.where(priced & (F.col("collected_at") <= at) & (F.col("received_at") <= at))
            .select(*columns, F.lit(True).alias("is_message"))
            .unionByName(listings.where(priced & (F.col("collected_at") <= at)).select(*columns, F.lit(False).alias("is_message"))))


def describe(targets: DataFrame, known: DataFrame) -> DataFrame:
    """Add ``usual``, the commodity's log price, and the ``FEATURES`` to (station_id, commodity_id) rows.

    Means of few prices are drawn towards the usual price, and a commodity
    without known prices takes the median of all.
    """
    known = materialize(known, "known-prices")
    usual = known.groupBy("commodity_id").agg(F.percentile_approx("price", 0.5).alias("usual"))
    overall = known.agg(F.percentile_approx("price", 0.5)).first()[0] or 0.0
    apart = known.join(usual, "commodity_id").withColumn("apart", F.col("price") - F.col("usual"))
    message = F.when(F.col("is_message"), F.col("apart"))
    listing = apart.groupBy("station_id", "commodity_id").agg(
        F.avg(F.when(~F.col("is_message"), F.col("apart"))).alias("feed"),
        (F.sum(message) / (F.count(message) + 0.5)).alias("messages"))
    place = apart.groupBy("station_id").agg((F.sum("apart") / (F.count("*") + 5)).alias("place"))
    feed, messages = F.col("feed"), F.col("messages")
    return (targets.join(usual, "commodity_id", "left").join(listing, ["station_id", "commodity_id"], "left")
            .join(place, "station_id", "left")
            .withColumns({
                "usual": F.coalesce("usual", F.lit(overall)), "place": F.coalesce("place", F.lit(0.0)),
                "feed_alone": F.when(messages.isNull(), feed), "feed_beside": F.when(messages.isNotNull(), feed),
                "messages_alone": F.when(feed.isNull(), messages), "messages_beside": F.when(feed.isNotNull(), messages)})
            .na.fill(0.0, FEATURES))


def forecast_sell_prices(messages: DataFrame, listings: DataFrame, days: int = 3) -> DataFrame:
    """(update_id, predicted_sell) for every message collected in the last ``days`` of the table.

    ``messages`` are deduplicated price messages, ``listings`` resolved feed
    listings. Of the messages to forecast only the place, the commodity and
    the time are used. With fewer than 50 earlier outcomes to learn from, the
    forecast is the listing's known price, or else the commodity's usual one.
    No messages give no rows.
    """
    spark = messages.sparkSession
    latest = messages.agg(F.max("collected_at")).first()[0]
    if latest is None:
        return spark.createDataFrame([], "update_id bigint, predicted_sell double")
    departure = latest - dt.timedelta(days=days)
    earlier = departure - dt.timedelta(days=days)
    lessons = describe(
        messages.where((F.col("collected_at") > F.lit(earlier)) & (F.col("collected_at") <= F.lit(departure))
                       & (F.col("received_at") <= F.lit(departure)) & (F.col("sell_price") > 0))
        .select("station_id", "commodity_id", F.log(F.col("sell_price").cast("double")).alias("price")),
        known_prices(messages, listings, earlier))
    lessons = materialize(lessons.select(*FEATURES, (F.col("price") - F.col("usual")).alias("apart")), "forecast-lessons")
    asked = describe(messages.where(F.col("collected_at") > F.lit(departure)).select("update_id", "station_id", "commodity_id"),
                     known_prices(messages, listings, departure))
    if lessons.count() < LEAST_LESSONS:
        apart = F.col("feed_alone") + F.col("feed_beside") + F.col("messages_alone")
        return asked.select("update_id", F.exp(F.col("usual") + apart).alias("predicted_sell"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    # The Huber loss keeps mistyped prices from steering the weights.
    model = LinearRegression(labelCol="apart", loss="huber", maxIter=50, regParam=1e-4).fit(vectors.transform(lessons))
    return model.transform(vectors.transform(asked)).select(
        "update_id", F.exp(F.col("usual") + F.col("prediction")).alias("predicted_sell"))
