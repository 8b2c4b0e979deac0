"""Price models fitted with distributed aggregates.

``fit_sell_price_model`` learns, per commodity, the median ratio of sell to
buy price at stations that sell the commodity, and the median sell price at
stations that do not; a listing's sell price is then predicted from its own
buy price, or from that median. The price anomaly model learns a robust
centre and spread of log prices per commodity (median and median absolute
deviation) and flags prices far outside them. Every statistic is a grouped
``percentile_approx``, which combines map-side, so a commodity with a large
share of the rows is no harder than any other.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCURACY = 10_000
MAD_SCALE = 1.4826  # makes the median absolute deviation comparable to a standard deviation


def _median(c: Column) -> Column:
    return F.percentile_approx(c, 0.5, ACCURACY)


@dataclass
class SellPriceModel:
    per_commodity: DataFrame  # commodity, ratio, zero_buy_sell, any_sell
    overall: dict             # the same statistics over all commodities, as scalar subqueries


def _sell_stats() -> dict[str, Column]:
    sells = F.col("buy_price") > 0
    return {
        "ratio": _median(F.when(sells, F.col("sell_price") / F.col("buy_price"))),
        "zero_buy_sell": _median(F.when(~sells, F.col("sell_price").cast("double"))),
        "any_sell": _median(F.col("sell_price").cast("double")),
    }


def fit_sell_price_model(training: DataFrame) -> SellPriceModel:
    """Fit on listings with (commodity, buy_price, sell_price)."""
    stats = _sell_stats()
    overall = {name: training.agg(stat).scalar() for name, stat in stats.items()}
    per_commodity = training.groupBy("commodity").agg(*[s.alias(n) for n, s in stats.items()])
    return SellPriceModel(per_commodity, overall)


def predict_sell_price(model: SellPriceModel, rows: DataFrame) -> DataFrame:
    """Add ``predicted_sell``; unseen commodities fall back to the overall statistics."""
    overall = model.overall
    ratio = F.coalesce(F.col("ratio"), overall["ratio"])
    zero = F.coalesce(F.col("zero_buy_sell"), F.col("any_sell"), overall["zero_buy_sell"],
                      overall["any_sell"])
    predicted = F.when(F.col("buy_price") > 0, F.col("buy_price") * ratio).otherwise(zero)
    return (rows.join(model.per_commodity, "commodity", "left")
            .withColumn("predicted_sell", predicted.cast("double")))


def is_held_out(seq: str = "seq") -> Column:
    """The fixed evaluation split: every listing whose order key ends in 0."""
    return F.pmod(F.col(seq), F.lit(10)) == 0


def sell_price_model(latest: DataFrame) -> DataFrame:
    """Fit on the training listings and predict the held-out ones: (seq, predicted_sell)."""
    model = fit_sell_price_model(latest.where(~is_held_out()))
    return predict_sell_price(model, latest.where(is_held_out())).select("seq", "predicted_sell")


def commodity_median_baseline(latest: DataFrame) -> DataFrame:
    """The reference predictor: the commodity's median training sell price (overall when unseen)."""
    training = latest.where(~is_held_out())
    per = training.groupBy("commodity").agg(_median(F.col("sell_price").cast("double")).alias("m"))
    overall = training.agg(_median(F.col("sell_price").cast("double"))).scalar()
    return (latest.where(is_held_out()).join(per, "commodity", "left")
            .select("seq", F.coalesce(F.col("m"), overall).alias("predicted_sell")))


def median_relative_error(predictions: DataFrame, truth: DataFrame) -> float:
    """Median of |predicted - actual| / actual over rows with a positive actual sell price."""
    joined = predictions.join(truth.select("seq", "sell_price"), "seq").where(F.col("sell_price") > 0)
    err = F.abs(F.col("predicted_sell") - F.col("sell_price")) / F.col("sell_price")
    return joined.agg(_median(err)).first()[0]


def robust_log_price_profile(prices: DataFrame, key: str) -> DataFrame:
    """Per ``key``: median and scaled median absolute deviation of log(price) over positive prices."""
    logged = prices.where(F.col("price") > 0).withColumn("lp", F.log(F.col("price").cast("double")))
    centre = logged.groupBy(key).agg(_median(F.col("lp")).alias("centre"))
    spread = (logged.join(centre, key)
              .groupBy(key).agg((_median(F.abs(F.col("lp") - F.col("centre"))) * MAD_SCALE).alias("spread")))
    return centre.join(spread, key)


def flag_price_anomalies(prices: DataFrame, key: str, threshold: float = 4.0,
                         min_spread: float = 0.02) -> DataFrame:
    """Rows of ``prices`` (with ``price`` and ``key``) whose robust score exceeds ``threshold``.

    score = |log(price) - centre| / max(spread, min_spread); the floor keeps a
    commodity with nearly constant prices from flagging tiny moves.
    """
    profile = robust_log_price_profile(prices, key)
    scored = prices.where(F.col("price") > 0).join(profile, key).withColumn(
        "score", F.abs(F.log(F.col("price").cast("double")) - F.col("centre"))
        / F.greatest(F.col("spread"), F.lit(min_spread)))
    return (scored.where(F.col("score") > F.lit(threshold))
            .withColumn("expected_price", F.exp("centre"))
            .drop("centre", "spread"))


def price_anomalies(latest: DataFrame, updates: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Sell prices far from normal for their commodity, in the export and in the price messages.

    Listings are profiled per commodity name; messages per commodity id, as
    each source names commodities its own way. Rows: source, record_id,
    commodity, sell_price, expected_price, score.
    """
    listing_prices = latest.select(
        F.lit("listing").alias("source"), F.col("seq").alias("record_id"),
        F.col("commodity"), F.col("sell_price").alias("price"))
    message_prices = updates.dropDuplicates(["update_id"]).select(
        F.lit("update").alias("source"), F.col("update_id").alias("record_id"),
        F.col("commodity_id").cast("string").alias("commodity"), F.col("sell_price").alias("price"))
    flagged = (flag_price_anomalies(listing_prices, "commodity", threshold)
               .unionByName(flag_price_anomalies(message_prices, "commodity", threshold)))
    return flagged.select("source", "record_id", "commodity", F.col("price").alias("sell_price"),
                          "expected_price", "score")
