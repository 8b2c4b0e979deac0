"""The price history of every listing, kept as a stored table that late messages can still change.

An entry is a price seen at one moment. Entries that follow each other with
equal prices form one version, valid until the next version starts. The
entries themselves are stored too: a late message can split a version, and
only the entries tell where the old price returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlane.operators.running import deal, running_max
from starlane.sources import keyed_tables

KEY = ["station_id", "commodity_id"]
ENTRY_COLUMNS = [*KEY, "collected_at", "buy_price", "sell_price", "origin", "origin_id"]
VERSION_COLUMNS = [*KEY, "valid_from", "valid_to", "buy_price", "sell_price"]


def entry_per_moment(entries: DataFrame) -> DataFrame:
    """One entry per key and ``collected_at``: an update over a snapshot entry, then the higher id."""
    rest = ["buy_price", "sell_price", "origin", "origin_id"]
    best = entries.groupBy(*KEY, "collected_at").agg(F.max_by(
        F.struct(*rest), F.struct(F.col("origin") == "update", "origin_id")).alias("e"))
    return best.select(*KEY, "collected_at", *[F.col(f"e.{c}").alias(c) for c in rest])


def price_versions(entries: DataFrame, others: list[str] | None = None) -> DataFrame:
    """Versions with ``valid_from`` and ``valid_to`` from one entry per key and moment; a null moment is oldest.

    ``others`` are further columns that depend on the key and are kept.
    """
    kept = others or []
    moment, prices = F.unix_micros("collected_at"), F.struct("buy_price", "sell_price")
    in_time = [F.asc("collected_at")]
    seen = running_max(deal(entries, KEY, in_time), KEY, in_time, F.struct(moment.alias("at"), prices.alias("prices")), "_before")
    starts = (seen.where(F.col("_before").isNull() | (F.col("_before.prices") != prices))
              .select(*KEY, *kept, F.col("collected_at").alias("valid_from"), "buy_price", "sell_price", "_part"))
    # Going back in time, the largest negated start so far is that of the version just after.
    closed = running_max(starts, KEY, [F.desc("valid_from")], -F.unix_micros("valid_from"), "_next", backwards=True)
    return closed.withColumn("valid_to", F.timestamp_micros(-F.col("_next"))).select(*VERSION_COLUMNS, *kept)


def merge_history(spark: SparkSession, folder: str, entries: DataFrame) -> None:
    """Merge entries of any age into the history stored in ``folder``.

    The versions of a bucket are built again whenever they are older than its
    entries, so a merge that was interrupted in between is completed by the next.
    """
    table, versions = f"{folder}/entries", f"{folder}/versions"
    keyed_tables.merge_rows(table, entries.select(*ENTRY_COLUMNS), KEY, entry_per_moment)
    current, built = keyed_tables.newest_buckets(spark, table), keyed_tables.newest_buckets(spark, versions)
    stale = [b for b, number in current.items() if built.get(b) != number]
    for number in sorted({current[b] for b in stale}):
        rows = keyed_tables.read_keyed(spark, table, [b for b in stale if current[b] == number])
        keyed_tables.commit_buckets(price_versions(rows, ["bucket"]), versions, number)


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """The stored versions."""
    stored = keyed_tables.read_keyed(spark, f"{folder}/versions")
    if stored is None:
        return spark.createDataFrame([], "station_id bigint, commodity_id bigint, valid_from timestamp, "
                                         "valid_to timestamp, buy_price bigint, sell_price bigint")
    return stored.select(*VERSION_COLUMNS)


def prices_as_of(versions: DataFrame, moment) -> DataFrame:
    """The market as it was at ``moment``: each listing's version that held then."""
    at = F.lit(moment).cast("timestamp")
    return versions.where((F.col("valid_from").isNull() | (F.col("valid_from") <= at))
                          & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
