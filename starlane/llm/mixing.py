"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words. Documents are first taken as
many whole times as the target allows; for what is left, each document has an
inclusion probability, higher for longer ones, and documents are taken in the
order of their random odds divided by their inclusion odds until the target is
reached. A few more documents, chosen by size, fill what is then missing.
The order is never sorted across a source: a histogram of the ranks finds the
narrow bin in which the target is met, and only that bin is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlane.operators.ranking import rank_rows
from starlane.session import materialize

# Documents that may fill up a source's target, and the part of it that is close enough to need none.
MOST_FILLERS, CLOSE = 8, 0.002
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text; 0 for a null one."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def with_draws(documents: DataFrame, seed: int = 17) -> DataFrame:
    """Add ``_size`` in words and ``_draw``, a number in (0, 1) fixed by the document and the seed."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")), 11)
    return documents.withColumn("_size", word_count(F.col("text"))).withColumn("_draw", (bits + 0.5) / float(1 << 53))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """(source, source_size, target) from (source, source_size) rows.

    Sources in code-point order, null last, weigh ``weights`` in turn and
    share the total size. A target above ``most`` times its source's size is
    held there and the excess is shared again by weight, until none is above.
    """
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.col("_rank") - 1) % len(weights) + 1).cast("int"))
    ranked = materialize(rank_rows(sizes, [F.col("source").asc_nulls_last()], "_rank")
                         .withColumn("_weight", weight), "source-weights")
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    limit = F.col("source_size") * float(most)
    rate, held = 0.0, -1
    while True:
        above = F.col("_weight") * rate > limit
        row = ranked.agg(F.count_if(above), F.sum(F.when(above, limit)), F.sum(F.when(~above, F.col("_weight")))).first()
        if row[0] == held or not row[2]:
            break
        held, rate = (row[0] if rate else -1), (total - (row[1] or 0.0)) / row[2]
    return ranked.select("source", "source_size", F.least(F.col("_weight") * rate, limit).alias("target"))


def same_source(documents: DataFrame, plan: DataFrame) -> Column:
    return documents["source"].eqNullSafe(plan["_source"])


def with_ranks(drawn: DataFrame, targets: DataFrame) -> DataFrame:
    """Add the source's columns of ``targets`` and ``_rank`` in (0, 1), by which documents are taken in rising order.

    The inclusion probability is the share of the source that is still to be
    taken, times 0 to 2 for documents from the shortest to the longest. The
    rank is Pareto's quotient of odds q as q / (1 + q), which keeps its order.
    """
    likelier = 2 * F.col("_size") / (F.col("_size") + F.col("_mean"))
    inclusion = F.least(F.lit(1 - 1e-9), F.greatest(F.lit(1e-9), F.col("_rest") / F.greatest("_total", F.lit(1)) * likelier))
    quotient = F.col("_draw") / (1 - F.col("_draw")) * (1 - inclusion) / inclusion
    return (drawn.join(F.broadcast(targets), same_source(drawn, targets)).withColumn("_rank", quotient / (1 + quotient)))


def mixing_plan(drawn: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """Per source: size, target, whole copies of each document, the last rank that earns one more, and the draws that fill up.

    ``drawn`` has (source, _size, _draw) and should be stored, as it is read
    several times. The plan has one row for each source; the names of sources
    are few.
    """
    bins = max(1024, int(drawn.count() ** 0.5))
    sizes = drawn.groupBy("source").agg(F.sum("_size").alias("source_size"))
    means = drawn.groupBy("source").agg(F.greatest(F.avg("_size"), F.lit(1.0)).alias("_mean")).withColumnRenamed("source", "_source")
    targets = source_targets(sizes, weights, most)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = materialize(
        targets.join(means, targets["source"].eqNullSafe(means["_source"])).drop("source")
        .withColumn("_copies", F.floor(ratio + 1e-12).cast("int"))
        .select("_source", F.col("source_size").alias("_total"), F.col("target").alias("_target"), "_copies", "_mean",
                F.greatest(F.lit(0.0), F.col("target") - F.col("_copies") * F.col("source_size")).alias("_rest")), "mixing-targets")
    ranked = with_ranks(drawn, plan).withColumn("_bin", F.floor(F.col("_rank") * bins))
    up_to = Window.partitionBy("_source").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    met = (ranked.groupBy("_source", "_bin", "_rest").agg(F.sum("_size").alias("_words"))
           .withColumn("_before", F.coalesce(F.sum("_words").over(up_to), F.lit(0)))
           .where((F.col("_before") < F.col("_rest")) & (F.col("_before") + F.col("_words") >= F.col("_rest")))
           .select(F.col("_source").alias("_met_source"), F.col("_bin").alias("_met"), "_before"))
    running = Window.partitionBy("_source").orderBy("_rank", "_draw").rowsBetween(Window.unboundedPreceding, 0)
    edge = (ranked.join(F.broadcast(met), F.col("_source").eqNullSafe(F.col("_met_source")) & (F.col("_bin") == F.col("_met")))
            .withColumn("_so_far", F.col("_before") + F.sum("_size").over(running))
            .groupBy("_met_source").agg(
                F.max(F.when(F.col("_so_far") <= F.col("_rest"), F.struct("_rank", "_so_far"))).alias("_last"),
                F.first(F.struct((F.col("_met") / bins).alias("_rank"), F.col("_before").alias("_so_far"))).alias("_floor")))
    cut = materialize(plan.join(edge, plan["_source"].eqNullSafe(edge["_met_source"]), "left")
                      .withColumn("_cut", F.coalesce("_last", "_floor"))
                      .select(*plan.columns, F.coalesce("_cut._rank", F.lit(0.0)).alias("_cutoff"),
                              (F.col("_rest") - F.coalesce("_cut._so_far", F.col("_rest"))).alias("_gap")), "mixing-cutoffs")
    plan = cut.withColumn("_fillers", F.array().cast("array<double>"))
    for _ in range(MOST_FILLERS):
        left_out = with_ranks(drawn, plan).where(
            (F.abs("_gap") > CLOSE * F.col("_target")) & (F.col("_rank") > F.col("_cutoff")) & (F.col("_size") > 0)
            & (F.col("_size") < 2 * F.col("_gap")) & ~F.array_contains("_fillers", F.col("_draw")))
        filler = materialize(left_out.groupBy(F.col("_source").alias("_gap_source")).agg(
            F.min_by(F.struct("_draw", "_size"), F.struct(F.col("_size") > F.col("_gap"), F.abs(F.col("_gap") - F.col("_size")), "_rank", "_draw")).alias("_filler")), "mixing-fillers")
        if filler.isEmpty():
            break
        found = F.col("_filler").isNotNull()
        plan = materialize(plan.join(filler, plan["_source"].eqNullSafe(filler["_gap_source"]), "left").withColumns({
            "_gap": F.col("_gap") - F.coalesce("_filler._size", F.lit(0)),
            "_fillers": F.when(found, F.array_append("_fillers", F.col("_filler._draw"))).otherwise(F.col("_fillers"))})
            .drop("_gap_source", "_filler"), "mixing-plan")
    return plan


def apply_plan(drawn: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the plan's ``_total`` and ``_target``, and ``_times``: how often the mix takes each document."""
    once_more = (F.col("_rank") <= F.col("_cutoff")) | F.array_contains("_fillers", F.col("_draw"))
    return with_ranks(drawn, plan).withColumn("_times", F.col("_copies") + once_more.cast("int"))


def mix_counts(documents: DataFrame) -> DataFrame:
    """Per document: words, its source's words and target, and the words that the mix takes.

    Takes ``doc_id``, ``text`` and ``source``. A null source is a source of
    its own, a null text has no words, identical rows are taken alike, and an
    empty table gives no rows. The same table always gives the same mix.
    """
    drawn = materialize(with_draws(documents.select("doc_id", "text", "source")).drop("text"), "drawn-documents")
    return apply_plan(drawn, mixing_plan(drawn)).select(
        "doc_id", F.col("_size").alias("size"), F.col("_total").alias("source_size"), F.col("_target").alias("target"),
        (F.col("_size") * F.col("_times")).alias("taken"))


def mix_documents(documents: DataFrame) -> DataFrame:
    """The mixed corpus itself: each document as often as it is taken, with its own columns, whatever their names.

    Nulls, repeated rows and empty tables are treated as in ``mix_counts``.
    Documents without words are in the mix as often as their neighbours in
    rank; a table without any words gives no rows.
    """
    drawn = with_draws(documents.select("doc_id", "text", "source", F.struct(*documents.columns).alias("_document"))).drop("text")
    plan = mixing_plan(materialize(drawn.select("source", "_size", "_draw"), "drawn-documents"))
    mixed = apply_plan(drawn, plan).where(F.col("_times") > 0)
    return mixed.select("_document", F.explode(F.sequence(F.lit(1), F.col("_times")))).select("_document.*")
