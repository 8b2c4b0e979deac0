"""Text quality under Kneser-Ney n-gram models of trusted and of toxic text.

The models read four characters at a time, so they also judge words they have
never seen. Their tables grow with the labelled text and stay distributed:
documents are stored in chunks of many texts, each chunk asks for the n-grams
it holds once, and a join with the tables answers. The chunks lie in a table
bucketed by chunk, so labels and answers travel to the texts, and no text is
shuffled.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlane.session import materialize, new_id, scratch_folder

ORDER, BITS = 4, 15
SYMBOLS = (1 << BITS) - 3  # characters that far apart share a symbol; symbols start at 2
CHUNK = 32_000_000  # characters
LEARNED = ("trusted", "toxic")
CHUNKS_SCHEMA = "chunk string, doc_ids array<bigint>, texts binary, ngrams binary"
COUNTS_SCHEMA = "model string, ngram bigint, n bigint"
SCORES_SCHEMA = "doc_id bigint, lang string, perplexity double, toxicity double"


def suffix(ngrams: np.ndarray, length: int) -> np.ndarray:
    return ngrams & ((1 << BITS * length) - 1)


def ngram_ids(text: str) -> np.ndarray:
    """The n-gram that ends at each character; the text is read as if line ends stood before it."""
    points = np.frombuffer(("\n" * (ORDER - 1) + text).encode("utf-32-le", "surrogatepass"), "<u4")
    symbols = points.astype(np.int64) % SYMBOLS + 2
    ids = np.zeros(len(text), np.int64)
    for i in range(ORDER):
        ids = ids << BITS | symbols[i:len(text) + i]
    return ids


def _pack(batches: list[pa.RecordBatch]) -> dict:
    """One chunk: the ids and compressed rows of its documents, and its different n-grams."""
    table = pa.Table.from_batches(batches).combine_chunks()
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=9))
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    found = [np.zeros(0, np.int64)]
    for batch in table.to_batches(max_chunksize=1000):
        found.append(np.unique(np.concatenate([ngram_ids(t or "") for t in batch["text"].to_pylist()])))
    return {"chunk": uuid.uuid4().hex, "doc_ids": table["doc_id"].to_pylist(), "texts": sink.getvalue().to_pybytes(),
            "ngrams": np.unique(np.concatenate(found)).tobytes()}


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("chunk", pa.string()), ("doc_ids", pa.list_(pa.int64())), ("texts", pa.binary()), ("ngrams", pa.binary())])
    held, size = [], 0
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            held.append(batch.slice(at, 1000))
            size += sum(map(len, filter(None, held[-1]["text"].to_pylist())))
            if size >= CHUNK:
                yield pa.RecordBatch.from_pylist([_pack(held)], schema)
                held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist([_pack(held)], schema)


def _documents(texts: bytes) -> Iterator[list[dict]]:
    """A chunk's documents, some at a time."""
    for batch in pa.ipc.open_stream(texts).read_all().to_batches(max_chunksize=1000):
        yield batch.to_pylist()


def _counts(chunks: pd.DataFrame, labels: pd.DataFrame) -> pd.DataFrame:
    """How often each n-gram stands in one chunk's documents, for each model that learns from them."""
    learn, parts = dict(zip(labels["doc_id"], labels["model"])), []
    for texts in chunks["texts"] if learn else ():
        for rows in _documents(texts):
            for name in LEARNED:
                ids = [ngram_ids(r["text"]) for r in rows if r["text"] and learn.get(r["doc_id"]) == name]
                if ids:
                    ngrams, n = np.unique(np.concatenate(ids), return_counts=True)
                    parts.append(pd.DataFrame({"model": name, "ngram": ngrams, "n": n}))
    parts.append(pd.DataFrame({"model": pd.Series(dtype=str), "ngram": pd.Series(dtype="int64"), "n": pd.Series(dtype="int64")}))
    return pd.concat(parts).groupby(["model", "ngram"], as_index=False)["n"].sum()


def _requests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for chunk, stored in zip(batch["chunk"], batch["ngrams"]):
            ngrams = np.frombuffer(stored, np.int64)
            parts = [np.unique(suffix(ngrams, n)) for n in range(1, ORDER + 1)]
            yield pd.DataFrame({"chunk": chunk, "ngram": np.unique(np.concatenate([*parts, *(p >> BITS for p in parts)]))})


def kneser_ney(counts: DataFrame) -> DataFrame:
    """(model, ngram, own, left) from (model, ngram, n), for n-grams of every length.

    Interpolated modified Kneser-Ney: the chance of an n-gram's last symbol is
    its ``own`` share plus what its context has ``left`` times the chance by
    the n-gram one shorter. Three discounts for each length come from the
    numbers of n-grams seen once to four times; shorter n-grams count the
    different symbols in front of them instead of their occurrences.
    """
    # Stored, as every shorter length starts from these counts.
    level = materialize(counts.select("model", F.lit(ORDER).alias("length"), "ngram", "n"), "ngram-counts")
    levels = level
    for length in range(ORDER - 1, 0, -1):
        level = (level.groupBy("model", F.lit(length).alias("length"),
                               F.col("ngram").bitwiseAND(F.lit((1 << BITS * length) - 1)).alias("ngram"))
                 .agg(F.count("*").alias("n")))
        levels = levels.unionByName(level)
    levels = materialize(levels, "ngram-levels")
    seen = levels.groupBy("model", "length").agg(*(F.count_if(F.col("n") == i).alias(f"n{i}") for i in range(1, 5)))
    once = F.coalesce(F.try_divide(F.col("n1"), F.col("n1") + 2 * F.col("n2")), F.lit(0.5))

    def discount(i: int) -> F.Column:
        cut = i - (i + 1) * once * F.try_divide(F.col(f"n{i + 1}"), F.col(f"n{i}"))
        return F.least(F.greatest(F.coalesce(cut, F.lit(i * 0.5)), F.lit(0.05)), F.lit(i - 0.05)).alias(f"cut{i}")

    cut = F.when(F.col("n") == 1, F.col("cut1")).when(F.col("n") == 2, F.col("cut2")).otherwise(F.col("cut3"))
    # One row for each model and length.
    cuts = F.broadcast(seen.select("model", "length", *map(discount, (1, 2, 3))))
    known = (levels.join(cuts, ["model", "length"])
             .select("model", "ngram", F.shiftright("ngram", BITS).alias("context"), "n", cut.alias("cut")))
    contexts = known.groupBy("model", "context").agg(F.sum("n").alias("total"), F.sum("cut").alias("all_cut"))
    own = known.join(contexts, ["model", "context"]).select(
        "model", "ngram", ((F.col("n") - F.col("cut")) / F.col("total")).alias("own"), F.lit(None).cast("double").alias("left"))
    left = contexts.select("model", F.col("context").alias("ngram"), F.lit(None).cast("double").alias("own"),
                           (F.col("all_cut") / F.col("total")).alias("left"))
    return (own.unionByName(left).groupBy("model", "ngram")
            .agg(F.coalesce(F.max("own"), F.lit(0.0)).alias("own"), F.coalesce(F.max("left"), F.lit(1.0)).alias("left")))


def log_chances(ngrams: np.ndarray, known: np.ndarray, own: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Log-probability of each n-gram's last symbol; ``known`` is sorted and holds what the model knows."""
    known, own, left = np.append(known, np.iinfo(np.int64).max), np.append(own, 0.0), np.append(left, 1.0)
    chance = np.full(len(ngrams), 1.0 / SYMBOLS)
    for length in range(1, ORDER + 1):
        part = suffix(ngrams, length)
        at, before = np.searchsorted(known, part), np.searchsorted(known, part >> BITS)
        chance = (np.where(known[at] == part, own[at], 0.0)
                  + np.where(known[before] == part >> BITS, left[before], 1.0) * chance)
    return np.log(chance)


def _scores(chunks: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
    """Perplexity and toxicity of each text of one chunk."""
    answers = answers.sort_values("ngram")
    rows = []
    for _, chunk in chunks.iterrows():
        ngrams = np.frombuffer(chunk["ngrams"], np.int64)
        trusted, toxic = (log_chances(ngrams, *(answers.loc[answers["model"] == name, c].to_numpy() for c in ("ngram", "own", "left")))
                          for name in LEARNED)
        for batch in _documents(chunk["texts"]):
            for row in batch:
                perplexity = toxicity = None
                if row["text"]:
                    ids = ngram_ids(row["text"])
                    at = np.searchsorted(ngrams, ids)
                    perplexity = float(np.exp(-trusted[at].mean()))
                    last = suffix(ids, 1) - 2
                    starts = np.flatnonzero(np.append(True, (last[:-1] == 32) | (last[:-1] == 10)))
                    toxicity = float(np.add.reduceat(toxic[at] - trusted[at], starts).max())
                rows.append((row["doc_id"], row["lang"], perplexity, toxicity))
    return pd.DataFrame(rows, columns=["doc_id", "lang", "perplexity", "toxicity"]).astype(
        {"doc_id": "Int64", "perplexity": "float64", "toxicity": "float64"})


def split_labels(labels: DataFrame) -> DataFrame:
    """(doc_id, model): the model that learns from each document, or ``held_out``.

    Toxic documents, whatever their quality, teach the toxic model; good ones
    the trusted model, except for a fifth of them, chosen by id.
    """
    toxic, good = (F.max(F.coalesce(F.col(c) == 1, F.lit(False))) for c in ("toxic", "quality"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return (labels.where(F.col("doc_id").isNotNull()).groupBy(F.col("doc_id").cast("bigint").alias("doc_id"))
            .agg(toxic.alias("toxic"), good.alias("good")).where("toxic OR good")
            .select("doc_id", F.when(F.col("toxic"), "toxic").when(held_out, "held_out").otherwise("trusted").alias("model")))


def score_texts(documents: DataFrame, learn: DataFrame) -> DataFrame:
    """(doc_id, lang, perplexity, toxicity) for each document, stored.

    ``learn`` is what ``split_labels`` returns. ``toxicity`` is the largest
    log-odds, over the text's words, of the toxic model against the trusted one.
    """
    spark, table = documents.sparkSession, f"text_chunks_{new_id()}"
    (documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "lang", "text").mapInArrow(_chunks, CHUNKS_SCHEMA)
     .write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "chunk")
     .option("path", scratch_folder(spark, "text-chunks")).saveAsTable(table))
    chunks = spark.table(table)
    labelled = (chunks.select(F.col("chunk").alias("home"), F.explode("doc_ids").alias("doc_id")).distinct()
                .join(learn.where(F.col("model").isin(*LEARNED)), "doc_id"))
    counts = (chunks.select("chunk", "texts").groupBy("chunk").cogroup(labelled.groupBy("home"))
              .applyInPandas(_counts, COUNTS_SCHEMA).groupBy("model", "ngram").agg(F.sum("n").alias("n")))
    asked = chunks.select("chunk", "ngrams").mapInPandas(_requests, "chunk string, ngram bigint")
    answers = asked.join(kneser_ney(counts), "ngram")
    scores = materialize(chunks.select("chunk", "texts", "ngrams").groupBy("chunk").cogroup(answers.groupBy("chunk"))
                         .applyInPandas(_scores, SCORES_SCHEMA), "text-scores")
    spark.sql(f"DROP TABLE {table}")
    return scores


def score_quality(documents: DataFrame, labels: DataFrame, quantile: float = 0.99, odds: float = 4.0) -> DataFrame:
    """Per document: its perplexity and toxicity, the limits on them, and whether it is kept.

    ``documents`` has ``doc_id``, ``text`` and ``lang``; ``labels`` says with
    ``quality`` and ``toxic`` which documents are trusted or toxic. Limits are
    the ``quantile`` of the held-out trusted documents' scores: for perplexity
    by language, where a language without any (or a null one) takes that over
    all languages; for toxicity over all languages and at least ``odds``. Null
    and empty texts have no scores and are not kept. Without trusted text
    there are no limits and every other document is kept.
    """
    learn = split_labels(labels)
    scored = score_texts(documents, learn)
    good = scored.where("perplexity IS NOT NULL").join(learn.where("model = 'held_out'"), "doc_id", "left_semi")
    limit = F.percentile_approx("perplexity", quantile, 10_000)
    overall, toxicity = good.agg(limit, F.percentile_approx("toxicity", quantile, 10_000)).first()
    by_language = good.groupBy(F.col("lang").alias("_lang")).agg(limit.alias("_limit"))
    within = (F.col("perplexity") <= F.col("limit")) & (F.col("toxicity") <= F.col("toxicity_limit"))
    return (scored.join(by_language, F.col("lang") == F.col("_lang"), "left")
            .withColumn("limit", F.coalesce("_limit", F.lit(overall).cast("double")))
            .withColumn("toxicity_limit", F.lit(None if toxicity is None else max(toxicity, odds)).cast("double"))
            .select("doc_id", "lang", "perplexity", "limit", "toxicity", "toxicity_limit",
                    (F.col("perplexity").isNotNull() & F.coalesce(within, F.lit(True))).alias("kept")))
