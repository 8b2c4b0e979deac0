"""Toxicity scores from gradient-boosted trees over a few dense features of each text.

A lexicon is learned from labelled texts: beginnings of words much more
frequent in toxic ones. A text is then described by how densely it uses the
lexicon, how close to it someone is addressed, and by its capitals,
punctuation and disguised words. Boosted trees learn toxicity from these numbers, and isotonic
regression turns their output into a probability. The trees are learned from
one half of the labelled texts and calibrated on the other, so that the
calibration does not trust what the trees have memorised.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlane.llm.words import words_of
from starlane.session import materialize

FEATURES = ["lexicon_density", "lexicon_words", "lexicon_different", "plain_density", "plain_words", "addressed", "capitals", "shouted",
            "exclamations", "punctuation", "disguised", "disguised_lexicon", "length"]
# Words that address someone, in English, German, French and Spanish.
SECOND_PERSON = frozenset(w.encode() for w in (
    "you your yours yourself u ur du dich dir dein deine deinen ihr euch tu te toi ton ta tes vous votre "
    "tú ti tuyo usted ustedes eres").split())
# Characters often written in place of a letter, and the letter.
LOOKALIKES = bytes.maketrans(b"013457@$!|", b"oieastasil")
_DISGUISED = re.compile(rb"[a-z\x80-\xFF]+(?:[0-9@$!|*.+_-]+[a-z\x80-\xFF]+)+|[0-9@$!|]+[a-z]+[0-9@$!|*a-z]*")
_FILLERS = b"*.+_-"
_SHOUTED = re.compile(rb"\b[A-Z]{3,}\b")
NEAR = 5
STEM_BYTES = 6
# Lexicon entries this many times as frequent in toxic texts as in others are plain insults.
PLAIN_RATIO = 30


def stem(word: bytes) -> bytes:
    """The beginning of a word, which its inflected forms share."""
    return word[:STEM_BYTES]


def describe(text: bytes | None, lexicon: dict[bytes, float]) -> list[float]:
    """The text's ``FEATURES``; shares are of its words or letters, and all are 0 for an empty text."""
    text = text or b""
    words = words_of(text)
    if not words:
        return [0.0] * len(FEATURES)
    hits = [i for i, word in enumerate(words) if word[:STEM_BYTES] in lexicon]
    stems = [stem(words[i]) for i in hits]
    plain = sum(lexicon[s] >= PLAIN_RATIO for s in stems)
    addressed = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR):i + NEAR + 1]) for i in hits)
    disguised = _DISGUISED.findall(text.lower())
    revealed = sum(stem(word.translate(LOOKALIKES, _FILLERS)) in lexicon for word in disguised)
    kinds = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    capitals, letters = kinds[65:91].sum(), kinds[65:91].sum() + kinds[97:123].sum()
    marks = kinds[33:48].sum() + kinds[58:65].sum() + kinds[91:97].sum() + kinds[123:127].sum()
    n = len(words)
    return [100 * len(hits) / n, float(len(hits)), float(len(set(stems))), 100 * plain / n, float(plain), 100 * addressed / n,
            capitals / max(1, letters), len(_SHOUTED.findall(text)) / n, 100 * kinds[33] / n, marks / n,
            100 * len(disguised) / n, float(revealed), math.log1p(n)]


def fold(key: Column, seed: str) -> Column:
    """0 or 1, fixed by the key."""
    return F.crc32(F.concat_ws(":", F.lit(seed), key.cast("string"))) % 2


def learn_lexicon(texts: DataFrame, size: int) -> dict[bytes, float]:
    """At most ``size`` word stems that set toxic texts apart, from rows of ``text`` (binary) and ``toxic`` (0 or 1).

    A stem is compared by the texts that hold it. It is taken if its share of
    the toxic texts is at least 4 times its share of the others, and if its
    likelihood ratio is beyond what chance would give any of the stems tried.
    It comes with the ratio of the two shares.
    """
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter(), Counter()
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                found[toxic].update(set(map(stem, words_of(text.as_py()))))
            words = list(found[0].keys() | found[1].keys())
            yield pa.RecordBatch.from_pydict({"word": pa.array(words, pa.binary()), "toxic": pa.array([found[1][w] for w in words], pa.int64()),
                                              "other": pa.array([found[0][w] for w in words], pa.int64())})

    sizes = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if not sizes.get(1) or not sizes.get(0):
        return {}
    stems = materialize(texts.select("text", "toxic").mapInArrow(counts, "word binary, toxic bigint, other bigint")
                        .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")), "word-stems")
    toxic, other, share = F.col("toxic"), F.col("other"), sizes[1] / (sizes[0] + sizes[1])
    evidence = 2 * (toxic * F.log(toxic / ((toxic + other) * share))
                    + F.when(other > 0, other * F.log(other / ((toxic + other) * (1 - share)))).otherwise(0.0))
    telling = (stems.withColumn("ratio", toxic / sizes[1] / ((other + 0.5) / sizes[0]))
               .where((toxic > 0) & (F.col("ratio") >= 4))
               .withColumn("evidence", evidence).where(F.col("evidence") > 2 * math.log(stems.count() + 1))
               .orderBy(F.desc("evidence"), "word").limit(size))
    return {bytes(r["word"]): r["ratio"] for r in telling.collect()}


def describe_texts(texts: DataFrame, lexicon: dict[bytes, float]) -> DataFrame:
    """Replace ``text`` (binary) by ``features``; the other columns stay."""
    shared = texts.sparkSession.sparkContext.broadcast(lexicon)
    kept = [c for c in texts.columns if c != "text"]

    @F.arrow_udf("array<double>")
    def features(column: pa.Array) -> pa.Array:
        return pa.array([describe(text.as_py(), shared.value) for text in column], pa.list_(pa.float64()))

    return texts.select(*kept, features("text").alias("features"))


def _with_chance(model, described: DataFrame) -> DataFrame:
    vectors = described.withColumn("_vector", array_to_vector("features"))
    return model.transform(vectors).withColumn("_chance", vector_to_array("probability")[1]).drop(
        "_vector", "rawPrediction", "probability", "prediction")


def score_toxicity(documents: DataFrame, labels: DataFrame, threshold: float = 0.3, lexicon_size: int = 1000,
                   most_labels: int = 100_000) -> DataFrame:
    """(doc_id, score, predicted) of every document; ``score`` is the chance that it is toxic.

    ``documents`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and
    ``toxic`` (1, 0, or null for unknown) of the documents to learn from. Of
    each kind at most about ``most_labels`` labels are used, chosen by a hash
    of the doc_id, so the model's cost does not grow with the tables; every
    document is scored by its whole text. Null and empty texts are described
    by zeros and scored like others, repeated rows alike, and an empty table
    gives no rows. Where the labels are all of one kind or missing, every
    document has the share of toxic labels (0 without any) as its score.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    chosen = F.lit(False)
    for kind, count in sizes.items():
        draw = F.crc32(F.concat(F.lit("label:"), F.col("doc_id").cast("string"))) / float(1 << 32)
        chosen = chosen | ((F.col("toxic") == kind) & (draw < min(1.0, most_labels / count)))
    lessons = F.broadcast(known.where(chosen))
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    first_half = fold(F.col("doc_id"), "half") == 0
    lexicon = learn_lexicon(texts.join(lessons, "doc_id"), lexicon_size)
    described = materialize(describe_texts(texts, lexicon), "described-texts")
    examples = materialize(described.join(lessons, "doc_id"), "toxicity-examples")

    kinds = {tuple(r) for r in examples.select(first_half, "toxic").distinct().collect()}
    if len(kinds) < 4:
        share = float(sizes.get(1, 0) / max(1, sum(sizes.values())))
        scored = described.withColumn("score", F.lit(share))
    else:
        trees = GBTClassifier(featuresCol="_vector", labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.2, seed=7).fit(
            examples.where(~first_half).withColumn("_vector", array_to_vector("features")))
        calibration = IsotonicRegression(featuresCol="_chance", labelCol="toxic", predictionCol="_calibrated").fit(
            _with_chance(trees, examples.where(first_half)).withColumn("toxic", F.col("toxic").cast("double")))
        # A trace of the trees' own output keeps the order of texts that calibration puts on one step.
        scored = calibration.transform(_with_chance(trees, described)).withColumn(
            "score", 0.999 * F.col("_calibrated") + 0.001 * F.col("_chance"))
    return scored.select("doc_id", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
