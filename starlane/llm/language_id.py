"""Language identification by a linear-chain conditional random field over words.

Every word gets a language from its affixes, inner n-grams and place in the
learned lexicon, together with learned transitions between neighbours, so
text that switches language is labelled piece by piece. A document's language
is the one with the largest share of the words' forward-backward posteriors.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
CHAIN = 64  # words that are labelled together; longer texts are runs of such chains
UNKNOWN = "und"
TEXTS = 64  # texts that are labelled together


def word_features(word: str) -> list[str]:
    """Whole word, prefixes and suffixes of 1 to 3 characters, and inner 2- and 3-grams."""
    marked = f"^{word}$"
    return [word, *{marked[:2], marked[:3], marked[:4], marked[-2:], marked[-3:], marked[-4:],
                    *[marked[i:i + 2] for i in range(1, len(marked) - 2)],
                    *[marked[i:i + 3] for i in range(1, len(marked) - 3)]}]


def forward_backward(emission: np.ndarray, used: np.ndarray, transition: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word posteriors (chains, words, labels) and expected transitions (labels, labels).

    ``emission`` holds log scores; words outside ``used`` take no part (they
    only occur at the end of a chain).
    """
    chains, length, labels = emission.shape
    local = np.exp(emission - emission.max(2, keepdims=True))
    local[~used] = 1.0
    step = np.exp(transition)
    ahead, back = np.empty_like(local), np.empty_like(local)
    now = local[:, 0] / local[:, 0].sum(1, keepdims=True)
    ahead[:, 0] = now
    for i in range(1, length):
        now = np.where(used[:, i, None], (now @ step) * local[:, i], now)
        now /= now.sum(1, keepdims=True)
        ahead[:, i] = now
    now = np.full((chains, labels), 1.0 / labels)
    back[:, -1] = now
    expected = np.zeros((labels, labels))
    for i in range(length - 1, 0, -1):
        after = local[:, i] * now
        pair = ahead[:, i - 1, :, None] * step * after[:, None, :]
        pair /= pair.sum((1, 2), keepdims=True)
        expected += pair[used[:, i]].sum(0)
        now = np.where(used[:, i, None], after @ step.T, now)
        now /= now.sum(1, keepdims=True)
        back[:, i - 1] = now
    posterior = ahead * back
    return posterior / posterior.sum(2, keepdims=True), expected


@dataclass
class LanguageModel:
    """Learned feature weights (one column for each language) and transition scores."""

    languages: list[str]
    features: dict[str, int]
    weights: np.ndarray
    transition: np.ndarray
    remembered_words: int = 300_000
    _known: dict[str, int] = field(default_factory=dict, repr=False)
    _scores: np.ndarray | None = field(default=None, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_known": {}, "_scores": None}

    def forget(self) -> None:
        """Let go of the remembered words."""
        self._known, self._scores = {}, None

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Emission scores of the words; scores of repeated words are kept in a memory of limited size."""
        if self._scores is None or len(self._known) > self.remembered_words:
            self._known, self._scores = {}, np.zeros((0, len(self.languages)))
        new = list(set(words) - self._known.keys())
        if new:
            # The last weight row is zero: it stands for features that were not learned.
            none = len(self.weights) - 1
            found = [[self.features.get(f, none) for f in word_features(w)] for w in new]
            starts = np.cumsum([0] + [len(f) for f in found[:-1]])
            fresh = np.add.reduceat(self.weights[np.concatenate(found)], starts)
            self._known.update(zip(new, range(len(self._scores), len(self._scores) + len(new))))
            self._scores = np.concatenate([self._scores, fresh])
        return self._scores[np.fromiter(map(self._known.__getitem__, words), np.int64, len(words))]

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and score of each text: the mean posterior of the chosen language over all words."""
        words = [WORD.findall(t.lower()) if t and any(map(str.isalpha, t)) else [] for t in texts]
        sizes = np.array([len(w) for w in words])
        languages, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        if not sizes.sum():
            return languages, scores
        padded = -(-sizes // CHAIN) * CHAIN
        place = np.arange(sizes.sum()) + np.repeat(np.cumsum(padded - sizes) - (padded - sizes), sizes)
        emission, used = np.zeros((padded.sum(), len(self.languages))), np.zeros(padded.sum(), bool)
        emission[place], used[place] = self.word_scores([w for of_text in words for w in of_text]), True
        used = used.reshape(-1, CHAIN)
        posterior, _ = forward_backward(emission.reshape(*used.shape, -1), used, self.transition)
        posterior[~used] = 0.0
        filled = np.flatnonzero(sizes)
        shares = np.add.reduceat(posterior.sum(1), (np.cumsum(padded) - padded)[filled] // CHAIN)
        shares /= sizes[filled, None]
        for row, share in zip(filled, shares):
            languages[row], scores[row] = self.languages[share.argmax()], float(min(1.0, share.max()))
        return languages, scores


def fit_language_model(chains: list[tuple[str, list[str]]], rounds: int = 40, seed: int = 5) -> LanguageModel:
    """Learn weights and transitions from (language, words) chains of up to ``CHAIN`` words.

    Half of the chains continue in another chain's language from the middle
    on, so that the model sees text that switches.
    """
    rng = np.random.default_rng(seed)
    languages = sorted({language for language, _ in chains})
    number = {language: i for i, language in enumerate(languages)}
    labelled = []
    for language, words in chains:
        labels = [number[language]] * len(words)
        if rng.random() < 0.5:
            other, more = chains[rng.integers(len(chains))]
            half = len(words) // 2
            words, labels = words[:half] + more[half:], labels[:half] + [number[other]] * len(more[half:])
        if words:
            labelled.append((words, labels))
    vocabulary = {w: i for i, w in enumerate(dict.fromkeys(w for words, _ in labelled for w in words))}
    names: dict[str, int] = {}
    of_word = [[names.setdefault(f, len(names)) for f in word_features(w)] for w in vocabulary]
    starts = np.cumsum([0] + [len(f) for f in of_word[:-1]])
    flat, owner = np.concatenate(of_word), np.repeat(np.arange(len(of_word)), [len(f) for f in of_word])
    shape = (len(labelled), max(len(words) for words, _ in labelled))
    word, label, used = np.zeros(shape, int), np.zeros(shape, int), np.zeros(shape, bool)
    for i, (words, labels) in enumerate(labelled):
        n = len(words)
        word[i, :n], label[i, :n], used[i, :n] = [vocabulary[w] for w in words], labels, True
    kinds = len(languages)
    seen = np.zeros((kinds, kinds))
    np.add.at(seen, (label[:, :-1][used[:, 1:]], label[:, 1:][used[:, 1:]]), 1)
    target = np.eye(kinds)[label]
    parameters = [np.zeros((len(names) + 1, kinds)), np.zeros((kinds, kinds))]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    total = used.sum()
    for i in range(1, rounds + 1):
        scores = np.add.reduceat(parameters[0][flat], starts)
        posterior, expected = forward_backward(scores[word], used, parameters[1])
        error = (target - posterior)[used]
        by_word = np.stack([np.bincount(word[used], error[:, k], len(vocabulary)) for k in range(kinds)], 1)
        by_feature = np.stack([np.bincount(flat, by_word[owner, k], len(names) + 1) for k in range(kinds)], 1)
        for p, (mean, square), slope in zip(parameters, moments, (
                by_feature / total - 1e-6 * parameters[0], (seen - expected) / total - 1e-6 * parameters[1])):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope ** 2 - square)
            p += 0.1 * (mean / (1 - 0.9 ** i)) / (np.sqrt(square / (1 - 0.99 ** i)) + 1e-9)
        parameters[0][-1] = 0.0
    return LanguageModel(languages, names, *parameters)


def held_out(doc_id: Column) -> Column:
    """One document in five, by its id, never teaches the model."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5 == 0


def training_chains(documents: DataFrame, per_language: int) -> list[tuple[str, list[str]]]:
    """About ``per_language`` chains of words for each language, from documents that are not held out.

    Documents are chosen by a hash of their id, and each gives one chain from
    a hashed place anywhere in its text, so the sample's size is bounded
    however many or long the documents are.
    """
    labelled = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id")))
    chance = F.shiftrightunsigned(F.xxhash64(F.lit("chain"), "doc_id"), 11) / float(1 << 53)
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return []
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, per_language / n)])
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), 0)
    chosen = (labelled.where(chance < F.element_at(share, F.col("lang"))).withColumn("_words", words)
              .withColumn("_from", F.expr(f"1 + pmod(xxhash64(doc_id, 7), greatest(1, size(_words) - {CHAIN} + 1))"))
              .select("doc_id", "lang", F.slice("_words", F.col("_from").cast("int"), CHAIN).alias("words")))
    rows = sorted(chosen.collect(), key=lambda r: (r["doc_id"] is None, r["doc_id"] or 0, r["words"]))
    return [(r["lang"], r["words"]) for r in rows if r["words"]]


def with_language(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``_language`` (struct of lang_pred and score), predicted from ``text`` alone."""
    if model is None:
        return documents.withColumn("_language", F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score")))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            # Only a few texts at a time become Python strings; those of a whole batch would fill the worker's memory.
            parts = [shared.value.predict(texts.slice(i, TEXTS).to_pylist()) for i in range(0, len(texts), TEXTS)]
            yield pa.StructArray.from_arrays([pa.array([x for p in parts for x in p[0]], pa.string()),
                                              pa.array([x for p in parts for x in p[1]], pa.float64())], ["lang_pred", "score"])
        shared.value.forget()  # the worker process goes on to other work

    # Spark repeats a deterministic function for each filter and column that reads its result.
    return documents.withColumn("_language", predicted.asNondeterministic()("text"))


def learn_languages(documents: DataFrame, per_language: int = 300) -> LanguageModel | None:
    """A model from a sample of about ``per_language`` labelled chains each; None without labelled text."""
    chains = training_chains(documents, per_language)
    return fit_language_model(chains) if chains else None


def identify_languages(documents: DataFrame) -> DataFrame:
    """Per document: whether it was held out from training, its predicted language and a score in 0..1.

    Takes ``doc_id``, ``text`` and ``lang``. Texts that are null or have no
    letter are ``und`` with score 0, and so is everything in a table without
    labelled text. Repeated rows are predicted alike.
    """
    return with_language(documents.select("doc_id", "text"), learn_languages(documents)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "_language.lang_pred", "_language.score")


def keep_known_languages(documents: DataFrame, least_score: float = 0.5) -> DataFrame:
    """Documents mostly in one known language, with ``lang`` set to it; the others go.

    Null texts and texts without letters go too; repeated rows are judged
    alike. A table without labelled text, an empty one included, names no
    languages to tell apart and is returned as it is.
    """
    model = learn_languages(documents)
    if model is None:
        return documents
    return (with_language(documents, model)
            .where((F.col("_language.lang_pred") != UNKNOWN) & (F.col("_language.score") >= least_score))
            .withColumn("lang", F.col("_language.lang_pred")).select(*documents.columns))
