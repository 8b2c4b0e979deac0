"""License notices found by diagonal voting.

Every pair of neighbouring words in a document is looked up among the word
pairs of known notices. A hit votes for the diagonal "place in the document
minus place in the notice": an exact quotation puts all its votes on one
diagonal, an edited one on neighbouring diagonals, which are taken together.
The words of such a span are then compared with the notice before it is
accepted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Phrases that name a license wherever they stand: (phrase, label).
PHRASES = (
    ("mit license", "mit"),
    ("apache license", "apache"),
    ("general public license", "gpl"),
)
# Longer notices, accepted when enough of their words are there in order: (notice, label).
NOTICES = (
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit"),
    ("released under the mit license", "mit"),
    ("licensed under the apache license version 2 0", "apache"),
    ("you may not use this file except in compliance with the license", "apache"),
    ("this work is licensed under the gnu general public license version 3", "gpl"),
    ("this program is free software you can redistribute it and or modify it", "gpl"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("this source code form is subject to the terms of the mozilla public license", "mpl"),
    ("licensed under cc by nc 4 0", "cc-by-nc"),
    ("licensed under cc by sa 4 0", "cc-by-sa"),
    ("licensed under cc by 4 0", "cc-by"),
    ("licensed under a creative commons attribution 4 0 international license", "cc-by"),
)
# Words that tell licenses apart: a span has the same ones as its notice, however it is edited.
NAMES = ("mit", "apache", "general", "mozilla", "cc", "nc", "sa", "nd", "noncommercial", "sharealike", "noderivatives")
VOCABULARY = tuple(dict.fromkeys([*" ".join(text for text, _ in PHRASES + NOTICES).split(), *NAMES]))
CODES = {word: i + 1 for i, word in enumerate(VOCABULARY)}  # any other word is 0
LONGEST = max(len(text.split()) for text, _ in NOTICES)
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def license_words(text: Column) -> Column:
    """A text's words in order: runs of letters and digits, with A to Z lower-cased; none for a null text."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit(WORD), 0)


def notice_tables(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The notices' word pairs with their places, and per notice where each word stands, as bits, and its names."""
    pairs, words = [], []
    for notice, (text, label) in enumerate(PHRASES + NOTICES):
        codes = [CODES[word] for word in text.split()]
        base = notice < len(PHRASES)
        pairs += [(a * 128 + b, notice, base, len(codes), at) for at, (a, b) in enumerate(zip(codes, codes[1:]))]
        words.append((notice, label, [sum(1 << at for at, c in enumerate(codes) if c == code) for code in range(len(CODES) + 1)],
                      [c for c in codes if VOCABULARY[c - 1] in NAMES]))
    spark = documents.sparkSession
    return (spark.createDataFrame(pairs, "pair int, notice int, base boolean, size int, at int"),
            spark.createDataFrame(words, "of_notice int, label string, places array<bigint>, names array<int>"))


def pair_hits(documents: DataFrame, drift: int) -> DataFrame:
    """(row, doc_id, n_words, place, pair, around): the places of notices' word pairs; one row of nulls where there are none.

    ``around`` holds the codes of the words from ``LONGEST`` before the place
    to as many and ``drift`` after it.
    """
    known = sorted({CODES[a] * 128 + CODES[b] for text, _ in PHRASES + NOTICES for a, b in zip(text.split(), text.split()[1:])})
    vocabulary, codes = F.array(*map(F.lit, VOCABULARY)), F.col("_codes")
    code = F.transform("_words", lambda word: F.when(word.isin(*VOCABULARY), F.array_position(vocabulary, word)).otherwise(0).cast("tinyint"))
    before = F.array_repeat(F.lit(0).cast("tinyint"), LONGEST)

    def hit(word: Column, i: Column) -> Column:
        pair = word.cast("int") * 128 + F.coalesce(F.get(codes, i + 1), F.lit(0))
        return F.when((word > 0) & pair.isin(*known), F.struct(
            (i - LONGEST).alias("place"), pair.alias("pair"), F.slice(codes, i - LONGEST + 1, 2 * LONGEST + drift).alias("around")))

    return (documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", license_words(F.col("text")).alias("_words"))
            .select("row", "doc_id", F.size("_words").cast("bigint").alias("n_words"), F.concat(before, code).alias("_codes"))
            .select("row", "doc_id", "n_words", F.explode_outer(F.array_compact(F.transform(codes, hit))).alias("_hit"))
            .select("row", "doc_id", "n_words", "_hit.*"))


def words_in_order(span: Column, places: Column, size: Column) -> Column:
    """How many of a notice's words the span holds in order: their longest common subsequence, one bit for each word."""
    every = F.expr("shiftleft(1L, size) - 1")

    def step(open_: Column, code: Column) -> Column:
        met = open_.bitwiseAND(F.get(places, code.cast("int")))
        return (open_ + met).bitwiseOR(open_ - met).bitwiseAND(every)

    return size - F.bit_count(F.aggregate(span, every, step))


def voted_spans(hits: DataFrame, pairs: DataFrame, notices: DataFrame, drift: int, enough: float) -> DataFrame:
    """The hits' documents with their spans: ``start``, ``label`` and ``share``, which is null unless a span is accepted.

    A span takes the votes of diagonals up to ``drift`` words apart, each pair
    of the notice once. With half of the pairs it is a candidate; the share of
    the notice's words that it holds in order decides. Phrases need every pair
    on one diagonal.
    """
    diagonals = (hits.join(F.broadcast(pairs), "pair", "left").withColumn("start", F.col("place") - F.col("at"))
                 .groupBy("row", "doc_id", "n_words", "notice", "base", "size", "start")
                 .agg(F.expr("bit_or(shiftleft(1L, at))").alias("_seen"), F.min("place").alias("_first"), F.max("place").alias("_last"),
                      F.first(F.slice("around", LONGEST + 1 - F.col("at"), F.col("size") + drift)).alias("_span")))
    near = Window.partitionBy("row", "notice").orderBy("start").rangeBetween(0, drift)
    voted = diagonals.select("*", F.bit_count(F.bit_or("_seen").over(near)).alias("_votes"),
                             F.min("_first").over(near).alias("_from"), F.max("_last").over(near).alias("_to"))
    named = F.filter(F.slice("_span", F.col("_from") - F.col("start") + 1, F.col("_to") - F.col("_from") + 2).cast("array<int>"),
                     lambda code: code.isin(*[CODES[name] for name in NAMES]))
    share = words_in_order(F.col("_span"), F.col("places"), F.col("size")) / F.col("size")
    exact = F.col("base") & (F.bit_count("_seen") == F.col("size") - 1)
    edited = ~F.col("base") & (2 * F.col("_votes") >= F.col("size") - 1)
    return (voted.join(F.broadcast(notices), F.col("notice") == F.col("of_notice"), "left")
            .withColumn("share", F.when(exact, F.lit(1.0)).when(edited, F.when(named == F.col("names"), share)))
            .withColumn("share", F.when(F.col("base") | (F.col("share") >= enough), F.col("share"))))


def scan_licenses(documents: DataFrame, drift: int = 3, enough: float = 0.8) -> DataFrame:
    """Per document: places of license phrases, and the labels that phrases and notices give.

    Takes ``doc_id`` and ``text``. ``score`` is the largest share of a notice's
    or phrase's words found in order. Null and empty texts have no words and no
    labels; each of several equal rows is reported; an empty table gives no rows.
    """
    spans = voted_spans(pair_hits(documents, drift), *notice_tables(documents), drift, enough)
    found = F.col("share").isNotNull()
    base = found & F.col("base")
    return spans.groupBy("row", "doc_id", "n_words").agg(
        F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("start"))).cast("bigint").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("bigint").alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(base, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set(F.when(found, F.col("label")))), ",").alias("labels"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score")).drop("row")
