"""Best-fit packing of tokenised documents into fixed-length training sequences.

The plan is made over a histogram of piece lengths, never over documents:
best-fit decreasing places whole counts of equally long pieces at once. The
pieces then take the planned slots by their rank within their length.
"""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlane.llm.numbering import number_within
from starlane.session import materialize

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids array<int>"
PLAN_SCHEMA = ("plan_length bigint, first_rank bigint, end_rank bigint, per_sequence bigint, "
               "first_sequence bigint, first_offset bigint")

# How a byte-level tokenizer cuts a text before it joins bytes.
_PIECES = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The fast encoder's patterns fail on white space of some hundred thousand characters.
_LONG_SPACE = re.compile(r"\s{10000}")


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible characters of Latin-1 stand for themselves; the other bytes take
    the characters from 256 on, in order.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Encoder:
    """Token ids of texts under a byte-level vocabulary whose ids follow the order of its merges.

    The ids are those that the ``tokenizers`` library gives, found several
    times faster. Marker strings in a text are ordinary text.
    """

    def __init__(self, tokenizer_json: str):
        import tiktoken

        self.tokenizer_json = tokenizer_json
        described, byte = json.loads(tokenizer_json), byte_alphabet()
        vocabulary, markers = described["model"]["vocab"], {t["content"] for t in described["added_tokens"]}
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in described["model"]["merges"]]
        merged = [vocabulary[first + second] for first, second in pairs]
        if described["pre_tokenizer"]["type"] != "ByteLevel" or any(a >= b for a, b in zip(merged, merged[1:])):
            raise ValueError("packing needs a byte-level tokenizer whose ids follow the order of its merges")
        ranks = {bytes(map(byte.__getitem__, token)): i for token, i in vocabulary.items() if token not in markers}
        self.fast = tiktoken.Encoding("packing", pat_str=_PIECES, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def thorough(self):
        """The ``tokenizers`` library's own tokenizer, for texts that the fast one cannot take."""
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self.tokenizer_json)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers."""
        if len(text) >= 10_000 and _LONG_SPACE.search(text):
            ids = self.thorough.encode(text, add_special_tokens=False).ids
        else:
            ids = self.fast.encode_ordinary(text)
        return np.array(ids, "<u4").tobytes()


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> Encoder:
    return Encoder(tokenizer_json)


def cut_points(total: int, max_tokens: int) -> list[tuple[int, int]]:
    """(start, length) of each piece: full pieces, with what is over in the first one."""
    first = total % max_tokens or min(total, max_tokens)
    return [(0, first)] + [(at, max_tokens) for at in range(first, total, max_tokens)]


def token_pieces(documents: DataFrame, tokenizer_json: str, max_tokens: int, end_id: int) -> DataFrame:
    """One row per piece of each document: its place in the document, length and token ids.

    A null text counts as empty; every document ends with ``end_id``, so each
    has at least one piece.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                encoded = [encoder.encode(t or "") + end for t in part["text"].to_pylist()]
                row, piece, start, length = map(np.array, zip(*[
                    (row, piece, *cut) for row, ids in enumerate(encoded)
                    for piece, cut in enumerate(cut_points(len(ids) // 4, max_tokens))]))
                ids = pa.ListArray.from_arrays(np.append(0, length.cumsum()).astype("int32"), np.frombuffer(b"".join(encoded), "<i4"))
                yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"].take(pa.array(row)), "piece": piece.astype("int32"),
                                                  "start": start, "length": length, "ids": ids})

    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(pieces, PIECE_SCHEMA)


def plan_best_fit(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over counts; rows as in ``PLAN_SCHEMA``.

    Each row sends the pieces of one length whose ranks lie in [first_rank,
    end_rank) to consecutive sequences, ``per_sequence`` to each, side by side
    from ``first_offset``. Sequences with the same contents are handled as one
    span, so the work depends on the number of lengths, not on the pieces.
    """
    spans: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free room -> (first sequence, how many)
    plan, opened = [], 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            room = next((r for r in range(length, capacity) if spans[r]), capacity)
            if room < capacity:
                first, count = spans[room].pop()
            else:
                first, count = opened, -(-left // (capacity // length))
                opened += count
            each = room // length
            full = min(count, left // each)
            rest = 0 if full == count else left - full * each
            rest = min(rest, each)
            for start, many, fill in ((first, full, each), (first + full, 1, rest)):
                if many and fill:
                    plan.append((length, rank, rank + many * fill, fill, start, capacity - room))
                    rank += many * fill
                    left -= many * fill
                    if room > fill * length:
                        spans[room - fill * length].append((start, many))
            unused = count - full - bool(rest)
            if unused:
                spans[room].append((first + full + bool(rest), unused))
    return plan


def pack_pieces(pieces: DataFrame, max_tokens: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``max_tokens``.

    Only the histogram (at most ``max_tokens`` rows) and the plan made from it
    pass through the driver. The pieces are stored once; ranks and places are
    found for their numbers alone.
    """
    stored = materialize(pieces.withColumn("_piece", F.monotonically_increasing_id()), "pieces")
    ranked = materialize(number_within(stored.select("_piece", "length"), "length", "_rank"), "ranked-pieces")
    histogram = {r["length"]: r["count"] for r in ranked.groupBy("length").count().collect()}
    plan = pieces.sparkSession.createDataFrame(plan_best_fit(histogram, max_tokens), PLAN_SCHEMA)
    place = F.col("_rank") - F.col("first_rank")
    places = (ranked.join(F.broadcast(plan), (F.col("length") == F.col("plan_length"))
                          & (F.col("_rank") >= F.col("first_rank")) & (F.col("_rank") < F.col("end_rank")))
              .withColumn("sequence_id", F.expr("first_sequence + (_rank - first_rank) div per_sequence"))
              .withColumn("offset", F.col("first_offset") + place % F.col("per_sequence") * F.col("length"))
              .select("_piece", "sequence_id", "offset"))
    return stored.join(places, "_piece").select(*pieces.columns, "sequence_id", "offset")


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer's JSON, by default the byte-level one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def pack_documents(documents: DataFrame, tokenizer: str | None = None, max_tokens: int = 1024,
                   end_id: int = 2) -> DataFrame:
    """Pack every document into as few sequences of at most ``max_tokens`` tokens as best-fit finds.

    Takes ``doc_id`` and ``text``; other columns are ignored. Each row holds
    the token ``ids`` of one piece and their place: a sequence is the ids of
    its pieces, one after the other by ``offset``. Only documents longer than
    a sequence are cut. Repeated rows are packed once each, a null
    or empty text as its end token alone, and an empty table gives no rows.
    """
    return pack_pieces(token_pieces(documents, read_tokenizer(tokenizer), max_tokens, end_id), max_tokens)
