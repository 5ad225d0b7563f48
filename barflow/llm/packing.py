"""Packing tokenized documents into sequences of fixed length by exact complements.

The plan is made from counts alone: how many pieces there are of each length.
Single lengths, pairs and triples are looked up by their sum to fill a gap
exactly, as often as the counts allow; what remains is packed best-fit.  Its
size is bounded by the sequence length, whatever the number of documents.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.llm.common import checkpointed, map_batches

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
MEMO_WORDS = 300_000
PIECES_PER_LOT = 1_000_000


class WordTokens(dict):
    """Token ids of words that follow a space, as little-endian 32-bit integers; encoded once per word."""

    def __init__(self, ranks: bytes, marks: dict[str, int] | None = None):
        self._marks = marks or {}
        self._any_mark = re.compile("(" + "|".join(map(re.escape, sorted(self._marks, key=len, reverse=True))) + ")")
        pairs = (line.split() for line in ranks.splitlines() if line)
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, special_tokens={},
                                           mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs})

    def encode(self, text: str) -> bytes:
        return np.array(self._encoding.encode_ordinary(text), "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        self[word] = ids = self.encode(" " + word)
        return ids

    def document(self, text: str) -> bytes:
        """The ids of a whole text; a mark such as the one between texts is one token, and parts what is around it."""
        if not any(mark in text for mark in self._marks):
            return self._unmarked(text)
        return b"".join(np.array([self._marks[part]], "<u4").tobytes() if part in self._marks else self._unmarked(part)
                        for part in self._any_mark.split(text))

    def _unmarked(self, text: str) -> bytes:
        """The ids of a text without marks.

        No token crosses a space between two other characters, so the text is
        cut there and the parts are encoded on their own.
        """
        if len(self) > MEMO_WORDS:
            self.clear()
        if re.search(r"\s\s", text):
            first, *rest = re.split(r"(?<=\S) (?=\S)", text)
        else:
            first, *rest = text.split(" ")
        return self.encode(first) + b"".join(map(self.__getitem__, rest))


def token_pieces(docs: DataFrame, ranks: bytes, capacity: int = 1024, end_id: int = 2,
                 marks: dict[str, int] | None = None) -> DataFrame:
    """Every document as token pieces: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``.

    ``ranks`` is the content of a tokenizer's rank file, and ``marks`` the ids of
    texts that are one token wherever they occur.  ``end_id`` closes
    each document, so an empty or null text is one token long.  Documents
    longer than ``capacity`` are cut into full pieces behind a first one that
    takes the remainder.
    """
    def cut(batches):
        tokens, end = WordTokens(ranks, marks), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = tokens.document(text.as_py() or "") + end
                total = len(ids) // 4
                ends = range((total - 1) % capacity + 1, total + 1, capacity)
                start = 0
                for piece, stop in enumerate(ends):
                    rows.append((key, piece, start, stop - start, zlib.crc32(ids[4 * start:4 * stop])))
                    start = stop
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), cut,
                       "doc_id long, piece int, start long, length long, ids_crc32 long")


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of piece lengths and how many sequences follow each; together they use every piece once."""
    left = np.zeros(capacity + 1, np.int64)
    for length, number in counts.items():
        left[length] = number
    plan: list[tuple[tuple[int, ...], int]] = []

    def single(total):
        return (total,) if total > 0 and left[total] else None

    def pair(total):
        low = np.arange(1, total // 2 + 1)
        fits = low[(left[low] > 0) & (left[total - low] > 0) & ((2 * low != total) | (left[low] > 1))]
        return (total - int(fits[0]), int(fits[0])) if len(fits) else None

    def triple(total):
        for largest in range(total - 2, (total + 2) // 3 - 1, -1):
            if left[largest]:
                left[largest] -= 1
                rest = pair(total - largest)
                left[largest] += 1
                if rest:
                    return (largest, *rest)
        return None

    def consume(pattern):
        needed = {length: pattern.count(length) for length in pattern}
        times = min(int(left[length]) // n for length, n in needed.items())
        for length, n in needed.items():
            left[length] -= n * times
        if times:
            plan.append((pattern, times))
        return times

    if left[capacity]:
        consume((capacity,))
    for complement in (single, pair, triple):
        for length in range(capacity - 1, 0, -1):
            while left[length]:
                left[length] -= 1
                rest = complement(capacity - length)
                left[length] += 1
                if not rest or not consume((length, *rest)):
                    break

    gaps: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for length in range(capacity, 0, -1):
        number = int(left[length])
        while number:
            gap = min((g for g, bins in gaps.items() if g >= length and bins), default=None)
            if gap is None:
                each = min(capacity // length, number)
                times = number // each
                gaps[capacity - each * length].append(((length,) * each, times))
                number -= each * times
                continue
            pattern, bins = gaps[gap].pop()
            times = min(bins, number)
            gaps[gap - length].append(((*pattern, length), times))
            if bins > times:
                gaps[gap].append((pattern, bins - times))
            number -= times
    return plan + [x for bins in gaps.values() for x in bins]


def _numbered(pieces: DataFrame, lots: int) -> DataFrame:
    """Number the pieces of each length from 0, in lots, so that no task holds a whole length."""
    lot = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(lots))
    pieces = pieces.withColumn("lot", lot)
    sizes = pieces.groupBy("length", "lot").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("lot").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("length", "lot", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("length", "lot").orderBy("doc_id", "piece")
    return (pieces.join(firsts, ["length", "lot"])
            .withColumn("rank", F.col("first") + F.row_number().over(within) - 1).drop("lot", "first"))


def packed(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """The pieces with the ``sequence_id`` and ``offset`` at which each one lies."""
    pieces = checkpointed(pieces)
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = packing_plan(counts, capacity)
    used: dict[int, int] = defaultdict(int)
    places, sequence = [], 0
    for pattern, times in plan:
        offset = 0
        for length in pattern:
            places.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    places.sort()
    lengths, firsts, sequences, offsets = (np.array(c, np.int64) for c in zip(*places)) if places else [np.zeros(0)] * 4
    span = max(counts.values(), default=0) + 1
    keys = lengths * span + firsts

    def placed(batches):
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            at = np.searchsorted(keys, length * span + rank, side="right") - 1
            new = [pa.array(sequences[at] + rank - firsts[at]), pa.array(offsets[at])]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, "sequence_id", "offset"])

    numbered = _numbered(pieces, max(64, sum(counts.values()) // PIECES_PER_LOT))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in numbered.schema)
    return map_batches(numbered, placed, f"{fields}, sequence_id long, offset long").drop("rank")


def packed_documents(docs: DataFrame, capacity: int = 1024, tokenizers: str | None = None) -> DataFrame:
    """Tokenize and pack all documents with the byte-level vocabulary in the folder ``tokenizers``.

    The folder defaults to the environment variable TOKENIZER_DIR.  Its rank
    file and the marks that the vocabulary's JSON file adds give the same ids as
    that file and are several times faster; executors get them with the task.
    """
    folder = Path(tokenizers or os.environ["TOKENIZER_DIR"])
    added = json.loads(Path(folder, "byte_bpe_50k.json").read_text("utf-8"))["added_tokens"]
    pieces = token_pieces(docs, Path(folder, "byte_bpe_50k.tiktoken").read_bytes(), capacity,
                          marks={mark["content"]: mark["id"] for mark in added})
    return packed(pieces, capacity)
