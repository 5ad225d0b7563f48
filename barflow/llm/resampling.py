"""Drawing the documents that look most like a target text collection.

A text's features are its runs of one to three words, hashed into buckets.  A
bucket gains weight where the target uses it more than the corpus does; a
document's weight is the sum of its features' gains.  The sum is taken over bit
planes: a document's bucket counts and the gains are cut into one plane per
binary digit, and the bits that a pair of planes shares count with the product
of their powers of two.  A random term that depends on the document's id turns
the highest scores into a draw with probabilities by weight.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.llm.common import checkpointed, map_batches, text_bytes

BUCKETS = 10_000
# Buckets rounded up to whole 64-bit words.
PLANE_BITS = -(-BUCKETS // 64) * 64


def _word_byte(byte: int) -> int:
    """Digits, letters in lower case and all bytes beyond ASCII stand for themselves, anything else for a space."""
    lower = byte + 32 if 65 <= byte <= 90 else byte
    return lower if 48 <= lower <= 57 or 97 <= lower <= 122 or lower >= 128 else 32


WORD_BYTES = bytes(map(_word_byte, range(256)))


def text_words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


def feature_buckets(words: list[bytes]) -> np.ndarray:
    """The bucket of every run of one, two and three words, joined by a space, from its checksum.

    A run's checksum continues that of the run without its last word.
    """
    following = [b" " + w for w in words]
    one = list(map(zlib.crc32, words))
    two = list(map(zlib.crc32, following[1:], one))
    three = list(map(zlib.crc32, following[2:], two))
    return np.array(one + two + three, np.int64) % BUCKETS


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def counted(batches):
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                counts += np.bincount(feature_buckets(text_words(text.as_py())), minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(range(BUCKETS)), pa.array(counts)], ["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in (map_batches(texts.select(text_bytes()), counted, "bucket long, n long")
                      .groupBy("bucket").agg(F.sum("n")).collect()):
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A bucket's smoothed share in the target against that in the corpus, as a logarithm in thousandths."""
    all_corpus, all_target = float(corpus.sum()) + BUCKETS, float(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())])


def bit_planes(numbers: np.ndarray) -> np.ndarray:
    """The binary digits of non-negative numbers: one row per digit, lowest first, 64 numbers to a word."""
    digits = np.arange(int(numbers.max(initial=0)).bit_length())
    padded = np.zeros(PLANE_BITS, np.int64)
    padded[:len(numbers)] = numbers
    return np.packbits((padded >> digits[:, None] & 1).astype(bool), axis=1).view(np.uint64)


class Gains:
    """The gains as bit planes, those of positive and of negative gains apart."""

    def __init__(self, gains: np.ndarray):
        up, down = bit_planes(np.maximum(gains, 0)), bit_planes(np.maximum(-gains, 0))
        self.planes = np.concatenate([up, down])
        self.powers = np.concatenate([1 << np.arange(len(up)), -(1 << np.arange(len(down)))])

    def weight(self, buckets: np.ndarray) -> int:
        """The sum of the gains of all features."""
        total = 0
        for digit, plane in enumerate(bit_planes(np.bincount(buckets, minlength=BUCKETS))):
            shared = np.bitwise_count(self.planes & plane).sum(1, dtype=np.int64)
            total += int(shared @ self.powers) << digit
        return total


def weighed(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of every document; without words all three are 0."""
    def summed(batches):
        table = Gains(gains)
        for batch in batches:
            found = []
            for text in batch.column(1):
                words = text_words(text.as_py())
                buckets = feature_buckets(words)
                found.append((len(words), len(buckets), table.weight(buckets)))
            columns = [pa.array(c, pa.int64()) for c in zip(*found)] or [pa.array([], pa.int64())] * 3
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_words", "n_features", "weight"])

    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes()), summed,
                       "doc_id long, n_words long, n_features long, weight long")


def chance_term(seed: int) -> Column:
    """A Gumbel-distributed number in thousandths, from a hash of the seed and the document's id."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    number = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((number + 0.5) / 4294967296.0)))


def numbered(rows: DataFrame, *order: Column) -> DataFrame:
    """The rows with ``place``, their position (from 1) in the given order.

    They are sorted across all tasks and written; each partition's first
    position follows from the sizes of those before it.
    """
    row_in_partition = (1 << 33) - 1
    rows = checkpointed(rows.orderBy(*order).withColumn("_row", F.monotonically_increasing_id()))
    partition = F.shiftright("_row", 33)
    sizes = sorted(rows.groupBy(partition.alias("part")).count().collect())
    starts = np.cumsum([0, *[n for _, n in sizes]]).tolist()
    # One row per partition.
    first = rows.sparkSession.createDataFrame([(p, start) for (p, _), start in zip(sizes, starts)], "part long, start long")
    return (rows.join(F.broadcast(first), partition == F.col("part"), "left")
            .withColumn("place", F.col("start") + F.col("_row").bitwiseAND(F.lit(row_in_partition)) + 1)
            .drop("_row", "part", "start"))


def resampled(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42) -> DataFrame:
    """Every document's ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and, if it is drawn, ``rank``.

    Of the documents with at least ``min_words`` words, ``percent`` per cent
    (rounded down) are drawn: those with the highest scores, ties to the smaller
    id.  Null texts have no words.  Rows that repeat an id take part one by
    one; an empty target leaves the corpus's own rarity as the gain.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    fit = F.col("n_words") >= min_words
    # Sorting reads its input twice.
    scored = checkpointed(weighed(docs, gains).withColumn("score", F.col("weight") + chance_term(seed)))
    placed = numbered(scored, fit.desc(), F.desc("score"), F.asc("doc_id"))
    drawn = placed.where(fit).count() * percent // 100
    return placed.select("doc_id", "n_words", "n_features", "weight", "score",
                         F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))
