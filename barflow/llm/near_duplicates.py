"""Near-duplicate documents by SimHash fingerprints, searched with a pigeonring filter.

A fingerprint is cut into ``segments`` on a ring.  If two fingerprints differ
in at most ``max_bits`` bits, then some segment starts a chain whose
differences, summed over its first 1, 2, 3 ... segments, never exceed the
proportional budget ``length * max_bits / segments``.  The chain's first
segments have a budget below one bit, so they are equal and serve as the join
key; the later sums prune a candidate before its full distance counts.  A key
that many fingerprints share grows by later segments of its chain, within
their budget, so groups stay small however large the corpus is.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.llm.common import checkpointed, map_batches, text_bytes
from barflow.llm.components import connected_components

BITS = 64
HASH_SEED = 42
# Most fingerprints that share a key and are compared pair by pair; a fuller key is lengthened.
CROWD = 16


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The SimHash of a text's word shingles: a bit is 1 if set in over half of their hashes.

    ASCII letters are lower-cased and ASCII white space separates words.  A
    text with fewer words is one shingle; a text without words gets 0.
    """
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    if len(tokens) < shingle:
        shingles = [b" ".join(tokens)]
    else:
        shingles = map(b" ".join, zip(*[tokens[i:] for i in range(shingle)]))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype=">u8")
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 65536):
        ones += np.unpackbits(hashes[start:start + 65536].view(np.uint8)).reshape(-1, BITS).sum(0, np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and the 64-bit ``fingerprint`` (as a signed long) of every document's whole text."""
    def hashed(batches):
        for batch in batches:
            prints = [fingerprint(text.as_py(), shingle) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())],
                                             ["doc_id", "fingerprint"])

    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes()), hashed,
                       "doc_id long, fingerprint long")


def _rotated(value: Column, bits: int) -> Column:
    if bits == 0:
        return value
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, BITS - bits))


def _top(value: Column, bits: int) -> Column:
    return value if bits == BITS else F.shiftrightunsigned(value, BITS - bits)


def _high_bits(bits: int) -> int:
    """The signed 64-bit number whose ``bits`` highest bits alone are set."""
    return -(1 << (BITS - bits)) if bits else 0


class Ring:
    """The segments of a fingerprint and the difference each chain of them may show."""

    def __init__(self, max_bits: int, segments: int | None = None):
        self.segments = segments or 2 * max_bits + 1
        if not max_bits < self.segments <= BITS:
            raise ValueError("there must be more segments than differing bits, and at most 64")
        self.max_bits = max_bits
        self.starts = [round(i * BITS / self.segments) for i in range(self.segments)]

    def length(self, start: int, chain: int) -> int:
        """Bits in a chain of ``chain`` segments from segment ``start`` on."""
        if chain == self.segments:
            return BITS
        return (self.starts[(start + chain) % self.segments] - self.starts[start]) % BITS

    def budget(self, chain: int) -> int:
        return chain * self.max_bits // self.segments

    def longest(self, budget: int) -> int:
        """Segments of the longest chain that may differ in no more than ``budget`` bits."""
        return max(c for c in range(1, self.segments + 1) if self.budget(c) <= budget)

    def keys(self, value: Column) -> Column:
        """One key per start: the bits of the longest chain that may not differ at all."""
        exact = self.longest(0)
        return F.array(*[F.struct(F.lit(i).alias("start"), _top(_rotated(value, s), self.length(i, exact)).alias("bits"))
                         for i, s in enumerate(self.starts)])

    def longer_keys(self, value: Column) -> Column:
        """Two longer keys per start: the exact chain and either half of the bits behind it that may differ in one bit.

        That bit lies in one of the halves, so the other one is equal.
        """
        found = []
        for i, s in enumerate(self.starts):
            exact, loose = self.length(i, self.longest(0)), self.length(i, self.longest(1))
            middle = (exact + loose) // 2
            for half, (first, end) in enumerate(((exact, middle), (middle, loose))):
                mask = _high_bits(exact) | (_high_bits(end) ^ _high_bits(first))
                found.append(F.struct(F.lit(i).alias("start"), F.lit(half).alias("half"),
                                      _rotated(value, s).bitwiseAND(F.lit(mask)).alias("bits")))
        return F.array(*found)

    def close(self, start: Column, left: Column, right: Column) -> Column:
        """Whether every chain from ``start`` on keeps its budget; the last one is the full distance."""
        difference = left.bitwiseXOR(right)
        verdict = F.lit(False)
        for i, s in enumerate(self.starts):
            kept = F.lit(True)
            for chain in range(1, self.segments + 1):
                if self.budget(chain) > 0:
                    kept = kept & (F.bit_count(_top(_rotated(difference, s), self.length(i, chain)))
                                   <= self.budget(chain))
            verdict = F.when(start == i, kept).otherwise(verdict)
        return verdict


def _sharing(keyed: DataFrame) -> DataFrame:
    """The rows whose ``key`` is not theirs alone, with the number of its ``members``."""
    sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    return checkpointed(keyed.join(sizes, "key"))


def _links_in_sparse_keys(shared: DataFrame, ring: Ring) -> DataFrame:
    """Compare the few fingerprints of each key pair by pair."""
    groups = shared.groupBy("key").agg(F.collect_list(F.struct("fingerprint", "doc_id")).alias("members"))
    pairs = F.flatten(F.transform("members", lambda a, i: F.transform(
        F.filter(F.slice("members", i + 2, F.size("members")),
                 lambda b: ring.close(F.col("key.start"), a["fingerprint"], b["fingerprint"])),
        lambda b: F.struct(a["doc_id"].alias("left"), b["doc_id"].alias("right")))))
    return groups.select(F.inline(pairs))


def _links_in_crowded_keys(prints: DataFrame, max_bits: int) -> DataFrame:
    """Link fingerprints that still crowd a lengthened key, as very many near copies do, without pairing them up.

    Each fingerprint is listed under itself and its 64 one-bit neighbours.  Two
    are at most two bits apart exactly if they share such an entry, and no
    entry has more than 65 members.  For a distance of one bit, the entry
    itself must be a member.
    """
    flips = F.array(*[F.lit(1 << i if i < BITS - 1 else -(1 << i)) for i in range(BITS)], F.lit(0))
    near = F.transform(flips.cast("array<long>"), lambda flip: F.col("fingerprint").bitwiseXOR(flip))
    entries = (prints.select("doc_id", "fingerprint", F.explode(near).alias("entry")).groupBy("entry")
               .agg(F.collect_list("doc_id").alias("members"),
                    F.max(F.col("entry") == F.col("fingerprint")).alias("present"))
               .where(F.size("members") > 1))
    if max_bits < 2:
        entries = entries.where("present")
    return (entries.select(F.array_min("members").alias("left"), F.explode("members").alias("right"))
            .where("left != right"))


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest id reachable over links of ``max_bits`` bits.

    Documents without words share fingerprint 0 and are linked like others.
    Equal fingerprints meet once, so copies cost no links.  A row that repeats an
    id gets its own row in the result; rows without an id belong to no group
    (null).
    """
    if not 1 <= max_bits <= 2:
        raise ValueError("max_bits must be 1 or 2")
    ring = Ring(max_bits)
    rows = checkpointed(fingerprints(docs, shingle))
    distinct = rows.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    shared = _sharing(distinct.select("doc_id", "fingerprint", F.explode(ring.keys(F.col("fingerprint"))).alias("key")))
    longer = F.filter(ring.longer_keys(F.col("fingerprint")), lambda key: key["start"] == F.col("key.start"))
    crowded = _sharing(shared.where(F.col("members") > CROWD).select("doc_id", "fingerprint", F.explode(longer).alias("key")))
    dense = crowded.where(F.col("members") > CROWD).select("doc_id", "fingerprint").distinct()
    links = (_links_in_sparse_keys(shared.where(F.col("members") <= CROWD), ring)
             .union(_links_in_sparse_keys(crowded.where(F.col("members") <= CROWD), ring))
             .union(_links_in_crowded_keys(dense, max_bits)))
    components = connected_components(links)
    named = (distinct.join(components, distinct["doc_id"] == components["node"], "left")
             .select("fingerprint", F.coalesce("component", "doc_id").alias("component_id")))
    return (rows.join(named, "fingerprint", "left")
            .select("doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id"))
                    .alias("component_id")))


def without_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One document of each group, the one with the smallest id, with its own columns.

    Of rows that repeat that id one stays.  Documents without an id stay.
    """
    groups = near_duplicate_groups(docs, shingle, max_bits)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("kept")).distinct()
    whole = docs.select(F.col("doc_id").cast("long").alias("id"), F.struct("*").alias("document"))
    named = (whole.where("id IS NOT NULL").join(first, F.col("id") == F.col("kept"), "left_semi")
             .groupBy("id").agg(F.first("document").alias("document")).select("document.*"))
    return named.union(docs.where("doc_id IS NULL"))
