"""Shards of nearly equal size by histogram sort.

Rows are ordered by an integer key.  The boundaries between shards are found
without sorting: each round counts, across all partitions, the exact bytes
below a set of candidate keys, and narrows the interval around every boundary
until the counts are near enough.  The rows are then exchanged once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.llm.common import checkpointed, map_batches, text_or_empty

LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1
PROBES = 15
# Rows numbered by one task; a shard consists of as many parts as this asks for, and of four at least.
PART_ROWS = 1_000_000


def document_keys(docs: DataFrame) -> DataFrame:
    """Each document's id, size (UTF-8 bytes plus 8), checksum and sort key.

    The key's upper half is a hash of the text and its lower half one of the
    id, so equal texts lie next to each other and a large group of them can
    still be cut.
    """
    text = text_or_empty()
    low = F.lit(0xFFFFFFFF)
    key = F.shiftleft(F.xxhash64(text), 32).bitwiseOR(F.xxhash64("doc_id").bitwiseAND(low))
    return docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), key.alias("key"))


def _histogram(rows: DataFrame, probes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Exact bytes and rows with a key below each probe, and in total as the last entry."""
    edges = np.array(probes, np.int64)

    def counted(batches):
        sizes, numbers = np.zeros(len(edges) + 1, np.int64), np.zeros(len(edges) + 1, np.int64)
        for batch in batches:
            place = np.searchsorted(edges, batch.column(0).to_numpy(zero_copy_only=False), side="right")
            sizes += np.bincount(place, batch.column(1).to_numpy(zero_copy_only=False), len(sizes)).astype(np.int64)
            numbers += np.bincount(place, minlength=len(sizes))
        used = np.flatnonzero(numbers)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sizes[used]), pa.array(numbers[used])],
                                         ["place", "size", "number"])

    found = (map_batches(rows.select("key", "size"), counted, "place long, size long, number long")
             .groupBy("place").agg(F.sum("size"), F.sum("number")).collect())
    sizes, numbers = np.zeros(len(edges) + 1, np.int64), np.zeros(len(edges) + 1, np.int64)
    for place, size, number in found:
        sizes[place], numbers[place] = size, number
    return np.cumsum(sizes), np.cumsum(numbers)


def splitters(rows: DataFrame, parts: int, total: int, tolerance: float) -> list[int]:
    """Keys that cut the rows into ``parts`` ranges whose sizes are within ``tolerance`` of equal.

    A boundary is also settled when no key lies between its bounds, as within
    rows that repeat one document.
    """
    goals = [total * i // parts for i in range(1, parts)]
    slack = tolerance * total / parts
    width = (HIGHEST - LOWEST) // parts
    # The first guess takes keys as evenly spread; the bounds are certain whatever the keys.
    bounds = {i: (LOWEST, HIGHEST) for i in range(len(goals))}
    probes = {i: [min(HIGHEST, max(LOWEST + 1, LOWEST + (i + 1) * width + (j - PROBES // 2) * width // 64))
                  for j in range(PROBES)] for i in bounds}
    found: dict[int, int] = {}
    while bounds:
        edges = sorted({p for i in bounds for p in probes[i]})
        below = _histogram(rows, edges)[0][:-1]
        for i in list(bounds):
            at = int(np.searchsorted(below, goals[i]))
            near = min((c for c in (at - 1, at) if 0 <= c < len(edges)), key=lambda c: abs(int(below[c]) - goals[i]))
            low = max(bounds[i][0], edges[at - 1] if at else LOWEST)
            high = min(bounds[i][1], edges[at] if at < len(edges) else HIGHEST)
            if abs(int(below[near]) - goals[i]) <= slack or high - low <= 1:
                found[i] = edges[near]
                del bounds[i]
            else:
                bounds[i] = (low, high)
                probes[i] = sorted({low + (high - low) * j // (PROBES + 1) for j in range(1, PROBES + 1)} - {low}
                                   | {high})
    return sorted(found.values())


def balanced_shards(rows: DataFrame, shards: int, tolerance: float = 0.002) -> DataFrame:
    """The rows (``key``, ``size`` and others) with ``shard`` and ``slot``, a gapless number within the shard.

    Sizes of shards differ by about ``tolerance`` of their mean, and by no less
    than one row.  Rows that repeat one key stay together.
    """
    rows = checkpointed(rows)
    total, number = rows.agg(F.sum("size"), F.count(F.lit(1))).first()
    per_shard = max(4, -(-number // (shards * PART_ROWS)))
    edges = splitters(rows, shards * per_shard, total or 0, tolerance * per_shard) if number else []
    edges = np.array(edges, np.int64)
    starts = np.zeros(shards * per_shard, np.int64)
    if number:
        starts[1:] = _histogram(rows, edges.tolist())[1][:-1]
    starts -= np.repeat(starts[::per_shard], per_shard)

    def placed(batches):
        for batch in batches:
            part = np.searchsorted(edges, batch.column("key").to_numpy(zero_copy_only=False), side="right")
            new = [pa.array(part), pa.array((part // per_shard).astype(np.int32)), pa.array(starts[part])]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, "part", "shard", "start"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    parts = map_batches(rows, placed, f"{fields}, part long, shard int, start long")
    within = Window.partitionBy("part").orderBy(*[c for c in ("key", "doc_id") if c in rows.columns])
    return (parts.withColumn("slot", F.col("start") + F.row_number().over(within) - 1)
            .drop("part", "start"))


def sharded_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Every document's size, checksum, shard and slot; null texts have 8 bytes, null ids sort by their text."""
    return balanced_shards(document_keys(docs), shards)
