"""Vector codes: each part of a vector becomes the index of the nearest entry in that part's codebook.

Components are integers.  Blocks of vectors are stored once with a dictionary
per dimension: its distinct values, and each vector's place among them.  The
squared difference of a distinct value to every entry is then worked out once
per block, and a part's distances are looked up by place and added.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.common import checkpointed, map_batches

PARTS = 8
ENTRIES = 16
ROUNDS = 6
# Scaled components are held within this bound, so that sums of squares stay exact in 64 bits.
LARGEST = float(1 << 28)


def whole_vectors(embeddings: DataFrame, scale: int = 4096) -> DataFrame:
    """``vec_id``, ``label`` and ``vector``, the components as integers ``floor(scale * x)``.

    Rows without an id are left out, and so are vectors that are null or hold a
    null or non-finite component.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(F.greatest(
        F.lit(-LARGEST), F.least(F.lit(LARGEST), x.cast("double") * scale))))
    return (embeddings.where(finite & F.col("vec_id").isNotNull())
            .select(F.col("vec_id").cast("long").alias("vec_id"), "label", scaled.alias("vector")))


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """The vectors as rows, shorter ones filled up with zeros."""
    rows = np.zeros((len(vectors), width), np.int64)
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    rows[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return rows


def encoded_blocks(vectors: DataFrame, parts: int = PARTS) -> DataFrame:
    """The vectors in blocks: ids, labels, each dimension's distinct ``values``, and the ``places`` of all components.

    All vectors count as long as the longest, rounded up to whole parts.
    """
    longest = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    width = -(-max(longest, 1) // parts) * parts
    label = vectors.schema["label"].dataType.simpleString()

    def encoded(batches):
        for batch in batches:
            rows = _matrix(batch.column(2), width)
            found = [np.unique(column, return_inverse=True) for column in rows.T]
            places = np.stack([place for _, place in found]).astype(np.uint32)
            ends = pa.array([0, len(batch)], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(ends, batch.column(0)), pa.ListArray.from_arrays(ends, batch.column(1)),
                 pa.array([[values.tobytes() for values, _ in found]]), pa.array([places.tobytes()])],
                ["vec_ids", "labels", "values", "places"])

    return checkpointed(map_batches(vectors.select("vec_id", "label", "vector"), encoded,
                                    f"vec_ids array<long>, labels array<{label}>, values array<binary>, places binary"))


def _decoded(values: list[bytes], places: bytes) -> tuple[list[np.ndarray], np.ndarray]:
    return [np.frombuffer(v, np.int64) for v in values], np.frombuffer(places, np.uint32).reshape(len(values), -1)


def nearest_entries(values: list[np.ndarray], places: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part (row) and vector (column): the nearest entry, the first of equally near ones, and its squared distance.

    ``codebooks`` is indexed by part, entry and position within the part.
    """
    parts, _, size = codebooks.shape
    codes, errors = [], []
    for part in range(parts):
        distances = 0
        for position in range(size):
            d = part * size + position
            distances = distances + ((values[d][:, None] - codebooks[part, :, position]) ** 2)[places[d]]
        codes.append(distances.argmin(1))
        errors.append(distances.min(1))
    return np.stack(codes), np.stack(errors)


def _first_vectors(vectors: DataFrame, number: int) -> list[list[int]]:
    """The vectors of the smallest ids; of rows that repeat an id, the smallest vector."""
    ids = [r[0] for r in vectors.select("vec_id").distinct().orderBy("vec_id").limit(number).collect()]
    rows = vectors.where(F.col("vec_id").isin(ids)).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    return [r["vector"] for r in rows.orderBy("vec_id").collect()]


def _entry_sums(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """For each part and entry, the sums of its vectors' components and, last, their number."""
    parts, entries, size = codebooks.shape

    def summed(batches):
        total = np.zeros((parts, entries, size + 1), np.int64)
        for batch in batches:
            for block in batch.to_pylist():
                values, places = _decoded(block["values"], block["places"])
                codes, _ = nearest_entries(values, places, codebooks)
                for part, code in enumerate(codes):
                    total[part, :, size] += np.bincount(code, minlength=entries)
                    for position in range(size):
                        d = part * size + position
                        np.add.at(total[part, :, position], code, values[d][places[d]])
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size)), pa.array(total.ravel())], ["place", "n"])

    found = map_batches(blocks.select("values", "places"), summed, "place long, n long").groupBy("place").agg(F.sum("n"))
    sums = np.zeros(codebooks.size + parts * entries, np.int64)
    for place, n in found.collect():
        sums[place] = n
    return sums.reshape(parts, entries, size + 1)


def trained_codebooks(vectors: DataFrame, blocks: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
                      rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks after ``rounds`` of moving every entry to the floor of the mean of its parts.

    The vectors of the smallest ids are the first entries; with fewer vectors
    there are fewer entries.  An entry without parts stays.
    """
    first = _first_vectors(vectors, entries)
    width = blocks.agg(F.max(F.size("values"))).first()[0] or parts
    rows = np.zeros((len(first), width), np.int64)
    for row, vector in zip(rows, first):
        row[:len(vector)] = vector
    codebooks = rows.reshape(len(first), parts, width // parts).transpose(1, 0, 2).copy()
    for _ in range(rounds if len(first) else 0):
        sums = _entry_sums(blocks, codebooks)
        numbers = sums[:, :, -1:]
        codebooks = np.where(numbers > 0, sums[:, :, :-1] // np.maximum(numbers, 1), codebooks)
    return codebooks


def coded_vectors(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (one byte per part) and ``error``, the squared distances summed over the parts."""
    label = blocks.schema["labels"].dataType.elementType.simpleString()

    def coded(batches):
        for batch in batches:
            for i in range(len(batch)):
                values, places = _decoded(batch.column(2)[i].as_py(), batch.column(3)[i].as_py())
                codes, errors = nearest_entries(values, places, codebooks)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[i].values, batch.column(1)[i].values,
                     pa.array([row.tobytes() for row in codes.T.astype(np.uint8)]), pa.array(errors.sum(0))],
                    ["vec_id", "label", "code", "error"])

    return map_batches(blocks, coded, f"vec_id long, label {label}, code binary, error long")


def compressed(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """The codes of all vectors, with ``label_error``, the error of all vectors that share a label, and the codebooks.

    Vectors without a label count as one label.  Rows that repeat an id are
    coded one by one.
    """
    blocks = encoded_blocks(vectors)
    codebooks = trained_codebooks(vectors, blocks)
    rows = checkpointed(coded_vectors(blocks, codebooks))
    totals = rows.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return rows.join(totals, F.col("label").eqNullSafe(F.col("_label"))).drop("_label"), codebooks
