"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A trigram's vector is the
product of its letters' vectors, each rotated by its place; a text's vector is
the sum over its trigrams, and a language's prototype the sum over its texts.
A text gets the language whose prototype it has the largest cosine with.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.llm.common import map_batches

DIMENSIONS = 1024
SYMBOLS = 64
TABLE_SIZE = 0x3000
UNDETERMINED = "und"


def symbol_table() -> np.ndarray:
    """The symbol of each code point: 0 for what is no letter, 1 to 26 for a to z, a shared one for other letters."""
    symbols = np.zeros(TABLE_SIZE, np.int64)
    for code in range(TABLE_SIZE):
        letter = chr(code).lower()
        if letter.isalpha():
            first = ord(letter[0])
            symbols[code] = first - 96 if 97 <= first <= 122 else 27 + first % (SYMBOLS - 27)
    return symbols


class Profiles:
    """Trigram counts of texts and the vectors they bundle into."""

    def __init__(self, seed: int = 7):
        letters = np.random.default_rng(seed).integers(0, 2, (SYMBOLS, DIMENSIONS), np.int8) * 2 - 1
        self.first, self.second, self.third = np.roll(letters, 2, 1), np.roll(letters, 1, 1), letters
        self.symbols = symbol_table()

    def trigrams(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Different trigrams of a text, with its runs of other characters as one gap, and how often each occurs."""
        codes = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
        # Letters beyond the table, of scripts with thousands of them, share symbols by code.
        symbols = np.where(codes < TABLE_SIZE, self.symbols[np.minimum(codes, TABLE_SIZE - 1)],
                           27 + codes % (SYMBOLS - 27))
        symbols = np.concatenate([[0], symbols, [0]])
        symbols = symbols[np.concatenate([[True], (symbols[1:] != 0) | (symbols[:-1] != 0)])]
        return np.unique((symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:], return_counts=True)

    def bundle(self, trigrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        total = np.zeros(DIMENSIONS, np.float32)
        for i in range(0, len(trigrams), 4096):
            part = trigrams[i:i + 4096]
            bound = self.first[part // SYMBOLS ** 2] * self.second[part // SYMBOLS % SYMBOLS] * self.third[part % SYMBOLS]
            total += counts[i:i + 4096].astype(np.float32) @ bound.astype(np.float32)
        return total


def language_prototypes(samples: DataFrame) -> dict[str, np.ndarray]:
    """The prototype of each language in ``samples`` (``text``, ``lang``), over all of their texts.

    Tasks add up trigram counts and send one vector per language; the sums
    over tasks are made in Spark.
    """
    def bundled(batches):
        profiles, counts = Profiles(), {}
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist()):
                total = counts.setdefault(lang, np.zeros(SYMBOLS ** 3, np.int64))
                trigrams, number = profiles.trigrams(text.as_py())
                total[trigrams] += number
        for lang, total in counts.items():
            used = np.flatnonzero(total)
            vector = profiles.bundle(used, total[used]).astype(np.float64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * DIMENSIONS), pa.array(range(DIMENSIONS)), pa.array(vector)], ["lang", "i", "x"])

    sums = (map_batches(samples.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang"), bundled,
                        "lang string, i long, x double").groupBy("lang", "i").agg(F.sum("x").alias("x"))
            .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("i", "x"))).alias("v")))
    return {r["lang"]: np.array([x["x"] for x in r["v"]], np.float32) for r in sums.orderBy("lang").collect()}


def identified(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, the cosine with the chosen prototype (0 to 1), for every document.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text where no language was learnt.
    """
    names = list(prototypes)
    matrix = np.array([v / max(np.linalg.norm(v), 1e-9) for v in prototypes.values()], np.float32)

    def compared(batches):
        profiles = Profiles()
        for batch in batches:
            found, scores = [], []
            for text, lettered in zip(batch.column(1), batch.column(2).to_pylist()):
                lang, score = UNDETERMINED, 0.0
                if lettered and names:
                    vector = profiles.bundle(*profiles.trigrams(text.as_py()))
                    cosines = matrix @ vector / max(float(np.linalg.norm(vector)), 1e-9)
                    best = int(np.argmax(cosines))
                    lang, score = names[best], min(1.0, max(0.0, float(cosines[best])))
                found.append(lang)
                scores.append(score)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", lettered.alias("lettered")), compared,
                       "doc_id long, lang_pred string, score double")


def held_out(fold: int = 0, folds: int = 5) -> Column:
    """Whether a document belongs to the fold kept for testing, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))
