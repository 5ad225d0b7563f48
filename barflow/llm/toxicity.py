"""Toxicity: gradient-boosted trees over a few dense features of a text, with isotonic calibration.

The features are how densely a text uses abusive words, how often they stand
near a second-person word, and its rates of capitals, punctuation and disguised
spellings.  The lexicon is a short list of insults and the word beginnings that
labelled toxic texts use far more than others.  Lexicon, trees and calibration
learn from three separate parts of the labelled documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.common import checkpointed, map_batches

# Common insults in English, German, French and Spanish.
INSULTS = frozenset("""
    asshole bastard bitch clown cretin disgusting dumbass fool idiot imbecile loser moron pathetic scum scumbag stupid
    trash vermin worthless arschloch abschaum dummkopf idioten versager wichser abruti connard imbécile ordure salaud
    basura cabrón estúpido gilipollas idiota imbécil
""".split())
SECOND_PERSON = frozenset("""
    you your yours yourself u ur du dich dir dein deine deiner deinem deinen ihr euch euer tu toi te ton ta tes vous votre
    vos tú ti usted ustedes vosotros
""".split())
# Digits and signs that stand for letters in disguised spellings.
DISGUISES = str.maketrans("013457@$", "oieastas", "*._-+")
EDGES = "".join(map(chr, range(33, 48))) + ":;<=>?@[\\]^_`{|}~¿¡«»„“”’"

# Most labelled documents that the three parts together learn from.
LABELLED_SAMPLE = 20_000
STEM_LENGTHS = range(3, 7)
# How many words away a second-person word still counts as near.
REACH = 3
# A task adds up stems until there are so many, then passes them on.
STEMS_HELD = 500_000
MEMO_WORDS = 500_000

# How many times more often toxic texts hold a stem: at least so often for the lexicon, and for its plainly abusive part.
LEANING_RATIO, ABUSIVE_RATIO = 5.0, 20.0

LISTED, LEARNT, LEANING, SECOND, CAPITAL, DISGUISED = 1, 2, 4, 8, 16, 32
FEATURES = ("log_words", "listed", "learnt", "leaning", "disguised_abuse", "log_abuse", "log_leaning", "near_second_person",
            "second_person", "capitals", "exclamations", "punctuation", "disguised")


def stems(word: str) -> list[str]:
    """A word's beginnings of three to six letters; a shorter word is its own."""
    return [word[:n] for n in STEM_LENGTHS if n <= len(word)] or [word]


class WordMarks(dict):
    """What each word says for itself, as a set of bits, worked out once per distinct word."""

    def __init__(self, learnt: dict[str, float]):
        super().__init__()
        self.learnt = learnt

    def abusive(self, word: str) -> int:
        ratio = max(self.learnt.get(s, 0.0) for s in stems(word))
        return LISTED * (word in INSULTS) + LEARNT * (ratio >= ABUSIVE_RATIO) + LEANING * (ratio >= LEANING_RATIO)

    def __missing__(self, token: str) -> int:
        bare = token.strip(EDGES)
        word = bare.lower()
        marks = self.abusive(word) + SECOND * (word in SECOND_PERSON) + CAPITAL * (len(bare) > 2 and bare.isupper())
        plain = word.translate(DISGUISES)
        if plain != word and plain.isalpha() and any(c.isalpha() for c in word):
            marks |= DISGUISED | self.abusive(plain)
        if len(self) >= MEMO_WORDS:
            self.clear()
        self[token] = marks
        return marks


def text_features(text: str | None, marks: WordMarks) -> list[float]:
    """The values of FEATURES for one text; rates are per word, and all are 0 for a text without words."""
    tokens = (text or "").split()
    if not tokens:
        return [0.0] * len(FEATURES)
    found = np.fromiter(map(marks.__getitem__, tokens), np.int64, len(tokens))
    abuse, second = found & (LISTED | LEARNT) > 0, found & SECOND > 0
    seen = np.concatenate([[0], np.cumsum(second)])
    at = np.flatnonzero(abuse)
    near = seen[np.minimum(at + REACH + 1, len(tokens))] > seen[np.maximum(at - REACH, 0)]
    leaning = np.count_nonzero(found & LEANING)
    counts = [np.count_nonzero(found & LISTED), np.count_nonzero(found & LEARNT), leaning,
              np.count_nonzero(abuse & (found & DISGUISED > 0))]
    rates = [near.sum(), second.sum(), np.count_nonzero(found & CAPITAL), text.count("!") + text.count("?"),
             len(re.findall(r"[^\w\s]", text)), np.count_nonzero(found & DISGUISED)]
    n = len(tokens)
    return [math.log1p(n), *[c / n for c in counts], math.log1p(len(at)), math.log1p(leaning), *[float(r) / n for r in rates]]


def learnt_stems(samples: DataFrame, least_gain: float = 20.0) -> dict[str, float]:
    """Word beginnings that toxic texts hold more often than others, and how many times more often.

    ``samples`` has ``text`` and ``toxic`` (0 or 1).  A stem counts once per text.
    It is taken if that ratio, smoothed by half a text, is LEANING_RATIO or more
    and its log-likelihood ratio at least ``least_gain``, which chance hardly reaches.
    """
    def counted(batches):
        def passed_on(counts):
            return pa.RecordBatch.from_arrays(
                [pa.array(list(counts), pa.string()), pa.array([c.real for c in counts.values()], pa.float64()),
                 pa.array([c.imag for c in counts.values()], pa.float64())], ["stem", "toxic", "clean"])

        # Texts with label 1 are counted in the real part, the others in the imaginary one.
        counts = Counter()
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = {w.strip(EDGES).lower() for w in set((text or "").split())}
                for stem in {s for w in words if w for s in stems(w)}:
                    counts[stem] += 1 if toxic else 1j
                if len(counts) >= STEMS_HELD:
                    yield passed_on(counts)
                    counts.clear()
        yield passed_on(counts)

    totals = dict(samples.groupBy("toxic").count().collect())
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return {}
    sums = (map_batches(samples.select("text", "toxic"), counted, "stem string, toxic double, clean double")
            .groupBy("stem").agg(F.sum("toxic").alias("t"), F.sum("clean").alias("c")))
    both = F.col("t") + F.col("c")
    share = toxic / (toxic + clean)
    gain = 2 * (F.col("t") * F.log(F.col("t") / (both * share))
                + F.when(F.col("c") > 0, F.col("c") * F.log(F.col("c") / (both * (1 - share)))).otherwise(0.0))
    ratio = F.col("t") * clean / (toxic * (F.col("c") + 0.5))
    telling = sums.where(F.col("t") > 0).where((ratio >= LEANING_RATIO) & (gain >= least_gain))
    return dict(telling.select("stem", ratio).collect())


def described(docs: DataFrame, learnt: dict[str, float], carried: list[str]) -> DataFrame:
    """The carried columns and ``features`` of every document."""
    def measured(batches):
        marks = WordMarks(learnt)
        for batch in batches:
            found = [text_features(text.as_py(), marks) for text in batch.column(len(carried))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.list_(pa.float64()))],
                                             [*carried, "features"])

    rows = docs.select(*carried, "text")
    kinds = ", ".join(f"{name} {rows.schema[name].dataType.simpleString()}" for name in carried)
    return map_batches(rows, measured, f"{kinds}, features array<double>")


@dataclass
class ToxicityModel:
    """The learnt lexicon, the trees, and the map from their output to a probability.

    Without trees, which need labels of both kinds, every text gets ``share``.
    """

    learnt: dict[str, float]
    share: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def _with_tree_output(rows: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    found = trees.transform(rows.withColumn("vector", array_to_vector("features")))
    return found.withColumn("output", vector_to_array("probability")[1])


def labelled_sample(docs: DataFrame, labels: DataFrame, size: int = LABELLED_SAMPLE) -> DataFrame:
    """``text``, ``toxic`` and ``part`` (0 to 3) of at most ``size`` labelled documents, those with the smallest hashed ids.

    An id with several labels is toxic if one of them says so.
    """
    known = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(F.col("doc_id").alias("_id"))
             .agg(F.max(F.col("toxic").cast("int")).alias("toxic")))
    chosen = known.orderBy(F.xxhash64("_id"), "_id").limit(size)
    # At most ``size`` pairs of numbers, so that no text is shuffled to meet its label.
    return docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select(
        "text", "toxic", F.pmod(F.xxhash64("_id", F.lit(1)), F.lit(4)).alias("part"))


def trained(samples: DataFrame) -> ToxicityModel:
    """Learn from ``text``, ``toxic`` and ``part``: the lexicon from parts 0 and 1, the trees from 2, the calibration from 3."""
    samples = checkpointed(samples)
    learnt = learnt_stems(samples.where("part < 2"))
    rows = checkpointed(described(samples.where("part >= 2"), learnt, ["toxic", "part"]).coalesce(8))
    counts = {(part, toxic): n for part, toxic, n in rows.groupBy("part", "toxic").count().collect()}
    share = sum(n for (_, toxic), n in counts.items() if toxic) / max(sum(counts.values()), 1)
    if not all(counts.get((part, toxic)) for part in (2, 3) for toxic in (0, 1)):
        return ToxicityModel(learnt, share)
    learner = GBTClassifier(featuresCol="vector", labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.3, seed=5)
    trees = learner.fit(rows.where("part = 2").select("toxic", array_to_vector("features").alias("vector")))
    checked = _with_tree_output(rows.where("part = 3"), trees).select(F.col("toxic").cast("double").alias("toxic"), "output")
    calibration = IsotonicRegression(featuresCol="output", labelCol="toxic", predictionCol="score").fit(checked)
    return ToxicityModel(learnt, share, trees, calibration)


def scored(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score``, the probability (0 to 1) that a document is toxic, for every document.

    Null texts count as empty; an empty text is scored like any other.
    """
    rows = described(docs, model.learnt, ["doc_id"])
    if model.trees is None:
        return rows.select("doc_id", F.lit(model.share).alias("score"))
    found = model.calibration.transform(_with_tree_output(rows, model.trees))
    return found.select("doc_id", F.least(F.lit(1.0), F.greatest(F.lit(0.0), "score")).alias("score"))
