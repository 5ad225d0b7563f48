"""Vector codes, drawing by a target and toxicity, against plain Python and held-out labels."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from barflow.llm import jobs, language, resampling, toxicity, vector_codes
from barflow.sources.tables import read_table

from tests.conftest import data_dir


def plain_codes(rows, parts=8, entries=16, rounds=6):
    """(vec_id -> code, error), and the codebooks, by comparing every part with every entry."""
    vectors = {i: [math.floor(4096 * x) for x in v] for i, v, _ in rows
               if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    size = max(map(len, vectors.values())) // parts
    cut = {i: [v[p * size:(p + 1) * size] for p in range(parts)] for i, v in vectors.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            members = {}
            for i in cut:
                members.setdefault(nearest(cut[i][p], books[p])[1], []).append(cut[i][p])
            books[p] = [[sum(x) // len(x) for x in zip(*members[k])] if k in members else e for k, e in enumerate(books[p])]
    found = {i: [nearest(cut[i][p], books[p]) for p in range(parts)] for i in cut}
    return {i: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}, books


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_vector_codes_equal_plain_clustering(spark, scale):
    rows = [tuple(r) for r in read_table(spark, data_dir(scale), "embeddings", ["vec_id", "embedding", "label"]).collect()]
    expected, books = plain_codes(rows)
    found = {r.vec_id: r for r in jobs.compress_vectors(spark, data_dir(scale)).collect()}
    assert {i: (r.code, r.error) for i, r in found.items()} == expected
    by_label = Counter()
    for i, _, label in rows:
        by_label[label] += expected[i][1] if i in expected else 0
    assert all(found[i].label_error == by_label[label] for i, _, label in rows if i in expected)
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    assert {r.codebooks_sha256 for r in found.values()} == {hashlib.sha256(text.encode()).hexdigest()}


def test_vector_codes_of_odd_rows(spark):
    rows = [(2, [0.5] * 8, "a", 1), (1, [-0.5] * 8, None, 2), (2, [0.5] * 8, "a", 3), (3, None, "a", 4), (4, [None] * 8, "a", 5),
            (5, [float("nan")] * 8, "b", 6), (6, [1e30] * 8, "b", 7), (7, [], None, 8), (None, [1.0] * 8, "b", 9)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label string, code int")
    found, codebooks = vector_codes.compressed(vector_codes.whole_vectors(table))
    kept = {r.vec_id: r for r in found.collect()}
    assert found.count() == 5 and set(kept) == {1, 2, 6, 7} and codebooks.shape == (8, 4, 1)
    assert all(r.error == 0 for r in kept.values())
    none, codebooks = vector_codes.compressed(vector_codes.whole_vectors(table.where("false")))
    assert none.count() == 0 and codebooks.size == 0


def plain_resampling(docs, benchmark, percent=5, min_words=20):
    def features(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
        return len(words), Counter(zlib.crc32(r.encode()) % 10000 for r in runs)

    found = {i: features(t) for i, t in docs}
    s, t = Counter(), Counter()
    for _, counts in found.values():
        s.update(counts)
    for text in benchmark:
        t.update(features(text)[1])
    total_s, total_t = s.total() + 10000, t.total() + 10000
    gain = [math.floor(1000 * math.log((t[b] + 1) * total_s / ((s[b] + 1) * total_t))) for b in range(10000)]
    rows, fit = {}, []
    for i, (n, counts) in found.items():
        weight = sum(gain[b] * k for b, k in counts.items())
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[i] = [counts.total(), weight, score, None]
        fit += [(-score, i)] * (n >= min_words)
    for rank, (_, i) in enumerate(sorted(fit)[:percent * len(fit) // 100], 1):
        rows[i][3] = rank
    return {i: tuple(r) for i, r in rows.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_resampling_equals_plain_sums(spark, scale):
    docs = [tuple(r) for r in read_table(spark, data_dir(scale), "documents", ["doc_id", "text"]).collect()]
    benchmark = [r.text for r in read_table(spark, data_dir(scale), "benchmark", ["text"]).collect()]
    found = jobs.resample_to_target(spark, data_dir(scale)).collect()
    assert len(found) == len(docs)
    assert {r.doc_id: (r.n_features, r.weight, r.score, r.rank) for r in found} == plain_resampling(docs, benchmark)


def test_resampling_of_odd_rows(spark, odd, empty):
    rows = resampling.resampled(odd, odd.where("doc_id = 7"), percent=50, min_words=5).collect()
    assert len(rows) == odd.count()
    by_id = {r.doc_id: r for r in rows}
    assert by_id[3].n_features == by_id[3].weight == by_id[4].weight == 0
    # Seven rows have five words or more, and two of them repeat an id.
    fit = [r for r in rows if r.n_words >= 5]
    assert sorted(r.rank for r in rows if r.rank) == list(range(1, len(fit) // 2 + 1)) and by_id[7].rank == 1
    assert resampling.resampled(odd, empty).count() == odd.count()
    assert resampling.resampled(empty, odd).count() == 0


def test_bit_planes_add_up_to_plain_sums():
    generator = np.random.default_rng(1)
    gains = generator.integers(-20_000, 20_000, resampling.BUCKETS)
    for size in (0, 1, 100_000):
        buckets = generator.integers(0, 50 if size > 1 else resampling.BUCKETS, size)
        assert resampling.Gains(gains).weight(buckets) == gains[buckets].sum()


def ranked_right(rows):
    """How often a toxic document scores higher than another one (ties count half)."""
    toxic, clean = ([r.score for r in rows if r.toxic == x] for x in (1, 0))
    clean = np.sort(clean)
    below = np.searchsorted(clean, toxic, "left") + np.searchsorted(clean, toxic, "right")
    return below.sum() / (2 * len(toxic) * len(clean))


def test_toxicity_of_held_out_documents(spark):
    labels = read_table(spark, data_dir("sf0.1"), "labels")
    found = jobs.score_toxicity(spark, data_dir("sf0.1"))
    rows = found.join(labels, "doc_id").where("held_out AND toxic IS NOT NULL").collect()
    assert found.count() == 10_000 and found.where("score NOT BETWEEN 0 AND 1 OR predicted != int(score >= 0.5)").count() == 0
    assert ranked_right(rows) > 0.95
    assert np.mean([r.predicted == r.toxic for r in rows]) > 0.97


def test_text_features_find_disguised_and_aimed_abuse():
    # Made-up insults.
    marks = toxicity.WordMarks({"zorb": 100.0, "far": 5.0})
    found = dict(zip(toxicity.FEATURES, toxicity.text_features("You 1d10t! ZORBAK is far from any of this.", marks)))
    assert found["listed"] == found["disguised_abuse"] == found["disguised"] == pytest.approx(1 / 9)
    assert found["leaning"] == pytest.approx(2 / 9)
    assert found["learnt"] == found["capitals"] == found["second_person"] == pytest.approx(1 / 9)
    assert found["near_second_person"] == pytest.approx(2 / 9) and found["exclamations"] == pytest.approx(1 / 9)
    assert toxicity.text_features(None, marks) == toxicity.text_features(" \n", marks) == [0.0] * len(toxicity.FEATURES)


def test_stems_of_toxic_texts_are_learnt(spark):
    # Made-up insults in a made-up language.
    chance = random.Random(4)
    words = ["".join(chance.choices("abcdefgh", k=5)) for _ in range(300)]
    rows = [(" ".join(chance.choices(words, k=30) + (["Zorb" + chance.choice(words)] if i % 8 == 0 else [])), int(i % 8 == 0))
            for i in range(800)]
    learnt = toxicity.learnt_stems(spark.createDataFrame(rows, "text string, toxic int"))
    assert {"zor", "zorb"} <= set(learnt) and min(learnt.values()) > 20 and all(s.startswith("zor") for s in learnt)


def test_toxicity_of_odd_rows(spark, odd, empty):
    labels = spark.createDataFrame([(1, 0, "x"), (1, 1, "x"), (2, None, "x"), (None, 1, "x"), (99, 1, "x")],
                                   "doc_id long, toxic int, text string")
    sample = toxicity.labelled_sample(odd, labels)
    assert [(r.toxic, r.text[:7]) for r in sample.collect()] == [(1, "the cat")]
    untrained = toxicity.scored(odd, toxicity.trained(sample)).collect()
    assert len(untrained) == odd.count() and len({r.score for r in untrained}) == 1
    docs, known = (read_table(spark, data_dir("sf0.01"), n) for n in ("documents", "labels"))
    model = toxicity.trained(toxicity.labelled_sample(docs, known.where(~language.held_out())))
    scores = toxicity.scored(odd, model)
    assert scores.count() == odd.count() and scores.where(F.col("score").isNull() | ~F.col("score").between(0, 1)).count() == 0
    assert toxicity.scored(empty, model).count() == 0
