"""Operators on whole tables, against brute force and by their own laws."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from barflow.llm import mixing, near_duplicates, packing, sharding, top_k
from barflow.sources.tables import read_table

from tests.conftest import data_dir


def plain_components(prints, max_bits):
    """The smallest id reachable, by comparing every pair."""
    group = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints:
            for j, b in prints:
                if ((a ^ b) & (2 ** 64 - 1)).bit_count() <= max_bits and group[i] != group[j]:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    return group


@pytest.mark.parametrize("max_bits, crowd", [(2, 16), (2, 6), (2, 1), (1, 16), (1, 6), (1, 1)])
def test_near_duplicate_groups_equal_brute_force(spark, monkeypatch, max_bits, crowd):
    generator = random.Random(max_bits)
    centres = [generator.getrandbits(64) for _ in range(12)]
    values = [c ^ sum(1 << b for b in generator.sample(range(64), generator.randrange(5))) for c in centres for _ in range(15)]
    prints = [(i, v - (1 << 64) if v >> 63 else v) for i, v in enumerate(values + values[:3] + [0])]
    rows = spark.createDataFrame(prints, "doc_id long, fingerprint long")
    monkeypatch.setattr(near_duplicates, "fingerprints", lambda docs, shingle: docs)
    monkeypatch.setattr(near_duplicates, "CROWD", crowd)
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(rows, 3, max_bits).collect()}
    assert found == plain_components(prints, max_bits)


@pytest.mark.parametrize("max_bits", [1, 2])
def test_a_key_shared_by_chance_is_lengthened(spark, monkeypatch, max_bits):
    """In a large corpus many unrelated fingerprints share a key; none of them needs the listing of neighbours."""
    generator = random.Random(7)
    ring = near_duplicates.Ring(max_bits)
    free = 64 - ring.length(0, ring.longest(0))
    values = [(0b1011 << 60) | generator.getrandbits(free) for _ in range(200)]
    values += [v ^ (1 << generator.randrange(free)) ^ (1 << generator.randrange(free)) for v in values[:100]]
    prints = [(i, v - (1 << 64)) for i, v in enumerate(values)]
    dense = []
    listed = near_duplicates._links_in_crowded_keys

    def counted(rows, bits):
        dense.append(rows.count())
        return listed(rows, bits)

    monkeypatch.setattr(near_duplicates, "fingerprints", lambda docs, shingle: docs)
    monkeypatch.setattr(near_duplicates, "_links_in_crowded_keys", counted)
    rows = spark.createDataFrame(prints, "doc_id long, fingerprint long")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(rows, 3, max_bits).collect()}
    assert found == plain_components(prints, max_bits) and dense == [0]
    assert len(set(found.values())) < len(found)


def test_near_duplicates_of_odd_rows(odd, empty):
    found = near_duplicates.near_duplicate_groups(odd)
    groups = {r.doc_id: r.component_id for r in found.collect()}
    assert found.count() == odd.count()
    assert groups[2] == 1 and groups[4] == groups[5] == 3 and groups[None] is None and groups[7] == 7
    kept = near_duplicates.without_near_duplicates(odd)
    assert kept.columns == odd.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3, 6, 7, 8]
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_shards_are_even_and_gapless(spark, odd, empty):
    docs = read_table(spark, data_dir("sf0.1"), "documents").select("doc_id", "text")
    copies = spark.range(5000).select((F.col("id") + 1_000_000).alias("doc_id"), F.lit("one text " * 100).alias("text"))
    both = docs.union(copies)
    rows = sharding.sharded_documents(both, 7).toPandas()
    assert len(rows) == both.count() and rows["doc_id"].is_unique
    sizes = rows.groupby("shard")["size"].sum()
    assert len(sizes) == 7 and sizes.max() - sizes.min() <= 0.01 * sizes.mean() + 2 * rows["size"].max()
    for _, shard in rows.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    found = sharding.sharded_documents(odd, 3).collect()
    assert len(found) == odd.count() and {r["size"] for r in found if r.doc_id == 3} == {8}
    assert sharding.sharded_documents(empty, 3).count() == 0


def test_packing_gives_back_every_document(spark, odd, empty):
    docs = read_table(spark, data_dir("sf0.01"), "documents").select("doc_id", "text").union(
        spark.createDataFrame([(10_000, "a  b\n\n c   d' <|endoftext|> it's  "), (10_001, " lead"), (10_002, None), (10_003, "<|endoftext|><|endoftext|>x <|endoftext|"), (10_004, "hello <|endoftext|> world")],
                              "doc_id long, text string"))
    pieces = packing.packed_documents(docs).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    by_document = dict(list(pieces.groupby("doc_id")))
    for row in docs.collect():
        ids = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 2], "<u4")
        own = by_document[row.doc_id].sort_values("piece")
        assert own["length"].sum() == len(ids) and (own["length"][1:] == 1024).all()
        for p in own.itertuples():
            assert zlib.crc32(ids[p.start:p.start + p.length].tobytes()) == p.ids_crc32
    ordered = pieces.sort_values(["sequence_id", "offset"])
    filled = ordered.groupby("sequence_id")["length"]
    assert (ordered["offset"] == filled.cumsum() - ordered["length"]).all() and filled.sum().max() <= 1024
    assert pieces["sequence_id"].nunique() <= 1.02 * pieces["length"].sum() / 1024 + 1
    # The long text has 13 words 400 times, a last space and the end mark: six pieces.
    assert packing.packed_documents(odd).count() == odd.count() + 5
    assert packing.packed_documents(empty).count() == 0


def test_a_plan_uses_every_piece_once():
    generator = random.Random(2)
    counts = Counter(generator.randrange(1, 101) for _ in range(3000))
    plan = packing.packing_plan(counts, 100)
    used = Counter()
    for pattern, times in plan:
        assert sum(pattern) <= 100 and times > 0
        for length in pattern:
            used[length] += times
    assert used == counts


def test_best_matches_equal_brute_force(spark):
    generator = np.random.default_rng(4)
    vectors = [(i, generator.integers(-50, 50, 12).tolist()) for i in range(300)]
    vectors += [(i, vectors[i - 300][1]) for i in range(300, 320)] + [(5, vectors[5][1]), (400, None), (401, [None, 1]), (402, [])]
    rows = spark.createDataFrame(vectors, "vec_id long, vector array<long>")
    found = top_k.top_k(rows, F.col("vec_id") % 50 == 0, 5).orderBy("query_id", "rank").collect()
    valid = {i: np.array(v + [0] * (12 - len(v))) for i, v in vectors if v is not None and None not in v}
    for query in (i for i in valid if i % 50 == 0):
        best = sorted((-int(valid[query] @ v), i) for i, v in valid.items() if i != query)[:5]
        assert [(-r.score, r.vec_id) for r in found if r.query_id == query] == best
    assert top_k.top_k(rows.where("false"), F.lit(True)).count() == 0
    few = top_k.top_k(rows.where("vec_id < 2"), F.col("vec_id") == 0, 5).collect()
    assert [(r.query_id, r.vec_id) for r in few] == [(0, 1)]


def test_bounds_settle_every_query_before_scores_are_worked_out():
    generator = np.random.default_rng(9)
    block = np.floor(256 * generator.normal(0, 0.125, (3000, 64))).astype(np.int64)
    queries = block[:40]
    for query, left in zip(queries, top_k.possible_candidates(queries, block, 6)):
        best = np.argsort(-(block @ query), kind="stable")[:6]
        assert set(best) <= set(left) and len(left) <= 6 * top_k.LEFT_PER_RESULT


def test_scaling_rounds_down_and_leaves_out_broken_vectors(spark):
    rows = [(1, [0.5, -0.001]), (2, [float("nan"), 0.0]), (3, [float("inf"), 0.0]), (4, None), (5, [None, 0.0]), (6, [])]
    found = top_k.scaled_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), 256).collect()
    assert {r.vec_id: r.vector for r in found} == {1: [128, -1], 6: []}


def marginal(cells, margin, column="weight"):
    """The share of each value in the weighted tokens."""
    weighted = cells["tokens"] * cells[column]
    return (weighted.groupby(cells[margin]).sum() / weighted.sum()).to_dict()


def targets(cells, margin, power):
    shares = cells.groupby(margin)["tokens"].sum() ** power
    return (shares / shares.sum()).to_dict()


def test_raked_weights_meet_every_marginal(spark, odd, empty):
    def cells(tokens):
        return spark.createDataFrame([(f"s{i // 2}", f"l{i % 2}", "t", t, 1.0) for i, t in enumerate(tokens)],
                                     "source string, lang string, topic string, tokens double, weight double")

    mix = mixing.Mix(source=0.0, lang=0.5, topic=1.0)
    found = mixing.rake(cells([10., 40., 20., 30.]), mix, 100.0).toPandas()
    for margin in mixing.MARGINS:
        assert marginal(found, margin) == pytest.approx(targets(found, margin, getattr(mix, margin)), abs=1e-5)
    # A source without a single word in one language, and targets that cannot both be met.
    torn = mixing.rake(cells([10., 0., 10., 1000.]), mixing.Mix(source=0.0, lang=1.0), 1020.0).toPandas()
    assert np.isfinite(torn["weight"]).all() and torn["weight"][torn["tokens"] == 0].tolist() == [1]
    rows = mixing.source_mix(read_table(spark, data_dir("sf0.1"), "documents")).toPandas()
    share = rows["tokens"] * rows["weight"] / (rows["tokens"] * rows["weight"]).sum()
    kept = rows[rows["selected"]]
    expected, drawn = share.groupby(rows["lang"]).sum(), kept.groupby("lang")["tokens"].sum() / kept["tokens"].sum()
    assert (abs(expected - drawn) < 0.03).all()
    assert mixing.source_mix(odd).count() == odd.count()
    assert mixing.mixed_documents(odd).columns == odd.columns and mixing.mixed_documents(empty).count() == 0


def test_a_tiny_source_does_not_thin_out_the_others(spark):
    rows = spark.range(4000).select(
        F.struct(F.col("id").alias("doc_id")).alias("document"), F.concat(F.lit("s"), F.col("id") % 4).alias("source"),
        F.concat(F.lit("l"), F.floor(F.col("id") / 4) % 2).alias("lang"), F.lit("t").alias("topic"), F.lit(100).alias("tokens"))
    tiny = spark.createDataFrame([((9999,), "tiny", "l0", "t", 100)], rows.schema)
    found = mixing.mixed(rows.union(tiny), mixing.Mix(kept=0.6)).toPandas()
    assert found["selected"].mean() == pytest.approx(0.6, abs=0.03)
    assert (found["tokens"] * found["probability"]).sum() == pytest.approx(0.6 * found["tokens"].sum(), rel=1e-3)
    rare = found[found["source"] == "tiny"].iloc[0]
    assert rare["probability"] == 1 and rare["selected"]
    assert rare["shortfall"] == pytest.approx(1 - 1 / (0.6 * rare["weight"]), abs=1e-3)
    assert (found["shortfall"][found["source"] != "tiny"] == 0).all()


def test_stated_shares_are_met_and_impossible_ones_reported(spark):
    # Made-up texts about two topics.
    texts = ["The team won the game, and the players cheered.", "Stir the soup; add salt and butter.", "Nothing of note."]
    docs = spark.createDataFrame(
        [(i, texts[i % 3], ("web", "code", "books", "spam")[i // 3 % 4], ("en", "de")[i // 12 % 2]) for i in range(6000)],
        "doc_id long, text string, source string, lang string")
    topics = {"sport": ["team", "game", "players"], "cooking": ["soup", "butter", "Salt", "game"]}
    mix = mixing.Mix(kept=0.3, shares={"source": {"web": 0.6, "code": 0.2, "spam": 0.0, "missing": 0.1}, "topic": {"sport": 0.5}})
    rows = mixing.described(docs, ["doc_id"], topics)
    report = {(r.margin, r.value): r for r in mixing.target_report(rows, mix).collect()}
    assert {v for m, v in report if m == "topic"} == {"sport", "cooking", "(other)"}
    assert report["source", "web"].target == pytest.approx(0.6) and report["source", "books"].target == pytest.approx(0.1)
    assert (report["source", "missing"].target, report["source", "missing"].drawn) == (pytest.approx(0.1), 0)
    assert report["source", "spam"].drawn == report["source", "spam"].weighted == 0
    # The others take the part of the value that the corpus lacks.
    assert report["source", "web"].weighted == pytest.approx(0.6 / 0.9, abs=1e-3)
    assert report["topic", "sport"].weighted == pytest.approx(0.5, abs=1e-3)
    # All web texts together are a quarter of the corpus, which is more than the budget needs of them.
    found = mixing.source_mix(docs, mix, topics).toPandas()
    assert len(found) == 6000 and not found["selected"][found["source"] == "spam"].any()
    kept = found[found["selected"]]
    assert kept["tokens"].sum() == pytest.approx(0.3 * found["tokens"].sum(), rel=0.05)
    assert kept.groupby("source")["tokens"].sum()["web"] / kept["tokens"].sum() == pytest.approx(0.6 / 0.9, abs=0.03)
    for wrong in ({"source": {"web": 0.7, "code": 0.4}}, {"source": {"web": -0.1}}, {"colour": {}}):
        with pytest.raises(ValueError):
            mixing.Mix(shares=wrong)


def test_documents_meet_many_cells_in_a_shuffle(spark, odd, monkeypatch):
    rows = mixing.source_mix(odd).select("document.doc_id", "probability", "selected")
    monkeypatch.setattr(mixing, "BROADCAST_BYTES", 0)
    shuffled = mixing.source_mix(odd).select("document.doc_id", "probability", "selected")
    assert rows.exceptAll(shuffled).isEmpty() and shuffled.exceptAll(rows).isEmpty()


def test_each_of_many_sources_meets_its_own_target(spark):
    rows = spark.range(9000).select(
        F.struct(F.col("id").alias("doc_id")).alias("document"),
        F.concat(F.lit("host"), F.floor(F.sqrt(F.col("id") * 10))).alias("source"),
        F.concat(F.lit("l"), F.col("id") % 2).alias("lang"), F.lit("t").alias("topic"), F.lit(10).alias("tokens"))
    mix = mixing.Mix(kept=0.2)
    found = mixing.mixed(rows, mix).toPandas()
    assert found["source"].nunique() == rows.select("source").distinct().count() > 250
    assert marginal(found, "source") == pytest.approx(targets(found, "source", mix.source), rel=1e-3)


def test_the_pipeline_takes_odd_and_empty_tables(spark, odd, empty, scratch):
    for name, docs in (("odd", odd), ("empty", empty)):
        docs.write.parquet(f"{scratch}/{name}/documents.parquet")
        packed = corpus_pipeline.run(spark, f"{scratch}/{name}")
        assert {"doc_id", "sequence_id", "offset"} <= set(packed.columns)
