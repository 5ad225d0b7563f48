"""Jobs: the corpus operators applied to the tables in a folder, with production parameters."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm import (language, mixing, near_duplicates, packing, personal_data, pseudo_likelihood, quality, resampling,
                         secret_scan, sharding, top_k, toxicity, vector_codes)
from barflow.sources.tables import read_table


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure every document and judge it by the quality thresholds."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    return quality.judged(docs).select(
        F.col("document.doc_id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", "base_failed", "kept", "n_stop_words", "n_lines", "broken")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by two bits or fewer."""
    found = near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents into 24 shards of nearly equal bytes."""
    placed = sharding.sharded_documents(read_table(spark, data_dir, "documents"), shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 1024 tokens."""
    return packing.packed_documents(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches, by integer inner product, of every fiftieth embedding among all others."""
    vectors = top_k.scaled_vectors(read_table(spark, data_dir, "embeddings"), scale=256)
    return top_k.top_k(vectors, F.col("vec_id") % 50 == 0, k=5)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language from profiles learnt on four fifths of the labelled documents."""
    docs = read_table(spark, data_dir, "documents")
    prototypes = language.language_prototypes(docs.where(~language.held_out()))
    return language.identified(docs, prototypes).select("doc_id", language.held_out().alias("held_out"),
                                                        "lang_pred", "score")


def score_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by the masked pseudo-likelihood of its words."""
    return pseudo_likelihood.pseudo_likelihoods(read_table(spark, data_dir, "documents", ["doc_id", "text"]))


def _number_of(value: int | str, kind: str) -> Column:
    """How many base spans are of one kind."""
    return F.size(F.filter("base", lambda span: span["kind"] == value)).cast("long").alias(f"n_{kind}")


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passwords, keys and other random strings in every document."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    found = secret_scan.secret_spans(docs, secret_scan.log_odds_table(secret_scan.labelled_strings(docs)))
    counts = [_number_of(kind, kind) for kind in ("assign", "access", "hex")]
    return found.select(F.col("document.doc_id").alias("doc_id"), *counts,
                        F.sha2(secret_scan.written(F.col("base")), 256).alias("base_sha256"),
                        secret_scan.written(F.concat("base", "added")).alias("spans"))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find emails, IP addresses, card and phone numbers in every document."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    found = personal_data.personal_data(docs, personal_data.trained_field(docs))
    names = F.array(*[F.lit(k) for k in personal_data.KINDS])

    def written(spans):
        return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
            ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    counts = [_number_of(i, kind) for i, kind in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(written(F.col("base")), 256).alias("base_sha256"),
                        written(F.concat("base", "added")).alias("spans"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weigh and sample all documents so that sources, languages and topics meet their targets."""
    return mixing.source_mix(read_table(spark, data_dir, "documents")).select(
        "document.doc_id", "source", "lang", "topic", "tokens", "weight", "probability", "selected",
        "shortfall")


def compress_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress every embedding to eight codebook indexes and report what that loses, per vector and per label."""
    vectors = vector_codes.whole_vectors(read_table(spark, data_dir, "embeddings"), scale=4096)
    rows, codebooks = vector_codes.compressed(vectors)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return rows.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
                       F.lit(digest).alias("codebooks_sha256"))


def resample_to_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weigh every document by its likeness to the benchmark texts and draw a twentieth of them by weight."""
    found = resampling.resampled(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"),
                                 percent=5, min_words=20, seed=42)
    return found.select("doc_id", "n_features", "weight", "score", "rank")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model learnt on four fifths of the labelled documents."""
    docs, labels = read_table(spark, data_dir, "documents", ["doc_id", "text"]), read_table(spark, data_dir, "labels")
    model = toxicity.trained(toxicity.labelled_sample(docs, labels.where(~language.held_out())))
    return toxicity.scored(docs, model).select("doc_id", language.held_out().alias("held_out"), "score",
                                               (F.col("score") >= 0.5).cast("int").alias("predicted"))
