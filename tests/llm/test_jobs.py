"""The columns that the corpus jobs return, against plain Python on small tables."""

import hashlib
import re
import zlib

import pytest
import xxhash

from barflow.llm import jobs, personal_data
from barflow.sources.tables import read_table

from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in read_table(spark, folder, "documents", ["doc_id", "text"]).collect()}


def digest(spans, kinds):
    text = ",".join(f"{kinds[k]}:{start}:{end}" for start, k, end in sorted(spans))
    return hashlib.sha256(text.encode()).hexdigest(), text


def plain_secrets(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(
        r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", text) if len(m[1]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    return found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]


@pytest.mark.parametrize("job, plain, kinds", [
    (jobs.find_secrets, plain_secrets, ("assign", "access", "hex")),
    (jobs.find_personal_data, personal_data.base_spans, ("email", "ip", "card", "phone"))])
def test_spans_are_counted_and_written_in_order(spark, folder, texts, job, plain, kinds):
    rows = job(spark, folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = plain(texts[row.doc_id])
        sha, text = digest(spans, kinds)
        assert row.base_sha256 == sha and set(filter(None, text.split(","))) <= set(row.spans.split(","))
        assert [row[f"n_{kind}"] for kind in kinds] == [sum(s[1] == k for s in spans) for k in range(len(kinds))]


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    runs = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return f"{sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)):016x}"


def test_fingerprints_are_written_in_hexadecimal(spark, folder, texts):
    rows = jobs.near_duplicate_documents(spark, folder).collect()
    assert len(rows) == len(texts)
    short = [r for r in rows if len(texts[r.doc_id]) < 3000]
    assert short and all(r.fingerprint == plain_fingerprint(texts[r.doc_id]) for r in short)


def test_shards_carry_sizes_and_checksums(spark, folder, texts):
    rows = jobs.shard_documents(spark, folder).collect()
    assert {(r.doc_id, r["size"], r.text_crc32, r.law, r.grown_shard) for r in rows} == {
        (i, len(t.encode()) + 8, zlib.crc32(t.encode()), "bytes", None) for i, t in texts.items()}
    assert {r.shard for r in rows} == set(range(24))


def test_held_out_documents_follow_from_their_ids(spark, folder, texts):
    for job in (jobs.identify_languages, jobs.score_toxicity):
        found = {r.doc_id: r.held_out for r in job(spark, folder).collect()}
        assert found == {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in texts}
