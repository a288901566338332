"""The digests that queries return, against plain versions over a small folder.

All texts, web pages and credentials here are made up for these tests.
"""

import base64
import re
from hashlib import sha1, sha256
from zlib import crc32

import pytest

from starloom.llm import queries
from tests.llm import test_decontamination, test_simhash, test_substring_dedup, test_suffix_dedup

SHARED = " ".join(f"Shared{i}é" for i in range(30))
DOCUMENTS = [
    (9, None), (2, ""), (3, " \n "), (5, f"start {SHARED} end"), (4, f"before {SHARED}\tafter {SHARED}"), (7, f"start {SHARED} END"),
    (11, "the quick brown fox jumps over the lazy dog and then, it sleeps"), (12, "password = hunter22; token: abc; key AKIA" + "Q7" * 10 + " 😀 " + "0a" * 14),
    (13, 'api_key="' + "f0" * 13 + '" Secret:x.y-z/1'), (20, "word " * 3000), (21, "one two"), (22, "ONE two"),
]
BENCHMARK = [("b1", "Quick brown fox jumps over the lazy dog and then it"), ("a2", "one TWO"), ("c3", None), ("d4", "fox over"), ("e5", "word " * 10)]
PAGES = [(3, "<p>é</p>"), (1, "<p>é</p>"), (2, None), (4, ""), (5, "WARC/1.1\r\n\r\n" * 3), (6, "x" * 200_000)]


@pytest.fixture(scope="module")
def folder(spark, documents, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    documents(DOCUMENTS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(BENCHMARK, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(i, f"http://example.org/{i}", h) for i, h in PAGES], "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    return path


def digest(data):
    return sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def first(rows, n):
    return sorted(tuple(r)[:n] for r in rows.collect())


def test_repeated_passages(spark, folder):
    wanted = [(*r[:3], digest(r[3])) for r in test_substring_dedup.expected(DOCUMENTS, 13)]
    assert first(queries.repeated_passages(spark, folder), 4) == sorted(wanted) and any(r[2] for r in wanted)


def test_repeated_bytes(spark, folder):
    wanted = [(*r[:4], digest(r[4])) for r in test_suffix_dedup.expected(DOCUMENTS, 100)]
    assert first(queries.repeated_bytes(spark, folder), 5) == sorted(wanted) and any(r[2] for r in wanted)


def test_archived_pages(spark, folder):
    payloads, wanted = {}, []
    for i, html in sorted(PAGES):
        data = (html or "").encode()
        response = payloads.setdefault(data, i)
        kind = ("response", None) if response == i else ("revisit", response)
        wanted.append((i, len(data), base64.b32encode(sha1(data).digest()).decode(), *kind))
    assert first(queries.archived_pages(spark, folder), 5) == wanted


def test_document_fingerprints(spark, folder):
    order, wanted = sorted(DOCUMENTS, reverse=True), []
    for n, (i, text) in enumerate(order):
        text, following = text or "", order[(n + 1) % len(order)][1] or ""
        half = len(text) // 2
        wanted.append((i, len(text), digest(text[: len(text) - half] + following[:half])))
    got = queries.document_fingerprints(spark, folder)
    assert first(got, 3) == sorted(wanted)
    prints = {r.doc_id: r for r in got.collect()}
    assert prints[9].fingerprint == prints[2].fingerprint == prints[3].fingerprint == ""
    assert all(re.fullmatch("([0-9a-f]{16})*", r.fingerprint) and 0 <= r.near_edited <= 1 for r in prints.values())


def test_document_secrets(spark, folder):
    patterns = [
        r"""(?i:(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""", "(AKIA[A-Z0-9]+)", "([0-9a-f]+)",
    ]
    wanted = []
    for i, text in DOCUMENTS:
        found = [[m for m in re.finditer(p, text or "") if len(m[1]) >= least] for p, least in zip(patterns, (6, 20, 24), strict=True)]
        spans = sorted((m.start(), k, m.end()) for k, ms in enumerate(found) for m in ms)
        wanted.append((i, *map(len, found), digest(",".join(f"{queries.BASE_KINDS[k]}:{a}:{b}" for a, k, b in spans))))
    assert first(queries.document_secrets(spark, folder), 5) == sorted(wanted) and all(sum(r[n] for r in wanted) for n in (1, 2, 3))


def test_document_shards(spark, folder):
    got = queries.document_shards(spark, folder).collect()
    data = {i: (t or "").encode() for i, t in DOCUMENTS}
    assert sorted((r.doc_id, r["size"], r.text_crc32) for r in got) == sorted((i, len(d) + 1, crc32(d)) for i, d in data.items())
    for shard in {r.shard for r in got}:
        assert 0 <= shard < 16 and sorted(r.slot for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))


def test_simhash_groups(spark, folder):
    prints = {i: test_simhash.plain_fingerprint(t) for i, t in DOCUMENTS}
    pairs = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    groups = test_simhash.roots(prints, pairs)
    assert first(queries.simhash_groups(spark, folder), 3) == sorted((i, f"{p:016x}", groups[i]) for i, p in prints.items())


def test_benchmark_passages(spark, folder):
    wanted = [(i, n, hit, len(items), digest(",".join(items)), hit > 0) for i, n, hit, items in test_decontamination.expected(DOCUMENTS, BENCHMARK, 10)]
    assert first(queries.benchmark_passages(spark, folder), 6) == sorted(wanted) and any(r[5] for r in wanted)
