import os
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from starloom.llm.queries import token_files
from starloom.llm.token_files import SLOT, PerfectHash, TokenReader, read_token_files, write_token_files

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_file = pytest.mark.skipif(not os.path.exists(FILE), reason="TOKENIZER_DIR names no folder with byte_bpe_50k.json")


@pytest.mark.parametrize("n", [1, 2, 1000, 70_000])
def test_perfect_hash_has_one_slot_for_each_key(n):
    rng = np.random.default_rng(n)
    key, copy = rng.integers(0, 2**64, n, np.uint64), rng.integers(0, 3, n)
    key[n // 2 :] = key[: n - n // 2]  # equal hashes of different keys
    copy[n // 2 :] = copy[: n - n // 2] + 5
    slots = np.zeros(n, SLOT)
    slots["offset"] = np.arange(n)
    index = PerfectHash(PerfectHash.build(key, copy, slots, 2))
    held, found = index.find(key, copy)
    assert held.all() and (found["offset"] == np.arange(n)).all() and len(index.slots) == n
    assert index.find(rng.integers(0, 2**64, 1000, np.uint64), np.zeros(1000, np.int64))[0].sum() == 0


@needs_file
def test_documents_come_back_by_key(spark, documents, tmp_path):
    library = Tokenizer.from_file(FILE)
    rows = [(i * 7 % 301 - 20, f"text number {i} " * (i % 40)) for i in range(301)]
    rows += [(None, None), (None, "no id"), (5, ""), (1000, "Été 東京\x02\x00 <|endoftext|> " * 9000)] + [(77, f"copy {i % 3}") for i in range(200)]
    folder = str(tmp_path / "tokens")
    write_token_files(documents(rows).repartition(5), FILE, folder, shard_tokens=2000, bucket_keys=60)
    got = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
    wanted = {}
    for i, t in rows:
        wanted.setdefault(i, []).append([*library.encode(t or "", add_special_tokens=False).ids, 2])
    start, reader = 0, TokenReader(folder)
    for r in got:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == start and r.n_tokens == len(ids)
        assert reader.get(r.id, r.nth).tolist() == ids
        wanted[r.id].remove(ids)
        start += len(ids)
    assert not any(wanted.values())
    order = [(r.id is not None, r.id or 0, r.nth) for r in got]
    assert order == sorted(order) and len(set(order)) == len(rows)
    assert len(os.listdir(f"{folder}/ids")) > 5 and len(os.listdir(f"{folder}/index/buckets=9")) > 5
    assert reader.get(5000) is None and reader.get(77, 200) is None
    some = spark.createDataFrame([(77, 199), (77, 199), (9999, 0), (None, 1)], "id long, nth long")
    assert sorted(((r.id, r.nth) for r in read_token_files(spark, folder, some).collect()), key=repr) == [(77, 199), (None, 1)]


@needs_file
def test_ids_stay_compressed_until_they_are_in_order(spark, documents, tmp_path, monkeypatch):
    monkeypatch.setattr("starloom.llm.token_files.new_work_folder", lambda *_: str(tmp_path / "work"))
    write_token_files(documents([(i, f"text number {i} " * 200) for i in range(50)]), FILE, str(tmp_path / "tokens"))
    packed, plain = spark.read.parquet(str(tmp_path / "work/tokens")).selectExpr("sum(length(ids))", "sum(2 * n_tokens)").first()
    assert packed < plain / 2


@needs_file
def test_empty_table(spark, documents, tmp_path):
    write_token_files(documents([]), FILE, str(tmp_path / "tokens"))
    assert read_token_files(spark, str(tmp_path / "tokens")).collect() == []
    assert TokenReader(str(tmp_path / "tokens")).get(1) is None


@needs_file
def test_query_digests_the_ids(spark, documents, tmp_path):
    library, start, wanted = Tokenizer.from_file(FILE), 0, set()
    rows = [(3, "c d"), (1, "a b c"), (2, None)]
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    for i, t in sorted(rows):
        ids = [*library.encode(t or "", add_special_tokens=False).ids, 2]
        wanted.add((i, start, len(ids), crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert {tuple(r) for r in token_files(spark, str(tmp_path)).collect()} == wanted
