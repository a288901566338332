import os
import random
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from starloom.llm import packing
from starloom.llm.packing import Tokenize, pack_documents, pack_lengths
from starloom.llm.queries import packed_documents

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_file = pytest.mark.skipif(not os.path.exists(FILE), reason="TOKENIZER_DIR names no folder with byte_bpe_50k.json")


def test_patterns_use_every_length_once():
    rng = random.Random(1)
    histogram = {n: rng.randint(1, 50) for n in rng.sample(range(1, 2049), 700)}
    placed = defaultdict(int)
    patterns = pack_lengths(histogram, 2048)
    for pattern, count in patterns:
        assert sum(pattern) <= 2048
        for n in pattern:
            placed[n] += count
    tokens = sum(n * c for n, c in histogram.items())
    assert placed == histogram and sum(c for _, c in patterns) * 2048 < 1.02 * tokens + 2048


@needs_file
def test_ids_are_those_of_the_tokenizers_library():
    rng, own, other = random.Random(6), Tokenize(FILE), Tokenizer.from_file(FILE)
    parts = ["a", "Été", " ", "  ", "\n", "\t", "don't", "<|endoftext|>", "12", "東京", "!?", " ", "é", "😀"]
    for _ in range(400):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 12)))
        assert own(text) == other.encode(text, add_special_tokens=False).ids


@needs_file
@pytest.mark.parametrize("group", [packing.PIECES_PER_GROUP, 5])
def test_every_token_has_one_place(documents, monkeypatch, group):
    monkeypatch.setattr(packing, "PIECES_PER_GROUP", group)
    rng, tokenize = random.Random(9), Tokenize(FILE)
    rows = [(i, "word " * rng.randint(0, 300)) for i in range(80)] + [(None, None), (None, None), (7, ""), (7, ""), (90, "long text " * 4000)]
    got = pack_documents(documents(rows), FILE, capacity=256).collect()
    sequences = defaultdict(list)
    for r in got:
        assert r.ids_crc32 == crc32(np.array(r.ids, "<u4").tobytes()) and len(r.ids) == r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    wanted = [(i, s, tuple(ids[s : s + 256]), len(ids)) for i, t in rows for ids in [[*tokenize(t or ""), 1]] for s in range(0, len(ids), 256)]
    assert sorted(((r.id, r.start, tuple(r.ids), r.doc_tokens) for r in got), key=repr) == sorted(wanted, key=repr)
    assert pack_documents(documents([]), FILE).collect() == []


@needs_file
def test_query_digests_the_packed_ids(spark, documents, tmp_path):
    rows, tokenize = [(1, "a b c"), (2, None), (3, "long text " * 1500)], Tokenize(FILE)
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    wanted = [(i, s, crc32(np.array(ids[s : s + 2048], "<u4").tobytes())) for i, t in rows for ids in [[*tokenize(t or ""), 1]] for s in range(0, len(ids), 2048)]
    assert sorted((r.doc_id, r.start, r.ids_crc32) for r in packed_documents(spark, str(tmp_path)).collect()) == wanted
