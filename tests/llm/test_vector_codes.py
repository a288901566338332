import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from starloom.llm import vector_codes as module
from starloom.llm.queries import vector_codes
from starloom.llm.vector_codes import codebook_digest, compress_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, row string, position int"


def plain_codes(rows, positions, entries, rounds):
    """Lloyd's rounds over whole lists."""
    whole = [(i, [math.floor(256 * x) for x in v], g) for i, v, g in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    whole.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    width = len(whole[0][1]) // positions
    books = [[v[p * width : (p + 1) * width] for _, v, _ in whole[:entries]] for p in range(positions)]

    def assign():
        out = []
        for _, v, _ in whole:
            far = [[sum((a - b) ** 2 for a, b in zip(v[p * width :], e)) for e in books[p]] for p in range(positions)]
            out.append([(f.index(min(f)), min(f)) for f in far])
        return out

    for _ in range(rounds):
        members = defaultdict(list)
        for (_, v, _), code in zip(whole, assign(), strict=True):
            for p, (e, _) in enumerate(code):
                members[p, e].append(v[p * width : (p + 1) * width])
        for (p, e), parts in members.items():
            books[p][e] = [sum(x) // len(parts) for x in zip(*parts, strict=True)]
    codes = [(i, g, "".join(f"{e:02x}" for e, _ in c), sum(d for _, d in c)) for (i, _, g), c in zip(whole, assign(), strict=True)]
    return codes, books


def vectors(n, width, seed):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 0.3) for _ in range(width)] for _ in range(12)]
    some = [[float(np.float32(x + rng.gauss(0, 0.1))) for x in rng.choice(centres)] for _ in range(n)]
    return [(i, v, rng.choice((None, 1, 2))) for i, v in enumerate(some)]


@pytest.mark.parametrize(("positions", "entries", "rounds"), [(16, 64, 2), (4, 10, 1), (10, 200, 3)])
def test_codes_are_those_of_plain_rounds(spark, monkeypatch, positions, entries, rounds):
    monkeypatch.setattr(module, "OWNER_PARTS", 50)  # several salts
    rows = vectors(250, positions * 2, entries)
    rows += [(900, None, 1), (901, [], 1), (902, [math.nan] * positions * 2, 2), (903, [math.inf] * positions * 2, 2), (904, [None] * positions * 2, 2)]
    rows += [rows[3], rows[3], (None, *rows[4][1:]), (7, *rows[9][1:])] + [(1000 + i, *rows[5][1:]) for i in range(150)]
    codes, books = compress_vectors(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA), keep=("label",), positions=positions, entries=entries, rounds=rounds)
    wanted, plain_books = plain_codes(rows, positions, entries, rounds)
    assert books.tolist() == plain_books
    assert sorted(((r.row.vec_id, r.row.label, r.code, r.error) for r in codes.collect()), key=repr) == sorted(wanted, key=repr)


def test_empty_table_and_wrong_lengths(spark):
    empty, books = compress_vectors(spark.createDataFrame([], SCHEMA))
    assert empty.collect() == [] and books.size == 0
    rows = [(1, [0.5] * 32, 1, "", 1), (2, [0.5] * 16, 1, "", 1), (3, [2.0**21] * 32, 1, "", 1)]
    assert [(r.row.vec_id, r.code, r.error) for r in compress_vectors(spark.createDataFrame(rows, SCHEMA))[0].collect()] == [(1, "00" * 16, 0)]
    with pytest.raises(ValueError):
        compress_vectors(spark.createDataFrame([(1, [0.5] * 17, 1, "", 1)], SCHEMA))


def test_query_adds_errors_by_label(spark, tmp_path):
    rows = vectors(120, 32, 8)
    spark.createDataFrame([r[:3] for r in rows], "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    codes, books = plain_codes(rows, 16, 64, 2)
    by_label = defaultdict(int)
    for _, label, _, error in codes:
        by_label[label] += error
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    assert digest == codebook_digest(np.array(books))
    assert {tuple(r) for r in vector_codes(spark, str(tmp_path)).collect()} == {(i, c, e, by_label[g], digest) for i, g, c, e in codes}
