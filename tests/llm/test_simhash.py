import random

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starloom.llm.components import connected_components
from starloom.llm.simhash import fingerprint, matches, near_duplicate_groups


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    h = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def test_fingerprint_follows_the_definition():
    rng = random.Random(2)
    for n in (0, 1, 2, 3, 4, 50, 70_000):
        text = "  ".join(rng.choice(["Ab", "É", "c", "東京", "d\te"]) for _ in range(n))
        assert fingerprint(text.encode()) == plain_fingerprint(text)


def roots(nodes, pairs):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize(("max_bits", "crowd"), [(0, 64), (1, 64), (2, 64), (2, 3), (2, 0), (3, 64), (3, 3)])
def test_links_join_what_all_close_pairs_join(spark, max_bits, crowd):
    rng = random.Random(max_bits)
    values = {rng.getrandbits(64) for _ in range(5)}
    for _ in range(120 if max_bits < 3 else 40):
        p = rng.choice(sorted(values))
        for _ in range(rng.randint(1, 4)):
            p ^= 1 << rng.randrange(64)
        values.add(p)
    prints = {p - (1 << 64) if p >> 63 else p for p in values}
    pairs = [(a, b) for a in prints for b in prints if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits]
    found = connected_components(matches(spark.createDataFrame([(p,) for p in prints], "print long"), max_bits, crowd))
    got = {p: p for p in prints} | {r.node: r.root for r in found.collect()}
    assert got == roots(prints, pairs)


def test_crowded_segments_do_not_compare_all_pairs(spark):
    """A family of fingerprints that share one half and lie close together."""
    family = spark.range(1 << 12).select((F.col("id") * (1 << 40)).alias("print"))
    links = matches(family, 2)
    assert links.count() < 70 * (1 << 12)
    assert {r.root for r in connected_components(links).collect()} == {0}
    assert connected_components(links).count() == (1 << 12) - 1


def test_long_chains_and_odd_links(spark):
    chain = [(i, i + 1) for i in range(200)] + [(500, 500), (None, 3), (7, 6), (900, 901)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 201)} | {901: 900}


def test_groups(documents):
    rng = random.Random(4)
    base = [f"w{rng.randrange(900)}" for _ in range(400)]
    rows = [(5, " ".join(base)), (9, " ".join(base).upper()), (7, None), (6, ""), (8, "one two"), (8, "one two"), (None, "ONE TWO"), (None, "alone here")]
    for i in range(30):
        edited = list(base)
        edited[rng.randrange(400)] = "new"
        rows.append((20 + i, " ".join(edited)))
    prints = [plain_fingerprint(t) for _, t in rows]
    close = [(a, b) for a in range(len(rows)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 2]
    group = roots(range(len(rows)), close)
    least = {}
    for n, (i, _) in enumerate(rows):
        least.setdefault(group[n], []).extend([] if i is None else [i])
    wanted = sorted(((i, prints[n], min(least[group[n]], default=None)) for n, (i, _) in enumerate(rows)), key=repr)
    got = near_duplicate_groups(documents(rows)).collect()
    assert sorted(((r.row.doc_id, r.print & (1 << 64) - 1, r.component) for r in got), key=repr) == wanted
    assert near_duplicate_groups(documents([])).collect() == []
