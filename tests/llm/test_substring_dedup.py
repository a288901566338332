import random

from starloom.llm import chunks
from starloom.llm.substring_dedup import drop_repeated_passages


def expected(rows, k):
    """Word by word, straight from the definition."""
    docs = [(float("inf") if i is None else i, (t or "").encode().split()) for i, t in rows]
    first = {}
    for i, w in docs:
        for s in range(len(w) - k + 1):
            key = tuple(w[s : s + k])
            first[key] = min(first.get(key, i), i)
    out = []
    for (i, w), (own, _) in zip(docs, rows, strict=True):
        gone = {p for s in range(len(w) - k + 1) if first[tuple(w[s : s + k])] < i for p in range(s, s + k)}
        out.append((own, len(w), len(gone), b" ".join(x for p, x in enumerate(w) if p not in gone).decode()))
    return sorted(out, key=repr)


def test_matches_the_definition(documents):
    rng = random.Random(5)
    vocabulary = [f"w{i}é" for i in range(60)]
    passages = [[rng.choice(vocabulary) for _ in range(rng.randint(3, 40))] for _ in range(25)]
    rows = []
    for i in range(120):
        words = []
        for _ in range(rng.randint(0, 6)):
            words += rng.choice(passages) if rng.random() < 0.6 else [rng.choice(vocabulary) for _ in range(rng.randint(1, 30))]
        rows.append((rng.randint(0, 99), rng.choice([" ", "\n", "\t \x0b"]).join(words)))
    rows += [(None, rows[3][1]), (None, rows[3][1]), (7, None), (8, ""), (9, "   "), (500, "a " * 3000), (501, "b " + "a " * 3000), rows[0]]
    for chunk_bytes in (600, 1 << 20):
        for k in (13, 4):
            got = drop_repeated_passages(documents(rows), min_words=k, chunk_bytes=chunk_bytes)
            assert sorted((tuple(r)[:4] for r in got.collect()), key=repr) == expected(rows, k)


def test_spans_are_maximal_runs(documents):
    shared = " ".join(f"s{i}" for i in range(20))
    got = drop_repeated_passages(documents([(1, f"a b {shared} c"), (2, f"x {shared} y {shared}")])).orderBy("doc_id").collect()
    assert [[(s.start, s.end) for s in r.spans] for r in got] == [[], [(1, 21), (22, 42)]]


def test_exchange_grows_no_faster_than_the_text(documents, monkeypatch):
    sizes = [2 << 30, 60 << 30, 1 << 40, 100 << 40]
    plans = [chunks.plan_exchange(size, chunks.CHUNK_BYTES) for size in sizes]
    assert [n for n, _ in plans[:2]] == [1024, 30720]
    assert all(n << bits <= size // 32 for (n, bits), size in zip(plans, sizes, strict=True))  # lists
    assert all(size / n < 100 << 20 and size / 2**bits < 100 << 20 for (n, bits), size in zip(plans, sizes, strict=True))
    monkeypatch.setattr(chunks, "MANY_CHUNKS", 3)
    words = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join(words[i * 5 : i * 5 + 40])) for i in range(50)]
    got = drop_repeated_passages(documents(rows), min_words=13, chunk_bytes=200).collect()
    assert sorted((tuple(r)[:4] for r in got), key=repr) == expected(rows, 13)


def test_empty_table(documents):
    assert drop_repeated_passages(documents([])).collect() == []
