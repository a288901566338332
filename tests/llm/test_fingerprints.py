import random

from pyspark.sql import functions as F

from starloom.llm import fingerprints
from starloom.llm.fingerprints import containment, fingerprint_edits, sketch


def test_edits_take_the_next_document(documents, monkeypatch):
    monkeypatch.setattr(fingerprints, "ROWS_PER_RANGE", 7)
    rng = random.Random(1)
    rows = [(i * 3, "".join(rng.choice("aé 😀\n") for _ in range(rng.randint(0, 60)))) for i in range(60)] + [(1000, None), (1001, ""), (1002, "word " * 20000)]
    ordered = sorted(rows, reverse=True)
    following = {i: ordered[(n + 1) % len(ordered)][1] or "" for n, (i, _) in enumerate(ordered)}
    wanted = []
    for i, t in rows:
        t = t or ""
        half = len(t) // 2
        wanted.append((i, len(t), t[: len(t) - half] + following[i][:half]))
    got = fingerprint_edits(documents(rows)).collect()
    assert sorted((r.id, r.n_chars, r.edited) for r in got) == sorted(wanted)
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in got)
    repeated = [(None, "a b"), (None, "a b"), (4, "c"), (4, "c")]
    assert sorted(r.edited for r in fingerprint_edits(documents(repeated)).collect()) == ["a a", "a c", "c", "c"]
    assert fingerprint_edits(documents([])).collect() == []


def test_containment_is_close_to_the_truth(spark):
    rng = random.Random(2)
    words = [f"w{rng.randrange(10**6)}" for _ in range(20000)]
    pairs = [(" ".join(words[:4000]), " ".join(words)), (" ".join(words[:8000]), " ".join(words[4000:12000])), ("a b c", "a b c"), ("a b c", "a b d"), ("", " \n"), ("", "x")]
    got = spark.createDataFrame(pairs, "a string, b string").select(containment(sketch(F.col("a")), sketch(F.col("b")))).collect()
    assert [r[0] for r in got][2:] == [1, 0, 1, 0]
    assert got[0][0] > 0.95 and abs(got[1][0] - 0.5) < 0.08


def test_short_texts_are_estimated_well(spark):
    rng, pairs = random.Random(5), []
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    shingles = lambda t: {tuple(t[i : i + 5]) for i in range(len(t) - 4)}
    for n in (50, 100, 250):
        for _ in range(40):
            text = words(n)
            pairs += [(n, text, text[: n // 2] + words(n // 2)), (0, text, words(1500) + text + words(1500))]
    got = spark.createDataFrame([(" ".join(a), " ".join(b)) for _, a, b in pairs], "a string, b string").select(containment(sketch(F.col("a")), sketch(F.col("b")))).collect()
    errors = {}
    for (n, a, b), r in zip(pairs, got, strict=True):
        exact = len(shingles(a) & shingles(b)) / min(len(shingles(a)), len(shingles(b)))
        errors.setdefault(n, []).append(abs(r[0] - exact))
    assert max(errors.pop(0)) == 0  # a short text within a long one
    assert all(sum(e) / len(e) < 0.08 and max(e) < 0.25 for e in errors.values())


def test_sketches_merge(spark):
    text = " ".join(f"w{i}" for i in range(3000))
    row = spark.createDataFrame([(text,)], "t string").select(sketch(F.col("t")).alias("s"), sketch(F.concat_ws(" ", "t", "t")).alias("twice")).first()
    assert set(row.s) <= set(row.twice) and len(row.s) > 120
