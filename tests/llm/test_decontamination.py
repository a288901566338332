import random
import re

from starloom.llm.decontamination import find_benchmark_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, window):
    windows = {}
    for item, text in items:
        w = split(text)
        for s in range(max(1, len(w) - window + 1) if w else 0):
            windows.setdefault(tuple(w[s : s + window]), set()).add(item)
    sizes, out = {len(k) for k in windows}, []
    for i, text in docs:
        w, hit, owners = split(text), set(), set()
        for size in sizes:
            for s in range(len(w) - size + 1):
                if found := windows.get(tuple(w[s : s + size])):
                    hit |= set(range(s, s + size))
                    owners |= found
        out.append((i, len(w), len(hit), sorted(str(o) for o in owners if o is not None)))
    return sorted(out, key=repr)


def test_matches_the_definition(spark, documents):
    rng = random.Random(8)
    vocabulary = [f"v{i}" for i in range(40)] + ["É", "naïve", "東京"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "-"]) for _ in range(n))
    items = [(i, text(rng.choice([1, 2, 5, 9, 10, 11, 30]))) for i in range(40)] + [(3, "V1 v2, v3"), (None, text(12)), (77, None), (78, "?!"), (79, "")]
    docs = [(i, text(rng.randint(0, 40)) + "".join((rng.choice(items)[1] or "").upper() + text(rng.randint(0, 3)) for _ in range(rng.randint(0, 3)))) for i in range(150)]
    docs += [(None, None), (1, ""), docs[0], (200, "v1 " * 5000)]
    benchmark = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, hits string")
    for block_bytes in (16 << 20, 900):
        got = find_benchmark_passages(documents(docs), benchmark, block_bytes=block_bytes).collect()
        assert sorted(((r.row.doc_id, r.n_words, sum(s.end - s.start for s in r.hits), list(r["items"])) for r in got), key=repr) == expected(docs, items, 10)
    assert find_benchmark_passages(documents([]), benchmark).collect() == []
    assert find_benchmark_passages(documents(docs), benchmark.limit(0)).where("size(hits) > 0").count() == 0
