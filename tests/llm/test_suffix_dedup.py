import random
from collections import defaultdict

import pytest

from starloom.llm.suffix_dedup import drop_repeated_bytes, repeated_windows


def expected(rows, k):
    """Byte by byte, straight from the definition, for ids that do not repeat
    with different texts."""
    docs = sorted({(i is None, i or 0, (t or "").encode()) for i, t in rows})
    seen, out = set(), {}
    for key in docs:
        data = key[2]
        gone = set()
        for s in range(len(data) - k + 1):
            if (w := data[s : s + k]) in seen:
                gone.update(range(s, s + k))
            seen.add(w)
        runs = sum(p - 1 not in gone for p in gone)
        out[key] = (len(data), len(gone), runs, bytes(b for p, b in enumerate(data) if p not in gone))
    return sorted(((i, *out[i is None, i or 0, (t or "").encode()]) for i, t in rows), key=repr)


@pytest.mark.parametrize("shard_bytes", [50, 1 << 18])
def test_intervals_are_the_equal_windows(shard_bytes):
    rng = random.Random(3)
    strings = list({bytes(rng.choice(b"ab\0") for _ in range(rng.randint(12, 60))) for _ in range(60)} | {b"a" * 40, b"ab" * 20})
    for window in (4, 5, 12):
        which, offset, interval = repeated_windows(strings, window, shard_bytes)
        groups, truth = defaultdict(set), defaultdict(set)
        for w, o, i in zip(which.tolist(), offset.tolist(), interval.tolist(), strict=True):
            groups[i].add((w, o))
        for w, s in enumerate(strings):
            for o in range(len(s) - window + 1):
                truth[s[o : o + window]].add((w, o))
        assert sorted(map(sorted, groups.values())) == sorted(map(sorted, truth.values()))


def test_matches_the_definition(documents):
    rng = random.Random(11)
    passages = ["".join(rng.choice("abcé \n") for _ in range(rng.randint(5, 200))) for _ in range(20)]
    rows = []
    for i in range(90):
        rows.append((i * 7 % 90, "".join(rng.choice(passages) if rng.random() < 0.5 else "".join(rng.choice("xyzß ") for _ in range(rng.randint(1, 80))) for _ in range(rng.randint(0, 5)))))
    rows += [(200, "a" * 3000), (201, "ab" * 900 + "é"), (202, None), (203, ""), (204, "\0" * 150), rows[4], (None, rows[5][1]), (None, rows[5][1])]
    for k, chunk_bytes in ((30, 700), (100, 1 << 20)):
        got = drop_repeated_bytes(documents(rows), min_bytes=k, chunk_bytes=chunk_bytes, shard_bytes=2000).collect()
        assert sorted(((r.doc_id, r.n_bytes, r.n_removed, len(r.spans), bytes(r.kept)) for r in got), key=repr) == expected(rows, k)
    assert drop_repeated_bytes(documents([])).collect() == []
