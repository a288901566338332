import random

import numpy as np
import pytest

from starloom.llm.periodic_runs import collapse_periodic_runs, periodic_runs


def plain_runs(words, min_words, min_repeats):
    """All runs, found by comparing the words with themselves at each distance."""
    n, found = len(words), {}
    for p in range(1, n // min_repeats + 1):
        start = 0
        for i in range(p, n + 1):
            if i == n or words[i] != words[i - p]:
                if i - start >= max(min_words, min_repeats * p):
                    found.setdefault((start, i), p)
                start = i - p + 1
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def made_up(rng):
    """Words from a small alphabet, with stretches that repeat."""
    words = []
    while rng.random() < 0.8 and len(words) < 150:
        part = [rng.randrange(rng.choice((1, 2, 3, 30))) for _ in range(rng.randint(1, 12))]
        words += part * rng.choice((1, 1, 2, 3, 4, 9)) + part[: rng.randint(0, len(part))]
    return words


@pytest.mark.parametrize(("min_words", "min_repeats"), [(24, 3), (2, 2), (6, 3), (10, 2), (9, 5)])
def test_runs_are_those_of_a_plain_search(min_words, min_repeats):
    rng = random.Random(min_words)
    hits = 0
    for _ in range(400):
        words = made_up(rng)
        wanted = plain_runs(words, min_words, min_repeats)
        assert periodic_runs(np.array(words, np.int64), min_words, min_repeats) == wanted
        hits += len(wanted)
    assert hits > 100


def test_long_runs():
    one = np.zeros(60_000, np.int64)
    assert periodic_runs(one, 24, 3) == [(0, 60_000, 1)]
    cycle = np.concatenate((np.arange(5000), np.tile(np.arange(7, 1007), 40), [3, 4]))
    assert periodic_runs(cycle, 24, 3) == [(5000, 40_000, 1000)]


def test_texts(documents):
    line = "to be or not"
    rows = [
        (1, f"start  {line}\n" + f"{line}\t" * 9 + "end"), (2, None), (3, ""), (4, " \n "), (5, "é " * 30), (5, "é " * 30), (None, "é " * 23),
        (6, "a b " * 5), (7, "word " * 300_000),
    ]
    got = {(r.row.doc_id, r.n_words, r.collapsed, tuple(tuple(x) for x in r.runs)) for r in collapse_periodic_runs(documents(rows)).collect()}
    assert got == {
        (1, 42, f"start {line} end", ((1, 40, 4),)), (2, 0, "", ()), (3, 0, "", ()), (4, 0, "", ()), (5, 30, "é", ((0, 30, 1),)),
        (None, 23, " ".join(["é"] * 23), ()), (6, 10, "a b a b a b a b a b", ()), (7, 300_000, "word", ((0, 300_000, 1),)),
    }
    assert collapse_periodic_runs(documents(rows)).count() == len(rows)
    assert collapse_periodic_runs(documents([])).collect() == []
