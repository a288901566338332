import random

import numpy as np

from starloom.llm.toxicity import fit_on_labels, score_toxicity, train


def corpus(n, seed):
    """Made-up texts; those with a word that starts with "grumbl" are labelled 1."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = ["the", "of", "and"] + [f"w{rng.randrange(3000)}" for _ in range(rng.randint(5, 200))]
        toxic = rng.random() < 0.2
        if toxic:
            words.insert(rng.randrange(len(words)), f"Grumbler{rng.choice('abcdefgh')}")
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_held_out_accuracy(spark, documents):
    rows = corpus(1500, 1)
    labels = spark.createDataFrame([(i, y, "x") for i, _, y in rows if i < 1000] + [(None, 1, "x"), (5, None, "x")], "doc_id long, toxic int, text string")
    docs = documents([(i, t) for i, t, _ in rows] + [(None, None), (2000, ""), (7, rows[7][1]), (2001, "fine words " * 20000)])
    got = score_toxicity(docs, fit_on_labels(docs, labels)).collect()
    assert len(got) == len(rows) + 4 and all(0 <= r.score <= 1 for r in got)
    score = {r.row.doc_id: r.score for r in got}
    assert np.mean([(score[i] >= 0.5) == bool(y) for i, _, y in rows[1000:]]) > 0.97
    assert score[2000] < 0.5 and score[2001] < 0.5 and score[None] == score[2000]


def test_labels_of_one_kind_and_empty_tables(documents):
    assert (train([b"a", b"b"], [0, 0]).scores([b"a", None]) < 0.5).all()
    assert (train([b"a"], [1]).scores([b"a"]) > 0.5).all()
    assert score_toxicity(documents([]), train([], [])).collect() == []
