import os

import pytest

import corpus_pipeline
from starloom.llm.packing import Tokenize

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def test_every_stage_takes_effect(spark, tmp_path):
    """Small tables made up for this test, with one case for each stage."""
    plain = [(i, " ".join(f"v{i}x{j}" for j in range(60))) for i in range(40)]
    toxic = [(100 + i, f"{plain[i][1]} grumblemonster z{i}") for i in range(40)]
    passage = " ".join(f"q{j}" for j in range(12))
    extra = [(200, plain[3][1].upper()), (201, f"so {passage} ends"), (202, "here token = 'zz99zz99' only"), (203, None), (3, plain[3][1]), (None, "no id here")]
    rows = [(i, t, "en", f"s{i}", len(t or ""), i) for i, t in plain + toxic + extra]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i >= 100)) for i, _ in plain + toxic], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        docs.write.parquet(f"{tmp_path}/out/{name}")
        docs = spark.read.parquet(f"{tmp_path}/out/{name}")
        assert name == "packing" or docs.columns == columns
        kept[name] = sorted((r.doc_id for r in docs.collect()), key=repr)
        if name == "secrets":
            assert {r.doc_id: r.text for r in docs.collect()}[202] == "here token = '[secret]' only"
    clean = [i for i, _ in plain]
    assert kept["toxicity"] == sorted([*clean, 200, 201, 202, 203, 3, None], key=repr)
    assert kept["near_duplicates"] == sorted([*clean, 201, 202, 203, None], key=repr)
    assert kept["decontamination"] == kept["secrets"] == kept["packing"] == sorted([*clean, 202, 203, None], key=repr)
    tokenize = Tokenize(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = spark.read.parquet(f"{tmp_path}/out/secrets").collect()
    assert sorted((r.doc_id, r.ids) for r in docs.where("doc_id is not null").collect()) == sorted((r.doc_id, [*tokenize(r.text or ""), 1]) for r in texts if r.doc_id is not None)
