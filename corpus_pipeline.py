"""From raw documents to packed training sequences, in five stages.

Toxic documents go, one document of each group of near duplicates stays,
documents that hold benchmark passages go, live secrets are masked, and the
rest is packed into sequences. Each stage's result is written to the shared
folder before the next one reads it, so a lost executor costs one stage at
most.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.decontamination import find_benchmark_passages
from starloom.llm.packing import pack_documents
from starloom.llm.queries import training_labels
from starloom.llm.secret_scan import mask_live_secrets
from starloom.llm.simhash import near_duplicate_groups
from starloom.llm.toxicity import fit_on_labels, score_toxicity
from starloom.session import ensure_adaptive, ensure_importable, new_work_folder
from starloom.sources.parquet import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier scores below 0.5."""
    model = fit_on_labels(read_table(spark, sf_dir, "documents", ["doc_id", "text"]), training_labels(spark, sf_dir))
    return score_toxicity(docs, model, keep=tuple(docs.columns)).where("score < 0.5").select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each SimHash group the document with the smallest id; one of its
    rows, should it repeat."""
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("text").alias("text"))
    groups = near_duplicate_groups(docs.select(key.alias("key"), "text"), id_col="key", shingle=3, max_bits=2)
    kept = groups.where("row.key = component").select(F.col("component").alias("_key")).distinct()
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc"), key.alias("_key")).join(kept, "_key", "left_semi")
    nth = F.row_number().over(Window.partitionBy("_key").orderBy("_key"))
    return rows.withColumn("_nth", nth).where("_nth = 1").select("_doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark passage."""
    found = find_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"), window=10, keep=tuple(docs.columns))
    return found.where("size(hits) = 0").select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, live secrets masked and ``n_chars`` brought up to date."""
    masked = mask_live_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's tokens and where they lie in sequences of 2048."""
    pieces = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pieces.withColumnRenamed("id", "doc_id")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a source folder."""
    ensure_adaptive(spark)
    ensure_importable(spark)
    docs, folder = read_table(spark, sf_dir, "documents"), new_work_folder(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
