"""The operators of this package over the tables of a source folder.

Each function reads whole tables, applies one operator with the settings used
in production and returns its full result, with texts and lists reduced to
digests so that results stay small and comparable.
"""

from __future__ import annotations

import os
from itertools import pairwise
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from starloom.llm.decontamination import find_benchmark_passages
from starloom.llm.fingerprints import as_text, fingerprint_edits
from starloom.llm.packing import pack_documents
from starloom.llm.secret_scan import BASE_KINDS, find_secrets, list_secrets
from starloom.llm.sharding import shard_documents
from starloom.llm.simhash import near_duplicate_groups
from starloom.llm.substring_dedup import drop_repeated_passages
from starloom.llm.suffix_dedup import drop_repeated_bytes
from starloom.llm.token_files import read_token_files, write_token_files
from starloom.llm.toxicity import fit_on_labels, score_toxicity
from starloom.llm.vector_codes import codebook_digest, compress_vectors, with_group_error
from starloom.llm.warc import header_field, read_archives, write_archives
from starloom.session import ensure_adaptive, ensure_importable, new_work_folder
from starloom.sources.parquet import read_table


def _documents(spark: SparkSession, source_dir: str) -> DataFrame:
    ensure_adaptive(spark)
    ensure_importable(spark)
    return read_table(spark, source_dir, "documents", ["doc_id", "text"])


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of each document that repeat 13 words or more of an earlier one."""
    found = drop_repeated_passages(_documents(spark, source_dir), min_words=13)
    return found.select("doc_id", "n_words", "n_removed", _sha256(F.col("kept_text")).alias("kept_sha256"), "spans")


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Web pages written to WARC archives and read back."""
    ensure_adaptive(spark)
    ensure_importable(spark)
    folder = new_work_folder(spark, "archives")
    write_archives(read_table(spark, source_dir, "pages"), folder)
    revisit = header_field("WARC-Type") == "revisit"
    stated = F.substring_index(header_field("WARC-Payload-Digest"), ":", -1)
    return read_archives(spark, folder).select(
        header_field("X-Page-ID").cast("long").alias("page_id"),
        F.when(revisit, header_field("X-Payload-Length").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(revisit, stated).otherwise(F.col("payload_digest")).alias("payload_digest"),
        header_field("WARC-Type").alias("record_type"), header_field("X-Refers-To-Page-ID").cast("long").alias("refers_to"),
    )


def _with_ids_crc32(pieces: DataFrame) -> DataFrame:
    """The pieces with ``ids_crc32`` taken from their token ids, as unsigned
    little-endian numbers of four bytes, in place of the ids."""

    def digest(batches):
        for b in batches:
            ids = b.column("ids")
            tokens, ends = ids.values.to_numpy().astype("<u4", copy=False), ids.offsets.to_numpy()
            sums = pa.array([crc32(tokens[i:j]) for i, j in pairwise(ends.tolist())], pa.int64())
            yield b.drop_columns(["ids"]).append_column("ids_crc32", sums)

    rest = pieces.drop("ids_crc32")
    return rest.mapInArrow(digest, StructType([*rest.drop("ids").schema.fields, StructField("ids_crc32", LongType())]))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokenized documents packed into sequences of 2048 tokens. The tokenizer
    is ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    pieces = pack_documents(_documents(spark, source_dir), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), capacity=2048, end_id=1)
    return _with_ids_crc32(pieces).select(F.col("id").alias("doc_id"), "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of documents and of half-edited versions of them."""
    found = fingerprint_edits(_documents(spark, source_dir))
    return found.select(
        F.col("id").alias("doc_id"), "n_chars", _sha256(F.col("edited")).alias("edited_sha256"), as_text(F.col("sketch")).alias("fingerprint"),
        as_text(F.col("edited_sketch")).alias("edited_fingerprint"), "near_edited", "near_next",
    )


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials in documents; ``n_live`` of them are specific to an owner."""
    ensure_adaptive(spark)
    ensure_importable(spark)
    docs = read_table(spark, source_dir, "documents", ["doc_id", "text", "source"])
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    spans = lambda found: F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return list_secrets(*find_secrets(docs)).select(
        F.col("id").alias("doc_id"), *map(count, BASE_KINDS), _sha256(spans(base)).alias("base_sha256"), spans(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"),
    )


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents in 16 shards of nearly equal bytes."""
    placed = shard_documents(_documents(spark, source_dir), new_work_folder(spark, "slot_map"))
    return placed.select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("position").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in two bits or fewer."""
    grouped = near_duplicate_groups(_documents(spark, source_dir), shingle=3, max_bits=2)
    return grouped.select("row.doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark passages of 10 words or more in each document."""
    found = find_benchmark_passages(_documents(spark, source_dir), read_table(spark, source_dir, "benchmark"), window=10)
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "row.doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        _sha256(F.array_join("items", ",")).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"), "hits",
    )


def repeated_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes of each document that repeat 100 bytes or more of what came before."""
    found = drop_repeated_bytes(_documents(spark, source_dir), min_bytes=100)
    return found.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def _held_out(id_col: str) -> Column:
    """A fifth of all documents, from which no label is learnt."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def training_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "labels", ["doc_id", "toxic"]).where(~_held_out("doc_id"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity scores by a classifier that is trained on labelled documents."""
    docs = _documents(spark, source_dir)
    scored = score_toxicity(docs, fit_on_labels(docs, training_labels(spark, source_dir)))
    return scored.select("row.doc_id", F.coalesce(_held_out("row.doc_id"), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def vector_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Embeddings as codes of 16 bytes, and what the codes lose, also by label."""
    ensure_adaptive(spark)
    ensure_importable(spark)
    coded, books = compress_vectors(read_table(spark, source_dir, "embeddings"), keep=("label",), positions=16, entries=64, rounds=2)
    return with_group_error(coded, "row.label").select(
        "row.vec_id", "code", "error", F.col("group_error").alias("label_error"), F.lit(codebook_digest(books)).alias("codebooks_sha256")
    )


def token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents written as files of token ids and read back by their keys. The
    tokenizer is ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    folder = new_work_folder(spark, "tokens")
    write_token_files(_documents(spark, source_dir), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), folder, end_id=2)
    return read_token_files(spark, folder).select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
