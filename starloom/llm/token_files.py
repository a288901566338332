"""Token ids of documents in plain binary files, with keyed access.

A folder of token files holds

- ``ids``: the ids of all documents by ascending document id, as unsigned
  little-endian numbers of two or four bytes and nothing else, cut into shards
  between documents;
- ``index``: for each bucket of keys a minimal perfect hash that gives every
  key its own slot, and the slots: shard, offset, number of tokens, and a
  fingerprint that tells other keys apart;
- ``keys``: the keys, to read everything back, since a perfect hash can't list
  what it maps.

A key is a document id and a number that counts the documents with this id from
0. Finding one reads a few places of one index file and its ids, however large
the folder is. Spark writes all files. Tasks open them again by their paths, in a
mounted folder or in a store that Arrow knows, such as HDFS or S3.
"""

from __future__ import annotations

import glob
import os
import re
from itertools import pairwise
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType
from xxhash import xxh64_intdigest

from starloom.llm.arrays import mix
from starloom.llm.packing import Tokenize
from starloom.llm.texts import map_texts
from starloom.session import new_work_folder

SHARD_TOKENS = 1 << 24
BUCKET_KEYS = 1 << 17
READ_TOKENS = 1 << 20

# Ends every index file. Spark's text files need an end for each row.
MARK = b"MPHF"
SLOT = np.dtype([("fingerprint", "<u4"), ("shard", "<u4"), ("offset", "<u8"), ("n_tokens", "<u8")])
STEP = np.uint64(0x9E3779B97F4A7C15)


def _spread(key: np.ndarray, copy: np.ndarray, level: int) -> np.ndarray:
    """A hash of the keys for each level. ``key`` alone tells documents with
    equal ``copy`` apart, so no two keys agree at every level."""
    with np.errstate(over="ignore"):
        return mix(key + mix(copy.astype(np.uint64) + STEP * np.uint64(level + 1)))


class TokenizeToArray(Tokenize):
    def __call__(self, text: str) -> np.ndarray:
        if self._encoding is None:
            super().__call__("")
        return self._encoding.encode_to_numpy(text, allowed_special="all", disallowed_special=())


class PerfectHash:
    """Slots of keys, in the bytes of one index file.

    Each level is a bit array in which keys that meet no other key set their
    bit; the others go to the next level. The slot of a key is the number of
    bits set before its own.
    """

    def __init__(self, data: bytes | np.ndarray) -> None:
        self.width, levels = np.frombuffer(data, "<u4", 2).tolist()
        self.sizes = np.frombuffer(data, "<u4", levels, 8).tolist()
        words, at = sum(self.sizes), 8 + 4 * levels
        self.bits = np.frombuffer(data, "<u8", words, at)
        self.before = np.frombuffer(data, "<u4", words, at + 8 * words)
        at += 12 * words
        self.slots = np.frombuffer(data, SLOT, (len(data) - len(MARK) - at) // SLOT.itemsize, at)

    @staticmethod
    def build(key: np.ndarray, copy: np.ndarray, slots: np.ndarray, width: int) -> bytes:
        left, levels = np.arange(len(key)), []
        place = np.empty(len(key), np.int64)
        base = 0
        while len(left):
            size = len(left) // 32 + 1  # words of 64 bits: two bits or more for each key
            bit = (_spread(key[left], copy[left], len(levels)) % np.uint64(64 * size)).astype(np.int64)
            alone = np.bincount(bit, minlength=64 * size) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            placed = alone[bit]
            place[left[placed]] = base + (np.cumsum(alone) - 1)[bit[placed]]
            base += int(placed.sum())
            left = left[~placed]
        bits = np.concatenate(levels)
        before = np.append(0, np.cumsum(np.bitwise_count(bits), dtype=np.int64)[:-1])
        ordered = np.empty(len(key), SLOT)
        slots["fingerprint"] = _spread(key, copy, -1) >> np.uint64(32)
        ordered[place] = slots
        head = np.array([width, len(levels), *map(len, levels)], "<u4")
        return b"".join((head.tobytes(), bits.tobytes(), before.astype("<u4").tobytes(), ordered.tobytes(), MARK))

    def find(self, key: np.ndarray, copy: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which keys are held, and the slots of those."""
        slot, base = np.full(len(key), -1), 0
        left = np.arange(len(key))
        for level, size in enumerate(self.sizes):
            bit = (_spread(key[left], copy[left], level) % np.uint64(64 * size)).astype(np.int64)
            word, mask = base + bit // 64, np.uint64(1) << (bit % 64).astype(np.uint64)
            hit = (self.bits[word] & mask) != 0
            word, mask = word[hit], mask[hit]
            slot[left[hit]] = self.before[word] + np.bitwise_count(self.bits[word] & (mask - np.uint64(1)))
            left, base = left[~hit], base + size
        held = slot >= 0
        held[held] = self.slots["fingerprint"][slot[held]] == (_spread(key[held], copy[held], -1) >> np.uint64(32))
        return held, self.slots[slot[held]]


def _key(doc_id: Column, nth: Column) -> tuple[Column, Column]:
    """The hash of a key, and its number among documents with that id or, apart
    from those, among documents without one."""
    return F.xxhash64(doc_id, nth).alias("key"), (2 * nth + doc_id.isNull().cast("long")).alias("copy")


def _numbered(tokens: DataFrame) -> DataFrame:
    """``id``, ``nth`` and ``start`` (the tokens before it) of each document, by
    ascending id. Tasks count within their range of ids; what precedes a range
    is added afterwards, from one row for each."""

    def count(batches):
        part, before, last, nth = TaskContext.get().partitionId(), 0, None, 0
        for b in batches:
            if not len(b):
                continue
            ids, n_tokens = b.column("id"), b.column("n_tokens").to_numpy()
            # Null ids come first; as numbers they only have to differ from the next id.
            null = ids.is_null().to_numpy(zero_copy_only=False)
            numbers = ids.fill_null(0).to_numpy()
            new = np.append(True, (numbers[1:] != numbers[:-1]) | (null[1:] != null[:-1]))
            new[0] = last != (numbers[0], null[0])
            at = np.arange(len(ids))
            since = np.maximum.accumulate(np.where(new, at, -1))
            order = np.where(since >= 0, at - since, at + nth)
            last, nth = (numbers[-1], null[-1]), int(order[-1]) + 1
            ends = before + np.cumsum(n_tokens)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), part)), ids, pa.array(order), pa.array(ends - n_tokens), b.column("n_tokens")], ["part", "id", "nth", "start", "n_tokens"])
            before = int(ends[-1])

    ranged = tokens.select("id", "row", "n_tokens").repartitionByRange("id", "row").sortWithinPartitions("id", "row")
    ranged = ranged.mapInArrow(count, "part long, id long, nth long, start long, n_tokens long").checkpoint()
    known = F.struct(F.col("id").isNotNull().alias("known"), "id")
    parts = ranged.groupBy("part").agg(F.min(known).alias("first"), F.max(F.struct(known.alias("id"), "nth")).alias("last"), F.sum("n_tokens").alias("n"))
    bases, total, last, seen = [], 0, None, 0
    for part, first, end, n in sorted(parts.collect()):
        continued = seen if first == last else 0
        bases.append((part, total, *first, continued))
        seen = end.nth + 1 + (continued if first == end.id else 0)
        total, last = total + n, end.id
    base = tokens.sparkSession.createDataFrame(bases, "part long, tokens long, known boolean, first long, seen long")
    continues = F.col("id").eqNullSafe(F.col("first"))
    return ranged.join(F.broadcast(base), "part").select(
        "id", (F.col("nth") + F.when(continues, F.col("seen")).otherwise(0)).alias("nth"), (F.col("start") + F.col("tokens")).alias("start"), "n_tokens"
    )


def _shards(spark: SparkSession, folder: str) -> list[tuple[int, str, int]]:
    """Number, path and bytes of each shard, ascending, from the list of files."""
    files = spark.read.format("binaryFile").load(f"{folder}/ids").select(F.regexp_extract("path", r"part-(\d+)[^/]*$", 1).cast("long"), "path", "length")
    return sorted(tuple(r) for r in files.collect())


def _open(path: str) -> pa.NativeFile:
    """A file for random access, by the path that Spark gives for it."""
    scheme, _, rest = path.rpartition(":/")
    if scheme in ("", "file"):
        return pa.OSFile(unquote("/" + rest.lstrip("/")))
    store, place = FileSystem.from_uri(path)
    return store.open_input_file(place)


def write_token_files(
    docs: DataFrame,
    tokenizer_file: str,
    folder: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 2,
    shard_tokens: int = SHARD_TOKENS,
    bucket_keys: int = BUCKET_KEYS,
) -> None:
    """Encode all documents and write them as token files into a new ``folder``.

    Each document's ids end with ``end_id``. A null or empty text is that id
    alone. Documents that share an id keep the order of the table and are told
    apart by their number; those without an id come first and have the key
    null. Other columns are ignored. An empty table gives an empty folder.
    """
    spark = docs.sparkSession
    work = new_work_folder(spark, "token_files")
    tokenize = TokenizeToArray(tokenizer_file)
    width = 2 if max(end_id, *tokenize.ranks.values(), *tokenize.special.values()) < 2**16 else 4

    def encode(texts: list[bytes | None]) -> dict[str, list]:
        ids = [tokenize(t.decode("utf-8", "replace") if t else "") for t in texts]
        codec = pa.Codec("zstd", compression_level=6)
        return {"n_tokens": [len(i) + 1 for i in ids], "ids": [codec.compress(i.astype(f"<u{width}").tobytes(), asbytes=True) for i in ids]}

    def unpack(batches):
        for b in batches:
            sizes = width * (b.column("n_tokens").to_numpy() - 1)
            cuts = [0, *(np.flatnonzero(np.diff(np.cumsum(sizes) // READ_TOKENS)) + 1).tolist(), len(b)] if len(b) else []
            for i, j in pairwise(cuts):
                packed = b.column("ids").slice(i, j - i).to_pylist()
                ids = [pa.decompress(data, size, "zstd", asbytes=True) for data, size in zip(packed, sizes[i:j].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary())], ["ids"])

    found = map_texts(docs, text_col, [id_col], StructType([StructField("n_tokens", LongType()), StructField("ids", BinaryType())]), encode)
    found = found.select(F.col(f"row.`{id_col}`").cast("long").alias("id"), F.monotonically_increasing_id().alias("row"), "n_tokens", "ids")
    found.write.option("compression", "zstd").parquet(f"{work}/tokens")
    tokens = spark.read.parquet(f"{work}/tokens")
    total, count = tokens.agg(F.coalesce(F.sum("n_tokens"), F.lit(0)), F.count(F.lit(1))).first()

    # Ids stay compressed until they are in order, so that the shuffle takes less disk.
    ordered = tokens.repartitionByRange(max(1, -(-total // shard_tokens)), "id", "row").sortWithinPartitions("id", "row")
    payload = ordered.select("n_tokens", "ids").mapInArrow(unpack, "ids binary").select(F.col("ids").cast("string"))
    # The end id closes each document as the line feed closes a line of text.
    payload.write.option("encoding", "ISO-8859-1").option("lineSep", end_id.to_bytes(width, "little").decode("latin-1")).text(f"{folder}/ids")

    shards = _shards(spark, folder) if count else []
    numbers, starts = np.array([s for s, _, _ in shards]), np.cumsum([0, *(size // width for _, _, size in shards)])
    keys = _numbered(tokens) if count else spark.createDataFrame([], "id long, nth long, start long, n_tokens long")
    buckets = max(1, -(-count // bucket_keys))

    def build(table: pa.Table) -> pa.Table:
        start = table.column("start").to_numpy()
        shard = np.searchsorted(starts, start, side="right") - 1
        slots = np.zeros(len(start), SLOT)
        slots["shard"], slots["offset"], slots["n_tokens"] = numbers[shard], start - starts[shard], table.column("n_tokens").to_numpy()
        data = PerfectHash.build(table.column("key").to_numpy().view(np.uint64), table.column("copy").to_numpy(), slots, width)
        return pa.table({"bucket": table.column("bucket")[:1], "data": pa.array([data.removesuffix(MARK)], pa.binary())})

    keys.select("id", "nth").write.parquet(f"{folder}/keys")
    hashed = keys.select(*_key(F.col("id"), F.col("nth")), "start", "n_tokens").withColumn("bucket", F.pmod("key", F.lit(buckets)))
    built = hashed.groupBy("bucket").applyInArrow(build, "bucket long, data binary").select("bucket", F.col("data").cast("string"))
    built.write.option("encoding", "ISO-8859-1").option("lineSep", MARK.decode()).partitionBy("bucket").text(f"{folder}/index/buckets={buckets}")


def read_token_files(spark: SparkSession, folder: str, keys: DataFrame | None = None) -> DataFrame:
    """Documents from token files, found through their index: ``id``, ``nth``,
    ``start`` (the ids of all documents before it), ``n_tokens`` and ``ids``
    (unsigned little-endian numbers of four bytes).

    ``keys`` with the columns ``id`` and ``nth`` names the documents to read;
    without it all are read. Keys that the folder doesn't hold give no row,
    but for one in four billion that have the fingerprint of another. Repeated
    keys give one row.
    """
    results = "id long, nth long, start long, n_tokens long, ids binary"
    stored = spark.read.schema("id long, nth long").parquet(f"{folder}/keys")
    keys = stored if keys is None else keys.select(F.col("id").cast("long"), F.col("nth").cast("long")).distinct()
    shards = _shards(spark, folder) if stored.head(1) else []
    if not shards:
        return spark.createDataFrame([], results)
    index = {r.bucket: r.path for r in spark.read.format("binaryFile").load(f"{folder}/index").select("bucket", "path").collect()}
    buckets = int(re.search(r"buckets=(\d+)", next(iter(index.values())))[1])

    def locate(wanted: pa.Table) -> pa.Table:
        bucket = wanted.column("bucket")[0].as_py()
        schema = pa.schema([(n, pa.int64()) for n in ("id", "nth", "shard", "offset", "n_tokens", "width")])
        if bucket not in index:
            return schema.empty_table()
        with _open(index[bucket]) as file:
            held_by = PerfectHash(file.read())
        held, slots = held_by.find(wanted.column("key").to_numpy().view(np.uint64), wanted.column("copy").to_numpy())
        found = wanted.select(["id", "nth"]).filter(pa.array(held))
        at = [pa.array(slots[n].astype(np.int64)) for n in ("shard", "offset", "n_tokens")]
        return pa.Table.from_arrays([*found.columns, *at, pa.array(np.full(len(slots), held_by.width))], schema=schema)

    hashed = keys.select("id", "nth", *_key(F.col("id"), F.col("nth"))).withColumn("bucket", F.pmod("key", F.lit(buckets)))
    places = hashed.groupBy("bucket").applyInArrow(locate, "id long, nth long, shard long, offset long, n_tokens long, width long")
    ends = np.cumsum([size for _, _, size in shards]).tolist()
    files = {shard: (path, end - size) for (shard, path, size), end in zip(shards, ends, strict=True)}

    def fetch(batches):
        for b in batches:
            shard, width, offset, n = (b.column(c).to_numpy() for c in ("shard", "width", "offset", "n_tokens"))
            # Neighbours are read together, up to some length.
            new = (shard[1:] != shard[:-1]) | (offset[1:] != offset[:-1] + n[:-1]) | (np.diff(np.cumsum(n) // READ_TOKENS) > 0)
            cuts = [0, *(np.flatnonzero(new) + 1).tolist(), len(b)] if len(b) else []
            for i, j in pairwise(cuts):
                (path, before), first, size = files[int(shard[i])], int(offset[i]), int(width[i])
                with _open(path) as file:
                    file.seek(first * size)
                    tokens = np.frombuffer(file.read(int(n[i:j].sum()) * size), f"<u{size}").astype("<u4").tobytes()
                at = 4 * (offset[i:j] - first)
                ids = [tokens[k:m] for k, m in zip(at.tolist(), (at + 4 * n[i:j]).tolist(), strict=True)]
                part = b.slice(i, j - i)
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("nth"), pa.array(offset[i:j] + before // size), part.column("n_tokens"), pa.array(ids, pa.binary())], ["id", "nth", "start", "n_tokens", "ids"])

    near = places.repartition("shard", F.expr(f"offset div {READ_TOKENS}")).sortWithinPartitions("shard", "offset")
    return near.mapInArrow(fetch, results)


class TokenReader:
    """Keyed access to token files in a mounted folder, for one document at a
    time and without Spark."""

    def __init__(self, folder: str) -> None:
        self.index = {int(re.search(r"bucket=(\d+)", p)[1]): p for p in glob.glob(f"{folder}/index/buckets=*/bucket=*/part-*")}
        self.buckets = int(re.search(r"buckets=(\d+)", next(iter(self.index.values())))[1]) if self.index else 0
        self.shards = {int(re.search(r"part-(\d+)", os.path.basename(p))[1]): p for p in glob.glob(f"{folder}/ids/part-*")}

    def get(self, doc_id: int | None, nth: int = 0) -> np.ndarray | None:
        """The ids of a document, or none if the folder doesn't hold it."""
        key = 42
        for value in (doc_id, nth):
            if value is not None:
                key = xxh64_intdigest(value.to_bytes(8, "little", signed=True), key)
        bucket = (key - (key >> 63 << 64)) % self.buckets if self.buckets else None
        if bucket not in self.index:
            return None
        held_by = PerfectHash(np.memmap(self.index[bucket], np.uint8, "r"))
        held, slots = held_by.find(np.array([key], np.uint64), np.array([2 * nth + (doc_id is None)]))
        if not held[0]:
            return None
        slot = slots[0]
        return np.fromfile(self.shards[int(slot["shard"])], f"<u{held_by.width}", int(slot["n_tokens"]), offset=int(slot["offset"]) * held_by.width)
