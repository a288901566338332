"""Packing tokenized documents into training sequences of fixed length.

Shortest-pack-first over the length histogram: documents are counted by their
number of tokens, and only these counts are packed. Lengths are placed longest
first, each into the pack with the most room, and packs with the same content
are kept as one pattern with a count. Patterns are then joined back to the
documents by rank: the n-th document of a length takes the n-th place that the
patterns have for that length. The histogram has one entry per possible
length, so packing takes the same time for any number of documents.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from starloom.llm.texts import map_texts
from starloom.session import shared_root

PIECES_PER_GROUP = 1024  # of one length that are ranked together: 4 MB of full sequences

# How byte-level BPE splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_level_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Tokens by their bytes, and the special tokens, of a byte-level BPE
    tokenizer file whose ids follow the order of its merges."""
    with open(path, encoding="utf-8") as f:
        tokenizer = json.load(f)
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    byte_of = {chr(b): b for b in printable}
    byte_of.update({chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in byte_of.values())})
    special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
    return {bytes(byte_of[c] for c in t): i for t, i in tokenizer["model"]["vocab"].items() if t not in special}, special


class Tokenize:
    """Turns texts into token ids; sent to tasks with its vocabulary."""

    def __init__(self, path: str) -> None:
        self.ranks, self.special = byte_level_vocabulary(path)
        self._encoding = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_encoding": None}

    def __call__(self, text: str) -> list[int]:
        if self._encoding is None:
            import tiktoken

            self._encoding = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens=self.special)
        return self._encoding.encode(text, allowed_special="all", disallowed_special=())


def pack_lengths(histogram: Mapping[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns (lengths that share a sequence) and how often each is used."""
    packs: dict[int, dict[tuple[int, ...], int]] = {}  # by room left

    def put(room: int, pattern: tuple[int, ...], count: int) -> None:
        packs.setdefault(room, {})
        packs[room][pattern] = packs[room].get(pattern, 0) + count

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            room = max(packs, default=0)
            if room < length:
                put(capacity - length, (length,), left)
                break
            pattern, count = packs[room].popitem()
            if not packs[room]:
                del packs[room]
            used = min(count, left)
            put(room - length, (*pattern, length), used)
            if used < count:
                put(room, pattern, count - used)
            left -= used
    return [(p, n) for same in packs.values() for p, n in same.items()]


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 2048,
    end_id: int = 1,
) -> DataFrame:
    """The pieces of all documents and where each lies in the sequences:
    ``id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``,
    ``sequence_id``, ``offset`` and the token ``ids``.

    Each document's tokens, with ``end_id`` last, are cut at multiples of
    ``capacity``; every token lies in one piece, and pieces fill their
    sequence without gaps from 0. Null and empty texts are the end token
    alone. Repeated rows are packed one by one, rows without an id too. An
    empty table gives an empty result.
    """
    shared_root(docs.sparkSession)
    tokenize = Tokenize(tokenizer_file)
    fields = [StructField(n, LongType()) for n in ("start", "length", "ids_crc32", "doc_tokens")]
    piece = StructType([*fields, StructField("ids", BinaryType())])
    # Until the pieces have their places, ids take two bytes each where all of the vocabulary fits.
    packed = "<u2" if max(end_id, *tokenize.ranks.values(), *tokenize.special.values()) < 2**16 else "<u4"

    def cut(texts: list[bytes | None]) -> dict[str, list]:
        out = []
        for text in texts:
            ids = np.array([*tokenize(text.decode("utf-8", "replace") if text else ""), end_id], "<u4")
            out.append([
                {"start": i, "length": len(part), "ids_crc32": crc32(part.tobytes()), "doc_tokens": len(ids), "ids": part.astype(packed).tobytes()}
                for i in range(0, len(ids), capacity)
                for part in [ids[i : i + capacity]]
            ])
        return {"pieces": out}

    found = map_texts(docs, text_col, [id_col], StructType([StructField("pieces", ArrayType(piece))]), cut)
    pieces = found.select(F.col(f"row.`{id_col}`").alias("id"), F.explode("pieces").alias("p")).select("id", "p.*").checkpoint()
    histogram = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}
    places = _Places(pack_lengths(histogram, capacity))

    # Ranks within a length, counted salt by salt. The salts follow the most
    # frequent length, which is thus spread over as many tasks as it needs.
    salts = max(histogram.values(), default=0) // PIECES_PER_GROUP + 1
    pieces = pieces.withColumn("salt", F.pmod(F.xxhash64("id", "start", "ids_crc32"), F.lit(salts)))
    counts = pieces.groupBy("length", "salt").count()
    earlier = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", "salt", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("base"))
    own = Window.partitionBy("length", "salt").orderBy("id", "start", "ids_crc32")
    ranked = pieces.withColumn("nth", F.row_number().over(own) - 1).join(bases, ["length", "salt"]).withColumn("rank", F.col("nth") + F.col("base"))
    return _seat(ranked, places, packed).select("id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids")


class _Places:
    """The places that patterns have for each length, in runs of consecutive
    ranks and sequences. Places are numbered through, length by length."""

    def __init__(self, patterns: list[tuple[tuple[int, ...], int]]) -> None:
        runs, sequence = [], 0
        for pattern, count in patterns:
            offset = 0
            for length in pattern:
                runs.append((length, count, sequence, offset))
                offset += length
            sequence += count
        runs.sort(key=lambda r: r[0])
        length, count, self.sequence, self.offset = np.array(runs, np.int64).reshape(-1, 4).T
        self.first = np.cumsum(count) - count
        self.lengths, at = np.unique(length, return_index=True)
        self.bases = self.first[at]

    def of(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the piece with each rank among those of its length."""
        place = self.bases[np.searchsorted(self.lengths, length)] + rank
        run = np.searchsorted(self.first, place, side="right") - 1
        return self.sequence[run] + place - self.first[run], self.offset[run]


def _seat(ranked: DataFrame, places: _Places, packed: str) -> DataFrame:
    """Give each ranked piece its place, and its ids, which come as ``packed``
    numbers, as a list."""

    def seat(batches):
        for b in batches:
            length = b.column("length").to_numpy()
            sequence, offset = places.of(length, b.column("rank").to_numpy())
            tokens = np.frombuffer(b"".join(b.column("ids").to_pylist()), packed).astype("<i4")
            ids = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(length)).astype(np.int32)), pa.array(tokens))
            rest = b.drop_columns(["ids"])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(sequence), pa.array(offset), ids], [*rest.schema.names, "sequence_id", "offset", "ids"])

    added = [StructField("sequence_id", LongType()), StructField("offset", LongType()), StructField("ids", ArrayType(IntegerType()))]
    return ranked.mapInArrow(seat, StructType([*ranked.drop("ids").schema.fields, *added]))
