"""Vectors compressed to short codes by product quantization.

Each vector is cut into parts, and each part is replaced by the number of the
nearest entry in a codebook for its position. Codebooks are trained by Lloyd's
rounds over members that stay where they are: rows are partitioned by
position, entry and a salt, so the owner of an entry updates it from the parts
that it already holds. Assigning parts anew then moves only those that changed
their entry; all others stay in place. Members travel and rest in blocks, one
for each owner, not as single rows.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import new_work_folder

SCALE = 256
# Larger components could not be compared exactly in 64 bits.
LIMIT = float(1 << 20)
OWNER_PARTS = 1 << 17

BLOCKS = "position int, entry int, salt int, moved boolean, n long, total array<long>, rows binary, parts binary"


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The entry nearest to each part, of equally near ones the first, and its
    squared distance."""
    entry, error = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
    for i in range(0, len(parts), 4096):
        far = sum((parts[i : i + 4096, d, None] - entries[None, :, d]) ** 2 for d in range(parts.shape[1]))
        best = far.argmin(axis=1)
        entry[i : i + 4096], error[i : i + 4096] = best, far[np.arange(len(best)), best]
    return entry, error


def _blocks(position: int, rows: np.ndarray, parts: np.ndarray, entry: np.ndarray, salts: int, moved: bool) -> list[dict]:
    """Members as one block for each owner, with their number and their sum."""
    owner = entry * salts + rows % salts
    order = np.argsort(owner, kind="stable")
    cuts = np.flatnonzero(np.diff(owner[order], prepend=-1, append=-1))
    out = []
    for i, j in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
        own, first = order[i:j], int(owner[order[i]])
        out.append({
            "position": position, "entry": first // salts, "salt": first % salts, "moved": moved, "n": j - i,
            "total": parts[own].sum(axis=0).tolist(), "rows": rows[own].tobytes(), "parts": parts[own].astype("<i4").tobytes(),
        })
    return out


def _members(block: dict, width: int) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(block["rows"], "<i8"), np.frombuffer(block["parts"], "<i4").reshape(-1, width).astype(np.int64)


def _settle(vectors: DataFrame, books: np.ndarray, salts: int) -> DataFrame:
    """The parts of all vectors in blocks for the owners of their first entries."""
    positions, _, width = books.shape

    def settle(batches):
        for b in batches:
            rows = b.column("row").to_numpy()
            whole = b.column("vector").flatten().to_numpy().astype(np.int64).reshape(len(rows), positions, width)
            found = [x for p in range(positions) for x in _blocks(p, rows, whole[:, p], nearest(whole[:, p], books[p])[0], salts, True)]
            if found:
                yield from pa.Table.from_pylist(found, _arrow_blocks()).to_batches()

    return vectors.select("row", "vector").mapInArrow(settle, BLOCKS)


def _reassign(members: DataFrame, books: np.ndarray, salts: int) -> DataFrame:
    """Each block without the members that now have another entry, and blocks
    of those for their new owners."""

    def reassign(batches):
        for b in batches:
            found = []
            for block in b.to_pylist():
                p = block["position"]
                rows, parts = _members(block, books.shape[2])
                entry = nearest(parts, books[p])[0]
                stays = entry == block["entry"]
                for part, moved in ((stays, False), (~stays, True)):
                    found += _blocks(p, rows[part], parts[part], entry[part], salts, moved)
            if found:
                yield from pa.Table.from_pylist(found, _arrow_blocks()).to_batches()

    return members.mapInArrow(reassign, BLOCKS)


def _arrow_blocks() -> pa.Schema:
    kinds = {"position": pa.int32(), "entry": pa.int32(), "salt": pa.int32(), "moved": pa.bool_(), "n": pa.int64(), "total": pa.list_(pa.int64())}
    return pa.schema([*kinds.items(), ("rows", pa.binary()), ("parts", pa.binary())])


def _updated(members: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry as the mean of its members, rounded down. Owners add up what
    they hold; only their sums meet."""
    owners = members.groupBy("position", "entry", "salt").agg(F.sum("n").alias("n"), *[F.sum(F.col("total")[d]).alias(f"t{d}") for d in range(books.shape[2])])
    sums = owners.groupBy("position", "entry").agg(F.sum("n"), *[F.sum(f"t{d}") for d in range(books.shape[2])])
    books = books.copy()
    for position, entry, n, *total in sums.collect():  # at most one row for each entry
        books[position, entry] = [t // n for t in total]
    return books


def _codes(members: DataFrame, books: np.ndarray) -> DataFrame:
    """``row``, ``code`` and ``error`` of each vector, from its parts' last
    assignment."""
    positions = books.shape[0]

    def assign(batches):
        for b in batches:
            for block in b.to_pylist():
                rows, parts = _members(block, books.shape[2])
                entry, error = nearest(parts, books[block["position"]])
                yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(np.full(len(rows), block["position"], np.int32)), pa.array(entry), pa.array(error)], ["row", "position", "entry", "error"])

    assigned = members.mapInArrow(assign, "row long, position int, entry long, error long")
    # Eight entries of two hexadecimal digits to a number.
    words = [F.bit_or(F.when(F.expr(f"position div 8 = {w}"), F.expr("shiftleft(entry, 8 * (7 - position % 8))")).otherwise(F.lit(0))).alias(f"w{w}") for w in range(-(-positions // 8))]
    gathered = assigned.groupBy("row").agg(*words, F.sum("error").alias("error"))
    digits = F.concat(*[F.lpad(F.hex(f"w{w}"), 16, "0") for w in range(len(words))])
    return gathered.select("row", F.lower(F.substring(digits, 1, 2 * positions)).alias("code"), "error")


def _written(spark: SparkSession, table: DataFrame, folder: str) -> DataFrame:
    table.write.parquet(folder)
    return spark.read.parquet(folder)


def compress_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    keep: tuple[str, ...] = (),
    positions: int = 16,
    entries: int = 64,
    rounds: int = 2,
) -> tuple[DataFrame, np.ndarray]:
    """The codes of all vectors, and the codebooks (position, entry, component).

    A code has two hexadecimal digits for each of the ``positions`` parts.
    Each row of the first table has ``row`` (a struct of the id and the columns
    ``keep``), ``code`` and ``error``, the squared distance between the vector
    and what its code stands for. Components are taken as floor(256 * x).

    The codebooks start from the ``entries`` (up to 256) vectors with the
    smallest ids; entries that no part chooses stay as they are. Rows are left
    out if their vector is null or empty, holds null, infinite or undefined
    components or one of 2**20 or more, or has another length than the vector
    with the smallest id. That length has to be a multiple of ``positions``.
    Repeated rows and ids get one code each. Of equal ids the smaller vector
    comes first, and rows without an id come last. An empty table gives an
    empty result and empty codebooks.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    spark = vectors.sparkSession
    work = new_work_folder(spark, "vector_codes")
    vector = F.col(f"`{vector_col}`")
    sound = (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < LIMIT))
    row = F.struct(*[F.col(f"`{c}`") for c in dict.fromkeys((id_col, *keep))]).alias("keys")
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    kept = vectors.where(sound).select(row, F.col(f"`{id_col}`").alias("id"), scaled.alias("vector"))
    kept = _written(spark, kept.withColumn("row", F.monotonically_increasing_id()), f"{work}/vectors")

    first = kept.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries)
    first = [r.vector for r in first.select("vector").collect()]
    width = len(first[0]) if first else positions
    if width % positions:
        raise ValueError(f"vectors of {width} components can't be cut into {positions} equal parts")
    books = np.array([v for v in first if len(v) == width], np.int64).reshape(-1, positions, width // positions).transpose(1, 0, 2)
    if not first:
        return kept.select(F.col("keys").alias("row"), F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), books
    kept = kept.where(F.size("vector") == width)
    salts = max(1, -(-kept.count() // OWNER_PARTS))

    owner = ("position", "entry", "salt")
    members = _written(spark, _settle(kept, books, salts).repartition(*owner), f"{work}/members")
    for n in range(rounds):
        books = _updated(members, books)
        if n + 1 < rounds:
            assigned = _written(spark, _reassign(members, books, salts), f"{work}/round{n}")
            members = assigned.where("not moved").unionByName(assigned.where("moved").repartition(*owner))
    coded = _codes(members, books).join(kept.select("row", "keys"), "row")
    return coded.select(F.col("keys").alias("row"), "code", "error"), books


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components, in decimal, by position and entry."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def with_group_error(coded: DataFrame, group: str) -> DataFrame:
    """``group_error``: the errors of all rows with an equal ``group``, a column
    or field, added up. Rows without one form a group."""
    work = new_work_folder(coded.sparkSession, "group_errors")
    coded = _written(coded.sparkSession, coded, f"{work}/codes")
    sums = coded.groupBy(F.col(group).alias("_group")).agg(F.sum("error").alias("group_error"))
    # Written first, so that Spark knows its size and can split a frequent group if it is large.
    sums = _written(coded.sparkSession, sums, f"{work}/sums")
    return coded.join(sums, F.col(group).eqNullSafe(F.col("_group"))).drop("_group")
