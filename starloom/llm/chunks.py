"""Documents dealt into chunks that one task can hold.

Operators that compare every passage with every other send, from each chunk,
one compact list of the hashes it holds to each range of hash values, and get
back which of them also occur elsewhere. A passage that a third of all
documents share is then sent once for each chunk, not once for each document.

There is a list for each chunk and range. Up to ``MANY_CHUNKS`` chunks, more
text means more of them. Beyond that, chunks and ranges also grow, both with
the square root of the text, so that lists keep their length and the exchange
grows no faster than the text: 100 TB make chunks of about 80 MB.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 2 << 20
MANY_CHUNKS = 1 << 15


def deal_into_chunks(docs: DataFrame, id_col: str, text_col: str, chunk_bytes: int = CHUNK_BYTES) -> tuple[DataFrame, int]:
    """``chunk``, ``id`` and ``text`` of each row, at least about
    ``chunk_bytes`` of text to a chunk, and the bits of a hash that name its
    range.

    Rows of one id share a chunk; rows without an id are dealt by their text.
    """
    total = docs.agg(F.sum(F.octet_length(text_col)).alias("b"), F.count(F.lit(1)).alias("n")).first()
    n, bits = plan_exchange((total["b"] or 0) + 64 * total["n"], chunk_bytes)
    key = F.when(F.col(id_col).isNull(), F.xxhash64(text_col)).otherwise(F.xxhash64(id_col))
    return docs.select(F.pmod(key, F.lit(n)).cast("long").alias("chunk"), F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")), bits


def plan_exchange(size: int, chunk_bytes: int) -> tuple[int, int]:
    """The number of chunks for ``size`` bytes, and the bits that name a range
    of hashes. A range gets the hashes of four small chunks or one large one."""
    small = max(1, size // chunk_bytes)
    chunks = small if small <= MANY_CHUNKS else math.isqrt(MANY_CHUNKS * small)
    return chunks, math.ceil(math.log2(max(1, min(small / 4, chunks))))


def by_range(sorted_hashes: np.ndarray, bits: int) -> list[tuple[int, int, int]]:
    """(range, first, end) for each range that has hashes."""
    if not len(sorted_hashes):
        return []
    part = (sorted_hashes >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(sorted_hashes), np.int64)
    cuts = np.flatnonzero(np.diff(part)) + 1
    starts = np.concatenate(([0], cuts))
    ends = np.concatenate((cuts, [len(part)]))
    return list(zip(part[starts].tolist(), starts.tolist(), ends.tolist(), strict=True))
