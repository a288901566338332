"""Near-duplicate groups by SimHash fingerprints.

Multi-index hashing: a fingerprint is cut into two segments, and each segment
has a table of the fingerprints that hold a value there. If two fingerprints
differ in at most ``max_bits`` bits, one of their segments differs in at most
half as many. So each fingerprint looks up the small Hamming ball around each
of its segments, and the complete distance to every match is verified.

Families of near copies can share one segment's value by the million.
Comparing them all in pairs would take the square of that. Fingerprints that
look up such a crowded value are therefore matched by a finer table, whose
keys hold the other segment too.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from xxhash import xxh64_intdigest

from starloom.llm.components import connected_components
from starloom.llm.texts import map_texts
from starloom.session import shared_root

SEGMENT_BITS = 32
SEED = 42


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased and words are what ASCII white space separates. Fewer
    words than a shingle has make one shingle; no words give 0.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle, len(words)) - 1
    spans = zip(starts[: len(words) - last].tolist(), ends[last:].tolist(), strict=True)
    h = np.fromiter((xxh64_intdigest(joined[a:b], SEED) for a, b in spans), np.uint64, len(words) - last)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(h), 1 << 16):
        ones += np.unpackbits(h[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(h), bitorder="little").view(np.uint64)[0])


def ball(bits: int, radius: int) -> list[int]:
    """Signed 64-bit masks of all changes of at most ``radius`` of ``bits`` bits."""
    masks = [sum(1 << i for i in changed) for n in range(radius + 1) for changed in combinations(range(bits), n)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _distance(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def matches(prints: DataFrame, max_bits: int, crowd: int = 64) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints (column ``print``).

    They join the same fingerprints as all pairs of at most ``max_bits``
    different bits do. Values that more than ``crowd`` fingerprints share are
    left to the finer table, so a lookup meets ``crowd`` fingerprints at most.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("max_bits must be 0 to 4")
    # The bit above a segment's own tells the two tables apart.
    low = F.col("print").bitwiseAND(F.lit((1 << SEGMENT_BITS) - 1))
    high = F.shiftrightunsigned("print", SEGMENT_BITS).bitwiseOR(F.lit(1 << SEGMENT_BITS))
    table = prints.select(F.explode(F.array(low, high)).alias("value"), "print")
    crowded = table.groupBy("value").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > crowd).select("value").checkpoint()
    entries = table.join(crowded, "value", "left_anti").select("value", F.col("print").alias("match"))
    entries = entries.unionByName(crowded.withColumn("match", F.lit(None).cast("long")))
    masks = F.explode(F.array(*map(F.lit, ball(SEGMENT_BITS, max_bits // 2))))
    lookups = table.select("value", "print", masks.alias("mask")).select(F.col("value").bitwiseXOR(F.col("mask")).alias("value"), "print")
    # Both sides of a pair find each other; one of them is enough.
    close = (F.col("match") < F.col("print")) & (_distance("match", "print") <= max_bits)
    found = lookups.join(entries, "value").where(F.col("match").isNull() | close).select(F.col("match").alias("a"), F.col("print").alias("b")).checkpoint()
    rest = found.where("a is null").select(F.col("b").alias("print")).distinct()
    return found.where("a is not null").unionByName(_matches_in_crowds(rest, max_bits))


def _matches_in_crowds(prints: DataFrame, max_bits: int) -> DataFrame:
    """The same links through keys of both segments.

    Two close fingerprints have a value between them that half of their
    changes reach from either side. All that meet under one value are linked
    to the smallest one near it, so there is one link for each entry at most.
    """
    far = sorted(ball(2 * SEGMENT_BITS, (max_bits + 1) // 2), key=lambda m: (m & (1 << 64) - 1).bit_count())
    near = len(ball(2 * SEGMENT_BITS, max_bits // 2))
    entries = prints.select("print", F.posexplode(F.array(*map(F.lit, far))).alias("nth", "mask")).select(
        F.col("print").bitwiseXOR(F.col("mask")).alias("key"), "print", (F.col("nth") < near).alias("near")
    )
    hub = F.min(F.when(F.col("near"), F.col("print"))).over(Window.partitionBy("key"))
    found = entries.select("print", hub.alias("hub")).where("hub != print")
    return found.where(_distance("hub", "print") <= max_bits).select(F.col("hub").alias("a"), F.col("print").alias("b"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 2, keep: tuple[str, ...] = ()) -> DataFrame:
    """``row`` (id and the columns ``keep``), ``print`` and ``component`` of
    each row, in whatever order.

    Fingerprints that differ in at most ``max_bits`` bits are linked, and the
    component is the smallest id that links reach; equal texts share it. Null
    texts count as empty, and all texts without words have fingerprint 0,
    which is linked like any other. Repeated rows stay. Rows without an id
    belong to components but do not name them: a component of such rows only
    is null. An empty table gives an empty result.
    """
    shared_root(docs.sparkSession)
    columns = list(dict.fromkeys([id_col, *keep]))

    def prints_of(texts: list[bytes | None]) -> dict[str, list]:
        return {"print": np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64)}

    rows = map_texts(docs, text_col, columns, StructType([StructField("print", LongType())]), prints_of).checkpoint()
    distinct = rows.groupBy("print").agg(F.min(f"row.`{id_col}`").alias("least")).checkpoint()
    roots = connected_components(matches(distinct.select("print"), max_bits))
    rooted = distinct.join(roots, distinct["print"] == roots["node"], "left").select("print", "least", F.coalesce("root", "print").alias("root"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component")), "root").select("print", "component")
    return rows.join(named, "print").select("row", "print", "component")
