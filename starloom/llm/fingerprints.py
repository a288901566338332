"""Document fingerprints that compare short and long texts.

A fingerprint holds every shingle hash that lies below a fixed fraction of all
hash values. Its size follows the text's, so the part of a short document that
a much longer one contains can be estimated, and the fingerprint of joined
texts is the union of theirs. All of it runs as built-in Spark functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import shared_root

FRACTION = 1 / 2  # texts of 50 words keep about 23 hashes, enough to tell a half from a quarter
SHINGLE = 5
ROWS_PER_RANGE = 2000
MAX_CUTS = 512  # in each of two levels, so at most 262,144 ranges


def sketch(text: Column, shingle: int = SHINGLE, fraction: float = FRACTION) -> Column:
    """The sorted shingle hashes below ``fraction``; the smallest hash alone
    where none is, so that only texts without words have an empty sketch.

    Words are what ASCII white space separates. Fewer words than a shingle has
    make one shingle.
    """
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    limit = int(-(2**63) + 2**64 * fraction)

    def shingles(h: Column) -> Column:
        # try_element_at gives null beyond the end, which the hash skips.
        return F.transform(
            F.sequence(F.lit(1), F.greatest(F.size(h) - (shingle - 1), F.lit(1))),
            lambda i: F.xxhash64(*[F.get(h, i + (k - 1)) for k in range(shingle)]),
        )

    def chosen(all_hashes: Column) -> Column:
        low = F.filter(all_hashes, lambda x: x < limit)
        return F.when(F.size(low) > 0, F.array_sort(F.array_distinct(low))).otherwise(F.array(F.array_min(all_hashes)))

    # A one-element transform names an intermediate array, so that it is computed once.
    picked = F.transform(F.array(hashes), lambda h: F.when(F.size(h) > 0, F.get(F.transform(F.array(shingles(h)), chosen), F.lit(0))).otherwise(F.slice(h, 1, 0)))
    return F.get(picked, F.lit(0))


def containment(a: Column, b: Column) -> Column:
    """The estimated part of the smaller text's shingles that the other has.

    Two texts without words are alike (1); one with and one without are not (0).
    """
    smaller = F.least(F.size(a), F.size(b))
    return F.when(a == b, 1.0).when(smaller == 0, 0.0).otherwise(F.size(F.array_intersect(a, b)) / smaller)


def as_text(hashes: Column) -> Column:
    """A sketch as one string of hexadecimal digits, 16 for each hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lower(F.lpad(F.hex(h), 16, "0"))), "")


def with_next_document(docs: DataFrame, id_col: str, carry: list[str]) -> DataFrame:
    """Each row with ``next``, a struct of the columns ``carry`` of the row
    that follows by descending id; the first row follows the last.

    Rows are dealt into ranges of ids and ordered there. The first row of a
    range also visits the range before it, where it follows the last row, so
    no task sees all rows. Rows without an id come last; rows of one id are
    ordered by their contents.
    """
    key = F.struct(F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63))).alias("id"), F.xxhash64(*carry).alias("tie"))
    rows = docs.withColumn("_key", key)
    rows = _in_ranges(rows)
    tops = rows.groupBy("_range").agg(F.max("_key").alias("_top"))
    order = Window.orderBy(F.desc("_range"))  # of one row for each range
    last = F.min("_range").over(Window.partitionBy())
    tops = tops.select(F.col("_range").alias("_of"), "_top", F.coalesce(F.lag("_range").over(order), last).alias("_visits"))
    seated = rows.join(F.broadcast(tops), (F.col("_range") == F.col("_of")) & (F.col("_key") == F.col("_top")), "left")
    guest = F.struct(F.col("_visits").alias("to"), F.lit(1).alias("guest"))
    own = F.struct(F.col("_range").alias("to"), F.lit(0).alias("guest"))
    seats = F.when(F.col("_visits").isNull(), F.array(own)).otherwise(F.array(own, guest))
    seated = seated.select(*docs.columns, "_key", F.explode(seats).alias("_seat"))
    within = Window.partitionBy("_seat.to").orderBy("_seat.guest", F.desc("_key"))
    return seated.withColumn("next", F.lead(F.struct(*carry)).over(within)).where("_seat.guest = 0").select(*docs.columns, "next")


def _in_ranges(rows: DataFrame) -> DataFrame:
    """The rows with ``_range``, which ascends with ``_key.id`` and holds about
    ROWS_PER_RANGE rows.

    Ids are cut twice, first all of them and then those of each part, so that
    a row is compared with few cuts however many ranges there are.
    """
    ids = rows.select(F.col("_key.id").alias("id"))
    ranges = ids.count() // ROWS_PER_RANGE
    n = min(MAX_CUTS, math.isqrt(max(0, ranges - 1)) + 1)
    if n == 1:
        return rows.withColumn("_range", F.lit(0))
    quantiles = F.percentile_approx("id", [i / n for i in range(1, n)], 10 * n)
    above = lambda cuts, i: F.size(F.filter(cuts, lambda c: c < i))
    coarse = F.lit(ids.agg(quantiles).first()[0])
    # Approximate cuts may differ when computed again, so they are kept.
    fine = ids.groupBy(above(coarse, F.col("id")).alias("_part")).agg(quantiles.alias("_cuts")).checkpoint()
    parted = rows.withColumn("_part", above(coarse, F.col("_key.id"))).join(F.broadcast(fine), "_part")  # n rows of n cuts
    return parted.withColumn("_range", F.col("_part") * n + above(F.col("_cuts"), F.col("_key.id"))).drop("_part", "_cuts")


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of each text and of an edited version of it.

    The edit replaces the second half of a text by as many characters from the
    start of the next document by descending id (or all it has). Returns
    ``id``, ``n_chars``, ``edited`` (the text), ``sketch``, ``edited_sketch``,
    ``near_edited`` and ``near_next``, the containment between the document
    and its edited version, and the next document. Null texts are empty;
    repeated rows stay; a single document is its own successor. An empty table
    gives an empty result.
    """
    shared_root(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # Sketches are made after the exchange: they are larger than the compressed text.
    rows = with_next_document(rows, "id", ["text"])
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next.text", F.lit(1), half))
    rows = rows.select("id", F.length("text").cast("long").alias("n_chars"), edited.alias("edited"), sketch(F.col("text")).alias("sketch"), sketch(F.col("next.text")).alias("next_sketch"))
    rows = rows.withColumn("edited_sketch", sketch(F.col("edited")))
    return rows.select(
        "id", "n_chars", "edited", "sketch", "edited_sketch",
        containment(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"), containment(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
    )
