"""Web pages in WARC archives, written and read in parallel.

Writing: every page becomes one record. Of pages with equal payloads one is
stored, and the others become revisit records that refer to it.

Reading: archives are split like any text file, at the line that opens each
record. Since a payload may hold that line too, every piece is only a
candidate: its header says where the next record should start. Jumping from
successor to successor, from the start of each file, reaches exactly the true
records; pieces in between belong to the payload before them.
"""

from __future__ import annotations

from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import new_work_folder

OPENING = "WARC/1."  # versions 1.0 and 1.1
MAGIC = OPENING + "1\r\n"
RECORD_END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a binary column in base 32, as archives state digests."""
    digest = F.sha1(payload)
    # Five hexadecimal digits make four of base 32.
    groups = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", min_revisit_bytes: int = 0, compression: str = "gzip") -> None:
    """Write one record per page into new archives in ``folder``.

    Of equal payloads of at least ``min_revisit_bytes``, the page with the
    smallest id is stored in full (each of them, if it repeats), and the
    others revisit it. Pages without an id revisit a page that has one, and
    are stored in full where there is none. A null payload is empty, a null
    address is left out. Other columns are ignored. Without compression large
    archives can be read by several tasks each.
    """
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    rows = pages.select(
        F.col(id_col).cast("string").alias("page"),
        F.col(id_col).alias("id"),
        F.regexp_replace(url_col, r"[\r\n]+", " ").alias("url"),
        payload.alias("payload"),
        F.octet_length(payload).alias("size"),
        base32_sha1(payload.cast("binary")).alias("digest"),
    )
    spark = pages.sparkSession
    # Only digests that occur more than once matter. Written first, their list joins without an
    # aggregate beside the payloads, so Spark can broadcast it if small and split a frequent payload if not.
    repeated = rows.where(F.col("size") >= min_revisit_bytes).groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    work = new_work_folder(spark, "repeated_payloads")
    repeated.select("digest", "first").write.parquet(work)
    firsts = spark.read.parquet(work)
    kept = F.col("first").isNull() | F.col("id").eqNullSafe(F.col("first"))
    now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def line(name: str, value: Column | str) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value, F.lit("\r\n")), F.lit(""))

    name = F.regexp_replace(F.md5(F.concat_ws(" ", "page", "url", "digest").cast("binary")), "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "<urn:uuid:$1-$2-$3-$4-$5>")
    common = [line("WARC-Record-ID", name), line("WARC-Date", now), line("WARC-Target-URI", F.col("url")), line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))), line("X-Page-ID", F.col("page"))]
    response = F.concat(F.lit(MAGIC), line("WARC-Type", "response"), *common, line("Content-Type", "text/html"), line("Content-Length", F.col("size").cast("string")), F.lit("\r\n"), F.col("payload"))
    revisit = F.concat(
        F.lit(MAGIC), line("WARC-Type", "revisit"), *common, line("WARC-Profile", PROFILE), line("X-Refers-To-Page-ID", F.col("first").cast("string")),
        line("X-Payload-Length", F.col("size").cast("string")), line("Content-Length", "0"), F.lit("\r\n"),
    )
    records = rows.join(firsts, "digest", "left").select(F.when(kept, response).otherwise(revisit).alias("record"))
    records.write.option("lineSep", RECORD_END).option("compression", compression).text(folder)


def _follow(table: pa.Table) -> pa.Table:
    """The pieces of one file that are no whole record by themselves, each with
    the true record it belongs to, or none."""
    order = np.lexsort((table.column("nth").to_numpy(), table.column("block").to_numpy()))
    nth, size = table.column("nth").to_numpy()[order], table.column("size").to_numpy()[order]
    span = table.column("span").to_numpy()[order]
    n = len(nth)
    start = np.cumsum(size + len(OPENING)) - size - 2 * len(OPENING)
    successor = np.searchsorted(start, start + span)
    found = (span > 0) & (successor < n)
    found[found] = start[successor[found]] == (start + span)[found]
    jump = np.append(np.where(found, successor, n), n)
    reached = np.zeros(n + 1, bool)
    reached[np.flatnonzero(start == 0)[:1]] = True
    for _ in range(n.bit_length() + 1):  # each pass doubles the length of the jumps
        reached[jump[reached]] = True
        jump = jump[jump]
    reached = reached[:n] & (span > 0)
    owner = np.maximum.accumulate(np.where(reached, np.arange(n), -1))
    inside = (owner >= 0) & (start < start[owner] + span[owner])
    rest = ~(reached & (span == size + len(OPENING)))
    return pa.table({"nth": nth[rest], "record": pa.array(nth[owner[rest]], mask=~inside[rest])})


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records in the archives of ``folder``: ``header``, ``payload``,
    ``payload_bytes`` and ``payload_digest``. Revisit records have an empty
    payload; that of the page they refer to is in its own record.

    Archives of versions 1.0 and 1.1 are read, also side by side. A file is
    followed from its start until a record ends where no other begins. Bytes
    after that are not records.
    """
    work = new_work_folder(spark, "records")
    pieces = spark.read.option("lineSep", OPENING).text(folder).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("nth"), "value"
    )
    header = F.substring_index("value", RECORD_END, 1)
    length = F.regexp_extract(header, r"(?im)^Content-Length: *(\d{1,15})", 1)
    opens = F.col("value").rlike("^[01]\r\n") & (length != "")
    span = len(OPENING) + F.octet_length(header) + len(RECORD_END) + F.when(opens, length.cast("long")) + len(RECORD_END)
    # Pieces are numbered once and kept compressed, with their payloads.
    pieces.select("*", F.octet_length("value").cast("long").alias("size"), F.coalesce(span, F.lit(0)).cast("long").alias("span")).write.option("compression", "zstd").parquet(f"{work}/pieces")
    pieces = spark.read.parquet(f"{work}/pieces")
    # Few pieces are no record by themselves. Written first, their list is known to be small and the payloads need no shuffle.
    pieces.select("file", "block", "nth", "size", "span").groupBy("file").applyInArrow(_follow, "nth long, record long").write.parquet(f"{work}/parts")
    parts = spark.read.parquet(f"{work}/parts")
    single = pieces.join(parts, "nth", "left_anti").select("value")
    # Payloads that hold the opening line came in parts, which are joined by it again.
    joined = pieces.join(parts.where("record is not null"), "nth").groupBy("record").agg(F.array_sort(F.collect_list(F.struct("nth", "value"))).alias("parts"))
    records = single.unionByName(joined.select(F.array_join("parts.value", OPENING).alias("value"))).select(header.alias("header"), "value", length.cast("int").alias("length"))
    payload = F.expr("substring(cast(value as binary), octet_length(header) + 5, length)")
    return records.select(F.expr("substring(header, 4)").alias("header"), payload.alias("payload")).select("header", "payload", F.octet_length("payload").cast("long").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest"))


def header_field(name: str) -> Column:
    """A field of ``header``, or null."""
    value = F.regexp_extract("header", rf"(?im)^{name}: *([^\r\n]*)", 1)
    return F.when(F.col("header").rlike(rf"(?im)^{name}:"), value)
