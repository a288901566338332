"""Credentials in documents, told apart from examples by who holds them.

Patterns find candidates in every text. Candidate values are then counted over
the whole corpus, by distinct repositories and owners: a value that many
of either hold is a widely copied example, one that few hold looks live. Copies
of a document count once, since they say nothing about the values in it.
Strings that merely look random count as secrets only if they are specific to
an owner in this way.

Everything runs as built-in Spark functions. Match positions come from the
lengths of the texts between matches, which ``split`` gives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import shared_root

# Kinds in the order in which equal starts are listed: pattern, and the group that holds the value.
PATTERNS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2),
    "access": (r"AKIA[A-Z0-9]{16,}", 0),
    "hex": (r"[0-9a-f]{24,}", 0),
    # A long run with a digit, a capital and a small letter.
    "random": (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{20,}", 0),
}
BASE_KINDS = ("assign", "access", "hex")
KINDS = tuple(PATTERNS)
MIN_ASSIGNED = 6  # characters of an assigned value
MAX_OWNERS = 2  # more owners than these share an example
MAX_REPOSITORIES = 10  # and so do more repositories, even of one owner
MASK = "[secret]"


def _match(*values: Column) -> Column:
    return F.struct(*[v.alias(n) for v, n in zip(values, ("nth", "before", "size", "digest", "length"), strict=True)])


def _matches(text: Column, nth: int) -> Column:
    """``before`` (characters since the last match), ``size``, and the
    ``digest`` and ``length`` of the value, of each match of the nth kind. The
    value itself goes no further."""
    pattern, group = PATTERNS[KINDS[nth]]
    found = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("before"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )
    found = F.filter(found, lambda m: m["match"].isNotNull())
    return F.when(text.rlike(pattern), F.transform(found, lambda m: _match(F.lit(nth), m["before"], F.length(m["match"]), F.unhex(F.sha2(m["value"].cast("binary"), 256)), F.length(m["value"]))))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repository_col: str = "doc_id", owner_col: str = "source", max_owners: int = MAX_OWNERS, max_repositories: int = MAX_REPOSITORIES) -> tuple[DataFrame, DataFrame]:
    """All documents (``row``, ``id``, ``text_hash``), and the secrets found:
    ``row``, ``id``, ``text_hash``, ``kind``, ``start``, ``end``, ``digest``,
    ``length``, ``repositories``, ``owners`` and ``live``.

    ``start`` and ``end`` (exclusive) are code points of the whole match. The
    secret value is its last ``length`` characters and is known by its SHA-256
    ``digest`` alone, so no secret is stored on the way. ``live`` means that at most ``max_owners`` owners and ``max_repositories``
    repositories hold the value; equal texts count as one repository with one
    owner. Strings that only look random are listed if they are live and
    overlap no other match. Null and empty texts hold nothing. Repeated documents are listed
    row by row. Unknown owners and repositories are not counted.
    """
    shared_root(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    none = F.slice(F.array(_match(F.lit(0), F.lit(0), F.lit(0), F.lit(b""), F.lit(0))), 1, 0)
    scanned = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"),
        F.col(repository_col).cast("string").alias("repository"), F.col(owner_col).cast("string").alias("owner"),
        F.concat(*[F.coalesce(_matches(text, n), none) for n in range(len(KINDS))]).alias("found"),
    ).checkpoint()
    every = scanned.select("row", "id", "text_hash", "repository", "owner", F.posexplode("found").alias("order", "m")).select("*", "m.*").drop("m")
    up_to = Window.partitionBy("row", "nth").orderBy("order").rowsBetween(Window.unboundedPreceding, 0)
    placed = every.withColumn("end", F.sum(F.col("before") + F.col("size")).over(up_to)).withColumn("start", F.col("end") - F.col("size"))
    placed = placed.where((F.col("nth") != KINDS.index("assign")) | (F.col("length") >= MIN_ASSIGNED))
    in_order = Window.partitionBy("row").orderBy("start", "nth")
    loose = F.col("nth") >= len(BASE_KINDS)
    ended = F.max(F.when(~loose, F.col("end"))).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    begins = F.first(F.when(~loose, F.col("start")), ignorenulls=True).over(in_order.rowsBetween(0, Window.unboundedFollowing))
    overlaps = loose & (F.coalesce(ended > F.col("start"), F.lit(False)) | F.coalesce(begins < F.col("end"), F.lit(False)))
    placed = placed.withColumn("overlaps", overlaps).where("not overlaps").drop("overlaps", "order", "before", "size").checkpoint()

    texts = placed.groupBy("digest", "text_hash").agg(F.min("repository").alias("repository"), F.min("owner").alias("owner"))
    held = texts.groupBy("digest").agg(F.count_distinct("repository").alias("repositories"), F.count_distinct("owner").alias("owners")).checkpoint()
    known = placed.join(held, "digest").withColumn("live", (F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories)).where(~loose | F.col("live"))
    kind = F.element_at(F.array(*map(F.lit, KINDS)), F.col("nth") + 1)
    return scanned.select("row", "id", "text_hash"), known.select("row", "id", "text_hash", kind.alias("kind"), "start", "end", "digest", "length", "repositories", "owners", "live")


def list_secrets(documents: DataFrame, secrets: DataFrame) -> DataFrame:
    """``id`` and ``secrets`` (``start``, ``nth``, ``kind``, ``end``, ``live``
    in order) of every document, from what ``find_secrets`` returns."""
    nth = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    lists = secrets.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", nth.alias("nth"), "kind", "end", "live"))).alias("secrets"))
    return documents.join(lists, "row", "left").select("id", F.coalesce("secrets", F.slice(F.array(F.lit(None).cast(lists.schema["secrets"].dataType.elementType)), 1, 0)).alias("secrets"))


def mask_live_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repository_col: str = "doc_id", owner_col: str = "source") -> DataFrame:
    """The documents with every live secret's value replaced by ``MASK``, where
    it was found and nowhere else.

    Widely copied examples stay, as do all columns, rows and texts
    without live secrets.
    """
    _, secrets = find_secrets(docs, id_col, text_col, repository_col, owner_col)
    span = F.struct((F.col("end") - F.col("length")).cast("int").alias("start"), F.col("end").cast("int").alias("end"))
    spans = secrets.where("live").groupBy(F.col("text_hash").alias("_hash")).agg(F.array_sort(F.collect_set(span)).alias("_spans"))
    text = F.col(f"_doc.`{text_col}`")

    def cut(done: Column, s: Column) -> Column:
        # Spans that overlap get one mask.
        clear = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        masked = F.when(s["start"] >= done["at"], F.concat(done["text"], clear, F.lit(MASK))).otherwise(done["text"])
        return F.struct(masked.alias("text"), F.greatest(done["at"], s["end"]).alias("at"))

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    masked = F.aggregate("_spans", start, cut, lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc"), F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("_hash"))
    joined = rows.join(spans, "_hash", "left").withColumn("_masked", F.when(F.col("_spans").isNull(), F.col(f"_doc.`{text_col}`")).otherwise(masked))
    return joined.select(*[(F.col("_masked") if c == text_col else F.col(f"_doc.`{c}`")).alias(c) for c in docs.columns])
