import base64
import hashlib
import random

from starloom.llm.warc import MAGIC, header_field, read_archives, write_archives

# Made-up payloads that imitate records, to mislead a reader that trusts the opening line.
FAKE = f"before {MAGIC}WARC-Type: response\r\nX-Page-ID: 666\r\nContent-Length: 5\r\n\r\nabcde\r\n\r\n after"


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_round_trip(spark, tmp_path):
    rng = random.Random(3)
    rows = [(i, f"http://x/{i}", rng.choice(["é", "a", "\r\n", "<p>"]) * rng.randint(0, 400) + str(i)) for i in range(300)]
    rows += [(400 + i, "http://fake", FAKE + str(i % 3)) for i in range(9)] + [(500, None, None), (501, "u", ""), (None, "u", ""), (None, "w\r\nX-Page-ID: 9", "alone"), (3, *rows[3][1:]), (502, "u", MAGIC), (503, "u", MAGIC * 3 + "\r\n\r\n")]
    least = {}
    for i, _, t in rows:
        if i is not None:
            least[t or ""] = min(i, least.get(t or "", i))
    wanted = []
    for i, _, t in rows:
        first = least.get(t or "")
        kept = first is None or first == i
        wanted.append((i, len((t or "").encode()), digest(t), "response" if kept else "revisit", None if kept else first))
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for compression, split in (("gzip", old), ("none", "2000b")):
        folder = str(tmp_path / compression)
        write_archives(pages.coalesce(2), folder, compression=compression)
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        revisit = header_field("WARC-Type") == "revisit"
        got = read_archives(spark, folder).select(header_field("X-Page-ID"), "payload_bytes", "payload_digest", header_field("WARC-Type"), header_field("X-Refers-To-Page-ID"), header_field("X-Payload-Length"), header_field("WARC-Payload-Digest"), revisit).collect()
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
        number = lambda x: None if x is None else int(x)
        found = [(number(r[0]), number(r[5]) if r[7] else r[1], r[6].removeprefix("sha1:"), r[3], number(r[4])) for r in got]
        assert sorted(found, key=repr) == sorted(wanted, key=repr)
        assert all(r[7] or r[2] == r[6].removeprefix("sha1:") for r in got)
        payloads = read_archives(spark, folder).where(header_field("WARC-Type") == "response").select(header_field("X-Page-ID"), "payload").collect()
        assert sorted(((number(r[0]), bytes(r[1])) for r in payloads), key=repr) == sorted(((i, (t or "").encode()) for (i, _, t), w in zip(rows, wanted, strict=True) if w[3] == "response"), key=repr)


def test_empty_table(spark, tmp_path):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "a"))
    assert read_archives(spark, str(tmp_path / "a")).collect() == []


def test_reads_version_1_0(spark, tmp_path):
    """An archive written by hand for this test, with records of both versions."""

    def record(version, kind, payload):
        return f"WARC/{version}\r\nWARC-Type: {kind}\r\nContent-Length: {len(payload.encode())}\r\n\r\n{payload}\r\n\r\n"

    kept = [("1.0", "warcinfo", "software: none\r\n"), ("1.0", "response", "é and " + record("1.0", "response", "inner")), ("1.1", "response", "WARC/1. x"), ("1.0", "response", "")]
    (tmp_path / "old.warc").write_bytes("".join(record(*r) for r in kept).encode())
    got = read_archives(spark, str(tmp_path)).select(header_field("WARC-Type"), "payload", "header").collect()
    assert sorted((r[0], bytes(r[1]).decode()) for r in got) == sorted(r[1:] for r in kept)
    assert all(r.header.startswith("WARC-Type: ") for r in got)


def test_a_frequent_payload_is_not_gathered(spark, tmp_path):
    """Payloads are joined with the list of repeated digests where they are."""
    pages = spark.range(0, 4000, 1, 8).selectExpr("id page_id", "'u' url", "if(id % 4 = 0, 'same', concat('p', id)) html")
    write_archives(pages, str(tmp_path / "a"), compression="none")
    sizes = [f.stat().st_size for f in (tmp_path / "a").glob("part-*")]
    assert len(sizes) == 8 and max(sizes) < 1.2 * min(sizes)
    kinds = read_archives(spark, str(tmp_path / "a")).groupBy(header_field("WARC-Type").alias("k")).count().collect()
    assert {r.k: r["count"] for r in kinds} == {"response": 3001, "revisit": 999}
