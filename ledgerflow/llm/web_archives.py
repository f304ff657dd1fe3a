"""Web archive (WARC) files: writing pages and reading records back in parallel.

An archive is read in blocks, so a task meets the start of a record anywhere, and
page text can hold what looks like one.  Tasks therefore only propose records, each
with the place where the next must begin.  Jumping along these places from the start
of the file, over twice as many records each time, keeps the true ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.recovery import checkpointed, sized_for_join

MAGIC = "WARC/1.1\r\n"
END = "\r\n\r\n"
HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + END
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
#: Records in one archive file, at most.
FILE_RECORDS = 100_000


def base32(sha1: Column) -> Column:
    """A hexadecimal SHA-1 in base 32, as archives write it."""
    letters = F.array(*map(F.lit, BASE32))

    def letter(digits: Column, k: Column) -> Column:
        # Five hexadecimal digits hold four letters.
        twenty_bits = F.conv(F.substr(digits, F.floor(k / 4).cast("int") * 5 + 1, F.lit(5)), 16, 10).cast("long")
        return F.element_at(letters, (F.floor(twenty_bits / F.pow(F.lit(32), 3 - k % 4)) % 32 + 1).cast("int"))

    return F.transform(F.array(sha1), lambda digits: F.array_join(
        F.transform(F.sequence(F.lit(0), F.lit(31)), lambda k: letter(digits, k)), ""))[0]


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   least_bytes: int = 0, date: str = "2024-01-01T00:00:00Z", file_records: int = FILE_RECORDS) -> None:
    """Write one record per page to archive files in the new folder ``path``.

    Of pages with equal content of at least ``least_bytes``, that with the smallest
    id gets a response record, and the others records that revisit it.  Null content
    is empty, a null address is left out, and control characters in one are escaped.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"),
                        F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("html"))
    digests = rows.select("id", "url", F.octet_length("html").alias("size"), F.sha1("html").alias("sha"))
    originals = digests.where(F.col("size") >= least_bytes).groupBy("sha").agg(
        F.min("id").alias("original"), F.count("*").alias("copies")).where("copies > 1")
    revisits = checkpointed(digests.where(F.col("size") >= least_bytes).join(originals, "sha").where("id <> original").select("id", "url", "sha", "original"))

    def record(kind: str, digest: Column, length: Column, body: Column, *more: Column) -> Column:
        url = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
        return F.concat(
            F.lit(f"{MAGIC}WARC-Type: {kind}\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(f">\r\nWARC-Date: {date}\r\n"),
            F.coalesce(F.concat(F.lit("WARC-Target-URI: "), url, F.lit("\r\n")), F.lit("")), *more,
            F.lit("WARC-Payload-Digest: sha1:"), digest, F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "),
            length.cast("string"), F.lit(END), body)

    # Rows may share an id but differ in content.
    responses = rows.withColumn("sha", F.sha1("html")).join(sized_for_join(revisits.select("id", "sha")), ["id", "sha"], "left_anti").select(
        record("response", base32(F.col("sha")), F.octet_length("html") + len(HTTP_HEADER), F.concat(F.lit(HTTP_HEADER), "html")).alias("value"))
    copies = revisits.select(record(
        "revisit", base32(F.col("sha")), F.lit(len(HTTP_HEADER)), F.lit(HTTP_HEADER),
        F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: <urn:page:"),
        F.col("original").cast("string"), F.lit(">\r\n")).alias("value"))
    # The separator that ends every line of text is the one that ends a record.
    responses.unionByName(copies).write.option("lineSep", END).option("maxRecordsPerFile", file_records).text(path)


def _header(name: str) -> Column:
    """Value of a header line of the record's head; null if it has none."""
    return F.nullif(F.regexp_extract("head", rf"(?im)^{name}: *([^\r\n]*?) *\r?$", 1), F.lit(""))


def _verified(proposed: pa.Table) -> pa.Table:
    """The true records of one file, with the number of pieces that each spans."""
    rows = proposed.sort_by([("block", "ascending"), ("piece", "ascending")])
    sizes, lengths = (rows.column(c).to_numpy() for c in ("size", "length"))
    # The piece before the first record is empty; every other follows a magic.
    ends = np.cumsum(sizes + len(MAGIC)) - len(MAGIC)
    starts = np.concatenate([[-1], ends[:-1]])
    n = len(rows)
    successor = np.where(lengths < 0, -1, starts + len(MAGIC) + lengths + len(END))
    following = np.searchsorted(starts, successor)
    following[following == n] = 0
    following = np.where((starts[following] == successor) & (successor > starts), following, 0)
    reached = np.zeros(n, dtype=bool)
    reached[1:2] = sizes[0] == 0
    while True:
        more = reached.copy()
        more[following[reached]] = True
        more[0] = False
        if (more == reached).all():
            break
        reached, following = more, following[following]
    true = np.flatnonzero(reached)
    pieces = rows.column("piece").to_pylist()
    return pa.table({"file": rows.column("file").take(true), "piece": rows.column("piece").take(true),
                     "pieces": pa.array([pieces[a:b] for a, b in zip(true, np.append(true[1:], n))], pa.list_(pa.int64()))})


def _parsed(value: Column) -> dict[str, Column]:
    """Fields of a record from the text after its magic."""
    start = F.octet_length(F.substring_index(value, END, 2)) + len(END)
    block = F.octet_length(F.substring_index(value, END, 1)) + len(END) + F.col("content_length")
    payload = F.substr(F.encode(value, "utf-8"), start + 1, F.greatest(block - start, F.lit(0)))
    return {"length": F.coalesce(block, F.lit(-1)).cast("long"), "payload_bytes": F.octet_length(payload).cast("long"), "sha": F.sha1(payload)}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archive files in ``path``.

    Returns ``page_id``, ``url``, ``record_type``, ``payload_bytes`` and
    ``payload_digest`` (of the payload as read, or for a revisit of the page that it
    refers to) and ``refers_to``.  What follows a broken record in a file is left out.
    An empty folder of archives gives no rows.
    """
    scan = spark.read.option("lineSep", MAGIC).schema("value string").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("piece"), "value")
    headed = scan.withColumn("head", F.substring_index("value", END, 1)).withColumn("content_length", F.try_to_number(
        _header("Content-Length"), F.lit("999999999999999999")).cast("long"))
    fields = [_header("WARC-Type").alias("record_type"), _header("WARC-Target-URI").alias("url"),
              F.regexp_extract("head", r"(?m)^WARC-Record-ID: <urn:page:(-?\d+)>", 1).alias("id"),
              F.regexp_extract("head", r"(?m)^WARC-Refers-To: <urn:page:(-?\d+)>", 1).alias("refers"),
              F.regexp_extract("head", r"(?m)^WARC-Payload-Digest: sha1:(\w+)", 1).alias("stated_digest")]
    size = F.octet_length("value").cast("long").alias("size")
    proposed = checkpointed(headed.select("file", "block", "piece", size, *fields, *(c.alias(n) for n, c in _parsed(F.col("value")).items())))
    verified = checkpointed(proposed.select("file", "block", "piece", "size", "length").groupBy("file").applyInArrow(
        _verified, "file string, piece long, pieces array<long>"))
    records = proposed.join(verified, ["file", "piece"])

    # A payload with a magic inside came in several pieces, which are read again and put together.
    spread = checkpointed(verified.where(F.size("pieces") > 1).select("file", F.col("piece").alias("record"), F.explode("pieces").alias("piece")))
    if not spread.isEmpty():
        whole = (scan.join(sized_for_join(spread), ["file", "piece"]).groupBy("file", "record")
                 .agg(F.array_join(F.array_sort(F.collect_list(F.struct("block", "piece", "value")))["value"], MAGIC).alias("value"))
                 .withColumn("head", F.substring_index("value", END, 1))
                 .withColumn("content_length", _header("Content-Length").cast("long")))
        parsed = _parsed(F.col("value"))
        whole = whole.select("file", F.col("record").alias("piece"), parsed["payload_bytes"].alias("all_bytes"), parsed["sha"].alias("all_sha"))
        records = records.join(whole, ["file", "piece"], "left").withColumns({
            "payload_bytes": F.coalesce("all_bytes", "payload_bytes"), "sha": F.coalesce("all_sha", "sha")})

    records = records.select(F.nullif("id", F.lit("")).cast("long").alias("page_id"), "url", "record_type", "payload_bytes",
                             base32(F.col("sha")).alias("payload_digest"), F.nullif("refers", F.lit("")).cast("long").alias("refers_to"), "stated_digest")
    # Several pages may share an id; a revisit means the one with its digest.
    originals = records.where("record_type = 'response'").select(
        F.col("page_id").alias("original"), F.col("payload_bytes").alias("original_bytes"), F.col("payload_digest").alias("original_digest")).distinct()
    revisit = F.col("refers_to").isNotNull()
    return records.join(originals, (F.col("refers_to") == F.col("original")) & (F.col("stated_digest") == F.col("original_digest")), "left").select(
        "page_id", "url", "record_type", F.when(revisit, F.col("original_bytes")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(revisit, F.col("original_digest")).otherwise(F.col("payload_digest")).alias("payload_digest"), "refers_to")
