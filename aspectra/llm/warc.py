"""Content-addressed storage of WARC records.

An archive is a folder of two tables.  `payloads` holds every distinct payload
once, under its SHA-256 digest.  `records` holds one row per record with its
exact header bytes and the digest of its payload.  Joining both gives back
every original record byte for byte.  Payloads are verified when written (equal
digests must mean equal content) and when read (the bytes must still have
their digest).

Records follow WARC 1.1: a response holds an HTTP message with the payload, and a
revisit holds the message's header alone and names the response.  `export_warc`
writes them as standard files and `read_warc` reads such files.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aspectra.llm.components import stored
from aspectra.session import new_output_dir

SHARED_PAYLOAD_BYTES = 100  # payloads from this size on are stored as revisits of their first record
NEWLINE = "\r\n"
VERSION = f"WARC/1.1{NEWLINE}"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _header_line(name: str, value: Column) -> Column:
    """One header line, or nothing for a null value; line breaks in the value are percent-encoded."""
    safe = F.regexp_replace(F.regexp_replace(value.cast("string"), "\r", "%0D"), "\n", "%0A")
    return F.coalesce(F.concat(F.lit(f"{name}: "), safe, F.lit(NEWLINE)), F.lit(""))


def header_field(header: Column, name: str) -> Column:
    """The value of a header field, or null when the header has none."""
    value = F.regexp_extract(header.cast("string"), rf"\n{name}: ([^\r\n]*)\r\n", 1)
    return F.when(value != "", value)


def write_archive(pages: DataFrame, folder: str) -> None:
    """Store one record per row of `pages` (page_id, url, html; other columns are ignored).

    Null html is an empty payload.  Of the records with one payload of at least
    100 bytes, that with the smallest page_id is the response and the others
    revisit it; exact repeats of the response's row are responses too.  Records
    without a page_id revisit the first record that has one.  Pages without a URL
    are filed under `about:blank`.  Records are dated by the time of writing.
    """
    spark = pages.sparkSession
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumns({"digest": F.sha2("payload", 256), "payload_bytes": F.octet_length("payload").cast("long")})
    check = F.xxhash64("payload")
    (rows.groupBy("digest")
     .agg(F.min("page_id").alias("first_page"), F.first("payload").alias("payload"), F.min(check).alias("low"), F.max(check).alias("high"),
          F.first("payload_bytes").alias("payload_bytes"))
     .select("digest", "first_page", "payload_bytes",
             F.when(F.col("low") == F.col("high"), F.col("payload")).otherwise(F.raise_error(F.lit("different payloads with one digest"))).alias("payload"))
     .write.parquet(f"{folder}/payloads"))
    shared = (spark.read.parquet(f"{folder}/payloads").where(F.col("payload_bytes") >= SHARED_PAYLOAD_BYTES)
              .select("digest", "first_page"))
    revisit = F.coalesce(~F.col("page_id").eqNullSafe(F.col("first_page")) & F.col("first_page").isNotNull(), F.lit(False))
    identifier = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    message = F.concat(F.lit(f"HTTP/1.1 200 OK{NEWLINE}Content-Type: text/html; charset=utf-8{NEWLINE}"),
                       _header_line("Content-Length", F.col("payload_bytes")), F.lit(NEWLINE))
    header = F.concat(
        F.lit(VERSION),
        _header_line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header_line("WARC-Record-ID", F.coalesce(identifier(F.col("page_id")), F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")))),
        _header_line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header_line("WARC-Target-URI", F.coalesce("url", F.lit("about:blank"))),
        _header_line("WARC-Profile", F.when(revisit, SAME_PAYLOAD)),
        _header_line("WARC-Refers-To", F.when(revisit, identifier(F.col("first_page")))),
        _header_line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        _header_line("Content-Type", F.lit("application/http;msgtype=response")),
        _header_line("Content-Length", F.octet_length(message) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))),
        F.lit(NEWLINE), message)
    (rows.select("page_id", "url", "digest", "payload_bytes").join(shared, "digest", "left")
     .select("page_id", "digest", header.cast("binary").alias("header"))
     .write.parquet(f"{folder}/records"))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of an archive: page_id, header, payload, record, and the payload's own size and digest.

    `header` ends with the header of the HTTP message.  `record` is the original
    record with its closing line ends; that of a revisit holds no payload, but
    `payload` does.  A payload whose bytes no longer have their digest stops the query.
    """
    found = F.sha2("payload", 256)
    payloads = spark.read.parquet(f"{folder}/payloads").select(
        "digest", "payload", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(found == F.col("digest"), found).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "digest"))).alias("payload_digest"))
    body = F.when(header_field(F.col("header"), "WARC-Type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return (spark.read.parquet(f"{folder}/records").join(payloads, "digest")
            .select("page_id", "header", "payload", F.concat("header", body, F.lit(NEWLINE * 2).cast("binary")).alias("record"),
                    "payload_bytes", "payload_digest"))


def export_warc(archive: DataFrame, folder: str) -> None:
    """Write the records of `read_archive` as WARC files, one for each task."""
    # The writer closes each record with the second of its two line ends.
    record = F.substring("record", F.lit(1), F.octet_length("record") - len(NEWLINE))
    archive.select(record.cast("string").alias("value")).write.option("lineSep", NEWLINE).text(folder)


def _split_records(chunks: pd.DataFrame) -> pd.DataFrame:
    """The chunks of one file that belong to a record of several, by the sizes that the records state."""
    owners, owner, missing = [], -1, 0
    chunks = chunks.sort_values(["file_block_start", "place"])
    for place, size, stated in zip(chunks["place"], chunks["size"], chunks["stated"]):
        if missing <= 0:
            owner, missing = place, stated - size
        else:
            missing -= size + len(NEWLINE * 2 + VERSION)
        owners.append(owner)
    chunks = chunks.assign(owner=owners)
    return chunks.loc[chunks.duplicated("owner", keep=False), ["place", "owner"]]


def read_warc(spark: SparkSession, path: str, version: str = "1.1") -> DataFrame:
    """Records of standard WARC files: record_type, record_id, target_uri, header, block.

    Many tasks read a file, each from the first record that starts in its part.
    Where the bytes that part two records stand inside a block, the stated
    lengths tell, and the block is put together again.
    """
    start = VERSION.replace("1.1", version)
    lines = spark.read.option("lineSep", NEWLINE * 2 + start).text(path)
    chunks = stored(lines.select("value", "_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("place")), "chunks")
    # Only the first record of a file still has its version line.
    text = F.when(F.startswith(F.col("value"), F.lit(start)), F.expr(f"substring(value, {len(start) + 1})")).otherwise(F.col("value"))
    head = F.substring_index("text", NEWLINE * 2, 1)
    length = header_field(F.concat(F.lit(NEWLINE), head, F.lit(NEWLINE)), "Content-Length").cast("long")
    sizes = chunks.withColumn("text", text).select("file_path", "file_block_start", "place", F.octet_length("text").cast("long").alias("size"),
                                                   (F.octet_length(head) + len(NEWLINE * 2) + F.coalesce(length, F.lit(0))).alias("stated"))
    parts = stored(sizes.groupBy("file_path").applyInPandas(_split_records, "place long, owner long"), "parts")
    joined = F.array_join(F.array_sort(F.collect_list(F.struct("file_block_start", "place", "value")))["value"], NEWLINE * 2 + start)
    whole = chunks.join(parts, "place", "left_anti").select("value").unionByName(
        chunks.join(parts, "place").groupBy("owner").agg(joined.alias("value")).select("value"))
    header = F.concat(F.lit(start), head, F.lit(NEWLINE * 2))
    body = F.substring(F.col("text").cast("binary"), F.octet_length(head) + len(NEWLINE * 2) + 1, length.cast("int"))
    field = lambda name: header_field(header, name)
    return whole.select(text.alias("text")).select(
        field("WARC-Type").alias("record_type"), field("WARC-Record-ID").alias("record_id"), field("WARC-Target-URI").alias("target_uri"),
        header.cast("binary").alias("header"), body.alias("block"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archive back and report each record as its header tells it."""
    folder = new_output_dir(spark, "warc")
    write_archive(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    header = F.concat(F.substring_index(F.col("record").cast("string"), NEWLINE * 2, 1), F.lit(NEWLINE))
    return (read_archive(spark, folder)
            .select("page_id", "payload_bytes", "payload_digest", header.alias("header"), F.octet_length("record").cast("long").alias("record_bytes"))
            .select("page_id", "payload_bytes", "payload_digest", header_field(F.col("header"), "WARC-Type").alias("record_type"),
                    F.regexp_extract(header_field(F.col("header"), "WARC-Refers-To"), r"(-?\d+)>$", 1).cast("long").alias("refers_to"), "record_bytes"))
