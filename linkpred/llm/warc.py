"""Web pages as WARC archives: a writer that cuts long payloads into chunks, and a reader.

Every written row is one WARC 1.1 record, so Spark's text files are plain
archives.  A payload longer than a chunk becomes a ``response`` record and
``continuation`` records, identified by the page and a segment number, and no
step holds more than one chunk of it.  The reader hands out those chunks as
rows, and carries each payload's digest from chunk to chunk.

Records are told apart by the blank line and version line between them.  A
payload may quote that very sequence; then it is cut inside the quotation, so
that no record holds it whole.

Pages with equal payloads of ``least`` bytes or more are written once: the page
with the smallest id is the ``response``, the others are ``revisit`` records
that refer to it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpred.llm.sizes import small_side
from linkpred.plans.storage import materialize

VERSION, END = "WARC/1.1\r\n", "\r\n\r\n"
#: Characters of a payload in one record.
CHUNK = 1_000_000
# A chunk is cut here if it holds, or begins with, what parts two records.
_QUOTED = r"(?<=(?:^|\r\n\r\n)WARC)(?=/1\.1\r\n)"


def _chunks(payload: Column, size: int) -> Column:
    count = F.ceil(F.length(payload) / size)
    cut = F.when(
        F.length(payload) > size,
        F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.substring(payload, (i * size + 1).cast("int"), F.lit(size))),
    ).otherwise(F.array(payload))
    quoted = F.flatten(F.transform(cut, lambda c: F.split(c, _QUOTED, -1)))
    return F.when(F.contains(payload, F.lit(VERSION)), quoted).otherwise(cut)


def _header(fields: dict[str, Column]) -> Column:
    """Header lines of the fields that are not null."""
    lines = [F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")) for name, value in fields.items()]
    return F.concat(F.lit(VERSION), F.concat_ws("", *lines), F.lit("\r\n"))


def _record_id(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))


def revisits(pages: DataFrame, least: int) -> DataFrame:
    """``(id, refers_to)`` of every ``(id, digest, bytes)`` row whose payload a smaller id has too."""
    long = pages.where(F.col("bytes") >= least)
    first = long.groupBy("digest").agg(F.min("id").alias("refers_to"), F.max("id").alias("last"))
    repeated = first.where(F.col("refers_to") < F.col("last")).drop("last")
    return long.join(repeated, "digest").where(F.col("id") > F.col("refers_to")).select("id", "refers_to").distinct()


def write_archives(
    pages: DataFrame, id_column: str, url_column: str, html_column: str, folder: str, *, least: int = 100, chunk: int = CHUNK
) -> None:
    """Write a record for every page into gzipped WARC files in the new ``folder``.

    A null payload counts as empty and a null URL is left out.  Rows that
    repeat an id are written each; rows without id are left out, and other
    columns are ignored.
    """
    pages = pages.select(
        F.col(id_column).cast("bigint").alias("id"),
        F.regexp_replace(url_column, r"[\r\n]+", "%0A").alias("url"),
        F.coalesce(F.col(html_column), F.lit("")).alias("payload"),
    ).where(F.col("id").isNotNull())
    pages = pages.withColumn("digest", F.sha2("payload", 256)).withColumn("bytes", F.octet_length("payload"))
    repeats = materialize(revisits(pages.select("id", "digest", "bytes"), least))
    revisit = F.col("refers_to").isNotNull()
    written = pages.join(small_side(repeats), "id", "left").select(
        "*", F.posexplode(F.when(revisit, F.array(F.lit(""))).otherwise(_chunks(F.col("payload"), chunk))).alias("at", "part"),
        F.when(revisit, 1).otherwise(F.size(_chunks(F.col("payload"), chunk))).alias("parts"),
    )
    first, several = F.col("at") == 0, F.col("parts") > 1
    now = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    record = _header(
        {
            "WARC-Type": F.when(revisit, "revisit").when(first, "response").otherwise("continuation"),
            "WARC-Record-ID": F.when(first, _record_id(F.col("id"))).otherwise(
                F.concat(F.lit("<urn:page:"), F.col("id").cast("string"), F.lit(":"), (F.col("at") + 1).cast("string"), F.lit(">"))
            ),
            "WARC-Date": F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'"),
            "WARC-Target-URI": F.col("url"),
            "WARC-Payload-Digest": F.when(first, F.concat(F.lit("sha256:"), "digest")),
            "WARC-Profile": F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            "WARC-Refers-To": F.when(revisit, _record_id(F.col("refers_to"))),
            "WARC-Segment-Number": F.when(several, F.col("at") + 1),
            "WARC-Segment-Origin-ID": F.when(several & ~first, _record_id(F.col("id"))),
            "WARC-Segment-Total-Length": F.when(several & (F.col("at") == F.col("parts") - 1), F.col("bytes")),
            "X-Payload-Length": F.when(first, F.col("bytes")),
            "Content-Length": F.octet_length("part"),
        }
    )
    written.select(F.concat(record, "part").alias("value")).write.option("lineSep", END).option(
        "compression", "gzip"
    ).text(folder)


def read_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives: ``(id, segment, segmented, type, url, refers_to, digest, bytes, chunk)``.

    ``digest`` and ``bytes`` are what the record's header says of the full
    payload, and ``chunk`` holds the bytes in this record.
    """
    raw = spark.read.option("lineSep", END + VERSION).text(folder)
    head = F.substring_index(F.regexp_replace("value", r"\AWARC/1\.1\r\n", ""), END, 1)
    rows = raw.select(F.col("value").cast("binary").alias("value"), head.alias("head"))
    rows = rows.select("value", "head", F.str_to_map("head", F.lit("\r\n"), F.lit(": ")).alias("f"))
    # The first record of a file still has its version line.
    version = F.when(F.startswith("value", F.lit(VERSION).cast("binary")), len(VERSION)).otherwise(0)
    start = version + F.octet_length("head") + len(END) + 1

    def page(name: str) -> Column:
        return F.regexp_extract(F.col("f")[name], r"<urn:page:(-?\d+)", 1).cast("bigint")

    return rows.select(
        page("WARC-Record-ID").alias("id"),
        F.coalesce(F.col("f")["WARC-Segment-Number"].cast("int"), F.lit(1)).alias("segment"),
        F.col("f")["WARC-Segment-Number"].isNotNull().alias("segmented"),
        F.col("f")["WARC-Type"].alias("type"),
        F.col("f")["WARC-Target-URI"].alias("url"),
        page("WARC-Refers-To").alias("refers_to"),
        F.substring_index(F.col("f")["WARC-Payload-Digest"], ":", -1).alias("digest"),
        F.col("f")["X-Payload-Length"].cast("bigint").alias("bytes"),
        F.substring("value", start, F.col("f")["Content-Length"].cast("int")).alias("chunk"),
    )


def _running_digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bytes and digest of each payload whose chunks follow each other in order."""
    page, digest, size = None, hashlib.sha256(), 0

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict(
            {"id": pa.array([page], pa.int64()), "payload_bytes": pa.array([size], pa.int64()), "payload_digest": [digest.hexdigest()]}
        )

    for batch in batches:
        for i, segment, chunk in zip(*(batch.column(c) for c in ("id", "segment", "chunk"))):
            if segment.as_py() == 1:
                if page is not None:
                    yield row()
                page, digest, size = i.as_py(), hashlib.sha256(), 0
            data = chunk.as_buffer()
            digest.update(data)
            size += data.size
    if page is not None:
        yield row()


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Per page of the archives: ``(id, payload_bytes, payload_digest, record_type, refers_to)``.

    Size and SHA-256 digest are computed from the payload as read; a revisit,
    which has none of its own, tells those of the page it refers to.
    """
    chunks = read_chunks(spark, folder)
    whole = chunks.where(~F.col("segmented"))
    revisit = F.col("type") == "revisit"
    single = whole.select(
        "id",
        F.when(revisit, F.col("bytes")).otherwise(F.octet_length("chunk")).cast("bigint").alias("payload_bytes"),
        F.when(revisit, F.col("digest")).otherwise(F.sha2("chunk", 256)).alias("payload_digest"),
        F.col("type").alias("record_type"),
        "refers_to",
    )
    parts = chunks.where("segmented").select("id", "segment", "chunk").repartition("id").sortWithinPartitions("id", "segment")
    joined = parts.mapInArrow(_running_digest, "id bigint, payload_bytes bigint, payload_digest string")
    return single.unionByName(
        joined.select("*", F.lit("response").alias("record_type"), F.lit(None).cast("bigint").alias("refers_to"))
    )
