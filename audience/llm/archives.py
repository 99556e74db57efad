"""Web archives written and read as tables of record chunks.

A payload is streamed into rows of (record, chunk number, bytes), each with the digest of
all bytes so far, and every chunk becomes one archive record: the first a response, the
others continuations, as the archive format lays down for segmented records. So no step
needs an oversized payload in one piece beyond the value it came in, and Spark's text
writer and reader move the records on any file system. A chunk never contains the mark
between records, so a reader can cut archives at that mark. Archives are compressed; a
reader that wants to split large files can write them with ``compression="none"``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK = 1 << 20
SHARED_FROM = 100
_VERSION = "WARC/1.1\r\n"
_END = "\r\n\r\n"
_BETWEEN = (_END + _VERSION).encode()
#: Rows of chunks handed over at once.
_ROWS = 16


def cut_payload(payload: bytes, chunk: int = CHUNK) -> Iterator[tuple[memoryview, str]]:
    """Pieces of at most ``chunk`` bytes, each with the SHA-256 of all bytes up to its end.

    No piece holds the mark between records, and none begins with a version line, which
    after the blank line of its record's header would look like that mark.
    """
    digest, view, start = hashlib.sha256(), memoryview(payload), 0
    version, inside = _VERSION.encode(), len("WARC")
    mark = payload.find(_BETWEEN)
    while True:
        end = min(start + chunk, len(payload))
        if payload.startswith(version, start):
            end = min(end, start + inside)
        elif 0 <= mark < start:
            mark = payload.find(_BETWEEN, start)
        if start <= mark < end:
            end = min(end, mark + len(_END) + inside)
        digest.update(view[start:end])
        yield view[start:end], digest.hexdigest()
        start = end
        if start >= len(payload):
            return


def record_chunks(records: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Rows of ``records`` (``payload`` binary) as rows of chunks.

    ``chunk_no`` counts from 1, ``data`` is the chunk, ``digest_so_far`` covers the
    payload up to its end, and ``last`` marks a record's last chunk. An empty or null
    payload is one empty chunk.
    """
    kept = [c for c in records.columns if c != "payload"]
    schema = records.select(kept).schema.add("chunk_no", "integer").add("data", "binary").add("digest_so_far", "string").add("last", "boolean")

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            places, rows, held = [], [], 0
            for i, payload in enumerate(frame["payload"]):
                payload, done = payload or b"", 0
                for number, (data, digest) in enumerate(cut_payload(payload, chunk), 1):
                    done += len(data)
                    held += len(data)
                    places.append(i)
                    rows.append((number, bytes(data), digest, done == len(payload)))
                    if held >= _ROWS * chunk:
                        yield assembled(frame, places, rows)
                        places, rows, held = [], [], 0
            if rows:
                yield assembled(frame, places, rows)

    def assembled(frame: pd.DataFrame, places: list, rows: list) -> pd.DataFrame:
        own = frame[kept].iloc[places].reset_index(drop=True)
        return pd.concat([own, pd.DataFrame(rows, columns=["chunk_no", "data", "digest_so_far", "last"])], axis=1)

    return records.mapInPandas(cut, schema)


def _header(name: str, value: Column) -> Column:
    return F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value.cast("string")))


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", text: str = "html", chunk: int = CHUNK, compression: str = "gzip") -> None:
    """Write one record per row of ``pages`` into archive files in the new ``folder``.

    Of the rows with equal payloads of at least 100 bytes, that with the least key is
    written as a response; others are written as revisits that refer to it and carry no
    payload. A null text is an empty payload. Rows that repeat both key and payload are
    each written like the first. A null key refers to others but is referred to by none.
    Every record has an id of its own, made of its key and a number.
    """
    payload = F.encode(F.coalesce(text, F.lit("")), "UTF-8")
    digest = F.sha2(payload, 256)
    # which rows are revisits follows from keys and digests; payloads don't meet their copies
    keys = pages.select(F.col(key).alias("copy"), digest.alias("copy_digest"), F.octet_length(payload).alias("bytes")).where(F.col("bytes") >= SHARED_FROM)
    copies = keys.select("copy_digest", "copy").distinct()
    firsts = copies.groupBy("copy_digest").agg(F.min("copy").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = copies.join(firsts, "copy_digest").where(~F.col("copy").eqNullSafe(F.col("refers_to")))
    rows = pages.select(
        F.col(key).alias("page"), F.regexp_replace(F.coalesce(url, F.lit("")), r"[\r\n]", " ").alias("url"),
        payload.alias("payload"), F.octet_length(payload).cast("long").alias("bytes"), digest.alias("digest"),
    )
    same = F.col("page").eqNullSafe(F.col("copy")) & (F.col("digest") == F.col("copy_digest"))
    records = rows.join(revisits, same, "left").select(
        "page", "url", "bytes", "digest", "refers_to", F.monotonically_increasing_id().alias("number"),
        F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"),
    )
    chunks = record_chunks(records, chunk)
    record = F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page").cast("string"), F.lit("")), F.lit("#"), "number", F.lit(">"))
    first, cut = F.col("chunk_no") == 1, ~F.col("last") | (F.col("chunk_no") > 1)
    head = F.concat_ws(
        "\r\n",
        _header("WARC-Type", F.when(F.col("refers_to").isNotNull(), "revisit").when(first, "response").otherwise("continuation")),
        _header("WARC-Record-ID", F.when(first, record).otherwise(F.concat(F.lit("<urn:chunk:"), "number", F.lit(":"), "chunk_no", F.lit(">")))),
        _header("WARC-Date", F.lit(F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"))),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Refers-To", F.when(F.col("refers_to").isNotNull(), F.concat(F.lit("<urn:page:"), "refers_to", F.lit(">")))),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        _header("WARC-Payload-Length", F.col("bytes")),
        _header("WARC-Segment-Number", F.when(cut, F.col("chunk_no"))),
        _header("WARC-Segment-Origin-ID", F.when(~first, record)),
        _header("WARC-Segment-Total-Length", F.when(cut & F.col("last"), F.col("bytes"))),
        _header("Content-Type", F.lit("text/html")),
        _header("Content-Length", F.octet_length("data")),
    )
    block = F.concat(F.lit(_VERSION).cast("binary"), head.cast("binary"), F.lit(_END).cast("binary"), F.col("data"))
    chunks.select(block.cast("string").alias("value")).write.text(folder, compression=compression, lineSep=_END)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """``(type, headers, data)`` per record of archives that ``write_archives`` wrote.

    A record whose block is shorter than its stated length fails the job.
    """
    split = spark.read.option("lineSep", _END + _VERSION).text(folder)
    head = F.substring_index("value", _END, 1)
    records = split.select(head.alias("headers"), F.col("value").cast("binary").alias("value"))
    length = _field("Content-Length").cast("int")
    data = F.substring(F.col("value"), F.octet_length("headers") + len(_END) + 1, length)
    return records.select(_field("WARC-Type").alias("type"), "headers", length.alias("length"), data.alias("data")).withColumn(
        "data", F.when(F.octet_length("data") == F.col("length"), F.col("data")).otherwise(F.raise_error(F.lit("an archive record is cut short")))
    )


def _field(name: str) -> Column:
    found = F.regexp_extract("headers", rf"(?:^|\r\n){name}: ([^\r\n]*)", 1)
    return F.when(found != "", found)


def _page(name: str) -> Column:
    return F.regexp_extract(_field(name), r"^<urn:page:(-?\d+)(?:#\d+)?>$", 1).try_cast("long")


def _joined(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Length and digest of each payload whose chunks follow one another; none is held whole."""
    columns = ["page_id", "stated", "payload_bytes", "payload_digest"]
    record = digest = None
    size = 0
    for frame in frames:
        done = []
        for page, stated, number, data in zip(frame["page_id"], frame["stated"], frame["number"], frame["data"]):
            if number == 1:
                if digest:
                    done.append((*record, size, digest.hexdigest()))
                record, size, digest = (page, stated), 0, hashlib.sha256()
            digest.update(data)
            size += len(data)
        yield pd.DataFrame(done, columns=columns).astype({"page_id": "Int64"})
    if digest:
        yield pd.DataFrame([(*record, size, digest.hexdigest())], columns=columns).astype({"page_id": "Int64"})


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """``(page_id, payload_bytes, payload_digest, record_type, refers_to)`` per page.

    Length and digest are taken from the payload as read; a revisit states those of the
    payload that it refers to. The job fails where a payload differs from its stated digest.
    """
    records = read_records(spark, folder)
    stated = F.substring_index(_field("WARC-Payload-Digest"), ":", -1)
    number = _field("WARC-Segment-Number").cast("int")
    whole = records.where(number.isNull()).select(
        _page("WARC-Record-ID").alias("page_id"),
        F.when(F.col("type") == "revisit", _field("WARC-Payload-Length").cast("long")).otherwise(F.octet_length("data").cast("long")).alias("payload_bytes"),
        F.when(F.col("type") == "revisit", stated).otherwise(F.sha2("data", 256)).alias("payload_digest"),
        F.col("type").alias("record_type"), _page("WARC-Refers-To").alias("refers_to"), stated.alias("stated"),
    )
    origin = F.coalesce(_field("WARC-Segment-Origin-ID"), _field("WARC-Record-ID"))
    pieces = records.where(number.isNotNull()).select(
        origin.alias("origin"), number.alias("number"), _page("WARC-Record-ID").alias("page_id"), stated.alias("stated"), "data"
    )
    cut = (
        pieces.repartition("origin").sortWithinPartitions("origin", "number").select("page_id", "stated", "number", "data")
        .mapInPandas(_joined, "page_id long, stated string, payload_bytes long, payload_digest string")
        .withColumns({"record_type": F.lit("response"), "refers_to": F.lit(None).cast("long")})
    )
    return whole.unionByName(cut).withColumn(
        "payload_digest",
        F.when(F.col("payload_digest") == F.col("stated"), F.col("payload_digest")).otherwise(F.raise_error(F.lit("a payload differs from its digest"))),
    ).drop("stated")
