"""Web archives (WARC 1.1) in which each payload is stored once.

Payload digests are grouped to find the original of every repeated payload;
other captures of it become revisit records that refer to the original. Records
are written as text files whose line separator is the blank line that ends a
record, and read back by their stated lengths.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateline.llm.tables import small, stored

# Pages up to so many bytes, and how many of them share a file, which is read as one value of at most 2 GB.
FILE_SIZES = [(1 << 17, 4_000), (1 << 24, 32), (1 << 31, 1)]
_END = "\r\n\r\n"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE = re.compile(rb"<urn:page:(-?\d*)>")


def write_archives(spark: SparkSession, pages: DataFrame, path: str, min_bytes: int = 100) -> None:
    """Write one record for each row of ``pages(page_id, url, html)`` to the new folder ``path``.

    Of equal payloads of at least ``min_bytes`` UTF-8 bytes, the row with the
    smallest ``page_id`` is the response and the others revisit it; rows that
    repeat this smallest id are responses too. A null ``html`` is an empty
    payload, a null ``url`` leaves out the target. A row without id can only
    revisit. Other columns are ignored.
    """
    payloads = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).select(
        "*", F.sha2("html", 256).alias("digest"), F.octet_length("html").alias("bytes")
    )
    originals = stored(
        spark,
        payloads.where(F.col("bytes") >= min_bytes)
        .groupBy("digest")
        .agg(F.count("*").alias("n"), F.min("page_id").alias("original"))
        .where("n > 1 and original is not null")
        .select("digest", "original"),
        "originals",
    )
    revisits = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    block = F.when(revisits, "").otherwise(F.concat(F.lit(_HTTP), "html"))
    page = F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))
    now = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisits, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), page),
        F.concat(F.lit("WARC-Date: "), F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"\p{Cntrl}", "")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest"),
        F.concat(F.lit("X-Payload-Length: "), F.col("bytes").cast("string")),
        F.when(revisits, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("original").cast("string"), F.lit(">"))),
        F.when(revisits, F.lit(f"WARC-Profile: {_REVISIT}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    ]
    record = F.concat(F.concat_ws("\r\n", *lines), F.lit(_END), block)
    resolved = payloads.join(small(originals), "digest", "left").select("bytes", record.alias("value"))
    largest, least = payloads.agg(F.max("bytes"), F.lit(-1)).first()
    for most, records in FILE_SIZES:
        some = resolved.where((F.col("bytes") > least) & (F.col("bytes") <= most)).select("value")
        some.write.mode("append").option("lineSep", _END).option("maxRecordsPerFile", records).text(path)
        if (largest or 0) <= most:
            break
        least = most


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``(page_id, payload_bytes, payload_digest, record_type, refers_to)`` for every record under ``path``.

    The digest of a response is computed from its payload and must agree with its header.
    """
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(_records, schema)


def _number(value: bytes | None) -> int | None:
    found = _PAGE.fullmatch(value) if value else None
    return int(found[1]) if found and found[1] else None


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    end = _END.encode()
    for batch in batches:
        for content in batch["content"]:
            data, at, rows = memoryview(content.as_buffer()), 0, []
            raw = content.as_py()
            while at < len(raw):
                body = raw.index(end, at) + len(end)
                fields = dict(line.split(b": ", 1) for line in raw[at : body - len(end)].split(b"\r\n")[1:])
                after = body + int(fields[b"Content-Length"])
                digest = fields[b"WARC-Payload-Digest"].removeprefix(b"sha256:").decode()
                size = int(fields[b"X-Payload-Length"])
                kind = fields[b"WARC-Type"].decode()
                if kind == "response":
                    payload = data[raw.index(end, body) + len(end) : after]
                    if hashlib.sha256(payload).hexdigest() != digest or len(payload) != size:
                        raise ValueError(f"the payload of {fields[b'WARC-Record-ID'].decode()} differs from its header")
                rows.append((_number(fields[b"WARC-Record-ID"]), size, digest, kind, _number(fields.get(b"WARC-Refers-To"))))
                at = after + len(end)
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"],
            )
