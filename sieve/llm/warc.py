"""Web archives: writing WARC files and putting captures together again.

Spark's text writer and reader do the file work. A WARC record ends with two
line ends, so these serve as line separator in both directions; the reader puts
a record together from such pieces by its stated length, which makes any payload
safe. Request, response and metadata records of one capture name each other by
``WARC-Concurrent-To`` and are joined into one nested row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.llm.common import pinned, small, table
from sieve.session import scratch_path

END = "\r\n\r\n"
MIN_REVISIT_BYTES = 1000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DATE = "1970-01-01T00:00:00Z"
ID = "urn:capture:"
MAIN_TYPES = ("response", "revisit", "resource")

RECORD_SCHEMA = ("record_id string, type string, uri string, date string, concurrent_to array<string>,"
                 " refers_to string, payload_bytes long, payload_sha1 string, payload binary")


def _record(kind: Column | str, capture: Column, part: str, fields: dict[str, Column], block: Column) -> Column:
    """One WARC record without its end; fields that are null are left out."""
    head = [F.lit("WARC/1.1\r\nWARC-Type: "), kind if isinstance(kind, Column) else F.lit(kind),
            F.lit(f"\r\nWARC-Record-ID: <{ID}"), capture, F.lit(f":{part}>")]
    head += [F.coalesce(F.concat(F.lit(f"\r\n{name}: "), value), F.lit("")) for name, value in fields.items()]
    return F.concat(*head, F.lit("\r\nContent-Length: "), F.octet_length(block).cast("string"), F.lit(END), block)


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", date: str = DATE, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write every page as a capture (request, response, metadata) to gzipped
    WARC files in the new folder ``path``.

    Of equal payloads of at least ``min_revisit_bytes`` bytes, the one with the
    largest id is written; the others are revisit records that refer to it. A
    null payload is empty, a null address is left out, control characters in an
    address become spaces. Rows with equal ids are parts of one capture; each row
    without an id is a capture of its own. Other columns are ignored.
    """
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    source = pages.select(
        F.coalesce(F.col(id_col).cast("string"), F.concat(F.lit("row"), F.monotonically_increasing_id()))
        .alias("capture"), F.col(id_col).alias("id"), F.regexp_replace(url_col, r"\p{Cntrl}", " ").alias("url"),
        payload.alias("payload"), F.sha1(payload.cast("binary")).alias("sha1"),
        F.octet_length(payload).alias("bytes"))
    stored = small(pinned(
        source.where(F.col("bytes") >= min_revisit_bytes).groupBy("sha1").agg(
            F.max("id").alias("first_id"), F.count("*").alias("n")).where("n > 1 and first_id is not null")
        .drop("n"), "payloads"))
    again = F.col("first_id").isNotNull() & ~F.col("id").eqNullSafe(F.col("first_id"))
    capture, main = F.col("capture"), F.concat(F.lit(f"<{ID}"), F.col("capture"), F.lit(":main>"))
    shared = {"WARC-Date": F.lit(date), "WARC-Target-URI": F.col("url")}
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("bytes").cast("string"), F.lit(END))
    response = _record(F.when(again, "revisit").otherwise("response"), capture, "main", shared | {
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("sha1")),
        "WARC-Profile": F.when(again, F.lit(PROFILE)),
        "WARC-Refers-To": F.when(again, F.concat(F.lit(f"<{ID}"), F.col("first_id").cast("string"), F.lit(":main>"))),
        "Content-Type": F.lit("application/http;msgtype=response"),
    }, F.when(again, http).otherwise(F.concat(http, F.col("payload"))))
    place = F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^:]*://([^/?#]*)([^#]*)", 0)
    request = _record("request", capture, "request", shared | {
        "WARC-Concurrent-To": main, "Content-Type": F.lit("application/http;msgtype=request"),
    }, F.concat(F.lit("GET "), place, F.lit(f" HTTP/1.1{END}")))
    metadata = _record("metadata", capture, "metadata", shared | {
        "WARC-Concurrent-To": main, "Content-Type": F.lit("application/warc-fields"),
    }, F.concat(F.lit("charset: utf-8\r\nlength: "), F.length("payload").cast("string"), F.lit("\r\n")))
    (source.join(stored, "sha1", "left").select(F.explode(F.array(request, response, metadata)).alias("value"))
     .write.option("lineSep", END).option("compression", "gzip").text(path))


def parse_records(pieces: Iterator[bytes]) -> Iterator[tuple]:
    """Put the pieces between double line ends together to the rows of
    ``RECORD_SCHEMA``; raises ``ValueError`` where they are no whole records."""
    end = END.encode()
    for piece in pieces:
        head = piece.lstrip(b"\r\n")
        if not head:
            continue
        version, *lines = head.split(b"\r\n")
        if not version.startswith(b"WARC/"):
            raise ValueError("not the start of a WARC record; archives have to be gzipped files")
        fields: dict[str, list[str]] = {}
        for line in lines:
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields.setdefault(name.strip().lower(), []).append(value.strip())
        first = {name: values[0] for name, values in fields.items()}
        size, parts, have = int(first["content-length"]), [], 0
        while have < size:
            part = next(pieces, None)
            if part is None:
                raise ValueError(f"record {first.get('warc-record-id')} is cut off")
            parts += [part, end]
            have += len(part) + len(end)
        yield _row(first, fields, b"".join(parts)[:size])


def _row(first: dict[str, str], fields: dict[str, list[str]], block: bytes) -> tuple:
    payload, length, digest = block, None, first.get("warc-payload-digest", "").removeprefix("sha1:")
    if first.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(END.encode())
        for line in http.split(b"\r\n")[1:]:
            name, _, value = line.partition(b":")
            if name.strip().lower() == b"content-length":
                length = int(value)
    if first["warc-type"] != "revisit":
        length, digest = len(payload), hashlib.sha1(payload).hexdigest()
    return (first["warc-record-id"].strip("<>"), first["warc-type"], first.get("warc-target-uri"),
            first.get("warc-date"), [v.strip("<>") for v in fields.get("warc-concurrent-to", [])],
            first.get("warc-refers-to", "").strip("<>") or None, length, digest or None, payload)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of gzipped WARC files, with the columns of ``RECORD_SCHEMA``.

    Length and digest are those of the payload as received; a revisit record,
    which has no payload of its own, states those of the full payload. Each file
    is read from start to end by one task that holds one record at a time.
    """
    lines = spark.read.option("lineSep", END).text(path).select(
        F.col("value").cast("binary").alias("value"), F.col("_metadata.file_path").alias("file"))
    types = [pa.string()] * 4 + [pa.list_(pa.string()), pa.string(), pa.int64(), pa.string(), pa.binary()]
    names = [part.split()[0] for part in RECORD_SCHEMA.split(", ") for part in part.split(",")]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for records in _by_file(batches):
            for row in parse_records(records):
                rows.append(row)
                size += len(row[-1])
                if size > 8_000_000 or len(rows) >= 2000:
                    yield batch_of(rows)
                    rows, size = [], 0
        if rows:
            yield batch_of(rows)

    return lines.mapInArrow(run, RECORD_SCHEMA)


def _by_file(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator[bytes]]:
    """An iterator over the pieces of each file in turn."""
    from itertools import groupby
    from operator import itemgetter

    pieces = ((file, value) for batch in batches
              for value, file in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True))
    for _, own in groupby(pieces, key=itemgetter(0)):
        yield (value for _, value in own)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``capture`` (id of its main record),
    ``response`` (response, revisit or resource), ``request`` and ``metadata``
    (an array), each with all columns of ``records``.

    A record belongs to the main record it names in ``concurrent_to``, or that
    names it. One that belongs to none is a capture without a response. Of
    several main or request records with one id, that with the largest digest
    counts. ``records`` is read several times: pass a stored table.
    """
    whole = F.struct(*records.columns)
    is_main = F.col("type").isin(*MAIN_TYPES)
    order = F.struct("payload_sha1", "payload_bytes")
    main = records.where(is_main).groupBy(F.col("record_id").alias("capture")).agg(
        F.max_by(whole, order).alias("response"))
    named = records.where(is_main).select(
        F.explode("concurrent_to").alias("record_id"), F.col("record_id").alias("_by")).dropDuplicates(["record_id"])
    others = records.where(~is_main).join(named, "record_id", "left").withColumn(
        "capture", F.coalesce("_by", F.get("concurrent_to", F.lit(0)), "record_id"))
    whole = F.struct(*(F.col(c) for c in records.columns))
    others = others.groupBy("capture").agg(
        F.max_by(F.when(F.col("type") == "request", whole),
                 F.when(F.col("type") == "request", order)).alias("request"),
        F.array_sort(F.collect_list(F.when(F.col("type") != "request", whole))).alias("metadata"))
    return main.join(others, "capture", "full_outer")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all ``pages`` to WARC files, read these back and list the captures."""
    path = scratch_path(spark, "archives")
    write_archives(table(spark, sf_dir, "pages"), path)
    records = pinned(read_archives(spark, path).drop("payload"), "records")

    def page(name: str) -> Column:  # null for a page without an id
        return F.nullif(F.regexp_extract(name, f"^{ID}(-?[0-9]+):main$", 1), F.lit("")).cast("long")

    return assemble_captures(records).select(
        page("response.record_id").alias("page_id"), "response.payload_bytes",
        F.col("response.payload_sha1").alias("payload_digest"), F.col("response.type").alias("record_type"),
        page("response.refers_to").alias("refers_to"),
        F.col("request.record_id").alias("request_id"), F.size("metadata").alias("n_metadata"))
