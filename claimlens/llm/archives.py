"""Legacy web archives (ARC) converted to WARC, and WARC files read back.

ARC files say in their first block which version they are and which fields
their record headers have. A record's content has no end mark: only its
declared length tells where the next header begins. Both formats are read as a
stream of lines, so a task holds one record at a time, however large the file.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimlens.llm.storage import written

ARC_RECORD = ("target_uri string, ip string, date string, content_type string, record_id string, "
              "http_header binary, payload binary, payload_bytes bigint, payload_digest string")
WARC_RECORD = ("record_type string, record_id string, target_uri string, date string, refers_to string, "
               "refers_to_uri string, payload_digest string, payload_bytes bigint, http_header binary, payload binary")
CRLF = "\r\n"
BATCH_BYTES = 8 << 20


class LineStream:
    """Lines and exact byte counts from the lines of the file ``name``."""

    def __init__(self, lines: Iterator[bytes], name: str = ""):
        self.lines, self.name, self.rest = lines, name, b""

    def line(self) -> bytes | None:
        """The next line without its line feed; None at the end."""
        if self.rest:
            line, self.rest = self.rest, b""
            return line[:-1]
        return next(self.lines, None)

    def take(self, size: int) -> bytes:
        """Exactly ``size`` bytes, line feeds included."""
        parts = []
        while size > 0:
            if not self.rest:
                line = next(self.lines, None)
                if line is None:
                    raise ValueError(f"a record ends {size} bytes early")
                self.rest = line + b"\n"
            parts.append(self.rest[:size])
            size -= len(parts[-1])
            self.rest = self.rest[len(parts[-1]):]
        return b"".join(parts)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """The HTTP header of a response, with its blank line, and the payload after it."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    header, mark, payload = block.partition(b"\r\n\r\n")
    return header + mark, payload


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def arc_records(stream: LineStream) -> Iterator[dict]:
    """The records of one ARC file, of version 1 or 2.

    The version block at the start names the fields of all later headers;
    content types may hold spaces, so fields after them are counted from the end.
    """
    fields, number = None, 0
    while (line := stream.line()) is not None:
        if not line.strip():
            continue
        values = line.decode("utf-8", "replace").split(" ")
        block = stream.take(int(values[-1]))
        if line.startswith(b"filedesc:"):
            fields = block.decode("utf-8", "replace").splitlines()[1].split(" ")
            continue
        if fields is None or len(values) < len(fields):
            raise ValueError(f"not an ARC header: {line[:200]!r}")
        at, extra = fields.index("Content-type"), len(values) - len(fields)
        known = dict(zip(fields, [*values[:at], " ".join(values[at:at + extra + 1]), *values[at + extra + 1:]]))
        header, payload = split_http(block)
        digest = sha1_base32(payload)
        name, number = f"{known['URL']} {known['Archive-date']} {digest} {number} {stream.name}", number + 1
        yield {"target_uri": known["URL"], "ip": known["IP-address"], "date": known["Archive-date"],
               "content_type": known["Content-type"], "record_id": f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}",
               "http_header": header, "payload": payload, "payload_bytes": len(payload), "payload_digest": digest}


def warc_records(stream: LineStream) -> Iterator[dict]:
    """The response, resource and revisit records of one WARC file."""
    while (line := stream.line()) is not None:
        if not line.startswith(b"WARC/"):
            continue
        named = {}
        while (line := stream.line()) not in (b"\r", b"", None):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            named[name.lower()] = value.strip()
        block = stream.take(int(named["content-length"]))
        if named["warc-type"] not in ("response", "resource", "revisit"):
            continue
        header, payload = split_http(block)
        digest = named["warc-payload-digest"].removeprefix("sha1:")
        if named["warc-type"] != "revisit" and sha1_base32(payload) != digest:
            raise ValueError(f"record {named['warc-record-id']} does not match its digest")
        yield {"record_type": named["warc-type"], "record_id": named["warc-record-id"].strip("<>"),
               "target_uri": named.get("warc-target-uri"), "date": named["warc-date"],
               "refers_to": named.get("warc-refers-to", "").strip("<>") or None,
               "refers_to_uri": named.get("warc-refers-to-target-uri"), "payload_digest": digest,
               "payload_bytes": int(named.get("warc-payload-length", len(payload))),
               "http_header": header, "payload": payload}


def _read(spark: SparkSession, path: str, parse: Callable[[LineStream], Iterator[dict]], schema: str) -> DataFrame:
    """One row per record of the archive files at ``path``."""
    layout = to_arrow_schema(StructType.fromDDL(schema))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((file, whole, line) for batch in batches
                for file, whole, line in zip(*(column.to_pylist() for column in batch.columns)))
        ahead = next(rows, None)

        def lines(of: str) -> Iterator[bytes]:
            nonlocal ahead
            while ahead and ahead[0] == of:
                line, ahead = ahead[2], next(rows, None)
                yield line

        found, size = [], 0
        while ahead:
            if not ahead[1]:
                raise ValueError(f"{ahead[0]} was split between tasks; compress it with gzip")
            for record in parse(LineStream(lines(ahead[0]), ahead[0])):
                found.append(record)
                size += len(record["payload"])
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(found, layout)
                    found, size = [], 0
        yield pa.RecordBatch.from_pylist(found, layout)

    file = F.col("_metadata")
    return spark.read.option("lineSep", "\n").text(path).select(
        file["file_path"].alias("file"), (file["file_block_length"] == file["file_size"]).alias("whole"),
        F.col("value").cast("binary").alias("line")).mapInArrow(read, schema)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """The records of the ARC files at ``path`` (gzip, or smaller than one input split)."""
    return _read(spark, path, arc_records, ARC_RECORD)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of the WARC files at ``path`` (gzip, or smaller than one input split)."""
    return _read(spark, path, warc_records, WARC_RECORD)


def _iso_date(date: str) -> Column:
    return F.regexp_replace(date, r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")


def convert_arc(spark: SparkSession, source: str, target: str, first_by: Column | None = None,
                revisit_bytes: int = 0) -> None:
    """Write the ARC records at ``source`` as gzip-compressed WARC files in the new folder ``target``.

    Of records with equal payloads of at least ``revisit_bytes`` bytes, the
    smallest by ``first_by`` (default: date, then address) keeps its payload;
    the others become revisits that refer to it, repeated captures of one
    address and date included. Record ids derive from these and the record's
    place in its file, so a repeated run writes the same ones.
    """
    order = F.struct("date", "target_uri") if first_by is None else first_by
    records = read_arc(spark, source).withColumn("order", F.struct(order.alias("first_by"), "record_id"))
    repeated = written(
        records.where(F.col("payload_bytes") >= revisit_bytes).groupBy("payload_digest").agg(
            F.min(F.struct("order", "record_id", "target_uri", "date")).alias("first"), F.count("*").alias("n"))
        .where("n > 1").select("payload_digest", "first"), "repeated-payloads")
    revisit = F.col("first").isNotNull() & (F.col("first.record_id") != F.col("record_id"))
    block = F.when(revisit, F.col("http_header")).otherwise(F.concat("http_header", "payload"))
    http = F.length("http_header") > 0
    fields = {
        "WARC-Type": F.when(revisit, "revisit").when(http, "response").otherwise("resource"),
        "WARC-Record-ID": F.concat(F.lit("<"), "record_id", F.lit(">")),
        "WARC-Date": _iso_date("date"),
        "WARC-Target-URI": F.col("target_uri"),
        "WARC-IP-Address": F.when(F.col("ip") != "0.0.0.0", F.col("ip")),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "payload_digest"),
        "WARC-Payload-Length": F.col("payload_bytes").cast("string"),
        "WARC-Profile": F.when(revisit, "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"),
        "WARC-Refers-To": F.when(revisit, F.concat(F.lit("<"), "first.record_id", F.lit(">"))),
        "WARC-Refers-To-Target-URI": F.when(revisit, F.col("first.target_uri")),
        "WARC-Refers-To-Date": F.when(revisit, _iso_date("first.date")),
        "Content-Type": F.when(http, "application/http; msgtype=response").otherwise(F.col("content_type")),
        "Content-Length": F.length(block).cast("string"),
    }
    header = F.concat_ws(CRLF, F.lit("WARC/1.0"), *(F.concat(F.lit(f"{name}: "), value)
                                                    for name, value in fields.items()), F.lit(CRLF))
    records.join(repeated, "payload_digest", "left").select(
        F.concat(header.cast("binary"), block).cast("string").alias("value")
    ).write.option("lineSep", CRLF + CRLF).option("compression", "gzip").text(target)
