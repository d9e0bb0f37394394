"""WARC archives as a Spark data source: ``spark.read.format("warc")`` and ``df.write.format("warc")``.

Every record is a gzip member of its own, whose header holds the member's compressed size (the
``sl`` field of the WARC standard). A reader parses a record's headers from the first few kilobytes,
applies the pushed-down filters to them, and seeks to the next record without inflating a payload
that nobody asked for.

Payloads that repeat are stored once: of the records with equal payloads, the one with the largest
id is a ``response``, the others are ``revisit`` records that refer to it.
"""

from __future__ import annotations

import io
import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    IsNotNull,
    StringStartsWith,
    WriterCommitMessage,
)

from eventloom.llm.files import shared

HEADERS = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes long"
FILE_BYTES = 256 << 20  # a task starts a new file beyond this size, so that reading tasks stay small
BATCH_BYTES = 16 << 20
_GZIP = struct.Struct("<10sH2sHII")  # fixed header, extra length, field name, field length, sizes
_FIXED = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff"


def _member(content: bytes, level: int) -> bytes:
    deflate = zlib.compressobj(level, zlib.DEFLATED, -15)
    body = deflate.compress(content) + deflate.flush()
    size = _GZIP.size + len(body) + 8
    sizes = (size, len(content)) if max(size, len(content)) < 2**32 else (0, 0)
    return _GZIP.pack(_FIXED, 12, b"sl", 8, *sizes) + body + struct.pack("<II", zlib.crc32(content), len(content) % 2**32)


def _header_value(text: str) -> str:
    """Control characters would end a header line; they are percent-encoded, and so is the percent sign."""
    return re.sub(r"[\x00-\x1f\x7f-\x9f%]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), text)


def _plain_value(text: str) -> str:
    return re.sub(r"(?:%[0-9A-F]{2})+", lambda m: bytes.fromhex(m[0].replace("%", "")).decode(), text)


def _record(row: dict, date: str, level: int) -> bytes:
    payload = row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    revisit = row["record_type"] == "revisit"
    headers = {
        "WARC-Type": row["record_type"],
        "WARC-Record-ID": row["record_id"] and f"<urn:record:{row['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": row["target_uri"],
        "WARC-Refers-To": row["refers_to"] and f"<urn:record:{row['refers_to']}>",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "WARC-Payload-Digest": f"sha1:{row['payload_digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(http) + (0 if revisit else len(payload))),
    }
    lines = "".join(f"{k}: {_header_value(v)}\r\n" for k, v in headers.items() if v is not None)
    return _member(b"".join((b"WARC/1.1\r\n", lines.encode(), b"\r\n", http, b"" if revisit else payload, b"\r\n\r\n")), level)


@dataclass
class Written(WriterCommitMessage):
    files: list[str] = field(default_factory=list)


class WarcWriter(DataSourceArrowWriter):
    """Tasks write into a folder of this job; files of successful attempts move to the target at the end."""

    def __init__(self, options: dict):
        self.target, self.level = options["path"], int(options.get("level", 1))
        self.date = options.get("date", "1970-01-01T00:00:00Z")
        self.staging = f"{self.target}/_staging-{uuid.uuid4().hex}"

    def write(self, batches: Iterator[pa.RecordBatch]) -> Written:
        files, folder = shared(self.staging)
        files.create_dir(folder, recursive=True)
        done, out = Written(), None
        for batch in batches:
            for i in range(batch.num_rows):
                if out is None or out.tell() >= FILE_BYTES:
                    if out:
                        out.close()
                    done.files.append(f"{uuid.uuid4().hex}.warc.gz")
                    out = files.open_output_stream(f"{folder}/{done.files[-1]}", compression=None, buffer_size=1 << 20)
                out.write(_record({k: batch.column(k)[i].as_py() for k in batch.schema.names}, self.date, self.level))
        if out:
            out.close()
        return done

    def commit(self, messages: list[Written | None]) -> None:
        files, target = shared(self.target)
        staging = shared(self.staging)[1]
        for name in (name for m in messages if m for name in m.files):
            files.move(f"{staging}/{name}", f"{target}/{name}")
        self.abort(messages)

    def abort(self, messages: list[Written | None]) -> None:
        files, staging = shared(self.staging)
        if files.get_file_info(staging).type.name == "Directory":
            files.delete_dir(staging)


@dataclass
class WarcFile(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    """One partition per file. Filters on headers are applied before a payload is read."""

    def __init__(self, options: dict, names: list[str]):
        self.folder, self.names, self.filters = options["path"], names, []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            if isinstance(f, (EqualTo, In, StringStartsWith, IsNotNull)) and f.attribute[0] != "payload":
                self.filters.append(f)
            else:
                yield f

    def partitions(self) -> list[WarcFile]:
        from pyarrow.fs import FileSelector

        files, path = shared(self.folder)
        found = sorted(f.path for f in files.get_file_info(FileSelector(path, recursive=False)) if f.path.endswith(".warc.gz"))
        return [WarcFile(f) for f in found or [""]]  # Spark asks for one partition at least

    def _wanted(self, row: dict) -> bool:
        for f in self.filters:
            v = row[f.attribute[0]]
            if v is None or isinstance(f, EqualTo) and v != f.value or isinstance(f, In) and v not in f.value:
                return False
            if isinstance(f, StringStartsWith) and not v.startswith(f.value):
                return False
        return True

    def read(self, partition: WarcFile) -> Iterator[pa.RecordBatch]:
        kinds = {"payload_bytes": pa.int64(), "payload": pa.binary()}
        schema = pa.schema([(n, kinds.get(n, pa.string())) for n in self.names])
        if not partition.path:
            return
        rows, size = [], 0
        with shared(self.folder)[0].open_input_file(partition.path) as raw:
            for row in records(io.BufferedReader(raw, 1 << 20), self._wanted, "payload" in self.names):
                rows.append({n: row[n] for n in self.names})
                size += 500 + len(row.get("payload") or b"")
                if size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


def _fields(block: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in block.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.lower(): value.strip(" ") for name, _, value in lines}


def records(source: io.BufferedReader, wanted, payloads: bool) -> Iterator[dict]:
    """Parse the records of one archive; bodies of records that aren't ``wanted`` are passed over."""
    at = 0
    while head := source.read(_GZIP.size):
        member = _GZIP.unpack(head)[4] if len(head) == _GZIP.size and head[12:14] == b"sl" else 0
        inflate, content, data = zlib.decompressobj(31), b"", head
        # the record's own headers, then those of the HTTP response inside it
        while content.count(b"\r\n\r\n") < 2 and not inflate.eof:
            content += inflate.decompress(data)
            data = b"" if inflate.eof else source.read(2048)
            if not data:
                break
        top, _, rest = content.partition(b"\r\n\r\n")
        warc, http = _fields(top), _fields(rest.partition(b"\r\n\r\n")[0])
        urn = lambda v: v and v.removeprefix("<urn:record:").removesuffix(">")
        plain = lambda name: None if warc.get(name) is None else _plain_value(warc[name])
        row = {
            "record_id": urn(plain("warc-record-id")), "record_type": warc.get("warc-type"), "target_uri": plain("warc-target-uri"),
            "refers_to": urn(plain("warc-refers-to")), "payload_digest": warc.get("warc-payload-digest", "").removeprefix("sha1:"),
            "payload_bytes": int(http.get("content-length", 0)),
        }
        keep = wanted(row)
        if keep and payloads or not member:
            parts = [rest]
            while not inflate.eof:
                if not data and not (data := source.read(1 << 16)):
                    raise EOFError("the archive ends within a record")
                parts.append(inflate.decompress(data))
                data = b""
            size = int(warc.get("content-length", 0))
            row["payload"] = b"".join(parts)[:size].partition(b"\r\n\r\n")[2]
            member = member or source.tell() - at - len(inflate.unused_data)
        at += member
        source.seek(at)
        if keep:
            yield row


class WarcSource(DataSource):
    """``path`` names a folder. ``payload`` is ``true`` to read bodies, else only headers are returned."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return HEADERS + (", payload binary" if self.options.get("payload", "false") == "true" else "")

    def reader(self, schema) -> WarcReader:
        return WarcReader(dict(self.options), schema.fieldNames())

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(dict(self.options))


def _base32(digest: F.Column) -> F.Column:
    """RFC 4648 text of a 160-bit digest given in hexadecimal: each 5 hexadecimal digits are 4 letters."""
    bits = lambda i: F.conv(F.substring(digest, 5 * i + 1, 5), 16, 10).cast("int")
    letter = lambda n, k: F.substring(F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"), (F.shiftright(n, k).bitwiseAND(31)) + 1, F.lit(1))
    return F.concat(*(letter(bits(i), k) for i in range(8) for k in (15, 10, 5, 0)))


def payload_digest(payload: str) -> F.Column:
    """The digest of column ``payload`` as archives write it."""
    return _base32(F.sha1(payload)).alias("payload_digest")


def archive_records(pages: DataFrame, id_col: str, url: str, body: str, least_bytes: int = 0) -> DataFrame:
    """Rows for the ``warc`` writer: one record per page, repeated payloads as revisits.

    Null bodies are empty payloads. Payloads under ``least_bytes`` are always stored. Repeated rows
    give repeated records; pages without an id are always responses. Other columns are left out.
    """
    page = pages.select(
        F.col(id_col).alias("_id"), F.col(url).alias("target_uri"), F.coalesce(F.col(body), F.lit("")).cast("binary").alias("payload")
    ).withColumns({"_sha": F.sha1("payload"), "payload_bytes": F.octet_length("payload").cast("long")})
    digests = page.select("_id", "_sha", "payload_bytes").where(F.col("payload_bytes") >= least_bytes)
    # One row per digest, so that a payload shared by a third of all pages is no large group.
    stored = digests.groupBy("_sha").agg(F.max("_id").alias("_kept"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    again = digests.join(stored, "_sha").where("_id <> _kept").select("_id", "_sha", "_kept").distinct()
    page = page.join(again, ["_id", "_sha"], "left")
    return page.select(
        F.col("_id").cast("string").alias("record_id"),
        F.when(F.col("_kept").isNull(), "response").otherwise("revisit").alias("record_type"),
        "target_uri",
        F.col("_kept").cast("string").alias("refers_to"),
        F.col("_sha").alias("payload_digest"),
        "payload_bytes",
        F.when(F.col("_kept").isNull(), F.col("payload")).alias("payload"),
    ).withColumn("payload_digest", _base32(F.col("payload_digest")))


def write_archives(records: DataFrame, folder: str) -> None:
    records.sparkSession.dataSource.register(WarcSource)
    records.write.format("warc").mode("append").save(folder)


def read_archives(spark: SparkSession, folder: str, payloads: bool = False) -> DataFrame:
    """Records of all archives in ``folder``; filters on header columns are pushed into the reader."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payload", str(payloads).lower()).load(folder)
