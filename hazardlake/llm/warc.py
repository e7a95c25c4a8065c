"""WARC archives as a Spark data source.

``spark.read.format("warc")`` plans one task per archive file.  A task parses a
record's headers first.  Filters on ``record_type`` and the other header
columns are pushed down to it, so the rest of an unwanted record is passed over
without being decoded; so is every payload if the schema asks for none.
``write`` makes archives of gzip members, one per record, and lists the files
of finished tasks, so that files of lost tasks are never read.
"""

from __future__ import annotations

import base64
import gzip
import io
import posixpath
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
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
    StringStartsWith,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

#: Header columns of a record; ``payload_length`` and ``payload_digest`` are
#: those of the full payload, also where a revisit leaves it out.
HEADERS = (
    "record_id string, record_type string, target_uri string, date string,"
    " refers_to string, payload_digest string, payload_length bigint"
)
SCHEMA = f"{HEADERS}, payload binary"
#: Lists the archives of a finished write.
LISTING = "_archives"
#: A task starts another archive beyond this size.
ARCHIVE_BYTES = 1 << 30
#: Parts into which the copies of one payload are dealt.
SHARES = 32
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _located(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def _clean(value: str) -> str:
    """A header value on one line."""
    return " ".join(value.split())


def record_bytes(row: dict) -> bytes:
    """One record in WARC 1.1.  Its block is an HTTP response, of which a
    revisit has only the headers."""
    payload = row["payload"] or b""
    revisit = row["record_type"] == "revisit"
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_length']}\r\n\r\n"
    headers = {
        "WARC-Type": row["record_type"],
        "WARC-Record-ID": f"<{row['record_id']}>",
        "WARC-Date": row["date"],
        "WARC-Target-URI": row["target_uri"],
        "WARC-Payload-Digest": f"sha1:{row['payload_digest']}",
        "WARC-Refers-To": f"<{row['refers_to']}>" if row["refers_to"] else None,
        "WARC-Profile": _SAME_PAYLOAD if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block) + (0 if revisit else len(payload))),
    }
    lines = [f"{name}: {_clean(value)}\r\n" for name, value in headers.items() if value is not None]
    head = "WARC/1.1\r\n" + "".join(lines) + "\r\n" + block
    return head.encode() + (b"" if revisit else payload) + b"\r\n\r\n"


def _header_block(stream: io.BufferedReader) -> tuple[dict[str, str], int]:
    """Names (lower-case) and values up to an empty line, and their size."""
    found, size = {}, 0
    while line := stream.readline():
        size += len(line)
        if not line.strip():
            break
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found, size


@dataclass
class Committed(WriterCommitMessage):
    files: list[str]


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str) -> None:
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Committed:
        system, folder = _located(self.path)
        system.create_dir(folder)
        files: list[str] = []
        out = None
        for batch in iterator:
            for row in batch.to_pylist():
                if out is None or out.tell() > ARCHIVE_BYTES:
                    if out:
                        out.close()
                    files.append(f"part-{uuid.uuid4().hex}.warc.gz")
                    out = system.open_output_stream(posixpath.join(folder, files[-1]), compression=None)
                out.write(gzip.compress(record_bytes(row), 1, mtime=0))
        if out:
            out.close()
        return Committed(files)

    def commit(self, messages: list[Committed | None]) -> None:
        system, folder = _located(self.path)
        system.create_dir(folder)
        with system.open_output_stream(posixpath.join(folder, LISTING)) as out:
            out.write("".join(f"{name}\n" for m in messages if m for name in m.files).encode())

    def abort(self, messages: list[Committed | None]) -> None:
        """Remove the archives that this write has made."""
        system, folder = _located(self.path)
        for name in (name for m in messages if m for name in m.files):
            system.delete_file(posixpath.join(folder, name))


class WarcReader(DataSourceReader):
    def __init__(self, path: str, columns: list[str]) -> None:
        self.path, self.columns = path, columns
        self.filters: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for one in filters:
            known = isinstance(one, EqualTo | In | StringStartsWith) and one.attribute != ("payload",)
            if known:
                self.filters.append(one)
            else:
                yield one

    def partitions(self) -> Sequence[InputPartition]:
        system, folder = _located(self.path)
        listing = posixpath.join(folder, LISTING)
        if system.get_file_info(listing).type == fs.FileType.File:
            with system.open_input_stream(listing, compression=None) as file:
                names = file.read().decode().splitlines()
        else:
            names = [i.base_name for i in system.get_file_info(fs.FileSelector(folder)) if ".warc" in i.base_name]
        return [InputPartition(posixpath.join(folder, name)) for name in sorted(names)] or [InputPartition(None)]

    def wants(self, row: dict) -> bool:
        for one in self.filters:
            value = row.get(one.attribute[0])
            if value is None:
                return False
            if isinstance(one, EqualTo) and value != one.value:
                return False
            if isinstance(one, In) and value not in one.value:
                return False
            if isinstance(one, StringStartsWith) and not value.startswith(one.value):
                return False
        return True

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        if partition.value is None:
            return
        system, _ = _located(self.path)
        with system.open_input_file(partition.value) as raw:
            packed = raw.read(2) == b"\x1f\x8b"
            raw.seek(0)
            stream = io.BufferedReader(gzip.GzipFile(fileobj=raw) if packed else raw, 1 << 17)
            while start := stream.readline():
                if not start.startswith(b"WARC/"):
                    continue
                headers, _ = _header_block(stream)
                row, left = self.parse(headers, stream)
                if row is not None:
                    if "payload" in self.columns:
                        row["payload"], left = stream.read(left), 0
                    yield tuple(row.get(name) for name in self.columns)
                while left:
                    left -= len(stream.read(min(left, 1 << 20))) or left

    def parse(self, headers: dict[str, str], stream: io.BufferedReader) -> tuple[dict | None, int]:
        """The wanted record's header columns, or None; and what is left of its
        block.  Only a wanted record's HTTP headers are read."""
        left = int(headers.get("content-length", 0))
        row = {
            "record_id": headers.get("warc-record-id", "").strip("<>"),
            "record_type": headers.get("warc-type"),
            "target_uri": headers.get("warc-target-uri"),
            "date": headers.get("warc-date"),
            "refers_to": headers.get("warc-refers-to", "").strip("<>") or None,
            "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha1:") or None,
        }
        late = [f for f in self.filters if f.attribute == ("payload_length",)]
        early = WarcReader(self.path, self.columns)
        early.filters = [f for f in self.filters if f not in late]
        if not early.wants(row):
            return None, left
        row["payload_length"] = left
        if headers.get("content-type", "").startswith("application/http"):
            response, size = _header_block(stream)
            left -= size
            revisit = row["record_type"] == "revisit"
            row["payload_length"] = int(response.get("content-length", 0)) if revisit else left
        return (row if self.wants(row) else None), left


class WarcSource(DataSource):
    """Options: ``path``, the folder of the archives."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema.names)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def read_archives(spark: SparkSession, path: str, schema: str = SCHEMA) -> DataFrame:
    """Records of all archives in a folder; name only wanted columns in ``schema``."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").schema(schema).load(path)


def write_archives(records: DataFrame, path: str) -> None:
    """Write records with the columns of SCHEMA to a new folder."""
    records.sparkSession.dataSource.register(WarcSource)
    records.write.format("warc").mode("append").save(path)


def _base32(digests: pa.Array) -> pa.Array:
    return pa.array([base64.b32encode(d).decode() for d in digests.to_pylist()], pa.string())


def page_records(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    least_bytes: int = 0,
    date: str = "2024-01-01T00:00:00Z",
) -> DataFrame:
    """Records for pages, where a payload is stored once.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one
    with the smallest id is a response and the others revisit it; all other
    pages are responses.  Every page gives one record, whatever its id.  A
    record's id is ``urn:page:`` and the page's id, or ``urn:unnamed:`` and a
    digest of address and payload for a page without one.  Rows that repeat the
    smallest id, and copies of which none has an id, are all responses.  A null
    payload counts as empty.

    Copies are found among digests, never by gathering payloads.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    body = pages.select(
        F.col(id_col).alias("id"),
        F.col(url_col).alias("target_uri"),
        payload.alias("payload"),
        F.unhex(F.sha1(payload)).alias("digest"),
        F.octet_length(payload).cast("long").alias("payload_length"),
        # Deals the copies of one payload over many tasks.
        F.pmod(F.xxhash64(F.col(id_col), F.col(url_col)), F.lit(SHARES)).cast("int").alias("share"),
    )
    large = body.where(F.col("payload_length") >= least_bytes)
    first = large.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    first = first.where("copies > 1 and first is not null").select(
        "digest", "first", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("share")
    )
    named = lambda column: F.concat(F.lit("urn:page:"), F.col(column).cast("string"))
    unnamed = F.concat(F.lit("urn:unnamed:"), F.sha1(F.concat(F.coalesce("target_uri", F.lit("")).cast("binary"), "digest")))
    revisit = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    return body.join(first, ["digest", "share"], "left").select(
        F.coalesce(named("id"), unnamed).alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        "target_uri",
        F.lit(date).alias("date"),
        F.when(revisit, named("first")).alias("refers_to"),
        F.arrow_udf(_base32, "string")("digest").alias("payload_digest"),
        "payload_length",
        F.when(~revisit, F.col("payload")).alias("payload"),
    )
