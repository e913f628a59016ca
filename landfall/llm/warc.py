"""WARC archives as a Spark data source.

Reading plans one partition per archive file. A reader parses a record's headers first, and
tests them against filters that Spark pushes down; the payload of a record that fails, or
whose payload column is not asked for, is skipped without being decoded. Writing gives each task
its own files, and a manifest written at the end names those of finished tasks, so what a
lost or repeated task leaves behind is never read.

A record is a stored HTTP response. A ``revisit`` record has no payload: it names the record
that holds the same one.
"""

from __future__ import annotations

import gzip
import io
import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceWriter, EqualTo, Filter, In, InputPartition,
                                    WriterCommitMessage)
from pyspark.sql.types import StructType

from landfall.llm.common import table
from landfall.session import scratch_path

# The column of each header.
HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
           "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest"}
COLUMNS = ", ".join(f"{name} string" for name in HEADERS) + ", payload_bytes long"
MANIFEST = "_manifest.json"
FILE_BYTES = 256 << 20
DATE = "1970-01-01T00:00:00Z"


@dataclass
class Archive(InputPartition):
    path: str


@dataclass
class Written(WriterCommitMessage):
    names: list[str]


def parse_headers(file) -> dict[str, str]:
    """Header lines up to the next empty line, names in lower case; empty at the end of the file."""
    found: dict[str, str] = {}
    while line := file.readline():
        if not line.strip():
            if found:
                break
            continue
        name, _, value = line.decode(errors="replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def read_records(file, wanted: list[str], tests: dict[str, set]) -> Iterator[tuple]:
    """Rows of the ``wanted`` columns of records whose header columns are in ``tests``' sets.

    A record is judged by its headers; unless it passes and its payload is wanted, the rest of
    it is skipped without being parsed. Only records that store an HTTP message have a payload here.
    """
    while headers := parse_headers(file):
        end = int(headers.get("content-length", 0))
        row = {column: headers.get(header.lower()) for column, header in HEADERS.items()}
        passed = all(row[column] in values for column, values in tests.items())
        if passed and headers.get("content-type", "").startswith("application/http"):
            start = file.tell()
            http = parse_headers(file)
            end -= file.tell() - start
            row["payload_bytes"] = int(http.get("content-length", end))
            if "payload" in wanted and end:
                row["payload"], end = file.read(end), 0
        file.seek(end, 1)
        if passed:
            yield tuple(row.get(column) for column in wanted)


class WarcReader(DataSourceReader):
    def __init__(self, path: str, wanted: list[str]):
        self.path, self.wanted, self.tests = path, wanted, {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for one in filters:
            column = one.attribute[0] if isinstance(one, (EqualTo, In)) else None
            if column in HEADERS:
                values = {one.value} if isinstance(one, EqualTo) else set(one.value)
                self.tests[column] = self.tests.get(column, values) & values
            else:
                yield one

    def partitions(self) -> list[Archive]:
        store, path = fs.FileSystem.from_uri(self.path)
        manifest = f"{path}/{MANIFEST}"
        if store.get_file_info(manifest).type == fs.FileType.File:
            with store.open_input_stream(manifest) as file:
                return [Archive(f"{path}/{name}") for name in json.loads(file.read())]
        found = store.get_file_info(fs.FileSelector(path, recursive=True))
        return [Archive(f.path) for f in found if f.path.endswith((".warc", ".warc.gz"))]

    def read(self, partition: Archive | None) -> Iterator[tuple]:
        if partition is None:       # no archive was found
            return
        store, _ = fs.FileSystem.from_uri(self.path)
        with io.BufferedReader(store.open_input_file(partition.path), 1 << 16) as file:
            packed = partition.path.endswith(".gz")
            yield from read_records(gzip.GzipFile(fileobj=file) if packed else file, self.wanted, self.tests)


def record_bytes(row: Row) -> bytes:
    """A record with the row's header columns and its payload as an HTTP response, gzipped on its own."""
    payload = row["payload"] or b""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}"
            "\r\n\r\n").encode() + payload
    lines = [f"{header}: {' '.join(row[column].split())}" for column, header in HEADERS.items() if row[column]]
    head = "\r\n".join(["WARC/1.1", *lines, f"WARC-Date: {DATE}", "Content-Type: application/http; msgtype=response",
                        f"Content-Length: {len(http)}"])
    return gzip.compress(head.encode() + b"\r\n\r\n" + http + b"\r\n\r\n", 1, mtime=0)


class WarcWriter(DataSourceWriter):
    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[Row]) -> Written:
        store, path = fs.FileSystem.from_uri(self.path)
        store.create_dir(path)
        names, file, size = [], None, 0
        for row in iterator:
            if file is None or size >= FILE_BYTES:
                if file is not None:
                    file.close()
                names.append(f"{uuid.uuid4().hex}.warc.gz")
                file, size = store.open_output_stream(f"{path}/{names[-1]}", compression=None), 0
            size += file.write(record_bytes(row))
        if file is not None:
            file.close()
        return Written(names)

    def commit(self, messages: list[Written | None]) -> None:
        store, path = fs.FileSystem.from_uri(self.path)
        store.create_dir(path)
        with store.open_output_stream(f"{path}/{MANIFEST}") as file:
            file.write(json.dumps(sorted(n for m in messages if m for n in m.names)).encode())


class WarcSource(DataSource):
    """``spark.read.format("warc")`` and ``df.write.format("warc")``, with option ``path``.

    Columns: those of HEADERS, payload_bytes, and payload. Give ``.schema(COLUMNS)`` to leave
    payloads unread. A write goes to a new folder.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return f"{COLUMNS}, payload binary"

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema.fieldNames())

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Makes format "warc" known to the session, with filter pushdown for Python sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def page_records(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Records of ``pages`` (page_id, url, html), each payload of ``least_bytes`` or more stored once.

    Of pages with equal payloads, the one with the largest page_id stores it and the others
    refer to it. Null html is an empty payload. Pages without an id store their own payload and
    get a random record id.
    """
    rows = pages.select("page_id", "url", F.coalesce(F.encode("html", "UTF-8"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload")).withColumn("payload_bytes", F.length("payload").cast("long"))
    stored = (rows.where((F.col("payload_bytes") >= least_bytes) & F.col("page_id").isNotNull())
              .groupBy("digest").agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("pages"))
              .where("pages > 1").drop("pages"))
    revisit = F.coalesce(F.col("page_id") != F.col("holder"), F.lit(False))

    def name(page: str):
        return F.concat(F.lit("<urn:page:"), F.col(page).cast("string"), F.lit(">"))

    return rows.join(stored, "digest", "left").select(
        F.coalesce(name("page_id"), F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">"))).alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"), F.col("url").alias("target_uri"),
        F.when(revisit, name("holder")).alias("refers_to"), F.concat(F.lit("sha1:"), "digest").alias("payload_digest"),
        "payload_bytes", F.when(~revisit, F.col("payload")).alias("payload"))


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of the archives at ``path``.

    Sizes and digests of stored payloads are taken from the payloads; those of revisits from
    their headers, without reading more.
    """
    def page(column: str):
        return F.regexp_extract(column, "<urn:page:(-?[0-9]+)>", 1).try_cast("long")

    source = spark.read.format("warc").option("path", path)
    stored = source.load().where("record_type = 'response'").withColumn("payload", F.coalesce("payload", F.lit(b"")))
    again = source.schema(COLUMNS).load().where("record_type = 'revisit'")
    return stored.select(
        page("record_id").alias("page_id"), F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"), "record_type", page("refers_to").alias("refers_to")
    ).unionByName(again.select(
        page("record_id").alias("page_id"), "payload_bytes", F.substring("payload_digest", 6, 40).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to")))


def pages_archived(spark: SparkSession, root: str) -> DataFrame:
    """Writes all pages under ``root`` as WARC archives in the shared work folder, and reads them back."""
    register(spark)
    path = scratch_path(spark, "warc")
    page_records(table(spark, root, "pages")).write.format("warc").mode("append").option("path", path).save()
    return archived_pages(spark, path)
