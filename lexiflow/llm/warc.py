"""Web archives: a WARC writer on Spark's text files and a WARC data source.

The reader plans one partition per archive file, reads the headers of a record
first and passes over payloads that the query does not ask for.  Conditions on
the record type and on other header columns are checked before any payload is
decoded.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition
from pyspark.sql.types import StructType

from lexiflow.llm.common import stored
from lexiflow.session import new_scratch_dir, read_table

MIN_REVISIT_BYTES = 1000
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_URN = "urn:page:"
#: Columns that come from the record's headers, with the header's name.
_HEADERS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to": "warc-refers-to",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "payload_digest": "warc-payload-digest",
    "content_type": "content-type",
    "block_bytes": "content-length",
    "payload_bytes": "warc-payload-length",
}
SCHEMA = (
    "record_type string, record_id string, refers_to string, target_uri string, date string, payload_digest string, "
    "content_type string, block_bytes bigint, payload_bytes bigint, payload string"
)


def arrow_path(path: str) -> str:
    """``path`` with the name that Arrow has for the object store that Spark names."""
    scheme, colon, rest = path.partition(":")
    if scheme in ("s3a", "s3n"):
        return "s3" + colon + rest
    return "/dbfs/" + rest.lstrip("/") if scheme == "dbfs" else path


class ArchiveFile(InputPartition):
    """One archive file."""

    def __init__(self, path: str) -> None:
        self.path = path


class ArchiveReader(DataSourceReader):
    """Reads the columns of ``schema`` from the archives in a folder."""

    def __init__(self, path: str, schema: StructType) -> None:
        self.path = path
        self.fields = [(field.name, field.dataType.typeName()) for field in schema.fields]
        self.wanted: list[tuple[str, set]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for condition in filters:
            if isinstance(condition, EqualTo) and len(condition.attribute) == 1 and condition.attribute[0] in _HEADERS:
                self.wanted.append((condition.attribute[0], {condition.value}))
            elif isinstance(condition, In) and len(condition.attribute) == 1 and condition.attribute[0] in _HEADERS:
                self.wanted.append((condition.attribute[0], set(condition.value)))
            else:
                yield condition

    def partitions(self) -> list[ArchiveFile]:
        files, root = pa.fs.FileSystem.from_uri(arrow_path(self.path))
        found = files.get_file_info(pa.fs.FileSelector(root, recursive=True))
        names = [info.path for info in found if info.is_file and info.size and not info.base_name.startswith(("_", "."))]
        return [ArchiveFile(name) for name in sorted(names)]

    def read(self, partition: ArchiveFile) -> Iterator[tuple]:
        files, _ = pa.fs.FileSystem.from_uri(arrow_path(self.path))
        with files.open_input_stream(partition.path, compression="detect", buffer_size=1 << 20) as stream:
            yield from self._records(io.BufferedReader(stream, 1 << 20))

    def _records(self, stream: io.BufferedReader) -> Iterator[tuple]:
        with_payload = any(name == "payload" for name, _ in self.fields)
        while headers := _headers(stream):
            length = int(headers.get("content-length", 0))
            values = {name: _value(name, headers.get(header)) for name, header in _HEADERS.items()}
            if any(values[name] not in allowed for name, allowed in self.wanted):
                _skip(stream, length + 4)
                continue
            if with_payload:
                block = stream.read(length)
                values["payload"] = block.partition(b"\r\n\r\n")[2].decode("utf-8", "replace") if "http" in (values["content_type"] or "") else block.decode("utf-8", "replace")
                length = 0
            _skip(stream, length + 4)
            yield tuple(values[name] for name, _ in self.fields)


class ArchiveSource(DataSource):
    """Data source ``warc``: the records below ``path``.

    Name only the columns you need in the schema: payloads are decoded only if
    the column ``payload`` is among them.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> ArchiveReader:
        return ArchiveReader(self.options["path"], schema)


def _headers(stream: io.BufferedReader) -> dict[str, str]:
    """Headers of the next record by lower-case name; none at the end of the file."""
    line = stream.readline()
    while line and not line.strip():
        line = stream.readline()
    headers = {"version": line.strip().decode("ascii", "replace")} if line else {}
    while line and (line := stream.readline().strip()):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        headers[name.strip().lower()] = value.strip()
    return headers


def _value(name: str, text: str | None) -> str | int | None:
    if text is None:
        return None
    if name in ("block_bytes", "payload_bytes"):
        return int(text)
    return text.removeprefix("<").removesuffix(">").removeprefix("sha1:") if name in ("record_id", "refers_to", "payload_digest") else text


def _skip(stream: io.BufferedReader, count: int) -> None:
    while count > 0 and (passed := len(stream.read(min(count, 1 << 20)))):
        count -= passed


def write_archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write one WARC record per row of ``pages`` below ``path``.

    The payload is ``html`` in UTF-8, empty if null.  Of rows with equal payloads
    of at least ``min_revisit_bytes``, the one with the largest ``page_id`` is a
    ``response``; the others are ``revisit`` records that name it and carry no
    payload.  Rows that share the largest ``page_id`` are all responses, and rows
    without ``page_id`` revisit any other.  Line breaks in ``url`` are encoded.

    Spark writes the files as text, which works in every store it knows: the
    line separator is the last byte of each record.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    page_id = F.col("page_id").cast("bigint")
    marks = stored(pages.select(page_id.alias("page_id"), F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size")), "page-digests")
    owners = marks.where(F.col("size") >= min_revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("owner"), F.count("*").alias("copies"))
    revisits = (
        marks.join(owners.where("copies > 1 and owner is not null").drop("copies"), "digest")
        .where(~F.col("page_id").eqNullSafe(F.col("owner")))
        .select(F.col("page_id").alias("revisit_id"), F.col("digest").alias("revisit_digest"), "owner")
        .distinct()
    )
    rows = pages.select(page_id.alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload")).withColumns(
        {"digest": F.sha1("payload"), "size": F.octet_length("payload")}
    )
    same = F.col("page_id").eqNullSafe(F.col("revisit_id")) & (F.col("digest") == F.col("revisit_digest"))
    joined = rows.join(revisits, same, "left")
    revisit = F.col("owner").isNotNull()
    uri = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    header = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    urn = lambda number: F.concat(F.lit(f"<{_RECORD_URN}"), number.cast("string"), F.lit(">"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", urn(F.col("page_id"))),
        header("WARC-Target-URI", uri),
        header("WARC-Date", F.lit(date)),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        header("WARC-Payload-Length", F.col("size").cast("string")),
        header("WARC-Refers-To", urn(F.col("owner"))),
        header("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        header("Content-Type", F.lit("application/http; msgtype=response")),
        header("Content-Length", (F.when(revisit, 0).otherwise(F.col("size")) + len(HTTP_HEAD)).cast("string")),
        F.lit("\r\n" + HTTP_HEAD),
        F.when(revisit, "").otherwise(F.col("payload")),
        F.lit("\r\n\r"),
    )
    joined.select(record.alias("value")).write.option("lineSep", "\n").option("compression", "gzip").text(path)


def read_archive(spark: SparkSession, path: str, columns: str = SCHEMA) -> DataFrame:
    """The records below ``path`` with the named columns of :data:`SCHEMA`.

    Turns on Spark's filter pushdown for Python data sources in this session.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(ArchiveSource)
    return spark.read.format("warc").schema(columns).load(path)


def archived_records(spark: SparkSession, path: str) -> DataFrame:
    """Length and digest of the payload of every page archived below ``path``.

    Those of responses come from the payloads as they are read, so damage shows;
    revisits carry no payload, and their headers tell.  Returns ``page_id``,
    ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``.
    """
    number = lambda name: F.substring_index(name, ":", -1).cast("bigint").alias("page_id" if name == "record_id" else name)
    responses = read_archive(spark, path, "record_type string, record_id string, refers_to string, payload string").where("record_type = 'response'")
    revisits = read_archive(spark, path, "record_type string, record_id string, refers_to string, payload_digest string, payload_bytes bigint")
    measured = responses.withColumns({"payload_bytes": F.octet_length("payload").cast("bigint"), "payload_digest": F.sha1("payload")})
    return measured.unionByName(revisits.where("record_type = 'revisit'"), allowMissingColumns=True).select(
        number("record_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the whole ``pages`` table and read the archives' records back."""
    path = new_scratch_dir(spark, "archive")
    write_archive(read_table(spark, data_dir, "pages"), path)
    return archived_records(spark, path)
