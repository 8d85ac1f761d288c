"""Write web pages to Zstandard WARC archives and read those archives into a DataFrame.

Tasks stream the files through pyarrow, so the folder can be on any file system that both pyarrow and Spark can
access: a shared mount, HDFS, S3 or GCS.
"""

import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    sha2,
    spark_partition_id,
    xxhash64,
)

from moodwire.files import Location, escape_glob
from moodwire.llm.frames import materialize_for_join, text_digest
from moodwire.llm.tasks import Batches, map_batches
from moodwire.llm.warc_format import (
    MAX_RECORD_BYTES,
    Record,
    WarcError,
    find_split_offsets,
    format_record,
    read_records,
    start_archive,
)
from moodwire.operators.relational import join_dimension
from moodwire.workspace import materialize

RECORD_SCHEMA = "path string, offset bigint, frame_bytes bigint, headers map<string, string>, payload binary, error string"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_CHUNK_BYTES = 2 * 1024 * 1024
_SAMPLE_BYTES = 64 * 1024
_HEADER_BYTES = 1024


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    fetched_at: datetime | None = None,
    level: int = 3,
) -> int:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new folder and return the record count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is stored as a response
    and the others as revisits of it. Each task writes one archive to a hidden temporary file and renames it on
    completion, so a retried task overwrites its own output and a failed task leaves no visible partial file.

    Null html is written as an empty payload. A null url or id omits that header, and a page without an id is never
    the target of a revisit. Duplicate rows produce duplicate records, extra columns are ignored, and empty input
    produces no archives.
    """
    spark = pages.sparkSession
    if Location(spark, folder).exists():
        raise FileExistsError(f"Archive folder exists already: {folder}")
    folder = Location(spark, folder).qualified()
    warc_date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    pages = pages.select("page_id", "url", payload, text_digest("html").alias("digest"))
    duplicates = (
        pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), count("*").alias("n_pages"))
        .filter("n_pages > 1")
    )
    pages = join_dimension(
        pages,
        materialize_for_join(duplicates.drop("n_pages"), "payloads"),
        ["digest"],
        "left",
    )

    def write_partition(batches: Batches) -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        if first_row := next(rows, None):
            records = (
                _page_to_record(row, warc_date) for row in chain([first_row], rows)
            )
            yield {
                "n_records": [
                    _write_archive(
                        records,
                        folder,
                        f"part-{first_row['partition']:05}.warc.zst",
                        level,
                    )
                ]
            }

    counts = map_batches(
        pages.withColumn("partition", spark_partition_id()),
        write_partition,
        "n_records bigint",
    )
    n_records = counts.agg(F.sum("n_records")).first()[0]
    Location(spark, f"{folder}/_SUCCESS").create()
    return n_records or 0


def read_archives(
    spark: SparkSession,
    folder: str,
    strict: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
    split_bytes: int = 64 * 1024 * 1024,
) -> DataFrame:
    """Read a folder's ``*.warc.zst`` files into one row per record, with validated ``headers`` and ``payload``.

    Header names are lower-cased, and ``offset`` and ``frame_bytes`` locate the record in its file. A corrupt record
    fails the job if ``strict`` is set, and otherwise produces a row with an ``error``. Empty files and folders
    produce no rows.

    Files are divided at frame boundaries into splits of about ``split_bytes``, so large archives decode in parallel.
    """

    def read_splits(batches: Batches) -> Iterator[dict]:
        for path, start, end in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            with _open_archive(path) as stream:
                for chunk in _chunk_records(
                    read_records(stream, max_record_bytes, start, end)
                ):
                    if strict and (
                        corrupt_record := next(
                            (record for record in chunk if record.error), None
                        )
                    ):
                        raise WarcError(
                            f"{path} at byte {corrupt_record.offset}: {corrupt_record.error}"
                        )
                    yield {
                        "path": [path] * len(chunk),
                        **dict(zip(Record._fields, zip(*chunk))),
                    }

    return map_batches(
        _plan_splits(spark, folder, split_bytes, max_record_bytes),
        read_splits,
        RECORD_SCHEMA,
    )


def _plan_splits(
    spark: SparkSession, folder: str, split_bytes: int, max_record_bytes: int
) -> DataFrame:
    """Return the ``path``, ``start`` and ``end`` of each input split, distributed evenly across partitions."""

    def iter_split_offsets(path: str, length: int) -> Iterator[int]:
        if length > split_bytes:
            with _open_archive(path) as stream:
                yield from find_split_offsets(
                    stream, length, split_bytes, max_record_bytes
                )

    def split_files(batches: Batches) -> Iterator[dict]:
        for path, length in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            starts = [0, *iter_split_offsets(path, length)]
            yield {
                "path": [path] * len(starts),
                "start": starts,
                "end": [*starts[1:], length],
            }

    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.zst")
        .load(escape_glob(folder))
    )
    splits = map_batches(
        listing.select("path", "length"),
        split_files,
        "path string, start bigint, end bigint",
    )
    splits = materialize(splits, "stretches")
    n_bytes = splits.agg(F.sum(col("end") - col("start"))).first()[0] or 0
    n_tasks = max(n_bytes // split_bytes + 1, spark.sparkContext.defaultParallelism)
    return splits.repartitionByRange(n_tasks, xxhash64("path", "start"))


def index_pages(records: DataFrame) -> DataFrame:
    """Return one row per response or revisit, with the size and SHA-256 of its full payload.

    A revisit takes both values from the response it ``refers_to``. They are null if that response is missing.
    """
    headers = col("headers")
    entries = records.filter(headers["warc-type"].isin("response", "revisit")).select(
        headers["page-id"].try_cast("bigint").alias("page_id"),
        F.length("payload").cast("bigint").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
            "response_id"
        ),
    )
    entries = materialize(entries, "records")
    responses = entries.filter("record_type = 'response'")
    targets = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits = entries.filter("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    revisits = join_dimension(revisits, targets, ["response_id"], "left")
    return responses.unionByName(revisits, allowMissingColumns=True).drop("response_id")


def _page_to_record(page: dict, warc_date: str) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        name = f"{page_id}/{page['digest'].hex()}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    is_revisit = page["first_id"] not in (None, page["page_id"])
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": page["url"] and quote(page["url"], _URI_PUNCTUATION),
        "WARC-Payload-Digest": f"sha256:{page['digest'].hex()}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": make_record_id(page["first_id"]),
        }
    http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    return format_record(
        headers,
        http_header % len(page["payload"]) + (b"" if is_revisit else page["payload"]),
    )


def _write_archive(records: Iterator[bytes], folder: str, name: str, level: int) -> int:
    """Write one archive, training the compression dictionary on its first records. Return the record count."""
    samples, n_bytes = [], 0
    while n_bytes < _CHUNK_BYTES and (record := next(records, None)):
        samples.append(record)
        n_bytes += len(record)
    filesystem, parent = _resolve_path(folder)
    filesystem.create_dir(parent)
    temp_path = f"{parent}/.{uuid.uuid4().hex}.open"
    n_records = 0
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_CHUNK_BYTES
    ) as stream:
        compressor = start_archive(
            stream, [record[:_SAMPLE_BYTES] for record in samples], level
        )
        for record in chain(samples, records):
            stream.write(compressor.compress(record))
            n_records += 1
    filesystem.move(temp_path, f"{parent}/{name}")
    return n_records


def _chunk_records(records: Iterator[Record]) -> Iterator[list[Record]]:
    chunk, n_bytes = [], 0
    for record in records:
        chunk.append(record)
        n_bytes += len(record.payload or b"") + _HEADER_BYTES
        if n_bytes >= _CHUNK_BYTES:
            yield chunk
            chunk, n_bytes = [], 0
    if chunk:
        yield chunk


def _open_archive(path: str) -> BinaryIO:
    filesystem, fs_path = _resolve_path(path)
    return io.BufferedReader(filesystem.open_input_file(fs_path), _CHUNK_BYTES)


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to a pyarrow file system and a path within it."""
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3a:", "s3:", path), "/:@"))
