"""Tests for WARC reading and writing. All pages are synthetic, and some archives are deliberately corrupted."""

import base64
import hashlib
import io
import random
import struct
from itertools import pairwise

import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql.functions import lit, spark_partition_id

from moodwire.llm.warc import index_pages, read_archives, write_archives
from moodwire.llm.warc_format import (
    find_split_offsets,
    format_record,
    read_records,
    start_archive,
)
from tests.llm.corpus import random_prose
from tests.support import to_sorted_rows

PAGE_SCHEMA = "page_id bigint, url string, html string"
HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:test:1>",
    "WARC-Date": "2024-03-04T00:00:00Z",
}
BLOCKS = [random_prose(random.Random(seed), 80).encode() for seed in range(200)]
RECORDS = [format_record(HEADERS, block) for block in BLOCKS]


def build_archive(records):
    stream = io.BytesIO()
    compressor = start_archive(stream, RECORDS, level=3)
    return stream.getvalue() + b"".join(map(compressor.compress, records))


def read(archive, **options):
    return list(read_records(io.BytesIO(archive), **options))


def test_each_record_is_one_frame_compressed_with_archive_dictionary():
    archive = build_archive(RECORDS)
    magic, size = struct.unpack("<II", archive[:8])
    assert magic == 0x184D2A5D
    dictionary = zstandard.decompress(archive[8 : 8 + size])
    records = read(archive)
    assert [record.payload for record in records] == BLOCKS

    frame = archive[records[7].offset :][: records[7].frame_bytes]
    assert (
        zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        ).decompress(frame)
        == RECORDS[7]
    )
    assert read(frame)[0].error
    raw_dictionary_frame = struct.pack("<II", magic, len(dictionary)) + dictionary
    skippable_frame = struct.pack("<II", 0x184D2A50, 2) + b"hi"
    assert [
        record.payload
        for record in read(raw_dictionary_frame + skippable_frame + frame)
    ] == [BLOCKS[7]]


def test_reads_third_party_archives():
    digest = base64.b32encode(hashlib.sha1(b"\0" * 400_000).digest()).decode()
    record = format_record(
        {**HEADERS, "WARC-Block-Digest": f"sha1:{digest}", "Note": "one\r\n two"},
        b"\0" * 400_000,
    )
    [parsed] = read(
        zstandard.ZstdCompressor(write_content_size=False).compress(
            record.replace(b"/1.1", b"/1.0")
        )
    )
    assert (parsed.error, parsed.headers["note"], len(parsed.payload)) == (
        None,
        "one two",
        400_000,
    )


@pytest.mark.parametrize(
    ("damaged", "error"),
    [
        (RECORDS[1].replace(b"WARC/1.1", b"WARC/9.9"), "version"),
        (RECORDS[1].replace(b"WARC-Date:", b"WARC Date"), "malformed"),
        (RECORDS[1].replace(b"WARC-Type", b"WARC-Kind"), "missing header warc-type"),
        (RECORDS[1].replace(b"Length: ", b"Length: 1"), "Content-Length"),
        (RECORDS[1][:-4], "Content-Length"),
        (RECORDS[1] + RECORDS[1], "Content-Length"),
        (
            format_record({**HEADERS, "WARC-Payload-Digest": "sha256:00"}, b"x"),
            "digest",
        ),
        (format_record(HEADERS, b"x" * 200_000), "size limit"),
    ],
    ids=range(8),
)
def test_reports_corrupt_record_and_continues_reading(damaged, error):
    previous_record, corrupt_record, next_record = read(
        build_archive([RECORDS[0], damaged, RECORDS[2]]), max_bytes=100_000
    )
    assert error in corrupt_record.error and corrupt_record.payload is None
    assert (previous_record.payload, next_record.payload) == (BLOCKS[0], BLOCKS[2])


def test_detects_bit_flips_truncation_and_trailing_bytes():
    archive = bytearray(build_archive(RECORDS[:3]))
    assert "ends inside" in read(archive[:-5])[-1].error
    assert "not a Zstandard frame" in read(archive + b"trailing")[-1].error
    archive[read(archive)[2].offset - 6] ^= 1
    assert [record.error is None for record in read(archive)] == [True, False, True]


@pytest.mark.parametrize(
    ("damage", "is_cut"),
    [
        (lambda archive: archive, True),
        (lambda archive: archive[:-5], True),
        (lambda archive: archive[:20_000] + bytes(1000) + archive[21_000:], True),
        (lambda archive: archive[:100] + bytes(100) + archive[200:], False),
    ],
    ids=["whole", "cut short", "lost frames", "bad dictionary"],
)
def test_split_reads_match_full_archive_read(damage, is_cut):
    nested_archive_record = format_record(HEADERS, build_archive(RECORDS))
    archive = damage(
        build_archive([*RECORDS[:100], nested_archive_record, *RECORDS[100:]])
    )
    split_offsets = list(
        find_split_offsets(io.BytesIO(archive), len(archive), split_bytes=1000)
    )
    records_by_split = [
        read(archive, start=start, end=end)
        for start, end in pairwise([0, *split_offsets, len(archive)])
    ]
    assert (
        sum(records_by_split, []) == read(archive)
        and (len(split_offsets) > 5) == is_cut
    )


def test_large_archive_is_split_across_tasks(spark, tmp_path):
    (tmp_path / "large.warc.zst").write_bytes(build_archive(RECORDS))
    (tmp_path / "empty.warc.zst").write_bytes(b"")
    records = (
        read_archives(spark, str(tmp_path), split_bytes=8000)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert [
        row.payload for row in sorted(records, key=lambda row: row.offset)
    ] == BLOCKS
    assert len({row.task for row in records}) >= 4


def test_pages_round_trip_with_revisits_resolved(spark, tmp_path):
    duplicate_html = "é" * 50
    short_html = "s" * 99
    long_html = random_prose(random.Random(1), 600_000)
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    pages = [
        (9, "u", duplicate_html),
        (3, None, duplicate_html),
        (9, "u", duplicate_html),
        (None, "u", duplicate_html),
        (4, "u", short_html),
        (5, "", short_html),
    ]
    pages += [
        (6, "http://a/ b\r\nWARC-Type: x", None),
        (7, "u", ""),
        (8, "u", warc_like_html),
        (10, "u", long_html),
    ]
    pages_df = (
        spark.createDataFrame(pages, PAGE_SCHEMA)
        .withColumns({"digest": lit(1), "payload": lit(2)})
        .repartition(3)
    )
    output_dir = str(tmp_path / "with space%20[1]")
    assert write_archives(pages_df, output_dir) == len(pages)

    def expected_row(page_id, html):
        type_and_reference = (
            ("revisit", 3)
            if html == duplicate_html and page_id != 3
            else ("response", None)
        )
        return (
            page_id,
            len(html.encode()),
            hashlib.sha256(html.encode()).hexdigest(),
            *type_and_reference,
        )

    records_df = read_archives(spark, output_dir)
    assert to_sorted_rows(index_pages(records_df)) == to_sorted_rows(
        expected_row(page_id, html or "") for page_id, _, html in pages
    )
    records_by_id = {row.headers.get("page-id"): row for row in records_df.collect()}
    assert (
        records_by_id["9"].payload == b""
        and records_by_id["8"].payload == warc_like_html.encode()
    )
    assert (
        records_by_id["6"].headers["warc-target-uri"]
        == "http://a/%20b%0D%0AWARC-Type:%20x"
    )
    with pytest.raises(FileExistsError):
        write_archives(pages_df, output_dir)


def test_empty_input_writes_no_records(spark, tmp_path):
    assert (
        write_archives(spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path / "none"))
        == 0
    )
    assert index_pages(read_archives(spark, str(tmp_path / "none"))).collect() == []


def test_corrupt_archive_raises_unless_strict_is_disabled(spark, tmp_path):
    (tmp_path / "cut.warc.zst").write_bytes(build_archive(RECORDS[:2])[:-5])
    with pytest.raises(PythonException, match="cut.warc.zst at byte"):
        read_archives(spark, str(tmp_path)).collect()
    assert [
        row.error is None
        for row in read_archives(spark, str(tmp_path), strict=False).collect()
    ] == [True, False]
