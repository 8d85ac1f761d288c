"""Tests for writing a single text file from multiple parallel tasks."""

import uuid
from pathlib import Path

import pytest

from moodwire.files import Location
from moodwire.jobs.report_import import import_report
from moodwire.jobs.reports import export_text, run_text_report
from moodwire.sinks import single_file
from moodwire.sinks.single_file import write_single_text
from tests.support import make_lexicon, to_sorted_rows, settings, tweet, make_tweets_df

LINES = ["", "añoñ 💔", "two\nlines", "x" * 150, "return\r", *map(str, range(40))]
EXPECTED_CONTENT = "".join(f"{line}\n" for line in LINES).encode()


def make_lines_df(spark, lines, n_partitions):
    return spark.createDataFrame(
        spark.sparkContext.parallelize(lines, n_partitions), "string"
    )


def read_output_bytes(output_dir):
    [data_file] = [
        path
        for path in output_dir.iterdir()
        if path.name != "_SUCCESS" and path.suffix != ".crc"
    ]
    return data_file.read_bytes()


@pytest.fixture
def rows_by_task(monkeypatch):
    """Record the number of lines in each partition passed to ``write_text``."""
    partition_sizes = []
    original_write_text = single_file.write_text

    def write_text_spy(lines_df, path):
        partition_sizes.extend(lines_df.rdd.glom().map(len).collect())
        original_write_text(lines_df, path)

    monkeypatch.setattr(single_file, "write_text", write_text_spy)
    return partition_sizes


@pytest.mark.parametrize("block_bytes", [9, 64, len(EXPECTED_CONTENT), 4096])
def test_output_is_intact_when_blocks_split_lines_and_characters(
    spark, tmp_path, block_bytes
):
    output_dir = tmp_path / "50% [of] it"
    write_single_text(make_lines_df(spark, LINES, 5), str(output_dir), block_bytes)
    assert read_output_bytes(output_dir) == EXPECTED_CONTENT


@pytest.mark.parametrize("lines", [[], ["a"], ["a", "b"]])
def test_empty_partitions_produce_no_output(spark, tmp_path, lines):
    write_single_text(make_lines_df(spark, lines, 4), f"file://{tmp_path}/out")
    assert read_output_bytes(tmp_path / "out").decode() == "".join(
        f"{line}\n" for line in lines
    )


def test_uses_native_concat_when_file_system_supports_it(
    spark, tmp_path, monkeypatch, rows_by_task
):
    def fake_concatenate(target, sources):
        files = [
            Path(part.qualified().removeprefix("file:")) for part in (target, *sources)
        ]
        files[0].write_bytes(b"".join(file.read_bytes() for file in files))

    monkeypatch.setattr(Location, "mounted_path", lambda self: None)
    monkeypatch.setattr(Location, "can_concatenate", lambda self: True)
    monkeypatch.setattr(Location, "concatenate", fake_concatenate)
    write_single_text(make_lines_df(spark, LINES, 5), str(tmp_path / "out"))
    assert read_output_bytes(tmp_path / "out") == EXPECTED_CONTENT
    assert rows_by_task == [9] * 5


def test_writes_single_file_without_local_mount_or_concat_support(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(Location, "mounted_path", lambda self: None)
    write_single_text(make_lines_df(spark, LINES, 5), str(tmp_path / "out"))
    assert read_output_bytes(tmp_path / "out") == EXPECTED_CONTENT


def test_report_written_in_parallel_is_fully_imported(spark, tmp_path, rows_by_task):
    tweets = make_tweets_df(
        spark, *[tweet(n, "good", hashtags=f"a\nb{n}") for n in range(200)]
    ).repartition(4)
    with settings(spark, {"spark.sql.files.minPartitionNum": "4"}):
        export_text(tweets, make_lexicon(spark), f"{tmp_path}/report", single_file=True)
    assert max(rows_by_task) <= 100
    [report_file] = (tmp_path / "report").glob("part-*")
    imported = import_report(
        spark, str(report_file), f"{tmp_path}/table", f"{tmp_path}/misfits"
    )
    assert to_sorted_rows(imported.table.select("id", "hashtags")) == [
        (n, f"a\nb{n}") for n in range(200)
    ]
    assert imported.quarantine.isEmpty()


def test_run_text_report_distributes_write_across_tasks(spark, tmp_path, rows_by_task):
    make_tweets_df(spark, *[tweet(n, "good") for n in range(200)]).repartition(
        4
    ).write.parquet(f"{tmp_path}/tweets")
    (tmp_path / "positive.txt").write_text("good\n")
    with settings(spark, {"spark.sql.files.minPartitionNum": "4"}):
        export = run_text_report(
            spark, f"{tmp_path}/tweets", f"{tmp_path}/out", f"{tmp_path}/positive.txt"
        )
    assert sum(rows_by_task) == 200 and max(rows_by_task) <= 100
    assert sorted(read_output_bytes(tmp_path / "out").decode().splitlines()) == [
        line for (line,) in to_sorted_rows(export.lines)
    ]


def test_report_is_written_in_parallel_through_viewfs_mount_table(
    spark, tmp_path, rows_by_task
):
    mount_target = tmp_path / "drive"
    mount_table = uuid.uuid4().hex
    mount_target.mkdir()
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./reports", mount_target.as_uri()
    )
    tweets = make_tweets_df(spark, *[tweet(n, "good") for n in range(200)]).repartition(
        4
    )
    with settings(spark, {"spark.sql.files.minPartitionNum": "4"}):
        export = export_text(
            tweets,
            make_lexicon(spark),
            f"viewfs://{mount_table}/reports/new/50% [of] it",
            single_file=True,
        )
    assert sum(rows_by_task) == 200 and max(rows_by_task) <= 100
    written_lines = (
        read_output_bytes(mount_target / "new" / "50% [of] it").decode().splitlines()
    )
    assert sorted(written_lines) == [line for (line,) in to_sorted_rows(export.lines)]
