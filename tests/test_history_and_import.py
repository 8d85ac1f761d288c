import random
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from moodwire.jobs.history import TweetHistory
from moodwire.jobs.report_import import import_report
from moodwire.plans.store import tweet_history
from tests.support import (
    assert_matches_sql,
    at,
    make_df,
    message,
    read_rows,
    to_sorted_rows,
    settings,
    stopping_before_commit,
)

FORMATTED_DATE = "Mon Mar 04 21:05:30 UTC 2024"


def test_late_arriving_message_splits_existing_version(spark, tmp_path):
    initial_messages = [
        message(1, {"id": 1, "text": "a"}),
        message(4, {"id": 1, "text": "a", "name": None}, at(days=2)),
    ]
    initial_messages.append(message(5, b""))
    late_messages = [
        message(2, {"id": 1, "text": "b", "retweets": 1}, at(days=1)),
        message(3, {"id": 1, "text": "b"}, at(days=1)),
    ]
    history = TweetHistory(spark, str(tmp_path))
    assert history.load(make_df(spark, "tweet_messages", initial_messages)) == 3
    assert to_sorted_rows(
        history.table.read().select("version", "valid_from", "valid_to")
    ) == [(1, at(), None)]

    assert (
        history.load(make_df(spark, "tweet_messages", initial_messages + late_messages))
        == 2
    )
    assert to_sorted_rows(
        history.table.read().select(
            "version", "text", "valid_from", "valid_to", "changed"
        )
    ) == [
        (1, "a", at(), at(days=1), ""),
        (2, "b", at(days=1), at(days=1), "text,retweets"),
        (3, "b", at(days=1), at(days=2), "retweets"),
        (4, "a", at(days=2), None, "text"),
    ]
    assert to_sorted_rows(history.as_of(at(days=1)).select("text", "retweets")) == [
        ("b", None)
    ]


def test_history_matches_reference_after_out_of_order_loads_and_crash(
    spark, awkward_dir, tmp_path
):
    rows = read_rows(awkward_dir, "tweet_messages")
    random.Random(1).shuffle(rows)
    history = TweetHistory(spark, str(tmp_path))
    history.load(make_df(spark, "tweet_messages", rows[:300]))
    with stopping_before_commit(history.table):
        history.load(make_df(spark, "tweet_messages", rows[200:700]))
    history.load(make_df(spark, "tweet_messages", rows[600:]))
    assert_matches_sql(history.table.read(), tweet_history, awkward_dir)


def test_import_parses_valid_records_and_quarantines_malformed_ones(spark, tmp_path):
    valid_records = [
        f"1,((({FORMATTED_DATE}, null, null, null, a,b\n\nc\r,SI,NO,5.0E-4",
        "-2,(((null, ,  Jo , Korea, South, ,NO,NO,-0.25",
    ]
    # Synthetic records, deliberately corrupted for this test.
    malformed_records = [
        "3,(((null, cut short",
        f"{2**63},(((null, a, b, c, d,NO,NO,0.0",
        f"4,((({FORMATTED_DATE.replace('Mar 04', 'Feb 30')}, a, b, c, d,NO,NO,0.0",
        "5,(((null, a, b, c, d,NO,yes,0.0",
        "6,(((null, a, b, c, d,NO,NO,0.0\nstray line",
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").write_bytes(
        "\n".join(["header\n", *valid_records, ""]).encode()
    )
    (tmp_path / "in" / "b.txt").write_bytes(
        "\n".join(["other header", *malformed_records, valid_records[1]]).encode()
    )
    imported = import_report(
        spark, *[str(tmp_path / name) for name in ("in", "out", "bad")]
    )
    assert to_sorted_rows(imported.table) == [
        *[(-2, None, "", " Jo ", None, None, "Korea, South, ", "NO", "NO", -0.25)] * 2,
        (1, at(), "null", None, None, "a,b\n\nc\r", None, "SI", "NO", 0.0005),
    ]
    assert {row.record for row in imported.quarantine.collect()} == {
        "header\n",
        "other header",
        *malformed_records,
    }


def test_import_handles_records_spanning_partitions_and_batches(spark, tmp_path):
    hashtags = {n: "\n".join(["tag"] * (n % 9 + 300 * (n == 50))) for n in range(100)}
    lines = [
        f"{n},(((null, text, name, UK, {tags},NO,NO,0.0\n"
        for n, tags in hashtags.items()
    ]
    (tmp_path / "in").write_text("".join(lines))
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "400",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "13",
        },
    ):
        imported = import_report(
            spark, *[str(tmp_path / name) for name in ("in", "out", "bad")]
        )
    assert to_sorted_rows(imported.table.select("id", "hashtags")) == list(
        hashtags.items()
    )
    assert imported.quarantine.isEmpty()


def test_import_materializes_records_once_and_quarantine_scan_skips_valid_rows(
    spark, tmp_path
):
    n_records = 30_000
    lines = [f"{n},(((null, text, name, UK, tag,NO,NO,0.0\n" for n in range(n_records)]
    # A synthetic record, deliberately corrupted for this test.
    (tmp_path / "in").write_text("".join(["0,(((cut short\n", *lines]))
    with (
        patch("moodwire.workspace.shared_folder", return_value=f"{tmp_path}/shared"),
        patch(
            "moodwire.jobs.report_import.write_parquet", side_effect=lambda df, path: df
        ),
    ):
        valid_df, quarantine_df = import_report(
            spark, *[str(tmp_path / name) for name in ("in", "out", "bad")]
        )
    assert (valid_df.count(), len(quarantine_df.collect())) == (n_records, 1)
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob("shared/**/*.parquet")
        )
        < 1.01 * n_records
    )
    scan = quarantine_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < n_records / 10


@pytest.mark.parametrize("batch_size", ["1", "3", "10000"])
def test_import_preserves_duplicate_and_malformed_records_for_any_batch_size(
    spark, tmp_path, batch_size
):
    # Synthetic records, deliberately corrupted for this test. The last one's first line would be valid on its own.
    valid_record = "1,(((null, , null, null, a,NO,NO,1.0\nb,SI,SI,0.5"
    malformed_records = ["2,(((", "2,(((", "3,(((null, a, b, c, d,NO,NO,0.0\n"]
    files = {
        "a": "\n".join([valid_record, *malformed_records, valid_record, ""]),
        "blank": "\n",
        "empty": "",
    }
    (tmp_path / "in").mkdir()
    for name, content in files.items():
        (tmp_path / "in" / name).write_text(content)
    with (
        settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size}),
        patch(
            "moodwire.workspace.shared_folder", return_value=f"{tmp_path}/50%25 [of] it"
        ),
    ):
        imported = import_report(
            spark, *[str(tmp_path / name) for name in ("in", "out", "bad")]
        )
    assert (
        to_sorted_rows(imported.table)
        == [(1, None, "", None, None, "a,NO,NO,1.0\nb", None, "SI", "SI", 0.5)] * 2
    )
    quarantined = [
        (row.file.rpartition("/")[2], row.record)
        for row in imported.quarantine.collect()
    ]
    assert sorted(quarantined) == [
        *[("a", record) for record in malformed_records],
        ("blank", ""),
    ]


def test_import_of_empty_report_returns_empty_tables(spark, tmp_path):
    (tmp_path / "in").write_text("")
    imported = import_report(
        spark, *[str(tmp_path / name) for name in ("in", "out", "bad")]
    )
    assert to_sorted_rows(imported.table) == to_sorted_rows(imported.quarantine) == []
