import random
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col

from moodwire.files import Location, escape_glob
from moodwire.sinks.tables import AppendTable, KeyedTable, SnapshotTable
from moodwire.workspace import materialize, scratch_scope, shared_folder
from tests.support import SimulatedCrash, to_sorted_rows, stopping_before_commit

KEY_VALUE_SCHEMA = {"key": "string", "value": "bigint"}


def make_key_value_df(spark, *rows):
    return spark.createDataFrame(rows, "key string, value bigint")


def read_raw_parquet(spark, path):
    return spark.read.parquet(escape_glob(path)).select(*KEY_VALUE_SCHEMA)


@contextmanager
def stopping_after_moves(n_moves):
    original_move_to = Location.move_to
    call_counter = count()

    def move_or_crash(location, path):
        if next(call_counter) == n_moves:
            raise SimulatedCrash
        original_move_to(location, path)

    with patch.object(Location, "move_to", move_or_crash), pytest.raises(
        SimulatedCrash
    ):
        yield


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "a table [1]")


def test_snapshot_is_replaced_only_when_validation_passes(spark, root):
    def failing_check(_):
        raise SimulatedCrash

    table = SnapshotTable(spark, root, KEY_VALUE_SCHEMA, partition_by="key")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(make_key_value_df(spark, ("a", 1), (None, 2)))
    with pytest.raises(SimulatedCrash):
        table.replace(make_key_value_df(spark, ("b", 3)), check=failing_check)
    assert to_sorted_rows(table.read()) == [(None, 2), ("a", 1)]

    table.replace(make_key_value_df(spark, ("c", 4)))
    assert to_sorted_rows(table.read()) == [("c", 4)]
    [rejected_dir] = table.unused_folders()
    assert to_sorted_rows(spark.read.parquet(escape_glob(rejected_dir))) == [(3, "b")]


@pytest.mark.parametrize("partition_by", [None, "key"])
def test_append_is_idempotent_across_retries(spark, root, partition_by):
    table = AppendTable(spark, root, KEY_VALUE_SCHEMA, partition_by)
    assert to_sorted_rows(table.read()) == []
    table.append(make_key_value_df(spark, ("a", 1)), 0)
    with stopping_before_commit(table):
        table.append(make_key_value_df(spark, ("a", 2), ("b", 3)), 1)
    assert to_sorted_rows(table.read()) == [("a", 1)]
    for _ in range(2):
        table.append(make_key_value_df(spark, ("a", 2), ("b", 3)), 1)
    assert (
        to_sorted_rows(table.read())
        == to_sorted_rows(read_raw_parquet(spark, root))
        == [("a", 1), ("a", 2), ("b", 3)]
    )


@pytest.mark.parametrize("n_moves", [0, 1])
def test_append_retry_completes_partially_published_batch_without_duplicates(
    spark, root, n_moves
):
    table = AppendTable(spark, root, KEY_VALUE_SCHEMA, "key")
    rows = [("a", 1), ("b", 2)]
    with stopping_after_moves(n_moves):
        table.append(make_key_value_df(spark, *rows), 0)
    table.append(make_key_value_df(spark, *rows), 0)
    assert to_sorted_rows(read_raw_parquet(spark, root)) == rows


@pytest.mark.parametrize("n_moves", [0, 1])
def test_snapshot_path_is_stable_across_crashes_and_reruns(spark, root, n_moves):
    table = SnapshotTable(spark, root, KEY_VALUE_SCHEMA, partition_by="key")
    table.replace(make_key_value_df(spark, ("a", 1)))
    with stopping_after_moves(n_moves):
        table.replace(make_key_value_df(spark, ("b", 2)))
    assert to_sorted_rows(table.read()) == [("b", 2)]
    table.replace(make_key_value_df(spark, ("c", 3)))
    assert (
        to_sorted_rows(read_raw_parquet(spark, f"{root}/current"))
        == to_sorted_rows(read_raw_parquet(spark, root))
        == [("c", 3)]
    )


def test_keyed_table_matches_dict_semantics_across_compactions(spark, root):
    table = KeyedTable(spark, root, KEY_VALUE_SCHEMA, ["key"], fan_in=2)
    rng, expected = random.Random(3), {}
    for batch_id in range(0, 30, 3):
        previous_rows = to_sorted_rows(expected.items())
        changes = {
            key: rng.randrange(4)
            for key in rng.sample(["a", "b", "c", "d", "", None], 3)
        }
        table.upsert(
            make_key_value_df(spark, *changes.items()),
            batch_id,
            delete_if=col("value") == 0,
        )
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert to_sorted_rows(table.read()) == to_sorted_rows(expected.items())
        assert to_sorted_rows(table.read(before=batch_id)) == previous_rows
        assert to_sorted_rows(table.read_batch(batch_id)) == to_sorted_rows(
            item for item in changes.items() if item[1]
        )
        for unused_dir in table.unused_folders():
            Location(spark, unused_dir).delete()
        assert to_sorted_rows(table.read(before=batch_id)) == previous_rows
    # Compaction leaves one directory for the first eight batches and one for the last two.
    # The ninth batch's directory is retained so the previous version stays readable.
    assert len(list(Path(root).glob("commit=*"))) == 3


def test_keyed_table_selects_latest_record_by_ordering_columns(spark, root):
    table = KeyedTable(spark, root, KEY_VALUE_SCHEMA, ["key"], newest_by=["value"])
    table.upsert(make_key_value_df(spark, ("a", 5), ("b", 1)), 0)
    table.upsert(make_key_value_df(spark, ("a", 4), ("b", 2)), 1)
    assert to_sorted_rows(table.read()) == [("a", 5), ("b", 2)]


def test_add_to_totals_is_idempotent_and_rejects_out_of_order_batches(spark, root):
    table = KeyedTable(spark, root, KEY_VALUE_SCHEMA, ["key"])
    table.add_to_totals(make_key_value_df(spark, ("a", 1), ("a", 2), ("b", 1)), 0)
    for _ in range(2):
        table.add_to_totals(make_key_value_df(spark, ("a", 10)), 2)
    assert to_sorted_rows(table.read()) == [("a", 13), ("b", 1)]
    assert to_sorted_rows(table.read_batch(2)) == [("a", 13)]
    with pytest.raises(ValueError, match="Batch 1"):
        table.add_to_totals(make_key_value_df(spark, ("a", 1)), 1)


def test_materialize_writes_to_checkpoint_dir_and_cleans_up_on_scope_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = materialize(make_key_value_df(spark, ("a", 1)), "outside")
    with scratch_scope(spark):
        assert to_sorted_rows(
            materialize(make_key_value_df(spark, ("b", 2)), "inside")
        ) == [("b", 2)]
        assert len(list(checkpoint_dir.glob("*/inside-*"))) == 1
    assert not list(checkpoint_dir.glob("*/inside-*"))
    assert to_sorted_rows(outer_df) == [("a", 1)]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
