"""Test data builders and helpers for comparing results regardless of row order."""

import json
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from moodwire import Lexicon, WatchLists
from moodwire.plans.catalog import Query, get_reference_sql
from moodwire.sources import schemas

START = datetime(2024, 3, 4, 21, 5, 30, tzinfo=UTC)
POSITIVE = ("good", "great", "love", "best", "happy", "win", "envious")
NEGATIVE = ("bad", "sad", "awful", "envious")

TABLE_SCHEMAS = {
    "tweets": schemas.TWEET_SCHEMA,
    "tweet_messages": schemas.MESSAGE_SCHEMA,
    "tweet_labels": schemas.RATING_SCHEMA,
    "positive_words": schemas.WORD_LIST_SCHEMA,
    "negative_words": schemas.WORD_LIST_SCHEMA,
    "topic_terms": schemas.WATCH_LIST_SCHEMA,
    "country_aliases": schemas.COUNTRY_ALIAS_SCHEMA,
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(**offset: float) -> datetime:
    return START + timedelta(**offset)


def tweet(tweet_id: int, text: str | None = "", **fields) -> dict:
    defaults = {
        "date": START,
        "name": "ana",
        "text": text,
        "retweets": 0,
        "country": "UK",
        "hashtags": "",
    }
    return {"id": tweet_id, **defaults, **fields}


def message(
    msg_id: int, content: dict | bytes | None, received_at: datetime = START
) -> dict:
    value = (
        json.dumps(content, default=datetime.isoformat).encode()
        if isinstance(content, dict)
        else content
    )
    return {"msg_id": msg_id, "received_at": received_at, "value": value}


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    schema = pa.schema(
        {
            column: _ARROW_TYPES[dtype]
            for column, dtype in TABLE_SCHEMAS[table_name].items()
        }
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_tweets_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, "tweets", rows)


def make_word_rows(words: Iterable[str]) -> list[dict]:
    return [{"word": word} for word in words]


def make_term_rows(terms_by_topic: Mapping[str, Sequence[str]]) -> list[dict]:
    return [
        {"topic": topic, "term": term}
        for topic, terms in terms_by_topic.items()
        for term in terms
    ]


def make_lexicon(
    spark: SparkSession, positive=POSITIVE, negative=NEGATIVE, **options
) -> Lexicon:
    return Lexicon(
        *[
            make_df(spark, "positive_words", make_word_rows(words))
            for words in (positive, negative)
        ],
        **options,
    )


def make_watch_lists(
    spark: SparkSession, terms_by_topic: Mapping[str, Sequence[str]], **options
) -> WatchLists:
    return WatchLists(
        make_df(spark, "topic_terms", make_term_rows(terms_by_topic)), **options
    )


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write every input table to ``data_dir`` as Parquet and return the path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return pa.table(connection.sql(sql))


def to_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Convert a result to a sorted list of tuples, with timestamps normalized to UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns])
    return sorted((tuple(map(_to_utc, row)) for row in result), key=_row_sort_key)


def _to_utc(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _row_sort_key(row: tuple) -> list[tuple]:
    return [
        (value is not None, round(value, 9) if isinstance(value, float) else value)
        for value in row
    ]


def _values_equal(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-10, abs_tol=1e-13)
    return found == expected


def assert_same_rows(found, expected) -> None:
    found = to_sorted_rows(found)
    expected = to_sorted_rows(expected)
    for found_row, expected_row in zip(found, expected):
        rows_match = len(found_row) == len(expected_row) and all(
            map(_values_equal, found_row, expected_row)
        )
        assert rows_match, f"found {found_row}, expected {expected_row}"
    assert len(found) == len(
        expected
    ), f"found {len(found)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, query: Query, data_dir: str) -> None:
    found = df.toArrow()
    expected = run_sql(get_reference_sql(query), data_dir)
    assert found.column_names == expected.column_names
    for found_type, expected_type in zip(found.schema.types, expected.schema.types):
        assert (
            found_type.id == expected_type.id
        ), f"found {found.schema.types}, expected {expected.schema.types}"
    assert_same_rows(found, expected)


def physical_plan(df: DataFrame) -> str:
    """Return the current physical plan as text, without the initial plan that AQE also prints."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_before_commit(table) -> Iterator[None]:
    """Inject a crash after the files for ``table`` are written but before the commit, and expect the block to fail."""
    with patch.object(
        table, "_finish", side_effect=SimulatedCrash("stopped by the test")
    ):
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="stopped by the test"
        ):
            yield


@contextmanager
def folders_read(table) -> Iterator[set[str]]:
    """Yield a set that is filled on exit with the partition directory names of ``table`` that the block scanned."""
    scanned_partitions = set()
    with patch.object(table, "_scan", wraps=table._scan) as scan_spy:
        yield scanned_partitions
    scanned_partitions.update(
        path.split("/")[-2] for call in scan_spy.call_args_list for path in call.args[0]
    )


def corrupt_data_files(base_dir: Path, pattern: str) -> None:
    """Overwrite the data files that match ``pattern``, so that any job which reads them fails."""
    files = list(base_dir.glob(pattern))
    assert files
    for file in files:
        file.write_bytes(b"not Parquet")
