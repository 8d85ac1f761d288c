from datetime import UTC, datetime

import pytest

from moodwire.errors import SchemaError
from moodwire.sources.feed import kafka_records_to_messages, replay_archive
from moodwire.sources.messages import (
    select_valid_messages,
    decode,
    select_rejected_messages,
)
from moodwire.sources.schemas import MESSAGE_SCHEMA, TWEET_SCHEMA, conform_to_schema
from moodwire.sources.tweets import read_tweets
from moodwire.sources.word_lists import read_lexicon
from tests.support import (
    START,
    assert_same_rows,
    make_df,
    message,
    read_rows,
    to_sorted_rows,
    tweet,
    make_tweets_df,
)

# Synthetic, deliberately malformed payloads, keyed by expected rejection reason.
INVALID_PAYLOADS = {
    "empty": [None, b""],
    "not_utf8": [
        b"\xff\xfe",
        b'{"id":1,"text":"\xc3"}',
        b'{"id":1,"text":"\xed\xa0\x80"}',
    ],
    "not_json_object": [
        b" ",
        b"null",
        b"7",
        b'"text"',
        b'[{"id":1}]',
        b'{"id":1',
        b'{"id":1} trailing',
        b'{"id":1}{"id":2}',
        b'{"id":1},{"id":2}',
        b'{"id":1},{"id":2}]}',
        b'{"id":1}],"items":[{"id":2},{"id":3}',
        b'{"id":1,}',
        b"{'id':1}",
        b'{"id":01}',
        b'{"id":1,"extra":NaN}',
        b'{"id":1,"extra":"\\q"}',
        b'\xef\xbb\xbf{"id":1}',
    ],
    "bad_field": [
        b'{"id":"1"}',
        b'{"id":1.0}',
        b'{"id":1e2}',
        b'{"id":true}',
        b'{"id":9223372036854775808}',
        b'{"id":1,"retweets":2147483648}',
        b'{"id":1,"retweets":"3"}',
        b'{"id":1,"retweets":""}',
        b'{"id":1,"name":5}',
        b'{"id":1,"text":{"a":"b"}}',
        b'{"id":1,"hashtags":["a"]}',
        b'{"id":1,"country":false}',
        b'{"id":1,"date":1711670507}',
        b'{"id":1,"date":""}',
        b'{"id":1,"date":"2024-03-29"}',
        b'{"id":1,"date":"20240329T120000"}',
        b'{"id":1,"date":"20240329T12000Z"}',
        b'{"id":1,"date":"20240230T120000Z"}',
        b'{"id":1,"date":"2024-03-29T00:01:47"}',
        b'{"id":1,"date":"2024-02-30T00:01:47Z"}',
        b'{"id":1,"date":"2024-03-29T00:01:47Z\\n"}',
    ],
    "no_id": [b"{}", b'{"id":null}', b'{"ID":1}', b'{"limit":{"id":1}}'],
}


def make_messages_df(spark, payloads):
    return make_df(
        spark,
        "tweet_messages",
        [message(msg_id, payload) for msg_id, payload in enumerate(payloads)],
    )


def test_invalid_messages_have_null_fields_rejection_reason_and_raw_payload(spark):
    cases = [
        (payload, reason)
        for reason, payloads in INVALID_PAYLOADS.items()
        for payload in payloads
    ]
    decoded_df = decode(make_messages_df(spark, [payload for payload, _ in cases]))
    assert [
        row[2:] for row in to_sorted_rows(select_rejected_messages(decoded_df))
    ] == cases
    assert set(to_sorted_rows(decoded_df.select("valid", *TWEET_SCHEMA))) == {
        (False, *[None] * 7)
    }


def test_valid_messages_preserve_field_values(spark):
    payloads = [
        b'{"id":9223372036854775807}',
        b' {"extra": {"id": [1, {"a": 1, "a": 2}]}, "retweets": -1, "name": null, "id": -5}\n',
        {
            "id": 3,
            "text": ' a\n"\\/é🙂 ',
            "name": "null",
            "country": "",
            "hashtags": "12",
        },
    ]
    assert_same_rows(
        select_valid_messages(decode(make_messages_df(spark, payloads))).select(
            *TWEET_SCHEMA
        ),
        [
            (2**63 - 1, None, None, None, None, None, None),
            (-5, None, None, None, -1, None, None),
            (3, None, "null", ' a\n"\\/é🙂 ', None, "", "12"),
        ],
    )


def test_parses_iso_8601_timestamps_with_utc_offsets(spark):
    noon = datetime(2024, 3, 29, 12, tzinfo=UTC)
    cases = {
        "2024-03-29T12:00:00Z": noon,
        "2024-03-29T12:00Z": noon,
        "2024-03-29T17:30:00.000+05:30": noon,
        "2024-03-29T09:00:00-0300": noon,
        "2024-03-29T13:00+01": noon,
        "20240329T120000Z": noon,
        "20240329T1730+0530": noon,
        "20240329T090000,25-03": noon.replace(microsecond=250_000),
        "2024-03-29T12:00:00,5Z": noon.replace(microsecond=500_000),
        "2024-03-29T12:00:00.123456789Z": noon.replace(microsecond=123_456),
    }
    decoded_df = decode(
        make_messages_df(
            spark, [{"id": 1, "date": date, "text": date} for date in cases]
        )
    )
    assert dict(to_sorted_rows(decoded_df.select("text", "date"))) == cases


def test_read_tweets_selects_columns_by_name_and_casts_to_schema(spark, tmp_path):
    csv_path = tmp_path / "tweets.csv"
    csv_path.write_text(
        "extra,hashtags,country,retweets,text,name,date,id\nx,h,UK,3,hi,ana,2024-03-04T21:05:30Z,7\n"
    )
    tweets = read_tweets(spark, str(csv_path), "csv", {"header": "true"})
    assert dict(tweets.dtypes) == TWEET_SCHEMA
    assert to_sorted_rows(tweets) == [(7, START, "ana", "hi", 3, "UK", "h")]


def test_missing_columns_raise_schema_error(spark):
    with pytest.raises(SchemaError, match="retweets, country"):
        conform_to_schema(
            make_tweets_df(spark, tweet(1)).drop("retweets", "country"), TWEET_SCHEMA
        )


def test_word_list_entries_are_lowercased_but_not_trimmed(spark, tmp_path):
    positive_path = tmp_path / "positive [1].txt"
    negative_path = tmp_path / "negative.txt"
    positive_path.write_bytes("Good\r\ngood\n\n two words \nÉCLAIR\nenvious".encode())
    negative_path.write_bytes(b"bad\nENVIOUS\n")
    assert dict(
        to_sorted_rows(
            read_lexicon(spark, str(positive_path), str(negative_path)).table
        )
    ) == {
        "good": 1,
        "": 1,
        " two words ": 1,
        "éclair": 1,
        "envious": 1,
        "bad": -1,
    }
    assert to_sorted_rows(read_lexicon(spark, negative=str(negative_path)).table) == [
        ("bad", -1),
        ("envious", -1),
    ]


def test_word_lists_are_optional_but_given_paths_must_exist(spark, tmp_path):
    assert to_sorted_rows(read_lexicon(spark).table) == []
    with pytest.raises(FileNotFoundError):
        read_lexicon(spark, negative=str(tmp_path / "absent.txt"))


def test_kafka_records_convert_to_messages_with_unique_ids(spark):
    records = [
        (partition, offset, START, b"{}")
        for partition in (0, 1)
        for offset in (0, 1, 2**40)
    ]
    messages = kafka_records_to_messages(
        spark.createDataFrame(records, ["partition", "offset", "timestamp", "value"])
    )
    assert dict(messages.dtypes) == {
        **MESSAGE_SCHEMA,
        "feed_partition": "int",
        "feed_offset": "bigint",
    }
    assert messages.select("msg_id").distinct().count() == len(records)


def test_replay_emits_each_message_once_in_arrival_order_across_batches(
    spark, small_dir, tmp_path
):
    batches = []
    writer = replay_archive(
        spark, f"{small_dir}/tweet_messages.parquet", n_batches=4
    ).writeStream
    writer = writer.foreachBatch(
        lambda batch_df, _: batches.append(
            to_sorted_rows(batch_df.select("received_at", "msg_id"))
        )
    )
    writer.option("checkpointLocation", str(tmp_path)).trigger(
        availableNow=True
    ).start().awaitTermination()
    assert len(batches) == 4
    expected = sorted(
        (row["received_at"], row["msg_id"])
        for row in read_rows(small_dir, "tweet_messages")
    )
    assert [row for batch in batches for row in batch] == expected


@pytest.mark.parametrize("n_files", [1, 2, 3, 10])
def test_replay_casts_to_message_schema_regardless_of_file_count(
    spark, tmp_path, n_files
):
    raw_exprs = [
        "int(id) AS msg_id",
        f"'{START.isoformat()}' AS received_at",
        "'{}' AS value",
        "1 AS extra",
    ]
    spark.range(0, 30, 1, n_files).selectExpr(*raw_exprs).write.parquet(
        str(tmp_path / "archive")
    )
    batches = []
    writer = replay_archive(spark, str(tmp_path / "archive")).writeStream.trigger(
        availableNow=True
    )
    writer = writer.foreachBatch(
        lambda batch_df, _: batches.append(to_sorted_rows(batch_df))
    )
    writer.start(checkpointLocation=str(tmp_path / "checkpoint")).awaitTermination()
    assert len(batches) >= 3
    assert sorted(sum(batches, [])) == [(n, START, b"{}") for n in range(30)]
