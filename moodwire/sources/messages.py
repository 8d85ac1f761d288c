"""Strict decoding of feed messages, shared by batch and streaming jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    from_json,
    get,
    is_valid_utf8,
    length,
    lit,
    overlay,
    regexp_replace,
    replace,
    size,
    substring,
    try_validate_utf8,
    when,
    xxhash64,
)

from moodwire.sources.schemas import REJECTED_MESSAGE_SCHEMA, TWEET_SCHEMA

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# Spark coerces any JSON value to a string field. Parsing these fields as variants preserves their original JSON type.
_JSON_STRING_FIELDS = [
    name for name, dtype in TWEET_SCHEMA.items() if dtype in ("string", "timestamp")
]
_JSON_FIELDS_DDL = ", ".join(
    f"{name}: {'variant' if name in _JSON_STRING_FIELDS else dtype}"
    for name, dtype in TWEET_SCHEMA.items()
)
_ENVELOPE_SCHEMA = f"items array<struct<{_JSON_FIELDS_DDL}>>, corrupt string"
_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d([.,]\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)
_ISO_BASIC_PATTERN = r"\A(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(?!:)"


def _to_iso_extended(text: Column) -> Column:
    """Convert an ISO 8601 timestamp in basic format, such as ``20240329T1200Z``, to extended format."""
    with_seconds = regexp_replace(
        text, rf"{_ISO_BASIC_PATTERN}(?=\d)", "$1-$2-$3T$4:$5:"
    )
    is_basic = substring(text, 9, 1) == "T"
    return when(
        is_basic, regexp_replace(with_seconds, _ISO_BASIC_PATTERN, "$1-$2-$3T$4:$5")
    ).otherwise(text)


def _parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with ``Z`` or a UTC offset. Return null for any other input."""
    with_seconds = when(substring(text, 17, 1) == ":", text).otherwise(
        overlay(text, lit(":00"), 17, 0)
    )
    return when(
        text.rlike(_ISO_TIMESTAMP_PATTERN),
        replace(with_seconds, lit(","), lit(".")).try_cast("timestamp"),
    )


def _parse_json_values(messages_df: DataFrame) -> DataFrame:
    """Parse each value once, adding ``tweet`` (null unless the value is exactly one JSON object) and ``corrupt``.

    Spark's parser stops after the first JSON value and ignores trailing content. To validate the whole payload, it is
    parsed as the middle element of an array, between two sentinels that contain the payload's hash.
    """
    payload_hash = xxhash64("value")
    sentinel = concat(lit('{"id":'), payload_hash.cast("string"), lit("}"))
    payload = try_validate_utf8(col("value").cast("string"))
    envelope = concat(
        lit('{"items":['), sentinel, lit(","), payload, lit(","), sentinel, lit("]}")
    )
    items = col("parsed.items")
    is_intact = (
        (size(items) == 3)
        & (get(items, 0)["id"] == payload_hash)
        & (get(items, 2)["id"] == payload_hash)
    )
    parsed_df = messages_df.select(
        "*", from_json(envelope, _ENVELOPE_SCHEMA, _JSON_OPTIONS).alias("parsed")
    )
    return parsed_df.select(
        *messages_df.columns,
        when(is_intact, get(items, 1)).alias("tweet"),
        "parsed.corrupt",
    )


def decode(messages_df: DataFrame) -> DataFrame:
    """Add the seven tweet fields, ``valid`` and ``reason`` to each message. Malformed messages never raise.

    A message is valid if its value is one UTF-8 JSON object with an integer id, and every other tweet field
    is absent, null or of the expected type. Otherwise its fields are null and ``reason`` is ``empty``,
    ``not_utf8``, ``not_json_object``, ``bad_field`` or ``no_id``.
    """
    fields = {name: col(f"tweet.{name}") for name in TWEET_SCHEMA}
    fields |= {name: fields[name].try_cast("string") for name in _JSON_STRING_FIELDS}
    type_mismatch_sql = " OR ".join(
        f"schema_of_variant(tweet.{name}) NOT IN ('STRING', 'VOID')"
        for name in _JSON_STRING_FIELDS
    )
    has_invalid_date = col("date").isNotNull() & col("instant").isNull()
    reason = (
        when(col("value").isNull() | (length("value") == 0), "empty")
        .when(
            col("tweet").isNull() & ~is_valid_utf8(col("value").cast("string")),
            "not_utf8",
        )
        .when(col("tweet").isNull(), "not_json_object")
        .when(
            col("corrupt").isNotNull() | expr(type_mismatch_sql) | has_invalid_date,
            "bad_field",
        )
        .when(col("id").isNull(), "no_id")
    )
    validated_df = (
        _parse_json_values(messages_df)
        .withColumns(fields)
        .withColumn("date", _to_iso_extended(col("date")))
        .withColumn("instant", _parse_iso_timestamp(col("date")))
        .withColumns({"reason": reason, "date": col("instant")})
    )
    fields_sql = ", ".join(
        f"IF(reason IS NULL, {name}, NULL) AS {name}" for name in TWEET_SCHEMA
    )
    # The generator blocks predicate pushdown, which would otherwise parse every message again.
    return validated_df.selectExpr(
        *messages_df.columns,
        f"inline(array(struct(reason IS NULL AS valid, reason, {fields_sql})))",
    )


def may_have_hashtags() -> Column:
    """Return a pre-filter that matches every valid message with non-empty hashtags, with few false positives.

    It references only the raw value, so Spark pushes it down ahead of the much more expensive :func:`decode`.
    """
    raw_value = col("value").cast("string")
    # Any letter of a JSON key may be a Unicode escape. The escapes for a to z all start with one of two prefixes.
    has_escaped_letter = raw_value.contains(r"\u006") | raw_value.contains(r"\u007")
    return raw_value.rlike(r'"hashtags"\s*:\s*"(?!")') | has_escaped_letter


def drop_valid_payloads(decoded_df: DataFrame) -> DataFrame:
    """Null out the raw value of valid messages, which halves their size when cached or stored."""
    return decoded_df.withColumn("value", expr("IF(valid, NULL, value)"))


def select_valid_messages(decoded_df: DataFrame) -> DataFrame:
    """Return the valid messages with their delivery metadata and tweet fields."""
    return decoded_df.filter("valid").select("msg_id", "received_at", *TWEET_SCHEMA)


def select_rejected_messages(decoded_df: DataFrame) -> DataFrame:
    """Return the invalid messages with their raw value and rejection reason, for quarantine."""
    return decoded_df.filter("NOT valid").select(*REJECTED_MESSAGE_SCHEMA)
