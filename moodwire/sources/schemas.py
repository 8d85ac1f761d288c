"""Required schemas for each input."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from moodwire.errors import SchemaError

Columns = Mapping[str, str]

TWEET_SCHEMA = {
    "id": "bigint",
    "date": "timestamp",
    "name": "string",
    "text": "string",
    "retweets": "int",
    "country": "string",
    "hashtags": "string",
}
MESSAGE_SCHEMA = {"msg_id": "bigint", "received_at": "timestamp", "value": "binary"}
BROKER_RECORD_SCHEMA = {
    "partition": "int",
    "offset": "bigint",
    "timestamp": "timestamp",
    "value": "binary",
}
REJECTED_MESSAGE_SCHEMA = {**MESSAGE_SCHEMA, "reason": "string"}
RATING_SCHEMA = {
    "id": "bigint",
    "rater": "string",
    "sentiment": "int",
    "football": "boolean",
}
COUNTRY_ALIAS_SCHEMA = {"spelling": "string", "country": "string"}
WORD_LIST_SCHEMA = {"word": "string"}
WATCH_LIST_SCHEMA = {"topic": "string", "term": "string"}


def to_ddl(schema: Columns) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def conform_to_schema(df: DataFrame, schema: Columns) -> DataFrame:
    """Select and cast the columns in ``schema``. Extra columns are dropped; missing ones raise ``SchemaError``."""
    missing_columns = [name for name in schema if name not in df.columns]
    if missing_columns:
        raise SchemaError(
            f"Missing column(s) {', '.join(missing_columns)}; the input has {', '.join(df.columns)}"
        )
    return df.selectExpr(
        *[f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in schema.items()]
    )
