"""Text formatting for report values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    date_format,
    lit,
    lpad,
    octet_length,
    pmod,
    replace,
    unix_seconds,
)

from moodwire.functions.times import utc_day

# Delimiters replaced with a space in the text and name fields, in replacement order.
FIELD_DELIMITERS = (",", "\n\r", "\n")
# Characters removed from anywhere in a formatted line.
DELETED_CHARACTERS = ("[", "]", ")")
# The line layout, as one (prefix, column) pair per report column.
LINE_LAYOUT = (
    ("", "id"),
    (",(((", "date"),
    (", ", "text"),
    (", ", "name"),
    (", ", "country"),
    (", ", "hashtags"),
    (",", "topic_flag"),
    (",", "keyword_flag"),
    (",", "score"),
)


def _replace_all(value: Column, substrings: Sequence[str], replacement: str) -> Column:
    for substring in substrings:
        value = replace(value, lit(substring), lit(replacement))
    return value


def count_characters(value: Column, characters: Sequence[str]) -> Column:
    """Count the occurrences of the given ASCII characters in ``value``."""
    return octet_length(value) - octet_length(_replace_all(value, characters, ""))


def sanitize(column: str) -> Column:
    """Replace each comma, LF-CR pair and remaining LF with one space. The CR of a CR-LF pair is preserved."""
    return _replace_all(col(column), FIELD_DELIMITERS, " ")


def format_date(column: str) -> Column:
    """An instant as ``Mon Mar 04 21:05:30 UTC 2024``, whatever the session's time zone."""
    day = utc_day(column)
    seconds = pmod(unix_seconds(column), lit(86_400))
    time_parts = [
        lpad(part.cast("int"), 2, "0")
        for part in (seconds / 3600, seconds / 60 % 60, seconds % 60)
    ]
    return concat(
        date_format(day, "EEE MMM dd "),
        concat_ws(":", *time_parts),
        date_format(day, " 'UTC' y"),
    )


def format_report_line() -> Column:
    """Format the nine report columns as one comma-separated line, rendering nulls as ``null``."""
    parts = []
    for prefix, column in LINE_LAYOUT:
        parts += [lit(prefix), coalesce(col(column).cast("string"), lit("null"))]
    return _replace_all(concat(*parts), DELETED_CHARACTERS, "")
