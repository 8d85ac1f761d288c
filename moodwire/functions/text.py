"""Tweet text parsing: tokens, words, hashtags, mentions and the retweet prefix."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    rtrim,
    sha2,
    split,
    struct,
    to_json,
    transform,
    unhex,
    when,
)

_HANDLE_CHARACTER = "[A-Za-z0-9_]"
_MENTION = rf"@(?<!{_HANDLE_CHARACTER}@)({_HANDLE_CHARACTER}+)"
_RETWEET_PREFIX = rf"\ART @({_HANDLE_CHARACTER}+): "
_TAG = r"[\p{L}\p{Nd}_]+"
# Matches from the first to the last letter of a token delimited by ASCII whitespace.
_WORD = r"\p{L}(?:\S*\p{L})?"


def _extract_all(value: Column, pattern: str, group: int = 0) -> Column:
    return regexp_extract_all(coalesce(value, lit("")), lit(pattern), group)


def has_tokens(text: str = "text") -> Column:
    """Return whether the text can be scored, i.e. it is empty or contains a non-space character. Never null."""
    value = col(text)
    return value.isNotNull() & ((value == "") | (rtrim(value) != ""))


def split_tokens(text: str = "text") -> Column:
    """Split the raw text on each space, dropping trailing empty tokens. Case and punctuation are preserved."""
    return when(has_tokens(text), split(rtrim(text), " ")).otherwise(array())


def extract_words(text: Column | str = "text") -> Column:
    """Extract the lowercased words in order, stripping surrounding punctuation, digits and symbols."""
    return _extract_all(lower(text), _WORD)


def extract_hashtags(hashtags: str = "hashtags") -> Column:
    """Extract the distinct lowercased tags from a hashtag string, regardless of delimiter."""
    return array_distinct(_extract_all(lower(hashtags), _TAG))


def extract_mentions(text: str = "text") -> Column:
    """Extract the distinct lowercased mentioned handles, ignoring an ``@`` inside a word such as an email address."""
    return array_distinct(
        transform(_extract_all(col(text), _MENTION, 1), lambda handle: lower(handle))
    )


def extract_retweeted_handle(text: str = "text") -> Column:
    """Extract the lowercased handle from text of the form ``RT @handle: body``; null for any other text."""
    return lower(nullif(regexp_extract(text, _RETWEET_PREFIX, 1), lit("")))


def strip_retweet_prefix(text: str = "text") -> Column:
    """Remove the outermost ``RT @handle: `` prefix from the text."""
    return regexp_replace(text, _RETWEET_PREFIX, "")


def build_search_text(columns: Sequence[str], terms: Iterable[str]) -> Column:
    """Concatenate the lowercased columns with a separator that prevents matches across columns. Never null."""
    term_chars = set().union(*terms)
    separator = next(chr(code) for code in count(1) if chr(code) not in term_chars)
    return concat_ws(separator, *[lower(column) for column in columns])


def contains_any(columns: Sequence[str], terms: Sequence[str]) -> Column:
    """Return whether any lowercased column contains one of the literal terms as a substring."""
    if "" in terms:
        return coalesce(*columns).isNotNull()
    distinct = dict.fromkeys(terms)
    minimal_terms = [
        term
        for term in distinct
        if not any(other in term for other in distinct if other != term)
    ]
    search_text = build_search_text(columns, minimal_terms)
    return _balanced_or([search_text.contains(term) for term in minimal_terms])


def _balanced_or(conditions: Sequence[Column]) -> Column:
    """Combine conditions into a balanced OR tree, since a chain of hundreds would overflow the optimizer's stack."""
    if len(conditions) <= 2:
        return reduce(operator.or_, conditions) if conditions else lit(False)
    middle = len(conditions) // 2
    return _balanced_or(conditions[:middle]) | _balanced_or(conditions[middle:])


def contains_whole_word(value: Column, term: Column) -> Column:
    """Return whether ``term`` occurs literally in ``value`` with no adjacent letter or digit. Never null."""
    escaped_term = regexp_replace(term, r"\p{Punct}", r"\\$0")
    pattern = concat(
        lit(r"(?:\A|[^\p{L}\p{Nd}])"), escaped_term, lit(r"(?![\p{L}\p{Nd}])")
    )
    return coalesce(value.contains(term) & regexp_like(value, pattern), lit(False))


def fingerprint(*values: Column | str) -> Column:
    """Hash long values into a 32-byte SHA-256 digest for use as a shuffle or state key.

    Null and the empty string hash differently. Pass timestamps as ``unix_micros`` to avoid truncation to milliseconds.
    """
    columns = [col(value) if isinstance(value, str) else value for value in values]
    record = struct(*[column.alias(str(index)) for index, column in enumerate(columns)])
    return unhex(sha2(to_json(record), 256))
