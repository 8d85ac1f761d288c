"""Pure-Python reference implementations of the core logic, for verifying queries that have no SQL reference."""

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable
from itertools import groupby

from tests.support import read_rows


def split_tokens(text: str | None) -> list[str]:
    tokens = [] if text is None else text.split(" ")
    while text and tokens and not tokens[-1]:
        tokens.pop()
    return tokens


def extract_words(text: str | None) -> list[str]:
    words = []
    for token in re.split(r"\s", (text or "").lower(), flags=re.ASCII):
        letter_indices = [i for i, char in enumerate(token) if char.isalpha()]
        if letter_indices:
            words.append(token[letter_indices[0] : letter_indices[-1] + 1])
    return words


def extract_tags(hashtags: str | None) -> set[str]:
    runs = groupby(
        (hashtags or "").lower(), lambda c: c.isalpha() or c.isdecimal() or c == "_"
    )
    return {"".join(run) for is_tag, run in runs if is_tag}


def score(text: str | None, polarities: dict[str, int]) -> float | None:
    tokens = split_tokens(text)
    return (
        sum(polarities.get(token, 0) for token in tokens) / len(tokens)
        if tokens
        else None
    )


def lexicon(data_dir: str) -> dict[str, int]:
    table_polarities = (("negative_words", -1), ("positive_words", 1))
    return {
        row["word"].lower(): polarity
        for table, polarity in table_polarities
        for row in read_rows(data_dir, table)
    }


def watch_lists(data_dir: str) -> dict[str, set[str]]:
    terms_by_topic = defaultdict(set)
    for row in read_rows(data_dir, "topic_terms"):
        terms_by_topic[row["topic"]] |= {row["term"].lower()} - {""}
    return terms_by_topic


def find_matching_terms(row: dict, terms: Iterable[str]) -> list[str]:
    values = [(row[column] or "").lower() for column in ("text", "hashtags")]
    return sorted(term for term in terms if any(term in value for value in values))


def area_under_roc(scored_labels: list[tuple[float, bool]]) -> float:
    """Return the fraction of positive-negative pairs in which the positive scores higher. Ties count as half."""
    negatives = sorted(value for value, label in scored_labels if not label)
    positives = [value for value, label in scored_labels if label]
    return sum(
        bisect_left(negatives, value) + bisect_right(negatives, value)
        for value in positives
    ) / (2 * len(positives) * len(negatives))
