"""Keyword and topic flags for the report. A topic is defined by a list of terms."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from moodwire.functions.text import contains_any

SEARCHED_COLUMNS = ("text", "hashtags")

# Defaults for the standard report: keyword, football terms, and match/no-match labels.
KEYWORD = "manchester"
FOOTBALL_TERMS = (
    "soccer",
    "football",
    "cristiano",
    "messi",
    "champions",
    "bench",
    "championship",
    "goal",
    "goalkeeper",
    "derby",
    "penalty",
    "league",
    "Leicester",
    "bayern",
    "juventus",
    "FCB",
    "Real Madrid",
)
MATCH, NO_MATCH = "SI", "NO"


@dataclass(frozen=True)
class FlagRules:
    """Terms to match against a tweet's lowercased text and hashtags, and the labels for the result.

    Topic terms are only lowercased if ``fold_terms`` is set; otherwise a term with an uppercase letter never matches.
    """

    keyword: str = KEYWORD
    topic_terms: tuple[str, ...] = FOOTBALL_TERMS
    fold_terms: bool = False
    match_label: str = MATCH
    no_match_label: str = NO_MATCH

    def keyword_hit(self) -> Column:
        return contains_any(SEARCHED_COLUMNS, [self.keyword.lower()])

    def topic_hit(self) -> Column:
        terms = (
            [term.lower() for term in self.topic_terms]
            if self.fold_terms
            else self.topic_terms
        )
        return contains_any(SEARCHED_COLUMNS, terms)

    def label(self, hit: Column) -> Column:
        return when(hit, self.match_label).otherwise(self.no_match_label)


DEFAULT_FLAG_RULES = FlagRules()


def with_flags(tweets: DataFrame, rules: FlagRules = DEFAULT_FLAG_RULES) -> DataFrame:
    """Add the booleans ``keyword_hit`` and ``topic_hit`` and their labels ``keyword_flag`` and ``topic_flag``."""
    with_hits = tweets.withColumns(
        {"keyword_hit": rules.keyword_hit(), "topic_hit": rules.topic_hit()}
    )
    return with_hits.withColumns(
        {
            "keyword_flag": rules.label(col("keyword_hit")),
            "topic_flag": rules.label(col("topic_hit")),
        }
    )
