"""Feature extraction for the tweet classifiers. Each extractor adds ``terms``, an array of distinct strings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    expr,
    get,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    signum,
    transform,
    weekday,
    when,
    xxhash64,
)

from moodwire.functions.text import (
    extract_retweeted_handle,
    extract_hashtags,
    extract_words,
)
from moodwire.functions.times import HOUR, time_bucket, utc_day
from moodwire.operators.flags import DEFAULT_FLAG_RULES, FlagRules
from moodwire.operators.lexicon import Lexicon
from moodwire.operators.sentiment import NEGATIONS, with_word_polarity

_SYMBOL_OR_EMOTICON = r"\p{So}|[:;]-?[()D]"


def _categorical_terms(**values: Column) -> Column:
    """Encode non-null values as ``name value`` terms. Words contain no spaces, so they cannot collide with these."""
    terms = [
        concat(lit(f"{name} "), value.cast("string")) for name, value in values.items()
    ]
    return array_compact(array(*terms))


def _with_terms(tweets: DataFrame, *term_arrays: Column) -> DataFrame:
    return tweets.withColumn("terms", array_distinct(concat(*term_arrays)))


def sentiment_terms(tweets: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add terms for words (with negation marking), emoji, emoticons and the lexicon's polarity score."""

    def mark_negation(word: Column, position: Column) -> Column:
        return when(
            get("words", position - 1).isin(*NEGATIONS), concat(lit("not "), word)
        ).otherwise(word)

    lexicon_terms = _categorical_terms(
        lexicon_sign=signum("negated_sum"),
        lexicon_sum=expr("least(greatest(negated_sum, -2), 2)"),
    )
    symbols = regexp_extract_all("text", lit(_SYMBOL_OR_EMOTICON), 0)
    return _with_terms(
        with_word_polarity(tweets, lexicon),
        transform("words", mark_negation),
        symbols,
        lexicon_terms,
    )


def topic_terms(tweets: DataFrame, rules: FlagRules = DEFAULT_FLAG_RULES) -> DataFrame:
    """Add terms for words, hashtags and a term-list match flag, so the model learns how reliable the list is."""
    return _with_terms(
        tweets,
        extract_words(),
        extract_hashtags(),
        _categorical_terms(listed=rules.topic_hit()),
    )


def popularity_terms(tweets: DataFrame) -> DataFrame:
    """Add terms for the original author, post type, posting time, country, text hash and hashtags."""
    retweeted_handle = extract_retweeted_handle()
    post_type = (
        when(retweeted_handle.isNotNull(), "retweet")
        .when(col("text").startswith("@"), "reply")
        .otherwise("post")
    )
    metadata_terms = _categorical_terms(
        kind=post_type,
        writer=coalesce(retweeted_handle, lower("name")),
        source=retweeted_handle,
        wording=xxhash64("text"),
        country=col("country"),
        hour=pmod(time_bucket("date", HOUR), lit(24)),
        weekday=weekday(utc_day("date")),
    )
    return _with_terms(tweets, extract_hashtags(), metadata_terms)
