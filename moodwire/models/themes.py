"""Unsupervised theme discovery from tweet text, without a watch list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    log1p,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from moodwire.models.associations import compute_word_associations, normalized_words
from moodwire.operators.graphs import (
    merge_weak_communities,
    label_propagation,
    with_communities,
)
from moodwire.operators.lexicon import Lexicon
from moodwire.operators.relational import join_dimension, top_k_per_group
from moodwire.operators.sentiment import filter_scorable, with_score
from moodwire.workspace import materialize

_VOTES_PER_UNIT = 1000


def discover_themes(
    tweets: DataFrame,
    lexicon: Lexicon,
    min_words: int = 5,
    min_strength: float = 0.005,
    n_leading_words: int = 10,
) -> DataFrame:
    """Return one row per theme with its name, top words, word count, tweet count, tweet share and mean score.

    A theme is a community of at least ``min_words`` associated words, so the number of themes depends on the data.
    Sentiment lexicon words are excluded. Each theme is named after its top word. Each tweet is assigned to the theme
    in which its words have the highest total weight, or left unassigned if it contains no theme word.

    Weaker associations become significant as the dataset grows. A community with less than ``min_strength`` of the
    total intra-community weight is therefore merged into the strong community it is most connected to.
    """
    word_sets = (
        with_score(filter_scorable(tweets), lexicon)
        .groupBy(normalized_words().alias("words"))
        .agg(count("*").alias("n_tweets"), F.sum("score").alias("score_sum"))
        .withColumn("wording_id", monotonically_increasing_id())
    )
    word_sets = materialize(word_sets, "wordings")
    theme_words = _assign_theme_words(
        compute_word_associations(word_sets), lexicon, min_words, min_strength
    )

    occurrences = word_sets.select(
        "wording_id", "n_tweets", "score_sum", explode("words").alias("word")
    )
    theme_stats = (
        join_dimension(occurrences, theme_words, ["word"])
        .groupBy("wording_id", "n_tweets", "score_sum", "community")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("wording_id", "n_tweets", "score_sum")
        .agg(F.max(struct("votes", "community"))["community"].alias("community"))
        .groupBy("community")
        .agg(
            F.sum("n_tweets").alias("n_tweets"),
            (F.sum("score_sum") / F.sum("n_tweets")).alias("mean_score"),
        )
        .withColumn(
            "share", col("n_tweets") / word_sets.agg(F.sum("n_tweets")).scalar()
        )
    )
    top_words = (
        top_k_per_group(
            theme_words, ["community"], [desc("strength"), "word"], n_leading_words
        )
        .groupBy("community", "n_words")
        .agg(
            sort_array(collect_list(struct("place", "word")))["word"].alias(
                "leading_words"
            )
        )
    )
    return top_words.join(theme_stats, "community").selectExpr(
        "leading_words[0] AS theme",
        "leading_words",
        "n_words",
        "n_tweets",
        "share",
        "mean_score",
    )


def _assign_theme_words(
    associations: DataFrame, lexicon: Lexicon, min_words: int, min_strength: float
) -> DataFrame:
    """Return each theme ``word`` with its ``community`` and ``strength`` (excess co-occurrences in that community)."""
    edges = lexicon.unlisted(
        lexicon.unlisted(associations).withColumnsRenamed(
            {"word": "src", "context": "word"}
        )
    )
    edges = edges.selectExpr(
        "src", "word AS dst", f"bigint(weight * {_VOTES_PER_UNIT}) AS weight", "excess"
    )
    edges = materialize(edges, "edges")
    labels = merge_weak_communities(
        edges.withColumn("weight", ceil("excess")),
        label_propagation(edges),
        min_strength,
    )
    members = (
        with_communities(edges, labels)
        .filter("community = other")
        .groupBy("community", col("src").alias("word"))
        .agg(F.sum(ceil("excess")).alias("strength"))
        .withColumn("vote", ceil(log1p("strength") * _VOTES_PER_UNIT))
    )
    themes = (
        members.groupBy("community")
        .agg(count("strength").alias("n_words"))
        .filter(col("n_words") >= min_words)
    )
    return materialize(join_dimension(members, themes, ["community"]), "theme-words")
