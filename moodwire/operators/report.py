"""Build the report of tweets with their topic flag, keyword flag and sentiment score."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    inline,
    lit,
    stack,
    struct,
)

from moodwire.functions.layout import (
    DELETED_CHARACTERS,
    count_characters,
    format_date,
    format_report_line,
    sanitize,
)
from moodwire.operators.flags import DEFAULT_FLAG_RULES, FlagRules, with_flags
from moodwire.operators.lexicon import Lexicon
from moodwire.operators.relational import join_dimension
from moodwire.operators.sentiment import filter_scorable, with_score

REPORT_FIELDS_SCHEMA = {
    "id": "bigint",
    **dict.fromkeys(("date", "text", "name", "country", "hashtags"), "string"),
}
REPORT_SCHEMA = {
    **REPORT_FIELDS_SCHEMA,
    "topic_flag": "string",
    "keyword_flag": "string",
    "score": "double",
}


def annotate(
    tweets: DataFrame, lexicon: Lexicon, rules: FlagRules = DEFAULT_FLAG_RULES
) -> DataFrame:
    """Add the flags and sentiment score to every row. Spark prunes any columns not used downstream."""
    return with_flags(with_score(tweets, lexicon), rules)


def sanitize_fields(tweets: DataFrame, typed_date: bool = False) -> DataFrame:
    """Sanitize ``text`` and ``name``, and format ``date`` as a string unless ``typed_date`` is set."""
    date = col("date") if typed_date else format_date("date")
    return tweets.withColumns(
        {"date": date, "text": sanitize("text"), "name": sanitize("name")}
    )


def select_report_fields(tweets: DataFrame) -> DataFrame:
    """Select the report's sanitized descriptive columns, without flags or scores."""
    return sanitize_fields(tweets).select(*REPORT_FIELDS_SCHEMA)


def build_report(
    tweets: DataFrame,
    lexicon: Lexicon,
    rules: FlagRules = DEFAULT_FLAG_RULES,
    *,
    typed_date: bool = False,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Build one report row per tweet that has tokens, in a single scan with no shuffle.

    Flags and score are computed from the raw text, before sanitization. The columns in ``keep`` come first.
    """
    return sanitize_fields(
        annotate(filter_scorable(tweets), lexicon, rules), typed_date
    ).select(*keep, *REPORT_SCHEMA)


def format_report_lines(report: DataFrame) -> DataFrame:
    return report.select(format_report_line().alias("line"))


def join_annotations_by_id(df: DataFrame, *annotations: DataFrame) -> DataFrame:
    """Inner-join separately computed annotations to ``df`` on ``id``, counting duplicate result rows in ``copies``.

    Duplicate ids cause join fan-out: k rows joined to two flag tables of k rows each produce k^3 rows. To avoid
    this, each input is deduplicated first and the duplicate counts are multiplied after the join.
    """
    count_cols = [f"_copies_{i}" for i in range(len(annotations) + 1)]
    distinct_rows, *distinct_annotations = [
        input_df.groupBy(*input_df.columns).agg(count("*").alias(count_col))
        for input_df, count_col in zip((df, *annotations), count_cols)
    ]
    joined_annotations = reduce(
        lambda left, right: left.join(right, "id"), distinct_annotations
    )
    copies = reduce(operator.mul, map(col, count_cols))
    return (
        join_dimension(distinct_rows, joined_annotations, ["id"])
        .withColumn("copies", copies)
        .drop(*count_cols)
    )


def self_join_annotations(
    annotated: DataFrame,
    fields: Sequence[str],
    flags: Sequence[str] = ("topic", "keyword"),
    scored: bool = True,
    rules: FlagRules = DEFAULT_FLAG_RULES,
) -> DataFrame:
    """Compute :func:`join_annotations_by_id` for ``fields`` and the input's own ``flags`` and score in a single scan.

    Duplicate rows are aggregated along with their match and token counts. This leaves most ids with a single row
    that already holds their totals, so only ids with multiple distinct rows need their totals joined back.
    With ``scored``, ids without tokens are dropped.
    """
    measures = {"n_rows": count("*")} | {
        f"n_{flag}": count_if(f"{flag}_hit") for flag in flags
    }
    if scored:
        measures |= {name: F.sum(name) for name in ("polarity_sum", "n_tokens")}
    df = annotated.groupBy(*fields).agg(
        *[measure.alias(name) for name, measure in measures.items()]
    )
    totals = struct(*[F.sum(name).alias(name) for name in measures])
    duplicate_ids = (
        df.groupBy("id")
        .agg(totals.alias("of_id"), count("*").alias("n_distinct"))
        .filter("n_distinct > 1")
    )
    df = join_dimension(df, duplicate_ids, ["id"], "left").withColumn(
        "of_id", coalesce("of_id", struct(*measures))
    )

    copies = col("n_rows")
    for flag in flags:
        n_hits = col(f"of_id.n_{flag}")
        label_counts = [
            lit(rules.match_label),
            n_hits,
            lit(rules.no_match_label),
            col("of_id.n_rows") - n_hits,
        ]
        df = df.select(
            "*", stack(lit(2), *label_counts).alias(f"{flag}_flag", f"{flag}_copies")
        )
        df = df.filter(f"{flag}_copies > 0")
        copies = copies * col(f"{flag}_copies")
    columns = [*fields, *[f"{flag}_flag" for flag in flags]]
    if scored:
        df = df.filter("of_id.n_tokens > 0")
        columns.append(expr("of_id.polarity_sum / of_id.n_tokens AS score"))
    return df.select(*columns, copies.alias("copies"))


def find_export_violations(tweets: DataFrame) -> DataFrame:
    """Find exported rows with extra delimiters, embedded line breaks or characters that would be lost on import."""
    exported_text = concat_ws(
        " ", sanitize("text"), sanitize("name"), "country", "hashtags"
    )
    violation_counts = struct(
        count_characters(col("exported"), ",").alias("extra_commas"),
        count_characters(col("exported"), "\r\n").alias("line_breaks"),
        count_characters(col("exported"), DELETED_CHARACTERS).alias("lost_chars"),
    )
    # The inline() generator blocks predicate pushdown, which would re-evaluate all the string expressions.
    counts = (
        filter_scorable(tweets)
        .select("id", exported_text.alias("exported"))
        .select("id", inline(array(violation_counts)))
    )
    return counts.filter("extra_commas + line_breaks + lost_chars > 0")
