"""Detect and redact PII in a corpus, in a single scan with no shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    pmod,
    substring,
    when,
    xxhash64,
)

from moodwire.llm.frames import bounded_sample, to_valid_utf8
from moodwire.llm.pii_examples import generate_synthetic_examples
from moodwire.llm.pii_tagger import Tagger
from moodwire.llm.tasks import map_texts, release_memory

SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint, base: boolean>>"

_PASSAGE_CHARS = 1000


def train_tagger(docs: DataFrame, n_examples: int = 3000, seed: int = 0) -> Tagger:
    """Train a tagger on ``n_examples`` passages sampled from ``docs``, with synthetic PII mentions inserted.

    If annotated texts are available, call ``Tagger.fit`` instead. Input with no text still produces a tagger, but it
    learns only from the synthetic templates.
    """
    texts = docs.select(
        to_valid_utf8("text").alias("text"), xxhash64(lit(seed), "doc_id").alias("draw")
    )
    start = pmod("draw", greatest(length("text") - _PASSAGE_CHARS, lit(1))) + 1
    passages = texts.select(
        "draw", substring("text", start.cast("int"), _PASSAGE_CHARS).alias("passage")
    )
    sampled_passages = sorted(
        {
            row.passage
            for row in bounded_sample(passages, n_examples, col("draw")).collect()
        }
    )
    tagger = Tagger.fit(
        list(generate_synthetic_examples(sampled_passages, n_examples, seed))
    )
    release_memory()
    return tagger


def with_pii_spans(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add ``pii_spans``, with the ``kind``, ``start`` and exclusive ``end`` (in code points) of each PII span.

    Spans flagged ``base`` are regex matches and are always kept; the rest are CRF predictions. Spans are sorted by
    start, with ties broken by kind: email, ip, card, phone. Texts are never truncated. A null or empty text has no
    spans, duplicate rows get the same spans, and an existing ``pii_spans`` column is replaced.
    """
    tagger_bc = docs.sparkSession.sparkContext.broadcast(tagger)
    return docs.withColumn(
        "pii_spans",
        map_texts("text", lambda texts: tagger_bc.value.tag(texts), SPANS_TYPE),
    )


def redact_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each PII span in ``text`` with its kind, e.g. ``[EMAIL]``. Null texts and other columns are unchanged."""
    tagger_bc = docs.sparkSession.sparkContext.broadcast(tagger)
    redacted = map_texts("text", lambda texts: tagger_bc.value.redact(texts), "string")
    return docs.withColumn("text", when(col("text").isNotNull(), redacted))
