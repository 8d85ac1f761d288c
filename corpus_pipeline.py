"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the input table directory. Its result is materialized
to shared storage, so losing an executor never recomputes more than part of one stage.

    spark-submit corpus_pipeline.py --data tables/ --output packed/
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from moodwire.llm import mixing, near_duplicates, packing, pii, token_counts, toxicity
from moodwire.llm.encoding import tokenizer_path
from moodwire.llm.queries import TOKENIZER, read_table, read_training_labels
from moodwire.session import build_session
from moodwire.sinks.exports import require_paths_absent, write_parquet
from moodwire.workspace import materialize, scratch_scope

# The corpus has just been deduplicated, so avoid upsampling. Instead, drop 10% of the tokens, mostly by
# downsampling the largest sources.
MIX_TARGET = mixing.MixTarget(budget=0.9, max_epochs=1.0)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labels in ``sf_dir`` and drop the documents it predicts are toxic."""
    return toxicity.drop_toxic(
        docs, toxicity.train_toxicity(docs, read_training_labels(spark, sf_dir))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its entity type and recompute ``n_chars``."""
    redacted = pii.redact_pii(docs, pii.train_tagger(docs))
    return redacted.withColumn(
        "n_chars", coalesce(length("text"), "n_chars").cast("bigint")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each source to its share of the token budget and interleave the sources."""
    mixture = mixing.plan_mixture(
        docs, token_counts.token_count("text", tokenizer_path(TOKENIZER)), MIX_TARGET
    )
    return mixture.interleave(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into 1,024-token sequences, preserving their stored order."""
    return packing.explode_pieces(
        packing.pack_documents(docs, tokenizer_path(TOKENIZER), keep_order=True)
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("pii", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed sequence segments with their ids."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder that holds documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the packed pieces"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    require_paths_absent(spark, args.output)
    with scratch_scope(spark):
        write_parquet(run(spark, args.data), args.output)


if __name__ == "__main__":
    main()
