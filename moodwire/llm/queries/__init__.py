"""Queries that run the corpus operators with default settings. Each takes a Spark session and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit

from moodwire.llm import (
    impact_search,
    mixing,
    near_duplicates,
    packing,
    pii,
    quality,
    token_counts,
    toxicity,
    warc,
)
from moodwire.llm.encoding import tokenizer_path
from moodwire.llm.pii_patterns import BASE_KINDS
from moodwire.workspace import new_temp_path

TOKENIZER = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Flag the 20% of document ids whose labels are excluded from training and reserved for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a corpus-sized training schedule with smoothed source weights, with one row per sampled copy."""
    n_tokens = token_counts.token_count("text", tokenizer_path(TOKENIZER))
    mixture = mixing.plan_mixture(read_table(spark, data_dir, "documents"), n_tokens)
    return mixture.apply(mixture.sizes).withColumn("exponent", lit(mixture.exponent))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and token id checksum."""
    sequences = packing.pack_documents(
        read_table(spark, data_dir, "documents"), tokenizer_path(TOKENIZER)
    )
    return packing.explode_pieces(sequences).drop("ids")


def find_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's regex match counts by kind, a digest of those matches, and all ``kind:start:end`` spans."""
    docs = read_table(spark, data_dir, "documents")
    spans_sql = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
    return pii.with_pii_spans(docs, pii.train_tagger(docs)).selectExpr(
        "doc_id",
        *[
            f"bigint(size(filter(pii_spans, s -> s.base AND s.kind = '{kind}'))) AS n_{kind}"
            for kind in BASE_KINDS
        ],
        f"sha2({spans_sql.format('filter(pii_spans, s -> s.base)')}, 256) AS base_sha256",
        f"{spans_sql.format('pii_spans')} AS spans",
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, from a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    scored = toxicity.with_toxicity(
        docs, toxicity.train_toxicity(docs, read_training_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base rules and the outlier test."""
    evaluated = quality.evaluate_quality(read_table(spark, data_dir, "documents"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 512 tokens."""
    docs_with_counts = token_counts.with_token_counts(
        read_table(spark, data_dir, "documents"), tokenizer_path(TOKENIZER)
    )
    return docs_with_counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to Zstandard-compressed WARC archives, then read them back and return their index."""
    archive_dir = new_temp_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.index_pages(warc.read_archives(spark, archive_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other vectors by inner product for each vector whose id is divisible by 50."""
    vectors = impact_search.quantize_embeddings(
        read_table(spark, data_dir, "embeddings")
    )
    return impact_search.search(vectors.filter("vec_id % 50 = 0"), vectors)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class, using five-word shingles and a similarity threshold of 0.8."""
    return near_duplicates.near_duplicate_classes(
        read_table(spark, data_dir, "documents")
    )
