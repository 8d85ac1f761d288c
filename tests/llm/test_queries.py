"""Tests for the named corpus queries and the corpus pipeline, run against the sample tables."""

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from moodwire.llm import queries
from moodwire.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    byte_bpe_path,
    make_documents_df,
    random_prose,
)
from tests.llm.test_pii import plain_base_spans
from tests.support import assert_matches_sql, read_rows


@pytest.fixture(scope="module")
def texts(sample_dir):
    return {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}


@pytest.fixture(scope="module")
def labels(sample_dir):
    return {row["doc_id"]: row for row in read_rows(sample_dir, "labels")}


@pytest.mark.parametrize("query", [queries.archive_pages, queries.nearest_vectors])
def test_query_matches_sql(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), query, sample_dir)


def test_token_counts_and_packed_checksums_match_reference_tokenizer(
    spark, sample_dir, texts
):
    tokenizer = Tokenizer.from_file(byte_bpe_path())
    ids_by_doc = {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids + [0]
        for doc_id, text in texts.items()
    }
    counts = queries.count_tokens(spark, sample_dir).collect()
    assert {row.doc_id: row.n_tokens + 1 for row in counts} == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }

    chunks = queries.pack_sequences(spark, sample_dir).collect()
    for chunk in chunks:
        assert chunk.ids_crc32 == zlib.crc32(
            np.array(ids_by_doc[chunk.doc_id][chunk.start :][: chunk.length], "<u4")
        )
    n_tokens = sum(chunk.length for chunk in chunks)
    assert (
        n_tokens
        == sum(map(len, ids_by_doc.values()))
        > 0.99 * 1024 * len({chunk.sequence_id for chunk in chunks})
    )


def test_sampled_token_shares_match_source_weights(spark, sample_dir):
    sampled_tokens, weights = Counter(), {}
    for row in queries.mix_sources(spark, sample_dir).collect():
        sampled_tokens[row.source] += row.n_tokens
        weights[row.source] = row.weight
    assert {
        source: n / sampled_tokens.total() for source, n in sampled_tokens.items()
    } == pytest.approx(weights, abs=0.01)


def test_pii_digests_match_reference_regexes(spark, sample_dir, texts):
    rows_by_id = collect_by_id(queries.find_pii(spark, sample_dir))
    for doc_id, text in texts.items():
        base_spans, row = [
            ":".join(map(str, span)) for span in plain_base_spans(text)
        ], rows_by_id[doc_id]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(
            base_spans
        ) and set(base_spans) <= set(row.spans.split(","))
    assert any("secret" in row.spans for row in rows_by_id.values())


def test_toxicity_predictions_agree_with_held_out_labels(spark, sample_dir, labels):
    scored_rows = queries.score_toxicity(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_rows
    )
    confusion_matrix = Counter(
        (labels[row.doc_id]["toxic"], row.predicted)
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion_matrix[1, 1] >= confusion_matrix[1, 0]
        and confusion_matrix[0, 1] <= 0.03 * confusion_matrix[0, 0]
    )
    assert (
        queries.read_training_labels(spark, sample_dir)
        .filter(queries.is_held_out())
        .isEmpty()
    )


def test_outliers_agree_with_quality_labels(spark, sample_dir, labels):
    eligible_rows = [
        row
        for row in queries.quality_outliers(spark, sample_dir).collect()
        if not row.base_failed
    ]
    confusion_matrix = Counter(
        (labels[row.doc_id]["quality"], row.kept)
        for row in eligible_rows
        if row.doc_id in labels
    )
    assert (
        confusion_matrix[0, False] > 20 * confusion_matrix[0, True]
        and confusion_matrix[1, True] > 50 * confusion_matrix[1, False]
    )


def test_each_pipeline_stage_transforms_previous_stage_output(
    spark, sample_dir, texts, labels
):
    docs_df = source_df = queries.read_table(spark, sample_dir, "documents")
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, sample_dir), name)
        assert (
            docs_df.dtypes == source_df.dtypes
            and docs_df.filter("n_chars != length(text)").isEmpty()
        )
        stage_outputs[name] = dict(docs_df.select("doc_id", "text").collect())
        assert len(stage_outputs[name]) == docs_df.count()

    removed_by_label = Counter(
        label["toxic"]
        for doc_id, label in labels.items()
        if doc_id not in stage_outputs["toxicity"]
    )
    assert removed_by_label[1] > 25 and removed_by_label[0] <= 3
    assert (
        stage_outputs["near_dedup"].items()
        < stage_outputs["toxicity"].items()
        < texts.items()
    )
    assert len(set(stage_outputs["near_dedup"].values())) == len(
        stage_outputs["near_dedup"]
    )
    assert (
        stage_outputs["pii"].keys() == stage_outputs["near_dedup"].keys()
        and stage_outputs["pii"] != stage_outputs["near_dedup"]
    )
    assert not any(map(plain_base_spans, stage_outputs["pii"].values()))
    assert stage_outputs["mixing"].items() < stage_outputs["pii"].items()
    assert (
        collect_by_id(corpus_pipeline.pack_sequences(spark, docs_df, sample_dir)).keys()
        == stage_outputs["mixing"].keys()
    )


def test_every_stage_handles_edge_case_rows_and_column_name_collisions(
    spark, small_dir
):
    rows = [
        (doc_id, text, None, None)
        for doc_id, text in enumerate(
            [*EDGE_CASE_TEXTS, random_prose(random.Random(1), 200_000)], 10_000
        )
    ]
    rows += [
        (None, "no id", "en", "src0"),
        *[(20_000, "the same row twice", "en", "src0")] * 2,
    ]
    invalid_utf8_df = spark.range(1).selectExpr(
        "30000L AS doc_id", "CAST(X'6120FF20E2' AS string) AS text"
    )
    docs_df = queries.read_table(spark, small_dir, "documents")
    for extra_df in (make_documents_df(spark, rows), invalid_utf8_df):
        docs_df = docs_df.unionByName(extra_df, allowMissingColumns=True)
    colliding_columns = [
        "row",
        "score",
        "digest",
        "key",
        "block",
        "position",
        "place",
        "n_tokens",
        "toxic",
        "ids",
        "odd name",
    ]
    docs_df = source_df = docs_df.withColumns(
        {name: lit("own") for name in colliding_columns}
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, small_dir), name)
        assert docs_df.dtypes == source_df.dtypes and docs_df.select(
            *colliding_columns
        ).distinct().collect() == [("own",) * len(colliding_columns)]
    assert (
        collect_by_id(corpus_pipeline.pack_sequences(spark, docs_df, small_dir)).keys()
        == collect_by_id(docs_df.select("doc_id")).keys()
    )


def test_pipeline_handles_empty_tables(spark, small_dir, tmp_path):
    for name in ("documents", "labels"):
        pq.write_table(
            pq.read_schema(f"{small_dir}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    corpus_pipeline.main(["--data", str(tmp_path), "--output", f"{tmp_path}/packed"])
    assert spark.read.parquet(f"{tmp_path}/packed").collect() == []
