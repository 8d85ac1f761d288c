import random
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from moodwire.llm.encoding import Encoder, segment_batches, tokenizer_path
from moodwire.llm.token_counts import with_token_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    byte_bpe_path,
    make_documents_df,
    random_prose,
)
from tests.support import physical_plan

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
TEXT_FRAGMENTS = [
    " ",
    " ",
    " ",
    "\n",
    "\t",
    "\r",
    "\u00a0",
    "\u2003",
    "a",
    "the",
    "'s",
    "'",
    "é",
    "世",
    "7",
    ".",
    "▁",
    "<|endoftext|>",
]


@cache
def library_encoding(name):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=tokenizer_path(name)).encode
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def forgetful_encoder(name):
    return Encoder(tokenizer_path(name), batch_bytes=16, remembered=8)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=300, deadline=None, database=None)
@given(
    texts=strategies.lists(
        strategies.lists(strategies.sampled_from(TEXT_FRAGMENTS), max_size=30).map(
            "".join
        ),
        max_size=5,
    )
)
def test_segmentation_and_caching_preserve_token_ids(name, texts):
    expected = [library_encoding(name)(text) for text in texts]
    ids, counts = forgetful_encoder(name).encode(pa.array(texts, pa.string()))
    assert counts.tolist() == list(map(len, expected))
    assert ids.tolist() == sum(expected, [])


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_counts_match_reference_tokenizer_on_edge_case_and_long_texts(spark, name):
    texts = [*EDGE_CASE_TEXTS, random_prose(random.Random(1), 30_000)]
    rows = [*enumerate(texts), (4, texts[4])]
    result_rows = with_token_counts(
        make_documents_df(spark, rows), tokenizer_path(name), batch_bytes=10_000
    ).collect()
    assert len(result_rows) == len(rows)
    for row in result_rows:
        n_tokens = len(library_encoding(name)(row.text or ""))
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (
            len((row.text or "").encode()),
            n_tokens,
            n_tokens > 512,
        )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_batches_are_balanced_by_bytes_with_skewed_text_lengths(name):
    rng = random.Random(2)
    texts = pa.array(
        [random_prose(rng, 5000), *(random_prose(rng, 3) for _ in range(2000))]
    )
    batches = segment_batches(texts, forgetful_encoder(name).rule, 4000)
    sizes = [sum(map(len, segments.to_pylist())) for segments, _ in batches]
    assert len(sizes) > 10 and all(3000 < size < 4100 for size in sizes[:-1])


def test_over_limit_is_false_at_exact_limit(spark):
    docs_df = make_documents_df(spark, [(512, " a" * 512), (513, " a" * 513)])
    assert {
        row.n_tokens: row.over_limit
        for row in with_token_counts(docs_df, byte_bpe_path()).collect()
    } == {512: False, 513: True}


def test_overwrites_existing_output_columns_and_handles_empty_input(spark):
    docs_df = make_documents_df(spark, [(1, "one two")]).withColumns(
        {"n_tokens": lit("old"), "over_limit": lit(3)}
    )
    assert with_token_counts(docs_df, byte_bpe_path()).select(
        "n_tokens", "over_limit"
    ).collect() == [(2, False)]
    assert (
        with_token_counts(make_documents_df(spark, []), byte_bpe_path()).collect() == []
    )


def test_encodes_texts_once_without_shuffle(spark, small_dir):
    plan = physical_plan(
        with_token_counts(
            spark.read.parquet(f"{small_dir}/documents.parquet"), byte_bpe_path()
        )
    )
    assert "Exchange" not in plan and plan.count("on_texts(") == 1
