"""Tests for PII detection and redaction. All names, addresses, numbers and credentials are synthetic."""

import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql.functions import lit

from moodwire.llm.crf import Crf, Graph
from moodwire.llm.pii import redact_pii, train_tagger, with_pii_spans
from moodwire.llm.pii_examples import generate_synthetic_examples
from moodwire.llm.pii_patterns import find_base_spans
from moodwire.llm.pii_tagger import Tagger
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_prose,
)

TEXT_FRAGMENTS = [
    "@",
    ".",
    "-",
    " ",
    "+",
    "(",
    ")",
    "_",
    "a",
    "é",
    "b.c",
    "1",
    "25",
    "256",
    "007",
    "1.2",
    "4111",
    "1111",
    "0000",
]


def is_luhn_valid(digits):
    values = [int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))]
    return sum(value - 9 * (value > 9) for value in values) % 10 == 0


def plain_base_spans(text):
    """Find base spans with naive reference regexes, which take quadratic time on some inputs."""
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 12 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 9 <= len(digits) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.findall("[0-9]", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(1)
    return train_tagger(
        make_documents_df(
            spark, [(doc_id, random_prose(rng, 300)) for doc_id in range(300)]
        )
    )


def redact_text(tagger, text):
    return tagger.redact(pa.array([text]))[0].as_py()


@settings(max_examples=400, deadline=None, database=None)
@given(
    strategies.lists(
        strategies.lists(strategies.sampled_from(TEXT_FRAGMENTS), max_size=40).map(
            "".join
        ),
        max_size=4,
    )
)
def test_base_spans_match_reference_regexes(tagger, texts):
    for text, spans in zip(
        texts, tagger.tag(pa.array(texts, pa.string())).to_pylist(), strict=True
    ):
        assert [
            (span["kind"], span["start"], span["end"]) for span in spans if span["base"]
        ] == plain_base_spans(text)


@pytest.mark.parametrize(
    "text",
    [
        "a@b.c_d@e.f",
        "@a.b@c.d",
        "999.1.1.1.1",
        "1.2.3.4@a.bc",
        "+4111 1111 1117",
        "1.1.1.0255",
    ],
)
def test_matches_are_leftmost_and_invalid_matches_are_not_rescanned(text):
    assert find_base_spans(text.encode()) == plain_base_spans(text)


def test_scans_long_character_runs_in_linear_time():
    assert find_base_spans(b"a" * 500_000 + b"@ +" + b"1" * 500_000 + b".1.1.1") == []


def test_belief_propagation_is_exact_on_tree_and_approximate_on_loopy_graph():
    rng = np.random.default_rng(2)
    unary = rng.normal(size=(3, 6)).astype(np.float32)
    pairwise = rng.normal(0, 0.5, (2, 3, 3)).astype(np.float32)
    crf = Crf(np.arange(5, dtype=np.uint64), unary, pairwise)
    chain_edges = np.array([[0, 1, 3], [1, 2, 4]])
    for skip_edges, tolerance in (([[0], [3]], 1e-5), ([[0, 1], [3, 4]], 0.02)):
        edges, expected = [chain_edges, np.array(skip_edges)], np.zeros((3, 5))
        for labels in map(np.array, product(range(3), repeat=5)):
            pairwise_score = sum(
                potential[labels[left], labels[right]].sum()
                for potential, (left, right) in zip(pairwise, edges)
            )
            expected[labels, range(5)] += np.exp(
                unary[labels, range(5)].sum() + pairwise_score
            )
        actual = crf.marginals(Graph(crf.vocabulary[None], edges))
        assert actual == pytest.approx(expected / expected.sum(axis=0), abs=tolerance)


def test_skip_edges_propagate_name_label_to_distant_mentions(tagger):
    template = "Then {} opened a shop. {} At noon, people thanked Quill for it, and QUILL smiled."
    filler = random_prose(random.Random(3), 400)
    with_cue = template.format("Mrs. Ada Quill", filler)
    without_cue = template.format("somebody", filler)
    assert redact_text(tagger, with_cue) == re.sub(
        "Ada Quill|Quill|QUILL", "[NAME]", with_cue
    )
    assert tagger.redact(pa.array([with_cue, without_cue]))[1].as_py() == without_cue

    linear_chain_crf = Crf(
        tagger.crf.vocabulary,
        tagger.crf.unary,
        tagger.crf.pairwise * np.float32([[[1]], [[0]]]),
    )
    assert "thanked Quill" in redact_text(Tagger(linear_chain_crf), with_cue)


def test_uses_context_to_distinguish_pii_from_other_numbers(tagger):
    text = 'Call me at (555) 010-2233 about order number 4000123412341235, SSN 078-05-1120, token = "{}" and page 12.'
    expected = 'Call me at [PHONE] about order number 4000123412341235, SSN [ID], token = "[SECRET]" and page 12.'
    assert redact_text(tagger, text.format("0f3a" * 10)) == expected


def test_detects_held_out_pii_without_false_positives_on_clean_text(tagger):
    rng = random.Random(4)
    clean_texts = [random_prose(rng, 500) for _ in range(200)]
    assert not any(tagger.tag(pa.array(clean_texts)).to_pylist())

    texts, true_spans = zip(
        *[
            example
            for example in generate_synthetic_examples(clean_texts, 400, seed=9)
            if example[0].isascii()
        ]
    )
    expected = {
        (row_idx, offset)
        for row_idx, spans in enumerate(true_spans)
        for _, start, end in spans
        for offset in range(start, end)
    }
    predicted_spans = enumerate(tagger.tag(pa.array(texts)).to_pylist())
    actual = {
        (row_idx, offset)
        for row_idx, spans in predicted_spans
        for span in spans
        for offset in range(span["start"], span["end"])
    }
    assert len(actual & expected) > 0.95 * len(actual) and len(
        actual & expected
    ) > 0.9 * len(expected)


def test_tags_and_redacts_edge_case_and_long_texts_without_truncation(spark, tagger):
    long_prefix = "é " * 300_000
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (100, f"{long_prefix}to 10.0.0.1@mail.example.org now"),
        (None, "from 10.0.0.1"),
    ]
    docs_df = make_documents_df(spark, rows + rows[-1:]).withColumn(
        "pii_spans", lit("own")
    )
    spans = {
        doc_id: row.pii_spans
        for doc_id, row in collect_by_id(with_pii_spans(docs_df, tagger)).items()
        if row.pii_spans
    }
    assert spans == {
        100: [("email", 600_003, 600_028, True), ("ip", 600_003, 600_011, True)],
        None: [("ip", 5, 13, True)],
    }

    redacted_rows = redact_pii(docs_df, tagger).collect()
    assert len(redacted_rows) == len(rows) + 1 and {
        row.pii_spans for row in redacted_rows
    } == {"own"}
    assert {row.doc_id: row.text for row in redacted_rows} == dict(rows) | {
        100: f"{long_prefix}to [EMAIL] now",
        None: "from [IP]",
    }


def test_train_tagger_handles_empty_input(spark):
    docs_df = make_documents_df(spark, [])
    assert (
        with_pii_spans(docs_df, train_tagger(docs_df, n_examples=100)).collect() == []
    )
