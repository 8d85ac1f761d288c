"""Tests for chat event folding and formatting. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from moodwire.llm.chat import (
    EVENT_SCHEMA,
    ChatTemplate,
    digest_chats,
    fold_events,
    format_chats,
)
from moodwire.sources.schemas import to_ddl
from tests.llm.corpus import collect_by_id
from tests.support import physical_plan, to_sorted_rows

ADVERSARIAL_FRAGMENTS = [
    "</s>",
    "<s>",
    "[INST]",
    " [/INST]",
    "[ROLE]",
    "[/ROLE] ",
    "&#60;",
    "&#38;",
    "&",
    "#",
    "<",
    "/s>",
    " ",
    "\n",
    "😀",
]
TAGGED_TEMPLATE = ChatTemplate(
    "", {"user": ("<|user|>\n", "<|end|>\n")}, ("<|role|>", "<|text|>", "<|end|>\n")
)


def make_events_df(spark, events):
    return spark.createDataFrame(events, to_ddl(EVENT_SCHEMA))


def starts(conversations):
    return [
        (conv_id, turn, turn, 0, "start", role, text)
        for conv_id, turns in conversations.items()
        for turn, (role, text) in enumerate(turns)
    ]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_format_chats_applies_deltas_edits_and_regenerations(spark):
    events = [
        (1, 1, 0, 0, "start", "user", "Helo"),
        (1, 2, 1, 0, "start", "assistant", None),
        (1, 3, 1, 0, "delta", None, "What?"),
        (1, 4, 0, 0, "edit", None, "Hello </s>"),
        (1, 5, 1, 0, "regenerate", None, "Hi"),
        (1, 6, 1, 0, "delta", None, " there"),
        (1, 6, 1, 0, "delta", None, " there"),
        (1, 7, 2, 0, "start", "user", "Oops"),
        (1, 8, 2, 0, "delete", None, None),
        (1, 9, 1, 0, "typing", None, "ignored"),
    ]
    [chat] = format_chats(
        make_events_df(spark, events[::-1]).withColumn("part", lit("own"))
    ).collect()
    assert chat.formatted == "<s>[INST] Hello &#60;/s> [/INST] Hi there</s>"
    assert [chat.formatted[start:end] for start, end in chat.loss_spans] == ["Hi there"]


def test_fold_events_matches_sequential_replay(spark):
    rng = random.Random(1)
    kinds = ["start", "delta", "delta", "delta", "edit", "regenerate", "delete", None]
    events = [
        (
            rng.choice([1, 2, None]),
            seq,
            rng.choice([*range(20), None]),
            rng.randrange(2),
            rng.choice(kinds),
        )
        + (
            rng.choice([None, None, "user", "assistant"]),
            rng.choice([None, "", "a", "b "]),
        )
        for seq in range(600)
    ]
    texts, roles = {}, defaultdict(str)
    for conv_id, _, turn, message_id, kind, role, text in (
        event for event in events if event[4]
    ):
        key = conv_id, turn, message_id
        roles[key] = role or roles[key]
        if kind != "delta":
            texts[key] = None if kind == "delete" else text or ""
        elif texts.get(key, "") is not None:
            texts[key] = texts.get(key, "") + (text or "")
    shuffled_events = rng.sample(events + events[:100], 700)
    folded_df = fold_events(
        make_events_df(spark, shuffled_events), turns_per_part=4
    ).drop("part")
    assert to_sorted_rows(folded_df) == to_sorted_rows(
        (*key, roles[key], text) for key, text in texts.items() if text is not None
    )


@pytest.mark.parametrize("template", [ChatTemplate(), TAGGED_TEMPLATE])
def test_adversarial_texts_and_roles_round_trip(spark, template):
    rng = random.Random(2)

    def make_adversarial_text():
        return "".join(
            rng.choices(
                [*ADVERSARIAL_FRAGMENTS, *template.controls()], k=rng.randrange(6)
            )
        )

    conversations = {
        conv_id: [
            (
                rng.choice(["user", "assistant", "system", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(rng.randint(1, 12))
        ]
        for conv_id in range(200)
    }
    conversations[200] = [("assistant", "long </s> " * 100_000)]
    chats_df = format_chats(
        make_events_df(spark, starts(conversations)), template, turns_per_part=5
    )
    digests = collect_by_id(digest_chats(chats_df, template), "conv_id")
    assert digests.keys() == conversations.keys()
    for conv_id, turns in conversations.items():
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assert digests[conv_id][1:5] == (
            len(turns),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
        )


def test_ordering_is_deterministic_with_ties_and_null_positions(spark):
    events = [
        (1, 5, 0, 0, "delta", "user", "c"),
        (1, 5, 0, 0, "delta", "user", "b"),
        (1, None, 0, 0, "delta", None, "a"),
    ]
    chats_df = format_chats(
        make_events_df(spark, [*events, (1, 1, None, None, "start", None, None)])
    )
    assert to_sorted_rows(chats_df.select("part", "formatted")) == [
        (None, "<s>[ROLE][/ROLE] </s>"),
        (0, "<s>[INST] abc [/INST]"),
    ]


def test_splits_long_conversation_into_parts_with_one_shuffle(spark):
    chats_df = format_chats(make_events_df(spark, starts({1: [("user", "hi")] * 1000})))
    assert len(chats_df.collect()) == 4
    assert physical_plan(chats_df).count(
        "Exchange"
    ) == 1 and "Python" not in physical_plan(chats_df)


def test_empty_input_returns_no_rows_and_unsafe_template_raises(spark):
    assert digest_chats(format_chats(make_events_df(spark, []))).collect() == []
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(begin="###")
