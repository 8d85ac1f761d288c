"""Reconstruct conversations from event logs and render them as training text with a loss mask."""

import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from itertools import groupby, islice
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_max,
    arrays_zip,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    create_map,
    expr,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from moodwire.llm.tasks import Batches, map_batches
from moodwire.sources.schemas import conform_to_schema, to_ddl

EVENT_SCHEMA = {
    "conv_id": "bigint",
    "seq": "bigint",
    "turn": "bigint",
    "message_id": "bigint",
    "kind": "string",
    "role": "string",
    "text": "string",
}
DIGEST_SCHEMA = {
    "conv_id": "bigint",
    "n_turns": "bigint",
    "turns_sha256": "string",
    "loss_chars": "bigint",
    "loss_sha256": "string",
    "formatted_chars": "bigint",
}

_ROLE_MARKERS = {
    "system": ("[SYS] ", " [/SYS]"),
    "user": ("[INST] ", " [/INST]"),
    "assistant": (" ", "</s>"),
}
_MASK_STATE_TYPE = "struct<at: int, spans: array<struct<start: int, end: int>>>"
_DIGESTS_PER_BATCH = 4096


@dataclass(frozen=True)
class ChatTemplate:
    """The markers around each turn. Without its outer white space, a marker is one control string or nothing."""

    begin: str = "<s>"
    markers: Mapping[str, tuple[str, str]] = field(default_factory=_ROLE_MARKERS.copy)
    # Fallback markers for other roles: before the role name, between the name and the text, and after the text.
    other: tuple[str, str, str] = ("[ROLE]", "[/ROLE] ", "</s>")
    trained_role: str = "assistant"

    def __post_init__(self):
        if not all(
            re.fullmatch(r"[<\[][^<>\[\]&\s]+[>\]]", control)
            for control in self.controls()
        ):
            raise ValueError(
                "A control string must be one bracketed word, such as <s> or [INST]"
            )

    def controls(self) -> list[str]:
        markers = [
            self.begin,
            *self.other,
            *(marker for pair in self.markers.values() for marker in pair),
        ]
        return sorted({marker.strip() for marker in markers} - {""})

    def escape(self, text: Column) -> Column:
        """Write the first character of each control string as a character reference. Other text stays as it is."""
        for raw, escaped in self._escapes():
            text = replace(text, lit(raw), lit(escaped))
        return text

    def unescape(self, text: Column) -> Column:
        for raw, escaped in reversed(self._escapes()):
            text = replace(text, lit(escaped), lit(raw))
        return text

    def around(self, role: Column) -> tuple[Column, Column]:
        """Return the opening and closing markers for the given role."""
        opening = concat(lit(self.other[0]), self.escape(role), lit(self.other[1]))
        closing = lit(self.other[2])
        for name, (prefix, suffix) in self.markers.items():
            opening = when(role == name, prefix).otherwise(opening)
            closing = when(role == name, suffix).otherwise(closing)
        return opening, closing

    def parse(self, formatted: Column) -> Column:
        """Parse rendered text back into an array with the ``role`` and ``text`` of each turn."""
        roles = {opening: name for name, (opening, _) in self.markers.items()}
        closings = {self.other[2], *(closing for _, closing in self.markers.values())}
        fallback_regex = f"{re.escape(self.other[0])}(.*?){re.escape(self.other[1])}"
        turn_regex = rf"(?s)\G(?:\A{re.escape(self.begin)})?(?:{fallback_regex}|({_build_marker_regex(roles)}))(.*?)(?:{_build_marker_regex(closings)})"
        names, openings, texts = (
            regexp_extract_all(formatted, lit(turn_regex), group) for group in (1, 2, 3)
        )
        role_map = create_map(*[lit(item) for entry in roles.items() for item in entry])
        turn_roles = zip_with(
            openings,
            names,
            lambda opening, name: coalesce(role_map[opening], self.unescape(name)),
        )
        return arrays_zip(
            turn_roles.alias("role"),
            transform(texts, lambda text: self.unescape(text)).alias("text"),
        )

    def _escapes(self) -> list[tuple[str, str]]:
        return [(raw, f"&#{ord(raw[0])};{raw[1:]}") for raw in ["&#", *self.controls()]]


def _build_marker_regex(markers) -> str:
    return "|".join(
        map(re.escape, sorted(markers, key=lambda marker: (-len(marker), marker)))
    )


def fold_events(events: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Replay an ``EVENT_SCHEMA`` log and return the final ``role`` and ``text`` of each message.

    Messages are keyed by ``conv_id``, ``turn`` and ``message_id``. Events are applied in ``seq`` order: a ``delta``
    appends text; a ``start``, ``edit`` or ``regenerate`` overwrites it; a ``delete`` removes the message until one of
    those three follows. The latest non-null role is used.

    To limit skew from very long conversations, the log is partitioned by conversation and ``part``, a bucket of
    ``turns_per_part`` consecutive turns.

    Events are deduplicated, and those with an unknown or null kind are dropped. Null texts and roles become empty
    strings, a null ``seq`` sorts first, and ties are broken by kind, role and text. Null keys form their own groups.
    """
    reset_kinds = ["start", "edit", "regenerate", "delete"]
    logs = (
        conform_to_schema(events, EVENT_SCHEMA)
        .filter(col("kind").isin("delta", *reset_kinds))
        .withColumn("part", expr(f"turn DIV {turns_per_part:d}"))
        .repartition("conv_id", "part")
        .groupBy("conv_id", "part", "turn", "message_id")
        .agg(
            sort_array(collect_set(struct("seq", "kind", "role", "text"))).alias("log")
        )
    )
    last_reset = array_max(
        transform(
            "log", lambda event, index: when(event.kind != "delta", index).otherwise(0)
        )
    )
    logs = logs.withColumn("live", F.slice("log", last_reset + 1, size("log")))
    role = coalesce(try_element_at(array_compact("log.role"), lit(-1)), lit(""))
    return logs.filter("live[0].kind != 'delete'").select(
        "conv_id",
        "part",
        "turn",
        "message_id",
        role.alias("role"),
        array_join("live.text", "").alias("text"),
    )


def format_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 256,
) -> DataFrame:
    """Replay an event log with ``fold_events`` and render it, using a single shuffle and no Python UDFs.

    Returns one row per conversation and ``part``; most conversations have a single part. ``formatted`` is the rendered
    text, and ``loss_spans`` holds the ``start`` and exclusive ``end``, in code points, of each trained-role message.
    Messages are ordered by ``turn``, then ``message_id``. Those with a null turn form a final part with a null number.
    An empty log produces no rows, and extra input columns are ignored.
    """
    opening, closing = template.around(col("role"))
    messages = fold_events(events, turns_per_part)
    rendered = messages.withColumns(
        {"opening": opening, "text": template.escape(col("text"))}
    )
    turn = struct(
        "turn",
        "message_id",
        concat("opening", "text", closing).alias("rendered"),
        length("opening").alias("lead"),
        when(col("role") == template.trained_role, length("text")).alias("trained"),
    )
    parts = rendered.groupBy("conv_id", "part").agg(
        sort_array(collect_list(turn)).alias("turns")
    )

    def accumulate_spans(state: Column, turn: Column) -> Column:
        span = struct(
            (state.at + turn.lead).alias("start"),
            (state.at + turn.lead + turn.trained).alias("end"),
        )
        spans = when(turn.trained.isNull(), state.spans).otherwise(
            array_append(state.spans, span)
        )
        return struct(
            (state.at + length(turn.rendered)).alias("at"), spans.alias("spans")
        )

    initial_state = struct(lit(len(template.begin)), array()).cast(_MASK_STATE_TYPE)
    return parts.select(
        "conv_id",
        "part",
        concat(lit(template.begin), array_join("turns.rendered", "")).alias(
            "formatted"
        ),
        aggregate("turns", initial_state, accumulate_spans)["spans"].alias(
            "loss_spans"
        ),
    )


def digest_chats(
    chats: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation counts and SHA-256 digests from the output of ``format_chats``, for auditing.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_chars`` and ``loss_sha256``
    cover the unescaped text selected by the loss mask. Hashing is sequential, so a conversation's parts are streamed
    through a single task, with only one batch in memory at a time.
    """
    formatted = col("formatted")
    loss_texts = transform(
        "loss_spans",
        lambda span: template.unescape(
            formatted.substr(span.start + 1, span.end - span.start)
        ),
    )
    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    parts = chats.withColumn("turns", template.parse(formatted)).select(
        "conv_id",
        "part",
        size("turns").alias("n_turns"),
        array_join(lines, "").alias("transcript"),
        array_join(loss_texts, "").alias("loss"),
        length(formatted).alias("formatted_chars"),
    )
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions(
        "conv_id", asc_nulls_last("part")
    )
    return map_batches(sorted_parts, _digest_batches, to_ddl(DIGEST_SCHEMA))


def _digest_batches(batches: Batches) -> Iterator[dict]:
    rows = (row for batch in batches for row in batch.to_pylist())
    digests = (
        _digest_conversation(conv_id, parts)
        for conv_id, parts in groupby(rows, itemgetter("conv_id"))
    )
    while chunk := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield dict(zip(DIGEST_SCHEMA, zip(*chunk)))


def _digest_conversation(conv_id: int | None, parts: Iterator[dict]) -> tuple:
    transcript_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    for part in parts:
        transcript_hash.update(part["transcript"].encode())
        loss_hash.update(part["loss"].encode())
        n_turns += part["n_turns"]
        loss_chars += len(part["loss"])
        formatted_chars += part["formatted_chars"]
    return (
        conv_id,
        n_turns,
        transcript_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
