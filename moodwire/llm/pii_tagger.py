"""Tag PII in a batch of texts with a skip-chain conditional random field (CRF).

Nodes are candidate entity tokens: those that are capitalised or contain a digit. All other tokens are treated as
non-entities and used only as context. Chain edges connect adjacent nodes. Skip edges connect mentions of the same word
within a text, ignoring case and a trailing "s", so a name identified once by a cue such as "Mrs." is also detected
where it appears without one.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from moodwire.llm.arrays import (
    alphanumeric,
    to_byte_buffer,
    combine_hashes,
    find_runs,
    hash_spans,
    run_offsets,
    translate,
)
from moodwire.llm.crf import Crf, Graph
from moodwire.llm.pii_examples import Example
from moodwire.llm.pii_patterns import BASE_KINDS, Span, find_base_spans

LABELS = (None, "name", "card", "phone", "secret", "id")

_ASCII_LOWER = bytes(range(256)).lower()
# Lookup table: whether a character is uppercase, indexed by the two UTF-8 bytes at its start.
_IS_CAPITAL = np.array(
    [pair.to_bytes(2).decode(errors="replace")[0].isupper() for pair in range(1 << 16)]
)
_LENGTH_BUCKETS = (2, 3, 4, 5, 7, 9, 10, 12, 14, 16, 17, 20, 32)
_MAX_GAP = 4
_MIN_SKIP_BYTES = 3
_MIN_SKIP_TOKENS = 4
_EXAMPLES_PER_STEP = 50


class _RandomField(NamedTuple):
    """CRF input for a batch. ``offsets`` delimit the texts in ``data``; ``starts`` and ``ends`` delimit the nodes."""

    data: np.ndarray
    offsets: np.ndarray
    base: list[Span]
    starts: np.ndarray
    ends: np.ndarray
    graph: Graph


def _label_tokens(
    spans: Sequence[Span],
    kinds: Sequence[str | None],
    starts: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """Label each token with the index in ``kinds`` of the last span that overlaps it, or 0 if none does."""
    labels = np.zeros(len(starts), np.uint8)
    for kind, start, end in spans:
        labels[np.searchsorted(ends, start, "right") : np.searchsorted(starts, end)] = (
            kinds.index(kind)
        )
    return labels


def _find_batch_base_spans(
    data: np.ndarray, offsets: np.ndarray, digit_idx: np.ndarray
) -> Iterator[Span]:
    """Yield the regex matches in a batch. A match needs an at sign or four digits, so other texts are skipped."""
    n_digits, n_ats = (
        np.diff(np.searchsorted(idx, offsets))
        for idx in (digit_idx, np.flatnonzero(data == ord("@")))
    )
    for row in np.flatnonzero((n_digits >= 4) | (n_ats > 0)):
        text_start, text_end = offsets[row : row + 2].tolist()
        for kind, start, end in find_base_spans(data[text_start:text_end].tobytes()):
            yield Span(kind, text_start + start, text_start + end)


def _build_random_field(texts: pa.Array) -> _RandomField:
    data, offsets = to_byte_buffer(texts)
    starts, ends = find_runs(alphanumeric(data), offsets)
    digit_idx = np.flatnonzero(data - ord("0") < 10)
    n_digits = np.bincount(
        np.searchsorted(ends, digit_idx, "right"), minlength=len(starts)
    )
    is_capitalised = _IS_CAPITAL[
        data[starts].astype(np.intp) << 8 | data.take(starts + 1, mode="clip")
    ]
    shapes = 1 + is_capitalised + 2 * (n_digits > 0) + 2 * (n_digits == ends - starts)

    base_spans = list(_find_batch_base_spans(data, offsets, digit_idx))
    base_labels = _label_tokens(base_spans, (None, *BASE_KINDS), starts, ends)
    # Exclude tokens in email and IP addresses: the regexes cover them, and they say nothing about other occurrences.
    is_eligible = np.array([kind in LABELS for kind in (None, *BASE_KINDS)])[
        base_labels
    ]
    nodes = np.flatnonzero((shapes > 1) & is_eligible)
    rows = np.searchsorted(offsets, starts[nodes], "right") - 1

    tokens = _Tokens(
        translate(data, _ASCII_LOWER),
        starts,
        ends,
        shapes,
        nodes,
        offsets[rows],
        offsets[rows + 1],
    )
    graph = Graph(
        tokens.features(base_labels[nodes]), [tokens.chain_edges(), tokens.skip_edges()]
    )
    return _RandomField(data, offsets, base_spans, starts[nodes], ends[nodes], graph)


class _Tokens(NamedTuple):
    """All tokens in a batch, the indexes of those that are CRF ``nodes``, and the bounds of each node's text."""

    folded: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    shapes: np.ndarray
    nodes: np.ndarray
    text_starts: np.ndarray
    text_ends: np.ndarray

    def features(self, base_labels: np.ndarray) -> np.ndarray:
        """Return hashed features per node: its word and shape, nearby words and punctuation, and its regex label."""
        context = {step: self._neighbour(step) for step in (-2, -1, 0, 1)}
        word = {
            step: hash_spans(self.folded, start, end)
            for step, (start, end, _) in context.items()
        }
        shape = {
            step: shapes.astype(np.uint64) for step, (_, _, shapes) in context.items()
        }
        form = {
            step: combine_hashes(
                shape[step],
                (shapes > 2) * np.searchsorted(_LENGTH_BUCKETS, end - start, "right"),
            )
            for step, (start, end, shapes) in context.items()
        }
        start, end, _ = context[0]
        sep_before = hash_spans(
            self.folded, np.maximum(context[-1][1], start - _MAX_GAP), start
        )
        sep_after = hash_spans(
            self.folded, end, np.minimum(context[1][0], end + _MAX_GAP)
        )
        left = combine_hashes(combine_hashes(form[-1], sep_before), form[0])
        right = combine_hashes(combine_hashes(form[1], sep_after), form[0])
        prev_word_and_shape = combine_hashes(word[-1], shape[0])
        templates = [
            combine_hashes(form[0], base_labels),
            word[0],
            prev_word_and_shape,
            combine_hashes(prev_word_and_shape, sep_before),
            combine_hashes(prev_word_and_shape, word[-2]),
            combine_hashes(left, word[-2]),
            left,
            right,
            combine_hashes(left, right),
        ]
        return np.array(
            [hashes + np.uint64(index) for index, hashes in enumerate(templates)]
        )

    def _neighbour(self, step: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and shape of the token ``step`` positions from each node; empty if outside its text."""
        idx = np.clip(self.nodes + step, 0, len(self.starts) - 1)
        start = self.starts[idx]
        end = self.ends[idx]
        boundary = self.text_starts if step < 0 else self.text_ends
        exists = (
            (idx == self.nodes + step)
            & (start >= self.text_starts)
            & (end <= self.text_ends)
        )
        return (
            np.where(exists, start, boundary),
            np.where(exists, end, boundary),
            exists * self.shapes[idx],
        )

    def chain_edges(self) -> np.ndarray:
        """Link adjacent nodes that could form one entity: separated by one space or connector, or by a parenthesis."""
        ends = self.ends[self.nodes[:-1]]
        next_starts = self.starts[self.nodes[1:]]
        gaps = next_starts - ends
        first_byte = self.folded[ends]
        last_byte = self.folded[next_starts - 1]
        is_linked = (gaps == 1) & np.isin(first_byte, list(b" -./'_"))
        is_linked |= (gaps <= 2) & ((first_byte == ord(")")) | (last_byte == ord("(")))
        left = np.flatnonzero(is_linked & (next_starts < self.text_ends[:-1]))
        return np.array([left, left + 1])

    def skip_edges(self) -> np.ndarray:
        """Link each mention of a word to the previous and first mentions only, keeping the edge count linear.

        Repeats within a few tokens are skipped: they are usually a doubled word or a list, and add no evidence.
        """
        starts = self.starts[self.nodes]
        ends = self.ends[self.nodes]
        ends = ends - (self.folded[ends - 1] == ord("s"))
        keys = combine_hashes(hash_spans(self.folded, starts, ends), self.text_starts)
        mentions = np.flatnonzero(self.ends[self.nodes] - starts >= _MIN_SKIP_BYTES)
        mentions = mentions[np.argsort(keys[mentions], kind="stable")]
        is_distant = np.diff(self.nodes[mentions], prepend=0) >= _MIN_SKIP_TOKENS
        is_distant[run_offsets(keys[mentions])[:-1]] = True
        mentions = mentions[is_distant]
        group_offsets = run_offsets(keys[mentions])
        first = np.repeat(group_offsets[:-1], np.diff(group_offsets))
        from_second, from_third = (
            np.flatnonzero(np.arange(len(first)) - first >= rank) for rank in (1, 2)
        )
        return mentions[
            np.array(
                [
                    np.append(from_second - 1, first[from_third]),
                    np.append(from_second, from_third),
                ]
            )
        ]


@dataclass(frozen=True)
class Tagger:
    """A trained CRF tagger. A token is tagged if its probability of being PII is at least ``min_probability``."""

    crf: Crf
    min_probability: float = 0.8

    @classmethod
    def fit(cls, examples: Sequence[Example]) -> "Tagger":
        """Train on one or more annotated texts. Spans must use UTF-8 byte offsets and kinds from ``LABELS``."""
        batches = []
        for batch_start in range(0, len(examples), _EXAMPLES_PER_STEP):
            texts, annotations = zip(
                *examples[batch_start : batch_start + _EXAMPLES_PER_STEP]
            )
            field = _build_random_field(pa.array(texts))
            spans = [
                Span(kind, offset + start, offset + end)
                for offset, text_spans in zip(field.offsets, annotations)
                for kind, start, end in text_spans
            ]
            batches.append(
                (field.graph, _label_tokens(spans, LABELS, field.starts, field.ends))
            )
        return cls(Crf.fit(batches, len(LABELS)))

    def tag(self, texts: pa.Array) -> pa.Array:
        """Return each text's spans as ``kind``, ``start``, ``end`` (in code points) and ``base`` (a regex match)."""
        field, spans = self._find(texts)
        starts, ends = (
            np.array([span[1:] for span, _ in spans], np.int64).reshape(-1, 2).T
        )
        continuation_idx = np.flatnonzero(field.data & 0xC0 == 0x80)
        text_starts = field.offsets[np.searchsorted(field.offsets, starts, "right") - 1]
        text_start, start, end = (
            pos - np.searchsorted(continuation_idx, pos)
            for pos in (text_starts, starts, ends)
        )
        kinds = pa.array([span.kind for span, _ in spans], pa.string())
        is_base = [base for _, base in spans]
        columns = [
            kinds,
            start - text_start,
            end - text_start,
            pa.array(is_base, pa.bool_()),
        ]
        span_structs = pa.StructArray.from_arrays(
            columns, ["kind", "start", "end", "base"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(starts, field.offsets), span_structs
        )

    def redact(self, texts: pa.Array) -> pa.Array:
        """Replace each PII span with its kind, e.g. ``[EMAIL]``. Overlapping spans are merged."""
        field, spans = self._find(texts)
        span_offsets = np.searchsorted([span.start for span, _ in spans], field.offsets)
        redacted = texts.to_numpy(zero_copy_only=False)
        for row in np.flatnonzero(np.diff(span_offsets)):
            text, cursor = bytearray(), field.offsets[row]
            for (kind, start, end), _ in spans[
                span_offsets[row] : span_offsets[row + 1]
            ]:
                if start >= cursor:
                    text += (
                        field.data[cursor:start].tobytes()
                        + f"[{kind.upper()}]".encode()
                    )
                cursor = max(cursor, end)
            redacted[row] = (
                text + field.data[cursor : field.offsets[row + 1]].tobytes()
            ).decode()
        return pa.array(redacted, pa.string())

    def _find(self, texts: pa.Array) -> tuple[_RandomField, list[tuple[Span, bool]]]:
        """Find all spans in a batch, sorted by start. CRF spans are runs of same-label tokens outside regex matches."""
        field = _build_random_field(texts)
        marginals = self.crf.marginals(field.graph)
        is_unmatched = (
            _label_tokens(field.base, (None, *BASE_KINDS), field.starts, field.ends)
            == 0
        )
        labels = (marginals[1:].argmax(axis=0) + 1) * (
            is_unmatched & (1 - marginals[0] >= self.min_probability)
        )

        continues = np.zeros(len(labels) + 1, bool)
        left, right = field.graph.edges[0]
        continues[right] = labels[left] == labels[right]
        first_idx, last_idx = (
            np.flatnonzero((labels > 0) & ~linked)
            for linked in (continues[:-1], continues[1:])
        )
        spans = [(span, True) for span in field.base]
        for label, start, end in zip(
            labels[first_idx],
            field.starts[first_idx].tolist(),
            field.ends[last_idx].tolist(),
        ):
            # If a span contains a closing parenthesis, include the opening one too, as in (555) 010-2233.
            in_parens = (
                field.data[start - 1] == ord("(") and ord(")") in field.data[start:end]
            )
            spans.append(
                (
                    Span(
                        LABELS[label],
                        start - int(in_parens and start not in field.offsets),
                        end,
                    ),
                    False,
                )
            )
        return field, sorted(spans, key=lambda entry: entry[0].start)
