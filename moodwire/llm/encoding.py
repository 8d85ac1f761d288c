"""Batch tokenization with a public tokenizer, run inside a Spark task.

Texts are split at positions that no token can span. The segments are encoded in batches of similar byte size, each
holding many short texts or part of a long one. Most segments are repeated words, so they are cached and only cache
misses go to the tokenizer library. The token ids are identical to those the library returns for the whole text.
"""

import os
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from moodwire.llm.arrays import to_binary_array, to_byte_buffer, lengths_to_offsets

BATCH_BYTES = 3 * 1024 * 1024
MAX_CACHED_SEGMENTS = 400_000
_MAX_CACHED_SEGMENT_BYTES = 48
_SEGMENTS_PER_CALL = 512

# UTF-8 lead bytes of non-ASCII whitespace: 0xC2 starts a two-byte sequence, the others start three-byte sequences.
_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_MAY_START_SPACE = np.array(
    [byte <= 0x20 or byte in _SPACE_LEAD_BYTES for byte in range(256)]
)
_PROBE_TEXT = "In the end of the day it's  one\n\nline.\nNew York, 12 34 (é ñ) \t- - 世界 你好\n世界 да нет <s> a </s> 's b "


class SplitRule(NamedTuple):
    """Split before any of the ``separators`` that has a non-whitespace character on both sides."""

    separators: bytes
    # Whether to drop the separator, for tokenizers that already prepend a space to every input.
    dropped: bool


_SPLIT_RULES = (
    SplitRule(b" \n", False),
    SplitRule(b" ", False),
    SplitRule(b" ", True),
    SplitRule(b"", False),
)


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _load_tokenizer(
    path: str,
) -> tuple[Callable[[list[str]], list[list[int]]], np.ndarray | None]:
    """Load a SentencePiece or Hugging Face tokenizer and return its batch encode function and token byte lengths.

    The byte lengths are indexed by token id, and are ``None`` unless the tokens reproduce the input bytes exactly.
    """
    if path.endswith(".model"):
        processor = SentencePieceProcessor(model_file=path)
        return partial(processor.encode, num_threads=1), None
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoded.ids
            for encoded in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    return encode, _token_bytes(tokenizer)


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if (
        tokenizer.normalizer is not None
        or not isinstance(pre_tokenizer, ByteLevel)
        or pre_tokenizer.add_prefix_space
    ):
        return None
    if any(
        token.lstrip or token.rstrip or not token.content.isascii()
        for token in added_tokens
    ):
        return None
    vocabulary = tokenizer.get_vocab()
    n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    n_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
    return n_bytes


def _find_safe_splits(
    data: np.ndarray, low: int, high: int, separators: bytes
) -> np.ndarray:
    """Return the separator positions in ``(low, high]`` whose neighbors are guaranteed not to be whitespace."""
    window = data[low + 1 : min(high + 1, len(data) - 1)]
    is_separator = np.zeros(len(window), bool)
    for separator in separators:
        is_separator |= window == separator
    splits = np.flatnonzero(is_separator) + low + 1
    two_before = data.take(splits - 2, mode="clip")
    three_before = data.take(splits - 3, mode="clip")
    may_follow_space = (data[splits - 1] <= 0x20) | (two_before == _SPACE_LEAD_BYTES[0])
    may_follow_space |= (three_before >= _SPACE_LEAD_BYTES[1]) & (
        three_before <= _SPACE_LEAD_BYTES[-1]
    )
    return splits[~(may_follow_space | _MAY_START_SPACE[data[splits + 1]])]


def _find_segment_ends(
    data: np.ndarray, text_offsets: np.ndarray, low: int, high: int, separators: bytes
) -> np.ndarray:
    """Return the positions in ``(low, high]`` where a text ends or can be split safely."""
    is_end = np.zeros(high - low + 2, bool)
    is_end[text_offsets[(text_offsets > low) & (text_offsets <= high + 1)] - low] = True
    splits = _find_safe_splits(data, low, high, separators) - low
    is_end[splits[~is_end[splits + 1]]] = True
    return np.flatnonzero(is_end[:-1]) + low


def segment_batches(
    texts: pa.Array, rule: SplitRule, batch_bytes: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Split texts into segments and yield batches of about ``batch_bytes``, with each text's offsets in the batch.

    Segments are zero-copy views of the text buffer unless the rule drops separators.
    """
    data, text_offsets = to_byte_buffer(texts)
    start = 0
    for low in range(0, len(data), batch_bytes):
        ends = _find_segment_ends(
            data, text_offsets, low, min(low + batch_bytes, len(data)), rule.separators
        )
        if not len(ends):
            continue
        if rule.dropped:
            next_starts = ends + ~np.isin(ends, text_offsets)
            boundaries = np.column_stack(
                [np.append(start, next_starts[:-1]), ends]
            ).ravel()
            segments = to_binary_array(data, boundaries).take(
                np.arange(0, len(boundaries), 2)
            )
            start = next_starts[-1]
        else:
            segments = to_binary_array(data, np.append(start, ends))
            start = ends[-1]
        yield segments, np.searchsorted(ends, text_offsets, "right")


class Encoder:
    """Tokenizer wrapper with a bounded least-frequently-used (LFU) cache of token ids per segment.

    Uses the finest split rule that preserves the token ids of a probe text, falling back to no splitting.
    """

    def __init__(
        self,
        path: str,
        batch_bytes: int = BATCH_BYTES,
        remembered: int = MAX_CACHED_SEGMENTS,
    ):
        self._encode_plainly, self._token_bytes = _load_tokenizer(path)
        self._batch_bytes = batch_bytes
        self._remembered = remembered
        self.rule = next(filter(self._keeps_ids, _SPLIT_RULES))
        self._known = pa.array([], pa.large_binary())
        self._uses = np.zeros(0, np.int64)
        self._lengths = np.zeros(0, np.int64)
        self._ids = np.zeros(0, "<u4")

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text without materializing its token ids."""
        counts = np.zeros(len(texts), np.int64)
        for segments, offsets in segment_batches(texts, self.rule, self._batch_bytes):
            cache_indices = self._look_up(segments)
            counts += np.diff(lengths_to_offsets(self._lengths[cache_indices])[offsets])
        return counts

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the token count of each text."""
        ids = [self._ids[:0]]
        counts = np.zeros(len(texts), np.int64)
        for segments, offsets in segment_batches(texts, self.rule, self._batch_bytes):
            cache_indices = self._look_up(segments)
            encoded = pa.LargeListArray.from_arrays(
                lengths_to_offsets(self._lengths), self._ids
            ).take(cache_indices)
            ids.append(encoded.values.to_numpy())
            counts += np.diff(encoded.offsets.to_numpy()[offsets])
        return np.concatenate(ids), counts

    def _keeps_ids(self, rule: SplitRule) -> bool:
        [(segments, _)] = segment_batches(pa.array([_PROBE_TEXT]), rule, BATCH_BYTES)
        return [self._encode_each(segments)[0].tolist()] == self._encode_plainly(
            [_PROBE_TEXT]
        )

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = self._encode_plainly(
            texts.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        )
        return np.fromiter(chain.from_iterable(encoded), "<u4"), np.fromiter(
            map(len, encoded), np.int64
        )

    def _encode_new(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode uncached segments and return their token ids and token counts.

        The library is slow on single words, so segments are concatenated where token byte lengths allow the ids to be
        mapped back to them.
        """
        if self._token_bytes is None:
            return self._encode_each(segments)
        data, offsets = to_byte_buffer(segments)
        merged_offsets = np.setdiff1d(
            offsets,
            _find_safe_splits(data, 0, len(data), self.rule.separators),
            assume_unique=True,
        )
        ids, _ = self._encode_each(to_binary_array(data, merged_offsets))
        return ids, np.diff(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _look_up(self, segments: pa.Array) -> np.ndarray:
        """Return the cache index of each segment, adding missing segments to the cache."""
        self._forget_rare()
        dict_array = segments.dictionary_encode()
        cache_indices = self._enter(dict_array.dictionary)
        self._uses[cache_indices] += np.bincount(dict_array.indices.to_numpy())
        # The hash tables built above are the batch's largest allocations, and Arrow would otherwise retain their pages.
        pa.default_memory_pool().release_unused()
        return cache_indices[dict_array.indices.to_numpy()]

    def _enter(self, unique_segments: pa.Array) -> np.ndarray:
        """Return the cache indices of unique segments, encoding and inserting any cache misses.

        The segments are the build side of the hash lookup and the cache is the probe side, since it is far larger.
        """
        match_indices = pc.index_in(self._known, unique_segments)
        cache_indices = np.full(len(unique_segments), -1, np.int32)
        cache_indices[match_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            match_indices.is_valid()
        ).to_numpy()
        misses = unique_segments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))

        starts = range(0, len(misses), _SEGMENTS_PER_CALL)
        encoded_chunks = [
            self._encode_new(misses[start : start + _SEGMENTS_PER_CALL])
            for start in starts
        ]
        self._ids, self._lengths = map(
            np.concatenate, zip((self._ids, self._lengths), *encoded_chunks)
        )
        self._known, self._uses = pa.concat_arrays([self._known, misses]), np.pad(
            self._uses, (0, len(misses))
        )
        return cache_indices

    def _forget_rare(self) -> None:
        n_bytes = self._known.total_values_length
        if (
            len(self._known) <= self._remembered
            and n_bytes <= self._remembered * _MAX_CACHED_SEGMENT_BYTES
        ):
            return
        short_indices = np.flatnonzero(
            pc.binary_length(self._known).to_numpy() <= _MAX_CACHED_SEGMENT_BYTES
        )
        keep_mask = np.zeros(len(self._known), bool)
        keep_mask[
            short_indices[
                np.argsort(-self._uses[short_indices])[: self._remembered * 3 // 4]
            ]
        ] = True
        self._ids = self._ids[np.repeat(keep_mask, self._lengths)]
        self._known, self._lengths, self._uses = (
            self._known.filter(keep_mask),
            self._lengths[keep_mask],
            self._uses[keep_mask],
        )


@lru_cache(maxsize=2)
def encoder_for(path: str, batch_bytes: int = BATCH_BYTES) -> Encoder:
    """Return an encoder cached per worker process, so the vocabulary is not reloaded for every task."""
    return Encoder(path, batch_bytes)
