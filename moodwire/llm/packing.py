"""Pack tokenised documents into training sequences using Karmarkar-Karp multiway differencing."""

import heapq
from bisect import insort
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    inline,
    monotonically_increasing_id,
    spark_partition_id,
)

from moodwire.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    slices_by_bytes,
)
from moodwire.llm.encoding import BATCH_BYTES, encoder_for
from moodwire.llm.frames import to_valid_utf8
from moodwire.llm.tasks import Batches, map_batches

SEQUENCE_SCHEMA = """
    sequence_id bigint,
    ids binary,
    pieces array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>
"""

_ROW_BYTES = 256
_SEQUENCE_BITS = 33

# One bin of a packing: (total size, item indexes).
Window = tuple[int, tuple[int, ...]]


def partition_by_differencing(sizes: Sequence[int], n_bins: int) -> list[Window]:
    """Partition items into at most ``n_bins`` balanced bins, returned in ascending order of total size.

    Each item starts as its own partial partition. The two partitions with the largest spread are repeatedly merged,
    pairing the largest bin of one with the smallest of the other, until one remains. Empty bins are not stored.
    """
    heap = [(-size, item, [(size, (item,))]) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tiebreak, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(heap)
        other_bins, bins = (
            (first, second) if len(first) < len(second) else (second, first)
        )
        n_pairs = max(0, len(bins) + len(other_bins) - n_bins)
        pairs = zip(bins[:n_pairs], reversed(other_bins[:n_pairs]))
        del bins[:n_pairs]
        for new_bin in [(a[0] + b[0], a[1] + b[1]) for a, b in pairs] + other_bins[
            n_pairs:
        ]:
            insort(bins, new_bin)
        min_size = bins[0][0] if len(bins) == n_bins else 0
        heapq.heappush(heap, (min_size - bins[-1][0], tiebreak, bins))
    return heap[0][2] if heap else []


def plan_sequences(
    doc_tokens: Sequence[int], capacity: int, trim: bool = True
) -> np.ndarray:
    """Return one row per piece: document index, start, length, sequence index and offset in that sequence.

    Each full chunk of ``capacity`` tokens gets its own sequence. The remainders are partitioned into the minimum
    number of bins that could hold them, and the bin count grows while any bin exceeds capacity. With ``trim``, an
    overfull bin's excess is also split off its longest piece, so far fewer extra bins are needed.
    """
    full_seqs = [
        [(doc, i * capacity, capacity)]
        for doc, n in enumerate(doc_tokens)
        for i in range(n // capacity)
    ]
    pieces = [
        (doc, n - n % capacity, n % capacity)
        for doc, n in enumerate(doc_tokens)
        if n % capacity
    ]
    n_bins = -(-sum(length for _, _, length in pieces) // capacity)
    while True:
        sizes = [length for _, _, length in pieces]
        bins = partition_by_differencing(sizes, n_bins)
        overfull = [(size - capacity, items) for size, items in bins if size > capacity]
        if not overfull:
            break
        n_bins += (
            1
            if trim
            else max(
                1,
                sum(excess for excess, _ in overfull) // capacity,
                len(overfull) // 16,
            )
        )
        for excess, items in overfull if trim else []:
            longest = max(items, key=sizes.__getitem__)
            doc, start, length = pieces[longest]
            if n_trimmed := min(excess, length // 2):
                pieces[longest] = (doc, start, length - n_trimmed)
                pieces.append((doc, start + length - n_trimmed, n_trimmed))

    rows = []
    for sequence, seq_pieces in enumerate(
        full_seqs + [sorted(pieces[item] for item in items) for _, items in bins]
    ):
        offset = 0
        for doc, start, length in seq_pieces:
            rows.append((doc, start, length, sequence, offset))
            offset += length
    return np.array(rows, np.int64).reshape(-1, 5)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 1024,
    eos_id: int = 0,
    trim: bool = True,
    keep_order: bool = False,
    group_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Split documents into pieces and pack them into sequences of at most ``capacity`` tokens, with little padding.

    Each document is tokenised and terminated with ``eos_id``. Each output row is one sequence, with its unpadded token
    ``ids`` as little-endian uint32 and its ``pieces``. A piece covers ``length`` tokens from position ``start`` of a
    document with ``doc_tokens`` tokens, and is stored at ``offset`` in the sequence. Without ``trim``, a document that
    fits in one sequence is never split, at the cost of more padding.

    No shuffle is needed: each task packs its own partition, in groups of ``group_bytes`` of text. Rows are first sorted
    by id so that task retries produce the same sequences. Rows read directly from files already have a deterministic
    order, which ``keep_order`` preserves.

    A null or empty text is encoded as just ``eos_id``. Every row is packed, including duplicates and rows with a null
    id. Ties are broken by row order, other columns are ignored, and empty input produces no sequences.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")

    def pack_partition(batches: Batches) -> Iterator[dict]:
        n_sequences = 0
        for batch in batches:
            for rows in slices_by_bytes(batch["text"], group_bytes, _ROW_BYTES):
                group = batch[rows]
                ids, counts = encoder_for(tokenizer, BATCH_BYTES).encode(group["text"])
                ids = np.insert(ids, np.cumsum(counts), eos_id)
                counts = counts + 1
                doc, start, length, sequence, offset = plan_sequences(
                    counts.tolist(), capacity, trim
                ).T
                piece_columns = {
                    "start": start,
                    "length": length,
                    "doc_tokens": counts[doc],
                    "offset": offset,
                }
                pieces = pa.record_batch(
                    {"doc_id": group["doc_id"].take(doc), **piece_columns}
                ).to_struct_array()
                seq_offsets = run_offsets(sequence)
                first_id = (
                    group["partition"][0].as_py() << _SEQUENCE_BITS
                ) + n_sequences
                yield {
                    "sequence_id": first_id + sequence[seq_offsets[:-1]],
                    "ids": to_binary_array(
                        ids[
                            concat_ranges(
                                lengths_to_offsets(counts)[doc] + start, length
                            )
                        ],
                        lengths_to_offsets(length)[seq_offsets],
                    ),
                    "pieces": pa.ListArray.from_arrays(seq_offsets, pieces),
                }
                n_sequences += len(seq_offsets) - 1

    sort_key = monotonically_increasing_id() if keep_order else col("doc_id")
    sorted_docs = docs.select(
        "doc_id", to_valid_utf8("text").alias("text"), sort_key.alias("place")
    )
    sorted_docs = sorted_docs.sortWithinPartitions("place", "text").withColumn(
        "partition", spark_partition_id()
    )
    return map_batches(sorted_docs, pack_partition, SEQUENCE_SCHEMA)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its ``sequence_id``, its slice of the sequence's ``ids`` and ``ids_crc32``."""
    pieces = sequences.select(inline("pieces"), "sequence_id", "ids")
    piece_ids = expr("substring(ids, int(4 * offset + 1), int(4 * length))")
    return pieces.withColumn("ids", piece_ids).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )
