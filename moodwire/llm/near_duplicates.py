"""Near-duplicate document detection using LSH banding of DartMinHash signatures and exact verification."""

import math
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    desc,
    explode,
    floor,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    struct,
    substring,
    when,
    xxhash64,
)

from moodwire.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    combine_hashes,
    concat_ranges,
    run_offsets,
)
from moodwire.llm.dart_minhash import count_shingles, dart_minhash
from moodwire.llm.frames import (
    materialize_for_join,
    text_digest,
    unwrap_rows,
    to_valid_utf8,
    wrap_rows,
)
from moodwire.llm.linking import (
    find_component_roots,
    assign_component_groups,
    link_within_groups,
)
from moodwire.llm.tasks import map_texts
from moodwire.operators.relational import join_dimension
from moodwire.workspace import materialize

# Pairs whose signature agreement is more than this many standard deviations below the threshold are not verified.
_MARGIN_STD_DEVS = 4.75
# Per-document overhead added to the text size. It bounds the number of documents in a block.
_ROW_BYTES = 2048
# Each block of unmatched members reshuffles its group. Above about this many, counting shingles shuffles fewer bytes.
_MAX_STRAY_BLOCKS = 8
_CELLS_PER_BATCH = 1 << 22


@dataclass(frozen=True)
class SimilarityConfig:
    """The similarity threshold and LSH parameters for near-duplicate detection.

    Similarity is the weighted Jaccard index of two texts' shingle counts. With the defaults, the false negative rate
    is about one in 100,000 pairs exactly at the threshold, and below one in 10 million at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_width: int = 5
    # Approximate size of a block of documents. A task compares at most two blocks at a time.
    block_bytes: int = 2 * 1024 * 1024

    @property
    def n_coordinates(self) -> int:
        return self.n_bands * self.band_width

    def sign(self, texts: pa.Array) -> pa.Array:
        signatures = dart_minhash(
            count_shingles(texts, self.shingle_words), len(texts), self.n_coordinates
        )
        return to_binary_array(
            signatures.ravel(), np.arange(len(texts) + 1) * self.n_coordinates
        )


def near_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``class_id`` (the lowest id in its class) and ``class_size``.

    A class is a connected component of the near-duplicate graph. Identical texts are deduplicated first. Texts whose
    signatures share a band and agree well overall form candidate clusters, within which similarity is computed
    exactly. Only clustered texts are shuffled, and no bucket or cluster is capped: a huge one is compared in blocks,
    and one with mostly dissimilar texts is first split by rare shingles.

    Null, empty and blank texts form one class. A text shorter than a shingle matches only texts with the same words.
    Duplicate rows and rows with a null id are preserved, other columns are ignored, and empty input gives no rows.
    """
    doc_digests, classes = _assign_duplicate_classes(docs, similarity)
    return join_dimension(doc_digests, classes, ["digest"]).select(
        "doc_id", "class_id", "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one unchanged row per class: the one with the lowest id, with ties broken by lowest text digest."""
    doc_digests, classes = _assign_duplicate_classes(docs, similarity)
    class_members = join_dimension(
        doc_digests, classes.filter("class_size > 1"), ["digest"]
    )
    is_first = col("doc_id").eqNullSafe(col("class_id")) & (
        col("digest") == col("class_digest")
    )
    duplicates = (
        class_members.groupBy("doc_id", "digest", is_first.alias("is_first"))
        .count()
        .filter("NOT is_first OR count > 1")
    )
    duplicates = materialize_for_join(duplicates.drop("count"), "surplus")

    join_keys = ["doc_id", "digest"]
    wrapped = wrap_rows(docs, doc_id=col("doc_id"), digest=text_digest())
    deduplicated = join_dimension(wrapped, duplicates, join_keys, "left_anti").select(
        "row"
    )
    repeated_keys = duplicates.filter("is_first")
    if not repeated_keys.isEmpty():
        deduplicated = deduplicated.union(
            join_dimension(wrapped, repeated_keys, join_keys, "left_semi")
            .dropDuplicates(join_keys)
            .select("row")
        )
    return unwrap_rows(deduplicated)


def _assign_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``digest``, and the ``class_id``, ``class_digest`` and ``class_size`` of each digest."""
    docs = docs.select(
        "doc_id", to_valid_utf8("text").alias("text"), text_digest().alias("digest")
    )
    with_signatures = docs.withColumns(
        {
            "cost": octet_length("text") + _ROW_BYTES,
            "signature": map_texts("text", similarity.sign, "binary"),
        }
    )
    doc_signatures = materialize(with_signatures.drop("text"), "signatures")
    texts = doc_signatures.groupBy("digest", "cost", "signature").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("n")
    )
    texts = materialize(
        texts.withColumn("node", monotonically_increasing_id()), "texts"
    )

    candidates = _find_candidate_clusters(texts, similarity).join(
        texts.select("node", "cost", "doc_id", "digest"), "node"
    )
    links = _find_verified_links(
        docs, materialize_for_join(candidates, "clusters"), similarity
    )

    texts = texts.join(links, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    canonical = F.min(struct(isnull("doc_id"), "doc_id", "digest"))
    classes = texts.groupBy("root").agg(
        canonical["doc_id"].alias("class_id"),
        canonical["digest"].alias("class_digest"),
        F.sum("n").alias("class_size"),
    )
    return doc_signatures.select("doc_id", "digest"), join_dimension(
        texts.select("digest", "root"), classes, ["root"]
    )


def _find_candidate_clusters(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign each ``node`` that may have a near duplicate to a ``group`` that contains all of its candidates."""
    band_bytes = 2 * similarity.band_width
    bands = [
        substring("signature", band * band_bytes + 1, band_bytes)
        for band in range(similarity.n_bands)
    ]
    bucket = explode(
        array([xxhash64(lit(index), band) for index, band in enumerate(bands)])
    )
    buckets = texts.select(bucket.alias("group"), "node", lit(_ROW_BYTES).alias("cost"))
    signatures = texts.selectExpr("node", "signature AS payload")
    find_roots = partial(_find_roots_by_signature, similarity)
    edges, unresolved = link_within_groups(
        buckets, signatures, find_roots, similarity.block_bytes, _MAX_STRAY_BLOCKS
    )
    return assign_component_groups(
        edges if unresolved is None else edges.union(unresolved)
    )


def _find_verified_links(
    docs: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify candidates by exact similarity and return the component ``root`` of each non-root ``node``."""
    texts = (
        join_dimension(docs, candidates, ["doc_id", "digest"])
        .selectExpr("node", "text AS payload")
        .dropDuplicates(["node"])
    )
    texts = materialize(texts, "texts")
    costs = candidates.select("node", "cost")
    link_args = (
        texts,
        partial(_find_roots_by_shingles, similarity),
        similarity.block_bytes,
    )
    edges, unresolved = link_within_groups(
        candidates.select("group", "node", "cost"), *link_args, _MAX_STRAY_BLOCKS
    )
    if unresolved is not None:
        unresolved_texts = texts.join(
            unresolved.selectExpr("explode(array(node, anchor)) AS node").distinct(),
            "node",
        )
        regrouped = assign_component_groups(
            _link_by_rare_shingles(unresolved_texts, similarity)
        ).join(costs, "node")
        edges = edges.union(link_within_groups(regrouped, *link_args).edges)
    return find_component_roots(edges)


def _link_by_rare_shingles(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return edges that keep all near duplicates connected but split a cluster that only shares a common passage.

    This is the prefix filter (Xiao et al., WWW 2008). With shingles ordered from common to rare and threshold ``t``,
    the rarest shingle that two near duplicates share lies past a fraction ``t`` of both texts, and past
    ``2t / (1 + t)`` of the shorter one.
    """

    def list_shingles(batch: pa.Array) -> pa.Array:
        rows, shingles = _hash_shingle_occurrences(batch, similarity.shingle_words)
        return pa.ListArray.from_arrays(run_offsets(rows), shingles.view(np.int64))

    def is_past_fraction(fraction: float) -> Column:
        return col("place") >= floor(fraction * col("size"))

    shingle_arrays = texts.select(
        "node", map_texts("payload", list_shingles, "array<bigint>").alias("shingles")
    )
    shingles = shingle_arrays.selectExpr(
        "node", "size(shingles) AS size", "explode_outer(shingles) AS shingle"
    )
    shared_shingles = join_dimension(
        shingles, shingles.groupBy("shingle").count().filter("count > 1"), ["shingle"]
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "shingle")
    ranked_shingles = shared_shingles.withColumn(
        "place", row_number().over(frequency_window)
    )
    rare_shingles = materialize(
        ranked_shingles.filter(is_past_fraction(similarity.threshold)), "shingles"
    )
    in_index_prefix = bool_or(
        is_past_fraction(2 * similarity.threshold / (1 + similarity.threshold))
    )
    roots = rare_shingles.groupBy("shingle").agg(
        when(in_index_prefix, F.min("node")).alias("root")
    )
    return (
        join_dimension(rare_shingles, roots, ["shingle"])
        .filter("node != root")
        .select("node", "root")
    )


def _find_roots_by_signature(
    similarity: SimilarityConfig, signatures: pa.Array, offsets: np.ndarray
) -> np.ndarray:
    """Run union-find on all tiles at once, comparing rows at increasing gaps and skipping already connected pairs."""
    n = similarity.n_coordinates
    threshold = similarity.threshold
    min_agreement = n * threshold - _MARGIN_STD_DEVS * math.sqrt(
        n * threshold * (1 - threshold)
    )
    values = to_byte_buffer(signatures)[0].view("<u2").reshape(-1, n)
    rows = np.arange(len(values))
    roots = np.arange(len(values))
    tile_ends = np.repeat(offsets[1:], np.diff(offsets))
    for gap in count(1):
        rows = rows[rows + gap < tile_ends[rows]]
        if not len(rows):
            return roots
        unconnected = rows[roots[rows] != roots[rows + gap]]
        matches = unconnected[
            np.count_nonzero(values[unconnected] == values[unconnected + gap], axis=1)
            >= min_agreement
        ]
        while len(matches := matches[roots[matches] != roots[matches + gap]]):
            lower_roots, higher_roots = np.sort(
                [roots[matches], roots[matches + gap]], axis=0
            )
            roots[higher_roots] = lower_roots
            while (roots != roots[roots]).any():
                roots = roots[roots]


def _find_roots_by_shingles(
    similarity: SimilarityConfig, texts: pa.Array, offsets: np.ndarray
) -> np.ndarray:
    roots = np.arange(len(texts))
    for start, end in zip(offsets, offsets[1:]):
        shared_counts, sizes = _count_shared_shingles(
            texts[start:end], similarity.shingle_words
        )
        unvisited = np.arange(end - start)
        while len(unvisited):
            root = unvisited[0]
            frontier = [unvisited[0]]
            unvisited = unvisited[1:]
            while frontier and len(unvisited):
                row = frontier.pop()
                overlap = shared_counts[row, unvisited]
                is_similar = (
                    overlap / (sizes[row] + sizes[unvisited] - overlap)
                    >= similarity.threshold
                )
                roots[start + unvisited[is_similar]] = start + root
                frontier.extend(unvisited[is_similar])
                unvisited = unvisited[~is_similar]
    return roots


def _hash_shingle_occurrences(
    texts: pa.Array, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and hash of each numbered shingle occurrence, reducing weighted Jaccard to set Jaccard."""
    rows, shingles, counts = count_shingles(texts, n_words)
    return np.repeat(rows, counts), combine_hashes(
        np.repeat(shingles, counts), concat_ranges(0, counts)
    )


def _count_shared_shingles(
    texts: pa.Array, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shared shingle count of each pair of texts and the shingle count of each text, including repeats.

    Each occurrence is a column of a binary incidence matrix, which is multiplied by its transpose in chunks.
    """
    rows, occurrences = _hash_shingle_occurrences(texts, n_words)
    sizes = np.bincount(rows)
    order = np.argsort(occurrences)
    doc_freqs = np.diff(run_offsets(occurrences[order]))
    rows = rows[order][np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    columns = np.repeat(np.arange(len(doc_freqs)), doc_freqs)

    shared_counts = np.zeros((len(texts), len(texts)), np.int32)
    chunk_width = _CELLS_PER_BATCH // len(texts)
    for first_col in range(0, len(doc_freqs), chunk_width):
        entries = slice(*np.searchsorted(columns, [first_col, first_col + chunk_width]))
        chunk = np.zeros(
            (len(texts), min(chunk_width, len(doc_freqs) - first_col)), np.float32
        )
        chunk[rows[entries], columns[entries] - first_col] = 1
        shared_counts += (chunk @ chunk.T).astype(np.int32)
    return shared_counts, sizes
