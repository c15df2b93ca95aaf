"""Near-duplicate detection: match each document to the earliest similar document.

Weighted MinHash (Moulton and Jiang, "Maximally Consistent Sampling", 2018) hashes similar documents into
shared LSH buckets, and buckets with the same minimum id form one candidate group. Each group is split into
blocks. A task compares a tile (a block of queries and a block of candidates) by matrix multiplication, so
candidate pairs are never materialized as rows. Queries are compared with the earliest blocks first, in
rounds of increasing size, and are pruned once no later block could contain an earlier match. A group of
exact duplicates finishes in the first round, regardless of its size.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalmill.functions.batches import (
    from_matrix,
    in_slices,
    sparse_entries,
    align_batches_to_groups,
)
from signalmill.operators.execution import add_optimizer_barrier, materialize
from signalmill.operators.joins import broadcast_if_small, lookup_join
from signalmill.operators.ordering import with_row_number
from signalmill.operators.sampling import SEED

# Target false negative rate: the probability that a pair exactly at the threshold shares no bucket.
MISS_RATE = 0.01
BLOCK_SIZE = 512

_ROUND_GROWTH_FACTOR = 8
_TERMS_PER_PRODUCT = 2048
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_TILE_KEYS = ["leader", "seeker_block", "partner_block"]


def build_bucket_index(
    documents: DataFrame, shape: tuple[int, int], seed: int = SEED
) -> DataFrame:
    """Build an LSH index with the ``id``, ``vector`` and ``buckets`` of each document that has terms.

    ``documents`` must have a unique bigint ``id`` and ``features``, a non-negative, L2-normalized sparse vector.
    Documents are indexed independently, so an index can be appended to with the same ``band_shape`` and seed.
    """
    vectors = add_optimizer_barrier(
        documents.select("id", F.unwrap_udt("features").alias("vector"))
    )
    return vectors.filter(F.size("vector.indices") > 0).withColumn(
        "buckets", _bucket_keys("vector", *shape, seed)
    )


def find_earliest_matches(
    index: DataFrame,
    threshold: float,
    after_id: int | None = None,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return (id, match, similarity) for documents with cosine similarity >= threshold to one with a smaller id.

    ``index`` is the materialized output of ``build_bucket_index``. False negatives are possible but rare, and
    reported similarities are always exact. If ``after_id`` is set, only documents with a larger id are
    queried, and only their buckets are grouped.
    """
    vectors = index.select("id", "vector")
    entries = index.select("id", F.explode("buckets").alias("bucket"))
    is_query = F.lit(True)
    if after_id is not None:
        is_query = F.col("id") > after_id
        query_buckets = materialize(
            entries.filter(is_query).select("bucket").distinct()
        )
        entries = entries.join(broadcast_if_small(query_buckets), "bucket", "left_semi")
    members = _build_candidate_groups(entries, is_query)
    matches = None
    pending = members.filter(is_query).withColumn("seat", F.col("position"))
    blocks = range(1)
    while True:
        new_matches = _compared(
            _build_tiles(pending, members, blocks, block_size), vectors, threshold
        )
        matches = materialize(
            _keep_earliest_match(
                new_matches if matches is None else matches.union(new_matches)
            )
        )
        next_candidates = members.filter(
            F.col("position") == blocks.stop * block_size + 1
        )
        if next_candidates.isEmpty():
            return matches
        pending = with_row_number(
            _filter_pending_members(pending, next_candidates, matches),
            ["id"],
            ["leader"],
            "seat",
        )
        if pending.isEmpty():
            return matches
        blocks = range(blocks.stop, blocks.stop * _ROUND_GROWTH_FACTOR)


def band_shape(document_count: int, threshold: float) -> tuple[int, int]:
    """Return the LSH banding parameters: (terms per bucket key, keys per document).

    Larger corpora use longer keys to keep random collisions rare.
    """
    if not 0.5 <= threshold <= 1:
        raise ValueError(f"The threshold must lie between 0.5 and 1, not {threshold}")
    terms_per_key = min(max(math.ceil(math.log(document_count + 1, 20)), 4), 8)
    collision_probability = min(threshold**3, 0.9)
    return terms_per_key, math.ceil(
        math.log(MISS_RATE) / math.log(1 - collision_probability**terms_per_key)
    )


def _build_candidate_groups(entries: DataFrame, seeks: Column) -> DataFrame:
    """Return (leader, id, position by id) for documents that share a bucket. The leader is the minimum id."""
    max_query_id = F.max(F.when(seeks, F.col("id")))
    buckets = entries.groupBy("bucket").agg(
        F.min("id").alias("leader"), max_query_id.alias("last")
    )
    candidates = lookup_join(
        entries, buckets.filter(F.col("last") > F.col("leader")), ["bucket"], "inner"
    )
    return with_row_number(
        candidates.select("leader", "id").distinct(), ["id"], ["leader"]
    )


def _build_tiles(
    pending: DataFrame, members: DataFrame, blocks: range, block_size: int
) -> DataFrame:
    """Assign ids to tiles, each pairing a block of pending queries (by ``seat``) with one of the group's ``blocks``."""

    def block_index(position_column: str) -> Column:
        return F.floor((F.col(position_column) - 1) / block_size)

    block_ids = F.sequence(
        F.lit(blocks.start), F.least(block_index("position"), F.lit(blocks.stop - 1))
    )
    queries = pending.select(
        "*",
        block_index("seat").alias("seeker_block"),
        F.explode(block_ids).alias("partner_block"),
    )
    block_offset = F.col("partner_block") * block_size
    positions = F.sequence(
        block_offset + 1, F.least(block_offset + block_size, "last_position")
    )
    tiles = queries.groupBy(_TILE_KEYS).agg(F.max("position").alias("last_position"))
    candidates = tiles.withColumn("position", F.explode(positions)).join(
        members, ["leader", "position"]
    )
    return queries.select(*_TILE_KEYS, "id", F.lit(True).alias("seeks")).union(
        candidates.select(*_TILE_KEYS, "id", F.lit(False))
    )


def _compared(tiles: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """Find the matches in each tile. Most tiles are small, so they are sorted and sent to Python in batches."""

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, bounds in align_batches_to_groups(batches, _TILE_KEYS):
            yield _find_tile_matches(batch, bounds, threshold)

    sorted_tiles = (
        tiles.join(vectors, "id")
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "seeks", "id")
    )
    return sorted_tiles.mapInArrow(
        match_batches, "id bigint, match bigint, similarity double"
    )


def _find_tile_matches(
    rows: pa.RecordBatch, bounds: list[int], threshold: float
) -> pa.RecordBatch:
    """Return each query's earliest match in its tile. A tile must list its candidates by id, then its queries."""
    ids = rows["id"].to_numpy()
    is_query = rows["seeks"].to_numpy(zero_copy_only=False)
    row_indices, terms, weights = sparse_entries(rows["vector"])
    offsets = np.searchsorted(row_indices, np.arange(len(rows) + 1))
    match_index = np.full(len(rows), -1)
    similarity = np.zeros(len(rows))
    for start, end in pairwise(bounds):
        entries = slice(offsets[start], offsets[end])
        split = end - is_query[start:end].sum()
        shape = end - split, split - start
        similarities = _compute_similarity_matrix(
            row_indices[entries] - start, terms[entries], weights[entries], *shape
        )
        is_match = (similarities >= threshold - 1e-12) & (
            ids[start:split] < ids[split:end, None]
        )
        matched = np.flatnonzero(is_match.any(axis=1))
        earliest = is_match[matched].argmax(axis=1)
        match_index[split + matched], similarity[split + matched] = (
            start + earliest,
            similarities[matched, earliest],
        )
    has_match = match_index >= 0
    return pa.record_batch(
        {
            "id": ids[has_match],
            "match": ids[match_index[has_match]],
            "similarity": similarity[has_match],
        }
    )


def _compute_similarity_matrix(
    row_indices: np.ndarray,
    terms: np.ndarray,
    weights: np.ndarray,
    query_count: int,
    candidate_count: int,
) -> np.ndarray:
    """Compute a tile's query-by-candidate similarity matrix, densifying terms in chunks to bound memory."""
    unique_terms, column_indices = np.unique(terms, return_inverse=True)
    similarities = np.zeros((query_count, candidate_count))
    for chunk_start in range(0, len(unique_terms), _TERMS_PER_PRODUCT):
        in_chunk = (chunk_start <= column_indices) & (
            column_indices < chunk_start + _TERMS_PER_PRODUCT
        )
        matrix = np.zeros(
            (
                candidate_count + query_count,
                min(len(unique_terms) - chunk_start, _TERMS_PER_PRODUCT),
            )
        )
        matrix[row_indices[in_chunk], column_indices[in_chunk] - chunk_start] = weights[
            in_chunk
        ]
        similarities += matrix[candidate_count:] @ matrix[:candidate_count].T
    return similarities


def _keep_earliest_match(matches: DataFrame) -> DataFrame:
    return matches.groupBy("id").agg(
        F.min("match").alias("match"),
        F.min_by("similarity", "match").alias("similarity"),
    )


def _filter_pending_members(
    pending: DataFrame, next_candidates: DataFrame, matches: DataFrame
) -> DataFrame:
    """Keep the members that could still have an earlier match.

    ``next_candidates`` holds each group's first candidate that has not been compared yet.
    """
    joined = pending.join(
        next_candidates.select("leader", F.col("id").alias("next_id")), "leader"
    ).join(matches, "id", "left")
    return joined.filter(F.coalesce("match", "id") > F.col("next_id")).select(
        "leader", "id", "position"
    )


def _bucket_keys(vector: str, terms_per_key: int, keys: int, seed: int) -> Column:
    """Compute weighted MinHash bucket keys.

    Each key hashes ``terms_per_key`` terms sampled by squared weight. All documents use the same random draws.
    """

    def hash_vectors(vectors: pa.Array) -> pa.Array:
        rows, indices, weights = sparse_entries(vectors)
        terms = indices.astype(np.int64)
        scales = (weights**-2).astype(np.float32)
        offsets = np.searchsorted(rows, np.arange(len(vectors)))
        term_count = vectors.field("size")[0].as_py()
        rng = np.random.default_rng(seed)
        buckets = (
            np.repeat(
                np.arange(1, keys + 1, dtype=np.uint64)[:, None], len(vectors), axis=1
            )
            * _HASH_MULTIPLIER
        )
        for key in np.repeat(np.arange(keys), terms_per_key):
            samples = rng.standard_exponential(term_count, np.float32)[terms] * scales
            # Positive floats sort like their bit patterns, so one reduction finds the minimum and its term.
            min_hashes = np.minimum.reduceat(
                samples.view(np.int32).astype(np.int64) << 32 | terms, offsets
            )
            buckets[key] = (
                buckets[key] ^ min_hashes.astype(np.uint32)
            ) * _HASH_MULTIPLIER
        return from_matrix(buckets.view(np.int64).T)

    return F.arrow_udf(in_slices(hash_vectors), "array<bigint>")(vector)
