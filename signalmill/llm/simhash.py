"""Cluster near-duplicate documents by exact, tiled comparison of 64-bit SimHash fingerprints.

A tile holds a bounded number of distinct fingerprints with the same popcount. The popcount difference is a
lower bound on Hamming distance, so tiles are paired only if their popcounts differ by at most the radius.
Each task compares tile pairs using XOR and popcount, and emits only the edges needed to keep its matches
connected.

This alone would be quadratic in corpus size, so large corpora are first blocked into overlapping sections.
Any two fingerprints within the radius share at least one section, and tiles are paired only within a section.
"""

import math
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from signalmill.llm.components import (
    EDGE_SCHEMA,
    EDGES_PER_TASK,
    connected_components,
    edges_to_batch,
    contract_to_stars,
)
from signalmill.llm.texts import document_key, select_id_and_text, map_texts
from signalmill.operators.execution import materialize
from signalmill.operators.joins import broadcast_if_small, hot_key_join

FINGERPRINT_BITS = 64
SEED = 42

# Number of tile rows compared at a time, chosen so that the XOR results fit in the CPU cache.
_STRIPE_SIZE = 64


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute the SimHash of the full text: a bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. Text with fewer than ``shingle_words`` words
    forms a single shingle. Null, empty or blank text has fingerprint 0.
    """

    def compute_fingerprint(text_bytes: bytes) -> int:
        words = text_bytes.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()

    return map_texts(
        text,
        lambda texts: pa.array(
            map(compute_fingerprint, texts.cast(pa.binary()).to_pylist()), pa.int64()
        ),
        "bigint",
    )


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``radius``.

    Returns each row's ``doc_id``, ``fingerprint``, ``component_id`` (the component's smallest ``doc_id``),
    ``key`` (see ``document_key``) and ``is_first``, which flags the smallest key in each component, with null
    ``doc_id`` values sorted last. Duplicate rows are preserved. Null, empty and blank texts form a regular
    component. Empty input produces empty output, and other columns are ignored.
    """
    columns = [
        document_key().alias("key"),
        simhash(F.col("text"), shingle_words).alias("fingerprint"),
    ]
    hashed_docs = materialize(select_id_and_text(docs).select(columns))
    sort_key = F.struct(F.isnull("key.doc_id").alias("nameless"), "key")
    fingerprints = materialize(
        hashed_docs.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    roots = connected_components(
        link_similar_fingerprints(fingerprints, radius)
    ).withColumnRenamed("node", "fingerprint")
    with_roots = fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    members = materialize(with_roots)
    representatives = materialize(
        members.groupBy("root").agg(F.min("first")["key"].alias("first"))
    )
    components = materialize(
        hot_key_join(members.drop("first"), representatives, ["root"], "inner").drop(
            "root"
        )
    )
    return hot_key_join(hashed_docs, components, ["fingerprint"], "inner").select(
        "key.doc_id",
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        "key",
        (F.col("key") == F.col("first")).alias("is_first"),
    )


def link_similar_fingerprints(
    fingerprints: DataFrame,
    radius: int,
    tile_size: int = 1024,
    section_size: int = 4096,
) -> DataFrame:
    """Return (``node``, ``root``) edges that connect similar values in a table of distinct ``fingerprint`` values.

    The edges produce the same connected components as linking all pairs within Hamming distance ``radius``.
    ``tile_size`` and ``section_size`` are target fingerprint counts and do not affect the components.
    """
    if not 0 <= radius <= FINGERPRINT_BITS:
        raise ValueError(f"radius must lie between 0 and {FINGERPRINT_BITS}")
    masks = F.lit(
        np.array(
            build_blocking_masks(fingerprints.count(), radius, section_size), np.uint64
        ).view(np.int64)
    )
    bucketed = fingerprints.select(
        "fingerprint", F.explode(masks).alias("mask")
    ).select(
        "fingerprint",
        F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias(
            "section"
        ),
        F.bit_count("fingerprint").alias("ones"),
    )
    bucket_keys = ["section", "ones"]
    tile_count = F.coalesce("tiles", F.lit(1))
    # Near duplicates concentrate in a few skewed buckets, so split those into as many tiles as needed.
    bucket_sizes = bucketed.groupBy(bucket_keys).agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    skewed_buckets = broadcast_if_small(
        materialize(bucket_sizes.filter(F.col("tiles") > 1))
    )
    tiles = materialize(
        bucketed.join(skewed_buckets, bucket_keys, "left")
        .groupBy(
            *bucket_keys, F.pmod(F.xxhash64("fingerprint"), tile_count).alias("tile")
        )
        .agg(F.collect_list("fingerprint").alias("hosts"))
    )
    # Within a bucket, compare each pair of tiles only once.
    start_tile = F.when(F.col("gap") == 0, F.col("tile")).otherwise(0)
    probe_tiles = (
        tiles.withColumnRenamed("hosts", "guests")
        .withColumn("gap", F.explode(F.sequence(F.lit(0), F.lit(radius))))
        .withColumn("ones", F.col("ones") + F.col("gap"))
        .join(skewed_buckets, bucket_keys, "left")
        .withColumn("tile", F.explode(F.sequence(start_tile, tile_count - 1)))
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_buffer, edge_count = [], 0
        for batch in batches:
            for left_tile, right_tile in zip(batch["guests"], batch["hosts"]):
                for edges in _find_pairs_within_radius(
                    left_tile.values.to_numpy(), right_tile.values.to_numpy(), radius
                ):
                    edge_buffer.append(edges)
                    edge_count += edges.shape[1]
                    if edge_count > EDGES_PER_TASK:
                        yield edges_to_batch(contract_to_stars(np.hstack(edge_buffer)))
                        edge_buffer, edge_count = [], 0
        if edge_buffer:
            yield edges_to_batch(contract_to_stars(np.hstack(edge_buffer)))

    return (
        probe_tiles.join(tiles, [*bucket_keys, "tile"])
        .select("guests", "hosts")
        .mapInArrow(compare_tiles, EDGE_SCHEMA)
    )


def build_blocking_masks(
    fingerprint_count: int, radius: int, section_size: int
) -> list[int]:
    """Build bit masks such that any two fingerprints within ``radius`` are equal under at least one mask.

    The differing bits fall in at most ``radius`` disjoint bit blocks, so one mask per combination of ``radius``
    excluded blocks is sufficient. Selects the layout with the fewest comparisons per fingerprint. For a small
    ``fingerprint_count``, this is the zero mask, which produces a single section.
    """
    target_bits = math.log2(max(fingerprint_count / section_size, 1))
    masks, min_cost = [0], fingerprint_count
    for matching_blocks in range(1, min(4, FINGERPRINT_BITS - radius) + 1):
        block_count = radius + matching_blocks
        block_width = min(
            FINGERPRINT_BITS // block_count, math.ceil(target_bits / matching_blocks)
        )
        cost = math.comb(block_count, matching_blocks) * max(
            fingerprint_count >> block_width * matching_blocks, section_size
        )
        if cost < min_cost:
            block_masks = [
                ((1 << block_width) - 1) << block * block_width
                for block in range(block_count)
            ]
            masks = [
                sum(subset) for subset in combinations(block_masks, matching_blocks)
            ]
            min_cost = cost
    return masks


def _find_pairs_within_radius(
    left: np.ndarray, right: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    for start in range(0, len(left), _STRIPE_SIZE):
        stripe = left[start : start + _STRIPE_SIZE]
        match_indices = np.flatnonzero(
            np.bitwise_count((stripe[:, None] ^ right).view(np.uint64)) <= radius
        )
        if len(match_indices):
            yield np.stack(
                [stripe[match_indices // len(right)], right[match_indices % len(right)]]
            )
