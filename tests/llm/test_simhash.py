import random
import re
from itertools import combinations

import pytest
import xxhash

from signalmill.llm import queries
from signalmill.llm.components import EDGE_SCHEMA, connected_components
from signalmill.llm.simhash import (
    link_similar_fingerprints,
    group_near_duplicates,
    build_blocking_masks,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_DOCS, create_documents_df


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(fingerprints, radius: int) -> dict[int, set[int]]:
    groups = {value: {value} for value in fingerprints}
    for left, right in combinations(groups, 2):
        if (left ^ right).bit_count() <= radius and groups[left] is not groups[right]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def reference_result(docs) -> list[tuple]:
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in docs]
    groups = reference_groups([value for _, value in doc_fingerprints], 4)
    docs_with_ids = [
        (doc_id, value) for doc_id, value in doc_fingerprints if doc_id is not None
    ]
    return [
        (
            doc_id,
            value,
            min(
                (
                    other_id
                    for other_id, other_value in docs_with_ids
                    if other_value in groups[value]
                ),
                default=None,
            ),
        )
        for doc_id, value in doc_fingerprints
    ]


def flip_random_bits(
    value: int, num_bits: int, rng: random.Random, among: int = 64
) -> int:
    return value ^ sum(1 << bit for bit in rng.sample(range(64 - among, 64), num_bits))


@pytest.mark.parametrize("count", [10, 10**5, 10**8, 10**11])
@pytest.mark.parametrize("radius", [0, 4, 7])
def test_fingerprints_within_radius_share_blocking_key(count, radius):
    masks = build_blocking_masks(count, radius, 4096)
    rng = random.Random(1)
    for differing_bits in (flip_random_bits(0, radius, rng) for _ in range(2000)):
        assert any(differing_bits & mask == 0 for mask in masks)
    assert count >> masks[0].bit_count() < 200_000


@pytest.mark.parametrize("section_size", [40, 10**6], ids=["sections", "one section"])
def test_tiled_linking_matches_brute_force_components(spark, as_if_large, section_size):
    rng = random.Random(2)
    seeds = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(300))]
    dense_cluster = [
        flip_random_bits(seeds[2], rng.randint(1, 9), rng, among=24) for _ in range(400)
    ]
    fingerprints = {
        *seeds,
        *dense_cluster,
        *(flip_random_bits(seed, rng.randint(3, 6), rng) for seed in seeds * 2),
    }
    fingerprints_df = spark.createDataFrame(
        [(signed(value),) for value in fingerprints], "fingerprint bigint"
    )
    roots = connected_components(
        link_similar_fingerprints(
            fingerprints_df, 4, tile_size=16, section_size=section_size
        )
    )
    expected = {
        signed(value): min(map(signed, group))
        for value, group in reference_groups(fingerprints, 4).items()
    }
    assert_rows_equal(
        roots, [(node, root) for node, root in expected.items() if node != root]
    )


def test_connected_components_merges_path_and_star_graphs_across_tasks(spark):
    path = random.Random(3).sample(range(100), 100)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [
        (node, 500) for node in range(501, 600)
    ]
    roots = connected_components(
        spark.createDataFrame(edges * 2, EDGE_SCHEMA), links_per_task=70
    )
    assert_rows_equal(
        roots,
        [(node, 0) for node in range(1, 100)]
        + [(node, 500) for node in range(501, 600)],
    )


def test_edge_case_document_groups_match_brute_force(spark, no_docs):
    docs = [
        *EDGE_CASE_DOCS,
        (30, LONG_TEXT.upper() + " and more"),
        (None, "TOLD\ntwice"),
        (31, "ärger im café"),
    ]
    groups = group_near_duplicates(create_documents_df(spark, docs)).collect()
    expected = [
        (doc_id, signed(value), component_id)
        for doc_id, value, component_id in reference_result(docs)
    ]
    assert_rows_equal([row[:3] for row in groups], expected)
    assert {row.doc_id: row.component_id for row in groups}[30] == 5
    assert len({row.key for row in groups if row.is_first}) == 10
    assert group_near_duplicates(no_docs).collect() == []


def test_query_matches_brute_force(spark, learning_dir, given_docs):
    expected = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in reference_result(given_docs.items())
    ]
    assert any(doc_id != component_id for doc_id, _, component_id in expected)
    assert_rows_equal(queries.simhash_groups(spark, learning_dir), expected)
