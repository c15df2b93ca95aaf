import random
from collections import Counter
from itertools import permutations

from signalmill.operators import cooccurrence
from signalmill.operators.hierarchy import resolve_ancestors
from tests.compare import assert_rows_equal


def test_resolve_ancestors_handles_deep_chains_and_cycles(spark):
    parents = {node_id: node_id - 1 for node_id in range(130)} | {
        200: 201,
        201: 202,
        202: 200,
        203: 200,
        300: 300,
    }
    df = spark.createDataFrame(
        [(n, str(n), p) for n, p in parents.items()],
        ["node_id", "node_name", "parent_id"],
    )
    actual = {row.node_id: row for row in resolve_ancestors(df).collect()}
    for node_id in range(130):
        assert actual[node_id][1:] == (
            list(range(node_id)),
            [str(ancestor) for ancestor in range(node_id)],
            False,
        )
    cyclic = {
        node_id: sorted(row.ancestor_ids)
        for node_id, row in actual.items()
        if row.in_cycle
    }
    assert cyclic == dict.fromkeys(range(200, 204), [200, 201, 202]) | {300: [300]}


def test_pair_counts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(cooccurrence, "_MATRIX_CELLS", 200)
    rng = random.Random(4)
    baskets = [
        (rng.choice(["a", "b", None]), rng.sample(range(30), rng.choice([0, 1, 3, 30])))
        for _ in range(300)
    ]
    expected = Counter(
        (group, *pair) for group, items in baskets for pair in permutations(items, 2)
    )
    counts_df = cooccurrence.pair_counts(
        spark.createDataFrame(baskets, "shop string, items array<bigint>"), "shop"
    )
    assert_rows_equal(counts_df, [(*key, count) for key, count in expected.items()])
