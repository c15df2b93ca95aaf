"""Exact top-k maximum inner product search, using dual-tree search over cover trees.

Queries and data are partitioned into blocks of bounded size, and each block is indexed once. Each pair of a
query tree and a data tree is searched independently for k hits per query, and Spark merges the results.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalmill.functions.batches import unnest
from signalmill.llm.cover_tree import CoverTree, DualTreeSearch
from signalmill.operators.execution import materialize
from signalmill.operators.ordering import top_k


def quantize(vector: Column, scale: float = 256.0) -> Column:
    """Quantize each component x to floor(scale * x). Return null if any component is null or non-finite."""
    doubles = vector.cast("array<double>")
    all_finite = F.forall(
        doubles, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return F.when(all_finite, F.transform(doubles, lambda x: F.floor(x * scale)))


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    skip_own_id: bool = False,
    block_size: int = 8192,
) -> DataFrame:
    """Return up to ``k`` highest-scoring matches per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. Ties go to the smaller
    ``vec_id``. ``skip_own_id`` excludes matches with the same id as the query. Rows with a null id, vector or
    component are dropped, and rows are deduplicated by id, keeping the smallest vector. Shorter or empty
    vectors are zero-padded. Scores that overflow are clamped to the 64-bit range.
    If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    query_trees, query_block_ids = _build_block_index(queries, block_size)
    data_trees, data_block_ids = _build_block_index(data, block_size)
    group_keys = ["query_block", "data_block"]
    left_df = query_trees.select("block", F.explode(data_block_ids), "tree").toDF(
        *group_keys, "tree"
    )
    right_df = data_trees.select(F.explode(query_block_ids), "block", "tree").toDF(
        *group_keys, "tree"
    )

    def search_block_pair(query_table: pa.Table, data_table: pa.Table) -> pa.Table:
        trees = (
            CoverTree.from_bytes(table["tree"][0].as_py())
            for table in (query_table, data_table)
        )
        return pa.table(
            list(DualTreeSearch(*trees, k, skip_own_id).run()),
            ["query_id", "vec_id", "score"],
        )

    block_pairs = left_df.groupBy(group_keys).cogroup(right_df.groupBy(group_keys))
    hits_df = block_pairs.applyInArrow(
        search_block_pair, "query_id bigint, vec_id bigint, score bigint"
    )
    ranked_df = top_k(hits_df, ["query_id"], [F.desc("score"), "vec_id"], k)
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def _build_block_index(vectors: DataFrame, block_size: int) -> tuple[DataFrame, Column]:
    """Return a DataFrame with one cover tree per block, and an array column of all block ids.

    Rows are hash-partitioned by id, so duplicates of a frequent vector are spread across blocks.
    """
    typed_df = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    valid_df = typed_df.dropna().filter(F.forall("vector", F.isnotnull))
    deduplicated_df = materialize(
        valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    )
    num_blocks = max(1, math.ceil(deduplicated_df.count() / block_size))
    blocks = deduplicated_df.withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks))
    ).groupBy("block")
    trees = materialize(
        blocks.applyInArrow(_build_block_tree, "block bigint, tree binary")
    )
    return trees, trees.agg(F.collect_list("block")).scalar()


def _build_block_tree(block: pa.Table) -> pa.Table:
    row_indices, components = unnest(block["vector"].combine_chunks())
    lengths = np.bincount(row_indices, minlength=len(block))
    points = np.zeros((len(block), lengths.max()), np.int64)
    points[np.arange(lengths.max()) < lengths[:, None]] = components.to_numpy()
    tree = CoverTree.build(block["vec_id"].to_numpy(), points)
    return pa.table({"block": block["block"][:1], "tree": [tree.to_bytes()]})
