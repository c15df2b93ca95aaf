"""Co-occurrence counts for pairs of items in the same basket."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalmill.functions.batches import unnest

# Caps the matrix size. Counts up to this limit are also exact in float32.
_MATRIX_CELLS = 4_000_000


def pair_counts(baskets_df: DataFrame, by: str) -> DataFrame:
    """Return (by, item, other_item, basket_count) for baskets whose ``items`` are distinct bigint IDs.

    A basket of n items is never exploded into its n * n pairs. Each task multiplies the incidence
    matrix of a batch of baskets by its transpose and emits only the aggregated counts.
    """

    def count_partition_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group_key in pc.unique(batch[by]):
                group_baskets = batch["items"].filter(
                    pc.is_in(batch[by], pa.repeat(group_key, 1))
                )
                for pairs in _count_cooccurrences(group_baskets):
                    yield pa.record_batch(
                        {by: pa.repeat(group_key, len(pairs["item"])), **pairs}
                    )

    schema = f"{by} {dict(baskets_df.dtypes)[by]}, item bigint, other_item bigint, basket_count bigint"
    partial_counts_df = (
        baskets_df.select(by, "items")
        .sortWithinPartitions(by)
        .mapInArrow(count_partition_pairs, schema)
    )
    return partial_counts_df.groupBy(by, "item", "other_item").agg(
        F.sum("basket_count").alias("basket_count")
    )


def _count_cooccurrences(baskets: pa.Array) -> Iterator[dict[str, np.ndarray]]:
    basket_indices, flat_items = unnest(baskets)
    items, item_indices = np.unique(flat_items.to_numpy(), return_inverse=True)
    if len(items) * len(baskets) > _MATRIX_CELLS and len(baskets) > 1:
        yield from _count_cooccurrences(baskets[: len(baskets) // 2])
        yield from _count_cooccurrences(baskets[len(baskets) // 2 :])
        return
    incidence = np.zeros((len(items), len(baskets)), np.float32)
    incidence[item_indices, basket_indices] = 1
    chunk_size = _MATRIX_CELLS // (len(items) + 1) + 1
    for start in range(0, len(items), chunk_size):
        counts = incidence[start : start + chunk_size] @ incidence.T
        np.fill_diagonal(counts[:, start:], 0)
        rows, columns = np.nonzero(counts)
        yield {
            "item": items[start + rows],
            "other_item": items[columns],
            "basket_count": counts[rows, columns].astype(np.int64),
        }
