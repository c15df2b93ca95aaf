from itertools import groupby, pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from signalmill.functions.batches import align_batches_to_groups

KEY_SCHEMA = pa.schema({"outer": pa.int64(), "inner": pa.int64()})


@given(
    st.lists(st.tuples(st.integers(-2, 2), st.integers(0, 1))).map(sorted),
    st.lists(st.integers(0, 20)).map(sorted),
)
@settings(max_examples=300, deadline=None, database=None)
def test_preserves_groups_across_arbitrary_batch_boundaries(keys, split_points):
    records = [dict(zip(KEY_SCHEMA.names, key)) for key in keys]
    batches = [
        pa.RecordBatch.from_pylist(records[start:end], KEY_SCHEMA)
        for start, end in pairwise([0, *split_points, None])
    ]
    aligned_batches = align_batches_to_groups(batches, KEY_SCHEMA.names)
    groups = [
        batch[start:end].to_pylist()
        for batch, bounds in aligned_batches
        for start, end in pairwise(bounds)
    ]
    assert groups == [list(group) for _, group in groupby(records)]
