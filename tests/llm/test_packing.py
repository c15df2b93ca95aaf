import zlib
from collections import defaultdict

import numpy as np
import pytest

from signalmill.llm import queries
from signalmill.llm.packing import pack_documents
from signalmill.llm.tokenizing import broadcast_tokenizer
from tests.compare import assert_rows_equal, get_executed_plan
from tests.llm.corpus import EDGE_CASE_DOCS

TOKENIZER_FILE = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def tokenizer(spark):
    return broadcast_tokenizer(spark, queries.tokenizer_file(TOKENIZER_FILE), end_id=1)


def reference_pieces(docs, encode, max_length):
    for doc_id, text in docs:
        ids, start = [*encode(text), 1], 0
        while start < len(ids):
            length = min(max_length, 2 ** ((len(ids) - start).bit_length() - 1))
            yield doc_id, start, length, len(ids), np.array(
                ids[start : start + length], "<u4"
            ).tobytes()
            start += length


def test_edge_case_documents_are_split_into_power_of_two_sequences(
    odd_docs, tokenizer, library_ids, as_if_large
):
    packed_df = pack_documents(odd_docs, tokenizer, max_length=64, batch_tokens=256)
    expected = reference_pieces(EDGE_CASE_DOCS, library_ids(TOKENIZER_FILE), 64)
    assert_rows_equal(
        packed_df.select("doc_id", "start", "length", "doc_tokens", "ids"), expected
    )
    assert "SortMergeJoin" not in get_executed_plan(packed_df)

    rows = sorted(packed_df.drop("ids").collect())
    assert [row.sequence_id for row in rows] == list(range(len(rows)))
    assert [row.length for row in rows] == sorted(
        (row.length for row in rows), reverse=True
    )
    batches = defaultdict(list)
    for row in rows:
        batches[row.batch_id].append(row.length)
    assert list(batches) == list(range(len(batches)))
    last_batch_per_bucket = {
        lengths[0]: batch_id for batch_id, lengths in batches.items()
    }.values()
    for batch_id, lengths in batches.items():
        assert len(set(lengths)) == 1
        assert sum(lengths) == 256 or (
            batch_id in last_batch_per_bucket and sum(lengths) < 256
        )


def test_empty_input_returns_no_sequences(no_docs, tokenizer):
    assert pack_documents(no_docs, tokenizer).collect() == []


def test_max_length_must_be_power_of_two(no_docs, tokenizer):
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(no_docs, tokenizer, max_length=1000, batch_tokens=4000)


def test_query_returns_all_pieces_with_checksums(
    spark, learning_dir, given_docs, library_ids
):
    pieces = reference_pieces(given_docs.items(), library_ids(TOKENIZER_FILE), 2048)
    actual = queries.packed_pieces(spark, learning_dir)
    expected = [(*piece[:4], zlib.crc32(piece[4]), 0) for piece in pieces]
    assert_rows_equal(
        actual.select("doc_id", "start", "length", "doc_tokens", "ids_crc32", "offset"),
        expected,
    )
