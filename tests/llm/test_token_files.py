import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from signalmill.llm import queries
from signalmill.llm.elias_fano import EliasFano
from signalmill.llm.token_files import TokenFile, read_token_files, write_token_files
from signalmill.llm.tokenizing import broadcast_tokenizer
from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_DOCS

TOKENIZER_FILE = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def tokenizer(spark):
    return broadcast_tokenizer(spark, queries.tokenizer_file(TOKENIZER_FILE), end_id=2)


def round_trip_values(values) -> list[int]:
    restored = EliasFano.from_bytes(
        EliasFano.encode(np.array(values, np.uint64)).to_bytes()
    )
    return restored.select(np.arange(len(values))[::-1])[::-1].tolist()


@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 50), max_size=40).map(sorted)
)
@settings(max_examples=300, deadline=None, database=None)
def test_elias_fano_round_trips_sorted_values(values):
    assert round_trip_values(values) == values


def test_elias_fano_overhead_is_about_two_bits_per_value():
    gaps = np.random.default_rng(1).integers(0, 2048, 50_000)
    gaps[20_000] = 1_000_000
    values = np.cumsum(gaps)
    assert round_trip_values(values) == values.tolist()
    assert (
        8 * len(EliasFano.encode(values).to_bytes()) / len(values)
        < np.log2(gaps.mean()) + 2.2
    )


def test_elias_fano_rejects_descending_values_and_out_of_range_indices():
    with pytest.raises(ValueError, match="decrease"):
        EliasFano.encode(np.array([2, 1]))
    with pytest.raises(IndexError):
        EliasFano.encode(np.array([1, 2])).select([2])


def test_token_file_supports_ids_over_16_bits_and_detects_corruption():
    content = TokenFile.encode(
        pa.array([3, 8]), np.array([1, 70_000, 2], np.uint32), np.array([1, 2])
    )
    assert [ids.tolist() for ids in TokenFile(content)] == [[1], [70_000, 2]]
    # Deliberately corrupt the file by truncating it or prepending a byte.
    for corrupted in (content[:-1], b"x" + content):
        with pytest.raises(ValueError, match="token file"):
            TokenFile(corrupted)


def test_edge_case_documents_round_trip_in_doc_id_order(
    odd_docs, tokenizer, library_ids, tmp_path, as_if_large
):
    path = str(tmp_path / "token files")
    encode = library_ids(TOKENIZER_FILE)
    manifest = sorted(
        write_token_files(odd_docs, path, tokenizer, file_tokens=10).collect()
    )
    rows = sorted(
        read_token_files(odd_docs.sparkSession, path).collect(),
        key=lambda row: row.start,
    )
    token_sequences = [np.frombuffer(row.ids, "<u4").tolist() for row in rows]
    expected = [(doc_id, [*encode(text), 2]) for doc_id, text in EDGE_CASE_DOCS]
    assert_rows_equal(zip((row.doc_id for row in rows), token_sequences), expected)
    assert [row.doc_id for row in rows] == [
        *sorted(doc_id for doc_id, _ in EDGE_CASE_DOCS if doc_id is not None),
        None,
    ]
    assert [row.start for row in rows] == [
        0,
        *accumulate(map(len, token_sequences[:-1])),
    ]

    paths = [
        next(
            (tmp_path / "token files" / "shards" / f"shard={row.shard}").glob("part-*")
        )
        for row in manifest
    ]
    files = [TokenFile(np.memmap(path, mode="r")) for path in paths]
    assert len(files) > 4
    assert [ids.tolist() for file in files for ids in file] == token_sequences
    assert [row.n_tokens for row in manifest] == [len(file.ids) for file in files]


def test_empty_input_round_trips(spark, no_docs, tokenizer, tmp_path):
    assert write_token_files(no_docs, str(tmp_path), tokenizer).collect() == []
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_read_fails_without_manifest(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="manifest"):
        read_token_files(spark, str(tmp_path))


def test_query_reads_back_all_documents(spark, learning_dir, given_docs, library_ids):
    encode = library_ids(TOKENIZER_FILE)
    expected = []
    start = 0
    for doc_id, text in sorted(given_docs.items()):
        ids = np.array([*encode(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_rows_equal(queries.token_file_contents(spark, learning_dir), expected)
