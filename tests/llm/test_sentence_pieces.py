import math
import os
import struct
from itertools import cycle, islice
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from signalmill.llm import queries
from signalmill.llm.sentence_pieces import SentencePieceCodec, SentencePieceModel
from signalmill.llm.viterbi import StreamingViterbi, unigram_weight
from tests.compare import assert_rows_equal, collect_column
from tests.llm.corpus import EDGE_CASE_DOCS

MODEL_FILE = "piece_bpe_32k.model"
FRAGMENTS = [
    *" \n\r\t=-.é漢\U0001f9ea\u2581a1",
    "   ",
    "====",
    "the",
    "ing",
    "tion",
    "aaa",
    "<s>",
    "<0x41>",
]

# Synthetic unigram vocabulary whose scores sum without floating-point rounding error.
SCORES = {
    " ": -3.0,
    "a": -2.0,
    "b": -2.5,
    "ab": -3.25,
    "ba": -4.5,
    "aba": -5.0,
    " a": -4.0,
    "bbbb": -6.0,
}


@pytest.fixture(scope="module")
def serialized() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], MODEL_FILE).read_bytes()


@pytest.fixture(scope="module")
def library(serialized):
    return SentencePieceProcessor(model_proto=serialized)


@pytest.fixture(scope="module")
def codec(spark):
    return SentencePieceCodec(spark, queries.tokenizer_file(MODEL_FILE))


def build_unigram_model() -> bytes:
    """Serialize ``SCORES`` as a SentencePiece model protobuf with each piece's text, score and type."""
    entries = [
        ("<unk>", 0.0, 2),
        *((piece.replace(" ", "\u2581"), score, 1) for piece, score in SCORES.items()),
    ]
    pieces = [
        bytes([10, len(piece.encode())])
        + piece.encode()
        + struct.pack("<BfBB", 21, score, 24, piece_type)
        for piece, score, piece_type in entries
    ]
    return b"".join(bytes([10, len(piece)]) + piece for piece in pieces)


def best_segmentation_score(text: str) -> float:
    totals = (
        score + best_segmentation_score(text[len(piece) :])
        for piece, score in SCORES.items()
        if text.startswith(piece)
    )
    return max(totals, default=-math.inf) if text else 0.0


@given(st.text("ab ", max_size=16))
@settings(max_examples=200, deadline=None, database=None)
def test_streaming_viterbi_finds_optimal_segmentation(text):
    pieces = list(StreamingViterbi(SCORES, unigram_weight(SCORES)).segment(text))
    assert "".join(pieces) == text
    assert sum(SCORES[piece] for piece in pieces) == best_segmentation_score(text)


def test_unigram_encoding_matches_sentencepiece():
    reference_model = SentencePieceProcessor(model_proto=build_unigram_model())
    model = SentencePieceModel(build_unigram_model())
    texts = ["ababab  abba", "b" * 23 + "aba" * 9, "a?b", ""]
    assert model.encode(pa.array(texts)).to_pylist() == reference_model.encode(texts)


def test_bpe_encoding_matches_sentencepiece_and_round_trips(serialized, library):
    model = SentencePieceModel(serialized)

    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)
            | st.text(max_size=12),
            max_size=3,
        )
    )
    @settings(max_examples=400, deadline=None, database=None)
    def check_encode_decode(texts):
        ids = model.encode(pa.array(texts, pa.string()))
        assert ids.to_pylist() == [library.encode(text) for text in texts]
        assert model.decode(ids).to_pylist() == [
            text.replace("\u2581", " ") for text in texts
        ]

    check_encode_decode()
    repetitive_texts = ["thereinthe" * 500, " " * 999, "=" * 1001, "a" * 777]
    assert model.encode(pa.array(repetitive_texts)).to_pylist() == library.encode(
        repetitive_texts
    )


def test_viterbi_lookahead_is_bounded_on_infinite_stream(serialized):
    viterbi, chars_read, chars_emitted = SentencePieceModel(serialized).viterbi, 0, 0

    def stream_characters():
        nonlocal chars_read
        for chars_read, character in enumerate(cycle("internationalisation"), 1):
            yield character

    for piece in islice(viterbi.segment(stream_characters()), 3000):
        assert chars_read - chars_emitted <= 4 * viterbi.window
        chars_emitted += len(piece)


def test_edge_case_documents_round_trip(odd_docs, no_docs, codec, library):
    ids = codec.encode(F.col("text"))
    expected = [
        (doc_id, library.encode(text or ""), text or "")
        for doc_id, text in EDGE_CASE_DOCS
    ]
    assert_rows_equal(odd_docs.select("doc_id", ids, codec.decode(ids)), expected)
    assert no_docs.select(codec.decode(ids)).collect() == []


def test_decode_handles_null_control_and_invalid_ids(spark, codec, library):
    word_id = library.piece_to_id("\u2581word")
    lead_byte_id = library.piece_to_id("<0xC3>")
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([1, word_id, 2],), ([word_id, lead_byte_id],)],
        "ids array<int>",
    )
    assert collect_column(ids_df, codec.decode(F.col("ids"))) == [
        "",
        "",
        "word",
        "word\ufffd",
    ]
    unknown_ids_df = spark.createDataFrame(
        [([word_id, None],), ([word_id, -1],), ([word_id, 2**40],)], "ids array<bigint>"
    )
    assert (
        collect_column(unknown_ids_df, codec.decode(F.col("ids")))
        == [library.decode([word_id, 0])] * 3
    )


def test_query_matches_sentencepiece(spark, learning_dir, given_docs, library):
    encoded = {doc_id: library.encode(text) for doc_id, text in given_docs.items()}
    expected = [(doc_id, len(ids), ids, True) for doc_id, ids in encoded.items()]
    assert_rows_equal(queries.sentence_piece_ids(spark, learning_dir), expected)
