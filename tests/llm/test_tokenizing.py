import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from signalmill.llm.segment_cache import SegmentCache
from signalmill.llm.texts import slice_by_size
from signalmill.llm.tokenizing import DocumentTokenizer

FRAGMENTS = [
    *" \t\r\n\x0b\x1c\x85\u00a0\u2003\u3000'.,=<|>1éΣİ漢\u0301\u0338",
    "s",
    "re",
    "The",
    "  ",
    "<|endoftext|>",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join)
    | st.text(max_size=10),
    max_size=4,
)


def read_tokenizer_definition(name: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text()


def reference_encode(
    tokenizer: Tokenizer, texts: list[str]
) -> tuple[list[int], list[int]]:
    token_sequences = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 9] for text in texts
    ]
    return [token for ids in token_sequences for token in ids], [
        len(ids) for ids in token_sequences
    ]


def encode_texts(
    tokenizer: DocumentTokenizer, texts: list[str]
) -> tuple[list[int], ...]:
    return tuple(
        part.tolist() for part in tokenizer.encode(pa.array(texts, pa.string()))
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("special_as_text", [False, True])
def test_per_word_encoding_matches_full_text_encoding(name, special_as_text):
    reference = Tokenizer.from_str(read_tokenizer_definition(name))
    tokenizer = DocumentTokenizer(read_tokenizer_definition(name), 9, special_as_text)
    reference.encode_special_tokens = special_as_text
    unicode_texts = [
        " ".join(
            f"{character}x{character}{character}"
            for character in map(chr, range(0x600))
        )
    ]
    assert tokenizer.by_words and encode_texts(
        tokenizer, unicode_texts
    ) == reference_encode(reference, unicode_texts)

    @given(TEXTS_STRATEGY)
    @settings(max_examples=400, deadline=None, database=None)
    def check_matches_reference(texts):
        assert encode_texts(tokenizer, texts) == reference_encode(reference, texts)

    check_matches_reference()


def test_add_prefix_space_falls_back_to_full_text_encoding():
    config = json.loads(read_tokenizer_definition("byte_bpe_50k.json"))
    config["pre_tokenizer"]["add_prefix_space"] = True
    texts = ["one,two\nthree."]
    definition = json.dumps(config)
    assert encode_texts(DocumentTokenizer(definition, 9), texts) == reference_encode(
        Tokenizer.from_str(definition), texts
    )


@pytest.mark.parametrize(("max_bytes", "times_asked"), [(1 << 20, 1), (1, 2)])
def test_cache_encodes_each_word_once_until_full(max_bytes, times_asked):
    cache_misses = []

    def encode_as_lengths(words):
        cache_misses.extend(words)
        return [[len(word)] for word in words]

    cache = SegmentCache(lambda data: data == ord(" "), encode_as_lengths, max_bytes)
    assert cache.encode(pa.array(["skipped", "a bb bb", ""])[1:]).to_pylist() == [
        [1, 3, 3],
        [],
    ]
    assert cache.encode(pa.array(["cccc"])).to_pylist() == [[4]]
    assert cache.encode(pa.array(["cccc bb"])).to_pylist() == [[4, 3]]
    assert cache_misses.count(" bb") == times_asked


def test_slice_by_size_covers_each_row_once():
    assert slice_by_size(np.array([4, 4, 4, 50, 0, 1]), 10) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]
    assert slice_by_size(np.array([], int), 10) == []
