"""Tokenize full documents using a tokenizer file from the ``tokenizers`` library.

In a DataFrame, the token ids of a document or sequence are packed into one binary value of little-endian
unsigned 32-bit integers. Read them with ``numpy.frombuffer(value, "<u4")``.
"""

import os
import re
import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from signalmill.llm.segment_cache import SegmentCache
from signalmill.llm.texts import split_at_offsets, cache_per_worker
from signalmill.sources.location import Location

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"

# The letters of the Latin, Greek and Cyrillic blocks, none of which combines with a neighbouring letter.
_PLAIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))

# These texts encode differently word by word if the tokenizer uses context across whitespace or punctuation.
_PROBE_TEXTS = [
    "In the end it's 2024, isn't it?\n\nWe'll see:  \tone of the\r\nthree Cafés\u00a0 in McÄrger (12.5%).\nDone. ",
    *(f"a{mark}b is{mark} {mark}s{mark}{mark}\nc" for mark in string.punctuation),
]


class DocumentTokenizer:
    """Tokenizer with a word-level cache that produces the same ids as encoding full texts with ``tokenizers``.

    Falls back to encoding full texts if the probe texts show that tokens depend on neighbouring words.
    """

    def __init__(self, tokenizer_json: str, end_id: int, special_as_text: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._end_id = end_id
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = special_as_text
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        not_in_added_tokens = ~_build_byte_mask("".join(added_tokens).encode())
        self._spaces = _build_byte_mask(b" \t\r\n") & not_in_added_tokens
        self._marks = (
            _build_byte_mask(string.punctuation.encode()) & not_in_added_tokens
        )
        self._letters = _build_byte_mask(string.ascii_letters.encode())
        self._visible = ~_build_byte_mask(
            bytes(range(ord(" ") + 1)) + _UNICODE_SPACE_LEAD_BYTES
        )
        letter_map = {
            c: self._spelled(f"a{c}")[1:]
            for c in _PLAIN_LETTERS
            if self._spelled(f"a{c}").startswith("a")
        }
        self._spelling = str.maketrans({**letter_map, " ": self._spelled(" a")[:-1]})
        self._plain_word = re.compile(f" ?[a{''.join(letter_map)}]+")
        self._cache = SegmentCache(self._word_starts, self._word_ids)
        probes = [*_PROBE_TEXTS, *(f"a{token}b  {token} c" for token in added_tokens)]
        self.by_words = self._cache.encode(
            pa.array(probes)
        ).to_pylist() == self._library_ids(probes)
        if not self.by_words:
            self._cache = SegmentCache(
                lambda data: np.zeros(len(data), bool), self._library_ids
            )

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text token counts, including an end token after each text."""
        id_lists = self._cache.encode(texts)
        offsets = id_lists.offsets.to_numpy().astype(np.int64)
        return (
            np.insert(
                id_lists.values.to_numpy().view(np.uint32), offsets[1:], self._end_id
            ),
            np.diff(offsets) + 1,
        )

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Mark word starts: the last whitespace before a visible character, and punctuation following a letter."""
        is_word_start = np.zeros(len(data), bool)
        is_word_start[:-1] = self._spaces[data[:-1]] & self._visible[data[1:]]
        is_word_start[1:] |= self._letters[data[:-1]] & self._marks[data[1:]]
        return is_word_start

    def _word_ids(self, words: list[str]) -> list[list[int]]:
        """Encode each word. Plain-letter words need no pre-tokenization, so a fast path calls the model directly."""
        tokenize = self._tokenizer.model.tokenize
        is_plain = list(map(self._plain_word.fullmatch, words))
        fallback_ids = iter(
            self._library_ids(
                [word for word, plain in zip(words, is_plain) if not plain]
            )
        )
        return [
            (
                [token.id for token in tokenize(word.translate(self._spelling))]
                if plain
                else next(fallback_ids)
            )
            for word, plain in zip(words, is_plain)
        ]

    def _spelled(self, text: str) -> str:
        """Return the normalised, pre-tokenized text, or "" unless pre-tokenization produces exactly one part."""
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        parts = (
            splitter.pre_tokenize_str(
                normalizer.normalize_str(text) if normalizer else text
            )
            if splitter
            else []
        )
        return parts[0][0] if len(parts) == 1 else ""

    def _library_ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


def broadcast_tokenizer(
    spark: SparkSession, tokenizer_file: str, end_id: int, special_as_text: bool = False
) -> Callable[[], DocumentTokenizer]:
    """Read a tokenizer file once, broadcast it and return a getter for the per-worker tokenizer.

    With ``special_as_text``, special token strings inside a document are encoded as ordinary text.
    """
    tokenizer_json = Location(spark, tokenizer_file).require("Tokenizer").read_text()
    return cache_per_worker(
        spark, lambda: DocumentTokenizer(tokenizer_json, end_id, special_as_text)
    )


def pack_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Split ``ids`` at ``offsets`` and pack each slice into one binary value."""
    return split_at_offsets(np.ascontiguousarray(ids, "<u4"), 4 * offsets, pa.binary())


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))
