"""Elias-Fano encoding of sorted integers, with random access at about 2 + log2(mean gap) bits per value."""

import struct
from dataclasses import dataclass

import numpy as np

# Sampling interval of the select index, which stores the position of every Nth set bit.
SELECT_STEP = 256

_HEADER_FORMAT = "<QII"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)


@dataclass(frozen=True)
class EliasFano:
    """An encoded sequence: low bits are packed in ``low``, and value i sets bit ``i + its high bits`` of ``high``."""

    count: int
    low_width: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-decreasing sequence of unsigned 64-bit integers."""
        values = np.asarray(values, np.uint64)
        if np.any(values[1:] < values[:-1]):
            raise ValueError("Elias-Fano values must not decrease")
        mean_gap = int(values[-1]) // len(values) if len(values) else 0
        low_width = max(mean_gap.bit_length() - 1, 0)
        low_bits = (
            values[:, None] >> np.arange(low_width, dtype=np.uint64)
        ) & np.uint64(1)
        bit_positions = (values >> np.uint64(low_width)).astype(np.int64) + np.arange(
            len(values)
        )
        high_bits = np.bincount(bit_positions)
        return cls(
            len(values),
            low_width,
            _pack_bits(low_bits),
            _pack_bits(high_bits),
            bit_positions[::SELECT_STEP].astype("<u4"),
        )

    @classmethod
    def from_bytes(cls, data: bytes | memoryview) -> "EliasFano":
        """Return a zero-copy view over the output of ``to_bytes``, without decoding any values."""
        count, low_width, num_high_words = struct.unpack_from(_HEADER_FORMAT, data)
        low = np.frombuffer(data, "<u8", count * low_width // 64 + 1, _HEADER_BYTES)
        high = np.frombuffer(data, "<u8", num_high_words, _HEADER_BYTES + low.nbytes)
        samples = np.frombuffer(
            data,
            "<u4",
            -(-count // SELECT_STEP),
            _HEADER_BYTES + low.nbytes + high.nbytes,
        )
        return cls(count, low_width, low, high, samples)

    def to_bytes(self) -> bytes:
        """Serialize the header (count, low width, high word count), then the low bits, high bits and select index."""
        header = struct.pack(_HEADER_FORMAT, self.count, self.low_width, len(self.high))
        return (
            header + self.low.tobytes() + self.high.tobytes() + self.samples.tobytes()
        )

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given zero-based indices."""
        indices = np.asarray(indices, np.int64)
        if np.any((indices < 0) | (indices >= self.count)):
            raise IndexError(f"There are only {self.count} values")
        high = (self._set_bit_positions(indices) - indices).astype(np.uint64)
        return high << np.uint64(self.low_width) | self._low_parts(indices)

    def _set_bit_positions(self, indices: np.ndarray) -> np.ndarray:
        """Locate set bits by starting at the preceding sample, skipping words by popcount and scanning the last word."""
        word_idx, shift = np.divmod(
            self.samples[indices // SELECT_STEP].astype(np.int64), 64
        )
        bits = self.high[word_idx] >> shift.astype(np.uint64) << shift.astype(np.uint64)
        to_skip = indices % SELECT_STEP
        while len(active := np.flatnonzero(to_skip >= np.bitwise_count(bits))):
            to_skip[active] -= np.bitwise_count(bits[active])
            word_idx[active] += 1
            bits[active] = self.high[word_idx[active]]
        prefix_counts = (
            np.unpackbits(bits.view(np.uint8), bitorder="little")
            .reshape(-1, 64)
            .cumsum(axis=1, dtype=np.uint8)
        )
        return 64 * word_idx + (prefix_counts > to_skip[:, None]).argmax(axis=1)

    def _low_parts(self, indices: np.ndarray) -> np.ndarray:
        word_idx, shift = np.divmod(indices * self.low_width, 64)
        first_word_bits = self.low[word_idx] >> shift.astype(np.uint64)
        next_word_bits = (
            self.low.take(word_idx + 1, mode="clip")
            << np.uint64(1)
            << (63 - shift).astype(np.uint64)
        )
        return (first_word_bits | next_word_bits) & np.uint64((1 << self.low_width) - 1)


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack bits into 64-bit words, least significant bit first, padding with at least one zero."""
    padded = np.pad(bits.ravel().astype(bool), (0, 64 - bits.size % 64))
    return np.packbits(padded, bitorder="little").view("<u8")
