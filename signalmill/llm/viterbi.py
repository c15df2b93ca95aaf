"""Viterbi segmentation of a character stream into subword pieces, with memory use independent of stream length."""

import math
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from functools import lru_cache

# Scores a piece given the previous piece ("" at the start). The score is a log probability, so at most 0.
WeightFn = Callable[[str, str], float]

# SentencePiece scores an unknown character this far below its lowest-scoring piece.
UNKNOWN_PENALTY = 10.0

_MAX_CACHE_ENTRIES = 1 << 17


class StreamingViterbi:
    """A Viterbi decoder that emits pieces as soon as later input can no longer change them.

    Each character boundary stores its best score and last piece, whose length is the backpointer.
    Only boundaries where a partially matched piece starts can be extended, and they lie within the maximum
    piece length of the latest boundary. Everything before the point where their paths converge is final.
    """

    def __init__(self, pieces: Collection[str], weight_fn: WeightFn):
        self._pieces, self._weight = pieces, weight_fn
        self._prefixes = {piece[:end] for piece in pieces for end in range(len(piece))}
        self._advance = lru_cache(_MAX_CACHE_ENTRIES)(self._match)
        self.window = max(map(len, pieces))

    def segment(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield the pieces on the best path. An out-of-vocabulary character is emitted as its own piece."""
        advance, weight_fn = self._advance, self._weight
        boundaries = [(0.0, "")]
        tail = ""
        capacity = self.window
        for character in characters:
            tail, candidates = advance(tail + character)
            best_score, best_piece = -math.inf, character
            for piece in candidates:
                score, previous = boundaries[-len(piece)]
                score += weight_fn(previous, piece)
                if score > best_score:
                    best_score, best_piece = score, piece
                    if best_score == 0:
                        break
            boundaries.append((best_score, best_piece))
            if len(boundaries) > capacity:
                convergence_point = _find_convergence_point(boundaries, len(tail) + 1)
                yield from _backtrack(boundaries, convergence_point)
                del boundaries[:convergence_point]
                # Check exponentially less often while paths have not converged, to keep the running time linear.
                capacity = max(self.window, 2 * len(boundaries))
        yield from _backtrack(boundaries, len(boundaries) - 1)

    def _match(self, text: str) -> tuple[str, tuple[str, ...]]:
        """Return the longest suffix that can extend into a piece, and the pieces that end ``text``, longest first."""
        suffixes = [text[start:] for start in range(len(text) + 1)]
        tail = next(suffix for suffix in suffixes if suffix in self._prefixes)
        return tail, tuple(
            suffix for suffix in suffixes if suffix in self._pieces or len(suffix) == 1
        )


def unigram_weight(scores: Mapping[str, float]) -> WeightFn:
    """Build a unigram weight function, which scores each piece by its log probability regardless of context."""
    unknown_score = min(scores.values()) - UNKNOWN_PENALTY
    return lambda previous, piece: scores.get(piece, unknown_score)


def merge_weight(scores: Mapping[str, float]) -> WeightFn:
    """Build a weight function whose only valid path is the BPE segmentation.

    BPE scores are merge priorities, so summing them is meaningless. However, a sequence of pieces is the BPE
    output if and only if BPE preserves every adjacent pair in it (Berglund and van der Merwe, 2023). Such pairs
    get weight 0, and all others negative infinity.
    """

    @lru_cache(_MAX_CACHE_ENTRIES)
    def get_merge_history(piece: str) -> list[tuple[str, str, float]]:
        """Return the first symbol, last symbol and next merge priority at each BPE merge step of a piece."""
        symbols, steps = list(piece) or [""], []
        while True:
            priorities = [
                scores.get(left + right, -math.inf)
                for left, right in zip(symbols, symbols[1:])
            ]
            priority = max(priorities, default=-math.inf)
            steps.append((symbols[0], symbols[-1], priority))
            if priority == -math.inf:
                return steps
            index = priorities.index(priority)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]

    @lru_cache(_MAX_CACHE_ENTRIES)
    def score_pair(previous: str, piece: str) -> float:
        left = get_merge_history(previous)
        right = get_merge_history(piece)
        if right[-1][0] != piece:
            return -math.inf
        left_step = right_step = 0
        while previous and left_step < len(left):
            (_, last, left_priority), (first, _, right_priority) = (
                left[left_step],
                right[right_step],
            )
            boundary_priority = scores.get(last + first, -math.inf)
            if (
                boundary_priority > left_priority
                and boundary_priority >= right_priority
            ):
                return -math.inf
            if left_priority >= right_priority:
                left_step += 1
            else:
                right_step += 1
        return 0.0

    return score_pair


def _find_convergence_point(
    boundaries: list[tuple[float, str]], num_active: int
) -> int:
    """Return the latest boundary shared by the best paths to the last ``num_active`` boundaries."""
    position = len(boundaries)
    frontier = set(range(position - num_active, position))
    while len(frontier) > 1:
        position -= 1
        if position in frontier:
            frontier.remove(position)
            frontier.add(position - len(boundaries[position][1]))
    return frontier.pop()


def _backtrack(boundaries: list[tuple[float, str]], position: int) -> list[str]:
    pieces = []
    while position:
        piece = boundaries[position][1]
        pieces.append(piece)
        position -= len(piece)
    return pieces[::-1]
