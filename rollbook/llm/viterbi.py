"""Streaming Viterbi segmentation of text into vocabulary pieces.

The search reads one character at a time and keeps a sliding window that is never longer than the
longest piece. Every boundary has a backpointer: the last piece of the best path to it. Only paths
ending inside the window can still be extended, so once they converge on one boundary, the pieces
up to it are final and are emitted.

For a unigram vocabulary, the best path maximises the sum of scores. For a byte-pair encoding (BPE)
vocabulary, the scores are merge priorities, and summing them would produce ids that no model was
trained on. Instead, a path is valid if every adjacent pair of pieces is the BPE encoding of its own
concatenation. Exactly one valid path leads to each boundary, and it is the BPE encoding.
"""

from collections.abc import Iterator, Mapping
from functools import lru_cache
from itertools import count, pairwise
from math import inf

_PAIR_CACHE_SIZE = 1_500_000

# Many texts share a prefix, so the search state after this many characters is cached.
_PREFIX_LENGTH = 6
_PREFIX_CACHE_SIZE = 60_000

# Characters between backtracking steps; backtracking after every character would only add overhead.
_COMMIT_INTERVAL = 64

# In a unigram vocabulary, an unknown character scores this much less than the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0


class _PredecessorCache(dict):
    """Caches which pieces may precede a given piece in BPE. The empty string marks the start."""

    __slots__ = ("_piece", "_scores", "_tally")

    def __init__(
        self, piece: str, scores: Mapping[str, float], miss_counter: Iterator[int]
    ):
        self._piece = piece
        self._scores = scores
        self._tally = miss_counter

    def __missing__(self, predecessor: str) -> bool:
        get_score = self._scores.get
        parts = list(predecessor + self._piece)
        merge_scores = [
            get_score(left + right, -inf) for left, right in pairwise(parts)
        ]
        while (best_score := max(merge_scores, default=-inf)) > -inf:
            index = merge_scores.index(best_score)
            parts[index] += parts.pop(index + 1)
            del merge_scores[index]
            for left in range(max(index - 1, 0), min(index + 1, len(merge_scores))):
                merge_scores[left] = get_score(parts[left] + parts[left + 1], -inf)
        is_valid = parts == [piece for piece in (predecessor, self._piece) if piece]
        if next(self._tally) < _PAIR_CACHE_SIZE:
            self[predecessor] = is_valid
        return is_valid


class Segmenter:
    """Splits text into the pieces in ``scores``. An unknown character becomes its own piece."""

    def __init__(self, scores: Mapping[str, float], *, byte_pairs: bool):
        self._scores = scores
        self._byte_pairs = byte_pairs
        self._unknown_score = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
        miss_counter = count()
        multichar_pieces = {
            piece: (piece, -len(piece), _PredecessorCache(piece, scores, miss_counter))
            for piece in scores
            if len(piece) > 1
        }
        windows = {
            piece[:length] for piece in scores for length in range(len(piece) + 1)
        } | {""}
        # Map each window to the multi-character pieces that are suffixes of it, longest first,
        # each with its negative start offset and its predecessor cache.
        self._endings = {
            window: tuple(
                multichar_pieces[window[i:]]
                for i in range(len(window))
                if window[i:] in multichar_pieces
            )
            for window in windows
        }
        self._opening = lru_cache(_PREFIX_CACHE_SIZE)(self._open)

    def stream(self, text: str) -> Iterator[list[str]]:
        """Yield the pieces of a text in batches as they become final."""
        window, backpointers, path_scores = self._opening(text[:_PREFIX_LENGTH])
        backpointers = list(backpointers)
        path_scores = list(path_scores)
        for start in range(_PREFIX_LENGTH, len(text), _COMMIT_INTERVAL):
            if start > _PREFIX_LENGTH and (
                boundary := _find_convergence_point(backpointers, len(window))
            ):
                yield _backtrack(backpointers, boundary)
                del backpointers[:boundary], path_scores[:boundary]
            window = self._advance(
                window,
                backpointers,
                path_scores,
                text[start : start + _COMMIT_INTERVAL],
            )
        yield _backtrack(backpointers, len(backpointers) - 1)

    def _open(self, prefix: str) -> tuple[str, tuple[str, ...], tuple[float, ...]]:
        backpointers, path_scores = [""], [0.0]
        return (
            self._advance("", backpointers, path_scores, prefix),
            tuple(backpointers),
            tuple(path_scores),
        )

    def _advance(
        self, window: str, backpointers: list[str], path_scores: list[float], text: str
    ) -> str:
        """Append a backpointer for each character and return the updated window."""
        suffixes = self._endings
        byte_pairs = self._byte_pairs
        for character in text:
            window += character
            while window not in suffixes:
                window = window[1:]
            if not byte_pairs:
                backpointers.append(
                    self._likeliest(suffixes[window], character, path_scores)
                )
                continue
            for piece, offset, can_follow in suffixes[window]:
                if can_follow[backpointers[offset]]:
                    backpointers.append(piece)
                    break
            else:
                backpointers.append(character)
        return window

    def _likeliest(
        self, candidates: tuple[tuple, ...], character: str, path_scores: list[float]
    ) -> str:
        def score_path(piece: str) -> float:
            return path_scores[-len(piece)] + self._scores.get(
                piece, self._unknown_score
            )

        best_piece = max(
            [*(candidate[0] for candidate in candidates), character], key=score_path
        )
        path_scores.append(score_path(best_piece))
        return best_piece


def _find_convergence_point(backpointers: list[str], window_length: int) -> int:
    """Return the last boundary shared by the paths to all boundaries in the window."""
    frontier = set(range(len(backpointers) - 1 - window_length, len(backpointers)))
    while len(frontier) > 1:
        boundary = max(frontier)
        frontier.remove(boundary)
        frontier.add(boundary - len(backpointers[boundary]))
    return frontier.pop()


def _backtrack(backpointers: list[str], boundary: int) -> list[str]:
    pieces = []
    while boundary:
        pieces.append(backpointers[boundary])
        boundary -= len(backpointers[boundary])
    return pieces[::-1]
