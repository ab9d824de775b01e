"""64-bit hashing of words and word n-grams.

Texts are handled as UTF-8 bytes: ``bytes.split`` splits on exactly the ASCII whitespace that
delimits words, and ``bytes.lower`` changes only ASCII letters.
"""

from collections.abc import Sequence
from functools import cache

import numpy as np
from xxhash import xxh3_64_intdigest

WORD = r"[^\x20\x09-\x0D]+"
WHITESPACE = r"[\x20\x09-\x0D]+"


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values with the SplitMix64 finaliser, which is a bijection."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@cache
def odd_weights(count: int) -> np.ndarray:
    """Return fixed odd multipliers, one per position, that make a sequence hash order-sensitive."""
    return splitmix64(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)


def ngram_hashes(words: Sequence[bytes], ngram_size: int) -> np.ndarray:
    """Return a signed hash for each n-gram of ``ngram_size`` words, in order."""
    if not 0 < ngram_size <= len(words):
        return np.empty(0, np.int64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    return splitmix64(np.correlate(hashes, odd_weights(ngram_size))).view(np.int64)


def shingle_set(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the sorted hashes of a text's distinct shingles, after ASCII lowercasing.

    A text with fewer than ``shingle_size`` words is a single shingle; one with no words has none.
    """
    words = text.lower().split()
    hashes = np.sort(ngram_hashes(words, min(shingle_size, len(words))))
    return np.concatenate((hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]))
