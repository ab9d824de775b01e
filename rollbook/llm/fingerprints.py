"""Compact document fingerprints using one-permutation MinHash.

Each shingle is hashed once and assigned to a bin, which keeps its minimum hash (Li, Owen and Zhang,
2012). Each empty bin copies the first non-empty bin in its own random probe sequence, the optimal
densification of Shrivastava (2017). Only a few low-order bits of each bin are stored, and
similarity estimates are corrected for chance collisions (b-bit MinHash; Li and König, 2010).
"""

from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm import frames
from rollbook.llm.words import odd_weights, splitmix64, shingle_set


@dataclass(frozen=True)
class MinHasher:
    """Computes fingerprints of ``bins * bits`` bits from shingles of ``shingle`` words."""

    bins: int = 256
    bits: int = 4
    shingle: int = 5

    def __post_init__(self) -> None:
        if not (1 <= self.bits <= 8 and 1 <= self.bins <= 2048 and self.shingle >= 1):
            raise ValueError(
                "choose 1 to 2048 bins of 1 to 8 bits, and shingles of a word or more"
            )

    def fingerprint(self, text: bytes | None) -> bytes:
        """Return the bit-packed MinHash signature of a text.

        ASCII letters are lowercased. All texts with no words have the same fingerprint.
        """
        hashes = shingle_set(text or b"", self.shingle).view(np.uint64)
        if not len(hashes):
            hashes = np.zeros(1, np.uint64)
        filled_bins, first_indices = np.unique(
            (hashes % self.bins).astype(np.uint16), return_index=True
        )
        min_hashes = np.empty(self.bins, np.uint64)
        min_hashes[filled_bins] = hashes[first_indices]
        empty_bins = np.delete(np.arange(self.bins), filled_bins)
        min_hashes[empty_bins] = min_hashes[
            filled_bins[
                _bin_probe_ranks(self.bins)[empty_bins][:, filled_bins].argmin(axis=1)
            ]
        ]
        # Salt the hash per bin so that bins sharing a minimum do not have correlated collisions.
        low_bytes = splitmix64(min_hashes + odd_weights(self.bins)).astype(np.uint8)
        return np.packbits(
            np.unpackbits(low_bytes[:, None], axis=1)[:, -self.bits :]
        ).tobytes()

    def likeness(self, left: bytes, right: bytes) -> float:
        """Estimate the Jaccard similarity (0 to 1) of two texts from their fingerprints."""
        xor_bytes = np.frombuffer(left, np.uint8) ^ np.frombuffer(right, np.uint8)
        bits = np.unpackbits(xor_bytes, count=self.bins * self.bits).reshape(
            self.bins, self.bits
        )
        match_rate = 1 - np.count_nonzero(bits.any(axis=1)) / self.bins
        collision_prob = 2.0**-self.bits
        return max(0.0, (match_rate - collision_prob) / (1 - collision_prob))

    def fingerprint_of(self, text: Column) -> Column:
        """Apply ``fingerprint`` to a string column as an Arrow UDF."""
        return frames.make_arrow_udf(self.fingerprint, "binary")(text.cast("binary"))

    def likeness_of(self, left: Column, right: Column) -> Column:
        """Apply ``likeness`` to two fingerprint columns as an Arrow UDF."""
        return frames.make_arrow_udf(self.likeness, "double")(left, right)


@cache
def _bin_probe_ranks(bins: int) -> np.ndarray:
    """Return a matrix whose entry (i, j) is the position of bin j in bin i's probe sequence."""
    random_keys = splitmix64(np.arange(1, bins * bins + 1, dtype=np.uint64)).reshape(
        bins, bins
    )
    return random_keys.argsort(axis=1).astype(np.uint16)


def fingerprint_documents(
    docs: DataFrame, hasher: MinHasher = MinHasher(), *, text_col: str = "text"
) -> DataFrame:
    """Add a ``fingerprint`` column computed from each full text, without a shuffle.

    Null text is treated as empty, and text shorter than the shingle size forms a single shingle.
    Identical texts get identical fingerprints.
    """
    return docs.withColumn("fingerprint", hasher.fingerprint_of(F.col(text_col)))


def compare_texts(
    docs: DataFrame,
    other_cols: list[str],
    hasher: MinHasher = MinHasher(),
    *,
    text_col: str = "text",
) -> DataFrame:
    """Estimate the Jaccard similarity between each row's text and each of ``other_cols``.

    Adds ``fingerprint``, plus ``x_fingerprint`` and ``near_x`` for each ``x`` in ``other_cols``.
    """
    fingerprinted = fingerprint_documents(docs, hasher, text_col=text_col).withColumns(
        {
            f"{col_name}_fingerprint": hasher.fingerprint_of(F.col(col_name))
            for col_name in other_cols
        }
    )
    return fingerprinted.withColumns(
        {
            f"near_{col_name}": hasher.likeness_of(
                F.col("fingerprint"), F.col(f"{col_name}_fingerprint")
            )
            for col_name in other_cols
        }
    )
