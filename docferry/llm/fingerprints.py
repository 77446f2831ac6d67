"""Compact document fingerprints using one-permutation MinHash.

Each shingle is hashed once. The high bits select a bin, and each bin keeps its minimum hash. An
empty bin copies the first non-empty bin in its own fixed pseudorandom probe sequence (optimal
densification, Shrivastava 2017). Only a few low-order bits of each bin are stored (b-bit MinHash,
Li and König 2010), and `likeness` corrects for the resulting chance collisions.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from docferry.functions.columns import ColumnOrName, column
from docferry.llm.arrays import (
    GOLDEN_RATIO_64,
    owners,
    random_uint64,
    mix64,
    shingle_hashes,
    summarize_texts,
    to_utf8_buffer,
)

_EMPTY_HASH = np.iinfo(np.uint64).max
_PROBE_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class Fingerprinter:
    """Computes and compares MinHash fingerprints, which are comparable only if settings match."""

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4
    seed: int = 0

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8) or self.bins < 1 or self.bins * self.bits % 8:
            raise ValueError(
                "A bin has 1, 2, 4 or 8 bits, and the bins must fill whole bytes"
            )

    def fingerprint(self, text: ColumnOrName) -> Column:
        """Return the bit-packed fingerprint of the full text as a binary column.

        Text is tokenized on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
        `shingle_words` words forms a single shingle. Null, empty and blank texts share one
        fingerprint that is dissimilar to all others.
        """
        return summarize_texts(text, self.pack, "binary")

    def likeness(self, left: ColumnOrName, right: ColumnOrName) -> Column:
        """Estimate Jaccard similarity (0 to 1) from two fingerprints; null if either is null."""
        similarity_udf = arrow_udf(lambda a, b: self.compare(a, b), "double")
        return similarity_udf(column(left), column(right))

    def pack(self, texts: pa.Array) -> pa.Array:
        salts = random_uint64(self.bins + 1, self.seed)
        hashes, bounds = shingle_hashes(texts, self.shingle_words)
        hashes = mix64(hashes ^ salts[-1])
        bin_indices = ((hashes >> np.uint64(32)) * np.uint64(self.bins)) >> np.uint64(
            32
        )
        min_hashes = np.full((len(texts), self.bins), _EMPTY_HASH)
        np.minimum.at(
            min_hashes.ravel(),
            owners(bounds) * self.bins + bin_indices.astype(np.int64),
            hashes,
        )

        # Salt per bin so that bins densified from the same hash collide independently.
        values = mix64(self._densified(min_hashes, salts[:-1]) ^ salts[:-1]).astype(
            np.uint8
        )
        low_bits = np.unpackbits(values[..., None], axis=-1)[..., -self.bits :]
        packed = np.packbits(
            low_bits.reshape(len(texts), self.bins * self.bits), axis=1
        )
        return pa.array([row.tobytes() for row in packed], pa.binary())

    def compare(self, left: pa.Array, right: pa.Array) -> pa.Array:
        n_bytes = self.bins * self.bits // 8
        a, b = (
            to_utf8_buffer(side.fill_null(bytes(n_bytes)))[0] for side in (left, right)
        )
        mismatches = (
            np.unpackbits(a ^ b).reshape(len(left), self.bins, self.bits).any(axis=2)
        )
        collision_prob = 2.0**-self.bits
        similarity = np.clip(
            (1 - mismatches.mean(axis=1) - collision_prob) / (1 - collision_prob), 0, 1
        )
        null_masks = [
            side.is_null().to_numpy(zero_copy_only=False) for side in (left, right)
        ]
        return pa.array(similarity, mask=null_masks[0] | null_masks[1])

    def _densified(self, min_hashes: np.ndarray, salts: np.ndarray) -> np.ndarray:
        is_empty = min_hashes == _EMPTY_HASH
        docs, bins = np.nonzero(is_empty & ~is_empty.all(axis=1, keepdims=True))
        dense, n_attempts = min_hashes.copy(), 0
        while docs.size:
            attempts = (
                np.arange(max(1, _PROBE_BATCH_SIZE // docs.size), dtype=np.uint64)
                + n_attempts
                + 1
            )
            probed_bins = mix64(
                salts[bins, None] + attempts * GOLDEN_RATIO_64
            ) % np.uint64(self.bins)
            is_filled = ~is_empty[docs[:, None], probed_bins]
            found = is_filled.any(axis=1)
            source_bins = probed_bins[found, is_filled[found].argmax(axis=1)]
            dense[docs[found], bins[found]] = min_hashes[docs[found], source_bins]
            docs = docs[~found]
            bins = bins[~found]
            n_attempts = n_attempts + len(attempts)
        return dense


def with_fingerprints(
    docs: DataFrame, method: Fingerprinter = Fingerprinter()
) -> DataFrame:
    """Add a `fingerprint` column computed from `text`, without a shuffle."""
    return docs.withColumn("fingerprint", method.fingerprint("text"))
