"""Shingle sets, MinHash signatures and exact set overlaps for batches of texts."""

import numpy as np
import pyarrow as pa

from riskloom.llm.words import (
    WHITESPACE,
    TokenisedTexts,
    counts_to_offsets,
    distinct_per_row,
    lists,
    mix64,
    ranges,
    records,
    run_start_mask,
)


class ShingleSets:
    """Each text's distinct ``size``-word shingles, as sorted 64-bit ``hashes`` with their ``rows``.

    A text shorter than ``size`` words yields a single shingle; a text with no words yields none.
    """

    def __init__(self, texts: pa.Array, size: int):
        words = TokenisedTexts(texts, WHITESPACE, fold=True)
        shingle_counts = np.maximum(words.counts - size + 1, words.counts > 0)
        rows = np.repeat(np.arange(len(texts)), shingle_counts)
        shingle_lengths = np.minimum(words.counts, size)[rows]
        hashes = words.run_hashes(
            ranges(words.first[:-1], shingle_counts), shingle_lengths
        )
        self.rows, self.hashes = distinct_per_row(rows, hashes)
        self.sizes = np.bincount(self.rows, minlength=len(texts))

    def as_lists(self) -> pa.ListArray:
        return lists(self.sizes, self.hashes.view(np.int64))

    def digest(self, seed: int) -> np.ndarray:
        """Return one 64-bit hash per shingle set."""
        prefix_sums = np.append(np.uint64(0), np.cumsum(mix64(self.hashes, seed)))
        return np.diff(prefix_sums[counts_to_offsets(self.sizes)]).view(np.int64)

    def signatures(self, n_bins: int) -> np.ndarray:
        """Compute a MinHash signature for each non-empty set using one-permutation hashing.

        Each equal-width bin holds its minimum hash. An empty bin copies the first filled bin in its
        own random probe sequence, shared by all sets (optimal densification; Shrivastava, ICML 2017).
        """
        signature_rows = np.cumsum(self.sizes > 0) - 1
        flat_bins = signature_rows[self.rows] * n_bins + _hash_to_bin(
            self.hashes, n_bins
        )
        is_min = run_start_mask(flat_bins)
        min_hashes = np.zeros(np.count_nonzero(self.sizes) * n_bins, np.uint64)
        is_filled = np.zeros(len(min_hashes), bool)
        min_hashes[flat_bins[is_min]], is_filled[flat_bins[is_min]] = (
            self.hashes[is_min],
            True,
        )

        empty_bins = np.flatnonzero(~is_filled)
        n_attempts = 0
        while len(empty_bins):
            # Batch more probes per bin as the number of empty bins shrinks.
            attempts = np.arange(
                n_attempts,
                n_attempts := n_attempts + min(1 + 16_384 // len(empty_bins), 64),
            )
            probe_sequences = _hash_to_bin(
                mix64(np.arange(n_bins)[:, None] + attempts * n_bins), n_bins
            )
            columns = empty_bins % n_bins
            candidate_bins = (empty_bins - columns)[:, None] + probe_sequences[columns]
            source_bins = candidate_bins[
                np.arange(len(empty_bins)), is_filled[candidate_bins].argmax(axis=1)
            ]
            min_hashes[empty_bins] = min_hashes[source_bins]
            empty_bins = empty_bins[~is_filled[source_bins]]
        return min_hashes.reshape(-1, n_bins)

    def buckets(self, n_bands: int, rows_per_band: int) -> pa.ListArray:
        """Return an LSH bucket key for each signature band. Empty sets get no buckets."""
        n_bins = n_bands * rows_per_band
        salted_hashes = mix64(self.signatures(n_bins) ^ mix64(np.arange(n_bins)))
        bucket_keys = salted_hashes.reshape(-1, rows_per_band).sum(axis=1)
        return lists(n_bands * (self.sizes > 0), bucket_keys.view(np.int64))


def overlaps(pairs: pa.StructArray, size: int) -> pa.StructArray:
    """Return the shingle intersection (``common``) and union (``either``) sizes of text pairs."""
    left, right = (ShingleSets(texts, size) for texts in pairs.flatten())
    rows = np.concatenate([left.rows, right.rows])
    order = np.argsort(rows, kind="stable")
    union_rows, _ = distinct_per_row(
        rows[order], np.concatenate([left.hashes, right.hashes])[order]
    )
    union_sizes = np.bincount(union_rows, minlength=len(pairs))
    return records(common=left.sizes + right.sizes - union_sizes, either=union_sizes)


def _hash_to_bin(hashes: np.ndarray, n_bins: int) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(n_bins) >> 32).astype(np.int64)
