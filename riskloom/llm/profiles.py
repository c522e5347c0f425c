"""Language-independent document statistics used as features for quality scoring."""

import itertools

import numpy as np
import pyarrow as pa

from riskloom.llm.words import (
    WHITESPACE,
    TokenisedTexts,
    counts_to_offsets,
    distinct_per_row,
    run_start_mask,
)

PROFILE_FEATURES = (
    "capitals",
    "digits",
    "symbols",
    "exclamations",
    "punctuation",
    "line_breaks",
    "commonest_byte",
    "short_words",
    "long_words",
    "capitalised_words",
    "words_without_a_letter_first",
    "stutters",
    "repeated_words",
    "repeated_triples",
)

# Smoothing terms added to the denominators so that very short texts do not produce extreme ratios.
_SMOOTHING_BYTES = 50
_SMOOTHING_WORDS = 8


def _byte_mask(characters: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(characters))


_UPPERCASE_MASK = _byte_mask(bytes(range(ord("A"), ord("Z") + 1)))
_LETTER_MASK = (
    _UPPERCASE_MASK
    | _byte_mask(bytes(range(ord("a"), ord("z") + 1)))
    | (np.arange(256) > 127)
)
_BYTE_CLASSES = {
    "capitals": _UPPERCASE_MASK,
    "digits": _byte_mask(b"0123456789"),
    "symbols": _byte_mask(b"#$%&*+/<=>@[\\]^_`{|}~"),
    "exclamations": _byte_mask(b"!?"),
    "punctuation": _byte_mask(b".,:;'\"()-"),
    "line_breaks": _byte_mask(b"\n"),
}


def text_profiles(texts: pa.Array) -> np.ndarray:
    """Return one row of ``PROFILE_FEATURES`` ratios per text, all 0 for a null or empty text."""
    words = TokenisedTexts(texts, WHITESPACE)
    histograms = np.zeros((len(texts), 256), np.float32)
    for row, (start, stop) in enumerate(itertools.pairwise(words.offsets.tolist())):
        histograms[row] = np.bincount(words.data[start : stop - 1], minlength=256)
    byte_counts = {
        name: histograms[:, mask].sum(axis=1) for name, mask in _BYTE_CLASSES.items()
    }
    byte_counts["commonest_byte"] = histograms[:, 33:128].max(axis=1)

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(counts_to_offsets(mask)[words.first])

    def count_duplicates(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
        distinct_rows, _ = distinct_per_row(rows, values)
        return np.bincount(rows, minlength=len(texts)) - np.bincount(
            distinct_rows, minlength=len(texts)
        )

    rows = words.rows
    hashes = words.hashes()
    trigram_starts = words.windows(3)
    lengths = words.ends - words.starts
    first_bytes = words.data[words.starts]
    word_counts = {
        "short_words": count_per_text(lengths <= 3),
        "long_words": count_per_text(lengths > 20),
        "capitalised_words": count_per_text(_UPPERCASE_MASK[first_bytes]),
        "words_without_a_letter_first": count_per_text(~_LETTER_MASK[first_bytes]),
        "stutters": count_per_text(~run_start_mask(rows, hashes)),
        "repeated_words": count_duplicates(rows, hashes),
        "repeated_triples": count_duplicates(
            rows[trigram_starts],
            hashes[trigram_starts]
            + 3 * hashes[trigram_starts + 1]
            + 9 * hashes[trigram_starts + 2],
        ),
    }
    total_bytes = histograms.sum(axis=1)
    ratios = {
        name: count / (total_bytes + _SMOOTHING_BYTES)
        for name, count in byte_counts.items()
    }
    ratios |= {
        name: count / (words.counts + _SMOOTHING_WORDS)
        for name, count in word_counts.items()
    }
    return np.column_stack([ratios[name] for name in PROFILE_FEATURES]).astype(
        np.float32
    )
