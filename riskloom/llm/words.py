"""Vectorised word tokenisation and hashing for batches of texts."""

import functools
import itertools

import numpy as np
import pyarrow as pa

WHITESPACE = b" \t\n\v\f\r"
# ASCII bytes other than letters and digits. Non-ASCII characters count as word characters.
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_HASH_BASE = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finaliser, which is bijective."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64((seed + 1) * _HASH_BASE % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    mixed ^= mixed >> 31
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for every ``i``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def distinct_per_row(
    rows: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, deduplicated (row, value) pairs. ``rows`` must already be sorted."""
    values = values.copy()
    for start, stop in itertools.pairwise(
        [*np.flatnonzero(run_start_mask(rows)).tolist(), len(rows)]
    ):
        values[start:stop].sort()
    is_run_start = run_start_mask(rows, values)
    return rows[is_run_start], values[is_run_start]


def lists(counts: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Split the values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def records(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build a struct array from columns of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class TokenisedTexts:
    """A batch of texts split into words, indexed from 0 across the batch. Null texts have no words.

    A word is a maximal run of bytes not in ``separators``; ``fold`` lowercases ASCII letters.
    ``starts`` and ``ends`` are byte offsets into ``data``, where each text is followed by a newline.
    Text ``i`` begins at ``offsets[i]`` and has ``counts[i]`` words, starting at index ``first[i]``.
    """

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, separators: bytes, fold: bool = False
    ):
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        joined = b"\n".join([*encoded, b"\n" * 8])
        word_mask = joined.translate(
            bytes(byte not in separators for byte in range(256))
        )
        self.data = np.frombuffer(joined.lower() if fold else joined, np.uint8)
        self.offsets = counts_to_offsets([len(text) + 1 for text in encoded])
        self.edges = np.flatnonzero(
            np.diff(np.frombuffer(word_mask, bool), prepend=False)
        )
        self.starts, self.ends = self.edges[0::2], self.edges[1::2]
        self.first = (np.searchsorted(self.edges, self.offsets) + 1) // 2
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def rows(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def leading_bytes(self, num_bytes: int) -> np.ndarray:
        """Pack up to ``num_bytes`` (at most 8) leading bytes of each word into an integer."""
        return self._load(self.starts, np.minimum(self.ends - self.starts, num_bytes))

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word. Different seeds give independent hashes."""
        lengths = self.ends - self.starts
        hashes = mix64(self.leading_bytes(8), seed) + lengths.astype(np.uint64)
        long_word_idx = np.flatnonzero(lengths > 8)
        chunk_counts = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, chunk_counts)
        chunk_offsets = 8 * ranges(1, chunk_counts)
        chunks = self._load(
            self.starts[word_idx] + chunk_offsets,
            np.minimum(lengths[word_idx] - chunk_offsets, 8),
        )
        hashes[long_word_idx] += np.add.reduceat(
            mix64(chunks ^ mix64(chunk_offsets, seed)),
            counts_to_offsets(chunk_counts)[:-1],
        )
        return mix64(hashes)

    def windows(self, size: int) -> np.ndarray:
        """Return the start index of every n-gram of ``size`` words within a single text."""
        return ranges(self.first[:-1], np.maximum(self.counts - size + 1, 0))

    def run_hashes(
        self, start_idx: np.ndarray, size: np.ndarray | int, seed: int = 0
    ) -> np.ndarray:
        """Return 64-bit polynomial rolling hashes of the ``size``-word n-grams at ``start_idx``."""
        repeat_per_word = functools.partial(np.full, len(self), dtype=np.uint64)
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(
            self.hashes(seed) * repeat_per_word(_HASH_BASE).cumprod(),
            out=prefix_sums[1:],
        )
        inverse_powers = repeat_per_word(pow(_HASH_BASE, -1, 2**64)).cumprod()
        return mix64(
            (prefix_sums[start_idx + size] - prefix_sums[start_idx])
            * inverse_powers[start_idx]
        )

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices as strings."""
        edges = self.edges if len(self) else np.zeros(1, np.int64)
        words_and_separators = pa.LargeStringArray.from_buffers(
            len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(self.data)
        )
        return words_and_separators.take(2 * indices).cast(pa.string())

    def code_points(self, rows: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets within each text."""
        continuation_offsets = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_starts = self.offsets[rows]
        continuation_counts = continuation_offsets.searchsorted(
            byte_offsets
        ) - continuation_offsets.searchsorted(text_starts)
        return byte_offsets - text_starts - continuation_counts

    def _load(self, byte_offsets: np.ndarray, byte_counts: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[byte_offsets] & _LOW_BYTE_MASKS[byte_counts]
