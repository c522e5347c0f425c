"""Deduplicate passages across documents, using a count-min sketch as a prefilter.

Most word windows occur only once, and grouping them all would shuffle many times the corpus size.
Instead, documents are hash-partitioned into blocks, whose sketches are merged to estimate window
frequencies. The sketch never underestimates, so grouping only the candidates misses no duplicates.

A fixed-size sketch would saturate, so this one grows with the corpus. It is hash-partitioned into
fixed-size shards, each merged and queried by one task, and is never collected or broadcast. When
a block would have only a few keys per shard, the sketches are merged in two stages.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from riskloom.functions.sql import aliased_columns, over
from riskloom.llm.words import (
    WHITESPACE,
    TokenisedTexts,
    counts_to_offsets,
    lists,
    mix64,
    run_start_mask,
)
from riskloom.sources.workspace import get_task_slots

RESULT_SCHEMA = "doc_id bigint, n_words bigint, n_removed bigint, kept_text string"

SKETCH_DEPTH = 3
# Counters per shard row and text bytes per shard, sized for about one window per three counters.
SKETCH_WIDTH = 1 << 20
SHARD_TEXT_BYTES = 2 << 20

# Number of hash bytes that identify a window within its shard and determine its counters.
_KEY_BYTES = 3
# A sketch piece holds the keys from one ``source`` for one ``target``, a range of shards.
_SKETCH_PIECE_SCHEMA = "source bigint, target bigint, keys binary"
# In a two-stage merge, each first-stage group holds about this many blocks' worth of keys.
_POOLED_BLOCKS = 4


def remove_repeated_windows(
    docs_df: DataFrame,
    window_words: int = 13,
    block_bytes: int = 4 << 20,
    sketch_width: int = SKETCH_WIDTH,
    shard_bytes: int = SHARD_TEXT_BYTES,
    most_pieces: int = 1 << 15,
) -> DataFrame:
    """Drop every word inside a window that also occurs in a document with a smaller id.

    The output has ``RESULT_SCHEMA``; ``kept_text`` is the remaining words, joined by spaces. Words
    are split on ASCII whitespace and are not normalised. Windows are matched on the original input
    by a 96-bit fingerprint. Repeats within a single document are kept. Text is processed in blocks
    of ``block_bytes``, and each block's sketch is shuffled in at most ``most_pieces`` rows. There
    is one shard per ``shard_bytes`` of text. These tuning parameters do not affect the result.

    Null text is treated as empty, and rows with a null id are dropped. Rows that share an id each
    produce a result and are not deduplicated against one another. Other columns are ignored.
    """
    texts_df = docs_df.selectExpr("bigint(doc_id) AS doc_id", "text").filter(
        "doc_id IS NOT NULL"
    )
    total_bytes = texts_df.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    task_slots = get_task_slots(docs_df.sparkSession)
    layout = _Layout.of(
        max(math.ceil(total_bytes / shard_bytes), task_slots), most_pieces
    )
    block_expr = f"pmod(xxhash64(doc_id), {max(math.ceil(total_bytes / block_bytes), task_slots)}) AS block"
    # All three passes over the blocks reuse the output of this shuffle.
    blocks_df = texts_df.selectExpr("*", block_expr).repartition("block")

    def build_sketch(key: tuple, rows: pa.Table) -> pa.Table:
        return _build_block_sketch(key[0], rows, window_words, layout)

    def find_first_occurrences(rows: pa.Table, candidates: pa.Table) -> pa.Table:
        return _WindowBlock(rows, window_words).first_uses(candidates, layout)

    def remove_duplicates(rows: pa.Table, duplicates: pa.Table) -> pa.Table:
        return _WindowBlock(rows, window_words).without(duplicates)

    def cogroup_with_blocks(rows: DataFrame):
        aliased_blocks_df = blocks_df.toDF(*blocks_df.columns)
        return aliased_blocks_df.groupBy("block").cogroup(rows.groupBy("block"))

    sketches_df = blocks_df.groupBy("block").applyInArrow(
        build_sketch, _SKETCH_PIECE_SCHEMA
    )
    candidates_df = _find_repeated_keys(
        sketches_df, layout, sketch_width
    ).withColumnRenamed("source", "block")
    first_occurrences_df = cogroup_with_blocks(candidates_df).applyInArrow(
        find_first_occurrences,
        "reused boolean, high bigint, low int, doc_id bigint, slot int",
    )
    # Skew is bounded: a fingerprint has at most one row per block, however often it occurs.
    preceded_expr = f"doc_id > min(doc_id) {over(['high', 'low'])} AS preceded"
    duplicates_df = (
        first_occurrences_df.selectExpr(block_expr, "slot", "reused", preceded_expr)
        .filter("preceded OR reused")
        .groupBy("block")
        .agg(*aliased_columns(slots="collect_list(2 * slot + int(preceded))"))
    )
    return cogroup_with_blocks(duplicates_df).applyInArrow(
        remove_duplicates, RESULT_SCHEMA
    )


class _Layout(NamedTuple):
    """Partitioning of a sketch into pieces. An address is a target followed by a ``key_bytes`` key."""

    shards: int
    key_bytes: int = _KEY_BYTES

    @classmethod
    def of(cls, shards: int, most_pieces: int) -> "_Layout":
        """Return the layout with the shortest keys that has at most ``most_pieces`` targets."""
        layout = cls(shards)
        while layout.targets > max(most_pieces, 1):
            layout = cls(shards, layout.key_bytes + 1)
        return layout

    @property
    def shards_per_target(self) -> int:
        return 256 ** (self.key_bytes - _KEY_BYTES)

    @property
    def targets(self) -> int:
        return math.ceil(self.shards / self.shards_per_target)

    def addresses(self, hashes: np.ndarray) -> np.ndarray:
        """Scale hashes to the address range, preserving their order."""
        return (
            hashes // np.uint64(2**64 // (self.shards << 8 * _KEY_BYTES) + 1)
        ).astype(np.int64)

    def pieces(self, source: pa.Scalar, addresses: np.ndarray) -> pa.Table:
        """Build a sparse sketch with one row of packed keys per non-empty target.

        Each key is listed at most twice, which is enough to tell unique keys from repeated ones.
        """
        addresses = np.sort(addresses)
        addresses = np.delete(
            addresses, np.flatnonzero(addresses[2:] == addresses[:-2])
        )
        targets = addresses >> 8 * self.key_bytes
        target_starts = np.flatnonzero(run_start_mask(targets))
        keys = self._pack(addresses, np.append(target_starts, len(addresses)))
        sources = pa.repeat(source, len(target_starts))
        return pa.table(
            {"source": sources, "target": targets[target_starts], "keys": keys}
        )

    def unpack(self, pieces: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Decode pieces into a flat address array and the offsets that delimit each piece."""
        keys = pieces["keys"].combine_chunks().cast(pa.binary())
        counts = pc.binary_length(keys).to_numpy() // self.key_bytes
        data = pc.binary_join(lists([len(keys)], keys), b"")[0].as_py() + bytes(8)
        unmasked_keys = np.ndarray(counts.sum(), "<i8", data, strides=(self.key_bytes,))
        base_addresses = np.repeat(
            pieces["target"].to_numpy() << 8 * self.key_bytes, counts
        )
        return base_addresses + (
            unmasked_keys & (256**self.key_bytes - 1)
        ), counts_to_offsets(counts)

    def sift(
        self, pieces: pa.Table, predicate: Callable[[np.ndarray], np.ndarray]
    ) -> pa.Table:
        """Filter each piece's addresses by ``predicate`` and drop any pieces left empty."""
        addresses, offsets = self.unpack(pieces)
        mask = predicate(addresses)
        filtered_offsets = counts_to_offsets(mask)[offsets]
        keys = self._pack(addresses[mask], filtered_offsets)
        filtered_pieces = pieces.select(["source", "target"]).append_column(
            "keys", keys
        )
        return filtered_pieces.filter(np.diff(filtered_offsets) > 0)

    def _pack(self, addresses: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Pack the keys between each pair of consecutive offsets into one binary value."""
        data = (
            addresses.astype("<i8")
            .view(np.uint8)
            .reshape(-1, 8)[:, : self.key_bytes]
            .tobytes()
        )
        byte_offsets = (offsets * self.key_bytes).astype(np.int32)
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _build_block_sketch(
    block_id: pa.Scalar, rows: pa.Table, window_words: int, layout: _Layout
) -> pa.Table:
    words = TokenisedTexts(rows["text"], WHITESPACE)
    hashes = words.run_hashes(words.windows(window_words), window_words)
    return layout.pieces(block_id, layout.addresses(hashes))


def _find_repeated_keys(
    sketches_df: DataFrame, layout: _Layout, width: int
) -> DataFrame:
    """Merge the sketches and filter each piece to the keys estimated to repeat.

    If a target spans several shards, its pieces are first combined per group of sources and split
    by shard. This avoids shuffling many tiny rows. Results are mapped back through the same groups.
    """
    shard_layout = _Layout(layout.shards)

    def merge_shard(pieces: pa.Table) -> pa.Table:
        return shard_layout.sift(
            pieces, lambda addresses: _estimate_repeats(addresses, width)
        )

    def reshard_pieces(key: tuple, pieces: pa.Table) -> pa.Table:
        return shard_layout.pieces(key[0], layout.unpack(pieces)[0])

    def filter_to_candidates(pieces: pa.Table, candidates: pa.Table) -> pa.Table:
        return layout.sift(
            pieces,
            lambda addresses: _isin_sorted(
                addresses, shard_layout.unpack(candidates)[0]
            ),
        )

    if layout == shard_layout:
        return sketches_df.groupBy("target").applyInArrow(
            merge_shard, _SKETCH_PIECE_SCHEMA
        )
    source_group_expr = f"source div {_POOLED_BLOCKS * layout.targets} AS team"
    source_groups_df = sketches_df.selectExpr("*", source_group_expr).repartition(
        "team", "target"
    )
    resharded_df = source_groups_df.groupBy("team", "target").applyInArrow(
        reshard_pieces, _SKETCH_PIECE_SCHEMA
    )
    candidates_df = _find_repeated_keys(resharded_df, shard_layout, width).selectExpr(
        "*", f"target div {layout.shards_per_target} AS run"
    )
    grouped_pieces = source_groups_df.toDF(*source_groups_df.columns).groupBy(
        "team", "target"
    )
    return grouped_pieces.cogroup(candidates_df.groupBy("source", "run")).applyInArrow(
        filter_to_candidates, _SKETCH_PIECE_SCHEMA
    )


def _estimate_repeats(addresses: np.ndarray, width: int) -> np.ndarray:
    """Given all addresses in a shard, flag those whose count-min estimate exceeds 1."""
    is_repeated = np.ones(len(addresses), bool)
    for row in range(SKETCH_DEPTH):
        counter_indices = (
            (mix64(addresses, row) >> 32) * np.uint64(width) >> 32
        ).astype(np.int64)
        is_repeated &= (np.bincount(counter_indices) > 1)[counter_indices]
    return is_repeated


def _isin_sorted(addresses: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    candidates = np.sort(candidates)
    return np.append(candidates, -1)[candidates.searchsorted(addresses)] == addresses


class _WindowBlock:
    """A block's windows, sorted by fingerprint. A slot is the index of a distinct window."""

    def __init__(self, rows: pa.Table, window_words: int):
        self._size = window_words
        self._ids = rows["doc_id"].to_numpy()
        self._words = words = TokenisedTexts(rows["text"], WHITESPACE)
        starts = words.windows(window_words)
        hash_high = words.run_hashes(starts, window_words)
        hash_low = words.run_hashes(starts, window_words, seed=1).astype(np.int32)
        order = np.argsort(hash_high)
        is_run_start = run_start_mask(hash_high[order], hash_low[order])
        if not np.array_equal(is_run_start, run_start_mask(hash_high[order])):
            order = np.lexsort((hash_low, hash_high))
            is_run_start = run_start_mask(hash_high[order], hash_low[order])
        self._starts = starts[order]
        self._heads = np.flatnonzero(is_run_start)
        self._high = hash_high[order[is_run_start]]
        self._low = hash_low[order[is_run_start]]
        self._users = np.repeat(self._ids, words.counts)[self._starts]
        self._first_users = np.minimum.reduceat(self._users, self._heads)

    def first_uses(self, candidates: pa.Table, layout: _Layout) -> pa.Table:
        """Return each candidate window's first document in this block, flagging reuse by later ones."""
        slots = np.flatnonzero(
            _isin_sorted(layout.addresses(self._high), layout.unpack(candidates)[0])
        )
        is_reused = np.maximum.reduceat(self._users, self._heads) > self._first_users
        return pa.table(
            {
                "reused": is_reused[slots],
                "high": self._high[slots].view(np.int64),
                "low": self._low[slots],
                "doc_id": self._first_users[slots],
                "slot": slots.astype(np.int32),
            }
        )

    def without(self, duplicates: pa.Table) -> pa.Table:
        """Remove confirmed duplicate windows from the block's documents.

        Each duplicate is encoded as ``2 * slot``, plus 1 if the window must also be removed from
        the first document that contains it in this block.
        """
        duplicate_slots, preceded_flags = np.divmod(
            pc.list_flatten(duplicates["slots"]).to_numpy(), 2
        )
        is_repeated, is_preceded = np.zeros((2, len(self._heads)), bool)
        is_repeated[duplicate_slots], is_preceded[duplicate_slots] = (
            True,
            preceded_flags,
        )
        window_slots = np.repeat(
            np.arange(len(self._heads)), np.diff(self._heads, append=len(self._users))
        )
        is_later_duplicate = is_repeated[window_slots] & (
            self._users > self._first_users[window_slots]
        )
        starts = self._starts[is_preceded[window_slots] | is_later_duplicate]

        words = self._words
        coverage_deltas = np.zeros(len(words) + 1, np.int32)
        coverage_deltas[starts] += 1
        coverage_deltas[starts + self._size] -= 1
        kept_indices = np.flatnonzero(np.cumsum(coverage_deltas[:-1]) == 0)
        kept_counts = np.diff(kept_indices.searchsorted(words.first))
        return pa.table(
            {
                "doc_id": self._ids,
                "n_words": words.counts,
                "n_removed": words.counts - kept_counts,
                "kept_text": pc.binary_join(
                    lists(kept_counts, words.strings(kept_indices)), " "
                ),
            }
        )
