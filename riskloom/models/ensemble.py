"""Boosted-tree model definition and vectorised batch inference."""

import functools
import itertools
import operator
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from riskloom.errors import ModelError
from riskloom.functions.features import FEATURES

WORD_BITS = 64
# Rows per chunk, small enough for their bitmasks to stay in the CPU cache.
CHUNK_ROWS = 256
# Trees per group. Lookup table size grows quadratically with the number of trees in a group.
GROUP_TREES = 100
# Size limit for the lookup tables, which are sent to every executor.
MOST_TABLE_BYTES = 256 << 20


class Node(NamedTuple):
    """A tree node. Leaves hold only a value; split nodes go left when feature < threshold."""

    feature_idx: int | None = None
    threshold: float | None = None
    left_node: int | None = None
    right_node: int | None = None
    leaf_value: float | None = None


@dataclass(frozen=True)
class Model:
    """A tree ensemble with everything needed for scoring, including its type encoding."""

    version: int
    base_margin: float
    feature_cols: Sequence[str]
    type_mapping: Mapping[str, int]
    trees: Sequence[Sequence[Node]]

    def __post_init__(self) -> None:
        unknown_features = [name for name in self.feature_cols if name not in FEATURES]
        if unknown_features:
            raise ModelError(
                f"model {self.version} lists features without an input: {unknown_features}"
            )
        if not self.trees:
            raise ModelError(f"model {self.version} has no trees")

    def split_counts(self) -> dict[str, int]:
        """Return the number of splits on each feature."""
        split_features = [node.feature_idx for tree in self.trees for node in tree]
        return {
            name: split_features.count(index)
            for index, name in enumerate(self.feature_cols)
        }


def build_margin_function(
    model: Model, staged: bool = False
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that maps a feature matrix (``FEATURES`` x rows, no NaN) to row margins.

    With ``staged``, it returns the cumulative margin after every tree, not just the final margin.

    Scoring uses bitmasks instead of tree traversal, based on QuickScorer (Lucchese et al., SIGIR
    2015). Each leaf is one bit, and a per-feature lookup table maps a value to its reachable leaves.
    ANDing the masks of all features gives one set bit per tree. The function closes over plain
    arrays, so executors need numpy but not this package.
    """
    group_fns = []
    total_bytes = 0
    base_margin = model.base_margin
    for trees in itertools.batched(model.trees, GROUP_TREES):
        sum_leaf_values, table_bytes = _compile_tree_group(
            replace(model, trees=trees), staged
        )
        group_fns.append(sum_leaf_values)
        if (total_bytes := total_bytes + table_bytes) > MOST_TABLE_BYTES:
            raise ModelError(
                f"model {model.version} needs over {MOST_TABLE_BYTES} bytes to score"
            )

    def compute_margins(matrix: np.ndarray) -> np.ndarray:
        if not staged:
            return (
                sum(sum_leaf_values(matrix) for sum_leaf_values in group_fns)
                + base_margin
            )
        stages = [np.full((matrix.shape[1], 1), base_margin)]
        for sum_leaf_values in group_fns:
            stages.append(sum_leaf_values(matrix) + stages[-1][:, -1:])
        return np.hstack(stages[1:])

    return compute_margins


def _compile_tree_group(
    model: Model, staged: bool
) -> tuple[Callable[[np.ndarray], np.ndarray], int]:
    """Return a function that sums each row's leaf values, and its lookup tables' size in bytes."""
    low, high, values, last_word_idx = _pack_leaf_bounds(model)
    tables = [
        _build_leaf_masks(low[..., index], high[..., index])
        for index in range(len(FEATURES))
    ]
    # If a tree spans several words, those with no bit set index the zero padding after their values.
    leaf_values = np.pad(values, ((0, 0), (0, 1))).ravel()
    word_offsets = np.arange(len(values)) * (WORD_BITS + 1)
    num_trees = len(model.trees)
    chunk_rows = CHUNK_ROWS

    def sum_leaf_values(matrix: np.ndarray) -> np.ndarray:
        num_rows = matrix.shape[1]
        lookups = [
            (masks, np.searchsorted(thresholds, column, side="right"))
            for (thresholds, masks), column in zip(tables, matrix, strict=True)
        ]
        result = np.empty((num_rows, num_trees) if staged else num_rows)
        for start in range(0, num_rows, chunk_rows):
            chunk = slice(start, start + chunk_rows)
            feature_masks = (masks.take(bins[chunk], axis=0) for masks, bins in lookups)
            exit_leaf_mask = functools.reduce(operator.iand, feature_masks)
            scores = leaf_values.take(
                word_offsets + np.bitwise_count(exit_leaf_mask - np.uint64(1))
            )
            result[chunk] = (
                scores.cumsum(axis=1)[:, last_word_idx]
                if staged
                else scores.sum(axis=1)
            )
        return result

    return sum_leaf_values, leaf_values.nbytes + sum(
        thresholds.nbytes + masks.nbytes for thresholds, masks in tables
    )


def _iter_leaves(
    model: Model, tree: Sequence[Node]
) -> Iterator[tuple[list, list, float]]:
    """Yield each leaf's per-feature bounds (``low <= x < high``) and its value."""
    stack = [(0, [-np.inf] * len(FEATURES), [np.inf] * len(FEATURES))]
    while stack:
        node_idx, low, high = stack.pop()
        node = tree[node_idx]
        if node.feature_idx is None:
            yield low, high, node.leaf_value
            continue
        feature = FEATURES.index(model.feature_cols[node.feature_idx])
        left_high, right_low = list(high), list(low)
        left_high[feature] = min(high[feature], node.threshold)
        right_low[feature] = max(low[feature], node.threshold)
        stack += [(node.left_node, low, left_high), (node.right_node, right_low, high)]


def _pack_leaf_bounds(
    model: Model,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return leaf bounds and values indexed by (word, bit), and each tree's last word index."""
    tree_leaves = [list(_iter_leaves(model, tree)) for tree in model.trees]
    word_ends = np.cumsum([-(-len(leaves) // WORD_BITS) for leaves in tree_leaves])
    num_slots = word_ends[-1] * WORD_BITS
    low = np.full((num_slots, len(FEATURES)), np.inf)
    high = np.full((num_slots, len(FEATURES)), -np.inf)
    values = np.zeros(num_slots)
    for first_word, leaves in zip([0, *word_ends[:-1]], tree_leaves, strict=True):
        leaf_slots = slice(first_word * WORD_BITS, first_word * WORD_BITS + len(leaves))
        low[leaf_slots], high[leaf_slots], values[leaf_slots] = zip(
            *leaves, strict=True
        )
    shape = (word_ends[-1], WORD_BITS)
    return (
        low.reshape(*shape, -1),
        high.reshape(*shape, -1),
        values.reshape(shape),
        word_ends - 1,
    )


def _build_leaf_masks(
    low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature's split thresholds and the bitmask of reachable leaves for each bin."""
    bounds = np.union1d(low, high)
    thresholds = bounds[np.isfinite(bounds)]
    bin_starts = np.concatenate([[-np.inf], thresholds])[:, None, None]
    masks = np.packbits(
        (low <= bin_starts) & (bin_starts < high), axis=2, bitorder="little"
    )
    return thresholds, np.ascontiguousarray(masks).view("<u8")[..., 0]
