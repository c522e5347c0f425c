"""Deterministic stratified splits with exact sizes, computed without sorting or shuffling rows.

Within each label, row order is defined by the MD5 of the row ID and a seed. Finding the hash at
each split boundary reduces the split to a simple comparison that any later scan can apply.
"""

from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskloom.functions.features import IS_LABELLED
from riskloom.functions.sql import aliased_columns, with_columns

SEED = 42
TEST_PERCENT = 20
MD5_DIGITS = 32
# Hex digits resolved per pass. Each pass collects at most 16 ** 3 counts per boundary.
DIGITS_PER_PASS = 3


def get_test_size(row_count: int) -> int:
    """Return ``TEST_PERCENT`` percent of a label's row count, rounded to the nearest integer."""
    return (row_count * TEST_PERCENT + 50) // 100


def with_split(transactions: DataFrame, key: str, seed: int = SEED) -> DataFrame:
    """Return labelled rows with a ``split`` column ('test' or 'train'). ``key`` must be unique."""
    split_index = _build_split_index_expr(
        transactions, key, seed, lambda n: [get_test_size(n)]
    )
    return with_columns(
        transactions.filter(IS_LABELLED),
        split=f"if({split_index} = 0, 'test', 'train')",
    )


def with_folds(
    transactions: DataFrame, key: str, num_folds: int, seed: int = SEED
) -> DataFrame:
    """Return labelled rows with a 0-based ``fold``. Per label, fold sizes differ by at most one."""
    fold_index = _build_split_index_expr(
        transactions,
        key,
        seed,
        lambda n: [n * k // num_folds for k in range(1, num_folds)],
    )
    return with_columns(transactions.filter(IS_LABELLED), fold=fold_index)


@dataclass
class _SplitBoundary:
    """A cutoff after all hashes below ``prefix`` and the first ``remaining`` that start with it."""

    label: int
    remaining: int
    prefix: str = ""

    def narrow(self, histogram: Sequence[tuple[str, int]]) -> None:
        for prefix, count in histogram:
            if prefix.startswith(self.prefix):
                if self.remaining < count:
                    self.prefix = prefix
                    return
                self.remaining -= count


def _build_split_index_expr(
    df: DataFrame, key: str, seed: int, get_offsets: Callable[[int], list[int]]
) -> str:
    """Build a SQL expression for a row's split index: the boundary count at or below its hash.

    ``get_offsets`` maps a label's row count to the number of rows before each boundary. Each pass
    narrows the search range by a factor of 4096, so four passes suffice for a trillion rows.
    """
    digest = f"md5(concat(string({key}), ':{seed}'))"
    hashed = df.filter(IS_LABELLED).select(
        *aliased_columns(label="isFraud", digest=digest)
    )
    boundaries, prefixes, prefix_len = [], {""}, 0
    while prefixes and prefix_len < MD5_DIGITS:
        histograms = _count_hash_prefixes(hashed, prefixes, prefix_len)
        if not prefix_len:
            totals = {
                label: sum(n for _, n in counts) for label, counts in histograms.items()
            }
            boundaries = [
                _SplitBoundary(label, n)
                for label in totals
                for n in get_offsets(totals[label])
            ]
        for boundary in boundaries:
            if boundary.remaining:
                boundary.narrow(histograms[boundary.label])
        prefixes = {boundary.prefix for boundary in boundaries if boundary.remaining}
        prefix_len += DIGITS_PER_PASS
    indicators = [
        f"int(isFraud = {b.label} AND {digest} >= '{b.prefix}')" for b in boundaries
    ]
    return f"({' + '.join(indicators) or '0'})"


def _count_hash_prefixes(
    hashed: DataFrame, prefixes: Collection[str], prefix_len: int
) -> dict[int, list[tuple[str, int]]]:
    """Return a sorted histogram per label of the next-level hash prefixes under ``prefixes``."""
    prefix_list = ", ".join(f"'{prefix}'" for prefix in sorted(prefixes))
    filtered = (
        hashed.filter(f"left(digest, {prefix_len}) IN ({prefix_list})")
        if prefix_len
        else hashed
    )
    grouped = filtered.groupBy(
        "label",
        *aliased_columns(prefix=f"left(digest, {prefix_len + DIGITS_PER_PASS})"),
    )
    histograms = defaultdict(list)
    for label, prefix, count in sorted(grouped.count().collect()):
        histograms[label].append((prefix, count))
    return histograms
