"""Window computations over groups that are too large for one task.

A standard window sorts each group in a single task. Here each group is split into blocks that are
processed in parallel, and only one summary row per block is combined across the group.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.sql import (
    double,
    aliased_columns,
    over,
    inline_structs,
    struct,
    with_columns,
)
from riskloom.sources.tables import materialize
from riskloom.sources.workspace import get_shuffle_parallelism, get_task_slots

EARLIER_ROWS = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
MERGED_ROWS = 5_000_000
# Accuracy of the sketch that bounds an exact quantile; its relative rank error is 1 / accuracy.
BRACKET_ACCURACY = 2000
# Sorting this many narrow rows uses about 100 MB per task.
SORTED_ROWS = 1_000_000
# A window buffers a whole block. Small blocks also hash-partition evenly across tasks.
BLOCK_ROWS = 16_384


def estimate_sort_partitions(spark: SparkSession, rows: int) -> int:
    """Estimate the partitions needed to sort ``rows`` narrow rows in memory using all cores.

    Adaptive query execution uses compressed sizes, which underestimate such rows about tenfold.
    """
    return max(math.ceil(rows / SORTED_ROWS), get_task_slots(spark))


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    block: str,
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
    lags: Mapping[str, str] | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Add running sums, running maxima and lagged values per group, excluding the current row.

    ``block`` splits each group and must be non-decreasing in ``order``. The block, keys and lagged
    values must be non-null. A group's first row gets 0 for sums and null for maxima and lags.

    If ``tasks`` is set, rows are sorted in that many partitions before the aggregates are evaluated,
    so the sort does not carry a column for each sum. ``order`` must then be a single column name.
    """
    sums, maxima, lags = sums or {}, maxima or {}, lags or {}
    exprs_by_func = {"sum": sums, "max": maxima, "last": lags}
    aggregates = [
        (name, func, expr)
        for func in exprs_by_func
        for name, expr in exprs_by_func[func].items()
    ]
    block_keys = [*keys, "_block"]
    block_window = over(block_keys, order, EARLIER_ROWS)
    group_window = over(keys, "_block", EARLIER_ROWS)

    blocked = with_columns(rows, _block=block)
    summary_exprs = {name: f"{func}({expr})" for name, func, expr in aggregates}
    summary_exprs |= {name: f"max_by({expr}, {order})" for name, expr in lags.items()}
    summaries = blocked.groupBy(*block_keys).agg(*aliased_columns(**summary_exprs))
    prefix_aggs = summaries.selectExpr(
        *block_keys,
        *(
            f"{func}({name}) {group_window} AS _carried_{name}"
            for name, func, _ in aggregates
        ),
    )
    if tasks:
        blocked = blocked.repartition(tasks, *block_keys).sortWithinPartitions(
            *block_keys, order
        )
    local_aggs = blocked.selectExpr(
        "*",
        *(
            f"{func}({expr}) {block_window} AS {name}"
            for name, func, expr in aggregates
        ),
    )
    return local_aggs.join(prefix_aggs, block_keys, "left").selectExpr(
        *rows.columns,
        *(
            f"coalesce({name}, 0) + coalesce(_carried_{name}, 0) AS {name}"
            for name in sums
        ),
        *(f"greatest({name}, _carried_{name}) AS {name}" for name in maxima),
        *(f"coalesce({name}, _carried_{name}) AS {name}" for name in lags),
    )


def partition_by_range(
    rows: DataFrame,
    *order: Column | str,
    tasks: int | None = None,
    cut_by: str | None = None,
) -> DataFrame:
    """Range-partition and materialize rows with a ``block`` for :func:`with_preceding_aggregates`.

    ``tasks`` is the number of roughly equal partitions and defaults to the session setting. If
    ``cut_by``, the sort column within a group, is given, each partition is split further into
    blocks of at most ``BLOCK_ROWS`` rows.
    """
    partitioned = (
        rows.repartitionByRange(tasks, *order)
        if tasks
        else rows.repartitionByRange(*order)
    )
    block = "spark_partition_id()"
    if cut_by:
        partitioned = partitioned.sortWithinPartitions(cut_by)
        block = f"monotonically_increasing_id() div {BLOCK_ROWS}"
    return materialize(partitioned.selectExpr("*", f"{block} AS block"), "ranges")


def top_n_rows(rows: DataFrame, count: int, *order: Column | str) -> DataFrame:
    """Return the first ``count`` rows in the given order.

    Each task computes its local top N and a single task merges them. Coalescing first keeps that
    merge within ``MERGED_ROWS``, regardless of the number of input files.
    """
    return rows.coalesce(math.ceil(MERGED_ROWS / count)).orderBy(*order).limit(count)


def hash_sample(rows: DataFrame, count: int, key: str, seed: int) -> DataFrame:
    """Return a deterministic uniform sample: the ``count`` rows whose unique ``key`` hashes lowest.

    A log2 histogram of the hashes, built from the key column alone, gives a cutoff that keeps up to
    about twice ``count`` rows. The scan stays fully parallel and the final merge is small.
    """
    hash_expr = f"shiftrightunsigned(xxhash64({key}, {seed}), 1)"
    magnitude = f"floor(log2({hash_expr} + 1D))"
    cutoff = (
        rows.groupBy(*aliased_columns(magnitude=magnitude))
        .count()
        .selectExpr("magnitude", f"sum(count) {over([], 'magnitude')} - count AS lower")
        .filter(f"lower < {count}")
        .selectExpr("max(magnitude)")
    )
    return (
        rows.filter(F.expr(magnitude) <= cutoff.scalar())
        .orderBy(F.expr(hash_expr), key)
        .limit(count)
    )


def exact_quantiles(
    rows: DataFrame, columns: Sequence[str], probability: Fraction
) -> dict[str, float | None]:
    """Return each column's smallest value whose empirical CDF reaches ``probability``, ignoring nulls.

    An approximate sketch gives lower and upper bounds. Clamping to them preserves the quantile and
    leaves so few distinct values that only a small fraction of the data is shuffled and sorted.
    """
    margin = 2 / BRACKET_ACCURACY
    percentiles = f"array({double(max(probability - margin, 0))}, {double(min(probability + margin, 1))})"
    sketches = (
        f"struct(count({name}), percentile_approx(double({name}), {percentiles}, {BRACKET_ACCURACY}))"
        for name in columns
    )
    quantiles, candidates = {}, []
    for name, (count, bounds) in zip(
        columns, rows.selectExpr(*sketches).first(), strict=True
    ):
        low, high = bounds or (None, None)
        quantiles[name] = low
        if low != high:
            clamped = f"least(greatest(double({name}), {double(low)}), {double(high)})"
            num_blocks = get_shuffle_parallelism(rows.sparkSession)
            candidates.append(
                struct(
                    name=f"'{name}'",
                    rank=f"{math.ceil(count * probability)}L",
                    value=f"if({name} IS NULL, NULL, {clamped})",
                    block=f"width_bucket({clamped}, {double(low)}, {double(high)}, {num_blocks})",
                )
            )
    if candidates:
        values = rows.selectExpr(inline_structs(*candidates)).filter(
            "value IS NOT NULL"
        )
        counts = values.groupBy("name", "rank", "value", "block").agg(
            *aliased_columns(copies="count(*)")
        )
        ranked = with_preceding_aggregates(
            counts, ["name"], "value", "block", sums={"smaller": "copies"}
        )
        quantile_df = ranked.filter(
            "smaller < rank AND rank <= smaller + copies"
        ).select("name", "value")
        quantiles.update(quantile_df.collect())
    return quantiles
