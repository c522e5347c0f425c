"""Salted joins and group aggregations for tables with skewed keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import aliased_columns, over, with_columns
from riskloom.sources.workspace import get_shuffle_parallelism

# Any other key has under 1 / MAX_HOT_KEYS of the rows and is left to adaptive query execution.
MAX_HOT_KEYS = 200


class HotKeys:
    """Skewed keys that would overload a shuffle partition, found with a one-pass top-k sketch."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._keys = tuple(keys)
        self._hash = f"xxhash64({', '.join(keys)})"
        self._salts = get_shuffle_parallelism(rows.sparkSession)
        top_k_expr = f"approx_top_k({self._hash}, {MAX_HOT_KEYS})"
        row_count, candidates = rows.selectExpr("count(*)", top_k_expr).first()
        self._hot = [
            f"{key}L"
            for key, count in candidates
            if 2 * count * self._salts > row_count
        ]

    def join(
        self,
        skewed_df: DataFrame,
        other_df: DataFrame,
        how: str = "inner",
        where: str = "true",
    ) -> DataFrame:
        """Run a salted join on the keys and ``where``. Key names and types must match across sides.

        Hot-key rows in ``skewed_df`` are salted across all partitions, and the few matching rows in
        ``other_df`` are replicated for each salt. The choice of hot keys never affects the result.
        """
        keys = self._keys
        if self._hot:
            num_salts = (
                f"if({self._hash} IN ({', '.join(self._hot)}), {self._salts}, 1)"
            )
            # Salt by partition ID because a row hash would give duplicate rows the same salt.
            skewed_df = with_columns(
                skewed_df, _salt=f"spark_partition_id() % {num_salts}"
            )
            other_df = other_df.selectExpr(
                "*", f"explode(sequence(0, {num_salts} - 1)) AS _salt"
            )
            keys += ("_salt",)
        aliases = {key: f"_other_{key}" for key in keys}
        condition = " AND ".join(
            [*(f"{key} = {alias}" for key, alias in aliases.items()), where]
        )
        joined = skewed_df.join(
            other_df.withColumnsRenamed(aliases), F.expr(condition), how
        )
        return joined.drop("_salt", *aliases.values())


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    sums: Mapping[str, str] | None = None,
    minima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add group-level sums and minima to each row. The grouping keys must not be null.

    Groups are salted by the hash of ``salt_by``, which should have high cardinality in each group.
    """
    aggregates = [(name, "sum", expr) for name, expr in (sums or {}).items()]
    aggregates += [(name, "min", expr) for name, expr in (minima or {}).items()]
    salted_keys = [*keys, "_salt"]
    num_salts = get_shuffle_parallelism(rows.sparkSession)
    salted = with_columns(rows, _salt=f"pmod(xxhash64({salt_by}), {num_salts})")
    partial_aggs = salted.groupBy(*salted_keys).agg(
        *aliased_columns(
            **{name: f"{agg_func}({expr})" for name, agg_func, expr in aggregates}
        )
    )
    group_aggs = partial_aggs.selectExpr(
        *salted_keys,
        *(
            f"{agg_func}({name}) {over(keys)} AS {name}"
            for name, agg_func, _ in aggregates
        ),
    )
    return salted.join(group_aggs, salted_keys, "left").drop("_salt")
