"""Transaction store searches for investigators, with results ranked newest first."""

import functools
import math
from collections.abc import Mapping
from datetime import UTC, date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from riskloom.functions.features import nullify_non_finite
from riskloom.operators.ordered import partition_by_range, with_preceding_aggregates
from riskloom.sources.store import TransactionStore
from riskloom.sources.tables import read_table
from riskloom.sources.workspace import new_run_dir

RESULT_COLUMNS = (
    "doc_id",
    "processed_at",
    "type",
    "nameOrig",
    "nameDest",
    "amount",
    "fraud_probability",
    "fraud_flag",
    "risk_level",
)

# One search per access pattern, plus one that combines them.
STANDARD_SEARCHES = {
    "day": {"days": (date(2025, 5, 14), date(2025, 5, 14))},
    "hours": {
        "times": (
            datetime(2025, 5, 10, 23, tzinfo=UTC),
            datetime(2025, 5, 11, 9, 30, tzinfo=UTC),
        )
    },
    "risk": {"risk_levels": ["HIGH"]},
    "flag": {"types": ["PAYMENT", "CASH_OUT"], "flagged": True},
    "amount": {"amounts": (200_000, 210_000)},
    "sender": {"sender": "C70004218"},
    "combined": {
        "sender": "C70004218",
        "times": (
            datetime(2025, 5, 1, tzinfo=UTC),
            datetime(2025, 5, 15, 22, tzinfo=UTC),
        ),
        "risk_levels": ["LOW"],
        "flagged": False,
        "types": ["TRANSFER"],
        "amounts": (10_000, math.inf),
    },
}


def search(
    store: TransactionStore, searches: Mapping[str, Mapping[str, Any]]
) -> DataFrame:
    """Run each named :meth:`TransactionStore.lookup` and return all matches with a ``position``.

    Rows are ranked newest first, with ties broken by ascending ``doc_id``. A search may match most
    of the store, so row numbering is distributed across range partitions.
    """
    match_dfs = (
        store.lookup(**criteria).select(lit(name).alias("search_name"), *RESULT_COLUMNS)
        for name, criteria in searches.items()
    )
    results_df = nullify_non_finite(functools.reduce(DataFrame.union, match_dfs))
    ranked_df = with_preceding_aggregates(
        partition_by_range(results_df, "search_name", desc("processed_at"), "doc_id"),
        keys=["search_name"],
        order="processed_at DESC, doc_id",
        block="block",
        sums={"newer": "1"},
    )
    return ranked_df.selectExpr("search_name", "newer + 1 AS position", *RESULT_COLUMNS)


def store_lookup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the store once, then search it by time, risk level, flag, type, amount and sender."""
    store = TransactionStore(spark, output or new_run_dir(spark, "store"))
    store.load(read_table(spark, data_dir, "scored_transactions"))
    return search(store, STANDARD_SEARCHES)
