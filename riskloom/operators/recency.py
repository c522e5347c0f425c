"""Select a store's recent records, relative to its last write rather than wall-clock time."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from riskloom.functions.clock import EPOCH, from_micros, timestamp_literal, utc_date
from riskloom.functions.sql import aliased_columns
from riskloom.operators.ordered import top_n_rows
from riskloom.schemas import SCORED_TRANSACTION_SCHEMA
from riskloom.sources.store import TransactionStore
from riskloom.sources.tables import read_table, table_path

WEEK = timedelta(hours=168)


def get_last_write_time(scored: DataFrame) -> datetime:
    """Return the maximum ``processed_at``, or the epoch if there are no rows."""
    micros = scored.selectExpr("unix_micros(max(processed_at))").first()[0]
    return EPOCH if micros is None else from_micros(micros)


def build_recency_filter(scored: DataFrame, lookback: timedelta) -> str:
    """Build a pushdown-friendly predicate for rows newer than the last write minus ``lookback``."""
    return f"processed_at > {timestamp_literal(get_last_write_time(scored) - lookback)}"


def read_latest_partitions(
    spark: SparkSession, data_dir: str, min_rows: int
) -> DataFrame:
    """Read enough partitions to include the latest ``min_rows`` scored transactions.

    For a date-partitioned store, only the most recent partitions are read, with row counts taken
    from the file footers. An unpartitioned table is read in full.
    """
    store = TransactionStore(spark, table_path(data_dir, "scored_transactions"))
    dates = sorted(store.partitions(), reverse=True)
    num_partitions = 1
    if not dates:
        return read_table(spark, data_dir, "scored_transactions")
    while (
        num_partitions < len(dates)
        and store.read(dates[:num_partitions]).count() < min_rows
    ):
        num_partitions *= 2
    return store.since(dates[:num_partitions][-1]).selectExpr(
        *SCORED_TRANSACTION_SCHEMA
    )


def read_recent_transactions(
    spark: SparkSession, data_dir: str, lookback: timedelta
) -> DataFrame:
    """Read scored rows newer than the last write minus ``lookback``, pruning older partitions."""
    df = read_latest_partitions(spark, data_dir, 1)
    cutoff = get_last_write_time(df) - lookback
    store = TransactionStore(spark, table_path(data_dir, "scored_transactions"))
    if store.exists():
        df = store.since(utc_date(cutoff).isoformat()).selectExpr(
            *SCORED_TRANSACTION_SCHEMA
        )
    return df.filter(f"processed_at > {timestamp_literal(cutoff)}")


def newest(scored: DataFrame, limit: int) -> DataFrame:
    """Return the same rows as :func:`get_latest_records`, optimized for large tables.

    A first pass reads only the timestamp column and counts rows per minute to find a cutoff. The
    full-row scan then skips every row group older than that cutoff.
    """
    minute_counts = scored.groupBy(
        *aliased_columns(minute="floor(unix_seconds(processed_at) / 60)")
    ).count()
    cutoff = (
        minute_counts.orderBy(desc("minute"))
        .limit(limit)
        .selectExpr("minute", "sum(count) OVER (ORDER BY minute DESC) - count AS newer")
        .filter(f"newer < {limit}")
        .selectExpr("timestamp_seconds(min(minute) * 60)")
    )
    return get_latest_records(
        scored.filter(col("processed_at") >= cutoff.scalar()), limit
    )


def get_latest_records(df: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` rows with a ``position``, breaking ties by lowest ``doc_id``."""
    return top_n_rows(df, limit, desc("processed_at"), "doc_id").selectExpr(
        "row_number() OVER (ORDER BY processed_at DESC, doc_id) AS position", "*"
    )
