"""Jobs that build and maintain the transaction store used for investigations.

Every change is atomic and idempotent.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.clock import timestamp_literal, utc_date
from riskloom.functions.decisions import with_decisions
from riskloom.functions.sql import finite_or_null, aliased_columns, with_columns
from riskloom.models.ensemble import Model
from riskloom.models.registry import load_latest_model
from riskloom.models.scoring import score
from riskloom.operators import messages
from riskloom.operators.recency import WEEK, get_last_write_time
from riskloom.schemas import MESSAGE_KEY, MONEY_FIELDS, TRANSACTION_SCHEMA
from riskloom.sources.store import STORE_COLUMNS, TransactionStore
from riskloom.sources.tables import read_table, materialize, write_table
from riskloom.sources.versioned import VersionedTable
from riskloom.sources.workspace import checkpoint_df, new_run_dir

RETENTION = timedelta(days=30)


def _build_store(
    spark: SparkSession, data_dir: str, output: str | None
) -> TransactionStore:
    store = TransactionStore(spark, output or new_run_dir(spark, "store"))
    store.load(read_table(spark, data_dir, "scored_transactions"))
    return store


def summarize_layout(store: TransactionStore) -> DataFrame:
    """Summarize the store's contents by day and risk level."""
    return (
        store.read()
        .groupBy("processed_day", "risk_level")
        .agg(
            *aliased_columns(
                transactions="count(*)",
                rule_hits="count_if(rule_engine_flag)",
                min_amount=f"min({finite_or_null('amount')})",
                max_amount=f"max({finite_or_null('amount')})",
                first_processed_at="min(processed_at)",
                last_processed_at="max(processed_at)",
            )
        )
    )


def build_store_layout(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write scored transactions and their decisions to a query-optimized store and summarize it."""
    return summarize_layout(_build_store(spark, data_dir, output))


def expire(
    store: TransactionStore, now: datetime, retention: timedelta = RETENTION
) -> DataFrame:
    """Delete rows processed more than ``retention`` before ``now`` and return counts per day.

    Older partitions are dropped entirely. Only the partition containing the cutoff is rewritten.
    """
    before_df = checkpoint_df(store.read().groupBy("processed_day").count())
    cutoff = now - retention
    cutoff_day = utc_date(cutoff).isoformat()
    affected_partitions = {day for day in store.partitions() if day <= cutoff_day}
    if affected_partitions:
        retained_df = store.read({cutoff_day}).filter(
            f"processed_at >= {timestamp_literal(cutoff)}"
        )
        store.replace(retained_df, affected_partitions)
        store.reclaim()
    after_df = (
        store.read()
        .groupBy("processed_day")
        .agg(*aliased_columns(kept="count(*)", oldest_kept="min(processed_at)"))
    )
    return before_df.join(after_df, "processed_day", "left").select(
        "processed_day",
        *aliased_columns(
            kept_rows="coalesce(kept, 0)", expired_rows="count - coalesce(kept, 0)"
        ),
        "oldest_kept",
    )


def expire_old_transactions(
    spark: SparkSession,
    data_dir: str,
    now: datetime | None = None,
    retention: timedelta = RETENTION,
    output: str | None = None,
) -> DataFrame:
    """Build a store and apply the retention policy, by default as of the store's last write."""
    now = now or get_last_write_time(read_table(spark, data_dir, "scored_transactions"))
    return expire(_build_store(spark, data_dir, output), now, retention)


def rescore(store: TransactionStore, model: Model, since: datetime) -> None:
    """Rescore rows processed after ``since`` with ``model`` and recompute their decisions.

    Only the affected partitions are rewritten, row by row, so the merge needs no join. The old risk
    level is saved as ``previous_risk_level``. Rows already scored by this model are unchanged.
    """
    affected_partitions = {
        day for day in store.partitions() if day >= utc_date(since).isoformat()
    }
    existing_df = store.read(affected_partitions)
    needs_rescore = f"processed_at > {timestamp_literal(since)} AND NOT model_version <=> {model.version}"
    # Scoring converts non-finite values to null, but the store must keep the original values.
    stale_df = with_columns(
        existing_df.filter(needs_rescore),
        previous_risk_level="risk_level",
        as_stored=f"struct({', '.join(MONEY_FIELDS)})",
    )
    rescored_df = with_columns(
        with_decisions(score(stale_df, model)),
        **{name: f"as_stored.{name}" for name in MONEY_FIELDS},
    )
    store.replace(
        existing_df.filter(f"NOT ({needs_rescore})").union(
            rescored_df.select(*STORE_COLUMNS)
        ),
        affected_partitions,
    )
    store.reclaim()


def rescore_store_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a store and rescore its last week of transactions with the latest model."""
    model = load_latest_model(spark, data_dir)
    store = _build_store(spark, data_dir, output)
    rescore(
        store,
        model,
        get_last_write_time(read_table(spark, data_dir, "scored_transactions")) - WEEK,
    )
    return store.read().selectExpr(
        "doc_id",
        "model_version",
        f"{finite_or_null('fraud_probability')} AS fraud_probability",
        "risk_level",
        "coalesce(previous_risk_level, risk_level) AS previous_risk_level",
    )


def redrive(
    dead_letters_df: DataFrame, store: TransactionStore, model: Model
) -> DataFrame:
    """Score repairable dead letters and insert them into the store; return the rest unchanged.

    Messages whose partition and offset are already in the store are skipped.
    """
    parsed_df = materialize(
        messages.with_repaired_transactions(dead_letters_df), "redrive"
    )
    scored_df = with_decisions(score(parsed_df.filter("step IS NOT NULL"), model))
    store.add_new(with_columns(scored_df, processed_at="current_timestamp()"))
    return parsed_df.filter("step IS NULL").select(*dead_letters_df.columns)


def redrive_dead_letters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reprocess dead letters with a repairable ``step`` and report every dead letter's outcome."""
    output = output or new_run_dir(spark, "redrive")
    model = load_latest_model(spark, data_dir)
    store = TransactionStore(spark, f"{output}/store")
    dead_letter_table = VersionedTable(spark, f"{output}/dead_letters")
    dead_letters_df = messages.dead_letters(
        read_table(spark, data_dir, "tx_messages", "msg_offset")
    )
    dead_letter_table.overwrite(redrive(dead_letters_df, store, model))
    repaired_df = store.read().selectExpr(
        *MESSAGE_KEY, "true AS repaired", "step", "fraud_probability"
    )
    unrepaired_df = dead_letter_table.read().selectExpr(
        *MESSAGE_KEY, "false AS repaired"
    )
    return repaired_df.unionByName(unrepaired_df, allowMissingColumns=True)


def deduplicate_transactions(scored_df: DataFrame) -> DataFrame:
    """Return the earliest row for each transaction, with ``copies`` and ``last_written_at``.

    Uses an aggregate instead of a window so any number of duplicates combine before the shuffle.
    The grouping key starts with a hash so the sort resolves most comparisons on a single number.
    """
    key_cols = [name for name in TRANSACTION_SCHEMA if name not in MONEY_FIELDS]
    money_key_exprs = {f"_{name}": finite_or_null(name) for name in MONEY_FIELDS}
    value_cols = [
        name
        for name in scored_df.columns
        if name not in ("processed_at", "doc_id", *key_cols)
    ]
    output_cols = [
        name if name in key_cols else f"kept.{name}" for name in scored_df.columns
    ]
    hash_expr = f"xxhash64({', '.join([*key_cols, *money_key_exprs.values()])})"
    return (
        scored_df.groupBy(
            *aliased_columns(_hash=hash_expr, **money_key_exprs), *key_cols
        )
        .agg(
            *aliased_columns(
                kept=f"min(struct(processed_at, doc_id, {', '.join(value_cols)}))",
                copies="count(*)",
                last_written_at="max(processed_at)",
            )
        )
        .selectExpr(*output_cols, "copies", "last_written_at")
    )


def remove_store_duplicates(store: TransactionStore) -> None:
    """Deduplicate the store in place, keeping the earliest row for each transaction."""
    store.overwrite(deduplicate_transactions(store.read()).select(*STORE_COLUMNS))


def dedupe_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a copy of the store without the duplicates caused by batch retries."""
    deduplicated_df = deduplicate_transactions(
        read_table(spark, data_dir, "scored_transactions")
    )
    saved_df = write_table(
        deduplicated_df, output or new_run_dir(spark, "cleaned-store")
    )
    return saved_df.select("doc_id", "processed_at", "copies", "last_written_at")
