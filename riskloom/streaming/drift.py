"""Monitor the live topic for daily feature drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from riskloom.functions.clock import utc_day
from riskloom.functions.features import with_derived_features
from riskloom.functions.sql import aliased_columns, inline_structs, struct, total
from riskloom.operators import distances
from riskloom.operators.messages import get_valid_transactions
from riskloom.plans.drift import (
    CATEGORICAL,
    select_drift_features,
    build_drift_condition,
)
from riskloom.schemas import MONEY_FIELDS, to_ddl
from riskloom.sources.tables import read_table, materialize
from riskloom.sources.topics import open_input_topic
from riskloom.sources.versioned import UpsertTable
from riskloom.streaming.runtime import (
    StreamSettings,
    await_queries,
    start_query,
    small_state_config,
)

DAILY_DRIFT_SCHEMA = {
    "arrival_day": "date",
    "feature": "string",
    "current_n": "bigint",
    "distance": "double",
    "drifted": "boolean",
}


def start_drift_monitor(
    messages: DataFrame, reference: DataFrame, settings: StreamSettings
) -> StreamingQuery:
    """Track each categorical feature's daily distance from the reference distribution.

    The state holds a count per day and combination of categories. Each batch uses these counts to
    recompute distances for the days it updated. Reference counts are computed once, at startup.
    """
    table = UpsertTable(messages.sparkSession, settings.output)
    table.create(
        StructType.fromDDL(to_ddl(DAILY_DRIFT_SCHEMA)), ["arrival_day", "feature"]
    )
    reference_counts_df = distances.category_counts(
        select_drift_features(reference, period=0), CATEGORICAL
    )
    reference_counts_df = materialize(reference_counts_df, "reference-counts")

    def upsert_batch(counts_df: DataFrame, batch_id: int) -> None:
        counts_df.persist()
        try:
            is_updated_expr = "max(touched_at) OVER (PARTITION BY period) = max(touched_at) OVER () AS fresh"
            updated_df = counts_df.selectExpr("*", is_updated_expr).filter("fresh")
            table.upsert(
                _compute_daily_distances(reference_counts_df, updated_df), batch_id
            )
        finally:
            counts_df.unpersist()

    features_df = with_derived_features(
        get_valid_transactions(messages, ("type", *MONEY_FIELDS))
    )
    timestamped_df = features_df.selectExpr("*", "current_timestamp() AS batch_time")
    daily_counts_df = timestamped_df.groupBy(
        *aliased_columns(period=utc_day("arrived_at")), *CATEGORICAL
    ).agg(*aliased_columns(count="count(*)", touched_at="max(batch_time)"))
    writer = daily_counts_df.writeStream.outputMode("complete").foreachBatch(
        upsert_batch
    )
    with small_state_config(messages.sparkSession):
        return start_query(writer, "drift-monitor", settings)


def _compute_daily_distances(
    reference_counts_df: DataFrame, counts_df: DataFrame
) -> DataFrame:
    sample_size_exprs = {
        f"_{name}": struct(
            feature=f"'{name}'", current_n=total("count", f"{name} IS NOT NULL")
        )
        for name in CATEGORICAL
    }
    current_counts_df = distances.category_counts(
        counts_df, CATEGORICAL, weight="count"
    )
    return (
        counts_df.groupBy("period")
        .agg(*aliased_columns(**sample_size_exprs))
        .selectExpr("period", inline_structs(*sample_size_exprs))
        .join(
            distances.categorical_distances(reference_counts_df, current_counts_df),
            ["period", "feature"],
            "left",
        )
        .selectExpr(
            "period AS arrival_day",
            "feature",
            "current_n",
            "distance",
            f"{build_drift_condition()} AS drifted",
        )
    )


def stream_drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the topic's daily drift from history for transaction type and binary features."""
    settings = StreamSettings.for_one_run(spark, "drift-monitor")
    history_df = read_table(spark, data_dir, "tx_history")
    await_queries(
        start_drift_monitor(
            open_input_topic(data_dir).stream(spark), history_df, settings
        )
    )
    return UpsertTable(spark, settings.output).read()
