"""End-to-end pipelines that chain several jobs as they run in a deployment."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.decisions import MODEL_THRESHOLD
from riskloom.functions.features import IS_LABELLED
from riskloom.functions.sql import aliased_columns
from riskloom.models.registry import load_latest_model
from riskloom.models.training import DEFAULT_TRAINING_SETTINGS, TrainingSettings
from riskloom.plans.ingest import load_ledger_csv
from riskloom.plans.training import train
from riskloom.schemas import MESSAGE_KEY
from riskloom.sources.store import TransactionStore
from riskloom.sources.tables import table_path, write_table
from riskloom.sources.topics import FolderTopic, open_input_topic
from riskloom.sources.workspace import new_run_dir
from riskloom.streaming.replay import replay
from riskloom.streaming.runtime import StreamSettings, await_queries
from riskloom.streaming.scoring import read_scored, start_scoring


def summarize_by_risk_level(scored_df: DataFrame) -> DataFrame:
    """Aggregate scored transactions by risk level."""
    return scored_df.groupBy("risk_level").agg(
        *aliased_columns(
            transactions="count(*)",
            rule_hits="count_if(rule_engine_flag)",
            labelled_frauds="count_if(isFraud = 1)",
            total_amount="sum(amount)",
            avg_fraud_score="avg(fraud_probability)",
        )
    )


def ledger_to_store(
    spark: SparkSession,
    ledger_path: str,
    registry_dir: str,
    run_dir: str,
    threshold: float = MODEL_THRESHOLD,
) -> DataFrame:
    """Replay a ledger to ``run_dir``/topic, score it into ``run_dir``/store, and return a summary.

    Each stage checkpoints under ``run_dir``, so a rerun resumes where the previous run stopped.
    """
    model = load_latest_model(spark, registry_dir)
    topic = FolderTopic(f"{run_dir}/topic")
    settings = StreamSettings(f"{run_dir}/store", f"{run_dir}/checkpoints/store")
    replay(spark, ledger_path, topic.path, run_dir)
    await_queries(start_scoring(topic.stream(spark), model, settings, threshold))
    return summarize_by_risk_level(read_scored(spark, settings.output))


def ledger_to_store_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ledger-to-store pipeline and summarize the store by risk level."""
    ledger_path = table_path(data_dir, "ledger_lines")
    return ledger_to_store(
        spark, ledger_path, data_dir, new_run_dir(spark, "ledger-to-store")
    )


def archive(scoring_output: str, store: TransactionStore, since: date) -> None:
    """Merge scoring output processed on or after ``since`` into the investigators' store.

    The stream writes a few small files per batch; this compacts them into large, sorted files that
    can be searched, rescored and expired. The merge is idempotent. Messages are deduplicated by
    partition and offset, so a store must only receive messages from a single topic.
    """
    scored_df = read_scored(store.spark, scoring_output).filter(
        f"processed_day >= DATE '{since}'"
    )
    store.add_new(
        scored_df, {day for day in store.partitions() if day >= since.isoformat()}
    )


def archive_scored_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the topic, archive the result in an investigators' store, and summarize that store."""
    run_dir = new_run_dir(spark, "archive")
    start_date = datetime.now(UTC).date()
    settings = StreamSettings.under(run_dir)
    store = TransactionStore(spark, f"{run_dir}/store")
    model = load_latest_model(spark, data_dir)
    await_queries(
        start_scoring(open_input_topic(data_dir).stream(spark), model, settings)
    )
    archive(settings.output, store, since=start_date)
    return summarize_by_risk_level(store.read())


def train_deploy_and_score(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    training: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
) -> DataFrame:
    """Train on the raw ledger, then score the topic using only the saved model artifacts."""
    output = output or new_run_dir(spark, "deployment")
    # Materialize the parsed rows: training reads them several times, and parsing is expensive.
    labelled_df = write_table(
        load_ledger_csv(spark, data_dir).filter(IS_LABELLED), f"{output}/ledger"
    )
    train(labelled_df, "line_id", f"{output}/models", training)
    settings = StreamSettings.under(f"{output}/scoring")
    model = load_latest_model(spark, f"{output}/models")
    await_queries(
        start_scoring(open_input_topic(data_dir).stream(spark), model, settings)
    )
    scored_df = read_scored(spark, settings.output)
    return scored_df.select(*MESSAGE_KEY, "isFraud", "fraud_probability", "model_flag")
