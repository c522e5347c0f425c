"""Batch ingestion and auditing of the platform's two inputs: the CSV ledger and the topic."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.clock import MICROSECOND, micros_between, utc_day
from riskloom.functions.sql import aliased_columns
from riskloom.operators import ledger, messages
from riskloom.operators.ordered import with_preceding_aggregates
from riskloom.schemas import MESSAGE_KEY, TRANSACTION_SCHEMA
from riskloom.sources.tables import require_table, read_table, write_table
from riskloom.sources.workspace import new_run_dir

# Process topic partitions in blocks of 2 ** 18 offsets to spread a hot partition across tasks.
OFFSET_BLOCK = "shiftright(msg_offset, 18)"


def import_ledger(spark: SparkSession, csv_path: str, output: str) -> DataFrame:
    """Write CSV files to a ledger table, with line IDs that increase within each file.

    Lines are stored unparsed; validation is left to each downstream job.
    """
    lines_df = spark.read.text(str(require_table(spark, csv_path))).select(
        *aliased_columns(
            line_id="monotonically_increasing_id()",
            file_name="_metadata.file_name",
            line_text="value",
        )
    )
    return write_table(lines_df, output)


def load_ledger_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the ledger for training, keeping every record and setting malformed fields to null."""
    return ledger.parse_transactions_lenient(
        read_table(spark, data_dir, "ledger_lines", "line_id")
    )


def ledger_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine the lines that the replay would skip, each with its first validation error."""
    lines_df = read_table(spark, data_dir, "ledger_lines")
    return write_table(
        ledger.get_rejected_lines(lines_df), output or new_run_dir(spark, "quarantine")
    )


def parse_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the topic's valid messages into transactions."""
    topic_df = read_table(spark, data_dir, "tx_messages", "msg_offset")
    return messages.get_valid_transactions(topic_df).select(
        *MESSAGE_KEY, *TRANSACTION_SCHEMA
    )


def message_schema_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count schema violations by field and problem, with the first and last arrival times."""
    topic_df = read_table(spark, data_dir, "tx_messages", "msg_offset")
    return (
        messages.find_schema_violations(topic_df)
        .groupBy("field", "problem")
        .agg(
            *aliased_columns(
                messages="count(*)",
                first_arrived_at="min(arrived_at)",
                last_arrived_at="max(arrived_at)",
            )
        )
    )


def find_offset_gaps(topic_df: DataFrame) -> DataFrame:
    """Return the ranges of missing offsets between consecutive messages in each partition."""
    lagged_df = with_preceding_aggregates(
        topic_df.select(*MESSAGE_KEY, "arrived_at"),
        ["partition_no"],
        order="msg_offset",
        block=OFFSET_BLOCK,
        lags={"previous_offset": "msg_offset", "previous_arrival": "arrived_at"},
    )
    return lagged_df.filter("msg_offset - 1 > previous_offset").select(
        "partition_no",
        *aliased_columns(
            first_missing="previous_offset + 1",
            last_missing="msg_offset - 1",
            missing="msg_offset - 1 - previous_offset",
            arrived_before="previous_arrival",
            arrived_after="arrived_at",
        ),
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps that indicate silent data loss, with the surrounding arrival times."""
    return find_offset_gaps(read_table(spark, data_dir, "tx_messages"))


def compute_lateness_metrics(
    topic_df: DataFrame, allowed_lateness: timedelta = messages.ALLOWED_LATENESS
) -> DataFrame:
    """Compute delivery lag and count messages beyond the allowed lateness, by partition and day."""
    running_max_df = with_preceding_aggregates(
        topic_df.select(*MESSAGE_KEY, "sent_at", "arrived_at"),
        ["partition_no"],
        order="msg_offset",
        block=OFFSET_BLOCK,
        maxima={"newest_before": "sent_at"},
    )
    lag_seconds = f"{micros_between('sent_at', 'arrived_at')} / 1e6"
    lateness_micros = micros_between("sent_at", "newest_before")
    return running_max_df.groupBy(
        "partition_no", *aliased_columns(arrival_day=utc_day("arrived_at"))
    ).agg(
        *aliased_columns(
            messages="count(*)",
            no_event_time="count_if(sent_at IS NULL)",
            clock_ahead="count_if(sent_at > arrived_at)",
            late=f"count_if({lateness_micros} > {allowed_lateness // MICROSECOND})",
            mean_lag_s=f"avg({lag_seconds})",
            max_lag_s=f"max({lag_seconds})",
        )
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late messages to show whether the streams' watermark delay is long enough."""
    return compute_lateness_metrics(read_table(spark, data_dir, "tx_messages"))
