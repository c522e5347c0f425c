"""Route shipped container logs to daily partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.clock import utc_day
from riskloom.functions.logs import SERVICE_NAME_EXPR
from riskloom.functions.sql import with_columns
from riskloom.sources.tables import read_output, stream_table
from riskloom.streaming.runtime import StreamSettings, await_queries, start_appends

ROUTED_LINE_SCHEMA = {
    "event_id": "bigint",
    "logged_at": "timestamp",
    "container_name": "string",
    "service": "string",
    "log_day": "string",
    "message": "string",
}


def start_log_routing(logs_df: DataFrame, settings: StreamSettings) -> StreamingQuery:
    """Tag each log line with its service and append it to the partition for its UTC log date."""
    tagged_df = with_columns(
        logs_df,
        container_name="container.name",
        service=SERVICE_NAME_EXPR,
        log_day=f"replace(string({utc_day('logged_at')}), '-', '.')",
    )
    return start_appends(
        tagged_df.select(*ROUTED_LINE_SCHEMA), "log-routing", settings, "log_day"
    )


def route_container_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all container logs partitioned by day and return the written rows."""
    settings = StreamSettings.for_one_run(spark, "logs")
    await_queries(
        start_log_routing(stream_table(spark, data_dir, "container_logs"), settings)
    )
    return read_output(spark, settings.output, ROUTED_LINE_SCHEMA)
