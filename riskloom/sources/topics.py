"""Message topics. File-backed and Kafka topics expose the same schema to jobs."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from riskloom.functions.sql import aliased_columns, struct
from riskloom.schemas import MESSAGE_SCHEMA
from riskloom.sources.tables import read_output, stream_path, table_path
from riskloom.sources.workspace import get_task_slots


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files with the columns of ``schemas.MESSAGE_SCHEMA``."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        return read_output(spark, self.path, MESSAGE_SCHEMA)

    def stream(self, spark: SparkSession) -> DataFrame:
        return stream_path(spark, self.path, MESSAGE_SCHEMA, spread_by="msg_offset")

    def append(self, messages: DataFrame) -> None:
        messages.write.mode("append").parquet(self.path)

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return an exactly-once writer. The sink's log hides duplicate files left by retries."""
        return messages.writeStream.format("parquet").option("path", self.path)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector; ``options`` are passed through to it."""

    brokers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Subscribe to the topic. Fails on data loss and splits large partitions across tasks."""
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "includeHeaders": "true",
            "minPartitions": get_task_slots(spark),
            **self.options,
        }
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def append(self, messages: DataFrame) -> None:
        to_kafka_records(messages).write.format("kafka").options(
            **self._producer_options()
        ).save()

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return an at-least-once writer. Retried batches are resent with the same message IDs."""
        records = to_kafka_records(messages)
        return records.writeStream.format("kafka").options(**self._producer_options())

    def _producer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "kafka.enable.idempotence": "true",
            "kafka.compression.type": "lz4",
            "topic": self.name,
            **self.options,
        }


Topic = FolderTopic | KafkaTopic


def open_topic(location: str) -> Topic:
    """Open a topic from a ``kafka://brokers/name?option=value`` URL or a directory path."""
    url = urlparse(location)
    if url.scheme == "kafka":
        return KafkaTopic(url.netloc, url.path.strip("/"), dict(parse_qsl(url.query)))
    return FolderTopic(location)


def open_input_topic(data_dir: str) -> FolderTopic:
    """Open the transaction topic in a data directory."""
    return FolderTopic(table_path(data_dir, "tx_messages"))


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka sink records, with the message ID and send time as headers."""
    headers = [
        struct(key=f"'{name}'", value=f"cast(string({value_expr}) AS binary)")
        for name, value_expr in (
            ("message_id", "message_id"),
            ("sent_at", "unix_micros(sent_at)"),
        )
    ]
    return messages.select(
        *aliased_columns(
            key="msg_key", value="payload", headers=f"array({', '.join(headers)})"
        )
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to messages. ID and send time are null without their headers."""

    def parse_header(name: str) -> str:
        value_expr = f"try_element_at(filter(headers, h -> h.key = '{name}'), -1).value"
        return f"try_cast(string({value_expr}) AS bigint)"

    return records.select(
        *aliased_columns(
            partition_no="bigint(partition)",
            msg_offset="offset",
            message_id=parse_header("message_id"),
            msg_key="string(key)",
            payload="value",
            sent_at=f"timestamp_micros({parse_header('sent_at')})",
            arrived_at="timestamp",
        )
    )
