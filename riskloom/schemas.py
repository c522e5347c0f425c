"""The transaction schema and related table schemas. Types are declared, never inferred."""

from collections.abc import Mapping

# Transaction field names and types. The order and inconsistent spelling match the wire format.
TRANSACTION_SCHEMA = {
    "step": "int",
    "type": "string",
    "amount": "double",
    "nameOrig": "string",
    "oldbalanceOrg": "double",
    "newbalanceOrig": "double",
    "nameDest": "string",
    "oldbalanceDest": "double",
    "newbalanceDest": "double",
    "isFraud": "int",
    "isFlaggedFraud": "int",
}
LABELS = ("isFraud", "isFlaggedFraud")
MONEY_FIELDS = tuple(
    name for name, data_type in TRANSACTION_SCHEMA.items() if data_type == "double"
)
TEXT_FIELDS = tuple(
    name for name, data_type in TRANSACTION_SCHEMA.items() if data_type == "string"
)
REQUIRED_FIELDS = tuple(name for name in TRANSACTION_SCHEMA if name not in LABELS)

# The enum symbols that the wire schema allows for `type`, in their declared order.
TRANSACTION_TYPES = ("PAYMENT", "TRANSFER", "CASH_OUT", "DEBIT", "CASH_IN")

# A topic record, identified by partition and offset. A resent message keeps its `message_id`.
MESSAGE_SCHEMA = {
    "partition_no": "bigint",
    "msg_offset": "bigint",
    "message_id": "bigint",
    "msg_key": "string",
    "payload": "binary",
    "sent_at": "timestamp",
    "arrived_at": "timestamp",
}
MESSAGE_KEY = ("partition_no", "msg_offset")

LEDGER_LINE_SCHEMA = {"line_id": "bigint", "file_name": "string", "line_text": "string"}

LOG_LINE_SCHEMA = {
    "event_id": "bigint",
    "logged_at": "timestamp",
    "container": "struct<name: string, image: string>",
    "message": "string",
}

SCORED_TRANSACTION_SCHEMA = {
    "doc_id": "bigint",
    **TRANSACTION_SCHEMA,
    "fraud_probability": "double",
    "processed_at": "timestamp",
}

DECISION_SCHEMA = {
    "model_flag": "boolean",
    "rule_engine_flag": "boolean",
    "rule_triggered": "string",
    "fraud_flag": "boolean",
    "risk_level": "string",
}

PREDICT_REQUEST_SCHEMA = {
    "request_id": "bigint",
    "received_at": "timestamp",
    "body": "string",
}

SERVICE_TIMING_SCHEMA = {
    "timing_id": "bigint",
    "metric": "string",
    "variant": "string",
    "started_at": "timestamp",
    "latency_s": "double",
    "error_text": "string",
}

# Streaming query progress metrics for one micro-batch.
PROGRESS_SCHEMA = {
    "progress_id": "bigint",
    "query_name": "string",
    "run_id": "string",
    "batch_no": "bigint",
    "reported_at": "timestamp",
    "input_rows": "bigint",
    "input_rows_per_second": "double",
    "processed_rows_per_second": "double",
    "batch_duration_ms": "bigint",
}

# Schemas of the tables that the platform's own services write to the data directory.
TABLE_SCHEMAS = {
    "ledger_lines": LEDGER_LINE_SCHEMA,
    "tx_messages": MESSAGE_SCHEMA,
    "scored_transactions": SCORED_TRANSACTION_SCHEMA,
    "predict_requests": PREDICT_REQUEST_SCHEMA,
    "container_logs": LOG_LINE_SCHEMA,
    "service_timings": SERVICE_TIMING_SCHEMA,
    "progress_events": PROGRESS_SCHEMA,
}


def to_ddl(fields: Mapping[str, str]) -> str:
    """Convert a name-to-type mapping to a DDL schema string for Spark readers and ``from_json``."""
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
