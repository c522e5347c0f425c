"""Parse CSV ledger lines into typed columns: leniently for training, strictly for replay."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions import csv_record, json_payload
from riskloom.functions.sql import (
    let,
    aliased_columns,
    inline_structs,
    struct,
    with_columns,
)
from riskloom.operators.ordered import with_preceding_aggregates
from riskloom.schemas import (
    LABELS,
    LEDGER_LINE_SCHEMA,
    REQUIRED_FIELDS,
    TEXT_FIELDS,
    TRANSACTION_SCHEMA,
    to_ddl,
)

CSV_HEADER = ",".join(TRANSACTION_SCHEMA)
TOPIC_PARTITIONS = 6
PARTITION_EXPR = f"pmod(xxhash64(nameOrig), {TOPIC_PARTITIONS})"
REJECTED_LINE_SCHEMA = {**LEDGER_LINE_SCHEMA, "reason": "string"}

_IS_SIMPLE_RECORD = csv_record.is_simple_record(
    "line_text", TRANSACTION_SCHEMA.values()
)


def _parse_lines(lines: DataFrame, missing_label: str) -> DataFrame:
    """Parse lines into typed fields, skipping empty lines and headers. Malformed fields are null."""
    field_exprs = {}
    for position, (name, dtype) in enumerate(TRANSACTION_SCHEMA.items()):
        raw_field = f"get(cells, {position})"
        field_exprs[name] = csv_record.parse_field(raw_field, dtype)
        if name in LABELS:
            field_exprs[name] = (
                f"if(coalesce({raw_field}, '') = '', {missing_label}, {field_exprs[name]})"
            )
    fallback_expr = let("cells", csv_record.fields("line_text"), struct(**field_exprs))
    record_expr = f"if({_IS_SIMPLE_RECORD}, from_csv(line_text, '{to_ddl(TRANSACTION_SCHEMA)}'), {fallback_expr})"
    return lines.filter(f"line_text NOT IN ('', '{CSV_HEADER}')").selectExpr(
        "*", inline_structs(record_expr)
    )


def parse_transactions_lenient(lines: DataFrame) -> DataFrame:
    """Parse each record as a transaction, setting missing, empty or malformed fields to null."""
    return _parse_lines(lines, missing_label="NULL").selectExpr(
        "line_id", *TRANSACTION_SCHEMA
    )


def validate_transactions(lines: DataFrame) -> DataFrame:
    """Parse each record and add a rejection ``reason``, which is null for valid records.

    All numeric fields must parse, except that an empty or missing label defaults to 0.
    """
    numeric_fields = [name for name in TRANSACTION_SCHEMA if name not in TEXT_FIELDS]
    has_too_few_fields = (
        f"size({csv_record.fields('line_text')}) < {len(REQUIRED_FIELDS)}"
    )
    reason = f"""CASE
        WHEN {" AND ".join(f"{name} IS NOT NULL" for name in numeric_fields)} THEN NULL
        WHEN {has_too_few_fields} THEN 'too_few_fields'
        {" ".join(f"WHEN {name} IS NULL THEN 'bad_{name}'" for name in numeric_fields)} END"""
    text_exprs = {name: f"coalesce({name}, '')" for name in TEXT_FIELDS}
    return with_columns(
        _parse_lines(lines, missing_label="0"), **text_exprs, reason=reason
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the raw lines that fail :func:`validate_transactions`, with their rejection reasons."""
    validated = validate_transactions(lines.filter(f"NOT {_IS_SIMPLE_RECORD}"))
    return validated.filter("reason IS NOT NULL").selectExpr(*REJECTED_LINE_SCHEMA)


def to_messages(validated: DataFrame, next_offsets: Sequence[int]) -> DataFrame:
    """Convert valid rows from :func:`validate_transactions` to JSON messages keyed by sender.

    The message ID is the line ID. Each partition's offsets are contiguous, follow line order and
    start at its entry in ``next_offsets``, so a retry produces the same messages.
    """
    valid_df = with_columns(
        validated.filter("reason IS NULL"), partition_no=PARTITION_EXPR
    )
    indexed = with_preceding_aggregates(
        valid_df,
        ["partition_no"],
        "line_id",
        "shiftright(line_id, 20)",
        sums={"earlier": "1"},
    )
    return indexed.select(
        "partition_no",
        *aliased_columns(
            msg_offset=f"array({', '.join(map(str, next_offsets))})[partition_no] + earlier",
            message_id="line_id",
            msg_key="nameOrig",
            payload=json_payload.encode(TRANSACTION_SCHEMA),
            sent_at="current_timestamp()",
            arrived_at="current_timestamp()",
        ),
    )
