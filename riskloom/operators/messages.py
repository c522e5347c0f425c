"""Parse topic messages and request bodies into transactions, for both batch and streaming queries."""

from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import DataFrame

from riskloom.functions.csv_record import parse_double
from riskloom.functions.json_payload import (
    IS_OBJECT_COL,
    MEMBERS_COL,
    is_missing,
    member_as,
    member_text,
    with_parsed_fields,
)
from riskloom.functions.sql import inline_structs, struct, with_columns
from riskloom.schemas import (
    LABELS,
    MESSAGE_SCHEMA,
    MONEY_FIELDS,
    REQUIRED_FIELDS,
    TRANSACTION_SCHEMA,
    TRANSACTION_TYPES,
)

# Maximum delay for out-of-order messages, and the topic's retention period.
ALLOWED_LATENESS = timedelta(minutes=10)
TOPIC_RETENTION = timedelta(hours=72)

NOT_OBJECT = "not_object"
BAD_STEP = "bad_step"
DEAD_LETTER_SCHEMA = {**MESSAGE_SCHEMA, "reason": "string"}


def with_transactions(
    messages: DataFrame, fields: Collection[str] = TRANSACTION_SCHEMA
) -> DataFrame:
    """Add ``step``, the requested fields and a rejection ``reason`` (null for valid messages).

    A valid message is a JSON object with an integer ``step``. Other malformed fields become null.
    """
    selected_fields = [
        name for name in TRANSACTION_SCHEMA if name == "step" or name in fields
    ]
    reason = (
        f"if({IS_OBJECT_COL}, if(step IS NULL, '{BAD_STEP}', NULL), '{NOT_OBJECT}')"
    )
    parsed = with_parsed_fields(messages, "payload", selected_fields)
    return parsed.selectExpr(*messages.columns, *selected_fields, f"{reason} AS reason")


def get_valid_transactions(
    messages: DataFrame, fields: Collection[str] = TRANSACTION_SCHEMA
) -> DataFrame:
    """Return valid messages with the payload replaced by its parsed fields."""
    return (
        with_transactions(messages, fields)
        .filter("step IS NOT NULL")
        .drop("payload", "reason")
    )


def dead_letters(messages: DataFrame) -> DataFrame:
    """Return invalid messages unchanged, with their rejection reasons."""
    return (
        with_transactions(messages, ())
        .filter("step IS NULL")
        .selectExpr(*DEAD_LETTER_SCHEMA)
    )


def with_repaired_transactions(dead_letter_df: DataFrame) -> DataFrame:
    """Add parsed fields to dead letters, coercing a ``step`` like ``12.0`` or ``"12"`` to an integer.

    ``step`` remains null if the message cannot be repaired.
    """
    step_double = member_as("step", "double")
    step_string = member_as("step", "string")
    step = rf"""CASE
        WHEN {step_double} % 1 = 0 THEN try_cast({step_double} AS int)
        WHEN {step_string} RLIKE r'\A-?[0-9]+\z' THEN try_cast({step_string} AS int) END"""
    parsed = with_parsed_fields(dead_letter_df, "payload", list(TRANSACTION_SCHEMA))
    return with_columns(parsed, step=step).drop(IS_OBJECT_COL, MEMBERS_COL)


def find_schema_violations(messages: DataFrame) -> DataFrame:
    """Return one row per message and ``field`` that violates the wire schema, with its ``problem``."""
    is_unknown_type = f"type NOT IN {TRANSACTION_TYPES}"
    violations = [
        struct(field="'*'", problem=f"if({IS_OBJECT_COL}, NULL, '{NOT_OBJECT}')")
    ]
    for name in TRANSACTION_SCHEMA:
        cases = {is_unknown_type: "'unknown_symbol'"} if name == "type" else {}
        cases[f"{name} IS NOT NULL OR NOT {IS_OBJECT_COL}"] = "NULL"
        cases[is_missing(name)] = "NULL" if name in LABELS else "'missing'"
        if name in MONEY_FIELDS:
            cases[f"{member_as(name, 'double')} IS NOT NULL"] = "'not_finite'"
        when_clauses = " ".join(
            f"WHEN {condition} THEN {problem}" for condition, problem in cases.items()
        )
        violations.append(
            struct(
                field=f"'{name}'", problem=f"CASE {when_clauses} ELSE 'wrong_type' END"
            )
        )
    prefilters = [
        f"{MEMBERS_COL} IS NOT NULL",
        is_unknown_type,
        *(f"{n} IS NULL" for n in REQUIRED_FIELDS),
    ]
    candidates = with_parsed_fields(
        messages, "payload", list(TRANSACTION_SCHEMA)
    ).filter(" OR ".join(prefilters))
    return candidates.selectExpr(*messages.columns, inline_structs(*violations)).filter(
        "problem IS NOT NULL"
    )


def with_request_fields(requests: DataFrame) -> DataFrame:
    """Parse each request ``body`` and set ``accepted`` to whether it matches the request schema.

    Unlike the topic, the service requires all fields except the labels and accepts quoted numbers.
    ``step`` may be any integer; values that overflow 32 bits are reduced to the hour of day.
    """

    def coerce_numeric(name: str) -> str:
        return f"coalesce({name}, {parse_double(member_text(name))})"

    coerced = with_columns(
        with_parsed_fields(requests, "body", list(TRANSACTION_SCHEMA)),
        **{name: coerce_numeric(name) for name in ("step", *MONEY_FIELDS)},
        **{
            name: f"if({is_missing(name)}, 0, {coerce_numeric(name)})"
            for name in LABELS
        },
    )
    checks = [f"{name} IS NOT NULL" for name in TRANSACTION_SCHEMA]
    checks += [f"{name} % 1 = 0" for name in ("step", *LABELS)]
    exact_step = f"try_cast({member_text('step')} AS decimal(38, 0))"
    return with_columns(
        coerced,
        accepted=" AND ".join(checks),
        step=f"coalesce(try_cast(step AS int), int(pmod({exact_step}, 24)), int(pmod(step, 24)))",
    ).drop(IS_OBJECT_COL, MEMBERS_COL, *LABELS)
