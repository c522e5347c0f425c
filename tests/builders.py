"""Builders for small test inputs. All accounts, payments and models are synthetic."""

import json
import math
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.functions.features import FEATURES
from riskloom.models.ensemble import Model, Node
from riskloom.schemas import (
    TABLE_SCHEMAS,
    TRANSACTION_SCHEMA,
    TRANSACTION_TYPES,
    to_ddl,
)

START_TIME = datetime(2025, 5, 1, tzinfo=UTC)
HISTORY_SCHEMA = {"tx_id": "bigint", **TRANSACTION_SCHEMA}
LAYOUTS = {**TABLE_SCHEMAS, "tx_history": HISTORY_SCHEMA}

RULE_HIT = {
    "type": "TRANSFER",
    "amount": 300_000.0,
    "newbalanceOrig": 0.0,
    "newbalanceDest": 5.0,
}
INVALID_FIELD_OVERRIDES = (
    {"amount": None},
    {"amount": math.nan},
    {"newbalanceDest": math.inf},
    {"oldbalanceOrg": -1.0},
    {"type": None},
    {"type": "transfer "},
    {"nameOrig": None},
    {"nameDest": ""},
    {"step": -5},
    {"isFraud": None},
    {"isFraud": 2},
)


def transaction(**overrides) -> dict:
    """Build a valid, non-fraudulent payment with optional field overrides."""
    return {
        "step": 1,
        "type": "PAYMENT",
        "amount": 10.0,
        "nameOrig": "C1",
        "oldbalanceOrg": 100.0,
        "newbalanceOrig": 90.0,
        "nameDest": "M1",
        "oldbalanceDest": 5.0,
        "newbalanceDest": 15.0,
        "isFraud": 0,
        "isFlaggedFraud": 0,
    } | overrides


def random_transactions(count: int, seed: int, scale: float = 1.0) -> list[dict]:
    """Generate random transactions.

    About 20% are fraudulent and usually drain the account; about 10% have an invalid field.
    """
    rng, rows = random.Random(seed), []
    for _ in range(count):
        is_fraud = rng.random() < 0.2
        balance = round(scale * rng.lognormvariate(8, 1), 2)
        drains_balance = rng.random() < (0.95 if is_fraud else 0.03)
        amount = balance if drains_balance else round(balance * rng.random(), 2)
        row = transaction(
            step=rng.randrange(200),
            type=rng.choice(TRANSACTION_TYPES[1:3] if is_fraud else TRANSACTION_TYPES),
            amount=amount,
            nameOrig="C0" if rng.random() < 1 / 3 else f"C{rng.randrange(count)}",
            oldbalanceOrg=balance,
            newbalanceOrig=balance - amount,
            nameDest=f"C{rng.randrange(count)}",
            oldbalanceDest=scale * rng.choice([0.0, 500.0]),
            newbalanceDest=amount,
            isFraud=int(is_fraud),
        )
        rows.append(
            row | rng.choice(INVALID_FIELD_OVERRIDES) if rng.random() < 0.1 else row
        )
    return rows


def history(transactions: Iterable[dict]) -> list[dict]:
    return [{"tx_id": tx_id} | row for tx_id, row in enumerate(transactions)]


def stored(
    transactions: Iterable[dict], every: timedelta = timedelta(minutes=1)
) -> list[dict]:
    """Build store rows spaced ``every`` apart. A row's own timestamp and score take precedence."""
    return [
        {
            "doc_id": index,
            "fraud_probability": 0.1,
            "processed_at": START_TIME + index * every,
        }
        | row
        for index, row in enumerate(transactions)
    ]


def message(offset: int, payload: dict | bytes | None, **overrides) -> dict:
    """Build a message on partition 0 that arrives ``offset`` seconds after ``START_TIME``."""
    timestamp = START_TIME + timedelta(seconds=offset)
    return {
        "partition_no": 0,
        "msg_offset": offset,
        "message_id": offset,
        "msg_key": "C1",
        "payload": (
            json.dumps(payload).encode() if isinstance(payload, dict) else payload
        ),
        "sent_at": timestamp,
        "arrived_at": timestamp,
    } | overrides


def stump_model(low: float = -3.0, high: float = 3.0) -> Model:
    """Build a decision stump with margin ``high`` for amounts of 1,000 or more, else ``low``."""
    tree = [Node(0, 1000.0, 1, 2), Node(leaf_value=low), Node(leaf_value=high)]
    return Model(1, 0.0, FEATURES, {"PAYMENT": 0, "TRANSFER": 1}, [tree])


def add_rows(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Append one Parquet file to each named table in ``data_dir``, and return that directory."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        schema = to_arrow_schema(StructType.fromDDL(to_ddl(LAYOUTS[name])))
        part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        # Write, then rename atomically, so a running stream never sees a partial file.
        pq.write_table(pa.Table.from_pylist(list(rows), schema), table_dir / "_draft")
        (table_dir / "_draft").rename(part_file)
    return str(data_dir)


def records(rows: DataFrame, *order: str) -> list[dict]:
    """Collect the rows as dictionaries with timezone-aware timestamps."""
    table = rows.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in order]) if order else table
    ).to_pylist()
