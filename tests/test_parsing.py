"""Tests for parsing messages, requests and ledger lines. All malformed inputs are synthetic."""

import json
import math
import random
from collections import Counter

import pytest

from riskloom.operators import ledger, messages
from riskloom.plans import ingest, serving
from riskloom.schemas import (
    LABELS,
    LEDGER_LINE_SCHEMA,
    MESSAGE_SCHEMA,
    PREDICT_REQUEST_SCHEMA,
    TRANSACTION_SCHEMA,
)
from riskloom.sources.tables import create_local_df
from riskloom.sources.topics import (
    KafkaTopic,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)
from tests import brute_force
from tests.builders import message, records, stump_model, transaction

JSON_VALUES = [
    *(
        "1",
        "-7",
        "0",
        "12.0",
        "1e2",
        "2.5",
        "2147483647",
        "2147483648",
        "1" * 25,
        "1e999",
    ),
    *(
        "NaN",
        "Infinity",
        "-Infinity",
        "null",
        "true",
        "[1]",
        '{"step": 3}',
        '""',
        '"12"',
        '"NaN"',
    ),
    *('"PAYMENT"', '"true"', '"a}b"', r'"DÉPÔT \"x\""', '"支店"'),
    *(
        '{"a":1,"a":2}',
        '[{"step":1,"step":[2]}]',
        "+INF",
        "-INF",
        "+Infinity",
        '"+INF"',
        "-0",
    ),
    *(
        "1" * 1200 + ".0",
        "0." + "3" * 1200,
        '":"',
        '"1:"',
        r'"\\"',
        "1.",
        "-",
        "1e",
        "-NaN",
    ),
]
MALFORMED_PAYLOADS = [
    *(
        None,
        b"",
        b" ",
        b"null",
        b"7",
        b'"text"',
        b"[]",
        b'[{"step": 1}]',
        b"{}",
        b"\xff\x00\x07",
    ),
    *(b'{"step": 1', b'{"step": 1,}', b"{'step': 1}", b'{"step": 01}', b'{"Step": 1}'),
    *(
        b'{"step": 1} x',
        b'{"step": 1}{"step": 2}',
        b'{"step": 1},{"step": 2}',
        b'{"step": 1}}',
    ),
    *(b'{"step": 1},{"marker": "1"}]}', b'{"step": 1, "marker": [2], "damaged": "no"}'),
    *(b' \n{"step": 1}\t ', b'{"step": "x", "step": 4}', b'{"step": 4, "step": "x"}'),
    *(
        b'{"step": 1, "type": "\xff"}',
        b'{"step": 1, "type": "a\nb"}',
        b'{"step": 1, "x": [1,}',
    ),
    *(
        b'{"step": 1, 2: 3}',
        rb'{"step": 1, "x": "a\1}',
        b'{"step": 1}\n',
        rb'{"st\u0065p": 1}',
    ),
]
CSV_CELLS = [
    *(
        "",
        "0",
        "1",
        "-3",
        "+4",
        " 5 ",
        "12.0",
        ".5",
        "5.",
        "1.5e3",
        "1e999",
        "2147483648",
        "NaN",
    ),
    *(
        "15d",
        "0x10",
        "1_0",
        "n/a",
        "PAYMENT",
        " C1 ",
        "支店",
        "a\\b",
        "#1",
        '"8,241.68"',
        '"7"',
    ),
    *('"till ""B"", left"', '""', 'mid"quote'),
]


def _random_payloads(count):
    rng = random.Random(1)
    for _ in range(count):
        json_fields = {name: json.dumps(value) for name, value in transaction().items()}
        for name in rng.sample([*TRANSACTION_SCHEMA, "extra"], rng.randrange(3)):
            json_fields[name] = rng.choice(JSON_VALUES)
        selected_names = rng.sample(
            sorted(json_fields), len(json_fields) - rng.randrange(2)
        )
        yield (
            "{"
            + ", ".join(f'"{name}": {json_fields[name]}' for name in selected_names)
            + "}"
        ).encode()


def _random_lines(count):
    rng = random.Random(2)
    for _ in range(count):
        cells = [str(value) for value in transaction().values()] + ["extra"]
        for index in rng.sample(range(len(cells)), rng.randrange(3)):
            cells[index] = rng.choice(CSV_CELLS)
        yield ",".join(cells[: rng.choice([3, 8, 9, 10, 11, 11, 11, 11, 12])])


def _create_messages_df(spark, payloads):
    return create_local_df(
        spark,
        [message(*offset_and_payload) for offset_and_payload in enumerate(payloads)],
        MESSAGE_SCHEMA,
    )


def _create_ledger_df(spark, lines):
    rows = [
        {"line_id": n, "file_name": "a.csv", "line_text": line}
        for n, line in enumerate(lines)
    ]
    return create_local_df(spark, rows, LEDGER_LINE_SCHEMA)


def test_message_parsing_matches_strict_json_parser(spark):
    payloads = [*MALFORMED_PAYLOADS, *_random_payloads(1500)]
    parsed_rows = records(
        messages.with_transactions(_create_messages_df(spark, payloads)), "msg_offset"
    )
    for payload, row in zip(payloads, parsed_rows, strict=True):
        expected = brute_force.parse_json_transaction(payload)
        reason = (
            "not_object"
            if not expected
            else "bad_step" if expected["step"] is None else None
        )
        assert row["reason"] == reason, payload
        assert {name: row[name] for name in TRANSACTION_SCHEMA} == (
            expected or dict.fromkeys(TRANSACTION_SCHEMA)
        ), payload


def test_each_message_is_either_valid_or_dead_lettered(spark):
    payloads = [*MALFORMED_PAYLOADS, *_random_payloads(300)]
    messages_df = _create_messages_df(spark, payloads)
    dead_letters = records(messages.dead_letters(messages_df))
    offsets = [
        row["msg_offset"]
        for row in dead_letters + records(messages.get_valid_transactions(messages_df))
    ]
    assert sorted(offsets) == list(range(len(payloads)))
    assert all(row["payload"] == payloads[row["msg_offset"]] for row in dead_letters)


def test_json_object_validation_is_consistent_across_parsers(spark):
    amounts = ['{"a":1,"a":2}', "+INF", "-INF", "7" * 1200]
    messages_df = _create_messages_df(
        spark, [b'{"step":1,"amount":%s}' % amount.encode() for amount in amounts]
    )
    for fields in (), ("amount",), TRANSACTION_SCHEMA:
        parsed_rows = records(
            messages.with_transactions(messages_df, fields), "msg_offset"
        )
        assert [row["reason"] for row in parsed_rows] == [
            None,
            "not_object",
            "not_object",
            None,
        ]
    violations = records(
        messages.find_schema_violations(messages_df).filter("problem != 'missing'"),
        "msg_offset",
    )
    assert [row["problem"] for row in violations] == [
        "wrong_type",
        *["not_object"] * 2,
        "not_finite",
    ]


def test_schema_violations_report_field_and_problem(spark):
    payloads = [
        transaction(isFraud=None),
        transaction(amount=math.nan, oldbalanceOrg="NaN"),
        transaction(type="payment", nameDest=None, isFraud=1.0),
        transaction(type=5),
        b"[]",
    ]
    violations = records(
        messages.find_schema_violations(_create_messages_df(spark, payloads))
    )
    assert Counter(
        (row["msg_offset"], row["field"], row["problem"]) for row in violations
    ) == Counter(
        [
            (1, "amount", "not_finite"),
            (1, "oldbalanceOrg", "wrong_type"),
            (2, "type", "unknown_symbol"),
            (2, "nameDest", "missing"),
            (2, "isFraud", "wrong_type"),
            (3, "type", "wrong_type"),
            (4, "*", "not_object"),
        ]
    )


def test_repair_only_coerces_integer_like_steps(spark):
    cases = [
        (12.0, 12),
        ("12", 12),
        ("-007", -7),
        (-0.0, 0),
        (2147483647.0, 2147483647),
    ]
    cases += [
        (invalid, None)
        for invalid in (12.5, "12.0", "+1", " 1", "1\n", "", 2**31, "9" * 10, True)
    ]
    cases += [(math.nan, None), (math.inf, None), (None, None)]
    dead_letters_df = _create_messages_df(
        spark, [transaction(step=raw_step) for raw_step, _ in cases]
    )
    repaired_rows = records(
        messages.with_repaired_transactions(dead_letters_df), "msg_offset"
    )
    assert [row["step"] for row in repaired_rows] == [expected for _, expected in cases]


def test_score_requests_returns_expected_status_codes(spark):
    cases = [
        (transaction(), 200),
        (
            transaction(step=12.0, amount="2500.5", isFraud="1", isFlaggedFraud=None),
            200,
        ),
        (transaction(step=24 * 10**20 + 5, type="", memo={"a": 1}), 200),
        (transaction(oldbalanceOrg=-1), 500),
        (transaction(oldbalanceOrg="-1.0"), 500),
        (transaction(oldbalanceOrg=-1, step=1.5), 422),
        *(
            (transaction(amount=invalid), 422)
            for invalid in (None, math.nan, "NaN", "a lot", True, [1])
        ),
        *((transaction(isFraud=invalid), 422) for invalid in (0.5, "unsure", True)),
        (transaction(nameOrig=7), 422),
        ([], 422),
    ]
    bodies = [json.dumps(body) for body, _ in cases] + [None, "", '{"step": 1']
    rows = [
        {"request_id": request_id, "body": body}
        for request_id, body in enumerate(bodies)
    ]
    requests_df = create_local_df(spark, rows, PREDICT_REQUEST_SCHEMA)
    responses = records(
        serving.score_requests(requests_df, [stump_model()]), "request_id"
    )
    assert [row["status"] for row in responses] == [status for _, status in cases] + [
        422
    ] * 3
    assert responses[1]["fraud_probability"] == pytest.approx(1 / (1 + math.exp(-3)))
    for row in responses:
        details = (
            row["fraud_probability"] is not None,
            row["model_version"],
            row["variant"],
        )
        is_success = row["status"] == 200
        assert details == (
            (True, "latest", "champion") if is_success else (False, None, None)
        )
    assert (
        records(messages.with_request_fields(requests_df), "request_id")[2]["step"] == 5
    )


def test_ledger_parsing_matches_csv_module(spark):
    lines = [*_random_lines(1500), "," * 30_000]
    ledger_df = _create_ledger_df(spark, [*lines, "", ledger.CSV_HEADER])
    lenient_rows = records(ledger.parse_transactions_lenient(ledger_df), "line_id")
    validated_rows = records(ledger.validate_transactions(ledger_df), "line_id")
    for line, lenient_row, validated_row in zip(
        lines, lenient_rows, validated_rows, strict=True
    ):
        cells = brute_force.split_csv_line(line)
        raw_values = dict(zip(TRANSACTION_SCHEMA, cells + [""] * 11, strict=False))
        expected = {
            name: brute_force.parse_csv_value(
                raw_values[name], TRANSACTION_SCHEMA[name]
            )
            for name in raw_values
        }
        assert {
            name: lenient_row[name] for name in TRANSACTION_SCHEMA
        } == expected, line
        failures = ["too_few_fields"] * (len(cells) < 9) + [
            f"bad_{name}"
            for name, data_type in TRANSACTION_SCHEMA.items()
            if data_type != "string"
            and expected[name] is None
            and (raw_values[name] or name not in LABELS)
        ]
        assert validated_row["reason"] == next(iter(failures), None), line
    rejected_ids = [
        row["line_id"]
        for row in records(ledger.get_rejected_lines(ledger_df), "line_id")
    ]
    assert rejected_ids == [row["line_id"] for row in validated_rows if row["reason"]]


def test_publish_and_parse_round_trip_preserves_values(spark):
    edge_case_line = (
        '1,,4.9e-324,,1.7976931348623157e308,0.1,"a""}",123456789.123456789,-0.0,,'
    )
    validated_df = ledger.validate_transactions(
        _create_ledger_df(spark, [edge_case_line, *_random_lines(300)])
    )
    sent_rows = records(
        validated_df.filter("reason IS NULL").select("line_id", *TRANSACTION_SCHEMA),
        "line_id",
    )
    received_df = messages.with_transactions(ledger.to_messages(validated_df, [0] * 6))
    assert (
        records(
            received_df.selectExpr("message_id AS line_id", *TRANSACTION_SCHEMA),
            "line_id",
        )
        == sent_rows
    )
    assert (sent_rows[0]["type"], sent_rows[0]["isFraud"]) == ("", 0)


def test_import_ledger_preserves_line_order(spark, tmp_path):
    lines = [ledger.CSV_HEADER, "", *_random_lines(20)]
    (tmp_path / "march.csv").write_text("\r\n".join(lines), encoding="utf-8")
    ledger_df = ingest.import_ledger(
        spark, str(tmp_path / "march.csv"), str(tmp_path / "ledger")
    )
    actual = [
        (row["file_name"], row["line_text"]) for row in records(ledger_df, "line_id")
    ]
    assert actual == [("march.csv", line) for line in lines]


def test_messages_round_trip_through_kafka_record_format(spark):
    sent_messages = [
        message(1, transaction()),
        message(2, None, message_id=None, sent_at=None),
    ]
    for original in sent_messages:
        kafka_df = to_kafka_records(
            create_local_df(spark, [original], MESSAGE_SCHEMA)
        ).selectExpr(
            "binary(key) AS key",
            *(
                "value",
                "headers",
                "0 AS partition",
                f"{original['msg_offset']}L AS offset",
            ),
            f"timestamp '{original['arrived_at']}' AS timestamp",
        )
        assert records(from_kafka_records(kafka_df)) == [original]
    assert open_topic(
        "kafka://a:9092,b:9092/payments?failOnDataLoss=false"
    ) == KafkaTopic("a:9092,b:9092", "payments", {"failOnDataLoss": "false"})
