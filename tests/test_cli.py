"""CLI tests covering the workflow from CSV import through data retention."""

import shlex

import pytest

from riskloom import cli
from riskloom.operators.ledger import CSV_HEADER
from riskloom.sources.store import TransactionStore
from tests.builders import RULE_HIT, transaction


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "get_session", lambda _: spark)

    def run_command(command_line, status=0):
        assert cli.main(shlex.split(command_line)) == status
        return capsys.readouterr().out

    return run_command


def test_jobs_are_listed_and_run_by_name(run, small_data_dir):
    assert "store_kpis: Throughput" in run("jobs")
    assert "LOW RISK" in run(f"run --job store_kpis --data {small_data_dir}")
    run(f"run --job nonsense --data {small_data_dir}", status=1)


@pytest.mark.parametrize(
    "command",
    [
        "predict --source {tables}/tx_messages.parquet --registry {tables} {stream}",
        "dead-letters --source {tables}/tx_messages.parquet {stream}",
        "dedup --source {tables}/tx_messages.parquet {stream}",
        "fraud-rates --source {tables}/tx_messages.parquet --registry {tables} {stream}",
        "closed-windows --source {tables}/tx_messages.parquet --registry {tables} {stream}",
        "ingest-counters --source {tables}/tx_messages.parquet {stream}",
        "sender-exposure --source {tables}/tx_messages.parquet {stream}",
        "watch-drift --source {tables}/tx_messages.parquet --reference {history} {stream}",
        "route-logs --source {tables}/container_logs.parquet {stream}",
        "serve --requests {tables}/predict_requests.parquet --registry {tables}",
        "detect-drift --reference {history} --current {tables}/scored_transactions.parquet",
    ],
    ids=lambda command: command.split()[0],
)
def test_show_displays_command_output(run, small_data_dir, tmp_path, command):
    command_line = command.format(
        tables=small_data_dir,
        history=f"{small_data_dir}/tx_history.parquet",
        stream=f"--checkpoint {tmp_path}/checkpoint",
    )
    run(f"{command_line} --output {tmp_path}/output")
    assert run(f"show --table {tmp_path}/output").count("\n|") > 1


def test_end_to_end_from_csv_import_to_retention(spark, run, tmp_path):
    rows = [transaction()] * 60 + [
        transaction(**RULE_HIT, nameOrig="C9", isFraud=1)
    ] * 30
    lines = [CSV_HEADER, *(",".join(map(str, row.values())) for row in rows)]
    (tmp_path / "march.csv").write_text("\n".join(lines))
    commands = [
        "import-ledger --csv {0}/march.csv --output {0}/ledger",
        "train --history {0}/ledger --output {0}/models --trees 1 --max-depth 1",
        "evaluate --test-split {0}/models/test_split/v1 --registry {0}/models",
        "replay --ledger {0}/ledger --topic {0}/topic --checkpoint {0}/replay",
        "score --source {0}/topic --registry {0}/models --output {0}/scored"
        " --checkpoint {0}/position --threshold 0.6 --progress {0}/progress",
        "archive --scored {0}/scored --store {0}/store --since 2025-01-01",
        "redrive --scored {0}/scored --store {0}/store --registry {0}/models --output {0}/hopeless",
        "rescore --store {0}/store --registry {0}/models",
        "expire --store {0}/store",
    ]
    for command in commands:
        run(command.format(tmp_path))
    assert (
        run(f"lookup --store {tmp_path}/store --flagged --sender C9").count("HIGH")
        == 30
    )
    run(f"expire --store {tmp_path}/store --now 2999-01-01")
    assert TransactionStore(spark, f"{tmp_path}/store").read().isEmpty()
