"""Tests for model training, evaluated on held-out data. A few trees suffice for this dataset."""

import dataclasses
import math
from datetime import timedelta

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler

from riskloom.errors import TrainingDataError
from riskloom.functions.features import CONTINUOUS_FEATURES, FEATURES, with_features
from riskloom.models.ensemble import Model, Node
from riskloom.models.registry import ModelRegistry, load_latest_model
from riskloom.models.scoring import score
from riskloom.models.training import (
    TrainingSettings,
    export_trees,
    fit_type_mapping,
    with_bins,
)
from riskloom.plans import training
from riskloom.sources.tables import create_local_df
from riskloom.streaming.deployment import train_deploy_and_score
from tests import brute_force
from tests.builders import (
    HISTORY_SCHEMA,
    add_rows,
    history,
    message,
    random_transactions,
    records,
    stored,
    stump_model,
    transaction,
)

FAST_TRAINING_SETTINGS = TrainingSettings(trees=3, max_depth=3, learning_rate=0.3)
ROWS = history(random_transactions(1200, seed=1))


def _filter_trainable_rows(rows):
    return [
        row for row in rows if row["isFraud"] in (0, 1) and brute_force.is_scorable(row)
    ]


@pytest.fixture
def tables(spark, tmp_path):
    return add_rows(tmp_path / "tables", tx_history=ROWS)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def test_exported_trees_match_spark_ml_probabilities(spark):
    train_df = create_local_df(spark, _filter_trainable_rows(ROWS), HISTORY_SCHEMA)
    bin_edges = {name: [0.5, 0.99, 500.0, 3000.0] for name in CONTINUOUS_FEATURES}
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    features_df = assembler.transform(
        with_bins(with_features(train_df, {"TRANSFER": 3}), bin_edges)
    )
    gbt_model = GBTClassifier(labelCol="isFraud", maxIter=3, maxDepth=5).fit(
        features_df
    )
    expected = {
        row.tx_id: row.probability[1]
        for row in gbt_model.transform(features_df).collect()
    }
    model = Model(
        1, 0.0, FEATURES, {"TRANSFER": 3}, export_trees(spark, gbt_model, bin_edges)
    )
    actual = dict(score(train_df, model).select("tx_id", "fraud_probability").collect())
    assert actual == pytest.approx(expected)


def test_training_registers_model_with_high_auc_on_test_split(spark, tables, output):
    test_rows = records(
        training.train_fraud_model(spark, tables, output, FAST_TRAINING_SETTINGS)
    )
    for label in (0, 1):
        expected = round(sum(row["isFraud"] == label for row in ROWS) / 5)
        assert sum(row["isFraud"] == label for row in test_rows) == expected
    for row in test_rows:
        assert (row["fraud_probability"] is not None) == brute_force.is_scorable(
            ROWS[row["tx_id"]]
        )
        assert row["predicted"] == ((row["fraud_probability"] or 0) > 0.5)

    (run,) = records(spark.read.parquet(f"{output}/runs"))
    test_ids = {row["tx_id"] for row in test_rows}
    train_rows = [row for row in ROWS if row["tx_id"] not in test_ids]
    labels = [row["isFraud"] for row in train_rows]
    assert run["auc_roc"] == pytest.approx(brute_force.pairwise_auc(test_rows))
    assert run["auc_roc"] > 0.92
    assert run["fitted_rows"] == len(_filter_trainable_rows(train_rows))
    assert run["scale_pos_weight"] == labels.count(0) / labels.count(1)

    model = load_latest_model(spark, output)
    tx_types = dict.fromkeys(row["type"] for row in ROWS if row["type"] is not None)
    assert model.type_mapping == {
        tx_type: code for code, tx_type in enumerate(tx_types)
    }
    assert len(model.trees) == FAST_TRAINING_SETTINGS.trees
    assert {*FEATURES, "isFraud"} < set(
        spark.read.parquet(f"{output}/test_split/v1").columns
    )


@pytest.mark.parametrize(
    "job",
    [
        training.train_fraud_model,
        training.time_split_backtest,
        training.cross_validate_depth,
    ],
)
def test_training_requires_both_classes(spark, tmp_path, job):
    rows = [*[transaction()] * 9, *[transaction(isFraud=1, amount=math.nan)] * 9]
    with pytest.raises(TrainingDataError):
        job(spark, add_rows(tmp_path, tx_history=history(rows)))


def test_high_cardinality_type_mapping_is_fitted_saved_and_applied(spark, output):
    num_types = 10_050
    df = create_local_df(
        spark,
        history(transaction(type=f"T{n}") for n in range(num_types)),
        HISTORY_SCHEMA,
    )
    last_type_split = Node(FEATURES.index("type_encoded"), num_types - 1.0, 1, 2)
    tree = [last_type_split, Node(leaf_value=-1.0), Node(leaf_value=1.0)]
    model = Model(0, 0.0, FEATURES, fit_type_mapping(df, "tx_id"), [tree])
    ModelRegistry(spark, output).register(model)
    scored = records(score(df, load_latest_model(spark, output)), "tx_id")
    assert [row["type_encoded"] for row in scored] == list(range(num_types))
    assert [row["tx_id"] for row in scored if row["fraud_probability"] > 0.5] == [
        num_types - 1
    ]


def test_max_class_rows_is_applied_and_recorded(spark, tables, output):
    capped_settings = dataclasses.replace(
        FAST_TRAINING_SETTINGS, max_class_rows=150, min_leaf_examples=5
    )
    test_rows = records(
        training.train_fraud_model(spark, tables, output, capped_settings)
    )
    assert brute_force.pairwise_auc(test_rows) > 0.9
    (run,) = records(spark.read.parquet(f"{output}/runs"))
    assert (run["fitted_rows"], run["min_leaf_examples"]) == (300, 5)


def test_default_settings_meet_minimum_auc(spark, large_data_dir, output):
    training.train_fraud_model(spark, large_data_dir, output)
    (run,) = records(spark.read.parquet(f"{output}/runs"))
    assert (run["trees"], run["max_depth"]) == (100, 6) and run["auc_roc"] >= 0.92


def test_backtest_scores_only_steps_after_cutoff(spark, tables, output):
    test_rows = records(
        training.time_split_backtest(spark, tables, output, FAST_TRAINING_SETTINGS),
        "tx_id",
    )
    steps = sorted(row["step"] for row in _filter_trainable_rows(ROWS))
    cutoff = steps[math.ceil(len(steps) * 4 / 5) - 1]
    assert [row["tx_id"] for row in test_rows] == [
        r["tx_id"] for r in _filter_trainable_rows(ROWS) if r["step"] > cutoff
    ]
    assert brute_force.pairwise_auc(test_rows) > 0.92
    (run,) = records(spark.read.parquet(f"{output}/runs"))
    assert (run["cut"], run["fitted_rows"]) == (cutoff, len(steps) - len(test_rows))


def test_cross_validation_tests_every_row_once_per_depth(spark, tables, output):
    result_df = training.cross_validate_depth(
        spark, tables, (1, 3), output=output, settings=FAST_TRAINING_SETTINGS
    )
    worse, better = records(result_df, "mean_auc")
    assert (worse["best"], better["best"]) == (False, True)
    assert (
        worse["tested_rows"]
        == better["tested_rows"]
        == len(_filter_trainable_rows(ROWS))
    )
    assert 0.92 < better["min_auc"] <= better["mean_auc"] <= better["max_auc"]
    assert spark.read.parquet(f"{output}/runs").count() == 6


@pytest.mark.parametrize("drifted", [False, True])
def test_challenger_is_trained_only_on_drift(spark, tmp_path, tables, output, drifted):
    recent_rows = [{name: row[name] for name in transaction()} for row in ROWS]
    if drifted:
        recent_rows = [
            row | {"step": 24} for row in random_transactions(1200, seed=2, scale=3)
        ]
    store_rows = stored(recent_rows, every=timedelta(minutes=8))
    add_rows(tmp_path / "tables", scored_transactions=store_rows)
    ModelRegistry(spark, tables).register(stump_model(), at_least=4)

    (result,) = records(
        training.retrain_on_drift(spark, tables, output, FAST_TRAINING_SETTINGS)
    )
    test_rows = records(spark.read.parquet(f"{output}/test_rows"))
    assert result == pytest.approx(
        {
            "dataset_drift": drifted,
            "train_rows": len(_filter_trainable_rows(ROWS + store_rows[:-540])),
            "test_rows": len(_filter_trainable_rows(store_rows[-540:])),
            "champion_auc": brute_force.pairwise_auc(test_rows, "champion_probability"),
            "challenger_auc": brute_force.pairwise_auc(
                test_rows, "challenger_probability"
            ),
            "promoted": drifted,
        }
    )
    if drifted:
        assert result["challenger_auc"] > 0.92
        assert load_latest_model(spark, output).version == 5
    else:
        assert [path.name for path in (tmp_path / "output").iterdir()] == ["test_rows"]


def test_model_trained_on_ledger_scores_the_stream(spark, tmp_path, output):
    lines = [",".join(str(row[name]) for name in transaction()) for row in ROWS] + [
        "",
        "junk",
    ]
    stream_rows = random_transactions(500, seed=3)
    data_dir = add_rows(
        tmp_path / "tables",
        ledger_lines=[
            {"line_id": line_id, "line_text": line}
            for line_id, line in enumerate(lines)
        ],
        tx_messages=[message(*args) for args in enumerate([*stream_rows, None])],
    )
    scored = records(
        train_deploy_and_score(spark, data_dir, output, FAST_TRAINING_SETTINGS),
        "msg_offset",
    )
    assert [row["fraud_probability"] is not None for row in scored] == [
        brute_force.is_scorable(row) for row in stream_rows
    ]
    assert brute_force.pairwise_auc(scored) > 0.92
