"""Tests for features, tree evaluation, risk decisions and the model registry."""

import dataclasses
import hashlib
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.errors import MissingInputError, ModelError
from riskloom.functions import display
from riskloom.functions.decisions import with_decisions
from riskloom.functions.features import FEATURES
from riskloom.models import ensemble
from riskloom.models.ensemble import Model, Node, build_margin_function
from riskloom.models.registry import ModelRegistry, load_latest_model
from riskloom.models.scoring import score, score_variants
from riskloom.plans import evaluation, serving
from riskloom.schemas import SCORED_TRANSACTION_SCHEMA
from riskloom.sources.tables import read_table, create_local_df
from tests import brute_force
from tests.builders import (
    HISTORY_SCHEMA,
    RULE_HIT,
    add_rows,
    history,
    random_transactions,
    records,
    stored,
    stump_model,
    transaction,
)
from tests.comparison import get_physical_plan


def _random_tree(rng: np.random.Generator, depth: int) -> list[Node]:
    nodes = []

    def build_subtree(remaining_depth: int) -> int:
        node_index = len(nodes)
        nodes.append(Node(leaf_value=rng.normal()))
        if remaining_depth and rng.random() < 0.95:
            split = int(rng.integers(len(FEATURES))), float(rng.integers(-3, 4))
            nodes[node_index] = Node(
                *split,
                build_subtree(remaining_depth - 1),
                build_subtree(remaining_depth - 1),
            )
        return node_index

    build_subtree(depth)
    return nodes


@settings(max_examples=30, deadline=None)
@given(seed=st.integers(0, 2**32), depth=st.integers(0, 8), rows=st.integers(0, 600))
def test_bitmask_evaluation_matches_tree_traversal(seed, depth, rows):
    """Cover values equal to thresholds, shuffled feature order and multi-word bitmasks."""
    rng = np.random.default_rng(seed)
    trees = [_random_tree(rng, depth) for _ in range(4)]
    model = Model(1, -0.25, list(rng.permutation(FEATURES)), {}, trees)
    matrix = rng.integers(-4, 5, (len(FEATURES), rows)).astype(float)
    two_tree_model = dataclasses.replace(model, trees=trees[:2])
    assert build_margin_function(model)(matrix) == pytest.approx(
        [brute_force.margin(model, row) for row in matrix.T]
    )
    assert build_margin_function(model, staged=True)(matrix)[:, 1] == pytest.approx(
        [brute_force.margin(two_tree_model, row) for row in matrix.T]
    )


def test_lookup_tables_are_built_per_tree_group_and_enforce_byte_limit(monkeypatch):
    rng = np.random.default_rng(0)
    model = Model(1, 0.5, FEATURES, {}, [_random_tree(rng, 4) for _ in range(7)])
    matrix = rng.integers(-4, 5, (len(FEATURES), 50)).astype(float)
    single_group_margins = build_margin_function(model, staged=True)(matrix)
    monkeypatch.setattr(ensemble, "GROUP_TREES", 3)
    assert build_margin_function(model, staged=True)(matrix) == pytest.approx(
        single_group_margins
    )
    assert build_margin_function(model)(matrix) == pytest.approx(
        single_group_margins[:, -1]
    )
    monkeypatch.setattr(ensemble, "MOST_TABLE_BYTES", 3000)
    with pytest.raises(ModelError, match="bytes"):
        build_margin_function(model)


def test_score_is_null_iff_a_feature_is_missing(spark):
    rows = history(random_transactions(300, seed=1))
    scored = records(
        score(create_local_df(spark, rows, HISTORY_SCHEMA), stump_model()), "tx_id"
    )
    assert [row["fraud_probability"] is not None for row in scored] == [
        brute_force.is_scorable(row) for row in rows
    ]


def test_scoring_avoids_shuffle_and_prunes_name_column(spark, tmp_path):
    data_dir = add_rows(tmp_path, tx_history=history([transaction()]))
    scored_df = score(read_table(spark, data_dir, "tx_history"), stump_model())
    plan = get_physical_plan(scored_df.select("fraud_probability"))
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan.replace("BroadcastExchange", "")
    assert "nameOrig" not in plan


def test_errors_name_the_missing_column_or_unknown_feature(spark):
    df = create_local_df(spark, history([transaction()]), HISTORY_SCHEMA).drop("step")
    with pytest.raises(MissingInputError, match="hour_of_day needs column step"):
        score(df, stump_model())
    with pytest.raises(ModelError, match="velocity"):
        dataclasses.replace(stump_model(), feature_cols=["velocity"])


@pytest.mark.parametrize("share", [0, 0.2, 1])
def test_variants_are_assigned_by_sender_hash(spark, share):
    senders = [None, "", *(f"C{i}" for i in range(200))]
    df = create_local_df(
        spark, history(transaction(nameOrig=name) for name in senders), HISTORY_SCHEMA
    )
    models = [dataclasses.replace(stump_model(), version=2), stump_model(low=0.0)]
    for row in records(score_variants(df, models, share)):
        hash_fraction = (
            int(hashlib.md5(f"{row['nameOrig']}:ab".encode()).hexdigest(), 16) / 2**128
        )
        is_challenger = row["nameOrig"] is not None and hash_fraction < share
        assert (
            row["variant"],
            row["model_version"],
            row["fraud_probability"] == 0.5,
        ) == (("challenger", 1, True) if is_challenger else ("champion", 2, False))
    single_model_rows = records(score_variants(df, models[:1], share))
    assert {row["variant"] for row in single_model_rows} == {"champion"}


@pytest.mark.parametrize(
    ("threshold", "cases"),
    [
        (
            0.5,
            {0.5: "LOW", 0.5000001: "MEDIUM", 0.8: "MEDIUM", 0.81: "HIGH", None: "LOW"},
        ),
        (0.5, {math.nan: "LOW", math.inf: "LOW"}),
        (0.3, {0.3: "LOW", 0.4: "MEDIUM"}),
        (0.9, {0.7: "LOW", 0.85: "HIGH"}),
    ],
)
def test_risk_levels_at_score_boundaries(spark, threshold, cases):
    rows = stored(transaction(fraud_probability=probability) for probability in cases)
    decisions_df = with_decisions(
        create_local_df(spark, rows, SCORED_TRANSACTION_SCHEMA), threshold
    )
    assert [row["risk_level"] for row in records(decisions_df, "doc_id")] == list(
        cases.values()
    )


def test_rule_engine_flag_requires_all_conditions(spark):
    misses = [
        *({"amount": amount} for amount in (200_000.0, math.nan, math.inf, None)),
        *({"type": tx_type} for tx_type in ("transfer", "PAYMENT", None)),
        {"newbalanceOrig": 0.01},
        {"newbalanceDest": 5.01},
        {"oldbalanceDest": math.nan, "newbalanceDest": math.nan},
    ]
    hits = [{}, {"type": "CASH_OUT"}]
    rows = stored(transaction(**RULE_HIT | overrides) for overrides in hits + misses)
    decisions = records(
        with_decisions(create_local_df(spark, rows, SCORED_TRANSACTION_SCHEMA)),
        "doc_id",
    )
    assert [row["rule_engine_flag"] for row in decisions] == [True, True] + [
        False
    ] * len(misses)


def test_display_formats_match_python_formatting(spark):
    values = [0.0, 0.125, 0.3, 0.69999, 0.7, 1.0, 2.675, -12.0, 1234567.5]
    formatters = (
        display.amount_text,
        display.score_text,
        display.percent_text,
        display.alert_badge,
    )
    values_df = create_local_df(
        spark, [{"x": x} for x in [*values, None]], {"x": "double"}
    )
    *formatted_rows, null_row = map(
        tuple, values_df.selectExpr(*(fmt("x") for fmt in formatters)).collect()
    )
    assert null_row == (None, None, None, "LOW")
    assert formatted_rows == [
        (
            f"${x:,.2f}",
            f"{x:.4f}",
            f"{x:.1%}",
            "HIGH" if x >= 0.7 else "MED" if x >= 0.3 else "LOW",
        )
        for x in values
    ]


def test_registry_versions_and_round_trips_models(spark, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    first = registry.register(stump_model())
    second = registry.register(
        dataclasses.replace(stump_model(high=1.0), type_mapping={"'": 0})
    )
    assert (first.version, second.version) == (1, 2)
    assert registry.newest() == [second, first]
    assert (
        registry.register(stump_model(), at_least=7).version
        == registry.latest().version
        == 7
    )


def test_jobs_raise_clear_errors_for_missing_model_or_test_split(spark, tmp_path):
    data_dir = add_rows(tmp_path, predict_requests=[], tx_history=[])
    with pytest.raises(ModelError, match="no model is registered"):
        load_latest_model(spark, data_dir)
    with pytest.raises(ModelError, match="no model is registered"):
        serving.serve_prediction_requests(spark, data_dir)
    with pytest.raises(MissingInputError, match="no table at"):
        evaluation.evaluate(spark, f"{data_dir}/test_split", data_dir)
