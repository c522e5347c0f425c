"""Evaluate registered models on labelled history. Each report scores its rows in a single scan."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskloom.errors import MissingInputError
from riskloom.functions.decisions import MODEL_THRESHOLD
from riskloom.functions.features import (
    FEATURES,
    IS_LABELLED,
    IS_SCORABLE,
    IS_LABELLED_AND_SCORABLE,
    with_features,
    with_type_codes,
)
from riskloom.functions.sql import (
    double,
    aliased_columns,
    total,
    with_placeholder_rows,
    with_columns,
)
from riskloom.models.registry import ModelRegistry, load_latest_model
from riskloom.models.scoring import (
    Scorer,
    model_margin_columns,
    probability,
    score_scenarios,
    score,
    compute_staged_errors,
    with_model_inputs,
)
from riskloom.operators.ordered import exact_quantiles
from riskloom.operators.ranking import quality
from riskloom.operators.splitting import with_split
from riskloom.schemas import TRANSACTION_TYPES
from riskloom.sources.tables import read_path, read_table, create_local_df
from riskloom.sources.workspace import new_run_dir

# The type encoding a service would use if it followed the wire schema instead of the model.
SERVING_MAPPING = {name: code for code, name in enumerate(TRANSACTION_TYPES)}


def _prediction_expr(fraud_probability: str) -> str:
    return f"({fraud_probability} > {double(MODEL_THRESHOLD)})"


def _read_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_split(read_table(spark, data_dir, "tx_history"), "tx_id").filter(
        "split = 'test'"
    )


def evaluate(spark: SparkSession, test_path: str, registry_dir: str) -> DataFrame:
    """Return one row of metrics for a registry's latest model on saved transactions or features."""
    test_df = read_path(spark, test_path)
    model = load_latest_model(spark, registry_dir)
    if "isFraud" not in test_df.columns:
        raise MissingInputError(f"{test_path} has no labels in a column isFraud")
    metrics = quality(
        score(test_df.filter(IS_LABELLED), model),
        test_rows="count(*)",
        unscored="count_if(fraud_probability IS NULL)",
    )
    return metrics.selectExpr(
        f"{model.version}L AS model_version",
        "test_rows",
        "unscored",
        "tn",
        "fp",
        "fn",
        "tp",
        "precision",
        "recall",
        "f1",
        "auc_roc",
    )


def evaluate_latest_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the history's test split and evaluate the latest model on the saved copy."""
    test_path = output or new_run_dir(spark, "test-split")
    _read_test_split(spark, data_dir).write.parquet(test_path)
    return evaluate(spark, test_path, data_dir)


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each registered model's metrics and count its disagreements with the latest model."""
    models = ModelRegistry(spark, data_dir).newest()
    history = read_table(spark, data_dir, "tx_history", "tx_id")
    margins = dict(
        zip(
            (model.version for model in models),
            model_margin_columns(models),
            strict=True,
        )
    )
    model_inputs = with_model_inputs(history.filter(IS_LABELLED_AND_SCORABLE), models)
    metrics = quality(
        score_scenarios(model_inputs, margins).withColumnRenamed(
            "scenario", "model_version"
        ),
        ["model_version"],
        scored="count(*)",
        disagreements=f"count_if({_prediction_expr('fraud_probability')} != {_prediction_expr('baseline')})",
    )
    versions = [{"model_version": version} for version in margins]
    return (
        create_local_df(spark, versions, {"model_version": "bigint"})
        .join(metrics, "model_version", "left")
        .fillna(0, ["scored", "precision", "recall", "f1", "disagreements"])
        .select(
            "model_version",
            "scored",
            "auc_roc",
            "precision",
            "recall",
            "f1",
            "disagreements",
        )
    )


def type_mapping_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how training-serving skew in the type encoding shifts scores and decisions by type."""
    model = load_latest_model(spark, data_dir)
    history = read_table(spark, data_dir, "tx_history", "tx_id")
    features = with_features(history.filter(IS_SCORABLE), model.type_mapping)
    scorer = Scorer(model)
    # Skip tree evaluation where the two encodings match, since the scores would be identical.
    choice = "if(type_encoded = serving_idx, -1, 0)"
    margins = with_type_codes(features, serving_idx=SERVING_MAPPING).withColumns(
        {
            "trained": scorer.margin(choice=choice),
            "served": scorer.margin({"type_encoded": col("serving_idx")}, choice),
        }
    )
    training_prob = probability("trained")
    serving_prob = probability("served")
    return margins.groupBy(
        "type", *aliased_columns(trained_idx="type_encoded"), "serving_idx"
    ).agg(
        *aliased_columns(
            transactions="count(*)",
            flipped=f"count_if({_prediction_expr(training_prob)} != {_prediction_expr(serving_prob)})",
            mean_abs_change=f"coalesce(avg(abs({training_prob} - {serving_prob})), 0)",
            max_abs_change=f"coalesce(max(abs({training_prob} - {serving_prob})), 0)",
        )
    )


def boosting_round_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest model's test loss and errors per boosting round to check convergence."""
    model = load_latest_model(spark, data_dir)
    features = with_features(
        _read_test_split(spark, data_dir).filter(IS_SCORABLE), model.type_mapping
    )
    tree_numbers = f"explode(sequence(1L, {len(model.trees)}))"
    return (
        with_placeholder_rows(
            compute_staged_errors(features, model), tree_no=tree_numbers
        )
        .groupBy("tree_no")
        .agg(
            *aliased_columns(
                log_loss="try_divide(sum(loss), sum(rows))",
                fp=total("fp"),
                fn=total("fn"),
            )
        )
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure importance by ablation: the latest model's AUC with each feature set to its median."""
    model = load_latest_model(spark, data_dir)
    history = read_table(spark, data_dir, "tx_history", "tx_id")
    features = with_features(
        history.filter(IS_LABELLED_AND_SCORABLE), model.type_mapping
    )
    medians = exact_quantiles(features, FEATURES, Fraction(1, 2))
    splits = model.split_counts()
    scorer = Scorer(model)
    margins = {0: scorer.margin()} | {
        scenario_id: scorer.margin({name: lit(medians[name]).cast("double")})
        for scenario_id, name in enumerate(FEATURES, start=1)
    }
    aucs = with_columns(
        quality(score_scenarios(features, margins), ["scenario"]),
        auc_full="min_by(auc_roc, scenario) OVER ()",
    )
    report_rows = [
        {
            "scenario": scenario_id,
            "feature": name,
            "splits": splits[name],
            "median": medians[name],
        }
        for scenario_id, name in enumerate(FEATURES, start=1)
    ]
    schema = {
        "scenario": "bigint",
        "feature": "string",
        "splits": "bigint",
        "median": "double",
    }
    return (
        create_local_df(spark, report_rows, schema)
        .join(aucs, "scenario", "left")
        .selectExpr("feature", "splits", "median", "auc_roc AS auc_without", "auc_full")
    )
