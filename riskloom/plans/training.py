"""Training jobs. Each writes its models, test set and run records to one output directory."""

import dataclasses
import itertools
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from fractions import Fraction

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit

from riskloom.errors import TrainingDataError
from riskloom.functions.decisions import MODEL_THRESHOLD, is_finite_above
from riskloom.functions.features import IS_LABELLED_AND_SCORABLE, with_features
from riskloom.functions.sql import aliased_columns, inline_structs, struct, with_columns
from riskloom.models.ensemble import Model
from riskloom.models.registry import ModelRegistry, load_latest_model
from riskloom.models.scoring import (
    CHALLENGER,
    CHAMPION,
    Scorer,
    model_margin_columns,
    probability,
    score_scenarios,
    score,
    with_model_inputs,
)
from riskloom.models.training import (
    DEFAULT_TRAINING_SETTINGS,
    TrainingResult,
    TrainingSettings,
    fit,
    fit_type_mapping,
)
from riskloom.operators.ordered import exact_quantiles
from riskloom.operators.ranking import quality
from riskloom.operators.recency import build_recency_filter
from riskloom.operators.splitting import with_folds, with_split
from riskloom.plans import drift
from riskloom.schemas import TRANSACTION_SCHEMA
from riskloom.sources.tables import (
    read_table,
    materialize,
    create_local_df,
    write_table,
)
from riskloom.sources.workspace import new_run_dir

METRICS = ("auc_roc", "f1", "precision", "recall")
BACKTEST_TRAINING_SHARE = Fraction(4, 5)
# A challenger is evaluated on the latest labelled transactions, held out from both models.
CHALLENGE_PERIOD = timedelta(hours=72)
# The depth search fits nine models, so each uses fewer trees and a higher learning rate.
GRID_SEARCH_SETTINGS = TrainingSettings(trees=15, learning_rate=0.3)

_RETRAIN_RESULT_SCHEMA = {
    "dataset_drift": "boolean",
    "train_rows": "bigint",
    "test_rows": "bigint",
    "champion_auc": "double",
    "challenger_auc": "double",
    "promoted": "boolean",
}


def record_run(output: str, metrics_df: DataFrame, **parameters: float | int) -> None:
    """Append a run's metrics and parameters to the table ``output``/runs."""
    parameter_columns = {name: lit(value) for name, value in parameters.items()}
    run_df = metrics_df.withColumns(
        {**parameter_columns, "recorded_at": current_timestamp()}
    )
    run_df.write.mode("append").parquet(f"{output}/runs")


def train(
    transactions_df: DataFrame,
    key_column: str,
    output: str,
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
) -> DataFrame:
    """Train, register and evaluate a model; return the test split scored by the saved model.

    ``key_column`` holds a unique number per row, in load order. ``output`` is used as a model
    registry: every run adds a model version, its test split and a run record.
    """
    registry = ModelRegistry(transactions_df.sparkSession, output)
    split_df = with_split(transactions_df, key_column, settings.seed)
    fit_result = fit(
        split_df.filter("split = 'train'"),
        fit_type_mapping(transactions_df, key_column),
        settings,
    )
    registry.register(fit_result.model)
    model = registry.latest()
    test_df = with_features(
        split_df.filter("split = 'test'").drop("split"), model.type_mapping
    )
    scored_df = score(
        write_table(test_df, f"{output}/test_split/v{model.version}"), model
    )
    metrics_df = quality(scored_df).select(*METRICS)
    record_run(output, metrics_df, model_version=model.version, **fit_result.parameters)
    return scored_df


def train_fraud_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
) -> DataFrame:
    """Train and register a model on the history, and return its predictions for the test split."""
    history_df = read_table(spark, data_dir, "tx_history")
    scored_df = train(
        history_df, "tx_id", output or new_run_dir(spark, "training"), settings
    )
    prediction_expr = (
        f"coalesce({is_finite_above('fraud_probability', MODEL_THRESHOLD)}, false)"
    )
    return scored_df.select(
        "tx_id",
        "isFraud",
        "fraud_probability",
        *aliased_columns(predicted=prediction_expr),
    )


def time_split_backtest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
) -> DataFrame:
    """Train on the earliest 80% of the history and score the subsequent hourly steps.

    Unlike a random split, a time-based split prevents future data leakage from inflating metrics.
    """
    output = output or new_run_dir(spark, "backtest")
    valid_df = read_table(spark, data_dir, "tx_history").filter(
        IS_LABELLED_AND_SCORABLE
    )
    cutoff_step = int(
        exact_quantiles(valid_df, ["step"], BACKTEST_TRAINING_SHARE)["step"] or 0
    )
    train_df = valid_df.filter(f"step <= {cutoff_step}")
    fit_result = fit(train_df, fit_type_mapping(train_df, "tx_id"), settings)
    scored_df = score(valid_df.filter(f"step > {cutoff_step}"), fit_result.model)
    predictions_df = write_table(
        scored_df.select("tx_id", "step", "isFraud", "fraud_probability"),
        f"{output}/predictions",
    )
    record_run(
        output,
        quality(predictions_df).select(*METRICS),
        cut=cutoff_step,
        **fit_result.parameters,
    )
    return predictions_df


def cross_validate(
    transactions_df: DataFrame,
    key_column: str,
    depths: Sequence[int],
    folds: int,
    settings: TrainingSettings,
) -> DataFrame:
    """Return out-of-fold metrics for each ``max_depth`` and ``fold``."""
    spark = transactions_df.sparkSession
    valid_df = transactions_df.filter(IS_LABELLED_AND_SCORABLE)
    folds_df = materialize(
        with_folds(valid_df, key_column, folds, settings.seed), "folds"
    )
    if folds_df.select("fold", "isFraud").distinct().count() < 2 * folds:
        raise TrainingDataError(
            f"each of the {folds} folds needs both frauds and non-frauds"
        )
    type_mapping = fit_type_mapping(folds_df, key_column)

    @inheritable_thread_target(spark)
    def fit_fold_model(depth: int, holdout_fold: int) -> TrainingResult:
        depth_settings = dataclasses.replace(settings, max_depth=depth)
        return fit(
            folds_df.filter(f"fold != {holdout_fold}"), type_mapping, depth_settings
        )

    # Boosting runs many short sequential stages, leaving capacity to fit models concurrently.
    with ThreadPoolExecutor(2 * folds) as pool:
        depth_fold_pairs = itertools.product(sorted(depths, reverse=True), range(folds))
        futures = {
            pair: pool.submit(fit_fold_model, *pair) for pair in depth_fold_pairs
        }
    margins = {
        depth: Scorer(
            *(futures[depth, fold].result().model for fold in range(folds))
        ).margin(choice="fold")
        for depth in depths
    }
    scored_df = score_scenarios(with_features(folds_df, type_mapping), margins, "fold")
    return quality(
        with_columns(scored_df, max_depth="int(scenario)"), ["max_depth", "fold"]
    )


def cross_validate_depth(
    spark: SparkSession,
    data_dir: str,
    depths: Sequence[int] = (2, 4, 6),
    folds: int = 3,
    output: str | None = None,
    settings: TrainingSettings = GRID_SEARCH_SETTINGS,
) -> DataFrame:
    """Compare tree depths by stratified cross-validation on the history; flag the best mean AUC."""
    output = output or new_run_dir(spark, "cross-validation")
    history_df = read_table(spark, data_dir, "tx_history")
    cv_results_df = cross_validate(history_df, "tx_id", depths, folds, settings)
    fold_metrics_df = write_table(
        cv_results_df.select("max_depth", "fold", "positives", "negatives", *METRICS),
        f"{output}/folds",
    )
    shared_parameters = {
        k: v for k, v in dataclasses.asdict(settings).items() if k != "max_depth"
    }
    record_run(output, fold_metrics_df, **shared_parameters)
    return (
        fold_metrics_df.groupBy("max_depth")
        .agg(
            *aliased_columns(
                tested_rows="sum(positives + negatives)",
                tested_frauds="sum(positives)",
                mean_auc="avg(auc_roc)",
                min_auc="min(auc_roc)",
                max_auc="max(auc_roc)",
            )
        )
        .selectExpr(
            "*", "row_number() OVER (ORDER BY mean_auc DESC, max_depth) = 1 AS best"
        )
    )


def retrain_on_drift(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
) -> DataFrame:
    """If the data has drifted, train a challenger and promote it if its AUC exceeds the champion's.

    The challenger is saved to ``output``/candidates whether or not it is promoted, and the test set
    with both probabilities to ``output``/test_rows. A promoted model is registered in ``output``.
    """
    output = output or new_run_dir(spark, "retraining")
    models = {CHAMPION: load_latest_model(spark, data_dir)}
    history_df, last_week_df = drift.read_reference_and_current(spark, data_dir)
    has_drift = (
        drift.verdict(drift.compute_feature_distances(history_df, last_week_df))
        .first()
        .dataset_drift
    )

    scored_df = read_table(spark, data_dir, "scored_transactions")
    is_test = build_recency_filter(scored_df, CHALLENGE_PERIOD)
    test_df = scored_df.filter(f"{IS_LABELLED_AND_SCORABLE} AND {is_test}").select(
        "doc_id", *TRANSACTION_SCHEMA
    )
    train_df = (
        history_df.filter(IS_LABELLED_AND_SCORABLE)
        .selectExpr("tx_id AS row_id", *TRANSACTION_SCHEMA)
        .union(
            scored_df.filter(f"{IS_LABELLED_AND_SCORABLE} AND NOT {is_test}").select(
                "doc_id", *TRANSACTION_SCHEMA
            )
        )
    )
    if has_drift:
        fit_result = fit(train_df, fit_type_mapping(train_df, "row_id"), settings)
        models[CHALLENGER] = ModelRegistry(spark, f"{output}/candidates").register(
            fit_result.model
        )

    predictions_df = write_table(
        _score_champion_and_challenger(test_df, models), f"{output}/test_rows"
    )
    variant_structs = (
        struct(side=f"'{variant}'", fraud_probability=f"{variant}_probability")
        for variant in models
    )
    metrics_df = quality(
        predictions_df.selectExpr("isFraud", inline_structs(*variant_structs)), ["side"]
    )
    auc_by_variant = dict(metrics_df.select("side", "auc_roc").collect())
    should_promote = (
        auc_by_variant.get(CHALLENGER) is not None
        and auc_by_variant[CHALLENGER] > auc_by_variant[CHAMPION]
    )
    if should_promote:
        ModelRegistry(spark, output).register(
            models[CHALLENGER], models[CHAMPION].version + 1
        )
    summary = {
        "dataset_drift": has_drift,
        "train_rows": train_df.count(),
        "test_rows": predictions_df.count(),
        "champion_auc": auc_by_variant.get(CHAMPION),
        "challenger_auc": auc_by_variant.get(CHALLENGER),
        "promoted": should_promote,
    }
    return create_local_df(spark, [summary], _RETRAIN_RESULT_SCHEMA)


def _score_champion_and_challenger(
    transactions_df: DataFrame, models_by_variant: Mapping[str, Model]
) -> DataFrame:
    """Add champion and challenger probabilities; the latter is null if there is no challenger."""
    models = list(models_by_variant.values())
    margins = {CHALLENGER: lit(None).cast("double")}
    margins.update(zip(models_by_variant, model_margin_columns(models), strict=True))
    return (
        with_model_inputs(transactions_df, models)
        .withColumns(margins)
        .selectExpr(
            *transactions_df.columns,
            *(
                f"{probability(variant)} AS {variant}_probability"
                for variant in (CHAMPION, CHALLENGER)
            ),
        )
    )
