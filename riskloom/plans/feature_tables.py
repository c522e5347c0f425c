"""Model evaluation and drift detection on saved feature tables, without the raw transactions."""

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.features import FEATURES, with_features
from riskloom.functions.sql import inline_structs, struct
from riskloom.models.registry import load_latest_model
from riskloom.plans import drift
from riskloom.plans.evaluation import evaluate
from riskloom.sources.tables import read_path, materialize
from riskloom.sources.workspace import new_run_dir

METRICS = ("unscored", "tn", "fp", "fn", "tp", "precision", "recall", "f1", "auc_roc")


def evaluate_model_and_drift(
    spark: SparkSession, reference_path: str, current_path: str, registry_dir: str
) -> DataFrame:
    """Return model metrics and drift for both tables as (``section``, ``item``, ``value``) rows."""
    sections = [
        _unpivot_section(name, evaluate(spark, path, registry_dir), METRICS)
        for name, path in (("reference", reference_path), ("current", current_path))
    ]
    distances_df = drift.compute_feature_distances(
        read_path(spark, reference_path), read_path(spark, current_path)
    )
    drift_df = materialize(distances_df, "drift")
    sections.append(drift_df.selectExpr("'drift'", "feature", "distance"))
    sections.append(
        _unpivot_section(
            "verdict", drift.verdict(drift_df), ("drift_share", "dataset_drift")
        )
    )
    return functools.reduce(DataFrame.union, sections)


def _unpivot_section(
    section: str, metrics_df: DataFrame, metric_cols: Sequence[str]
) -> DataFrame:
    rows = (
        struct(section=f"'{section}'", item=f"'{name}'", value=f"double({name})")
        for name in metric_cols
    )
    return metrics_df.selectExpr(inline_structs(*rows))


def check_feature_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write feature tables for the history and last week, then report model metrics and drift."""
    output = output or new_run_dir(spark, "feature-tables")
    model = load_latest_model(spark, data_dir)
    paths = f"{output}/reference", f"{output}/current"
    for df, path in zip(
        drift.read_reference_and_current(spark, data_dir), paths, strict=True
    ):
        with_features(df, model.type_mapping).select(
            *FEATURES, "isFraud"
        ).write.parquet(path)
    return evaluate_model_and_drift(spark, *paths, data_dir)
