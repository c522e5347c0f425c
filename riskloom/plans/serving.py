"""Batch scoring of transactions and prediction requests with the registered models."""

from collections.abc import Sequence
from http import HTTPStatus

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sql import aliased_columns
from riskloom.models.ensemble import Model
from riskloom.models.registry import ModelRegistry, load_latest_model
from riskloom.models.scoring import CHALLENGER_SHARE, CHAMPION, score, score_variants
from riskloom.operators.messages import with_request_fields
from riskloom.sources.tables import read_table, write_table
from riskloom.sources.workspace import new_run_dir


def score_history_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every historical transaction with the latest model."""
    history_df = read_table(spark, data_dir, "tx_history", "tx_id")
    scored_df = score(history_df, load_latest_model(spark, data_dir))
    return scored_df.select("tx_id", "model_version", "fraud_probability")


def champion_challenger_scoring(
    spark: SparkSession, data_dir: str, challenger_share: float = CHALLENGER_SHARE
) -> DataFrame:
    """Score the history as an A/B test, routing a share of the senders to the challenger."""
    history_df = read_table(spark, data_dir, "tx_history", "tx_id")
    scored_df = score_variants(
        history_df, ModelRegistry(spark, data_dir).newest(2), challenger_share
    )
    return scored_df.select("tx_id", "variant", "model_version", "fraud_probability")


def score_requests(
    requests_df: DataFrame, models: Sequence[Model], challenger_share: float = 0
) -> DataFrame:
    """Return one response per request, with an HTTP status and, on success, a fraud probability.

    The status is 422 if the body fails schema validation and 500 if its features cannot be derived.
    """
    scored_df = score_variants(
        with_request_fields(requests_df), models, challenger_share
    )
    is_success = "accepted AND fraud_probability IS NOT NULL"
    version_expr = f"if(variant = '{CHAMPION}', 'latest', string(model_version))"
    return scored_df.select(
        "request_id",
        *aliased_columns(
            status=f"""CASE WHEN {is_success} THEN {HTTPStatus.OK}
                WHEN accepted THEN {HTTPStatus.INTERNAL_SERVER_ERROR}
                ELSE {HTTPStatus.UNPROCESSABLE_ENTITY} END""",
            fraud_probability="if(accepted, fraud_probability, NULL)",
            model_version=f"if({is_success}, {version_expr}, NULL)",
            variant=f"if({is_success}, variant, NULL)",
        ),
    )


def serve_prediction_requests(
    spark: SparkSession,
    data_dir: str,
    challenger_share: float = 0,
    output: str | None = None,
) -> DataFrame:
    """Score all prediction requests and write the responses."""
    requests_df = read_table(spark, data_dir, "predict_requests", "request_id")
    models = ModelRegistry(spark, data_dir).newest(2 if challenger_share else 1)
    responses_df = score_requests(requests_df, models, challenger_share)
    return write_table(responses_df, output or new_run_dir(spark, "responses"))
