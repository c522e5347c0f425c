"""Combine the rule engine with the model score to derive fraud flags and risk levels."""

from pyspark.sql import DataFrame

from riskloom.functions.features import IS_TRANSFER_OR_CASH_OUT
from riskloom.functions.sql import INFINITY, double, is_finite, with_columns

MODEL_THRESHOLD = 0.5
HIGH_RISK_SCORE = 0.8
LARGE_AMOUNT = 200_000
RISK_LEVELS = ("HIGH", "MEDIUM", "LOW")

# The explanations that downstream consumers expect in `rule_triggered`.
RULE_EXPLANATION = (
    "Large logical transfer with zeroed origin and unchanged destination."
)
NO_RULE_EXPLANATION = "None"


def is_finite_above(expr: str, threshold: float) -> str:
    """Build a predicate for finite values above ``threshold`` that supports Parquet pushdown."""
    return f"({expr} > {double(threshold)} AND {expr} < {INFINITY})"


# A large transfer or cash-out that leaves the sender's balance at 0 and the recipient's unchanged.
IS_RULE_HIT = (
    f"({IS_TRANSFER_OR_CASH_OUT} AND {is_finite_above('amount', LARGE_AMOUNT)} AND newbalanceOrig = 0"
    f" AND newbalanceDest = oldbalanceDest AND {is_finite('newbalanceDest')})"
)
IS_FLAGGED = (
    f"({is_finite_above('fraud_probability', MODEL_THRESHOLD)} OR {IS_RULE_HIT})"
)


def with_decisions(
    scored_df: DataFrame, threshold: float = MODEL_THRESHOLD
) -> DataFrame:
    """Add the flag, rule explanation and risk level columns.

    Conditions on null or non-finite values count as false, so decisions are never null and the
    rule can still flag an unscored transaction.
    """
    flagged_df = with_columns(
        scored_df,
        model_flag=f"coalesce({is_finite_above('fraud_probability', threshold)}, false)",
        rule_engine_flag=f"coalesce({IS_RULE_HIT}, false)",
    )
    return with_columns(
        flagged_df,
        rule_triggered=f"if(rule_engine_flag, '{RULE_EXPLANATION}', '{NO_RULE_EXPLANATION}')",
        fraud_flag="model_flag OR rule_engine_flag",
        risk_level=f"""CASE
            WHEN rule_engine_flag OR {is_finite_above("fraud_probability", HIGH_RISK_SCORE)} THEN 'HIGH'
            WHEN model_flag THEN 'MEDIUM' ELSE 'LOW' END""",
    )
