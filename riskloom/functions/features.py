"""Feature definitions shared by training, serving, streaming and drift detection."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskloom.errors import MissingInputError
from riskloom.functions.sql import finite_or_null, is_finite, with_columns
from riskloom.schemas import MONEY_FIELDS
from riskloom.sources.tables import create_local_df

# Maps each feature, in model input order, to its source columns.
FEATURE_INPUTS = {
    **{name: (name,) for name in MONEY_FIELDS},
    "balance_drained": ("newbalanceOrig",),
    "dest_balance_unchanged": ("oldbalanceDest", "newbalanceDest"),
    "amount_to_balance_ratio": ("amount", "oldbalanceOrg"),
    "hour_of_day": ("step",),
    "is_transfer_or_cashout": ("type",),
    "type_encoded": ("type",),
}
FEATURES = tuple(FEATURE_INPUTS)
CONTINUOUS_FEATURES = (*MONEY_FIELDS, "amount_to_balance_ratio")
INDICATOR_FEATURES = (
    "balance_drained",
    "dest_balance_unchanged",
    "is_transfer_or_cashout",
)
UNKNOWN_TYPE_CODE = -1

IS_TRANSFER_OR_CASH_OUT = "type IN ('TRANSFER', 'CASH_OUT')"
IS_LABELLED = "isFraud IN (0, 1)"

# True when all of a transaction's features are non-null; only these rows are trained on or scored.
IS_SCORABLE = " AND ".join(
    ["step IS NOT NULL", "oldbalanceOrg != -1", *map(is_finite, MONEY_FIELDS)]
)
IS_LABELLED_AND_SCORABLE = f"{IS_LABELLED} AND {IS_SCORABLE}"


def is_feature_table(rows: DataFrame) -> bool:
    """Return whether ``rows`` has derived features instead of the raw ``step`` and ``type``."""
    columns = set(rows.columns)
    return columns.isdisjoint({"step", "type"}) and bool(
        columns & {*FEATURES} - {*MONEY_FIELDS}
    )


def validate_feature_inputs(
    transactions: DataFrame, features: Iterable[str] = FEATURES
) -> None:
    """Raise ``MissingInputError`` listing any missing columns and the features that need them."""
    columns = set(transactions.columns)
    is_precomputed = is_feature_table(transactions)
    errors = [
        f"feature {feature} needs column {column}"
        for feature in features
        for column in ((feature,) if is_precomputed else FEATURE_INPUTS[feature])
        if column not in columns
    ]
    if errors:
        raise MissingInputError("; ".join(errors))


def nullify_non_finite(rows: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null in any monetary and score columns present."""
    columns = set(rows.columns)
    numeric_cols = [
        name for name in (*MONEY_FIELDS, "fraud_probability") if name in columns
    ]
    return with_columns(rows, **{name: finite_or_null(name) for name in numeric_cols})


def with_derived_features(transactions: DataFrame) -> DataFrame:
    """Add the model-independent features (all except ``type_encoded``)."""
    validate_feature_inputs(transactions)
    if is_feature_table(transactions):
        return nullify_non_finite(transactions)
    return with_columns(
        nullify_non_finite(transactions),
        balance_drained="if(newbalanceOrig = 0, 1, 0)",
        dest_balance_unchanged="if(newbalanceDest = oldbalanceDest, 1, 0)",
        amount_to_balance_ratio="try_divide(amount, oldbalanceOrg + 1)",
        hour_of_day="int(pmod(step, 24))",
        is_transfer_or_cashout=f"if({IS_TRANSFER_OR_CASH_OUT}, 1, 0)",
    )


def with_type_codes(rows: DataFrame, /, **mappings: Mapping[str, int]) -> DataFrame:
    """Label-encode ``type`` into one column per mapping, using -1 for unknown and null types.

    The mappings form one lookup table of known size, which Spark broadcasts if it is small enough.
    """
    lookup_rows = [
        {"_type": tx_type}
        | {name: mapping.get(tx_type) for name, mapping in mappings.items()}
        for tx_type in sorted(set().union(*mappings.values()))
    ]
    schema = {"_type": "string"} | dict.fromkeys(mappings, "int")
    lookup_df = create_local_df(rows.sparkSession, lookup_rows, schema)
    encoded_df = (
        rows.drop(*mappings).join(lookup_df, expr("type = _type"), "left").drop("_type")
    )
    return with_columns(
        encoded_df,
        **{name: f"coalesce({name}, {UNKNOWN_TYPE_CODE})" for name in mappings},
    )


def with_features(transactions: DataFrame, mapping: Mapping[str, int]) -> DataFrame:
    """Add all features, encoding ``type`` with ``mapping``. Feature tables are not re-encoded."""
    features_df = with_derived_features(transactions)
    return (
        features_df
        if is_feature_table(features_df)
        else with_type_codes(features_df, type_encoded=mapping)
    )
