"""DataFrame scoring functions shared by batch and streaming jobs. None of them causes a shuffle.

Features and the logistic link are computed in the JVM. Only eleven numeric values per row are
passed to an Arrow UDF that evaluates the trees. As CASE expressions, 100 trees exceed whole-stage
codegen limits, take 50% longer per row, and add seconds of query planning to every micro-batch.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from riskloom.functions.features import (
    FEATURES,
    with_derived_features,
    with_features,
    with_type_codes,
)
from riskloom.functions.sql import inline_structs, struct, with_columns
from riskloom.models.ensemble import Model, build_margin_function

CHAMPION = "champion"
CHALLENGER = "challenger"
CHALLENGER_SHARE = 0.2


class Scorer:
    """Computes margins for one or more models from the feature columns of a DataFrame."""

    def __init__(self, *models: Model):
        margin_fns = [build_margin_function(model) for model in models]

        @arrow_udf("double")
        def tree_margin(*columns: pa.Array) -> pa.Array:
            choice, *features = (
                column.to_numpy(zero_copy_only=False) for column in columns
            )
            matrix = np.array(features, dtype=np.float64)
            null_mask = np.isnan(matrix).any(axis=0) | (choice < 0)
            result = np.zeros(len(choice))
            for index, margin_fn in enumerate(margin_fns):
                row_idx = np.flatnonzero((choice == index) & ~null_mask)
                result[row_idx] = margin_fn(matrix.take(row_idx, axis=1))
            return pa.array(result, mask=null_mask)

        self._udf = tree_margin

    def margin(
        self, overrides: Mapping[str, Column] | None = None, choice: str = "0"
    ) -> Column:
        """Return a column with each row's margin, or null if any feature is null.

        ``overrides`` maps feature names to replacement columns. ``choice`` is a SQL expression for
        the index of the model that scores the row, or -1 to skip the row.
        """
        inputs = [(overrides or {}).get(name, name) for name in FEATURES]
        return self._udf(expr(choice), *inputs)


def probability(margin: str) -> str:
    """Return a SQL expression that converts a margin to a fraud probability (sigmoid)."""
    return f"(1 / (1 + exp(-{margin})))"


def compute_staged_errors(df: DataFrame, model: Model) -> DataFrame:
    """Return partial sums of ``rows``, ``loss``, ``fp`` and ``fn`` after each tree (``tree_no``).

    Labels and features must be non-null. Pre-aggregating within each Arrow batch avoids returning
    one row per transaction and tree to Spark.
    """
    margin_fn = build_margin_function(model, staged=True)
    num_trees = len(model.trees)

    def sum_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label, *features = (column.to_numpy() for column in batch.columns)
            staged_margins = margin_fn(np.array(features, dtype=np.float64))
            is_fraud = label == 1
            error_margins = np.where(is_fraud[:, None], -staged_margins, staged_margins)
            yield pa.record_batch(
                {
                    "tree_no": np.arange(num_trees) + 1,
                    "rows": np.full(num_trees, len(label)),
                    "loss": np.logaddexp(0, error_margins).sum(axis=0),
                    "fp": (staged_margins[~is_fraud] > 0).sum(axis=0),
                    "fn": (staged_margins[is_fraud] <= 0).sum(axis=0),
                }
            )

    return df.select("isFraud", *FEATURES).mapInArrow(
        sum_errors, "tree_no bigint, rows bigint, loss double, fp bigint, fn bigint"
    )


def score(transactions: DataFrame, model: Model) -> DataFrame:
    """Add features, ``model_version`` and ``fraud_probability`` (null if any feature is null)."""
    features_df = with_features(transactions, model.type_mapping)
    scored_df = features_df.withColumn("_margin", Scorer(model).margin())
    return with_columns(
        scored_df,
        model_version=f"{model.version}L",
        fraud_probability=probability("_margin"),
    ).drop("_margin")


def type_column(position: int) -> str:
    """Return the encoded type column name that :func:`with_model_inputs` uses for a model index."""
    return f"_type_encoded{position}"


def with_model_inputs(transactions: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Add the shared features, and one encoded type column per model using its type mapping."""
    mappings = {
        type_column(position): model.type_mapping
        for position, model in enumerate(models)
    }
    return with_type_codes(with_derived_features(transactions), **mappings)


def model_margin_columns(models: Sequence[Model]) -> list[Column]:
    """Return one margin column per model, computed from the output of :func:`with_model_inputs`."""
    return [
        Scorer(model).margin({"type_encoded": col(type_column(position))})
        for position, model in enumerate(models)
    ]


def score_scenarios(
    df: DataFrame, margins: Mapping[int, Column], *passthrough_cols: str
) -> DataFrame:
    """Return one row per labelled row and ``scenario`` id, with that scenario's fraud probability.

    ``baseline`` is the row's probability in the first scenario.
    """
    aliases = {
        scenario_id: f"margin{position}" for position, scenario_id in enumerate(margins)
    }
    scenarios = (
        struct(scenario=f"{scenario_id}L", margin=name)
        for scenario_id, name in aliases.items()
    )
    return (
        df.select(
            "isFraud",
            *passthrough_cols,
            *(
                margins[scenario_id].alias(name)
                for scenario_id, name in aliases.items()
            ),
        )
        .selectExpr("*", f"{probability('margin0')} AS baseline")
        .selectExpr(
            "isFraud", *passthrough_cols, "baseline", inline_structs(*scenarios)
        )
        .selectExpr(
            "* EXCEPT (margin)", f"{probability('margin')} AS fraud_probability"
        )
    )


def variant(key: str, challenger_share: float) -> str:
    """Return a SQL expression that assigns a key to the champion or the challenger.

    Hash bucketing keeps each sender in the same A/B variant across runs and jobs.
    """
    if not 0 <= challenger_share <= 1:
        raise ValueError(
            f"the challenger share must lie from 0 to 1, not {challenger_share}"
        )
    hash_expr = f"bigint(conv(left(md5(concat({key}, ':ab')), 8), 16, 10))"
    return f"if({hash_expr} < {int(challenger_share * 2**32)}, '{CHALLENGER}', '{CHAMPION}')"


def score_variants(
    transactions: DataFrame, models: Sequence[Model], challenger_share: float
) -> DataFrame:
    """Score each row once, with either the champion ``models[0]`` or the challenger ``models[1]``.

    Adds ``variant``, ``model_version`` and ``fraud_probability``. Rows with a null sender are
    routed to the champion, as are all rows when there is no challenger.
    """
    champion, challenger = models[0], models[-1]
    routed_df = with_columns(
        with_model_inputs(transactions, models),
        variant=variant("nameOrig", challenger_share if len(models) > 1 else 0),
    )
    is_challenger = f"variant = '{CHALLENGER}'"
    type_code = expr(
        f"if({is_challenger}, {type_column(len(models) - 1)}, {type_column(0)})"
    )
    margin = Scorer(*models).margin(
        {"type_encoded": type_code}, choice=f"int({is_challenger})"
    )
    return with_columns(
        routed_df.withColumn("_margin", margin),
        model_version=f"if({is_challenger}, {challenger.version}L, {champion.version}L)",
        fraud_probability=probability("_margin"),
    ).drop("_margin", *map(type_column, range(len(models))))
