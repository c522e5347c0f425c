"""Train gradient-boosted trees with Spark ML and convert them to the model registry format.

Boosting makes one pass over its input per level of every tree, 600 passes by default. Splits depend
only on a value's quantile bin, so rows with the same label and bins are first aggregated into one
weighted example. The source table is scanned only twice, and
``TrainingSettings.max_class_rows`` limits the size of the training set.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.sql import DataFrame, Row, SparkSession

from riskloom.errors import TrainingDataError
from riskloom.functions.features import (
    CONTINUOUS_FEATURES,
    FEATURES,
    IS_LABELLED,
    IS_SCORABLE,
    with_features,
)
from riskloom.functions.sql import double, finite_or_null, aliased_columns, with_columns
from riskloom.models.ensemble import Model, Node
from riskloom.operators.ordered import with_preceding_aggregates
from riskloom.sources.tables import materialize_with_count
from riskloom.sources.workspace import checkpoint_df, new_run_dir, get_task_slots

# Boosting runs hundreds of stages over the same partitions. Scheduling overhead dominates small
# partitions, while very large ones do not fit in an executor's cache.
MIN_PARTITION_ROWS = 10_000
MAX_PARTITION_ROWS = 2_000_000


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters.

    ``feature_share`` is the fraction of features considered at each split. Bin edges combine the
    quantiles of both classes, so the rare fraud class gets the same resolution as the majority.
    Each leaf has at least ``min_leaf_examples`` distinct combinations of bins and label.
    A class with more than ``max_class_rows`` rows is randomly downsampled to about that size and
    reweighted to compensate.
    """

    trees: int = 100
    max_depth: int = 6
    learning_rate: float = 0.1
    min_leaf_examples: int = 16
    feature_share: float = 0.5
    bins_per_class: int = 16
    max_class_rows: int = 100_000_000
    seed: int = 42


DEFAULT_TRAINING_SETTINGS = TrainingSettings()


@dataclass(frozen=True)
class TrainingResult:
    """A trained, unregistered model and its training parameters."""

    model: Model
    parameters: Mapping[str, float | int]


def build_type_dictionary(transactions: DataFrame, order_col: str) -> DataFrame:
    """Return each type (``code``) with its ``idx``, ``rows`` and ``first_seen`` (min ``order_col``).

    Types are indexed from 0 by first appearance, so later rows never change an existing index.
    """
    by_type = transactions.filter("type IS NOT NULL").groupBy(
        *aliased_columns(code="type")
    )
    indexed = with_preceding_aggregates(
        checkpoint_df(
            by_type.agg(
                *aliased_columns(first_seen=f"min({order_col})", rows="count(*)")
            )
        ),
        keys=[],
        order="first_seen, code",
        block="shiftright(first_seen, 20)",
        sums={"earlier": "1"},
    )
    return indexed.selectExpr("code", "int(earlier) AS idx", "rows", "first_seen")


def fit_type_mapping(transactions: DataFrame, order_col: str) -> dict[str, int]:
    """Collect all of :func:`build_type_dictionary` into the type-to-index mapping a model stores."""
    entries = (
        build_type_dictionary(transactions, order_col).select("idx", "code").collect()
    )
    return {code: idx for idx, code in sorted(entries)}


def fit(
    transactions: DataFrame, type_mapping: Mapping[str, int], settings: TrainingSettings
) -> TrainingResult:
    """Fit a classifier on the labelled rows, weighting frauds by the ratio of non-frauds to frauds.

    Rows with a null feature count towards that ratio but are excluded from training.
    """
    labelled = with_features(transactions.filter(IS_LABELLED), type_mapping)
    non_fraud_stats, fraud_stats = class_stats = _summarise_classes(
        labelled, settings.bins_per_class
    )
    pos_weight = non_fraud_stats.seen / fraud_stats.seen
    fractions = {
        stats.isFraud: min(settings.max_class_rows / stats.usable, 1.0)
        for stats in class_stats
    }
    fitted_rows = sum(
        min(stats.usable, settings.max_class_rows) for stats in class_stats
    )
    # Place each edge just above its quantile, so a frequent value such as 0 is a bin's upper bound.
    bin_edges = {
        name: sorted(
            {
                math.nextafter(value, math.inf)
                for value in non_fraud_stats[name] + fraud_stats[name]
            }
        )
        for name in CONTINUOUS_FEATURES
    }
    sampled = labelled.filter(IS_SCORABLE).sampleBy("isFraud", fractions, settings.seed)
    grouped = with_bins(sampled, bin_edges).groupBy(*FEATURES, "isFraud")
    row_weight = f"if(isFraud = 1, {double(pos_weight / fractions[1])}, {double(1 / fractions[0])})"
    examples, num_examples = materialize_with_count(
        grouped.agg(*aliased_columns(weight=f"count(*) * {row_weight}")), "examples"
    )
    gbt_model = _fit_gbt(examples, num_examples, settings)
    trees = export_trees(transactions.sparkSession, gbt_model, bin_edges)
    parameters = {
        **asdict(settings),
        "fitted_rows": fitted_rows,
        "scale_pos_weight": pos_weight,
    }
    return TrainingResult(
        Model(0, 0.0, FEATURES, dict(type_mapping), trees), parameters
    )


def _fit_gbt(
    examples: DataFrame, num_examples: int, settings: TrainingSettings
) -> GBTClassificationModel:
    """Fit a Spark ML ``GBTClassifier`` on ``num_examples`` weighted examples."""
    num_partitions = max(
        min(
            get_task_slots(examples.sparkSession),
            math.ceil(num_examples / MIN_PARTITION_ROWS),
        ),
        math.ceil(num_examples / MAX_PARTITION_ROWS),
    )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    classifier = GBTClassifier(
        labelCol="isFraud",
        weightCol="weight",
        maxIter=settings.trees,
        maxDepth=settings.max_depth,
        maxBins=2 * settings.bins_per_class,
        stepSize=settings.learning_rate,
        minInstancesPerNode=settings.min_leaf_examples,
        featureSubsetStrategy=str(float(settings.feature_share)),
        seed=settings.seed,
        checkpointInterval=10,
    )
    return classifier.fit(assembler.transform(examples.repartition(num_partitions)))


def _summarise_classes(labelled: DataFrame, num_bins: int) -> list[Row]:
    """Return row counts and continuous feature quantiles for each class, non-fraud first."""
    percentiles = (
        f"array({', '.join(double(k / num_bins) for k in range(1, num_bins))})"
    )
    quantiles = {
        name: f"percentile_approx({finite_or_null(name)}, {percentiles}, 1000)"
        for name in CONTINUOUS_FEATURES
    }
    summaries = labelled.groupBy("isFraud").agg(
        *aliased_columns(
            seen="count(*)", usable=f"count_if({IS_SCORABLE})", **quantiles
        )
    )
    class_stats = sorted(row for row in summaries.collect() if row.usable)
    if len(class_stats) < 2:
        raise TrainingDataError(
            "training needs both frauds and non-frauds with complete features"
        )
    return class_stats


def with_bins(df: DataFrame, bin_edges: Mapping[str, Sequence[float]]) -> DataFrame:
    """Replace feature values with bin indices: the number of edges at or below each value."""
    bin_cols = {f"_{name}_bin": name for name in bin_edges}
    bucketizer = Bucketizer(
        inputCols=list(bin_edges),
        outputCols=list(bin_cols),
        splitsArray=[[-math.inf, *edges, math.inf] for edges in bin_edges.values()],
    )
    # The cast drops the metadata that would make Spark ML treat the bins as unordered categories.
    bin_exprs = {name: f"int({column})" for column, name in bin_cols.items()}
    return with_columns(bucketizer.transform(df), **bin_exprs).drop(*bin_cols)


def export_trees(
    spark: SparkSession,
    gbt_model: GBTClassificationModel,
    bin_edges: Mapping[str, Sequence[float]],
) -> list[list[Node]]:
    """Convert trees fitted on bins to registry trees that give the same probabilities on raw values.

    Spark ML branches left on ``<=``, whereas the registry uses ``<``. Spark ML also applies the
    logistic link to twice the weighted sum of its leaves, so leaf values are scaled to match.
    """
    model_dir = new_run_dir(spark, "boosting")
    tree_weights = gbt_model.treeWeights
    gbt_model.write().save(model_dir)
    nodes = (
        spark.read.parquet(f"{model_dir}/data").select("treeID", "nodeData.*").toArrow()
    )
    trees = [[] for _ in tree_weights]
    for node in nodes.sort_by("id").to_pylist():
        if node["leftChild"] < 0:
            converted = Node(
                leaf_value=2 * tree_weights[node["treeID"]] * node["prediction"]
            )
        else:
            feature_index, (spark_threshold,), _ = node["split"].values()
            name = FEATURES[feature_index]
            threshold = (
                bin_edges[name][int(spark_threshold)]
                if name in bin_edges
                else math.floor(spark_threshold) + 1.0
            )
            converted = Node(
                feature_index, threshold, node["leftChild"], node["rightChild"]
            )
        trees[node["treeID"]].append(converted)
    return trees
