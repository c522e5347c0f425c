"""A text quality classifier trained by positive-unlabelled (PU) learning, without negative labels.

Trusted documents are the positives, and the unlabelled corpus mixes similar high-quality text with
low-quality text. Given the class prior (the fraction of high-quality text), the negative risk is
the risk on the corpus minus the prior times the risk on the positives. Training minimises this
unbiased estimate while keeping it non-negative (Kiryo, Niu, du Plessis and Sugiyama, NeurIPS 2017).
The prior is estimated from the part of the corpus that most resembles trusted text.

Training uses every document: each corpus shard runs gradient descent against the trusted sample in
its own task, and the shards' weights are averaged between passes.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from riskloom.functions.sql import aliased_columns
from riskloom.llm.frames import save_lookup_table, with_kernel_columns
from riskloom.llm.profiles import PROFILE_FEATURES, text_profiles
from riskloom.llm.solvers import adam, sigmoid
from riskloom.llm.words import lists, records
from riskloom.sources.tables import materialize

_PASSES = 2
_STEPS = 300
_BATCH_ROWS = 512
_L2_PENALTY = 1e-4


class QualityModel(NamedTuple):
    """A logistic model over each feature's deviation from its typical range in trusted text."""

    low: np.ndarray
    high: np.ndarray
    weights: np.ndarray
    prior: float = math.nan

    def inputs(self, profiles: np.ndarray) -> np.ndarray:
        scale = self.high - self.low + 0.02
        deviations = np.hstack(
            [(profiles - self.high) / scale, (self.low - profiles) / scale]
        )
        return np.column_stack(
            [np.ones(len(profiles)), np.log1p(np.maximum(deviations, 0))]
        )

    def scores(self, profiles: np.ndarray) -> np.ndarray:
        return sigmoid((self.inputs(profiles) * self.weights).sum(axis=1))


def build_profile_table(docs: DataFrame) -> DataFrame:
    """Materialize each row's ``doc_id`` and the feature ``profile`` of its full ``text``."""

    def compute_profiles(texts: pa.Array) -> pa.StructArray:
        lengths = np.full(len(texts), len(PROFILE_FEATURES))
        return records(profile=lists(lengths, text_profiles(texts).ravel()))

    profiles = with_kernel_columns(
        docs, "text", compute_profiles, "profile array<float>"
    )
    return materialize(profiles.select("doc_id", "profile"), "text-profiles")


def fit_quality(
    profiles: DataFrame,
    trusted: DataFrame,
    max_trusted: int = 20_000,
    prior: float | None = None,
    shard_rows: int = 50_000,
) -> QualityModel:
    """Fit a model on :func:`build_profile_table` output and the ``doc_id`` of trusted documents.

    Up to ``max_trusted`` trusted documents are sampled by hash as positives. All rows, including
    duplicates and rows with a null id, form the unlabelled corpus. ``prior`` is its fraction of
    high-quality text, if known. With no trusted documents, the model scores every text 0.5.
    """
    trusted_profiles = profiles.join(
        save_lookup_table(trusted.select("doc_id"), "trusted"), "doc_id", "semi"
    )
    sample = trusted_profiles.orderBy(*aliased_columns(draw="xxhash64(doc_id)")).limit(
        max_trusted
    )
    positives = _to_matrix(sample.toArrow()["profile"])
    initial_weights = np.zeros(2 * len(PROFILE_FEATURES) + 1)
    if not len(positives):
        return QualityModel(
            np.zeros(len(PROFILE_FEATURES)),
            np.ones(len(PROFILE_FEATURES)),
            initial_weights,
        )
    initial_model = QualityModel(
        *np.quantile(positives, [0.02, 0.98], axis=0), initial_weights
    )
    n_shards = math.ceil(profiles.count() / shard_rows)
    corpus = profiles.selectExpr(
        "profile", f"pmod(xxhash64(doc_id, profile), {n_shards}) AS shard"
    )
    if prior is None:
        ranker = _minimise_risk(
            initial_model._replace(prior=0.5), positives[::2], corpus, passes=1
        )
        prior = _estimate_prior(ranker, positives[len(positives) > 1 :: 2], profiles)
    return _minimise_risk(
        initial_model._replace(prior=prior), positives, corpus, _PASSES
    )


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``quality_score`` from 0 to 1 for each full ``text``, treating null as empty.

    All rows, including duplicates, and all other columns are preserved. An existing
    ``quality_score`` column is replaced.
    """
    return with_kernel_columns(
        docs,
        "text",
        lambda texts: records(quality_score=model.scores(text_profiles(texts))),
        "quality_score double",
    )


def score_profiles(profiles: DataFrame, model: QualityModel) -> DataFrame:
    """Score :func:`build_profile_table` output like :func:`with_quality`, without rereading texts."""
    return with_kernel_columns(
        profiles,
        "profile",
        lambda batch: records(quality_score=model.scores(_to_matrix(batch))),
        "quality_score double",
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Return the rows that score at least ``min_score``, preserving the input columns."""
    scored = with_quality(docs.selectExpr("text", "struct(*) AS whole"), model)
    return scored.filter(scored.quality_score >= min_score).select("whole.*")


def _to_matrix(profiles: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(profiles).to_numpy().reshape(-1, len(PROFILE_FEATURES))


def risk_gradient(
    weights: np.ndarray, positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of the non-negative PU risk under the sigmoid loss.

    A negative-class risk below zero indicates overfitting. In that case, return that term's negated
    gradient so that the update raises it again.
    """
    positive_scores = sigmoid(positives @ weights)
    unlabelled_scores = sigmoid(unlabelled @ weights)
    positive_grad = (
        prior * (positive_scores * (1 - positive_scores)) @ positives / len(positives)
    )
    negative_grad = (unlabelled_scores * (1 - unlabelled_scores)) @ unlabelled / len(
        unlabelled
    ) - positive_grad
    if unlabelled_scores.mean() < prior * positive_scores.mean():
        return -negative_grad
    return negative_grad - positive_grad


def _train_on_shard(
    model: QualityModel, positives: np.ndarray, shard: np.ndarray
) -> np.ndarray:
    """Run mini-batch Adam for at least one epoch over the shard and return the weights."""
    rng = np.random.default_rng(0)
    positive_features = model.inputs(positives)
    unlabelled_features = model.inputs(rng.permutation(shard[np.lexsort(shard.T)]))
    batches = np.array_split(
        unlabelled_features, math.ceil(len(unlabelled_features) / _BATCH_ROWS)
    )

    def compute_gradient(weights: np.ndarray, step: int) -> np.ndarray:
        positive_batch = positive_features[
            rng.integers(len(positive_features), size=_BATCH_ROWS)
        ]
        grad = risk_gradient(
            weights, positive_batch, batches[step % len(batches)], model.prior
        )
        return grad + _L2_PENALTY * weights

    return adam(compute_gradient, model.weights, max(_STEPS, len(batches)), rate=0.05)


def _minimise_risk(
    model: QualityModel, positives: np.ndarray, corpus: DataFrame, passes: int
) -> QualityModel:
    def fit_shard(shard: pa.Table) -> pa.Table:
        weights = _train_on_shard(model, positives, _to_matrix(shard["profile"]))
        return pa.table({"input": np.arange(len(weights)), "weight": weights})

    for _ in range(passes):
        shard_weights = corpus.groupBy("shard").applyInArrow(
            fit_shard, "input bigint, weight double"
        )
        mean_weights = sorted(shard_weights.groupBy("input").avg("weight").collect())
        model = model._replace(weights=np.array([weight for _, weight in mean_weights]))
    return model


def _estimate_prior(
    ranker: QualityModel, positives: np.ndarray, profiles: DataFrame
) -> float:
    """Estimate the class prior from positives held out from the ranker's training.

    Assuming only high-quality text scores as high as the top 80% of positives, the prior is the
    corpus pass rate at that threshold divided by the positives' pass rate. Overestimating it lets
    low-quality text through unpenalised, while underestimating it barely moves the decision
    boundary, so the estimate is lowered by two standard errors.
    """
    scores = ranker.scores(positives)
    threshold = float(np.quantile(scores, 0.2, method="lower"))
    trusted_rate = np.mean(scores >= threshold)
    scored = score_profiles(profiles, ranker)
    pass_flags = scored.select(
        (scored.quality_score >= threshold).cast("int").alias("high")
    )
    corpus_rate = pass_flags.groupBy().avg("high").first()[0]
    error_margin = 2 * math.sqrt(trusted_rate * (1 - trusted_rate) / len(scores))
    return float(np.clip(corpus_rate / (trusted_rate + error_margin), 0.01, 0.99))
