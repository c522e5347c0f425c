import numpy as np
import pytest

from riskloom.llm import quality
from riskloom.llm.solvers import sigmoid
from tests.llm.corpus import (
    edge_case_rows,
    create_docs_df,
    generate_words,
    generate_text,
)

# Transforms that deliberately corrupt text to create synthetic low-quality documents.
LOW_QUALITY_TRANSFORMS = (
    lambda words: " ".join(f"{word.upper()}???" for word in words),
    lambda words: " >> ".join(words),
    lambda words: " ".join(words[:8] * 12),
)


@pytest.fixture(scope="module")
def docs(spark):
    """Build a corpus in which every fourth document is low quality."""
    texts = (
        (
            generate_text(n, 40 + n % 90)
            if n % 4
            else LOW_QUALITY_TRANSFORMS[n % 3](generate_words(n, 80))
        )
        for n in range(800)
    )
    rows = list(enumerate(texts))
    return create_docs_df(spark, rows + rows[:5] + [(None, None), (900, "")])


@pytest.fixture(scope="module")
def model(spark, docs):
    trusted_df = spark.range(400).filter("id % 4 != 0").toDF("doc_id")
    return quality.fit_quality(
        quality.build_profile_table(docs), trusted_df, shard_rows=300
    )


def test_filters_low_quality_docs_without_negative_labels(docs, model):
    filtered_df = quality.drop_low_quality(
        docs.filter("doc_id BETWEEN 400 AND 799"), model, 0.3
    )
    assert filtered_df.dtypes == docs.dtypes
    ids = {
        row.doc_id for row in filtered_df.filter("quality_score = 'extra'").collect()
    }
    assert len(ids ^ {n for n in range(400, 800) if n % 4}) <= 4


def test_class_prior_estimate_is_conservative(model):
    assert 0.6 < model.prior <= 0.77


def test_scores_all_edge_case_rows(spark, model):
    rows = quality.with_quality(
        create_docs_df(spark, edge_case_rows() * 2), model
    ).collect()
    scores = {row.text: row.quality_score for row in rows}
    assert len(rows) == 12 and all(0 <= score <= 1 for score in scores.values())
    assert scores[None] == scores[""]


@pytest.mark.parametrize("prior", [0.2, 0.99])
def test_non_negative_risk_gradient_matches_finite_differences(prior):
    rng = np.random.default_rng(0)
    weights = np.array([1.0, 0.5])
    positives = rng.normal(1, 1, (50, 2))
    unlabelled = rng.normal(0, 1, (80, 2))

    def objective(weights):
        neg_risk = (
            sigmoid(unlabelled @ weights).mean()
            - prior * sigmoid(positives @ weights).mean()
        )
        assert (neg_risk < 0) == (prior > 0.5)
        return (
            -neg_risk
            if neg_risk < 0
            else neg_risk + prior * sigmoid(-positives @ weights).mean()
        )

    expected = [
        (objective(weights + h) - objective(weights - h)) / 2e-6
        for h in 1e-6 * np.eye(2)
    ]
    actual = quality.risk_gradient(weights, positives, unlabelled, prior)
    assert actual == pytest.approx(expected, abs=1e-7)


def test_score_is_neutral_without_trusted_documents(spark):
    empty_df = create_docs_df(spark, [])
    model = quality.fit_quality(quality.build_profile_table(empty_df), empty_df)
    assert quality.with_quality(empty_df, model).collect() == []
    assert (
        quality.with_quality(create_docs_df(spark, [(1, "any")]), model)
        .first()
        .quality_score
        == 0.5
    )
