"""Evaluate the quality and toxicity classifiers on held-out labels."""

import pytest

from riskloom.llm import queries

CLASSIFIER_CASES = [
    (queries.quality_scores, "quality", 0.3),
    (queries.toxicity_scores, "toxic", 0.5),
]


@pytest.mark.parametrize(("report", "label", "threshold"), CLASSIFIER_CASES)
def test_held_out_accuracy_per_class(spark, large_data_dir, report, label, threshold):
    scores_pdf = report(spark, large_data_dir).toPandas()
    assert len(scores_pdf) == queries.documents(spark, large_data_dir).count()
    assert scores_pdf.score.between(0, 1).all()
    assert (scores_pdf.predicted == scores_pdf.score.ge(threshold)).all()
    labels_pdf = spark.read.parquet(f"{large_data_dir}/labels.parquet").toPandas()
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(labels_pdf, on="doc_id")
    assert (held_out_pdf.predicted == held_out_pdf[label]).groupby(
        held_out_pdf[label]
    ).mean().min() >= 0.9


@pytest.mark.parametrize("report", [report for report, *_ in CLASSIFIER_CASES])
def test_held_out_labels_do_not_leak_into_scores(
    spark, small_data_dir, tmp_path, report
):
    flip_exprs = [
        f"if({queries.IS_HELD_OUT}, 1 - {name}, {name}) AS {name}"
        for _, name, _ in CLASSIFIER_CASES
    ]
    labels_df = spark.read.parquet(f"{small_data_dir}/labels.parquet").selectExpr(
        "doc_id", *flip_exprs
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    docs_df = queries.documents(spark, small_data_dir).select("doc_id", "text")
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    before, after = (
        dict(report(spark, input_dir).select("doc_id", "score").collect())
        for input_dir in (small_data_dir, str(tmp_path))
    )
    assert after == pytest.approx(before)
