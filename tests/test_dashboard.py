"""Tests for dashboard filters, panel outputs and empty input tables."""

from riskloom.operators.panels import View
from riskloom.plans import dashboard, reports
from tests.builders import RULE_HIT, add_rows, records, stored, transaction

ROWS = stored(
    [
        transaction(**RULE_HIT, step=7),
        transaction(type="TRANSFER", step=7),
        transaction(fraud_probability=0.9),
        transaction(type=None),
    ]
)


def test_filter_applies_to_metrics_and_chart_but_not_freshness(spark, tmp_path):
    data_dir = add_rows(tmp_path, scored_transactions=ROWS)
    output_dir = str(tmp_path / "page")
    (metrics,) = records(
        dashboard.dashboard_overview(spark, data_dir, View(["TRANSFER"]), output_dir)
    )
    assert (metrics["throughput"], metrics["threats"], metrics["total_docs"]) == (
        2,
        1,
        4,
    )
    assert metrics["last_sync"] == ROWS[-1]["processed_at"]
    chart_rows = records(spark.read.parquet(f"{output_dir}/step_volume"))
    assert chart_rows == [{"step": 7, "total": 2, "fraud": 1}]


def test_filter_applies_to_scatter_panel(spark, tmp_path):
    data_dir = add_rows(tmp_path, scored_transactions=ROWS)
    output_dir = str(tmp_path / "page")
    charts_df = dashboard.dashboard_analytics(
        spark, data_dir, View(risk_levels=["HIGH"]), output_dir
    )
    overlap = dict(
        charts_df.filter("panel = 'overlap'").select("item", "value").collect()
    )
    assert overlap == {"Model Only": 1, "Rule Only": 1}
    points = records(spark.read.parquet(f"{output_dir}/scatter"), "doc_id")
    assert [point["doc_id"] for point in points] == [0, 2]


def test_empty_type_filter_returns_no_rows(spark, tmp_path):
    data_dir = add_rows(tmp_path, scored_transactions=ROWS)
    assert reports.filtered_transactions(spark, data_dir, View(types=[])).isEmpty()


def test_overview_reports_no_data_for_empty_table(spark, tmp_path):
    data_dir = add_rows(tmp_path, scored_transactions=[])
    (metrics,) = records(dashboard.dashboard_overview(spark, data_dir))
    assert list(metrics.values()) == [0, 0, 0, 0, None, "NO DATA", None, 0]
