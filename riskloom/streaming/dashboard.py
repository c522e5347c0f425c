"""Refresh the dashboard pages while the scoring stream appends to the store."""

import contextlib
import functools
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions import json_payload
from riskloom.functions.sql import aliased_columns, with_columns
from riskloom.models.registry import load_latest_model
from riskloom.operators import panels
from riskloom.operators.panels import NO_FILTER, View
from riskloom.operators.recency import get_latest_records
from riskloom.plans import dashboard
from riskloom.schemas import DECISION_SCHEMA, SCORED_TRANSACTION_SCHEMA
from riskloom.sources.store import to_store_schema
from riskloom.sources.tables import create_local_df
from riskloom.sources.topics import open_input_topic
from riskloom.sources.versioned import VersionedTable
from riskloom.sources.workspace import new_run_dir
from riskloom.streaming.runtime import StreamSettings, start_query
from riskloom.streaming.scoring import follow_scored, read_scored, start_scoring

REFRESH_INTERVAL = timedelta(seconds=10)
PAGE_ROW_SCHEMA = {"page": "string", "panel": "string", "content": "string"}


def render_pages(
    recent_df: DataFrame, total_docs: int, filters: View = NO_FILTER
) -> DataFrame:
    """Render all pages as one DataFrame of ``page``, ``panel`` and each row's JSON ``content``."""
    filtered_df = filters.apply(recent_df)
    panel_dfs = {
        ("overview", "figures"): dashboard.overview(recent_df, total_docs, filters),
        ("overview", "step_volume"): panels.volume_by_step(filtered_df),
        ("analytics", "charts"): dashboard.analytics(recent_df, filters),
        ("analytics", "scatter"): panels.sample_scatter_points(filtered_df),
        ("explorer", "transactions"): dashboard.explorer(recent_df, filters),
        ("alerts", "feed"): dashboard.alerts(recent_df),
    }
    serialized_dfs = (
        df.select(
            *aliased_columns(
                page=f"'{page}'",
                panel=f"'{panel}'",
                content=f"string({json_payload.encode(df.columns)})",
            )
        )
        for (page, panel), df in panel_dfs.items()
    )
    return functools.reduce(DataFrame.union, serialized_dfs)


class LiveDashboard:
    """Renders the dashboard pages to a directory on every trigger that finds new rows in the store.

    The working set is persisted between refreshes and updated incrementally, so refresh cost does
    not depend on the store's size. Refreshes are atomic: readers see all pages from one version.
    """

    def __init__(
        self, spark: SparkSession, settings: StreamSettings, filters: View = NO_FILTER
    ):
        self._settings = settings
        self._view = filters
        self._working_set = VersionedTable(spark, f"{settings.output}/working_set")
        self._pages = VersionedTable(spark, f"{settings.output}/pages")
        self.docs_shown = 0

    def start(self, scored_df: DataFrame) -> StreamingQuery:
        """Start refreshing the dashboard from a stream of scored messages."""
        df = to_store_schema(scored_df).selectExpr(
            *SCORED_TRANSACTION_SCHEMA, *DECISION_SCHEMA
        )
        return start_query(
            df.writeStream.foreachBatch(self._refresh), "dashboard", self._settings
        )

    def pages(self) -> DataFrame:
        """Return the latest pages, or an empty DataFrame before the first refresh."""
        if not self._pages.exists():
            return create_local_df(self._pages.spark, [], PAGE_ROW_SCHEMA)
        return self._pages.read()

    def _refresh(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self._working_set.has_applied(batch_id):
            self._take_in(batch_df, batch_id)
        total_docs = self._docs_taken_in()
        # Vacuum before writing so the version being replaced stays available to active readers.
        self._pages.reclaim()
        self._pages.overwrite(
            render_pages(self._working_set.read(), total_docs, self._view)
        )
        self.docs_shown = total_docs

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        candidates_df = batch_df
        total_docs = batch_df.count()
        if self._working_set.exists():
            candidates_df = batch_df.union(
                self._working_set.read().selectExpr(*batch_df.columns)
            )
            total_docs += self._docs_taken_in()
        recent_df = get_latest_records(candidates_df, dashboard.WORKING_SET_ROWS)
        self._working_set.overwrite(
            with_columns(recent_df, total_docs=f"{total_docs}L"), batch_id
        )
        self._working_set.reclaim()

    def _docs_taken_in(self) -> int:
        row = self._working_set.read().select("total_docs").first()
        return row.total_docs if row else 0


def dashboard_live_refresh(
    spark: SparkSession, data_dir: str, every: timedelta = REFRESH_INTERVAL
) -> DataFrame:
    """Run the scoring stream and the dashboard concurrently on the topic.

    Returns the pages once they have caught up with the store.
    """
    run_dir = new_run_dir(spark, "dashboard")
    scoring_settings = StreamSettings.under(
        f"{run_dir}/scoring", every=timedelta(milliseconds=250)
    )
    live_dashboard = LiveDashboard(
        spark, StreamSettings.under(f"{run_dir}/dashboard", every)
    )
    messages = open_input_topic(data_dir).stream(spark)
    model = load_latest_model(spark, data_dir)
    with contextlib.ExitStack() as stack:
        scoring_query = start_scoring(messages, model, scoring_settings)
        stack.callback(scoring_query.stop)
        refresh_query = live_dashboard.start(
            follow_scored(spark, scoring_settings.output)
        )
        stack.callback(refresh_query.stop)
        scoring_query.processAllAvailable()

        stored_count = read_scored(spark, scoring_settings.output).count()
        while (
            live_dashboard.docs_shown < stored_count
            or refresh_query.status["isTriggerActive"]
        ):
            if refresh_query.awaitTermination(timeout=0.1):
                break
    return live_dashboard.pages()
