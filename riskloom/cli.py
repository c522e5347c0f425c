"""Command-line interface. Each subcommand is a method whose parameters define its options."""

import argparse
import contextlib
import functools
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

import riskloom
from riskloom import plans, streaming
from riskloom.errors import MissingInputError, RiskloomError
from riskloom.functions.decisions import MODEL_THRESHOLD, RISK_LEVELS
from riskloom.models.registry import ModelRegistry, load_latest_model
from riskloom.models.training import DEFAULT_TRAINING_SETTINGS, TrainingSettings
from riskloom.operators.ledger import parse_transactions_lenient
from riskloom.operators.panels import View
from riskloom.operators.recency import WEEK, get_last_write_time
from riskloom.plans import (
    drift,
    evaluation,
    ingest,
    maintenance,
    search,
    serving,
    training,
)
from riskloom.schemas import LOG_LINE_SCHEMA, PREDICT_REQUEST_SCHEMA
from riskloom.session import get_session
from riskloom.sources.store import TransactionStore
from riskloom.sources.tables import read_path, stream_path
from riskloom.sources.topics import FolderTopic, open_topic
from riskloom.sources.versioned import VersionedTable
from riskloom.streaming import aggregates, deployment, scoring
from riskloom.streaming.application import reconcile, run_application
from riskloom.streaming.backlog import DEFAULT_SLICING, Slicing, run_in_arrival_order
from riskloom.streaming.dashboard import REFRESH_INTERVAL, LiveDashboard
from riskloom.streaming.dedup import start_dedup
from riskloom.streaming.drift import start_drift_monitor
from riskloom.streaming.load_test import load_test
from riskloom.streaming.logs import start_log_routing
from riskloom.streaming.progress import recording_progress
from riskloom.streaming.replay import replay
from riskloom.streaming.runtime import StreamSettings, await_queries

logger = logging.getLogger(__name__)

_FILES_PER_BATCH = DEFAULT_SLICING.files_per_batch


def discover_table_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all jobs that run on a data directory's tables, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module_info.name and _is_table_job(function):
                    jobs[name] = function
    return dict(sorted(jobs.items()))


def _is_table_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        not function.__name__.startswith("_")
        and list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _moment(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


OPTIONS = {
    "amounts": {"type": float, "nargs": 2, "help": "least and greatest amount"},
    "challenger_share": {
        "type": float,
        "help": "share of senders that the challenger scores",
    },
    "checkpoint": {"help": "folder in which the job keeps its position"},
    "csv": {"help": "CSV file, or folder of them"},
    "current": {"help": "table of recent transactions, or of their features"},
    "data": {"help": "folder with the standard tables"},
    "days": {"type": date.fromisoformat, "nargs": 2, "help": "first and last day"},
    "every": {
        "type": _seconds,
        "help": "seconds between batches; without it, catch up and stop",
    },
    "files_per_batch": {
        "type": int,
        "help": "files of up to a million messages in a batch",
    },
    "flagged": {
        "action": argparse.BooleanOptionalAction,
        "help": "flagged rows, or the others",
    },
    "history": {"help": "labelled transactions with a tx_id, or a ledger table"},
    "job": {"help": "name of a job; see the command 'jobs'"},
    "ledger": {"help": "ledger table"},
    "lines_per_second": {
        "type": float,
        "help": "pace of the replay; without it, flat out",
    },
    "max_depth": {"type": int, "help": "greatest depth of a tree"},
    "messages_per_second": {
        "type": float,
        "help": "rate at which messages are published",
    },
    "now": {"type": _moment, "help": "present time, in UTC unless it has an offset"},
    "output": {"help": "where to write"},
    "progress": {"help": "folder for a record of every micro-batch"},
    "reference": {"help": "table of the transactions that the model was trained on"},
    "registry": {"help": "model registry folder"},
    "requests": {"help": "table of posted scoring requests"},
    "retention_days": {"type": float, "help": "how long rows are kept"},
    "risk_levels": {
        "nargs": "+",
        "choices": RISK_LEVELS,
        "help": "risk levels to keep",
    },
    "scored": {"help": "output of the command 'score'"},
    "sender": {"help": "account name"},
    "since": {"type": date.fromisoformat, "help": "first day to take"},
    "source": {"help": "input folder, or kafka://broker:port/topic"},
    "store": {"help": "the investigators' store"},
    "table": {"help": "path of a table"},
    "test_split": {"help": "saved test split, of transactions or of their features"},
    "threshold": {"type": float, "help": "probability above which the model flags"},
    "times": {
        "type": _moment,
        "nargs": 2,
        "help": "first moment, and the first not to take",
    },
    "topic": {"help": "topic folder, or kafka://broker:port/topic"},
    "trees": {"type": int, "help": "number of boosted trees"},
    "types": {"nargs": "+", "help": "transaction types to keep"},
}


class Commands:
    """CLI subcommands. Each returns a DataFrame to display, a streaming query to await, or None."""

    def __init__(self, spark: SparkSession):
        self._spark = spark

    def run(self, job, data, output=None):
        """Run a job on the standard tables, and show or save its result."""
        jobs = discover_table_jobs()
        if job not in jobs:
            raise MissingInputError(f"there is no job called {job}")
        result = jobs[job](self._spark, data)
        return result.write.parquet(output) if output else result

    def show(self, table):
        """Print the first rows of any table that a command has written."""
        return read_path(self._spark, table)

    def import_ledger(self, csv, output):
        """Import CSV files into a ledger table."""
        ingest.import_ledger(self._spark, csv, output)

    def replay(self, ledger, topic, checkpoint, lines_per_second=None):
        """Publish a ledger's lines to a topic."""
        replay(self._spark, ledger, topic, checkpoint, lines_per_second)

    def ledger_to_store(self, ledger, registry, output, threshold=MODEL_THRESHOLD):
        """Replay, score and summarise a ledger end to end."""
        return deployment.ledger_to_store(
            self._spark, ledger, registry, output, threshold
        )

    def train(
        self,
        history,
        output,
        trees=DEFAULT_TRAINING_SETTINGS.trees,
        max_depth=DEFAULT_TRAINING_SETTINGS.max_depth,
    ):
        """Train and evaluate a model, and register it in the output directory."""
        history_df = read_path(self._spark, history)
        key_col = "tx_id"
        if "line_text" in history_df.columns:
            history_df = parse_transactions_lenient(history_df)
            key_col = "line_id"
        training.train(
            history_df,
            key_col,
            output,
            TrainingSettings(trees=trees, max_depth=max_depth),
        )
        return read_path(self._spark, f"{output}/runs")

    def evaluate(self, test_split, registry):
        """Evaluate the latest model on a saved test split."""
        return evaluation.evaluate(self._spark, test_split, registry)

    def detect_drift(self, reference, current, output):
        """Detect drift between two transaction tables and report whether to retrain."""
        input_dfs = read_path(self._spark, reference), read_path(self._spark, current)
        return drift.detect(*input_dfs, output)

    def serve(self, requests, registry, output, challenger_share=0.0):
        """Run batch inference on a table of scoring requests."""
        models = ModelRegistry(self._spark, registry).newest(2)
        requests_df = read_path(self._spark, requests, PREDICT_REQUEST_SCHEMA)
        serving.score_requests(requests_df, models, challenger_share).write.parquet(
            output
        )

    def score(self, source, registry, settings, threshold=MODEL_THRESHOLD):
        """Stream: score a topic into a store and dead-letter invalid messages."""
        model = load_latest_model(self._spark, registry)
        return scoring.start_scoring(self._messages(source), model, settings, threshold)

    def application(self, source, registry, settings, threshold=MODEL_THRESHOLD):
        """Stream: score a topic once and write to store, dead-letter, window and progress sinks."""
        model = load_latest_model(self._spark, registry)
        run_application(self._spark, open_topic(source), model, settings, threshold)
        return reconcile(self._spark, settings).groupBy("sink").sum("messages")

    def load_test(self, source, registry, output, messages_per_second=None):
        """Replay and score a topic directory, and report lag, latency and throughput."""
        model = load_latest_model(self._spark, registry)
        return load_test(
            self._spark, FolderTopic(source), model, output, messages_per_second
        )

    def predict(self, source, registry, settings, challenger_share=0.0):
        """Stream: publish a prediction for every valid message to the output topic."""
        models = ModelRegistry(self._spark, registry).newest(2)
        return scoring.start_predictions(
            self._messages(source), models, settings, challenger_share
        )

    def dead_letters(self, source, settings):
        """Stream: route a topic's invalid messages to a dead-letter sink."""
        return scoring.start_dead_letters(self._messages(source), settings)

    def dedup(self, source, settings, files_per_batch=_FILES_PER_BATCH):
        """Stream: write a deduplicated copy of a topic."""
        self._in_order(start_dedup, source, settings, files_per_batch)

    def fraud_rates(self, source, registry, settings, files_per_batch=_FILES_PER_BATCH):
        """Stream: maintain fraud metrics over five-minute arrival-time windows."""
        start_query = aggregates.start_fraud_rates
        model = load_latest_model(self._spark, registry)
        self._in_order(start_query, source, settings, files_per_batch, model=model)

    def closed_windows(
        self, source, registry, settings, files_per_batch=_FILES_PER_BATCH
    ):
        """Stream: append final counts for five-minute event-time windows."""
        start_query = aggregates.start_closed_windows
        model = load_latest_model(self._spark, registry)
        self._in_order(start_query, source, settings, files_per_batch, model=model)

    def ingest_counters(self, source, settings):
        """Stream: count accepted and rejected messages."""
        return aggregates.start_ingest_counters(self._messages(source), settings)

    def sender_exposure(self, source, settings):
        """Stream: maintain running aggregates per sender."""
        return aggregates.start_sender_exposure(self._messages(source), settings)

    def watch_drift(self, source, reference, settings):
        """Stream: monitor daily drift against the reference table."""
        reference_df = read_path(self._spark, reference)
        return start_drift_monitor(self._messages(source), reference_df, settings)

    def live_kpis(self, scored, settings):
        """Stream: maintain KPIs over all scored transactions."""
        return aggregates.start_live_kpis(
            scoring.follow_scored(self._spark, scored), settings
        )

    def dashboard(self, scored, settings, types=None, risk_levels=None):
        """Stream: refresh the dashboard pages as scored transactions arrive."""
        scored_df = scoring.follow_scored(self._spark, scored)
        return LiveDashboard(self._spark, settings, View(types, risk_levels)).start(
            scored_df
        )

    def route_logs(self, source, settings):
        """Stream: tag container logs and partition them by day."""
        return start_log_routing(
            stream_path(self._spark, source, LOG_LINE_SCHEMA), settings
        )

    def archive(self, scored, store, since):
        """Merge the scoring stream's output into the transaction store."""
        deployment.archive(scored, TransactionStore(self._spark, store), since)

    def lookup(
        self,
        store,
        days=None,
        times=None,
        risk_levels=None,
        flagged=None,
        types=None,
        amounts=None,
        sender=None,
    ):
        """Search the transaction store and list matches newest first."""
        criteria = {
            "days": days,
            "times": times,
            "risk_levels": risk_levels,
            "flagged": flagged,
            "types": types,
            "amounts": amounts,
            "sender": sender,
        }
        matches_df = search.search(
            TransactionStore(self._spark, store), {"lookup": criteria}
        )
        return matches_df.drop("search_name").orderBy("position")

    def rescore(self, store, registry):
        """Rescore the store's most recent week of transactions with the latest model."""
        table = TransactionStore(self._spark, store)
        since = get_last_write_time(table.read()) - WEEK
        maintenance.rescore(table, load_latest_model(self._spark, registry), since)

    def redrive(self, scored, store, registry, output):
        """Redrive recoverable dead letters into the store and write the rest to the output."""
        unrecoverable_df = maintenance.redrive(
            scoring.read_dead_letters(self._spark, scored),
            TransactionStore(self._spark, store),
            load_latest_model(self._spark, registry),
        )
        VersionedTable(self._spark, output).overwrite(unrecoverable_df)

    def remove_copies(self, store):
        """Remove duplicate transactions from the store."""
        maintenance.remove_store_duplicates(TransactionStore(self._spark, store))

    def expire(self, store, now=None, retention_days=maintenance.RETENTION.days):
        """Delete rows past the retention period and print the store's unused directories."""
        table = TransactionStore(self._spark, store)
        report = maintenance.expire(
            table, now or datetime.now(UTC), timedelta(days=retention_days)
        )
        print(*table.unused_folders(), sep="\n")
        return report

    def _in_order(self, start, source, settings, files_per_batch, **job_kwargs) -> None:
        job = functools.partial(start, settings=settings, **job_kwargs)
        topic = open_topic(source)
        slicing = Slicing(files_per_batch)
        run_in_arrival_order(self._spark, topic, job, settings, slicing)

    def _messages(self, source: str) -> DataFrame:
        return open_topic(source).stream(self._spark)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="riskloom", description=riskloom.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("jobs", help="List the jobs that the command 'run' takes.")
    for name, method in vars(Commands).items():
        if not name.startswith("_"):
            _add_options(
                subparsers.add_parser(name.replace("_", "-"), help=method.__doc__),
                method,
            )
    subparsers.choices["dashboard"].set_defaults(every=REFRESH_INTERVAL)
    return parser


def _add_options(parser: argparse.ArgumentParser, method: Callable) -> None:
    """Map parameters to options (required if no default); expand ``settings`` to stream options."""
    required = inspect.Parameter.empty
    _, *parameters = inspect.signature(method).parameters.values()
    defaults = {parameter.name: parameter.default for parameter in parameters}
    if defaults.pop("settings", None):
        defaults |= {
            "output": required,
            "checkpoint": required,
            "every": None,
            "progress": None,
        }
    for name, default in defaults.items():
        option_kwargs = (
            {"required": True} if default is required else {"default": default}
        )
        parser.add_argument(
            f"--{name.replace('_', '-')}", **option_kwargs, **OPTIONS[name]
        )


def main(argv: Sequence[str] | None = None) -> int:
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command").replace("-", "_")
    progress_dir = options.pop("progress", None)
    if command == "jobs":
        for name, job in discover_table_jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return 0
    if "every" in options:
        options["settings"] = StreamSettings(
            *map(options.pop, ("output", "checkpoint", "every"))
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    spark = get_session(f"riskloom {command}")
    try:
        with (
            recording_progress(spark, progress_dir)
            if progress_dir
            else contextlib.nullcontext()
        ):
            result = getattr(Commands(spark), command)(**options)
            if isinstance(result, DataFrame):
                result.show(100, truncate=False)
            elif result is not None:
                await_queries(result)
    except RiskloomError as error:
        logger.error("%s", error)
        return 1
    return 0
