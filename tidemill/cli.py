"""Run a batch job or a predefined query from the command line."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tidemill import plans
from tidemill.functions.times import SECOND, TimeRange
from tidemill.jobs import click_model, loads, node_alerts
from tidemill.jobs.alerting import AlertHistory
from tidemill.jobs.forecast import forecast_from_csv
from tidemill.jobs.inference import score_with_graph, write_predictions
from tidemill.jobs.recommendation import RecommendationRun, recommender_from_files
from tidemill.models.attention import AttentionConfig
from tidemill.models.click import ClickModelConfig
from tidemill.operators.evaluation import forecast_errors
from tidemill.operators.notifications import NotificationTiming
from tidemill.operators.quality import require_passed
from tidemill.operators.serving.graph import build_graph
from tidemill.plans.inputs import read_logged_messages
from tidemill.session import build_session
from tidemill.sources.folders import sync_folder
from tidemill.sources.samples import read_sample_lines
from tidemill.sources.tables import read_table
from tidemill.storage import read_json


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query functions in ``tidemill.plans``, keyed by ``module.function``."""
    module_names = [
        name
        for _, name, _ in pkgutil.iter_modules(plans.__path__)
        if not name.endswith(("inputs", "_sql"))
    ]
    modules = {
        name: importlib.import_module(f"{plans.__name__}.{name}")
        for name in module_names
    }
    return {
        f"{module_name}.{name}": function
        for module_name, module in modules.items()
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a predefined query and print the result or write it to Parquet."""
    result_df = discover_queries()[options.name](spark, options.tables)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)
    if options.fail_by:
        require_passed(result_df, options.fail_by)


def write_datasets(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the click model's sample datasets from catalog and play log files."""
    RecommendationRun(
        recommender_from_files(spark, options.input, options.line_breaks),
        options.output,
    ).write_samples()


def recommend(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write samples, train and select a click model, and score every viewer's candidates."""
    run = RecommendationRun(
        recommender_from_files(spark, options.input, options.line_breaks),
        options.output,
    )
    run.train_and_score(ClickModelConfig(**_load_config(spark, options)))


def train_click_model(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train the click model on sample files."""
    config = ClickModelConfig(**_load_config(spark, options))
    best_step = click_model.train_from_files(
        spark, config, options.training, options.validation, options.output
    )
    click_model.validation_metrics(spark, options.output).read().orderBy("step").show(
        config.epochs
    )
    print(f"chosen checkpoint: step={best_step}")


def evaluate_checkpoints(spark: SparkSession, options: argparse.Namespace) -> None:
    """Evaluate saved checkpoints on validation files and record the best one in a file."""
    checkpoints = spark.read.parquet(options.checkpoints)
    lines = read_sample_lines(spark, options.validation)
    config = ClickModelConfig(**_load_config(spark, options))
    click_model.evaluate_checkpoints(
        checkpoints, lines, options.choice_file, config
    ).orderBy("step").show()


def forecast(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train the revenue model on CSV files and forecast the held-out days."""
    config = AttentionConfig(**_load_config(spark, options))
    forecast_errors(
        forecast_from_csv(spark, options.input, options.output, config)
    ).show()


def evaluate_alerts(spark: SparkSession, options: argparse.Namespace) -> None:
    """Evaluate the alert rules at each tick in (START, END] and record the state transitions."""
    history = AlertHistory(spark, options.output)
    input_dfs = [
        read_table(spark, options.tables, name)
        for name in ("alert_rules", "metric_series", "metric_points")
    ]
    history.evaluate(*input_dfs, TimeRange(options.start, options.end, "right"))
    history.rejected_rules().show(truncate=False)
    history.states().groupBy("state").count().show()


def notify(spark: SparkSession, options: argparse.Namespace) -> None:
    """Evaluate the node alert rules and record the resulting notifications."""
    input_dfs = [
        read_table(spark, options.tables, name)
        for name in ("metric_series", "metric_points")
    ]
    timing = NotificationTiming(
        **{
            name: seconds * SECOND
            for name, seconds in _load_config(spark, options).items()
        }
    )
    notifications_df = node_alerts.notify(*input_dfs, options.output, timing)
    notifications_df.select("sent_at", "subject").orderBy("sent_at").show(
        truncate=False
    )


def answer_requests(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score the logged requests with the inference graph defined in a JSON file."""
    scored_df = score_with_graph(
        read_logged_messages(spark, options.tables),
        build_graph(read_json(spark, options.graph)),
    )
    write_predictions(scored_df, options.output).groupBy(
        "outcome", "problem"
    ).count().show(truncate=False)


def load_plays(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load play log files matching a glob into a table partitioned by day."""
    table = loads.load_play_log(
        spark,
        options.files,
        options.table,
        options.day,
        line_breaks=options.line_breaks,
    )
    loads.play_log_totals(table).orderBy("ds").show()


def load_revenue(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load revenue report files matching a glob into a table, keeping the latest report per site and day."""
    loads.load_revenue_reports(
        spark, options.files, options.leading_rows, options.table
    )


def sync(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy completed files that are missing from the destination."""
    sync_folder(spark, options.source, options.destination).groupBy(
        "action"
    ).count().show()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="python -m tidemill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *path_args: str, configurable: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        if configurable:
            subparser.add_argument(
                "--config", help="a JSON file of settings that differ from the defaults"
            )
        return subparser

    query_parser = add_command("query", run_query, "tables")
    queries = discover_queries()
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}\n    {function.__doc__}" for name, function in queries.items()
    )
    query_parser.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    query_parser.add_argument("--output", help="a new folder for the result as Parquet")
    query_parser.add_argument(
        "--fail-by",
        metavar="COLUMN",
        help="fail if a check did not pass, naming it by this column",
    )
    datasets_parser = add_command("datasets", write_datasets, "input", "output")
    recommend_parser = add_command(
        "recommend", recommend, "input", "output", configurable=True
    )
    add_command(
        "train-click",
        train_click_model,
        "training",
        "validation",
        "output",
        configurable=True,
    )
    add_command(
        "evaluate",
        evaluate_checkpoints,
        "checkpoints",
        "validation",
        "choice_file",
        configurable=True,
    )
    add_command("forecast", forecast, "input", "output", configurable=True)
    alerts_parser = add_command("alerts", evaluate_alerts, "tables", "output")
    for bound in ("start", "end"):
        alerts_parser.add_argument(
            bound, type=_instant, help="an ISO time, in UTC unless it has an offset"
        )
    add_command("answer", answer_requests, "tables", "graph", "output")
    add_command("notify", notify, "tables", "output", configurable=True)
    plays_parser = add_command("load-plays", load_plays, "files", "table")
    plays_parser.add_argument("--day", help="replace only this day")
    for subparser in (datasets_parser, recommend_parser, plays_parser):
        subparser.add_argument(
            "--line-breaks",
            action="store_true",
            help="quoted fields of the log may hold line breaks",
        )
    revenue_parser = add_command("load-revenue", load_revenue, "files", "table")
    revenue_parser.add_argument(
        "--leading-rows", type=int, default=1, help="how many rows to skip in each file"
    )
    add_command("sync", sync, "source", "destination")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command in a new or existing Spark session."""
    options = build_parser().parse_args(argv)
    options.run(build_session(), options)


def _load_config(spark: SparkSession, options: argparse.Namespace) -> dict:
    return read_json(spark, options.config) if options.config else {}


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)
