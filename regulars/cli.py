"""The command line: one subcommand per job."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from importlib import import_module
from inspect import signature

from pyspark.sql import DataFrame

from regulars.catalogue import FeatureSettings
from regulars.jobs import feature_tables, growth, promotion, serving, training, upkeep
from regulars.jobs.export import export_model
from regulars.jobs.loading import read_labels, read_orders
from regulars.learning.forest import ReturnModel
from regulars.learning.heap import raise_default_heap
from regulars.learning.recipe import Recipe
from regulars.operators.sampling import SAMPLERS, FoldScheme
from regulars.schema import FEED_COLUMNS, PREDICTION_COLUMNS
from regulars.session import build_session
from regulars.sources.workspace import Workspace, check_name
from regulars.streaming import checkout, customers, landing, models
from regulars.streaming.runner import read_stream

# Each streaming job under the name of the table that it keeps.
STREAM_JOBS = {
    "landed_orders": landing.land_orders,
    "failure_rates": checkout.track_failure_rates,
    "retry_sessions": checkout.track_retry_sessions,
    "customer_totals": customers.track_customer_totals,
    "monthly_activity": customers.track_monthly_activity,
    "returned_customers": customers.track_returns,
    "customer_scores": models.rescore_customers,
    "model_quality": models.track_model_quality,
}
_SHARED_OPTIONS = {
    "--workspace": {
        "required": True,
        "help": "folder of tables, models, holdouts and reports",
    },
    "--orders": {"required": True, "help": "Parquet table or headered CSV files"},
    "--labels": {"required": True, "help": "Parquet table or headered CSV files"},
    "--line-by-line": {
        "dest": "multiline",
        "action": "store_false",
        "help": "take every CSV line for a record, even if it leaves a quote open",
    },
    "--as-of": {
        "required": True,
        "type": date.fromisoformat,
        "help": "day that recency counts to",
    },
    "--legacy": {
        "action": "store_true",
        "help": "gaps in log order, and no supper orders",
    },
    "--model-name": {"required": True, "type": check_name},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, then start Spark and run the chosen job."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("regulars").setLevel(logging.INFO)
    raise_default_heap()
    args.run(
        args, Workspace.open(build_session(f"regulars {args.command}"), args.workspace)
    )


def build_parser() -> ArgumentParser:
    """The parser for all subcommands."""
    parser = ArgumentParser(
        prog="regulars", description="Predict which customers will order again."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        run: Callable[[Namespace, Workspace], None], *shared: str
    ) -> ArgumentParser:
        options = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        reading = ["--line-by-line"] if "--orders" in shared else []
        for flag in ("--workspace", *shared, *reading):
            options.add_argument(flag, **_SHARED_OPTIONS[flag])
        return options

    options = command(
        train, "--orders", "--labels", "--as-of", "--legacy", "--model-name"
    )
    options.add_argument("--sampler", choices=SAMPLERS, default=Recipe.sampler)
    options.add_argument(
        "--no-cache-node-ids", dest="cache_node_ids", action="store_false"
    )
    for field in fields(Recipe):
        if field.type in ("int", "int | None"):
            flag = f"--{field.name.replace('_', '-')}"
            options.add_argument(
                flag, type=int, default=field.default, help="default: %(default)s"
            )
    options.add_argument(
        "--max-depths", type=int, nargs="+", default=training.DEFAULT_MAX_DEPTHS
    )
    options.add_argument(
        "--tree-counts", type=int, nargs="+", default=training.DEFAULT_TREE_COUNTS
    )
    options.add_argument("--folds", type=int, default=FoldScheme.folds)
    options.add_argument("--repeats", type=int, default=FoldScheme.repeats)

    options = command(grow, "--orders", "--labels", "--model-name")
    options.add_argument(
        "--trees", type=int, required=True, help="the number of trees to reach"
    )

    command(export, "--model-name")

    options = command(evaluate, "--model-name")
    options.add_argument(
        "--holdout-name", type=check_name, help="default: the model's own"
    )
    options.add_argument(
        "--files", nargs=2, metavar=("FEATURES", "LABELS"), help="your own CSVs"
    )

    options = command(retrain, "--orders", "--model-name")
    for flag in ("--fit-as-of", "--judge-as-of"):
        options.add_argument(flag, type=date.fromisoformat, required=True)

    command(promote, "--model-name").add_argument("--version", type=int, required=True)

    for job in (score, explain):
        options = command(job, "--orders", "--model-name")
        options.add_argument(
            "--as-of", type=date.fromisoformat, help="default: the model's own"
        )

    command(features, "--orders", "--as-of", "--legacy")

    options = command(snapshots, "--orders")
    options.add_argument("--cutoffs", type=date.fromisoformat, nargs="+", required=True)
    options.add_argument(
        "--replace", action="store_true", help="redo finished cutoffs as well"
    )

    options = command(refresh, "--orders", "--as-of", "--legacy")
    options.add_argument("--feed", required=True, help="Parquet table of feed messages")

    options = command(stream)
    options.add_argument("job", choices=STREAM_JOBS)
    options.add_argument(
        "--inbox", required=True, help="folder in which Parquet files arrive"
    )
    options.add_argument("--files-per-batch", type=int, default=100)
    options.add_argument(
        "--interval", help="such as '1 minute'; default: catch up and stop"
    )
    for flag in ("--orders", "--labels", "--line-by-line", "--model-name", "--as-of"):
        options.add_argument(flag, **_SHARED_OPTIONS[flag] | {"required": False})

    options = command(query)
    options.add_argument(
        "name", type=_find_query, help="such as retention.cohort_retention"
    )
    options.add_argument("--data-dir", required=True, help="folder of the input tables")
    return parser


def train(args: Namespace, workspace: Workspace) -> None:
    """Tune, fit and save a model, and report on its holdout."""
    run = training.train_model(
        args.orders,
        args.labels,
        _settings(args),
        workspace,
        args.model_name,
        recipe=Recipe(
            **{field.name: getattr(args, field.name) for field in fields(Recipe)}
        ),
        max_depths=args.max_depths,
        tree_counts=args.tree_counts,
        scheme=FoldScheme(args.folds, args.repeats),
        multiline=args.multiline,
    )
    run.report.show()


def grow(args: Namespace, workspace: Workspace) -> None:
    """Add trees to a saved model, given the orders and labels that it was trained on."""
    model = ReturnModel.load(workspace.model(args.model_name))
    labels = read_labels(args.labels, workspace, multiline=args.multiline)
    table = feature_tables.build_training_table(
        _orders(args, workspace),
        labels,
        model.settings,
        workspace,
        seed=model.recipe.seed,
    )
    growth.grow_model(table, workspace, args.model_name, args.trees)


def export(args: Namespace, workspace: Workspace) -> None:
    """Save a model as a stock PipelineModel that needs only Spark, and print its path."""
    print(export_model(workspace, args.model_name))


def evaluate(args: Namespace, workspace: Workspace) -> None:
    """Show a saved model's classification report, confusion matrix and top features."""
    if args.files:
        _, reports = serving.evaluate_files(workspace, args.model_name, *args.files)
    else:
        reports = serving.evaluate_model(workspace, args.model_name, args.holdout_name)
    for report in reports:
        report.show(truncate=False)


def retrain(args: Namespace, workspace: Workspace) -> None:
    """Fit a new version of a model, and make it live if it predicts a later period better."""
    orders = _orders(args, workspace)
    days = (args.fit_as_of, args.judge_as_of)
    verdicts = promotion.retrain_and_promote(orders, *days, workspace, args.model_name)
    verdicts.select("old_f1", "new_f1", "live_version").limit(1).show()


def promote(args: Namespace, workspace: Workspace) -> None:
    """Make any saved version of a model the live one, for instance to undo a promotion."""
    workspace.model(args.model_name).make_live(args.version)


def score(args: Namespace, workspace: Workspace) -> None:
    """Publish every customer's chance of returning."""
    orders = _orders(args, workspace)
    serving.score_customers(orders, workspace, args.model_name, args.as_of)


def explain(args: Namespace, workspace: Workspace) -> None:
    """Publish the three features that moved each customer's prediction most."""
    orders = _orders(args, workspace)
    serving.explain_predictions(orders, workspace, args.model_name, args.as_of)


def features(args: Namespace, workspace: Workspace) -> None:
    """Build the customer feature table."""
    orders = _orders(args, workspace)
    feature_tables.build_feature_table(orders, _settings(args), workspace)


def snapshots(args: Namespace, workspace: Workspace) -> None:
    """Backfill labelled feature tables for earlier dates."""
    orders = _orders(args, workspace)
    feature_tables.backfill_snapshots(orders, args.cutoffs, workspace, args.replace)


def refresh(args: Namespace, workspace: Workspace) -> None:
    """Merge feed messages into the stored log and update the features. Needs order_seq."""
    orders = _orders(args, workspace)
    feed = workspace.spark.read.parquet(args.feed)
    upkeep.refresh_features(orders, feed, _settings(args), args.as_of, workspace)


def stream(args: Namespace, workspace: Workspace) -> None:
    """Keep a table current from arriving feed messages or logged predictions."""
    job = STREAM_JOBS[args.job]

    def option(name: str):
        if getattr(args, name) is None:
            raise SystemExit(f"{args.job} needs --{name.replace('_', '-')}")
        return getattr(args, name)

    def arrivals(columns: dict[str, str]) -> DataFrame:
        return read_stream(workspace.spark, args.inbox, columns, args.files_per_batch)

    inputs = {
        "model_name": lambda: option("model_name"),
        "as_of": lambda: option("as_of"),
        "messages": lambda: arrivals(FEED_COLUMNS),
        "predictions": lambda: arrivals(PREDICTION_COLUMNS),
        "orders": lambda: read_orders(
            option("orders"), workspace, multiline=args.multiline
        ),
        "labels": lambda: read_labels(
            option("labels"), workspace, multiline=args.multiline
        ),
    }
    needed = {
        name: make()
        for name, make in inputs.items()
        if name in signature(job).parameters
    }
    job(**needed, workspace=workspace, interval=args.interval).finish().show()


def query(args: Namespace, workspace: Workspace) -> None:
    """Run a ready-made query and store its result as a table of the same name."""
    outputs = (
        {"out_dir": workspace.root}
        if "out_dir" in signature(args.name).parameters
        else {}
    )
    result = args.name(workspace.spark, args.data_dir, **outputs)
    workspace.table("queries", args.name.__name__).write(result).show()


def _orders(args: Namespace, workspace: Workspace) -> DataFrame:
    return read_orders(args.orders, workspace, multiline=args.multiline)


def _settings(args: Namespace) -> FeatureSettings:
    return (
        FeatureSettings.legacy(args.as_of)
        if args.legacy
        else FeatureSettings(args.as_of)
    )


def _find_query(name: str) -> Callable:
    module, _, function = name.partition(".")
    try:
        return getattr(import_module(f"regulars.plans.{module}"), function)
    except (ImportError, AttributeError):
        raise ArgumentTypeError(f"there is no query {name} in regulars.plans") from None
