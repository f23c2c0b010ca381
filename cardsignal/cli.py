"""The command line: ``python -m cardsignal <job> ...``, or the same under ``spark-submit``."""

import argparse
import json
import logging
import os
import tomllib
from collections.abc import Callable, Sequence
from dataclasses import replace
from pathlib import Path
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from cardsignal.features.cards import infer_card_levels
from cardsignal.features.profiles import HISTORY_SPEC, RECENT_SPEC, ProfileSpec
from cardsignal.features.settings import DEFAULT_SETTINGS, FeatureSettings
from cardsignal.features.table import LABEL_COLUMNS
from cardsignal.models.blending import BLENDS, DEFAULT_BLEND
from cardsignal.models.fit_saves import FitPaused
from cardsignal.operators.importance import METRICS
from cardsignal.plans import (
    feature_reports,
    ingest,
    run_admission,
    saved_models,
    stacking,
)
from cardsignal.plans.experiments import EXPERIMENTS, run_experiments
from cardsignal.plans.recipes import BUDGETS, RECIPES, Budget, Recipe
from cardsignal.plans.run_checks import validate_runs
from cardsignal.plans.selection import FeatureSelection
from cardsignal.plans.submission import build_submission
from cardsignal.plans.training import train_run
from cardsignal.plans.tuning import search
from cardsignal.plans.workspace import Workspace
from cardsignal.session import build_session
from cardsignal.sources import drop_lists, tables
from cardsignal.sources.runs import scan_runs
from cardsignal.streaming import leaderboard, purchases
from cardsignal.streaming.arrivals import Arrivals
from cardsignal.streaming.deliveries import DEFAULT_BUCKETS, ProfileStore

PURCHASE_STREAMS = {
    "cleaned": purchases.append_cleaned,
    "cards": purchases.maintain_card_profiles,
    "categories": purchases.maintain_category_amounts,
}

# An option that may be given many times, each time as NAME=VALUE.
_KEY_VALUE_ARG_OPTIONS = {
    "type": lambda text: text.split("=", 1),
    "action": "append",
    "default": [],
    "metavar": "NAME=VALUE",
}


class Configuration(NamedTuple):
    """What a settings file can change."""

    settings: FeatureSettings = DEFAULT_SETTINGS
    history_spec: ProfileSpec = HISTORY_SPEC
    recent_spec: ProfileSpec = RECENT_SPEC


def read_configuration(path: str) -> Configuration:
    """Read a TOML file of ``FeatureSettings`` fields.

    Its tables ``[hist]`` and ``[new]`` set the statistics of single profile columns; an empty
    list removes a column from the profile.
    """
    document = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    specs = [
        spec.updated(document.pop(spec.prefix, {}))
        for spec in (HISTORY_SPEC, RECENT_SPEC)
    ]
    return Configuration(FeatureSettings(**document), *specs)


def land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn the zipped CSV exports into Parquet tables."""
    ingest.ingest_archives(spark, args.input, args.output, dict(args.archive))


def validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count the purchases that are invalid, unmatched or about to be repaired."""
    report = ingest.validate_logs(
        spark, args.input, args.output, args.strict, args.config.settings
    )
    report.orderBy("log_name", "rule").show(100, truncate=False)


def narrow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the source tables with the narrowest numeric types that hold them."""
    report = ingest.downcast_tables(
        spark, args.input, args.output, not args.keep_doubles
    )
    report.show(100, truncate=False)


def sample(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the first rows of every source table, as input for a smoke run."""
    ingest.write_debug_slices(spark, args.input, args.output, args.rows)


def features(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the feature table, reusing every stage that is still current."""
    _build_workspace(spark, args).features()


def bins(spark: SparkSession, args: argparse.Namespace) -> None:
    """Cut every feature at exact quantiles, and store the edges and every card's bins."""
    for stage in feature_reports.store_bins(_build_workspace(spark, args), args.bins):
        print(stage.path)


def drift(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report how far each feature among the cards to score departs from the training cards."""
    report = feature_reports.report_drift(_build_workspace(spark, args))
    report.rows.orderBy("distance", ascending=False).show(truncate=False)
    print(report.path)


def import_lists(spark: SparkSession, args: argparse.Namespace) -> None:
    """Move the text lists of the input's drop_lists table into the output's store."""
    lists = drop_lists.parse_drop_lists(
        tables.read_table(spark, args.input, "drop_lists")
    )
    drop_lists.save_drop_lists(lists, _build_workspace(spark, args).drop_lists_dir)


def select(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score the features against shuffled targets and store the drop lists."""
    FeatureSelection(_build_workspace(spark, args), _build_budget(args)).run(
        sweep=not args.no_sweep
    )


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Cross-validate one model and write its run folder, going on from its saved trees."""
    workspace = _build_workspace(spark, args)
    recipe = _build_recipe(args)
    scores = (
        scan_runs(spark, workspace.runs_dir, [args.first_stage])
        if args.first_stage
        else None
    )
    name = args.run or args.recipe
    dropped = _get_dropped_features(workspace, args)
    try:
        print(
            train_run(workspace, name, recipe, dropped, scores, args.pause_after).folder
        )
    except FitPaused as pause:
        logging.getLogger(__name__).info("%s", pause)
        raise SystemExit(os.EX_TEMPFAIL) from None


def tune(spark: SparkSession, args: argparse.Namespace) -> None:
    """Search the settings of boosted trees, keeping every trial's predictions."""
    workspace = _build_workspace(spark, args)
    trials = _build_budget(args).trials
    search(
        workspace,
        _build_recipe(args),
        trials,
        _get_dropped_features(workspace, args),
        args.run,
        args.seed,
    )


def experiment(spark: SparkSession, args: argparse.Namespace) -> None:
    """Measure what optional groups of features do to the score, keeping every run."""
    workspace = _build_workspace(spark, args)
    for result in run_experiments(
        workspace,
        _build_recipe(args),
        _get_dropped_features(workspace, args),
        args.groups,
    ):
        print(result.folder)


def save_model(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train the two-stage model and save it with the statistics of its features."""
    workspace = _build_workspace(spark, args)
    budget = _build_budget(args)
    classifier = budget.recipe("outlier_classifier")
    classifier = classifier.with_settings(min_child_weight=args.min_hessian)
    recipes = classifier, budget.recipe("trees")
    saved_models.train_and_save(
        workspace, args.model, *recipes, _get_dropped_features(workspace, args)
    )


def score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score the input's cards with a saved model, without training."""
    saved_models.score_cards(spark, args.input, args.model, args.output)


def check_runs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report the cards that each run folder covers, lacks or would keep out of a blend."""
    report = validate_runs(tables.read_cards(spark, args.input), args.runs, args.output)
    report.orderBy("run", "split").show(1000, truncate=False)


def admit_runs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land the sound run folders under the input as one table, and quarantine malformed records."""
    report = run_admission.ingest_runs(spark, args.input, args.output)
    report.orderBy("run", "split").show(1000, truncate=False)


def stack(spark: SparkSession, args: argparse.Namespace) -> None:
    """Blend the named runs, a greedy choice of runs or, by default, all finished runs."""
    workspace = _build_workspace(spark, args)
    cards = tables.read_cards(spark, args.input)
    if not (args.admitted or args.greedy or args.members):
        stacking.stack_discovered(
            cards, workspace.runs_dir, workspace.stack_dir, args.blend
        )
        return
    if args.admitted:
        predictions = run_admission.load_ingested_predictions(
            spark, args.admitted, args.members
        )
    else:
        predictions = scan_runs(spark, workspace.runs_dir, args.members)
    if args.greedy:
        stacking.stack_greedy(cards, predictions, workspace.stack_dir, args.blend)
    else:
        members = args.members or stacking.list_finished_runs(predictions)
        stacking.stack_selected(
            cards, predictions, members, workspace.stack_dir, args.blend
        )


def submit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run or resume the whole chain, from the source tables to a submission."""
    build_submission(_build_workspace(spark, args), _build_budget(args))


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table current as files of purchases arrive in the input folder."""
    start = PURCHASE_STREAMS[args.table]
    start(
        _build_stream_source(spark, args), args.output, args.config.settings
    ).awaitTermination()


def watch_runs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a leaderboard current as files of predictions arrive in the input folder."""
    labels = tables.read_table(spark, args.cards, "train_cards")
    leaderboard.maintain_leaderboard(
        _build_stream_source(spark, args), args.output, labels
    ).awaitTermination()


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge one delivery of purchases into the stored card profiles."""
    raw = spark.read.schema(tables.PURCHASE_SCHEMA).parquet(args.input)
    ProfileStore(spark, args.output, args.config.settings, args.buckets).apply(
        args.delivery, raw
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cardsignal", description="Card features and models."
    )
    jobs = parser.add_subparsers(required=True, metavar="job")

    def add(job: Callable, *shared: Callable) -> argparse.ArgumentParser:
        name = job.__name__.replace("_", "-")
        options = jobs.add_parser(name, help=job.__doc__, description=job.__doc__)
        options.set_defaults(job=job, config=Configuration())
        options.add_argument("input", help="the folder to read")
        options.add_argument("output", help="the folder to write")
        options.add_argument(
            "--config", type=read_configuration, help="a TOML file of settings"
        )
        options.add_argument(
            "--find-levels",
            action="store_true",
            help="take the indicator levels from the cards",
        )
        options.add_argument(
            "--spark", **_KEY_VALUE_ARG_OPTIONS, help="a setting of the Spark session"
        )
        for add_options in shared:
            add_options(options)
        return options

    add(land).add_argument(
        "--archive",
        **_KEY_VALUE_ARG_OPTIONS,
        help="a table's export, if named otherwise"
    )
    add(validate).add_argument(
        "--strict", action="store_true", help="fail on an invalid flag"
    )
    add(narrow).add_argument(
        "--keep-doubles", action="store_true", help="narrow only integers"
    )
    add(sample).add_argument(
        "--rows", type=int, default=ingest.DEBUG_ROWS, help="rows per table"
    )
    add(features)
    add(bins).add_argument(
        "--bins", type=int, default=feature_reports.BINS, help="per feature"
    )
    add(drift)
    add(import_lists)
    options = add(select, _budget_options)
    options.add_argument(
        "--no-sweep", action="store_true", help="do not validate the kept sets"
    )

    options = add(train, _budget_options, _model_options)
    options.add_argument(
        "--first-stage", help="the run folder whose predictions become an input"
    )
    options.add_argument("--run", help="the name of the run folder, before its score")
    options.add_argument(
        "--pause-after", type=int, help="rounds to train before exiting with 75"
    )

    options = add(tune, _budget_options, _model_options)
    options.add_argument(
        "--seed", type=int, default=0, help="seeds the trials' settings"
    )
    options.add_argument(
        "--run", default="search", help="the folder that holds the trials"
    )

    options = add(experiment, _budget_options, _model_options)
    options.add_argument(
        "--groups", nargs="+", choices=EXPERIMENTS, default=EXPERIMENTS
    )

    options = add(save_model, _budget_options, _drop_list_options)
    options.add_argument("--model", required=True, help="a new folder for the model")
    options.add_argument(
        "--min-hessian",
        type=float,
        default=0.0,
        help="per leaf of the classifier, such as 41.96",
    )
    add(score).add_argument(
        "--model", required=True, help="the folder of a saved model"
    )
    add(check_runs).add_argument(
        "--runs", required=True, help="the root of the run folders"
    )
    add(admit_runs)

    options = add(stack)
    options.add_argument(
        "--admitted", help="the output of admit-runs, instead of the run folders"
    )
    options.add_argument("--members", nargs="+", help="run folders below <output>/runs")
    options.add_argument(
        "--greedy", action="store_true", help="choose by forward selection"
    )
    options.add_argument("--blend", choices=BLENDS, default=DEFAULT_BLEND)

    add(submit, _budget_options)
    add(stream, _stream_options).add_argument(
        "--table", choices=PURCHASE_STREAMS, required=True
    )
    options = add(watch_runs, _stream_options)
    options.add_argument(
        "--cards", required=True, help="the folder that holds train_cards"
    )
    options = add(merge)
    options.add_argument(
        "--delivery", required=True, help="a name that is applied only once"
    )
    options.add_argument(
        "--buckets", type=int, default=DEFAULT_BUCKETS, help="of cards, in a new store"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cardsignal").setLevel(logging.INFO)
    args.job(build_session(settings=dict(args.spark)), args)


def _budget_options(options: argparse.ArgumentParser) -> None:
    options.add_argument("--budget", choices=BUDGETS, default="full")
    options.add_argument(
        "--null-runs", type=int, help="forests fitted to shuffled targets"
    )
    options.add_argument("--trials", type=int, help="trials in a search")
    options.add_argument(
        "--shards", type=int, help="tasks that share the cards in training"
    )
    options.add_argument(
        "--save-every", type=int, help="rounds or epochs between saves of a fit"
    )


def _model_options(options: argparse.ArgumentParser) -> None:
    options.add_argument("--recipe", choices=RECIPES, default="trees")
    options.add_argument(
        "--set",
        **_KEY_VALUE_ARG_OPTIONS,
        help="a setting of the learner, with its value as JSON"
    )
    options.add_argument("--label", choices=LABEL_COLUMNS)
    options.add_argument("--folds", type=int)
    options.add_argument("--stratified", action=argparse.BooleanOptionalAction)
    options.add_argument("--without-outliers", action=argparse.BooleanOptionalAction)
    _drop_list_options(options)


def _drop_list_options(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--drop-metric", choices=METRICS, default=drop_lists.DEFAULT_METRIC
    )
    options.add_argument(
        "--drop-threshold", type=int, default=drop_lists.DEFAULT_THRESHOLD
    )
    options.add_argument(
        "--all-features", action="store_true", help="apply no drop list"
    )


def _stream_options(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--progress", required=True, help="a shared folder for the stream's state"
    )
    options.add_argument("--files-per-batch", type=int)
    options.add_argument(
        "--partitions", type=int, help="tasks that share the stream's state"
    )
    options.add_argument(
        "--every", help="such as '5 minutes'; by default, stop once caught up"
    )


def _build_recipe(args: argparse.Namespace) -> Recipe:
    settings = {name: json.loads(value) for name, value in args.set}
    recipe = _build_budget(args).recipe(args.recipe).with_settings(**settings)
    return replace(
        recipe,
        **_get_provided_args(args, "label", "folds", "stratified", "without_outliers")
    )


def _get_provided_args(args: argparse.Namespace, *names: str) -> dict[str, Any]:
    return {
        name: getattr(args, name) for name in names if getattr(args, name) is not None
    }


def _build_workspace(spark: SparkSession, args: argparse.Namespace) -> Workspace:
    settings, *specs = args.config
    if args.find_levels:
        settings = infer_card_levels(tables.read_cards(spark, args.input), settings)
    return Workspace(spark, args.input, args.output, settings, *specs)


def _build_budget(args: argparse.Namespace) -> Budget:
    changes = _get_provided_args(args, "null_runs", "trials", "shards", "save_every")
    return replace(BUDGETS[args.budget], **changes)


def _get_dropped_features(workspace: Workspace, args: argparse.Namespace) -> list[str]:
    return (
        []
        if args.all_features
        else workspace.drop_list(args.drop_metric, args.drop_threshold)
    )


def _build_stream_source(spark: SparkSession, args: argparse.Namespace) -> Arrivals:
    pace = args.files_per_batch, args.every, args.partitions
    return Arrivals(spark, args.input, args.progress, *pace)
