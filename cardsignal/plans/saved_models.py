"""Train and save the two-stage model, and use it for batch scoring without refitting.

A model directory contains all the training artifacts needed for scoring:

- ``encodings`` and ``category_means/<log>``: lookup tables used to build features;
- ``<stage>/trees`` and ``<stage>/folds``: each stage's trees and training fold assignments;
- ``model.json``: the settings, indicator levels, input names and bin edges. It is written last.
"""

from collections.abc import Iterable
from contextlib import nullcontext
from dataclasses import asdict, replace
from datetime import date
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from cardsignal.features.cards import (
    compute_target_encodings,
    card_features,
    infer_card_levels,
)
from cardsignal.features.profiles import ProfileSpec, build_card_profile, category_means
from cardsignal.features.settings import FeatureSettings
from cardsignal.features.table import build_feature_table
from cardsignal.models.binning import apply_bins, bin_indices, find_bin_edges
from cardsignal.models.boosting import BoostedTrees, FoldModel
from cardsignal.models.ensembles import load_trees, save_trees
from cardsignal.models.validation import input_array
from cardsignal.operators.lookup import Lookup
from cardsignal.operators.predictions import SPLITS, split_from_label
from cardsignal.plans.recipes import Recipe
from cardsignal.plans.training import (
    FIRST_STAGE_INPUT,
    RunResult,
    select_inputs,
    build_training_set,
    publish_run,
    get_checkpoint_store,
)
from cardsignal.plans.workspace import Workspace
from cardsignal.session import run_concurrently
from cardsignal.sources import files, tables
from cardsignal.sources.runs import write_predictions
from cardsignal.sources.scratch import checkpoint, temporary_table

CLASSIFIER, REGRESSION = "outliers", "two_stage"
_MANIFEST_FILE = "model.json"


def train_and_save(
    workspace: Workspace,
    model_dir: str,
    classifier: Recipe,
    regression: Recipe,
    dropped: Iterable[str] = (),
) -> dict[str, RunResult]:
    """Train both stages, publish their runs and save the model to the new directory ``model_dir``.

    Indicator levels are inferred from the card tables. ``model_dir`` stays empty until both stages
    are trained, so a job interrupted during training can be rerun and resumes from its checkpoints.
    """
    spark, dropped = workspace.spark, list(dropped)
    if files.entries(spark, model_dir):
        raise FileExistsError(f"{model_dir} is not empty")
    cards = tables.read_cards(spark, workspace.data_dir)
    settings = infer_card_levels(cards, workspace.settings)
    features = replace(workspace, settings=settings).features()

    runs = {}
    stages = {}
    artifacts = {}
    prev_predictions = None
    for stage, recipe in ((CLASSIFIER, classifier), (REGRESSION, regression)):
        inputs, names = select_inputs(features, recipe, dropped, prev_predictions)
        with (
            nullcontext(inputs) if prev_predictions is None else temporary_table(inputs)
        ) as joined:
            edges = find_bin_edges(joined, names, recipe.learner.max_bins)
            training = build_training_set(
                recipe, apply_bins(joined, names, edges), names
            )
        models = recipe.learner.fit_folds(
            training, get_checkpoint_store(workspace, stage, recipe)
        )
        result = recipe.learner.validation_of(training, models)
        runs[stage] = publish_run(result, recipe, workspace.runs_dir, stage, names)
        prev_predictions = runs[stage].predictions

        trees = [tree for model in models.values() for tree in model.trees]
        artifacts[stage] = trees, training.labelled.select("card_id", "fold")
        stages[stage] = {
            "objective": recipe.learner.objective,
            "bin_ends": dict(zip(names, edges, strict=True)),
            "folds": [
                {"start": model.start, "trees": len(model.trees)}
                for model in models.values()
            ],
        }

    compute_target_encodings(cards, settings).table.write.parquet(
        f"{model_dir}/encodings"
    )
    for prefix, log in tables.LOG_TABLES.items():
        means = category_means(
            tables.read_table(spark, workspace.data_dir, log), settings
        )
        means.table.write.parquet(f"{model_dir}/category_means/{prefix}")
    for stage, (trees, folds) in artifacts.items():
        save_trees(spark, trees, f"{model_dir}/{stage}/trees")
        folds.write.parquet(f"{model_dir}/{stage}/folds")

    holidays = {name: day.isoformat() for name, day in settings.holidays.items()}
    manifest = {
        "settings": asdict(settings)
        | {"as_of": settings.as_of.isoformat(), "holidays": holidays},
        "profiles": [
            asdict(spec) for spec in (workspace.history_spec, workspace.recent_spec)
        ],
        "stages": stages,
    }
    files.commit_json(spark, f"{model_dir}/{_MANIFEST_FILE}", manifest)
    return runs


def score_cards(
    spark: SparkSession, data_dir: str, model_dir: str, output_dir: str
) -> DataFrame:
    """Score all cards of ``data_dir`` and write ``oof.csv`` and ``submission.csv``.

    No target is read, and no card's values depend on the others. A card that the model was trained
    on is scored by the models that left it out, any other by their mean. A category code that
    training never saw has no encodings and no indicator.
    """
    if not files.exists(spark, f"{model_dir}/{_MANIFEST_FILE}"):
        raise FileNotFoundError(f"{model_dir} holds no finished model")
    manifest = files.read_json(spark, f"{model_dir}/{_MANIFEST_FILE}")
    features = _build_scoring_features(spark, data_dir, model_dir, manifest)
    stage1 = _apply_stage(
        _bin_stage_inputs(features, manifest), model_dir, manifest, CLASSIFIER
    )
    edges = manifest["stages"][REGRESSION]["bin_ends"][FIRST_STAGE_INPUT]
    stage1 = stage1.drop("fold", "model_predictions").withColumn(
        FIRST_STAGE_INPUT, stage1.prediction
    )
    stage1 = apply_bins(stage1, ["prediction"], [edges])
    stage1 = stage1.withColumn(REGRESSION, concat(REGRESSION, "inputs")).drop("inputs")
    scored = checkpoint(
        _apply_stage(stage1, model_dir, manifest, REGRESSION).select(
            "card_id",
            split_from_label("fold").alias("split"),
            "fold",
            FIRST_STAGE_INPUT,
            "model_predictions",
            "prediction",
        )
    )

    def write_split(split: str) -> None:
        write_predictions(
            scored.filter(scored.split == split), f"{output_dir}/{split}.csv"
        )

    run_concurrently(spark, write_split, SPLITS)
    return scored


def _build_scoring_features(
    spark: SparkSession, data_dir: str, model_dir: str, manifest: dict
) -> DataFrame:
    """Build the feature table for ``data_dir`` using the saved settings and lookup tables."""
    saved_settings = manifest["settings"]
    holidays = {
        name: date.fromisoformat(day)
        for name, day in saved_settings["holidays"].items()
    }
    dates = {"as_of": date.fromisoformat(saved_settings["as_of"]), "holidays": holidays}
    settings = FeatureSettings(**(saved_settings | dates))
    for name in tables.SOURCE_TABLES:
        tables.validate_table_schema(spark, data_dir, name, optional=["target"])

    def load_lookup(name: str) -> Lookup:
        return Lookup.of(spark.read.parquet(files.escape_glob(f"{model_dir}/{name}")))

    def build_profile(spec: ProfileSpec) -> DataFrame:
        raw = tables.read_table(spark, data_dir, tables.LOG_TABLES[spec.prefix])
        return build_card_profile(
            raw, spec, settings, load_lookup(f"category_means/{spec.prefix}")
        )

    cards = tables.read_cards(spark, data_dir).withColumn(
        "target", lit(None).cast("double")
    )
    history, recent = (
        build_profile(ProfileSpec(**spec)) for spec in manifest["profiles"]
    )
    encoded = card_features(cards, settings, load_lookup("encodings"))
    return build_feature_table(encoded, history, recent, settings)


def _bin_stage_inputs(features: DataFrame, manifest: dict) -> DataFrame:
    """Return each card's bin indices in one column per stage, using one or two bytes per input.

    The regression stage's last input, the classifier's prediction, is appended later.
    """
    for stage, config in manifest["stages"].items():
        edges = {
            name: cuts
            for name, cuts in config["bin_ends"].items()
            if name != FIRST_STAGE_INPUT
        }
        assembled = features.withColumn("inputs", input_array(list(edges)))
        features = assembled.withColumn(
            stage, bin_indices(list(edges.values()), 1, missing=0)
        )
    return features.select("card_id", *manifest["stages"])


def _apply_stage(
    cards: DataFrame, model_dir: str, manifest: dict, stage: str
) -> DataFrame:
    """Replace a stage's bin indices with its ``fold``, ``model_predictions`` and ``prediction``."""
    spark = cards.sparkSession
    config = manifest["stages"][stage]
    trees = iter(load_trees(spark, f"{model_dir}/{stage}/trees"))
    models = [
        FoldModel(list(islice(trees, fold["trees"])), fold["start"])
        for fold in config["folds"]
    ]

    folds = spark.read.parquet(files.escape_glob(f"{model_dir}/{stage}/folds"))
    binned = cards.withColumnRenamed(stage, "inputs").join(folds, "card_id", "left")
    return BoostedTrees(config["objective"]).predict(binned, models)
