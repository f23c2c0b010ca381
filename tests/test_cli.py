import json
import shutil
import zipfile
from datetime import date

import numpy as np
import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from cardsignal import cli
from cardsignal.plans.workspace import Workspace
from cardsignal.sources import tables
from cardsignal.streaming.deliveries import ProfileStore
from cardsignal.streaming.leaderboard import leaderboard_table
from cardsignal.streaming.purchases import card_profile_table
from tests.comparing import to_sorted_tuples

CONFIG_TOML = """
as_of = 2019-06-30
extras = ["outlier_rate_combinations"]

[hist]
weekday = ["mean", "mode"]
merchant_id = []
"""


def run(*args) -> None:
    cli.main([str(arg) for arg in args])


@pytest.fixture
def configuration(tmp_path):
    path = tmp_path / "settings.toml"
    path.write_text(CONFIG_TOML)
    return path


def test_config_file_overrides_only_specified_keys(configuration):
    settings, history_spec, recent_spec = cli.read_configuration(configuration)
    assert (settings.as_of, settings.amount_cap) == (date(2019, 6, 30), 0.8)
    assert history_spec.statistics["weekday"] == ["mean", "mode"]
    assert "merchant_id" not in history_spec.statistics
    assert "merchant_id" in recent_spec.statistics


def test_exports_are_ingested_validated_sampled_and_downcast(
    spark, tiny_dir, tmp_path, capsys
):
    for name in tables.SOURCE_TABLES:
        archive_name = "labelled.zip" if name == "train_cards" else f"{name}.csv.zip"
        with zipfile.ZipFile(tmp_path / archive_name, "w") as archive:
            with archive.open(f"{name}.csv", "w") as member:
                pyarrow.csv.write_csv(
                    pq.read_table(tables.table_path(tiny_dir, name)), member
                )
    run("land", tmp_path, tmp_path / "landed", "--archive", "train_cards=labelled.zip")
    run("validate", tmp_path / "landed", tmp_path / "report", "--strict")
    run("sample", tmp_path / "landed", tmp_path / "slice", "--rows", 20)
    run("narrow", tmp_path / "slice", tmp_path / "narrow")
    stdout = capsys.readouterr().out
    assert "unknown_card" in stdout and "tinyint" in stdout
    for name in tables.SOURCE_TABLES:
        assert tables.read_table(spark, str(tmp_path / "narrow"), name).count() == 20


def test_runs_are_trained_and_stacked(spark, tiny_dir, tmp_path, configuration, capsys):
    options = "--config", configuration, "--folds", 2, "--set", "max_iterations=1"
    run("import-lists", tiny_dir, tmp_path)
    run(
        "train",
        tiny_dir,
        tmp_path,
        *options,
        "--recipe",
        "dense_net",
        "--label",
        "outliers",
    )
    first_run = capsys.readouterr().out.strip()
    options += "--first-stage", first_run, "--stratified", "--set", "max_iterations=2"
    with pytest.raises(SystemExit, match="75"):
        run("train", tiny_dir, tmp_path, *options, "--pause-after", 1)
    run("train", tiny_dir, tmp_path, *options, "--pause-after", 1)
    second_run = capsys.readouterr().out.strip()
    run("stack", tiny_dir, tmp_path, "--blend", "ridge")
    run("admit-runs", tmp_path / "runs", tmp_path / "in")
    run(
        "stack",
        tiny_dir,
        tmp_path / "again",
        "--blend",
        "ridge",
        "--admitted",
        tmp_path / "in",
    )

    (importance_path,) = (tmp_path / "runs" / second_run / "importance.csv").glob(
        "*.csv"
    )
    features = set(pyarrow.csv.read_csv(importance_path)["feature"].to_pylist())
    assert {"outlier_prob", "hist_weekday_mode", "feature_outlier_prob_sum"} <= features
    (summary_path,) = (tmp_path / "stack").glob("members_*.json")
    assert json.loads(summary_path.read_text())["members"] == [first_run, second_run]
    assert (tmp_path / "again" / "stack" / summary_path.name).exists()


def test_bins_and_drift_write_outputs_and_print_paths(
    spark, tiny_dir, tmp_path, capsys
):
    run("bins", tiny_dir, tmp_path, "--bins", 200)
    edges, bins = (
        pq.read_table(path).to_pandas() for path in capsys.readouterr().out.split()
    )
    cards = (
        Workspace(spark, tiny_dir, str(tmp_path))
        .features()
        .toPandas()
        .set_index("card_id")
    )
    bins = bins.set_index("card_id").loc[cards.index]
    assert bins.shape == (len(cards), 198) and bins.target.equals(cards.target)
    for feature, feature_edges in edges.groupby("feature"):
        values = cards[feature].to_numpy(float)
        edges_below = (values[:, None] > feature_edges.edge.unique()).sum(axis=1)
        assert np.array_equal(
            bins[feature], np.where(np.isnan(values), np.nan, edges_below), True
        )

    run("drift", tiny_dir, tmp_path)
    assert pq.read_table(capsys.readouterr().out.split()[-1]).num_rows == 197


def test_tune_and_experiment_produce_valid_runs(spark, tiny_dir, tmp_path):
    options = "--folds 2 --stratified --shards 1 --set max_iterations=2 --all-features".split()
    tune_options = "--recipe", "gradient_sampled_trees", "--trials", 1
    run("tune", tiny_dir, tmp_path, *options, *tune_options, "--find-levels")
    run(
        "experiment",
        tiny_dir,
        tmp_path,
        *options,
        "--groups",
        "lifetime",
        "--find-levels",
    )
    run("check-runs", tiny_dir, tmp_path / "report", "--runs", tmp_path / "runs")

    (params_path,) = tmp_path.glob("runs/search/0001_*/params.json")
    params = json.loads(params_path.read_text())
    assert (params["folds"], params["stratified"], params["shards"]) == (2, True, 1)
    assert sum(params["learner"]["gradient_rates"].values()) == pytest.approx(1)
    report = spark.read.parquet(str(tmp_path / "report"))
    check_results = report.select("is_finished", "missing_cards", "lost_alone")
    assert to_sorted_tuples(check_results) == [(True, 0, 0)] * 4


def test_incoming_files_are_streamed_or_merged(spark, tiny_dir, tmp_path):
    for name in ("new_transactions", "run_predictions"):
        (tmp_path / name).mkdir()
        shutil.copy(tables.table_path(tiny_dir, name), tmp_path / name)
    purchases = tmp_path / "new_transactions"
    predictions = tmp_path / "run_predictions"
    run(
        "stream",
        purchases,
        tmp_path / "cards",
        "--table",
        "cards",
        "--progress",
        tmp_path / "a",
    )
    run("merge", purchases, tmp_path / "merged", "--delivery", "first")
    leaderboard_dir = tmp_path / "board"
    run(
        "watch-runs",
        predictions,
        leaderboard_dir,
        "--cards",
        tiny_dir,
        "--progress",
        tmp_path / "b",
    )

    streamed = card_profile_table(spark, str(tmp_path / "cards")).read()
    merged = ProfileStore(spark, str(tmp_path / "merged")).profiles()
    columns = ["card_id", "purchases", "last_purchase"]
    assert to_sorted_tuples(streamed.select(columns)) == to_sorted_tuples(
        merged.select(columns)
    )
    assert leaderboard_table(spark, str(leaderboard_dir)).read().count() == 11
