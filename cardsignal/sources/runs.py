"""Read and write the run folders that store model predictions for stacking.

A run folder contains ``oof.csv`` and ``submission.csv``. Each is a CSV file with a header, or a
folder of such files, with a ``card_id`` column and the prediction in a ``target`` column.

The folder name ends with the run's score, so a rerun may write to a new folder. Each completed
publish is therefore recorded under ``<root>/_published``, which retires the previously recorded
folder. A retired folder is never listed or read again, and is safe to delete.
"""

import logging
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import product
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, expr, lit, regexp_extract

from cardsignal.operators.lookup import Lookup
from cardsignal.operators.metrics import metric
from cardsignal.operators.predictions import SPLITS, label_oof_predictions
from cardsignal.session import run_concurrently, create_small_df
from cardsignal.sources import files
from cardsignal.sources.csv_files import fail_on_malformed, scan_records, write_csv
from cardsignal.sources.scratch import temporary_table

PREDICTION_FILE_SCHEMA = "card_id string, target double"
PREDICTION_COLUMNS = ("run", "split", "card_id", "prediction")
MAX_CONCURRENT_LISTINGS = 16

_RECORD_SCHEMA = (
    "card_id string, prediction double, _file string, _problem string, _record string, "
    "run string, split string"
)
_SPLIT_FILES = {f"{split}.csv" for split in SPLITS}
_UNCOMMITTED_DIR = "_temporary"
_OWNER_FILE = "_run.json"
_PUBLISH_RECORDS_DIR = "_published"

_FINISHED = "finished"
_UNFINISHED = "unfinished"
_RETIRED = "retired"

logger = logging.getLogger(__name__)


class RunListing(NamedTuple):
    """The finished and unfinished (skipped) runs under a root directory."""

    finished: list[str]
    skipped: list[str]


def format_scored_name(name: str, score: float) -> str:
    """Append the score to a run or file name, so a directory listing doubles as a leaderboard."""
    return f"{name}_{score:.5f}"


def find_runs(spark: SparkSession, root: str) -> RunListing:
    """Find run folders recursively. A run's name is its folder path relative to ``root``."""

    def inspect_folder(run: str) -> tuple[str | None, list[str]]:
        entries = files.entries(spark, f"{root}/{run}")
        subdirs = [
            f"{run}/{e.name}"
            for e in entries
            if e.is_folder and e.name not in _SPLIT_FILES
        ]
        is_run = any(entry.name in _SPLIT_FILES for entry in entries)
        return _get_run_state(spark, root, run) if is_run else None, subdirs

    runs_by_state = defaultdict(list)
    pending = [
        e.name
        for e in files.entries(spark, root)
        if e.is_folder and e.name != _PUBLISH_RECORDS_DIR
    ]
    while pending:
        results = run_concurrently(
            spark, inspect_folder, pending, MAX_CONCURRENT_LISTINGS
        )
        for run, (state, _subdirs) in zip(pending, results, strict=True):
            runs_by_state[state].append(run)
        pending = [run for _state, subdirs in results for run in subdirs]
    return RunListing(
        sorted(runs_by_state[_FINISHED]), sorted(runs_by_state[_UNFINISHED])
    )


def scan_runs(
    spark: SparkSession, root: str, runs: Sequence[str] | None = None
) -> DataFrame:
    """Read run folders in one scan, as ``run``, ``split``, ``card_id`` and ``prediction``.

    If ``runs`` is given, each must be finished and free of malformed records. Otherwise, all runs
    that meet those conditions are read, and the rest are logged and skipped entirely.
    """
    if auto_discover := runs is None:
        runs, skipped = find_runs(spark, root)
        if skipped:
            logger.warning("skipping unfinished runs: %s", ", ".join(skipped))
    else:
        states = run_concurrently(
            spark, partial(_get_run_state, spark, root), runs, MAX_CONCURRENT_LISTINGS
        )
        missing = [
            run for run, state in zip(runs, states, strict=True) if state != _FINISHED
        ]
        if missing:
            raise ValueError(
                f"no such finished runs under {root}: {', '.join(missing)}"
            )
    records = read_run_records(spark, root, runs)
    malformed_counts = (
        records.filter("_problem IS NOT NULL").groupBy("run", "_file").count()
    )
    if corrupt_files := sorted(malformed_counts.collect()):
        details = ", ".join(
            f"{run} ({count} malformed in {file})" for run, file, count in corrupt_files
        )
        if not auto_discover:
            raise ValueError(f"damaged runs: {details}")
        logger.warning("skipping damaged runs: %s", details)
        records = records.filter(~col("run").isin([row.run for row in corrupt_files]))
    return records.select(*PREDICTION_COLUMNS)


def read_run_files(spark: SparkSession, root: str, runs: Iterable[str]) -> DataFrame:
    """Like ``scan_runs``, but read whichever files ``runs`` have and fail on malformed records."""
    records = read_run_records(spark, root, runs, require_columns=True)
    return fail_on_malformed(records).select(*PREDICTION_COLUMNS)


def read_run_records(
    spark: SparkSession, root: str, runs: Iterable[str], require_columns: bool = False
) -> DataFrame:
    """Read the files of ``runs`` with ``scan_records``, adding ``run`` and ``split`` columns."""
    paths = list(find_split_files(spark, root, runs).values())
    if not paths:
        return create_small_df(spark, [], _RECORD_SCHEMA)
    records = scan_records(spark, paths, PREDICTION_FILE_SCHEMA, require_columns)
    tagged_df = Lookup.of(_map_files_to_runs(spark, root, paths)).attach_to(
        records, ["_file"]
    )
    return tagged_df.withColumnRenamed("target", "prediction")


def find_split_files(
    spark: SparkSession, root: str, runs: Iterable[str]
) -> dict[tuple[str, str], str]:
    """Return the paths of the existing prediction files of ``runs``, keyed by run and split."""
    paths = {
        (run, split): f"{root}/{run}/{split}.csv"
        for run, split in product(runs, SPLITS)
    }
    return {
        key: path for key, path in sorted(paths.items()) if files.exists(spark, path)
    }


def write_predictions(predictions: DataFrame, path: str) -> None:
    """Write ``card_id`` and ``prediction`` as one prediction file, overwriting any existing one."""
    write_csv(predictions.select("card_id", col("prediction").alias("target")), path)


def write_runs(predictions: DataFrame, root: str, folders: Mapping[str, str]) -> None:
    """Write each run in ``folders`` to its folder under ``root``.

    No file is created for an empty split, so its run still counts as unfinished.
    """
    if not folders:
        return
    spark = predictions.sparkSession
    runs = list(folders)
    output_dirs = [files.safe_join(root, folder) for folder in folders.values()]
    indexed_df = predictions.select(
        "card_id",
        "prediction",
        array_position(lit(runs), col("run")).alias("slot"),
        "split",
    ).filter("slot > 0")

    # Partition by run and split first, so each file's write scans only its own partition.
    with temporary_table(indexed_df, partition_by=("slot", "split")) as partitioned_df:
        non_empty_partitions = set(
            partitioned_df.select("slot", "split").distinct().collect()
        )

        def write_partition(partition: tuple[int, str]) -> None:
            slot, split = partition
            path = f"{output_dirs[slot - 1]}/{split}.csv"
            if partition in non_empty_partitions or files.exists(spark, path):
                write_predictions(
                    partitioned_df.filter(f"slot = {slot} AND split = '{split}'"), path
                )

        run_concurrently(
            spark, write_partition, product(range(1, len(runs) + 1), SPLITS)
        )


def publish_runs(
    predictions: DataFrame, train_cards: DataFrame, root: str
) -> dict[str, str]:
    """Write every run that can be scored to ``<root>/<run>_<RMSE>`` and return each run's folder.

    Republishing a run replaces it, whether or not its score has changed.
    """
    scores = (
        label_oof_predictions(predictions, train_cards)
        .groupBy("run")
        .agg(metric("rmse"))
        .collect()
    )
    folders = {run: format_scored_name(run, score) for run, score in sorted(scores)}
    with publishing(predictions.sparkSession, root, folders):
        write_runs(predictions, root, folders)
    return folders


@contextmanager
def publishing(
    spark: SparkSession, root: str, folders: Mapping[str, str]
) -> Iterator[None]:
    """Commit each folder as its run's current version if the block exits without an error."""
    for run, folder in folders.items():
        owner_path = f"{files.safe_join(root, folder)}/{_OWNER_FILE}"
        if not files.exists(spark, owner_path):
            files.commit_json(spark, owner_path, run)
    yield
    for run, folder in folders.items():
        records_dir = _publish_records_path(root, run)
        files.commit_json(
            spark,
            f"{records_dir}/{files.get_latest_version(spark, records_dir) + 1}.json",
            folder,
        )


def _publish_records_path(root: str, run: str) -> str:
    return f"{root}/{_PUBLISH_RECORDS_DIR}/run={quote(run, safe='')}"


def _get_run_state(spark: SparkSession, root: str, folder: str) -> str:
    """Return whether a run folder is finished, unfinished or retired.

    For a folder not published by this library, the state depends only on its prediction files.
    """
    path = files.safe_join(root, folder)
    if files.exists(spark, f"{path}/{_OWNER_FILE}"):
        records_dir = _publish_records_path(
            root, files.read_json(spark, f"{path}/{_OWNER_FILE}")
        )
        versions = range(files.get_latest_version(spark, records_dir), 0, -1)
        published_folders = (
            files.read_json(spark, f"{records_dir}/{version}.json")
            for version in versions
        )
        if folder != next(published_folders, None):
            return _RETIRED if folder in published_folders else _UNFINISHED
    return _FINISHED if _has_both_splits(spark, path) else _UNFINISHED


def _map_files_to_runs(
    spark: SparkSession, root: str, paths: Sequence[str]
) -> DataFrame:
    """Map each ``_file`` to its ``run`` and ``split``, parsing paths per file instead of per row."""
    files_df = spark.read.format("binaryFile").load(
        [files.escape_glob(path) for path in paths]
    )
    # Spark reports file paths as encoded URIs, in which a plus sign is literal, not a space.
    path = expr("url_decode(replace(_metadata.file_path, '+', '%2B'))")
    root_pattern = (
        rf"(?s)^[\w.+-]+:(?://[^/]*)?{re.escape(files.absolute_path(spark, root))}/"
    )
    path_pattern = root_pattern + rf"(.+?)/({'|'.join(SPLITS)})\.csv(?:/[^/]+)?$"
    return files_df.select(
        col("_metadata.file_path").alias("_file"),
        regexp_extract(path, path_pattern, 1).alias("run"),
        regexp_extract(path, path_pattern, 2).alias("split"),
    )


def _has_both_splits(spark: SparkSession, folder: str) -> bool:
    paths = [f"{folder}/{name}" for name in _SPLIT_FILES]
    return all(
        files.exists(spark, path)
        and not files.exists(spark, f"{path}/{_UNCOMMITTED_DIR}")
        for path in paths
    )
