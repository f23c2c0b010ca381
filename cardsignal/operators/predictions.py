"""Operators for joining and combining stored predictions.

Predictions are long-format tables of ``card_id``, ``split``, ``prediction`` and often ``run``.
The ``oof`` split holds out-of-fold predictions for training cards; ``submission`` holds the rest.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    lit,
    struct,
    when,
)

OOF = "oof"
SUBMISSION = "submission"
SPLITS = (OOF, SUBMISSION)


def split_from_label(label_col: str) -> Column:
    """Derive a card's split: ``oof`` if it has a label, otherwise ``submission``."""
    return when(col(label_col).isNotNull(), OOF).otherwise(SUBMISSION)


def union_tagged(tables: Mapping[str | int, DataFrame], tag_col: str) -> DataFrame:
    """Union tables by column name, adding each table's key as the first column, ``tag_col``."""
    tagged = [
        table.select(lit(key).alias(tag_col), "*") for key, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, tagged)


def label_oof_predictions(predictions: DataFrame, train_cards: DataFrame) -> DataFrame:
    """Inner join non-null out-of-fold predictions to ``train_cards``, with target as ``label``."""
    oof_predictions = predictions.filter(
        (col("split") == OOF) & col("prediction").isNotNull()
    )
    return oof_predictions.join(
        train_cards.selectExpr("card_id", "target AS label"), "card_id"
    )


def attach_prediction(
    cards: DataFrame, predictions: DataFrame, output_col: str
) -> DataFrame:
    """Left join an upstream model's prediction as ``output_col``, which is null where missing.

    Labelled cards match only out-of-fold predictions, which prevents target leakage.
    """
    upstream = predictions.select(
        "card_id", "split", col("prediction").alias(output_col)
    )
    return cards.withColumn("split", split_from_label("target")).join(
        upstream, ["card_id", "split"], "left"
    )


def average_fold_predictions(fold_predictions: DataFrame) -> DataFrame:
    """Average each card's predictions across folds and flag whether every fold contributed."""
    num_folds = fold_predictions.select(count_distinct("fold")).scalar()
    return (
        fold_predictions.groupBy("card_id")
        .agg(avg("prediction").alias("prediction"), count("prediction").alias("folds"))
        .withColumn("is_complete", col("folds") == num_folds)
    )


def splits_per_run(predictions: DataFrame) -> dict[str, set[str]]:
    """Return the splits present in each run, ordered by run name."""
    splits_by_run: dict[str, set[str]] = {}
    for run, split in sorted(predictions.select("run", "split").distinct().collect()):
        splits_by_run.setdefault(run, set()).add(split)
    return splits_by_run


def require_runs(predictions: DataFrame, runs: Sequence[str]) -> None:
    """Raise ``ValueError`` if ``runs`` is empty, has duplicates or includes an unknown run."""
    if not runs or len(set(runs)) < len(runs):
        raise ValueError("name at least one run, and each only once")
    missing = set(runs) - set(
        splits_per_run(predictions.filter(col("run").isin(list(runs))))
    )
    if missing:
        raise ValueError(f"no such runs: {', '.join(sorted(missing))}")


def align_predictions(
    cards: DataFrame, predictions: DataFrame, runs: Sequence[str]
) -> DataFrame:
    """Join ``cards`` to their ``split`` and a ``predictions`` array ordered like ``runs``.

    Missing predictions are null. A single aggregation replaces one join per run, and fails if a
    run has duplicate rows for a card within a split.
    """
    selected = predictions.filter(col("run").isin(list(runs)))
    run_position = array_position(lit(list(runs)), col("run")).alias("slot")
    missing_slots_sql = f"array_except(sequence(1L, {len(runs)}), found.slot)"
    padding_sql = f"transform({missing_slots_sql}, slot -> named_struct('slot', slot, 'prediction', double(NULL)))"
    duplicate_error_sql = (
        "raise_error(concat('a run has card ', card_id, ' twice in split ', split))"
    )
    # A card's predictions are spread across files, so shuffle the narrow rows before aggregating.
    aligned = (
        selected.select("card_id", "split", run_position, "prediction")
        .repartition("card_id", "split")
        .groupBy("card_id", "split")
        .agg(collect_list(struct("slot", "prediction")).alias("found"))
        .filter(
            f"if(size(array_distinct(found.slot)) < size(found), {duplicate_error_sql}, true)"
        )
        .selectExpr(
            "card_id",
            "split",
            f"sort_array(found || {padding_sql}).prediction AS predictions",
        )
    )
    return cards.withColumn("split", split_from_label("target")).join(
        aligned, ["card_id", "split"]
    )


def filter_fully_covered(aligned: DataFrame) -> DataFrame:
    """Keep only the cards that have a prediction from every run."""
    return aligned.filter("size(array_compact(predictions)) = size(predictions)")


def prediction_matrix(
    cards: DataFrame, predictions: DataFrame, columns_by_run: Mapping[str, str]
) -> DataFrame:
    """Pivot predictions to one column per run, keeping only the cards covered by every run."""
    runs = list(columns_by_run)
    require_runs(predictions, runs)
    run_columns = [
        col("predictions")[i].alias(name)
        for i, name in enumerate(columns_by_run.values())
    ]
    covered = filter_fully_covered(align_predictions(cards, predictions, runs))
    return covered.select("card_id", "split", "target", *run_columns)
