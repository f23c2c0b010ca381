"""The learners, on cards whose label is planted in two of four inputs."""

import math
import re
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql.functions import avg, expr, lit

from cardsignal.models import boosting, network, running_scores, validation
from cardsignal.models import forest as forests
from cardsignal.models.baseline import GroupMean
from cardsignal.models.binning import bin_inputs
from cardsignal.models.ensembles import (
    compute_split_importances,
    build_gbt_model,
    with_feature_vector,
)
from cardsignal.models.forest import Forest
from cardsignal.models.perceptron import Perceptron, Spread
from cardsignal.models.validation import (
    LossCurve,
    TrainingSet,
    cross_val_predict,
    with_folds,
)
from cardsignal.operators.metrics import fold_scores, metric
from cardsignal.operators.sampling import GradientRates
from cardsignal.session import create_small_df
from cardsignal.sources.scratch import checkpoint
from tests.comparing import to_sorted_tuples

FEATURE_NAMES = ["signal", "gap", "noise", "empty"]
SMALL_TREE_PARAMS = {
    "learning_rate": 0.5,
    "max_depth": 2,
    "min_data_in_leaf": 5,
    "colsample_bytree": 1.0,
}
NO_SHRINKAGE_PARAMS = {**SMALL_TREE_PARAMS, "learning_rate": 1.0}


@pytest.fixture(scope="module")
def cards(spark):
    """The label follows ``signal`` and is 4 higher where ``gap`` is missing."""
    draw, rows = np.random.default_rng(0), []
    for number in range(500):
        signal, gap, noise, error = draw.normal(size=4).tolist()
        gap = None if number % 3 == 0 else gap
        label = 3 * signal + 4 * (gap is None) + error if number < 450 else None
        rows.append((f"c{number}", label, signal, gap, noise, None))
    schema = "card_id string, label double, signal double, gap double, noise double, empty double"
    return checkpoint(
        with_folds(create_small_df(spark, rows, schema), folds=3).coalesce(1)
    )


@pytest.fixture(scope="module")
def binned(cards):
    return TrainingSet.deal(
        bin_inputs(cards, FEATURE_NAMES), FEATURE_NAMES, folds=3, shards=2
    )


def assert_predictions_match_curves(result, name: str) -> None:
    """Each fold's cards are predicted by that fold's model, as of its best iteration."""
    scores = fold_scores(result.predictions.where("split = 'oof'"), [name]).where(
        "fold > 0"
    )
    expected = {fold: curve.best_loss for fold, curve in result.curves.items()}
    assert dict(scores.select("fold", name).collect()) == pytest.approx(expected)
    assert all(math.isfinite(row.prediction) for row in result.predictions.collect())


def test_a_curve_stops_when_patience_or_iterations_run_out():
    def stop_of(losses, max_iterations):
        curve = LossCurve(max_iterations, patience=2)
        while not curve.has_stopped:
            curve.record(0.0, losses[len(curve.valid)])
        return len(curve.valid), curve.best_iteration

    assert stop_of([3, 2, 2, 2, 1], max_iterations=9) == (4, 2)
    assert stop_of([3, 4, 2, 4, 1], max_iterations=5) == (5, 5)


def test_bins_keep_the_order_and_set_gaps_and_rare_flags_apart(spark):
    rows = spark.range(1_000).selectExpr(
        "id",
        "0D AS label",
        "nullif(id, 500) AS size",
        "int(id = 7) AS rare",
        "5 AS constant",
    )
    bins = dict(
        bin_inputs(rows, ["size", "rare", "constant"]).select("id", "inputs").collect()
    )
    size, rare, constant = zip(*(bins[number] for number in range(1_000)), strict=True)
    present = size[:500] + size[501:]
    assert size[500] == 0 < min(present)
    assert list(present) == sorted(present)
    assert 28 <= len(set(size)) <= 32
    assert rare.count(rare[7]) == 1
    assert len(set(constant)) == 1


def test_boosted_trees_are_cut_back_to_their_best_iteration(binned):
    learner = boosting.BoostedTrees(**NO_SHRINKAGE_PARAMS, patience=1)
    models = learner.fit_folds(binned)
    result = learner.validation_of(binned, models)
    assert_predictions_match_curves(result, "rmse")
    for fold, curve in result.curves.items():
        assert 2 < len(curve.valid) == curve.best_iteration + 1
        assert len(result.ensembles[fold]) == curve.best_iteration
        assert curve.best_loss < 2

    to_score = with_feature_vector(binned.rows.where("card_id = 'c499'"))
    each = [
        model.start
        + build_gbt_model(model.trees).transform(to_score).first().prediction
        for model in models.values()
    ]
    assert result.predictions.where("card_id = 'c499'").first()[1:] == (
        *("submission", None, None),
        pytest.approx(np.mean(each)),
    )


def test_boosting_with_full_steps_agrees_with_mllibs_own_loop(binned):
    # That loop fits its later trees to twice the residuals, so half a step there is a whole one.
    theirs = GBTRegressor(maxIter=3, stepSize=0.5, maxDepth=2, minInstancesPerNode=5)
    models = boosting.BoostedTrees(**NO_SHRINKAGE_PARAMS, max_iterations=3).fit_folds(
        binned
    )
    for fold, model in models.items():
        rows = with_feature_vector(binned.rows)
        train = rows.where(f"fold != {fold}")
        valid = rows.where(f"fold = {fold}")
        expected = theirs.fit(train)
        for cards, losses in ((train, model.curve.train), (valid, model.curve.valid)):
            squared_errors = expected.evaluateEachIteration(cards, "squared")
            assert np.square(losses) == pytest.approx(squared_errors)


def test_the_learning_rate_scales_every_tree(binned):
    learner = boosting.BoostedTrees(
        **SMALL_TREE_PARAMS | {"learning_rate": 0.02}, max_iterations=2
    )
    for model in learner.fit_folds(binned).values():
        assert [tree.weight for tree in model.trees] == [0.02, 0.02]


def test_models_do_not_depend_on_how_the_work_is_spread(cards, configure):
    trees = boosting.BoostedTrees(**SMALL_TREE_PARAMS, subsample=0.6, max_iterations=2)
    dense = network.DenseNetwork(max_iterations=2, batch_size=16)
    forest = Forest(trees=4)

    def outcomes(partitions):
        configure("spark.sql.shuffle.partitions", str(partitions))
        spread = cards.repartition(partitions)
        for learner in (dense, trees):
            training = TrainingSet.deal(
                learner.encode(spread, FEATURE_NAMES), FEATURE_NAMES, folds=3, shards=3
            )
            assert training.rows.rdd.getNumPartitions() >= partitions
            yield [
                row[-1]
                for row in to_sorted_tuples(
                    learner.cross_validate(training).predictions
                )
            ]
        with forest.prepare(training.rows, FEATURE_NAMES, [0, 1], shards=3) as both:
            assert both.rows.rdd.getNumPartitions() == 3
            yield [
                total.gain
                for run in (0, 1)
                for total in forest.measure(both, run).importances
            ]

    for few, many in zip(list(outcomes(1)), list(outcomes(19)), strict=True):
        assert few == pytest.approx(many, rel=1e-9)


@pytest.mark.parametrize(
    "objective, label", [("squared", "worth"), ("logistic", "worth > 1")]
)
def test_two_and_sixteen_tasks_grow_the_same_trees_on_many_cards(
    spark, objective, label
):
    # A sample of these cards would miss rare bins, and the mirrored input ties with another.
    names = ["wave", "mirrored", "rare"]
    drawn = spark.range(30_000).selectExpr(
        "*", "sin(id) wave", "if(id % 1500 = 0, id, 0) rare"
    )
    cards = drawn.selectExpr(
        "string(id) AS card_id",
        "wave",
        "-wave AS mirrored",
        "rare",
        "wave + cos(7 * id) + 30 * sin(rare) AS worth",
        f"double({label}) AS label",
    )
    settings = {
        "max_depth": 5,
        "min_data_in_leaf": 1,
        "max_iterations": 2,
        "subsample": 0.9,
    }
    learner = boosting.BoostedTrees(objective, **SMALL_TREE_PARAMS | settings)
    training = TrainingSet.deal(learner.encode(cards, names), names, folds=2)

    def trees(shards):
        models = learner.fit_folds(replace(training, shards=shards)).values()
        return [
            tree.model.toDebugString().splitlines()[1:]
            for one in models
            for tree in one.trees
        ]

    assert trees(2) == trees(16)


def test_shards_follow_the_cards_and_too_few_are_refused(cards, monkeypatch):
    monkeypatch.setattr(validation, "SHARD_CARDS", 50)
    monkeypatch.setattr(validation, "MAX_SHARD_CARDS", 100)
    encoded = validation.assemble_inputs(cards, FEATURE_NAMES)
    assert TrainingSet.deal(encoded, FEATURE_NAMES).shards == 9
    with pytest.raises(
        ValueError, match=r"shards \(--shards\) to at least 5 for 450 cards"
    ):
        TrainingSet.deal(encoded, FEATURE_NAMES, shards=4)
    with pytest.raises(ValueError, match="--shards"), Forest().prepare(
        encoded, FEATURE_NAMES, [0], 4
    ):
        pass


def test_all_folds_share_each_loss_pass_and_each_store(binned, monkeypatch):
    learner = boosting.BoostedTrees(**SMALL_TREE_PARAMS, max_iterations=5)
    unstored, calls = learner.fit_folds(binned), []

    def counted(function):
        return lambda *arguments: calls.append(function.__name__) or function(
            *arguments
        )

    scores = running_scores.RunningScores
    monkeypatch.setattr(running_scores, "ROUNDS_BETWEEN_STORES", 2)
    monkeypatch.setattr(
        running_scores, "temporary_table", counted(running_scores.temporary_table)
    )
    monkeypatch.setattr(scores, "measure", counted(scores.measure))
    for fold, model in learner.fit_folds(binned).items():
        assert model.curve.valid == pytest.approx(unstored[fold].curve.valid, rel=1e-12)
    assert calls == [
        "measure",
        "temporary_table",
        "measure",
        "temporary_table",
        "measure",
    ]


@pytest.mark.parametrize(
    "objective, limits", [("squared", (0, 100, 200)), ("logistic", (0, 20, 99))]
)
def test_a_least_child_weight_prevents_splits(binned, objective, limits):
    flags = replace(
        binned, rows=binned.rows.withColumn("label", expr("double(label > 4)"))
    )
    learners = [
        boosting.BoostedTrees(
            objective, **SMALL_TREE_PARAMS, max_iterations=1, min_child_weight=limit
        )
        for limit in limits
    ]
    free, limited, barred = (
        one.fit_folds(flags)[1].trees[0].model.numNodes() for one in learners
    )
    assert free > limited > barred == 1


def test_a_cards_own_fold_never_trains_its_model(binned):
    learner = boosting.BoostedTrees(**SMALL_TREE_PARAMS, max_iterations=1)
    changed = binned.rows.withColumn("label", expr("if(fold = 1, 99, label)"))
    before, after = (
        to_sorted_tuples(
            learner.cross_validate(training).predictions.where("fold = 1").drop("label")
        )
        for training in (binned, replace(binned, rows=changed))
    )
    assert before == after


def test_gains_add_up_to_the_squared_error_that_full_steps_remove(spark, binned):
    learner = boosting.BoostedTrees(**NO_SHRINKAGE_PARAMS, max_iterations=2)
    models = learner.fit_folds(binned)
    per_fold = compute_split_importances(
        spark, [model.trees for model in models.values()], FEATURE_NAMES
    )
    for (fold, model), totals in zip(models.items(), per_fold, strict=True):
        training = binned.rows.where(f"fold != {fold}")
        size, variance = training.selectExpr("count(*)", "var_pop(label)").first()
        removed = size * (variance - model.curve.train[1] ** 2)
        assert sum(total.gain for total in totals) == pytest.approx(removed)
        assert sum(total.splits for total in totals) == 6
        assert totals[3] == ("empty", 0, 0.0)


@pytest.mark.parametrize(
    "settings, name",
    [
        ({"gradient_rates": GradientRates(0.3, 0.3)}, "rmse"),
        ({"objective": "quartic"}, "quartic_loss"),
        ({"objective": "logistic"}, "log_loss"),
    ],
)
def test_boosting_lowers_its_own_loss(binned, monkeypatch, settings, name):
    monkeypatch.setattr(running_scores, "ROUNDS_BETWEEN_STORES", 2)
    if name == "log_loss":
        binned = replace(
            binned, rows=binned.rows.withColumn("label", expr("double(label > 4)"))
        )
    learner = boosting.BoostedTrees(**SMALL_TREE_PARAMS, max_iterations=5, **settings)
    result = learner.cross_validate(binned)
    assert_predictions_match_curves(result, name)

    mean = binned.rows.agg(avg("label")).first()[0]
    losses = result.predictions.agg(
        metric(name), metric(name, prediction=lit(mean))
    ).first()
    assert losses[0] < 0.7 * losses[1]


def test_a_forest_finds_the_signal_only_in_the_true_labels(binned):
    forest = Forest(trees=10)
    with forest.prepare(binned.rows, FEATURE_NAMES, [0, 1]) as cards:
        fits = [forest.measure(cards, run) for run in (0, 1)]
    actual, chance = (
        {total.feature: total.gain for total in fit.importances} for fit in fits
    )
    assert actual["signal"] > actual["gap"] > 3 * max(actual["noise"], *chance.values())
    assert actual["empty"] == chance["empty"] == 0


def test_any_number_of_shuffles_moves_the_inputs_once(binned, monkeypatch, capsys):
    def labels(cards, run):
        return dict(cards.of_run(run).select("card_id", "label").collect())

    monkeypatch.setattr(
        forests, "checkpoint", lambda rows: rows.explain("formatted") or rows
    )
    with Forest().prepare(binned.rows, FEATURE_NAMES, range(31)) as many:
        true, first, second = (labels(many, run) for run in (0, 1, 30))
    shuffles = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert sum("inputs" in shuffle for shuffle in shuffles) == 1
    assert sorted(true.values()) == sorted(first.values()) == sorted(second.values())
    for one, other in combinations((true, first, second), 2):
        assert len(one.items() & other.items()) < 45
    with Forest().prepare(binned.rows, FEATURE_NAMES, [30]) as alone:
        assert labels(alone, 30) == second


def test_the_networks_gradient_matches_finite_differences():
    draw = np.random.default_rng(1)
    inputs = draw.random((20, 3))
    labels = draw.normal(size=20)
    start = Perceptron.untrained(
        (4, 4), Spread(np.zeros(3), np.ones(3), np.zeros(3)), seed=0
    )
    state = draw.normal(size=start.state.shape)

    def loss(nudge):
        return np.abs(
            replace(start, state=state + nudge).predict(inputs) - labels
        ).mean()

    slopes = [
        (loss(nudge) - loss(-nudge)) / 2e-6 for nudge in 1e-6 * np.eye(state.shape[1])
    ]
    assert replace(start, state=state).gradient(inputs, labels) == pytest.approx(
        slopes, abs=1e-6
    )


def test_networks_learn_when_averaged_over_partitions(cards, monkeypatch):
    monkeypatch.setattr(network, "MERGE_FAN_IN", 2)
    learner = network.DenseNetwork(
        learning_rate=0.005, batch_size=4, max_iterations=12, patience=3
    )
    training = TrainingSet.deal(
        learner.encode(cards, FEATURE_NAMES), FEATURE_NAMES, folds=3, shards=3
    )
    result = learner.cross_validate(training)
    assert_predictions_match_curves(result, "mae")
    assert result.predictions.count() == 500
    rows = cards.toPandas().dropna(subset="label")
    straight_line = np.polyval(np.polyfit(rows.signal, rows.label, 1), rows.signal)
    to_beat = (rows.label - straight_line).abs().mean()
    assert all(curve.best_loss < to_beat for curve in result.curves.values())


def test_networks_do_not_depend_on_the_size_of_arrow_batches(cards, configure):
    learner = network.DenseNetwork(max_iterations=3, batch_size=16)
    training = TrainingSet.deal(
        learner.encode(cards, FEATURE_NAMES), FEATURE_NAMES, folds=3
    )

    def predictions(rows_per_batch):
        configure("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows_per_batch))
        return [
            row[-1]
            for row in to_sorted_tuples(learner.cross_validate(training).predictions)
        ]

    assert predictions(7) == pytest.approx(predictions(10_000), rel=1e-9)


def test_a_networks_output_is_linear_and_stays_finite(cards):
    learner = network.DenseNetwork(max_iterations=1)
    far_out = cards.withColumn(
        "signal", expr("if(label IS NULL, signal * 1e300, signal)")
    )
    result = learner.cross_validate(
        TrainingSet.deal(learner.encode(far_out, FEATURE_NAMES), FEATURE_NAMES)
    )
    rows = result.predictions.toPandas()
    assert np.isfinite(rows.prediction).all() and rows.prediction.abs().max() > 1e30


def test_any_mllib_pipeline_can_be_cross_validated(cards):
    stages = [
        VectorAssembler(inputCols=["signal"], outputCol="features"),
        LinearRegression(),
    ]
    found = (
        cross_val_predict(Pipeline(stages=stages), cards)
        .toPandas()
        .set_index("card_id")
    )
    rows = cards.toPandas().set_index("card_id")
    lines = {}
    for fold in (1, 2, 3):
        train = rows[rows.fold.notna() & (rows.fold != fold)]
        lines[fold] = np.polyfit(train.signal, train.label, 1)
    mean_line = np.mean(list(lines.values()), axis=0)
    expected = [
        np.polyval(lines.get(row.fold, mean_line), row.signal)
        for row in rows.itertuples()
    ]
    assert found.prediction[rows.index].tolist() == pytest.approx(expected)


@pytest.mark.parametrize("folds, size", [(0, 50), (1, 200)])
def test_fewer_than_two_folds_predict_nothing(cards, folds, size):
    some = cards.withColumn("fold", expr(f"if(fold <= {folds}, fold, NULL)"))
    predicted = cross_val_predict(GroupMean(["empty"]), some)
    assert [row.prediction for row in predicted.collect()] == [None] * size


def test_the_driver_gets_one_network_per_fold_however_many_shards(cards, monkeypatch):
    learner = network.DenseNetwork(max_iterations=1)
    received = []
    training = TrainingSet.deal(
        learner.encode(cards, FEATURE_NAMES), FEATURE_NAMES, folds=3, shards=6
    )
    to_arrow = type(cards).toArrow

    def counted(rows):
        received.append(to_arrow(rows))
        return received[-1]

    monkeypatch.setattr(type(cards), "toArrow", counted)
    learner.cross_validate(training)
    assert [len(table) for table in received if "totals" in table.column_names] == [
        3,
        3,
    ]
