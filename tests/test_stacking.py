"""Test that meta-models fitted from moments match reference fits on row-level data."""

import json

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from cardsignal.models import blending, linear
from cardsignal.operators.moments import Moments, InsufficientRowsError, moments_by
from cardsignal.operators.predictions import prediction_matrix
from cardsignal.plans import stacking
from cardsignal.queries import cards as card_queries
from cardsignal.queries import scores
from cardsignal.queries import stacking as queries
from cardsignal.session import create_small_df
from cardsignal.sources.csv_files import scan_csv
from cardsignal.sources.runs import PREDICTION_FILE_SCHEMA
from cardsignal.sources.tables import read_cards, read_table
from tests.comparing import to_sorted_tuples, run_sql
from tests.ridge_by_rows import fit_bayesian_ridge, stacked_predictions

COLUMNS = list(queries.BASE_MODEL_COLUMNS.values())


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def matrix(folder):
    return (
        run_sql(queries.PREDICTION_MATRIX_SQL, folder).to_pandas().set_index("card_id")
    )


@pytest.fixture
def training(matrix):
    oof_pdf = matrix[matrix.split == "oof"]
    return oof_pdf[COLUMNS].to_numpy(), oof_pdf.target.to_numpy()


def compute_moments(*columns) -> Moments:
    values = np.column_stack(columns)
    centered = values - values.mean(axis=0)
    return Moments(len(values), values.mean(axis=0), centered.T @ centered)


def get_weights_and_residuals(terms, training):
    """Return the weights from a query's coefficient rows and their training residuals."""
    *weights, intercept = (term.coefficient for term in terms)
    features, target = training
    return np.array(weights), target - features @ weights - intercept


def test_stacks_over_100_runs(spark, tmp_path):
    target_expr = "if(id < 1400, sin(id), NULL) AS target"
    cards_df = spark.range(1_500).selectExpr("string(id) AS card_id", target_expr)
    predictions_df = cards_df.selectExpr(
        "card_id",
        "if(target IS NULL, 'submission', 'oof') AS split",
        "explode(transform(sequence(1, 120), number -> string(number))) AS run",
    ).selectExpr(
        "*", "sin(double(card_id)) + xxhash64(card_id, run) / 1e19 AS prediction"
    )
    base_models = [str(index) for index in range(1, 121)]
    stack = stacking.stack_selected(
        cards_df, predictions_df, base_models, str(tmp_path)
    )
    result = stack.predictions.toPandas().set_index("card_id")
    matrix = predictions_df.toPandas().pivot(
        index="card_id", columns="run", values="prediction"
    )
    expected = stacked_predictions(matrix.loc[result.index], result.label, result.fold)
    assert (
        result.prediction.to_numpy() == pytest.approx(expected, abs=1e-7)
        and stack.score < 0.06
    )


def test_lasso_raises_when_not_converged(monkeypatch):
    monkeypatch.setattr(linear, "DESCENT_SWEEPS", 1)
    with pytest.raises(ArithmeticError, match="did not converge"):
        linear.elastic_net(
            compute_moments([1.0, 2, 3], [1.0, 2, 4], [2.0, 4, 7]), l1=0.01, l2=0.0
        )


@pytest.mark.parametrize("fan_in", [2, 32])
def test_moments_are_numerically_stable_for_large_means(spark, monkeypatch, fan_in):
    monkeypatch.setattr("cardsignal.operators.moments.MERGE_FAN_IN", fan_in)
    values = np.random.default_rng(0).normal(1e7, 1, size=(300, 3))
    rows = [(index % 4, row) for index, row in enumerate(values.tolist())]
    df = create_small_df(spark, rows, "part int, vector array<double>").repartition(5)
    pooled = Moments.pooled(moments_by(df, "vector", 3, ["part"]).values())
    assert pooled.count == 300
    assert pooled.scatter == pytest.approx(compute_moments(values).scatter, abs=1e-5)


def test_bayesian_ridge(spark, folder, training):
    terms = queries.bayesian_ridge(spark, folder).collect()
    coefficients, precisions = fit_bayesian_ridge(*training)
    assert [term.term for term in terms] == [*COLUMNS, "intercept"]
    assert [term.coefficient for term in terms] == pytest.approx(coefficients, abs=1e-8)
    assert terms[0][2:] == pytest.approx(precisions)


def test_ridge_meta_models_satisfy_normal_equations(spark, folder, training):
    features, target = training
    rows = queries.linear_meta_model(spark, folder).collect()
    for kind, penalty in {
        "least_squares": 0,
        "ridge": 1,
        "sgd": 1e-4 * len(target),
    }.items():
        terms = [row for row in rows if row.kind == kind]
        weights, residuals = get_weights_and_residuals(terms, training)
        assert [*features.T @ residuals, residuals.sum()] == pytest.approx(
            [*penalty * weights, 0], abs=1e-7
        )
        assert terms[0].rmse == pytest.approx(np.sqrt(np.mean(residuals**2)))


def test_sparse_meta_models_satisfy_kkt_conditions(spark, folder, training):
    features, target = training
    rows = queries.sparse_meta_model(spark, folder).collect()
    for kind, (l1, l2) in {"lasso": (1, 0), "elastic_net": (0.5, 0.5)}.items():
        weights, residuals = get_weights_and_residuals(
            [row for row in rows if row.kind == kind], training
        )
        neg_gradient = features.T @ residuals / len(target) - l2 * weights
        is_active = weights != 0
        assert neg_gradient[is_active] == pytest.approx(
            l1 * np.sign(weights[is_active]), abs=1e-7
        )
        assert np.all(np.abs(neg_gradient[~is_active]) <= l1)
        assert residuals.mean() == pytest.approx(0, abs=1e-9)


def test_huber_meta_model_matches_irls_reference(spark, folder, training):
    features, target = training
    design = np.column_stack([features, np.ones(len(target))])
    penalty = np.diag([1e-4] * 6 + [0])
    coefficients, scale = np.zeros(7), 1.0
    for _ in range(5_000):
        residuals = target - design @ coefficients
        scale = np.sqrt(np.mean(np.minimum(residuals**2, (1.35 * scale) ** 2)))
        weighted = design.T / np.maximum(scale, np.abs(residuals) / 1.35)
        coefficients = np.linalg.solve(weighted @ design + penalty, weighted @ target)
    scaled_error = np.abs(residuals) / scale
    objective = scale * np.mean(
        1 + np.where(scaled_error < 1.35, scaled_error**2, 2.7 * scaled_error - 1.8225)
    )

    terms = queries.huber_meta_model(spark, folder).collect()
    assert [term.coefficient for term in terms] == pytest.approx(coefficients, abs=3e-4)
    assert terms[0][2:] == pytest.approx((scale, objective), abs=3e-4)


def test_identical_base_models_get_equal_weights():
    feature = np.random.default_rng(0).normal(size=50)
    model = linear.SOLVERS["least_squares"](
        compute_moments(feature, feature, np.ones(50), 2 * feature + 1)
    )
    assert [*model.weights, model.intercept] == pytest.approx([1, 1, 0, 1])


def test_rejects_constant_target_and_empty_input():
    with pytest.raises(InsufficientRowsError, match="two distinct targets"):
        linear.bayesian_ridge(compute_moments(np.arange(3.0), np.full(3, 0.1)))
    with pytest.raises(InsufficientRowsError, match="no rows"):
        Moments.pooled([])


def test_prediction_matrix_rejects_missing_runs_and_duplicate_cards(spark, awkward_dir):
    cards_df = read_cards(spark, awkward_dir)
    predictions_df = read_table(spark, awkward_dir, "run_predictions")
    with pytest.raises(ValueError, match="no such runs: Depthwise"):
        prediction_matrix(
            cards_df, predictions_df, {"depthwise": "a", "Depthwise": "b"}
        )
    duplicated_df = predictions_df.union(predictions_df.where("card_id = 'T1'"))
    with pytest.raises(SparkRuntimeException, match="card T1 twice"):
        prediction_matrix(cards_df, duplicated_df, {"depthwise": "a"}).count()


def test_stack_matches_per_fold_reference_fits(spark, folder, matrix):
    stack = queries.stack_selected(spark, folder).toPandas().set_index("card_id")
    assert sorted(stack.index) == sorted(matrix.index)
    fold_sizes = stack.fold.value_counts()
    assert len(fold_sizes) == 11 and fold_sizes.max() - fold_sizes.min() <= 1
    expected = stacked_predictions(
        matrix.loc[stack.index, COLUMNS], stack.target, stack.fold
    )
    assert stack.prediction.to_numpy() == pytest.approx(expected, abs=1e-8)
    assert set(stack.score) == {stack.score.iloc[0]}
    assert stack.score.iloc[0] == pytest.approx(
        np.sqrt(((stack.target - expected) ** 2).mean())
    )


def test_stack_is_written_with_score_and_base_models(spark, tiny_dir, tmp_path):
    base_models = ["trees_v1.0", "trees_v1.0_rerun"]
    cards_df = read_cards(spark, tiny_dir)
    predictions_df = read_table(spark, tiny_dir, "run_predictions")
    stack = stacking.stack_selected(
        cards_df, predictions_df, base_models, str(tmp_path), kind="huber"
    )
    summary = json.loads((tmp_path / f"members_{stack.score:.5f}.json").read_text())
    assert summary["members"] == base_models
    assert [record["fold"] for record in summary["scores"]] == list(range(12))
    for split in ("oof", "submission"):
        path = str(tmp_path / f"{split}_{stack.score:.5f}.csv")
        expected_df = stack.predictions.where(f"split = '{split}'").select(
            "card_id", "prediction"
        )
        assert to_sorted_tuples(
            scan_csv(spark, [path], PREDICTION_FILE_SCHEMA)
        ) == to_sorted_tuples(expected_df)


@pytest.mark.parametrize("cells_limit", [0, blending.MOMENT_CELLS_LIMIT])
def test_forward_selection_matches_refitting_each_candidate(
    spark, folder, monkeypatch, cells_limit
):
    monkeypatch.setattr(blending, "MOMENT_CELLS_LIMIT", cells_limit)
    finished_filter = (
        "run IN (SELECT run FROM run_predictions WHERE split = 'submission')"
    )
    scored_pdf = run_sql(
        f"FROM ({scores.SCORED_RUNS_SQL}) WHERE {finished_filter}", folder
    ).to_pandas()
    wide_pdf = scored_pdf.pivot(
        index=["card_id", "target"], columns="run", values="prediction"
    )
    candidates = set(wide_pdf.columns)
    wide_pdf = wide_pdf.reset_index().merge(
        card_queries.assign_folds(spark, folder).toPandas()
    )

    def evaluate_stack(base_models):
        pdf = wide_pdf.dropna(subset=base_models)
        errors = pdf.target - stacked_predictions(
            pdf[base_models], pdf.target, pdf.fold
        )
        return round(np.sqrt((errors**2).mean()), 10), base_models[-1], len(pdf)

    selected, score = [], np.inf
    for step in queries.stack_greedy(spark, folder).collect():
        best = min(
            evaluate_stack([*selected, run]) for run in candidates - set(selected)
        )
        assert (step.run, step.cards) == best[1:]
        assert score > step.score == pytest.approx(best[0])
        selected, score = [*selected, step.run], best[0]
    assert all(
        evaluate_stack([*selected, run])[0] >= score
        for run in candidates - set(selected)
    )
