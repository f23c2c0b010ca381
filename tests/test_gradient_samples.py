"""Test that gradient sampling is batched across folds and matches sampling each fold separately."""

import pytest
from pyspark.sql.functions import expr

from cardsignal.models.boosting import BoostedTrees
from cardsignal.models.validation import TrainingSet
from cardsignal.operators import ranking, sampling
from cardsignal.operators.sampling import GradientRates, GradientSampleSpec


@pytest.mark.parametrize(
    "rates, top_rows_limit",
    [
        (GradientRates(), 1_000),
        (GradientRates(0.5, 0.1), 5),
        (GradientRates(0.5, 0.5), 1_000),
        (GradientRates(0.0, 0.001), 1_000),
    ],
)
def test_batched_sampling_matches_individual_sampling(
    spark, monkeypatch, rates, top_rows_limit
):
    monkeypatch.setattr(ranking, "TOP_ROWS_LIMIT", top_rows_limit)
    df = spark.range(0, 300, 1, 2).selectExpr("id", "string(id) AS card_id")
    specs = [
        GradientSampleSpec(expr(f"id % 3 != {seed}"), expr(gradient), 200, seed)
        for seed, gradient in enumerate(("sin(id)", "id % 5 - 2D"))
    ]
    weights = sampling.gradient_weights(df, "card_id", specs, rates)
    for spec, weight in zip(specs, weights, strict=True):
        subset_df = df.filter(spec.members).withColumn("gradient", spec.gradient)
        expected_df = sampling.sample_by_gradient(
            subset_df, "card_id", rates=rates, seed=spec.seed
        )
        expected = dict(expected_df.select("id", "weight").collect())
        assert dict(subset_df.select("id", weight).collect()) == expected


def test_sampling_job_count_is_independent_of_fold_count(spark):
    cards_df = spark.range(0, 600, 1, 2).selectExpr(
        "string(id) AS card_id",
        "array(tinyint(id % 8)) AS inputs",
        "id % 8 + sin(id) AS label",
    )
    learner = BoostedTrees(
        max_iterations=2, max_depth=1, gradient_rates=GradientRates()
    )

    def count_jobs(folds: int) -> int:
        training = TrainingSet.deal(cards_df, ["x"], folds)
        sc = spark.sparkContext
        sc.setLocalProperty("spark.jobGroup.id", f"{folds} samples")
        learner.fit_folds(training)
        sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(f"{folds} samples"))

    assert 0 < count_jobs(11) == count_jobs(2)
