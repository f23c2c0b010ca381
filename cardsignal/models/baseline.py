"""Baseline model that predicts the mean label of each card's group."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit, struct, try_divide

from cardsignal.operators.lookup import Lookup


class GroupMean(Estimator):
    """Predicts the mean ``label`` of the training rows, grouped by ``columns``.

    Group keys are matched null-safely. Groups not seen in training fall back to the global mean.
    """

    def __init__(self, columns: Sequence[str]):
        super().__init__()
        self.columns = tuple(columns)

    def _fit(self, dataset: DataFrame) -> "GroupMeanModel":
        groups = dataset.groupBy(struct(*self.columns).alias("_group"))
        totals = Lookup.of(
            groups.agg(expr("sum(label) AS _sum"), expr("count(*) AS _rows"))
        )
        global_mean = totals.table.selectExpr(
            "try_divide(sum(_sum), sum(_rows))"
        ).first()[0]
        return GroupMeanModel(self.columns, totals, global_mean)


class GroupMeanModel(Model):
    def __init__(
        self, columns: Sequence[str], totals: Lookup, global_mean: float | None
    ):
        super().__init__()
        self.columns = columns
        self.totals = totals
        self.overall = global_mean

    def _transform(self, dataset: DataFrame) -> DataFrame:
        keyed = dataset.withColumn("_group", struct(*self.columns))
        mean = coalesce(try_divide("_sum", "_rows"), lit(self.overall))
        predictions = self.totals.attach_to(keyed, ["_group"]).withColumn(
            "prediction", mean
        )
        return predictions.drop("_group", "_sum", "_rows")
