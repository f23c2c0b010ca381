"""Tests for bin indices against a reference that counts the bin edges below each value."""

import math

import pytest

from cardsignal.models.binning import bin_inputs, bin_indices
from cardsignal.session import create_small_df


@pytest.mark.parametrize(
    "size, missing, kind", [(126, 0, "tinyint"), (127, None, "smallint")]
)
def test_bin_indices_uses_vectorized_udf(spark, capsys, size, missing, kind):
    feature_edges = [list(map(float, range(size))), [], [-math.inf, 0.0, math.inf]]
    values = [None, -math.inf, -0.0, 5e-324, 7.0, 7.5, math.inf]
    rows = enumerate([value] * 3 for value in values)
    cards = create_small_df(spark, rows, "id int, inputs array<double>")
    binned = cards.withColumn("inputs", bin_indices(feature_edges, 1, missing))
    assert binned.dtypes[1] == ("inputs", f"array<{kind}>")
    assert [row.inputs for row in sorted(binned.collect())] == [
        [
            missing if value is None else 1 + sum(edge < value for edge in edges)
            for edges in feature_edges
        ]
        for value in values
    ]
    binned.explain()
    assert "ArrowEvalPython" in capsys.readouterr().out


def test_columns_are_binned_without_intermediate_array(spark, capsys):
    values = [None, math.nan, -1.0, 2.0, 3.0, math.inf]
    rows = [(i, value, 0.0) for i, value in enumerate(values)]
    cards = create_small_df(spark, rows, "id int, x double, label double").repartition(
        2
    )
    binned = bin_inputs(
        cards.selectExpr("*", "x AS twin", "id AS whole"), ["x", "twin", "whole"]
    )
    assert [row.inputs for row in sorted(binned.collect())] == [
        [x_bin, x_bin, 2 * rank]
        for rank, x_bin in enumerate([0, 0, 2, 4, 6, 8], start=1)
    ]
    binned.explain()
    assert "array(" not in capsys.readouterr().out
