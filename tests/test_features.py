from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit

from cardsignal.features import table
from cardsignal.features.cards import drop_outliers, flag_outliers
from cardsignal.features.profiles import HISTORY_SPEC, RECENT_SPEC
from cardsignal.features.purchases import clean_purchases
from cardsignal.features.settings import DEFAULT_SETTINGS
from cardsignal.operators import encoding, scaling
from cardsignal.plans.workspace import Workspace
from cardsignal.queries.features import FEATURE_TABLE_SQL
from cardsignal.session import create_small_df
from cardsignal.sources.tables import read_table
from tests.comparing import to_sorted_tuples, assert_matches_sql


def test_stored_feature_table_matches_reference_sql(workspace):
    features_df = workspace.features()
    assert_matches_sql(features_df, FEATURE_TABLE_SQL, workspace.data_dir)
    assert len(workspace.profile(HISTORY_SPEC).rows.columns) == 1 + 80
    assert len(workspace.profile(RECENT_SPEC).rows.columns) == 1 + 71
    assert len(features_df.columns) == 1 + 206
    assert len(table.get_model_input_columns(features_df.columns)) == 197


def test_optional_features_become_model_inputs(workspace):
    sources = [
        workspace.card_features(),
        workspace.profile(HISTORY_SPEC),
        workspace.profile(RECENT_SPEC),
    ]
    settings = replace(DEFAULT_SETTINGS, extras=tuple(table.OPTIONAL_FEATURES))
    features_df = table.build_feature_table(
        *(source.rows for source in sources), settings
    )
    added_columns = set(table.get_model_input_columns(features_df.columns)) - set(
        workspace.features().columns
    )
    assert len(added_columns) == 5 + 6 + 12 + 2


def test_feature_table_uses_configured_holidays(spark, tiny_dir, tmp_path):
    holidays = {"xmas_2018": date(2018, 12, 25), "fathers_day_2017": date(2017, 8, 1)}
    settings = replace(DEFAULT_SETTINGS, holidays=holidays)
    columns = Workspace(spark, tiny_dir, str(tmp_path), settings).features().columns
    countdown_columns = {
        "hist_xmas_2018_mean",
        "new_xmas_2018_mean",
        "hist_fathers_day_2017_mean",
    }
    assert {name for name in columns if "_201" in name} == countdown_columns


def test_scoring_set_includes_cards_found_only_in_transactions(spark, workspace):
    train_df, scoring_df = table.split_labeled(workspace.features())
    assert (
        train_df.count() == read_table(spark, workspace.data_dir, "train_cards").count()
    )
    assert (
        scoring_df.count() > read_table(spark, workspace.data_dir, "test_cards").count()
    )


def test_model_inputs_are_dropped_by_exact_name_or_prefix():
    columns = ["card_id", "target", "quarter", "hist_clv", "feature_1_1"]
    dropped = ["Quarter", "hist_clv", "retired"]
    assert table.get_model_input_columns(columns, dropped) == ["quarter", "feature_1_1"]
    assert table.get_model_input_columns(columns, dropped_prefixes=["feature_"]) == [
        "quarter",
        "hist_clv",
    ]


def test_drop_outliers_keeps_threshold_value_and_unlabeled_cards(spark):
    cards_df = create_small_df(spark, [(-30.0,), (-30.01,), (None,)], "target double")
    assert to_sorted_tuples(drop_outliers(flag_outliers(cards_df))) == [
        (None, None),
        (-30.0, 0),
    ]


def test_strict_cleaning_rejects_invalid_flag(spark, awkward_dir):
    raw_df = read_table(spark, awkward_dir, "new_transactions")
    with pytest.raises(SparkRuntimeException, match="should be one of Y, N"):
        clean_purchases(raw_df, strict=True).collect()


def test_one_hot_replaces_source_column_with_indicators(spark):
    df = create_small_df(
        spark, [(1, "a.b"), (2, None), (3, "it's")], "id int, kind string"
    )
    encoded_df, indicator_columns = encoding.one_hot(
        df, encoding.find_levels(df, ["kind"])
    )
    assert indicator_columns == ["kind_a.b", "kind_it's", "kind_nan"]
    assert encoded_df.columns == ["id", *indicator_columns]
    assert to_sorted_tuples(encoded_df) == [(1, 1, 0, 0), (2, 0, 0, 1), (3, 0, 1, 0)]


def test_encoding_rejects_too_many_levels_and_name_collisions(spark):
    with pytest.raises(ValueError, match="over 5 levels"):
        encoding.find_levels(spark.range(6), ["id"], at_most=5)
    with pytest.raises(ValueError, match="already in use"):
        encoding.one_hot(spark.range(1), {"id": ["nan"]})


def test_out_of_fold_target_encoding_excludes_own_fold(spark):
    def encode(first_label: float):
        rows = [
            (1, 1, first_label),
            (2, 1, 0.2),
            (3, 2, 0.3),
            (4, 3, 0.6),
            (5, None, None),
        ]
        cards_df = create_small_df(
            spark, rows, "id int, fold int, y double"
        ).withColumn("kind", lit(1))
        encoded_df = encoding.target_encode_out_of_fold(
            cards_df, ["kind"], {"mean": "y"}
        )
        return dict(encoded_df.select("id", "kind_mean").collect())

    before, after = encode(0.1), encode(1e15)
    assert before == pytest.approx({1: 0.45, 2: 0.45, 3: 0.3, 4: 0.2, 5: 0.3})
    assert (after[1], after[2]) == (before[1], before[2])


def test_minmax_scale_uses_only_training_range(spark):
    rows = [(1, 2.0, 7, None, 0.0), (2, 4.0, 7, None, 1e300), (3, 8.0, 9, 1, -1e300)]
    cards_df = create_small_df(
        spark, rows, "id int, plain double, constant int, unseen int, huge double"
    )
    ranges = scaling.column_ranges(cards_df.filter("id < 3"), cards_df.columns[1:])
    assert to_sorted_tuples(scaling.minmax_scale(cards_df, ranges)) == [
        (1, 0.0, 0.0, None, 0.0),
        (2, 1.0, 0.0, None, 1.0),
        (3, 3.0, 2.0, None, -1.0),
    ]


@pytest.mark.parametrize("narrow_doubles, plain", [(True, "float"), (False, "double")])
def test_downcast_type_strictly_contains_value_range(spark, narrow_doubles, plain):
    schema = "a bigint, b int, c int, d bigint, e int, plain double, huge double, text string"
    df = create_small_df(
        spark, [(126, 127, -128, 2**31 - 1, None, 2.0, 1e39, "x")], schema
    )
    downcast_df = scaling.apply_downcasts(
        df, scaling.plan_downcasts(df, narrow_doubles)
    )
    integer_types = ["tinyint", "smallint", "smallint", "bigint", "int"]
    assert [dtype for _name, dtype in downcast_df.dtypes] == [
        *integer_types,
        plain,
        "double",
        "string",
    ]
    assert downcast_df.collect() == df.collect()
