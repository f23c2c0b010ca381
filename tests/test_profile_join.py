"""Test that large profiles are joined to cards with one shuffle each and bounded partition sizes."""

import re
from collections import Counter

from cardsignal.features import table
from cardsignal.session import create_small_df


def test_partitioned_join_shuffles_profiles_once_and_keeps_all_cards(spark, capsys):
    def make_df(column: str, *card_ids: str | None):
        rows = [(card_id, index) for index, card_id in enumerate(card_ids)]
        return create_small_df(
            spark, rows, f"card_id string, {column} int"
        ).repartition(2)

    cards_df = make_df("narrow", "a", "a", "b", "only listed", None, None)
    profile_dfs = [
        make_df("wide_new", "a", "new", "both"),
        make_df("wide_hist", "b", "old", "both"),
    ]
    num_partitions = 9 * spark.sparkContext.defaultParallelism
    joined_df = table.join_profiles_partitioned(
        cards_df, profile_dfs, num_partitions * table.CARDS_PER_TASK
    )
    joined_df.explain("formatted")
    shuffles = re.findall(
        r"\) Exchange\nInput.*\nArguments: hash.*", capsys.readouterr().out
    )
    assert sum("wide_" in shuffle for shuffle in shuffles) == 2
    assert all(f", {num_partitions})" in shuffle for shuffle in shuffles)
    expected_df = table.join_profiles(cards_df, *profile_dfs)
    assert joined_df.dtypes == expected_df.dtypes
    assert Counter(joined_df.collect()) == Counter(expected_df.collect())
