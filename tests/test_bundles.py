"""Tests that shuffling rows in compressed bundles preserves them and clusters them by key."""

from collections import Counter
from itertools import groupby

import pytest

from cardsignal.features import profiles
from cardsignal.operators import bundles
from cardsignal.sources.tables import read_table


@pytest.mark.parametrize("size, dealt_rows", [(0, 500), (3_000, 500), (3_000, 10)])
def test_cluster_by_key_preserves_rows_and_keeps_keys_contiguous(
    spark, configure, monkeypatch, size, dealt_rows
):
    monkeypatch.setattr(bundles, "DEALT_ROWS", dealt_rows)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "130")
    df = spark.range(0, size, 1, 2).selectExpr(
        "if(id % 50 = 0, NULL, repeat('é', int(id % 37))) AS key",
        "id",
        "array(NULL, double('nan'), -0.0D, id / 7D)[id % 4] AS value",
        "timestampadd(SECOND, int(id), TIMESTAMP_NTZ '0001-01-01 00:00:00') AS time",
    )
    clustered_df = bundles.cluster_by_key(df, "key", 5)
    result = clustered_df.collect()
    assert clustered_df.schema == df.schema
    assert Counter(map(repr, result)) == Counter(map(repr, df.collect()))
    group_keys = [key for key, _group in groupby(row.key for row in result)]
    assert len(group_keys) == len(set(group_keys))


def test_large_transaction_log_avoids_row_level_shuffle_and_sort(
    spark, awkward_dir, monkeypatch, capsys
):
    monkeypatch.setattr(profiles, "SCATTERED_ROWS", 10)
    transactions = read_table(spark, awkward_dir, "hist_transactions")
    profiles.build_card_profile(transactions, profiles.HISTORY_SPEC).explain()
    post_shuffle, pre_shuffle = capsys.readouterr().out.split(
        "Exchange hashpartitioning"
    )
    assert "Sort " not in post_shuffle
    assert "MapInArrow" in pre_shuffle.splitlines()[1] and "Join" not in pre_shuffle
