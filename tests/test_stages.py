import shutil
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest

from cardsignal.features.profiles import HISTORY_SPEC, RECENT_SPEC
from cardsignal.features.settings import FeatureSettings
from cardsignal.plans.workspace import Workspace
from cardsignal.session import create_small_df
from cardsignal.sources import scratch
from cardsignal.sources.keyed_table import KeyedTable
from cardsignal.sources.stages import StageStore
from tests.awkward_data import write_table
from tests.comparing import to_sorted_tuples


def must_not_run(*_args):
    raise AssertionError("a stored result was computed again")


def test_stage_is_reused_across_store_instances(spark, tmp_path):
    first = StageStore(spark, str(tmp_path)).table(
        "numbers", {"n": 3}, lambda: spark.range(3)
    )
    second = StageStore(spark, str(tmp_path)).table("numbers", {"n": 3}, must_not_run)
    assert (first.reused, second.reused) == (False, True)
    assert to_sorted_tuples(second.rows) == [(0,), (1,), (2,)]


def test_failed_build_is_not_reused(spark, tmp_path):
    store = StageStore(spark, str(tmp_path))
    failing_df = spark.range(8).selectExpr(
        "if(id < 7, id, raise_error('stopped')) AS id"
    )
    with pytest.raises(Exception, match="stopped"):
        store.table("numbers", None, lambda: failing_df)
    rebuilt = store.table("numbers", None, lambda: spark.range(8))
    assert not rebuilt.reused
    assert rebuilt.rows.count() == 8


def test_rerun_skips_completed_items(spark, tmp_path):
    store = StageStore(spark, str(tmp_path))
    calls = []

    def invert(number: int) -> float:
        calls.append(number)
        return 1 / number

    with pytest.raises(ZeroDivisionError):
        store.each("inverse", None, [1, 2, 0], invert, lambda: 1)
    assert store.each("inverse", None, [4, 2, 1], invert, lambda: 2) == [0.25, 0.5, 1.0]
    assert calls == [1, 2, 0, 4]
    assert store.each("inverse", None, [4], must_not_run, must_not_run) == [0.25]


def test_input_or_setting_change_invalidates_only_dependent_stages(
    spark, awkward_dir, tmp_path
):
    input_dir = shutil.copytree(awkward_dir, tmp_path / "input")

    def get_reuse_flags(**settings) -> list[bool]:
        workspace = Workspace(
            spark, str(input_dir), str(tmp_path), FeatureSettings(**settings)
        )
        return [
            workspace.profile(spec.only(["card_id_size"])).reused
            for spec in (HISTORY_SPEC, RECENT_SPEC)
        ]

    assert get_reuse_flags() == [False, False]
    write_table(input_dir, "new_transactions", [])
    assert get_reuse_flags() == [True, False]
    assert get_reuse_flags(extras=["tenure_interactions"]) == [True, True]
    assert get_reuse_flags(amount_cap=0.5) == [False, False]


def test_temporary_table_uses_checkpoint_dir_and_is_cleaned_up(spark):
    with scratch.temporary_table(spark.range(3)) as temp_df:
        file_path = Path(temp_df.inputFiles()[0].removeprefix("file://"))
        assert file_path.is_relative_to(spark.conf.get(scratch.CHECKPOINT_DIR_KEY))
        assert temp_df.count() == 3
    assert not file_path.parent.exists()


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_keyed_table_keeps_latest_row_across_compaction(spark, tmp_path):
    expected = {}
    for version in range(5):
        updates = {version: version, 0: version, None: version}
        expected |= updates
        table = KeyedTable(spark, str(tmp_path), ["key"], parts_per_tier=2)
        table.upsert(
            create_small_df(spark, updates.items(), "key int, value int"), note=version
        )
        assert Counter(table.read().collect()) == Counter(expected.items())
        assert table.note() == version
    assert len(table.unlisted_parts()) == 1


def test_keyed_table_storage_stays_bounded(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    max_parts = 0
    for version in range(40):
        table.upsert(
            spark.range(version % 5, 9, 2, 1).selectExpr("id", f"{version} AS value")
        )
        max_parts = max(max_parts, len(list((tmp_path / "parts").iterdir())))
    assert max_parts <= 10
    assert sorted(table.read().collect()) == list(
        enumerate([35, 36, 37, 38, 39, 38, 39, 38, 39])
    )


def test_keyed_table_filters_by_key_before_shuffle(spark, tmp_path, capsys):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    for version in range(2):
        table.upsert(spark.range(10_000).selectExpr("id", f"{version} AS value"))
    filtered_df = table.read(among=spark.range(5, 8))
    filtered_df.explain()
    plan = capsys.readouterr().out
    assert plan.index("Exchange hashpartitioning(id") < plan.index("BroadcastHashJoin")
    assert sorted(filtered_df.collect()) == [(5, 1), (6, 1), (7, 1)]
