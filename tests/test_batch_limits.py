"""Tests for size limits on the Arrow batches that Spark sends to Python workers."""

from cardsignal.features.profiles import RECENT_SPEC
from cardsignal.plans.workspace import Workspace
from cardsignal.session import (
    MAX_BATCH_BYTES_KEY,
    row_limited_arrow_batches,
    small_arrow_batches,
)
from cardsignal.sources.stages import StageStore

UNLIMITED_BATCH_BYTES = str(2**31 - 1)


def test_profiles_are_built_without_batch_byte_limit(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        StageStore, "table", lambda *_args: spark.conf.get(MAX_BATCH_BYTES_KEY, None)
    )
    assert (
        Workspace(spark, awkward_dir, str(tmp_path)).profile(RECENT_SPEC)
        == UNLIMITED_BATCH_BYTES
    )
    assert spark.conf.get(MAX_BATCH_BYTES_KEY, None) is None


def test_nested_contexts_use_lowest_limit(spark):
    with row_limited_arrow_batches(spark):
        with small_arrow_batches(spark), row_limited_arrow_batches(spark):
            assert spark.conf.get(MAX_BATCH_BYTES_KEY, None) == str(2**20)
        assert spark.conf.get(MAX_BATCH_BYTES_KEY, None) == UNLIMITED_BATCH_BYTES
    assert spark.conf.get(MAX_BATCH_BYTES_KEY, None) is None


def test_existing_session_limit_is_preserved(spark):
    spark.conf.set(MAX_BATCH_BYTES_KEY, "4096")
    try:
        with row_limited_arrow_batches(spark):
            assert spark.conf.get(MAX_BATCH_BYTES_KEY, None) == "4096"
        assert spark.conf.get(MAX_BATCH_BYTES_KEY, None) == "4096"
    finally:
        spark.conf.unset(MAX_BATCH_BYTES_KEY)
