"""Test that streaming and incremental loads match batch results across splits and failures."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cardsignal.features.purchases import clean_purchases
from cardsignal.operators.aggregate import aggregate_by_spec
from cardsignal.queries import scores
from cardsignal.sources import files
from cardsignal.sources.tables import read_table, table_path
from cardsignal.streaming import leaderboard, purchases
from cardsignal.streaming.arrivals import Arrivals
from cardsignal.streaming.deliveries import ProfileStore
from tests.comparing import to_sorted_tuples


class StreamFeeder:
    """Feed a table to a file stream as three Parquet files of randomly assigned rows."""

    def __init__(self, spark, data_dir, table_name, folder):
        table = pq.read_table(table_path(data_dir, table_name))
        indices = random.Random(4).sample(range(table.num_rows), table.num_rows)
        self._parts = [table.take(indices[offset::3]) for offset in range(3)]
        self._source = folder / "source"
        self._source.mkdir()
        self.arrivals = Arrivals(spark, str(self._source), str(folder / "progress"), 1)
        self.table_dir = str(folder / "table")

    def deliver(self, num_files: int) -> None:
        for _ in range(num_files):
            pq.write_table(
                self._parts.pop(), self._source / f"{len(self._parts)}.parquet"
            )

    def drain(self, start_query, *args) -> None:
        start_query(self.arrivals, self.table_dir, *args).awaitTermination()


def assert_same_rows(actual_df, expected_df):
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual_df), to_sorted_tuples(expected_df), strict=True
    ):
        for actual, expected in zip(actual_row, expected_row, strict=True):
            assert actual == (
                pytest.approx(expected, abs=1e-9)
                if isinstance(expected, float)
                else expected
            )


def fail_on_next_commit(monkeypatch, after_it: bool) -> None:
    original_commit = files.commit_json

    def failing_commit(*args):
        monkeypatch.setattr(files, "commit_json", original_commit)
        if after_it:
            original_commit(*args)
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(files, "commit_json", failing_commit)


@pytest.fixture
def history(spark, awkward_dir):
    return read_table(spark, awkward_dir, "hist_transactions")


@pytest.fixture
def feed(spark, awkward_dir, tmp_path):
    return StreamFeeder(spark, awkward_dir, "hist_transactions", tmp_path)


def test_purchases_are_appended_exactly_once_across_restarts(
    spark, feed, history, tmp_path
):
    for num_files in (2, 0, 1):
        feed.deliver(num_files)
        feed.drain(purchases.append_cleaned)
    stored_df = purchases.read_cleaned(spark, feed.table_dir)
    assert to_sorted_tuples(stored_df.drop("purchase_month")) == to_sorted_tuples(
        clean_purchases(history)
    )
    partition_dirs = {path.name for path in (tmp_path / "table").iterdir()}
    assert {"purchase_month=2017-12", "purchase_month=unknown"} <= partition_dirs


@pytest.mark.parametrize("after_publishing", [False, True])
def test_card_profiles_recover_from_mid_batch_failure(
    spark, feed, history, monkeypatch, after_publishing
):
    feed.deliver(1)
    feed.drain(purchases.maintain_card_profiles)
    feed.deliver(2)
    fail_on_next_commit(monkeypatch, after_publishing)
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        feed.drain(purchases.maintain_card_profiles)
    feed.drain(purchases.maintain_card_profiles)

    agg_spec = {
        "authorized_flag": ["size", "sum"],
        "purchase_amount": ["sum", "mean", "min", "max", "var"],
        "purchase_date": ["min", "max"],
    }
    expected_df = aggregate_by_spec(clean_purchases(history), ["card_id"], agg_spec)
    assert_same_rows(
        purchases.card_profile_table(spark, feed.table_dir).read(), expected_df
    )


def test_category_amounts_match_batch_after_each_run(spark, feed):
    agg_spec = {"purchase_amount": ["size", "sum", "mean", "min", "max"]}
    for num_files in (1, 1):
        feed.deliver(num_files)
        feed.drain(purchases.maintain_category_amounts)
        ingested_df = clean_purchases(spark.read.parquet(feed.arrivals.source_dir))
        amounts_df = purchases.category_table(spark, feed.table_dir).read()
        for category in ("category_2", "category_3"):
            actual_df = amounts_df.filter(amounts_df.category == category).drop(
                "category"
            )
            assert_same_rows(
                actual_df, aggregate_by_spec(ingested_df, [category], agg_spec)
            )


def test_leaderboard_aggregates_run_scores_across_restarts(
    spark, awkward_dir, tmp_path
):
    feed = StreamFeeder(spark, awkward_dir, "run_predictions", tmp_path)
    for num_files in (1, 2):
        feed.deliver(num_files)
        feed.drain(
            leaderboard.maintain_leaderboard,
            read_table(spark, awkward_dir, "train_cards"),
        )
    leaderboard_df = leaderboard.leaderboard_table(spark, feed.table_dir).read()
    overall_rmse_df = scores.rmse(spark, awkward_dir).filter("fold = 0").drop("fold")
    assert_same_rows(
        leaderboard_df.filter("scored > 0").select("run", "scored", "rmse"),
        overall_rmse_df,
    )
    assert to_sorted_tuples(leaderboard_df.filter("scored = 0")) == [
        ("unscored", 1, 0, 0, None)
    ]


def test_applying_a_delivery_is_atomic_and_idempotent(
    spark, history, tmp_path, monkeypatch
):
    def open_store() -> ProfileStore:
        return ProfileStore(spark, str(tmp_path))

    first_df, second_df, third_df = (
        history.filter(f"pmod(hash(*), 3) = {part}") for part in range(3)
    )
    assert open_store().apply("first", first_df)
    profiles_before = to_sorted_tuples(open_store().profiles())
    fail_on_next_commit(monkeypatch, after_it=False)
    with pytest.raises(RuntimeError, match="stopped for the test"):
        open_store().apply("second", second_df)
    assert to_sorted_tuples(open_store().profiles()) == profiles_before

    assert open_store().apply("third", third_df)
    assert open_store().apply("second", second_df)
    assert not open_store().apply("third", third_df)
    assert open_store().applied_deliveries() == ["first", "third", "second"]
    agg_spec = {
        "merchant_id": ["size", "nunique"],
        "purchase_amount": ["sum", "mean", "var", "skew"],
        "purchase_date": ["min", "max"],
    }
    expected_df = aggregate_by_spec(clean_purchases(history), ["card_id"], agg_spec)
    assert_same_rows(open_store().profiles().drop("deliveries"), expected_df)


def test_delivery_reads_only_affected_buckets(spark, history, tmp_path):
    store = ProfileStore(spark, str(tmp_path), buckets=8)
    delivery_df = history.dropna().limit(1)
    store.apply("all", history)
    bucket_id = delivery_df.selectExpr("pmod(xxhash64(card_id), 8)").first()[0]
    other_bucket_files = {
        path: path.read_bytes()
        for path in tmp_path.glob(f"parts/*/*=[!{bucket_id}]/*.parquet")
    }
    assert other_bucket_files
    # Corrupt the other buckets while the delivery is applied, so that reading them would fail.
    for path, content in other_bucket_files.items():
        path.write_bytes(bytes(len(content)))
    assert ProfileStore(spark, str(tmp_path)).apply("one more", delivery_df)
    for path, content in other_bucket_files.items():
        path.write_bytes(content)
    expected_df = (
        history.union(delivery_df).dropna(subset="card_id").groupBy("card_id").count()
    )
    assert to_sorted_tuples(
        store.profiles().select("card_id", "purchases")
    ) == to_sorted_tuples(expected_df)
