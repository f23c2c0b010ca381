"""Test readers and writers. All IDs, corrupt files and unusual names are synthetic test data."""

import csv
import json
import zipfile
from pathlib import Path

import pytest

from cardsignal.plans import ingest
from cardsignal.session import create_small_df
from cardsignal.sources import drop_lists, history, importance_reports, runs, tables
from cardsignal.sources.archives import scan_zipped_csv
from tests.awkward_data import write_table
from tests.comparing import to_sorted_tuples

SCHEMA = "id string, amount double"
PREDICTION_SCHEMA = "run string, split string, card_id string, prediction double"


def write_archive(path: Path, members: dict[str, str]) -> str:
    with zipfile.ZipFile(path, "w") as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return str(path)


def write_file(path: Path, text: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)
    return str(path)


def test_zipped_csv_columns_are_resolved_by_name(spark, tmp_path):
    first = {
        "a.csv": '\ufeffid,amount\n007,0.1\n"two\nlines",\n',
        "notes.txt": "not a table",
    }
    second = {
        "deep/b.CSV": 'extra,amount,id\r\nx,2,NA\r\nx,3,""\r\n',
        "c.csv": "id,amount\n",
    }
    write_archive(tmp_path / "one.zip", first)
    write_archive(tmp_path / "two and %20.zip", second)
    rows = to_sorted_tuples(scan_zipped_csv(spark, str(tmp_path), SCHEMA))
    assert rows == [(None, 3.0), ("007", 0.1), ("NA", 2.0), ("two\nlines", None)]
    amounts_df = scan_zipped_csv(
        spark, str(tmp_path / "one.zip"), SCHEMA, columns=["amount"]
    )
    assert to_sorted_tuples(amounts_df) == [(None,), (0.1,)]


@pytest.mark.parametrize(
    "members, complaint",
    [
        ({"a.csv": "id\nx\n"}, "lacks amount"),
        ({"a.txt": "id,amount\n"}, "holds no CSV"),
        ({"a.csv": "id,amount\nx,much\n"}, "invalid value 'much'"),
    ],
)
def test_rejects_archive_with_invalid_content(spark, tmp_path, members, complaint):
    with pytest.raises(Exception, match=complaint):
        scan_zipped_csv(
            spark, write_archive(tmp_path / "a.zip", members), SCHEMA
        ).collect()


@pytest.mark.parametrize(
    "damage",
    [
        lambda data: data[:-30],
        lambda data: b"",
        lambda data: data.replace(b"x,1", b"x,2"),
    ],
    ids=["cut off", "empty", "altered"],
)
def test_rejects_corrupt_archive(spark, tmp_path, damage):
    write_archive(tmp_path / "good.zip", {"a.csv": "id,amount\nx,1\n"})
    (tmp_path / "bad.zip").write_bytes(damage((tmp_path / "good.zip").read_bytes()))
    with pytest.raises(Exception, match="bad.zip is damaged"):
        scan_zipped_csv(spark, str(tmp_path), SCHEMA).collect()


def test_finds_runs_recursively_and_logs_unfinished_runs(spark, tmp_path, caplog):
    text = "card_id,target\n007,0.5\n"
    for path in (
        "proof/oof.csv",
        "proof/submission.csv",
        "stopped/oof.csv",
        "writing/oof.csv",
    ):
        write_file(tmp_path / path, text)
    for path in ("oof.csv/part-0.csv", "oof.csv/part-1.csv", "submission.csv"):
        write_file(tmp_path / "proof/inner v1.0" / path, text)
    write_file(tmp_path / "writing/submission.csv/_temporary/part-0.csv", text)

    found_runs = runs.find_runs(spark, str(tmp_path))
    assert found_runs == (["proof", "proof/inner v1.0"], ["stopped", "writing"])
    assert (
        runs.scan_runs(spark, f"file:{tmp_path}/")
        .filter("run = 'proof/inner v1.0'")
        .count()
        == 3
    )
    assert "stopped, writing" in caplog.text

    selected_rows = to_sorted_tuples(runs.scan_runs(spark, str(tmp_path), ["proof"]))
    assert selected_rows == [
        ("proof", "oof", "007", 0.5),
        ("proof", "submission", "007", 0.5),
    ]
    with pytest.raises(ValueError, match="no such finished runs"):
        runs.scan_runs(spark, str(tmp_path), ["proof", "stopped"])


def test_republishing_overwrites_only_that_run(spark, tmp_path):
    def publish(*rows):
        return runs.publish_runs(
            create_small_df(spark, rows, PREDICTION_SCHEMA), train_df, str(tmp_path)
        )

    train_df = create_small_df(spark, [("c", 1.0)], "card_id string, target double")
    run_dirs = publish(
        ("a", "oof", "c", 3.0), ("a", "submission", "s", 1.0), ("b", "oof", "c", 1.5)
    )
    assert run_dirs == {"a": "a_2.00000", "b": "b_0.50000"}
    publish(("a", "oof", "c", -1.0))
    stored_rows = to_sorted_tuples(
        runs.read_run_files(spark, str(tmp_path), run_dirs.values())
    )
    assert stored_rows == [
        ("a_2.00000", "oof", "c", -1.0),
        ("b_0.50000", "oof", "c", 1.5),
    ]


def test_rerun_with_new_score_supersedes_only_its_previous_directory(
    spark, tmp_path, monkeypatch
):
    def publish(run, prediction):
        rows = [(run, "oof", "c", prediction), (run, "submission", "s", prediction)]
        runs.publish_runs(
            create_small_df(spark, rows, PREDICTION_SCHEMA), train_df, str(tmp_path)
        )

    train_df = create_small_df(spark, [("c", 0.0)], "card_id string, target double")
    for run, prediction in (("v1.0", 1.0), ("v1.0_rerun", 1.0), ("v1.0", 2.0)):
        publish(run, prediction)
    assert runs.find_runs(spark, str(tmp_path)) == (
        ["v1.0_2.00000", "v1.0_rerun_1.00000"],
        [],
    )
    assert runs.scan_runs(spark, str(tmp_path)).count() == 4
    with pytest.raises(ValueError, match="no such finished runs"):
        runs.scan_runs(spark, str(tmp_path), ["v1.0_1.00000"])

    def write_then_fail(*args):
        monkeypatch.undo()
        runs.write_runs(*args)
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(runs, "write_runs", write_then_fail)
    with pytest.raises(RuntimeError, match="stopped for the test"):
        publish("v1.0", 3.0)
    finished, unfinished = runs.find_runs(spark, str(tmp_path))
    assert (finished[0], unfinished) == ("v1.0_2.00000", ["v1.0_3.00000"])
    publish("v1.0", 1.0)
    assert runs.find_runs(spark, str(tmp_path)).finished == [
        "v1.0_1.00000",
        "v1.0_rerun_1.00000",
    ]


@pytest.mark.parametrize("folder", ["../outside", "/absolute", "a//b"])
def test_write_runs_rejects_paths_outside_root(spark, tmp_path, folder):
    with pytest.raises(ValueError, match="not a relative folder path"):
        runs.write_runs(
            create_small_df(spark, [], PREDICTION_SCHEMA),
            str(tmp_path),
            {"run": folder},
        )


def test_importance_report_is_single_sorted_file(spark, tmp_path):
    def write(*rows):
        df = create_small_df(
            spark, rows, "run string, feature string, importance double"
        )
        importance_reports.write_importance_reports(df, str(tmp_path))

    write(("a", "old", 1.0), ("b", "kept", 1.0))
    write(("a", "low", 1.0), ("a", "high", 5.0), ("a", "high", 0.0), ("a", "Low", 1.0))
    (report_path,) = (tmp_path / "run=a").glob("*.csv")
    records = list(csv.DictReader(report_path.read_text().splitlines()))
    assert [record["feature"] for record in records] == ["high", "Low", "low"]
    assert importance_reports.read_importance_reports(spark, str(tmp_path)).count() == 4


def test_saving_drop_list_overwrites_only_that_list(spark, tmp_path):
    def save(*rows):
        raw_df = create_small_df(spark, rows, tables.SCHEMAS["drop_lists"])
        drop_lists.save_drop_lists(drop_lists.parse_drop_lists(raw_df), str(tmp_path))

    feature_names = [f"name_{index}" for index in range(20_000)]
    save(
        ("split", 99, "['old']"),
        ("gain", 99, str(feature_names)),
        ("gain", 0, "print('code')"),
    )
    save(("split", 99, "['b', 'a']"))
    stored_df = drop_lists.load_drop_lists(spark, str(tmp_path))
    assert drop_lists.get_drop_list(stored_df) == ["b", "a"]
    assert drop_lists.get_drop_list(stored_df, "gain", 99) == feature_names
    with pytest.raises(ValueError, match="unreadable"):
        drop_lists.get_drop_list(stored_df, "gain", 0)
    with pytest.raises(ValueError, match="missing"):
        drop_lists.get_drop_list(stored_df, "split", 0)


def test_history_overwrites_run_and_reports_malformed_settings(spark, tmp_path):
    def save(*rows):
        schema = "run string, params string, loss double, members array<string>"
        return history.save_records(create_small_df(spark, rows, schema), str(tmp_path))

    assert save(("blend", '{"old": 1}', 2.0, None), ("cut", '{"a": ', None, None)) == [
        "cut"
    ]
    assert save(("blend", '{"kind": "ridge", "folds": 11}', 1.0, ["a", "b"])) == []
    (record_path,) = (tmp_path / "run=blend").glob("*.json")
    expected = {
        "loss": 1.0,
        "settings": {"kind": "ridge", "folds": 11},
        "members": ["a", "b"],
    }
    assert json.loads(record_path.read_text()) == expected
    loaded_df = history.load_records(spark, str(tmp_path)).select("run", "members")
    assert to_sorted_tuples(loaded_df) == [("blend", ["a", "b"]), ("cut", None)]


def test_schema_validation_rejects_mistyped_and_missing_columns(
    spark, tiny_dir, tmp_path
):
    df = tables.read_table(spark, tiny_dir, "new_transactions")
    invalid_df = df.drop("merchant_id").withColumn(
        "month_lag", df.month_lag.cast("string")
    )
    invalid_df.write.parquet(tables.table_path(str(tmp_path), "new_transactions"))
    with pytest.raises(
        ValueError, match="month_lag should be int but is string; merchant_id"
    ):
        tables.validate_table_schema(spark, str(tmp_path), "new_transactions")


def test_strict_validation_fails_after_writing_report(spark, awkward_dir, tmp_path):
    with pytest.raises(ValueError, match="other than Y or N"):
        ingest.validate_logs(spark, awkward_dir, str(tmp_path), strict=True)
    assert spark.read.parquet(str(tmp_path / "quality_report.parquet")).count() == 22


def test_quality_report_has_zero_counts_for_empty_tables(spark, tmp_path):
    for name in tables.SOURCE_TABLES:
        write_table(tmp_path, name, [])
    report_df = ingest.validate_logs(spark, str(tmp_path), str(tmp_path))
    assert [(row.matches, row.total) for row in report_df.collect()] == [(0, 0)] * 22


def test_downcast_tables_can_be_read_as_input(spark, awkward_dir, tmp_path):
    report = ingest.downcast_tables(
        spark, awkward_dir, str(tmp_path), narrow_doubles=False
    ).collect()
    for name in tables.SOURCE_TABLES:
        stored_dtypes = dict(
            spark.read.parquet(tables.table_path(str(tmp_path), name)).dtypes
        )
        assert all(
            stored_dtypes[r.column_name] == r.narrow_type
            for r in report
            if r.table_name == name
        )
        tables.validate_table_schema(spark, str(tmp_path), name)
        original_rows = to_sorted_tuples(tables.read_table(spark, awkward_dir, name))
        assert (
            to_sorted_tuples(tables.read_table(spark, str(tmp_path), name))
            == original_rows
        )
