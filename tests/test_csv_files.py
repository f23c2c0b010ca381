"""Tests for CSV parsing and rejection of corrupt runs. All files and corruption are synthetic."""

import csv
import gzip
import io
import random

import pytest

from cardsignal.plans import run_admission
from cardsignal.plans.run_checks import validate_runs
from cardsignal.plans.stacking import stack_discovered
from cardsignal.session import create_small_df
from cardsignal.sources.csv_files import scan_csv, scan_records, write_csv
from cardsignal.sources.runs import scan_runs
from tests.comparing import to_sorted_tuples
from tests.test_sources import SCHEMA, write_file

CARDS = [(f"c{i}", i / 2) for i in range(30)] + [("s", None)]


def write_run(run_dir, header="card_id,target", row_template="{card},{value}", tail=""):
    """Write a run covering all ``CARDS``, appending ``tail`` to its out-of-fold records."""
    *oof, submission = (
        row_template.format(card=card, value=(y or 0) ** 1.1) + "\n"
        for card, y in CARDS
    )
    write_file(run_dir / "oof.csv", "".join([header + "\n", *oof, tail]))
    write_file(run_dir / "submission.csv", header + "\n" + submission)


def test_columns_are_resolved_from_each_file_header(spark, tmp_path):
    texts = [
        "id,amount\na,1\n",
        "\ufeffamount,id\r\n2,b\r\n",
        '\n \nid,"x,y",,,amount\nc,5" wide,,,3\n\n',
        '\ufeff"two\r\nlines",id,amount\r\n\r\nz,"d",4',
        "amount,id\r5,e\r",
        "id,amount\n",
        "",
    ]
    for i, text in enumerate(texts):
        write_file(tmp_path / f"{i} [a+b] %20.csv", text)
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b'amount,id,x\n6,f,"\n"\n'))
    df = scan_csv(spark, [str(tmp_path)], SCHEMA, {"amount": "sum"})
    assert to_sorted_tuples(df.select("id", "sum")) == list(
        zip("abcdef", range(1, 7), strict=True)
    )
    assert scan_csv(spark, [str(tmp_path / "6 [a+b] %20.csv")], SCHEMA).count() == 0


@pytest.mark.parametrize("gap", [" ", '\n"\r\n\n'])
def test_large_file_is_split_across_partitions(spark, tmp_path, configure, gap):
    configure("spark.sql.files.maxPartitionBytes", "4096")
    rows = [(f"card{gap}{i}", i / 2) for i in range(2_000)]
    df = create_small_df(
        spark, [*rows, ("", None), (None, 0.1), (gap * 5_000, 1.0)], SCHEMA
    )
    write_csv(df.coalesce(1), str(tmp_path / "large"))
    result = scan_csv(spark, [str(tmp_path / "large")], SCHEMA)
    assert to_sorted_tuples(result) == to_sorted_tuples(df)
    assert result.rdd.getNumPartitions() > 1


def test_round_trips_python_csv_writer_output(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "2048")
    rng, tokens, buffer = (
        random.Random(2),
        [*'",\n\r\\é #', "id,amount,note"],
        io.StringIO(),
    )
    fields = ["".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(1_200)]
    rows = list(zip(fields[::2], range(600), fields[1::2], strict=True))
    csv.writer(buffer).writerows([("id", "amount", "note"), *rows])
    path = write_file(tmp_path / "a.csv", buffer.getvalue())
    assert to_sorted_tuples(
        scan_csv(spark, [path], f"{SCHEMA}, note string")
    ) == sorted(rows)


@pytest.mark.parametrize(
    "text, complaint",
    [
        ("id\nx\n", "lacks amount"),
        ("id,price\nx,1\n", "lacks amount"),
        ("id,amount\nx,much\n", "a.csv has a record with an unreadable amount: x,much"),
        ("fold,amount,id\n1,1.5,x\n2,2.", "other than 3 fields: 2,2."),
        ("id,amount\nx,1,extra\n", "other than 2 fields"),
        ('id,amount,note\nx,1,"cut\ny,2,\n', "a quote that never closes"),
        ('id,amount\r"x\ry",1\r', "other than 2 fields"),
    ],
)
def test_malformed_file_raises_even_on_count(spark, tmp_path, text, complaint):
    with pytest.raises(Exception, match=complaint):
        scan_csv(spark, [write_file(tmp_path / "a.csv", text)], SCHEMA).count()


def test_oversized_record_is_truncated_to_first_line(spark, tmp_path):
    text = 'id,amount\n"a\n' + "b,2\n" * 100 + 'c",3\nd,4\ne\n'
    path = write_file(tmp_path / "a.csv", text)
    records = scan_records(spark, [path], SCHEMA, max_record_bytes=99)
    assert to_sorted_tuples(records.select("_problem", "_record")) == [
        (None, None),
        ("a quote that never closes", '"a'),
        ("other than 2 fields", "e"),
    ]


def test_validation_counts_multiline_records_and_rejects_truncated_record(
    spark, tmp_path
):
    cards = create_small_df(spark, CARDS, "card_id string, target double")
    write_run(tmp_path / "runs/noted", "card_id,target,note", '{card},{value},"x\ny"')
    report = validate_runs(cards, str(tmp_path / "runs"), str(tmp_path / "first"))
    assert to_sorted_tuples(report.select("data_rows", "unknown_cards")) == [
        (1, 0),
        (30, 0),
    ]
    write_run(
        tmp_path / "runs/cut", "fold,target,card_id", "1,{value},{card}", tail="2,2."
    )
    with pytest.raises(
        Exception, match="cut/oof.csv has a record with other than 3 fields"
    ):
        validate_runs(cards, str(tmp_path / "runs"), str(tmp_path / "second"))


def test_corrupt_runs_are_excluded_from_stacking(spark, tmp_path, caplog):
    root = tmp_path / "runs"
    write_run(root / "sound")
    write_run(root / "deep/cut", tail="c1\nc2,2,2\n")
    write_run(root / "renamed", header="card_id,score")
    cards = create_small_df(spark, CARDS, "card_id string, target double")
    assert stack_discovered(cards, str(root), str(tmp_path / "stack")).members == [
        "sound"
    ]
    assert (
        "deep/cut (2 malformed in" in caplog.text
        and "renamed (30 malformed" in caplog.text
    )
    with pytest.raises(ValueError, match="damaged runs: deep/cut"):
        scan_runs(spark, str(root), ["sound", "deep/cut"])


def test_ingests_valid_runs_and_quarantines_malformed_records(spark, tmp_path):
    root = tmp_path / "runs"
    output_dir = str(tmp_path / "admitted")
    write_run(root / "sound", tail='late,\nlater,""\n')
    write_run(root / "damaged", tail='c1,high\n"c2,2\nc3,3\n')
    write_file(root / "begun/oof.csv", "card_id,target\n")
    original_files = {path: path.read_bytes() for path in root.rglob("*.csv")}

    report = run_admission.ingest_runs(spark, str(root), output_dir)
    assert to_sorted_tuples(report.drop("prediction_sum")) == [
        ("begun", "oof", 0, 0, "unfinished", 0),
        ("damaged", "oof", 32, 2, "damaged", 0),
        ("damaged", "submission", 1, 0, "damaged", 0),
        ("sound", "oof", 32, 0, "accepted", 32),
        ("sound", "submission", 1, 0, "accepted", 1),
    ]
    ingested_df = run_admission.load_ingested_predictions(spark, output_dir)
    assert to_sorted_tuples(ingested_df) == to_sorted_tuples(
        scan_runs(spark, str(root), ["sound"])
    )
    assert to_sorted_tuples(
        spark.read.parquet(f"{output_dir}/quarantine.parquet").drop("file")
    ) == [
        ("damaged", "oof", "a quote that never closes", '"c2,2'),
        ("damaged", "oof", "an unreadable target", "c1,high"),
    ]
    assert {
        path: path.read_bytes() for path in root.rglob("*") if path.is_file()
    } == original_files
    assert run_admission.ingest_runs(
        spark, str(tmp_path / "none"), f"{output_dir} 2"
    ).isEmpty()
