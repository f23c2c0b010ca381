"""Tests for the corpus pipeline stages. The toxic text and secrets are synthetic test data."""

import shutil

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cardsignal.llm import queries
from cardsignal.llm.corpus import CORPUS_SCHEMAS, read_corpus_table
from cardsignal.session import create_small_df
from tests.llm.samples import (
    to_sorted_tuples,
    edge_case_rows,
    generate_text,
    tokenizer_path,
    with_conflicting_columns,
)

QUESTION = generate_text("question", 12)
SEEDED_ROWS = [
    (1, f"you stupid idiot, you moron {generate_text('shared', 100)}"),
    (2, generate_text("shared", 100)),
    (3, generate_text("shared", 100) + " and more"),
    (4, f"{generate_text(4, 50)} {QUESTION}"),
    (5, f"{generate_text(5, 50)} password=hunter22 {generate_text(6, 5)}"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = SEEDED_ROWS + edge_case_rows()
    tables = {
        "documents": [
            (doc_id, text, None, "web", len(text) if text else None)
            for doc_id, text in rows
        ],
        "labels": [(1, None, 1), (2, 1, 0), (5, 1, None)],
        "benchmark": [(1, QUESTION), (2, None)],
    }
    for name, table_rows in tables.items():
        create_small_df(spark, table_rows, CORPUS_SCHEMAS[name]).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, folder, tmp_path):
    docs_df = with_conflicting_columns(read_corpus_table(spark, folder, "documents"))
    input_dtypes = docs_df.dtypes
    expected_ids = {row.doc_id for row in docs_df.collect()} - {None}
    dropped_ids_per_stage = [{1}, {3}, {4}, set(), set()]
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, dropped_ids_per_stage, strict=True
    ):
        assert docs_df.dtypes == input_dtypes
        stage(spark, docs_df, folder).write.parquet(f"{tmp_path}/{name}")
        docs_df, expected_ids = (
            spark.read.parquet(f"{tmp_path}/{name}"),
            expected_ids - dropped_ids,
        )
        assert {row.doc_id for row in docs_df.collect()} == expected_ids

    redacted = spark.read.parquet(f"{tmp_path}/secrets").filter("doc_id = 5").first()
    assert redacted.text == f"{generate_text(5, 50)} [SECRET] {generate_text(6, 5)}"
    assert redacted.n_chars == len(redacted.text)
    assert (
        docs_df.groupBy("sequence_id")
        .agg(F.sum("length").alias("n"))
        .filter("n > 4096")
        .isEmpty()
    )


def test_every_stage_handles_empty_input(spark, folder):
    empty_df = read_corpus_table(spark, folder, "documents").filter("doc_id = 0")
    assert all(
        stage(spark, empty_df, folder).isEmpty() for _, stage in corpus_pipeline.STAGES
    )


@pytest.fixture(scope="module")
def finished(spark, folder, tmp_path_factory):
    """Run the pipeline once and return its output directory."""
    output_dir = tmp_path_factory.mktemp("stages")
    assert not corpus_pipeline.run_stages(spark, folder, str(output_dir)).reused
    return output_dir


def test_rerun_reuses_completed_output(spark, folder, finished):
    first_run_rows = spark.read.parquet(f"{finished}/packing/*/*").collect()
    rerun = corpus_pipeline.run_stages(spark, folder, str(finished))
    assert rerun.reused
    assert (
        to_sorted_tuples(rerun.rows.collect()) == to_sorted_tuples(first_run_rows) != []
    )


def test_change_rebuilds_affected_and_downstream_stages(
    spark, folder, finished, monkeypatch
):
    def run_and_count_versions():
        corpus_pipeline.run_stages(spark, folder, str(finished))
        return [
            len(list((finished / name).iterdir()))
            for name, _stage in corpus_pipeline.STAGES
        ]

    shutil.copy(
        tokenizer_path("byte_bpe_50k.json"), finished / queries.PACKING_TOKENIZER
    )
    monkeypatch.setenv("TOKENIZER_DIR", str(finished))
    assert run_and_count_versions() == [1, 1, 1, 1, 2]
    monkeypatch.setattr(corpus_pipeline, "SECRET_MARKER", "***")
    assert run_and_count_versions() == [1, 1, 1, 2, 3]
