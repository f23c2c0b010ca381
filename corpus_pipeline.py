"""From raw documents to packed training sequences.

The pipeline filters toxic documents, removes near duplicates, drops benchmark-contaminated
documents, redacts secrets, then tokenizes and packs the rest. Each stage writes Parquet that the
next stage reads, so intermediate results can be inspected and an interrupted run can be resumed:

    python corpus_pipeline.py INPUT OUTPUT

Every stage drops rows with a null id, treats null text as empty, and returns empty output for empty
input. Stages never truncate text and read only ``doc_id`` and ``text``, so other columns may have
any name. All stages except the last preserve the input columns.
"""

import argparse
import hashlib
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cardsignal import __version__
from cardsignal.llm import queries
from cardsignal.llm.corpus import read_corpus_table
from cardsignal.llm.decontamination import remove_contaminated
from cardsignal.llm.intermediates import frugal_settings
from cardsignal.llm.jaccard_join import remove_near_duplicates
from cardsignal.llm.packing import pack_pieces
from cardsignal.llm.queries import (
    SEQUENCE_LENGTH,
    TOXICITY_THRESHOLD,
    train_toxicity_model,
    build_training_pieces,
)
from cardsignal.llm.secret_scan import redact_secrets
from cardsignal.llm.tokenizing import resolve_tokenizer_path
from cardsignal.llm.toxicity import remove_toxic
from cardsignal.session import build_session
from cardsignal.sources.scratch import new_scratch_path
from cardsignal.sources.stages import Stage, StageStore, fingerprint
from cardsignal.sources.tables import table_path

INPUT_TABLES = ("documents", "labels", "benchmark")

SHINGLE_WORDS, SIMILAR_FROM = 5, 0.75
BENCHMARK_WINDOW = 10
SECRET_MARKER = "[SECRET]"
FALSE_DISCOVERY_RATE = 0.01


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on the labels in ``sf_dir``.

    A score equal to the threshold counts as toxic. Duplicate rows are kept or dropped together.
    """
    return remove_toxic(docs, train_toxicity_model(spark, sf_dir), TOXICITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster, and deduplicate rows by id.

    The similarity threshold is inclusive. Documents with no words are all kept.
    """
    return remove_near_duplicates(docs, SHINGLE_WORDS, SIMILAR_FROM)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with the benchmark in ``sf_dir``.

    Each row is checked on its own text, so duplicate rows are kept or dropped together.
    """
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return remove_contaminated(docs, benchmark, BENCHMARK_WINDOW)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each span of secrets with one marker, keeping all rows, including duplicates."""
    return redact_secrets(docs, SECRET_MARKER, FALSE_DISCOVERY_RATE)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a packed sequence.

    Duplicate rows are each packed. Ties between chunks of equal length are broken by id.
    """
    return pack_pieces(build_training_pieces(docs), SEQUENCE_LENGTH)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all ``STAGES`` on the documents in ``sf_dir``, writing to shared scratch storage."""
    return run_stages(spark, sf_dir, new_scratch_path(spark, "corpus")).rows


def run_stages(spark: SparkSession, sf_dir: str, output_dir: str) -> Stage:
    """Write each stage's output under its name in ``output_dir`` and return the final stage.

    A stage completed by an earlier run is reused unless the settings or input files of that stage
    or any upstream stage have changed.
    """
    store = StageStore(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    settings = _get_stage_settings(spark, sf_dir)
    depends_on = [__version__, fingerprint(spark, table_path(sf_dir, "documents"))]
    for name, stage_fn in STAGES:
        depends_on = [depends_on, name, settings[name]]
        with frugal_settings(spark):
            stage = store.table(
                name, depends_on, partial(stage_fn, spark, docs, sf_dir)
            )
        docs = stage.rows
    return stage


def _get_stage_settings(spark: SparkSession, sf_dir: str) -> dict[str, list]:
    """Return the values in each stage's cache key, other than its input documents."""
    labels_hash, benchmark_hash = (
        fingerprint(spark, table_path(sf_dir, name)) for name in INPUT_TABLES[1:]
    )
    tokenizer_bytes = Path(
        resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    ).read_bytes()
    return {
        "toxicity": [labels_hash, queries.HELD_OUT_PREDICATE, TOXICITY_THRESHOLD],
        "near_duplicates": [SHINGLE_WORDS, SIMILAR_FROM],
        "decontamination": [benchmark_hash, BENCHMARK_WINDOW],
        "secrets": [SECRET_MARKER, FALSE_DISCOVERY_RATE],
        "packing": [
            hashlib.sha256(tokenizer_bytes).hexdigest(),
            queries.PACKING_END_ID,
            SEQUENCE_LENGTH,
        ],
    }


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input", help=f"the folder with the tables {', '.join(INPUT_TABLES)}"
    )
    parser.add_argument("output", help="the folder that gets each stage's result")
    arguments = parser.parse_args()
    print(
        run_stages(
            build_session("corpus-pipeline"), arguments.input, arguments.output
        ).path
    )
