"""Small test tables for the corpus operators. All text is synthetic."""

import os
import random
from collections.abc import Iterable

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cardsignal.session import create_small_df

Rows = list[tuple[int | None, str | None]]

# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMNS = (
    "version",
    "start",
    "end",
    "route",
    "block",
    "size",
    "digest",
    "score",
    "spans",
    "kind",
    "row",
    "place",
    "length",
    "offset",
    "ids",
    "toxic",
    "in_target",
    "component_id",
    "n_hit",
    "clear",
    "docs",
    "cuts",
    "hit",
    "a.b",
    "c `d`",
)

SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ne",
    "tu",
    "ré",
    "sa",
    "vo",
    "zü",
    "pe",
    "di",
    "fa",
    "gu",
    "ño",
)


def generate_text(seed: int | str, n_words: int) -> str:
    """Generate random words of one to four syllables. Different seeds share no long passage."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def edge_case_rows() -> Rows:
    """Return null, empty, blank and very long texts, a duplicate row, and duplicate and null IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n\t "),
        (9004, generate_text("long", 30_000)),
        (9005, generate_text("twice", 60)),
        (9005, generate_text("twice", 60)),
        (9006, generate_text("one", 40)),
        (9006, generate_text("other", 40)),
        (None, generate_text("nameless", 40)),
        (-(2**63), "\x00 😀 İstanbul"),
        (2**63 - 1, "x"),
    ]


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a repartitioned DataFrame with ``doc_id``, ``text`` and ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(
        create_small_df(spark, rows, "doc_id bigint, text string"), partitions
    )


def with_conflicting_columns(
    df: DataFrame, partitions: int = 3, names=CONFLICTING_COLUMNS
) -> DataFrame:
    values = [
        lit(None if i % 2 else name).cast("string") for i, name in enumerate(names)
    ]
    extra_columns = [
        value.alias(name) for value, name in zip(values, names, strict=True)
    ]
    return df.select("*", *extra_columns).repartition(partitions)


def normalize_rows(rows: Rows) -> list[tuple[int, str]]:
    """Drop rows with a null ID and replace null text with an empty string, as the operators do."""
    return [(doc_id, text or "") for doc_id, text in rows if doc_id is not None]


def to_sorted_tuples(rows: Iterable) -> list[tuple]:
    """Convert rows to tuples and sort them in a null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def tokenizer_path(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(f"set TOKENIZER_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
