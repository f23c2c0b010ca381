"""Small versions of every input table, filled with edge-case values.

All IDs, names and malformed strings here are synthetic test data.
"""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cardsignal.sources.tables import SCHEMAS

ARROW_TYPES = {
    "string": "string",
    "int": "int32",
    "bigint": "int64",
    "double": "float64",
}

EDGE_CASE_STRINGS = [
    *(
        "007",
        "7",
        "1e3",
        "null",
        "NaN",
        "card_id",
        "#note",
        " padded ",
        "Case",
        "case",
        "",
    ),
    *("a,b", 'say "hi"', "back\\slash\\", "two\nlines", "three\r\nmore\rlines"),
    *("caf\u00e9", "cafe\u0301", "\U0001f4b3"),
]
TRAIN_IDS = [*EDGE_CASE_STRINGS[::2], *(f"T{i}" for i in range(60))]
TEST_IDS = [*EDGE_CASE_STRINGS[1::2], *(f"S{i}" for i in range(15))]
UNKNOWN_CARD_IDS = ["U1", "U2"]
RUNS = [
    *(
        "trees_v1.0",
        "stratified",
        "depthwise",
        "dense_net",
        "search/0002",
        "search/0004",
    ),
    *("Search/0009", "old/proof of [concept]", "_a+b %20 c=1", "0001"),
]

RAW_TIMESTAMPS = [
    *(
        None,
        "",
        "unknown",
        "2017-02-30 11:20:00",
        "2017-11-31 25:61:00",
        "2017-1-5 1:02:03",
    ),
    *(
        "2017-01-01",
        "2017-01-01T10:00:00",
        " 2017-01-01 10:00:00",
        "2017-01-01 10:00:00\n",
    ),
    *(
        "2017-01-01 10:00:00.5",
        "2017-01-01 00:00:00",
        "2017-10-15 00:30:00",
        "2018-02-17 23:30:00",
    ),
    *(
        "2017-12-24 12:00:00",
        "2017-12-24 00:00:00",
        "2017-09-16 00:00:00",
        "2017-09-17 00:00:00",
    ),
    *(
        "2019-01-20 00:00:00",
        "2019-01-21 00:00:00",
        "2019-01-19 23:59:59",
        "1969-12-31 23:59:59",
    ),
]
RAW_MONTHS = [
    None,
    "2017-13",
    "2017-1",
    "2017-01-01",
    "2019-02",
    "2017-01",
    "2016-10",
    "2017-12",
]
RAW_PARAMS = [
    *(
        '{"rate": 0.01, "depth": 7}',
        '{"a": 1, "a": "two", "A": 3e2}',
        "{}",
        None,
        '{"cut": 1',
    ),
    *(
        '{"note": "say \\"hi\\"\\n\\u00e9", "number as text": "12", "none": null}',
        "[1, 2]",
    ),
    *(
        '{"flag": true, "list": [1], "nested": {"x": 1}, "a.b": -0.5}',
        '{"a": 1} tail',
        "{'a': 1}",
    ),
]
RAW_DROP_LISTS = [
    *("[]", " [ ] ", "['a','a' , ' b ']", "['a, b', '[c]', '']"),
    *("['a',]", "a", '["a"]', "['a'"),
]


def write_table(data_dir: Path, name: str, rows: list[tuple]) -> None:
    """Write ``rows`` to Parquet as the input table ``name``."""
    columns = [column.split() for column in SCHEMAS[name].split(", ")]
    schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in columns])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet")


def write_edge_case_tables(data_dir: Path) -> None:
    rng = random.Random(7)
    for name, rows in {
        **_generate_source_tables(rng),
        **_generate_run_tables(rng),
        **_generate_report_tables(rng),
    }.items():
        rng.shuffle(rows)
        write_table(data_dir, name, rows)


def write_learnable_tables(data_dir: Path) -> None:
    """Write the edge-case tables plus 300 cards whose target depends on their transactions.

    The target increases with the historical transaction count. Outliers have no new transactions.
    """
    write_edge_case_tables(data_dir)
    rng = random.Random(7)
    tables = _generate_source_tables(rng)

    def make_transaction(card_id: str, month: str) -> tuple:
        timestamp = f"{month}-{rng.randint(10, 28)} 12:00:00"
        amount = rng.uniform(-0.7, 0.5)
        return (
            card_id,
            timestamp,
            amount,
            1,
            0,
            "Y",
            "N",
            1.0,
            "A",
            f"M_{rng.randrange(9)}",
            5,
            3,
        )

    for i in range(300):
        card_id, n_transactions, is_outlier = f"L{i}", rng.randint(1, 12), i % 5 == 0
        target = -33.2 if is_outlier else 2 * n_transactions - 13 + rng.gauss(0, 0.5)
        tables["train_cards"].append(
            (card_id, "2017-01", 1, 2, rng.randrange(2), target)
        )
        tables["hist_transactions"] += [
            make_transaction(card_id, "2017-11") for _ in range(n_transactions)
        ]
        tables["new_transactions"] += (
            [] if is_outlier else [make_transaction(card_id, "2018-03")]
        )
    # One feature always exceeds its null importances, one sometimes does and one never does.
    actual_splits = {"new_card_id_count": 9, "hist_card_id_count": 2, "quarter": 0}
    tables["null_importances"] = [
        (feature, run, 0.0, run or splits, 1.0)
        for feature, splits in actual_splits.items()
        for run in range(3)
    ]
    for name, rows in tables.items():
        write_table(data_dir, name, rows)


def _generate_source_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def make_card(card_id: str, *extra_codes: int) -> tuple:
        feature_codes = ([None, 1, 2, *extra_codes], [None, 1, 2, 3], [None, 0, 1])
        return card_id, rng.choice(RAW_MONTHS), *map(rng.choice, feature_codes)

    def make_transactions(n_rows: int, month_lags: list[int]) -> list[tuple]:
        card_ids = [None, *TRAIN_IDS[:-5], *TEST_IDS[:-3], *UNKNOWN_CARD_IDS]
        column_values = (
            [*card_ids, *["T1"] * (len(card_ids) // 2)],
            RAW_TIMESTAMPS,
            [None, 0.0, 0.8, 0.81, 5000.0, -0.7310585, -0.1234567, -41.5],
            [None, -1, 0, 0, 1, 12, 999],
            [None, *month_lags],
            ["Y", "Y", "N", "y"],
            ["Y", "N", "N", "N "],
            [None, 1.0, 2.0, 2.5],
            [None, "A", "B", "C", "D", "a", "B "],
            [None, "M_0", "x" * 2000, *EDGE_CASE_STRINGS],
            [None, -1, 5, 2**40],
            [None, -1, 0, 64, 127],
        )
        rows = [tuple(map(rng.choice, column_values)) for _ in range(n_rows)]
        return rows + rows[:40] + rows[:20]

    targets = [-33.2, -30.0, -30.01, 0.0, 1.5, -2.25, 0.125, 4.0]
    return {
        "train_cards": [
            (*make_card(card_id, -1), rng.choice(targets)) for card_id in TRAIN_IDS
        ],
        "test_cards": [make_card(card_id, 5, 9) for card_id in TEST_IDS],
        "hist_transactions": make_transactions(700, [-13, -1, 0]),
        "new_transactions": make_transactions(200, [0, 1, 2]),
    }


def _generate_run_tables(rng: random.Random) -> dict[str, list[tuple]]:
    cards = [(card_id, "oof") for card_id in [*TRAIN_IDS, "U1"]]
    cards += [(card_id, "submission") for card_id in [*TEST_IDS, "U2"]]

    def sample_fold(split: str) -> int | None:
        return rng.choice([None, 1, 2, 3]) if split == "oof" else None

    def sample_prediction() -> float | None:
        return (
            None if rng.random() < 0.03 else rng.choice([0.0, -1.5, rng.gauss(-5, 9)])
        )

    run_predictions = [
        (card_id, run, split, sample_fold(split), sample_prediction())
        for run in RUNS
        for card_id, split in [*cards, ("T2", "submission")]
        if rng.random() > 0.02
    ]
    run_predictions += [
        (card_id, "search/stopped", "oof", 1, 0.5) for card_id in TRAIN_IDS
    ]
    run_predictions += [("U1", "unscored", "oof", 1, 0.5)]
    wrong_split_cards = [("T3", "submission"), ("S3", "oof")]
    scored_cards = [
        card for card in cards if card[0] not in ("T3", "S3", "T4")
    ] + wrong_split_cards
    return {
        "run_predictions": run_predictions,
        "outlier_scores": [
            (
                card_id,
                split,
                sample_fold(split),
                rng.choice([0.0, 1.0, 0.5, rng.random()]),
            )
            for card_id, split in scored_cards
        ],
        "fold_predictions": [
            (card_id, fold, None if card_id == "S1" else sample_prediction())
            for card_id in TEST_IDS
            for fold in (1, 2, 5)
            if rng.random() > 0.1
        ],
        "trial_params": list(zip(RUNS, RAW_PARAMS, strict=True)),
    }


def _generate_report_tables(rng: random.Random) -> dict[str, list[tuple]]:
    features = ["quarter", "elapsed_time", "hist_clv", *EDGE_CASE_STRINGS]
    feature_runs = [
        (feature, run)
        for feature in features
        for run in range(11)
        if rng.random() > 0.15
    ]
    losses = [None, 1.0, 1.0, 1.5, 2.0, 3.0, 0.5]
    return {
        "fold_importances": [
            (feature, run, fold, rng.choice([0.0, 0.1, 0.2, 0.3]))
            for feature in [*features, *(f"extra_{i}" for i in range(30))]
            for run in RUNS[-4:]
            for fold in (1, 2, 3)
            if rng.random() > 0.1
        ],
        "null_importances": [
            (feature, run, rng.choice([0.0, 1.5, 2.5, 9.0]), rng.randrange(4), 1.0)
            for feature, run in [
                *feature_runs,
                ("only_actual", 0),
                ("only_shuffled", 3),
            ]
        ],
        "loss_curves": [
            (run, fold, iteration, rng.choice(losses), rng.choice(losses))
            for run in RUNS
            for fold in (1, 2)
            for iteration in rng.sample(range(1, 400), rng.choice([1, 5, 60]))
        ],
        "drop_lists": [
            ("split", 99, "['quarter', 'Elapsed_Time', 'retired', 'quarter']"),
            *(("gain", 10 * i, text) for i, text in enumerate(RAW_DROP_LISTS)),
        ],
    }
