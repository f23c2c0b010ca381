"""Schemas and readers for the input tables."""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

_CARD_SCHEMA = "card_id string, first_active_month string, feature_1 int, feature_2 int, feature_3 int"
PURCHASE_SCHEMA = (
    "card_id string, purchase_date string, purchase_amount double, installments int, "
    "month_lag int, authorized_flag string, category_1 string, category_2 double, "
    "category_3 string, merchant_id string, merchant_category_id bigint, subsector_id bigint"
)

SCHEMAS = {
    "train_cards": f"{_CARD_SCHEMA}, target double",
    "test_cards": _CARD_SCHEMA,
    "hist_transactions": PURCHASE_SCHEMA,
    "new_transactions": PURCHASE_SCHEMA,
    "run_predictions": "card_id string, run string, split string, fold int, prediction double",
    "outlier_scores": "card_id string, split string, fold int, probability double",
    "fold_predictions": "card_id string, fold int, prediction double",
    "fold_importances": "feature string, run string, fold int, importance double",
    "null_importances": (
        "feature string, run int, importance_gain double, importance_split bigint, "
        "trn_score double"
    ),
    "loss_curves": "run string, fold int, iteration int, train_loss double, valid_loss double",
    "trial_params": "run string, params string",
    "drop_lists": "metric string, threshold int, features string",
}

CARD_TABLES = ("train_cards", "test_cards")
LOG_TABLES = {"hist": "hist_transactions", "new": "new_transactions"}
SOURCE_TABLES = (*CARD_TABLES, *LOG_TABLES.values())

# Stored types that Spark widens to the declared type on read.
_NARROWER_TYPES = {
    "int": ("tinyint", "smallint"),
    "bigint": ("tinyint", "smallint", "int"),
    "double": ("float",),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a directory, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both raw purchase logs, with a leading ``log_name`` column identifying the source."""
    logs = [
        read_table(spark, data_dir, table).select(lit(log_name).alias("log_name"), "*")
        for log_name, table in LOG_TABLES.items()
    ]
    return reduce(DataFrame.unionByName, logs)


def read_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the training and test cards; test cards have a null ``target``."""
    train_df, test_df = (read_table(spark, data_dir, name) for name in CARD_TABLES)
    return train_df.unionByName(test_df, allowMissingColumns=True)


def validate_table_schema(
    spark: SparkSession, data_dir: str, name: str, optional: Collection[str] = ()
) -> None:
    """Raise ``ValueError`` if a declared column is missing or stored with an incompatible type.

    Reading with an explicit schema would silently fill a missing column with nulls. Columns in
    ``optional`` are not checked.
    """
    actual_types = dict(spark.read.parquet(table_path(data_dir, name)).dtypes)
    expected_types = {
        f.name: f.dataType.simpleString() for f in StructType.fromDDL(SCHEMAS[name])
    }
    errors = [
        f"{column} should be {dtype} but is {actual_types.get(column, 'missing')}"
        for column, dtype in expected_types.items()
        if column not in optional
        and actual_types.get(column) not in (dtype, *_NARROWER_TYPES.get(dtype, ()))
    ]
    if errors:
        raise ValueError(f"{name}: {'; '.join(errors)}")
