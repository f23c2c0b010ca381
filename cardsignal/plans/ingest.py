"""Jobs that ingest, validate, downcast and slice the four source tables.

They never overwrite an existing table, so a mistyped path cannot destroy an input.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cardsignal.features.quality import build_quality_report
from cardsignal.features.settings import DEFAULT_SETTINGS, FeatureSettings
from cardsignal.operators.predictions import union_tagged
from cardsignal.operators.scaling import apply_downcasts, plan_downcasts
from cardsignal.operators.summaries import first_rows
from cardsignal.session import run_concurrently, create_small_df
from cardsignal.sources import files, tables
from cardsignal.sources.archives import scan_zipped_csv

DEBUG_ROWS = 10_000

_DOWNCAST_SCHEMA = "table_name string, column_name string, min_value double, max_value double, narrow_type string"


def ingest_archives(
    spark: SparkSession,
    archive_dir: str,
    data_dir: str,
    archives: Mapping[str, str] | None = None,
) -> None:
    """Convert each table's export (an archive or a directory of archives) to Parquet.

    Export names default to ``<table>.csv.zip`` and can be overridden per table in ``archives``.
    """
    exports = {name: f"{name}.csv.zip" for name in tables.SOURCE_TABLES} | dict(
        archives or {}
    )

    def ingest_table(name: str) -> None:
        df = scan_zipped_csv(
            spark, f"{archive_dir}/{exports[name]}", tables.SCHEMAS[name]
        )
        df.write.parquet(tables.table_path(data_dir, name))

    run_concurrently(spark, ingest_table, exports)


def validate_logs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    strict: bool = False,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Check both logs, write ``<output_dir>/quality_report.parquet`` and return it.

    If ``strict``, a flag other than Y or N fails the job once the report is written.
    """
    logs = tables.LOG_TABLES
    run_concurrently(
        spark,
        lambda name: tables.validate_table_schema(spark, data_dir, name),
        logs.values(),
    )
    cards = tables.read_cards(spark, data_dir)
    reports_by_log = {
        log_name: build_quality_report(
            tables.read_table(spark, data_dir, name), cards, settings
        )
        for log_name, name in logs.items()
    }
    report = union_tagged(reports_by_log, "log_name")
    path = tables.table_path(output_dir, "quality_report")
    report.write.parquet(path)

    saved_report = spark.read.schema(report.schema).parquet(files.escape_glob(path))
    if (
        strict
        and not saved_report.filter("rule = 'bad_flag' AND matches > 0").isEmpty()
    ):
        raise ValueError(f"some purchases have a flag other than Y or N; see {path}")
    return saved_report


def downcast_tables(
    spark: SparkSession, data_dir: str, output_dir: str, narrow_doubles: bool = True
) -> DataFrame:
    """Copy the tables with downcast numeric types and return each column's range and type."""

    def downcast_table(name: str) -> list[tuple]:
        df = tables.read_table(spark, data_dir, name)
        plan = plan_downcasts(df, narrow_doubles)
        apply_downcasts(df, plan).write.parquet(tables.table_path(output_dir, name))
        return [
            (
                name,
                column,
                *(None if bound is None else float(bound) for bound in bounds),
                dtype,
            )
            for column, bounds, dtype in plan
        ]

    reports = run_concurrently(spark, downcast_table, tables.SOURCE_TABLES)
    return create_small_df(
        spark, [row for report in reports for row in report], _DOWNCAST_SCHEMA
    )


def debug_slice(
    spark: SparkSession, data_dir: str, name: str, num_rows: int = DEBUG_ROWS
) -> DataFrame:
    """Return a deterministic slice of a table: the earliest purchases or the first cards by ID."""
    sort_column = "card_id" if name in tables.CARD_TABLES else "purchase_date"
    return first_rows(tables.read_table(spark, data_dir, name), num_rows, sort_column)


def write_debug_slices(
    spark: SparkSession, data_dir: str, output_dir: str, num_rows: int = DEBUG_ROWS
) -> None:
    """Write a slice of every source table to create a small input dataset for smoke tests."""

    def write_slice(name: str) -> None:
        debug_slice(spark, data_dir, name, num_rows).write.parquet(
            tables.table_path(output_dir, name)
        )

    run_concurrently(spark, write_slice, tables.SOURCE_TABLES)
