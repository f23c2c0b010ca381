"""Read and write CSV with headers in a single dialect (RFC 4180), so data round-trips unchanged.

A first pass finds each file's header and detects files with an unclosed quote at the end of a line.
In those files, a running quote count groups lines into multiline records; in all others, each line
is one record. In both cases large files are split across tasks and every record is validated.
"""

import csv
from collections import defaultdict
from collections.abc import Mapping, Sequence
from contextlib import closing
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    bool_or,
    coalesce,
    col,
    expr,
    first,
    from_csv,
    lit,
    regexp_replace,
    struct,
    to_csv,
    when,
)
from pyspark.sql.types import StringType, StructType

from cardsignal.functions.names import alias_columns
from cardsignal.operators.lookup import Lookup
from cardsignal.operators.ranking import running_total
from cardsignal.sources import files
from cardsignal.sources.scratch import checkpoint

MAX_RECORD_BYTES = 64 << 20

_VALUE_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_DIALECT_OPTIONS = {"header": "true", **_VALUE_OPTIONS}
# An empty field is null and "" is an empty string. Spark needs a null sentinel to distinguish them.
_NULL_SENTINEL_OPTIONS = {"nullValue": "\uffff"}
# Disable column pruning: Spark only checks a record's field count if it parses every field.
_FIELD_COUNT_OPTIONS = {
    "columnNameOfCorruptRecord": "misfit",
    "columnPruning": "false",
    **_NULL_SENTINEL_OPTIONS,
}

# A field is quoted if it starts with a quote. A record matches if all its quoted fields are closed.
_FIELD_PATTERN = '(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+'
_CLOSED_QUOTES_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


class _CsvLayout(NamedTuple):
    header: tuple[str, ...]
    has_open_quotes: bool = False


def scan_csv(
    spark: SparkSession,
    paths: Sequence[str],
    schema: str,
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the ``schema`` columns from files or directories by header name, then apply ``rename``.

    Files may differ in column order and may have extra columns. A missing column raises
    immediately, while a malformed record fails the job only when it is read.
    """
    df = fail_on_malformed(scan_records(spark, paths, schema, require_columns=True))
    return df.drop("_file").withColumnsRenamed(dict(rename or {}))


def scan_records(
    spark: SparkSession,
    paths: Sequence[str],
    schema: str,
    require_columns: bool = False,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Return one row per record, valid or not, with the ``schema`` columns and source ``_file``.

    Malformed records also have an error reason in ``_problem`` and their text in ``_record``. A
    record is malformed if its field count differs from the header's, a value cannot be cast to its
    type, or a quote is not closed within ``max_record_bytes`` (in which case only its first line is
    kept). If a file is missing a declared column, all its records are malformed, or an error is
    raised when ``require_columns`` is set. Blank lines are skipped.
    """
    declared_schema = StructType.fromDDL(schema)
    dfs = []
    files_by_layout = _group_files_by_layout(spark, paths) or {
        _CsvLayout(tuple(declared_schema.names)): paths
    }
    for layout, layout_paths in files_by_layout.items():
        missing_columns = [
            name for name in declared_schema.names if name not in layout.header
        ]
        if missing_columns and require_columns:
            raise ValueError(f"{layout_paths[0]} lacks {', '.join(missing_columns)}")
        read_paths = [
            files.escape_glob(path)
            for path in (layout_paths if len(files_by_layout) > 1 else paths)
        ]
        if layout.has_open_quotes:
            fields_df = _parse_record_fields(
                _read_multiline_records(spark, read_paths, max_record_bytes),
                len(layout.header),
            )
        else:
            fields_df = _read_single_line_fields(spark, read_paths, len(layout.header))
        dfs.append(_validate_records(fields_df, layout.header, declared_schema))
    return reduce(DataFrame.union, dfs)


def fail_on_malformed(records_df: DataFrame) -> DataFrame:
    """Make ``scan_records`` output fail on a malformed record, reporting its text and file."""
    error_message = expr(
        "printf('%s has a record with %s: %s', _file, _problem, left(_record, 200))"
    )
    is_valid = assert_true(col("_problem").isNull(), error_message).isNull()
    return records_df.filter(is_valid).drop("_problem", "_record")


def write_csv(df: DataFrame, path: str) -> None:
    """Write or overwrite a CSV directory that ``scan_csv`` can read back, for any field values."""
    csv_writer(df).save(path, mode="overwrite")


def csv_reader(spark: SparkSession, schema: StructType | str) -> DataFrameReader:
    """Return a strict CSV reader for files whose headers match ``schema`` exactly."""
    strict_options = {"enforceSchema": False, "mode": "FAILFAST"}
    return spark.read.schema(schema).options(
        **_DIALECT_OPTIONS, **_NULL_SENTINEL_OPTIONS, **strict_options
    )


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a CSV writer for the dialect that ``scan_csv`` reads."""
    return df.write.format("csv").options(**_DIALECT_OPTIONS)


def to_csv_record(*fields: Column | str) -> Column:
    """Serialize ``fields`` as a single CSV record in this module's dialect."""
    return to_csv(struct(*fields), _VALUE_OPTIONS)


def _group_files_by_layout(
    spark: SparkSession, paths: Sequence[str]
) -> dict[_CsvLayout, list[str]]:
    """Group non-blank files by layout. The driver reads one header per distinct first line."""
    lines_df = spark.read.text([files.escape_glob(path) for path in paths]).filter(
        "trim(value) <> ''"
    )
    first_line_hash = first(
        expr("if(_metadata.file_block_start = 0, xxhash64(value), NULL)"), True
    )
    file_stats_df = lines_df.groupBy("_metadata.file_path").agg(
        first_line_hash, bool_or(_has_unclosed_quote("value"))
    )
    header_cache = {}
    files_by_layout = defaultdict(list)
    for uri, line_hash, has_open_quotes in sorted(file_stats_df.collect()):
        if line_hash not in header_cache:
            header_cache[line_hash] = _read_header(spark, unquote(uri))
        files_by_layout[_CsvLayout(header_cache[line_hash], has_open_quotes)].append(
            unquote(uri)
        )
    return files_by_layout


def _read_header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Return the column names in a file's first record, or ``("",)`` if it cannot be parsed."""
    with closing(files.iter_lines(spark, path)) as lines:
        try:
            return tuple(next(csv.reader(line for line in lines if line.strip(" \n"))))
        except csv.Error:
            return ("",)


def _has_unclosed_quote(col_name: str) -> Column:
    return col(col_name).contains('"') & ~col(col_name).rlike(_CLOSED_QUOTES_PATTERN)


def _build_field_schema(width: int) -> str:
    """Build a positional string schema. ``misfit`` captures records with the wrong field count."""
    return ", ".join([*(f"field_{i} string" for i in range(width)), "misfit string"])


def _read_single_line_fields(
    spark: SparkSession, paths: list[str], width: int
) -> DataFrame:
    fields_df = (
        spark.read.schema(_build_field_schema(width))
        .options(**_DIALECT_OPTIONS, **_FIELD_COUNT_OPTIONS)
        .csv(paths)
    )
    return fields_df.selectExpr(
        "*", "_metadata.file_path AS _file", "string(NULL) AS unclosed"
    )


def _parse_record_fields(records_df: DataFrame, width: int) -> DataFrame:
    parsed = from_csv(
        "text", _build_field_schema(width), _VALUE_OPTIONS | _FIELD_COUNT_OPTIONS
    ).alias("fields")
    unclosed = when(_has_unclosed_quote("text"), col("text")).alias("unclosed")
    # Null out the header's fields, since Spark may validate records before filtering out the header.
    field_cols = (
        expr(f"if(is_first, NULL, fields.field_{i}) AS field_{i}") for i in range(width)
    )
    fields_df = records_df.select("*", parsed).select(
        *field_cols, "fields.misfit", unclosed, "*"
    )
    # Keep a malformed header so that it is reported: it has later records merged into it.
    return fields_df.filter(
        "is_first IS NULL OR coalesce(misfit, unclosed) IS NOT NULL"
    )


def _read_multiline_records(
    spark: SparkSession, paths: list[str], max_bytes: int
) -> DataFrame:
    """Return each record's ``text`` and ``_file``, with ``is_first`` marking a file's first record.

    A line with an odd number of quotes opens a multiline record, and the next such line closes it.
    """
    lines_df = spark.read.text(paths, lineSep="\n").selectExpr(
        "value AS text",
        "_metadata.file_path AS _file",
        "struct(_metadata.file_block_start, monotonically_increasing_id()) AS place",
        """regexp_count(value, '"') % 2 AS turns""",
    )
    quote_counts_df = running_total(lines_df, col("turns"), [col("place")], ["_file"])
    record_id_expr = "if(turns = 1 OR running_total % 2 = 1, (running_total + 1) div 2, NULL) AS number"
    lines_df = checkpoint(quote_counts_df.selectExpr(*lines_df.columns, record_id_expr))

    lines_by_record = lines_df.filter("number IS NOT NULL").groupBy("_file", "number")
    is_unterminated = expr(
        f"sum(turns) = 1 OR sum(octet_length(text) + 1) > {max_bytes}"
    )
    unterminated_df = lines_by_record.agg(
        when(is_unterminated, F.min("place")).alias("only")
    ).dropna()
    multiline_df = (
        Lookup.of(unterminated_df)
        .attach_to(lines_df.filter("number IS NOT NULL"), ["_file", "number"])
        .filter("place = coalesce(only, place)")
        .groupBy("_file", "number")
        .agg(expr("sort_array(collect_list(struct(place, text))) AS lines"))
        .selectExpr(
            "array_join(lines.text, char(10)) AS text",
            "_file",
            "lines[0].place AS place",
        )
    )
    is_non_blank = col("text").rlike(r"[^ \r]")
    records_df = (
        lines_df.filter("number IS NULL")
        .filter(is_non_blank)
        .select(multiline_df.columns)
        .union(multiline_df)
    )
    first_lines_df = (
        lines_df.filter(is_non_blank)
        .groupBy("_file")
        .agg(F.min("place").alias("place"))
    )
    return (
        Lookup.of(first_lines_df.withColumn("is_first", lit(True)))
        .attach_to(records_df, ["_file", "place"])
        .withColumn("text", regexp_replace("text", r"\r\z", ""))
    )


def _validate_records(
    fields_df: DataFrame, header: Sequence[str], declared: StructType
) -> DataFrame:
    """Cast and validate records sharing one ``header``, producing the ``scan_records`` columns."""
    raw_cols = [col(f"field_{i}") for i in range(len(header))]
    typed_cols = {}
    error_reason = when(col("unclosed").isNotNull(), "a quote that never closes")
    error_reason = error_reason.when(
        col("misfit").isNotNull(), f"other than {len(header)} fields"
    )
    for field in declared:
        if field.name not in header:
            typed_cols[field.name] = lit(None).cast(field.dataType)
            error_reason = error_reason.when(lit(True), f"no {field.name}")
        elif field.dataType == StringType():
            typed_cols[field.name] = raw_cols[header.index(field.name)]
        else:
            raw_col = raw_cols[header.index(field.name)]
            typed_cols[field.name] = raw_col.try_cast(field.dataType)
            cast_failed = (raw_col != "") & typed_cols[field.name].isNull()
            error_reason = error_reason.when(cast_failed, f"an unreadable {field.name}")
    corrupt_record = when(
        error_reason.isNotNull(),
        coalesce("unclosed", "misfit", to_csv_record(*raw_cols)),
    )
    metadata_cols = {
        "_file": col("_file"),
        "_problem": error_reason,
        "_record": corrupt_record,
    }
    return fields_df.select(alias_columns(typed_cols | metadata_cols))
