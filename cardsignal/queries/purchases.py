"""Purchase-level queries and summaries of the raw transaction logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardsignal.features import purchases
from cardsignal.features.settings import DEFAULT_SETTINGS
from cardsignal.functions.arithmetic import divide_or_infinity
from cardsignal.operators.predictions import union_tagged
from cardsignal.operators.summaries import approx_quantiles
from cardsignal.plans import ingest
from cardsignal.sources.scratch import new_scratch_path
from cardsignal.sources.tables import (
    LOG_TABLES,
    SCHEMAS,
    SOURCE_TABLES,
    read_logs,
    read_table,
)

PER_MILLE_LEVELS = (10, 250, 500, 750, 950, 990, 999)

RAW_LOGS_SQL = """
    SELECT 'hist' AS log_name, * FROM hist_transactions
    UNION ALL SELECT 'new', * FROM new_transactions
"""

PURCHASE_TIME_SQL = r"""
    CASE WHEN regexp_full_match(purchase_date, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
         THEN try_strptime(purchase_date, '%Y-%m-%d %H:%M:%S') END
"""


def _load_cleaned_logs(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return clean_transactions(spark, data_dir).select("log_name", "card_id", *columns)


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean both logs: fill nulls, cap amounts, encode categories and parse timestamps."""
    return purchases.clean_purchases(read_logs(spark, data_dir))


CLEAN_TRANSACTIONS_SQL = f"""
    SELECT log_name, card_id, {PURCHASE_TIME_SQL} AS purchase_date,
           CASE WHEN purchase_amount > 0.8 THEN 0.8 ELSE purchase_amount END AS purchase_amount,
           nullif(nullif(installments, -1), 999) AS installments,
           month_lag,
           CASE authorized_flag WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END AS authorized_flag,
           CASE category_1 WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END AS category_1,
           coalesce(category_2, 1) AS category_2,
           list_position(['A', 'B', 'C'], coalesce(category_3, 'A')) - 1 AS category_3,
           coalesce(merchant_id, 'M_0') AS merchant_id, merchant_category_id, subsector_id
    FROM ({RAW_LOGS_SQL})
"""


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase with its month, day, hour, ISO week, weekday and weekend flag."""
    return purchases.add_calendar_parts(
        _load_cleaned_logs(spark, data_dir, "purchase_date")
    )


CALENDAR_COLUMNS_SQL = """
    month(purchase_date)::INT AS month, day(purchase_date)::INT AS day,
    hour(purchase_date)::INT AS hour, week(purchase_date)::INT AS weekofyear,
    (isodow(purchase_date) - 1)::INT AS weekday,
    coalesce(isodow(purchase_date) > 5, false)::INT AS weekend
"""

CALENDAR_PARTS_SQL = f"""
    SELECT log_name, card_id, purchase_date, {CALENDAR_COLUMNS_SQL} FROM ({CLEAN_TRANSACTIONS_SQL})
"""


def holiday_countdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase with the days until each shopping holiday, or 0 if outside 1-99."""
    return purchases.add_holiday_countdowns(
        _load_cleaned_logs(spark, data_dir, "purchase_date")
    )


HOLIDAY_COLUMNS_SQL = ", ".join(
    f"""CASE WHEN floor(epoch(TIMESTAMP '{day}' - purchase_date) / 86400) BETWEEN 1 AND 99
             THEN floor(epoch(TIMESTAMP '{day}' - purchase_date) / 86400)::INT
             ELSE 0 END AS {name}"""
    for name, day in DEFAULT_SETTINGS.holidays.items()
)

HOLIDAY_COUNTDOWN_SQL = f"""
    SELECT log_name, card_id, purchase_date, {HOLIDAY_COLUMNS_SQL} FROM ({CLEAN_TRANSACTIONS_SQL})
"""


def amount_time_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase with its price per installment, age and age-weighted amounts."""
    columns = ("purchase_date", "purchase_amount", "installments", "month_lag")
    return purchases.add_amount_features(_load_cleaned_logs(spark, data_dir, *columns))


AMOUNT_COLUMNS_SQL = """
    purchase_amount / nullif(installments, 0) AS price,
    floor(epoch(TIMESTAMP '2019-01-20' - purchase_date) / (30 * 86400))::BIGINT + month_lag
        AS month_diff,
    purchase_amount * month_diff AS duration,
    purchase_amount / nullif(month_diff, 0) AS amount_month_ratio
"""

AMOUNT_TIME_TERMS_SQL = f"""
    SELECT log_name, card_id, purchase_date, purchase_amount, installments, month_lag,
           {AMOUNT_COLUMNS_SQL}
    FROM ({CLEAN_TRANSACTIONS_SQL})
"""


def unit_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each purchase's price per installment, with signed infinity for zero installments."""
    df = _load_cleaned_logs(spark, data_dir, "purchase_amount", "installments")
    return df.withColumn(
        "price", divide_or_infinity(df.purchase_amount, df.installments)
    )


UNIT_PRICE_SQL = f"""
    SELECT log_name, card_id, purchase_amount, installments,
           CASE WHEN installments <> 0 THEN purchase_amount / installments
                WHEN installments = 0 THEN nullif(purchase_amount, 0) * 'inf'::DOUBLE END AS price
    FROM ({CLEAN_TRANSACTIONS_SQL})
"""


def group_stat_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase with per-log amount statistics by region and by payment plan."""
    df = _load_cleaned_logs(
        spark, data_dir, "category_2", "category_3", "purchase_amount"
    )
    return purchases.add_category_amount_stats(df, within=["log_name"])


CATEGORY_COLUMNS_SQL = ", ".join(
    f"""CASE WHEN {category} IS NOT NULL THEN coalesce(
            {agg}(purchase_amount) OVER (PARTITION BY log_name, {category}), {default}
        ) END AS {category}_purchase_{agg}"""
    for category in ("category_2", "category_3")
    for agg, default in (
        ("mean", "NULL"),
        ("min", "NULL"),
        ("max", "NULL"),
        ("sum", "0"),
    )
)

GROUP_STAT_COLUMNS_SQL = f"""
    SELECT log_name, card_id, category_2, category_3, purchase_amount, {CATEGORY_COLUMNS_SQL}
    FROM ({CLEAN_TRANSACTIONS_SQL})
"""


def limit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest 10,000 raw rows of each log as a deterministic debug sample."""
    samples = {
        log: ingest.debug_slice(spark, data_dir, name)
        for log, name in LOG_TABLES.items()
    }
    return union_tagged(samples, "log_name")


LIMIT_ROWS_SQL = f"""
    SELECT * FROM ({RAW_LOGS_SQL})
    QUALIFY row_number() OVER (
        PARTITION BY log_name
        ORDER BY purchase_date, card_id, purchase_amount, installments, month_lag, authorized_flag,
                 category_1, category_2, category_3, merchant_id, merchant_category_id, subsector_id
    ) <= 10000
"""


def validate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that are invalid, unmatched or need cleaning, per log and rule."""
    return ingest.validate_logs(spark, data_dir, new_scratch_path(spark, "validation"))


VALIDATE_TRANSACTIONS_SQL = f"""
    WITH known AS (SELECT card_id FROM train_cards UNION SELECT card_id FROM test_cards),
    counts AS (
        SELECT log_name, count(*) AS total,
            count(*) FILTER (card_id IS NULL) AS null_card,
            count(card_id) FILTER (card_id NOT IN (FROM known)) AS unknown_card,
            count(*) - count({PURCHASE_TIME_SQL}) AS bad_time,
            count(*) FILTER (authorized_flag NOT IN ('Y', 'N') OR category_1 NOT IN ('Y', 'N'))
                AS bad_flag,
            count(*) - count(purchase_amount) AS null_amount,
            count(*) FILTER (purchase_amount > 0.8) AS amount_over_cap,
            count(*) FILTER (coalesce(installments, -1) IN (-1, 999)) AS unknown_installments,
            count(*) - count(category_2) AS null_category_2,
            count(*) - count(category_3) AS null_category_3,
            count(*) FILTER (category_3 NOT IN ('A', 'B', 'C')) AS bad_category_3,
            count(*) - count(merchant_id) AS null_merchant
        FROM ({RAW_LOGS_SQL}) GROUP BY log_name
    )
    SELECT log_name, rule, matches, total
    FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (log_name, total)) INTO NAME rule VALUE matches)
"""


def downcast_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the four source tables with downcast numeric columns and report the chosen types."""
    return ingest.downcast_tables(spark, data_dir, new_scratch_path(spark, "narrowed"))


_COLUMN_RANGES_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{dtype}' AS kind,
               min({column})::DOUBLE AS min_value, max({column})::DOUBLE AS max_value
        FROM {table}"""
    for table in SOURCE_TABLES
    for column, dtype in map(str.split, SCHEMAS[table].split(", "))
    if dtype != "string"
)

NARROW_TYPES_SQL = f"""
    SELECT table_name, column_name, min_value, max_value, CASE
        WHEN min_value IS NULL THEN kind
        WHEN kind = 'double' THEN if(greatest(-min_value, max_value) < 3.4028234e38, 'float', kind)
        WHEN min_value > -128 AND max_value < 127 THEN 'tinyint'
        WHEN min_value > -32768 AND max_value < 32767 THEN 'smallint'
        WHEN min_value > -2147483648 AND max_value < 2147483647 THEN 'int'
        ELSE 'bigint'
    END AS narrow_type
    FROM ({_COLUMN_RANGES_SQL})
"""


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each log's raw amount quantiles (0.02% rank error) to show where the cap falls."""
    amount = col("purchase_amount")
    count_filters = {
        "amounts": amount.isNotNull(),
        "over_cap": amount > DEFAULT_SETTINGS.amount_cap,
    }
    quantiles_by_log = {}
    for log, name in LOG_TABLES.items():
        raw_df = read_table(spark, data_dir, name)
        quantiles_by_log[log] = approx_quantiles(
            raw_df, "purchase_amount", PER_MILLE_LEVELS, count_filters
        )
    return union_tagged(quantiles_by_log, "log_name").withColumnRenamed(
        "quantile", "amount"
    )
