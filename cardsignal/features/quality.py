"""Data quality checks for raw purchases that are invalid, unmatched or in need of cleaning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, zeroifnull

from cardsignal.features.purchases import FLAG_CODES, INSTALLMENT_PLAN_CODES
from cardsignal.features.settings import DEFAULT_SETTINGS, FeatureSettings
from cardsignal.functions.arithmetic import row_sum
from cardsignal.functions.cleaning import map_codes, nullify_sentinels
from cardsignal.functions.dates import parse_timestamp


def build_quality_report(
    raw_df: DataFrame, cards: DataFrame, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per ``rule`` with its count of ``matches`` and the ``total`` row count."""
    rules = _row_quality_rules(settings)
    rule_counts = raw_df.agg(
        count("*").alias("total"),
        *(count_if(rule).alias(name) for name, rule in rules.items()),
    )
    # Pre-aggregate by card so that a hot key does not skew the join.
    card_counts = raw_df.filter("card_id IS NOT NULL").groupBy("card_id").count()
    unmatched_count = card_counts.join(cards, "card_id", "left_anti").select(
        zeroifnull(F.sum("count"))
    )
    return (
        rule_counts.withColumn("unknown_card", unmatched_count.scalar())
        .unpivot("total", ["unknown_card", *rules], "rule", "matches")
        .select("rule", "matches", "total")
    )


def _row_quality_rules(settings: FeatureSettings) -> dict[str, Column]:
    def is_missing(column: str) -> Column:
        return expr(f"nanvl({column}, NULL) IS NULL")

    flags = [
        map_codes(column, FLAG_CODES) for column in ("authorized_flag", "category_1")
    ]
    installments = nullify_sentinels("installments", settings.unknown_installments)
    return {
        "null_card": isnull("card_id"),
        "bad_time": isnull(parse_timestamp("purchase_date")),
        "bad_flag": isnull(row_sum(flags)),
        "null_amount": is_missing("purchase_amount"),
        "amount_over_cap": expr("nanvl(purchase_amount, NULL)") > settings.amount_cap,
        "unknown_installments": isnull(installments),
        "null_category_2": is_missing("category_2"),
        "null_category_3": isnull("category_3"),
        "bad_category_3": ~col("category_3").isin(list(INSTALLMENT_PLAN_CODES)),
        "null_merchant": isnull("merchant_id"),
    }
