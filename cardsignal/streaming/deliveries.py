"""Card profiles updated incrementally from named batches of purchases (deliveries).

Earlier purchases are never reread. Each card's state holds the central moments of its amounts,
which can be merged exactly (Pebay, 2008). Its distinct merchants are stored as separate rows, not
as a set in the profile, so high-volume cards cost no more to update than others. The store is
bucketed by card, and a delivery reads only the affected buckets.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from cardsignal.features.purchases import clean_purchases
from cardsignal.features.settings import DEFAULT_SETTINGS, FeatureSettings
from cardsignal.sources.keyed_table import KeyedTable
from cardsignal.sources.scratch import temporary_table

DEFAULT_BUCKETS = 32

# A row with a merchant_id records a card-merchant pair. The row with a null merchant_id holds the
# card's aggregate state.
_KEY_COLUMNS = ["card_id", "merchant_id"]
_IS_STATE_ROW = "merchant_id IS NULL"

# Per-card partial aggregates for one delivery. n is the count of non-null amounts; m2 and m3 are
# the sums of their squared and cubed deviations from the mean.
_DELIVERY_STATE_EXPRS = {
    "deliveries": "1",
    "purchases": "count(*)",
    "n": "count(purchase_amount)",
    "total": "zeroifnull(sum(purchase_amount))",
    "m2": "zeroifnull(var_pop(purchase_amount)) * count(purchase_amount)",
    "m3": (
        "zeroifnull(skewness(purchase_amount) * pow(var_pop(purchase_amount), 1.5))"
        " * count(purchase_amount)"
    ),
    "lowest": "min(purchase_amount)",
    "highest": "max(purchase_amount)",
    "first_purchase": "min(purchase_date)",
    "last_purchase": "max(purchase_date)",
}

# Merge the stored state (a) with a delivery's state (b). shift is b's mean minus a's mean, and
# share is b's fraction of the combined count.
_MERGED_STATE_EXPRS = {
    **{
        name: f"zeroifnull(a.{name}) + b.{name}"
        for name in ("deliveries", "purchases", "merchants", "n", "total")
    },
    "m2": "b.m2 + zeroifnull(a.m2 + pow(shift, 2) * a.n * share)",
    "m3": (
        "b.m3 + zeroifnull(a.m3 + pow(shift, 3) * a.n * share * (1 - 2 * share)"
        " + 3 * shift * ((1 - share) * b.m2 - share * a.m2))"
    ),
    **{name: f"least(a.{name}, b.{name})" for name in ("lowest", "first_purchase")},
    **{name: f"greatest(a.{name}, b.{name})" for name in ("highest", "last_purchase")},
}
_MERGE_TERMS = {
    "shift": "zeroifnull(try_divide(b.total, b.n) - try_divide(a.total, a.n))",
    "share": "zeroifnull(try_divide(b.n, a.n + b.n))",
}

logger = logging.getLogger(__name__)


class ProfileStore:
    """Card profiles stored under ``root``. Each delivery is applied atomically.

    ``buckets`` applies only to a new store; use about one per gigabyte of expected data.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        settings: FeatureSettings = DEFAULT_SETTINGS,
        buckets: int = DEFAULT_BUCKETS,
    ):
        self._settings = settings
        self.table = KeyedTable(spark, root, _KEY_COLUMNS, buckets=buckets)

    def applied_deliveries(self) -> list[str]:
        """Return the names of the deliveries merged so far, oldest first."""
        return self.table.note() or []

    def apply(self, delivery: str, raw_df: DataFrame) -> bool:
        """Merge raw purchases into the profiles. Return False if ``delivery`` is already applied."""
        applied = self.applied_deliveries()
        if delivery in applied:
            logger.info("delivery %s has already been applied", delivery)
            return False
        purchases = clean_purchases(raw_df, self._settings).filter(
            "card_id IS NOT NULL"
        )
        existing_df = self.table.read(among=purchases) if applied else None

        card_merchants = purchases.select(_KEY_COLUMNS).distinct()
        if applied:
            card_merchants = card_merchants.join(
                existing_df.select(_KEY_COLUMNS), _KEY_COLUMNS, "left_anti"
            )
        with temporary_table(card_merchants) as new_card_merchants:
            merchant_counts = new_card_merchants.groupBy("card_id").agg(
                count("*").alias("merchants")
            )
            states = purchases.groupBy("card_id").agg(
                *map(expr, _alias_expressions(_DELIVERY_STATE_EXPRS))
            )
            states = states.join(merchant_counts, "card_id", "left").fillna(
                {"merchants": 0}
            )
            if applied:
                joined_df = states.alias("b").join(
                    existing_df.filter(_IS_STATE_ROW).alias("a"), "card_id", "left"
                )
                terms = {name: expr(term) for name, term in _MERGE_TERMS.items()}
                states = joined_df.withColumns(terms).selectExpr(
                    "card_id", *_alias_expressions(_MERGED_STATE_EXPRS)
                )
            changes = states.unionByName(new_card_merchants, allowMissingColumns=True)
            self.table.upsert(changes, note=[*applied, delivery])
        return True

    def profiles(self) -> DataFrame:
        """Return one row per card, equivalent to aggregating all applied deliveries at once."""
        return (
            self.table.read()
            .filter(_IS_STATE_ROW)
            .selectExpr(
                "card_id",
                "deliveries",
                "purchases",
                "merchants",
                "total AS amount_sum",
                "try_divide(total, n) AS amount_mean",
                "if(n < 2, NULL, m2 / (n - 1)) AS amount_var",
                "CASE WHEN n < 3 THEN NULL WHEN lowest = highest THEN 0D"
                " ELSE try_divide(n * sqrt(n - 1) / (n - 2) * m3, pow(m2, 1.5)) END AS amount_skew",
                "first_purchase",
                "last_purchase",
            )
        )


def _alias_expressions(expressions: dict[str, str]) -> list[str]:
    return [f"{expression} AS {name}" for name, expression in expressions.items()]
