"""One-hot and target encoding for categorical columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct, try_divide, zeroifnull

from cardsignal.functions.literals import literal_sql
from cardsignal.functions.names import quoted
from cardsignal.operators.aggregate import group_statistics
from cardsignal.operators.lookup import Lookup

MAX_INDICATORS = 10_000

Levels = Mapping[str, Sequence]


def find_levels(
    df: DataFrame, columns: Sequence[str], at_most: int = MAX_INDICATORS
) -> Levels:
    """Return each column's sorted distinct non-null values. Raise if over ``at_most`` in total."""
    quoted_names = [quoted(column) for column in columns]
    distinct_df = (
        df.groupingSets([[name] for name in quoted_names], *quoted_names)
        .count()
        .select(*quoted_names)
    )
    level_rows = distinct_df.dropna(how="all").take(at_most + 1)
    if len(level_rows) > at_most:
        raise ValueError(
            f"{', '.join(columns)} have over {at_most} levels; encode them by target"
        )
    return {
        column: sorted(row[column] for row in level_rows if row[column] is not None)
        for column in columns
    }


def one_hot(
    df: DataFrame, levels: Levels, null_level: bool = True
) -> tuple[DataFrame, list[str]]:
    """Replace each column in ``levels`` with 0/1 indicator columns named ``<column>_<value>``.

    With ``null_level``, ``<column>_nan`` flags missing values. Also returns the new column names.
    """
    indicators = {}
    used_names = set(df.columns)
    for column, values in levels.items():
        for value in [*values, None] if null_level else values:
            name = f"{column}_{'nan' if value is None else value}"
            if name in used_names:
                raise ValueError(f"the indicator name {name} is already in use")
            used_names.add(name)
            indicators[name] = expr(f"int({quoted(column)} <=> {literal_sql(value)})")
    return df.withColumns(indicators).drop(*levels), list(indicators)


def target_means(
    df: DataFrame, categories: Sequence[str], labels: Mapping[str, str]
) -> Lookup:
    """Compute each label's mean per category level. ``labels`` maps a suffix to a label column."""
    mean_spec = {suffix: ("mean", label) for suffix, label in labels.items()}
    return group_statistics(df, categories, mean_spec)


def target_encode(
    df: DataFrame, categories: Sequence[str], labels: Mapping[str, str]
) -> DataFrame:
    """Add ``<category>_<suffix>``: the mean label of the labelled rows with the same level.

    ``labels`` maps a suffix to a label column. A row's own label is included in its mean.
    """
    return target_means(df, categories, labels).attach_groupings(df, categories)


def target_encode_out_of_fold(
    df: DataFrame,
    categories: Sequence[str],
    labels: Mapping[str, str],
    fold: str = "fold",
) -> DataFrame:
    """Like ``target_encode``, but each row's mean excludes all rows in its own fold.

    Unlabelled rows should have a null fold; their means then cover all labelled rows.
    """
    # Wrap the fold in a struct so that null folds match in the join.
    df = df.withColumn("_fold", struct(fold))
    grouping_sets = [[category, "_fold"] for category in categories]
    fold_stats_df = df.groupingSets(grouping_sets, *categories, "_fold").agg(
        *(
            struct(F.sum(label).alias("sum"), count(label).alias("count")).alias(suffix)
            for suffix, label in labels.items()
        )
    )

    # Sum the other folds instead of subtracting the current one, which could leak through rounding.
    fold_window = Window.partitionBy(*categories).orderBy("_fold")
    preceding_folds = fold_window.rowsBetween(Window.unboundedPreceding, -1)
    following_folds = fold_window.rowsBetween(1, Window.unboundedFollowing)

    def sum_other_folds(field: str):
        return zeroifnull(F.sum(field).over(preceding_folds)) + zeroifnull(
            F.sum(field).over(following_folds)
        )

    means = {
        s: try_divide(sum_other_folds(f"{s}.sum"), sum_other_folds(f"{s}.count"))
        for s in labels
    }
    lookup = Lookup.of(fold_stats_df.withColumns(means))
    return lookup.attach_groupings(df, categories, within=["_fold"]).drop("_fold")
