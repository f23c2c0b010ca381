"""Feature engineering settings: reference dates, thresholds and category codes."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import Any

# Shopping holidays used for the countdown features.
HOLIDAYS = {
    "mothers_day_2017": date(2017, 6, 4),
    "valentine_day_2017": date(2017, 6, 12),
    "fathers_day_2017": date(2017, 8, 13),
    "children_day_2017": date(2017, 10, 12),
    "black_friday_2017": date(2017, 11, 24),
    "christmas_day_2017": date(2017, 12, 25),
    "mothers_day_2018": date(2018, 5, 13),
}

# Levels to one-hot encode for each categorical card column.
CARD_LEVELS = {
    "feature_1": (1, 2, 3, 4, 5),
    "feature_2": (1, 2, 3),
    "feature_3": (0, 1),
}


@dataclass(frozen=True)
class FeatureSettings:
    """Dataset-specific feature settings. A cached stage is rebuilt when its settings change.

    Attributes:
        as_of: Reference date for age calculations. It is never read from the system clock.
        outlier_below: Targets strictly below this threshold are outliers.
        amount_cap: Upper bound on purchase amounts, used to clip the long tail.
        unknown_installments: Sentinel values for an unknown number of installments.
        default_region: Fill value for a missing ``category_2``.
        default_plan: Fill value for a missing ``category_3``.
        default_merchant: Fill value for a missing ``merchant_id``.
        holidays: Mapping of countdown column name to holiday date.
        holiday_horizon: A countdown is 0 when its holiday is at least this many days away.
        card_levels: Levels to one-hot encode for each categorical card column.
        extras: Optional feature groups to include; see ``features.table.OPTIONAL_FEATURES``.
    """

    as_of: date = date(2019, 1, 20)
    outlier_below: float = -30.0
    amount_cap: float = 0.8
    unknown_installments: Sequence[int] = (-1, 999)
    default_region: float = 1.0
    default_plan: str = "A"
    default_merchant: str = "M_0"
    holidays: Mapping[str, date] = field(default_factory=HOLIDAYS.copy)
    holiday_horizon: int = 100
    card_levels: Mapping[str, Sequence[int]] = field(default_factory=CARD_LEVELS.copy)
    extras: Sequence[str] = ()

    def for_purchases(self) -> dict[str, Any]:
        """Return only the settings that affect profiles, so other changes don't invalidate them."""
        card_fields = ("outlier_below", "card_levels", "extras")
        return {
            name: value
            for name, value in asdict(self).items()
            if name not in card_fields
        }


DEFAULT_SETTINGS = FeatureSettings()
