"""Customer feature catalogue: published column names, types, ordering and feature settings."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace
from datetime import date
from typing import NamedTuple

from regulars.schema import CATEGORY_COLUMNS, MONEY_COLUMNS, STATUS_CODES

# Fill value for recency and tenure when a customer has no dated order with a given status.
MISSING_DAYS_SENTINEL = 999_999_999

ORDER_FLAGS = ("free_delivery", "promo", "breakfast", "lunch", "dinner", "supper")


@dataclass(frozen=True)
class FeatureSettings:
    """All settings that affect feature values; saved with each model.

    Attributes:
        as_of: Reference date for recency. Later orders are not filtered out.
        month_origin: Month 1 on the trend axis; ``None`` uses the order log's first month.
        wrap_midnight: Whether supper spans midnight. If false, no order is flagged as supper.
        gaps_in_log_order: Whether gaps between orders use log order instead of date order.
    """

    as_of: date
    month_origin: date | None = None
    wrap_midnight: bool = True
    gaps_in_log_order: bool = False

    @classmethod
    def legacy(cls, as_of: date) -> FeatureSettings:
        """Return settings for models trained on log-order gaps and zero supper counts."""
        return cls(as_of, wrap_midnight=False, gaps_in_log_order=True)

    def at(self, as_of: date | None) -> FeatureSettings:
        """Return a copy with the given as-of date; ``None`` keeps the existing date."""
        return replace(self, as_of=as_of or self.as_of)

    def to_json(self) -> dict:
        """Return the settings as a JSON-serializable dict."""
        origin = self.month_origin and self.month_origin.isoformat()
        return {**asdict(self), "as_of": self.as_of.isoformat(), "month_origin": origin}

    @classmethod
    def from_json(cls, values: dict) -> FeatureSettings:
        """Deserialize settings from the output of :meth:`to_json`."""
        as_of = date.fromisoformat(values["as_of"])
        origin = values["month_origin"] and date.fromisoformat(values["month_origin"])
        return cls(**{**values, "as_of": as_of, "month_origin": origin})


class Feature(NamedTuple):
    """A per-customer, per-status statistic and its column name pattern in the wide table."""

    statistic: str
    pattern: str
    type: str

    def name(self, status: str) -> str:
        """Return the column name for the status ``'success'`` or ``'failed'``."""
        return self.pattern.format(s=status)


# Published column names in output order. Saved models and exports depend on these exact names,
# including the inconsistent ones.
PROFILE_FEATURES = (
    Feature("order_count", "number_of_{s}_order", "bigint"),
    Feature("first_order", "first_{s}_order", "date"),
    Feature("last_order", "last_{s}_order", "date"),
    *(
        Feature(
            f"{statistic}_{time_field}",
            f"{statistic}_{{s}}_order_{time_field}",
            "double",
        )
        for time_field in ("timestamp", "hour")
        for statistic in ("avg", "stddev", "median")
    ),
    Feature("avg_gap", "avg_days_between_{s}_order", "double"),
    *(
        Feature(f"{flag}_orders", f"total_{flag}_{{s}}_order", "bigint")
        for flag in ORDER_FLAGS
    ),
    *(
        Feature(
            f"{statistic}_{money_col}", f"{statistic}_{money_col}_{{s}}_order", "double"
        )
        for money_col in MONEY_COLUMNS
        for statistic in ("avg", "total")
    ),
    *(
        Feature(
            f"{statistic}_{category_col}",
            f"{prefix}_{category_col}_{{s}}_order",
            "bigint",
        )
        for category_col in CATEGORY_COLUMNS
        for statistic, prefix in (
            ("distinct", "number_distinct"),
            ("favourite", "most_favourite"),
        )
    ),
    Feature("slope_order", "slope_{s}_order", "double"),
    *(
        Feature(f"slope_{money_col}", f"slope_{money_col}_{{s}}_order", "double")
        for money_col in MONEY_COLUMNS
    ),
    *(
        Feature(f"intercept_{measure}", f"intercept_{measure}_{{s}}_order", "double")
        for measure in ("order", *MONEY_COLUMNS)
    ),
)
RECENCY = Feature("recency", "days_since_last_{s}_order", "int")
TENURE = Feature("tenure", "days_days_between_first_last_{s}_order", "int")

FEATURE_COLUMNS = {
    feature.name(status): feature.type
    for status in STATUS_CODES
    for feature in (*PROFILE_FEATURES, RECENCY, TENURE)
}
MODEL_INPUTS = tuple(
    name for name, data_type in FEATURE_COLUMNS.items() if data_type != "date"
)
