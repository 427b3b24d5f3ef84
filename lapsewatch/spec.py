"""Feature set configuration and the column order derived from it."""

import json
from dataclasses import asdict, dataclass, field
from datetime import date

from lapsewatch.schemas import SESSION_COUNTERS

# `churn_label` codes, and the `gender` value for each gender flag.
RETAINED_CODE = 1
CHURNED_CODE = 2
GENDER_FLAGS = {"male": "M", "female": "F"}

COUNTER_STATISTICS = ("min", "mean", "max", "p_not0")

# The `FeatureSpec` attributes that each type of stored table depends on.
ORDER_SETTINGS = ("divisions", "payment_sources")
SESSION_SETTINGS = ("counters",)
ACTIVITY_SETTINGS = (*ORDER_SETTINGS, "return_sources", *SESSION_SETTINGS)
PURCHASE_SETTINGS = (*ORDER_SETTINGS, "return_sources", "as_of", "tiers", "corrected")


@dataclass(frozen=True)
class FeatureSpec:
    """Feature set configuration. The defaults produce the standard 69 features.

    Attributes:
        as_of: reference date for age and tenure, measured at the start of the day (00:00).
        tiers: membership tiers to one-hot encode.
        divisions: product divisions whose receipt lines are counted.
        payment_sources: payment sources whose receipt lines are counted.
        return_sources: return sources whose return lines are counted.
        counters: session columns to aggregate.
        corrected: use the return features that count returns and orders, instead of the
            legacy ones that sum return IDs and spend. See `operators.returns`.
    """

    as_of: date = field(default_factory=date.today)
    tiers: tuple[int, ...] = (1, 2, 3, 4, 5, 6)
    divisions: tuple[int, ...] = (4, 5, 6, 7)
    payment_sources: tuple[int, ...] = (1, 2, 3, 4)
    return_sources: tuple[int, ...] = (10,)
    counters: tuple[str, ...] = SESSION_COUNTERS
    corrected: bool = False

    def __post_init__(self) -> None:
        names = self.features
        invalid_names = sorted(
            {n for n in names if names.count(n) > 1 or not n.isidentifier()}
        )
        if invalid_names:
            raise ValueError(
                f"these settings give repeated or invalid feature names: {invalid_names}"
            )

    def to_json(self) -> str:
        return json.dumps(asdict(self), default=date.isoformat)

    @classmethod
    def from_json(cls, text: str) -> "FeatureSpec":
        kwargs = {
            k: tuple(v) if isinstance(v, list) else v
            for k, v in json.loads(text).items()
        }
        return cls(**kwargs | {"as_of": date.fromisoformat(kwargs["as_of"])})

    @property
    def line_codes(self) -> list[tuple[str, int]]:
        """The (column, code) pairs that are counted over receipt lines."""
        return [
            *(("division_id", code) for code in self.divisions),
            *(("source_id", code) for code in self.payment_sources),
        ]

    @property
    def profile_features(self) -> list[str]:
        return [
            *(f"premier_{tier}" for tier in self.tiers),
            "age",
            *GENDER_FLAGS,
            "tenure_days",
        ]

    @property
    def order_features(self) -> list[str]:
        return [
            "sum_orders",
            "min_order",
            "mean_order",
            "max_order",
            "count_orders",
            "sum_item_qty",
            "min_item_qty",
            "mean_item_qty",
            "max_item_qty",
            *(f"{column}_{code}" for column, code in self.line_codes),
        ]

    @property
    def return_features(self) -> list[str]:
        prefix = "corrected_" if self.corrected else ""
        return [
            *(f"source_id_{code}" for code in self.return_sources),
            f"{prefix}sum_returns",
            f"{prefix}ratio_items_returns",
            "receipts_with_returns",
            f"{prefix}ratio_orders_returns",
        ]

    @property
    def purchase_features(self) -> list[str]:
        return [*self.profile_features, *self.order_features, *self.return_features]

    @property
    def session_features(self) -> list[str]:
        return [
            "session_count",
            *(
                f"{stat}_{counter}"
                for counter in self.counters
                for stat in COUNTER_STATISTICS
            ),
        ]

    @property
    def features(self) -> list[str]:
        """All feature names, in feature vector order."""
        return [*self.purchase_features, *self.session_features]
