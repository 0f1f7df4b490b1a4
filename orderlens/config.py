"""Settings of the bottleneck analysis and the shipping-policy learner.

Two frozen dataclasses carry the nine numbers a user tunes; the module-level
constants are values the analysis must use verbatim (action names, status
labels, missing-value tokens).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

# The three shipping actions, in tie-break order: on equal Q-values the first wins.
ACTIONS = ("Keep Standard Shipping", "Upgrade to First Class", "Flag for Fraud Review")
KEEP, UPGRADE, FLAG = 0, 1, 2

# Order statuses with a measure of their own.
CANCELED = "CANCELED"
SUSPECTED_FRAUD = "SUSPECTED_FRAUD"

# Delivery statuses that drive the learner's reward.
LATE_DELIVERY = "Late delivery"
ON_TIME_DELIVERIES = ("Advance shipping", "Shipping on time")

# Reward terms: delivery term, then the fraud term for flagging or not flagging.
REWARD_LATE = -20
REWARD_ON_TIME = 10
REWARD_FRAUD_FLAGGED = 50
REWARD_FRAUD_MISSED = -50
# Bounds of a single reward, used to bound Q-values.
REWARD_MIN = REWARD_LATE + REWARD_FRAUD_MISSED
REWARD_MAX = REWARD_ON_TIME + REWARD_FRAUD_FLAGGED

# Whole-field texts that CSV exports use for a missing value (the usual
# spreadsheet and dataframe defaults). A text field equal to one of them is null.
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Column headers of the storefront CSV export, by canonical field.
CSV_HEADERS = {
    "line_id": "Order Item Id",
    "order_id": "Order Id",
    "category_name": "Category Name",
    "order_status": "Order Status",
    "delivery_status": "Delivery Status",
    "late_delivery_risk": "Late_delivery_risk",
    "days_scheduled": "Days for shipment (scheduled)",
    "sales": "Sales",
    "order_date": "order date (DateOrders)",
}
# Headers a file must carry to be usable; Order Item Id is optional.
REQUIRED_CSV_HEADERS = (
    "Category Name", "Order Id", "Order Status", "Delivery Status",
    "Late_delivery_risk", "Days for shipment (scheduled)", "Sales", "order date (DateOrders)",
)
# Headers whose values must be numbers (or missing).
NUMERIC_CSV_HEADERS = (
    "Order Item Id", "Order Id", "Late_delivery_risk", "Days for shipment (scheduled)", "Sales",
)


@dataclass(frozen=True)
class Thresholds:
    """Limits above which a category is a bottleneck (strict comparisons)."""

    late_pct: float = 15.0
    cancel_pct: float = 5.0
    fraud_pct: float = 2.0
    revenue_loss: float = 5000.0


@dataclass(frozen=True)
class PolicyParams:
    """Settings of the tabular Q-learner.

    ``sample_size=None`` learns from every line instead of a seeded sample.
    """

    learning_rate: float = 0.1
    discount: float = 0.9
    epsilon_start: float = 1.0
    epsilon_min: float = 0.05
    epsilon_decay: float = 0.999
    sample_size: int | None = 5000
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0.0 < self.learning_rate <= 1.0:
            raise ValueError(f"learning_rate must be in (0, 1], got {self.learning_rate}")
        if not 0.0 <= self.discount <= 1.0:
            raise ValueError(f"discount must be in [0, 1], got {self.discount}")
        for name in ("epsilon_start", "epsilon_min", "epsilon_decay"):
            value = getattr(self, name)
            if not 0.0 <= value <= 1.0:
                raise ValueError(f"{name} must be in [0, 1], got {value}")
        if self.sample_size is not None and self.sample_size < 0:
            raise ValueError(f"sample_size must be non-negative, got {self.sample_size}")

    def epsilon_floor_step(self, margin: int = 16) -> int | None:
        """A step from which epsilon is at its floor for good, or None if it never settles.

        Epsilon is ``max(floor, start * decay**step)`` after step 0, so it
        settles once ``start * decay**step`` drops below the floor; ``margin``
        extra steps keep the bound safe from rounding.
        """
        start, floor, decay = self.epsilon_start, self.epsilon_min, self.epsilon_decay
        if start <= floor:
            return 1
        if floor <= 0.0 or decay >= 1.0 or decay <= 0.0:
            return None
        settle = math.ceil(math.log(floor / start) / math.log(decay)) + margin
        return settle if start * decay ** settle <= floor else None


DEFAULT_THRESHOLDS = Thresholds()
DEFAULT_POLICY = PolicyParams()
# Trailing window of the reward learning curve, in steps.
REWARD_WINDOW = 200
