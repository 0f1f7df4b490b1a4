"""Column expressions shared by the operators.

Each function returns a ``Column`` built from built-in Spark functions, so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.config import (
    ACTIONS,
    LATE_DELIVERY,
    MISSING_TOKENS,
    ON_TIME_DELIVERIES,
    REWARD_FRAUD_FLAGGED,
    REWARD_FRAUD_MISSED,
    REWARD_LATE,
    REWARD_ON_TIME,
    SUSPECTED_FRAUD,
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_token(c: str | Column) -> Column:
    """Text equal to a missing-value token becomes null; anything else is kept as is."""
    c = _col(c)
    return F.when(c.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def null_if_nan(c: str | Column) -> Column:
    """NaN becomes null, so that it never passes a comparison or enters a mean."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c.cast("double"))


def _slash_fields(c: Column, day_first: bool, with_time: bool) -> list[Column]:
    # M/d/yyyy[ H:mm] or d/M/yyyy[ H:mm] -> year, month, day, hour, minute, second
    date = F.substring_index(c, " ", 1)
    first = F.substring_index(date, "/", 1)
    second = F.substring_index(F.substring_index(date, "/", 2), "/", -1)
    month, day = (second, first) if day_first else (first, second)
    fields = [F.substring_index(date, "/", -1), month, day]
    if not with_time:
        return fields + [F.lit("0")] * 3
    time = F.substring_index(c, " ", -1)
    return fields + [F.substring_index(time, ":", 1), F.substring_index(time, ":", -1), F.lit("0")]


def _iso_fields(c: Column, with_time: bool) -> list[Column]:
    # yyyy-MM-dd[ HH:mm:ss] -> year, month, day, hour, minute, second
    date = F.substring_index(c, " ", 1)
    fields = [F.substring_index(date, "-", 1), F.substring_index(F.substring_index(date, "-", 2), "-", -1),
              F.substring_index(date, "-", -1)]
    if not with_time:
        return fields + [F.lit("0")] * 3
    time = F.substring_index(c, " ", -1)
    return fields + [F.substring_index(time, ":", 1),
                     F.substring_index(F.substring_index(time, ":", 2), ":", -1),
                     F.substring_index(time, ":", -1)]


# Order-date layouts that can be read: a whole-text pattern (month, day and
# hour take one or two digits, minutes and seconds two) and how to cut the
# year, month, day, hour, minute and second out of a matching text.
DATE_LAYOUTS = {
    "M/d/yyyy H:mm": (r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}\z",
                      lambda c: _slash_fields(c, day_first=False, with_time=True)),
    "yyyy-MM-dd HH:mm:ss": (r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{2}:[0-5]\d\z",
                            lambda c: _iso_fields(c, with_time=True)),
    "yyyy-MM-dd": (r"^\d{4}-\d{1,2}-\d{1,2}\z", lambda c: _iso_fields(c, with_time=False)),
    "d/M/yyyy H:mm": (r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}\z",
                      lambda c: _slash_fields(c, day_first=True, with_time=True)),
    "M/d/yyyy": (r"^\d{1,2}/\d{1,2}/\d{4}\z", lambda c: _slash_fields(c, day_first=False, with_time=False)),
    "d/M/yyyy": (r"^\d{1,2}/\d{1,2}/\d{4}\z", lambda c: _slash_fields(c, day_first=True, with_time=False)),
}

# Layouts of the storefront export, tried in this order.
DEFAULT_DATE_LAYOUTS = ("M/d/yyyy H:mm", "yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd")


def parse_order_date(c: str | Column, layouts: tuple[str, ...] = DEFAULT_DATE_LAYOUTS) -> Column:
    """Read order-date text as a wall-clock ``timestamp_ntz``.

    The first of ``layouts`` (names from ``DATE_LAYOUTS``) whose pattern
    matches the whole text is used; its fields are cut out with plain
    substring scans and assembled by ``try_make_timestamp_ntz``. Text that
    matches no layout, or names an impossible date or time (February 30,
    hour 25), gives null instead of an error.
    """
    unknown = [name for name in layouts if name not in DATE_LAYOUTS]
    if unknown or not layouts:
        raise ValueError(f"unsupported date layouts {unknown}; choose from {sorted(DATE_LAYOUTS)}")
    c = _col(c)
    result = None
    for name in layouts:
        pattern, fields_of = DATE_LAYOUTS[name]
        value = F.call_function("try_make_timestamp_ntz", *[f.cast("int") for f in fields_of(c)])
        result = F.when(c.rlike(pattern), value) if result is None else result.when(c.rlike(pattern), value)
    return result


def order_month(ts: str | Column) -> Column:
    """Calendar month of a timestamp as ``yyyy-MM`` text."""
    return F.date_format(_col(ts), "yyyy-MM")


def month_key(ts: str | Column) -> Column:
    """Calendar month as the integer yyyymm: a cheap grouping key."""
    ts = _col(ts)
    return F.year(ts) * F.lit(100) + F.month(ts)


def month_label(key: str | Column) -> Column:
    """``yyyy-MM`` text of a yyyymm key; applied after aggregation, once per month."""
    key = _col(key)
    return F.format_string("%04d-%02d", F.floor(key / F.lit(100)).cast("int"), (key % F.lit(100)).cast("int"))


def line_revenue_loss(late_risk: str | Column = "late_risk", sales: str | Column = "sales") -> Column:
    """Sales at late-delivery risk on one line, whatever its status."""
    return _col(late_risk) * _col(sales)


def is_status(status: str, c: str | Column = "order_status") -> Column:
    """True when the status equals ``status`` exactly; null statuses give false."""
    return F.coalesce(_col(c) == F.lit(status), F.lit(False))


def delivery_reward(c: str | Column = "delivery_status") -> Column:
    """Delivery part of the reward: late costs, on time or early earns, anything else is 0."""
    c = _col(c)
    return (
        F.when(c == F.lit(LATE_DELIVERY), F.lit(REWARD_LATE))
        .when(c.isin(*ON_TIME_DELIVERIES), F.lit(REWARD_ON_TIME))
        .otherwise(F.lit(0))
        .cast("bigint")
    )


def reward_keep(delivery: str | Column = "delivery_status", status: str | Column = "order_status") -> Column:
    """Reward of keeping (or upgrading) shipping: a fraud line that is not flagged costs."""
    return (delivery_reward(delivery)
            + F.when(is_status(SUSPECTED_FRAUD, status), F.lit(REWARD_FRAUD_MISSED)).otherwise(F.lit(0))
            ).cast("bigint")


def reward_flag(delivery: str | Column = "delivery_status", status: str | Column = "order_status") -> Column:
    """Reward of flagging for fraud review: a flagged fraud line earns."""
    return (delivery_reward(delivery)
            + F.when(is_status(SUSPECTED_FRAUD, status), F.lit(REWARD_FRAUD_FLAGGED)).otherwise(F.lit(0))
            ).cast("bigint")


def action_name(index: str | Column) -> Column:
    """Action label for a 0-based action index."""
    return F.element_at(F.array(*[F.lit(a) for a in ACTIONS]), _col(index).cast("int") + 1)


def best_action(q_keep: str | Column = "q_keep", q_upgrade: str | Column = "q_upgrade",
                q_flag: str | Column = "q_flag") -> Column:
    """Action with the largest Q-value; the first in action order wins a tie."""
    q = F.array(_col(q_keep), _col(q_upgrade), _col(q_flag))
    return F.element_at(F.array(*[F.lit(a) for a in ACTIONS]),
                        F.array_position(q, F.array_max(q)).cast("int"))


def _seeded_hash(seed: int | Column, purpose: str, *keys: str | Column) -> Column:
    seed = seed if isinstance(seed, Column) else F.lit(int(seed))
    return F.xxhash64(seed.cast("bigint"), F.lit(purpose), *[_col(k) for k in keys])


def unit_draw(seed: int | Column, purpose: str, *keys: str | Column) -> Column:
    """A reproducible uniform number in [0, 1) from a seed, a purpose and row keys.

    It depends only on the values, never on partitioning or row order.
    """
    return F.shiftrightunsigned(_seeded_hash(seed, purpose, *keys), 11).cast("double") * F.lit(2.0 ** -53)


def order_key(seed: int | Column, purpose: str, *keys: str | Column) -> Column:
    """A reproducible non-negative 63-bit sort key; sorting by it gives a seeded random order."""
    return F.shiftrightunsigned(_seeded_hash(seed, purpose, *keys), 1)


def epsilon_at(step: str | Column, start: float | Column, floor: float | Column,
               decay: float | Column) -> Column:
    """Exploration rate at a step: ``start`` at step 0, then geometric decay to ``floor``."""
    step = _col(step)
    start, floor, decay = (c if isinstance(c, Column) else F.lit(float(c)) for c in (start, floor, decay))
    return F.when(step == 0, start).otherwise(
        F.greatest(floor, start * F.pow(decay, step.cast("double"))))


def format_percent(c: str | Column) -> Column:
    """Rate as text with two decimals and a percent sign, e.g. ``12.34%``; null stays null."""
    return F.concat(F.regexp_replace(F.format_number(_col(c), 2), ",", ""), F.lit("%"))


def format_plain(c: str | Column) -> Column:
    """Number as text with two decimals and no grouping, e.g. ``2.50``."""
    return F.regexp_replace(F.format_number(_col(c), 2), ",", "")


def format_money(c: str | Column) -> Column:
    """Dollar amount with grouping, e.g. ``$1,234.50`` or ``$-1,234.50``."""
    return F.concat(F.lit("$"), F.format_number(_col(c), 2))

