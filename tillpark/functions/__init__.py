"""Column expressions: money, dates, labels, text and exact rounding."""

from tillpark.functions.calendar import (
    is_weekend,
    iso_week,
    month_name,
    sale_date,
    sale_hour,
    weekday_name,
)
from tillpark.functions.labels import daypart, menu_class, payment_class, weekend_label
from tillpark.functions.money import MONEY, MONEY_SUM, money_or_zero, parse_money
from tillpark.functions.text import null_missing_tokens, strip_outer_space

__all__ = [
    "MONEY",
    "MONEY_SUM",
    "daypart",
    "is_weekend",
    "iso_week",
    "menu_class",
    "money_or_zero",
    "month_name",
    "null_missing_tokens",
    "parse_money",
    "payment_class",
    "sale_date",
    "sale_hour",
    "strip_outer_space",
    "weekday_name",
    "weekend_label",
]
