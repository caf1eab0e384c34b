"""Business labels: daypart, simplified payment method, weekend label, menu class."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dayparts: hours below each cut get its label; later or unknown hours close.
DAYPART_CUTS: Sequence[tuple[int, str]] = (
    (10, "apertura"),
    (13, "manana"),
    (16, "almuerzo"),
    (19, "tarde"),
)
LATE_DAYPART = "cierre"

# Payment rules, tried in order: the first text found in the till's label wins.
# Matching is exact (case and accents count), so "Efectivo + Débito" is Debito.
PAYMENT_RULES: Sequence[tuple[str, str]] = (
    ("Débito", "Debito"),
    ("Efectivo", "Efectivo"),
    ("Crédito", "Credito"),
    ("Transferencia", "Transferencia"),
    ("Edenred", "Edenred"),
    ("Sodexo", "Sodexo"),
)
OTHER_PAYMENT = "Otro"

WEEKEND_LABEL = "Fin de semana"
WEEKDAY_LABEL = "Semana"

# Menu-engineering classes (popularity against price).
STAR = "Estrella"
PLOWHORSE = "Caballo de Trabajo"
PUZZLE = "Interrogante"
DOG = "Perro"
MENU_CLASSES = (STAR, PLOWHORSE, PUZZLE, DOG)


def daypart(hour: Column, cuts: Sequence[tuple[int, str]] = DAYPART_CUTS, late: str = LATE_DAYPART) -> Column:
    expr = None
    for limit, label in cuts:
        expr = F.when(hour < limit, label) if expr is None else expr.when(hour < limit, label)
    return F.lit(late) if expr is None else expr.otherwise(late)


def payment_class(method: Column, rules: Sequence[tuple[str, str]] = PAYMENT_RULES, other: str = OTHER_PAYMENT) -> Column:
    expr = None
    for needle, label in rules:
        cond = method.contains(needle)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.lit(other) if expr is None else expr.otherwise(other)


def weekend_label(flag: Column) -> Column:
    return F.when(flag, WEEKEND_LABEL).otherwise(WEEKDAY_LABEL)


def menu_class(popular: Column, high_priced: Column) -> Column:
    return (
        F.when(popular & high_priced, STAR)
        .when(popular, PLOWHORSE)
        .when(high_priced, PUZZLE)
        .otherwise(DOG)
    )
