"""Column expressions for measurements and labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ranges a working sensor can report. Models ignore other values; alerts and reports never do.
PLAUSIBLE_RANGES = {
    "heart_rate": (20, 250),
    "spo2": (50, 100),
    "systolic_bp": (40, 260),
    "diastolic_bp": (20, 180),
    "temperature": (30, 44),
}


def finite_or_null(column: str) -> Column:
    """Cast a column to double, replacing NaN and infinite values with null."""
    value = F.col(column).cast("double")
    return F.when(F.abs(value) < float("inf"), value)


def plausible_or_null(vital: str) -> Column:
    """Cast a vital sign to double, replacing values outside its plausible range with null."""
    value = F.col(vital).cast("double")
    return F.when(value.between(*PLAUSIBLE_RANGES[vital]), value)


def normalize_label(column: str) -> Column:
    """Trim and lowercase a label, returning null if the result is empty."""
    return F.nullif(F.lower(F.trim(column)), F.lit(""))


def is_fall() -> Column:
    """Return whether a reading reports a fall."""
    return normalize_label("fall_detection") == "yes"


def percent(numerator: Column, denominator: Column) -> Column:
    """Return a percentage rounded to one decimal place, or null if the denominator is zero."""
    return F.round(F.try_divide(numerator * 100, denominator), 1)


def explode_named_rows(
    key_column: str, named_rows: Mapping[object, Mapping[str, Column]]
) -> Column:
    """Explode each input row into one row per entry, with the entry's name in ``key_column``."""
    return F.inline(
        F.array(
            *(
                F.struct(
                    F.lit(name).alias(key_column),
                    *(expr.alias(field) for field, expr in fields.items()),
                )
                for name, fields in named_rows.items()
            )
        )
    )
