"""Scalar column expressions. All are built-in Spark expressions (no Python UDF),
so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelflow import schemas

# A plain decimal number: optional sign, digits with an optional fraction, no
# exponent, no spaces, no decimal comma.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_decimal(c: str | Column) -> Column:
    """Text read as a double when it is a plain decimal number, else NULL."""
    c = col_(c)
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast("double"))


def date_of(ts: str | Column) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(col_(ts))


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Whole minutes elapsed from start to end, truncated toward zero; NULL if either is NULL."""
    return F.timestamp_diff("MINUTE", col_(start), col_(end))


def cart_value(quantity: str | Column = "quantity", price: str | Column = "price") -> Column:
    """Quantity times price without overflow (as a 64-bit integer)."""
    return col_(quantity).cast("long") * col_(price).cast("long")


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """numerator / denominator of integers, rounded half away from zero to ``scale`` decimals, as double.

    The division is done on integers and rounds once, so no intermediate digit
    decides a half. NULL when the denominator is 0. The denominator is not negative.
    """
    top = numerator.cast("decimal(38,0)")
    bottom = F.nullif(denominator.cast("decimal(20,0)"), F.lit(0).cast("decimal(20,0)"))
    units = F.call_function("div", F.abs(top) * (2 * 10 ** scale) + bottom, bottom * 2)
    return F.signum(top) * units / float(10 ** scale)


def rounded_avg(values: Column, scale: int) -> Column:
    """Mean of integer values, rounded half away from zero to ``scale`` decimals, as double."""
    return rounded_ratio(F.sum(values.cast("decimal(38,0)")), F.count(values), scale)


def delivery_type(label: str | Column = "ordercycle_indicator") -> Column:
    """Start and End of a cycle count as next-day delivery; other labels pass through."""
    label = col_(label)
    return F.when(label.isin(schemas.CYCLE_START, schemas.CYCLE_END),
                  F.lit(schemas.NEXT_DAY)).otherwise(label)


def null_safe_max_struct(*cols: str) -> Column:
    """Greatest struct of the given columns: earlier fields decide, NULL ranks lowest.

    ``max(struct(ts, id, ...))`` picks the row with the greatest ``ts``, ties by
    the next field, NULLs last, as a partial (map-side) aggregate instead of a
    sort of every row under a window.
    """
    return F.max(F.struct(*[F.col(c) for c in cols]))
