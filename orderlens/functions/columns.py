"""Column expressions shared by the jobs.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation; nothing evaluates rows in Python.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.schema import DISCOUNT, LINE_REVENUE, MONEY, REVENUE

# \z, as $ also matches before a line break at the end.
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_INTEGER_TEXT = r"^[+-]?[0-9]+\z"
_DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_revenue(
    quantity: str | Column = "quantity",
    unit_price: str | Column = "unit_price",
    discount: str | Column = "discount",
) -> Column:
    """quantity x unit_price x (1 - discount), exact.

    int x decimal(10,2) x decimal(5,2) gives decimal(27,4): no rounding and
    no overflow for any stored value. Null when any factor is null.
    """
    one = F.lit(Decimal(1))
    revenue = _col(quantity).cast("decimal(10,0)") * _col(unit_price) * (one - _col(discount))
    return revenue.cast(LINE_REVENUE)


def revenue_sum(c: str | Column = "revenue") -> Column:
    """Exact sum of line revenue; nulls add nothing."""
    return F.sum(_col(c)).cast(REVENUE)


def units_sum(c: str | Column = "quantity") -> Column:
    return F.sum(_col(c)).cast("bigint")


def strip_currency(c: str | Column) -> Column:
    """Removes at most one leading '$'."""
    text = _col(c)
    return F.when(text.startswith("$"), F.substr(text, F.lit(2))).otherwise(text)


def is_date_text(c: str | Column) -> Column:
    """True when the text is exactly dddd-dd-dd and names a real calendar date."""
    return date_from_text(c).isNotNull()


def date_from_text(c: str | Column) -> Column:
    """The date a valid dddd-dd-dd text names, else null."""
    text = _col(c)
    # The shape test makes the cast strict: it alone decides whether dddd-dd-dd is a real date.
    return F.when(text.rlike(_DATE_TEXT), text.try_cast("date"))


def int_from_text(c: str | Column) -> Column:
    """Optional sign and digits within the 32-bit range, else null. No trimming."""
    text = _col(c)
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("int"))


def money_from_text(c: str | Column, dtype=MONEY) -> Column:
    """Optional sign, digits and optional fraction, rounded half away from zero.

    Null when the text has another shape or the rounded value does not fit.
    """
    text = _col(c)
    return F.when(text.rlike(_DECIMAL_TEXT), text.try_cast(dtype))


def discount_from_text(c: str | Column) -> Column:
    return money_from_text(c, DISCOUNT)


def month_start(c: str | Column = "sale_date") -> Column:
    """First day of the date's month; null for a null date."""
    return F.trunc(_col(c), "month")


def utc_date(c: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / F.lit(micros_per_day)).cast("int"))


def null_safe_differs(left: Column, right: Column) -> Column:
    """True when two values differ, treating two nulls as equal."""
    return ~left.eqNullSafe(right)
