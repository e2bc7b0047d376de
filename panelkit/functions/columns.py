"""Scalar column expressions used across the panel operators.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number after thousands separators are removed: optional
# sign, digits, optional fraction.  Anything else (``-``, ``N/A``, ``1d``,
# ``nan``, empty text) is not a number.
PLAIN_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"

# Company codes are 4 to 6 ASCII digits, kept as text.
CODE_PATTERN = r"\A[0-9]{4,6}\z"

# A stored month is four ASCII digits, a dash and a month 01 to 12.
MONTH_PATTERN = r"\A[0-9]{4}-(0[1-9]|1[0-2])\z"

# Unicode white space as Python's str.strip() removes it: \s in Java's
# Unicode mode covers spaces, tabs, newlines, U+00A0 and U+3000.
_EDGE_SPACE = r"^\s+|\s+$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utrim(c: str | Column) -> Column:
    """Trim Unicode white space (including U+3000 and no-break space)."""
    return F.regexp_replace(col_of(c), "(?U)" + _EDGE_SPACE, "")


def growth(a: str | Column, b: str | Column) -> Column:
    """Percent change ``(a / b - 1) * 100`` in double; NULL on a NULL or zero base."""
    a, b = col_of(a).cast("double"), col_of(b).cast("double")
    return F.when(b != 0, (F.try_divide(a, b) - F.lit(1.0)) * F.lit(100.0))


def plain_number_text(c: str | Column) -> Column:
    """Cell text with commas removed, or NULL unless it is a plain decimal number."""
    t = F.replace(utrim(c), F.lit(","), F.lit(""))
    return F.when(t.rlike(PLAIN_NUMBER), t)


def to_amount(c: str | Column, dtype: str = "decimal(20,3)") -> Column:
    """Parse a filed amount (thousands separators allowed) into a decimal."""
    return (plain_number_text(c)).try_cast(dtype)


def to_ratio(c: str | Column) -> Column:
    """Parse a filed percentage into a double; NULL when not a plain number."""
    return (plain_number_text(c)).try_cast("double")


def valid_code(c: str | Column) -> Column:
    return col_of(c).rlike(CODE_PATTERN)


def month_text(period: str | Column) -> Column:
    """First-of-month DATE to ``YYYY-MM`` text."""
    return F.date_format(col_of(period), "yyyy-MM")


def year_of(text: str | Column) -> Column:
    return (F.substring(col_of(text), 1, 4)).try_cast("int")


def month_of(text: str | Column) -> Column:
    return (F.substring(col_of(text), 6, 2)).try_cast("int")


def month_index(text: str | Column) -> Column:
    """Months since year 0 for ``YYYY-MM`` text: ``year * 12 + month - 1``."""
    return year_of(text) * 12 + month_of(text) - 1


def year_month_text(year: str | Column, month: str | Column) -> Column:
    """``YYYY-MM`` from a year and a month number; NULL when either is missing."""
    y, m = col_of(year), col_of(month)
    return F.when(y.isNotNull() & m.isNotNull(), F.format_string("%04d-%02d", y, m))


def is_otc(market: str | Column) -> Column:
    """Markets whose name starts with ``otc`` win when a code is on two pages."""
    return col_of(market).startswith("otc")


def utc_month(ts: str | Column) -> Column:
    """``YYYY-MM`` of a timestamp in UTC, whatever the session time zone is."""
    days = F.floor(F.unix_micros(col_of(ts)) / F.lit(86_400_000_000)).cast("int")
    return F.date_format(F.date_from_unix_date(days), "yyyy-MM")
