"""Column expressions for repairing and validating the dump's text fields.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and push no work to Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MAX = 2147483647

# The six fields of one clickstream dump line, in file order.
DUMP_FIELDS = ["prev_id", "curr_id", "n", "prev_title", "curr_title", "type"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Remove U+0020 spaces, and only those, from both ends."""
    return F.trim(_col(c))


def digits_only(c) -> Column:
    """Delete every character that is not an ASCII digit (``-3`` -> ``3``)."""
    return F.regexp_replace(_col(c), "[^0-9]", "")


def is_int_id(digits) -> Column:
    """True when a digit string is non-empty and at most 2147483647.

    Leading zeros are allowed and kept by callers, so ``007`` passes.
    """
    d = _col(digits)
    return (F.length(d) > 0) & d.try_cast("int").isNotNull()


def parse_count(c, bits: int = 32) -> Column:
    """A click count: after trimming spaces, an optional sign and ASCII digits
    whose value fits a signed ``bits``-bit integer, else NULL.

    ``try_cast`` alone is looser (it trims tabs and accepts other forms), so
    the text is checked against the digit pattern first.
    """
    t = trim_spaces(c)
    target = "int" if bits == 32 else "long"
    return F.when(t.rlike(r"\A[+-]?[0-9]+\z"), t.try_cast(target))


def clicks_or_zero(c, bits: int = 32) -> Column:
    """The valid count as a 64-bit value, 0 when the count is not valid."""
    return F.coalesce(parse_count(c, bits).cast("long"), F.lit(0).cast("long"))


def previous_month(snapshot) -> Column:
    """``YYYY-MM`` of the calendar month before a ``YYYY-MM`` snapshot."""
    d = F.to_date(F.concat(_col(snapshot), F.lit("-01")))
    return F.date_format(F.add_months(d, -1), "yyyy-MM")


def next_month(snapshot) -> Column:
    """``YYYY-MM`` of the calendar month after a ``YYYY-MM`` snapshot."""
    d = F.to_date(F.concat(_col(snapshot), F.lit("-01")))
    return F.date_format(F.add_months(d, 1), "yyyy-MM")
