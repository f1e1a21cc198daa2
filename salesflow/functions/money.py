"""Deterministic monetary sums that do not depend on Spark's aggregation order.

Input amounts are doubles. They are summed as cents because doubles represent integers exactly up
to 2^53, but not fractions such as 0.10. Unlike decimals, this stays on Spark's fast aggregation
path and never overflows. Arguments are SQL expression strings.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_CENTS_SQL = "rint(({}) * 1e6) / 1e4"


def to_cents(amount: str) -> Column:
    """Convert an amount to cents, rounding to four decimal places to remove floating-point error."""
    return expr(_CENTS_SQL.format(amount))


def to_whole_cents(amount: str) -> str:
    """Return SQL that converts an amount to whole cents, rounding half away from zero."""
    return f"round({_CENTS_SQL.format(amount)})"


def from_cents(cents: str) -> Column:
    """Convert cents to an amount, rounding half away from zero to the nearest cent."""
    return expr(f"round(round({cents}, 4)) / 100")


def money_sum(amount: str) -> Column:
    """Sum the amounts and round the total to cents, returning 0 if there are none."""
    return from_cents(f"coalesce(sum({_CENTS_SQL.format(amount)}), 0D)")
