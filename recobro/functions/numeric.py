"""Money arithmetic.

Amounts are stored as doubles.  A double sum depends on the order in which rows
meet, so the same table can give different totals on different partitionings.
``money_sum`` sums in decimal and converts back to double, which makes totals
exact for amounts with up to ``MONEY_SCALE`` decimals and independent of how the
work is split across executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal places kept when summing money; amounts carry cents, so six places
# leave ample room without rounding a real amount.
MONEY_SCALE = 6
MONEY_DECIMAL = f"decimal(38,{MONEY_SCALE})"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_sum(c: Column | str) -> Column:
    """Exact sum of a double money column, returned as double; NULL if all NULL."""
    return F.sum(_as_column(c).cast(MONEY_DECIMAL)).cast("double")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Quotient, or NULL when the denominator is NULL or zero."""
    return F.try_divide(_as_column(numerator), _as_column(denominator))


def fill_zero(c: Column | str, zero=0.0) -> Column:
    """Replace NULL by zero of the given kind (0.0 for money, 0 for counts)."""
    return F.coalesce(_as_column(c), F.lit(zero))
