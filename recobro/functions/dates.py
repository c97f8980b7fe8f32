"""Date rule for the raw extracts.

Raw dates arrive as free text in several layouts.  The rule tries three explicit
layouts on the whole text, in a fixed order, and then falls back to Spark's plain
``CAST(text AS DATE)``, which accepts surrounding whitespace, ``yyyy-M-d``,
``yyyy-MM``, ``yyyy`` and a trailing time part.  Anything else is NULL.

Day-first wins over month-first: ``03/04/2024`` is 3 April, while
``12/25/2024`` only parses month-first and is 25 December.

``try_to_date`` and ``try_cast`` are used so a failed attempt yields NULL under
ANSI mode instead of failing the job.  Each explicit layout is only attempted on
text of its exact shape, so the parser is not asked to reject text that cannot
match, which is the expensive path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layouts tried in this order, each on the whole text, with the shape each needs.
DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy", "MM/dd/yyyy")
_SHAPES = {
    "yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
    "dd/MM/yyyy": r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$",
    "MM/dd/yyyy": r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$",
}


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_multi(c: Column | str) -> Column:
    """First success of the three layouts, then the plain date cast; else NULL."""
    text = _as_column(c)
    attempts = [F.when(text.rlike(_SHAPES[fmt]), F.try_to_date(text, fmt)) for fmt in DATE_FORMATS]
    attempts.append(text.try_cast("date"))
    return F.coalesce(*attempts)


def matches_day_first(c: Column | str) -> Column:
    """True when the text is exactly ``dd/MM/yyyy`` (two-digit day and month) and parses."""
    text = _as_column(c)
    return text.rlike(_SHAPES["dd/MM/yyyy"]) & F.try_to_date(text, "dd/MM/yyyy").isNotNull()
