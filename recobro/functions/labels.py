"""Label and text cleaning.

Status, outcome, channel and category labels come in several spellings.  The label
rule removes leading and trailing U+0020 spaces only (tabs and no-break spaces are
kept) and then upper-cases with full Unicode case mapping, so ``' vencida '`` and
``'VENCIDA'`` agree while ``'\\tVENCIDA'`` stays a value of its own.  An all-space
value becomes the empty string and NULL stays NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_text(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces; keep case."""
    return F.trim(_as_column(c))


def normalize_label(c: Column | str) -> Column:
    """Trim U+0020 spaces, then upper-case."""
    return F.upper(trim_text(c))
