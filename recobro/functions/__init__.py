"""Column-level building blocks: date parsing, label cleaning, money and header rules.

Every function here returns a Spark ``Column`` (or a list of names) built from
built-in expressions only, so it stays inside whole-stage code generation.
"""

from recobro.functions.dates import DATE_FORMATS, parse_date_multi
from recobro.functions.labels import normalize_label, trim_text
from recobro.functions.names import lowercase_names, normalize_names, snake_name, lower_name
from recobro.functions.numeric import fill_zero, money_sum, safe_divide

__all__ = [
    "DATE_FORMATS",
    "parse_date_multi",
    "normalize_label",
    "trim_text",
    "normalize_names",
    "lowercase_names",
    "snake_name",
    "lower_name",
    "fill_zero",
    "money_sum",
    "safe_divide",
]
