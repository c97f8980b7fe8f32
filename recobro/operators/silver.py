"""Bronze-to-Silver cleaning.

Typed cleaning (one spec per table): bind the declared columns in file order,
parse date text with the date rule, normalise labels, trim text, and keep only rows
whose required keys are all present.  Nothing is de-duplicated, so repeated rows
and repeated keys reach Silver and are counted again downstream.

Generic promotion needs no schema: it lower-cases and strips column names and
keeps one copy of rows that are equal in every column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from recobro.functions.dates import parse_date_multi
from recobro.functions.labels import normalize_label, trim_text
from recobro.functions.names import lowercase_names
from recobro.specs import LOAD_TIME, SILVER_SPECS, SilverSpec


def _spec(spec: SilverSpec | str) -> SilverSpec:
    return SILVER_SPECS[spec] if isinstance(spec, str) else spec


def cleaned_columns(spec: SilverSpec | str) -> list[Column]:
    """The Silver projection of a raw table: declared columns, cleaned, in file order."""
    spec = _spec(spec)
    out = []
    for name in spec.columns:
        c = F.col(name)
        if name in spec.dates:
            c = parse_date_multi(c)
        elif name in spec.labels:
            c = normalize_label(c)
        elif name in spec.trims:
            c = trim_text(c)
        out.append(c.alias(name))
    return out


def keys_present(spec: SilverSpec | str) -> Column:
    spec = _spec(spec)
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in spec.keys])


def clean(raw: DataFrame, spec: SilverSpec | str, keep_load_time: bool = False) -> DataFrame:
    """Typed Silver rows of one raw table; ``keep_load_time`` carries ``fecha_carga`` along."""
    spec = _spec(spec)
    cols = cleaned_columns(spec)
    if keep_load_time:
        cols.append(F.col(LOAD_TIME))
    return raw.select(*cols).filter(keys_present(spec))


def clean_audited(raw: DataFrame, spec: SilverSpec | str) -> tuple[DataFrame, Observation, Observation]:
    """Silver rows plus two observations filled by the action that writes them.

    ``before`` counts raw rows and NULLs of every audited column; ``after`` counts
    the same on the Silver rows.  Both are gathered in the single pass that writes
    the table, so auditing costs no extra scan.
    """
    spec = _spec(spec)
    before, after = Observation(f"{spec.name}_before"), Observation(f"{spec.name}_after")

    def metrics():
        exprs = [F.count(F.lit(1)).alias("rows")]
        exprs += [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in spec.audited]
        return exprs

    observed_raw = raw.observe(before, *metrics())
    silver = observed_raw.select(*cleaned_columns(spec)).filter(keys_present(spec)).observe(after, *metrics())
    return silver, before, after


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Keep one copy of rows equal in every column (NULL equal to NULL)."""
    return df.dropDuplicates()


def promote_generic(df: DataFrame) -> DataFrame:
    """Schema-free promotion: lower-case and strip names (a collision fails), drop exact repeats."""
    return drop_duplicate_rows(lowercase_names(df))
