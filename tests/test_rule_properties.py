"""Property-based checks of the date and label rules on generated values."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from recobro.functions import normalize_label, parse_date_multi

DATES = st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2099, 12, 31))
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _parse_all(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    return [r.d for r in df.select(parse_date_multi("s").alias("d")).collect()]


@SETTINGS
@given(st.lists(DATES, min_size=1, max_size=40))
def test_iso_and_day_first_round_trip(spark, days):
    iso = [d.strftime("%Y-%m-%d") for d in days]
    assert _parse_all(spark, iso) == days
    # Day-first text parses to the same day; month-first only when the day cannot be a month.
    day_first = [d.strftime("%d/%m/%Y") for d in days]
    assert _parse_all(spark, day_first) == days
    month_first = [d.strftime("%m/%d/%Y") for d in days if d.day > 12]
    assert _parse_all(spark, month_first) == [d for d in days if d.day > 12]


@SETTINGS
@given(st.lists(st.text(alphabet=" abcñéABCÑÉ\t ", max_size=8), min_size=1, max_size=40))
def test_label_rule_is_idempotent_and_ignores_case_and_spaces(spark, labels):
    df = spark.createDataFrame([(x, "  " + x.swapcase() + " ") for x in labels], "a string, b string")
    rows = df.select(
        normalize_label("a").alias("na"), normalize_label("b").alias("nb"), normalize_label(normalize_label("a")).alias("nna")
    ).collect()
    for r in rows:
        assert r.na == r.nna
    for x, r in zip(labels, rows):
        if "\t" not in x and " " not in x:
            assert r.na == r.nb
