"""Column rules checked against plain step-by-step Python versions."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bizlens.functions import minutes_crossed, parse_id_list, sunday_week_of_year
from bizlens.plans.subscriptions import _payment_date

DATES = st.dates(min_value=dt.date(2018, 1, 1), max_value=dt.date(2022, 12, 31))


def _add_months(d: dt.date, months: int) -> dt.date:
    y, m = divmod(d.month - 1 + months, 12)
    year, month = d.year + y, m + 1
    last = (dt.date(year + (month == 12), month % 12 + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(year, month, min(d.day, last))


def _drifting(start: dt.date, k: int, step: int) -> dt.date:
    d = start
    for _ in range(k):
        d = _add_months(d, step)
    return d


def _sunday_week(d: dt.date) -> int:
    jan1 = dt.date(d.year, 1, 1)
    # Weeks run Sunday to Saturday, so week 1 ends on the first Saturday of the year.
    week_end = jan1 + dt.timedelta(days=(5 - jan1.weekday()) % 7)
    week = 1
    while d > week_end:
        week_end += dt.timedelta(days=7)
        week += 1
    return week


@settings(max_examples=4, deadline=None)
@given(cases=st.lists(st.tuples(DATES, st.integers(0, 30), st.sampled_from([1, 12])),
                      min_size=1, max_size=80))
def test_payment_dates_match_stepwise_iteration(spark, cases):
    df = spark.createDataFrame(cases, "s date, k int, step int")
    drift = _payment_date(F.col("s"), F.col("k"), F.col("step"), anchored=False)
    anchor = _payment_date(F.col("s"), F.col("k"), F.col("step"), anchored=True)
    for row in df.select("s", "k", "step", drift.alias("d"), anchor.alias("a")).collect():
        assert row.d == _drifting(row.s, row.k, row.step), row
        assert row.a == _add_months(row.s, row.k * row.step), row


@settings(max_examples=4, deadline=None)
@given(days=st.lists(DATES, min_size=1, max_size=80))
def test_sunday_week_number(spark, days):
    df = spark.createDataFrame([(d,) for d in days], "d date")
    for row in df.select("d", sunday_week_of_year(F.col("d")).alias("w")).collect():
        assert row.w == _sunday_week(row.d), row


TIMES = st.datetimes(min_value=dt.datetime(2019, 1, 1), max_value=dt.datetime(2022, 1, 1))


@settings(max_examples=4, deadline=None)
@given(pairs=st.lists(st.tuples(TIMES, st.integers(-5000, 5000)), min_size=1, max_size=80))
def test_minute_boundaries(spark, pairs):
    rows = [(a.replace(microsecond=0), a.replace(microsecond=0) + dt.timedelta(seconds=s))
            for a, s in pairs]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    out = df.select("a", "b", minutes_crossed(F.col("a"), F.col("b")).alias("m")).collect()
    for row in out:
        expected = (int(row.b.replace(tzinfo=dt.timezone.utc).timestamp()) // 60
                    - int(row.a.replace(tzinfo=dt.timezone.utc).timestamp()) // 60)
        assert row.m == expected, row


TOKENS = st.lists(st.tuples(st.sampled_from(["", " ", "  "]), st.integers(1, 14),
                            st.sampled_from(["", " ", "\t"])), max_size=5)


@settings(max_examples=4, deadline=None)
@given(lists=st.lists(st.tuples(TOKENS, st.booleans()), min_size=1, max_size=60))
def test_id_list_parsing(spark, lists):
    texts = [",".join(f"{a}{n}{b}" for a, n, b in tokens) + ("," if tail else "")
             for tokens, tail in lists]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_id_list(F.col("s"))).collect()]
    assert got == [[n for _, n, _ in tokens] for tokens, _ in lists]
