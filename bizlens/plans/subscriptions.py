"""Subscriptions: plan journeys, churn, point-in-time mix, upgrade timing and billing.

Inputs: ``subscriptions`` (a log of plan changes; a customer's plan on a day is the one
with the latest start date up to it) and the fixed ``subscription_plans`` lookup.
Several reports divide by ``N``, the largest customer id, which is how the business has
always counted its customers; ``subs_churn_count_pct`` uses true distinct counts.

Scale notes. Ordering a customer's events never puts all of one customer's rows in one
window: the log is first collapsed to distinct (customer, start_date, plan_id) with a
count, which is bounded by the calendar times the plan count per customer, and the
window runs on that. Exact repeats take consecutive sequence numbers when the groups are
expanded again. Pairings of trials with upgrades are summed algebraically (or over
distinct dates with multiplicities) instead of being enumerated. Payment dates are a
closed form of the start date, so the billing schedule is a narrow ``explode`` rather
than a recursion.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.functions import epoch_day, half_up_ratio, trunc_div
from bizlens.operators import counted, expand_copies, latest_by_date, positions
from bizlens.sources import TableStore, read_table

TRIAL, STARTER, PREMIUM, ANNUAL, CHURN = 0, 1, 2, 3, 4
HORIZON = dt.date(2020, 12, 31)
REPORT_YEAR = 2020
AS_OF = dt.date(2020, 12, 31)
BUCKET_DAYS = 30

JOURNEY_TABLE = "subs_journey"
PAYMENTS_TABLE = "subs_payments"


@dataclass(frozen=True)
class SubsTables:
    subscriptions: DataFrame
    plans: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str) -> "SubsTables":
        return cls(read_table(spark, tables_dir, "subscriptions"),
                   read_table(spark, tables_dir, "subscription_plans"))


# ---------------------------------------------------------------- event ordering

def event_groups(events: DataFrame) -> DataFrame:
    """Distinct (customer_id, start_date, plan_id) with count ``n``, the sequence
    number ``first_pos`` of their first copy (events ordered by start_date, then
    plan_id), the previous distinct event's plan, and the next one's plan and date."""
    groups = counted(events, ["customer_id", "start_date", "plan_id"])
    w = Window.partitionBy("customer_id").orderBy("start_date", "plan_id")
    return (positions(groups, ["customer_id"], ["start_date", "plan_id"])
            .withColumn("lag_plan_id", F.lag("plan_id").over(w))
            .withColumn("lead_plan_id", F.lead("plan_id").over(w))
            .withColumn("lead_start_date", F.lead("start_date").over(w)))


def nth_events(events: DataFrame, n: int) -> DataFrame:
    """Each customer's ``n``-th event (customer_id, start_date, plan_id)."""
    g = event_groups(events)
    hit = (F.col("first_pos") <= n) & (F.col("first_pos") + F.col("n") > n)
    return g.where(hit).select("customer_id", "start_date", "plan_id")


def known_events(t: SubsTables) -> DataFrame:
    return t.subscriptions.join(t.plans.select("plan_id"), "plan_id", "left_semi")


def _max_customer_id(t: SubsTables, distinct_customers: bool = False) -> Column:
    """N: the largest customer id, which the reports use as the customer count, or with
    ``distinct_customers`` the true number of distinct customers."""
    if distinct_customers:
        return t.subscriptions.agg(F.count_distinct("customer_id")).scalar()
    return t.subscriptions.agg(F.max("customer_id")).scalar()


# ---------------------------------------------------------------- journey

def journey(t: SubsTables) -> DataFrame:
    """Each known-plan event with plan details, its sequence number and the next
    event's plan and date (NULL on a customer's last event)."""
    g = event_groups(known_events(t))
    rows = expand_copies(g, "n", "first_pos", "seq")
    last_copy = F.col("seq") == F.col("first_pos") + F.col("n") - 1
    rows = rows.select(
        "customer_id", "plan_id", "start_date", F.col("seq").cast("int").alias("seq"),
        F.when(last_copy, F.col("lead_plan_id")).otherwise(F.col("plan_id"))
        .alias("next_plan_id"),
        F.when(last_copy, F.col("lead_start_date")).otherwise(F.col("start_date"))
        .alias("next_start_date"))
    return (rows.join(t.plans, "plan_id", "inner")
            .select("customer_id", "plan_id", "plan_name", "price", "start_date", "seq",
                    "next_plan_id", "next_start_date"))


JOURNEY_SQL = """
SELECT s.customer_id, s.plan_id, p.plan_name, p.price, s.start_date,
       CAST(ROW_NUMBER() OVER w AS INTEGER) AS seq,
       LEAD(s.plan_id) OVER w AS next_plan_id, LEAD(s.start_date) OVER w AS next_start_date
FROM subscriptions s JOIN subscription_plans p ON s.plan_id = p.plan_id
WINDOW w AS (PARTITION BY s.customer_id ORDER BY s.start_date, s.plan_id)"""


def previous_plans(t: SubsTables) -> DataFrame:
    """Each journey event with the plan of the event before it (NULL on the first)."""
    rows = expand_copies(event_groups(known_events(t)), "n", "first_pos", "seq")
    first_copy = F.col("seq") == F.col("first_pos")
    return rows.select("customer_id", F.col("seq").cast("int").alias("seq"), "plan_id",
                       F.when(first_copy, F.col("lag_plan_id")).otherwise(F.col("plan_id"))
                       .alias("prev_plan_id"))


def journey_sample(t: SubsTables, max_customer_id: int = 8) -> DataFrame:
    """The journey of customer ids up to ``max_customer_id`` (the filter is on the
    window's partition key, so it is pushed below the window to the scan)."""
    return journey(t).where(F.col("customer_id") <= max_customer_id)


JOURNEY_SAMPLE_SQL = "SELECT * FROM (" + JOURNEY_SQL + ") WHERE customer_id <= 8"


# ---------------------------------------------------------------- counts and shares

def customer_total(t: SubsTables, distinct_customers: bool = False) -> DataFrame:
    if distinct_customers:
        return t.subscriptions.agg(F.count_distinct("customer_id").alias("customers"))
    return t.subscriptions.agg(F.max("customer_id").cast("bigint").alias("customers"))


CUSTOMER_TOTAL_SQL = "SELECT MAX(customer_id) AS customers FROM subscriptions"


def trials_by_month(t: SubsTables, by_month_start: bool = False) -> DataFrame:
    """Trial starts per month number, years merged; ``by_month_start`` keeps years
    apart (one row per first day of a calendar month)."""
    if by_month_start:
        return (t.subscriptions.where(F.col("plan_id") == TRIAL)
                .groupBy(F.trunc("start_date", "month").alias("month_start"))
                .agg(F.count(F.lit(1)).alias("num_subs")))
    return (t.subscriptions.where(F.col("plan_id") == TRIAL)
            .groupBy(F.month("start_date").cast("int").alias("month"))
            .agg(F.count(F.lit(1)).alias("num_subs")))


TRIALS_BY_MONTH_SQL = """
SELECT CAST(month(start_date) AS INTEGER) AS month, COUNT(*) AS num_subs
FROM subscriptions WHERE plan_id = 0 GROUP BY 1"""


def _events_per_plan(t: SubsTables, keep: Column) -> DataFrame:
    counts = t.subscriptions.where(keep).groupBy("plan_id") \
        .agg(F.count(F.lit(1)).alias("num_events"))
    return (counts.join(t.plans, "plan_id", "inner").groupBy("plan_name")
            .agg(F.sum("num_events").cast("bigint").alias("num_events")))


def plan_events(t: SubsTables, year: int = REPORT_YEAR) -> DataFrame:
    """Events starting within calendar ``year`` per plan name (a date range, so the
    filter reaches the Parquet scan)."""
    d = F.col("start_date")
    return _events_per_plan(t, d.between(F.lit(dt.date(year, 1, 1)),
                                         F.lit(dt.date(year, 12, 31))))


PLAN_EVENTS_SQL = """
SELECT p.plan_name, COUNT(*) AS num_events
FROM subscriptions s JOIN subscription_plans p ON s.plan_id = p.plan_id
WHERE s.start_date BETWEEN DATE '2020-01-01' AND DATE '2020-12-31'
GROUP BY p.plan_name"""


def plan_events_after_year(t: SubsTables, year: int = REPORT_YEAR) -> DataFrame:
    return _events_per_plan(t, F.col("start_date") >= F.lit(dt.date(year + 1, 1, 1)))


PLAN_EVENTS_AFTER_YEAR_SQL = """
SELECT p.plan_name, COUNT(*) AS num_events
FROM subscriptions s JOIN subscription_plans p ON s.plan_id = p.plan_id
WHERE s.start_date >= DATE '2021-01-01'
GROUP BY p.plan_name"""


def churn_rate(t: SubsTables, as_percent: bool = False, with_count: bool = False,
               distinct_customers: bool = False) -> DataFrame:
    """Churn rows / N to one place (a fraction, not a percentage); NULL if none.
    ``as_percent`` multiplies by 100, ``with_count`` adds the churn count and
    ``distinct_customers`` divides by the true customer count."""
    agg = t.subscriptions.agg(F.count_if(F.col("plan_id") == CHURN).alias("churns"))
    n = _max_customer_id(t, distinct_customers)
    rate = F.when(F.col("churns") > 0, half_up_ratio(F.col("churns"), n, 1,
                                                       factor=100 if as_percent else 1))
    cols = [F.col("churns").alias("churn_count")] if with_count else []
    return agg.select(*cols, rate.alias("churn_rate"))


CHURN_RATE_SQL = """
SELECT CASE WHEN churns > 0
            THEN CAST(((20 * churns + n) // (2 * n)) / 10.0 AS DECIMAL(18,1)) END
         AS churn_rate
FROM (SELECT COUNT(*) FILTER (WHERE plan_id = 4) AS churns, MAX(customer_id) AS n
      FROM subscriptions)"""


def churn_count_pct(t: SubsTables) -> DataFrame:
    """Distinct churned customers, distinct customers and the churned percentage."""
    per_customer = t.subscriptions.groupBy("customer_id") \
        .agg(F.max((F.col("plan_id") == CHURN).cast("int")).alias("churned"))
    agg = per_customer.agg(F.sum("churned").cast("bigint").alias("churned"),
                           F.count(F.lit(1)).alias("customers"))
    return agg.select("churned", "customers",
                      half_up_ratio(F.col("churned"), F.col("customers"), 1, factor=100)
                      .alias("pct_churned"))


CHURN_COUNT_PCT_SQL = """
SELECT churned, customers,
       CAST(((2000 * churned + customers) // (2 * customers)) / 10.0 AS DECIMAL(18,1))
         AS pct_churned
FROM (SELECT COUNT(DISTINCT customer_id) FILTER (WHERE plan_id = 4) AS churned,
             COUNT(DISTINCT customer_id) AS customers FROM subscriptions)"""


def trial_churn(t: SubsTables, rounded: bool = False, with_count: bool = False,
                distinct_customers: bool = False) -> DataFrame:
    """100 x (customers whose second event is churn) / N, truncated (``rounded``:
    half up to a whole number); ``with_count`` adds the number of such customers."""
    second = nth_events(t.subscriptions, 2)
    churned = second.agg(F.count_if(F.col("plan_id") == CHURN).alias("c"))
    n = _max_customer_id(t, distinct_customers)
    pct = (half_up_ratio(F.col("c"), n, 0, factor=100) if rounded
           else trunc_div(F.col("c") * 100, n))
    cols = [F.col("c").alias("churned")] if with_count else []
    return churned.select(*cols, pct.cast("int").alias("pct_churn"))


def _second_event_sql() -> str:
    return """second AS (
  SELECT customer_id, plan_id FROM (
    SELECT customer_id, plan_id, ROW_NUMBER() OVER (
             PARTITION BY customer_id ORDER BY start_date, plan_id) AS rn
    FROM subscriptions) WHERE rn = 2)"""


TRIAL_CHURN_SQL = "WITH " + _second_event_sql() + """
SELECT CAST((100 * (SELECT COUNT(*) FROM second WHERE plan_id = 4))
            // (SELECT MAX(customer_id) FROM subscriptions) AS INTEGER) AS pct_churn"""


def post_trial_mix(t: SubsTables, with_count: bool = False,
                   distinct_customers: bool = False) -> DataFrame:
    """Share of N by the plan of each customer's second event (known plans only);
    ``with_count`` adds the number of customers."""
    second = nth_events(t.subscriptions, 2)
    counts = second.groupBy("plan_id").agg(F.count(F.lit(1)).alias("c"))
    n = _max_customer_id(t, distinct_customers)
    cols = [F.col("c").alias("num_customers")] if with_count else []
    return (counts.join(t.plans, "plan_id", "inner")
            .groupBy("plan_name").agg(F.sum("c").alias("c"))
            .select("plan_name", *cols,
                    half_up_ratio(F.col("c"), n, 2, factor=100).alias("pct")))


POST_TRIAL_MIX_SQL = "WITH " + _second_event_sql() + """
SELECT p.plan_name,
       CAST(((20000 * COUNT(*) + (SELECT MAX(customer_id) FROM subscriptions))
             // (2 * (SELECT MAX(customer_id) FROM subscriptions))) / 100.0
            AS DECIMAL(18,2)) AS pct
FROM second s JOIN subscription_plans p ON s.plan_id = p.plan_id
GROUP BY p.plan_id, p.plan_name"""


def snapshot(t: SubsTables, as_of: dt.date = AS_OF) -> DataFrame:
    """Customers per plan by each customer's latest event on or before ``as_of``
    (date ties: largest plan id), with their share of all customers seen by then."""
    seen = t.subscriptions.where(F.col("start_date") <= F.lit(as_of))
    latest = latest_by_date(seen, ["customer_id"], "start_date", "plan_id")
    per_plan = latest.groupBy("plan_id").agg(F.count(F.lit(1)).alias("customer_count"))
    # per_plan has one row per plan id, so this unpartitioned window is tiny.
    total = F.sum("customer_count").over(Window.partitionBy())
    shares = per_plan.withColumn("total", total)
    return (shares.join(t.plans, "plan_id", "inner")
            .select("plan_id", "plan_name", "customer_count",
                    half_up_ratio(F.col("customer_count"), F.col("total"), 2, factor=100)
                    .alias("pct")))


SNAPSHOT_SQL = """
WITH latest AS (
  SELECT customer_id, plan_id FROM (
    SELECT customer_id, plan_id, ROW_NUMBER() OVER (
             PARTITION BY customer_id ORDER BY start_date DESC, plan_id DESC) AS rn
    FROM subscriptions WHERE start_date <= DATE '2020-12-31') WHERE rn = 1),
per_plan AS (SELECT plan_id, COUNT(*) AS customer_count FROM latest GROUP BY plan_id),
total AS (SELECT COUNT(*) AS n FROM latest)
SELECT c.plan_id, p.plan_name, c.customer_count,
       CAST(((20000 * c.customer_count + t.n) // (2 * t.n)) / 100.0 AS DECIMAL(18,2)) AS pct
FROM per_plan c JOIN subscription_plans p ON c.plan_id = p.plan_id, total t"""


# ---------------------------------------------------------------- moves between plans

def _count_moves(rows: DataFrame, name: str) -> DataFrame:
    """One row with the count when there is at least one move, no row otherwise."""
    return rows.agg(F.count(F.lit(1)).alias(name)).where(F.col(name) > 0)


def _in_year(c: Column, year: int | None) -> Column:
    if year is None:
        return F.lit(True)
    return c.between(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31)))


def annual_upgrades(t: SubsTables, until: dt.date = HORIZON,
                    year: int | None = None) -> DataFrame:
    """Moves to the annual plan made on or before ``until`` (``year``: only moves
    within that calendar year)."""
    j = journey(t)
    move = (F.col("plan_id").isin(TRIAL, STARTER, PREMIUM) & (F.col("next_plan_id") == ANNUAL)
            & (F.col("next_start_date") <= F.lit(until))
            & _in_year(F.col("next_start_date"), year))
    return _count_moves(j.where(move), "upgrades")


ANNUAL_UPGRADES_SQL = "WITH j AS (" + JOURNEY_SQL + """)
SELECT COUNT(*) AS upgrades FROM j
WHERE plan_id IN (0, 1, 2) AND next_plan_id = 3 AND next_start_date <= DATE '2020-12-31'
HAVING COUNT(*) > 0"""


def downgrades(t: SubsTables, year: int | None = None) -> DataFrame:
    """Moves from premium monthly straight to starter monthly (``year``: only moves
    within that calendar year)."""
    j = journey(t)
    move = ((F.col("plan_id") == PREMIUM) & (F.col("next_plan_id") == STARTER)
            & _in_year(F.col("next_start_date"), year))
    return _count_moves(j.where(move), "downgrades")


DOWNGRADES_SQL = "WITH j AS (" + JOURNEY_SQL + """)
SELECT COUNT(*) AS downgrades FROM j WHERE plan_id = 2 AND next_plan_id = 1
HAVING COUNT(*) > 0"""


def _trials_and_upgrades(t: SubsTables) -> tuple[DataFrame, DataFrame]:
    trials = t.subscriptions.where(F.col("plan_id") == TRIAL) \
        .select("customer_id", F.col("start_date").alias("trial_date"))
    upgrades = journey(t).where(F.col("plan_id").isin(TRIAL, STARTER, PREMIUM)
                                & (F.col("next_plan_id") == ANNUAL)) \
        .select("customer_id", F.col("next_start_date").alias("annual_date"))
    return trials, upgrades


def days_to_annual(t: SubsTables) -> DataFrame:
    """Truncated mean days from a trial start to a move to the annual plan over every
    (trial row, upgrade row) pairing of a customer, summed per customer as
    T * sum(upgrade days) - U * sum(trial days) without listing the pairs."""
    trials, upgrades = _trials_and_upgrades(t)
    tr = trials.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("nt"), F.sum(epoch_day(F.col("trial_date"))).alias("st"))
    up = upgrades.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("nu"), F.sum(epoch_day(F.col("annual_date"))).alias("su"))
    per_customer = tr.join(up, "customer_id", "inner").select(
        (F.col("nt") * F.col("su") - F.col("nu") * F.col("st")).alias("days"),
        (F.col("nt") * F.col("nu")).alias("pairs"))
    total = per_customer.agg(F.sum("days").alias("days"), F.sum("pairs").alias("pairs"))
    return total.select(trunc_div(F.col("days"), F.col("pairs")).alias("avg_days"))


def _pairs_sql() -> str:
    return "WITH j AS (" + JOURNEY_SQL + """),
pairs AS (
  SELECT j.next_start_date - s.start_date AS days
  FROM subscriptions s JOIN j ON s.customer_id = j.customer_id
  WHERE s.plan_id = 0 AND j.plan_id IN (0, 1, 2) AND j.next_plan_id = 3)"""


DAYS_TO_ANNUAL_SQL = _pairs_sql() + """
SELECT CAST(CASE WHEN COUNT(*) = 0 THEN NULL
                 WHEN SUM(days) >= 0 THEN SUM(days) // COUNT(*)
                 ELSE -((-SUM(days)) // COUNT(*)) END AS BIGINT) AS avg_days
FROM pairs"""


def days_to_annual_buckets(t: SubsTables, width: int = BUCKET_DAYS,
                           upper_inclusive: bool = False) -> DataFrame:
    """Pairings counted by ``width``-day buckets of days since the trial start,
    labelled '1-30 days', '31-60 days', ... Works on distinct dates per customer with
    their multiplicities, so repeated rows never multiply the join."""
    trials, upgrades = _trials_and_upgrades(t)
    tr = counted(trials, ["customer_id", "trial_date"], "ct")
    up = counted(upgrades, ["customer_id", "annual_date"], "cu")
    days = F.datediff(F.col("annual_date"), F.col("trial_date"))
    g = trunc_div(days, F.lit(width))
    if upper_inclusive:
        # Buckets 0-30, 31-60, ...: day 30 still belongs to the first one.
        g = F.when(days <= width, F.lit(0)).otherwise(trunc_div(days - 1, F.lit(width)))
    pairs = tr.join(up, "customer_id", "inner").select(
        g.alias("g"), (F.col("ct") * F.col("cu")).alias("w"))
    per_bucket = pairs.groupBy("g").agg(F.sum("w").cast("bigint").alias("num_upgrades"))
    low = F.col("g") * width + 1
    if upper_inclusive:
        low = F.when(F.col("g") == 0, F.lit(0)).otherwise(low)
    label = F.concat(low.cast("string"), F.lit("-"),
                     ((F.col("g") + 1) * width).cast("string"), F.lit(" days"))
    return per_bucket.select(label.alias("day_range"), "num_upgrades")


DAYS_TO_ANNUAL_BUCKETS_SQL = _pairs_sql() + """,
g AS (SELECT CASE WHEN days >= 0 THEN days // 30 ELSE -((-days) // 30) END AS g FROM pairs)
SELECT CAST(g * 30 + 1 AS VARCHAR) || '-' || CAST((g + 1) * 30 AS VARCHAR) || ' days'
         AS day_range,
       COUNT(*) AS num_upgrades
FROM g GROUP BY g"""


# ---------------------------------------------------------------- payments

def _step_months(plan_id: Column) -> Column:
    return F.when(plan_id == ANNUAL, F.lit(12)).otherwise(F.lit(1))


def month_end_days(start: Column, step: Column, count: Column) -> Column:
    """Days in the month reached by each of the first ``count`` steps from ``start``."""
    return F.transform(F.sequence(F.lit(1), F.greatest(count, F.lit(1))),
                       lambda j: F.dayofmonth(F.last_day(F.add_months(start, j * step))))


def _payment_date(start: Column, k: Column, step: Column, anchored: bool,
                  month_days: Column | None = None) -> Column:
    """Date of payment ``k`` of a plan started on ``start``.

    Anchored: ``start + k steps`` clamped to month end. Drifting (each date steps from
    the previous one): the month of ``start + k steps`` on the smallest day any step
    so far was clamped to, i.e. min(day(start), days in each month reached).
    ``month_days`` may carry ``month_end_days`` computed once per plan row."""
    target = F.add_months(start, k * step)
    if anchored:
        return target
    days = month_days if month_days is not None else month_end_days(start, step, k)
    smallest = F.array_min(F.slice(days, F.lit(1), F.greatest(k, F.lit(1))))
    day = F.when(k == 0, F.dayofmonth(start)).otherwise(F.least(F.dayofmonth(start), smallest))
    return F.make_date(F.year(target), F.month(target), day)


def _period_end_starts(g: DataFrame, anchored: bool) -> DataFrame:
    """Move an annual plan that follows premium monthly to the end of the monthly
    period already paid: the first billing date of the monthly series on or after
    the switch. An annual plan whose period end is not before the next event never
    starts."""
    w = Window.partitionBy("customer_id").orderBy("start_date", "plan_id")
    g = (g.withColumn("prev_plan_id", F.lag("plan_id").over(w))
         .withColumn("prev_start_date", F.lag("start_date").over(w)))
    prev, switch = F.col("prev_start_date"), F.col("start_date")
    k0 = F.floor(F.months_between(switch, prev)).cast("int")
    candidates = [_payment_date(prev, F.greatest(k0 + d, F.lit(0)), F.lit(1), anchored)
                  for d in (0, 1, 2)]
    period_end = F.least(*[F.when(c >= switch, c) for c in candidates])
    moved = (F.col("plan_id") == ANNUAL) & (F.col("prev_plan_id") == PREMIUM)
    g = g.withColumn("start_date", F.when(moved, period_end).otherwise(switch))
    keep = ~moved | F.col("lead_start_date").isNull() | (F.col("start_date") < F.col("lead_start_date"))
    return g.where(keep).drop("prev_plan_id", "prev_start_date")


def billing_dates(t: SubsTables, horizon: dt.date = HORIZON, anchored: bool = False,
                  period_aware: bool = False) -> DataFrame:
    """When each paid plan event is billed up to ``horizon``: customer_id, plan_id,
    payment_date, the event's ``first_seq`` and ``mult``, the number of equal payments.

    Plans 1 and 2 pay monthly and plan 3 yearly from their start date; later dates are
    strictly before the next event (or before ``horizon`` without one) and kept on or
    before ``horizon``. Repeated journey rows repeat their first payment. With
    ``period_aware`` a move from premium monthly to annual starts at the end of the
    monthly period already paid instead of on the day of the switch.
    """
    g = event_groups(known_events(t))
    if period_aware:
        g = _period_end_starts(g, anchored)
    g = g.where(F.col("plan_id").isin(STARTER, PREMIUM, ANNUAL))
    h = F.lit(horizon)
    stop = F.coalesce(F.col("lead_start_date"), h)
    limit = F.least(stop, F.date_add(h, 1))
    step = _step_months(F.col("plan_id"))
    max_k = F.greatest(F.floor(F.months_between(limit, F.col("start_date")) / step) + 2,
                       F.lit(0)).cast("int")
    k = F.explode(F.sequence(F.lit(1), F.greatest(max_k, F.lit(1))))
    # Month lengths are listed once per plan row; each payment takes a prefix minimum.
    later = (g.withColumn("_days", month_end_days(F.col("start_date"), step, max_k))
             .select("customer_id", "plan_id", "start_date", "first_pos", "n",
                     "lead_start_date", "_days", k.alias("k"))
             .withColumn("payment_date",
                         _payment_date(F.col("start_date"), F.col("k"),
                                       _step_months(F.col("plan_id")), anchored,
                                       F.col("_days")))
             .where((F.col("payment_date") < F.coalesce(F.col("lead_start_date"), h))
                    & (F.col("payment_date") <= h))
             .select("customer_id", "plan_id", "payment_date",
                     (F.col("first_pos") + F.col("n") - 1).alias("first_seq"),
                     F.lit(1).cast("bigint").alias("mult")))
    anchors = (g.where(F.col("start_date") <= h)
               .select("customer_id", "plan_id", F.col("start_date").alias("payment_date"),
                       F.col("first_pos").alias("first_seq"), F.col("n").alias("mult")))
    return anchors.unionByName(later)


def payments(t: SubsTables, horizon: dt.date = HORIZON, anchored: bool = False,
             period_aware: bool = False) -> DataFrame:
    """Payment schedule of every customer: the ``billing_dates`` in order, with amounts.
    A plan 2 or 3 payment right after a plan 1 payment pays its price minus the plan 1
    price."""
    compact = billing_dates(t, horizon, anchored, period_aware).join(
        t.plans.select("plan_id", "plan_name", "price"), "plan_id", "inner")
    w = Window.partitionBy("customer_id").orderBy("payment_date", "first_seq")
    ordered = (positions(compact, ["customer_id"], ["payment_date", "first_seq"],
                         count_col="mult", first_name="first_order")
               .withColumn("prev_plan", F.lag("plan_id").over(w))
               .withColumn("prev_price", F.lag("price").over(w)))
    rows = expand_copies(ordered, "mult", "first_order", "payment_order")
    credit = (F.col("plan_id").isin(PREMIUM, ANNUAL) & (F.col("payment_order") == F.col("first_order"))
              & (F.col("prev_plan") == STARTER))
    amount = F.when(credit, F.col("price") - F.col("prev_price")).otherwise(F.col("price"))
    return rows.select("customer_id", "plan_id", "plan_name", "payment_date",
                       amount.cast("decimal(18,2)").alias("amount"),
                       F.col("payment_order").cast("int").alias("payment_order"))


def _payments_sql(step_expr: str) -> str:
    return "WITH RECURSIVE j AS (" + JOURNEY_SQL + f"""),
series AS (
  SELECT customer_id, plan_id, plan_name, price, seq, start_date, 0 AS k,
         start_date AS payment_date, next_start_date
  FROM j WHERE plan_id IN (1, 2, 3)
  UNION ALL
  SELECT customer_id, plan_id, plan_name, price, seq, start_date, k + 1,
         {step_expr}, next_start_date
  FROM series
  WHERE {step_expr} < COALESCE(next_start_date, DATE '2020-12-31')
    AND {step_expr} <= DATE '2021-12-31' + INTERVAL 1 YEAR),
kept AS (SELECT * FROM series WHERE payment_date <= DATE '2020-12-31'),
ordered AS (
  SELECT *, ROW_NUMBER() OVER w AS payment_order, LAG(plan_id) OVER w AS prev_plan,
         LAG(price) OVER w AS prev_price
  FROM kept WINDOW w AS (PARTITION BY customer_id ORDER BY payment_date, seq))
SELECT customer_id, plan_id, plan_name, payment_date,
       CAST(CASE WHEN plan_id IN (2, 3) AND prev_plan = 1 THEN price - prev_price
                 ELSE price END AS DECIMAL(18,2)) AS amount,
       CAST(payment_order AS INTEGER) AS payment_order
FROM ordered"""


PAYMENTS_SQL = _payments_sql(
    "CAST(payment_date + CASE WHEN plan_id = 3 THEN INTERVAL 12 MONTH "
    "ELSE INTERVAL 1 MONTH END AS DATE)")
PAYMENTS_ANCHORED_SQL = _payments_sql(
    "CAST(start_date + CASE WHEN plan_id = 3 THEN (k + 1) * INTERVAL 12 MONTH "
    "ELSE (k + 1) * INTERVAL 1 MONTH END AS DATE)")


# ---------------------------------------------------------------- jobs over a tables folder

def _t(spark: SparkSession, tables_dir: str) -> SubsTables:
    return SubsTables.load(spark, tables_dir)


def subs_journey(spark, tables_dir, store_root=None):
    """Build and store the customer journey table."""
    return TableStore(spark, store_root).replace(journey(_t(spark, tables_dir)),
                                                 JOURNEY_TABLE)


def subs_journey_sample(spark, tables_dir):
    return journey_sample(_t(spark, tables_dir))


def subs_customer_total(spark, tables_dir):
    return customer_total(_t(spark, tables_dir))


def subs_trials_by_month(spark, tables_dir):
    return trials_by_month(_t(spark, tables_dir))


def subs_plan_events(spark, tables_dir):
    return plan_events(_t(spark, tables_dir))


def subs_plan_events_after_year(spark, tables_dir):
    return plan_events_after_year(_t(spark, tables_dir))


def subs_churn_rate(spark, tables_dir):
    return churn_rate(_t(spark, tables_dir))


def subs_churn_count_pct(spark, tables_dir):
    return churn_count_pct(_t(spark, tables_dir))


def subs_trial_churn(spark, tables_dir):
    return trial_churn(_t(spark, tables_dir))


def subs_post_trial_mix(spark, tables_dir):
    return post_trial_mix(_t(spark, tables_dir))


def subs_snapshot(spark, tables_dir):
    return snapshot(_t(spark, tables_dir))


def subs_annual_upgrades(spark, tables_dir):
    return annual_upgrades(_t(spark, tables_dir))


def subs_downgrades(spark, tables_dir):
    return downgrades(_t(spark, tables_dir))


def subs_days_to_annual(spark, tables_dir):
    return days_to_annual(_t(spark, tables_dir))


def subs_days_to_annual_buckets(spark, tables_dir):
    return days_to_annual_buckets(_t(spark, tables_dir))


def subs_payments(spark, tables_dir, store_root=None):
    """Generate and store the payments table for the horizon year."""
    return TableStore(spark, store_root).replace(payments(_t(spark, tables_dir)),
                                                 PAYMENTS_TABLE)


def subs_payments_anchored(spark, tables_dir, store_root=None):
    return TableStore(spark, store_root).replace(
        payments(_t(spark, tables_dir), anchored=True), PAYMENTS_TABLE + "_anchored")
