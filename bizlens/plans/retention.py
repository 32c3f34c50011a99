"""Subscriptions over time: monthly business metrics, retention, revenue and plan routes.

All of them follow customers through the calendar, and none makes a row for each customer
and month. A customer's events are first folded to one row for each month that has any, with
the plan held at its end. What changed against the row before is a signed step: a customer
won or lost, a price gained or given up. Summed by month these steps are few, and running
sums over them give the customers and revenue of every month, quiet ones included.

Events of unknown plans are ignored, and repeated events change nothing. A customer's plan
on a day is that of the latest event by then (on one date, the largest plan id), and every
plan but churn makes an active customer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.functions import epoch_day
from bizlens.plans.subscriptions import (ANNUAL, AS_OF, CHURN, HORIZON, PAYMENTS_SQL, SubsTables, known_events,
                                         payments)

#: Monthly revenue is summed in twelfths of a cent, so that annual prices stay exact.
UNITS = 1200


def monthly_steps(t: SubsTables) -> DataFrame:
    """How each customer changed in each month that has an event of theirs: customer_id,
    cohort_month (of their first event), month, churned (any churn event), and the steps
    active_step (1, 0 or -1) and revenue_step (in ``UNITS``)."""
    latest = epoch_day(F.col("start_date")) * F.lit(1 << 32) + F.col("plan_id")
    held = known_events(t).groupBy("customer_id", F.trunc("start_date", "month").alias("month")).agg(
        F.max_by("plan_id", latest).alias("plan_id"), F.max((F.col("plan_id") == CHURN).cast("int")).alias("churned"))
    active = F.col("plan_id") != CHURN
    price = F.when(active, F.col("price") * F.when(F.col("plan_id") == ANNUAL, UNITS // 12).otherwise(UNITS))
    held = held.join(t.plans.select("plan_id", "price"), "plan_id").select(
        "customer_id", "month", "churned", active.cast("int").alias("active"),
        F.coalesce(price, F.lit(0)).cast("decimal(28,0)").alias("revenue"))
    # at most one row for each month of the calendar
    w = Window.partitionBy("customer_id").orderBy("month")
    return held.select(
        "customer_id", F.first("month").over(w).alias("cohort_month"), "month", "churned",
        (F.col("active") - F.coalesce(F.lag("active").over(w), F.lit(0))).alias("active_step"),
        (F.col("revenue") - F.coalesce(F.lag("revenue").over(w), F.lit(0))).alias("revenue_step"))


def monthly_metrics(t: SubsTables) -> DataFrame:
    """New, churned and active customers, recurring revenue and growth, for each month in
    which any event starts. Annual plans bring a twelfth of their price a month; the total
    is rounded once. Growth is in percent of the month before, NULL without customers then."""
    steps = monthly_steps(t).groupBy("month").agg(
        F.count_if(F.col("month") == F.col("cohort_month")).alias("new_customers"),
        F.sum("churned").alias("churned_customers"),
        F.sum("active_step").alias("active_step"), F.sum("revenue_step").alias("revenue_step"))
    w = Window.orderBy("month")  # one row for each month
    rows = steps.select("month", "new_customers", "churned_customers",
                        F.sum("active_step").over(w).alias("active_customers"),
                        F.round(F.sum("revenue_step").over(w) / UNITS, 2).cast("decimal(18,2)").alias("recurring_revenue"))
    before = F.lag("active_customers").over(w)
    return rows.withColumn("growth_pct", F.when(before != 0, 100.0 * (F.col("active_customers") - before) / before))


_EVENTS_CTE = """
ev AS (SELECT DISTINCT s.customer_id, s.plan_id, s.start_date, p.price, p.plan_name
       FROM subscriptions s JOIN subscription_plans p ON s.plan_id = p.plan_id),
months AS (SELECT DISTINCT CAST(date_trunc('month', start_date) AS DATE) AS month FROM ev),
cohorts AS (SELECT customer_id, CAST(date_trunc('month', MIN(start_date)) AS DATE) AS cohort_month
            FROM ev GROUP BY customer_id),
held AS (
  SELECT * FROM (
    SELECT m.month, e.customer_id, e.plan_id, e.price, ROW_NUMBER() OVER (
             PARTITION BY m.month, e.customer_id ORDER BY e.start_date DESC, e.plan_id DESC) AS rn
    FROM months m JOIN ev e ON e.start_date <= last_day(m.month)) WHERE rn = 1 AND plan_id <> 4)"""

MONTHLY_METRICS_SQL = "WITH " + _EVENTS_CTE + """,
active AS (
  SELECT m.month, COUNT(h.customer_id) AS n,
         COALESCE(SUM(CASE WHEN h.plan_id = 3 THEN h.price ELSE h.price * 12 END), 0) AS twelfths
  FROM months m LEFT JOIN held h ON h.month = m.month GROUP BY m.month)
SELECT a.month, (SELECT COUNT(*) FROM cohorts c WHERE c.cohort_month = a.month) AS new_customers,
       (SELECT COUNT(DISTINCT e.customer_id) FROM ev e
        WHERE e.plan_id = 4 AND date_trunc('month', e.start_date) = a.month) AS churned_customers,
       a.n AS active_customers,
       CAST((CAST(a.twelfths * 100 AS BIGINT) + 6) // 12 / 100.0 AS DECIMAL(18,2)) AS recurring_revenue,
       100.0 * (a.n - LAG(a.n) OVER w) / NULLIF(LAG(a.n) OVER w, 0) AS growth_pct
FROM active a WINDOW w AS (ORDER BY a.month)"""


def retention_cohorts(t: SubsTables) -> DataFrame:
    """For customers who started in the same month, how many are active at the end of that
    and every later month in which any event starts. Someone who returns counts again, and a
    cohort with nobody left keeps its rows."""
    steps = monthly_steps(t).groupBy("cohort_month", "month").agg(
        F.count_if(F.col("month") == F.col("cohort_month")).alias("started"), F.sum("active_step").alias("step"))
    # from here on, one row for each pair of months at most
    months = steps.agg(F.collect_set("month")).scalar()
    grid = steps.where("month = cohort_month").select(
        "cohort_month", F.col("started").alias("cohort_customers"), F.explode(months).alias("month")) \
        .where("month >= cohort_month")
    w = Window.partitionBy("cohort_month").orderBy("month")
    rows = grid.join(steps.select("cohort_month", "month", "step"), ["cohort_month", "month"], "left").select(
        "cohort_month", "month", "cohort_customers", F.sum(F.coalesce("step", F.lit(0))).over(w).alias("retained_customers"))
    return rows.withColumn("retained_pct", 100.0 * F.col("retained_customers") / F.col("cohort_customers"))


RETENTION_COHORTS_SQL = "WITH " + _EVENTS_CTE + """,
sizes AS (SELECT cohort_month, COUNT(*) AS n FROM cohorts GROUP BY cohort_month),
kept AS (SELECT c.cohort_month, h.month, COUNT(*) AS n
         FROM held h JOIN cohorts c ON c.customer_id = h.customer_id GROUP BY c.cohort_month, h.month)
SELECT s.cohort_month, m.month, s.n AS cohort_customers, COALESCE(k.n, 0) AS retained_customers,
       100.0 * COALESCE(k.n, 0) / s.n AS retained_pct
FROM sizes s JOIN months m ON m.month >= s.cohort_month
LEFT JOIN kept k ON k.cohort_month = s.cohort_month AND k.month = m.month"""


def journey_paths(t: SubsTables) -> DataFrame:
    """Every route through the plans ('trial > premium monthly > churn') with the number of
    customers who took exactly that one. A plan taken on two dates stands there twice.

    A customer's events fold into a sequence of plan ids. Equal sequences are counted first,
    and only the distinct ones get names; plans that share a name share routes."""
    events = F.sort_array(F.collect_set(F.struct("start_date", "plan_id")))
    routes = (known_events(t).groupBy("customer_id").agg(events["plan_id"].alias("route"))
              .groupBy("route").agg(F.count(F.lit(1)).alias("customers")))
    steps = routes.select("route", "customers", F.posexplode("route").alias("step", "plan_id")) \
        .join(t.plans.select("plan_id", "plan_name"), "plan_id")
    named = steps.groupBy("route").agg(
        F.first("customers").alias("customers"), F.sort_array(F.collect_list(F.struct("step", "plan_name"))).alias("names"))
    return named.groupBy(F.array_join("names.plan_name", " > ").alias("path")).agg(F.sum("customers").alias("customers"))


JOURNEY_PATHS_SQL = "WITH " + _EVENTS_CTE + """
SELECT path, COUNT(*) AS customers
FROM (SELECT customer_id, string_agg(plan_name, ' > ' ORDER BY start_date, plan_id) AS path
      FROM ev GROUP BY customer_id) GROUP BY path"""


def cohort_revenue(t: SubsTables, horizon: dt.date = HORIZON) -> DataFrame:
    """What customers who started in the same month have paid in each month up to ``horizon``,
    in total so far, and per customer of the cohort, whether they pay or not."""
    starts = known_events(t).groupBy("customer_id").agg(F.trunc(F.min("start_date"), "month").alias("cohort_month"))
    paid = payments(t, horizon).groupBy("customer_id", F.trunc("payment_date", "month").alias("month")) \
        .agg(F.sum("amount").alias("amount"))
    revenue = paid.join(starts, "customer_id").groupBy("cohort_month", "month").agg(F.sum("amount").alias("amount"))
    last = F.trunc(F.lit(horizon), "month")
    grid = starts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_customers")).where(F.col("cohort_month") <= last) \
        .select("*", F.explode(F.sequence("cohort_month", last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    w = Window.partitionBy("cohort_month").orderBy("month")  # one row for each month
    amount = F.coalesce("amount", F.lit(0)).cast("decimal(18,2)")
    rows = grid.join(revenue, ["cohort_month", "month"], "left").select(
        "cohort_month", "month", "cohort_customers", amount.alias("revenue"),
        F.sum(amount).over(w).cast("decimal(18,2)").alias("revenue_to_date"))
    return rows.withColumn("revenue_per_customer", F.col("revenue_to_date").cast("double") / F.col("cohort_customers"))


COHORT_REVENUE_SQL = "WITH " + _EVENTS_CTE + ", paid AS (" + PAYMENTS_SQL + """),
grid AS (
  SELECT cohort_month, COUNT(*) AS n, CAST(UNNEST(generate_series(cohort_month, DATE '2020-12-01', INTERVAL 1 MONTH)) AS DATE) AS month
  FROM cohorts GROUP BY cohort_month),
revenue AS (
  SELECT g.cohort_month, g.month, g.n, CAST(COALESCE((
           SELECT SUM(p.amount) FROM paid p JOIN cohorts c ON c.customer_id = p.customer_id
           WHERE c.cohort_month = g.cohort_month AND date_trunc('month', p.payment_date) = g.month), 0) AS DECIMAL(18,2)) AS revenue
  FROM grid g)
SELECT cohort_month, month, n AS cohort_customers, revenue, CAST(SUM(revenue) OVER w AS DECIMAL(18,2)) AS revenue_to_date,
       CAST(SUM(revenue) OVER w AS DOUBLE) / n AS revenue_per_customer
FROM revenue WINDOW w AS (PARTITION BY cohort_month ORDER BY month)"""


def revenue_bridge(t: SubsTables) -> DataFrame:
    """Why monthly recurring revenue changed, for each month in which any event starts: from
    customers who pay for the first time (new), pay again after a break (returned), pay more
    (expansion), pay less (contraction) or stop paying (lost; both negative).

    The five parts add up to the change in revenue; each amount is rounded on its own. A free
    trial brings nothing, so its customer is new in the month of the first paid plan."""
    steps = monthly_steps(t)
    earlier = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    steps = steps.withColumn("before", F.coalesce(F.sum("revenue_step").over(earlier), F.lit(0)))
    paid_before = F.coalesce(F.max(F.col("before") + F.col("revenue_step") > 0).over(earlier), F.lit(False))
    step, before = F.col("revenue_step"), F.col("before")
    kinds = {
        "new_revenue": (before == 0) & ~F.col("paid_before"), "returned_revenue": (before == 0) & F.col("paid_before"),
        "expansion_revenue": (before > 0) & (step > 0), "contraction_revenue": (step < 0) & (before + step > 0),
        "lost_revenue": (before > 0) & (before + step == 0)}
    months = steps.withColumn("paid_before", paid_before).groupBy("month").agg(
        F.sum(step).alias("change"), *[F.sum(F.when(test, step).otherwise(0)).alias(name) for name, test in kinds.items()])
    closing = F.sum("change").over(Window.orderBy("month"))  # one row for each month
    columns = {"opening_revenue": closing - F.col("change"), **{name: F.col(name) for name in kinds}, "closing_revenue": closing}
    return months.select("month", *[F.round(c / UNITS, 2).cast("decimal(18,2)").alias(name) for name, c in columns.items()])


REVENUE_BRIDGE_SQL = "WITH " + _EVENTS_CTE + """,
states AS (
  SELECT m.month, c.customer_id,
         CAST(COALESCE(CASE WHEN h.plan_id = 3 THEN h.price ELSE h.price * 12 END, 0) * 100 AS BIGINT) AS pays
  FROM months m CROSS JOIN cohorts c LEFT JOIN held h ON h.month = m.month AND h.customer_id = c.customer_id),
moves AS (
  SELECT month, pays, COALESCE(LAG(pays) OVER w, 0) AS before, COALESCE(MAX(pays) OVER (
           PARTITION BY customer_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS most
  FROM states WINDOW w AS (PARTITION BY customer_id ORDER BY month)),
sums AS (
  SELECT month, SUM(before) AS o, SUM(CASE WHEN most = 0 THEN pays ELSE 0 END) AS n,
         SUM(CASE WHEN most > 0 AND before = 0 THEN pays ELSE 0 END) AS r,
         SUM(CASE WHEN before > 0 AND pays > before THEN pays - before ELSE 0 END) AS e,
         SUM(CASE WHEN pays > 0 AND pays < before THEN pays - before ELSE 0 END) AS c,
         SUM(CASE WHEN pays = 0 THEN -before ELSE 0 END) AS l, SUM(pays) AS z
  FROM moves GROUP BY month)
SELECT month, """ + ", ".join(f"CAST(sign({c}) * ((abs({c}) + 6) // 12) / 100.0 AS DECIMAL(18,2))" for c in "onrecl" + "z") + """
FROM sums"""


def plan_survival(t: SubsTables, as_of: dt.date = AS_OF) -> DataFrame:
    """For each plan, the share of customers still on it so many days after they took it, by the
    Kaplan-Meier estimate: customers who are still on the plan on ``as_of`` count for as long as
    they have been watched.

    One row for each plan and number of days after which anyone left it: at_risk (customers who
    stayed at least that long), left_plan and still_on_plan (a share). Taking the same plan again
    continues it, and leaving for any other plan or churn ends it.
    """
    days = known_events(t).where(F.col("start_date") <= F.lit(as_of)) \
        .groupBy("customer_id", "start_date").agg(F.max("plan_id").alias("plan_id"))
    w = Window.partitionBy("customer_id").orderBy("start_date")
    taken = days.withColumn("last_plan", F.lag("plan_id").over(w)).where("last_plan IS NULL OR last_plan <> plan_id")
    stays = taken.withColumn("until", F.lead("start_date").over(w)).where(F.col("plan_id") != CHURN).groupBy(
        "plan_id", F.datediff(F.coalesce("until", F.lit(as_of)), "start_date").alias("days")).agg(
        F.count(F.lit(1)).alias("customers"), F.count("until").alias("left_plan"))
    # from here on, one row for each plan and number of days
    by_days = Window.partitionBy("plan_id").orderBy("days")
    longer = by_days.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    rows = stays.withColumn("at_risk", F.sum("customers").over(longer)).where("left_plan > 0")
    stayed = 1 - F.col("left_plan") / F.col("at_risk")
    return rows.select("plan_id", "days", "at_risk", "left_plan", F.product(stayed).over(by_days).alias("still_on_plan"))


PLAN_SURVIVAL_SQL = "WITH " + _EVENTS_CTE + """,
daily AS (SELECT customer_id, start_date, MAX(plan_id) AS plan_id FROM ev
          WHERE start_date <= DATE '2020-12-31' GROUP BY customer_id, start_date),
taken AS (SELECT * FROM daily QUALIFY plan_id IS DISTINCT FROM LAG(plan_id) OVER (PARTITION BY customer_id ORDER BY start_date)),
stays AS (SELECT plan_id, start_date, LEAD(start_date) OVER (PARTITION BY customer_id ORDER BY start_date) AS until FROM taken),
spans AS (SELECT plan_id, COALESCE(until, DATE '2020-12-31') - start_date AS days, until IS NOT NULL AS gone
          FROM stays WHERE plan_id <> 4),
risk AS (SELECT l.plan_id, l.days, l.n, (SELECT COUNT(*) FROM spans s WHERE s.plan_id = l.plan_id AND s.days >= l.days) AS at_risk
         FROM (SELECT plan_id, days, COUNT(*) AS n FROM spans WHERE gone GROUP BY plan_id, days) l)
SELECT plan_id, days, at_risk, n AS left_plan,
       (SELECT product(1 - b.n / CAST(b.at_risk AS DOUBLE)) FROM risk b WHERE b.plan_id = a.plan_id AND b.days <= a.days)
FROM risk a"""


def subs_revenue_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_bridge(SubsTables.load(spark, tables_dir))


def subs_plan_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan_survival(SubsTables.load(spark, tables_dir))


def subs_monthly_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_metrics(SubsTables.load(spark, tables_dir))


def subs_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention_cohorts(SubsTables.load(spark, tables_dir))


def subs_journey_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journey_paths(SubsTables.load(spark, tables_dir))


def subs_cohort_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort_revenue(SubsTables.load(spark, tables_dir))
