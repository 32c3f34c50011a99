"""Bank: node allocation, stay lengths, transactions, balances and data provisioning.

Inputs: ``customer_nodes`` (stays of a customer on a node; the open stay ends
9999-12-31) and ``customer_transactions`` (deposits add, purchases and withdrawals
subtract; types are compared trimmed and lower-cased; a NULL amount changes nothing).

Scale notes. One customer may hold a large share of all transactions, so nothing here
runs a window over a customer's raw rows. Transactions are first aggregated to a daily
net per (customer, day), which bounds every customer by the calendar, in as many partitions
as the size of the table asks for, so that a task's memory does not grow with it; running
balances, month grids and interest all work on those daily rows, and per-transaction output
is joined back on (customer, day), which spreads the hot customer over its days (adaptive
execution splits any remaining skewed partition).
Balances are piecewise constant between transaction days, so daily interest is summed
per segment and month instead of per calendar day. Only compounding, where each balance
depends on the one before, leaves Spark's expressions: Spark groups each customer's
(calendar-bounded) daily nets into one row, and an Arrow-batched numpy step leads a batch
of customers from transaction to transaction. Exact percentiles use Spark's ``percentile``,
whose partial buffers hold distinct values with counts.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.functions import epoch_day, norm_type, trunc_div
from bizlens.sources import read_table

OPEN_END = dt.date(9999, 12, 31)
YEAR = 2020
YEAR_END = dt.date(2020, 12, 31)
ANNUAL_RATE = 0.06
PERCENTILES = (0.5, 0.8, 0.95)
APPROX_ACCURACY = 10_000
TASK_ROWS = 500_000


@dataclass(frozen=True)
class BankTables:
    nodes: DataFrame
    txns: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str) -> "BankTables":
        return cls(read_table(spark, tables_dir, "customer_nodes"),
                   read_table(spark, tables_dir, "customer_transactions"))

    @cached_property
    def num_txns(self) -> int:
        return self.txns.count()


def dealt(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` dealt out by its keys. From ``rows``, the size of the table that it comes from,
    follow so many partitions that each task has about ``TASK_ROWS`` rows to sort or group,
    however large the table is. A small table gets the session's number of partitions."""
    parts = -(-rows // TASK_ROWS)
    small = parts <= df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(*keys) if small else df.repartition(parts, *keys)


# ---------------------------------------------------------------- node allocation

def closed_stays(t: BankTables) -> DataFrame:
    return (t.nodes.where(F.col("end_date") != F.lit(OPEN_END))
            .withColumn("days", F.datediff("end_date", "start_date")))


def nodes_by_region_id(t: BankTables, regions: DataFrame) -> DataFrame:
    """Allocation rows per region with its name, in id order; regions without rows, and
    rows of unknown regions, are left out."""
    return (nodes_by_region(t).join(regions, "region_id").orderBy("region_id")
            .select("region_id", "region_name", F.col("num_nodes").alias("total_nodes")))


NODES_BY_REGION_ID_SQL = """
SELECT n.region_id, r.region_name, COUNT(*) AS total_nodes
FROM customer_nodes n JOIN regions r ON n.region_id = r.region_id
GROUP BY n.region_id, r.region_name ORDER BY n.region_id"""


def nodes_by_region_named(t: BankTables, regions: DataFrame) -> DataFrame:
    """Allocation rows per region name; regions that share a name count together."""
    return (nodes_by_region(t).join(regions, "region_id").groupBy("region_name")
            .agg(F.sum("num_nodes").alias("num_nodes")))


NODES_BY_REGION_NAMED_SQL = """
SELECT r.region_name, COUNT(*) AS num_nodes
FROM customer_nodes n JOIN regions r ON n.region_id = r.region_id GROUP BY r.region_name"""


def unique_nodes(t: BankTables) -> DataFrame:
    return t.nodes.agg(F.count_distinct("node_id").alias("unique_nodes"))


UNIQUE_NODES_SQL = "SELECT COUNT(DISTINCT node_id) AS unique_nodes FROM customer_nodes"


def nodes_by_region(t: BankTables) -> DataFrame:
    """Allocation rows per region (allocations, not distinct nodes)."""
    return t.nodes.groupBy("region_id").agg(F.count(F.lit(1)).alias("num_nodes"))


NODES_BY_REGION_SQL = """
SELECT region_id, COUNT(*) AS num_nodes FROM customer_nodes GROUP BY region_id"""


def distinct_nodes_by_region(t: BankTables) -> DataFrame:
    return t.nodes.groupBy("region_id").agg(F.count_distinct("node_id").alias("num_nodes"))


DISTINCT_NODES_BY_REGION_SQL = """
SELECT region_id, COUNT(DISTINCT node_id) AS num_nodes FROM customer_nodes GROUP BY region_id"""


def customers_by_region(t: BankTables) -> DataFrame:
    return t.nodes.groupBy("region_id") \
        .agg(F.count_distinct("customer_id").alias("num_customers"))


CUSTOMERS_BY_REGION_SQL = """
SELECT region_id, COUNT(DISTINCT customer_id) AS num_customers
FROM customer_nodes GROUP BY region_id"""


def avg_stay(t: BankTables) -> DataFrame:
    """Truncated mean length in days of closed stays."""
    s = closed_stays(t).agg(F.sum("days").alias("s"), F.count(F.lit(1)).alias("c"))
    return s.select(trunc_div(F.col("s"), F.col("c")).alias("avg_days"))


AVG_STAY_SQL = """
SELECT CAST(CASE WHEN COUNT(*) = 0 THEN NULL
                 WHEN SUM(d) >= 0 THEN SUM(d) // COUNT(*)
                 ELSE -((-SUM(d)) // COUNT(*)) END AS BIGINT) AS avg_days
FROM (SELECT end_date - start_date AS d FROM customer_nodes
      WHERE end_date <> DATE '9999-12-31')"""


def _percentile_columns(p: Column) -> list[Column]:
    return [p[i].cast("double").alias(n) for i, n in enumerate(["median", "p80", "p95"])]


def stay_percentiles(t: BankTables) -> DataFrame:
    """Exact, linearly interpolated median, 80th and 95th percentile of closed stay
    lengths per region."""
    agg = closed_stays(t).groupBy("region_id").agg(
        F.percentile(F.col("days"), list(PERCENTILES)).alias("p"))
    return agg.select("region_id", *_percentile_columns(F.col("p")))


STAY_PERCENTILES_SQL = """
SELECT region_id, q[1] AS median, q[2] AS p80, q[3] AS p95
FROM (SELECT region_id, quantile_cont(end_date - start_date, [0.5, 0.8, 0.95]) AS q
      FROM customer_nodes WHERE end_date <> DATE '9999-12-31' GROUP BY region_id)"""


def region_report(t: BankTables, regions: DataFrame) -> DataFrame:
    """Headline figures of each named region: allocations, distinct nodes and customers, and
    the exact median, 80th and 95th percentile of closed stays (NULL without any). A customer
    who moved counts in each region; rows of unknown regions are left out.

    One pass gives all of them. Only customers are counted as a distinct aggregate. A region's
    few node ids are a set, so no copy of the rows is made for each distinct column."""
    days = F.when(F.col("end_date") != F.lit(OPEN_END), F.datediff("end_date", "start_date"))
    figures = t.nodes.groupBy("region_id").agg(
        F.count(F.lit(1)).alias("num_allocations"), F.size(F.collect_set("node_id")).cast("bigint").alias("num_nodes"),
        F.count_distinct("customer_id").alias("num_customers"), F.percentile(days, list(PERCENTILES)).alias("p"))
    return figures.join(regions.select(F.col("region_id").cast("int").alias("region_id"), "region_name"), "region_id").select(
        "region_id", "region_name", "num_allocations", "num_nodes", "num_customers", *_percentile_columns(F.col("p")))


REGION_REPORT_SQL = """
SELECT n.region_id, r.region_name, COUNT(*) AS num_allocations, COUNT(DISTINCT n.node_id) AS num_nodes,
       COUNT(DISTINCT n.customer_id) AS num_customers,
       quantile_cont(n.end_date - n.start_date, 0.5) FILTER (WHERE n.end_date <> DATE '9999-12-31') AS median,
       quantile_cont(n.end_date - n.start_date, 0.8) FILTER (WHERE n.end_date <> DATE '9999-12-31') AS p80,
       quantile_cont(n.end_date - n.start_date, 0.95) FILTER (WHERE n.end_date <> DATE '9999-12-31') AS p95
FROM customer_nodes n JOIN regions r ON n.region_id = r.region_id GROUP BY n.region_id, r.region_name"""


def stay_percentiles_approx(t: BankTables, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Greenwald-Khanna sketch percentiles (rank error about 1/accuracy); each value
    is one of the region's observed stay lengths."""
    agg = closed_stays(t).groupBy("region_id").agg(
        F.percentile_approx(F.col("days"), list(PERCENTILES), accuracy).alias("p"))
    return agg.select("region_id", *_percentile_columns(F.col("p")))


# ---------------------------------------------------------------- transactions

def typed_txns(t: BankTables) -> DataFrame:
    """Transactions with the normalised type and the signed effect on the balance."""
    kind = norm_type(F.col("txn_type"))
    amount = F.coalesce(F.col("txn_amount"), F.lit(0))
    signed = (F.when(kind == "deposit", amount)
              .when(kind.isin("purchase", "withdrawal"), -amount)
              .otherwise(F.lit(0))).cast("bigint")
    return t.txns.select("customer_id", "txn_date", kind.alias("txn_type"), "txn_amount",
                         signed.alias("signed_amount"))


def daily_net(t: BankTables) -> DataFrame:
    """Signed total per (customer, day): at most one row per customer and day."""
    txns = typed_txns(t).select("customer_id", "txn_date", "signed_amount")
    return dealt(txns, t.num_txns, "customer_id", "txn_date").groupBy("customer_id", "txn_date") \
        .agg(F.sum("signed_amount").alias("net"))


def customer_nets(t: BankTables) -> DataFrame:
    """The daily nets with all days of a customer in one partition, so that windows and sums
    by customer need no further shuffle."""
    return dealt(daily_net(t), t.num_txns, "customer_id")


def daily_balances(t: BankTables) -> DataFrame:
    """End-of-day balance on each day a customer has a transaction."""
    w = (Window.partitionBy("customer_id").orderBy("txn_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return customer_nets(t).withColumn("balance", F.sum("net").over(w).cast("bigint"))


def report_months(t: BankTables, year: int = YEAR) -> DataFrame:
    """First days of the calendar months of ``year`` holding any transaction (at most
    twelve rows)."""
    d = F.col("txn_date")
    return (t.txns.where(d.between(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31))))
            .select(F.trunc(d, "month").alias("month")).distinct())


def txn_type_summary(t: BankTables) -> DataFrame:
    return typed_txns(t).groupBy("txn_type").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("txn_amount").cast("bigint").alias("total_amount"))


TXNS_CTE = """
txns AS (
  SELECT customer_id, txn_date, lower(trim(txn_type)) AS txn_type, txn_amount,
         CAST(CASE WHEN lower(trim(txn_type)) = 'deposit' THEN COALESCE(txn_amount, 0)
                   WHEN lower(trim(txn_type)) IN ('purchase', 'withdrawal')
                     THEN -COALESCE(txn_amount, 0)
                   ELSE 0 END AS BIGINT) AS signed_amount
  FROM customer_transactions),
daily AS (SELECT customer_id, txn_date, SUM(signed_amount) AS net FROM txns GROUP BY 1, 2),
balances AS (
  SELECT customer_id, txn_date, net,
         SUM(net) OVER (PARTITION BY customer_id ORDER BY txn_date) AS balance FROM daily),
months AS (
  SELECT DISTINCT CAST(date_trunc('month', txn_date) AS DATE) AS month FROM txns
  WHERE txn_date BETWEEN DATE '2020-01-01' AND DATE '2020-12-31')"""

TXN_TYPE_SUMMARY_SQL = "WITH " + TXNS_CTE + """
SELECT txn_type, COUNT(*) AS txn_count, CAST(SUM(txn_amount) AS BIGINT) AS total_amount
FROM txns GROUP BY txn_type"""


def avg_deposits(t: BankTables) -> DataFrame:
    """Mean over depositing customers of their deposit count and deposit total."""
    deposits = typed_txns(t).where(F.col("txn_type") == "deposit")
    per_customer = deposits.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum("txn_amount"), F.lit(0)).alias("amount"))
    return per_customer.agg(F.avg("n").alias("avg_deposit_count"),
                            F.avg("amount").cast("double").alias("avg_deposit_amount"))


AVG_DEPOSITS_SQL = "WITH " + TXNS_CTE + """
SELECT AVG(n) AS avg_deposit_count, AVG(amount) AS avg_deposit_amount
FROM (SELECT customer_id, COUNT(*) AS n, COALESCE(SUM(txn_amount), 0) AS amount
      FROM txns WHERE txn_type = 'deposit' GROUP BY customer_id)"""


def monthly_active(t: BankTables) -> DataFrame:
    """Per month, customers with more than one deposit and at least one purchase or
    withdrawal in that month."""
    typed = typed_txns(t)
    kind = F.col("txn_type")
    per = typed.groupBy(F.trunc("txn_date", "month").alias("month"), "customer_id").agg(
        F.count_if(kind == "deposit").alias("dep"),
        F.count_if(kind.isin("purchase", "withdrawal")).alias("out"))
    active = (F.col("dep") > 1) & (F.col("out") >= 1)
    return per.groupBy("month").agg(F.count_if(active).alias("customers"))


MONTHLY_ACTIVE_SQL = "WITH " + TXNS_CTE + """
SELECT month, COUNT(*) FILTER (WHERE dep > 1 AND out >= 1) AS customers
FROM (SELECT CAST(date_trunc('month', txn_date) AS DATE) AS month, customer_id,
             COUNT(*) FILTER (WHERE txn_type = 'deposit') AS dep,
             COUNT(*) FILTER (WHERE txn_type IN ('purchase', 'withdrawal')) AS out
      FROM txns GROUP BY 1, 2)
GROUP BY month"""


def running_balance(t: BankTables) -> DataFrame:
    """Every transaction with its signed effect and the customer's end-of-day balance
    on its date (transactions of one day have no order)."""
    balances = daily_balances(t).select("customer_id", "txn_date",
                                        F.col("balance").alias("running_balance"))
    return typed_txns(t).join(balances, ["customer_id", "txn_date"], "inner") \
        .select("customer_id", "txn_date", "txn_type", "txn_amount", "signed_amount",
                "running_balance")


RUNNING_BALANCE_SQL = "WITH " + TXNS_CTE + """
SELECT x.customer_id, x.txn_date, x.txn_type, x.txn_amount, x.signed_amount,
       CAST(b.balance AS BIGINT) AS running_balance
FROM txns x JOIN balances b ON x.customer_id = b.customer_id AND x.txn_date = b.txn_date"""


def balance_stats(t: BankTables) -> DataFrame:
    """Min, mean and max end-of-day balance over each customer's transaction days."""
    return daily_balances(t).groupBy("customer_id").agg(
        F.min("balance").alias("min_balance"), F.avg("balance").alias("avg_balance"),
        F.max("balance").alias("max_balance"))


BALANCE_STATS_SQL = "WITH " + TXNS_CTE + """
SELECT customer_id, CAST(MIN(balance) AS BIGINT) AS min_balance,
       AVG(balance) AS avg_balance, CAST(MAX(balance) AS BIGINT) AS max_balance
FROM balances GROUP BY customer_id"""


# ---------------------------------------------------------------- monthly balances

def _last_report_month(t: BankTables) -> Column:
    return report_months(t).agg(F.max("month")).scalar()


def _in_report_months(df: DataFrame, t: BankTables) -> DataFrame:
    """Rows whose ``month`` is reported. The months are one value of at most twelve dates,
    so no rows are shuffled by month."""
    months = report_months(t).agg(F.collect_set("month")).scalar()
    return df.where(F.array_contains(months, F.col("month")))


def month_grid(t: BankTables) -> DataFrame:
    """Per customer, every calendar month from their first transaction month to the
    table's last report month, with the closing balance at each month end (months
    without transactions carry the balance over: each row of a month with transactions is
    repeated until the next). Bounded by months per customer."""
    monthly = customer_nets(t).where("txn_date IS NOT NULL") \
        .groupBy("customer_id", F.trunc("txn_date", "month").alias("since")).agg(F.sum("net").alias("net"))
    # Customers who start after the last report month have no months.
    last = _last_report_month(t)
    w = Window.partitionBy("customer_id").orderBy("since")
    held = monthly.select(
        "customer_id", "since", F.add_months(F.lead("since").over(w), -1).alias("until"),
        F.sum("net").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("bigint").alias("closing_balance"))
    return held.where(F.col("since") <= last).select("customer_id", F.explode(F.sequence(
        F.col("since"), F.least(F.col("until"), last), F.expr("INTERVAL 1 MONTH"))).alias("month"), "closing_balance")


def closing_balance(t: BankTables) -> DataFrame:
    """Each customer's closing balance at the end of every report month from their
    first transaction month to the last month of the table."""
    grid = _in_report_months(month_grid(t), t)
    return grid.select("customer_id", F.last_day("month").alias("month_end"),
                       "closing_balance")


CLOSING_BALANCE_SQL = "WITH " + TXNS_CTE + """,
cust AS (SELECT customer_id, MIN(txn_date) AS first_day FROM txns GROUP BY customer_id)
SELECT c.customer_id, last_day(m.month) AS month_end,
       CAST((SELECT SUM(x.signed_amount) FROM txns x WHERE x.customer_id = c.customer_id
             AND x.txn_date <= last_day(m.month)) AS BIGINT) AS closing_balance
FROM cust c JOIN months m ON m.month >= CAST(date_trunc('month', c.first_day) AS DATE)"""


def balance_growth_share(t: BankTables) -> DataFrame:
    """Percent of customers whose closing balance grew by more than 5% from their
    first month to the last month of the table (first month positive). NULL without
    customers."""
    grid = closing_balance(t)
    per = grid.groupBy("customer_id").agg(
        F.min_by("closing_balance", "month_end").alias("first"),
        F.max_by("closing_balance", "month_end").alias("last"))
    grew = (F.col("first") > 0) & (F.col("last") * 100 > F.col("first") * 105)
    customers = t.txns.agg(F.count_distinct("customer_id")).scalar()
    return per.agg(F.count_if(grew).alias("g")).select(
        (F.lit(100.0) * F.col("g") / F.nullif(customers, F.lit(0))).alias("pct_customers"))


BALANCE_GROWTH_SHARE_SQL = "WITH " + TXNS_CTE + """,
cust AS (SELECT customer_id, MIN(txn_date) AS first_day FROM txns GROUP BY customer_id),
closing AS (
  SELECT c.customer_id, m.month,
         (SELECT SUM(x.signed_amount) FROM txns x WHERE x.customer_id = c.customer_id
            AND x.txn_date <= last_day(m.month)) AS bal
  FROM cust c JOIN months m ON m.month >= CAST(date_trunc('month', c.first_day) AS DATE)),
per AS (SELECT customer_id, arg_min(bal, month) AS first, arg_max(bal, month) AS last
        FROM closing GROUP BY customer_id)
SELECT 100.0 * COUNT(*) FILTER (WHERE first > 0 AND last * 100 > first * 105) / COUNT(*)
         AS pct_customers
FROM per"""


def allocation_prev_month(t: BankTables) -> DataFrame:
    """Data per month when every customer gets their positive closing balance of the
    previous month (customers without a balance by then get nothing)."""
    grid = month_grid(t)
    contrib = grid.select(F.add_months("month", 1).alias("month"),
                          F.greatest(F.col("closing_balance"), F.lit(0)).alias("c"))
    per_month = contrib.groupBy("month").agg(F.sum("c").alias("data_required"))
    return (report_months(t).join(per_month, "month", "left")
            .select("month", F.coalesce("data_required", F.lit(0)).cast("bigint")
                    .alias("data_required")))


ALLOCATION_PREV_MONTH_SQL = "WITH " + TXNS_CTE + """
SELECT m.month,
       CAST(COALESCE((SELECT SUM(greatest(b.bal, 0)) FROM (
          SELECT x.customer_id, SUM(x.signed_amount) AS bal FROM txns x
          WHERE x.txn_date < m.month GROUP BY x.customer_id) b), 0) AS BIGINT)
         AS data_required
FROM months m"""


def allocation_avg_30d(t: BankTables, window_days: int = 30) -> DataFrame:
    """Data per month when every customer gets the positive mean of their end-of-day
    balances over the ``window_days`` days before the month (0 before their first
    transaction).

    The sum of those balances is ``window_days`` times the balance carried into the
    month (the previous month's closing balance), minus, for each day ``d`` inside the
    window, ``net(d) * (window_days - (month_start - d))``: the part of the window
    that came before that day's transactions. So each daily net touches at most the two
    months whose window holds it, and the carried balances come from the month grid."""
    months = report_months(t)
    carried = month_grid(t).select(
        "customer_id", F.add_months("month", 1).alias("month"),
        (F.col("closing_balance") * F.lit(window_days)).alias("part"))
    month_of_day = F.trunc("txn_date", "month")
    recent = customer_nets(t).select(
        "customer_id", "txn_date", "net",
        F.explode(F.array(F.add_months(month_of_day, 1), F.add_months(month_of_day, 2)))
        .alias("month"))
    gap = F.datediff(F.col("month"), F.col("txn_date"))
    recent = recent.where(gap < window_days).select(
        "customer_id", "month", (-F.col("net") * (F.lit(window_days) - gap)).alias("part")) \
        .groupBy("customer_id", "month").agg(F.sum("part").alias("part"))
    parts = dealt(_in_report_months(carried.unionByName(recent), t), t.num_txns, "customer_id")
    per = parts.groupBy("month", "customer_id").agg(F.sum("part").alias("s"))
    contrib = per.select("month", F.greatest(F.col("s") / F.lit(float(window_days)),
                                             F.lit(0.0)).alias("c"))
    per_month = contrib.groupBy("month").agg(F.sum("c").alias("data_required"))
    return (months.join(per_month, "month", "left")
            .select("month", F.coalesce("data_required", F.lit(0.0)).cast("double")
                    .alias("data_required")))


ALLOCATION_AVG_30D_SQL = "WITH " + TXNS_CTE + """,
cust AS (SELECT customer_id, MIN(txn_date) AS first_day FROM txns GROUP BY customer_id),
days AS (
  SELECT m.month, c.customer_id, CAST(m.month - CAST(g.k AS INTEGER) AS DATE) AS d
  FROM months m JOIN cust c ON c.first_day < m.month, range(1, 31) g(k)),
bal AS (
  SELECT d.month, d.customer_id, COALESCE(b.balance, 0) AS balance
  FROM days d ASOF LEFT JOIN balances b
    ON b.customer_id = d.customer_id AND b.txn_date <= d.d),
per AS (SELECT month, customer_id, greatest(SUM(balance) / 30.0, 0) AS c
        FROM bal GROUP BY month, customer_id)
SELECT m.month, CAST(COALESCE(SUM(p.c), 0) AS DOUBLE) AS data_required
FROM months m LEFT JOIN per p ON p.month = m.month GROUP BY m.month"""


def allocation_realtime(t: BankTables) -> DataFrame:
    """Data per month when allocation follows the balance in real time, sized by each
    customer's peak end-of-day balance in the month (from their first transaction on):
    the larger of the balance carried into the month and the balances on its
    transaction days (the carried balance counts only while no transaction of the
    month has happened yet)."""
    grid = month_grid(t)
    w = Window.partitionBy("customer_id").orderBy("month")
    peaks_in_month = daily_balances(t).groupBy(
        "customer_id", F.trunc("txn_date", "month").alias("month")) \
        .agg(F.max("balance").alias("month_max"), F.min("txn_date").alias("first_txn"))
    joined = (grid.withColumn("carried", F.lag("closing_balance").over(w))
              .join(peaks_in_month, ["customer_id", "month"], "left"))
    # The carried balance is an end-of-day balance of the month only on the days
    # before the month's first transaction, so not when that falls on the 1st.
    carried_shown = F.col("first_txn").isNull() | (F.col("first_txn") > F.col("month"))
    joined = joined.withColumn("carried", F.when(carried_shown, F.col("carried")))
    contrib = joined.select("month", F.greatest(
        F.greatest(F.col("carried"), F.col("month_max")), F.lit(0)).alias("c"))
    per_month = contrib.groupBy("month").agg(F.sum("c").alias("data_required"))
    return (report_months(t).join(per_month, "month", "left")
            .select("month", F.coalesce("data_required", F.lit(0)).cast("bigint")
                    .alias("data_required")))


ALLOCATION_REALTIME_SQL = "WITH " + TXNS_CTE + """,
cust AS (SELECT customer_id, MIN(txn_date) AS first_day FROM txns GROUP BY customer_id),
days AS (
  SELECT m.month, c.customer_id, CAST(g.d AS DATE) AS d
  FROM months m JOIN cust c ON c.first_day <= last_day(m.month),
       generate_series(greatest(m.month, c.first_day), last_day(m.month), INTERVAL 1 DAY) g(d)),
bal AS (
  SELECT d.month, d.customer_id, b.balance
  FROM days d ASOF JOIN balances b ON b.customer_id = d.customer_id AND b.txn_date <= d.d),
per AS (SELECT month, customer_id, greatest(MAX(balance), 0) AS c FROM bal
        GROUP BY month, customer_id)
SELECT m.month, CAST(COALESCE(SUM(p.c), 0) AS BIGINT) AS data_required
FROM months m LEFT JOIN per p ON p.month = m.month GROUP BY m.month"""


# ---------------------------------------------------------------- interest

def daily_interest(t: BankTables, annual_rate: float = ANNUAL_RATE,
                   year_end: dt.date = YEAR_END) -> DataFrame:
    """Simple daily interest per month on positive end-of-day balances, from each
    customer's first transaction through ``year_end`` (not added to the balance).

    The balance holds from a transaction day to the day before the next one, so each
    such segment adds ``max(0, balance) * days in month`` per month it overlaps."""
    w = Window.partitionBy("customer_id").orderBy("txn_date")
    end = F.lit(year_end)
    seg = (daily_balances(t)
           .withColumn("seg_end", F.coalesce(F.date_sub(F.lead("txn_date").over(w), 1), end))
           .withColumn("seg_end", F.least(F.col("seg_end"), end))
           .where(F.col("seg_end") >= F.col("txn_date")))
    months = seg.select(
        "balance", "txn_date", "seg_end",
        F.explode(F.sequence(F.trunc("txn_date", "month"), F.trunc("seg_end", "month"),
                             F.expr("INTERVAL 1 MONTH"))).alias("month"))
    days = F.datediff(F.least(F.col("seg_end"), F.last_day("month")),
                      F.greatest(F.col("txn_date"), F.col("month"))) + 1
    weighted = months.select(
        "month", (F.greatest(F.col("balance"), F.lit(0)) * days).alias("balance_days"))
    per_month = weighted.groupBy("month").agg(F.sum("balance_days").alias("s"))
    report = report_months(t)
    return (report.join(per_month, "month", "left")
            .select("month", (F.coalesce(F.col("s"), F.lit(0)).cast("double")
                              * F.lit(annual_rate) / F.lit(365.0)).alias("interest")))


DAILY_INTEREST_SQL = "WITH " + TXNS_CTE + """,
cust AS (SELECT customer_id, MIN(txn_date) AS first_day FROM txns GROUP BY customer_id),
days AS (
  SELECT c.customer_id, CAST(g.d AS DATE) AS d
  FROM cust c, generate_series(c.first_day, DATE '2020-12-31', INTERVAL 1 DAY) g(d)),
bal AS (
  SELECT d.d, b.balance FROM days d ASOF JOIN balances b
    ON b.customer_id = d.customer_id AND b.txn_date <= d.d)
SELECT m.month, CAST(COALESCE(SUM(greatest(bal.balance, 0)), 0) AS DOUBLE) * 0.06 / 365.0
         AS interest
FROM months m LEFT JOIN bal ON CAST(date_trunc('month', bal.d) AS DATE) = m.month
GROUP BY m.month"""


def _compound_months(annual_rate: float, year: int, end_day: int):
    """Arrow-batch function: the interest of each month of ``year`` over a batch of customers
    (each row one customer with the days and nets of their transactions, in order).

    Between transactions a balance grows by a fixed factor each day if it is positive, and
    stays if not. So one step leads from a transaction day to the next, for all customers at
    once, and the interest of any days in between is a difference of two powers. Memory and
    time depend on the number of transaction days, not on how far back they go."""
    growth = 1 + annual_rate / 365.0
    epoch = np.datetime64("1970-01-01")
    starts = (np.arange(f"{year}-01", f"{year + 1}-02", dtype="datetime64[M]").astype("datetime64[D]") - epoch).astype(np.int64)

    def run(batches):
        for batch in batches:
            column = batch.column("nets")
            sizes = np.asarray(pc.list_value_length(column))
            flat = column.flatten()
            days, nets = (np.asarray(flat.field(c)) for c in ("day", "net"))
            begin = np.cumsum(sizes) - sizes
            until = np.append(days[1:], end_day + 1)
            until[begin + sizes - 1] = end_day + 1
            until = np.maximum(np.minimum(until, end_day + 1), days)
            order = np.argsort(-sizes, kind="stable")
            base, balance = np.zeros(len(days)), np.zeros(len(order))
            for step in range(int(sizes.max(initial=0))):
                at = begin[order[:np.searchsorted(-sizes[order], -step)]] + step  # customers with that many days
                base[at] = balance[:len(at)] + nets[at]
                balance[:len(at)] = np.where(base[at] > 0, base[at] * growth ** (until[at] - days[at]), base[at])
            earning = base > 0
            days, until, base = days[earning], until[earning], base[earning]
            grown = [growth ** (np.clip(start, days, until) - days) for start in starts]
            interest = [float((base * (b - a)).sum()) for a, b in zip(grown, grown[1:])]
            yield pa.record_batch([pa.array(range(1, 13), pa.int32()), pa.array(interest[:12])], names=["m", "interest"])
    return run


def daily_interest_compound(t: BankTables, annual_rate: float = ANNUAL_RATE,
                            year_end: dt.date = YEAR_END) -> DataFrame:
    """Daily compounding interest per month: b(d) = b(d-1) + net(d) + i(d) with
    i(d) = max(0, b(d-1) + net(d)) * rate / 365, from each customer's first
    transaction through ``year_end``.

    Whether a balance earns depends on all before it, so no window can express the
    recurrence. Spark groups each customer's daily nets into one row (bounded by the
    calendar), an Arrow-batched numpy step follows a whole batch of customers from
    transaction to transaction, and Spark adds up the batches' monthly sums."""
    per_customer = customer_nets(t).groupBy("customer_id").agg(F.sort_array(F.collect_list(
        F.struct(epoch_day(F.col("txn_date")).alias("day"), F.col("net").cast("double").alias("net")))).alias("nets"))
    end_day = (year_end - dt.date(1970, 1, 1)).days
    partial = per_customer.select("nets").mapInArrow(
        _compound_months(annual_rate, year_end.year, end_day), "m int, interest double")
    per_month = partial.groupBy("m").agg(F.sum("interest").alias("interest"))
    report = report_months(t).withColumn("m", F.month("month"))
    return (report.join(per_month, "m", "left")
            .select("month", F.coalesce("interest", F.lit(0.0)).cast("double")
                    .alias("interest")))


DAILY_INTEREST_COMPOUND_SQL = "WITH RECURSIVE " + TXNS_CTE + """,
cust AS (SELECT customer_id, MIN(txn_date) AS first_day FROM txns GROUP BY customer_id),
rec AS (
  SELECT c.customer_id, c.first_day AS d,
         greatest(CAST(COALESCE(n.net, 0) AS DOUBLE), 0) * 0.06 / 365.0 AS i,
         CAST(COALESCE(n.net, 0) AS DOUBLE)
           + greatest(CAST(COALESCE(n.net, 0) AS DOUBLE), 0) * 0.06 / 365.0 AS b
  FROM cust c LEFT JOIN daily n ON n.customer_id = c.customer_id AND n.txn_date = c.first_day
  UNION ALL
  SELECT r.customer_id, CAST(r.d + 1 AS DATE),
         greatest(r.b + COALESCE(n.net, 0), 0) * 0.06 / 365.0,
         r.b + COALESCE(n.net, 0) + greatest(r.b + COALESCE(n.net, 0), 0) * 0.06 / 365.0
  FROM rec r LEFT JOIN daily n ON n.customer_id = r.customer_id
                              AND n.txn_date = CAST(r.d + 1 AS DATE)
  WHERE r.d < DATE '2020-12-31')
SELECT m.month, CAST(COALESCE(SUM(r.i), 0) AS DOUBLE) AS interest
FROM months m LEFT JOIN rec r ON CAST(date_trunc('month', r.d) AS DATE) = m.month
GROUP BY m.month"""


def provisioning_report(t: BankTables) -> DataFrame:
    """Data to provision in each month under every option side by side; an option that needs
    nothing in a month shows 0.

    The transactions are read once. What all options need is each customer's net of a day,
    so these are stored in the checkpoint folder, and stand in for the transactions from
    then on."""
    nets = daily_net(t).select("customer_id", "txn_date", F.lit("deposit").alias("txn_type"),
                               F.col("net").cast("bigint").alias("txn_amount")).checkpoint()
    daily = BankTables(t.nodes, nets)
    options = {"prev_month": allocation_prev_month, "avg_30d": allocation_avg_30d, "realtime": allocation_realtime,
               "simple_interest": daily_interest, "compound_interest": daily_interest_compound}
    report = report_months(daily)
    for name, option in options.items():
        report = report.join(option(daily).toDF("month", name), "month", "left")  # at most twelve rows
    return report


PROVISIONING_REPORT_SQL = f"""
SELECT a.month, a.data_required AS prev_month, b.data_required AS avg_30d, c.data_required AS realtime,
       d.interest AS simple_interest, e.interest AS compound_interest
FROM ({ALLOCATION_PREV_MONTH_SQL}) a JOIN ({ALLOCATION_AVG_30D_SQL}) b ON a.month = b.month
JOIN ({ALLOCATION_REALTIME_SQL}) c ON a.month = c.month JOIN ({DAILY_INTEREST_SQL}) d ON a.month = d.month
JOIN ({DAILY_INTEREST_COMPOUND_SQL}) e ON a.month = e.month"""


# ---------------------------------------------------------------- jobs over a tables folder

def _t(spark: SparkSession, tables_dir: str) -> BankTables:
    return BankTables.load(spark, tables_dir)


def bank_unique_nodes(spark, tables_dir):
    return unique_nodes(_t(spark, tables_dir))


def bank_nodes_by_region(spark, tables_dir):
    return nodes_by_region(_t(spark, tables_dir))


def bank_distinct_nodes_by_region(spark, tables_dir):
    return distinct_nodes_by_region(_t(spark, tables_dir))


def bank_customers_by_region(spark, tables_dir):
    return customers_by_region(_t(spark, tables_dir))


def bank_avg_stay(spark, tables_dir):
    return avg_stay(_t(spark, tables_dir))


def bank_stay_percentiles(spark, tables_dir):
    return stay_percentiles(_t(spark, tables_dir))


def bank_region_report(spark, tables_dir):
    return region_report(_t(spark, tables_dir), read_table(spark, tables_dir, "regions"))


def bank_stay_percentiles_approx(spark, tables_dir):
    return stay_percentiles_approx(_t(spark, tables_dir))


def bank_txn_type_summary(spark, tables_dir):
    return txn_type_summary(_t(spark, tables_dir))


def bank_avg_deposits(spark, tables_dir):
    return avg_deposits(_t(spark, tables_dir))


def bank_monthly_active(spark, tables_dir):
    return monthly_active(_t(spark, tables_dir))


def bank_closing_balance(spark, tables_dir):
    return closing_balance(_t(spark, tables_dir))


def bank_nodes_by_region_id(spark, tables_dir):
    return nodes_by_region_id(_t(spark, tables_dir), read_table(spark, tables_dir, "regions"))


def bank_nodes_by_region_named(spark, tables_dir):
    return nodes_by_region_named(_t(spark, tables_dir), read_table(spark, tables_dir, "regions"))


def bank_balance_growth_share(spark, tables_dir):
    return balance_growth_share(_t(spark, tables_dir))


def bank_running_balance(spark, tables_dir):
    return running_balance(_t(spark, tables_dir))


def bank_balance_stats(spark, tables_dir):
    return balance_stats(_t(spark, tables_dir))


def bank_allocation_prev_month(spark, tables_dir):
    return allocation_prev_month(_t(spark, tables_dir))


def bank_allocation_avg_30d(spark, tables_dir):
    return allocation_avg_30d(_t(spark, tables_dir))


def bank_allocation_realtime(spark, tables_dir):
    return allocation_realtime(_t(spark, tables_dir))


def bank_daily_interest(spark, tables_dir):
    return daily_interest(_t(spark, tables_dir))


def bank_daily_interest_compound(spark, tables_dir):
    return daily_interest_compound(_t(spark, tables_dir))


def bank_provisioning_report(spark, tables_dir):
    return provisioning_report(_t(spark, tables_dir))
