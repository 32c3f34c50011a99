"""Bank storage planning: the data that each node must hold when data moves with its customer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.plans.allocation import TXNS_CTE, YEAR, BankTables, daily_balances, dealt, report_months

NODE = ["region_id", "node_id"]


def _by_month(spans: DataFrame, reported: Column, year: int) -> DataFrame:
    """Spans of days (``first`` to ``last``) cut at the months of the year that are reported.
    The months are one value, so no rows are shuffled by month, of which there are few."""
    first = F.greatest("first", F.lit(dt.date(year, 1, 1)))
    last = F.least("last", F.lit(dt.date(year, 12, 31)))
    cut = spans.withColumn("first", first).withColumn("last", last).where("first <= last").withColumn(
        "month", F.explode(F.sequence(F.trunc("first", "month"), F.trunc("last", "month"), F.expr("INTERVAL 1 MONTH"))))
    return cut.where(F.array_contains(reported, F.col("month"))).withColumn("first", F.greatest("first", "month")) \
        .withColumn("last", F.least("last", F.last_day("month")))


def node_load(t: BankTables, year: int = YEAR) -> DataFrame:
    """The highest load of each node in each month that has a transaction, and the first day
    with that load. A customer's data on a day is their balance at its end (none if negative or
    before the first transaction), held by every node that they are on.

    Stays and balances are cut at the months before they are joined, so a busy customer's rows
    meet month by month. No row is made for a day: a balance held on a node adds to its load
    when it begins and is taken off when it ends, and running sums over these steps give the load.
    """
    reported = report_months(t, year).agg(F.collect_set("month")).scalar()  # twelve at most
    rows = max(t.num_txns, t.nodes.count())
    # repeated stays, and all but the longest of those that start together, go before the window
    stays = _by_month(t.nodes.select("customer_id", *NODE, F.col("start_date").alias("first"), F.col("end_date").alias("last"))
                      .where("first <= last"), reported, year)
    stays = dealt(stays, rows, "customer_id", "month") \
        .groupBy("customer_id", "month", *NODE, "first").agg(F.max("last").alias("last"))
    earlier = Window.partitionBy("customer_id", "month", *NODE).orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    stays = stays.withColumn("first", F.greatest("first", F.date_add(F.max("last").over(earlier), 1))).where("first <= last")

    following = F.lead("txn_date").over(Window.partitionBy("customer_id").orderBy("txn_date"))
    held = daily_balances(t).select(
        "customer_id", F.col("balance").alias("data"), F.col("txn_date").alias("first"),
        F.coalesce(F.date_sub(following, 1), F.lit(dt.date(year, 12, 31))).alias("last")).where("data > 0")
    held = _by_month(held, reported, year).select(
        "customer_id", "month", "data", F.col("first").alias("since"), F.col("last").alias("until"))

    both = stays.join(dealt(held, rows, "customer_id", "month"), ["customer_id", "month"]).where("since <= last AND first <= until")
    steps = both.select(*NODE, "month", F.explode(F.array(
        F.struct(F.greatest("first", "since").alias("day"), F.col("data").alias("step")),
        F.struct(F.date_add(F.least("last", "until"), 1).alias("day"), (-F.col("data")).alias("step")))).alias("at")) \
        .select(*NODE, "month", "at.day", "at.step").where("day <= last_day(month)")
    # every node starts each month from zero, also one that holds nothing
    zero = t.nodes.select(*NODE).distinct().select(*NODE, F.explode(reported).alias("month")) \
        .select(*NODE, "month", F.col("month").alias("day"), F.lit(0).alias("step"))
    days = steps.unionByName(zero).groupBy(*NODE, "month", "day").agg(F.sum("step").alias("step"))
    # at most one row for each day of the month
    load = days.withColumn("load", F.sum("step").over(Window.partitionBy(*NODE, "month").orderBy("day")).cast("bigint"))
    best = F.max(F.struct("load", (-F.unix_date("day")).alias("early")))
    return load.groupBy(*NODE, "month").agg(best.alias("peak")).select(
        *NODE, "month", F.col("peak.load").alias("peak_load"), F.date_from_unix_date(-F.col("peak.early")).alias("peak_date"))


NODE_LOAD_SQL = "WITH " + TXNS_CTE + """,
days AS (SELECT month, CAST(UNNEST(generate_series(month, last_day(month), INTERVAL 1 DAY)) AS DATE) AS day FROM months),
present AS (
  SELECT DISTINCT n.customer_id, n.region_id, n.node_id, d.month, d.day
  FROM customer_nodes n JOIN days d ON d.day BETWEEN n.start_date AND n.end_date),
held AS (
  SELECT p.region_id, p.node_id, p.month, p.day, greatest(b.balance, 0) AS data
  FROM present p ASOF JOIN balances b ON b.customer_id = p.customer_id AND b.txn_date <= p.day),
loads AS (
  SELECT n.region_id, n.node_id, d.month, d.day, COALESCE(h.data, 0) AS load
  FROM (SELECT DISTINCT region_id, node_id FROM customer_nodes) n CROSS JOIN days d
  LEFT JOIN (SELECT region_id, node_id, day, SUM(data) AS data FROM held GROUP BY ALL) h
    ON h.region_id = n.region_id AND h.node_id = n.node_id AND h.day = d.day)
SELECT region_id, node_id, month, CAST(load AS BIGINT) AS peak_load, day AS peak_date
FROM loads QUALIFY ROW_NUMBER() OVER (PARTITION BY region_id, node_id, month ORDER BY load DESC, day) = 1"""


def bank_node_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return node_load(BankTables.load(spark, tables_dir))
