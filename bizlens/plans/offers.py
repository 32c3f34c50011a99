"""Restaurant marketing: what membership changes, which items sell together, and who buys most.

All jobs first fold sales to visits (a customer on a day), which the calendar and the menu
bound however many rows a customer has. What follows works on counts of equal visits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.plans.loyalty import DinerTables, priced_sales

SPAN_DAYS = 30


def join_effect(t: DinerTables, span_days: int = SPAN_DAYS) -> DataFrame:
    """Visits and spending per member in the days before joining and in as many days after,
    for spans of ``span_days``, twice that, and so on.

    A member counts in a span if the sales table covers it on both sides, also without a sale.
    The join day is the first day after. A longer span contains the shorter ones, so each visit
    is added once, in the first span that reaches it, and taken off after the last span in
    which its member is observed. Running sums over the spans do the rest.
    """
    first, last = (t.sales.agg(f("order_date")).scalar() for f in (F.min, F.max))
    covered = F.least(F.datediff("join_date", first), F.datediff(last, "join_date") + 1)
    members = t.members.select(
        "customer_id", "join_date", F.floor(covered / span_days).cast("int").alias("spans")).where("spans >= 1")
    visits = priced_sales(t).where(F.col("order_date").isNotNull()) \
        .groupBy("customer_id", "order_date").agg(F.coalesce(F.sum("price"), F.lit(0)).alias("spend"))
    day = F.datediff("order_date", "join_date")
    near = visits.join(members, "customer_id").select(
        "spans", "spend", (day >= 0).alias("after"),
        F.when(day >= 0, F.floor(day / span_days) + 1).otherwise(F.ceil(-day / span_days)).cast("int").alias("span"))
    added = near.where("span <= spans").groupBy("spans", "span").agg(
        F.count_if(~F.col("after")).alias("visits_before"), F.count_if("after").alias("visits_after"),
        F.sum(F.when(~F.col("after"), F.col("spend"))).alias("spend_before"),
        F.sum(F.when(F.col("after"), F.col("spend"))).alias("spend_after"))
    joined = members.groupBy("spans").agg(F.count(F.lit(1)).alias("members")).withColumn("span", F.lit(1))
    # from here on, one row for each pair of spans at most
    sums = ["members", "visits_before", "visits_after", "spend_before", "spend_after"]
    both = joined.unionByName(added, allowMissingColumns=True).fillna(0, sums)
    ends = F.explode(F.array(F.struct("span", F.lit(1).alias("sign")),
                             F.struct((F.col("spans") + 1).alias("span"), F.lit(-1).alias("sign"))))
    steps = both.select(*sums, ends.alias("at")).groupBy("at.span").agg(
        *[F.sum(F.col(c) * F.col("at.sign")).alias(c) for c in sums])
    spans = members.agg(F.max("spans").alias("most")).where("most >= 1").select(
        F.explode(F.sequence(F.lit(1), "most")).alias("span"))
    w = Window.orderBy("span")
    totals = spans.join(steps, "span", "left").select(
        "span", *[F.sum(F.coalesce(c, F.lit(0))).over(w).alias(c) for c in sums])
    return totals.select((F.col("span") * span_days).cast("int").alias("span_days"), "members",
                         *[(F.col(c).cast("double") / F.col("members")).alias(c) for c in sums[1:]])


JOIN_EFFECT_SQL = """
WITH reach AS (SELECT MIN(order_date) AS lo, MAX(order_date) AS hi FROM diner_sales),
observed AS (
  SELECT g.d AS span_days, m.customer_id, m.join_date
  FROM diner_members m, reach r, range(30, 36500, 30) g(d)
  WHERE m.join_date - CAST(g.d AS INTEGER) >= r.lo AND m.join_date + CAST(g.d AS INTEGER) - 1 <= r.hi),
sales AS (
  SELECT o.span_days, s.customer_id, s.order_date, p.price, s.order_date >= o.join_date AS after
  FROM observed o JOIN diner_sales s ON s.customer_id = o.customer_id
   AND s.order_date BETWEEN o.join_date - CAST(o.span_days AS INTEGER) AND o.join_date + CAST(o.span_days AS INTEGER) - 1
  LEFT JOIN diner_menu p ON p.product_id = s.product_id),
sums AS (
  SELECT span_days, COUNT(DISTINCT (customer_id, order_date)) FILTER (WHERE NOT after) AS vb,
         COUNT(DISTINCT (customer_id, order_date)) FILTER (WHERE after) AS va,
         SUM(price) FILTER (WHERE NOT after) AS sb, SUM(price) FILTER (WHERE after) AS sa
  FROM sales GROUP BY span_days),
sizes AS (SELECT span_days, COUNT(*) AS members FROM observed GROUP BY span_days)
SELECT CAST(z.span_days AS INTEGER) AS span_days, members,
       COALESCE(vb, 0) / CAST(members AS DOUBLE) AS visits_before, COALESCE(va, 0) / CAST(members AS DOUBLE) AS visits_after,
       COALESCE(sb, 0) / CAST(members AS DOUBLE) AS spend_before, COALESCE(sa, 0) / CAST(members AS DOUBLE) AS spend_after
FROM sizes z LEFT JOIN sums s ON s.span_days = z.span_days"""


def bought_together(t: DinerTables) -> DataFrame:
    """Every pair of menu items that share a visit: how many visits hold both, their share of
    all visits (support), and how much more often than by chance that is (lift).

    Visits with the same items are counted first. Only distinct baskets are split into pairs,
    so a usual order costs the same however often it is placed.
    """
    baskets = (t.sales.where(F.col("order_date").isNotNull())
               .join(t.menu.select("product_id"), "product_id", "left_semi")
               .groupBy("customer_id", "order_date").agg(F.sort_array(F.collect_set("product_id")).alias("items"))
               .groupBy("items").agg(F.count(F.lit(1)).alias("visits")))
    single = baskets.select("visits", F.explode("items").alias("product_id")) \
        .groupBy("product_id").agg(F.sum("visits").alias("visits")).join(t.menu, "product_id")
    pairs = baskets.select("visits", "items", F.explode("items").alias("product_a")) \
        .select("visits", "product_a", F.explode(F.filter("items", lambda x: x > F.col("product_a"))).alias("product_b")) \
        .groupBy("product_a", "product_b").agg(F.sum("visits").alias("visits_together"))
    for side in ("a", "b"):
        pairs = pairs.join(single.select(F.col("product_id").alias(f"product_{side}"), F.col("product_name").alias(f"name_{side}"),
                                         F.col("visits").cast("double").alias(f"visits_{side}")), f"product_{side}")
    together = F.col("visits_together").cast("double")
    every = baskets.agg(F.sum("visits").cast("double")).scalar()
    return pairs.select("product_a", "product_b", "name_a", "name_b", "visits_together", (together / every).alias("support"),
                        (together * every / (F.col("visits_a") * F.col("visits_b"))).alias("lift"))


BOUGHT_TOGETHER_SQL = """
WITH bought AS (
  SELECT DISTINCT s.customer_id, s.order_date, s.product_id, m.product_name
  FROM diner_sales s JOIN diner_menu m ON m.product_id = s.product_id WHERE s.order_date IS NOT NULL),
n AS (SELECT CAST(COUNT(DISTINCT (customer_id, order_date)) AS DOUBLE) AS visits FROM bought),
each AS (SELECT product_id, COUNT(*) AS visits FROM bought GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, MIN(a.product_name) AS name_a, MIN(b.product_name) AS name_b,
       COUNT(*) AS visits_together, COUNT(*) / MIN(n.visits) AS support,
       COUNT(*) * MIN(n.visits) / (MIN(x.visits) * MIN(y.visits)) AS lift
FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.order_date = b.order_date AND a.product_id < b.product_id
JOIN each x ON x.product_id = a.product_id JOIN each y ON y.product_id = b.product_id CROSS JOIN n
GROUP BY a.product_id, b.product_id"""


def customer_scores(t: DinerTables) -> DataFrame:
    """Every customer's last visit, number of visits and spending, each with a score from 1 to 5:
    one more than the number of quintile limits (over all customers) that it exceeds. Customers
    who are equal in something get the same score for it. Undated sales are ignored."""
    customers = (priced_sales(t).where(F.col("order_date").isNotNull())
                 .groupBy("customer_id", "order_date").agg(F.sum("price").alias("spend"))
                 .groupBy("customer_id").agg(F.max("order_date").alias("last_visit"), F.count(F.lit(1)).alias("visits"),
                                             F.coalesce(F.sum("spend"), F.lit(0)).alias("spend")))
    measures = {"recency": F.unix_date("last_visit"), "frequency": F.col("visits"), "monetary": F.col("spend")}
    limits = customers.agg(F.struct(*[F.percentile(c, [0.2, 0.4, 0.6, 0.8]).alias(name) for name, c in measures.items()])).scalar()

    def score(name: str, value: Column) -> Column:
        return (F.size(F.filter(F.col("limits")[name], lambda limit: value > limit)) + 1).alias(name)

    return customers.withColumn("limits", limits).select(
        "customer_id", "last_visit", "visits", "spend", *[score(name, value) for name, value in measures.items()])


CUSTOMER_SCORES_SQL = """
WITH c AS (
  SELECT s.customer_id, MAX(s.order_date) AS last_visit, COUNT(DISTINCT s.order_date) AS visits,
         CAST(COALESCE(SUM(m.price), 0) AS BIGINT) AS spend, MAX(s.order_date) - DATE '1970-01-01' AS day
  FROM diner_sales s LEFT JOIN diner_menu m ON m.product_id = s.product_id WHERE s.order_date IS NOT NULL GROUP BY s.customer_id),
limits AS (
  SELECT UNNEST(quantile_cont(day, [0.2, 0.4, 0.6, 0.8])) AS r, UNNEST(quantile_cont(visits, [0.2, 0.4, 0.6, 0.8])) AS f,
         UNNEST(quantile_cont(spend, [0.2, 0.4, 0.6, 0.8])) AS m FROM c)
SELECT customer_id, last_visit, visits, spend, 1 + (SELECT COUNT(*) FROM limits WHERE day > r) AS recency,
       1 + (SELECT COUNT(*) FROM limits WHERE visits > f) AS frequency, 1 + (SELECT COUNT(*) FROM limits WHERE spend > m) AS monetary
FROM c"""


def diner_customer_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_scores(DinerTables.load(spark, tables_dir))


def diner_join_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return join_effect(DinerTables.load(spark, tables_dir))


def diner_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bought_together(DinerTables.load(spark, tables_dir))
