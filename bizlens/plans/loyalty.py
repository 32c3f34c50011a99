"""Restaurant loyalty: spend, visits, favourites, purchases around the join date, points.

Inputs are ``diner_sales`` (one row per item bought, repeats are real purchases),
``diner_menu`` (a fixed lookup) and ``diner_members``. A sale of a product missing from
the menu keeps a NULL name and price.

Scale notes. The menu is a fixed lookup; Catalyst broadcasts it because its scan is
tiny (the size check is Spark's own ``autoBroadcastJoinThreshold``; above it the join
falls back to a shuffle join). Simple per-customer totals are a single partial
aggregation, which combines a hot customer's rows on the map side. Anything that joins
members or orders a customer's purchases first collapses sales to a "sales cube" of
distinct (customer, day, product) with a count, which is bounded by the calendar per
customer however skewed the customer is; joins and windows then run on the cube.

Each query has a DuckDB statement beside it (``*_SQL``) that states the same result over
views named after the tables; the tests compare both.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.functions import fold_name
from bizlens.operators import best_per_group, counted, expand_copies
from bizlens.sources import read_table

BONUS_ITEM = "sushi"
PROMO_DAYS = 7
PROMO_UNTIL = dt.date(2021, 1, 31)


@dataclass(frozen=True)
class DinerTables:
    sales: DataFrame
    menu: DataFrame
    members: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str) -> "DinerTables":
        return cls(read_table(spark, tables_dir, "diner_sales"),
                   read_table(spark, tables_dir, "diner_menu"),
                   read_table(spark, tables_dir, "diner_members"))


# ---------------------------------------------------------------- shared steps

def priced_sales(t: DinerTables) -> DataFrame:
    """Every sale with the menu's name and price (NULL for unknown products)."""
    return t.sales.join(t.menu, "product_id", "left")


def sales_cube(t: DinerTables) -> DataFrame:
    """Distinct (customer_id, order_date, product_id) with their count ``n``, priced.

    Map-side combine collapses repeats first, so a customer holding a large share of
    all sales still yields at most one row per day and product.
    """
    return counted(t.sales, ["customer_id", "order_date", "product_id"]) \
        .join(t.menu, "product_id", "left")


def member_cube(t: DinerTables) -> DataFrame:
    """The sales cube of members only, with their join date."""
    return sales_cube(t).join(t.members, "customer_id", "inner")


def _points_per_unit(name, bonus_item: str):
    return F.when(fold_name(name) == fold_name(F.lit(bonus_item)), F.lit(20)) \
        .otherwise(F.lit(10))


# ---------------------------------------------------------------- queries

def total_spend(t: DinerTables) -> DataFrame:
    """Total amount each customer spent; NULL when none of their sales has a price."""
    return (priced_sales(t).groupBy("customer_id")
            .agg(F.sum("price").cast("bigint").alias("total_spent")))


TOTAL_SPEND_SQL = """
SELECT s.customer_id, CAST(SUM(m.price) AS BIGINT) AS total_spent
FROM diner_sales s LEFT JOIN diner_menu m ON s.product_id = m.product_id
GROUP BY s.customer_id
"""


def visit_days(t: DinerTables) -> DataFrame:
    """Distinct visit days per customer; a NULL date counts as one day of its own."""
    return (t.sales.select("customer_id", "order_date").distinct()
            .groupBy("customer_id").agg(F.count(F.lit(1)).alias("total_visits")))


VISIT_DAYS_SQL = """
SELECT customer_id, COUNT(*) AS total_visits
FROM (SELECT DISTINCT customer_id, order_date FROM diner_sales)
GROUP BY customer_id
"""


def first_item(t: DinerTables, on_first_day: bool = False) -> DataFrame:
    """Earliest purchase date and, independently, the alphabetically first item bought
    (lower case first, then code points). With ``on_first_day`` the item is instead
    the alphabetically first of those bought on the earliest date."""
    name = F.col("product_name")
    key = F.when(name.isNotNull(), F.struct(F.lower(name).alias("k"), name.alias("v")))
    if on_first_day:
        cube = sales_cube(t).where(F.col("order_date").isNotNull())
        first = cube.withColumn("first_day",
                                F.min("order_date").over(Window.partitionBy("customer_id")))
        items = (first.where(F.col("order_date") == F.col("first_day"))
                 .groupBy("customer_id").agg(F.min(key).alias("_m"))
                 .select("customer_id", F.col("_m.v").alias("menu_item")))
        dates = t.sales.groupBy("customer_id").agg(F.min("order_date").alias("order_date"))
        return dates.join(items, "customer_id", "left") \
            .select("customer_id", "order_date", "menu_item")
    # Collapse to (customer, product) with a hash aggregate first; the struct minimum
    # (a sort-based aggregate) then sees at most one row per product.
    per_product = t.sales.groupBy("customer_id", "product_id") \
        .agg(F.min("order_date").alias("order_date"))
    return (per_product.join(t.menu, "product_id", "left").groupBy("customer_id")
            .agg(F.min("order_date").alias("order_date"), F.min(key).alias("_m"))
            .select("customer_id", "order_date", F.col("_m.v").alias("menu_item")))


FIRST_ITEM_SQL = """
SELECT s.customer_id, MIN(s.order_date) AS order_date,
       FIRST(m.product_name ORDER BY lower(m.product_name), m.product_name)
         FILTER (WHERE m.product_name IS NOT NULL) AS menu_item
FROM diner_sales s LEFT JOIN diner_menu m ON s.product_id = m.product_id
GROUP BY s.customer_id
"""


def top_item(t: DinerTables) -> DataFrame:
    """The most bought product id (ties: smallest id) with its sale count."""
    counts = t.sales.groupBy("product_id").agg(F.count(F.lit(1)).alias("total_bought"))
    return (counts.orderBy(F.desc("total_bought"), F.asc("product_id")).limit(1)
            .join(t.menu, "product_id", "left")
            .select("product_name", "total_bought"))


TOP_ITEM_SQL = """
SELECT m.product_name, c.total_bought
FROM (SELECT product_id, COUNT(*) AS total_bought FROM diner_sales GROUP BY product_id
      ORDER BY total_bought DESC, product_id LIMIT 1) c
LEFT JOIN diner_menu m ON c.product_id = m.product_id
"""


def favourite_item(t: DinerTables) -> DataFrame:
    """Each customer's most bought item name (names exact; ties: smallest name)."""
    per_product = counted(t.sales, ["customer_id", "product_id"]) \
        .join(t.menu, "product_id", "left")
    per_name = (per_product.groupBy("customer_id", "product_name")
                .agg(F.sum(F.when(F.col("product_name").isNotNull(), F.col("n"))
                           .otherwise(0)).cast("bigint").alias("total_item")))
    ranked = per_name.select(
        "customer_id", "product_name", "total_item",
        (-F.col("total_item")).alias("neg"),
        F.col("product_name").isNull().alias("unnamed"))
    return best_per_group(ranked, ["customer_id"], ["neg", "unnamed", "product_name"],
                          carry=["total_item"]) \
        .select("customer_id", "product_name", "total_item")


FAVOURITE_ITEM_SQL = """
SELECT customer_id, product_name, total_item FROM (
  SELECT s.customer_id, m.product_name, COUNT(m.product_name) AS total_item,
         ROW_NUMBER() OVER (PARTITION BY s.customer_id
                            ORDER BY COUNT(m.product_name) DESC,
                                     m.product_name ASC NULLS LAST) AS rn
  FROM diner_sales s LEFT JOIN diner_menu m ON s.product_id = m.product_id
  GROUP BY s.customer_id, m.product_name)
WHERE rn = 1
"""


def _first_member_sale(t: DinerTables, keep, latest: bool = False) -> DataFrame:
    cube = member_cube(t).where(F.col("order_date").isNotNull() & keep) \
        .withColumn("_tie", -F.col("product_id") if latest else F.col("product_id"))
    best = best_per_group(cube, ["customer_id", "join_date"], ["order_date", "_tie"],
                          carry=["product_id"], largest=latest)
    return (best.join(t.menu, "product_id", "left")
            .select("customer_id", "order_date", "join_date", "product_name"))


def first_after_join(t: DinerTables) -> DataFrame:
    """Each member's first purchase strictly after the join day (ties: smallest id)."""
    return _first_member_sale(t, F.col("order_date") > F.col("join_date"))


FIRST_AFTER_JOIN_SQL = """
SELECT customer_id, order_date, join_date, product_name FROM (
  SELECT s.customer_id, s.order_date, b.join_date, m.product_name,
         ROW_NUMBER() OVER (PARTITION BY s.customer_id
                            ORDER BY s.order_date, s.product_id) AS rn
  FROM diner_sales s JOIN diner_members b ON s.customer_id = b.customer_id
  LEFT JOIN diner_menu m ON s.product_id = m.product_id
  WHERE s.order_date > b.join_date)
WHERE rn = 1
"""


def item_before_join(t: DinerTables, latest_before: bool = False) -> DataFrame:
    """Each member's earliest purchase on or before the join day (ties: smallest id).
    With ``latest_before``: the latest purchase strictly before the join day."""
    if latest_before:
        return _first_member_sale(t, F.col("order_date") < F.col("join_date"), latest=True)
    return _first_member_sale(t, F.col("order_date") <= F.col("join_date"))


ITEM_BEFORE_JOIN_SQL = FIRST_AFTER_JOIN_SQL.replace(
    "s.order_date > b.join_date", "s.order_date <= b.join_date")


def item_just_before_join(t: DinerTables) -> DataFrame:
    """The distinct products each member bought on their last visit before joining."""
    cube = member_cube(t).where(F.col("order_date") < F.col("join_date"))
    last = F.max("order_date").over(Window.partitionBy("customer_id"))
    return (cube.select("customer_id", "order_date", "product_name",
                        last.alias("last_day"))
            .where(F.col("order_date") == F.col("last_day"))
            .select("customer_id", "order_date", "product_name"))


ITEM_JUST_BEFORE_JOIN_SQL = """
WITH before AS (
  SELECT s.customer_id, s.order_date, s.product_id
  FROM diner_sales s JOIN diner_members b ON s.customer_id = b.customer_id
  WHERE s.order_date < b.join_date),
last_day AS (SELECT customer_id, MAX(order_date) AS d FROM before GROUP BY customer_id)
SELECT x.customer_id, x.order_date, m.product_name
FROM (SELECT DISTINCT b.customer_id, b.order_date, b.product_id
      FROM before b JOIN last_day l ON b.customer_id = l.customer_id AND b.order_date = l.d) x
LEFT JOIN diner_menu m ON x.product_id = m.product_id
"""


def member_spend(t: DinerTables, before_join: bool = False) -> DataFrame:
    """Amount each member spent from the join day onward (``before_join``: strictly
    before it)."""
    if before_join:
        return spend_before_join(t).select("customer_id", "total_spent")
    cube = member_cube(t).where(F.col("order_date") >= F.col("join_date"))
    return (cube.groupBy("customer_id")
            .agg(F.sum(F.col("price") * F.col("n")).cast("bigint").alias("total_spent")))


MEMBER_SPEND_SQL = """
SELECT s.customer_id, CAST(SUM(m.price) AS BIGINT) AS total_spent
FROM diner_sales s JOIN diner_members b ON s.customer_id = b.customer_id
LEFT JOIN diner_menu m ON s.product_id = m.product_id
WHERE s.order_date >= b.join_date
GROUP BY s.customer_id
"""


def spend_before_join(t: DinerTables) -> DataFrame:
    """Items bought and amount spent by each member strictly before joining."""
    cube = member_cube(t).where(F.col("order_date") < F.col("join_date"))
    return (cube.groupBy("customer_id")
            .agg(F.sum("n").cast("bigint").alias("total_items"),
                 F.sum(F.col("price") * F.col("n")).cast("bigint").alias("total_spent")))


SPEND_BEFORE_JOIN_SQL = """
SELECT s.customer_id, COUNT(*) AS total_items, CAST(SUM(m.price) AS BIGINT) AS total_spent
FROM diner_sales s JOIN diner_members b ON s.customer_id = b.customer_id
LEFT JOIN diner_menu m ON s.product_id = m.product_id
WHERE s.order_date < b.join_date
GROUP BY s.customer_id
"""


def points(t: DinerTables, bonus_item: str = BONUS_ITEM) -> DataFrame:
    """Ten points per unit of price, twenty for the bonus item (name compared
    ignoring case and trailing spaces)."""
    earned = F.col("price") * _points_per_unit(F.col("product_name"), bonus_item)
    return (priced_sales(t).groupBy("customer_id")
            .agg(F.sum(earned).cast("bigint").alias("points")))


POINTS_SQL = """
SELECT s.customer_id,
       CAST(SUM(m.price * CASE WHEN lower(rtrim(m.product_name)) = 'sushi'
                               THEN 20 ELSE 10 END) AS BIGINT) AS points
FROM diner_sales s LEFT JOIN diner_menu m ON s.product_id = m.product_id
GROUP BY s.customer_id
"""


def _promo_cube(t: DinerTables, bonus_item: str, promo_days: int) -> DataFrame:
    cube = sales_cube(t).join(t.members, "customer_id", "left")
    in_promo = F.col("order_date").between(
        F.col("join_date"), F.date_add(F.col("join_date"), promo_days))
    unit = F.when(in_promo, F.lit(20)).otherwise(
        _points_per_unit(F.col("product_name"), bonus_item))
    return cube.withColumn("earned", F.col("price") * unit * F.col("n"))


def promo_points(t: DinerTables, bonus_item: str = BONUS_ITEM,
                 promo_days: int = PROMO_DAYS) -> DataFrame:
    """Points with double points on everything from the join day through
    ``promo_days`` days later; everyone else earns as in ``points``."""
    return (_promo_cube(t, bonus_item, promo_days).groupBy("customer_id")
            .agg(F.sum("earned").cast("bigint").alias("points")))


PROMO_POINTS_SQL = """
SELECT s.customer_id,
       CAST(SUM(m.price * CASE
         WHEN s.order_date BETWEEN b.join_date AND b.join_date + 7 THEN 20
         WHEN lower(rtrim(m.product_name)) = 'sushi' THEN 20 ELSE 10 END) AS BIGINT) AS points
FROM diner_sales s LEFT JOIN diner_members b ON s.customer_id = b.customer_id
LEFT JOIN diner_menu m ON s.product_id = m.product_id
GROUP BY s.customer_id
"""


def promo_points_until(t: DinerTables, bonus_item: str = BONUS_ITEM,
                       promo_days: int = PROMO_DAYS,
                       until: dt.date = PROMO_UNTIL) -> DataFrame:
    """``promo_points`` counting only sales dated on or before ``until``."""
    cube = _promo_cube(t, bonus_item, promo_days) \
        .where(F.col("order_date") <= F.lit(until))
    return cube.groupBy("customer_id").agg(F.sum("earned").cast("bigint").alias("points"))


PROMO_POINTS_UNTIL_SQL = PROMO_POINTS_SQL.replace(
    "GROUP BY s.customer_id", "WHERE s.order_date <= DATE '2021-01-31'\nGROUP BY s.customer_id")


def _flagged(sales: DataFrame, members: DataFrame) -> DataFrame:
    """Sales (single or collapsed) with whether the customer was a member at the time."""
    joined = sales.join(members, "customer_id", "left")
    member = F.when(F.col("join_date").isNull() | (F.col("order_date") < F.col("join_date")),
                    F.lit("N")).otherwise(F.lit("Y"))
    return joined.withColumn("member", member)


def member_flag(t: DinerTables) -> DataFrame:
    """Every sale (repeats kept) with name, price and whether the customer was a
    member at the time ('Y' from the join day on; a member's undated sale is 'Y')."""
    return _flagged(priced_sales(t), t.members) \
        .select("customer_id", "order_date", "product_name", "price", "member")


MEMBER_FLAG_SQL = """
SELECT s.customer_id, s.order_date, m.product_name, m.price,
       CASE WHEN b.join_date IS NULL OR s.order_date < b.join_date THEN 'N' ELSE 'Y' END
         AS member
FROM diner_sales s LEFT JOIN diner_members b ON s.customer_id = b.customer_id
LEFT JOIN diner_menu m ON s.product_id = m.product_id
"""


def member_ranking(t: DinerTables) -> DataFrame:
    """``member_flag`` plus, on member-time sales, the rank of the sale's date among the
    customer's member-time sales (undated first; equal dates share a rank with gaps).

    rank = 1 + the number of the customer's member-time sales on earlier dates: a
    running sum of cube counts over a range frame on the day number, so one window over
    the (calendar-bounded) cube replaces a per-day aggregate and a join back."""
    flagged = _flagged(sales_cube(t), t.members)
    day = F.coalesce(F.datediff("order_date", F.lit("1970-01-01").cast("date")),
                     F.lit(-(1 << 30)))
    earlier = (Window.partitionBy("customer_id", "member").orderBy(day)
               .rangeBetween(Window.unboundedPreceding, -1))
    ranked = flagged.withColumn(
        "ranking", F.when(F.col("member") == "Y",
                          (F.coalesce(F.sum("n").over(earlier), F.lit(0)) + 1).cast("bigint")))
    return (expand_copies(ranked)
            .select("customer_id", "order_date", "product_name", "price", "member",
                    "ranking"))


MEMBER_RANKING_SQL = """
WITH sold AS (SELECT *, COALESCE(order_date, DATE '0001-01-01') AS day FROM (""" + MEMBER_FLAG_SQL + """)),
member_days AS (
  SELECT customer_id, day, COUNT(*) AS items FROM sold WHERE member = 'Y' GROUP BY customer_id, day)
SELECT customer_id, order_date, product_name, price, member,
       CASE WHEN member = 'Y' THEN 1 + COALESCE((
         SELECT CAST(SUM(items) AS BIGINT) FROM member_days d
         WHERE d.customer_id = sold.customer_id AND d.day < sold.day), 0) END AS ranking
FROM sold
"""


# ---------------------------------------------------------------- jobs over a tables folder

def diner_total_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return total_spend(DinerTables.load(spark, tables_dir))


def diner_visit_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visit_days(DinerTables.load(spark, tables_dir))


def diner_first_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_item(DinerTables.load(spark, tables_dir))


def diner_top_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_item(DinerTables.load(spark, tables_dir))


def diner_favourite_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    return favourite_item(DinerTables.load(spark, tables_dir))


def diner_first_after_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_after_join(DinerTables.load(spark, tables_dir))


def diner_item_before_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_before_join(DinerTables.load(spark, tables_dir))


def diner_item_just_before_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_just_before_join(DinerTables.load(spark, tables_dir))


def diner_member_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return member_spend(DinerTables.load(spark, tables_dir))


def diner_spend_before_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend_before_join(DinerTables.load(spark, tables_dir))


def diner_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return points(DinerTables.load(spark, tables_dir))


def diner_promo_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return promo_points(DinerTables.load(spark, tables_dir))


def diner_promo_points_until(spark: SparkSession, tables_dir: str) -> DataFrame:
    return promo_points_until(DinerTables.load(spark, tables_dir))


def diner_member_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return member_flag(DinerTables.load(spark, tables_dir))


def diner_member_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return member_ranking(DinerTables.load(spark, tables_dir))
