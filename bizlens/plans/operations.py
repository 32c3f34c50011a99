r"""Table operations and column transforms, each as a short job over the domain tables.

The suites compose these operations; the jobs here show each one on its own, over whole
tables, so that it can be run, timed and checked by itself: table rewrites (update a
column where a predicate holds, turn sentinels into NULL, strip units, retype),
projections and predicates, joins (date-bounded, lateral split, exists flag, anti
join, scalar subquery, list lookup), aggregates, window-style results, set operations
and column transforms.

Two window-style results are written as aggregates joined back to the rows (the value
of the whole partition on each row): a percentile or count over a partition with
millions of rows would otherwise put that whole partition in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions import (DISTANCE_UNITS, DURATION_UNITS, format_2dp, minutes_crossed,
                               norm_type, null_if_sentinel, parse_id_list, strip_ws,
                               sunday_week_of_year, trunc_div)
from bizlens.operators import counted, expand_copies, with_list_names
from bizlens.plans import allocation, delivery, loyalty, subscriptions
from bizlens.sources import TableStore, read_table
from bizlens.sources.store import new_version_name

_RUNNER_TEXT = ["pickup_time", "distance", "duration", "cancellation"]


def update_where(df: DataFrame, column: str, value: Column, predicate: Column) -> DataFrame:
    """``column`` set to ``value`` on rows where ``predicate`` holds; other rows keep
    their value. A projection, so it runs in the scan stage."""
    return df.withColumn(column, F.when(predicate, value).otherwise(F.col(column)))


def strip_units(c: Column, units: tuple[str, ...]) -> Column:
    """Text with a trailing unit (in any case, and the spaces around it) removed."""
    alternatives = "|".join(sorted(units, key=len, reverse=True))
    return F.regexp_replace(strip_ws(c), rf"(?i)\s*(?:{alternatives})$", "")


# ---------------------------------------------------------------- table rewrites

def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every column of the node-stay table."""
    return read_table(spark, tables_dir, "customer_nodes")


TABLE_SCAN_SQL = "SELECT * FROM customer_nodes"


def table_materialize(spark: SparkSession, tables_dir: str,
                      store_root: str | None = None) -> DataFrame:
    """Store a query result as a new table (fails if the name exists): the sales cube
    (distinct customer, day and product with a count) under a name unique to this run."""
    cube = counted(read_table(spark, tables_dir, "diner_sales"),
                   ["customer_id", "order_date", "product_id"])
    name = "diner_sales_cube_" + new_version_name().replace("-", "_")
    return TableStore(spark, store_root).create(cube, name)


TABLE_MATERIALIZE_SQL = """
SELECT customer_id, order_date, product_id, COUNT(*) AS n
FROM diner_sales GROUP BY customer_id, order_date, product_id"""


def table_update_where(spark: SparkSession, tables_dir: str,
                       store_root: str | None = None) -> DataFrame:
    """Rewrite the deliveries table with ``cancellation`` set to NULL where it holds
    a sentinel; every other row and column is unchanged."""
    d = read_table(spark, tables_dir, "runner_orders")
    sentinel = F.col("cancellation").isNotNull() & null_if_sentinel(F.col("cancellation")).isNull()
    updated = update_where(d, "cancellation", F.lit(None).cast("string"), sentinel)
    return TableStore(spark, store_root).replace(updated, "runner_orders_updated")


TABLE_UPDATE_WHERE_SQL = """
SELECT order_id, runner_id, pickup_time, distance, duration,
       CASE WHEN lower(trim(cancellation)) IN ('', 'null') THEN NULL ELSE cancellation END
         AS cancellation
FROM runner_orders"""


def null_sentinels(d: DataFrame, columns: list[str]) -> DataFrame:
    return d.withColumns({c: null_if_sentinel(F.col(c)) for c in columns})


def table_null_sentinels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries with '', 'null' and NULL all as NULL in the four text columns."""
    return null_sentinels(read_table(spark, tables_dir, "runner_orders"), _RUNNER_TEXT)


TABLE_NULL_SENTINELS_SQL = """
SELECT order_id, runner_id,
       CASE WHEN lower(trim(pickup_time)) IN ('', 'null') THEN NULL ELSE pickup_time END AS pickup_time,
       CASE WHEN lower(trim(distance)) IN ('', 'null') THEN NULL ELSE distance END AS distance,
       CASE WHEN lower(trim(duration)) IN ('', 'null') THEN NULL ELSE duration END AS duration,
       CASE WHEN lower(trim(cancellation)) IN ('', 'null') THEN NULL ELSE cancellation END
         AS cancellation
FROM runner_orders"""


def table_strip_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries with the unit text removed from distance and duration (still text)."""
    d = null_sentinels(read_table(spark, tables_dir, "runner_orders"), _RUNNER_TEXT)
    return d.withColumns({"distance": strip_units(F.col("distance"), DISTANCE_UNITS),
                          "duration": strip_units(F.col("duration"), DURATION_UNITS)})


TABLE_STRIP_UNITS_SQL = r"""
WITH d AS (""" + TABLE_NULL_SENTINELS_SQL + r""")
SELECT order_id, runner_id, pickup_time,
       regexp_replace(trim(distance), '\s*(?:km)$', '') AS distance,
       regexp_replace(trim(duration), '\s*(?:minutes|minute|mins|min)$', '') AS duration,
       cancellation
FROM d"""


def table_retype(spark: SparkSession, tables_dir: str,
                 store_root: str | None = None) -> DataFrame:
    """The unit-free deliveries retyped (timestamp, doubles) and stored as a new
    version; a value that does not convert fails the job."""
    typed = table_strip_units(spark, tables_dir).withColumns({
        "pickup_time": F.to_timestamp_ntz(F.col("pickup_time"), F.lit("yyyy-MM-dd HH:mm:ss")),
        "distance": F.col("distance").cast("double"),
        "duration": F.col("duration").cast("double")})
    return TableStore(spark, store_root).replace(typed, "runner_orders_typed")


TABLE_RETYPE_SQL = delivery.CLEAN_DELIVERIES_SQL


# ---------------------------------------------------------------- projections and filters

def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every subscription event with aliased plan details and derived date parts."""
    t = subscriptions.SubsTables.load(spark, tables_dir)
    return (t.subscriptions.join(t.plans, "plan_id", "left")
            .select("*", F.year("start_date").alias("start_year"),
                    F.month("start_date").alias("start_month"))
            .withColumnRenamed("plan_name", "plan"))


PROJECT_COLUMNS_SQL = """
SELECT s.plan_id, s.customer_id, s.start_date, p.plan_name AS plan, p.price,
       year(s.start_date) AS start_year, month(s.start_date) AS start_month
FROM subscriptions s LEFT JOIN subscription_plans p ON s.plan_id = p.plan_id"""


def filter_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed stays that lasted a week or more, or that end before they start (the
    dirty rows), using =, <>, <, >= with AND and OR."""
    n = read_table(spark, tables_dir, "customer_nodes")
    closed = n.end_date != F.lit(allocation.OPEN_END)
    days = F.datediff("end_date", "start_date")
    return n.where(closed & ((days >= 7) | (n.end_date < n.start_date)))


FILTER_COMPARE_SQL = """
SELECT * FROM customer_nodes
WHERE end_date <> DATE '9999-12-31'
  AND (end_date - start_date >= 7 OR end_date < start_date)"""


def filter_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned deliveries that have a pickup time, distance and duration.

    A measure is non-NULL after cleaning exactly when its raw text is not a NULL
    spelling (unreadable text fails the job), so the filter tests the raw text; a
    filter on the parsed columns would be pushed below the projection and repeat the
    parsing in it."""
    raw = read_table(spark, tables_dir, "runner_orders")
    present = [null_if_sentinel(F.col(c)).isNotNull()
               for c in ("pickup_time", "distance", "duration")]
    return delivery.clean_deliveries(raw.where(present[0] & present[1] & present[2]))


FILTER_NULL_SQL = "WITH " + delivery.DELIVERIES_CTE + """
SELECT * FROM deliveries
WHERE pickup_time IS NOT NULL AND distance IS NOT NULL AND duration IS NOT NULL"""


def filter_in_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid plan events (plan 1, 2 or 3), i.e. neither trial nor churn."""
    s = read_table(spark, tables_dir, "subscriptions")
    return s.where(s.plan_id.isin(1, 2, 3) & ~s.plan_id.isin(0, 4))


FILTER_IN_LIST_SQL = """
SELECT * FROM subscriptions WHERE plan_id IN (1, 2, 3) AND plan_id NOT IN (0, 4)"""


def filter_between(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members' sales in their first week, join day and day 7 included."""
    t = loyalty.DinerTables.load(spark, tables_dir)
    s = t.sales.join(t.members, "customer_id", "inner")
    return s.where(F.col("order_date").between(F.col("join_date"),
                                               F.date_add("join_date", 7)))


FILTER_BETWEEN_SQL = """
SELECT s.customer_id, s.order_date, s.product_id, b.join_date
FROM diner_sales s JOIN diner_members b ON s.customer_id = b.customer_id
WHERE s.order_date BETWEEN b.join_date AND b.join_date + 7"""


def filter_like(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries whose distance is written with 'km' or duration with 'min'."""
    d = read_table(spark, tables_dir, "runner_orders")
    return d.where(d.distance.like("%km") | d.duration.ilike("%min%"))


FILTER_LIKE_SQL = """
SELECT * FROM runner_orders WHERE distance LIKE '%km' OR duration ILIKE '%min%'"""


def project_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions classed money in / money out, NULL for any other type."""
    t = read_table(spark, tables_dir, "customer_transactions")
    kind = norm_type(F.col("txn_type"))
    cls = F.when(kind == "deposit", "in").when(kind.isin("purchase", "withdrawal"), "out")
    return t.select("customer_id", "txn_date", "txn_amount", cls.alias("direction"))


PROJECT_CASE_SQL = """
SELECT customer_id, txn_date, txn_amount,
       CASE WHEN lower(trim(txn_type)) = 'deposit' THEN 'in'
            WHEN lower(trim(txn_type)) IN ('purchase', 'withdrawal') THEN 'out' END AS direction
FROM customer_transactions"""


def distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (customer, day) visits of the restaurant."""
    return read_table(spark, tables_dir, "diner_sales").select("customer_id", "order_date").distinct()


DISTINCT_ROWS_SQL = "SELECT DISTINCT customer_id, order_date FROM diner_sales"


# ---------------------------------------------------------------- joins

def join_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines with their delivery and their pizza name (inner joins)."""
    t = delivery.PizzaTables.load(spark, tables_dir)
    return (t.lines.join(delivery.clean_deliveries(t.deliveries), "order_id", "inner")
            .join(t.recipes.select("pizza_id", "pizza_name"), "pizza_id", "inner")
            .select("order_id", "customer_id", "pizza_name", "runner_id", "order_time"))


JOIN_INNER_SQL = "WITH " + delivery.DELIVERIES_CTE + """
SELECT o.order_id, o.customer_id, r.pizza_name, d.runner_id, o.order_time
FROM pizza_orders o JOIN deliveries d ON o.order_id = d.order_id
JOIN pizza_recipes r ON o.pizza_id = r.pizza_id"""


def join_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sale with its menu price and join date, unmatched rows kept."""
    t = loyalty.DinerTables.load(spark, tables_dir)
    return (t.sales.join(t.menu, "product_id", "left").join(t.members, "customer_id", "left")
            .select("customer_id", "order_date", "product_name", "price", "join_date"))


JOIN_LEFT_SQL = """
SELECT s.customer_id, s.order_date, m.product_name, m.price, b.join_date
FROM diner_sales s LEFT JOIN diner_menu m ON s.product_id = m.product_id
LEFT JOIN diner_members b ON s.customer_id = b.customer_id"""


def join_date_bounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members' sales strictly after their join day (equi-join plus a date bound)."""
    t = loyalty.DinerTables.load(spark, tables_dir)
    return (t.sales.join(t.members, "customer_id", "inner")
            .where(F.col("order_date") > F.col("join_date")))


JOIN_DATE_BOUNDED_SQL = """
SELECT s.customer_id, s.order_date, s.product_id, b.join_date
FROM diner_sales s JOIN diner_members b ON s.customer_id = b.customer_id
WHERE s.order_date > b.join_date"""


def join_lateral_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per extra topping token of each order line (a NULL list gives none)."""
    lines = delivery.clean_lines(read_table(spark, tables_dir, "pizza_orders"))
    return lines.select("order_id", "pizza_id",
                        F.explode(parse_id_list(F.col("extras"))).alias("topping_id"))


JOIN_LATERAL_SPLIT_SQL = "WITH " + delivery.LINES_CTE + f"""
SELECT order_id, pizza_id, unnest({delivery.ids_sql('extras')}) AS topping_id FROM lines"""


def _combos(t: delivery.PizzaTables) -> DataFrame:
    return counted(delivery.clean_lines(t.lines), ["pizza_id", "exclusions", "extras"])


def join_exists_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct line and recipe topping, whether the topping is also an extra
    (a flag, never a multiplier), with the number of such lines."""
    t = delivery.PizzaTables.load(spark, tables_dir)
    rows = _combos(t).join(delivery.recipe_bridge(t.recipes, t.toppings), "pizza_id", "inner")
    flag = F.array_contains(parse_id_list(F.col("extras")), F.col("topping_id"))
    return rows.select("pizza_id", "exclusions", "extras", "topping_id", "n",
                       flag.alias("is_extra"))


JOIN_EXISTS_FLAG_SQL = "WITH " + delivery.LINES_CTE + ", " + delivery.BRIDGE_CTE + f""",
combos AS (SELECT pizza_id, exclusions, extras, COUNT(*) AS n FROM lines GROUP BY ALL)
SELECT c.pizza_id, c.exclusions, c.extras, b.topping_id, c.n,
       list_contains({delivery.ids_sql('c.extras')}, b.topping_id) AS is_extra
FROM combos c JOIN named_bridge b ON c.pizza_id = b.pizza_id"""


def join_anti(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct line, the recipe toppings that are not excluded (an anti join
    against the line's exclusion tokens)."""
    t = delivery.PizzaTables.load(spark, tables_dir)
    combos = _combos(t)
    rows = combos.join(delivery.recipe_bridge(t.recipes, t.toppings), "pizza_id", "inner")
    keys = ["pizza_id", "exclusions", "extras", "topping_id"]
    excluded = combos.select("pizza_id", "exclusions", "extras",
                             F.explode(parse_id_list(F.col("exclusions"))).alias("topping_id")) \
        .toDF(*[f"x_{k}" for k in keys])
    cond = [F.col(k).eqNullSafe(F.col(f"x_{k}")) for k in keys]
    kept = rows.join(excluded, cond, "left_anti")
    return kept.select("pizza_id", "exclusions", "extras", "topping_id", "n")


JOIN_ANTI_SQL = "WITH " + delivery.LINES_CTE + ", " + delivery.BRIDGE_CTE + f""",
combos AS (SELECT pizza_id, exclusions, extras, COUNT(*) AS n FROM lines GROUP BY ALL)
SELECT c.pizza_id, c.exclusions, c.extras, b.topping_id, c.n
FROM combos c JOIN named_bridge b ON c.pizza_id = b.pizza_id
WHERE NOT list_contains({delivery.ids_sql('c.exclusions')}, b.topping_id)"""


def join_scalar_subquery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per plan with the largest customer id alongside (an uncorrelated
    scalar subquery, evaluated once)."""
    t = subscriptions.SubsTables.load(spark, tables_dir)
    n = t.subscriptions.agg(F.max("customer_id")).scalar()
    return (t.subscriptions.groupBy("plan_id").agg(F.count(F.lit(1)).alias("num_events"))
            .withColumn("max_customer_id", n))


JOIN_SCALAR_SUBQUERY_SQL = """
SELECT plan_id, COUNT(*) AS num_events, (SELECT MAX(customer_id) FROM subscriptions)
         AS max_customer_id
FROM subscriptions GROUP BY plan_id"""


def join_list_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order line's exclusion ids turned into topping names, in list order."""
    t = delivery.PizzaTables.load(spark, tables_dir)
    lines = delivery.clean_lines(t.lines)
    named = with_list_names(lines, "exclusions", t.toppings, "topping_id", "topping_name",
                            "names")
    return named.select("order_id", "exclusions",
                        F.array_join("names", ", ").alias("exclusion_names"))


JOIN_LIST_LOOKUP_SQL = "WITH " + delivery.LINES_CTE + f"""
SELECT l.order_id, l.exclusions,
       COALESCE({delivery.names_sql('exclusions')}, '') AS exclusion_names
FROM lines l"""


# ---------------------------------------------------------------- aggregates

def agg_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per pizza id, and how many of them carry any extras text."""
    lines = read_table(spark, tables_dir, "pizza_orders")
    return lines.groupBy("pizza_id").agg(F.count(F.lit(1)).alias("num_rows"),
                                         F.count("extras").alias("with_extras_text"))


AGG_COUNT_SQL = """
SELECT pizza_id, COUNT(*) AS num_rows, COUNT(extras) AS with_extras_text
FROM pizza_orders GROUP BY pizza_id"""


def agg_min_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last purchase date and the smallest and largest item name per
    customer."""
    t = loyalty.DinerTables.load(spark, tables_dir)
    per_product = t.sales.groupBy("customer_id", "product_id").agg(
        F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    return (per_product.join(t.menu, "product_id", "left").groupBy("customer_id")
            .agg(F.min("first").alias("first_visit"), F.max("last").alias("last_visit"),
                 F.min("product_name").alias("min_item"),
                 F.max("product_name").alias("max_item")))


AGG_MIN_MAX_SQL = """
SELECT s.customer_id, MIN(s.order_date) AS first_visit, MAX(s.order_date) AS last_visit,
       MIN(m.product_name) AS min_item, MAX(m.product_name) AS max_item
FROM diner_sales s LEFT JOIN diner_menu m ON s.product_id = m.product_id
GROUP BY s.customer_id"""


def agg_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean delivery distance and duration per runner."""
    d = delivery.clean_deliveries(read_table(spark, tables_dir, "runner_orders"))
    return d.groupBy("runner_id").agg(F.avg("distance").alias("avg_distance"),
                                      F.avg("duration").alias("avg_duration"))


AGG_AVG_SQL = "WITH " + delivery.DELIVERIES_CTE + """
SELECT runner_id, AVG(distance) AS avg_distance, AVG(duration) AS avg_duration
FROM deliveries GROUP BY runner_id"""


# ---------------------------------------------------------------- window-style results

def window_row_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every plan event numbered 1..n within its customer by date, then plan."""
    t = subscriptions.SubsTables.load(spark, tables_dir)
    j = subscriptions.journey(t)
    return j.select("customer_id", "plan_id", "start_date", "seq")


WINDOW_ROW_NUMBER_SQL = ("SELECT customer_id, plan_id, start_date, seq FROM ("
                         + subscriptions.JOURNEY_SQL + ")")


def window_global_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order line with a gapless number 1..N over the whole table."""
    numbered = delivery.number_records(delivery.PizzaTables.load(spark, tables_dir).lines)
    return (expand_copies(numbered, "n", "first_record", "record_id")
            .select("record_id", "order_id", "pizza_id", "exclusions", "extras"))


WINDOW_GLOBAL_INDEX_SQL = "WITH " + delivery.LINES_CTE + """
SELECT ROW_NUMBER() OVER (ORDER BY order_id, pizza_id, exclusions NULLS FIRST,
                                   extras NULLS FIRST) AS record_id,
       order_id, pizza_id, exclusions, extras
FROM lines"""


def window_lead(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each journey event with the next event's plan and date (NULL on the last)."""
    j = subscriptions.journey(subscriptions.SubsTables.load(spark, tables_dir))
    return j.select("customer_id", "seq", "plan_id", "next_plan_id", "next_start_date")


WINDOW_LEAD_SQL = ("SELECT customer_id, seq, plan_id, next_plan_id, next_start_date FROM ("
                   + subscriptions.JOURNEY_SQL + ")")


def window_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each journey event with the previous event's plan (NULL on the first)."""
    return subscriptions.previous_plans(subscriptions.SubsTables.load(spark, tables_dir))


WINDOW_LAG_SQL = ("SELECT customer_id, seq, plan_id, LAG(plan_id) OVER ("
                  "PARTITION BY customer_id ORDER BY seq) AS prev_plan_id FROM ("
                  + subscriptions.JOURNEY_SQL + ")")


def window_percentile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every closed stay with its region's exact median stay length."""
    t = allocation.BankTables.load(spark, tables_dir)
    stays = allocation.closed_stays(t)
    medians = stays.groupBy("region_id").agg(
        F.percentile("days", 0.5).alias("region_median"))
    return stays.join(medians, "region_id", "inner") \
        .select("customer_id", "region_id", "node_id", "days", "region_median")


WINDOW_PERCENTILE_SQL = """
SELECT customer_id, region_id, node_id, end_date - start_date AS days,
       quantile_cont(end_date - start_date, 0.5) OVER (PARTITION BY region_id) AS region_median
FROM customer_nodes WHERE end_date <> DATE '9999-12-31'"""


def window_partition_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's distinct visit days with the customer's number of visit days."""
    visits = distinct_rows(spark, tables_dir)
    totals = visits.groupBy("customer_id").agg(F.count(F.lit(1)).alias("total_visits"))
    return visits.join(totals, "customer_id", "inner")


WINDOW_PARTITION_COUNT_SQL = """
SELECT customer_id, order_date, COUNT(*) OVER (PARTITION BY customer_id) AS total_visits
FROM (SELECT DISTINCT customer_id, order_date FROM diner_sales)"""


# ---------------------------------------------------------------- sorts, sets, series

def sort_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runners by number of deliveries, most first, then by id."""
    d = read_table(spark, tables_dir, "runner_orders")
    return (d.groupBy("runner_id").agg(F.count(F.lit(1)).alias("deliveries"))
            .orderBy(F.desc("deliveries"), F.asc("runner_id")))


SORT_ROWS_SQL = """
SELECT runner_id, COUNT(*) AS deliveries FROM runner_orders GROUP BY runner_id
ORDER BY deliveries DESC, runner_id"""


def top_k(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` most requested extra toppings (ties: name)."""
    ranking = delivery.extras_ranking(delivery.PizzaTables.load(spark, tables_dir))
    return ranking.orderBy(F.desc("total_extra"), F.asc("topping_name")).limit(k)


TOP_K_SQL = delivery.EXTRAS_RANKING_SQL + "\nORDER BY total_extra DESC, topping_name LIMIT 3"


def union_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trial and churn events in one bag, repeats kept."""
    s = read_table(spark, tables_dir, "subscriptions")
    return s.where(s.plan_id == 0).unionByName(s.where(s.plan_id == 4))


UNION_ALL_SQL = """
SELECT * FROM subscriptions WHERE plan_id = 0
UNION ALL SELECT * FROM subscriptions WHERE plan_id = 4"""


def expand_date_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The billing dates of every paid journey row up to the horizon (dates step from
    the previous date, so they drift after short months), without amounts."""
    dates = subscriptions.billing_dates(subscriptions.SubsTables.load(spark, tables_dir))
    return expand_copies(dates, "mult").select("customer_id", "plan_id", "payment_date")


EXPAND_DATE_SERIES_SQL = ("SELECT customer_id, plan_id, payment_date FROM ("
                          + subscriptions.PAYMENTS_SQL + ")")


# ---------------------------------------------------------------- column transforms

def string_trim_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distances trimmed with every 'km' replaced by ''."""
    d = read_table(spark, tables_dir, "runner_orders")
    return d.select("order_id", F.replace(F.trim("distance"), F.lit("km"), F.lit(""))
                    .alias("distance"))


STRING_TRIM_REPLACE_SQL = """
SELECT order_id, replace(trim(distance), 'km', '') AS distance FROM runner_orders"""


def string_concat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A label per plan event: '+' style concatenation (a NULL price gives NULL) and
    CONCAT style (NULL skipped)."""
    t = subscriptions.SubsTables.load(spark, tables_dir)
    rows = t.subscriptions.join(t.plans, "plan_id", "left")
    price = F.col("price").cast("string")
    return rows.select(
        "customer_id", "start_date",
        F.concat("plan_name", F.lit(" at "), price).alias("strict_label"),
        F.concat_ws("", "plan_name", F.lit(" at "), price).alias("label"))


STRING_CONCAT_SQL = """
SELECT s.customer_id, s.start_date,
       p.plan_name || ' at ' || CAST(p.price AS VARCHAR) AS strict_label,
       concat(p.plan_name, ' at ', CAST(p.price AS VARCHAR)) AS label
FROM subscriptions s LEFT JOIN subscription_plans p ON s.plan_id = p.plan_id"""


def string_format_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total distance per runner as report text ('1,234.50')."""
    d = delivery.clean_deliveries(read_table(spark, tables_dir, "runner_orders"))
    km = F.sum(F.col("distance").cast("decimal(20,6)"))
    return d.groupBy("runner_id").agg(format_2dp(km).alias("total_km"))


STRING_FORMAT_NUMBER_SQL = "WITH " + delivery.DELIVERIES_CTE + """
SELECT runner_id,
       format('{:,.2f}', round(SUM(CAST(distance AS DECIMAL(20,6))), 2)) AS total_km
FROM deliveries GROUP BY runner_id"""


def date_add_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event's date one week, one month and one year later (clamped to month
    end)."""
    s = read_table(spark, tables_dir, "subscriptions")
    return s.select("customer_id", "start_date", F.date_add("start_date", 7).alias("plus_week"),
                    F.add_months("start_date", 1).alias("plus_month"),
                    F.add_months("start_date", 12).alias("plus_year"))


DATE_ADD_UNITS_SQL = """
SELECT customer_id, start_date, start_date + 7 AS plus_week,
       CAST(start_date + INTERVAL 1 MONTH AS DATE) AS plus_month,
       CAST(start_date + INTERVAL 1 YEAR AS DATE) AS plus_year
FROM subscriptions"""


def date_diff_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length in days of every stay."""
    n = read_table(spark, tables_dir, "customer_nodes")
    return n.select("customer_id", "start_date", "end_date",
                    F.datediff("end_date", "start_date").alias("days"))


DATE_DIFF_DAYS_SQL = """
SELECT customer_id, start_date, end_date, end_date - start_date AS days FROM customer_nodes"""


def date_diff_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute boundaries crossed from order to pickup, per line with a delivery."""
    t = delivery.PizzaTables.load(spark, tables_dir)
    joined = t.lines.join(delivery.clean_deliveries(t.deliveries), "order_id", "inner")
    return joined.select("order_id", "order_time", "pickup_time",
                         minutes_crossed(F.col("order_time"), F.col("pickup_time"))
                         .alias("minutes"))


DATE_DIFF_MINUTES_SQL = "WITH " + delivery.DELIVERIES_CTE + """
SELECT o.order_id, o.order_time, d.pickup_time,
       date_diff('minute', o.order_time, d.pickup_time) AS minutes
FROM pizza_orders o JOIN deliveries d ON o.order_id = d.order_id"""


def date_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour, month and year of every order line, with the Sunday-based week."""
    lines = read_table(spark, tables_dir, "pizza_orders")
    ts = F.col("order_time")
    return lines.select("order_id", F.hour(ts).alias("hour"), F.month(ts).alias("month"),
                        F.year(ts).alias("year"), sunday_week_of_year(ts).alias("week"))


DATE_PARTS_SQL = """
SELECT order_id, hour(order_time) AS hour, month(order_time) AS month,
       year(order_time) AS year,
       CAST((dayofyear(order_time) + dayofweek(date_trunc('year', order_time)) - 1) // 7 + 1
            AS INTEGER) AS week
FROM pizza_orders"""


def math_arithmetic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sale: ten points per unit of price, price with tax, the even part of the
    price, the price with a delivery fee of 2, and a third of the price, exact and in
    whole units (NULL for products missing from the menu)."""
    t = loyalty.DinerTables.load(spark, tables_dir)
    rows = t.sales.join(t.menu, "product_id", "left")
    return rows.select("customer_id", "product_id", (F.col("price") * 10).alias("points"),
                       (F.col("price") * 1.2).alias("with_tax"),
                       (F.col("price") - F.col("price") % 2).alias("even_part"),
                       (F.col("price") + 2).alias("delivered"),
                       (F.col("price") / 3).alias("third"),
                       trunc_div(F.col("price"), F.lit(3)).cast("int").alias("whole_third"))


MATH_ARITHMETIC_SQL = """
SELECT s.customer_id, s.product_id, m.price * 10 AS points, m.price * 1.2 AS with_tax,
       m.price - m.price % 2 AS even_part, m.price + 2 AS delivered, m.price / 3 AS third,
       m.price // 3 AS whole_third
FROM diner_sales s LEFT JOIN diner_menu m ON s.product_id = m.product_id"""


def math_round_floor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distances rounded to whole km and floored."""
    d = delivery.clean_deliveries(read_table(spark, tables_dir, "runner_orders"))
    return d.select("order_id", F.round("distance", 0).alias("rounded"),
                    F.floor("distance").alias("floored"))


MATH_ROUND_FLOOR_SQL = "WITH " + delivery.DELIVERIES_CTE + """
SELECT order_id, round(distance, 0) AS rounded, CAST(floor(distance) AS BIGINT) AS floored
FROM deliveries"""


def cast_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings cast to decimals and text, half a rating rounded by a cast to decimal and
    truncated by a cast to int, and raw duration text tried as an integer (NULL where it
    is not one)."""
    r = read_table(spark, tables_dir, "pizza_ratings")
    d = read_table(spark, tables_dir, "runner_orders").select("order_id", "duration")
    joined = r.join(d, "order_id", "left")
    return joined.select("order_id", F.col("rating").cast("decimal(18,1)").alias("rating_dec"),
                         F.col("rating").cast("string").alias("rating_text"),
                         (F.col("rating") * 0.5).cast("decimal(18,0)").alias("half_rounded"),
                         (F.col("rating") * 0.5).cast("int").alias("half_truncated"),
                         F.col("duration").try_cast("int").alias("duration_int"))


CAST_COLUMNS_SQL = """
SELECT r.order_id, CAST(r.rating AS DECIMAL(18,1)) AS rating_dec,
       CAST(r.rating AS VARCHAR) AS rating_text,
       CAST(round(r.rating * 0.5) AS DECIMAL(18,0)) AS half_rounded,
       CAST(trunc(r.rating * 0.5) AS INTEGER) AS half_truncated, TRY_CAST(d.duration AS INTEGER) AS duration_int
FROM pizza_ratings r LEFT JOIN runner_orders d ON r.order_id = d.order_id"""

