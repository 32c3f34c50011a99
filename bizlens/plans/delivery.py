r"""Pizza delivery: cleaning, order and courier metrics, recipes, labels and revenue.

Inputs: ``pizza_orders`` (one row per pizza; repeats are real), ``runner_orders`` (one
row per order, all measures raw text), ``pizza_ratings``, and two fixed lookups,
``pizza_recipes`` (with each pizza's packed topping list) and ``pizza_toppings``.

Cleaning is a projection fused into the scan stage of every query (no extra pass):
``''``/``'null'`` become NULL, unit text is stripped and measures get real types. The
cleaned tables can also be stored for other consumers (``store_*`` jobs).

Scale notes. Lines and deliveries join on ``order_id``; an order has a handful of lines,
so these shuffle joins are balanced, and adaptive execution splits a hot order. Packed
lists are parsed into arrays in place. Toppings are joined to the distinct lists only
(``bizlens.operators.lookup``), recipes by pizza id; both are broadcast by Catalyst's own
size check. Per-line outputs that depend only on (pizza, exclusions, extras) are computed
on collapsed distinct rows with a count and expanded at the end, so repeated lines
cost nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.functions import (DISTANCE_UNITS, DURATION_UNITS, format_2dp, half_up_ratio,
                               measure, minutes_crossed, null_if_sentinel,
                               parse_id_list, parse_timestamp, sunday_week_of_year,
                               trunc_div)
from bizlens.operators import counted, expand_copies, linear_relation, number_rows, with_list_names
from bizlens.sources import TableStore, read_table

PRICES = {1: 12, 2: 10}
EXTRA_PRICE = 1
RATE_PER_KM = 0.3
WEEKDAY_LABELS = ["MON", "TUE", "WED", "THU", "FRI", "SAT"]
# Target rows per bucket when numbering lines across the whole table.
RECORD_BUCKET_ROWS = 1_000_000


@dataclass(frozen=True)
class PizzaTables:
    lines: DataFrame
    deliveries: DataFrame
    ratings: DataFrame
    recipes: DataFrame
    toppings: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str) -> "PizzaTables":
        names = ("pizza_orders", "runner_orders", "pizza_ratings", "pizza_recipes",
                 "pizza_toppings")
        return cls(*(read_table(spark, tables_dir, n) for n in names))


# ---------------------------------------------------------------- cleaning

def clean_lines(lines: DataFrame) -> DataFrame:
    """Order lines with every spelling of an empty change list as NULL; other text
    is kept exactly."""
    return lines.select(
        "order_id", "customer_id", "pizza_id",
        null_if_sentinel(F.col("exclusions")).alias("exclusions"),
        null_if_sentinel(F.col("extras")).alias("extras"),
        "order_time")


def clean_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deliveries with real types: pickup as a zone-less timestamp, distance in km and
    duration in minutes as doubles; a measure that does not parse fails the job."""
    return deliveries.select(
        "order_id", "runner_id",
        parse_timestamp(F.col("pickup_time").cast("string"), "pickup_time")
        .alias("pickup_time"),
        measure(deliveries, "distance", DISTANCE_UNITS),
        measure(deliveries, "duration", DURATION_UNITS),
        null_if_sentinel(F.col("cancellation")).alias("cancellation"))


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Cleaned lines with exclusions and extras as integer id arrays (never NULL)."""
    c = clean_lines(lines)
    return c.select("order_id", "customer_id", "pizza_id", "order_time",
                    parse_id_list(F.col("exclusions")).alias("exclusion_ids"),
                    parse_id_list(F.col("extras")).alias("extra_ids"))


def recipe_bridge(recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    """One row per token of each recipe list (repeats kept) with the topping name;
    unknown ids and NULL lists give no rows."""
    tokens = recipes.select("pizza_id", F.posexplode(parse_id_list(F.col("toppings")))
                            .alias("position", "topping_id"))
    return tokens.join(toppings, "topping_id", "inner") \
        .select("pizza_id", "topping_id", "topping_name", "position")


def delivered_orders(t: PizzaTables) -> DataFrame:
    """Order ids whose delivery row is not cancelled."""
    return clean_deliveries(t.deliveries).where(F.col("cancellation").isNull()) \
        .select("order_id")


def delivered_lines(t: PizzaTables) -> DataFrame:
    return clean_lines(t.lines).join(delivered_orders(t), "order_id", "left_semi")


def _price(pizza_id: Column, prices: dict[int, int]) -> Column:
    expr = None
    for pid, price in prices.items():
        expr = (F.when(pizza_id == pid, F.lit(price)) if expr is None
                else expr.when(pizza_id == pid, F.lit(price)))
    return expr if expr is not None else F.lit(None).cast("int")


# The DuckDB statements of the same results share these cleaning steps.
LINES_CTE = r"""
lines AS (
  SELECT order_id, customer_id, pizza_id,
         CASE WHEN lower(trim(exclusions)) IN ('', 'null') THEN NULL ELSE exclusions END
           AS exclusions,
         CASE WHEN lower(trim(extras)) IN ('', 'null') THEN NULL ELSE extras END AS extras,
         order_time
  FROM pizza_orders)"""

DELIVERIES_CTE = r"""
deliveries AS (
  SELECT order_id, runner_id,
    CASE WHEN lower(trim(pickup_time)) IN ('', 'null') THEN NULL
         ELSE strptime(trim(pickup_time), '%Y-%m-%d %H:%M:%S') END AS pickup_time,
    CASE WHEN lower(trim(distance)) IN ('', 'null') THEN NULL
         ELSE CAST(regexp_extract(distance,
           '^\s*([0-9]+(?:\.[0-9]+)?|\.[0-9]+)\s*(?:km)?\s*$', 1) AS DOUBLE) END AS distance,
    CASE WHEN lower(trim(duration)) IN ('', 'null') THEN NULL
         ELSE CAST(regexp_extract(duration,
           '^\s*([0-9]+(?:\.[0-9]+)?|\.[0-9]+)\s*(?:minutes|minute|mins|min)?\s*$', 1)
           AS DOUBLE) END AS duration,
    CASE WHEN lower(trim(cancellation)) IN ('', 'null') THEN NULL ELSE cancellation END
      AS cancellation
  FROM runner_orders)"""


def ids_sql(col: str) -> str:
    return ("list_transform(list_filter(list_transform(string_split(coalesce("
            f"{col}, ''), ','), lambda t: trim(t)), lambda t: t <> ''), "
            "lambda t: CAST(t AS INTEGER))")


BRIDGE_CTE = r"""
bridge AS (
  SELECT r.pizza_id, CAST(trim(string_split(r.toppings, ',')[i.i]) AS INTEGER) AS topping_id,
         i.i AS position
  FROM pizza_recipes r,
       range(1, len(string_split(coalesce(r.toppings, ''), ',')) + 1) i(i)
  WHERE r.toppings IS NOT NULL AND trim(string_split(r.toppings, ',')[i.i]) <> ''),
named_bridge AS (
  SELECT b.pizza_id, b.topping_id, t.topping_name, b.position
  FROM bridge b JOIN pizza_toppings t ON b.topping_id = t.topping_id)"""


# ---------------------------------------------------------------- counts

def count_pizzas(t: PizzaTables) -> DataFrame:
    return t.lines.agg(F.count(F.lit(1)).alias("pizzas_ordered"))


PIZZA_COUNT_SQL = "SELECT COUNT(*) AS pizzas_ordered FROM pizza_orders"


def unique_orders(t: PizzaTables) -> DataFrame:
    return t.lines.agg(F.count_distinct("order_id").alias("unique_orders"))


UNIQUE_ORDERS_SQL = "SELECT COUNT(DISTINCT order_id) AS unique_orders FROM pizza_orders"


def unique_orders_approx(t: PizzaTables, lg_config_k: int = 16) -> DataFrame:
    """HyperLogLog sketch estimate of distinct orders. With 2^16 buckets the relative
    standard error is about 0.4%, well inside 2%; sketches merge, so repeats and row
    order do not matter, and each task ships one small binary sketch."""
    sketch = F.hll_sketch_agg("order_id", lg_config_k)
    return t.lines.agg(F.hll_sketch_estimate(sketch).cast("bigint")
                       .alias("approx_unique_orders"))


def successful_orders(t: PizzaTables) -> DataFrame:
    d = clean_deliveries(t.deliveries)
    ok = d.pickup_time.isNotNull() & d.distance.isNotNull() & d.duration.isNotNull()
    return d.agg(F.count_if(ok).alias("successful_orders"))


SUCCESSFUL_ORDERS_SQL = "WITH " + DELIVERIES_CTE + """
SELECT COUNT(*) AS successful_orders FROM deliveries
WHERE pickup_time IS NOT NULL AND distance IS NOT NULL AND duration IS NOT NULL"""


def successful_orders_by_runner(t: PizzaTables) -> DataFrame:
    d = clean_deliveries(t.deliveries)
    ok = d.pickup_time.isNotNull() & d.distance.isNotNull() & d.duration.isNotNull()
    return d.groupBy("runner_id").agg(F.count_if(ok).alias("successful_orders"))


SUCCESSFUL_ORDERS_BY_RUNNER_SQL = "WITH " + DELIVERIES_CTE + """
SELECT runner_id, COUNT(*) FILTER (WHERE pickup_time IS NOT NULL AND distance IS NOT NULL
                                    AND duration IS NOT NULL) AS successful_orders
FROM deliveries GROUP BY runner_id"""


def _lines(t: PizzaTables, delivered_only: bool) -> DataFrame:
    return delivered_lines(t) if delivered_only else clean_lines(t.lines)


def count_by_type(t: PizzaTables, delivered_only: bool = False) -> DataFrame:
    counts = _lines(t, delivered_only).groupBy("pizza_id").agg(F.count(F.lit(1)).alias("num_pizzas"))
    return counts.join(t.recipes, "pizza_id", "inner").select("pizza_name", "num_pizzas")


COUNT_BY_TYPE_SQL = """
SELECT r.pizza_name, c.num_pizzas
FROM (SELECT pizza_id, COUNT(*) AS num_pizzas FROM pizza_orders GROUP BY pizza_id) c
JOIN pizza_recipes r ON c.pizza_id = r.pizza_id"""


def delivered_count_by_type(t: PizzaTables) -> DataFrame:
    counts = delivered_lines(t).groupBy("pizza_id") \
        .agg(F.count(F.lit(1)).alias("num_pizzas"))
    return counts.join(t.recipes, "pizza_id", "inner").select("pizza_name", "num_pizzas")


DELIVERED_COUNT_BY_TYPE_SQL = "WITH " + DELIVERIES_CTE + """
SELECT r.pizza_name, COUNT(*) AS num_pizzas
FROM pizza_orders o JOIN pizza_recipes r ON o.pizza_id = r.pizza_id
WHERE o.order_id IN (SELECT order_id FROM deliveries WHERE cancellation IS NULL)
GROUP BY r.pizza_name, r.pizza_id"""


def count_by_customer(t: PizzaTables) -> DataFrame:
    counts = t.lines.groupBy("customer_id", "pizza_id") \
        .agg(F.count(F.lit(1)).alias("num_pizzas"))
    return counts.join(t.recipes, "pizza_id", "inner") \
        .select("customer_id", "pizza_name", "num_pizzas")


COUNT_BY_CUSTOMER_SQL = """
SELECT c.customer_id, r.pizza_name, c.num_pizzas
FROM (SELECT customer_id, pizza_id, COUNT(*) AS num_pizzas FROM pizza_orders
      GROUP BY customer_id, pizza_id) c
JOIN pizza_recipes r ON c.pizza_id = r.pizza_id"""


def largest_order(t: PizzaTables, delivered_only: bool = False) -> DataFrame:
    per_order = _lines(t, delivered_only).groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    return per_order.agg(F.max("n").alias("max_pizzas"))


LARGEST_ORDER_SQL = """
SELECT MAX(n) AS max_pizzas FROM (SELECT COUNT(*) AS n FROM pizza_orders GROUP BY order_id)"""


def changes(t: PizzaTables, delivered_only: bool = False) -> DataFrame:
    c = _lines(t, delivered_only)
    changed = c.exclusions.isNotNull() | c.extras.isNotNull()
    return c.groupBy("customer_id").agg(F.count_if(changed).alias("changed"),
                                        F.count_if(~changed).alias("unchanged"))


CHANGES_SQL = "WITH " + LINES_CTE + """
SELECT customer_id,
       COUNT(*) FILTER (WHERE exclusions IS NOT NULL OR extras IS NOT NULL) AS changed,
       COUNT(*) FILTER (WHERE exclusions IS NULL AND extras IS NULL) AS unchanged
FROM lines GROUP BY customer_id"""


def both_changes(t: PizzaTables, delivered_only: bool = False) -> DataFrame:
    c = _lines(t, delivered_only)
    return c.agg(F.count_if(c.exclusions.isNotNull() & c.extras.isNotNull())
                 .alias("num_pizzas"))


BOTH_CHANGES_SQL = "WITH " + LINES_CTE + """
SELECT COUNT(*) AS num_pizzas FROM lines
WHERE exclusions IS NOT NULL AND extras IS NOT NULL"""


def by_hour(t: PizzaTables) -> DataFrame:
    return (t.lines.groupBy(F.hour("order_time").cast("int").alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("num_pizzas")))


BY_HOUR_SQL = """
SELECT CAST(hour(order_time) AS INTEGER) AS hour_of_day, COUNT(*) AS num_pizzas
FROM pizza_orders GROUP BY 1"""


def by_weekday(t: PizzaTables) -> DataFrame:
    """Pizzas per day of the week (1 = Sunday), with the day's short name."""
    ts = F.col("order_time")
    return (t.lines.groupBy(F.dayofweek(ts).alias("weekday_id"),
                            F.upper(F.date_format(ts, "EEE")).alias("weekday"))
            .agg(F.count(F.lit(1)).alias("num_pizzas")))


def by_week(t: PizzaTables, by_weekday_instead: bool = False) -> DataFrame:
    """Pizzas per Sunday-based week of year (years merged); weeks 1-6 carry the
    weekday labels MON..SAT the report has always shown, later weeks NULL.
    ``by_weekday_instead`` gives the per-weekday volume the question asks for."""
    if by_weekday_instead:
        return by_weekday(t)
    counts = (t.lines.groupBy(sunday_week_of_year(F.col("order_time")).alias("week_id"))
              .agg(F.count(F.lit(1)).alias("num_pizzas")))
    label = None
    for i, name in enumerate(WEEKDAY_LABELS, start=1):
        label = (F.when(F.col("week_id") == i, name) if label is None
                 else label.when(F.col("week_id") == i, name))
    return counts.withColumn("weekday", label)


BY_WEEK_SQL = """
SELECT week_id, COUNT(*) AS num_pizzas,
       CASE week_id WHEN 1 THEN 'MON' WHEN 2 THEN 'TUE' WHEN 3 THEN 'WED'
                    WHEN 4 THEN 'THU' WHEN 5 THEN 'FRI' WHEN 6 THEN 'SAT' END AS weekday
FROM (SELECT CAST((dayofyear(order_time) + dayofweek(date_trunc('year', order_time)) - 1)
                  // 7 + 1 AS INTEGER) AS week_id FROM pizza_orders)
GROUP BY week_id"""


def runner_signups(runners: DataFrame, week_origin=None) -> DataFrame:
    """Runners signed up per registration week, numbered as the Sunday-based calendar
    week plus one. ``runners`` holds ``runner_id`` and ``registration_date``. With a
    ``week_origin`` date, weeks are 7-day periods counted from it (1, 2, ...)."""
    week = (sunday_week_of_year(F.col("registration_date")) + 1).cast("int")
    if week_origin is not None:
        days = F.datediff(F.col("registration_date"), F.lit(week_origin))
        week = (F.floor(days / 7) + 1).cast("int")
    return (runners.where(F.col("registration_date").isNotNull()).groupBy(week.alias("week_of_year"))
            .agg(F.count(F.lit(1)).alias("runners_signed_up")))


RUNNER_SIGNUPS_SQL = """
SELECT CAST((dayofyear(registration_date)
             + dayofweek(date_trunc('year', registration_date)) - 1) // 7 + 2 AS INTEGER)
         AS week_of_year,
       COUNT(*) AS runners_signed_up
FROM runners WHERE registration_date IS NOT NULL GROUP BY 1"""


# ---------------------------------------------------------------- courier metrics

def avg_pickup(t: PizzaTables, per_order: bool = False) -> DataFrame:
    """Per runner, truncated mean of order-to-pickup minutes over pizzas (each line
    weighs once); ``per_order`` weighs each order once instead."""
    lines = t.lines.select("order_id", "order_time")
    if per_order:
        lines = lines.groupBy("order_id").agg(F.min("order_time").alias("order_time"))
    joined = lines \
        .join(clean_deliveries(t.deliveries), "order_id", "inner")
    minutes = minutes_crossed(F.col("order_time"), F.col("pickup_time"))
    per_runner = joined.groupBy("runner_id").agg(F.sum(minutes).alias("s"),
                                                 F.count(minutes).alias("c"))
    return per_runner.select("runner_id", trunc_div(F.col("s"), F.col("c"))
                             .alias("avg_minutes"))


AVG_PICKUP_SQL = "WITH " + DELIVERIES_CTE + """,
m AS (SELECT d.runner_id, date_diff('minute', o.order_time, d.pickup_time) AS minutes
      FROM pizza_orders o JOIN deliveries d ON o.order_id = d.order_id)
SELECT runner_id,
       CAST(CASE WHEN COUNT(minutes) = 0 THEN NULL
                 WHEN SUM(minutes) >= 0 THEN SUM(minutes) // COUNT(minutes)
                 ELSE -((-SUM(minutes)) // COUNT(minutes)) END AS BIGINT) AS avg_minutes
FROM m GROUP BY runner_id"""


def prep_time(t: PizzaTables) -> DataFrame:
    groups = t.lines.groupBy("order_id", "order_time") \
        .agg(F.count(F.lit(1)).alias("num_pizzas"))
    joined = groups.join(clean_deliveries(t.deliveries), "order_id", "inner")
    return joined.select("order_id", "num_pizzas",
                         minutes_crossed(F.col("order_time"), F.col("pickup_time"))
                         .alias("prep_minutes"))


PREP_TIME_SQL = "WITH " + DELIVERIES_CTE + """
SELECT g.order_id, g.num_pizzas,
       CAST(date_diff('minute', g.order_time, d.pickup_time) AS BIGINT) AS prep_minutes
FROM (SELECT order_id, order_time, COUNT(*) AS num_pizzas FROM pizza_orders
      GROUP BY order_id, order_time) g
JOIN deliveries d ON g.order_id = d.order_id"""


def prep_relation(t: PizzaTables) -> DataFrame:
    """Whether larger orders take longer to prepare: correlation of an order's minutes to
    pickup with its number of pizzas, the minutes each pizza adds, and those without any.
    Orders without a pickup don't count; an order's earliest line gives its time."""
    orders = t.lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("pizzas"), F.min("order_time").alias("order_time"))
    points = orders.join(clean_deliveries(t.deliveries).select("order_id", "pickup_time"), "order_id").select(
        "pizzas", minutes_crossed(F.col("order_time"), F.col("pickup_time")).alias("minutes"))
    return linear_relation(points, "pizzas", "minutes").toDF(
        "num_orders", "correlation", "minutes_per_pizza", "base_minutes")


PREP_RELATION_SQL = "WITH " + DELIVERIES_CTE + """,
points AS (
  SELECT CAST(o.n AS DOUBLE) AS x, CAST(date_diff('minute', o.order_time, d.pickup_time) AS DOUBLE) AS y
  FROM (SELECT order_id, COUNT(*) AS n, MIN(order_time) AS order_time FROM pizza_orders GROUP BY order_id) o
  JOIN deliveries d ON o.order_id = d.order_id WHERE d.pickup_time IS NOT NULL)
SELECT COUNT(*) AS num_orders,
       CASE WHEN MIN(x) < MAX(x) AND MIN(y) < MAX(y) THEN corr(y, x) END AS correlation,
       CASE WHEN MIN(x) < MAX(x) THEN regr_slope(y, x) END AS minutes_per_pizza,
       CASE WHEN MIN(x) < MAX(x) THEN regr_intercept(y, x) END AS base_minutes
FROM points"""


def avg_distance(t: PizzaTables) -> DataFrame:
    joined = (t.lines.select("order_id", "customer_id")
              .join(clean_deliveries(t.deliveries).select("order_id", "distance"),
                    "order_id", "inner")
              .distinct())
    return joined.groupBy("customer_id").agg(F.avg("distance").alias("avg_distance"))


AVG_DISTANCE_SQL = "WITH " + DELIVERIES_CTE + """
SELECT customer_id, AVG(distance) AS avg_distance
FROM (SELECT DISTINCT o.order_id, d.distance, o.customer_id
      FROM pizza_orders o JOIN deliveries d ON o.order_id = d.order_id)
GROUP BY customer_id"""


def duration_range(t: PizzaTables) -> DataFrame:
    d = clean_deliveries(t.deliveries)
    return d.agg((F.max("duration") - F.min("duration")).alias("duration_range"))


DURATION_RANGE_SQL = "WITH " + DELIVERIES_CTE + """
SELECT MAX(duration) - MIN(duration) AS duration_range FROM deliveries"""


def _speed(distance_km: Column, duration_min: Column, per_hour: bool) -> Column:
    raw = (distance_km / (duration_min / 60) if per_hour
           else distance_km * 1000 / (duration_min * 60))
    ok = distance_km.isNotNull() & duration_min.isNotNull() & (duration_min != 0)
    return F.when(ok, format_2dp(F.round(raw, 4)))


def delivery_speed(t: PizzaTables) -> DataFrame:
    """Per delivered-or-not order with a delivery row: speed in metres per second
    (rounded to 4 places, shown with 2) and its number of pizzas."""
    per_order = t.lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("num_pizzas"))
    joined = per_order.join(clean_deliveries(t.deliveries), "order_id", "inner")
    return joined.select("order_id",
                         _speed(F.col("distance"), F.col("duration"), False)
                         .alias("avg_speed"),
                         "num_pizzas")


DELIVERY_SPEED_SQL = "WITH " + DELIVERIES_CTE + """
SELECT c.order_id,
       CASE WHEN d.distance IS NOT NULL AND d.duration IS NOT NULL AND d.duration <> 0
            THEN format('{:,.2f}', round(round(CAST(d.distance * 1000 / (d.duration * 60)
                                                 AS DECIMAL(38,12)), 4), 2))
       END AS avg_speed,
       c.num_pizzas
FROM (SELECT order_id, COUNT(*) AS num_pizzas FROM pizza_orders GROUP BY order_id) c
JOIN deliveries d ON c.order_id = d.order_id"""


def runner_success(t: PizzaTables) -> DataFrame:
    d = clean_deliveries(t.deliveries)
    per_runner = d.groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(F.col("cancellation").isNull()).alias("successful_orders"))
    pct = half_up_ratio(F.col("successful_orders"), F.col("total_orders"), 2, factor=100)
    return per_runner.withColumn("pct_success", F.format_number(pct, 2))


RUNNER_SUCCESS_SQL = "WITH " + DELIVERIES_CTE + """
SELECT runner_id, total_orders, successful_orders,
       format('{:,.2f}', ((20000 * successful_orders + total_orders) // (2 * total_orders))
                         / 100.0) AS pct_success
FROM (SELECT runner_id, COUNT(*) AS total_orders,
             COUNT(*) FILTER (WHERE cancellation IS NULL) AS successful_orders
      FROM deliveries GROUP BY runner_id)"""


# ---------------------------------------------------------------- recipes and lists

def standard_recipe(t: PizzaTables) -> DataFrame:
    """Each pizza's recipe as topping names in list order joined by ', '."""
    bridge = recipe_bridge(t.recipes, t.toppings)
    folded = bridge.groupBy("pizza_id").agg(
        F.sort_array(F.collect_list(F.struct("position", "topping_name"))).alias("s"))
    return (folded.join(t.recipes, "pizza_id", "inner")
            .select("pizza_name",
                    F.array_join(F.col("s.topping_name"), ", ").alias("recipe")))


STANDARD_RECIPE_SQL = "WITH " + BRIDGE_CTE + """
SELECT r.pizza_name, string_agg(b.topping_name, ', ' ORDER BY b.position) AS recipe
FROM named_bridge b JOIN pizza_recipes r ON b.pizza_id = r.pizza_id
GROUP BY r.pizza_id, r.pizza_name"""


def _list_ranking(t: PizzaTables, column: str, out: str) -> DataFrame:
    lists = counted(clean_lines(t.lines), [column])
    ids = lists.select(F.explode(parse_id_list(F.col(column))).alias("topping_id"), "n")
    per_id = ids.groupBy("topping_id").agg(F.sum("n").alias(out))
    return per_id.join(t.toppings, "topping_id", "inner").select("topping_name", out)


def extras_ranking(t: PizzaTables) -> DataFrame:
    return _list_ranking(t, "extras", "total_extra")


def exclusions_ranking(t: PizzaTables) -> DataFrame:
    return _list_ranking(t, "exclusions", "total_excl")


def _ranking_sql(column: str, out: str) -> str:
    return ("WITH " + LINES_CTE + f""",
ids AS (SELECT unnest({ids_sql(column)}) AS topping_id FROM lines)
SELECT t.topping_name, COUNT(*) AS {out}
FROM ids JOIN pizza_toppings t ON ids.topping_id = t.topping_id
GROUP BY t.topping_id, t.topping_name""")


EXTRAS_RANKING_SQL = _ranking_sql("extras", "total_extra")
EXCLUSIONS_RANKING_SQL = _ranking_sql("exclusions", "total_excl")


def _clause(raw: Column, names: Column) -> Column:
    return F.when(raw.isNull(), F.lit("")).when(F.size(names) > 0,
                                                 F.array_join(names, ", "))


def _optional_clause(prefix: str, names: Column) -> Column:
    return F.when(F.size(names) > 0, F.concat(F.lit(prefix), F.array_join(names, ", "))) \
        .otherwise(F.lit(""))


def order_label(t: PizzaTables, omit_empty: bool = False) -> DataFrame:
    """'<pizza> - Exclude <names> - Extra <names>' for every line of a known pizza.

    Names follow list order with repeats; a NULL list prints as ''; a non-NULL list
    with no known topping makes the whole label NULL. ``omit_empty`` prints only the
    clauses that name a topping ('Meat Feast', 'Meat Feast - Extra Kale').
    """
    lines = clean_lines(t.lines).join(t.recipes.select("pizza_id", "pizza_name"),
                                      "pizza_id", "inner")
    lines = with_list_names(lines, "exclusions", t.toppings, "topping_id",
                            "topping_name", "_excl")
    lines = with_list_names(lines, "extras", t.toppings, "topping_id",
                            "topping_name", "_extra")
    label = F.concat(F.col("pizza_name"), F.lit(" - Exclude "),
                     _clause(F.col("exclusions"), F.col("_excl")),
                     F.lit(" - Extra "), _clause(F.col("extras"), F.col("_extra")))
    if omit_empty:
        label = F.concat(F.col("pizza_name"),
                         _optional_clause(" - Exclude ", F.col("_excl")),
                         _optional_clause(" - Extra ", F.col("_extra")))
    return lines.select("order_id", "customer_id", label.alias("order_item"))


def names_sql(column: str) -> str:
    return f"""(SELECT string_agg(t.topping_name, ', ' ORDER BY u.pos)
        FROM (SELECT unnest(ids) AS id, generate_subscripts(ids, 1) AS pos
              FROM (SELECT {ids_sql('l.' + column)} AS ids)) u
        JOIN pizza_toppings t ON t.topping_id = u.id)"""


ORDER_LABEL_SQL = "WITH " + LINES_CTE + f"""
SELECT l.order_id, l.customer_id,
       r.pizza_name || ' - Exclude ' ||
       CASE WHEN l.exclusions IS NULL THEN '' ELSE {names_sql('exclusions')} END ||
       ' - Extra ' ||
       CASE WHEN l.extras IS NULL THEN '' ELSE {names_sql('extras')} END AS order_item
FROM lines l JOIN pizza_recipes r ON l.pizza_id = r.pizza_id"""


def _recipe_lists(t: PizzaTables) -> DataFrame:
    """pizza_id -> pizza_name and the recipe toppings as an array of structs."""
    bridge = recipe_bridge(t.recipes, t.toppings)
    folded = bridge.groupBy("pizza_id").agg(F.sort_array(F.collect_list(
        F.struct("position", "topping_id", "topping_name"))).alias("recipe"))
    return folded.join(t.recipes.select("pizza_id", "pizza_name"), "pizza_id", "inner")


def number_records(lines: DataFrame, bucket_rows: int = RECORD_BUCKET_ROWS) -> DataFrame:
    """Distinct cleaned lines with their count ``n`` and ``first_record``, the first of their
    record numbers 1..N over the whole table, ordered by order_id, pizza_id, exclusions and
    extras (NULLs first). Copies take consecutive numbers."""
    order = ["order_id", "pizza_id", "exclusions", "extras"]
    return number_rows(counted(clean_lines(lines), order), order, bucket_rows, rows=lines)


def ingredient_list(t: PizzaTables, bucket_rows: int = RECORD_BUCKET_ROWS,
                    include_new_extras: bool = False) -> DataFrame:
    """Per ordered pizza (record_id 1..N over all lines), '<pizza>:<toppings>' with the
    recipe minus exclusions, '2x' on extras, sorted by bare name ignoring case; a line
    left with no topping has no row. Extras outside the recipe are not shown, unless
    ``include_new_extras``: then each is added once by name."""
    changes = clean_lines(t.lines).select("pizza_id", "exclusions", "extras").distinct()
    labels = _ingredient_labels(t, changes, include_new_extras)
    numbered = number_records(t.lines, bucket_rows)
    labelled = numbered.join(
        labels,
        (numbered.pizza_id == labels.l_pizza_id)
        & numbered.exclusions.eqNullSafe(labels.l_exclusions)
        & numbered.extras.eqNullSafe(labels.l_extras),
        "inner")
    return (expand_copies(labelled, "n", "first_record", "record_id")
            .select("record_id", "order_id", "ingredient"))


def _new_extras(t: PizzaTables, keys: DataFrame) -> DataFrame:
    """Per distinct (pizza_id, exclusions, extras): the extras outside the pizza's
    recipe, once each, as recipe-shaped structs (position, topping_id, topping_name).
    Runs on the distinct keys only, so the joins stay small."""
    bridge = recipe_bridge(t.recipes, t.toppings).select(
        F.col("pizza_id").alias("b_pizza_id"), F.col("topping_id").alias("b_topping_id"))
    ids = keys.select("pizza_id", "exclusions", "extras",
                      F.explode(F.array_distinct(parse_id_list(F.col("extras"))))
                      .alias("topping_id"))
    off = ids.join(bridge, (ids.pizza_id == bridge.b_pizza_id)
                   & (ids.topping_id == bridge.b_topping_id), "left_anti")
    named = off.join(t.toppings, "topping_id", "inner")
    return (named.groupBy("pizza_id", "exclusions", "extras")
            .agg(F.collect_list(F.struct(F.lit(0).alias("position"), "topping_id",
                                         "topping_name")).alias("new_extras")))


def _ingredient_labels(t: PizzaTables, keys: DataFrame,
                       include_new_extras: bool = False) -> DataFrame:
    """'<pizza>:<toppings>' for each distinct (pizza_id, exclusions, extras); keys
    whose recipe is fully excluded get no row. The label depends only on these three
    values, so it is computed once per distinct combination."""
    parsed = (keys.join(_recipe_lists(t), "pizza_id", "inner")
              .withColumn("_excl", parse_id_list(F.col("exclusions")))
              .withColumn("_extra", parse_id_list(F.col("extras"))))
    if include_new_extras:
        extra = _new_extras(t, keys)
        parsed = parsed.join(extra, ["pizza_id", "exclusions", "extras"], "left")
    shown = parsed.withColumn("_shown", F.filter(
        F.col("recipe"), lambda r: ~F.array_contains(F.col("_excl"), r["topping_id"])))
    if include_new_extras:
        shown = shown.withColumn("_added", F.coalesce(
            F.col("new_extras"), F.array().cast(shown.schema["recipe"].dataType)))
    keyed = F.sort_array(F.transform(F.col("_shown"), lambda r: F.struct(
        F.lower(r["topping_name"]).alias("k"), r["topping_name"].alias("name"),
        F.array_contains(F.col("_extra"), r["topping_id"]).alias("double"))))
    if include_new_extras:
        added = F.transform(F.col("_added"), lambda r: F.struct(
            F.lower(r["topping_name"]).alias("k"), r["topping_name"].alias("name"),
            F.lit(False).alias("double")))
        keyed = F.sort_array(F.concat(keyed, added))
    shown_count = F.size("_shown") + (F.size("_added") if include_new_extras else F.lit(0))
    text = F.array_join(F.transform(keyed, lambda s: F.concat(
        F.when(s["double"], F.lit("2x")).otherwise(F.lit("")), s["name"])), ",")
    return (shown.where(shown_count > 0)
            .select(F.col("pizza_id").alias("l_pizza_id"),
                    F.col("exclusions").alias("l_exclusions"),
                    F.col("extras").alias("l_extras"),
                    F.concat(F.col("pizza_name"), F.lit(":"), text).alias("ingredient")))


INGREDIENT_LIST_SQL = "WITH " + LINES_CTE + ", " + BRIDGE_CTE + f""",
numbered AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY order_id, pizza_id, exclusions NULLS FIRST,
                                        extras NULLS FIRST) AS record_id,
         {ids_sql('exclusions')} AS excl_ids, {ids_sql('extras')} AS extra_ids
  FROM lines)
SELECT n.record_id, n.order_id,
       r.pizza_name || ':' || string_agg(
         CASE WHEN list_contains(n.extra_ids, b.topping_id) THEN '2x' ELSE '' END
           || b.topping_name, ',' ORDER BY lower(b.topping_name), b.topping_name,
           list_contains(n.extra_ids, b.topping_id)) AS ingredient
FROM numbered n JOIN pizza_recipes r ON n.pizza_id = r.pizza_id
JOIN named_bridge b ON b.pizza_id = n.pizza_id
WHERE NOT list_contains(n.excl_ids, b.topping_id)
GROUP BY n.record_id, n.order_id, r.pizza_name"""


def ingredient_usage(t: PizzaTables, include_new_extras: bool = False) -> DataFrame:
    """Total use of each ingredient in delivered pizzas: a recipe topping not excluded
    counts 2 when it is also an extra, else 1; extras off the recipe count nothing,
    unless ``include_new_extras``: then each counts once."""
    combos = counted(delivered_lines(t), ["pizza_id", "exclusions", "extras"])
    bridge = recipe_bridge(t.recipes, t.toppings)
    joined = combos.join(bridge, "pizza_id", "inner")
    tid = F.col("topping_id")
    weight = (F.when(F.array_contains(parse_id_list(F.col("exclusions")), tid), F.lit(0))
              .when(F.array_contains(parse_id_list(F.col("extras")), tid), F.lit(2))
              .otherwise(F.lit(1)))
    used = joined.select("topping_name", (weight * F.col("n")).alias("w"))
    if include_new_extras:
        added = _new_extras(t, combos.select("pizza_id", "exclusions", "extras")).join(
            combos, ["pizza_id", "exclusions", "extras"], "inner")
        used = used.unionByName(added.select(
            F.explode("new_extras.topping_name").alias("topping_name"), F.col("n").alias("w")))
    return (used.groupBy("topping_name")
            .agg(F.sum("w").cast("bigint").alias("total_ingredients"))
            .where(F.col("total_ingredients") > 0))


INGREDIENT_USAGE_SQL = "WITH " + LINES_CTE + ", " + DELIVERIES_CTE + ", " + BRIDGE_CTE + f"""
SELECT b.topping_name,
       CAST(SUM(CASE WHEN list_contains({ids_sql('l.exclusions')}, b.topping_id) THEN 0
                     WHEN list_contains({ids_sql('l.extras')}, b.topping_id) THEN 2
                     ELSE 1 END) AS BIGINT) AS total_ingredients
FROM lines l JOIN named_bridge b ON l.pizza_id = b.pizza_id
WHERE l.order_id IN (SELECT order_id FROM deliveries WHERE cancellation IS NULL)
GROUP BY b.topping_name
HAVING SUM(CASE WHEN list_contains({ids_sql('l.exclusions')}, b.topping_id) THEN 0
                WHEN list_contains({ids_sql('l.extras')}, b.topping_id) THEN 2
                ELSE 1 END) > 0"""


# ---------------------------------------------------------------- revenue

def revenue(t: PizzaTables, prices: dict[int, int] = PRICES) -> DataFrame:
    """Revenue of delivered pizzas at fixed prices per pizza id."""
    return delivered_lines(t).agg(
        F.sum(_price(F.col("pizza_id"), prices)).cast("bigint").alias("revenue"))


REVENUE_SQL = "WITH " + DELIVERIES_CTE + """
SELECT CAST(SUM(CASE pizza_id WHEN 1 THEN 12 WHEN 2 THEN 10 END) AS BIGINT) AS revenue
FROM pizza_orders
WHERE order_id IN (SELECT order_id FROM deliveries WHERE cancellation IS NULL)"""


def revenue_with_extras(t: PizzaTables, prices: dict[int, int] = PRICES,
                        extra_price: int = EXTRA_PRICE) -> DataFrame:
    """Revenue plus ``extra_price`` for every extra token (repeats and off-recipe
    extras included) of priced delivered pizzas."""
    price = _price(F.col("pizza_id"), prices)
    charged = price + F.lit(extra_price) * F.size(parse_id_list(F.col("extras")))
    return delivered_lines(t).agg(F.sum(charged).cast("bigint").alias("revenue"))


REVENUE_WITH_EXTRAS_SQL = "WITH " + LINES_CTE + ", " + DELIVERIES_CTE + f"""
SELECT CAST(SUM(CASE pizza_id WHEN 1 THEN 12 WHEN 2 THEN 10 END
                + 1 * len({ids_sql('extras')})) AS BIGINT) AS revenue
FROM lines
WHERE order_id IN (SELECT order_id FROM deliveries WHERE cancellation IS NULL)"""


def net_revenue(t: PizzaTables, prices: dict[int, int] = PRICES,
                rate_per_km: float = RATE_PER_KM) -> DataFrame:
    """Delivered-pizza revenue minus ``rate_per_km`` for every km of every delivery
    row (cancelled ones too). Both totals are one-row aggregates; the distance total
    enters as a scalar subquery."""
    km = clean_deliveries(t.deliveries).agg(
        F.sum(F.col("distance").cast("decimal(20,6)")).alias("km")).scalar()
    return revenue(t, prices).select(
        (F.col("revenue") - F.lit(rate_per_km) * F.coalesce(km, F.lit(0)).cast("double"))
        .cast("double").alias("money_left"))


NET_REVENUE_SQL = "WITH " + DELIVERIES_CTE + """
SELECT CAST(r.revenue - 0.3 * CAST(COALESCE(k.km, 0) AS DOUBLE) AS DOUBLE) AS money_left
FROM (SELECT SUM(CASE pizza_id WHEN 1 THEN 12 WHEN 2 THEN 10 END) AS revenue
      FROM pizza_orders
      WHERE order_id IN (SELECT order_id FROM deliveries WHERE cancellation IS NULL)) r,
     (SELECT SUM(CAST(distance AS DECIMAL(20,6))) AS km FROM deliveries) k"""


def _km(distance: Column) -> Column:
    """Distances as exact numbers, so that sums don't depend on their order."""
    return F.coalesce(distance.cast("decimal(20,6)"), F.lit(0).cast("decimal(20,6)"))


def runner_scorecard(t: PizzaTables, runners: DataFrame, rate_per_km: float = RATE_PER_KM) -> DataFrame:
    """Each runner who signed up or has a delivery: sign-up date, orders, delivered orders,
    kilometres and pay over all deliveries, and the mean rating of delivered orders (NULL
    without any; an order rated twice counts twice).

    Ratings are added up per order before they meet the deliveries, so they never multiply
    orders or pay, and everything is added up per runner before runners are joined."""
    ratings = t.ratings.groupBy("order_id").agg(F.sum("rating").alias("rating"), F.count("rating").alias("n"))
    delivered = F.col("cancellation").isNull()
    totals = clean_deliveries(t.deliveries).join(ratings, "order_id", "left").groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("total_orders"), F.count_if(delivered).alias("delivered_orders"),
        F.sum(_km(F.col("distance"))).cast("double").alias("total_km"),
        (F.sum(F.when(delivered, F.col("rating"))) / F.sum(F.when(delivered, F.col("n")))).alias("avg_rating"))
    every = runners.select("runner_id", "registration_date").join(totals, "runner_id", "full")
    km = F.coalesce("total_km", F.lit(0.0))
    return every.select(
        "runner_id", "registration_date", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("total_orders", "delivered_orders")],
        km.alias("total_km"), (F.lit(rate_per_km) * km).alias("pay"), "avg_rating")


RUNNER_SCORECARD_SQL = "WITH " + DELIVERIES_CTE + """,
ids AS (SELECT runner_id FROM runners UNION SELECT runner_id FROM deliveries),
rated AS (SELECT d.runner_id, AVG(r.rating) AS avg_rating FROM deliveries d JOIN pizza_ratings r ON r.order_id = d.order_id
          WHERE d.cancellation IS NULL GROUP BY d.runner_id),
totals AS (SELECT runner_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE cancellation IS NULL) AS delivered,
                  CAST(SUM(CAST(distance AS DECIMAL(20,6))) AS DOUBLE) AS km FROM deliveries GROUP BY runner_id)
SELECT i.runner_id, u.registration_date, COALESCE(t.n, 0) AS total_orders, COALESCE(t.delivered, 0) AS delivered_orders,
       COALESCE(t.km, 0) AS total_km, 0.3 * COALESCE(t.km, 0) AS pay, r.avg_rating
FROM ids i LEFT JOIN runners u ON u.runner_id = i.runner_id LEFT JOIN totals t ON t.runner_id = i.runner_id
LEFT JOIN rated r ON r.runner_id = i.runner_id"""


def order_mart(t: PizzaTables, prices: dict[int, int] = PRICES, extra_price: int = EXTRA_PRICE,
               rate_per_km: float = RATE_PER_KM) -> DataFrame:
    """One row for each order with lines: time, pizzas, runner, status ('delivered',
    'cancelled', or 'unassigned' without a delivery), revenue (0 unless delivered), the
    runner's pay whatever the status, margin, and the mean rating.

    Lines and ratings are added up per order first, so the joins are one to one."""
    charged = _price(F.col("pizza_id"), prices) + F.lit(extra_price) * F.size(parse_id_list(F.col("extras")))
    orders = clean_lines(t.lines).groupBy("order_id").agg(
        F.min("order_time").alias("order_time"), F.count(F.lit(1)).alias("num_pizzas"), F.sum(charged).alias("charged"))
    ratings = t.ratings.groupBy("order_id").agg(F.avg("rating").alias("avg_rating"))
    status = (F.when(F.col("runner_id").isNull(), "unassigned").when(F.col("cancellation").isNull(), "delivered")
              .otherwise("cancelled"))
    pay = F.round(_km(F.col("distance")) * F.lit(str(rate_per_km)).cast("decimal(10,4)"), 2).cast("decimal(18,2)")
    revenue = F.when(F.col("status") == "delivered", F.coalesce("charged", F.lit(0))).otherwise(0).cast("bigint")
    return (orders.join(clean_deliveries(t.deliveries), "order_id", "left").join(ratings, "order_id", "left")
            .select("order_id", "order_time", "num_pizzas", "runner_id", status.alias("status"), "charged", pay.alias("pay"), "avg_rating")
            .select("order_id", "order_time", "num_pizzas", "runner_id", "status", revenue.alias("revenue"), "pay",
                    (revenue - F.col("pay")).cast("decimal(18,2)").alias("margin"), "avg_rating"))


ORDER_MART_SQL = "WITH " + LINES_CTE + ", " + DELIVERIES_CTE + f""",
orders AS (
  SELECT order_id, MIN(order_time) AS order_time, COUNT(*) AS num_pizzas,
         SUM(CASE pizza_id WHEN 1 THEN 12 WHEN 2 THEN 10 END + len({ids_sql('extras')})) AS charged
  FROM lines GROUP BY order_id),
mart AS (
  SELECT o.*, d.runner_id, CASE WHEN d.order_id IS NULL THEN 'unassigned' WHEN d.cancellation IS NULL THEN 'delivered'
                                ELSE 'cancelled' END AS status,
         CAST(round(CAST(COALESCE(d.distance, 0) AS DECIMAL(14,6)) * CAST(0.3 AS DECIMAL(2,1)), 2) AS DECIMAL(18,2)) AS pay
  FROM orders o LEFT JOIN deliveries d ON d.order_id = o.order_id)
SELECT order_id, order_time, num_pizzas, runner_id, status,
       CAST(CASE WHEN status = 'delivered' THEN COALESCE(charged, 0) ELSE 0 END AS BIGINT) AS revenue, pay,
       CASE WHEN status = 'delivered' THEN COALESCE(charged, 0) ELSE 0 END - pay AS margin,
       (SELECT AVG(r.rating) FROM pizza_ratings r WHERE r.order_id = mart.order_id) AS avg_rating
FROM mart"""


def delivery_report(t: PizzaTables) -> DataFrame:
    """One row per rated, delivered order (and per distinct rating, and per distinct
    order time within the order) with times, duration, km/h and pizza count."""
    per_order = t.lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("num_pizzas"),
        F.collect_set(F.struct("customer_id", "order_time")).alias("_times"))
    orders = per_order.select("order_id", "num_pizzas",
                              F.explode("_times").alias("_t")) \
        .select("order_id", "num_pizzas", "_t.customer_id", "_t.order_time")
    delivered = clean_deliveries(t.deliveries).where(F.col("cancellation").isNull())
    ratings = t.ratings.select("order_id", "rating").distinct()
    joined = orders.join(delivered, "order_id", "inner").join(ratings, "order_id", "inner")
    return joined.select(
        "customer_id", "order_id", "runner_id", "rating", "order_time", "pickup_time",
        minutes_crossed(F.col("order_time"), F.col("pickup_time")).alias("prep_minutes"),
        "duration",
        _speed(F.col("distance"), F.col("duration"), True).alias("avg_kmh"),
        "num_pizzas")


DELIVERY_REPORT_SQL = "WITH " + DELIVERIES_CTE + """,
per_order AS (SELECT order_id, COUNT(*) AS num_pizzas FROM pizza_orders GROUP BY order_id)
SELECT DISTINCT o.customer_id, o.order_id, d.runner_id, r.rating, o.order_time,
       d.pickup_time, CAST(date_diff('minute', o.order_time, d.pickup_time) AS BIGINT)
         AS prep_minutes,
       d.duration,
       CASE WHEN d.distance IS NOT NULL AND d.duration IS NOT NULL AND d.duration <> 0
            THEN format('{:,.2f}', round(round(CAST(d.distance / (d.duration / 60)
                                                 AS DECIMAL(38,12)), 4), 2))
       END AS avg_kmh,
       p.num_pizzas
FROM pizza_orders o JOIN deliveries d ON o.order_id = d.order_id
JOIN pizza_ratings r ON o.order_id = r.order_id
JOIN per_order p ON o.order_id = p.order_id
WHERE d.cancellation IS NULL"""


# ---------------------------------------------------------------- stored tables

LINES_TABLE = "pizza_order_lines_clean"
DELIVERIES_TABLE = "pizza_deliveries_clean"
BRIDGE_TABLE = "pizza_recipe_bridge"
NAMES_TABLE = "pizza_names"
RATINGS_TABLE = "pizza_ratings"
PARSED_TABLE = "pizza_order_lines_parsed"


def store_clean_lines(t: PizzaTables, store: TableStore) -> DataFrame:
    return store.replace(clean_lines(t.lines), LINES_TABLE)


CLEAN_ORDERS_SQL = "WITH " + LINES_CTE + "\nSELECT * FROM lines"


def store_clean_deliveries(t: PizzaTables, store: TableStore) -> DataFrame:
    return store.replace(clean_deliveries(t.deliveries), DELIVERIES_TABLE)


CLEAN_DELIVERIES_SQL = "WITH " + DELIVERIES_CTE + "\nSELECT * FROM deliveries"


def store_recipe_bridge(t: PizzaTables, store: TableStore) -> DataFrame:
    bridge = recipe_bridge(t.recipes, t.toppings).drop("position")
    return store.replace(bridge, BRIDGE_TABLE)


RECIPE_BRIDGE_SQL = "WITH " + BRIDGE_CTE + """
SELECT pizza_id, topping_id, topping_name FROM named_bridge"""


def store_parsed_lines(t: PizzaTables, store: TableStore) -> DataFrame:
    return store.replace(parsed_lines(t.lines), PARSED_TABLE)


PARSE_CHANGES_SQL = "WITH " + LINES_CTE + f"""
SELECT order_id, customer_id, pizza_id, order_time,
       {ids_sql('exclusions')} AS exclusion_ids, {ids_sql('extras')} AS extra_ids
FROM lines"""


def replace_ratings(ratings: DataFrame, store: TableStore) -> DataFrame:
    """Drop the ratings table if present, create it and load ``ratings`` as given
    (a bag: repeats and NULL ratings are kept)."""
    rows = ratings.select(F.col("order_id").cast("bigint"), F.col("rating").cast("int"))
    return store.replace(rows, RATINGS_TABLE)


RATINGS_REPLACE_SQL = "SELECT order_id, rating FROM pizza_ratings"


def add_menu_item(store: TableStore, new_id: int, new_name: str,
                  toppings: DataFrame) -> DataFrame:
    """Append a pizza to the stored menu names and its toppings (``topping_id``,
    ``topping_name``) to the stored recipe bridge; return every pizza with its recipe
    toppings. Fails before writing anything if ``new_id`` is already on the menu."""
    spark = toppings.sparkSession
    names = store.read(NAMES_TABLE)
    if names.where(F.col("pizza_id") == new_id).limit(1).count() > 0:
        raise ValueError(f"pizza id {new_id} is already on the menu")
    new_name_row = spark.range(1).select(F.lit(new_id).cast("int").alias("pizza_id"),
                                         F.lit(new_name).alias("pizza_name"))
    new_bridge = toppings.select(F.lit(new_id).cast("int").alias("pizza_id"),
                                 F.col("topping_id").cast("int"), "topping_name")
    store.append(new_bridge, BRIDGE_TABLE)
    store.append(new_name_row, NAMES_TABLE)
    return (store.read(BRIDGE_TABLE).join(store.read(NAMES_TABLE), "pizza_id", "inner")
            .select("pizza_id", "pizza_name", "topping_id", "topping_name"))


ADD_MENU_ITEM_SQL = "WITH " + BRIDGE_CTE + """
SELECT b.pizza_id, r.pizza_name, b.topping_id, b.topping_name
FROM named_bridge b JOIN pizza_recipes r ON b.pizza_id = r.pizza_id
UNION ALL
SELECT 5, 'Supreme', topping_id, topping_name FROM pizza_toppings"""


# ---------------------------------------------------------------- jobs over a tables folder

def _t(spark: SparkSession, tables_dir: str) -> PizzaTables:
    return PizzaTables.load(spark, tables_dir)


def pizza_count(spark, tables_dir):
    return count_pizzas(_t(spark, tables_dir))


def pizza_unique_orders(spark, tables_dir):
    return unique_orders(_t(spark, tables_dir))


def pizza_unique_orders_approx(spark, tables_dir):
    return unique_orders_approx(_t(spark, tables_dir))


def pizza_successful_orders(spark, tables_dir):
    return successful_orders(_t(spark, tables_dir))


def pizza_successful_orders_by_runner(spark, tables_dir):
    return successful_orders_by_runner(_t(spark, tables_dir))


def pizza_count_by_type(spark, tables_dir):
    return count_by_type(_t(spark, tables_dir))


def pizza_delivered_count_by_type(spark, tables_dir):
    return delivered_count_by_type(_t(spark, tables_dir))


def pizza_count_by_customer(spark, tables_dir):
    return count_by_customer(_t(spark, tables_dir))


def pizza_largest_order(spark, tables_dir):
    return largest_order(_t(spark, tables_dir))


def pizza_changes(spark, tables_dir):
    return changes(_t(spark, tables_dir))


def pizza_both_changes(spark, tables_dir):
    return both_changes(_t(spark, tables_dir))


def pizza_by_hour(spark, tables_dir):
    return by_hour(_t(spark, tables_dir))


def pizza_by_week(spark, tables_dir):
    return by_week(_t(spark, tables_dir))


def pizza_avg_pickup(spark, tables_dir):
    return avg_pickup(_t(spark, tables_dir))


def pizza_prep_time(spark, tables_dir):
    return prep_time(_t(spark, tables_dir))


def pizza_prep_relation(spark, tables_dir):
    return prep_relation(_t(spark, tables_dir))


def pizza_avg_distance(spark, tables_dir):
    return avg_distance(_t(spark, tables_dir))


def pizza_duration_range(spark, tables_dir):
    return duration_range(_t(spark, tables_dir))


def pizza_delivery_speed(spark, tables_dir):
    return delivery_speed(_t(spark, tables_dir))


def pizza_runner_success(spark, tables_dir):
    return runner_success(_t(spark, tables_dir))


def pizza_standard_recipe(spark, tables_dir):
    return standard_recipe(_t(spark, tables_dir))


def pizza_extras_ranking(spark, tables_dir):
    return extras_ranking(_t(spark, tables_dir))


def pizza_exclusions_ranking(spark, tables_dir):
    return exclusions_ranking(_t(spark, tables_dir))


def pizza_order_label(spark, tables_dir):
    return order_label(_t(spark, tables_dir))


def pizza_ingredient_list(spark, tables_dir):
    return ingredient_list(_t(spark, tables_dir))


def pizza_ingredient_usage(spark, tables_dir):
    return ingredient_usage(_t(spark, tables_dir))


def pizza_revenue(spark, tables_dir):
    return revenue(_t(spark, tables_dir))


def pizza_revenue_with_extras(spark, tables_dir):
    return revenue_with_extras(_t(spark, tables_dir))


def pizza_net_revenue(spark, tables_dir):
    return net_revenue(_t(spark, tables_dir))


def pizza_delivery_report(spark, tables_dir):
    return delivery_report(_t(spark, tables_dir))


def pizza_clean_orders(spark, tables_dir, store_root=None):
    return store_clean_lines(_t(spark, tables_dir), TableStore(spark, store_root))


def pizza_clean_deliveries(spark, tables_dir, store_root=None):
    return store_clean_deliveries(_t(spark, tables_dir), TableStore(spark, store_root))


def pizza_recipe_bridge(spark, tables_dir, store_root=None):
    return store_recipe_bridge(_t(spark, tables_dir), TableStore(spark, store_root))


def pizza_parse_changes(spark, tables_dir, store_root=None):
    return store_parsed_lines(_t(spark, tables_dir), TableStore(spark, store_root))


def pizza_ratings_replace(spark, tables_dir, store_root=None):
    return replace_ratings(_t(spark, tables_dir).ratings, TableStore(spark, store_root))


def pizza_runner_signups(spark, tables_dir):
    return runner_signups(read_table(spark, tables_dir, "runners"))


def pizza_add_menu_item(spark, tables_dir, store_root=None, new_id: int = 5,
                        new_name: str = "Supreme"):
    """Store the menu names and recipe bridge from the raw tables, then add a pizza
    made of every known topping."""
    t = _t(spark, tables_dir)
    if t.recipes.where(F.col("pizza_id") == new_id).limit(1).count() > 0:
        raise ValueError(f"pizza id {new_id} is already on the menu")
    store = TableStore(spark, store_root)
    store.replace(t.recipes.select("pizza_id", "pizza_name"), NAMES_TABLE)
    store_recipe_bridge(t, store)
    return add_menu_item(store, new_id, new_name, t.toppings)


def pizza_runner_scorecard(spark, tables_dir):
    return runner_scorecard(_t(spark, tables_dir), read_table(spark, tables_dir, "runners"))


def pizza_order_mart(spark, tables_dir, store_root=None):
    """Build and store the order table that reports read."""
    return TableStore(spark, store_root).replace(order_mart(_t(spark, tables_dir)), "pizza_order_mart")
