"""Delivery operations: orders whose records contradict each other, and runners needed by hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.plans.delivery import DELIVERIES_CTE, PizzaTables, clean_deliveries

MINUTE, HOUR = 60_000_000, 3_600_000_000  # in microseconds


def order_audit(t: PizzaTables) -> DataFrame:
    """One row for each order and problem of its lines, delivery and ratings.

    Each table is summed up by order on its own, with repeats merged in the map stage, and the
    sums meet in one more aggregation instead of two full joins. A rating row without a rating
    still shows that the order exists. Rows without an order id are left out.
    """
    known = t.recipes.select("pizza_id", F.lit(True).alias("known")).distinct()
    lines = t.lines.join(known, "pizza_id", "left").select(
        "order_id", F.lit(True).alias("has_lines"), F.col("known").isNull().alias("unknown_pizza"), "customer_id", "order_time")
    done = F.col("cancellation").isNull()
    missing = F.col("pickup_time").isNull() | F.col("distance").isNull() | (F.coalesce("duration", F.lit(0.0)) == 0)
    trips = clean_deliveries(t.deliveries).select(
        "order_id", F.lit(True).alias("has_delivery"), "pickup_time", done.alias("delivered"), (done & missing).alias("incomplete"))
    rows = lines.unionByName(trips, allowMissingColumns=True) \
        .unionByName(t.ratings.select("order_id", "rating"), allowMissingColumns=True)

    def any_of(name: str) -> Column:
        return F.coalesce(F.max(name), F.lit(False)).alias(name)

    orders = rows.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        *[any_of(c) for c in ("has_lines", "has_delivery", "unknown_pizza", "delivered", "incomplete")],
        *[f(c).alias(f"{name}_{c}") for c in ("customer_id", "order_time", "rating") for name, f in (("min", F.min), ("max", F.max))],
        F.min("pickup_time").alias("pickup_time"))
    problems = {
        "no delivery": F.col("has_lines") & ~F.col("has_delivery"),
        "no lines": ~F.col("has_lines"),
        "unknown pizza": F.col("unknown_pizza"),
        "several customers": F.col("min_customer_id") != F.col("max_customer_id"),
        "several order times": F.col("min_order_time") != F.col("max_order_time"),
        "pickup before order": F.col("pickup_time") < F.col("min_order_time"),
        "incomplete delivery": F.col("incomplete"),
        "rated undelivered": F.col("max_rating").isNotNull() & ~F.col("delivered"),
        "several ratings": F.col("min_rating") != F.col("max_rating"),
    }
    found = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in problems.items()]))
    return orders.select("order_id", F.explode(found).alias("problem"))


ORDER_AUDIT_SQL = "WITH " + DELIVERIES_CTE + """
SELECT DISTINCT order_id, 'no delivery' AS problem FROM pizza_orders WHERE order_id NOT IN (SELECT order_id FROM deliveries)
UNION ALL SELECT order_id, 'no lines' FROM (SELECT order_id FROM deliveries UNION SELECT order_id FROM pizza_ratings)
  WHERE order_id NOT IN (SELECT order_id FROM pizza_orders)
UNION ALL SELECT DISTINCT order_id, 'unknown pizza' FROM pizza_orders WHERE pizza_id NOT IN (SELECT pizza_id FROM pizza_recipes)
UNION ALL SELECT order_id, 'several customers' FROM pizza_orders GROUP BY order_id HAVING COUNT(DISTINCT customer_id) > 1
UNION ALL SELECT order_id, 'several order times' FROM pizza_orders GROUP BY order_id HAVING COUNT(DISTINCT order_time) > 1
UNION ALL SELECT DISTINCT d.order_id, 'pickup before order' FROM deliveries d
  JOIN (SELECT order_id, MIN(order_time) AS first FROM pizza_orders GROUP BY order_id) o ON o.order_id = d.order_id
  WHERE d.pickup_time < o.first
UNION ALL SELECT DISTINCT order_id, 'incomplete delivery' FROM deliveries
  WHERE cancellation IS NULL AND (pickup_time IS NULL OR distance IS NULL OR duration IS NULL OR duration = 0)
UNION ALL SELECT DISTINCT order_id, 'rated undelivered' FROM pizza_ratings WHERE rating IS NOT NULL
  AND order_id NOT IN (SELECT order_id FROM deliveries WHERE cancellation IS NULL)
UNION ALL SELECT order_id, 'several ratings' FROM pizza_ratings GROUP BY order_id HAVING COUNT(DISTINCT rating) > 1"""


def runners_needed(t: PizzaTables) -> DataFrame:
    """For each clock hour with anybody on the road, the most different runners out at one
    moment, and the trips under way. A trip lasts from pickup until its duration is over.

    Trips are cut at the hours first, so no window spans a runner's whole history. Within an
    hour, a runner's trips that start together become one row, and each is shortened to the part
    that no earlier trip of theirs covers. Then +1 and -1 at the ends add up to the runners out.
    """
    start = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("pickup_time"))
    trips = clean_deliveries(t.deliveries).where("pickup_time IS NOT NULL AND duration > 0").select(
        "runner_id", start.alias("start"), (start + F.greatest(F.round(F.col("duration") * MINUTE), F.lit(1)).cast("long")).alias("end"))
    hours = F.sequence(F.floor(F.col("start") / HOUR), F.floor((F.col("end") - 1) / HOUR))
    parts = trips.select("*", F.explode(hours).alias("hour")).groupBy(
        "hour", "runner_id", F.greatest("start", F.col("hour") * HOUR).alias("start")).agg(
        F.max(F.least("end", (F.col("hour") + 1) * HOUR)).alias("end"), F.count(F.lit(1)).alias("trips"))
    earlier = Window.partitionBy("hour", "runner_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    alone = parts.withColumn("start", F.greatest("start", F.max("end").over(earlier)))
    out = F.when(F.col("end") > F.col("start"), 1).otherwise(0)
    ends = F.explode(F.array(F.struct(F.col("start").alias("at"), out.alias("step"), "trips"),
                             F.struct(F.col("end").alias("at"), (-out).alias("step"), F.lit(0).cast("long").alias("trips"))))
    moments = alone.select("hour", ends.alias("e")).groupBy("hour", "e.at").agg(
        F.sum("e.step").alias("step"), F.sum("e.trips").alias("trips"))
    running = moments.withColumn("runners", F.sum("step").over(Window.partitionBy("hour").orderBy("at")))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return running.groupBy("hour").agg(F.max("runners").alias("runners_needed"), F.sum("trips").alias("trips")).select(
        F.timestamp_add("HOUR", F.col("hour").cast("int"), epoch).alias("hour_start"), "runners_needed", "trips")


RUNNERS_NEEDED_SQL = "WITH " + DELIVERIES_CTE + """,
trips AS (
  SELECT runner_id, pickup_time AS start, pickup_time + to_microseconds(CAST(round(duration * 60000000) AS BIGINT)) AS stop
  FROM deliveries WHERE pickup_time IS NOT NULL AND duration > 0),
parts AS (
  SELECT *, UNNEST(generate_series(date_trunc('hour', start), stop - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour FROM trips),
moments AS (SELECT DISTINCT hour, greatest(start, hour) AS at FROM parts),
out AS (
  SELECT m.hour, m.at, COUNT(DISTINCT p.runner_id) AS n
  FROM moments m JOIN parts p ON p.hour = m.hour AND p.start <= m.at AND p.stop > m.at GROUP BY m.hour, m.at)
SELECT o.hour AS hour_start, MAX(o.n) AS runners_needed, (SELECT COUNT(*) FROM parts p WHERE p.hour = o.hour) AS trips
FROM out o GROUP BY o.hour"""


def pizza_order_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_audit(PizzaTables.load(spark, tables_dir))


def pizza_runners_needed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runners_needed(PizzaTables.load(spark, tables_dir))
