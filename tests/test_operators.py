from compare import data_dir, rows_equal, spark_rows
from pyspark.sql import functions as F

from bizlens.operators import (best_per_group, latest_by_date, linear_relation, quantile_buckets,
                               with_list_names)
from bizlens.plans import delivery


def test_list_names_keep_order_repeats_and_double_ids(spark):
    lines = spark.createDataFrame([(1, "2, 1,2"), (2, None), (3, "9"), (4, "3")], "id int, extras string")
    names = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (3, "d")], "k int, v string")
    found = {r.id: r.n for r in with_list_names(lines, "extras", names, "k", "v", "n").collect()}
    assert found == {1: ["b", "a", "b"], 2: [], 3: [], 4: ["c", "d"]}


def test_latest_by_date_matches_struct_maximum(spark):
    s = spark.read.parquet(data_dir("odd") + "/subscriptions.parquet")
    packed = latest_by_date(s, ["customer_id"], "start_date", "plan_id")
    plain = best_per_group(s.where(F.col("start_date").isNotNull()), ["customer_id"],
                           ["start_date", "plan_id"], largest=True)
    ok, why = rows_equal(spark_rows(packed), spark_rows(plain))
    assert ok, why


def test_record_numbers_tile_the_table_with_sparse_ids(spark):
    from bizlens.operators import counted

    t = delivery.PizzaTables.load(spark, data_dir("odd"))
    # Order ids spread far apart on purpose, as 64-bit keys may be.
    lines = delivery.clean_lines(t.lines).withColumn(
        "order_id", F.col("order_id") * F.lit(1_000_000_007) + F.lit(123))
    combos = counted(lines, ["order_id", "pizza_id", "exclusions", "extras"])
    numbered = delivery.number_records(lines, bucket_rows=500).collect()

    def key(r):
        return (r.order_id, r.pizza_id, r.exclusions is not None, r.exclusions or "",
                r.extras is not None, r.extras or "")

    expected, start = {}, 1
    for r in sorted(combos.collect(), key=key):
        expected[key(r)] = start
        start += r.n
    assert {key(r): r.first_record for r in numbered} == expected
    assert len({r.first_record for r in numbered}) == len(numbered)


def test_an_outlying_id_does_not_fill_one_bucket(spark):
    ids = spark.range(10_000).select("id").union(spark.createDataFrame([(10**15,), (None,)], "id long"))
    found = sorted(quantile_buckets(ids, "id", 10, ids).groupBy("_bucket").agg(
        F.count(F.lit(1)).alias("n"), F.min("id").alias("low"), F.max("id").alias("high")).collect())
    assert len(found) == 10 and max(r.n for r in found) < 1100
    assert all(a.high < b.low for a, b in zip(found, found[1:]))
    hot = spark.range(1000).select((F.col("id") % 1).alias("id"))
    assert quantile_buckets(hot, "id", 4, hot).select("_bucket").distinct().count() == 1


def test_a_line_through_points(spark):
    def relation(*points):
        rows = spark.createDataFrame(points, "x long, y long")
        return tuple(linear_relation(rows, "x", "y").first())

    assert relation((1, 10), (2, 14), (3, 18)) == (3, 1.0, 4.0, 6.0)
    assert relation((1, 5), (2, 5), (None, 9)) == (2, None, 0.0, 5.0)  # y doesn't vary
    assert relation((7, 1), (7, 2)) == (2, None, None, None)
    assert relation((None, None)) == (0, None, None, None)
    assert relation((0, 3), (1, 1), (2, -1))[1:] == (-1.0, -2.0, 3.0)
