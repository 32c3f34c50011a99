"""Results do not depend on how the input rows are split into partitions."""

from compare import data_dir, rows_equal, spark_rows
from pyspark.sql import functions as F

from bizlens.plans import allocation, delivery, loyalty, subscriptions


def _shuffled(df, n):
    return df.repartition(n, F.rand(seed=7))


def test_loyalty_is_partition_independent(spark):
    t = loyalty.DinerTables.load(spark, data_dir("odd"))
    s = loyalty.DinerTables(_shuffled(t.sales, 13), t.menu, _shuffled(t.members, 3))
    for q in (loyalty.member_ranking, loyalty.favourite_item, loyalty.first_after_join):
        ok, why = rows_equal(spark_rows(q(t)), spark_rows(q(s)))
        assert ok, (q.__name__, why)


def test_delivery_is_partition_independent(spark):
    t = delivery.PizzaTables.load(spark, data_dir("odd"))
    s = delivery.PizzaTables(_shuffled(t.lines, 11), _shuffled(t.deliveries, 5), t.ratings,
                             t.recipes, t.toppings)
    for q in (delivery.ingredient_list, delivery.delivery_report, delivery.order_label):
        ok, why = rows_equal(spark_rows(q(t)), spark_rows(q(s)))
        assert ok, (q.__name__, why)
    small = delivery.ingredient_list(s, bucket_rows=40)
    ok, why = rows_equal(spark_rows(delivery.ingredient_list(t)), spark_rows(small))
    assert ok, ("bucket width", why)


def test_subscriptions_are_partition_independent(spark):
    t = subscriptions.SubsTables.load(spark, data_dir("odd"))
    s = subscriptions.SubsTables(_shuffled(t.subscriptions, 9), t.plans)
    for q in (subscriptions.journey, subscriptions.payments, subscriptions.snapshot):
        ok, why = rows_equal(spark_rows(q(t)), spark_rows(q(s)))
        assert ok, (q.__name__, why)


def test_bank_is_partition_independent(spark):
    t = allocation.BankTables.load(spark, data_dir("odd"))
    s = allocation.BankTables(_shuffled(t.nodes, 7), _shuffled(t.txns, 17))
    for q in (allocation.running_balance, allocation.allocation_realtime,
              allocation.daily_interest_compound, allocation.stay_percentiles):
        ok, why = rows_equal(spark_rows(q(t)), spark_rows(q(s)))
        assert ok, (q.__name__, why)
