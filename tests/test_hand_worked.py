"""Answers worked out by hand for cases the sample tables don't hold (made-up rows)."""

import datetime as dt

from pyspark.sql import functions as F

from bizlens.plans import allocation as A
from bizlens.plans import delivery, subscriptions
from bizlens.streaming import jobs


def bank(spark, rows):
    txns = spark.createDataFrame([(c, dt.date.fromisoformat(d), k, n) for c, d, k, n in rows],
                                 "customer_id long, txn_date date, txn_type string, txn_amount long")
    return A.BankTables(spark.createDataFrame(
        [], "customer_id long, region_id int, node_id int, start_date date, end_date date"), txns)


def test_balances_of_customers_who_start_in_other_years(spark):
    t = bank(spark, [(1, "2019-12-30", "deposit", 100), (2, "2020-01-05", "deposit", 100),
                     (2, "2020-02-10", "deposit", 50), (3, "2021-03-01", "deposit", 9)])
    closing = {(r.customer_id, r.month_end.month): r.closing_balance for r in A.closing_balance(t).collect()}
    assert closing == {(1, 1): 100, (1, 2): 100, (2, 1): 100, (2, 2): 150}
    # one of three customers grew
    assert abs(A.balance_growth_share(t).first()[0] - 100 / 3) < 1e-9
    previous = {r.month.month: r.data_required for r in A.allocation_prev_month(t).collect()}
    assert previous == {1: 100, 2: 200}
    # 2 days of 100 before January; before February, 30 days of 100 and 27 of 100
    average = {r.month.month: r.data_required for r in A.allocation_avg_30d(t).collect()}
    assert abs(average[1] - 2 * 100 / 30) < 1e-6 and abs(average[2] - (100 + 27 * 100 / 30)) < 1e-6
    peak = {r.month.month: r.data_required for r in A.allocation_realtime(t).collect()}
    assert peak == {1: 200, 2: 250}


def test_balances_without_transactions(spark):
    t = bank(spark, [])
    assert A.closing_balance(t).count() == 0
    assert A.balance_growth_share(t).first()[0] is None


def test_second_plans_that_share_a_name_are_one_row(spark):
    day = dt.date(2020, 1, 1)
    t = subscriptions.SubsTables(
        plans=spark.createDataFrame([(0, "trial"), (1, "pro"), (2, "pro")], "plan_id int, plan_name string"),
        subscriptions=spark.createDataFrame([(c, p, day + dt.timedelta(n)) for c in (1, 2) for n, p in ((0, 0), (7, c))],
                                            "customer_id long, plan_id int, start_date date"))
    assert [tuple(r) for r in subscriptions.post_trial_mix(t).collect()] == [("pro", 100.0)]


def test_cleaning_twice_changes_nothing(spark):
    raw = spark.createDataFrame([(1, 1, "2020-01-04 10:10:00", "0.0005 km", "25 mins", "")],
                                "order_id long, runner_id long, pickup_time string, distance string, "
                                "duration string, cancellation string")
    once = delivery.clean_deliveries(raw)
    assert once.first().distance == 0.0005
    assert delivery.clean_deliveries(once).collect() == once.collect()


def test_compaction_leaves_uncommitted_batches_alone(spark, scratch_dir):
    landing = f"{scratch_dir}/landing/customer_nodes.parquet"
    stay = spark.createDataFrame([(1, 1, 1, dt.date(2020, 1, 1), dt.date(9999, 12, 31))],
                                 "customer_id long, region_id int, node_id int, start_date date, end_date date")
    stay.write.parquet(landing)
    jobs.current_allocations(spark, f"{scratch_dir}/landing", f"{scratch_dir}/state")
    changes = f"{scratch_dir}/state/changes"
    one = spark.read.parquet(changes).select("customer_id", "cur")

    def write_part(customer):  # as a batch does that hasn't been committed yet
        one.withColumn("customer_id", F.lit(customer).cast("long")).withColumn("batch_id", F.lit(9)) \
            .write.mode("append").partitionBy("batch_id").parquet(changes)

    write_part(2)
    jobs.compact(spark, f"{scratch_dir}/state")
    write_part(3)
    rows = jobs.current_rows(spark, f"{scratch_dir}/state", one.schema)
    assert {r.customer_id for r in rows.collect()} == {1, 2, 3}
