import pytest
from compare import data_dir, duckdb_result, rows_equal, spark_rows
from pyspark.sql import functions as F

from bizlens.plans import delivery as P
from bizlens.sources import read_table
from bizlens.streaming import jobs as J


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", [
    (J.pizza_orders_stream_ingest, P.CLEAN_ORDERS_SQL),
    (J.subs_current_plan_upsert, J.CURRENT_PLAN_SQL),
    (J.bank_allocation_upsert, J.CURRENT_ALLOCATION_SQL),
    (J.bank_running_balance_stream, J.CURRENT_BALANCE_SQL),
], ids=["ingest", "current_plan", "allocation", "balance"])
def test_stream_result_matches_duckdb(spark, folder, job, sql):
    tables = data_dir(folder)
    ok, why = rows_equal(spark_rows(job(spark, tables)), duckdb_result(sql, tables))
    assert ok, why


def _split(spark, table, source, key):
    """Write the rows of ``table`` to ``source`` as two arrivals split on ``key``."""
    df = read_table(spark, data_dir("odd"), table)
    first, second = df.where(F.col(key) % 2 == 0), df.where(F.col(key) % 2 == 1)
    return df, first, second


def test_ingest_resumes_exactly_once(spark, scratch_dir):
    df, first, second = _split(spark, "pizza_orders", scratch_dir, "order_id")
    src = f"{scratch_dir}/landing/pizza_orders.parquet"
    state = f"{scratch_dir}/state"
    first.write.parquet(src)
    J.ingest_order_lines(spark, f"{scratch_dir}/landing", state)
    second.write.mode("append").parquet(src)
    J.ingest_order_lines(spark, f"{scratch_dir}/landing", state)
    again = J.ingest_order_lines(spark, f"{scratch_dir}/landing", state)
    ok, why = rows_equal(spark_rows(again), spark_rows(P.clean_lines(df)))
    assert ok, why


def test_balance_stream_resumes_without_double_counting(spark, scratch_dir):
    df, first, second = _split(spark, "customer_transactions", scratch_dir, "customer_id")
    late = df.where(F.col("txn_date") < "2020-03-01")
    src = f"{scratch_dir}/landing/customer_transactions.parquet"
    state = f"{scratch_dir}/state"
    df.where(F.col("txn_date") >= "2020-03-01").write.parquet(src)
    J.current_balances(spark, f"{scratch_dir}/landing", state, max_files_per_trigger=1)
    late.write.mode("append").parquet(src)
    J.current_balances(spark, f"{scratch_dir}/landing", state)
    result = J.current_balances(spark, f"{scratch_dir}/landing", state)
    ok, why = rows_equal(spark_rows(result),
                         duckdb_result(J.CURRENT_BALANCE_SQL, data_dir("odd")))
    assert ok, why


def test_plan_upsert_ignores_arrival_order(spark, scratch_dir):
    df = read_table(spark, data_dir("odd"), "subscriptions")
    src = f"{scratch_dir}/landing/subscriptions.parquet"
    state = f"{scratch_dir}/state"
    plans = read_table(spark, data_dir("odd"), "subscription_plans")
    df.where(F.col("start_date") >= "2020-07-01").write.parquet(src)
    J.current_plans(spark, f"{scratch_dir}/landing", plans, state)
    df.where(F.col("start_date") < "2020-07-01").write.mode("append").parquet(src)
    df.limit(50).write.mode("append").parquet(src)
    result = J.current_plans(spark, f"{scratch_dir}/landing", plans, state)
    ok, why = rows_equal(spark_rows(result), duckdb_result(J.CURRENT_PLAN_SQL, data_dir("odd")))
    assert ok, why


def test_ingest_keeps_running_on_a_timer(spark, scratch_dir):
    df = read_table(spark, data_dir("odd"), "pizza_orders")
    src = f"{scratch_dir}/landing/pizza_orders.parquet"
    df.where(F.col("order_id") % 2 == 0).write.parquet(src)
    state = f"{scratch_dir}/state"
    J.ingest_order_lines(spark, f"{scratch_dir}/landing", state, every="1 second")
    (query,) = [q for q in spark.streams.active]
    df.where(F.col("order_id") % 2 == 1).write.mode("append").parquet(src)
    query.processAllAvailable()
    query.stop()
    result = spark.read.parquet(f"{state}/table")
    ok, why = rows_equal(spark_rows(result), spark_rows(P.clean_lines(df)))
    assert ok, why


def test_compaction_keeps_the_result(spark, scratch_dir):
    df = read_table(spark, data_dir("odd"), "customer_nodes")
    src = f"{scratch_dir}/landing/customer_nodes.parquet"
    state = f"{scratch_dir}/state"
    df.where(F.col("customer_id") % 3 == 0).write.parquet(src)
    J.current_allocations(spark, f"{scratch_dir}/landing", state)
    assert J.compact(spark, state) is not None
    df.where(F.col("customer_id") % 3 != 0).write.mode("append").parquet(src)
    J.current_allocations(spark, f"{scratch_dir}/landing", state)
    J.compact(spark, state)
    df.limit(100).write.mode("append").parquet(src)
    result = J.current_allocations(spark, f"{scratch_dir}/landing", state)
    ok, why = rows_equal(spark_rows(result),
                         duckdb_result(J.CURRENT_ALLOCATION_SQL, data_dir("odd")))
    assert ok, why


def test_a_late_file_with_an_old_timestamp_is_kept(spark, scratch_dir):
    import os

    df = read_table(spark, data_dir("odd"), "pizza_orders")
    landing = f"{scratch_dir}/landing/pizza_orders.parquet"
    state = f"{scratch_dir}/state"
    df.where(F.col("order_id") % 2 == 0).write.parquet(landing)
    J.ingest_order_lines(spark, f"{scratch_dir}/landing", state)
    late = f"{scratch_dir}/late"
    df.where(F.col("order_id") % 2 == 1).coalesce(1).write.parquet(late)
    (part,) = [f for f in os.listdir(late) if f.endswith(".parquet")]
    target = os.path.join(landing, "late-" + part)
    os.link(os.path.join(late, part), target)
    os.utime(target, (0, 0))  # made up for the test: a file stamped 1970-01-01
    result = J.ingest_order_lines(spark, f"{scratch_dir}/landing", state)
    ok, why = rows_equal(spark_rows(result), spark_rows(P.clean_lines(df)))
    assert ok, why
