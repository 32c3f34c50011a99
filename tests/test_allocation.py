import datetime as dt

import pytest
from compare import data_dir, duckdb_result, rows_equal, spark_rows

from bizlens.plans import allocation as B

CASES = [
    (B.bank_unique_nodes, B.UNIQUE_NODES_SQL),
    (B.bank_nodes_by_region, B.NODES_BY_REGION_SQL),
    (B.bank_distinct_nodes_by_region, B.DISTINCT_NODES_BY_REGION_SQL),
    (B.bank_customers_by_region, B.CUSTOMERS_BY_REGION_SQL),
    (B.bank_avg_stay, B.AVG_STAY_SQL),
    (B.bank_stay_percentiles, B.STAY_PERCENTILES_SQL),
    (B.bank_region_report, B.REGION_REPORT_SQL),
    (B.bank_txn_type_summary, B.TXN_TYPE_SUMMARY_SQL),
    (B.bank_avg_deposits, B.AVG_DEPOSITS_SQL),
    (B.bank_monthly_active, B.MONTHLY_ACTIVE_SQL),
    (B.bank_closing_balance, B.CLOSING_BALANCE_SQL),
    (B.bank_balance_growth_share, B.BALANCE_GROWTH_SHARE_SQL),
    (B.bank_running_balance, B.RUNNING_BALANCE_SQL),
    (B.bank_balance_stats, B.BALANCE_STATS_SQL),
    (B.bank_allocation_prev_month, B.ALLOCATION_PREV_MONTH_SQL),
    (B.bank_allocation_avg_30d, B.ALLOCATION_AVG_30D_SQL),
    (B.bank_allocation_realtime, B.ALLOCATION_REALTIME_SQL),
    (B.bank_daily_interest, B.DAILY_INTEREST_SQL),
    (B.bank_provisioning_report, B.PROVISIONING_REPORT_SQL),
    (B.bank_daily_interest_compound, B.DAILY_INTEREST_COMPOUND_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, folder, job, sql):
    tables = data_dir(folder)
    ok, why = rows_equal(spark_rows(job(spark, tables)), duckdb_result(sql, tables))
    assert ok, why


def test_stay_golden_case(spark):
    d = dt.date
    nodes = spark.createDataFrame(
        [(1, 1, 1, d(2020, 1, 1), d(2020, 1, 2)), (1, 1, 1, d(2020, 1, 3), d(2020, 1, 5)),
         (1, 1, 1, d(2020, 1, 6), d(2020, 1, 10)), (1, 1, 1, d(2020, 1, 11), d(2020, 1, 21)),
         (1, 1, 1, d(2020, 1, 22), d(9999, 12, 31))],
        "customer_id bigint, region_id int, node_id int, start_date date, end_date date")
    t = B.BankTables(nodes, None)
    assert spark_rows(B.unique_nodes(t)) == [(1,)]
    assert spark_rows(B.nodes_by_region(t)) == [(1, 5)]
    assert spark_rows(B.avg_stay(t)) == [(4,)]
    (row,) = spark_rows(B.stay_percentiles(t))
    assert row[0] == 1 and [round(x, 6) for x in row[1:]] == [3.0, 6.4, 9.1]


def test_region_report_reads_the_stays_once(spark):
    d = dt.date
    stays = [(1, 1, 1, d(2020, 1, 1), d(2020, 1, 2)), (1, 1, 2, d(2020, 1, 3), d(2020, 1, 5)),
             (2, 1, 1, d(2020, 1, 6), d(2020, 1, 10)), (2, 1, 1, d(2020, 1, 11), d(2020, 1, 21)),
             (1, 2, 1, d(2020, 1, 6), d(9999, 12, 31)), (3, 9, 1, d(2020, 1, 6), d(2020, 1, 7))]
    nodes = spark.createDataFrame(stays, "customer_id bigint, region_id int, node_id int, start_date date, end_date date")
    regions = spark.createDataFrame([(1, "Africa"), (2, "Africa"), (3, "Asia")], "region_id bigint, region_name string")
    report = B.region_report(B.BankTables(nodes, None), regions)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan
    ok, why = rows_equal(spark_rows(report), [(1, "Africa", 4, 2, 2, 3.0, 6.4, 9.1), (2, "Africa", 1, 1, 1, None, None, None)])
    assert ok, why


def _daily_steps(txns, rate, end):
    """Compound interest by month, one day at a time."""
    months = {}
    for customer in {c for c, *_ in txns}:
        own = [(d, a if kind == "deposit" else -a) for c, d, kind, a in txns if c == customer]
        day, balance = min(d for d, _ in own), 0.0
        while day <= end:
            balance += sum(a for d, a in own if d == day)
            interest = max(0.0, balance) * rate / 365
            balance += interest
            if day.year == end.year:
                months[day.month] = months.get(day.month, 0.0) + interest
            day += dt.timedelta(days=1)
    return months


def test_compound_interest_of_old_accounts(spark):
    d = dt.date
    txns = [(1, d(1900, 5, 1), "deposit", 3), (1, d(2020, 3, 31), "withdrawal", 900_000), (1, d(2020, 6, 1), "deposit", 2_000_000),
            (2, d(2020, 1, 1), "deposit", 100), (2, d(2020, 1, 31), "purchase", 250), (2, d(2020, 2, 29), "deposit", 500),
            (2, d(2021, 1, 5), "deposit", 9_999), (3, d(2020, 12, 31), "deposit", 70), (4, d(2022, 1, 1), "deposit", 1)]
    table = spark.createDataFrame(txns, "customer_id bigint, txn_date date, txn_type string, txn_amount bigint")
    found = {r.month.month: r.interest for r in B.daily_interest_compound(B.BankTables(None, table)).collect()}
    expected = _daily_steps(txns, 0.06, d(2020, 12, 31))
    assert sorted(found) == [1, 2, 3, 6, 12]
    assert all(found[m] == pytest.approx(expected[m], rel=1e-9) for m in found)


def test_approx_percentiles_within_rank_error(spark):
    t = B.BankTables.load(spark, data_dir("sf0.001"))
    days = {}
    for r in B.closed_stays(t).select("region_id", "days").collect():
        days.setdefault(r.region_id, []).append(r.days)
    for r in B.stay_percentiles_approx(t).collect():
        values = sorted(days[r.region_id])
        for p, v in zip((0.5, 0.8, 0.95), (r.median, r.p80, r.p95)):
            assert v in values
            # With ties a value covers a range of ranks; one of them must be close.
            low = sum(1 for x in values if x < v) / len(values)
            high = sum(1 for x in values if x <= v) / len(values)
            assert low - 0.01 <= p <= high + 0.01


def test_months_of_a_large_table_are_worked_out_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(B, "TASK_ROWS", 10, raising=False)
    days = [dt.date(2020, 1, 17), dt.date(2020, 1, 31), dt.date(2020, 4, 1), dt.date(2020, 5, 2)]
    t = B.BankTables(None, spark.createDataFrame([(c, day, "deposit", 30) for c in range(50) for day in days],
                                                 "customer_id long, txn_date date, txn_type string, txn_amount long"))
    grid = B.month_grid(t)
    assert grid.rdd.getNumPartitions() == 20
    assert {(r.month.month, r.closing_balance) for r in grid.collect()} == {(1, 60), (2, 60), (3, 60), (4, 90), (5, 120)}
    # February and March have no transactions; 30 days of 60 come before April, 30 of 90 before May
    found = {r.month.month: r.data_required for r in B.allocation_avg_30d(t).collect()}
    assert found == {1: 0, 4: pytest.approx(50 * 60), 5: pytest.approx(50 * 90)}
