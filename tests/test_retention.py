import datetime as dt
from decimal import Decimal

import pytest
from compare import data_dir, duckdb_result, rows_equal, spark_rows

from bizlens.plans import retention as R
from bizlens.plans.subscriptions import SubsTables, payments

CASES = [
    (R.subs_monthly_metrics, R.MONTHLY_METRICS_SQL),
    (R.subs_retention_cohorts, R.RETENTION_COHORTS_SQL),
    (R.subs_journey_paths, R.JOURNEY_PATHS_SQL),
    (R.subs_cohort_revenue, R.COHORT_REVENUE_SQL),
    (R.subs_revenue_bridge, R.REVENUE_BRIDGE_SQL),
    (R.subs_plan_survival, R.PLAN_SURVIVAL_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, folder, job, sql):
    tables = data_dir(folder)
    ok, why = rows_equal(spark_rows(job(spark, tables)), duckdb_result(sql, tables))
    assert ok, why


@pytest.fixture(scope="module")
def small(spark):
    """Customer 1 leaves and returns on the annual plan; 2 starts with two events on one day;
    3 leaves on the day they start; 9 has only an unknown plan."""
    def d(month, day):
        return dt.date(2020, month, day)

    plans = spark.createDataFrame(
        [(0, "trial", Decimal("0.00")), (1, "starter", Decimal("9.50")), (2, "premium", Decimal("21.50")),
         (3, "annual", Decimal("210.02")), (4, "churn", None)], "plan_id int, plan_name string, price decimal(18,2)")
    events = [(1, 0, d(1, 5)), (1, 1, d(1, 12)), (1, 1, d(1, 12)), (1, 4, d(2, 3)), (1, 3, d(5, 1)),
              (2, 0, d(2, 20)), (2, 2, d(2, 20)), (3, 4, d(5, 9)), (9, 7, d(3, 1))]
    return SubsTables(spark.createDataFrame(events, "customer_id bigint, plan_id int, start_date date"), plans)


def test_a_customer_who_returns_counts_again(small):
    jan, feb, may = (dt.date(2020, m, 1) for m in (1, 2, 5))
    assert sorted(spark_rows(R.monthly_metrics(small))) == [
        (jan, 1, 0, 1, Decimal("9.50"), None), (feb, 1, 1, 1, Decimal("21.50"), 0.0),
        (may, 1, 1, 2, Decimal("39.00"), 100.0)]  # 21.50 and a twelfth of 210.02
    assert sorted(spark_rows(R.retention_cohorts(small))) == [
        (jan, jan, 1, 1, 100.0), (jan, feb, 1, 0, 0.0), (jan, may, 1, 1, 100.0),
        (feb, feb, 1, 1, 100.0), (feb, may, 1, 1, 100.0), (may, may, 1, 0, 0.0)]


def test_revenue_moves_from_opening_to_closing(small):
    def row(month, *amounts):
        return (dt.date(2020, month, 1), *(Decimal(a) for a in amounts))

    # opening, new, returned, expansion, contraction, lost, closing
    assert sorted(spark_rows(R.revenue_bridge(small))) == [
        row(1, "0", "9.50", "0", "0", "0", "0", "9.50"), row(2, "9.50", "21.50", "0", "0", "0", "-9.50", "21.50"),
        row(5, "21.50", "0", "17.50", "0", "0", "0", "39.00")]


def test_customers_still_on_a_plan_count_while_watched(spark, small):
    def d(day):
        return dt.date(2020, 1, day)

    # on plan 1: left after 2 and 4 days, watched for 3 days and for 9 (taken twice)
    events = [(1, 1, d(1)), (1, 4, d(3)), (2, 1, d(1)), (2, 2, d(5)), (3, 1, d(7)), (4, 1, d(1)), (4, 1, d(4)), (5, 1, d(20))]
    t = SubsTables(spark.createDataFrame(events, "customer_id bigint, plan_id int, start_date date"), small.plans)
    assert sorted(spark_rows(R.plan_survival(t, as_of=d(10)))) == [(1, 2, 4, 1, 0.75), (1, 4, 2, 1, 0.375)]


def test_routes_keep_order_and_drop_repeats(small):
    assert sorted(spark_rows(R.journey_paths(small))) == [
        ("churn", 1), ("trial > premium", 1), ("trial > starter > churn > annual", 1)]


def test_no_events_give_no_rows(small):
    none = SubsTables(small.subscriptions.where("false"), small.plans)
    for report in (R.monthly_metrics, R.retention_cohorts, R.journey_paths, R.cohort_revenue, R.revenue_bridge, R.plan_survival):
        assert spark_rows(report(none)) == []


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_reports_agree_with_each_other(spark, folder):
    t = SubsTables.load(spark, data_dir(folder))
    metrics = {r.month: r for r in R.monthly_metrics(t).collect()}
    retained = R.retention_cohorts(t).groupBy("month").sum("retained_customers").collect()
    assert {m: r.active_customers for m, r in metrics.items()} == dict(map(tuple, retained))
    bridge = {r.month: r.closing_revenue for r in R.revenue_bridge(t).collect()}
    assert bridge == {m: r.recurring_revenue for m, r in metrics.items()}
    customers = t.subscriptions.join(t.plans, "plan_id").select("customer_id").distinct().count()
    assert sum(r.new_customers for r in metrics.values()) == customers
    assert R.journey_paths(t).agg({"customers": "sum"}).first()[0] == customers
    assert R.cohort_revenue(t).agg({"revenue": "sum"}).first()[0] == payments(t).agg({"amount": "sum"}).first()[0]
