import datetime as dt
from decimal import Decimal

import pytest
from compare import data_dir, duckdb_result, rows_equal, spark_rows

from bizlens.plans import subscriptions as S

CASES = [
    (S.subs_journey, S.JOURNEY_SQL),
    (S.subs_journey_sample, S.JOURNEY_SAMPLE_SQL),
    (S.subs_customer_total, S.CUSTOMER_TOTAL_SQL),
    (S.subs_trials_by_month, S.TRIALS_BY_MONTH_SQL),
    (S.subs_plan_events, S.PLAN_EVENTS_SQL),
    (S.subs_plan_events_after_year, S.PLAN_EVENTS_AFTER_YEAR_SQL),
    (S.subs_churn_rate, S.CHURN_RATE_SQL),
    (S.subs_churn_count_pct, S.CHURN_COUNT_PCT_SQL),
    (S.subs_trial_churn, S.TRIAL_CHURN_SQL),
    (S.subs_post_trial_mix, S.POST_TRIAL_MIX_SQL),
    (S.subs_snapshot, S.SNAPSHOT_SQL),
    (S.subs_annual_upgrades, S.ANNUAL_UPGRADES_SQL),
    (S.subs_downgrades, S.DOWNGRADES_SQL),
    (S.subs_days_to_annual, S.DAYS_TO_ANNUAL_SQL),
    (S.subs_days_to_annual_buckets, S.DAYS_TO_ANNUAL_BUCKETS_SQL),
    (S.subs_payments, S.PAYMENTS_SQL),
    (S.subs_payments_anchored, S.PAYMENTS_ANCHORED_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, folder, job, sql):
    tables = data_dir(folder)
    ok, why = rows_equal(spark_rows(job(spark, tables)), duckdb_result(sql, tables))
    assert ok, why


def _golden(spark):
    plans = spark.createDataFrame(
        [(0, "trial", Decimal("0.00")), (1, "starter monthly", Decimal("9.50")),
         (2, "premium monthly", Decimal("21.50")), (3, "premium annual", Decimal("210.00")),
         (4, "churn", None)],
        "plan_id int, plan_name string, price decimal(18,2)")

    def d(m, day):
        return dt.date(2020, m, day)

    events = spark.createDataFrame(
        [(1, 0, d(1, 24)), (1, 1, d(1, 31)), (1, 2, d(4, 10)), (1, 4, d(6, 10)),
         (2, 0, d(3, 1)), (2, 4, d(3, 8)),
         (6, 0, d(11, 1)), (6, 1, d(11, 8)), (6, 3, d(12, 1))],
        "customer_id bigint, plan_id int, start_date date")
    return S.SubsTables(events, plans)


def test_small_golden_cases(spark):
    t = _golden(spark)
    assert spark_rows(S.customer_total(t)) == [(6,)]
    assert spark_rows(S.churn_rate(t)) == [(Decimal("0.3"),)]
    assert spark_rows(S.trial_churn(t)) == [(16,)]
    snap = {r.plan_name: (r.customer_count, r.pct) for r in S.snapshot(t).collect()}
    assert snap == {"premium annual": (1, Decimal("33.33")), "churn": (2, Decimal("66.67"))}
    assert spark_rows(S.days_to_annual_buckets(t)) == [("31-60 days", 1)]
    assert spark_rows(S.downgrades(t)) == []
    pays = sorted((r.customer_id, r.payment_date, r.amount) for r in S.payments(t).collect())
    assert pays == [
        (1, d, Decimal(a)) for d, a in [(dt.date(2020, 1, 31), "9.50"),
                                        (dt.date(2020, 2, 29), "9.50"),
                                        (dt.date(2020, 3, 29), "9.50"),
                                        (dt.date(2020, 4, 10), "12.00"),
                                        (dt.date(2020, 5, 10), "21.50")]
    ] + [(6, dt.date(2020, 11, 8), Decimal("9.50")), (6, dt.date(2020, 12, 1), Decimal("200.50"))]


def test_payment_order_is_gapless(spark):
    t = S.SubsTables.load(spark, data_dir("odd"))
    rows = S.payments(t).groupBy("customer_id").agg(
        {"payment_order": "max", "*": "count"}).collect()
    assert all(r["max(payment_order)"] == r["count(1)"] for r in rows)
