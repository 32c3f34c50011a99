"""The switches that answer a report's question where it differs from the default."""

import datetime as dt
from decimal import Decimal

from compare import data_dir, spark_rows
from test_loyalty import _golden as diner_golden
from test_subscriptions import _golden as subs_golden

from bizlens.plans import delivery as P
from bizlens.plans import loyalty as L
from bizlens.plans import subscriptions as S


def test_loyalty_options(spark):
    t = diner_golden(spark)
    first = dict((r.customer_id, r.menu_item) for r in L.first_item(t, on_first_day=True).collect())
    assert first == {"A": "ramen", "B": "sushi"}
    latest = spark_rows(L.item_before_join(t, latest_before=True))
    assert latest == [("A", dt.date(2021, 1, 9), dt.date(2021, 1, 10), "curry")]
    assert spark_rows(L.member_spend(t, before_join=True)) == [("A", 25)]


def test_delivery_options(spark, pizza):
    assert sorted(spark_rows(P.count_by_type(pizza, delivered_only=True))) == [
        ("Meatlovers", 3), ("Vegetarian", 1)]
    assert spark_rows(P.largest_order(pizza, delivered_only=True)) == [(3,)]
    weekdays = dict((r.weekday, r.num_pizzas) for r in P.by_week(pizza, True).collect())
    assert weekdays == {"SAT": 3, "SUN": 2}
    assert sorted(spark_rows(P.avg_pickup(pizza, per_order=True))) == [(1, 11), (2, None)]
    labels = [r.order_item for r in P.order_label(pizza, omit_empty=True).collect()]
    assert sorted(labels) == ["Meatlovers", "Meatlovers",
                              "Meatlovers - Exclude Beef - Extra Bacon, Cheese",
                              "Vegetarian", "Vegetarian - Exclude Cheese"]
    rows = sorted(spark_rows(P.ingredient_list(pizza, include_new_extras=True)))
    assert rows[2] == (3, 1, "Meatlovers:2xBacon,BBQ Sauce,Cheese")
    usage = dict(spark_rows(P.ingredient_usage(pizza, include_new_extras=True)))
    assert usage == {"Bacon": 4, "BBQ Sauce": 3, "Beef": 2, "Cheese": 1}
    runners = spark.createDataFrame([(1, dt.date(2021, 1, 1)), (2, dt.date(2021, 1, 8)),
                                     (3, dt.date(2021, 1, 14))],
                                    "runner_id int, registration_date date")
    assert sorted(spark_rows(P.runner_signups(runners, week_origin=dt.date(2021, 1, 1)))) == [
        (1, 1), (2, 2)]


def test_subscription_options(spark):
    t = subs_golden(spark)
    assert spark_rows(S.churn_rate(t, as_percent=True, with_count=True)) == [
        (2, Decimal("33.3"))]
    assert spark_rows(S.churn_rate(t, distinct_customers=True)) == [(Decimal("0.7"),)]
    assert spark_rows(S.customer_total(t, distinct_customers=True)) == [(3,)]
    assert spark_rows(S.trial_churn(t, rounded=True)) == [(17,)]
    assert spark_rows(S.days_to_annual_buckets(t, upper_inclusive=True)) == [("0-30 days", 1)]
    assert spark_rows(S.downgrades(t, year=2020)) == []
    months = spark_rows(S.trials_by_month(t, by_month_start=True))
    assert sorted(months) == [(dt.date(2020, 1, 1), 1), (dt.date(2020, 3, 1), 1),
                              (dt.date(2020, 11, 1), 1)]


def test_year_bound_never_adds_moves(spark):
    t = S.SubsTables.load(spark, data_dir("odd"))
    all_moves = spark_rows(S.annual_upgrades(t))
    in_year = spark_rows(S.annual_upgrades(t, year=2020))
    assert (in_year[0][0] if in_year else 0) <= (all_moves[0][0] if all_moves else 0)


def test_annual_after_premium_starts_at_period_end(spark):
    plans = subs_golden(spark).plans
    events = spark.createDataFrame(
        [(7, 0, dt.date(2020, 1, 1)), (7, 2, dt.date(2020, 1, 8)), (7, 3, dt.date(2020, 3, 20))],
        "customer_id bigint, plan_id int, start_date date")
    t = S.SubsTables(events, plans)
    default = [(r.plan_id, r.payment_date) for r in S.payments(t).orderBy("payment_order").collect()]
    assert default[-1] == (3, dt.date(2020, 3, 20))
    aware = [(r.plan_id, r.payment_date, r.amount)
             for r in S.payments(t, period_aware=True).orderBy("payment_order").collect()]
    assert aware == [(2, dt.date(2020, 1, 8), Decimal("21.50")),
                     (2, dt.date(2020, 2, 8), Decimal("21.50")),
                     (2, dt.date(2020, 3, 8), Decimal("21.50")),
                     (3, dt.date(2020, 4, 8), Decimal("210.00"))]
