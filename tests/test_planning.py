"""Offers, order audit, runners needed, node load and churn risk."""

import datetime as dt
import re
from collections import defaultdict

import numpy as np
import pytest
from compare import data_dir, duckdb_result, rows_equal, spark_rows

from bizlens.plans import allocation, churn_risk, delivery, dispatch, loyalty, node_load, offers, subscriptions

CASES = [
    (offers.diner_join_effect, offers.JOIN_EFFECT_SQL),
    (offers.diner_bought_together, offers.BOUGHT_TOGETHER_SQL),
    (offers.diner_customer_scores, offers.CUSTOMER_SCORES_SQL),
    (dispatch.pizza_order_audit, dispatch.ORDER_AUDIT_SQL),
    (dispatch.pizza_runners_needed, dispatch.RUNNERS_NEEDED_SQL),
    (node_load.bank_node_load, node_load.NODE_LOAD_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, folder, job, sql):
    tables = data_dir(folder)
    ok, why = rows_equal(spark_rows(job(spark, tables)), duckdb_result(sql, tables))
    assert ok, why


def diner(spark, sales, members=()):
    menu = spark.createDataFrame([(1, "ramen", 12), (2, "curry", None), (3, "sushi", 10)],
                                 "product_id long, product_name string, price int")
    return loyalty.DinerTables(
        spark.createDataFrame([(c, d and dt.date.fromisoformat(d), p) for c, d, p in sales],
                              "customer_id string, order_date date, product_id long"), menu,
        spark.createDataFrame([(c, dt.date.fromisoformat(d)) for c, d in members], "customer_id string, join_date date"))


def test_baskets_count_once_for_each_visit(spark):
    sales = [("A", "2021-01-01", 1), ("A", "2021-01-01", 2), ("A", "2021-01-01", 2), ("A", "2021-01-02", 2),
             ("A", "2021-01-02", 1), ("B", "2021-01-01", 3), ("B", "2021-01-01", 99), ("C", "2021-01-01", 99), ("C", None, 1)]
    (row,) = spark_rows(offers.bought_together(diner(spark, sales)))
    assert row == (1, 2, "ramen", "curry", 2, pytest.approx(2 / 3), pytest.approx(1.5))
    assert spark_rows(offers.bought_together(diner(spark, []))) == []


def test_join_effect_has_equal_days_on_both_sides(spark):
    # the table covers 60 days before A joins and 60 from then on, and 30 days before B joins
    sales = [("Z", "2021-01-01", 1), ("Z", "2021-04-30", 1),
             ("A", "2021-01-30", 1), ("A", "2021-01-31", 1), ("A", "2021-01-31", 99),   # 31 and 30 days before
             ("A", "2021-03-02", 3), ("A", "2021-03-02", 3), ("A", "2021-03-31", 2), ("A", "2021-04-01", 1)]
    t = diner(spark, sales, [("A", "2021-03-02"), ("B", "2021-01-31"), ("C", "2021-01-05")])
    assert sorted(spark_rows(offers.join_effect(t))) == [(30, 2, 0.5, 1.0, 6.0, 10.0), (60, 1, 2.0, 3.0, 24.0, 32.0)]
    assert spark_rows(offers.join_effect(diner(spark, []))) == []


def test_equal_customers_get_equal_scores(spark):
    sales = [(c, f"2021-01-0{day}", 1) for c, days in {"A": "1", "B": "1", "C": "12", "D": "123", "E": "1239"}.items() for day in days]
    found = {r.customer_id: r[1:] for r in offers.customer_scores(diner(spark, sales)).collect()}
    assert found["A"] == found["B"] == (dt.date(2021, 1, 1), 1, 12, 1, 1, 1)
    assert found["E"] == (dt.date(2021, 1, 9), 4, 48, 5, 5, 5)
    assert spark_rows(offers.customer_scores(diner(spark, []))) == []


def pizza_tables(spark, lines=(), deliveries=(), ratings=()):
    def at(text):
        return dt.datetime.fromisoformat(text)

    return delivery.PizzaTables(
        spark.createDataFrame([(o, c, p, None, None, at(when)) for o, c, p, when in lines],
                              "order_id long, customer_id long, pizza_id int, exclusions string, extras string, order_time timestamp_ntz"),
        spark.createDataFrame(list(deliveries), "order_id long, runner_id long, pickup_time string, distance string, "
                                                "duration string, cancellation string"),
        spark.createDataFrame(list(ratings), "order_id long, rating int"),
        spark.createDataFrame([(1, "Meatlovers", "1")], "pizza_id int, pizza_name string, toppings string"), None)


def test_runners_out_at_one_moment(spark):
    t = pizza_tables(spark, deliveries=[
        (1, 1, "2020-01-01 18:10:00", "5km", "30 mins", None), (2, 1, "2020-01-01 18:30:00", "5km", "30", "late"),
        (3, 2, "2020-01-01 18:40:00", "5km", "40", None), (4, 3, "2020-01-01 23:59:00", "1", "1.5", None),
        (5, 4, "2020-01-01 18:45:00", "1", "0", None), (6, 4, "null", "1", "9", None)])
    at = dt.datetime
    assert sorted(spark_rows(dispatch.runners_needed(t))) == [
        (at(2020, 1, 1, 18), 2, 3), (at(2020, 1, 1, 19), 1, 1), (at(2020, 1, 1, 23), 1, 1), (at(2020, 1, 2, 0), 1, 1)]


def test_every_problem_of_an_order_is_named_once(spark):
    noon, one = "2020-01-01 12:00:00", "2020-01-01 13:00:00"
    t = pizza_tables(
        spark,
        lines=[(1, 1, 1, noon), (2, 1, 1, noon), (3, 1, 9, noon), (3, 2, 9, one), (3, 2, 9, one), (5, 1, 1, noon)],
        deliveries=[(1, 1, one, "1", "9", None), (3, 1, "2020-01-01 11:59:59", "1", "0", None), (4, 1, one, "1", "9", ""),
                    (5, 1, "", "", "", "Customer Cancellation")],
        ratings=[(1, 5), (1, 5), (1, None), (5, 1), (5, 2), (6, None)])
    found = defaultdict(set)
    rows = spark_rows(dispatch.order_audit(t))
    for order, problem in rows:
        found[order].add(problem)
    assert found == {
        2: {"no delivery"}, 4: {"no lines"}, 5: {"rated undelivered", "several ratings"}, 6: {"no lines"},
        3: {"unknown pizza", "several customers", "several order times", "pickup before order", "incomplete delivery"}}
    assert len(rows) == sum(map(len, found.values()))


def test_load_moves_with_the_customer(spark):
    d = dt.date.fromisoformat
    nodes = [(1, 1, 1, "2019-12-01", "2020-01-10"), (1, 1, 1, "2020-01-05", "2020-01-10"), (1, 1, 2, "2020-01-11", "9999-12-31"),
             (2, 1, 1, "2020-01-10", "2020-01-09"), (2, 1, 2, "2020-01-01", "2020-01-12"), (3, 2, 7, "2020-01-01", "9999-12-31")]
    txns = [(1, "2019-12-31", 100), (1, "2020-01-20", -150), (2, "2020-01-12", 30), (2, "2020-03-01", 1)]
    t = allocation.BankTables(
        spark.createDataFrame([(c, r, n, d(a), d(b)) for c, r, n, a, b in nodes],
                              "customer_id long, region_id int, node_id int, start_date date, end_date date"),
        spark.createDataFrame([(c, d(a), "deposit" if x > 0 else "purchase", abs(x)) for c, a, x in txns],
                              "customer_id long, txn_date date, txn_type string, txn_amount long"))
    jan, mar = d("2020-01-01"), d("2020-03-01")
    assert sorted(spark_rows(node_load.node_load(t))) == [
        (1, 1, jan, 100, jan), (1, 1, mar, 0, mar), (1, 2, jan, 130, d("2020-01-12")), (1, 2, mar, 0, mar),
        (2, 7, jan, 0, jan), (2, 7, mar, 0, mar)]


def test_load_of_a_large_table_is_worked_out_in_many_tasks(spark, monkeypatch, capsys):
    monkeypatch.setattr(allocation, "TASK_ROWS", 10, raising=False)
    day = dt.date(2020, 1, 1)
    t = allocation.BankTables(
        spark.createDataFrame([(c, 1, c % 2, day, dt.date(9999, 12, 31)) for c in range(50)],
                              "customer_id long, region_id int, node_id int, start_date date, end_date date"),
        spark.createDataFrame([(c, day + dt.timedelta(k), "deposit", 1) for c in range(50) for k in range(4)],
                              "customer_id long, txn_date date, txn_type string, txn_amount long"))
    load = node_load.node_load(t)
    load.explain()
    plan = capsys.readouterr().out.partition("Subqueries")[0]
    # a month alone is no key to deal rows by: there are twelve at most
    assert not re.search(r"hashpartitioning\(month#\d+, \d+\)", plan)
    assert re.search(r"hashpartitioning\(customer_id#\d+L, month#\d+, 20\)", plan)
    assert re.search(r"hashpartitioning\(customer_id#\d+L, 20\)", plan)
    assert sorted(spark_rows(load)) == [(1, n, day, 100, dt.date(2020, 1, 4)) for n in (0, 1)]


def plain_churn_risk(rows, plans, as_of, horizon):
    """The same model from plain loops and full matrices."""
    histories = defaultdict(set)
    for customer, plan, day in rows:
        if plan in plans:
            histories[customer].add((day, plan))

    def state(events, day):
        past = sorted(e for e in events if e[0] <= day)
        if not past or past[-1][1] == 4:
            return None
        return [float(past[-1][1] == p) for p in plans if p != 4] + [(day - past[-1][0]).days / 365, len(past)]

    past, examples, labels = as_of - dt.timedelta(horizon), [], []
    for events in histories.values():
        if x := state(events, past):
            examples.append(x)
            labels.append(any(p == 4 and past < day <= as_of for day, p in events))
    x, y = np.array(examples).reshape(len(examples), len(plans) + 1), np.array(labels, float)
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + np.eye(len(w)), x.T @ (p - y) + w)
    now = {c: state(events, as_of) for c, events in histories.items()}
    return [(c, [p for p in plans if p != 4][s.index(1.0)], float(1 / (1 + np.exp(-np.dot(w, s))))) for c, s in now.items() if s]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_churn_risk_equals_a_plain_fit(spark, folder):
    t = subscriptions.SubsTables.load(spark, data_dir(folder))
    plans = sorted(r.plan_id for r in t.plans.collect())
    rows = [tuple(r) for r in t.subscriptions.select("customer_id", "plan_id", "start_date").collect()]
    for as_of in (dt.date(2020, 12, 31), dt.date(2020, 6, 30)):
        expected = plain_churn_risk(rows, plans, as_of, 30)
        assert expected
        ok, why = rows_equal(spark_rows(churn_risk.churn_risk(t, as_of)), expected, rel=1e-7)
        assert ok, why


def test_churn_risk_without_history_is_even(spark):
    t = subscriptions.SubsTables.load(spark, data_dir("odd"))
    new = t.subscriptions.limit(1).selectExpr("1L AS customer_id", "1 AS plan_id", "DATE'2020-12-30' AS start_date")
    assert spark_rows(churn_risk.churn_risk(subscriptions.SubsTables(new, t.plans))) == [(1, 1, 0.5)]
    assert spark_rows(churn_risk.churn_risk(subscriptions.SubsTables(new.where("false"), t.plans))) == []
