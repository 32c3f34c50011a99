import datetime as dt

import pytest
from compare import data_dir, duckdb_result, rows_equal, spark_rows

from bizlens.plans import loyalty as L

CASES = [
    (L.diner_total_spend, L.TOTAL_SPEND_SQL),
    (L.diner_visit_days, L.VISIT_DAYS_SQL),
    (L.diner_first_item, L.FIRST_ITEM_SQL),
    (L.diner_top_item, L.TOP_ITEM_SQL),
    (L.diner_favourite_item, L.FAVOURITE_ITEM_SQL),
    (L.diner_first_after_join, L.FIRST_AFTER_JOIN_SQL),
    (L.diner_item_before_join, L.ITEM_BEFORE_JOIN_SQL),
    (L.diner_item_just_before_join, L.ITEM_JUST_BEFORE_JOIN_SQL),
    (L.diner_member_spend, L.MEMBER_SPEND_SQL),
    (L.diner_spend_before_join, L.SPEND_BEFORE_JOIN_SQL),
    (L.diner_points, L.POINTS_SQL),
    (L.diner_promo_points, L.PROMO_POINTS_SQL),
    (L.diner_promo_points_until, L.PROMO_POINTS_UNTIL_SQL),
    (L.diner_member_flag, L.MEMBER_FLAG_SQL),
    (L.diner_member_ranking, L.MEMBER_RANKING_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, folder, job, sql):
    tables = data_dir(folder)
    ok, why = rows_equal(spark_rows(job(spark, tables)), duckdb_result(sql, tables))
    assert ok, why


def _golden(spark):
    menu = spark.createDataFrame(
        [(1, "sushi", 8), (2, "curry", 14), (3, "ramen", 11)],
        "product_id bigint, product_name string, price int")
    members = spark.createDataFrame([("A", dt.date(2021, 1, 10))],
                                    "customer_id string, join_date date")

    def d(m, day):
        return dt.date(2021, m, day)

    sales = spark.createDataFrame(
        [("A", d(1, 2), 3), ("A", d(1, 9), 2), ("A", d(1, 10), 1), ("A", d(1, 17), 2),
         ("A", d(1, 17), 3), ("A", d(1, 18), 3), ("B", d(1, 5), 1), ("B", d(1, 5), 99)],
        "customer_id string, order_date date, product_id bigint")
    return L.DinerTables(sales, menu, members)


def test_small_golden_cases(spark):
    t = _golden(spark)
    assert dict(spark_rows(L.total_spend(t))) == {"A": 69, "B": 8}
    assert dict(spark_rows(L.visit_days(t))) == {"A": 5, "B": 1}
    assert sorted(spark_rows(L.first_item(t))) == [("A", dt.date(2021, 1, 2), "curry"),
                                                  ("B", dt.date(2021, 1, 5), "sushi")]
    assert spark_rows(L.first_after_join(t)) == [
        ("A", dt.date(2021, 1, 17), dt.date(2021, 1, 10), "curry")]
    assert spark_rows(L.item_before_join(t)) == [
        ("A", dt.date(2021, 1, 2), dt.date(2021, 1, 10), "ramen")]
    assert spark_rows(L.member_spend(t)) == [("A", 44)]
    assert dict(spark_rows(L.points(t))) == {"A": 770, "B": 160}
    assert dict(spark_rows(L.promo_points(t))) == {"A": 1020, "B": 160}
    ranks = sorted((r.order_date, r.ranking) for r in L.member_ranking(t).collect()
                   if r.customer_id == "A")
    assert [r for _, r in ranks] == [None, None, 1, 2, 2, 4]


def test_promo_points_never_below_points(spark):
    t = L.DinerTables.load(spark, data_dir("odd"))
    base = dict(spark_rows(L.points(t)))
    promo = dict(spark_rows(L.promo_points(t)))
    assert base.keys() == promo.keys()
    assert all((promo[k] or 0) >= (base[k] or 0) for k in base)
