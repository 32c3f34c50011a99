import pytest
from compare import data_dir, duckdb_result, rows_equal, spark_rows

from bizlens.plans import delivery as P

CASES = [
    (P.pizza_count, P.PIZZA_COUNT_SQL),
    (P.pizza_unique_orders, P.UNIQUE_ORDERS_SQL),
    (P.pizza_successful_orders, P.SUCCESSFUL_ORDERS_SQL),
    (P.pizza_successful_orders_by_runner, P.SUCCESSFUL_ORDERS_BY_RUNNER_SQL),
    (P.pizza_count_by_type, P.COUNT_BY_TYPE_SQL),
    (P.pizza_delivered_count_by_type, P.DELIVERED_COUNT_BY_TYPE_SQL),
    (P.pizza_count_by_customer, P.COUNT_BY_CUSTOMER_SQL),
    (P.pizza_largest_order, P.LARGEST_ORDER_SQL),
    (P.pizza_changes, P.CHANGES_SQL),
    (P.pizza_both_changes, P.BOTH_CHANGES_SQL),
    (P.pizza_by_hour, P.BY_HOUR_SQL),
    (P.pizza_by_week, P.BY_WEEK_SQL),
    (P.pizza_avg_pickup, P.AVG_PICKUP_SQL),
    (P.pizza_prep_time, P.PREP_TIME_SQL),
    (P.pizza_runner_scorecard, P.RUNNER_SCORECARD_SQL),
    (P.pizza_order_mart, P.ORDER_MART_SQL),
    (P.pizza_prep_relation, P.PREP_RELATION_SQL),
    (P.pizza_avg_distance, P.AVG_DISTANCE_SQL),
    (P.pizza_duration_range, P.DURATION_RANGE_SQL),
    (P.pizza_delivery_speed, P.DELIVERY_SPEED_SQL),
    (P.pizza_runner_success, P.RUNNER_SUCCESS_SQL),
    (P.pizza_standard_recipe, P.STANDARD_RECIPE_SQL),
    (P.pizza_extras_ranking, P.EXTRAS_RANKING_SQL),
    (P.pizza_exclusions_ranking, P.EXCLUSIONS_RANKING_SQL),
    (P.pizza_order_label, P.ORDER_LABEL_SQL),
    (P.pizza_ingredient_list, P.INGREDIENT_LIST_SQL),
    (P.pizza_ingredient_usage, P.INGREDIENT_USAGE_SQL),
    (P.pizza_revenue, P.REVENUE_SQL),
    (P.pizza_revenue_with_extras, P.REVENUE_WITH_EXTRAS_SQL),
    (P.pizza_net_revenue, P.NET_REVENUE_SQL),
    (P.pizza_delivery_report, P.DELIVERY_REPORT_SQL),
    (P.pizza_clean_orders, P.CLEAN_ORDERS_SQL),
    (P.pizza_clean_deliveries, P.CLEAN_DELIVERIES_SQL),
    (P.pizza_recipe_bridge, P.RECIPE_BRIDGE_SQL),
    (P.pizza_parse_changes, P.PARSE_CHANGES_SQL),
    (P.pizza_ratings_replace, P.RATINGS_REPLACE_SQL),
    (P.pizza_add_menu_item, P.ADD_MENU_ITEM_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, folder, job, sql):
    tables = data_dir(folder)
    ok, why = rows_equal(spark_rows(job(spark, tables)), duckdb_result(sql, tables))
    assert ok, why


def test_mart_and_scorecard_agree_with_the_totals(spark):
    t = P.PizzaTables.load(spark, data_dir("odd"))
    mart = P.order_mart(t).agg({"num_pizzas": "sum", "revenue": "sum"}).first()
    assert mart["sum(num_pizzas)"] == P.count_pizzas(t).first()[0]
    assert mart["sum(revenue)"] == P.revenue_with_extras(t).first()[0]
    cards = P.runner_scorecard(t, spark.read.parquet(data_dir("odd") + "/runners.parquet")).agg(
        {"pay": "sum", "total_orders": "sum"}).first()
    assert cards["sum(total_orders)"] == t.deliveries.count()
    assert cards["sum(pay)"] == pytest.approx(P.revenue(t).first()[0] - P.net_revenue(t).first()[0])
