"""Small delivery cases whose answers follow from the report rules by hand."""

import pytest
from compare import spark_rows

from bizlens.plans import delivery as P


def test_week_labels(pizza):
    assert sorted(spark_rows(P.by_week(pizza))) == [(1, 3, "MON"), (2, 1, "TUE"), (10, 1, None)]


def test_pickup_mean_weights_lines_and_truncates(pizza):
    assert sorted(spark_rows(P.avg_pickup(pizza))) == [(1, 10), (2, None)]


def test_speed_in_metres_per_second(pizza):
    speeds = dict((r.order_id, r.avg_speed) for r in P.delivery_speed(pizza).collect())
    assert speeds[1] == "6.67" and speeds[3] is None


def test_order_label_keeps_list_order(pizza):
    labels = [r.order_item for r in P.order_label(pizza).collect() if r.order_id == 1]
    assert "Meatlovers - Exclude Beef - Extra Bacon, Cheese" in labels
    assert labels.count("Meatlovers - Exclude  - Extra ") == 2


def test_ingredient_list(pizza):
    rows = sorted(spark_rows(P.ingredient_list(pizza)))
    assert rows == [(1, 1, "Meatlovers:Bacon,BBQ Sauce,Beef"),
                    (2, 1, "Meatlovers:Bacon,BBQ Sauce,Beef"),
                    (3, 1, "Meatlovers:2xBacon,BBQ Sauce"),
                    (5, 3, "Vegetarian:Cheese")]


def test_ingredient_usage_drops_cancelled(pizza):
    assert dict(spark_rows(P.ingredient_usage(pizza))) == {"Bacon": 4, "BBQ Sauce": 3, "Beef": 2}


def test_revenue(pizza):
    assert spark_rows(P.revenue(pizza)) == [(46,)]
    assert spark_rows(P.revenue_with_extras(pizza)) == [(48,)]
    (money,), = spark_rows(P.net_revenue(pizza))
    assert round(money, 6) == 41.35


def test_changes_add_up_to_all_lines(pizza):
    total = sum(r.changed + r.unchanged for r in P.changes(pizza).collect())
    assert total == spark_rows(P.count_pizzas(pizza))[0][0]


def test_cleaning_twice_changes_nothing(pizza, spark):
    once = P.clean_deliveries(pizza.deliveries)
    measures = ["pickup_time", "distance", "duration", "cancellation"]
    as_text = once.select(*[once[c].cast("string").alias(c) if c in measures else once[c]
                            for c in once.columns])
    twice = P.clean_deliveries(as_text)
    assert sorted(spark_rows(once), key=str) == sorted(spark_rows(twice), key=str)


def test_unreadable_measure_fails_the_job(spark, pizza):
    bad = spark.createDataFrame([(9, 1, "", "ten km", "5", "")],
                                pizza.deliveries.schema)
    with pytest.raises(Exception, match="unreadable distance"):
        P.clean_deliveries(bad).collect()
