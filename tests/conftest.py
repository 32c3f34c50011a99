import datetime as dt
import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from bizlens.session import local_session

    scratch = tempfile.mkdtemp(prefix="bizlens-tests-", dir="/tmp")
    session = local_session(cores=8, shuffle_partitions=8, app_name="bizlens-tests",
                            checkpoint_dir=scratch)
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="bizlens-case-", dir="/tmp")


@pytest.fixture(scope="session")
def pizza(spark):
    """Small delivery tables with answers worked out by hand (made up for the tests)."""
    ts = dt.datetime
    recipes = spark.createDataFrame(
        [(1, "Meatlovers", "1, 2, 3"), (2, "Vegetarian", "4")],
        "pizza_id int, pizza_name string, toppings string")
    toppings = spark.createDataFrame(
        [(1, "Bacon"), (2, "BBQ Sauce"), (3, "Beef"), (4, "Cheese")],
        "topping_id int, topping_name string")
    lines = spark.createDataFrame(
        [(1, 101, 1, "3", "1, 4", ts(2020, 1, 4, 10, 0, 59)),
         (1, 101, 1, "", "null", ts(2020, 1, 4, 10, 0, 59)),
         (1, 101, 1, "", "null", ts(2020, 1, 4, 10, 0, 59)),
         (2, 102, 2, "4", None, ts(2020, 1, 5, 11, 0, 0)),
         (3, 102, 2, None, None, ts(2020, 3, 1, 12, 0, 0))],
        "order_id bigint, customer_id bigint, pizza_id int, exclusions string, "
        "extras string, order_time timestamp_ntz")
    deliveries = spark.createDataFrame(
        [(1, 1, "2020-01-04 10:10:00", "10km", "25 minutes", ""),
         (2, 1, "2020-01-05 11:12:30", "5.5 km", "15mins", None),
         (3, 2, "null", "null", "null", "Customer Cancellation")],
        "order_id bigint, runner_id bigint, pickup_time string, distance string, "
        "duration string, cancellation string")
    ratings = spark.createDataFrame([(1, 5), (2, 4)], "order_id bigint, rating int")
    from bizlens.plans import delivery as P

    return P.PizzaTables(lines, deliveries, ratings, recipes, toppings)
