import os

import pytest
from compare import data_dir, rows_equal, spark_rows

from bizlens.plans import delivery
from bizlens.sources import TableStore


def test_replace_twice_equals_once_and_keeps_old_versions(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    once = spark_rows(delivery.pizza_ratings_replace(spark, data_dir("odd"), scratch_dir))
    twice = spark_rows(delivery.pizza_ratings_replace(spark, data_dir("odd"), scratch_dir))
    ok, why = rows_equal(once, twice)
    assert ok, why
    versions = os.listdir(os.path.join(scratch_dir, "pizza_ratings"))
    assert len(versions) == 2
    assert store.exists("pizza_ratings")


def test_create_refuses_and_append_adds(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    rows = spark.createDataFrame([(1, "a")], "k int, v string")
    store.replace(rows, "bizlens_store_probe")
    with pytest.raises(ValueError):
        store.create(rows, "bizlens_store_probe")
    store.append(spark.createDataFrame([(2, "b")], "k int, v string"), "bizlens_store_probe")
    assert sorted(spark_rows(store.read("bizlens_store_probe"))) == [(1, "a"), (2, "b")]


def test_adding_an_existing_pizza_changes_nothing(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    delivery.pizza_add_menu_item(spark, data_dir("odd"), scratch_dir)
    before = spark_rows(store.read(delivery.BRIDGE_TABLE))
    t = delivery.PizzaTables.load(spark, data_dir("odd"))
    with pytest.raises(ValueError):
        delivery.add_menu_item(store, 5, "Supreme again", t.toppings)
    ok, why = rows_equal(before, spark_rows(store.read(delivery.BRIDGE_TABLE)))
    assert ok, why
