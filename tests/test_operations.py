import pytest
from compare import data_dir, duckdb_result, rows_equal, spark_rows

from bizlens.plans import operations as O

NAMES = [
    "table_scan", "table_update_where", "table_retype", "table_null_sentinels",
    "table_strip_units", "project_columns", "filter_compare", "filter_null", "filter_in_list",
    "filter_between", "filter_like", "project_case", "distinct_rows", "join_inner",
    "join_left", "join_date_bounded", "join_lateral_split", "join_exists_flag", "join_anti",
    "join_scalar_subquery", "join_list_lookup", "agg_count", "agg_min_max", "agg_avg",
    "window_row_number", "window_global_index", "window_lead", "window_lag",
    "window_percentile", "window_partition_count", "sort_rows", "top_k", "union_all",
    "expand_date_series", "string_trim_replace", "string_concat", "string_format_number",
    "date_add_units", "date_diff_days", "date_diff_minutes", "date_parts", "math_arithmetic",
    "math_round_floor", "cast_columns",
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb(spark, folder, name):
    tables = data_dir(folder)
    job = getattr(O, name)
    sql = getattr(O, name.upper() + "_SQL")
    ok, why = rows_equal(spark_rows(job(spark, tables)), duckdb_result(sql, tables))
    assert ok, why


def test_materialize_refuses_an_existing_name(spark):
    from bizlens.sources import TableStore

    store = TableStore(spark)
    table = O.table_materialize(spark, data_dir("odd"))
    ok, why = rows_equal(spark_rows(table), duckdb_result(O.TABLE_MATERIALIZE_SQL,
                                                          data_dir("odd")))
    assert ok, why
    store.create(table.limit(1), "bizlens_materialize_probe")
    with pytest.raises(ValueError):
        store.create(table.limit(1), "bizlens_materialize_probe")


def test_update_where_leaves_other_rows(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "k int, v string")
    out = O.update_where(df, "v", F.lit("z"), F.col("k") == 2)
    assert sorted(spark_rows(out), key=lambda r: r[0]) == [(1, "a"), (2, "z"), (3, None)]
