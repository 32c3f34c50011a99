"""Raw input tables: declared schemas and readers.

Tables are read with a declared schema, never inferred, so a drifting file fails at the
scan instead of silently changing a query's types. Each table lives at
``<tables_dir>/<name>.parquet`` (a single file or a folder of part files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    # Restaurant loyalty
    "diner_menu": _schema(("product_id", _L), ("product_name", _S), ("price", _I)),
    "diner_sales": _schema(("customer_id", _S), ("order_date", _D), ("product_id", _L)),
    "diner_members": _schema(("customer_id", _S), ("join_date", _D)),
    # Pizza delivery
    "pizza_orders": _schema(
        ("order_id", _L), ("customer_id", _L), ("pizza_id", _I), ("exclusions", _S),
        ("extras", _S), ("order_time", T.TimestampNTZType())),
    "runner_orders": _schema(
        ("order_id", _L), ("runner_id", _L), ("pickup_time", _S), ("distance", _S),
        ("duration", _S), ("cancellation", _S)),
    "pizza_ratings": _schema(("order_id", _L), ("rating", _I)),
    "pizza_recipes": _schema(("pizza_id", _I), ("pizza_name", _S), ("toppings", _S)),
    "pizza_toppings": _schema(("topping_id", _I), ("topping_name", _S)),
    "runners": _schema(("runner_id", _L), ("registration_date", _D)),
    # Subscriptions
    "subscription_plans": _schema(
        ("plan_id", _I), ("plan_name", _S), ("price", T.DecimalType(18, 2))),
    "subscriptions": _schema(("customer_id", _L), ("plan_id", _I), ("start_date", _D)),
    # Bank
    "customer_nodes": _schema(
        ("customer_id", _L), ("region_id", _I), ("node_id", _I), ("start_date", _D),
        ("end_date", _D)),
    "regions": _schema(("region_id", _L), ("region_name", _S)),
    "customer_transactions": _schema(
        ("customer_id", _L), ("txn_date", _D), ("txn_type", _S), ("txn_amount", _L)),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one raw table with its declared schema (column pruning and filter pushdown
    reach the Parquet reader because this is a plain scan)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
