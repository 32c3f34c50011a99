"""Lookups of the ids in packed lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.functions import parse_id_list


def with_list_names(df: DataFrame, list_col: str, lookup: DataFrame, key: str,
                    value: str, out: str) -> DataFrame:
    """Add ``out``: the ``value`` of every id in the packed list ``list_col`` that is in
    ``lookup``, in list order with repeats; ids missing from the lookup are skipped. An id
    that is in the lookup twice gives both values.

    Distinct list texts are exploded, joined to the lookup and folded back into arrays,
    then joined to ``df`` by the list text. NULL lists, often the most common, are spread
    over the join's partitions by a key that no list has.
    """
    lists = df.where(F.col(list_col).isNotNull()).select(F.col(list_col).alias("_list")).distinct()
    tokens = lists.select("_list", F.posexplode(parse_id_list(F.col("_list")))
                          .alias("_pos", "_id"))
    folded = (tokens.join(lookup.select(F.col(key).alias("_id"), F.col(value).alias("_v")),
                          "_id", "inner")
              .groupBy("_list")
              .agg(F.sort_array(F.collect_list(F.struct("_pos", "_v"))).alias("_s"))
              .select("_list", F.col("_s._v").alias(out)))
    no_list = F.concat(F.lit("\0"), F.spark_partition_id().cast("string"))
    joined = (df.withColumn("_key", F.coalesce(F.col(list_col), no_list))
              .join(folded, F.col("_key") == F.col("_list"), "left"))
    return (joined.withColumn(out, F.coalesce(F.col(out), F.array().cast("array<string>")))
            .drop("_list", "_key"))
