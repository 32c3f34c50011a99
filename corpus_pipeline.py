"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept and calls one operator of ``bizlens.llm``. Its
result is written as Parquet and read again, so a stage that fails can be repeated alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm import decontamination, exact_dedup, near_dedup, packing, quality
from bizlens.sources.store import new_version_name, shared_dir


def _row() -> Column:
    """What stages know a row by: its id and text together, so that rows which share an id, or
    have none, are told apart. Rows that repeat both share their fate."""
    return F.xxhash64("doc_id", "text")


def _rows(docs: DataFrame) -> DataFrame:
    return docs.select(_row().alias("doc_id"), "text")


def _among(docs: DataFrame, found: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of ``docs`` that an operator returned for ``_rows(docs)`` (or did not: left_anti)."""
    found = found.select(F.col("doc_id").alias("found_row"))
    return docs.join(found, _row() == found["found_row"], how)


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.fit(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return _among(docs, quality.score(_rows(docs), model).where("score >= 0.5"))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts, and one row of those that repeat its id and text."""
    kept = _among(docs, exact_dedup.duplicates(_rows(docs)).where("kept"))
    name = max(docs.columns, key=len) + "_row"  # no column has it
    return kept.withColumn(name, _row()).dropDuplicates([name]).drop(name)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates. Texts without words have no duplicates."""
    return _among(docs, near_dedup.near_duplicates(_rows(docs)).where("kept"))


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    found = decontamination.contaminated(_rows(docs), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return _among(docs, found, "left_anti")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The remaining documents as pieces of training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    folder = f"{shared_dir(spark)}/corpus/{new_version_name()}"
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, start=1):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
