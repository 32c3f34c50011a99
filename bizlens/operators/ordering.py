"""Ordering operators that stay safe when one key holds a large share of the rows.

Per-key windows put every row of a key into one task. The operators here first collapse
rows to distinct (key, order value) pairs with a count (a map-side combined aggregation),
so that a window only ever sees one row per distinct value: for dates that is bounded by
the calendar, not by the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def best_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   carry: Sequence[str] = (), largest: bool = False,
                   name: str = "_best") -> DataFrame:
    """One row per ``keys``: the row with the smallest (or largest) ``order`` tuple,
    with ``carry`` columns taken from that same row.

    Written as a ``min``/``max`` of a struct, which is a partial aggregation: a hot key
    is reduced on the map side before the shuffle, unlike a row_number window. Rows
    whose first order column is NULL should be filtered out by the caller.
    """
    packed = F.struct(*[F.col(c) for c in [*order, *carry]])
    agg = F.max(packed) if largest else F.min(packed)
    return (df.groupBy(*keys).agg(agg.alias(name))
            .select(*keys, *[F.col(f"{name}.{c}").alias(c) for c in [*order, *carry]]))


def latest_by_date(df: DataFrame, keys: Sequence[str], date_col: str,
                   tie_col: str) -> DataFrame:
    """One row per ``keys``: the latest ``date_col`` and, among rows on that date, the
    largest integer ``tie_col``.

    Both are packed into one bigint (days since 1970 in the high 32 bits, the offset
    tie value in the low 32), so the maximum is a hash aggregate with map-side
    combining instead of a sort-based struct aggregate."""
    days = F.datediff(F.col(date_col), F.lit("1970-01-01").cast("date")).cast("bigint")
    packed = days * F.lit(1 << 32) + (F.col(tie_col).cast("bigint") + F.lit(1 << 31))
    best = df.where(F.col(date_col).isNotNull() & F.col(tie_col).isNotNull()) \
        .groupBy(*keys).agg(F.max(packed).alias("_packed"))
    high = F.floor(F.col("_packed") / F.lit(1 << 32)).cast("int")
    low = (F.col("_packed") - high.cast("bigint") * F.lit(1 << 32) - F.lit(1 << 31))
    return best.select(*keys, F.date_add(F.lit("1970-01-01").cast("date"), high).alias(date_col),
                       low.cast("int").alias(tie_col))


def counted(df: DataFrame, columns: Sequence[str], count_name: str = "n") -> DataFrame:
    """Distinct ``columns`` with their multiplicity (repeated rows collapse)."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(count_name))


def positions(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
              count_col: str = "n", first_name: str = "first_pos") -> DataFrame:
    """On collapsed rows (one per distinct order value, with a multiplicity
    ``count_col``), the 1-based position of the first copy within its key when all
    copies are laid out in ``order``: copies of one value take consecutive positions.
    """
    w = (Window.partitionBy(*keys).orderBy(*_cols(order))
         .rowsBetween(Window.unboundedPreceding, -1))
    return df.withColumn(first_name,
                         F.coalesce(F.sum(count_col).over(w), F.lit(0)) + F.lit(1))


def expand_copies(df: DataFrame, count_col: str = "n", first_col: str | None = None,
                  pos_name: str = "pos") -> DataFrame:
    """Turn collapsed rows back into one row per copy; with ``first_col`` each copy also
    gets its own position ``first_col + i``."""
    idx = F.explode(F.sequence(F.lit(0), F.col(count_col).cast("bigint") - 1))
    out = df.select("*", idx.alias("_copy"))
    if first_col is not None:
        out = out.withColumn(pos_name, F.col(first_col) + F.col("_copy"))
    return out.drop("_copy")


def quantile_buckets(df: DataFrame, column: str, buckets: int, rows: DataFrame, name: str = "_bucket") -> DataFrame:
    """Add ``name``: one of ``buckets`` numbers that rise with the numeric ``column`` (NULLs
    first), with about equally many ``rows`` each. Equal values share a bucket."""
    value = F.coalesce(F.col(column).cast("double"), F.lit(float("-inf")))
    cuts = [i / buckets for i in range(1, buckets)]
    found = (rows.agg(F.percentile_approx(value, cuts, 20 * buckets)).first()[0] if cuts else None) or []
    edges = sorted(set(found) - {float("-inf")})
    if not edges:
        return df.withColumn(name, F.lit(0.0))
    cut = Bucketizer(splits=[float("-inf"), *edges, float("inf")], inputCol="_value", outputCol=name)
    return cut.transform(df.withColumn("_value", value)).drop("_value")


def number_rows(df: DataFrame, order: Sequence[str], bucket_rows: int = 1_000_000,
                rows: DataFrame | None = None, count_col: str = "n",
                first_name: str = "first_record") -> DataFrame:
    """On collapsed rows with a multiplicity ``count_col``, the first of their gapless numbers
    1..N over the whole table, in ``order`` (NULLs first; the first column must be numeric).

    No task sees the whole table. Rows are dealt into buckets of about ``bucket_rows``, cut at
    quantiles of the first order column, so neither gaps nor outlying values fill one bucket.
    A window numbers the rows of each bucket, and the buckets' totals (a tiny table) shift
    them. ``rows`` may name the rows before they were collapsed, which are cheaper to read.
    """
    rows = df if rows is None else rows
    ranked = [F.col(c).asc_nulls_first() for c in order]
    before = F.coalesce(F.sum(count_col).over(
        Window.partitionBy("_bucket").orderBy(*ranked).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    buckets = -(-rows.count() // bucket_rows)
    if buckets <= 1:
        return df.withColumn("_bucket", F.lit(0)).withColumn(first_name, before + 1).drop("_bucket")
    bucketed = quantile_buckets(df, order[0], buckets, rows)
    totals = bucketed.groupBy("_bucket").agg(F.sum(count_col).alias("_rows"))
    shifts = totals.select("_bucket", F.coalesce(F.sum("_rows").over(  # one row for each bucket
        Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_shift"))
    # A left join keeps both branches identical, so the rows are shuffled once and the
    # exchange is reused for the totals.
    return (bucketed.withColumn("_within", before).join(shifts, "_bucket", "left")
            .withColumn(first_name, F.col("_shift") + F.col("_within") + 1)
            .drop("_bucket", "_shift", "_within"))
