"""How one whole number depends on another: correlation and the least-squares line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def linear_relation(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row over all rows of ``df`` where the integer columns ``x`` and ``y`` are not NULL:
    n, correlation (Pearson's), slope and intercept of the line of ``y`` against ``x``.

    The six sums that this takes are added up partially in every task, and they are exact, so
    a column that doesn't vary is recognised as such: the line is then NULL (if ``x`` doesn't
    vary) and so is the correlation (if either doesn't).
    """
    points = df.select(F.col(x).cast("decimal(18,0)").alias("x"), F.col(y).cast("decimal(18,0)").alias("y")).dropna()
    sums = points.agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("x"), F.sum("y").alias("y"), F.sum(F.col("x") * F.col("x")).alias("xx"),
        F.sum(F.col("y") * F.col("y")).alias("yy"), F.sum(F.col("x") * F.col("y")).alias("xy"))
    n, sx, sy, xx, yy, xy = (F.col(c).cast("decimal(38,0)") for c in ("n", "x", "y", "xx", "yy", "xy"))
    spread = sums.select(
        "n", *[c.cast("double").alias(name) for name, c in [
            ("var_x", n * xx - sx * sx), ("var_y", n * yy - sy * sy), ("cov", n * xy - sx * sy), ("rise", sy * xx - sx * xy)]])
    var_x, var_y = F.nullif(F.col("var_x"), F.lit(0.0)), F.nullif(F.col("var_y"), F.lit(0.0))
    return spread.select("n", (F.col("cov") / F.sqrt(var_x * var_y)).alias("correlation"),
                         (F.col("cov") / var_x).alias("slope"), (F.col("rise") / var_x).alias("intercept"))
