"""Regression metrics as grouped aggregates (exact, combinable map-side)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def regression_metrics(df: DataFrame, label: str, prediction: str, by: list[str] | None = None) -> DataFrame:
    """n, mse, rmse, mae and r2 per group. r2 = 1 - SSE / SST with SST taken around the
    group's own label mean (two passes: the mean is a grouped aggregate joined back);
    NULL when SST is 0."""
    by = by or []
    rows = df.where(F.col(label).isNotNull() & F.col(prediction).isNotNull())
    err = F.col(prediction) - F.col(label)
    if by:
        means = rows.groupBy(*by).agg(F.avg(label).alias("_mean"))
        rows = rows.join(means, by)
    else:
        mean = rows.agg(F.avg(label).alias("m")).first()["m"]
        rows = rows.withColumn("_mean", F.lit(mean))
    agg = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("_sse"), F.sum((F.col(label) - F.col("_mean")) ** 2).alias("_sst"))
    r2 = F.when(F.col("_sst") == 0, F.lit(None)).otherwise(1 - F.col("_sse") / F.col("_sst"))
    return agg.select(*by, "n", "mse", F.sqrt("mse").alias("rmse"), "mae", r2.alias("r2"))


def rmse(df: DataFrame, label: str, prediction: Column | str) -> float:
    p = F.col(prediction) if isinstance(prediction, str) else prediction
    return df.agg(F.sqrt(F.avg((p - F.col(label)) ** 2)).alias("r")).first()["r"]
