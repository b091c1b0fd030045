"""Replace a period of a table with a reload, idempotently.

Tables are Parquet datasets partitioned by period columns; a reload overwrites only the partitions
present in the reload (dynamic partition overwrite), so other periods are never rewritten and
applying the same reload twice gives the same table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_year_month(df: DataFrame, date_col: str) -> DataFrame:
    return df.withColumn("year", F.year(date_col)).withColumn("month", F.month(date_col))


def write_partitioned(df: DataFrame, path: str, date_col: str) -> None:
    """Create the table partitioned by year and month of ``date_col``."""
    with_year_month(df, date_col).write.mode("overwrite").partitionBy("year", "month").parquet(path)


def reload_months(reload: DataFrame, path: str, date_col: str, month: dt.date | None = None) -> None:
    """Overwrite only the (year, month) partitions the reload covers.

    ``month`` names the month that is reloaded, so that a reload without rows leaves it empty."""
    (with_year_month(reload, date_col).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("year", "month").parquet(path))
    if month is not None and reload.where(F.trunc(date_col, "month") == F.lit(month.replace(day=1))).isEmpty():
        reload.where(F.lit(False)).write.mode("overwrite").parquet(f"{path}/year={month.year}/month={month.month}")


def replace_tail(target: DataFrame, reload: DataFrame, date_col: str) -> DataFrame:
    """Rows of ``target`` before the reload's earliest date, plus all reload rows; repeated rows
    count once. The cut is one aggregated value; as a literal it prunes the target's scan."""
    cut = reload.agg(F.min(date_col).alias("cut")).first()["cut"]
    kept = target if cut is None else target.where(F.col(date_col) < F.lit(cut))
    return kept.unionByName(reload).distinct()
