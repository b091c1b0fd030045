"""Periodic snapshots of a master table into a history table partitioned by snapshot date."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def is_month_end(day: dt.date) -> bool:
    return day.day == calendar.monthrange(day.year, day.month)[1]


def snapshot_on_month_end(current: DataFrame, history_path: str, run_date: dt.date,
                          date_col: str = "snapshot_date") -> bool:
    """On the last day of a month, store ``current`` as that day's snapshot; other days do
    nothing. The snapshot date is the partition, and only that partition is overwritten, so a
    rerun on the same day replaces its rows instead of adding them. Returns whether it wrote."""
    if not is_month_end(run_date):
        return False
    (current.withColumn(date_col, F.lit(run_date))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(date_col).parquet(history_path))
    return True
