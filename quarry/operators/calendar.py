"""Calendar and time-of-day dimensions, generated with Spark ranges (no input files)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def calendar_dimension(spark: SparkSession, start: dt.date, end: dt.date, as_of: dt.date,
                       holidays: list[dt.date] = ()) -> DataFrame:
    """One row per day in [start, end]: week, month, quarter and half-year labels and bounds,
    workday flag (Monday to Friday and not a holiday) and offsets from ``as_of``."""
    days = spark.range(0, (end - start).days + 1).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("day"))
    d = F.col("day")
    q = F.quarter(d)
    half = F.when(F.month(d) <= 6, 1).otherwise(2)
    hol = F.lit(False) if not holidays else d.isin(*holidays)
    today = F.lit(as_of)
    return days.select(
        "day", F.year(d).alias("year"), F.month(d).alias("month"), F.dayofmonth(d).alias("day_of_month"),
        F.weekofyear(d).alias("iso_week"), ((F.dayofweek(d) + 5) % 7 + 1).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"), F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "yyyy-MM").alias("year_month"), q.alias("quarter"),
        F.concat(F.year(d), F.lit("-Q"), q).alias("quarter_label"), half.alias("half"),
        F.concat(F.year(d), F.lit("-H"), half).alias("half_label"),
        F.date_trunc("week", d).cast("date").alias("week_start"), F.trunc(d, "month").alias("month_start"),
        F.last_day(d).alias("month_end"), F.trunc(d, "quarter").alias("quarter_start"),
        (~F.dayofweek(d).isin(1, 7) & ~hol).alias("is_workday"), hol.alias("is_holiday"),
        F.datediff(d, today).alias("days_from_today"),
        (F.months_between(F.trunc(d, "month"), F.trunc(today, "month"))).cast("int").alias("months_from_today"))


def time_dimension(spark: SparkSession, step_minutes: int = 15) -> DataFrame:
    """One row per time slot of a day: index, hour, minute and a 'HH:mm-HH:mm' label."""
    n = 24 * 60 // step_minutes
    slots = spark.range(0, n).select(F.col("id").cast("int").alias("slot"))
    start = F.col("slot") * step_minutes
    end = start + step_minutes
    return slots.select("slot", (start / 60).cast("int").alias("hour"), (start % 60).alias("minute"),
                        F.format_string("%02d:%02d-%02d:%02d", (start / 60).cast("int"), start % 60,
                                        ((end / 60) % 24).cast("int"), end % 60).alias("label"))
