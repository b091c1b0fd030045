"""Taxi trip jobs: zip window features, point-in-time training set, quality gate, archive, profile."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import ceil_time, is_weekend, ntz, rollback_weekend
from quarry.operators.features import asof_join, window_ends
from quarry.session import list_subdirs, scratch_path
from quarry.sources.tables import read_table, stored, write_clustered
from quarry.streaming.features import run_feature_stream, trip_stream

PICKUP_FEATURES = ["mean_fare_window_1h_pickup_zip", "count_trips_window_1h_pickup_zip"]
DROPOFF_FEATURES = ["count_trips_window_30m_dropoff_zip", "dropoff_is_weekend"]
TRIP_COLUMNS = ["trip_id", "tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance", "fare_amount",
                "pickup_zip", "dropoff_zip", "ingest_ts"]


def trips(spark: SparkSession, root: str) -> DataFrame:
    """Distinct trips (copies of a trip share its id)."""
    return read_table(spark, root, "trips").dropDuplicates(["trip_id"])


def _time_filter(df: DataFrame, col: str, start, end) -> DataFrame:
    if start is not None:
        df = df.where(F.col(col) >= ntz(start))
    if end is not None:
        df = df.where(F.col(col) < ntz(end))
    return df


def _whole_windows(df: DataFrame, minutes: int, start, end) -> DataFrame:
    """Leave out windows that reach beyond [start, end), as the time filter has taken some of their trips."""
    if start is not None:
        df = df.where(F.col("end") >= F.timestamp_add("MINUTE", F.lit(minutes), ntz(start)))
    if end is not None:
        df = df.where(F.col("end") <= ntz(end))
    return df


def dropoff_features(df: DataFrame, start=None, end=None) -> DataFrame:
    """Trips per drop-off zip in 30-minute tumbling windows, stamped with the window end."""
    rows = _time_filter(df.where(F.col("tpep_dropoff_datetime").isNotNull() & F.col("dropoff_zip").isNotNull()),
                        "tpep_dropoff_datetime", start, end)
    ended = rows.select(F.col("dropoff_zip").alias("zip"),
                        F.element_at(window_ends(F.col("tpep_dropoff_datetime"), 30, 30), 1).alias("end"))
    counts = _whole_windows(ended, 30, start, end).groupBy("zip", "end").agg(F.count(F.lit(1)).cast("int").alias(DROPOFF_FEATURES[0]))
    return counts.select("zip", F.col("end").alias("tpep_dropoff_datetime"),
                         F.date_format("end", "yyyy-MM").alias("yyyy_mm"), DROPOFF_FEATURES[0],
                         is_weekend("end").cast("int").alias("dropoff_is_weekend"))


def pickup_features(df: DataFrame, start=None, end=None) -> DataFrame:
    """Mean fare and trip count per pickup zip over 1-hour windows sliding every 15 minutes."""
    rows = _time_filter(df.where(F.col("pickup_zip").isNotNull()), "tpep_pickup_datetime", start, end)
    ended = rows.select(F.col("pickup_zip").alias("zip"), "fare_amount",
                        F.explode(window_ends(F.col("tpep_pickup_datetime"), 15, 60)).alias("end"))
    agg = _whole_windows(ended, 60, start, end).groupBy("zip", "end").agg(
        F.avg("fare_amount").cast("float").alias(PICKUP_FEATURES[0]), F.count(F.lit(1)).cast("int").alias(PICKUP_FEATURES[1]))
    return agg.select("zip", F.col("end").alias("tpep_pickup_datetime"),
                      F.date_format("end", "yyyy-MM").alias("yyyy_mm"), *PICKUP_FEATURES)


def merge_feature_table(features: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """Upsert features into a feature table at ``path`` keyed by ``keys``: rows of the new
    computation replace stored rows with the same key. Each merge writes a new version."""
    versions = sorted(int(d.split("=", 1)[1]) for d in list_subdirs(features.sparkSession, path) if d.startswith("v="))
    spark = features.sparkSession
    if versions:
        current = spark.read.parquet(f"{path}/v={versions[-1]}")
        merged = current.join(features.select(*keys), keys, "left_anti").unionByName(features)
    else:
        merged = features
    nxt = (versions[-1] + 1) if versions else 0
    merged.write.mode("overwrite").parquet(f"{path}/v={nxt}")
    return spark.read.parquet(f"{path}/v={nxt}")


def pickup_features_stream(spark: SparkSession, root: str, files_per_batch: int | None = None, store: str | None = None) -> DataFrame:
    """Pickup features from trips read as a stream (see :mod:`quarry.streaming.features`).

    ``store`` holds the features and the stream's state; given again, only new files are read."""
    store = store or scratch_path(spark, "pickup-features-stream")
    stream = trip_stream(spark, root, files_per_batch=files_per_batch)
    return run_feature_stream(spark, stream, f"{store}/features", f"{store}/checkpoint")


def dropoff_zip_features(spark: SparkSession, root: str) -> DataFrame:
    table = scratch_path(spark, "dropoff-features")
    return merge_feature_table(dropoff_features(trips(spark, root)), table, ["zip", "tpep_dropoff_datetime"])


def pickup_zip_features(spark: SparkSession, root: str) -> DataFrame:
    table = scratch_path(spark, "pickup-features")
    return merge_feature_table(pickup_features(trips(spark, root)), table, ["zip", "tpep_pickup_datetime"])


def stored_features(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Distinct trips with their pickup and drop-off zip features, each stored: the feed is read once, whatever uses them."""
    t = stored(trips(spark, root), "distinct-trips")
    return t, stored(pickup_features(t), "pickup-features"), stored(dropoff_features(t), "dropoff-features")


def training_set(df: DataFrame, pickup: DataFrame, dropoff: DataFrame) -> DataFrame:
    """Every trip with the latest pickup and drop-off zip features at or before its pickup
    time rounded up to 15 minutes and drop-off time rounded up to 30 minutes.

    Many trips share a zip and a rounded time, so features are looked up once for each such pair and then joined to the trips.
    """
    columns = ["trip_id", "tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance", "pickup_zip", "dropoff_zip",
               "fare_amount"]
    base = df.select(*columns, ceil_time("tpep_pickup_datetime", 15).alias("_pu"), ceil_time("tpep_dropoff_datetime", 30).alias("_do"))

    def looked_up(key, time, features, feature_time, names):
        wanted = base.select(key, time).dropna().distinct()
        return asof_join(wanted, features, key, time, "zip", feature_time, names, bucket_minutes=None)

    return (base.join(looked_up("pickup_zip", "_pu", pickup, "tpep_pickup_datetime", PICKUP_FEATURES), ["pickup_zip", "_pu"], "left")
            .join(looked_up("dropoff_zip", "_do", dropoff, "tpep_dropoff_datetime", DROPOFF_FEATURES), ["dropoff_zip", "_do"], "left")
            .select(*columns, *PICKUP_FEATURES, *DROPOFF_FEATURES))


def fare_training_set(spark: SparkSession, root: str) -> DataFrame:
    return training_set(*stored_features(spark, root))


def quality_checks(df: DataFrame, expected_latest: dt.date, freshness_days: int = 3) -> DataFrame:
    """One row per check with its violation count, computed in one aggregate pass."""
    not_null = ["trip_id", "tpep_pickup_datetime", "tpep_dropoff_datetime", "fare_amount", "pickup_zip",
                "dropoff_zip"]
    not_zero = ["trip_distance", "fare_amount"]
    expected = rollback_weekend(F.lit(expected_latest))
    aggs = ([F.sum(F.col(c).isNull().cast("long")).alias(f"nn_{c}") for c in not_null]
            + [F.sum((F.col(c) == 0).cast("long")).alias(f"nz_{c}") for c in not_zero]
            + [F.abs(F.datediff(F.to_date(F.max("tpep_pickup_datetime")), expected)).cast("long").alias("fresh")])
    row = df.agg(*aggs)
    checks = ([F.struct(F.lit("not_null").alias("check"), F.lit(c).alias("column"),
                        F.coalesce(F.col(f"nn_{c}"), F.lit(0)).alias("violations")) for c in not_null]
              + [F.struct(F.lit("not_zero").alias("check"), F.lit(c).alias("column"),
                          F.coalesce(F.col(f"nz_{c}"), F.lit(0)).alias("violations")) for c in not_zero]
              + [F.struct(F.lit("freshness").alias("check"), F.lit("tpep_pickup_datetime").alias("column"),
                          F.col("fresh").alias("violations"))])
    out = row.select(F.inline(F.array(*checks)))
    passed = F.when(F.col("check") == "freshness", F.col("violations") <= freshness_days) \
        .otherwise(F.col("violations") == 0)
    return out.select("check", "column", F.col("violations").cast("bigint"), passed.alias("passed"))


class QualityGateError(RuntimeError):
    pass


def enforce(checks: DataFrame, required: list[tuple[str, str]] | None = None) -> None:
    """Stop the load with an error naming the failed required checks (all checks by default)."""
    failed = [(r["check"], r["column"]) for r in checks.where(~F.col("passed")).collect()]
    if required is not None:
        failed = [f for f in failed if f in set(required)]
    if failed:
        raise QualityGateError("failed checks: " + ", ".join(f"{c}({col})" for c, col in failed))


def gated_load(spark: SparkSession, root: str, target: str, expected_latest: dt.date,
               required: list[tuple[str, str]] | None = None) -> DataFrame:
    """Check the feed, stop with an error naming the failed required checks, else write the
    trips to ``target``. Returns the check results."""
    raw = read_table(spark, root, "trips")
    checks = quality_checks(raw, expected_latest)
    enforce(checks, required)
    raw.write.mode("overwrite").parquet(target)
    return checks


def trip_quality_gate(spark: SparkSession, root: str, expected_latest: dt.date = dt.date(2024, 3, 31)) -> DataFrame:
    return quality_checks(read_table(spark, root, "trips"), expected_latest)


def archive_trips(df: DataFrame, target: str, files_per_month: int = 4) -> None:
    """Deduplicated trips partitioned by pickup month, range-clustered on pickup zip inside
    each month so a zip lookup touches few files (Parquet min/max statistics)."""
    out = df.dropDuplicates(["trip_id"]).withColumn("pickup_month", F.trunc("tpep_pickup_datetime", "month"))
    write_clustered(out, target, "pickup_month", ["pickup_zip", "trip_id"], files_per_partition=files_per_month)


def trip_archive_write(spark: SparkSession, root: str) -> DataFrame:
    target = scratch_path(spark, "trip-archive")
    archive_trips(read_table(spark, root, "trips"), target)
    return spark.read.parquet(target).select(*TRIP_COLUMNS, "pickup_month")


def fare_profile(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per pickup zip: trips, exact mean fare and approximate p50/p90/p99 (rank error about
    1/accuracy), all combinable map-side so a hot zip is pre-aggregated in every task."""
    q = F.percentile_approx("fare_amount", [0.5, 0.9, 0.99], accuracy)
    agg = (df.where(F.col("pickup_zip").isNotNull())
           .groupBy("pickup_zip").agg(F.count(F.lit(1)).alias("n_trips"), F.avg("fare_amount").alias("mean_fare"),
                                      q.alias("_q")))
    return agg.select("pickup_zip", "n_trips", "mean_fare", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def zip_fare_profile(spark: SparkSession, root: str) -> DataFrame:
    return fare_profile(trips(spark, root))


_DISTINCT_TRIPS = "with t as (select distinct on (trip_id) * from trips)"


def _epoch_floor(col: str, minutes: int) -> str:
    step = minutes * 60
    return f"to_timestamp(floor(epoch({col}) / {step}) * {step})::timestamp"


DROPOFF_ZIP_FEATURES_SQL = _DISTINCT_TRIPS + """,
e as (select dropoff_zip as zip, """ + _epoch_floor("tpep_dropoff_datetime", 30) + """ + interval 30 minute as ts
      from t where tpep_dropoff_datetime is not null and dropoff_zip is not null)
select zip, ts as tpep_dropoff_datetime, strftime(ts, '%Y-%m') as yyyy_mm,
  cast(count(*) as int) as count_trips_window_30m_dropoff_zip,
  cast(case when dayofweek(timezone('America/New_York', timezone('UTC', ts))) in (0, 6) then 1 else 0 end as int)
    as dropoff_is_weekend
from e group by zip, ts
"""

PICKUP_ZIP_FEATURES_SQL = _DISTINCT_TRIPS + """,
e as (select pickup_zip as zip, fare_amount,
        """ + _epoch_floor("tpep_pickup_datetime", 15) + """ + to_minutes(15 * k) as ts
      from t, range(1, 5) r(k) where pickup_zip is not null)
select zip, ts as tpep_pickup_datetime, strftime(ts, '%Y-%m') as yyyy_mm,
  cast(avg(fare_amount) as float) as mean_fare_window_1h_pickup_zip,
  cast(count(*) as int) as count_trips_window_1h_pickup_zip
from e group by zip, ts
"""

FARE_TRAINING_SET_SQL = """
with p as (""" + PICKUP_ZIP_FEATURES_SQL + """),
d as (""" + DROPOFF_ZIP_FEATURES_SQL + """),
t as (select distinct on (trip_id) trip_id, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance,
        pickup_zip, dropoff_zip, fare_amount,
        to_timestamp(ceil(epoch(tpep_pickup_datetime) / 900) * 900)::timestamp as pu,
        to_timestamp(ceil(epoch(tpep_dropoff_datetime) / 1800) * 1800)::timestamp as dro
      from trips),
a as (select t.*, p.mean_fare_window_1h_pickup_zip, p.count_trips_window_1h_pickup_zip
      from t asof left join p on t.pickup_zip = p.zip and t.pu >= p.tpep_pickup_datetime)
select a.trip_id, a.tpep_pickup_datetime, a.tpep_dropoff_datetime, a.trip_distance, a.pickup_zip, a.dropoff_zip,
  a.fare_amount, a.mean_fare_window_1h_pickup_zip, a.count_trips_window_1h_pickup_zip,
  d.count_trips_window_30m_dropoff_zip, d.dropoff_is_weekend
from a asof left join d on a.dropoff_zip = d.zip and a.dro >= d.tpep_dropoff_datetime
"""

TRIP_QUALITY_GATE_SQL = """
with s as (select
  count(*) filter (where trip_id is null) as a, count(*) filter (where tpep_pickup_datetime is null) as b,
  count(*) filter (where tpep_dropoff_datetime is null) as c, count(*) filter (where fare_amount is null) as d,
  count(*) filter (where pickup_zip is null) as e, count(*) filter (where dropoff_zip is null) as f,
  count(*) filter (where trip_distance = 0) as g, count(*) filter (where fare_amount = 0) as h,
  abs(date_diff('day', date '2024-03-29', cast(max(tpep_pickup_datetime) as date))) as fr
  from trips)
select "check", "column", cast(violations as bigint) as violations,
  case when "check" = 'freshness' then violations <= 3 else violations = 0 end as passed
from (
  select 'not_null' as "check", 'trip_id' as "column", a as violations from s union all
  select 'not_null', 'tpep_pickup_datetime', b from s union all
  select 'not_null', 'tpep_dropoff_datetime', c from s union all
  select 'not_null', 'fare_amount', d from s union all
  select 'not_null', 'pickup_zip', e from s union all
  select 'not_null', 'dropoff_zip', f from s union all
  select 'not_zero', 'trip_distance', g from s union all
  select 'not_zero', 'fare_amount', h from s union all
  select 'freshness', 'tpep_pickup_datetime', fr from s) x
"""

TRIP_ARCHIVE_WRITE_SQL = """
select distinct on (trip_id) *, cast(date_trunc('month', tpep_pickup_datetime) as date) as pickup_month from trips
"""

FARE_INFERENCE_METRICS_SQL = """
with s as (""" + FARE_TRAINING_SET_SQL + """),
l as (select cast(tpep_pickup_datetime as date) as day, pickup_zip,
        cast(mean_fare_window_1h_pickup_zip as double) as p, fare_amount as y from s
      where mean_fare_window_1h_pickup_zip is not null and fare_amount is not null and pickup_zip is not null),
m as (select day, pickup_zip, avg(y) as my from l group by all)
select l.day, l.pickup_zip, count(*) as n, avg((p - y) * (p - y)) as mse, sqrt(avg((p - y) * (p - y))) as rmse,
  avg(abs(p - y)) as mae,
  case when sum((y - my) * (y - my)) = 0 then null
       else 1 - sum((p - y) * (p - y)) / sum((y - my) * (y - my)) end as r2
from l join m using (day, pickup_zip) group by all
"""

FARE_METRIC_VIOLATION_SQL = """
with m as (""" + FARE_INFERENCE_METRICS_SQL + """),
r as (select *, row_number() over (partition by pickup_zip order by day desc) as rk from m)
select pickup_zip, max(day) as latest_day, cast(sum(case when rmse > 4.0 then 1 else 0 end) as int) as n_exceeding,
  sum(case when rmse > 4.0 then 1 else 0 end) >= 2 and bool_or(rk = 1 and rmse > 4.0) as is_violated
from r where rk <= 5 group by pickup_zip
"""
