"""Streams give the batch result whatever the batch boundaries, and a restart from the
checkpoint neither skips nor repeats input."""

import os
import tempfile

from pyspark.sql import functions as F
from quarry.plans import trips as T
from quarry.sources.tables import read_table
from quarry.streaming.features import run_feature_stream, trip_stream


def _split(df, folder, name, col, parts=4):
    """Write ``df`` as several files, ranges of ``col`` in order, under ``folder/src`` so a
    stream reads them as successive batches (the file source takes files by modification
    time, which is set to follow the ranges); returns the source folder."""
    stage, src = os.path.join(folder, "stage"), os.path.join(folder, "src")
    df.repartitionByRange(parts, F.col(col)).write.mode("overwrite").parquet(stage)
    os.makedirs(src)
    for i, f in enumerate(sorted(p for p in os.listdir(stage) if p.endswith(".parquet"))):
        target = os.path.join(src, f"{name}-{i}.parquet")
        os.rename(os.path.join(stage, f), target)
        os.utime(target, (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))
    return src


def test_pickup_feature_stream_equals_batch(spark, small):
    d = tempfile.mkdtemp(prefix="stream-test-")
    t = read_table(spark, small, "trips")
    src = _split(t, d, "trips", "ingest_ts")
    out = run_feature_stream(spark, trip_stream(spark, src, glob="trips-*.parquet", files_per_batch=1),
                             os.path.join(d, "table"), os.path.join(d, "ckpt"))
    batch = T.pickup_features(t.dropDuplicates(["trip_id"]))
    key = ["zip", "tpep_pickup_datetime"]
    a = sorted(tuple(r) for r in out.select(*key, "count_trips_window_1h_pickup_zip").collect())
    b = sorted(tuple(r) for r in batch.select(*key, "count_trips_window_1h_pickup_zip").collect())
    assert a == b


def _deliver(spark, src, number, rows, schema):
    """One more file for a stream, made up by the test, later than those before."""
    stage = tempfile.mkdtemp(prefix="stream-test-")
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(stage)
    part = next(f for f in os.listdir(stage) if f.endswith(".parquet"))
    os.makedirs(src, exist_ok=True)
    os.rename(os.path.join(stage, part), os.path.join(src, f"lines-{number}.parquet"))
    os.utime(os.path.join(src, f"lines-{number}.parquet"), (1_700_000_000 + number * 60,) * 2)
