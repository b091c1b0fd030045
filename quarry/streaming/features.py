"""Pickup-zip sliding-window features computed by a stateful stream.

Trips are read as a stream, de-duplicated on trip id within the watermark, and aggregated per
(zip, 1-hour window sliding every 15 minutes). The watermark on pickup time allows trips up to
``lateness`` late, so none of the feed's late arrivals (at most 21 days) is dropped; state older
than that is evicted. In update mode each micro-batch emits the windows it changed, and those
rows are upserted into the feature table, so the table equals the batch computation whatever
the batch boundaries, and a restart from the checkpoint continues without double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import epoch_micros, from_epoch_micros
from quarry.session import list_subdirs
from quarry.sources.tables import stream_path

TRIP_SCHEMA = ("trip_id long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
               "trip_distance double, fare_amount double, pickup_zip int, dropoff_zip int, ingest_ts timestamp_ntz")
KEYS = ["zip", "tpep_pickup_datetime"]


def trip_stream(spark: SparkSession, folder: str, glob: str = "trips.parquet",
                files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(TRIP_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(folder, glob))


def windowed_pickup_features(stream: DataFrame, lateness: str = "22 days") -> DataFrame:
    # The zone-less pickup time read as UTC, so windows and the watermark do not depend on the
    # session time zone; window ends are turned back into zone-less times the same way.
    ts = F.timestamp_micros(epoch_micros(F.col("tpep_pickup_datetime")))
    rows = (stream.withColumn("_event", ts).withWatermark("_event", lateness)
            .dropDuplicatesWithinWatermark(["trip_id"])
            .where(F.col("pickup_zip").isNotNull()))
    agg = rows.groupBy(F.col("pickup_zip").alias("zip"), F.window("_event", "1 hour", "15 minutes").alias("w")) \
        .agg(F.avg("fare_amount").alias("mean_fare"), F.count(F.lit(1)).alias("n"))
    end = from_epoch_micros(F.unix_micros(F.col("w.end")))
    return agg.select("zip", end.alias("tpep_pickup_datetime"), F.date_format(end, "yyyy-MM").alias("yyyy_mm"),
                      F.col("mean_fare").cast("float").alias("mean_fare_window_1h_pickup_zip"),
                      F.col("n").cast("int").alias("count_trips_window_1h_pickup_zip"))


def _latest(spark: SparkSession, root: str, below: int) -> str | None:
    versions = [int(d.split("=", 1)[1]) for d in list_subdirs(spark, root) if d.startswith("v=")]
    versions = [v for v in versions if v < below]
    return f"{root.rstrip('/')}/v={max(versions)}" if versions else None


def run_feature_stream(spark: SparkSession, stream: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Run the stream over everything available and return the feature table.

    Batch ``k`` upserts its changed windows into table version ``k - 1`` and writes version
    ``k``, so a replayed batch rewrites its own version only."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        prev = _latest(spark, table, batch_id)
        changed = batch
        if prev:
            old = spark.read.parquet(prev)
            changed = old.join(batch.select(*KEYS), KEYS, "left_anti").unionByName(batch)
        changed.write.mode("overwrite").parquet(f"{table.rstrip('/')}/v={batch_id}")

    q = (windowed_pickup_features(stream).writeStream.outputMode("update").foreachBatch(handle)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    latest = _latest(spark, table, 1 << 62)
    return spark.read.parquet(latest)
