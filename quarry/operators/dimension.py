"""Full history of a table's rows as dated versions, kept in a stored table into which later deliveries are merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import list_subdirs, scratch_path

#: Changes in one part of a new table. A delivery rewrites the parts that hold its keys.
PART_ROWS = 1_000_000


def deciding_changes(changes: DataFrame, key: str, time: str, sequence: str, values: list[str]) -> DataFrame:
    """(key, time, sequence, removed, *values): of each key's changes at one time, the one with the greatest sequence. Changes without a key or a time don't count."""
    removed = F.coalesce(F.col("operation") == "DELETE", F.lit(False)) if "removed" not in changes.columns else F.col("removed")
    last = F.max(F.struct(sequence, removed.alias("removed"), *values)).alias("c")
    return changes.where(F.col(key).isNotNull() & F.col(time).isNotNull()).groupBy(key, time).agg(last).select(key, time, "c.*")


def dated_versions(changes: DataFrame, key: str, time: str, values: list[str]) -> DataFrame:
    """Versions from a key's deciding changes: (key, version_number, *values, valid_from, valid_to, is_current).

    A change that alters nothing adds no version. The next version or a removal closes the open one. A key's changes are sorted in one task.
    """
    in_order = Window.partitionBy(key).orderBy(time)
    state = F.struct("removed", *[F.when(~F.col("removed"), F.col(v)).alias(v) for v in values])
    gone = F.struct(F.lit(True).alias("removed"), *[F.lit(None).cast(changes.schema[v].dataType).alias(v) for v in values])
    altering = changes.withColumn("before", F.coalesce(F.lag(state).over(in_order), gone)).where(~state.eqNullSafe(F.col("before")))
    dated = altering.withColumn("valid_to", F.lead(time).over(in_order)).where(~F.col("removed"))
    return dated.select(key, F.row_number().over(in_order).cast("long").alias("version_number"), *values, F.col(time).alias("valid_from"), "valid_to",
                        F.when(F.col("valid_to").isNull(), "Y").otherwise("N").alias("is_current"))


def merge_history(delivery: DataFrame, store: str, key: str, time: str, sequence: str, values: list[str]) -> DataFrame:
    """Merge changes, however late, into the history under ``store`` and return all of it.

    The table's number of parts is set by its first delivery. Only parts with keys of the delivery are read and written, first the
    changes, then the versions made from them; after a failure between the two, merging the delivery again mends the table.
    """
    spark = delivery.sparkSession
    new = deciding_changes(delivery, key, time, sequence, values)
    found = [int(d.removeprefix("parts-")) for d in list_subdirs(spark, store) if d.startswith("parts-")]
    parts = found[0] if found else new.count() // PART_ROWS + 1
    changes, versions = f"{store}/parts-{parts}/changes", f"{store}/parts-{parts}/versions"
    part = F.pmod(F.xxhash64(key), F.lit(parts)).cast("int").alias("part")
    if "changes" in list_subdirs(spark, f"{store}/parts-{parts}"):
        touched = F.broadcast(new.select(part).distinct())  # part numbers only
        new = deciding_changes(spark.read.parquet(changes).join(touched, "part", "left_semi").drop("part").unionByName(new), key, time, sequence, values)
    merged = scratch_path(spark, "merged-changes")
    new.select("*", part).write.parquet(merged)
    new = spark.read.parquet(merged)
    for rows, path in ((new, changes), (dated_versions(new, key, time, values).select("*", part), versions)):
        rows.repartition("part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(path)
    return spark.read.parquet(versions).drop("part")
