"""Surrogate keys in a given order, computed without a single-task global window.

Rows are range-partitioned on the ordering columns and sorted inside each partition; each row's
position is its offset inside the partition plus the number of rows in all earlier partitions.
Only one count per partition reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_root


def ordered_index(df: DataFrame, order_cols: list[str], name: str = "idx", start: int = 1,
                  partitions: int | None = None) -> DataFrame:
    """Add ``name`` = ``start``, ``start + 1``, ... following ``order_cols`` ascending.

    The sorted data is checkpointed so the per-partition counts and the positions come from the
    same materialised partitioning, even if tasks are retried.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(max(1, n), *order_cols).sortWithinPartitions(*order_cols)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint())
    counts = {r["_pid"]: r["n"] for r in ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, running = {}, 0
    for pid in sorted(counts):
        offsets[pid] = running
        running += counts[pid]
    offset_map = F.create_map(*[x for pid, off in offsets.items() for x in (F.lit(pid), F.lit(off))]) \
        if offsets else F.create_map(F.lit(0), F.lit(0))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (ranged.withColumn(name, (F.lit(start) + F.element_at(offset_map, F.col("_pid")) + local).cast("long"))
            .drop("_pid", "_mid"))


def append_new_members(existing: DataFrame, candidates: DataFrame, key_col: str, id_col: str,
                       extra: dict | None = None) -> DataFrame:
    """Insert keys not yet in ``existing``, numbered after its largest id in ``key_col`` order.

    Existing rows are never updated. ``extra`` adds constant columns to the inserted rows.
    """
    top = existing.agg(F.max(id_col).alias("m")).first()["m"] or 0
    fresh = candidates.select(key_col).distinct().join(existing.select(key_col), key_col, "left_anti")
    for col, value in (extra or {}).items():
        fresh = fresh.withColumn(col, F.lit(value))
    fresh = ordered_index(fresh, [key_col], name=id_col, start=top + 1)
    return existing.unionByName(fresh.select(*existing.columns))
