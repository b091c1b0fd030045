"""Scans and writes of columnar tables (one Parquet dataset per table name)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import scratch_path


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(folder: str, name: str) -> str:
    """Pattern of ``name`` under ``folder`` for a stream source.

    A stream reads what a pattern matches, be it one file or a folder of part files, but takes a plain path for a folder.
    """
    return f"{folder.rstrip('/')}/{name[:-1]}[{name[-1]}]"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan table ``name`` under ``root``. Column pruning and filter pushdown reach the scan
    because every job selects and filters declaratively after this call."""
    if fmt == "table":
        return spark.table(name)
    return spark.read.format(fmt).load(table_path(root, name))


def write_table(df: DataFrame, target: str, mode: str = "overwrite", partition_by=None,
                fmt: str = "parquet", dynamic_overwrite: bool = False) -> None:
    """Overwrite, append or create a table at ``target``.

    With ``dynamic_overwrite`` only the partitions present in ``df`` are replaced, which is
    how a single period is reloaded without touching the others.
    """
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    if dynamic_overwrite:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.save(target)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh shared folder and reread, for results that several parts of a plan use."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_clustered(df: DataFrame, target: str, partition_by: str, cluster_by: list[str],
                    files_per_partition: int = 1, mode: str = "overwrite") -> None:
    """Write partitioned by ``partition_by`` with rows range-clustered on ``cluster_by``.

    Each output file covers a narrow, sorted band of the first ``cluster_by`` column; Parquet min/max statistics then
    let a lookup by that column skip most files. End ``cluster_by`` with a column of many values, so that a frequent value
    of the first is split over several files. ``files_per_partition`` bounds small files.
    """
    parts = df.select(partition_by).distinct().count() * max(1, files_per_partition)
    (df.repartitionByRange(max(1, parts), partition_by, *cluster_by)
       .sortWithinPartitions(partition_by, *cluster_by)
       .write.mode(mode).partitionBy(partition_by).parquet(target))
