"""Operational database tables over JDBC: mirror into bronze, write results back by period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TEMPORAL = ("date", "timestamp", "timestamp_ntz")


def read_table_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                    temporal_as_text: bool = False, partition_column: str | None = None,
                    lower: int | None = None, upper: int | None = None, partitions: int = 8) -> DataFrame:
    """One database table. With ``partition_column`` the read is split into ``partitions``
    range queries run by parallel tasks. ``temporal_as_text`` returns dates and timestamps as
    text, for sources whose temporal values do not fit Spark's types."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    df = reader.load()
    if temporal_as_text:
        df = df.select(*[F.col(f.name).cast("string").alias(f.name) if f.dataType.simpleString() in TEMPORAL
                         else F.col(f.name) for f in df.schema.fields])
    return df


def mirror_tables(spark: SparkSession, url: str, tables: list[str], target_root: str,
                  properties: dict | None = None, temporal_as_text: bool = False) -> dict:
    """Copy each table into ``target_root/<table>`` as Parquet; returns the written paths."""
    paths = {}
    for t in tables:
        path = f"{target_root.rstrip('/')}/{t.replace('.', '_')}"
        read_table_jdbc(spark, url, t, properties, temporal_as_text).write.mode("overwrite").parquet(path)
        paths[t] = path
    return paths


def write_back_period(df: DataFrame, url: str, table: str, period_col: str, start, end,
                      properties: dict | None = None, execute=None) -> None:
    """Replace one period in a database table: ``execute`` runs the DELETE of [start, end) in
    the database (the caller's connection), then the rows are appended over JDBC."""
    if execute is None:
        raise ValueError("pass execute(sql, params) bound to a database connection")
    execute(f"DELETE FROM {table} WHERE {period_col} >= ? AND {period_col} < ?", (start, end))
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode("append")
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
