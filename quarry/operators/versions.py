"""A table kept in numbered versions: a log of what each version changed, and whole snapshots now and then.

A version is read from the last snapshot before it and the log in between. A snapshot is written once the log since the last one has
as many rows as the table, so all snapshots together take no more space than the log, up to a factor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.keys import ordered_index
from quarry.session import list_subdirs
from quarry.sources.tables import stored


#: Versions that share a folder of the log.
PART = 256


def _part(version):
    return F.floor(version / PART).cast("int")


def write_versions(changes: DataFrame, store: str, key: str, order: list[str], values: list[str], delivery: str,
                   op_col: str = "operation", delete_value: str = "DELETE") -> DataFrame:
    """Apply deliveries to an empty table one by one, in the order of column ``delivery``, and keep every version under ``store``.

    A key has the values of its latest change by ``order`` among the deliveries so far, or is gone if that deletes it. Returns one row for
    each version, numbered from 0: ``delivery``, n_inserted, n_updated, n_deleted and n_rows. Rows without a key change nothing.
    """
    names = stored(ordered_index(changes.select(delivery).distinct(), [delivery], "version", 0), "deliveries")
    packed = F.struct(*order, (F.col(op_col) != delete_value).alias("alive"), F.struct(*values).alias("row"))
    # One row for each key and version; a key has as many as there are deliveries, at most.
    newest = changes.where(F.col(key).isNotNull()).join(names, delivery).groupBy(key, "version").agg(F.max(packed).alias("own"))
    reached = newest.withColumn("now", F.expr(f"max(own) over (partition by {key} order by version)"))
    reached = reached.withColumn("before", F.expr(f"lag(now) over (partition by {key} order by version)"))
    was, alive = F.coalesce("before.alive", F.lit(False)), F.col("now.alive")
    kind = F.when(alive & ~was, "insert").when(was & ~alive, "delete").when(alive & ~F.col("now.row").eqNullSafe(F.col("before.row")), "update")
    log = reached.select(key, "now.row.*", kind.alias("change"), "version").where("change is not null")
    log = log.withColumn("part", _part(F.col("version")))
    log.repartition("part").sortWithinPartitions("part", "version").write.partitionBy("part").parquet(f"{store}/log")

    log = _log(changes.sparkSession, store, log.schema)
    counts = log.groupBy("version").agg(*[F.count_if(F.col("change") == c).alias(f"n_{c}{'d' if c[-1] == 'e' else 'ed'}") for c in ("insert", "update", "delete")])
    counts = names.join(counts, "version", "left").fillna(0)
    # One row a delivery.
    report = stored(counts.withColumn("n_rows", F.expr("sum(n_inserted - n_deleted) over (order by version)")), "versions")
    since = 0
    for r in report.orderBy("version").toLocalIterator():
        since += r["n_inserted"] + r["n_updated"] + r["n_deleted"]
        if since and since >= r["n_rows"]:
            read_version(changes.sparkSession, store, key, r["version"]).write.parquet(f"{store}/snapshots/version={r['version']}")
            since = 0
    return report.select("version", delivery, "n_inserted", "n_updated", "n_deleted", "n_rows")


def _log(spark: SparkSession, store: str, schema=None) -> DataFrame:
    return (spark.read.schema(schema) if schema else spark.read).parquet(f"{store}/log")


def read_version(spark: SparkSession, store: str, key: str, version: int) -> DataFrame:
    """The table as it was in a version: the last snapshot up to it, and only the log after that."""
    snapshots = [int(d.split("=", 1)[1]) for d in list_subdirs(spark, f"{store}/snapshots")]
    start = max((s for s in snapshots if s <= version), default=None)
    log = _log(spark, store).where((F.col("version") <= version) & (F.col("part") <= version // PART))
    if start is not None:
        log = log.where((F.col("version") > start) & (F.col("part") >= start // PART))
    values = [c for c in log.columns if c not in (key, "change", "version", "part")]
    latest = log.groupBy(key).agg(F.max_by(F.struct("change", *values), "version").alias("r"))
    now = latest.where("r.change <> 'delete'").select(key, *[f"r.{c}" for c in values])
    if start is None:
        return now
    return spark.read.parquet(f"{store}/snapshots/version={start}").join(latest, key, "left_anti").select(key, *values).unionByName(now)
