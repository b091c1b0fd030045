"""User table from its bronze change log (``user_changes``): silver merge, change feed, gold
propagation, point-in-time rebuild and newest changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.changes import change_feed, current_state, latest_rows_with_ties
from quarry.operators.dimension import merge_history
from quarry.operators.versions import write_versions
from quarry.session import scratch_path
from quarry.sources.tables import read_table, stream_path
from quarry.streaming import ingest
from quarry.functions.dates import ntz

KEY = "id"
ORDER = ["operation_date", "change_seq"]
VALUES = ["name", "address", "email"]
CHANGE_SCHEMA = ("id bigint, name string, address string, email string, operation string, "
                 "operation_date timestamp_ntz, change_seq bigint, file_name string, _rescued_data string")


def changes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "user_changes")


def change_stream(spark: SparkSession, folder: str, glob: str = "user_changes.parquet",
                  files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(CHANGE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(folder, glob))


def silver_from_stream(spark: SparkSession, folder: str, glob: str = "user_changes.parquet",
                       files_per_batch: int | None = None, feed_root: str | None = None, store: str | None = None) -> tuple[str, DataFrame]:
    """Run the silver merge over every change available now; returns the state folder and
    the current silver table. ``store`` holds the table and the stream's checkpoint; given again, only new files are read."""
    store = store or scratch_path(spark, "silver-users")
    state = f"{store}/silver"
    ingest.merge_stream(spark, change_stream(spark, folder, glob, files_per_batch), state, feed_root,
                        f"{store}/silver-checkpoint", KEY, ORDER, VALUES)
    silver = ingest.read_state(spark, state, KEY, VALUES)
    if silver is None:
        silver = spark.createDataFrame([], "id bigint, name string, address string, email string")
    return state, silver


def cdc_silver_merge(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The current user table, merged from the changes not read before (``store`` as above)."""
    return silver_from_stream(spark, root, store=store)[1]


def state_before(df: DataFrame, moment: dt.datetime) -> DataFrame:
    return current_state(df.where(F.col("operation_date") < ntz(moment)).distinct(), KEY, ORDER, VALUES)


def cdc_change_feed(spark: SparkSession, root: str, start: dt.datetime = dt.datetime(2024, 2, 1),
                    end: dt.datetime = dt.datetime(2024, 3, 1)) -> DataFrame:
    df = changes(spark, root)
    return change_feed(state_before(df, start), state_before(df, end), KEY, VALUES)


def user_history_dimension(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Every user's dated versions. ``store`` holds the history; given again, the changes are merged into it."""
    return merge_history(changes(spark, root), store or scratch_path(spark, "user-history"), KEY, *ORDER, VALUES)


def strip_quotes(c):
    return F.regexp_replace(c, '"', "")


def cdc_gold_propagate(spark: SparkSession, root: str, files_per_batch: int | None = None, store: str | None = None) -> DataFrame:
    """Silver by stream (writing its change feed), then gold by a stream over that feed (``store`` as above)."""
    store = store or scratch_path(spark, "gold-users")
    feed, gold = f"{store}/feed", f"{store}/gold"
    silver_from_stream(spark, root, files_per_batch=files_per_batch, feed_root=feed, store=store)
    ingest.propagate_stream(spark, feed, gold, f"{store}/gold-checkpoint", KEY, VALUES,
                            transform={"address": strip_quotes})
    out = ingest.read_table_if_exists(spark, gold)
    if out is None:
        return spark.createDataFrame([], "id bigint, name string, address string, email string")
    return out.select(KEY, *VALUES)


def users_as_of(spark: SparkSession, root: str, as_of: dt.datetime = dt.datetime(2024, 2, 15, 12, 0, 0)) -> DataFrame:
    df = changes(spark, root).where(F.col("operation_date") <= ntz(as_of)).distinct()
    return current_state(df, KEY, ORDER, VALUES)


def latest_user_change(spark: SparkSession, root: str) -> DataFrame:
    return latest_rows_with_ties(changes(spark, root), KEY, "operation_date")


def user_table_versions(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Number every state the user table went through, one a delivery, and say what each changed.

    ``operators.versions.read_version`` reads any of them from ``store``, which must be a new folder."""
    return write_versions(changes(spark, root).distinct(), store or scratch_path(spark, "user-versions"), KEY, ORDER, VALUES, "file_name")


_LATEST_SQL = """
with c as (select distinct * from user_changes {where}),
w as (select id, arg_max(struct_pack(operation_date, change_seq, name, address, email, operation),
                         struct_pack(operation_date, change_seq)) as r
      from c where id is not null group by id)
select id, r.name as name, r.address as address, r.email as email from w where r.operation <> 'DELETE'
"""

CDC_SILVER_MERGE_SQL = _LATEST_SQL.format(where="")
USERS_AS_OF_SQL = _LATEST_SQL.format(where="where operation_date <= timestamp '2024-02-15 12:00:00'")
CDC_GOLD_PROPAGATE_SQL = """
select id, name, replace(address, '"', '') as address, email from (""" + CDC_SILVER_MERGE_SQL + """)
"""

LATEST_USER_CHANGE_SQL = """
with c as (select distinct * from user_changes)
select * from c where operation_date = (select max(operation_date) from c c2 where c2.id = c.id)
"""

CDC_CHANGE_FEED_SQL = """
with b as (""" + _LATEST_SQL.format(where="where operation_date < timestamp '2024-02-01 00:00:00'") + """),
a as (""" + _LATEST_SQL.format(where="where operation_date < timestamp '2024-03-01 00:00:00'") + """)
select a.id, a.name, a.address, a.email, 'insert' as _change_type from a where a.id not in (select id from b)
union all
select b.id, b.name, b.address, b.email, 'delete' from b where b.id not in (select id from a)
union all
select b.id, b.name, b.address, b.email, 'update_preimage' from b join a using (id)
  where b.name is distinct from a.name or b.address is distinct from a.address or b.email is distinct from a.email
union all
select a.id, a.name, a.address, a.email, 'update_postimage' from b join a using (id)
  where b.name is distinct from a.name or b.address is distinct from a.address or b.email is distinct from a.email
"""

USER_HISTORY_DIMENSION_SQL = """
with c as (select distinct on (id, operation_date) id, operation_date as t, coalesce(operation = 'DELETE', false) as gone, name, address, email
           from user_changes where id is not null and operation_date is not null order by id, operation_date, change_seq desc nulls last),
p as (select *, lag(gone, 1, true) over w as was_gone, lag(name) over w as n, lag(address) over w as a, lag(email) over w as e from c
      window w as (partition by id order by t)),
s as (select * from p where gone <> was_gone or (not gone and (name is distinct from n or address is distinct from a or email is distinct from e))),
v as (select *, lead(t) over (partition by id order by t) as until from s)
select id, row_number() over (partition by id order by t) as version_number, name, address, email, t as valid_from, until as valid_to,
  case when until is null then 'Y' else 'N' end as is_current
from v where not gone
"""
