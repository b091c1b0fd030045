"""Chart of accounts and customer dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import name_key
from quarry.operators.calendar import calendar_dimension
from quarry.operators.keys import append_new_members, ordered_index
from quarry.session import checkpoint_root, path_exists
from quarry.sources.tables import read_table

# Account classes in reporting order; the position (1-based) is the first two sort-code digits.
ACCOUNT_CLASS_ORDER = ["income", "expenses", "amortisation", "provisions", "financial",
                       "extraordinary", "impairments", "work_in_progress", "balance"]


def _level_rank(accounts: DataFrame, level: str) -> DataFrame:
    """Dense rank of each distinct non-NULL value of ``level`` in byte order, over all
    accounts. Ranks distinct values only, so the ordered step sees one row per value."""
    values = accounts.select(F.col(level).alias("value")).where(F.col("value").isNotNull()).distinct()
    return ordered_index(values, ["value"], name="rank", partitions=1).select(
        F.col("value").alias(level), F.col("rank").alias(f"{level}_rank"))


def sort_codes(accounts: DataFrame) -> DataFrame:
    """8-digit sort code: class position, then the ranks of group, heading and subheading,
    two digits each; a NULL level gives '00'."""
    class_pos = F.array_position(F.array(*[F.lit(c) for c in ACCOUNT_CLASS_ORDER]), F.col("account_class"))
    out = accounts
    for level in ("account_group", "heading", "subheading"):
        out = out.join(_level_rank(accounts, level), level, "left")

    def two(c):
        digits = F.lpad(F.coalesce(c, F.lit(0)).cast("string"), 2, "0")
        return F.when(F.coalesce(c, F.lit(0)) < 100, digits).otherwise(F.raise_error(F.lit("a level has over 99 values")).cast("string"))

    code = F.concat(two(class_pos), two(F.col("account_group_rank")), two(F.col("heading_rank")),
                    two(F.col("subheading_rank")))
    return out.select("account", code.alias("sort_code"))


def account_sort_codes(spark: SparkSession, root: str) -> DataFrame:
    return sort_codes(read_table(spark, root, "accounts"))


def name_years(ledger: DataFrame, column: str) -> DataFrame:
    """Normalised names of ``column`` with the first posting year, one row per name."""
    return (ledger.select(name_key(column).alias("name"), F.year("posting_date").alias("year"))
            .where(F.col("name").isNotNull())
            .groupBy("name").agg(F.min("year").alias("first_year")))


def customer_keys(ledger: DataFrame) -> DataFrame:
    return name_years(ledger, "customer").withColumnRenamed("name", "customer_name")


def stored_names(ledger: DataFrame, column: str, path: str) -> DataFrame:
    """The dimension (key, name, first_year) stored at ``path``, after adding the names of ``column`` that it lacks.

    New names are numbered after the stored ones, year by year in name order. Stored rows are never written again,
    so a key once given stays.
    """
    spark, schema = ledger.sparkSession, "key bigint, name string, first_year int"
    if not path_exists(spark, path):
        spark.createDataFrame([], schema).write.parquet(path)
    checkpoint_root(spark)
    names = name_years(ledger, column)
    fresh = names.join(spark.read.schema(schema).parquet(path), "name", "left_anti").checkpoint()
    for year in sorted(r["first_year"] for r in fresh.select("first_year").distinct().collect()):
        top = spark.read.schema(schema).parquet(path).agg(F.max("key")).first()[0] or 0
        numbered = ordered_index(fresh.where(F.col("first_year") == year), ["name"], name="key", start=top + 1)
        numbered.select("key", "name", "first_year").write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def build_customer_dimension(ledger: DataFrame, base_year: int, new_years: list[int]) -> DataFrame:
    """Numbers names seen in ``base_year`` 1..k in byte order, then appends each later year's
    new names after the existing ones; existing rows are never updated."""
    keys = customer_keys(ledger.where(F.year("posting_date").isin([base_year] + list(new_years))))
    dim = ordered_index(keys.where(F.col("first_year") == base_year), ["customer_name"],
                        name="customer_key")
    dim = dim.select("customer_key", "customer_name", F.col("first_year").cast("int"))
    for year in new_years:
        arrivals = keys.where(F.col("first_year") == year)
        dim = append_new_members(dim, arrivals, "customer_name", "customer_key",
                                 extra={"first_year": year})
        dim = dim.select("customer_key", "customer_name", F.col("first_year").cast("int"))
    return dim


def customer_dimension(spark: SparkSession, root: str) -> DataFrame:
    return build_customer_dimension(read_table(spark, root, "ledger"), 2023, [2024])


ACCOUNT_SORT_CODES_SQL = """
with g as (select account_group as v, dense_rank() over (order by account_group) as r
           from (select distinct account_group from accounts where account_group is not null)),
h as (select heading as v, dense_rank() over (order by heading) as r
      from (select distinct heading from accounts where heading is not null)),
s as (select subheading as v, dense_rank() over (order by subheading) as r
      from (select distinct subheading from accounts where subheading is not null))
select a.account,
  lpad(cast(coalesce(list_position(['income', 'expenses', 'amortisation', 'provisions', 'financial',
       'extraordinary', 'impairments', 'work_in_progress', 'balance'], a.account_class), 0) as varchar), 2, '0')
  || lpad(cast(coalesce(g.r, 0) as varchar), 2, '0') || lpad(cast(coalesce(h.r, 0) as varchar), 2, '0')
  || lpad(cast(coalesce(s.r, 0) as varchar), 2, '0') as sort_code
from accounts a left join g on g.v = a.account_group left join h on h.v = a.heading
left join s on s.v = a.subheading
"""

CUSTOMER_DIMENSION_SQL = """
with k as (
  select trim(regexp_replace(regexp_replace(strip_accents(lower(trim(customer))), '[^a-z0-9 ]', '', 'g'),
                             ' {2,}', ' ', 'g')) as customer_name,
         year(posting_date) as y
  from ledger where year(posting_date) in (2023, 2024)),
f as (select customer_name, min(y) as first_year from k where customer_name <> '' group by 1),
old as (select customer_name, first_year, row_number() over (order by customer_name) as customer_key
        from f where first_year = 2023)
select cast(customer_key as bigint) as customer_key, customer_name, cast(first_year as int) as first_year from old
union all
select cast((select count(*) from old) + row_number() over (order by customer_name) as bigint),
       customer_name, cast(first_year as int)
from f where first_year = 2024
"""


def ledger_calendar(spark: SparkSession, root: str, as_of: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Calendar days over the ledger's posting range with the number of distinct lines and the
    posted amount per day (0 on days without postings)."""
    led = read_table(spark, root, "ledger").dropDuplicates(["line_id"])
    r = led.agg(F.min("posting_date").alias("lo"), F.max("posting_date").alias("hi")).first()
    if r["lo"] is None:
        return spark.createDataFrame([], "day date, year_month string, is_workday boolean, lines bigint, "
                                         "amount decimal(28,2)")
    cal = calendar_dimension(spark, r["lo"], r["hi"], as_of)
    per_day = led.groupBy(F.col("posting_date").alias("day")).agg(F.count(F.lit(1)).alias("lines"),
                                                                  F.sum("amount").alias("amount"))
    return (cal.join(per_day, "day", "left")
            .select("day", "year_month", "is_workday", F.coalesce("lines", F.lit(0)).alias("lines"),
                    F.coalesce("amount", F.lit(0)).cast("decimal(28,2)").alias("amount")))


LEDGER_CALENDAR_SQL = """
with l as (select distinct on (line_id) * from ledger),
d as (select unnest(generate_series((select min(posting_date) from l), (select max(posting_date) from l),
                                    interval 1 day))::date as day),
p as (select posting_date as day, count(*) as lines, sum(amount) as amount from l group by 1)
select d.day, strftime(d.day, '%Y-%m') as year_month, dayofweek(d.day) not in (0, 6) as is_workday,
       coalesce(p.lines, 0) as lines, cast(coalesce(p.amount, 0) as decimal(28,2)) as amount
from d left join p using (day)
"""
