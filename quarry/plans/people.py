"""People marts over ``payroll``: the workforce dimension and owner-name matching."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import elapsed_years
from quarry.functions.numbers import band
from quarry.functions.text import display_name, name_key
from quarry.operators.matching import tiered_match
from quarry.sources.tables import read_table

OPEN_END = dt.date(9999, 12, 31)

# Age bands: under 18, 18-20, then five-year bands 21-25 .. 56-60, then 61 and over.
AGE_EDGES = [18, 21] + list(range(26, 62, 5))
AGE_LABELS = ["<18", "18-20"] + [f"{lo}-{lo + 4}" for lo in range(21, 57, 5)] + ["61+"]

# Tenure bands in whole years, lower edges inclusive.
TENURE_EDGES = [1, 3, 5, 10]
TENURE_LABELS = ["<1", "1-3", "3-5", "5-10", "10+"]


def workforce(payroll: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per (company, employee) with age and tenure bands as of ``as_of``.

    Dates and exit reason are the greatest non-NULL value over the employee's rows. A NULL birth
    date leaves age and band NULL. Tenure runs from hire to the exit date, capped at ``as_of``.
    """
    people = payroll.groupBy("company", "employee").agg(
        F.max("birth_date").alias("birth_date"), F.max("hire_date").alias("hire_date"),
        F.max("exit_date").alias("exit_date"), F.max("exit_reason").alias("exit_reason"))
    day = F.lit(as_of)
    age = elapsed_years("birth_date", day)
    end = F.coalesce(F.col("exit_date"), F.lit(OPEN_END))
    tenure = elapsed_years("hire_date", F.least(end, day))
    return people.select(
        "company", "employee", "birth_date", age.alias("age"),
        band(age, AGE_EDGES, AGE_LABELS).alias("age_band"), "hire_date",
        tenure.alias("tenure_years"), band(tenure, TENURE_EDGES, TENURE_LABELS).alias("tenure_band"),
        (F.col("exit_date").isNotNull() & (F.col("exit_date") <= day)).alias("is_leaver"),
        "exit_reason", end.alias("end_date"))


def workforce_mart(spark: SparkSession, root: str, as_of: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    return workforce(read_table(spark, root, "payroll"), as_of)


def match_owners(owners: DataFrame, payroll: DataFrame, overrides: DataFrame | None = None) -> DataFrame:
    """Match each distinct owner name to a payroll employee (see :mod:`quarry.operators.matching`).
    The directory shows payroll names as 'Given Surnames'; both sides compare on the name key."""
    directory = (payroll.select("employee").distinct()
                 .select(name_key(display_name("employee")).alias("dir_key"),
                         F.col("employee").alias("matched_employee")))
    q = owners.select("owner").distinct().withColumn("owner_key", name_key("owner"))
    matched = tiered_match(q, "owner_key", directory, "dir_key", "matched_employee", overrides)
    return (q.join(matched, "owner_key", "left")
            .select("owner", "tier", "matched_employee",
                    F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates")))


def employee_name_match(spark: SparkSession, root: str) -> DataFrame:
    empty = spark.createDataFrame([], "owner_key string, dir_key string")
    return match_owners(read_table(spark, root, "deals"), read_table(spark, root, "payroll"), empty)



def turnover(payroll: DataFrame) -> DataFrame:
    """Headcount, joiners, leavers and turnover rate of each company and month of ``payroll``, also of months without any.

    Whoever has no hire date, or left before it, doesn't count. Days are counted per company and month first; headcounts are
    running sums over these counts.
    """
    months = payroll.agg(F.trunc(F.min("month_end"), "month").alias("first"), F.trunc(F.max("month_end"), "month").alias("last"))
    staff = workforce(payroll, OPEN_END).where("hire_date <= end_date")
    day = lambda c, joined, left: staff.select("company", F.trunc(c, "month").alias("month"), F.lit(joined).alias("joiners"), F.lit(left).alias("leavers"))
    grid = (payroll.select("company").distinct().join(F.broadcast(months))  # one row
            .select("company", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"), F.lit(0).alias("joiners"), F.lit(0).alias("leavers")))
    counts = (day("hire_date", 1, 0).unionByName(day("end_date", 0, 1)).unionByName(grid)
              .groupBy("company", "month").agg(F.sum("joiners").alias("joiners"), F.sum("leavers").alias("leavers")))
    so_far = Window.partitionBy("company").orderBy("month")
    end = F.sum(F.col("joiners") - F.col("leavers")).over(so_far)
    rows = counts.withColumn("headcount_end", end).join(F.broadcast(months)).where("month between first and last")
    start = F.col("headcount_end") - F.col("joiners") + F.col("leavers")
    mean = (start + F.col("headcount_end")) / 2
    return rows.select("company", "month", start.alias("headcount_start"), "joiners", "leavers", "headcount_end",
                       F.when(mean != 0, F.col("leavers") / mean).alias("turnover_rate"))


def staff_turnover(spark: SparkSession, root: str) -> DataFrame:
    return turnover(read_table(spark, root, "payroll"))


def assignments(timesheets: DataFrame) -> DataFrame:
    """Unbroken runs of months in which a person booked hours on a project, with the share of all hours booked in these months."""
    rows = timesheets.distinct().where(F.col("project").isNotNull() & (F.col("hours") > 0))
    booked = (rows.groupBy("company", name_key("employee").alias("employee"), "project", F.trunc("month_end", "month").alias("month"))
              .agg(F.sum("hours").alias("hours")))
    booked = booked.withColumn("all_hours", F.sum("hours").over(Window.partitionBy("company", "employee", "month")))
    place = F.row_number().over(Window.partitionBy("company", "employee", "project").orderBy("month"))
    run = F.year("month") * 12 + F.month("month") - place  # equal for months that follow each other
    runs = booked.withColumn("run", run).groupBy("company", "employee", "project", "run").agg(
        F.min("month").alias("start_date"), F.last_day(F.max("month")).alias("end_date"),
        F.sum("hours").cast("decimal(18,2)").alias("hours"), F.sum("all_hours").alias("all_hours"))
    return runs.select("company", "employee", "project", "start_date", "end_date", "hours",
                       (F.col("hours").cast("double") / F.col("all_hours").cast("double")).alias("share"))


def staff_assignments(spark: SparkSession, root: str) -> DataFrame:
    return assignments(read_table(spark, root, "timesheets"))


STAFF_TURNOVER_SQL = """
with p as (select company, employee, max(hire_date) as h, coalesce(max(exit_date), date '9999-12-31') as e from payroll group by all),
s as (select * from p where h <= e),
m as (select cast(unnest(generate_series(date_trunc('month', min(month_end)), date_trunc('month', max(month_end)), interval 1 month)) as date) as month from payroll),
g as (select company, month, cast(month + interval 1 month as date) as next from (select distinct company from payroll), m),
c as (select g.company, month, count(*) filter (h < month and e >= month) as headcount_start,
             count(*) filter (h >= month and h < next) as joiners, count(*) filter (e >= month and e < next) as leavers,
             count(*) filter (h < next and e >= next) as headcount_end
      from g left join s on s.company is not distinct from g.company group by all)
select *, case when headcount_start + headcount_end > 0 then leavers / ((headcount_start + headcount_end) / 2) end as turnover_rate from c
"""

STAFF_ASSIGNMENTS_SQL = """
with t as (select company, project, hours, date_trunc('month', month_end) as month,
             trim(regexp_replace(regexp_replace(strip_accents(lower(trim(employee))), '[^a-z0-9 ]', '', 'g'), ' {2,}', ' ', 'g')) as employee
           from (select distinct * from timesheets) where project is not null and hours > 0),
a as (select company, employee, month, sum(hours) as all_hours from t group by all),
b as (select company, employee, project, month, sum(hours) as hours from t group by all),
s as (select *, case when lag(month) over w = month - interval 1 month then 0 else 1 end as fresh from b
      window w as (partition by company, employee, project order by month)),
r as (select *, sum(fresh) over (partition by company, employee, project order by month) as run from s)
select r.company, r.employee, project, cast(min(r.month) as date) as start_date, last_day(max(r.month)) as end_date,
  cast(sum(hours) as decimal(18,2)) as hours, cast(sum(hours) as double) / cast(sum(all_hours) as double) as share
from r join a on a.company is not distinct from r.company and a.employee is not distinct from r.employee and a.month = r.month
group by r.company, r.employee, project, run
"""

WORKFORCE_MART_SQL = """
with p as (select company, employee, max(birth_date) as birth_date, max(hire_date) as hire_date,
                  max(exit_date) as exit_date, max(exit_reason) as exit_reason
           from payroll group by all),
c as (select *, cast(floor((date '2024-12-31' - birth_date) / 365.25) as int) as age,
             coalesce(exit_date, date '9999-12-31') as end_date,
             cast(floor((least(coalesce(exit_date, date '9999-12-31'), date '2024-12-31') - hire_date) / 365.25) as int) as tenure_years
      from p)
select company, employee, birth_date, age,
  case when age is null then null when age < 18 then '<18' when age < 21 then '18-20'
       when age >= 61 then '61+'
       else cast(21 + 5 * ((age - 21) // 5) as varchar) || '-' || cast(25 + 5 * ((age - 21) // 5) as varchar) end as age_band,
  hire_date, tenure_years,
  case when tenure_years is null then null when tenure_years < 1 then '<1' when tenure_years < 3 then '1-3'
       when tenure_years < 5 then '3-5' when tenure_years < 10 then '5-10' else '10+' end as tenure_band,
  exit_date is not null and exit_date <= date '2024-12-31' as is_leaver,
  exit_reason, end_date
from c
"""

EMPLOYEE_NAME_MATCH_SQL = """
with dir as (
  select distinct employee,
    trim(regexp_replace(regexp_replace(strip_accents(lower(trim(
      case when contains(employee, ',') then trim(split_part(employee, ',', 2)) || ' ' || trim(split_part(employee, ',', 1))
           else trim(employee) end))), '[^a-z0-9 ]', '', 'g'), ' {2,}', ' ', 'g')) as k
  from payroll),
d as (select k, min(employee) as employee from dir where k <> '' group by k),
o as (
  select owner, trim(regexp_replace(regexp_replace(strip_accents(lower(trim(owner))), '[^a-z0-9 ]', '', 'g'),
                                    ' {2,}', ' ', 'g')) as q
  from (select distinct owner from deals)),
c as (
  select o.owner, d.k, case when d.k = o.q then 1 when contains(d.k, o.q) then 3
                            when contains(o.q, d.k) then 4 else 5 end as tier
  from o join d on o.q <> '' and (d.k = o.q or contains(d.k, o.q) or contains(o.q, d.k)
     or (list_contains(string_split(d.k, ' '), string_split(o.q, ' ')[1])
         and list_contains(string_split(d.k, ' '), string_split(o.q, ' ')[-1])))),
b as (select owner, min(tier) as tier from c group by owner),
w as (select c.owner, c.tier, min(c.k) as k, count(distinct c.k) as n from c join b using (owner, tier)
      group by c.owner, c.tier)
select o.owner, cast(w.tier as int) as tier, d.employee as matched_employee,
       cast(coalesce(w.n, 0) as bigint) as candidates
from o left join w on w.owner = o.owner left join d on d.k = w.k
"""
