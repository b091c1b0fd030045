"""Project master jobs: status, month pieces, hierarchy, access lists, history, orphan hours."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import name_key, split_list
from quarry.operators.history import snapshot_on_month_end
from quarry.operators.hierarchy import ancestors, flatten_levels, with_descendants
from quarry.operators.ledger import profit_and_loss
from quarry.operators.reshape import explode_members
from quarry.operators.settlement import settle
from quarry.operators.tables import star_join, with_own_key
from quarry.session import scratch_path
from quarry.sources.tables import read_table

PROJECT_COLUMNS = ["project_id", "code", "name", "parent_id", "client_id", "company", "inactive",
                   "owners", "start_date", "end_date"]


def projects(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "projects")


def mark_ended_inactive(df: DataFrame, as_of: dt.date) -> DataFrame:
    """``inactive`` becomes true where the end date is before ``as_of``; all else unchanged."""
    ended = F.col("end_date") < F.lit(as_of)
    return df.withColumn("inactive", F.when(ended, F.lit(True)).otherwise(F.col("inactive")))


def project_status_update(spark: SparkSession, root: str, as_of: dt.date = dt.date(2024, 6, 30)) -> DataFrame:
    return mark_ended_inactive(projects(spark, root), as_of).select(*PROJECT_COLUMNS)


def month_pieces(df: DataFrame, open_end: dt.date) -> DataFrame:
    """One row per overlapping calendar month of [start_date, end_date], clipped at both ends.

    A NULL end is open and clipped at ``open_end``; ranges ending before they start give nothing.
    """
    end = F.coalesce(F.col("end_date"), F.lit(open_end))
    valid = df.where(F.col("start_date").isNotNull() & (end >= F.col("start_date")))
    months = F.sequence(F.trunc("start_date", "month"), F.trunc(end, "month"), F.expr("interval 1 month"))
    exploded = valid.select("project_id", "start_date", end.alias("_end"), F.explode(months).alias("month"))
    piece_start = F.greatest(F.col("start_date"), F.col("month"))
    piece_end = F.least(F.col("_end"), F.last_day("month"))
    return exploded.select("project_id", "month", piece_start.alias("piece_start"),
                           piece_end.alias("piece_end"),
                           (F.datediff(piece_end, piece_start) + 1).cast("int").alias("days"))


def project_months(spark: SparkSession, root: str, open_end: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    return month_pieces(projects(spark, root), open_end)


def project_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """Depth and four padded level columns per project, following parents up to six steps."""
    return flatten_levels(projects(spark, root), levels=4, max_steps=6)


def access_list(df: DataFrame) -> DataFrame:
    """Distinct (project_id, principal) from the owner lists of each project and its ancestors."""
    owners = df.select("project_id", F.explode(split_list("owners", lower=True)).alias("principal"))
    anc = ancestors(df).select(F.col("node").alias("project_id"), F.col("ancestor").alias("owner_project"))
    self_rows = df.select("project_id", F.col("project_id").alias("owner_project"))
    scope = self_rows.unionByName(anc)
    inherited = (scope.join(owners.withColumnRenamed("project_id", "owner_project"), "owner_project")
                 .select("project_id", "principal"))
    return inherited.distinct()


def project_access_list(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The access table, written (to ``target`` or a fresh folder) for row filters to read."""
    path = target or scratch_path(spark, "project-access")
    access_list(projects(spark, root)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def hours_fact(timesheets: DataFrame, projects: DataFrame, payroll: DataFrame) -> DataFrame:
    """Distinct timesheet rows with the booked and the rebilled project, both from the active ones, and the grade.

    Of several grades in a month, the last in byte order counts."""
    active = with_own_key(projects.where(~F.col("inactive")), "code")
    grades = (payroll.groupBy("company", "month_end", name_key("employee").alias("name_key"))
              .agg(F.max("grade").alias("grade")))
    rows = timesheets.distinct()
    roles = [(active, {role: "code"}, {f"{role}_id": "project_id", f"{role}_name": "name", f"{role}_company": "company"})
             for role in ("project", "rebill_project")]
    pay = (grades, {"company": "company", "month_end": "month_end", "name_key": "name_key"}, {"grade": "grade"})
    return star_join(rows.withColumn("name_key", name_key("employee")), [*roles, pay]).drop("name_key")


def project_hours_fact(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The fact table of booked hours, written to ``target`` or a fresh folder."""
    path = target or scratch_path(spark, "project-hours")
    hours_fact(read_table(spark, root, "timesheets"), projects(spark, root), read_table(spark, root, "payroll")) \
        .write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def rebilled_hours(timesheets: DataFrame) -> DataFrame:
    """Hours booked on each project, and those that rest there after all rebilled hours have been passed on."""
    rows = timesheets.distinct().where(F.col("project").isNotNull() & (F.col("hours") > 0))
    flows = rows.select(F.col("project").alias("source"), F.coalesce("rebill_project", "project").alias("target"), F.col("hours").alias("amount"))
    return settle(flows).toDF("project", "booked_hours", "settled_hours")


def rebilled_hours_settlement(spark: SparkSession, root: str) -> DataFrame:
    return rebilled_hours(read_table(spark, root, "timesheets"))


def margins(df: DataFrame, results: DataFrame, timesheets: DataFrame) -> DataFrame:
    """Ebitda and hours of each project, alone and with all projects below it.

    Both are summed per code before they meet the project tree, so a busy project costs one row there."""
    ebitda = results.groupBy(F.col("project").alias("code")).agg(F.sum("ebitda").alias("own_ebitda"))
    hours = timesheets.distinct().groupBy(F.col("project").alias("code")).agg(F.sum("hours").alias("own_hours"))
    sums = ["own_ebitda", "own_hours"]
    own = with_own_key(df, "code").select("project_id", "code").join(ebitda, "code", "left").join(hours, "code", "left")
    own = df.select("project_id").join(own, "project_id", "left").select(
        "project_id", *[F.coalesce(c, F.lit(0)).cast("decimal(18,2)").alias(c) for c in sums])
    total = (with_descendants(df).join(own.withColumnRenamed("project_id", "member"), "member").groupBy(F.col("node").alias("project_id"))
             .agg(*[F.sum(c).cast("decimal(18,2)").alias(c.replace("own", "total")) for c in sums]))
    return own.join(total, "project_id")


def project_margin(spark: SparkSession, root: str) -> DataFrame:
    results = profit_and_loss(read_table(spark, root, "ledger"), read_table(spark, root, "accounts"), keep=("project",))
    return margins(projects(spark, root), results, read_table(spark, root, "timesheets"))


def project_owners(spark: SparkSession, root: str) -> DataFrame:
    """One row per project and person on its owner list; a project without owners gives none."""
    members = F.transform(split_list("owners"), lambda e: F.struct(e.alias("owner"), F.split_part(e, F.lit("@"), F.lit(2)).alias("domain")))
    return explode_members(projects(spark, root).withColumn("members", members), ["project_id", "name", "company"], "members",
                           ["owner", "domain"])


def visible_ledger_lines(ledger: DataFrame, projects_df: DataFrame, principal: str,
                         administrators: list[str]) -> DataFrame:
    """Distinct ledger lines a principal may see: all for administrators, otherwise the lines
    of projects whose access list holds the principal. A query filter, not enforcement."""
    who = principal.strip().lower()
    lines = ledger.dropDuplicates(["line_id"])
    if who in {a.strip().lower() for a in administrators}:
        return lines
    grants = access_list(projects_df).where(F.col("principal") == who)
    codes = projects_df.join(grants, "project_id", "left_semi").select(F.col("code").alias("project")).distinct()
    return lines.join(codes, "project", "left_semi").select(*ledger.columns)


def ledger_row_access(spark: SparkSession, root: str, principal: str | None = None,
                      administrators: tuple = ("finance.admin@example.com",)) -> DataFrame:
    """Lines visible to one principal. By default the principal is the first owner (in byte
    order) found on any project, so the filter is exercised on real grants."""
    proj = projects(spark, root)
    if principal is None:
        first = (proj.select(F.explode(split_list("owners")).alias("p"))
                 .agg(F.min("p").alias("p")).first())
        principal = first["p"] if first and first["p"] else "nobody@example.com"
    return visible_ledger_lines(read_table(spark, root, "ledger"), proj, principal, list(administrators))


def unknown_project_hours(spark: SparkSession, root: str) -> DataFrame:
    """Distinct timesheet rows whose project code matches no project (NULL codes included)."""
    ts = read_table(spark, root, "timesheets")
    codes = projects(spark, root).select(F.col("code").alias("project")).where(F.col("project").isNotNull()).distinct()
    return ts.join(codes, "project", "left_anti").select(*ts.columns).distinct()


def project_history_snapshot(spark: SparkSession, root: str,
                             run_dates: tuple = (dt.date(2024, 1, 31), dt.date(2024, 2, 15),
                                                 dt.date(2024, 2, 29), dt.date(2024, 2, 29))) -> DataFrame:
    """Run the month-end snapshot on each date against the current master into a new history."""
    history = scratch_path(spark, "project-history")
    current = projects(spark, root)
    wrote = False
    for day in run_dates:
        wrote = snapshot_on_month_end(current, history, day) or wrote
    if not wrote:
        return current.where(F.lit(False)).select(F.lit(None).cast("date").alias("snapshot_date"), *PROJECT_COLUMNS)
    return spark.read.parquet(history).select("snapshot_date", *PROJECT_COLUMNS)


PROJECT_STATUS_UPDATE_SQL = """
select project_id, code, name, parent_id, client_id, company,
       case when end_date < date '2024-06-30' then true else inactive end as inactive,
       owners, start_date, end_date
from projects
"""

PROJECT_MONTHS_SQL = """
with p as (select project_id, start_date, coalesce(end_date, date '2024-12-31') as e from projects
           where start_date is not null and coalesce(end_date, date '2024-12-31') >= start_date),
m as (select project_id, start_date, e,
             unnest(generate_series(date_trunc('month', start_date), date_trunc('month', e), interval 1 month))::date as month
      from p)
select project_id, month, greatest(start_date, month) as piece_start,
       least(e, last_day(month)) as piece_end,
       cast(least(e, last_day(month)) - greatest(start_date, month) + 1 as int) as days
from m
"""

UNKNOWN_PROJECT_HOURS_SQL = """
select distinct * from timesheets t
where not exists (select 1 from projects p where p.code = t.project)
"""

PROJECT_HIERARCHY_SQL = """
with recursive e as (
  select c.project_id as child, c.parent_id as parent from projects c
  join projects p on p.project_id = c.parent_id),
a as (
  select child as node, parent as anc, 1 as d from e
  union all
  select a.node, e.parent, a.d + 1 from a join e on e.child = a.anc where a.d < 6),
w as (select node, max(d) as depth from a group by node)
select p.project_id, cast(coalesce(w.depth, 0) as int) as depth,
  case when coalesce(w.depth, 0) = 0 then p.project_id else
    (select anc from a where a.node = p.project_id and a.d = greatest(least(w.depth, 4), 1)) end as level_1_id,
  case when coalesce(w.depth, 0) = 0 then p.project_id else
    (select anc from a where a.node = p.project_id and a.d = greatest(least(w.depth, 4) - 1, 1)) end as level_2_id,
  case when coalesce(w.depth, 0) = 0 then p.project_id else
    (select anc from a where a.node = p.project_id and a.d = greatest(least(w.depth, 4) - 2, 1)) end as level_3_id,
  case when coalesce(w.depth, 0) = 0 then p.project_id else
    (select anc from a where a.node = p.project_id and a.d = greatest(least(w.depth, 4) - 3, 1)) end as level_4_id
from projects p left join w on w.node = p.project_id
"""

PROJECT_ACCESS_LIST_SQL = """
with recursive e as (
  select c.project_id as child, c.parent_id as parent from projects c
  join projects p on p.project_id = c.parent_id),
a as (
  select project_id as node, project_id as anc from projects
  union
  select a.node, e.parent from a join e on e.child = a.anc),
o as (select project_id, lower(trim(unnest(string_split(owners, ',')))) as principal from projects)
select distinct a.node as project_id, o.principal
from a join o on o.project_id = a.anc
where o.principal <> ''
"""

PROJECT_HISTORY_SNAPSHOT_SQL = """
select d.snapshot_date, p.*
from (values (date '2024-01-31'), (date '2024-02-29')) d(snapshot_date) cross join projects p
"""

LEDGER_ROW_ACCESS_SQL = """
with recursive e as (
  select c.project_id as child, c.parent_id as parent from projects c
  join projects p on p.project_id = c.parent_id),
a as (
  select project_id as node, project_id as anc from projects
  union
  select a.node, e.parent from a join e on e.child = a.anc),
o as (select project_id, lower(trim(unnest(string_split(owners, ',')))) as principal from projects),
who as (select min(principal) as p from o where principal <> ''),
codes as (select distinct pr.code from a join o on o.project_id = a.anc join projects pr on pr.project_id = a.node
          where o.principal = (select p from who))
select distinct on (line_id) * from ledger where project in (select code from codes)
"""

PROJECT_HOURS_FACT_SQL = """
with p as (select code, any_value(project_id) as i, any_value(name) as n, any_value(company) as c
           from projects where inactive = false group by code having count(*) = 1),
k as (select company, month_end, {key} as k, max(grade) as grade from payroll group by all),
t as (select distinct * from timesheets)
select t.*, a.i as project_id, a.n as project_name, a.c as project_company, b.i as rebill_project_id,
       b.n as rebill_project_name, b.c as rebill_project_company, k.grade
from t left join p a on a.code = t.project left join p b on b.code = t.rebill_project
left join k on k.company = t.company and k.month_end = t.month_end and k.k = {tkey}
""".format(**{n: f"trim(regexp_replace(regexp_replace(strip_accents(lower(trim({c}))), '[^\\p{{L}}\\p{{N}} ]', '', 'g'), ' +', ' ', 'g'))"
              for n, c in (("key", "employee"), ("tkey", "t.employee"))})

PROJECT_OWNERS_SQL = """
with p as (select project_id, name, company, unnest(string_split(owners, ',')) as s from projects where owners is not null)
select project_id, name, company, lower(trim(s)) as owner, split_part(lower(trim(s)), '@', 2) as domain
from p where trim(s) <> ''
"""

PROJECT_MARGIN_SQL = """
with recursive u as (select code from projects group by code having count(*) = 1),
l as (select distinct on (line_id) * from ledger),
e as (select project, sum(case account_class when 'income' then amount when 'expenses' then amount when 'extraordinary' then amount
                          when 'impairments' then -amount else 0 end) as v from l left join accounts using (account) group by project),
h as (select project, sum(hours) as v from (select distinct * from timesheets) group by project),
o as (select project_id, parent_id, coalesce(e.v, 0) as e, coalesce(h.v, 0) as h
      from projects left join u using (code) left join e on e.project = u.code left join h on h.project = u.code),
c as (select project_id as node, project_id as member from projects
      union select o.parent_id, c.member from c join o on o.project_id = c.node join projects p on p.project_id = o.parent_id)
select n.project_id, cast(n.e as decimal(18,2)) as own_ebitda, cast(n.h as decimal(18,2)) as own_hours,
       cast(sum(m.e) as decimal(18,2)) as total_ebitda, cast(sum(m.h) as decimal(18,2)) as total_hours
from o n join c on c.node = n.project_id join o m on m.project_id = c.member group by all
"""
