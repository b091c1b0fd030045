"""Hotel occupancy survey reports.

Each job reads the ``occupancy`` table (one cell per month, tourist point, category and residence)
and runs one :class:`~quarry.operators.reports.ReportSpec`. Copies of a cell count once; the
cell key is the de-duplication key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.reports import (
    WILDCARD,
    ReportSpec,
    blank_zeros,
    drop_empty_columns,
    drop_month_keep_rows,
    period_report,
    write_report_csv,
)
from quarry.session import scratch_path
from quarry.sources.files import read_delimited
from quarry.sources.tables import read_table

CELL_KEY = ("yyyymm", "tourist_point", "category", "residence")
SUM_MEASURES = ("travellers", "nights", "establishments", "rooms", "places", "staff")
MEAN_MEASURES = ("mean_stay", "occupancy_rate", "weekend_rate")


def occupancy(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "occupancy")


def monthly_report(spark: SparkSession, root: str, start: int = 202201, end: int | None = 202312,
                   region: str = WILDCARD, residence: str = "Resident", export_to: str | None = None) -> DataFrame:
    """Monthly sums and unweighted means per region and residence; an all-NULL sum is NULL.

    The request is validated before any data is read. The report is materialised once and
    exported as ';'-separated ISO-8859-1 text with decimal commas and empty cells for NULL
    (to ``export_to``, or a fresh folder under the checkpoint root)."""
    spec = ReportSpec(fields={"region": region, "residence": residence}, sums=SUM_MEASURES,
                      means=MEAN_MEASURES, start=start, end=end, null_sum="null", dedup_key=CELL_KEY)
    report = period_report(occupancy(spark, root), spec)
    stored = scratch_path(spark, "occupancy-report")
    report.write.mode("overwrite").parquet(stored)
    result = spark.read.parquet(stored)
    write_report_csv(export_columns(result), export_to or scratch_path(spark, "occupancy-report-csv"))
    return result


def exported_report(spark: SparkSession, root: str) -> DataFrame:
    """The monthly report as its readers get it: loaded from the exported files, with numbers as numbers again."""
    target = scratch_path(spark, "occupancy-report-csv")
    report = monthly_report(spark, root, export_to=target)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in report.schema)
    loaded = read_delimited(spark, target, schema, sep=";", encoding="ISO-8859-1", decimal_comma=True)
    return loaded.select(*report.columns)


def monthly_report_zero(spark: SparkSession, root: str, start: int = 202301, end: int | None = None,
                        category: str = WILDCARD, residence: str = "Non-resident") -> DataFrame:
    """Monthly travellers, nights and mean stay per category; an all-NULL sum is 0."""
    spec = ReportSpec(fields={"category": category, "residence": residence},
                      sums=("travellers", "nights"), means=("mean_stay",), start=start, end=end,
                      null_sum="zero", dedup_key=CELL_KEY)
    return period_report(occupancy(spark, root), spec)


def annual_report(spark: SparkSession, root: str, start_year: int = 2021,
                  region: str = WILDCARD) -> DataFrame:
    """The monthly report with its month column dropped (one row per month stays), zeros shown
    as empty and columns that end up empty everywhere removed."""
    measures = ["travellers", "nights", "staff"]
    spec = ReportSpec(fields={"region": region}, sums=tuple(measures), start=start_year * 100 + 1,
                      null_sum="zero", dedup_key=CELL_KEY)
    report = drop_month_keep_rows(period_report(occupancy(spark, root), spec))
    return drop_empty_columns(blank_zeros(report, measures), measures)


def static_report(spark: SparkSession, root: str, province: str = WILDCARD,
                  category: str = WILDCARD) -> DataFrame:
    """Establishments and mean occupancy per province and category over all periods."""
    spec = ReportSpec(fields={"province": province, "category": category},
                      sums=("establishments",), means=("occupancy_rate",), period="none",
                      null_sum="zero", dedup_key=CELL_KEY)
    return period_report(occupancy(spark, root), spec)


def cell_counts(spark: SparkSession, root: str, start: int = 202301, end: int = 202312,
                region: str = WILDCARD, category: str = WILDCARD) -> DataFrame:
    """Number of distinct survey cells per month, region and category."""
    spec = ReportSpec(fields={"region": region, "category": category}, count="n",
                      start=start, end=end, dedup_key=CELL_KEY)
    return period_report(occupancy(spark, root), spec)


def range_report(spark: SparkSession, root: str, start: int = 202301, end: int = 202412,
                 region: str | list[str] = ("Jinsel", "Dovrin", "Marisca"), category: str | list[str] = WILDCARD) -> DataFrame:
    """Least, greatest and mean occupancy rate per month, region and category, for one region or several."""
    spec = ReportSpec(fields={"region": region, "category": category}, lows=("occupancy_rate",),
                      highs=("occupancy_rate",), means=("occupancy_rate",), start=start, end=end, dedup_key=CELL_KEY)
    return period_report(occupancy(spark, root), spec).select(
        "year", "month", "region", "category", "min_occupancy_rate", "max_occupancy_rate",
        F.col("occupancy_rate").alias("mean_occupancy_rate"))


def _dedup_cte() -> str:
    return "with o as (select distinct * from occupancy)"


MONTHLY_REPORT_SQL = _dedup_cte() + """
select cast(yyyymm // 100 as int) as year, cast(yyyymm % 100 as int) as month, region, residence,
       cast(sum(travellers) as bigint) as travellers, cast(sum(nights) as bigint) as nights,
       cast(sum(establishments) as bigint) as establishments, cast(sum(rooms) as bigint) as rooms,
       cast(sum(places) as bigint) as places, cast(sum(staff) as bigint) as staff,
       avg(mean_stay) as mean_stay, avg(occupancy_rate) as occupancy_rate,
       avg(weekend_rate) as weekend_rate
from o
where yyyymm between 202201 and 202312 and residence = 'Resident' and region is not null
group by all
"""

MONTHLY_REPORT_ZERO_SQL = _dedup_cte() + """
select cast(yyyymm // 100 as int) as year, cast(yyyymm % 100 as int) as month, category, residence,
       coalesce(cast(sum(travellers) as bigint), 0) as travellers,
       coalesce(cast(sum(nights) as bigint), 0) as nights,
       avg(mean_stay) as mean_stay
from o
where yyyymm >= 202301 and residence = 'Non-resident' and category is not null
group by all
"""

STATIC_REPORT_SQL = _dedup_cte() + """
select province, category, coalesce(cast(sum(establishments) as bigint), 0) as establishments,
       avg(occupancy_rate) as occupancy_rate
from o
where province is not null and category is not null
group by all
"""

CELL_COUNTS_SQL = _dedup_cte() + """
select cast(yyyymm // 100 as int) as year, cast(yyyymm % 100 as int) as month, region, category,
       count(*) as n
from o
where yyyymm between 202301 and 202312 and region is not null and category is not null
group by all
"""

RANGE_REPORT_SQL = _dedup_cte() + """
select cast(yyyymm // 100 as int) as year, cast(yyyymm % 100 as int) as month, region, category,
       min(occupancy_rate) as min_occupancy_rate, max(occupancy_rate) as max_occupancy_rate,
       avg(occupancy_rate) as mean_occupancy_rate
from o
where yyyymm between 202301 and 202412 and region in ('Jinsel', 'Dovrin', 'Marisca')
group by all
"""

ANNUAL_REPORT_SQL = _dedup_cte() + """
, m as (
  select cast(yyyymm // 100 as int) as year, cast(yyyymm % 100 as int) as month, region,
         coalesce(cast(sum(travellers) as bigint), 0) as travellers,
         coalesce(cast(sum(nights) as bigint), 0) as nights,
         coalesce(cast(sum(staff) as bigint), 0) as staff
  from o where yyyymm >= 202101 and region is not null group by all)
select year, region, nullif(travellers, 0) as travellers, nullif(nights, 0) as nights,
       nullif(staff, 0) as staff
from m
"""


def export_columns(df: DataFrame) -> DataFrame:
    """Column order used by the exported files: keys first, then measures."""
    keys = [c for c in ("year", "month", "region", "province", "category", "residence") if c in df.columns]
    return df.select(*keys, *[F.col(c) for c in df.columns if c not in keys])
