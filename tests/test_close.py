"""The monthly close: groups balance, keys last, closing again and empty reloads."""

import datetime as dt

from quarry.operators.reload import reload_months, write_partitioned
from quarry.plans import chart
from quarry.sources.tables import read_table


def test_new_names_follow_the_stored_ones(spark, tmp_path):
    rows = [("Zoe", dt.date(2023, 1, 1)), ("zoé ", dt.date(2024, 1, 1)), (None, dt.date(2023, 1, 1)), ("Bob", dt.date(2023, 5, 1))]
    path, schema = str(tmp_path / "names"), "customer string, posting_date date"
    keys = {r["name"]: r["key"] for r in chart.stored_names(spark.createDataFrame(rows, schema), "customer", path).collect()}
    assert keys == {"bob": 1, "zoe": 2}
    more = spark.createDataFrame([*rows, ("Ann", dt.date(2024, 1, 1))], schema)
    assert {r["name"]: r["key"] for r in chart.stored_names(more, "customer", path).collect()} == keys | {"ann": 3}


def test_an_empty_reload_empties_its_month_only(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = spark.createDataFrame([(1, dt.date(2024, 4, 3)), (2, dt.date(2024, 5, 3))], "n int, day date")
    write_partitioned(rows, path, "day")
    reload_months(rows.where("n > 5"), path, "day", dt.date(2024, 5, 1))
    assert [r["n"] for r in spark.read.parquet(path).collect()] == [1]
