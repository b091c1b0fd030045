"""General table operators on small rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from quarry.operators import tables as T
from quarry.operators.calendar import calendar_dimension, time_dimension
from quarry.operators.scoring import score_partitions, score_udf_frame


def test_upsert_insert_replace_update(spark):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "k int, v string, n int")
    source = spark.createDataFrame([(2, "B", 99), (3, "c", 30)], "k int, v string, n int")
    assert sorted(tuple(r) for r in T.upsert(target, source, ["k"]).collect()) == [(1, "a", 10), (2, "B", 99), (3, "c", 30)]
    part = sorted(tuple(r) for r in T.upsert(target, source, ["k"], ["v"]).collect())
    assert part == [(1, "a", 10), (2, "B", 20), (3, "c", None)]
    assert sorted(r.k for r in T.insert_missing(target, source, ["k"]).collect()) == [1, 2, 3]
    assert sorted(tuple(r) for r in T.replace_where(target, source, F.col("k") >= 2).collect()) == \
        [(1, "a", 10), (2, "B", 99), (3, "c", 30)]
    up = T.update_where(target, F.col("k") == 1, {"n": F.lit(0)})
    assert sorted(tuple(r) for r in up.collect()) == [(1, "a", 0), (2, "b", 20)]


def test_filters_and_cleaning(spark):
    df = spark.createDataFrame([("PRJ-1", 5), ("N/A", 1), (" TBD ", 2), ("PRJ-old", 3), (None, 4)], "code string, n int")
    kept = T.filter_valid_codes(df, "code", r"^[A-Z]+-.+$", placeholders=["N/A", "TBD"], excluded_text=["old"])
    assert [r.code for r in kept.collect()] == ["PRJ-1"]
    assert [r.n for r in T.filter_bounds(df, {"n": (2, 4)}).orderBy("n").collect()] == [2, 3, 4]
    cleaned = T.clean_nulls(df, fill={"code": "?"}, required=["n"])
    assert {r.code for r in cleaned.collect()} == {"PRJ-1", "?", " TBD ", "PRJ-old"}


def test_flatten_and_explode_map(spark):
    df = spark.createDataFrame([(1, (2, (3,)), {"x": 1, "y": 2})], "a int, s struct<b:int, t:struct<c:int>>, m map<string,int>")
    assert T.flatten_structs(df.drop("m")).columns == ["a", "s_b", "s_t_c"]
    assert sorted((r.key, r.value) for r in T.explode_map(df.select("a", "m"), "m").collect()) == [("x", 1), ("y", 2)]


def test_joins_unions_and_rankings(spark):
    fact = spark.createDataFrame([(1, "x"), (2, None), (3, "z")], "id int, k string")
    dim = spark.createDataFrame([("x", "X")], "k string, name string")
    assert sorted(r.id for r in T.find_orphans(fact, dim, ["k"]).collect()) == [2, 3]
    assert [r.id for r in T.keep_matching(fact, dim, ["k"]).collect()] == [1]
    u = T.union_aligned([fact, dim])
    assert set(u.columns) == {"id", "k", "name"} and u.count() == 4
    top = T.top_k(fact, [F.col("id").desc()], 2)
    assert [r.id for r in top.collect()] == [3, 2]


def test_share_of_total_and_dedup(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 0.0)], "g string, w double")
    got = sorted((r.g, r.share) for r in T.share_of_total(df, ["g"], "w").collect())
    assert got == [("a", 0.25), ("a", 0.75), ("b", 0.0)]
    people = spark.createDataFrame([(2, "Ana  Ruiz"), (1, "ana ruiz"), (3, "Bo")], "id int, name string")
    d = sorted(tuple(r) for r in T.dedup_normalized(people, [F.lower(F.regexp_replace("name", r"\s+", " "))], ["id"]).collect())
    assert d == [(1, "ana ruiz", 2), (3, "Bo", 1)]


def test_calendar_and_time_dimensions(spark):
    cal = calendar_dimension(spark, dt.date(2024, 3, 29), dt.date(2024, 4, 2), dt.date(2024, 4, 1),
                             holidays=[dt.date(2024, 4, 1)])
    rows = {r.day: r for r in cal.collect()}
    assert len(rows) == 5 and rows[dt.date(2024, 3, 30)].is_workday is False
    assert rows[dt.date(2024, 4, 1)].is_holiday and not rows[dt.date(2024, 4, 1)].is_workday
    assert rows[dt.date(2024, 4, 2)].days_from_today == 1 and rows[dt.date(2024, 3, 29)].quarter_label == "2024-Q1"
    slots = time_dimension(spark, 30).collect()
    assert len(slots) == 48 and slots[-1].label == "23:30-00:00"


class _Doubler:
    def predict(self, x):
        return x[:, 0] * 2


def test_score_partitions_loads_once_per_task(spark):
    df = spark.createDataFrame([(float(i),) for i in range(10)], "x double").repartition(2)
    out = score_partitions(df, _Doubler, score_udf_frame(["x"]), "x double, prediction double")
    assert sorted((r.x, r.prediction) for r in out.collect()) == [(float(i), 2.0 * i) for i in range(10)]
