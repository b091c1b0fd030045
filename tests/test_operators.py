"""Operator behaviour on small rows built here, including odd ones (NULLs, ties, repeats)."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import series as S
from quarry.operators import stats
from quarry.operators.keys import ordered_index
from quarry.operators.matching import tiered_match
from quarry.plans.trips import dropoff_features, pickup_features
from quarry.sources.services import RateLimited, enrich_by_key, fetch_with_retry, read_paged
from quarry.sources.tables import write_clustered


def test_kolmogorov_and_chi2_tail_values():
    # Reference values of the Kolmogorov and chi-square survival functions.
    assert math.isclose(stats.kolmogorov_sf(1.0), 0.26999967, abs_tol=1e-6)
    assert math.isclose(stats.kolmogorov_sf(1.36), 0.04943, abs_tol=1e-4)
    assert math.isclose(stats.chi2_sf(3.841458820694124, 1), 0.05, abs_tol=1e-9)
    assert math.isclose(stats.chi2_sf(11.070497693516351, 5), 0.05, abs_tol=1e-9)
    assert math.isclose(stats.chi2_sf(0.0, 3), 1.0)


def test_chi2_statistic_with_and_without_yates(spark):
    rows = [("two", "u", 10, 20), ("two", "v", 30, 40), ("three", "u", 10, 20), ("three", "v", 30, 40), ("three", "w", 5, 0),
            ("one", "u", 3, 4)]
    got = {r.column: r for r in stats.chi2_statistic(spark.createDataFrame(rows, "column string, value string, ca long, cb long")).collect()}
    assert got["two"].dof == 1 and math.isclose(got["two"].chi2, 0.44642857142857145, rel_tol=1e-9)
    observed = np.array([[10, 30, 5], [20, 40, 0]])
    expected = observed.sum(1, keepdims=True) * observed.sum(0) / observed.sum()
    assert got["three"].dof == 2 and math.isclose(got["three"].chi2, ((observed - expected) ** 2 / expected).sum(), rel_tol=1e-9)
    assert (got["one"].chi2, got["one"].dof) == (0.0, 0)


def test_time_filter_keeps_whole_windows_only(spark):
    day = dt.datetime(2024, 1, 1)
    rows = [(i, day + dt.timedelta(minutes=7 * i), day + dt.timedelta(minutes=7 * i + 5), 10.0 + i, 1, 2) for i in range(60)]
    feed = spark.createDataFrame(rows, "trip_id long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
                                       "fare_amount double, pickup_zip int, dropoff_zip int")
    start, end = day + dt.timedelta(hours=2), day + dt.timedelta(hours=5)
    for features, time, length in ((pickup_features, "tpep_pickup_datetime", 60), (dropoff_features, "tpep_dropoff_datetime", 30)):
        whole = {tuple(r) for r in features(feed).collect() if start + dt.timedelta(minutes=length) <= r[time] <= end}
        assert whole and {tuple(r) for r in features(feed, start, end).collect()} == whole


def test_quantiles_and_archive_split_a_frequent_value(spark, tmp_path):
    rows = spark.range(4000).select(F.when(F.col("id") < 3900, 1.0).otherwise(F.col("id").cast("double")).alias("x"))
    q = {r["p"]: r["q"] for r in stats.exact_quantiles(stats.long_values(rows, ["x"]), [0.5, 0.99]).collect()}
    assert q[0.5] == 1.0 and math.isclose(q[0.99], np.quantile(np.r_[np.ones(3900), np.arange(3900, 4000)], 0.99))
    trips = spark.range(4000).select(F.lit("m").alias("month"), F.lit(7).alias("zip"), "id")
    write_clustered(trips, str(tmp_path / "t"), "month", ["zip", "id"], files_per_partition=4)
    files = spark.read.parquet(str(tmp_path / "t")).groupBy(F.input_file_name()).count().collect()
    assert len(files) == 4 and max(r["count"] for r in files) < 2000


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 10]] + [(None,)], "x double")
    q = {r["p"]: r["q"] for r in stats.exact_quantiles(stats.long_values(df, ["x"]), [0.25, 0.5, 0.9]).collect()}
    assert q == pytest.approx({0.25: 2.0, 0.5: 3.0, 0.9: 7.6})


def test_ordered_index_is_dense_and_ordered(spark):
    df = spark.createDataFrame([(k,) for k in ["b", "a", "d", "c", "e"]], "k string").repartition(3)
    rows = ordered_index(df, ["k"], name="i", start=1, partitions=4).orderBy("i").collect()
    assert [(r.k, r.i) for r in rows] == [("a", 1), ("b", 2), ("c", 3), ("d", 4), ("e", 5)]


def test_tiered_match_tiers_and_candidate_counts(spark):
    # Made-up names for the test.
    q = spark.createDataFrame([("ana ruiz",), ("ruiz",), ("ana maria ruiz lopez",), ("zed",), ("ana lopez",)], "q string")
    d = spark.createDataFrame([("ana ruiz", "Ruiz, Ana"), ("ana ruiz lopez", "Ruiz Lopez, Ana"),
                               ("maria ruiz", "Ruiz, Maria")], "k string, label string")
    got = {r.q: (r.tier, r.label, r.candidates) for r in tiered_match(q, "q", d, "k", "label").collect()}
    assert got["ana ruiz"] == (1, "Ruiz, Ana", 1)
    assert got["ruiz"] == (3, "Ruiz, Ana", 3)
    assert got["ana maria ruiz lopez"] == (4, "Ruiz, Maria", 1)
    assert got["zed"] == (None, None, 0)
    assert got["ana lopez"] == (5, "Ruiz Lopez, Ana", 1)


def test_holt_matches_recursion():
    y = np.array([3.0, 5.0, 4.0, 8.0, 9.0])
    level, trend = 3.0, 2.0
    for t in range(1, 5):
        prev = level
        level = 0.8 * y[t] + 0.2 * (level + trend)
        trend = 0.2 * (level - prev) + 0.8 * trend
    assert S.holt(y, 0.8, 0.2, 2) == pytest.approx([level + trend, level + 2 * trend])


def test_pacf_of_ar1_cuts_off():
    rng = np.random.default_rng(1)
    y = np.zeros(2000)
    for t in range(1, len(y)):
        y[t] = 0.6 * y[t - 1] + rng.normal()
    p = S.pacf_durbin_levinson(S.acf(y, 3), 3)
    assert abs(p[1] - 0.6) < 0.05 and abs(p[2]) < 0.06


def test_paged_reader_retries_and_stops_on_empty_page(spark):
    calls = {"n": 0}

    def fetch(key, page):
        calls["n"] += 1
        if page > 2:
            return []
        return [{"key": key, "page": page}]

    assert fetch_with_retry(lambda k, p: [1], "a", 1) == [1]
    attempts = []

    def flaky(key, page):
        attempts.append(page)
        if len(attempts) < 3:
            raise RateLimited(key)
        return ["ok"]

    assert fetch_with_retry(flaky, "a", 1, retries=3, backoff=0.0, sleep=lambda s: None) == ["ok"]
    with pytest.raises(RateLimited):
        fetch_with_retry(lambda k, p: (_ for _ in ()).throw(RateLimited(k)), "a", 1, retries=3, backoff=0.0,
                         sleep=lambda s: None)
    req = spark.createDataFrame([("x",), ("y",)], "k string")
    out = read_paged(req, "k", fetch, sleep=lambda s: None).collect()
    assert sorted((r.k, r.page) for r in out) == [("x", 1), ("x", 2), ("y", 1), ("y", 2)]


def test_enrich_gives_empty_on_null_and_error(spark):
    def fetch(key):
        if key == "bad":
            raise ValueError("no such key")
        return key.upper()

    df = spark.createDataFrame([(1, "a"), (2, "bad"), (3, None), (4, "a")], "id int, k string")
    got = {r.id: r.name for r in enrich_by_key(df, "k", fetch, "name", calls_per_second=0).collect()}
    assert got == {1: "A", 2: "", 3: "", 4: "A"}


def test_ks_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    a, b = rng.normal(0, 1, 300).round(1), rng.normal(0.3, 1.2, 200).round(1)
    df = spark.createDataFrame([("a", float(x)) for x in a] + [("b", float(x)) for x in b], "side string, x double")
    got = stats.ks_test(stats.long_values(df, ["x"], "side"), "a", "b").first()
    grid = np.union1d(a, b)
    expected = max(abs((a <= g).mean() - (b <= g).mean()) for g in grid)
    assert got.ks_stat == pytest.approx(expected) and (got.n_a, got.n_b) == (300, 200)


def test_resource_rules_match_sql(spark, small):
    from quarry.plans import audit
    from tests.oracle import duckdb_rows
    got = audit.audit_resource_rules(spark, small).where(F.col("rule") == "cluster_autotermination_off")
    got = sorted((r.tenant, r.run_id, r.score, int(r.details["count"])) for r in got.collect())
    _, want = duckdb_rows(audit.AUDIT_RESOURCE_RULES_AUTOTERMINATION_SQL, small)
    assert got == sorted((t, r, s, n) for t, r, s, n in want)
    rules = {r.rule for r in audit.audit_resource_rules(spark, small).select("rule").distinct().collect()}
    assert rules == {r.rule for r in audit.RESOURCE_RULES}


def _token_inventory(spark, root):
    # Made up for the test: tokens that live for 90 and 91 days, one that never expires and one of unknown age.
    day, born = 86_400_000, 1_727_740_800_000
    tokens = [f'{{"token_id": "t{k}", "creation_time": {born}, "expiry_time": {end}}}' for k, end in enumerate([born + 90 * day, born + 91 * day, -1])]
    rows = [("a", 1, dt.datetime(2024, 10, 1), True, "token", t) for t in [*tokens, '{"token_id": "t3"}']]
    schema = "tenant string, run_id long, check_time timestamp_ntz, run_completed boolean, kind string, payload string"
    spark.createDataFrame(rows, schema).write.parquet(f"{root}/inventory.parquet")


def test_tokens_that_live_longer_than_ninety_days(spark, tmp_path):
    from quarry.plans import audit
    _token_inventory(spark, tmp_path)
    found = audit.audit_resource_rules(spark, str(tmp_path)).where("rule = 'tokens_long_lived'").first()
    assert (found.score, found.details) == (1, {"count": "1", "offenders": "t1"})


def test_an_audit_run_judges_token_lifetimes_among_all_rules(spark, tmp_path):
    from quarry.plans import audit
    _token_inventory(spark, tmp_path)
    found = {r.rule: r for r in audit.run_audit(spark, str(tmp_path), f"{tmp_path}/findings", 7, dt.datetime(2025, 1, 1)).collect()}
    assert found.keys() == {r.rule for r in audit.default_catalog()}
    assert (found["tokens_long_lived"].score, found["tokens_long_lived"].details["offenders"]) == (1, "t1")


def test_an_audit_run_judges_times_beyond_all_calendar_dates(spark, tmp_path):
    from quarry.plans import audit
    # Made up for the test: the greatest and the least time that a payload can hold.
    last, first = 2**63 - 1, -(2**63)
    rows = [("a", 1, dt.datetime(2024, 10, 1), True, kind, payload) for kind, payload in [
        ("token", f'{{"token_id": "t1", "creation_time": 1727740800000, "expiry_time": {last}}}'),
        ("token", f'{{"token_id": "t2", "creation_time": 1727740800000, "expiry_time": {first}}}'),
        ("cluster", f'{{"cluster_id": "c1", "last_restarted_time": {last}}}'),
        ("cluster", f'{{"cluster_id": "c2", "last_restarted_time": {first}}}')]]
    schema = "tenant string, run_id long, check_time timestamp_ntz, run_completed boolean, kind string, payload string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/inventory.parquet")
    found = {r.rule: r for r in audit.run_audit(spark, str(tmp_path), f"{tmp_path}/findings", 7, dt.datetime(2025, 1, 1)).collect()}
    assert found.keys() == {r.rule for r in audit.default_catalog()}
    assert (found["tokens_expiring"].score, found["tokens_no_expiry"].score) == (0, 0)
    assert (found["tokens_long_lived"].details["offenders"], found["stale_clusters"].details["offenders"]) == ("t1", "c2")
