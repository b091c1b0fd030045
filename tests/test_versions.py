"""Numbered versions of the user table against a replay from the start, and jobs that go on where they stopped."""

from quarry.operators.versions import read_version
from quarry.plans import user_changes


def test_every_version_equals_a_replay(spark, odd, tmp_path):
    store = f"{tmp_path}/versions"
    report = user_changes.user_table_versions(spark, odd, store).orderBy("version").collect()
    changes = spark.read.parquet(f"{odd}/user_changes.parquet").distinct().collect()
    files = sorted({r.file_name for r in changes}, key=str.encode)
    assert [(r.version, r.file_name) for r in report] == list(enumerate(files))
    latest, before = {}, {}
    for r in report:
        for c in changes:
            if c.file_name == r.file_name and c.id is not None:
                latest[c.id] = max(latest.get(c.id, (c.operation_date, -1)), (c.operation_date, c.change_seq, c.operation, (c.name, c.address, c.email)), key=lambda x: x[:2])
        now = {k: v[3] for k, v in latest.items() if v[2] != "DELETE"}
        both = now.keys() & before.keys()
        assert (r.n_inserted, r.n_updated, r.n_deleted, r.n_rows) == (len(now.keys() - both), sum(now[k] != before[k] for k in both), len(before.keys() - both), len(now))
        if r.version in (0, len(files) // 2, len(files) - 1):
            assert {x.id: (x.name, x.address, x.email) for x in read_version(spark, store, "id", r.version).collect()} == now
        before = now


def test_a_read_takes_only_the_log_after_the_snapshot(spark, tmp_path):
    from quarry.operators.versions import write_versions

    # Made up for the test: ten deliveries, each of which renames one of three users.
    rows = [(k % 3, f"n{k}", "UPSERT", k, f"file{k}") for k in range(10)]
    write_versions(spark.createDataFrame(rows, "id long, name string, operation string, seq long, file string"), f"{tmp_path}/v", "id", ["seq"], ["name"], "file")
    assert len(list((tmp_path / "v" / "snapshots").iterdir())) > 2
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)  # else plans cut long paths short
    try:
        plan = read_version(spark, f"{tmp_path}/v", "id", 8)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scans = [line for line in plan.splitlines() if "FileScan" in line and "/log]" in line]
    assert scans and all("part" in scan.split("PartitionFilters")[1] and "GreaterThan(version,6)" in scan for scan in scans)


def test_stream_jobs_go_on_where_they_stopped(spark, odd, tmp_path):
    changes = spark.read.parquet(f"{odd}/user_changes.parquet")
    source, store = f"{tmp_path}/source", f"{tmp_path}/store"
    half = "change_seq % 2 = 0"
    changes.createOrReplaceTempView("c")
    for part in (f"select * from c where {half}", f"select * from c where not {half}"):
        spark.sql(part).write.mode("append").parquet(f"{source}/user_changes.parquet")
        got = user_changes.cdc_gold_propagate(spark, source, store=store)
        whole = user_changes.cdc_gold_propagate(spark, source)
        assert sorted(map(str, got.collect())) == sorted(map(str, whole.collect()))
    files = [f for f in (tmp_path / "store" / "feed").iterdir() if f.name.startswith("v=")]
    assert len(files) == 2  # one batch a run: nothing was read twice
