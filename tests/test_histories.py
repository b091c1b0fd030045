"""Coefficients of the saved price model and the history of audit findings."""

from pyspark.sql import functions as F

from quarry.plans import audit, listings


def test_coefficients_give_the_predictions(spark, medium):
    table = listings.listing_price_linear_coefficients(spark, medium).collect()
    value = {(r["feature"], r["category"]): r["coefficient"] for r in table}
    assert len(value) == len(table)
    predicted = {(r[0], r[1]): r["prediction"] for r in listings.listing_price_linear(spark, medium).collect()}
    rows = [r.asDict() for r in listings.listing_cleanse(spark, medium).collect() if (r[0], r[1]) in predicted]
    assert rows
    for r in rows:
        total = value["(intercept)", None] + sum(
            value.get((c, v), 0.0) if isinstance(v, str) else v * value[c, None]
            for c, v in r.items() if c in listings.STRING_COLUMNS and v is not None or (c, None) in value)
        assert abs(total - predicted[r["listing_id"], r["snapshot_date"]]) < 0.1


def test_trees_take_any_number_of_categories(spark):
    df = spark.range(300).select(*[F.col("id").cast("string").alias(c) for c in listings.STRING_COLUMNS])
    assert listings.tree_bins(df) > 300


def test_history_compares_completed_runs(spark, small, tmp_path):
    path = str(tmp_path / "history")
    got = {tuple(r)[:2] + (r["rule"],): r for r in audit.audit_run_findings_history(spark, small, path).collect()}
    again = audit.audit_run_findings_history(spark, small, path)
    assert again.count() == len(got) > 0
    order = {}
    for tenant, run, when in sorted({(k[0], k[1], r["check_time"]) for k, r in got.items() if r["run_completed"]}, key=lambda x: (x[2], x[1])):
        order.setdefault(tenant, []).append(run)
    for (tenant, run, rule), r in got.items():
        runs = order.get(tenant, [])
        before = runs[runs.index(run) - 1] if run in runs[1:] else None
        score = got[tenant, before, rule]["score"] if before is not None else None
        assert (r["previous_run_id"], r["previous_score"]) == (before, score)
        assert r["score_change"] == (None if score is None else r["score"] - score)
