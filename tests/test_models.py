"""Model and statistics jobs checked on held-out rows and against brute-force computations
(sf0.01 tables)."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.operators import stats
from quarry.plans import demand, listings


def _rmse_ratio(df, mean, label="price", cap=1000.0):
    r = df.where(F.col(label) <= cap).agg(
        F.sqrt(F.avg((F.col("prediction") - F.col(label)) ** 2)), F.sqrt(F.avg((F.lit(mean) - F.col(label)) ** 2))).first()
    return r[0] / r[1]


@pytest.fixture(scope="module")
def train_mean(spark, medium):
    return listings._clean(spark, medium).where(~listings.is_test()).agg(F.avg("price")).first()[0]


@pytest.mark.parametrize("job,limit", [(listings.listing_price_linear, 0.6), (listings.listing_price_log_linear, 0.6),
                                       (listings.listing_price_tree, 0.7), (listings.listing_price_forest, 0.7),
                                       (listings.listing_price_boosted, 0.7)])
def test_price_models_beat_training_mean(spark, medium, train_mean, job, limit):
    assert _rmse_ratio(job(spark, medium), train_mean) <= limit


def test_log_linear_predictions_positive(spark, medium):
    assert listings.listing_price_log_linear(spark, medium).where("prediction <= 0").count() == 0


def test_superhost_classifier_auc(spark, medium):
    m = {r.metric: r.value for r in listings.superhost_classifier(spark, medium).collect()}
    assert m["area_under_roc"] >= 0.65 and 0 <= m["accuracy"] <= 1


def test_stream_scoring_equals_batch(spark, medium):
    streamed = listings.listing_stream_scoring(spark, medium)
    model, _, medians = listings.linear_model(spark, medium)
    clean, _ = listings.cleanse(listings.listings(spark, medium), medians)
    batch = model.transform(clean).select("listing_id", "snapshot_date", F.col("prediction").alias("b"))
    j = streamed.join(batch, ["listing_id", "snapshot_date"])
    assert j.count() == streamed.count() == batch.count()
    assert j.where(F.abs(F.col("prediction") - F.col("b")) > 1e-9 * F.greatest(F.abs("b"), F.lit(1.0))).count() == 0


def test_location_clusters_are_converged(spark, medium):
    out = listings.listing_location_clusters(spark, medium).toPandas()
    pts = listings.listings(spark, medium).select("listing_id", "snapshot_date", "latitude", "longitude").toPandas()
    df = out.merge(pts, on=["listing_id", "snapshot_date"])
    centres = df.groupby("cluster")[["center_lat", "center_lon"]].first()
    assert len(centres) == 8
    means = df.groupby("cluster")[["latitude", "longitude"]].mean()
    assert np.allclose(means.to_numpy(), centres.to_numpy(), atol=1e-6)
    d = ((df[["latitude", "longitude"]].to_numpy()[:, None, :] - centres.to_numpy()[None, :, :]) ** 2).sum(-1)
    own = d[np.arange(len(df)), df["cluster"].map({c: i for i, c in enumerate(centres.index)}).to_numpy()]
    assert np.all(own <= d.min(axis=1) + 1e-12)


def test_seasonal_forecast_beats_weekly_naive(spark, medium):
    f = demand.zip_demand_seasonal(spark, medium)
    s = demand.demand_series(spark, medium).select("pickup_zip", F.date_add("day", 7).alias("forecast_day"),
                                                   F.col("y").alias("y7"))
    r = f.join(s, ["pickup_zip", "forecast_day"]).agg(F.avg(F.abs(F.col("forecast") - F.col("actual"))),
                                                      F.avg(F.abs(F.col("y7") - F.col("actual")))).first()
    assert r[0] <= 1.1 * r[1]
    assert f.where("lower > forecast or forecast > upper").count() == 0


def test_js_and_chi2_match_brute_force(spark, medium):
    raw = listings._sides(spark, medium).select("_side", "accommodates", "room_type").toPandas()
    vals = stats.long_values(listings._sides(spark, medium), ["accommodates"], "_side")
    got = stats.js_distance(vals, "a", "b").first()["distance"]
    x = raw.dropna(subset=["accommodates"])
    lo, hi = x.accommodates.min(), x.accommodates.max()
    bins = np.minimum(((x.accommodates - lo) / ((hi - lo) / 20)).astype(int), 19)
    p = np.bincount(bins[x._side == "a"], minlength=20) / (x._side == "a").sum()
    q = np.bincount(bins[x._side == "b"], minlength=20) / (x._side == "b").sum()
    m = (p + q) / 2

    def kl(u):
        return float(np.sum(np.where(u > 0, u * np.log2(np.where(u > 0, u, 1) / np.where(m > 0, m, 1)), 0)))

    assert got == pytest.approx(np.sqrt(0.5 * kl(p) + 0.5 * kl(q)))
    table = pd.crosstab(raw.room_type, raw._side)
    observed = table.to_numpy()
    expected = observed.sum(1, keepdims=True) * observed.sum(0) / observed.sum()
    assert len(table) > 2
    chi2, dof = ((observed - expected) ** 2 / expected).sum(), len(table) - 1
    res = {r.column: r for r in listings.listing_drift_chi2(spark, medium).collect()}["room_type"]
    assert res.chi2 == pytest.approx(chi2) and res.dof == dof


def test_grid_search_prefers_deeper_forests(spark, medium):
    rows = {(r.max_depth, r.num_trees): r for r in listings.listing_grid_search(spark, medium).collect()}
    assert sum(r.is_best for r in rows.values()) == 1
    assert max(rows[(5, 5)].cv_rmse, rows[(5, 10)].cv_rmse) < min(rows[(2, 5)].cv_rmse, rows[(2, 10)].cv_rmse)
