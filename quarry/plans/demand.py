"""Per-pickup-zip fare models and daily demand series: diagnostics and forecasts."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import series as S
from quarry.operators.regression import fit_linear_by_group
from quarry.plans.trips import trips
from quarry.session import scratch_path

SERIES_START, SERIES_END = dt.date(2024, 1, 1), dt.date(2024, 3, 31)


def zip_ols(df: DataFrame) -> DataFrame:
    """fare = intercept + coef * distance per pickup zip by ordinary least squares.

    Two grouped passes: the means, then the centred sums joined back on the zip. Both are
    plain aggregates, so a zip holding a tenth of all trips is reduced map-side like any other.
    """
    rows = df.where(F.col("pickup_zip").isNotNull() & F.col("trip_distance").isNotNull()
                    & F.col("fare_amount").isNotNull()).select("pickup_zip", F.col("trip_distance").alias("x"),
                                                               F.col("fare_amount").alias("y"))
    means = rows.groupBy("pickup_zip").agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("mx"), F.avg("y").alias("my"),
                                           F.min("x").alias("lo"), F.max("x").alias("hi"))
    c = rows.join(means, "pickup_zip")
    dx, dy = F.col("x") - F.col("mx"), F.col("y") - F.col("my")
    sums = c.groupBy("pickup_zip").agg(F.sum(dx * dx).alias("sxx"), F.sum(dx * dy).alias("sxy"),
                                       F.sum(dy * dy).alias("syy"))
    m = means.join(sums, "pickup_zip").where((F.col("n") >= 3) & (F.col("lo") != F.col("hi")))
    b = F.col("sxy") / F.col("sxx")
    mse = F.greatest((F.col("syy") - b * F.col("sxy")) / F.col("n"), F.lit(0.0))
    return m.select("pickup_zip", F.col("n").cast("bigint").alias("n_used"),
                    (F.col("my") - b * F.col("mx")).alias("intercept"), b.alias("coef_distance"), mse.alias("mse"))


def zip_fare_models(spark: SparkSession, root: str) -> DataFrame:
    return zip_ols(trips(spark, root))


def zip_fare_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Every trip scored by its own zip's model (the model table has one row per zip)."""
    t = trips(spark, root).where(F.col("pickup_zip").isNotNull() & F.col("trip_distance").isNotNull())
    m = zip_ols(trips(spark, root))
    j = t.select("trip_id", "pickup_zip", "trip_distance").join(m, "pickup_zip", "left")
    return j.select("trip_id", "pickup_zip", "trip_distance",
                    (F.col("intercept") + F.col("coef_distance") * F.col("trip_distance")).alias("prediction"))


#: A fare is odd if it is further from its zip's model than so many times the model's mean error.
ODD = 3
#: Residuals below this share of a fare are rounding errors of a perfect fit.
ROUNDING = 1e-9


def odd_fares(df: DataFrame, models: str) -> DataFrame:
    """Trips whose fare doesn't fit their distance and duration, judged by a linear model of their own zip.

    The models, with their number of trips and squared error, are written to the folder ``models`` and read back. Negative
    durations count as they are. Zips whose trips allow more than one model have none.
    """
    minutes = F.expr("timestampdiff(microsecond, tpep_pickup_datetime, tpep_dropoff_datetime)") / 60e6
    rows = df.select("trip_id", "pickup_zip", "trip_distance", "fare_amount", minutes.alias("minutes")).dropna()
    fit_linear_by_group(rows, "pickup_zip", ["trip_distance", "minutes"], "fare_amount").write.mode("overwrite").parquet(models)
    fitted = rows.join(df.sparkSession.read.parquet(models), "pickup_zip")
    expected = F.col("intercept") + F.col("coefficients")[0] * F.col("trip_distance") + F.col("coefficients")[1] * F.col("minutes")
    off = F.col("fare_amount") - F.col("expected_fare")
    odd = (F.abs(off) > ODD * F.sqrt("mse")) & (F.abs(off) > ROUNDING * F.abs("fare_amount")) & (F.col("mse") > 0)
    return fitted.withColumn("expected_fare", expected).where(odd).select("trip_id", "pickup_zip", "fare_amount", "expected_fare", (off / F.sqrt("mse")).alias("deviation"))


def fare_audit(spark: SparkSession, root: str, models: str | None = None) -> DataFrame:
    return odd_fares(trips(spark, root), models or scratch_path(spark, "zip-fare-models"))


def demand_series(spark: SparkSession, root: str) -> DataFrame:
    return S.daily_counts(trips(spark, root), "pickup_zip", "tpep_pickup_datetime", "trip_id",
                          SERIES_START, SERIES_END)


def _diagnose(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("day")
    y = pdf["y"].to_numpy(dtype=float)
    zip_ = int(pdf["pickup_zip"].iloc[0])
    cols = ["pickup_zip", "lag", "acf", "pacf", "var_d1", "var_d2", "df_stat"]
    if np.all(y == y[0]):
        return pd.DataFrame(columns=cols)
    r = S.acf(y, 7)
    p = S.pacf_durbin_levinson(r, 7)
    v1, v2 = float(np.var(np.diff(y))), float(np.var(np.diff(y, 2)))
    t = S.dickey_fuller_t(y)
    return pd.DataFrame({"pickup_zip": zip_, "lag": list(range(1, 8)), "acf": r[1:], "pacf": p[1:],
                         "var_d1": v1, "var_d2": v2, "df_stat": t})[cols]


def zip_demand_diagnostics(spark: SparkSession, root: str) -> DataFrame:
    return demand_series(spark, root).groupBy("pickup_zip").applyInPandas(
        _diagnose, "pickup_zip int, lag int, acf double, pacf double, var_d1 double, var_d2 double, df_stat double")


def _holt(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("day")
    f = S.holt(pdf["y"].to_numpy(dtype=float), 0.8, 0.2, 30)
    days = [SERIES_END + dt.timedelta(days=h) for h in range(1, 31)]
    return pd.DataFrame({"pickup_zip": int(pdf["pickup_zip"].iloc[0]), "forecast_day": days, "forecast": f})


def zip_demand_holt(spark: SparkSession, root: str) -> DataFrame:
    return demand_series(spark, root).groupBy("pickup_zip").applyInPandas(
        _holt, "pickup_zip int, forecast_day date, forecast double")


def _arima(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("day")
    y = pdf["y"].to_numpy(dtype=float)
    zip_ = int(pdf["pickup_zip"].iloc[0])
    cut = int(round(len(y) * 0.7))
    back, phi_b, theta_b = S.arima121_forecast(y[:cut], len(y) - cut)
    actual = y[cut:]
    mae = float(np.abs(back - actual).mean())
    rmse = float(np.sqrt(((back - actual) ** 2).mean()))
    ahead, phi, theta = S.arima121_forecast(y, 30)
    days = [SERIES_END + dt.timedelta(days=h) for h in range(1, 31)]
    return pd.DataFrame({"pickup_zip": zip_, "forecast_day": days, "forecast": ahead, "phi": phi, "theta": theta,
                         "backtest_mae": mae, "backtest_rmse": rmse})


def zip_demand_arima(spark: SparkSession, root: str) -> DataFrame:
    """ARIMA(1,2,1) per zip: backtest on the last 30% of days after fitting on the first 70%,
    then a 30-day forecast from the full series."""
    return demand_series(spark, root).groupBy("pickup_zip").applyInPandas(
        _arima, "pickup_zip int, forecast_day date, forecast double, phi double, theta double, "
                "backtest_mae double, backtest_rmse double")


def _seasonal(holidays: set, fit_until: dt.date):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day")
        days = pd.DatetimeIndex(pd.to_datetime(pdf["day"]))
        fit = days <= pd.Timestamp(fit_until)
        y = pdf["y"].to_numpy(dtype=float)
        yhat, sd = S.seasonal_fit(y[fit], days[fit], holidays, days[~fit])
        z = 1.2815515655446004
        return pd.DataFrame({"pickup_zip": int(pdf["pickup_zip"].iloc[0]), "forecast_day": days[~fit].date,
                             "forecast": yhat, "lower": yhat - z * sd, "upper": yhat + z * sd,
                             "actual": y[~fit].astype("int64")})
    return run


def zip_demand_seasonal(spark: SparkSession, root: str, fit_until: dt.date = dt.date(2024, 3, 17),
                        holidays: tuple = (dt.date(2024, 1, 1), dt.date(2024, 1, 15))) -> DataFrame:
    """Trend with possible bends, weekly effects and holiday effects per zip; 80% bounds from
    the fit's residual spread."""
    return demand_series(spark, root).groupBy("pickup_zip").applyInPandas(
        _seasonal(set(holidays), fit_until),
        "pickup_zip int, forecast_day date, forecast double, lower double, upper double, actual bigint")


ZIP_FARE_MODELS_SQL = """
with t as (select distinct on (trip_id) pickup_zip, trip_distance as x, fare_amount as y from trips
           where pickup_zip is not null and trip_distance is not null and fare_amount is not null),
m as (select pickup_zip, count(*) as n, avg(x) as mx, avg(y) as my, min(x) as lo, max(x) as hi from t group by 1),
s as (select t.pickup_zip, sum((x - mx) * (x - mx)) as sxx, sum((x - mx) * (y - my)) as sxy,
             sum((y - my) * (y - my)) as syy from t join m using (pickup_zip) group by 1)
select pickup_zip, n as n_used, my - sxy / sxx * mx as intercept, sxy / sxx as coef_distance,
       greatest((syy - sxy / sxx * sxy) / n, 0) as mse
from m join s using (pickup_zip) where n >= 3 and lo <> hi
"""

ZIP_FARE_SCORING_SQL = """
with m as (""" + ZIP_FARE_MODELS_SQL + """),
t as (select distinct on (trip_id) trip_id, pickup_zip, trip_distance from trips
      where pickup_zip is not null and trip_distance is not null)
select t.trip_id, t.pickup_zip, t.trip_distance, m.intercept + m.coef_distance * t.trip_distance as prediction
from t left join m using (pickup_zip)
"""

FARE_AUDIT_SQL = """
with t as (select distinct on (trip_id) trip_id, pickup_zip, trip_distance as x, fare_amount as y,
             (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 60e6 as z from trips),
r as (select * from t where pickup_zip is not null and x is not null and y is not null and z is not null),
m as (select pickup_zip, avg(x) as mx, avg(y) as my, avg(z) as mz from r group by all),
c as (select r.*, mx, my, mz, x - mx as dx, y - my as dy, z - mz as dz from r join m using (pickup_zip)),
s as (select pickup_zip, sum(dx * dx) as xx, sum(dz * dz) as zz, sum(dx * dz) as xz, sum(dx * dy) as xy, sum(dz * dy) as zy from c group by all),
k as (select pickup_zip, (xy * zz - zy * xz) / (xx * zz - xz * xz) as b, (zy * xx - xy * xz) / (xx * zz - xz * xz) as c
      from s where xx * zz - xz * xz > 1e-9 * xx * zz),
e as (select trip_id, pickup_zip, y as fare_amount, my + b * dx + k.c * dz as expected_fare from c join k using (pickup_zip)),
q as (select pickup_zip, sqrt(avg((fare_amount - expected_fare) ** 2)) as s from e group by all)
select trip_id, pickup_zip, fare_amount, expected_fare, (fare_amount - expected_fare) / s as deviation
from e join q using (pickup_zip) where abs(fare_amount - expected_fare) > 3 * s and s > 1e-7
"""
