"""Per-key daily series: zero-filled counts, diagnostics and forecasts.

A series is built with Spark (grouped counts joined to the full calendar of every key), so its
length is the number of days, not the number of rows behind them; a key holding a third of all
rows still yields one short series. The per-series arithmetic (recursions, small least-squares
fits) runs in ``applyInPandas`` with numpy, one group per key.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def daily_counts(events: DataFrame, key: str, time_col: str, id_col: str, start: dt.date, end: dt.date) -> DataFrame:
    """(key, day, y): distinct ids per key and calendar day for every day in [start, end],
    zero-filled. Keys are those with at least one event in the range."""
    day = F.to_date(time_col)
    rows = events.where(F.col(key).isNotNull() & (day >= F.lit(start)) & (day <= F.lit(end)))
    counts = rows.groupBy(key, day.alias("day")).agg(F.countDistinct(id_col).alias("y"))
    keys = counts.select(key).distinct()
    days = keys.select(key, F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
    return days.join(counts, [key, "day"], "left").select(key, "day", F.coalesce("y", F.lit(0)).cast("long").alias("y"))


def acf(y: np.ndarray, nlags: int) -> np.ndarray:
    d = y - y.mean()
    denom = float((d * d).sum())
    return np.array([float((d[k:] * d[:len(d) - k]).sum()) / denom for k in range(nlags + 1)])


def pacf_durbin_levinson(r: np.ndarray, nlags: int) -> np.ndarray:
    """Partial autocorrelations 1..nlags from autocorrelations r[0..nlags]."""
    out = np.zeros(nlags + 1)
    phi = np.zeros((nlags + 1, nlags + 1))
    out[0] = 1.0
    phi[1, 1] = r[1]
    out[1] = r[1]
    for k in range(2, nlags + 1):
        num = r[k] - sum(phi[k - 1, j] * r[k - j] for j in range(1, k))
        den = 1.0 - sum(phi[k - 1, j] * r[j] for j in range(1, k))
        phi[k, k] = num / den if den != 0 else 0.0
        for j in range(1, k):
            phi[k, j] = phi[k - 1, j] - phi[k, k] * phi[k - 1, k - j]
        out[k] = phi[k, k]
    return out


def dickey_fuller_t(y: np.ndarray) -> float:
    """t statistic of b in  diff(y)_t = a + b * y_{t-1} + e  by ordinary least squares."""
    dy = np.diff(y)
    x = np.column_stack([np.ones(len(dy)), y[:-1]])
    beta, *_ = np.linalg.lstsq(x, dy, rcond=None)
    resid = dy - x @ beta
    dof = len(dy) - 2
    s2 = float(resid @ resid) / dof
    cov = s2 * np.linalg.inv(x.T @ x)
    return float(beta[1] / math.sqrt(cov[1, 1])) if cov[1, 1] > 0 else float("nan")


def holt(y: np.ndarray, alpha: float, beta: float, horizon: int) -> np.ndarray:
    level, trend = y[0], y[1] - y[0]
    for t in range(1, len(y)):
        prev = level
        level = alpha * y[t] + (1 - alpha) * (level + trend)
        trend = beta * (level - prev) + (1 - beta) * trend
    return np.array([level + h * trend for h in range(1, horizon + 1)])


def _css_grid(z: np.ndarray, phi: np.ndarray, theta: np.ndarray) -> np.ndarray:
    """Conditional sum of squares of ARMA(1,1) for many (phi, theta) pairs at once."""
    e_prev = np.zeros_like(phi)
    s = np.zeros_like(phi)
    for t in range(1, len(z)):
        e = z[t] - phi * z[t - 1] - theta * e_prev
        s += e * e
        e_prev = e
    return s


def arma11_css(w: np.ndarray) -> tuple[float, float, float]:
    """(phi, theta, sigma2) of ARMA(1,1) with mean removed, by conditional sum of squares
    over a grid refined twice around the best point (all grid points evaluated together)."""
    z = w - w.mean()
    centre, step = (0.0, 0.0), 0.1
    best, best_s = (0.0, 0.0), float(_css_grid(z, np.zeros(1), np.zeros(1))[0])
    for _ in range(3):
        g = np.arange(-9, 10) * step
        pp, qq = np.meshgrid(centre[0] + g, centre[1] + g, indexing="ij")
        pp, qq = pp.ravel(), qq.ravel()
        ok = (np.abs(pp) < 0.99) & (np.abs(qq) < 0.99)
        pp, qq = pp[ok], qq[ok]
        ss = _css_grid(z, pp, qq)
        i = int(np.argmin(ss))
        if ss[i] < best_s:
            best, best_s = (float(pp[i]), float(qq[i])), float(ss[i])
        centre, step = best, step / 10
    return best[0], best[1], best_s / max(len(z) - 1, 1)


def arima121_forecast(y: np.ndarray, horizon: int) -> tuple[np.ndarray, float, float]:
    """Forecast of ARIMA(1,2,1): fit ARMA(1,1) on the second differences, forecast them and
    integrate twice."""
    w = np.diff(y, n=2)
    phi, theta, _ = arma11_css(w)
    mu = w.mean()
    z = w - mu
    e_prev = 0.0
    for t in range(1, len(z)):
        e_prev = z[t] - phi * z[t - 1] - theta * e_prev
    z_last = z[-1]
    fw = []
    for h in range(1, horizon + 1):
        zf = phi * z_last + (theta * e_prev if h == 1 else 0.0)
        fw.append(zf + mu)
        z_last = zf
    level, slope = y[-1], y[-1] - y[-2]
    out = []
    for d2 in fw:
        slope = slope + d2
        level = level + slope
        out.append(level)
    return np.array(out), phi, theta


def seasonal_fit(y: np.ndarray, days: pd.DatetimeIndex, holidays: set, horizon_days: pd.DatetimeIndex,
                 changepoints: int = 5, ridge: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """Piecewise-linear trend with ``changepoints`` possible bends, day-of-week effects and
    holiday effects, fitted by ridge-regularised least squares. Returns (forecast, residual std)."""
    n = len(y)
    all_days = days.append(horizon_days)
    t = np.arange(len(all_days), dtype=float) / n
    cps = np.linspace(0, 1, changepoints + 2)[1:-1] * (n - 1) / n
    cols = [np.ones_like(t), t] + [np.maximum(t - c, 0) for c in cps]
    dow = all_days.dayofweek.to_numpy()
    cols += [(dow == d).astype(float) for d in range(1, 7)]
    hol = np.array([d.date() in holidays for d in all_days], dtype=float)
    cols.append(hol)
    x = np.column_stack(cols)
    xf, xh = x[:n], x[n:]
    penalty = np.eye(x.shape[1]) * ridge
    penalty[0, 0] = penalty[1, 1] = 0.0
    beta = np.linalg.solve(xf.T @ xf + penalty, xf.T @ y)
    resid = y - xf @ beta
    return xh @ beta, float(np.sqrt((resid ** 2).mean()))
