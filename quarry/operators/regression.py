"""Least-squares models of many groups at once, from sums that Spark adds up before any shuffle."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Features whose correlation matrix has a smaller eigenvalue than this count as dependent.
DEPENDENT = 1e-10


def fit_linear_by_group(df: DataFrame, key: str, features: list[str], label: str) -> DataFrame:
    """(key, n, intercept, coefficients, mse): label = intercept + coefficients . features, fitted to each group's rows.

    Groups whose rows leave more than one solution get no model. Rows with a NULL in any of these columns play no part.
    Values are centred before they are multiplied, which takes a second pass but keeps small residuals exact. A group of any
    size is a few sums in each task; only these meet.
    """
    columns = [*features, label]
    rows = df.select(key, *[F.col(c).cast("double").alias(c) for c in columns]).dropna()
    means = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"mean_{c}") for c in columns])
    centred = rows.join(means, key).select(key, *[(F.col(c) - F.col(f"mean_{c}")).alias(c) for c in columns])
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    sums = centred.groupBy(key).agg(*[F.sum(F.col(columns[i]) * F.col(columns[j])).alias(f"s_{i}_{j}") for i, j in pairs])

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        k = len(features)
        for g in batches:
            s = np.zeros((len(g), k + 1, k + 1))
            for i, j in pairs:
                s[:, i, j] = s[:, j, i] = g[f"s_{i}_{j}"]
            scale = np.sqrt(np.diagonal(s, axis1=1, axis2=2)[:, :k])
            varied = (scale > 0).all(axis=1) & (g["n"].to_numpy() > k)
            g, s, scale = g[varied], s[varied], scale[varied]
            alike = s[:, :k, :k] / (scale[:, :, None] * scale[:, None, :])
            sole = np.linalg.eigvalsh(alike)[:, 0] > DEPENDENT if len(g) else np.zeros(0, bool)
            g, s, scale, alike = g[sole], s[sole], scale[sole], alike[sole]
            slopes = np.linalg.solve(alike, (s[:, :k, k] / scale)[..., None])[..., 0] / scale
            at = g[[f"mean_{c}" for c in columns]].to_numpy()
            left = np.maximum(s[:, k, k] - (slopes * s[:, :k, k]).sum(axis=1), 0)
            yield pd.DataFrame({key: g[key], "n": g["n"], "intercept": at[:, k] - (slopes * at[:, :k]).sum(axis=1),
                                "coefficients": list(slopes), "mse": left / g["n"]})

    kind = df.schema[key].dataType.simpleString()
    return means.join(sums, key).mapInPandas(solve, f"`{key}` {kind}, n long, intercept double, coefficients array<double>, mse double")
