"""Scoring with models that are not Spark ML pipelines, and per-group least squares.

``score_partitions`` runs a Python model inside the tasks with ``mapInPandas``: the model is
loaded once per task (not per row, not on the driver), and rows arrive as Arrow batches.
Spark ML pipelines need none of this; they score through ``transform``.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame


def score_partitions(df: DataFrame, load_model: Callable, predict: Callable, schema: str,
                     pre: Callable | None = None, post: Callable | None = None) -> DataFrame:
    """``load_model()`` once per task; ``predict(model, frame)`` per Arrow batch returns the
    frame to emit (``schema``). ``pre`` and ``post`` adjust the batch before and after."""
    def run(batches):
        model = load_model()
        for pdf in batches:
            if pre is not None:
                pdf = pre(pdf)
            out = predict(model, pdf)
            yield post(out) if post is not None else out

    return df.mapInPandas(run, schema)


def score_udf_frame(features: list[str]) -> Callable[[object, pd.DataFrame], pd.DataFrame]:
    """A ``predict`` for models with a scikit-style ``predict(matrix)`` method."""
    def predict(m, pdf: pd.DataFrame) -> pd.DataFrame:
        out = pdf.copy()
        out["prediction"] = m.predict(pdf[features].to_numpy(dtype=float))
        return out
    return predict
