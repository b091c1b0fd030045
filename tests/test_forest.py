"""Forests read back as arrays: predictions against Spark's own, explanations against all sets of features."""

from itertools import combinations
from math import factorial

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor

from quarry.operators.forest import read_forest
from quarry.plans import listings

COLUMNS = ["a", "b", "c", "d"]


@pytest.fixture(scope="module")
def rows(spark):
    """Numbers made up for the test; d is a category."""
    rng = np.random.default_rng(5)
    x = np.column_stack([rng.normal(size=(400, 3)), rng.integers(0, 5, 400)])
    y = x[:, 0] * (x[:, 1] > 0) + np.isin(x[:, 3], [1, 4]) * 2 + rng.normal(size=400) / 10
    df = spark.createDataFrame([tuple(map(float, r)) for r in np.column_stack([x, y])], [*COLUMNS, "label"])
    df = VectorAssembler(inputCols=COLUMNS, outputCol="features").transform(df)
    field = {"ml_attr": {"attrs": {"nominal": [{"idx": 3, "name": "d", "vals": list("vwxyz")}]}, "num_attrs": 4}}
    return df.withMetadata("features", field)


@pytest.mark.parametrize("learner, size", [(RandomForestRegressor, {"numTrees": 5}), (GBTRegressor, {"maxIter": 4})])
def test_predictions_equal_spark(spark, rows, tmp_path, learner, size):
    model = learner(maxDepth=4, seed=1, **size).fit(rows)
    model.save(str(tmp_path / "model"))
    forest = read_forest(spark, str(tmp_path / "model"), learner is RandomForestRegressor)
    got = model.transform(rows).select(*COLUMNS, "prediction").toPandas()
    x = got[COLUMNS].to_numpy()
    assert np.allclose(forest.predict(x), got["prediction"], atol=1e-9)
    assert np.allclose(forest.base_value() + forest.explain(x).sum(axis=1), got["prediction"], atol=1e-9)
    assert any(left is not None for t in forest.trees for left in t.lefts)


def expected(tree, x, known, node=0):
    """The prediction for one row if only some features are known."""
    if tree.feature[node] < 0:
        return tree.value[node]
    below = tree.children[node]
    if tree.feature[node] in known:
        return expected(tree, x, known, below[tree.turns(x[None])[node, 0]])
    return sum(tree.rows[c] / tree.rows[node] * expected(tree, x, known, c) for c in below)


def test_explanations_equal_all_sets(spark, rows, tmp_path):
    RandomForestRegressor(numTrees=2, maxDepth=4, seed=1).fit(rows).save(str(tmp_path / "model"))
    forest = read_forest(spark, str(tmp_path / "model"))
    x = np.array([r[:4] for r in rows.limit(5).collect()], dtype=float)
    value = lambda row, known: sum(w * expected(t, row, known) for t, w in zip(forest.trees, forest.weights))
    for row, effects in zip(x, forest.explain(x)):
        for f in range(4):
            others = [o for o in range(4) if o != f]
            sets = [s for k in range(4) for s in combinations(others, k)]
            assert effects[f] == pytest.approx(sum(factorial(len(s)) * factorial(3 - len(s)) / 24 * (value(row, {*s, f}) - value(row, {*s})) for s in sets))


def test_listing_explanations_add_up(spark, small):
    prices = listings.listing_price_forest(spark, small).toPandas().set_index(["listing_id", "snapshot_date"])["prediction"]
    told = listings.listing_price_explanations(spark, small).toPandas()
    by_row = told.groupby(["listing_id", "snapshot_date"])
    assert told["base_value"].nunique() == 1 and len(by_row) == len(prices) > 0
    assert np.allclose(by_row["contribution"].sum() + told["base_value"][0], prices.sort_index(), atol=1e-6)
    assert np.allclose(by_row["prediction"].first(), prices.sort_index(), atol=1e-6)
