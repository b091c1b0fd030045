"""Holiday-rental listings: cleaning, profiling, drift between scrapes, price models, clusters,
classifier and stream scoring."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import math
import random

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import (OneHotEncoder, SQLTransformer, StringIndexer, StringIndexerModel,
                                VectorAssembler)
from pyspark.ml.regression import (DecisionTreeRegressor, GBTRegressor, LinearRegression,
                                   RandomForestRegressor)
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numbers import parse_amount
from quarry.operators.forest import read_forest
from quarry.operators.metrics import regression_metrics
from quarry.operators import stats
from quarry.operators.scoring import score_partitions
from quarry.operators.tables import upsert
from quarry.session import checkpoint_root, path_exists, scratch_path
from quarry.sources.tables import read_table, stream_path

EARLY, LATE = dt.date(2024, 3, 15), dt.date(2024, 9, 15)
STRING_COLUMNS = ["host_is_superhost", "cancellation_policy", "instant_bookable", "neighbourhood_cleansed",
                  "property_type", "room_type", "bed_type"]
REVIEW_COLUMNS = ["review_scores_rating", "review_scores_accuracy", "review_scores_cleanliness",
                  "review_scores_checkin", "review_scores_communication", "review_scores_location",
                  "review_scores_value"]
IMPUTED = ["bathrooms", "bedrooms", "beds", "host_total_listings_count"] + REVIEW_COLUMNS
NUMERIC = ["host_total_listings_count", "latitude", "longitude", "accommodates", "bathrooms", "bedrooms", "beds",
           "minimum_nights", "number_of_reviews"] + REVIEW_COLUMNS
CLEAN_COLUMNS = ["listing_id", "snapshot_date"] + STRING_COLUMNS + NUMERIC + ["price"] + [f"{c}_na" for c in IMPUTED]
DRIFT_NUMERIC = ["price", "accommodates", "bedrooms", "minimum_nights", "number_of_reviews", "review_scores_rating"]
DRIFT_CATEGORICAL = ["room_type", "property_type", "cancellation_policy", "bed_type", "host_is_superhost",
                     "instant_bookable"]


def listings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listings")


def with_price(df: DataFrame) -> DataFrame:
    return df.withColumn("price", parse_amount("price"))


def cleanse(df: DataFrame, medians: dict | None = None, accuracy: int = 100000) -> tuple[DataFrame, dict]:
    """Parse price, keep price > 0 and minimum_nights <= 365, flag and fill missing values of
    the imputed columns with their median over the kept rows (or with ``medians`` given).
    Returns the cleaned rows and the medians used."""
    kept = with_price(df).where((F.col("price") > 0) & (F.col("minimum_nights") <= 365))
    if medians is None:
        row = kept.agg(*[F.percentile_approx(c, 0.5, accuracy).alias(c) for c in IMPUTED]).first()
        medians = {c: row[c] for c in IMPUTED}
    out = kept
    for c in IMPUTED:
        out = out.withColumn(f"{c}_na", F.col(c).isNull().cast("int"))
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(medians[c]).cast("double")))
    return out.select(*CLEAN_COLUMNS), medians


def listing_cleanse(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned table is written for the model jobs and read back."""
    clean, _ = cleanse(listings(spark, root))
    path = scratch_path(spark, "listings-clean")
    clean.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def is_test(c="listing_id"):
    return F.col(c) % 5 == 0


def stable_split(df: DataFrame, seed: int = 42, test_percent: int = 20) -> DataFrame:
    """train/test from a seeded hash of listing_id alone: both scrapes of a listing land on the
    same side and no ordering or partitioning of the input matters."""
    bucket = F.pmod(F.xxhash64(F.col("listing_id"), F.lit(seed)), F.lit(100))
    return df.select("listing_id", "snapshot_date",
                     F.when(bucket < test_percent, "test").otherwise("train").alias("split"))


def listing_split(spark: SparkSession, root: str) -> DataFrame:
    return stable_split(listings(spark, root))


def _clean(spark, root):
    return cleanse(listings(spark, root))[0]


def baselines(clean: DataFrame) -> DataFrame:
    train, test = clean.where(~is_test()), clean.where(is_test())
    mean = train.agg(F.avg("price").alias("m")).first()["m"]
    med = (stats.exact_quantiles(stats.long_values(train, ["price"]), [0.5]).first() or {"q": None})["q"]
    rows = []
    for name, value in (("mean", mean), ("median", med)):
        r = test.agg(F.sqrt(F.avg((F.lit(value) - F.col("price")) ** 2)).alias("rmse"),
                     F.avg(F.abs(F.lit(value) - F.col("price"))).alias("mae")).first()
        rows.append((name, float(value), r["rmse"], r["mae"]))
    return clean.sparkSession.createDataFrame(rows, "baseline string, value double, rmse double, mae double")


def listing_baseline(spark: SparkSession, root: str) -> DataFrame:
    return baselines(_clean(spark, root))


def feature_stages(one_hot: bool) -> tuple[list, list[str]]:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in STRING_COLUMNS]
    flags = [f"{c}_na" for c in IMPUTED]
    if one_hot:
        enc = OneHotEncoder(inputCols=[f"{c}_idx" for c in STRING_COLUMNS],
                            outputCols=[f"{c}_vec" for c in STRING_COLUMNS], dropLast=True)
        cols = NUMERIC + flags + [f"{c}_vec" for c in STRING_COLUMNS]
        return idx + [enc], cols
    return idx, NUMERIC + flags + [f"{c}_idx" for c in STRING_COLUMNS]


def tree_bins(df: DataFrame) -> int:
    """Bins that the tree learners need: one for each category of the widest column, and one for unseen values."""
    widths = df.agg(*[F.count_distinct(c) for c in STRING_COLUMNS]).first()
    return max(64, max(widths) + 2)


def price_pipeline(learner, one_hot: bool, label: str = "price") -> Pipeline:
    stages, cols = feature_stages(one_hot)
    learner = learner.setFeaturesCol("features").setLabelCol(label)
    return Pipeline(stages=stages + [VectorAssembler(inputCols=cols, outputCol="features"), learner])


def _predictions(model: PipelineModel, test: DataFrame, log: bool = False) -> DataFrame:
    p = model.transform(test)
    pred = F.exp("prediction") if log else F.col("prediction")
    return p.select("listing_id", "snapshot_date", "price", pred.alias("prediction"))



def model_path(spark: SparkSession, root: str, name: str) -> str:
    """Where the models of this application and table folder are saved."""
    key = hashlib.sha1(f"{spark.sparkContext.applicationId}|{root.rstrip('/')}".encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/models/listing-{name}-{key}"


def _fit_predict(spark, root, learner, one_hot: bool, log: bool = False, name: str = "model"):
    clean = _clean(spark, root)
    train, test = clean.where(~is_test()), clean.where(is_test())
    if not one_hot:
        learner = learner.setMaxBins(tree_bins(train))
    if log:
        train = train.withColumn("log_price", F.log("price"))
    model = price_pipeline(learner, one_hot, "log_price" if log else "price").fit(train)
    path = model_path(spark, root, name)
    model.write().overwrite().save(path)
    spark.createDataFrame([(name,)], "model string").write.parquet(f"{path}/complete")
    return model, _predictions(PipelineModel.load(path), test, log), path


def linear_model(spark: SparkSession, root: str) -> tuple[PipelineModel, str, dict]:
    """The linear price model with its encoders, saved under the checkpoint folder together
    with the cleaning medians; reused by later jobs of the same application."""
    path = model_path(spark, root, "linear")
    if not path_exists(spark, f"{path}/meta"):
        clean, medians = cleanse(listings(spark, root))
        model = price_pipeline(LinearRegression(regParam=0.1, elasticNetParam=0.0), True).fit(clean.where(~is_test()))
        model.write().overwrite().save(f"{path}/model")
        spark.createDataFrame([(json.dumps(medians),)], "medians string").write.mode("overwrite").parquet(f"{path}/meta")
    medians = json.loads(spark.read.parquet(f"{path}/meta").first()["medians"])
    return PipelineModel.load(f"{path}/model"), path, medians


def listing_price_linear(spark: SparkSession, root: str) -> DataFrame:
    model, path, _ = linear_model(spark, root)
    lr = model.stages[-1]
    spark.createDataFrame([(i, float(c)) for i, c in enumerate(lr.coefficients.toArray())] +
                          [(-1, float(lr.intercept))], "feature_index int, coefficient double") \
        .write.mode("overwrite").parquet(f"{path}/coefficients")
    return _predictions(model, _clean(spark, root).where(is_test()))


def coefficients(model: PipelineModel) -> list[tuple[str, str | None, float]]:
    """(feature, category, coefficient) of a linear model: the intercept, each number and each category of a text column.
    A missing or unseen category is the baseline."""
    labels = {s.getInputCol(): s.labels for s in model.stages if isinstance(s, StringIndexerModel)}
    linear = model.stages[-1]
    rows, at = [("(intercept)", None, float(linear.intercept))], 0
    for name in next(s for s in model.stages if isinstance(s, VectorAssembler)).getInputCols():
        column = name.removesuffix("_vec")
        if column in labels:
            rows += [(column, v, float(linear.coefficients[at + i])) for i, v in enumerate(labels[column])]
            at += len(labels[column])
        else:
            rows.append((name, None, float(linear.coefficients[at])))
            at += 1
    if at != len(linear.coefficients):
        raise ValueError(f"{len(linear.coefficients)} coefficients for {at} features")
    return rows


def listing_price_linear_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Intercept and coefficients of the saved linear price model, by column and category."""
    return spark.createDataFrame(coefficients(linear_model(spark, root)[0]), "feature string, category string, coefficient double")


def listing_price_log_linear(spark: SparkSession, root: str) -> DataFrame:
    return _fit_predict(spark, root, LinearRegression(regParam=0.01, elasticNetParam=0.0), True, log=True,
                        name="log-linear")[1]


def listing_price_tree(spark: SparkSession, root: str) -> DataFrame:
    model, preds, path = _fit_predict(spark, root, DecisionTreeRegressor(maxDepth=6, seed=42), False,
                                      name="tree")
    _, cols = feature_stages(False)
    imp = model.stages[-1].featureImportances.toArray()
    ranked = sorted(zip(cols, imp), key=lambda x: -x[1])
    spark.createDataFrame([(i + 1, c, float(v)) for i, (c, v) in enumerate(ranked)],
                          "rank int, feature string, importance double") \
        .write.mode("overwrite").parquet(f"{path}-importances")
    return preds


def listing_price_forest(spark: SparkSession, root: str) -> DataFrame:
    return _fit_predict(spark, root, RandomForestRegressor(numTrees=30, maxDepth=8, seed=42), False,
                        name="forest")[1]


def explain_forest(model: PipelineModel, path: str, df: DataFrame, keys: list[str]) -> DataFrame:
    """(*keys, feature, contribution, base_value, prediction): Shapley values of each prediction of the forest saved at ``path``.

    Text columns come under their own names. Rows with equal features get equal values.
    """
    inputs = model.stages[-2].getInputCols()
    stage = f"{len(model.stages) - 1}_{model.stages[-1].uid}"
    forest = read_forest(df.sparkSession, f"{path}/stages/{stage}")
    names, base = [c.removesuffix("_idx") for c in inputs], forest.base_value()

    def explained(f, rows):
        x = rows[inputs].to_numpy(dtype=float)
        out = rows[keys].loc[rows.index.repeat(len(names))].reset_index(drop=True)
        return out.assign(feature=names * len(rows), contribution=f.explain(x).ravel(), base_value=base,
                          prediction=f.predict(x).repeat(len(names)))

    for indexer in model.stages[:-2]:
        df = indexer.transform(df)
    kinds = ", ".join(f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keys)
    return score_partitions(df.select(*keys, *inputs), lambda: forest, explained,
                            f"{kinds}, feature string, contribution double, base_value double, prediction double")


def listing_price_explanations(spark: SparkSession, root: str) -> DataFrame:
    """What each feature adds to the saved forest's price of each test listing. The forest is fitted only if none is saved yet."""
    path = model_path(spark, root, "forest")
    if not path_exists(spark, f"{path}/complete"):
        listing_price_forest(spark, root)
    return explain_forest(PipelineModel.load(path), path, _clean(spark, root).where(is_test()), ["listing_id", "snapshot_date"])


def listing_price_boosted(spark: SparkSession, root: str) -> DataFrame:
    return _fit_predict(spark, root, GBTRegressor(maxIter=30, maxDepth=5, seed=42), False,
                        name="boosted")[1]


def listing_grid_search(spark: SparkSession, root: str) -> DataFrame:
    """3-fold cross-validated random forests over max_depth {2, 5} x num_trees {5, 10}, scored
    by rmse on price; the best setting is refitted on all training rows and saved.

    The forests fit log price and predict its exponential, so the few absurd prices of the feed
    do not decide the tree splits."""
    train = _clean(spark, root).where(~is_test()).withColumn("log_price", F.log("price"))
    rf = RandomForestRegressor(seed=42, maxBins=tree_bins(train), predictionCol="log_prediction")
    stages, cols = feature_stages(False)
    pipe = Pipeline(stages=stages + [VectorAssembler(inputCols=cols, outputCol="features"),
                                     rf.setFeaturesCol("features").setLabelCol("log_price"),
                                     SQLTransformer(statement="SELECT *, exp(log_prediction) AS prediction FROM __THIS__")])
    grid = ParamGridBuilder().addGrid(rf.maxDepth, [2, 5]).addGrid(rf.numTrees, [5, 10]).build()
    cv = CrossValidator(estimator=pipe, estimatorParamMaps=grid, numFolds=3, seed=42,
                        evaluator=RegressionEvaluator(labelCol="price", metricName="rmse"), parallelism=2)
    fitted = cv.fit(train)
    fitted.bestModel.write().overwrite().save(scratch_path(spark, "listing-grid-best"))
    rows = [(int(g[rf.maxDepth]), int(g[rf.numTrees]), float(m)) for g, m in zip(grid, fitted.avgMetrics)]
    best = min(range(len(rows)), key=lambda i: rows[i][2])
    return spark.createDataFrame([r + (i == best,) for i, r in enumerate(rows)],
                                 "max_depth int, num_trees int, cv_rmse double, is_best boolean")


def _draw_trial(rng: random.Random) -> tuple[str, dict]:
    kind = rng.choice(["linear", "tree", "forest", "boosted"])
    if kind == "linear":
        return kind, {"regParam": rng.choice([0.0, 0.01, 0.1, 1.0]), "elasticNetParam": rng.choice([0.0, 0.5])}
    if kind == "tree":
        return kind, {"maxDepth": rng.choice([4, 6, 8])}
    if kind == "forest":
        return kind, {"maxDepth": rng.choice([5, 8]), "numTrees": rng.choice([10, 20, 30])}
    return kind, {"maxDepth": rng.choice([3, 5]), "maxIter": rng.choice([10, 20, 30])}


def _learner(kind: str, params: dict, bins: int):
    if kind == "linear":
        return LinearRegression(**params)
    if kind == "tree":
        return DecisionTreeRegressor(maxBins=bins, seed=42, **params)
    if kind == "forest":
        return RandomForestRegressor(maxBins=bins, seed=42, **params)
    return GBTRegressor(maxBins=bins, seed=42, **params)


def listing_model_selection(spark: SparkSession, root: str, trials: int = 8, seed: int = 42) -> DataFrame:
    """Seeded random search over model kinds and settings, ranked on a validation split; the
    winner is refitted on fit plus validation rows and saved."""
    train = _clean(spark, root).where(~is_test())
    fit, val = train.randomSplit([0.8, 0.2], seed=seed)
    fit, val = fit.cache(), val.cache()
    rng, bins = random.Random(seed), tree_bins(train)
    ev = RegressionEvaluator(labelCol="price", metricName="rmse")
    board = []
    for t in range(1, trials + 1):
        kind, params = _draw_trial(rng)
        model = price_pipeline(_learner(kind, params, bins), kind == "linear").fit(fit)
        board.append((t, kind, json.dumps(params, sort_keys=True), float(ev.evaluate(model.transform(val)))))
    order = sorted(board, key=lambda r: (r[3], r[0]))
    ranks = {r[0]: i + 1 for i, r in enumerate(order)}
    win = order[0]
    best = price_pipeline(_learner(win[1], json.loads(win[2]), bins), win[1] == "linear").fit(train)
    best.write().overwrite().save(scratch_path(spark, "listing-selection-best"))
    return spark.createDataFrame([r + (ranks[r[0]],) for r in board],
                                 "trial int, model string, params string, val_rmse double, rank int")


def superhost_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Elastic-net logistic regression for superhost status; accuracy and curve areas on test rows."""
    clean = _clean(spark, root).where((F.col("snapshot_date") == F.lit(EARLY))
                                      & F.col("host_is_superhost").isin("t", "f"))
    data = clean.withColumn("label", (F.col("host_is_superhost") == "t").cast("double"))
    strings = [c for c in STRING_COLUMNS if c != "host_is_superhost"]
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in strings]
    enc = OneHotEncoder(inputCols=[f"{c}_idx" for c in strings], outputCols=[f"{c}_vec" for c in strings],
                        handleInvalid="keep")
    cols = NUMERIC + [f"{c}_na" for c in IMPUTED] + ["price"] + [f"{c}_vec" for c in strings]
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.5,
                            standardization=True, maxIter=100)
    model = Pipeline(stages=idx + [enc, VectorAssembler(inputCols=cols, outputCol="features"), lr]).fit(
        data.where(~is_test()))
    scored = model.transform(data.where(is_test())).cache()
    n = scored.count()
    acc = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("a")).first()["a"]
    roc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(scored)
    pr = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderPR").evaluate(scored)
    return spark.createDataFrame([("accuracy", float(acc), n), ("area_under_roc", float(roc), n),
                                  ("area_under_pr", float(pr), n)], "metric string, value double, n bigint")


def location_clusters(df: DataFrame, k: int = 8, seeds: tuple = (1, 2, 3, 4, 5)) -> DataFrame:
    """k-means on (latitude, longitude), best of several seeds by within-cluster sum of squares,
    run to convergence; each row gets its nearest centre, reported as its cluster's member mean."""
    pts = VectorAssembler(inputCols=["latitude", "longitude"], outputCol="features").transform(
        df.select("listing_id", "snapshot_date", "latitude", "longitude")).cache()
    best, best_cost = None, None
    for s in seeds:
        m = KMeans(k=k, seed=s, maxIter=300, tol=0.0, featuresCol="features").fit(pts)
        cost = m.summary.trainingCost
        if best_cost is None or cost < best_cost:
            best, best_cost = m, cost
    assigned = best.transform(pts).withColumnRenamed("prediction", "cluster")
    centres = assigned.groupBy("cluster").agg(F.avg("latitude").alias("center_lat"),
                                              F.avg("longitude").alias("center_lon"))
    return assigned.join(F.broadcast(centres), "cluster").select(
        "listing_id", "snapshot_date", F.col("cluster").cast("int"), "center_lat", "center_lon")


def listing_location_clusters(spark: SparkSession, root: str) -> DataFrame:
    return location_clusters(listings(spark, root))


def last_price_forecast(df: DataFrame) -> DataFrame:
    """Earlier scrape's price as the prediction of the later one, per later room type."""
    p = with_price(df)
    a = p.where(F.col("snapshot_date") == F.lit(EARLY)).select("listing_id", F.col("price").alias("prediction"))
    b = p.where(F.col("snapshot_date") == F.lit(LATE)).select("listing_id", F.col("price").alias("label"), "room_type")
    j = a.join(b, "listing_id").where(F.col("prediction").isNotNull() & F.col("label").isNotNull())
    m = regression_metrics(j, "label", "prediction", by=["room_type"])
    extra = j.groupBy("room_type").agg(
        F.max(F.abs(F.col("prediction") - F.col("label"))).alias("max_error"),
        F.sum((F.col("prediction") - F.col("label") + 1) ** 2).alias("custom"))
    return m.join(extra, "room_type").select("room_type", F.col("n").cast("bigint"), "rmse", "mse", "mae", "r2",
                                             "max_error", "custom")


def listing_regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    return last_price_forecast(listings(spark, root))


def _sides(spark, root):
    p = with_price(listings(spark, root))
    return p.where(F.col("snapshot_date").isin(EARLY, LATE)).withColumn(
        "_side", F.when(F.col("snapshot_date") == F.lit(EARLY), "a").otherwise("b"))


def listing_drift_ks(spark: SparkSession, root: str, alpha: float = 0.05) -> DataFrame:
    vals = stats.long_values(_sides(spark, root), DRIFT_NUMERIC, "_side")
    rows = stats.ks_test(vals, "a", "b").collect()
    out = []
    for r in rows:
        na, nb = r["n_a"], r["n_b"]
        p = stats.kolmogorov_sf((na * nb / (na + nb)) ** 0.5 * r["ks_stat"]) if na and nb else None
        out.append((r["column"], float(r["ks_stat"]), p, p is not None and p <= alpha / len(DRIFT_NUMERIC)))
    return spark.createDataFrame(out, "column string, ks_stat double, p_value double, drift boolean")


def listing_drift_js(spark: SparkSession, root: str, threshold: float = 0.2) -> DataFrame:
    vals = stats.long_values(_sides(spark, root), DRIFT_NUMERIC, "_side")
    d = stats.js_distance(vals, "a", "b")
    return d.select("column", "distance", (F.col("distance") >= threshold).alias("drift"))


def listing_drift_chi2(spark: SparkSession, root: str, alpha: float = 0.05) -> DataFrame:
    counts = stats.chi2_counts(_sides(spark, root), DRIFT_CATEGORICAL, "_side", "a", "b")
    found = {r["column"]: (r["chi2"], r["dof"]) for r in stats.chi2_statistic(counts).collect()}
    out = []
    for col in DRIFT_CATEGORICAL:
        chi2, dof = found.get(col, (0.0, 0))
        p = stats.chi2_sf(chi2, dof) if dof > 0 else 1.0
        out.append((col, chi2, dof, p, p < alpha / len(DRIFT_CATEGORICAL)))
    return spark.createDataFrame(out, "column string, chi2 double, dof int, p_value double, drift boolean")


def listing_drift_nulls(spark: SparkSession, root: str) -> DataFrame:
    df = _sides(spark, root)
    cols = [c for c in listings(spark, root).columns]
    aggs = [F.avg(F.col(c).isNull().cast("double") * 100).alias(c) for c in cols]
    a = df.where(F.col("_side") == "a").agg(*aggs).first()
    b = df.where(F.col("_side") == "b").agg(*aggs).first()
    return spark.createDataFrame([(c, a[c], b[c]) for c in cols], "column string, pct_null_a double, pct_null_b double")


def listing_drift_summary(spark: SparkSession, root: str) -> DataFrame:
    vals = stats.long_values(_sides(spark, root), DRIFT_NUMERIC, "_side")
    basic = vals.groupBy("column", "side").agg(
        F.count(F.lit(1)).cast("double").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
    q = stats.exact_quantiles(vals, [0.25, 0.5, 0.75])
    qw = q.groupBy("column", "side").pivot("p", [0.25, 0.5, 0.75]).agg(F.first("q"))
    qw = qw.toDF("column", "side", "25%", "50%", "75%")
    allstats = basic.join(qw, ["column", "side"])
    names = ["count", "mean", "std", "min", "25%", "50%", "75%", "max"]
    long = allstats.select("column", "side", F.explode(F.array(*[
        F.struct(F.lit(n).alias("statistic"), F.col(f"`{n}`").alias("v")) for n in names])).alias("_s"))
    long = long.select("column", "side", "_s.statistic", "_s.v")
    wide = long.groupBy("column", "statistic").agg(F.max(F.when(F.col("side") == "a", F.col("v"))).alias("value_a"),
                                                   F.max(F.when(F.col("side") == "b", F.col("v"))).alias("value_b"))
    pct = 100 * F.abs((F.col("value_a") - F.col("value_b")) / (F.col("value_a") + F.lit(1e-100)))
    return wide.select("column", "statistic", "value_a", "value_b", pct.alias("pct_change"))


PROFILE_COLUMNS = ["price", "accommodates", "bedrooms", "minimum_nights", "review_scores_rating"]


def listing_profile(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    vals = stats.long_values(with_price(listings(spark, root)), PROFILE_COLUMNS)
    agg = vals.groupBy("column").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"), F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"),
        F.max("value").alias("max"))
    return agg.select("column", "count", "mean", "stddev", "min", F.col("_q")[0].alias("q25"),
                      F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q75"), "max")


def listing_value_counts(spark: SparkSession, root: str) -> DataFrame:
    return (listings(spark, root).groupBy("room_type").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col("room_type").asc()))


def listing_price_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation with price of every double column, one aggregate pass."""
    df = with_price(listings(spark, root))
    cols = [f.name for f in df.schema.fields if f.dataType.typeName() == "double" and f.name != "price"]
    row = df.agg(*[F.corr(c, "price").alias(c) for c in cols]).first()
    return spark.createDataFrame([(c, None if row[c] is None or math.isnan(row[c]) else float(row[c])) for c in cols],
                                 "column string, correlation double")


def price_histogram(df: DataFrame, bins: int = 20) -> DataFrame:
    """Equal-width bins over [min, max]; the maximum falls in the last bin; empty bins kept.
    The range is one aggregated row; as literals it keeps the binning a narrow projection."""
    p = df.where(F.col("price").isNotNull())
    r = p.agg(F.min("price").alias("lo"), F.max("price").alias("hi")).first()
    spark = df.sparkSession
    if r["lo"] is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, n bigint")
    lo, hi = float(r["lo"]), float(r["hi"])
    width = (hi - lo) / bins
    b = (F.lit(1) if width == 0 else
         F.least(F.floor((F.col("price") - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins))).cast("int")
    counts = p.select(b.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(counts, "bin", "left")
            .select("bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
                    (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def listing_price_histogram(spark: SparkSession, root: str) -> DataFrame:
    return price_histogram(with_price(listings(spark, root)))


def listing_stream_scoring(spark: SparkSession, root: str, files_per_batch: int | None = None, store: str | None = None) -> DataFrame:
    """Listings read as a stream, cleaned with the model's saved medians and scored by the
    saved linear model; predictions appended to a Parquet sink partitioned by scrape date
    (the file sink's log makes each row land exactly once, also across restarts). ``store`` holds the predictions and the
    stream's checkpoint; given again, only new files are read."""
    store = store or scratch_path(spark, "listing-scoring")
    model, _, medians = linear_model(spark, root)
    schema = listings(spark, root).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    clean, _ = cleanse(reader.parquet(stream_path(root, "listings.parquet")), medians)
    scored = model.transform(clean).select("listing_id", "snapshot_date", "prediction")
    sink = f"{store}/predictions"
    q = (scored.writeStream.format("parquet").partitionBy("snapshot_date")
         .option("checkpointLocation", f"{store}/checkpoint")
         .trigger(availableNow=True).start(sink))
    q.awaitTermination()
    return spark.read.parquet(sink).select("listing_id", "snapshot_date", "prediction")


def listing_feature_upsert(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """A feature table made from the first scrape, into which the second is merged with a column of its own.

    Each merge reads the stored version and writes the next one under ``table``."""
    table = table or scratch_path(spark, "listing-features")
    rows = with_price(listings(spark, root)).dropDuplicates(["listing_id", "snapshot_date"])
    first = rows.where(F.col("snapshot_date") == F.lit(EARLY)).select("listing_id", "room_type", "price", "accommodates")
    second = rows.where(F.col("snapshot_date") == F.lit(LATE)).select("listing_id", "room_type", "price", "review_scores_rating")
    first.write.mode("overwrite").parquet(f"{table}/v=0")
    upsert(spark.read.parquet(f"{table}/v=0"), second, ["listing_id"]).write.mode("overwrite").parquet(f"{table}/v=1")
    return spark.read.parquet(f"{table}/v=1")


_PRICE = "try_cast(regexp_replace(price, '[$, ]', '', 'g') as double)"

LISTING_FEATURE_UPSERT_SQL = f"""
with l as (select distinct on (listing_id, snapshot_date) *, {_PRICE} as p from listings),
a as (select * from l where snapshot_date = date '2024-03-15'), b as (select * from l where snapshot_date = date '2024-09-15')
select coalesce(a.listing_id, b.listing_id) as listing_id, case when b.listing_id is null then a.room_type else b.room_type end as room_type,
  case when b.listing_id is null then a.p else b.p end as price, a.accommodates, b.review_scores_rating
from a full join b on a.listing_id = b.listing_id
"""

LISTING_VALUE_COUNTS_SQL = """
select room_type, count(*) as n from listings group by room_type order by n desc, room_type
"""

LISTING_PRICE_HISTOGRAM_SQL = """
with p as (select """ + _PRICE + """ as price from listings),
r as (select min(price) as lo, max(price) as hi from p where price is not null),
b as (select least(floor((price - lo) / ((hi - lo) / 20)) + 1, 20) as bin from p, r where price is not null),
g as (select i as bin from range(1, 21) t(i))
select cast(g.bin as int) as bin, lo + (g.bin - 1) * (hi - lo) / 20 as lower, lo + g.bin * (hi - lo) / 20 as upper,
       cast(count(b.bin) as bigint) as n
from g cross join r left join b on b.bin = g.bin group by g.bin, lo, hi
"""

LISTING_BASELINE_SQL = """
with c as (select """ + _PRICE + """ as price, listing_id from listings
           where """ + _PRICE + """ > 0 and minimum_nights <= 365),
tr as (select avg(price) as m, quantile_cont(price, 0.5) as med from c where listing_id % 5 <> 0),
te as (select price from c where listing_id % 5 = 0)
select 'mean' as baseline, m as value, sqrt(avg((m - price) * (m - price))) as rmse, avg(abs(m - price)) as mae
from tr, te group by m
union all
select 'median', med, sqrt(avg((med - price) * (med - price))), avg(abs(med - price)) from tr, te group by med
"""

LISTING_REGRESSION_METRICS_SQL = """
with p as (select listing_id, snapshot_date, room_type, """ + _PRICE + """ as price from listings),
j as (select a.price as pred, b.price as y, b.room_type from p a join p b using (listing_id)
      where a.snapshot_date = date '2024-03-15' and b.snapshot_date = date '2024-09-15'
        and a.price is not null and b.price is not null),
m as (select room_type, avg(y) as my from j group by 1)
select room_type, count(*) as n, sqrt(avg((pred - y) * (pred - y))) as rmse, avg((pred - y) * (pred - y)) as mse,
  avg(abs(pred - y)) as mae,
  case when sum((y - my) * (y - my)) = 0 then null else 1 - sum((pred - y) * (pred - y)) / sum((y - my) * (y - my)) end as r2,
  max(abs(pred - y)) as max_error, sum((pred - y + 1) * (pred - y + 1)) as custom
from j join m using (room_type) group by room_type
"""

LISTING_DRIFT_SUMMARY_SQL = """
with p as (select case when snapshot_date = date '2024-03-15' then 'a' else 'b' end as side,
                  """ + _PRICE + """ as price, accommodates, bedrooms, minimum_nights, number_of_reviews,
                  review_scores_rating
           from listings where snapshot_date in (date '2024-03-15', date '2024-09-15')),
v as (unpivot p on price, accommodates, bedrooms, minimum_nights, number_of_reviews, review_scores_rating
      into name "column" value x),
s as (select "column", side, cast(count(x) as double) as "count", avg(x) as mean, stddev_samp(x) as std,
             min(x) as "min", quantile_cont(x, 0.25) as "25%", quantile_cont(x, 0.5) as "50%",
             quantile_cont(x, 0.75) as "75%", max(x) as "max" from v where x is not null group by all),
l as (unpivot s on "count", mean, std, "min", "25%", "50%", "75%", "max" into name statistic value val)
select a."column", a.statistic, a.val as value_a, b.val as value_b,
       100 * abs((a.val - b.val) / (a.val + 1e-100)) as pct_change
from l a join l b on a."column" = b."column" and a.statistic = b.statistic and a.side = 'a' and b.side = 'b'
"""


_LISTING_COLUMNS = ["listing_id", "snapshot_date", "host_is_superhost", "cancellation_policy", "instant_bookable",
                    "neighbourhood_cleansed", "property_type", "room_type", "bed_type", "host_total_listings_count",
                    "latitude", "longitude", "accommodates", "bathrooms", "bedrooms", "beds", "minimum_nights",
                    "number_of_reviews"] + REVIEW_COLUMNS + ["price"]


def _nulls_sql() -> str:
    parts = [f"select '{c}' as \"column\", "
             f"100.0 * count(*) filter (where side = 'a' and {c} is null) / count(*) filter (where side = 'a') as pct_null_a, "
             f"100.0 * count(*) filter (where side = 'b' and {c} is null) / count(*) filter (where side = 'b') as pct_null_b "
             f"from s" for c in _LISTING_COLUMNS]
    return ("with s as (select *, " + _PRICE + " as parsed_price, "
            "case when snapshot_date = date '2024-03-15' then 'a' else 'b' end as side from listings "
            "where snapshot_date in (date '2024-03-15', date '2024-09-15'))\n"
            + "\nunion all\n".join(p.replace(" price is null", " parsed_price is null") for p in parts))


def _correlation_sql() -> str:
    cols = [c for c in NUMERIC]
    parts = [f"select '{c}' as \"column\", case when count(*) filter (where {c} is not null and p is not null) < 2 "
             f"or stddev_samp({c}) filter (where p is not null) = 0 "
             f"or stddev_samp(p) filter (where {c} is not null) = 0 then null else corr(p, {c}) end as correlation "
             f"from s" for c in cols]
    return "with s as (select *, " + _PRICE + " as p from listings)\n" + "\nunion all\n".join(parts)


LISTING_DRIFT_NULLS_SQL = _nulls_sql()
LISTING_PRICE_CORRELATION_SQL = _correlation_sql()
