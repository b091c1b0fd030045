"""Score texts for toxicity with gradient-boosted trees over a few dense features, calibrated by isotonic regression.

The lexicon is learned from labelled texts: words, and beginnings of words, that stand in toxic texts far more often
than chance allows. It thus follows the languages and spellings of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import row_key, stored
from quarry.llm.words import ALNUM, Lookup, hashed_words, mix, slices
from quarry.sources.tables import read_table

#: About how many labelled texts the model is fitted on, whatever the size of the corpus.
LABELLED = 20_000
#: Beginnings of words that are counted beside whole words, in bytes.
HEADS = (4, 5, 6, 7)
#: Log-likelihood ratio from which a word belongs to the lexicon (chance below one in a million), and its most entries.
EVIDENCE = 25.0
ENTRIES = 4096
#: Words between an entry of the lexicon and a word for "you" at most.
NEAR = 4

_YOU = "you your yours yourself u ur tu te toi ton ta tes vous votre vos du dich dir dein deine euch ihr sie ti tus usted ustedes vosotros"
FEATURES = ("lexicon_words", "lexicon_heads", "lexicon_weight", "strongest", "lexicon_count", "near_you", "capitals", "punctuation", "exclamations", "obfuscated", "length")

_UPPER = np.array([65 <= b <= 90 for b in range(256)])
_LETTER = np.array([chr(b).isalpha() or b >= 128 for b in range(256)])
_MARK = np.array([33 <= b <= 126 and not chr(b).isalnum() for b in range(256)])
_DISGUISE = np.array([chr(b) in "0123456789@$*!#+" for b in range(256)])


def _keys(batch: pa.RecordBatch):
    """Words of the texts, and keys for each word and each of its beginnings."""
    words = hashed_words(batch.column("text"), ALNUM)
    return words, [words.hashes] + [mix(words.heads(n) + np.uint64(n)) for n in HEADS]


def _distinct_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (piece for whole in batches for piece in slices(whole)):
        words, keys = _keys(batch)
        toxic = batch.column("label").to_numpy()
        own = [np.unique(np.concatenate([k[a:b] for k in keys])) for a, b in zip(words.first[:-1], words.first[1:])]
        yield pa.RecordBatch.from_pydict({"key": np.concatenate(own).view(np.int64), "toxic": np.repeat(toxic, [len(o) for o in own])})


class Lexicon:
    """Weights of keys; 0 for any other key."""

    def __init__(self, keys: np.ndarray, weights: np.ndarray):
        self.find, self.weights = Lookup(keys), np.append(weights, 0.0)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        return self.weights[self.find(keys)]


def learn_lexicon(labelled: DataFrame) -> Lexicon:
    """Keys that stand in more toxic texts of ``labelled`` (text, label) than their number of texts makes likely."""
    n, bad = labelled.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    counts = labelled.select("text", F.col("label").cast("long")).mapInArrow(_distinct_keys, "key long, toxic long").groupBy("key").agg(
        F.count("*").cast("double").alias("n"), F.sum("toxic").cast("double").alias("bad"))
    rate = (bad + 0.5) / (n + 1)
    part = lambda k, p: F.when(k > 0, k * F.log(k / (F.col("n") * p))).otherwise(0.0)
    found = counts.where((F.col("bad") > 2) & (F.col("bad") > 2 * rate * F.col("n"))).withColumn(
        "evidence", 2 * (part(F.col("bad"), rate) + part(F.col("n") - F.col("bad"), 1 - rate)))
    found = found.where(F.col("evidence") > EVIDENCE).orderBy(F.desc("evidence"), "key").limit(ENTRIES).toPandas()
    odds = np.log((found["bad"] + 0.5) / (found["n"] - found["bad"] + 0.5)) - np.log(rate / (1 - rate))
    return Lexicon(found["key"].to_numpy(np.int64).view(np.uint64), odds.to_numpy(float))


def features(batch: pa.RecordBatch, lexicon: Lexicon) -> np.ndarray:
    """One row of FEATURES for each text; rates are a word's or a byte's."""
    words, keys = _keys(batch)
    whole, heads = lexicon(keys[0]), np.max([lexicon(k) for k in keys[1:]], axis=0)
    best = np.maximum(whole, heads)
    you = np.isin(words.hashes, hashed_words(pa.array([_YOU]), ALNUM).hashes)
    reach = np.concatenate([np.zeros(NEAR, np.int64), np.cumsum(you), np.full(NEAR + 1, you.sum())])
    near = (best > 0) & (reach[2 * NEAR + 1:][:len(you)] - reach[:len(you)] > 0)
    data = words.data
    hidden = np.zeros(len(data), bool)
    if len(data) > 2:
        hidden[1:-1] = _DISGUISE[data[1:-1]] & _LETTER[data[:-2]] & _LETTER[data[2:]]

    def per(values: np.ndarray, first: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
        return sums[first[1:]] - sums[first[:-1]]

    n, size = np.maximum(np.diff(words.first), 1), np.maximum(np.diff(words.offsets), 1)
    count = per(best > 0, words.first)
    has = np.flatnonzero(np.diff(words.first))
    strongest = np.zeros(batch.num_rows)
    if len(has):
        strongest[has] = np.maximum.reduceat(best, words.first[has])
    return np.column_stack([
        per(whole > 0, words.first) / n, per(heads > 0, words.first) / n, per(best, words.first) / n, strongest, np.log1p(count), per(near, words.first) / n,
        per(_UPPER[data], words.offsets) / size, per(_MARK[data], words.offsets) / size, per(data == 33, words.offsets) / size, per(hidden, words.offsets) / n,
        np.log1p(np.diff(words.first))])


def _with_features(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    others = [f for f in docs.schema.fields if f.name != "text"]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (piece for whole in batches for piece in slices(whole)):
            rows = features(batch, lexicon)
            lists = pa.ListArray.from_arrays(np.arange(0, rows.size + 1, len(FEATURES), dtype=np.int32), rows.ravel())
            yield pa.RecordBatch.from_pydict({f.name: batch.column(f.name) for f in others} | {"features": lists})

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in others) + ", features array<double>"
    return docs.mapInArrow(describe, schema).withColumn("features", array_to_vector("features"))


def score_toxicity(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """(doc_id, score) for each row of ``docs`` (doc_id, text): from 0 to 1, the likelihood that its label is 1.

    ``labelled`` (doc_id, text, label) is what the model learns from, about LABELLED rows of it chosen by their doc_id;
    rows without a label are left out. NULL and empty texts get a score as any other. With labels of one kind only, or
    none, every score is their mean, or 0.
    """
    labelled = labelled.where("label is not null").select("doc_id", "text", F.col("label").cast("double"))
    labelled = stored(labelled, "labelled")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    mean, kinds = labelled.agg(F.coalesce(F.avg("label"), F.lit(0.0)), F.countDistinct("label")).first()
    if kinds < 2:
        return docs.select("doc_id", F.lit(mean).alias("score"))
    lexicon = learn_lexicon(labelled)
    rows = stored(_with_features(labelled, lexicon), "toxicity-features")
    apart = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    trees = GBTClassifier(maxIter=25, maxDepth=3, stepSize=0.2, subsamplingRate=0.8, minInstancesPerNode=5, seed=7).fit(rows.where(~apart))
    chance = vector_to_array("probability")[1]
    fitted = trees.transform(rows.where(apart)).select(chance.alias("chance"), "label")
    steps = IsotonicRegression(featuresCol="chance", predictionCol="step").fit(fitted if not fitted.isEmpty() else trees.transform(rows).select(chance.alias("chance"), "label"))
    scored = steps.transform(trees.transform(_with_features(docs, lexicon)).select("doc_id", chance.alias("chance")))
    # A hundredth of the trees' own value keeps the order inside a step.
    return scored.select("doc_id", F.least(F.lit(1.0), F.greatest(F.lit(0.0), 0.99 * F.col("step") + 0.01 * F.col("chance"))).alias("score"))


def _held_out():
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts with a toxicity label, without the fifth of them that is held out for tests. Of several labels, the
    highest counts; a label of a doc_id that stands for several texts tells nothing."""
    labels = labels.where("toxic is not null").where(~_held_out()).groupBy("doc_id").agg(F.max("toxic").alias("label"))
    share = min(1.0, LABELLED / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "label").agg(F.min("text").alias("text"), F.max("text").alias("other"))
    return texts.where(F.col("text").eqNullSafe(F.col("other"))).select("doc_id", "text", "label")


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are rather not toxic, with all their columns. A doc_id may be NULL or stand for several texts."""
    keyed = docs.select(row_key().alias("doc_id"), "text")
    toxic = score_toxicity(keyed, labelled_texts(docs, labels)).where("score >= 0.5").select(F.col("doc_id").alias("toxic")).distinct()
    return docs.join(toxic, row_key() == toxic["toxic"], "left_anti")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, and whether its label was held out from the model."""
    docs = read_table(spark, root, "documents")
    scored = score_toxicity(docs, labelled_texts(docs, read_table(spark, root, "labels")))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
