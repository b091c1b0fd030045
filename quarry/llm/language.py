"""Tell the language of texts by averaged embeddings of hashed subwords under a linear softmax.

Subwords are runs of 2, 3 and 4 bytes. The model is trained by stochastic gradient descent in numpy on a bounded number
of texts for each language. Its confidence is calibrated on texts kept apart, and so is the level below which an answer
counts as doubtful.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import stored
from quarry.llm.words import slices, text_bytes
from quarry.sources.tables import read_table

#: Texts of each language that the model sees at most, one in five of them for calibration.
TEXTS = 800
BUCKETS, DIMENSIONS = 1 << 14, 16
EPOCHS, BATCH, RATE = 12, 32, 2.0
#: Share of right answers in the calibration texts that may be called doubtful.
DOUBTFUL = 0.01
UNKNOWN = "und"

_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint32)


def subword_shares(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text, the share of each bucket among its subwords; zeros for a text of one byte or none."""
    data, offsets = text_bytes(texts)
    data = _LOWER[data]
    hashes, value = [], data
    for n in (2, 3, 4):
        value = value[:-1] * np.uint32(0x01000193) + data[n - 1:] if len(data) >= n else value[:0]
        hashes.append(((value + np.uint32(n)) * np.uint32(0x9E3779B1)) >> np.uint32(18))
    for a, b in zip(offsets[:-1], offsets[1:]):
        counts = np.zeros(BUCKETS)
        for n, h in zip((2, 3, 4), hashes):
            counts += np.bincount(h[a:max(a, b - n + 1)], minlength=BUCKETS)
        yield (counts / max(counts.sum(), 1)).astype(np.float32)


def _sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (piece for whole in batches for piece in slices(whole)):
        rows = [(np.flatnonzero(s), s) for s in subword_shares(batch.column("text"))]
        yield pa.RecordBatch.from_pydict({"lang": batch.column("lang"), "order": batch.column("order"), "at": [k.astype(np.int32) for k, _ in rows],
                                          "share": [s[k] for k, s in rows]})


class LanguageModel:
    """Weights of each bucket for each language: the product of embeddings and output layer."""

    def __init__(self, examples: pd.DataFrame, seed: int = 3):
        self.languages = sorted(examples["lang"].unique())
        label = np.searchsorted(self.languages, examples["lang"])
        fit, rest = np.flatnonzero(np.arange(len(examples)) % 5), np.flatnonzero(np.arange(len(examples)) % 5 == 0)
        rng = np.random.default_rng(seed)
        vectors = rng.uniform(-0.5, 0.5, (BUCKETS, DIMENSIONS)).astype(np.float32)
        layer = np.zeros((DIMENSIONS, len(self.languages)), np.float32)
        at, share = examples["at"].to_numpy(), examples["share"].to_numpy()
        for epoch in range(EPOCHS):
            rate = RATE * (1 - epoch / EPOCHS)
            order = rng.permutation(fit)
            for batch in np.split(order, range(BATCH, len(order), BATCH)):
                means = np.stack([share[i] @ vectors[at[i]] for i in batch])
                slope = self._softmax(means @ layer)
                slope[np.arange(len(batch)), label[batch]] -= 1
                back = slope @ layer.T * (rate / len(batch)) * 50  # shares are small: a subword meets few texts
                layer -= rate / len(batch) * means.T @ slope
                for i, step in zip(batch, back):
                    vectors[at[i]] -= share[i][:, None] * step
        self.weights, self.scale, self.least = vectors @ layer, 1.0, 0.0
        if len(rest):
            scores = np.stack([share[i] @ self.weights[at[i]] for i in rest])
            loss = lambda scale: -np.log(self._softmax(scores * scale)[np.arange(len(rest)), label[rest]] + 1e-9).mean()
            self.scale = min(np.geomspace(0.1, 10, 41), key=loss)
            chance = self._softmax(scores * self.scale)
            right = chance.argmax(axis=1) == label[rest]
            self.least = float(np.quantile(chance.max(axis=1)[right], DOUBTFUL)) if right.any() else 0.0

    @staticmethod
    def _softmax(scores: np.ndarray) -> np.ndarray:
        e = np.exp(scores - scores.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """Calibrated probability of each language for each text."""
        return self._softmax(np.stack([s @ self.weights for s in subword_shares(texts)]) * self.scale)


def learn_languages(labelled: DataFrame) -> LanguageModel | None:
    """Fit a model on TEXTS rows at most of each language of ``labelled`` (doc_id, text, lang), or None without any."""
    ids = stored(labelled.where("lang is not null and text is not null").select("doc_id", "lang", F.xxhash64("doc_id").alias("order")), "labelled-languages")
    # The smallest hashes are taken. A bound that about twice as many pass keeps the rest of a large language out of its ranking.
    share = ids.groupBy("lang").agg((2 * TEXTS / F.count("*")).alias("share"))
    chosen = ids.join(share, "lang").where(F.col("order") / 2.0**64 + 0.5 <= F.col("share")).withColumn("rank", F.expr("row_number() over (partition by lang order by order, doc_id)")).where(F.col("rank") <= TEXTS)
    texts = labelled.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "lang", "order")), "doc_id")
    examples = texts.select("lang", "order", "text").mapInArrow(_sparse, "lang string, order long, at array<int>, share array<float>").toArrow().to_pandas()
    return LanguageModel(examples.sort_values(["order", "lang"], ignore_index=True)) if len(examples) else None


def tell_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """(doc_id, lang_pred, score, doubtful) for each row of ``docs`` (doc_id, text).

    ``score`` is the calibrated probability of the answer. NULL texts, texts without a letter, and all texts if there
    is no model are "und" with score 0. Other columns play no part.
    """
    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (piece for whole in batches for piece in slices(whole)):
            chance = model(batch.column("text"))
            best = chance.argmax(axis=1)
            top = chance[np.arange(len(best)), best].astype(np.float64)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "has_letter": batch.column("has_letter"),
                                              "best": pa.array([model.languages[k] for k in best], pa.string()), "top": top, "unsure": top < model.least})

    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    if model is None:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("doubtful"))
    told = docs.mapInArrow(tell, "doc_id long, has_letter boolean, best string, top double, unsure boolean")
    known = F.col("has_letter")
    return told.select("doc_id", F.when(known, F.col("best")).otherwise(UNKNOWN).alias("lang_pred"), F.when(known, F.col("top")).otherwise(0.0).alias("score"),
                       (~known | F.col("unsure")).alias("doubtful"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document by a model of three quarters of them; the rest is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, root, "documents")
    told = tell_languages(docs, learn_languages(docs.where(~held_out)))
    return told.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "doubtful")
