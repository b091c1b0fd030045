"""Log-probabilities of texts under a log-bilinear language model trained by noise-contrastive estimation.

The model predicts the symbol of a word from the words before it. Words with enough occurrences are symbols of their own,
more of them the larger the corpus is. Every other word belongs to a class given by its first letters, and its share of
the class follows its count in the corpus.

Workers go through their own parts of the corpus and learn to tell its words from drawn ones; their changes are averaged
after each round. Symbols form groups of neighbours in frequency. A probability is that of the group times that of the
symbol within it, so that it is normalised exactly at the cost of two square roots of the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import stored
from quarry.llm.words import SPACED, Lookup, groups, hashed_words, mix, slices
from quarry.sources.tables import read_table

#: Classes of the words that are no symbols of their own.
CLASSES = 128
#: Frequent words whose counts each task holds, if there are not more symbols; counts of the others come by a join.
COMMON = 1 << 16
#: Words of context, size of the vectors, tokens in one step of training, and words drawn as noise for each step. A quarter
#: of these serve for groups, too.
CONTEXT, DIMENSIONS, STEP, NOISE = 3, 32, 512, 64
RATE = 0.1
#: Scores beyond it count as it, so that their exponentials are finite.
LIMIT = np.float32(60)
#: Each round takes one row in so many. A worker has at least so many tokens, and small corpora are gone through again.
ROUNDS, SHARE, LEAST_READ, MOST_PASSES = 4, 1 << 20, 1 << 22, 8
#: Rows of the model that are averaged together.
BLOCK = 4096
#: Words counted in one go.
CHUNK = 1 << 22

#: The end of a text is a token, too.
END = np.uint64(0x0E0D0E0D0E0D0E0D)


def _tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all tokens, each text's end included, their classes, and where each text begins."""
    words = hashed_words(batch.column("text"), SPACED)
    n = np.diff(words.first)
    first = words.first + np.arange(len(words.first))
    keys, classes = np.full(first[-1], END), np.zeros(first[-1], np.int64)
    at = np.arange(len(words.hashes)) + np.repeat(np.arange(len(n)), n)
    keys[at], classes[at] = words.hashes, (mix(words.heads(2)) % np.uint64(CLASSES)).astype(np.int64)
    return keys, classes, first


def _counted(keys: list[np.ndarray], classes: list[np.ndarray]) -> pa.RecordBatch:
    key, at, n = np.unique(np.concatenate(keys), return_index=True, return_counts=True)
    return pa.RecordBatch.from_pydict({"key": key.view(np.int64), "class": np.concatenate(classes)[at], "n": n})


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys, classes = [], []
    for batch in (piece for whole in batches for piece in slices(whole)):
        key, of, _ = _tokens(batch)
        keys.append(key)
        classes.append(of)
        if sum(map(len, keys)) > CHUNK:
            yield _counted(keys, classes)
            keys, classes = [], []
    if keys:
        yield _counted(keys, classes)


def least_count(total: int) -> float:
    """Occurrences that make a word a symbol. They grow far slower than the corpus, so that its vocabulary grows with it."""
    return total ** 0.25


class Symbols:
    """The common words with their counts, the first ``words`` of them symbols of their own, followed by the classes."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, words: int):
        self.find, self.counts, self.words, self.size = Lookup(keys), counts, words, words + CLASSES

    def __call__(self, batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """Keys, places among the common words (-1: none), symbols, those before them (``size``: none), and text begins."""
        keys, classes, first = _tokens(batch)
        place = self.find(keys)
        symbol = np.where((place >= 0) & (place < self.words), place, self.words + classes)
        at = np.arange(len(symbol)) - np.repeat(first[:-1], np.diff(first))
        before = np.full((len(symbol), CONTEXT), self.size)
        for k in range(CONTEXT):
            before[k + 1:, k] = np.where(at[k + 1:] > k, symbol[:-k - 1], self.size)
        return keys, place, symbol, before, first


class Model:
    """Vectors of context symbols, symbols, groups and places of the context, as rows of one table.

    A row is a vector, a bias and the sum of its squared gradients. A score is the product of a symbol's vector and the
    sum of the context's vectors, each weighted by its place, plus the symbol's bias.
    """

    def __init__(self, counts: np.ndarray, seed: int = 1):
        n = len(counts)
        self.group = int(np.ceil(np.sqrt(n)))
        self.symbols, self.groups = n + 1, 2 * n + 1
        self.places = self.groups + -(-n // self.group)
        self.chance = ((counts + 0.5) / (counts + 0.5).sum()).astype(np.float64)
        self.group_chance = np.add.reduceat(self.chance, np.arange(0, n, self.group))
        self.rows = np.random.default_rng(seed).normal(0, 0.1, (self.places + CONTEXT, DIMENSIONS + 2)).astype(np.float32)
        self.rows[:, -2:] = 0
        self.rows[self.symbols:self.places, -2] = np.log(np.concatenate([self.chance, self.group_chance]))
        self.rows[self.places:, :-2] = 1

    def _read(self, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Vectors of the context's words, and their weighted sum with a one for the bias."""
        vectors = self.rows.take(before, axis=0)[..., :-2]
        whole = np.ones((len(before), DIMENSIONS + 1), np.float32)
        whole[:, :-1] = np.einsum("nkd,kd->nd", vectors, self.rows[self.places:, :-2])
        return vectors, whole

    def learn(self, before: np.ndarray, symbol: np.ndarray, drawn: np.ndarray) -> None:
        """One step towards telling the symbols and groups of the text from those drawn, which all its tokens share."""
        vectors, whole = self._read(before)
        back = np.zeros_like(whole)
        at, slopes = [], []
        for start, own, noise, chance in ((self.symbols, symbol, drawn, self.chance), (self.groups, symbol // self.group, drawn[::4] // self.group, self.group_chance)):
            text, other = self.rows.take(start + own, axis=0)[:, :-1], self.rows[start + noise, :-1]
            missed = 1 / (1 + np.exp(np.einsum("nd,nd->n", whole, text) - np.log(len(noise) * chance[own]).astype(np.float32)))
            taken = whole @ other.T
            np.subtract(np.log(len(noise) * chance[noise]).astype(np.float32), taken, out=taken)
            np.exp(np.minimum(taken, LIMIT, out=taken), out=taken)
            taken += 1
            np.divide(-1, taken, out=taken)
            back += missed[:, None] * text + taken @ other
            at += [start + own, start + noise]
            slopes += [missed[:, None] * whole, taken.T @ whole]
        back[:, -1] = 0
        places = np.zeros((CONTEXT, DIMENSIONS + 1), np.float32)
        places[:, :-1] = np.einsum("nd,nkd->kd", back[:, :-1], vectors)
        at += [before.ravel(), np.arange(self.places, len(self.rows))]
        slopes += [(back[:, None] * self.rows[self.places:, :-1]).reshape(-1, DIMENSIONS + 1), places]
        at = np.concatenate(at)
        order = np.argsort(at)
        at = at[order]
        first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
        at, slope = at[first], np.add.reduceat(np.concatenate(slopes)[order], first)
        self.rows[at, -1] += (slope ** 2).mean(axis=1)
        self.rows[at, :-1] += RATE * slope / np.sqrt(self.rows[at, -1:] + 1e-8)

    def log_chances(self, before: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """Natural log-probability of each symbol after its context; those of all symbols sum to one."""
        _, whole = self._read(before)
        out = np.zeros(len(symbol))
        group, within = np.divmod(symbol, self.group)
        order = np.argsort(group.astype(np.int16), kind="stable")  # there are as many groups as the root of the symbols
        cuts = np.searchsorted(group[order], np.arange(len(self.group_chance) + 1))
        parts = [(slice(0, len(symbol)), self.groups, self.places, group)]
        for g in np.flatnonzero(np.diff(cuts)):
            start = self.symbols + g * self.group
            parts.append((order[cuts[g]:cuts[g + 1]], start, min(start + self.group, self.groups), within))
        for rows, start, end, own in parts:
            table = np.ascontiguousarray(self.rows[start:end, :-1].T)
            read, own = whole[rows], own[rows]
            for k in range(0, len(own), STEP):
                scores = read[k:k + STEP] @ table
                np.clip(scores, -LIMIT, LIMIT, out=scores)
                got = scores[np.arange(len(scores)), own[k:k + STEP]]
                got = got - np.log(np.exp(scores, out=scores) @ np.ones(scores.shape[1], np.float32))
                own_rows = slice(k, k + len(scores)) if isinstance(rows, slice) else rows[k:k + STEP]
                out[own_rows] += got
        return out


def _changes(model: Model, symbols: Symbols, turn: int, turns: int):
    """What a worker changes in the model, going once through every ``turns``-th row of its part of the corpus."""
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker, start = TaskContext.get().partitionId(), model.rows.copy()
        rng, last = np.random.default_rng([turn, worker]), np.cumsum(model.chance)
        seen = 0
        for batch in batches:
            mine = np.arange((turn - seen) % turns, batch.num_rows, turns)
            seen += batch.num_rows
            for piece in slices(batch.take(pa.array(mine))):
                _, _, symbol, before, _ = symbols(piece)
                order = rng.permutation(len(symbol))
                for k in range(0, len(order), STEP):
                    drawn = np.minimum(np.searchsorted(last, rng.random(NOISE)), len(last) - 1)
                    model.learn(before[order[k:k + STEP]], symbol[order[k:k + STEP]], drawn)
        for k in range(0, len(start), BLOCK):
            change = model.rows[k:k + BLOCK] - start[k:k + BLOCK]
            yield pa.RecordBatch.from_pydict({"block": pa.array([k], pa.int64()), "worker": pa.array([worker], pa.int64()), "change": pa.array([change.tobytes()], pa.binary())})

    return learn


def _averaged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The mean change of each row over the workers that met it."""
    for table in groups(batches, ["block"]):
        total = met = 0
        for change in table.column("change"):
            change = np.frombuffer(change.as_py(), np.float32).reshape(-1, DIMENSIONS + 2)
            total, met = total + change, met + (change[:, -1:] > 0)
        yield pa.RecordBatch.from_pydict({"block": table.column("block")[:1].combine_chunks(), "change": pa.array([(total / np.maximum(met, 1)).astype(np.float32).tobytes()], pa.binary())})


def train(corpus: DataFrame, symbols: Symbols, counts: np.ndarray) -> Model:
    """A model of all texts of ``corpus``, whose symbols have the given counts."""
    model, total = Model(counts), int(counts.sum())
    workers = max(1, min(corpus.sparkSession.sparkContext.defaultParallelism, total // SHARE))
    turns = ROUNDS if workers > 1 else 1
    passes = min(MOST_PASSES, -(-LEAST_READ // total)) if total else 0
    for turn in range(passes * turns):
        changes = corpus.coalesce(workers).mapInArrow(_changes(model, symbols, turn, turns), "block long, worker long, change binary")
        changes = changes.repartition("block").sortWithinPartitions("block", "worker").mapInArrow(_averaged, "block long, change binary")
        for block, change in changes.toLocalIterator():
            model.rows[block:block + BLOCK] += np.frombuffer(change, np.float32).reshape(-1, DIMENSIONS + 2)
    return model


def _scored(symbols: Symbols, model: Model, sizes: np.ndarray):
    """sizes: of each class, its words' counts and number, and one."""
    shares = np.append(np.zeros(symbols.words), np.log10(sizes))
    logs = np.append(np.log10(symbols.counts + 1.0), 0.0)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (piece for whole in batches for piece in slices(whole)):
            keys, place, symbol, before, first = symbols(batch)
            base = logs[place]
            own = model.log_chances(before, symbol) / np.log(10) - shares[symbol] + np.where(symbol >= symbols.words, base, 0.0)
            rare = np.flatnonzero(place < 0)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_tokens": np.diff(first), "n_common": np.add.reduceat(place >= 0, first[:-1], dtype=np.int64),
                "base": np.add.reduceat(base, first[:-1]), "own": np.add.reduceat(own, first[:-1]),
                "rare": pa.ListArray.from_arrays(np.searchsorted(rare, first).astype(np.int32), keys[rare].view(np.int64))})

    return score


def _common(counts: DataFrame, needed: float) -> pd.DataFrame:
    """The most frequent words, most frequent first: all with the needed count, and more of them up to COMMON."""
    level = F.floor(8 * F.log2("n"))
    levels = sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True)  # a few hundred whatever the corpus
    least = next((r["level"] + 1 for r, n in zip(levels, np.cumsum([r["count"] for r in levels])) if n > COMMON), 0)
    return counts.where((level >= least) | (F.col("n") >= needed)).toPandas().sort_values(["n", "key"], ascending=[False, True], ignore_index=True)


def score_texts(docs: DataFrame, corpus: DataFrame) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text), under a model of ``corpus`` (text).

    n_tokens: words between ASCII white space, A-Z in lower case, and one end. n_known: those that the corpus has.
    train_tokens: all tokens of the corpus. base_score: log10 probability under word counts with one added to each.
    score: the model's log10 probability. NULL and empty texts are an end alone, repeated rows are scored each by itself,
    and an empty corpus leaves every token unknown. Other columns play no part.
    """
    corpus = corpus.select("text")
    counts = stored(corpus.mapInArrow(_word_counts, "key long, class long, n long").groupBy("key").agg(F.min("class").alias("class"), F.sum("n").alias("n")), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = _common(counts, least_count(total))
    keys, n = common["key"].to_numpy(np.int64), common["n"].to_numpy(np.int64)
    words = int((n >= least_count(total)).sum())
    symbols = Symbols(keys.view(np.uint64), n, words)

    rare, sizes = np.zeros(CLASSES), np.ones(CLASSES)
    for of, size, number in counts.groupBy("class").agg(F.sum("n"), F.count("*")).collect():
        rare[of], sizes[of] = size, size + number + 1
    own = common["class"].to_numpy(np.int64)[:words]
    np.subtract.at(rare, own, n[:words])
    np.subtract.at(sizes, own, n[:words] + 1)
    model = train(corpus, symbols, np.concatenate([n[:words], rare]))

    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _scored(symbols, model, sizes), "doc_id long, n_tokens long, n_common long, base double, own double, rare array<long>")
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    # Frequent words are settled, so that no key of this join is a hot one. Words that the corpus lacks add log10(1).
    rare = scored.select("row", F.explode("rare").alias("key")).join(counts.select("key", "n"), "key")
    rare = rare.groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("more"), F.count("*").alias("known"))
    more, known = F.coalesce("more", F.lit(0.0)), F.coalesce("known", F.lit(0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_common") + known).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + more - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"), (F.col("own") + more).alias("score"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of every document under a model of six sevenths of them; the rest is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    docs = read_table(spark, root, "documents")
    scores = score_texts(docs, docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
