"""Find phrases of two and three words that occur together far more often than their parts suggest.

A phrase can be frequent only if its parts are. Frequent pairs are found first, then triples made of two such pairs.
All of them go into double-array tries, each with its share of the phrases. The texts are then read once: every position
goes to the trie that may hold the phrases beginning there, and numpy moves the states of many positions at once, word by word.
So there are as many scans of the texts for a large corpus as for a small one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import stored
from quarry.llm.words import Lookup, hashed_words, mix, slices
from quarry.sources.tables import read_table

#: Occurrences that make a phrase a candidate, and phrases reported for each language.
LEAST, REPORTED = 10, 2000
#: Groups in which the phrases of a language are ranked before the best of each are ranked together.
HEATS = 64
#: A shorter phrase goes when a longer one around it has this percentage of its occurrences.
COVERED = 50
#: Phrases in one trie, which takes about 40 bytes for each. More phrases take more tries, each of which has a task.
TRIE_PHRASES = 1 << 15
#: Rows that a task gathers before it merges equal ones.
HELD = 500_000
#: Bytes of text worked on at once; a position takes some 60 bytes while it is.
SLICE = 1 << 18
#: Frequent phrases are marked in 2**27 bits, whatever their number.
FILTER_BITS = 27

_BREAKS = b".,;:!?\n\x0b\x0c\r"
_BREAK = np.array([b in _BREAKS for b in range(256)])
_KEPT = np.array([b not in b" \t" + _BREAKS for b in range(256)])
_DIGIT = 10  # bits of a word's number that one level of a trie reads


class Positions:
    """Words of some texts as 64-bit symbols that differ by language, and whether the next word follows in the same piece."""

    def __init__(self, batch: pa.RecordBatch):
        self.words = hashed_words(batch.column("text"), _KEPT)
        self.text = np.repeat(np.arange(batch.num_rows), np.diff(self.words.first))
        self.symbols = mix(self.words.hashes + batch.column("lang_key").to_numpy().view(np.uint64)[self.text])
        breaks = np.concatenate([[0], np.cumsum(_BREAK[self.words.data])])
        self.follows = np.zeros(len(self.symbols), bool)
        self.follows[:-1] = (self.text[1:] == self.text[:-1]) & (breaks[self.words.start[1:]] == breaks[self.words.end[:-1]])

    def strings(self, at: np.ndarray) -> pa.Array:
        """The words at some positions, with A-Z in lower case."""
        start, size = self.words.start[at], (self.words.end - self.words.start)[at]
        ends = np.cumsum(size)
        data = self.words.data[np.repeat(start - ends + size, size) + np.arange(size.sum())]
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
        offsets = np.concatenate([[0], ends]).astype(np.int32)
        return pa.Array.from_buffers(pa.string(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _pair_hash(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return mix(a * np.uint64(3) + b)


def _hashes(symbols: np.ndarray) -> np.ndarray:
    """One hash for each column of ``symbols``; a single word is its own."""
    key = symbols[0]
    for s in symbols[1:]:
        key = _pair_hash(key, s)
    return key


def _merged(symbols: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Equal columns of ``symbols`` once, with the sum of their ``n``."""
    key = _hashes(symbols)
    order = np.argsort(key)
    first = np.flatnonzero(np.concatenate([[True], key[order][1:] != key[order][:-1]])) if len(order) else order
    return symbols[:, order[first]], np.add.reduceat(n[order], first) if len(first) else n


class Held:
    """Phrases met in a task with their numbers, equal ones merged as far as HELD rows reach."""

    def __init__(self):
        self.parts, self.size = [], 0

    def add(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Hold one column for each phrase met. Yields what is no longer held."""
        self.parts.append(_merged(symbols, np.ones(symbols.shape[1], np.int64)))
        self.size += len(self.parts[-1][1])
        if self.size > HELD:
            self.parts = [*self.rest()]
            self.size = len(self.parts[0][1])
            if self.size > HELD // 2:
                yield from self.parts
                self.parts, self.size = [], 0

    def rest(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if self.parts:
            yield _merged(np.concatenate([s for s, _ in self.parts], axis=1), np.concatenate([n for _, n in self.parts]))


def _is_marked(marked: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes >> np.uint64(64 - FILTER_BITS)
    return (marked[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1


def _sightings(length: int, marked: np.ndarray | None):
    """Phrases of a number of words seen in a task. With ``marked``, every pair inside must be among those marked."""
    def see(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Held()
        for batch in (piece for whole in batches for piece in slices(whole, size=SLICE)):
            p = Positions(batch)
            ok = p.follows[:max(0, len(p.symbols) - length + 1)].copy()
            for k in range(1, length - 1):
                ok &= p.follows[k:k + len(ok)]
            if marked is not None:
                known = _is_marked(marked, _pair_hash(p.symbols[:-1], p.symbols[1:]))
                for k in range(length - 1):
                    ok &= known[k:k + len(ok)]
            at = np.flatnonzero(ok)
            yield from _rows(held.add(np.stack([p.symbols[at + k] for k in range(length)])))
        yield from _rows(held.rest())

    def _rows(met):
        for symbols, n in met:
            n = np.minimum(n, LEAST).astype(np.int32)
            for a in range(0, len(n), 1 << 16):
                part = slice(a, a + (1 << 16))
                yield pa.RecordBatch.from_pydict({f"w{k + 1}": s[part].view(np.int64) for k, s in enumerate(symbols)} | {"n": n[part]})

    return see


def _frequent(docs: DataFrame, length: int, marked: np.ndarray | None = None) -> DataFrame:
    """All phrases of ``length`` words that occur LEAST times or more. Tasks report LEAST sightings at most, which is enough to tell."""
    words = [f"w{k + 1}" for k in range(length)]
    seen = docs.mapInArrow(_sightings(length, marked), ", ".join(f"{w} long" for w in words) + ", n int")
    return stored(seen.groupBy(*words).agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST).drop("n"), f"phrases-{length}")


def _phrases(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of the phrases (w1, w2, w3) of a batch, one row for each, and how many of them count."""
    words = [batch.column(w) for w in ("w1", "w2", "w3")]
    return np.stack([w.fill_null(0).to_numpy().view(np.uint64) for w in words], axis=1), sum(w.is_valid().to_numpy(zero_copy_only=False).astype(np.int64) for w in words)


def _marks(phrases: DataFrame) -> np.ndarray:
    """One bit for each of the phrases (w1, w2, w3); 16 MB at most, whatever their number."""
    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            symbols, lengths = _phrases(b)
            bit = np.concatenate([_hashes(symbols[lengths == k, :k].T) for k in (1, 2, 3)]) >> np.uint64(64 - FILTER_BITS)
            yield pa.RecordBatch.from_pydict({"cell": (bit >> np.uint64(6)).astype(np.int64), "bits": (np.uint64(1) << (bit & np.uint64(63))).view(np.int64)})

    cells = phrases.mapInArrow(bits, "cell long, bits long").groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
    marked = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    marked[cells["cell"].to_numpy()] = cells["bits"].to_numpy().view(np.uint64)
    return marked


class PhraseTrie:
    """Double-array trie of phrases. A state is a cell; its child by digit d is cell ``base[state] + d`` if ``check`` there names the state.

    Words are numbered, and each number is read as two digits, so that no state has more than 1,024 children.
    """

    def __init__(self, phrases: np.ndarray, lengths: np.ndarray, seed: int = 1):
        """``phrases``: one row of symbols for each phrase, of which the first ``lengths`` count."""
        inside = np.arange(phrases.shape[1]) < lengths[:, None]
        alphabet = np.unique(phrases[inside])
        self.number = Lookup(alphabet)
        ids = np.searchsorted(alphabet, np.where(inside, phrases, alphabet[0])) if len(alphabet) else np.zeros(phrases.shape, np.int64)
        node, nodes, parents, digits = np.zeros(len(phrases), np.int64), 1, [], []
        for k in range(phrases.shape[1]):
            rows = np.flatnonzero(lengths > k)
            for digit in self._digits(ids[rows, k]):
                edges, own = np.unique((node[rows] << 32) | digit, return_inverse=True)
                parents.append(edges >> 32)
                digits.append(edges & 0xFFFFFFFF)
                node[rows] = nodes + own
                nodes += len(edges)
        self._place(np.concatenate(parents), np.concatenate(digits), nodes, np.random.default_rng(seed))
        self.accepting = self.cell[node].astype(np.int32)  # the state of each phrase
        self.longest, self.lengths = phrases.shape[1], lengths.astype(np.int8)
        del self.cell

    @staticmethod
    def _digits(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return ids >> _DIGIT, ids & ((1 << _DIGIT) - 1)

    def _place(self, parent: np.ndarray, digit: np.ndarray, nodes: int, rng: np.random.Generator) -> None:
        """Give every state a base at which all cells of its children are free: random ones are tried for many states at once."""
        width = int(digit.max(initial=0)) + 1
        size = 2 * nodes + 2 * width
        degree = np.bincount(parent, minlength=nodes)
        first = np.concatenate([[0], np.cumsum(degree)])  # edges stand in the order of their parents
        self.cell, base = np.zeros(nodes, np.int64), np.zeros(nodes, np.int64)
        taken, owner = np.zeros(size, bool), np.zeros(size, np.int32)
        taken[0] = True  # the root
        high = int(degree.max(initial=0))
        while high > 0:  # states of many children first, while there is room
            left = np.flatnonzero((degree <= high) & (degree > high // 2))
            while len(left):
                tried = rng.integers(0, size - width, len(left))
                edge = np.repeat(first[left] - np.concatenate([[0], np.cumsum(degree[left])[:-1]]), degree[left]) + np.arange(degree[left].sum())
                state = np.repeat(np.arange(len(left)), degree[left])
                cells = tried[state] + digit[edge]
                owner[cells] = state
                failed = np.bincount(state[taken[cells] | (owner[cells] != state)], minlength=len(left)) > 0
                good = ~failed[state]
                taken[cells[good]] = True
                self.cell[1 + edge[good]] = cells[good]  # edge k leads to node k + 1
                base[left[~failed]] = tried[~failed]
                left = left[failed]
            high //= 2
        self.base, self.check = np.zeros(size, np.int32), np.full(size, -1, np.int32)
        self.base[self.cell] = base
        self.check[self.cell[1:]] = self.cell[parent]

    def next(self, states: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """States after a word each, and the places in ``states`` of those that go on."""
        alive = np.arange(len(states))
        for digit in self._digits(ids):
            reached = self.base[states] + digit[alive]
            on = self.check[reached] == states
            states, alive = reached[on], alive[on]
        return states, alive

    def visits(self, phrases: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For one word, then two and so on: the states reached and the rows of ``phrases`` that reach them."""
        at, states = np.arange(len(phrases)), np.zeros(len(phrases), np.int64)
        for k in range(self.longest):
            ids = self.number(phrases[at, k])
            on = np.flatnonzero((lengths[at] > k) & (ids >= 0))
            at = at[on]
            states, on = self.next(states[on], ids[on])
            at = at[on]
            yield states, at


_COUNTS = "w1 long, w2 long, w3 long, n long, lang string, word string"
_SCHEMA = pa.schema([(c.split()[0], pa.int64() if c.endswith("long") else pa.string()) for c in _COUNTS.split(", ")])


def _count_rows(**columns) -> pa.Table:
    """Rows of _COUNTS; columns not given are NULL."""
    return pa.table([columns.get(f.name, pa.nulls(len(columns["n"]), f.type)) for f in _SCHEMA], schema=_SCHEMA)


def _packed(block: pa.Buffer) -> bytes:
    """A block compressed as a whole. Its words recur at distances that Spark's own compression, in pieces of 32 KB, doesn't see."""
    return pa.Codec("zstd", 3).compress(block, asbytes=True)


def _unpacked(block: pa.Buffer) -> pa.Buffer:
    return pa.py_buffer(pa.input_stream(block, compression="zstd").read())


def _dealt(rows: pa.Table, tries: int, met: bool) -> Iterator[pa.RecordBatch]:
    """Rows of _COUNTS in one block for each trie. A pair and all triples that begin with it share a trie, so the phrases of
    a frequent word are spread over many. Rows of equal words follow each other, which makes blocks small once compressed."""
    first, second = (rows.column(w).fill_null(0).to_numpy().view(np.uint64) for w in ("w1", "w2"))
    trie = (mix(_pair_hash(first, second)) % np.uint64(tries)).astype(np.int64)
    order = np.lexsort((second, first, trie))
    trie, rows = trie[order], rows.take(pa.array(order)).combine_chunks()
    for a, b in pairwise([0, *(np.flatnonzero(trie[1:] != trie[:-1]) + 1).tolist(), len(trie)]):
        if a < b:
            # A copy, as a slice would be written with the whole table's texts.
            block = pa.concat_tables([rows.slice(a, b - a)]).combine_chunks().to_batches()[0].serialize()
            yield pa.RecordBatch.from_pydict({"turn": pa.array([2 * trie[a] + met], pa.int64()), "block": pa.array([_packed(block)], pa.binary())})


def _dealt_phrases(tries: int):
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            held.append(_count_rows(n=pa.array(np.zeros(batch.num_rows, np.int64)), **{w: batch.column(w) for w in ("w1", "w2", "w3")}))
            if sum(map(len, held)) > HELD:
                yield from _dealt(pa.concat_tables(held), tries, False)
                held = []
        if held:
            yield from _dealt(pa.concat_tables(held), tries, False)

    return deal


def _occurrences(marked: np.ndarray, tries: int):
    """The longest marked phrase at each position of a task's texts, if it has two words at least, and apart from these
    the marked words with their texts, and all words by language. Some phrases are marked by chance."""
    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, words, all_words = Held(), [], Counter()
        for batch in (piece for whole in batches for piece in slices(whole, size=SLICE)):
            p = Positions(batch)
            lang = batch.column("lang")
            for name, n in zip(lang.to_pylist(), np.diff(p.words.first).tolist()):
                all_words[name] += n
            pair = _pair_hash(p.symbols[:-1], p.symbols[1:])
            two = p.follows[:-1] & _is_marked(marked, pair)
            three = np.zeros(len(two), bool)
            three[:-1] = two[:-1] & two[1:] & _is_marked(marked, _pair_hash(pair[:-1], p.symbols[2:]))
            at = np.flatnonzero(two)
            third = np.zeros(len(at), np.uint64)
            third[three[at]] = p.symbols[at[three[at]] + 2]
            yield from rows(held.add(np.stack([p.symbols[at], p.symbols[at + 1], third])))

            symbols, at, n = np.unique(p.symbols, return_index=True, return_counts=True)
            known = _is_marked(marked, symbols)
            at = at[known]
            words.append(_count_rows(w1=pa.array(symbols[known].view(np.int64)), n=pa.array(n[known]), lang=lang.take(pa.array(p.text[at])), word=p.strings(at)))
            if sum(map(len, words)) > HELD // 4:
                words = [merged(words)]
                if len(words[0]) > HELD // 8:
                    yield from _dealt(words[0], tries, True)
                    words = []
        yield from rows(held.rest())
        if words:
            yield from _dealt(merged(words), tries, True)
        yield from _dealt(_count_rows(n=pa.array(all_words.values(), pa.int64()), lang=pa.array(all_words, pa.string())), tries, True)

    def rows(met):
        for (w1, w2, w3), n in met:
            yield from _dealt(_count_rows(w1=pa.array(w1.view(np.int64)), w2=pa.array(w2.view(np.int64)), w3=pa.array(w3.view(np.int64), mask=w3 == 0), n=pa.array(n)), tries, True)

    def merged(words):
        found = pa.concat_tables(words).group_by("w1", use_threads=False).aggregate([("n", "sum"), ("lang", "first"), ("word", "first")])
        return _count_rows(**{c.split("_")[0]: found.column(c) for c in found.column_names})

    return meet


class Tally:
    """Occurrences of the phrases of one trie."""

    def __init__(self, phrases: list[pa.RecordBatch]):
        parts = [_phrases(b) for b in phrases] or [(np.zeros((0, 3), np.uint64), np.zeros(0, np.int64))]
        self.phrases, self.lengths = (np.concatenate(p) for p in zip(*parts))
        self.trie = PhraseTrie(self.phrases, self.lengths)
        self.counts = np.zeros(len(self.trie.base), np.int64)
        self.unnamed = np.zeros(len(self.trie.base), bool)  # single words whose text has not come yet
        self.unnamed[self.trie.accepting[self.lengths == 1]] = True
        self.names, self.all_words = {}, Counter()

    def add(self, met: pa.RecordBatch) -> None:
        symbols, lengths = _phrases(met)
        n = met.column("n").to_numpy()
        for row in np.flatnonzero(lengths == 0).tolist():
            self.all_words[met.column("lang")[row].as_py()] += int(n[row])
        for k, (states, at) in enumerate(self.trie.visits(symbols, lengths)):
            if k == 0:  # words are counted apart from the phrases that they begin
                alone = lengths[at] == 1
                states, at = states[alone], at[alone]
                new = self.unnamed[states]
                self.names.update(zip(states[new].tolist(), zip(*(met.column(c).take(pa.array(at[new])).to_pylist() for c in ("lang", "word")))))
                self.unnamed[states] = False
            np.add.at(self.counts, states, n[at])

    def rows(self) -> Iterator[pa.Table]:
        n = self.counts[self.trie.accepting]
        met = np.flatnonzero(n)
        words = {f"w{k + 1}": pa.array(self.phrases[met, k].view(np.int64), mask=self.lengths[met] <= k) for k in range(3)}
        names = [self.names.get(state, (None, None)) for state in self.trie.accepting[met].tolist()]
        yield _count_rows(n=pa.array(n[met]), lang=pa.array([v[0] for v in names], pa.string()), word=pa.array([v[1] for v in names], pa.string()), **words)
        yield _count_rows(n=pa.array(self.all_words.values(), pa.int64()), lang=pa.array(self.all_words, pa.string()))


def _tallied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of phrases. Of each trie, its phrases come first (even ``turn``), then what was met in the texts (odd)."""
    blocks = (row for batch in batches for row in zip(batch.column("turn").to_pylist(), batch.column("block")))
    for _, of_trie in groupby(blocks, key=lambda row: row[0] // 2):
        phrases, tally = [], None
        for turn, block in of_trie:
            rows = pa.ipc.read_record_batch(_unpacked(block.as_buffer()), _SCHEMA)
            if turn % 2 == 0:
                phrases.append(rows)
                continue
            tally = tally or Tally(phrases)
            tally.add(rows)
        if tally:
            for table in tally.rows():
                yield from table.to_batches(1 << 16)


def count_phrases(docs: DataFrame) -> DataFrame:
    """(w1, w2, w3, n, lang, word): occurrences of all frequent phrases of ``docs`` (text, lang) and of the words in them.

    w1 to w3 are the symbols of the words, NULL beyond the phrase's end. Single words carry their text and language;
    a row without symbols has the number of all words of its language.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    docs = docs.select("text", lang.alias("lang"), F.xxhash64(lang).alias("lang_key"))
    none = F.lit(None).cast("long")
    pairs = _frequent(docs, 2).withColumn("w3", none)
    triples = _frequent(docs, 3, _marks(pairs))
    single = pairs.select(F.explode(F.array("w1", "w2")).alias("w1")).distinct()
    phrases = stored(single.select("w1", none.alias("w2"), none.alias("w3")).unionByName(pairs).unionByName(triples), "phrases")
    tries = -(-phrases.count() // TRIE_PHRASES) or 1
    known = phrases.mapInArrow(_dealt_phrases(tries), "turn long, block binary")
    met = docs.mapInArrow(_occurrences(_marks(phrases), tries), "turn long, block binary")
    dealt = known.unionByName(met).repartitionById(tries, F.expr("cast(turn div 2 as int)")).sortWithinPartitions("turn")
    return stored(dealt.mapInArrow(_tallied, _COUNTS), "phrase-counts")


def _score(left: str, right: str) -> Column:
    """floor(1,000,000 a a / (left right)), exact for counts below 10**13."""
    a, left, right = (f"cast({c} as decimal(13,0))" for c in ("a", left, right))
    return F.expr(f"(cast(1000000 as decimal(7,0)) * ({a} * {a})) div ({left} * {right})")


def mine_phrases(docs: DataFrame, reported: int = REPORTED) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the strongest phrases of each language of ``docs`` (text, lang).

    Texts are cut into pieces at punctuation and line ends; phrases stay inside a piece. ``a`` is a phrase's number of
    occurrences, ``l`` and ``r`` those of its two parts at its weakest cut, ``n`` the words of the language. A phrase that mostly
    occurs inside a longer one is left out. A NULL text is empty, a NULL language "und"; repeated rows count again.
    Other columns play no part.
    """
    counts = count_phrases(docs)
    words = counts.where("word is not null").select("w1", "n", "lang", "word")
    totals = counts.where("w1 is null").select("lang", F.col("n").alias("all_words"))
    pairs = counts.where("w2 is not null and w3 is null").select("w1", "w2", F.col("n").alias("a"))
    triples = counts.where("w3 is not null").select("w1", "w2", "w3", F.col("n").alias("a"))
    word = lambda k: words.select(F.col("w1").alias(f"w{k}"), F.col("n").alias(f"n{k}"), F.col("word").alias(f"t{k}"), *[F.col("lang")] * (k == 1))
    pair = lambda k: pairs.select(F.col("w1").alias(f"w{k}"), F.col("w2").alias(f"w{k + 1}"), F.col("a").alias(f"n{k}{k + 1}"))

    around = triples.select(F.explode(F.array(F.struct("w1", "w2", "a"), F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2"), "a"))).alias("e"))
    around = around.groupBy("e.w1", "e.w2").agg(F.max("e.a").alias("longer"))
    kept = pairs.join(around, ["w1", "w2"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < COVERED * F.col("a")))
    two = kept.join(word(1), "w1").join(word(2), "w2").select("lang", F.concat_ws(" ", "t1", "t2").alias("phrase"), "a", F.struct(_score("n1", "n2").alias("score"), F.lit(1).alias("k"), F.col("n1").alias("l"), F.col("n2").alias("r")).alias("cut"))
    three = triples.join(word(1), "w1").join(word(2), "w2").join(word(3), "w3").join(pair(1), ["w1", "w2"]).join(pair(2), ["w2", "w3"])
    cuts = [F.struct(_score(left, right).alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"), F.col(right).alias("r")) for k, left, right in ((1, "n1", "n23"), (2, "n12", "n3"))]
    three = three.select("lang", F.concat_ws(" ", "t1", "t2", "t3").alias("phrase"), "a", F.least(*cuts).alias("cut"))
    best = two.unionByName(three).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    # Few languages have most phrases, so these are first ranked in groups, each of which keeps as many as are reported.
    for group in (f"lang, pmod(xxhash64(phrase), {HEATS})", "lang"):
        best = best.withColumn("rank", F.expr(f"row_number() over (partition by {group} order by score desc, a desc, phrase)")).where(F.col("rank") <= reported)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", F.col("all_words").alias("n"), F.col("score").cast("long"))


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of each language of the documents."""
    return mine_phrases(read_table(spark, root, "documents"))
