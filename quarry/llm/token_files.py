"""Token ids of a corpus in compact files: canonical Huffman codes of limited length, made from global counts.

A folder holds two tables. ``codebook`` has the code length of each id, from which the codes follow. ``blocks`` has one
row for each document, its codes as an independent bit string with the bit offset of every 256th id, so that a reader
can start there. Blocks lie in ascending order of doc_id: ``part`` numbers the files, ``before`` counts the ids of a
file's earlier blocks.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import slices
from quarry.session import scratch_path
from quarry.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
#: Longest code in bits, and ids between two bit offsets.
LONGEST = 18
EVERY = 256
#: Words whose ids a worker remembers, about 200 bytes each; the memory starts afresh when it is full.
REMEMBERED = 1_000_000

_TAIL = re.compile(rb"([^'<]*[a-z])([!-&(-/:-@\[-`{-~]+)")


#: How byte-level vocabularies write bytes: visible characters as they are, others from code point 256 on.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
_BYTE_LEVEL = {b: 256 + k for k, b in enumerate(_HIDDEN)}


class WordIds(dict):
    """Ids of white-space separated words as bytes, encoded when first asked for.

    Fits tokenizers that neither join text across white space nor keep it, so that words can be encoded one by one.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.kind = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        # Words of Latin letters can go straight to the model if that gives the same ids.
        self.direct = all(self._by_model(w) == self._by_text(w) for w in ("a", "mixture", "élève", "straße", "zqxjk"))

    def _by_text(self, word: str) -> list[int]:
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def _by_model(self, word: str) -> list[int]:
        return [t.id for t in self.model.tokenize(word.encode().decode("latin-1").translate(_BYTE_LEVEL))]

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if self.direct and text.isalpha() and max(text) <= "ÿ":
            ids = np.array(self._by_model(text.lower()), self.kind).tobytes()
        elif tail := _TAIL.fullmatch(word):  # marks after a letter are tokens of their own
            ids = self[tail[1]] + self[tail[2]]
        else:
            ids = np.array(self._by_text(text), self.kind).tobytes()
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = ids
        return ids


@cache
def _word_ids(path: str) -> WordIds:
    """One memory for all tasks of a worker."""
    return WordIds(path)


def _plain(text: bytes) -> bytes:
    """In lower case, as the tokenizer would make it, but for texts that may name special tokens."""
    return text if b"<|" in text else text.lower()


def _tokenize(path: str):
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _word_ids(path)
        end = np.array([END_ID], known.kind).tobytes()
        for batch in (piece for whole in batches for piece in slices(whole, size=1 << 22)):
            ids = [b"".join(map(known.__getitem__, _plain((t.as_py() or "").encode()).split())) + end for t in batch.column("text")]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "wide": pa.array([known.kind is np.uint32] * len(ids)), "ids": pa.array(ids, pa.binary())})

    return tokenize


def _kind(batch: pa.RecordBatch) -> type:
    return np.uint32 if batch.column("wide")[0].as_py() else np.uint16


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, np.int64)
    for batch in (piece for whole in batches for piece in slices(whole, "ids")):
        new = np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), _kind(batch)), minlength=len(counts))
        new[:len(counts)] += counts
        counts = new
    ids = np.flatnonzero(counts)
    yield pa.RecordBatch.from_pydict({"id": pa.array(ids, pa.int64()), "n": counts[ids]})


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Lengths of the best prefix code in which no code is longer than ``longest`` bits, by package-merge."""
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    longest = max(longest, (n - 1).bit_length())
    order = np.argsort(counts, kind="stable")
    leaves, packages, levels = counts[order].astype(np.int64), np.zeros(0, np.int64), []
    for _ in range(longest):
        weights = np.concatenate([leaves, packages])
        by = np.argsort(weights, kind="stable")
        levels.append(by < n)
        weights = weights[by]
        packages = weights[:len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for is_leaf in reversed(levels):
        k = int(is_leaf[:take].sum())
        lengths[order[:k]] += 1
        take = 2 * (take - k)
    return lengths


class Codebook:
    """Canonical codes: shorter ones first, ids in ascending order within a length."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        self.longest = int(lengths.max(initial=1))
        ids, lengths = ids[order], lengths[order]
        steps = np.int64(1) << (self.longest - lengths)
        begin = np.concatenate([[0], np.cumsum(steps)])[:-1]  # the codes, filled up with zeros to the longest length
        size = int(ids.max(initial=0)) + 1
        self.length, self.code = np.zeros(size, np.int64), np.zeros(size, np.uint64)
        self.length[ids] = lengths
        self.code[ids] = begin >> (self.longest - lengths)
        self.table = np.zeros(1 << self.longest, np.uint32)  # id and length for each value of the next bits
        self.table[:steps.sum()] = np.repeat(ids | lengths << 24, steps)

    def encode(self, ids: np.ndarray, first: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
        """Bit strings of several blocks, each from a whole byte on; their first bytes; each id's bit offset."""
        lengths = self.length[ids]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        sizes = np.diff(first)
        start = np.concatenate([[0], np.cumsum((ends[first[1:]] - ends[first[:-1]] + 7) // 8)])
        at = ends[:-1] - np.repeat(ends[first[:-1]], sizes)
        place = at + np.repeat(8 * start[:-1], sizes)
        cell = place >> 5
        value = self.code[ids] << (64 - lengths - (place & 31)).astype(np.uint64)
        new = np.flatnonzero(np.diff(cell, prepend=-1))
        value, cell = np.add.reduceat(value, new), cell[new]  # codes of one cell share no bit
        out = np.zeros(int(start[-1]) // 4 + 3, np.uint32)
        out[cell] |= (value >> np.uint64(32)).astype(np.uint32)
        out[cell + 1] |= (value & np.uint64(0xFFFFFFFF)).astype(np.uint32)
        return out.astype(">u4").tobytes(), start, at

    def decode(self, blocks: list[bytes], sizes: np.ndarray, offsets: list[bytes]) -> Iterator[np.ndarray]:
        """Ids of each block. All stretches between two bit offsets are read side by side."""
        data = np.frombuffer(b"".join(blocks) + bytes(EVERY * self.longest // 8 + 8), np.uint8).astype(np.uint32)
        window = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
        begins = np.concatenate([[0], np.cumsum([len(b) for b in blocks])])[:-1] * 8
        stretches = -(-sizes // EVERY)
        at = np.frombuffer(b"".join(offsets), np.uint32).astype(np.int64) + np.repeat(begins, stretches)
        out = np.zeros((EVERY, len(at)), np.uint32)
        for k in range(EVERY):
            found = self.table[(window[at >> 3] << (at & 7).astype(np.uint32)) >> np.uint32(32 - self.longest)]
            out[k] = found & 0xFFFFFF
            at += found >> 24
        out, first = out.T.ravel(), np.concatenate([[0], np.cumsum(stretches)]) * EVERY
        for i, n in enumerate(sizes):
            yield out[first[i]:first[i] + n]


def _encode(codebook: Codebook, bounds: np.ndarray):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (piece for whole in batches for piece in slices(whole, "ids")):
            texts, kind = batch.column("ids").to_pylist(), _kind(batch)
            first = np.concatenate([[0], np.cumsum([len(t) for t in texts])]) // np.dtype(kind).itemsize
            data, start, at = codebook.encode(np.frombuffer(b"".join(texts), kind), first)
            spans = list(zip(first[:-1].tolist(), first[1:].tolist(), start[:-1].tolist(), start[1:].tolist()))
            yield pa.RecordBatch.from_pydict({
                "part": pa.array(np.searchsorted(bounds, batch.column("doc_id").fill_null(-(1 << 63)).to_numpy()), pa.int32()),
                "doc_id": batch.column("doc_id"), "n_ids": pa.array(np.diff(first), pa.int64()), "bits": pa.array([data[s:e] for _, _, s, e in spans], pa.binary()),
                "offsets": pa.array([at[a:b:EVERY].astype(np.uint32).tobytes() for a, b, _, _ in spans], pa.binary())})

    return encode


def _count_before(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, before = None, 0
    for batch in batches:
        parts, n = batch.column("part").to_numpy(), batch.column("n_ids").to_numpy()
        sums = np.cumsum(n) - n
        for p in np.unique(parts).tolist():  # of a task's parts, one after the other
            own = np.flatnonzero(parts == p)
            sums[own] += (before if p == part else 0) - sums[own[0]]
            part, before = p, int(sums[own[-1]] + n[own[-1]])
        yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in batch.schema.names} | {"before": pa.array(sums, pa.int64())})


def write_token_files(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Write the token ids of ``docs`` (doc_id, text), each document's followed by the end id, to a new folder ``path``.

    NULL and empty texts have the end id alone. Rows without a doc_id come first; repeated rows are separate blocks, in
    any order. Other columns are left out. ``tokenizer`` is the path of a tokenizer file that every executor can read.
    """
    spark = docs.sparkSession
    scratch = scratch_path(spark, "tokens")
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_tokenize(tokenizer), "doc_id long, wide boolean, ids binary").write.option(
        "compression", "zstd").parquet(scratch)
    tokens = spark.read.parquet(scratch)
    counts = tokens.mapInArrow(_count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()  # one row for each id of the vocabulary
    ids, lengths = counts["id"].to_numpy(np.int64), code_lengths(counts["n"].to_numpy(np.int64))
    spark.createDataFrame(list(zip(ids.tolist(), lengths.tolist())), "id long, length long").coalesce(1).write.parquet(f"{path}/codebook")

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = tokens.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.1 / parts) if parts > 1 else []
    blocks = tokens.mapInArrow(_encode(Codebook(ids, lengths), np.unique(np.array(bounds, np.int64))), "part int, doc_id long, n_ids long, bits binary, offsets binary")
    blocks = blocks.repartitionById(parts, F.col("part")).sortWithinPartitions("part", "doc_id")
    blocks.mapInArrow(_count_before, "part int, doc_id long, n_ids long, bits binary, offsets binary, before long").write.option(
        "compression", "none").parquet(f"{path}/blocks")


def _checked(codebook: Codebook):
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (piece for whole in batches for piece in slices(whole, "bits")):
            ids = codebook.decode(batch.column("bits").to_pylist(), batch.column("n_ids").to_numpy(), batch.column("offsets").to_pylist())
            yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in ("part", "before", "doc_id", "n_ids")} | {
                "ids_crc32": pa.array([zlib.crc32(i.astype("<u4")) for i in ids], pa.int64())})

    return check


def _listed(codebook: Codebook):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (piece for whole in batches for piece in slices(whole, "bits", 1 << 17)):
            ids = codebook.decode(batch.column("bits").to_pylist(), batch.column("n_ids").to_numpy(), batch.column("offsets").to_pylist())
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "ids": pa.array([i.astype(np.int32) for i in ids], pa.list_(pa.int32()))})

    return read


def _read(spark: SparkSession, path: str) -> tuple[Codebook, DataFrame]:
    codes = spark.read.parquet(f"{path}/codebook").toPandas()
    return Codebook(codes["id"].to_numpy(np.int64), codes["length"].to_numpy(np.int64)), spark.read.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, ids) of every document in the files."""
    codebook, blocks = _read(spark, path)
    return blocks.mapInArrow(_listed(codebook), "doc_id long, ids array<int>")


def token_file_checksums(spark: SparkSession, path: str) -> DataFrame:
    """One row for each document in the files: ids of all documents before it, its own number of ids and their CRC-32,
    taken over little-endian unsigned 32-bit integers."""
    codebook, blocks = _read(spark, path)
    read = blocks.mapInArrow(_checked(codebook), "part int, before long, doc_id long, n_ids long, ids_crc32 long")
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    parts = parts.select("part", F.expr("coalesce(sum(n) over (order by part rows between unbounded preceding and 1 preceding), 0)").alias("earlier"))  # a row for each file
    return read.join(F.broadcast(parts), "part").select("doc_id", (F.col("earlier") + F.col("before")).alias("start"), F.col("n_ids").alias("n_tokens"), "ids_crc32")


def encoded_and_checked(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write token files of ``docs`` to the shared scratch space and read their checksums back."""
    path = scratch_path(docs.sparkSession, "token-files")
    write_token_files(docs, path, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return token_file_checksums(docs.sparkSession, path)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Start, number and checksum of every document's token ids, read back from the files."""
    return encoded_and_checked(read_table(spark, root, "documents"))
