"""Find passages of benchmark items inside documents and leave out the documents they fill.

All windows of 13 consecutive item words go into one Aho-Corasick automaton, which reads each normalised text
once; a hit is mapped back to its place in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import row_key, stored
from quarry.sources.tables import read_table

WINDOW = 13
#: Characters of all windows in one automaton, which takes about 40 bytes for each; more items take more passes.
AUTOMATON_CHARS = 4_000_000

_SPACES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
_WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
_SCHEMA = "doc_id long, n_words long, n_hit long, passages array<struct<start:int,end:int,first_word:int,last_word:int,item_id:string>>"


def words_of(text: str | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A-Z in lower case."""
    return (text or "").encode().translate(_SPACES).split()


def _automaton(items: list[tuple[str, str]], window: int) -> ahocorasick.Automaton:
    found: dict[str, tuple[int, set]] = {}
    for item, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            part = words[i:i + window]
            found.setdefault(f" {b' '.join(part).decode()} ", (len(part), set()))[1].add(item)
    automaton = ahocorasick.Automaton()
    for part, value in found.items():
        automaton.add_word(part, value)
    automaton.make_automaton()
    return automaton


def _occurrences(automaton: ahocorasick.Automaton, text: str, words: list[bytes]) -> list[dict]:
    """Runs of words covered by windows of one item, with their places in the original text."""
    hits = list(automaton.iter(f" {b' '.join(words).decode()} ")) if words and len(automaton) else []
    if not hits:
        return []
    ends = np.cumsum([len(w.decode()) + 1 for w in words])
    runs: dict[str, list[list[int]]] = {}
    for at, (length, items) in hits:
        last = int(np.searchsorted(ends, at))
        for item in items:
            own = runs.setdefault(item, [])
            if own and last - length + 1 <= own[-1][1] + 1:
                own[-1] = [min(own[-1][0], last - length + 1), max(own[-1][1], last)]
            else:
                own.append([last - length + 1, last])
    places = [m.span() for m in _WORD.finditer(text)]
    return [{"start": places[a][0], "end": places[b][1], "first_word": a, "last_word": b, "item_id": item}
            for item, own in runs.items() for a, b in own]


def _covered(passages: list[dict], n: int) -> int:
    hit = np.zeros(n, bool)
    for p in passages:
        hit[p["first_word"]:p["last_word"] + 1] = True
    return int(hit.sum())


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): its words, how many lie inside an occurrence of an item's
    window, and the passages by item with their characters and words (ends of characters exclusive).

    An item of fewer words than a window is one window; items and texts without words match nothing. Other columns of
    either table play no part. Repeated documents are judged one by one, and repeated items count once.
    """
    items = [(str(r.item_id), r.text) for r in benchmark.select("item_id", "text").where("text is not null").distinct().toLocalIterator()]
    parts: list[list[tuple[str, str]]] = [[]]
    room = AUTOMATON_CHARS
    for item in sorted(items):
        room -= len(item[1]) * window
        if room < 0 and parts[-1]:
            parts.append([])
            room = AUTOMATON_CHARS - len(item[1]) * window
        parts[-1].append(item)
    read = docs.select(F.col("doc_id").cast("long"), "text")
    if len(parts) == 1:
        return read.mapInArrow(_scanner(parts[0], window), _SCHEMA)
    # What each part finds is stored before the next one starts, so that a task never holds more than one automaton.
    read = stored(read.withColumn("row", F.monotonically_increasing_id()), "texts")
    found = None
    for part in parts:
        hits = read.mapInArrow(_scanner(part, window), _SCHEMA + ", row long")
        hits = stored(hits if found is None else hits.where("n_hit > 0"), "passages")
        found = hits if found is None else found.unionByName(hits)
    found = found.groupBy("row").agg(F.min("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.flatten(F.collect_list("passages")).alias("passages"))
    covered = F.array_distinct(F.flatten(F.transform("passages", lambda p: F.sequence(p["first_word"], p["last_word"]))))
    return found.select("doc_id", "n_words", F.size(covered).cast("long").alias("n_hit"), "passages")


def _scanner(items: list[tuple[str, str]], window: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(items, window)
        passage = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("first_word", pa.int32()), ("last_word", pa.int32()), ("item_id", pa.string())])
        for batch in batches:
            sizes, hits, found = [], [], []
            for text in batch.column("text"):
                text = text.as_py() or ""
                words = words_of(text)
                passages = _occurrences(automaton, text, words)
                sizes.append(len(words))
                hits.append(_covered(passages, len(words)) if passages else 0)
                found.append(passages)
            columns = {"doc_id": batch.column("doc_id"), "n_words": pa.array(sizes, pa.int64()), "n_hit": pa.array(hits, pa.int64()),
                       "passages": pa.array(found, pa.list_(passage))}
            yield pa.RecordBatch.from_pydict(columns | ({"row": batch.column("row")} if "row" in batch.schema.names else {}))

    return scan


def is_contaminated():
    """A twentieth of the words or more lie in benchmark passages."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with all their columns. A doc_id may be NULL or stand for several texts."""
    keyed = docs.select(row_key().alias("doc_id"), "text")
    found = find_passages(keyed, benchmark).where(is_contaminated()).select(F.col("doc_id").alias("found")).distinct()
    return docs.join(found, row_key() == found["found"], "left_anti")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark overlap of every document: words, words hit, items found and the verdict."""
    found = find_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    items = F.array_sort(F.array_distinct("passages.item_id"))
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))
