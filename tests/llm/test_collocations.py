"""Phrases against plain counting; all texts are made up for the tests."""

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm import collocations

SCHEMA = "doc_id long, text string, lang string, n string, word string, w1 string"


def strongest(rows, reported=2000):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = tuple(re.findall("[^ \t]+", piece))
            total[lang] += len(words)
            counts[lang].update(words[i:i + k] for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, c in counts.items():
        found = {p: a for p, a in c.items() if len(p) > 1 and a >= 10}
        gone = {q for p, a in found.items() if len(p) == 3 for q in (p[:2], p[1:]) if 2 * a >= c[q]}
        ranked = []
        for p in found.keys() - gone:
            score, k = min((10**6 * found[p] ** 2 // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -found[p], " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:reported])]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    pool = np.array(["the", "Of", "new", "york", "city", "é", "É", "a\x0cb", "x.y", "to,", "be!", "or", "not\t", "\x1cq", "end.\n", "ab"])
    weights = 1 / np.arange(1, len(pool) + 1)
    texts = [" ".join(rng.choice(pool, size, p=weights / weights.sum())) for size in rng.integers(0, 90, 60)]
    texts += ["new york city " * 15, "a a a a a a a a a a a a a", None, "", " . ", "long " * 40_000]
    return [(t, ["en", "fr", None, "und"][i % 4]) for i, t in enumerate(texts)] + [(texts[0], "en")] * 12


def test_phrases_match_plain_counts(spark, rows):
    docs = spark.createDataFrame([(None, t, lang, "clash", "clash", "clash") for t, lang in rows], SCHEMA).repartition(5)
    want = strongest(rows)
    assert len(want) > 50
    assert sorted(tuple(r) for r in collocations.mine_phrases(docs).collect()) == want
    assert sorted(tuple(r) for r in collocations.mine_phrases(docs, 3).collect()) == strongest(rows, 3)


def test_several_tries_and_small_memory_give_the_same(spark, rows, monkeypatch):
    docs = spark.createDataFrame([(None, t, lang, None, None, None) for t, lang in rows], SCHEMA).repartition(2)
    monkeypatch.setattr(collocations, "TRIE_PHRASES", 40)
    assert sorted(tuple(r) for r in collocations.mine_phrases(docs).collect()) == strongest(rows)


def test_nothing_to_find(spark):
    assert collocations.mine_phrases(spark.createDataFrame([], SCHEMA)).isEmpty()
    assert collocations.mine_phrases(spark.createDataFrame([(1, "a b", "en", "", "", "")], SCHEMA)).isEmpty()


def test_trie_finds_its_phrases_and_no_others():
    rng = np.random.default_rng(2)
    words = rng.integers(1, 1 << 63, 3000, dtype=np.uint64)
    phrases = np.unique(np.concatenate([np.stack([np.repeat(words[:2], 3000), np.tile(words, 2)], 1), rng.choice(words, (4000, 2))]), axis=0)
    trie = collocations.PhraseTrie(phrases, np.full(len(phrases), 2))
    one, on = trie.next(np.zeros(len(phrases), np.int64), trie.number(phrases[:, 0]))
    two, on = trie.next(one, trie.number(phrases[on, 1]))
    assert len(on) == len(phrases) and (trie.accepting == two).all()
    others = rng.choice(words, (4000, 2))
    one, first = trie.next(np.zeros(4000, np.int64), trie.number(others[:, 0]))
    _, on = trie.next(one, trie.number(others[first, 1]))
    known = set(map(tuple, phrases.tolist()))
    assert first[on].tolist() == [i for i, p in enumerate(others.tolist()) if tuple(p) in known]


def test_texts_are_read_as_often_for_many_tries_as_for_one(spark, rows, monkeypatch):
    docs = spark.createDataFrame([(None, t, lang, None, None, None) for t, lang in rows], SCHEMA)
    tables, stored = [], collocations.stored
    monkeypatch.setattr(collocations, "TRIE_PHRASES", 40)
    monkeypatch.setattr(collocations, "stored", lambda df, name: tables.append(name) or stored(df, name))
    collocations.count_phrases(docs)
    assert sorted(tables) == ["phrase-counts", "phrases", "phrases-2", "phrases-3"]


def test_phrases_are_sent_in_small_blocks():
    # Made up for the test: 20,000 phrases of 2,000 words.
    words = np.random.default_rng(3).integers(1, 1 << 63, 2000)
    w1, w2, w3 = (pa.array(w) for w in np.random.default_rng(5).choice(words, (3, 20_000)))
    rows = collocations._count_rows(w1=w1, w2=w2, w3=w3, n=pa.array(np.ones(20_000, np.int64)))
    blocks = [b.column("block")[0].as_buffer() for b in collocations._dealt(rows, 1, True)]
    read = [pa.ipc.read_record_batch(collocations._unpacked(b), rows.schema) for b in blocks]
    assert sorted(map(str, pa.Table.from_batches(read).to_pylist())) == sorted(map(str, rows.to_pylist()))
    assert sum(b.size for b in blocks) < 12 * 20_000
