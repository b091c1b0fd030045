"""Graph search against all cosines; all vectors are made up for the tests."""

import numpy as np
import pytest

from quarry.llm import vector_graph

SCHEMA = "id long, vector array<double>, score string, rank string"


def all_pairs(rows, queries, k):
    sound = {}
    for i, v in rows:
        if i is not None and v and None not in v and np.isfinite(v).all() and any(v):
            sound.setdefault(i, np.array(v) / np.abs(v).max())
    out = {}
    for q in queries:
        if q in sound:
            near = []
            for i, v in sound.items():
                if i != q and len(v) == len(sound[q]):
                    a = sound[q]
                    near.append((-(a * v).sum() / np.sqrt((a * a).sum() * (v * v).sum()), i))
            out[q] = sorted((round(s, 9), i) for s, i in near)[:k]
    return out


@pytest.mark.parametrize("shard", [100, 100_000])
def test_neighbours_match_all_pairs(spark, shard):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(20, 12))
    rows = [(i, (centres[i % 20] + rng.normal(size=12) * 0.4).tolist()) for i in range(900)]
    rows += [(1000 + i, rows[7][1]) for i in range(200)]  # many copies of one vector
    rows += [(2000, None), (2010, []), (2020, [0.0] * 12), (2030, [float("nan")] + [1.0] * 11), (2040, [None] + [1.0] * 11), (None, [1.0] * 12),
             (2050, [1e200] * 12), (2060, [1e-200] * 12), (2070, [1.0, 2.0]), (2080, [2.0, 1.0]), (2090, [float("inf")] * 12)]
    table = spark.createDataFrame([(i, v, "clash", "clash") for i, v in rows], SCHEMA).repartition(4)
    got = {}
    for r in vector_graph.nearest_vectors(table, table.where("id % 10 = 0"), shard=shard).orderBy("query", "rank").collect():
        got.setdefault(r.query, []).append((round(-r.score, 9), r.id))
    want = all_pairs(rows, [i for i, _ in rows if i is not None and i % 10 == 0], 5)
    assert got.keys() == want.keys()
    hits = sum(len(set(got[q]) & set(want[q])) for q in want)
    assert hits >= 0.98 * sum(map(len, want.values()))
    assert got[1000] == want[1000] and got[2070] == want[2070]


def test_few_and_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert vector_graph.nearest_vectors(empty, empty).isEmpty()
    one = spark.createDataFrame([(1, [1.0], "", ""), (1, [2.0], "", "")], SCHEMA)
    assert vector_graph.nearest_vectors(one, one).isEmpty()
    two = spark.createDataFrame([(1, [1.0], "", ""), (2, [-3.0], "", "")], SCHEMA)
    assert sorted(tuple(r) for r in vector_graph.nearest_vectors(two, two).collect()) == [(1, 1, 2, -1.0), (2, 1, 1, -1.0)]
