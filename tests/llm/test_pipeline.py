"""The whole chain over documents made up for the test, some without an id and some under one id."""

import os
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def root(spark, tmp_path):
    rng = random.Random(1)
    prose = lambda n: " ".join("".join(rng.choices("abcdefghijklmnop", k=5)) for _ in range(n))
    passage = prose(40)
    clean = [(i, prose(60)) for i in range(40)]
    toxic = [(100 + i, f"{prose(20)} you vile stupidhead, you vile stupidhead!!! {prose(5)}") for i in range(40)]
    rows = clean + toxic
    rows += [(None, prose(50)), (None, prose(50)), (7, prose(50)), (100, prose(50))]  # clean ones without an id, or under the id of another
    rows += [(None, toxic[0][1] + " again"), (3, toxic[1][1] + " again"), (None, passage), (4, passage + " more")]
    rows += [(None, clean[0][1]), (900, clean[1][1])]  # copies
    spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, 0) for i, _ in clean] + [(i, 1, 1) for i, _ in toxic]
    spark.createDataFrame(labels * 2, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("q", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path), {t for _, t in clean} | {t for _, t in rows[80:84]}


def test_every_clean_text_stays_and_no_other(spark, root):
    folder, clean = root
    docs = corpus_pipeline.read_table(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "stage")
        assert docs.columns == [f.split()[0] for f in SCHEMA.split(", ")]
    assert sorted(r.text for r in docs.collect()) == sorted(clean)


def test_all_stages_run(spark, root):
    assert "TOKENIZER_DIR" in os.environ
    assert corpus_pipeline.run(spark, root[0]).count() == len(root[1])
