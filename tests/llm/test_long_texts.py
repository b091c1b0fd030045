"""Texts of a million characters and more must take seconds; all of them, credentials included, are made up for the tests."""

import hashlib
import re
import time

from quarry.llm import line_spread, secrets

SCHEMA = "doc_id long, text string, source string"


def spans(text):
    patterns = {"assign": (secrets.KINDS["assign"][0], 2, 12), "access": ("AKIA[A-Z0-9]+", 0, 18), "hex": ("[0-9a-f]+", 0, 16)}
    found = sorted((m.start(), k, m.end(), kind) for k, (kind, (p, g, least)) in enumerate(patterns.items()) for m in re.finditer(p, text) if len(m[g]) >= least)
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in found)


def test_secrets_in_long_texts(spark, tmp_path):
    texts = ["12," * 400_000, "aB3" * 400_000, " ".join(f"{k:020x}" for k in range(100_000)), "x password=" + "é" * 900_000, "token = abcdefghijkl1 " * 30_000,
             "abcdefgh1234567890xyzq,Hello"]
    spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], SCHEMA).repartition(6).write.parquet(f"{tmp_path}/documents.parquet")
    begin = time.time()
    rows = {r.doc_id: r for r in secrets.document_secrets(spark, str(tmp_path)).collect()}
    assert time.time() - begin < 60
    for i, text in enumerate(texts):
        base = spans(text)
        assert rows[i].base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        assert (rows[i].n_assign, rows[i].n_access, rows[i].n_hex) == tuple(base.count(f"{k}:") for k in secrets.BASE)
    assert rows[1].spans == f"opaque:0:{len(texts[1])}"
    assert rows[5].spans == ""  # the capital stands outside of the string


def test_opaque_strings_inside_others_are_left_out(spark):
    text = "token=Ab3dEf6hIj9lMn2pQr5t Zz9dEf6hIj9lMn2pQr5tdeadbeefdeadbeef1 Qq9dEf6hIj9lMn2pQr5t"
    found = secrets.find_secrets(spark.createDataFrame([(1, text, "s")], SCHEMA)).first().found
    assert [(f.kind, f.value[:2]) for f in found] == [("assign", "Ab"), ("hex", "de"), ("opaque", "Qq")]


def test_lines_of_long_texts(spark):
    own = "\n".join(f"line {k}\nown %d {k}" for k in range(50_000))
    frame = spark.createDataFrame([(i, own.replace("%d", str(i)), f"s{i}") for i in range(6)], SCHEMA).repartition(6)
    begin = time.time()
    got = {r.doc_id: r for r in line_spread.without_boilerplate(frame).collect()}
    assert time.time() - begin < 60
    assert got[0].n_removed == 0 and got[0].text == own.replace("%d", "0")
    assert all(got[i].n_removed == 50_000 and got[i].text == "\n".join(f"own {i} {k}" for k in range(50_000)) for i in range(1, 6))
