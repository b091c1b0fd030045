"""Reading delimited and JSON files. All contents are made up for the tests, some deliberately damaged."""

import json
from quarry.sources.files import read_delimited, read_json_records


def test_single_misfit_values_are_rescued(spark, tmp_path):
    (tmp_path / "a.csv").write_text('n,day,extra\n1,2024-02-30,\nx,2024-02-29,more\n3,,\n')
    got = read_delimited(spark, str(tmp_path / "a.csv"), "n int, day date, missing double").orderBy("n").collect()
    assert [(r.n, str(r.day), r.missing) for r in got] == [(None, "2024-02-29", None), (1, "None", None), (3, "None", None)]
    assert [r._rescued_data and json.loads(r._rescued_data) for r in got] == [{"n": "x", "extra": "more"}, {"day": "2024-02-30"}, None]
    assert got[0].file_name.endswith("a.csv")


def test_json_records_keep_their_sound_values(spark, tmp_path):
    (tmp_path / "a.json").write_text('{"id": 1, "name": "é"}\n{"id": "2", "name": "b"}\n{"id": 3, "name"\n')
    records, unreadable = read_json_records(spark, str(tmp_path / "a.json"), {"id": "bigint", "name": "string"})
    assert sorted(((r.id, r.name, r._rescued_data) for r in records.collect()), key=str) == [(1, "é", None), (None, "b", '{"id":"2"}')]
    assert [r.line for r in unreadable.collect()] == ['{"id": 3, "name"']
