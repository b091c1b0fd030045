"""Nested records against a recursive walk in plain Python. Payloads made up for the tests are marked."""

import json
from collections import defaultdict

import pytest
from quarry.plans import audit

# Made up for the test.
RECORDS = ['{"a": {"b": [1, {"c": null}, [], {}], "d": "x"}, "e": true}', "[]", '"plain"', "3.5", '{"a.b": {"": ["", [["deep"]]]}}', "null"]


def walk(v, path=""):
    if isinstance(v, dict) and v:
        return [x for k, w in v.items() for x in walk(w, f"{path}.{k}" if path else k)]
    if isinstance(v, list) and v:
        return [x for i, w in enumerate(v) for x in walk(w, f"{path}[{i}]")]
    return [(path, v if isinstance(v, str) else None if v is None else json.dumps(v))]


def test_gate_stops_the_load(spark, tmp_path):
    row = lambda payload: ("t", 1, "cluster", payload, True)  # made up for the test
    write = lambda name, *payloads: spark.createDataFrame([row(p) for p in payloads], "tenant string, run_id long, kind string, payload string, run_completed boolean").write.parquet(f"{tmp_path}/{name}/inventory.parquet")
    write("bad", '{"cluster_id": 7}')
    write("good", '{"cluster_id": "c", "spark_version": "v"}', '{"cluster_id": "c", "spark_version": "v"}', "broken")
    with pytest.raises(ValueError, match="cluster_id.*spark_version"):
        audit.cluster_schema_gate(spark, f"{tmp_path}/bad", stop=True)
    found = {r.path: r.n_payloads for r in audit.cluster_schema_gate(spark, f"{tmp_path}/good", stop=True).collect()}
    assert found["custom_tags"] == 1 and "cluster_id" not in found


def test_config_changes_match_plain_python(spark, medium):
    runs, values = defaultdict(dict), defaultdict(set)
    for r in spark.read.parquet(f"{medium}/inventory.parquet").distinct().collect():
        if r.run_completed:
            runs[r.tenant][r.run_id] = r.check_time
        try:
            v = json.loads(r.payload)
        except ValueError:
            continue
        if r.kind in audit.RESOURCE_NAMES and isinstance(v, dict) and v.get(audit.RESOURCE_NAMES[r.kind]) is not None:
            values[r.tenant, r.run_id] |= {(r.kind, str(v[audit.RESOURCE_NAMES[r.kind]]), p, x if x is not None else "<null>") for p, x in walk(v)}
    want = []
    for tenant, own in runs.items():
        last = sorted(own, key=lambda k: (own[k], k))[-2:]
        if len(last) == 2:
            before, now = (values[tenant, k] for k in last)
            want += [(tenant, *x, "added") for x in now - before] + [(tenant, *x, "removed") for x in before - now]
    got = [(r.tenant, r.kind, r.resource, r.path, r.value if r.value is not None else "<null>", r.change) for r in audit.inventory_config_changes(spark, medium).collect()]
    assert want and sorted(got) == sorted(want)
