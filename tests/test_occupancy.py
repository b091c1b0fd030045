import pytest
from quarry.plans import occupancy as occ
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["small", "odd"])
def test_annual_report_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(occ.annual_report(spark, root), occ.ANNUAL_REPORT_SQL, root)


def test_report_export_format(spark, small, tmp_path):
    out = str(tmp_path / "export")
    occ.monthly_report(spark, small, export_to=out)
    import glob
    text = "".join(open(f, encoding="ISO-8859-1").read() for f in sorted(glob.glob(out + "/*.csv")))
    lines = [line for line in text.splitlines() if line]
    assert lines[0].split(";")[:4] == ["year", "month", "region", "residence"]
    body = [line.split(";") for line in lines[1:] if not line.startswith("year;")]
    assert all(len(r) == 13 for r in body)
    assert any("," in r[10] for r in body)  # decimal comma in the mean stay column
    assert all("." not in r[10] for r in body)
