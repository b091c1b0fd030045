"""Reading a spreadsheet workbook, made up for the test with one sheet of data and one to skip."""

import io
import zipfile

from quarry.sources.workbooks import decode_workbook

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
OFFICE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
SHEET = (f'<worksheet xmlns="{MAIN}"><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>hours</t></is></c></row>'
         '<row r="2"><c r="A2"><v>7.5</v></c><c r="AB2" t="inlineStr"><is><t>a &amp; b</t></is></c></row></sheetData></worksheet>')


def test_cells_of_all_sheets_but_skipped_ones():
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{OFFICE}"><sheets><sheet name="May" sheetId="1" r:id="rId1"/>'
                                      '<sheet name="Notes" sheetId="2" r:id="rId2"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">' + "".join(
            f'<Relationship Id="rId{i}" Type="{OFFICE}/worksheet" Target="worksheets/sheet{i}.xml"/>' for i in (1, 2)) + "</Relationships>")
        for i in (1, 2):
            z.writestr(f"xl/worksheets/sheet{i}.xml", SHEET)
    cells = decode_workbook(content.getvalue(), {"Notes"})
    assert [(c[0], c[3]) for c in cells] == [("May", "hours"), ("May", "7.5"), ("May", "a & b")]
    assert cells[2][2] - cells[1][2] == 27
