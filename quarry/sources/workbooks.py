"""Spreadsheet workbooks (.xlsx) read into one table.

Files are listed and read with Spark's ``binaryFile`` source, so each workbook is one row and the
decoding runs inside the tasks (``mapInPandas``); the driver never opens a file. A workbook is a
zip of XML parts: the sheet list and its relationships, an optional shared-string table and one
XML part per sheet. Every cell value comes out as text; the caller casts.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_REF = re.compile(r"([A-Z]+)([0-9]+)")

CELL_SCHEMA = "path string, folder string, sheet string, row_no int, col_no int, value string"


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in root.findall("m:si", _NS)]


def _sheets(z: zipfile.ZipFile) -> list[tuple[str, str]]:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = {r.get("Id"): r.get("Target") for r in rels.findall("p:Relationship", _NS)}
    out = []
    for s in wb.find("m:sheets", _NS).findall("m:sheet", _NS):
        rid = s.get(f"{{{_NS['r']}}}id")
        t = target[rid].lstrip("/")
        out.append((s.get("name"), t if t.startswith("xl/") else posixpath.join("xl", t)))
    return out


def decode_workbook(content: bytes, skip_sheets: set) -> list[tuple[str, int, int, str]]:
    """(sheet, row_no, col_no, value) for every non-empty cell of the kept sheets."""
    z = zipfile.ZipFile(io.BytesIO(content))
    strings = _shared_strings(z)
    cells = []
    for name, part in _sheets(z):
        if name in skip_sheets:
            continue
        root = ET.fromstring(z.read(part))
        for c in root.iter(f"{{{_NS['m']}}}c"):
            m = _REF.fullmatch(c.get("r", ""))
            if not m:
                continue
            kind = c.get("t")
            if kind == "inlineStr":
                value = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
            else:
                v = c.find("m:v", _NS)
                if v is None or v.text is None:
                    continue
                value = strings[int(v.text)] if kind == "s" else v.text
            cells.append((name, int(m.group(2)), _col_index(m.group(1)), value))
    return cells


def read_workbook_cells(spark: SparkSession, path_glob: str, skip_sheets: list[str] | None = None) -> DataFrame:
    """Cells of every workbook matching ``path_glob``, tagged with file, parent folder and sheet."""
    skip = set(skip_sheets or [])
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx") \
        .option("recursiveFileLookup", "true").load(path_glob).select("path", "content")

    def decode(batches):
        for pdf in batches:
            rows = []
            for path, content in zip(pdf["path"], pdf["content"]):
                folder = posixpath.basename(posixpath.dirname(path))
                rows += [(path, folder, s, r, c, v) for s, r, c, v in decode_workbook(bytes(content), skip)]
            yield pd.DataFrame(rows, columns=["path", "folder", "sheet", "row_no", "col_no", "value"])

    return files.mapInPandas(decode, CELL_SCHEMA)


def cells_to_rows(cells: DataFrame, header_row: int = 1) -> DataFrame:
    """Pivot cells to one row per (file, sheet, data row) with the header row's names as keys of
    a map column ``fields``; header names are taken per sheet, so sheets may differ."""
    head = cells.where(F.col("row_no") == header_row).select(
        "path", "sheet", "col_no", F.trim("value").alias("name"))
    body = cells.where(F.col("row_no") > header_row)
    j = body.join(head, ["path", "sheet", "col_no"])
    return (j.groupBy("path", "folder", "sheet", "row_no")
            .agg(F.map_from_entries(F.collect_list(F.struct("name", "value"))).alias("fields")))


def read_workbooks(spark: SparkSession, path_glob: str, columns: dict, skip_sheets: list[str] | None = None,
                   header_row: int = 1) -> DataFrame:
    """Many workbooks and sheets into one table: ``columns`` maps header names to Spark types
    (a bad value becomes NULL); rows are tagged with sheet and parent folder."""
    rows = cells_to_rows(read_workbook_cells(spark, path_glob, skip_sheets), header_row)
    out = [F.col("fields").getItem(name).try_cast(typ).alias(name) for name, typ in columns.items()]
    return rows.select(*out, "sheet", F.col("folder").alias("parent_folder"), "path", "row_no")
