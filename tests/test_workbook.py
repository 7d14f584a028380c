"""Workbook ingest and file fingerprints on tiny workbooks written by the test."""

import hashlib
import os
import zipfile

from ledgerlens.sources.fingerprint import source_fingerprint
from ledgerlens.sources.workbook import column_number, read_workbooks

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def write_book(path, sheets):
    """A minimal workbook: sheet name -> sheet XML body (the sheetData content)."""
    names = list(sheets)
    with zipfile.ZipFile(path, "w") as z:
        z.writestr(
            "xl/workbook.xml",
            f"<workbook {NS} {REL}><sheets>"
            + "".join(f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>' for i, n in enumerate(names, 1))
            + "</sheets></workbook>",
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            + "".join(f'<Relationship Id="rId{i}" Target="worksheets/s{i}.xml" Type="ws"/>' for i in range(1, len(names) + 1))
            + "</Relationships>",
        )
        z.writestr("xl/sharedStrings.xml", f"<sst {NS}><si><t>Series ID</t></si><si><r><t>Rich </t></r><r><t>text</t></r></si></sst>")
        for i, n in enumerate(names, 1):
            z.writestr(f"xl/worksheets/s{i}.xml", f"<worksheet {NS}><sheetData>{sheets[n]}</sheetData></worksheet>")


def test_column_numbers():
    assert [column_number(c) for c in ["A", "Z", "AA", "IQ"]] == [1, 26, 27, 251]


def test_ingest_keeps_text_sparse_cells_and_empty_rows(spark, scratch):
    body = (
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="inlineStr"><is><t>x ; y</t></is></c></row>'
        '<row r="3"><c r="A3"><v>17777</v></c><c r="B3"><v>1.3180000000000001</v></c><c r="C3" t="s"><v>1</v></c></row>'
    )
    write_book(os.path.join(scratch, "one.xlsx"), {"Data1 ": body, "Empty": ""})
    rows = read_workbooks(spark, scratch).orderBy("row_number").collect()
    assert [(r.workbook, r.sheet_name, r.row_number) for r in rows] == [
        ("one.xlsx", "Data1 ", 1),
        ("one.xlsx", "Data1 ", 2),
        ("one.xlsx", "Data1 ", 3),
    ]
    assert rows[0].cells == ["Series ID", None, "x ; y"]
    assert rows[1].cells == [None, None, None]
    assert rows[2].cells == ["17777", "1.3180000000000001", "Rich text"]


def test_fingerprint_statuses(spark, scratch):
    for name in ["a.xlsx", "b.xlsx", "c.xlsx"]:
        write_book(os.path.join(scratch, name), {"S": f'<row r="1"><c r="A1" t="inlineStr"><is><t>{name}</t></is></c></row>'})
    digest = {n: hashlib.sha256(open(os.path.join(scratch, n), "rb").read()).hexdigest() for n in ["a.xlsx", "b.xlsx"]}
    manifest = spark.createDataFrame(
        [("a.xlsx", digest["a.xlsx"]), ("b.xlsx", "0" * 64), ("gone.xlsx", "1" * 64)], "file string, expected_sha256 string"
    )
    got = {r.file: r.status for r in source_fingerprint(spark, scratch, manifest, glob="*.xlsx").collect()}
    assert got == {"a.xlsx": "unchanged", "b.xlsx": "changed", "gone.xlsx": "missing", "c.xlsx": "unexpected"}
