"""Spreadsheet workbook ingest.

Spark has no spreadsheet source, so workbooks are read as binary files and
parsed on the executors, one workbook per input row, inside ``mapInPandas``.
An ``.xlsx`` workbook is a zip archive of XML parts; the parser streams each
sheet with ``iterparse`` and emits one row per sheet row:
``(workbook, path, sheet_name, row_number, cells)`` where ``cells`` holds
the row's cells from column A as text, NULL where empty.

Cells keep their stored text: day serials and numbers such as
``1.3180000000000001`` are not converted. Rows inside the used range that
hold no cells are emitted with all-NULL cells, so empty rows never end a
read. A workbook cannot be split, so the read scales with the number of
files; Spark packs small files into tasks by size.
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator
from itertools import batched, chain
from typing import NamedTuple
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHEET_ROW_SCHEMA = "workbook string, path string, sheet_name string, row_number int, cells array<string>"

_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def column_number(letters: str) -> int:
    """1-based column number of spreadsheet column letters (A is 1, AA is 27)."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _shared_strings(archive: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in archive.namelist():
        return []
    out = []
    with archive.open("xl/sharedStrings.xml") as f:
        for _, el in ET.iterparse(f):
            if _local(el.tag) == "si":
                out.append(_visible_text(el))
                el.clear()
    return out


def _sheet_parts(archive: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, archive path of its XML part) in workbook order."""
    rels = ET.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels}
    book = ET.fromstring(archive.read("xl/workbook.xml"))
    parts = []
    for el in book.iter():
        if _local(el.tag) == "sheet":
            target = targets[el.get(_REL_NS)]
            path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
            parts.append((el.get("name"), path))
    return parts


def _visible_text(el: ET.Element) -> str:
    """The text of a string item without its phonetic hints."""
    if _local(el.tag) == "t":
        return el.text or ""
    return "".join(_visible_text(child) for child in el if _local(child.tag) != "rPh")


def _cell_text(cell: ET.Element, shared: list[str]) -> str | None:
    kind = cell.get("t")
    if kind == "inlineStr":
        return _visible_text(cell)
    value = None
    for child in cell:
        if _local(child.tag) == "v":
            value = child.text
    if value is None:
        return None
    if kind == "s":
        return shared[int(value)]
    return value


class CellRange(NamedTuple):
    """A block of cells; rows and columns are numbered from 1, and both ends belong to it."""

    first_row: int
    last_row: int
    first_column: int
    last_column: int

    @classmethod
    def parse(cls, text: str) -> CellRange:
        """``A10:IQ322`` and the like."""
        (left, top), (right, bottom) = _CELL_REF.findall(text.upper())
        return cls(int(top), int(bottom), column_number(left), column_number(right))


def parse_sheet(data: io.BufferedIOBase, shared: list[str]) -> Iterator[tuple[int, dict[int, str]]]:
    """(row number, {column number: text}) for every row element of one sheet part, one at a time.

    Rows and cells may lack a reference; they then follow the one before.
    """
    r, rows = 0, None
    for event, el in ET.iterparse(data, ("start", "end")):
        tag = _local(el.tag)
        if event == "start":
            rows = el if tag == "sheetData" else rows
            continue
        if tag != "row":
            continue
        last, r = r, int(el.get("r") or r + 1)
        if r <= last:
            raise ValueError(f"sheet rows out of order: {r} after {last}")
        cells, column = {}, 0
        for c in el:
            if _local(c.tag) != "c":
                continue
            m = _CELL_REF.match(c.get("r", ""))
            column = column_number(m.group(1)) if m else column + 1
            text = _cell_text(c, shared)
            if text is not None:
                cells[column] = text
        yield r, cells
        # Rows that were read would otherwise stay in their parent.
        (el if rows is None else rows).clear()


def _used_range(data: io.BufferedIOBase, shared: list[str]) -> CellRange:
    """From A1 to the last row element and the last column with text."""
    last, width = 0, 0
    for last, cells in parse_sheet(data, shared):
        width = max(width, *cells) if cells else width
    return CellRange(1, last, 1, width)


def parse_workbook(name: str, path: str, content: bytes, sheets: dict[str, CellRange | None] | None = None) -> Iterator[tuple]:
    """Every row of the chosen sheets, or of all, in order.

    A sheet with a range gives all rows of the range, empty ones too; another
    one gives its rows up to the last used one, padded to the used width. Only
    one row is held at a time.
    """
    archive = zipfile.ZipFile(io.BytesIO(content))
    shared = _shared_strings(archive)
    for sheet_name, part in _sheet_parts(archive):
        if sheets is not None and sheet_name.strip() not in sheets:
            continue
        area = (sheets or {}).get(sheet_name.strip())
        if area is None:
            with archive.open(part) as f:
                area = _used_range(f, shared)
        columns = range(area.first_column, area.last_column + 1)
        due = area.first_row
        with archive.open(part) as f:
            for r, cells in chain(parse_sheet(f, shared), [(area.last_row + 1, {})]):
                for empty in range(due, min(r, area.last_row + 1)):
                    yield name, path, sheet_name, empty, [None] * len(columns)
                if r > area.last_row:
                    break
                if r >= area.first_row:
                    yield name, path, sheet_name, r, [cells.get(i) for i in columns]
                due = max(due, r + 1)


def read_workbooks(spark: SparkSession, folder: str, sheets: list[str] | dict[str, str] | None = None) -> DataFrame:
    """All ``.xlsx`` workbooks under ``folder`` as one table of text sheet rows.

    ``sheets`` names the sheets to read, and may give each a range of cells
    such as ``A10:IQ322``. The parser is shipped to the Python workers by
    value, so executors need only PySpark and pandas installed, not this
    package. Rows leave the workers a thousand at a time.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    ranges = {s: CellRange.parse(sheets[s]) if isinstance(sheets, dict) else None for s in sheets} if sheets is not None else None
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "content")
    )

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                for rows in batched(parse_workbook(posixpath.basename(path), path, bytes(content), ranges), 1000):
                    yield pd.DataFrame(rows, columns=["workbook", "path", "sheet_name", "row_number", "cells"])

    return files.mapInPandas(parse, SHEET_ROW_SCHEMA)


def compare_with_workbooks(stored: DataFrame, folder: str, ranges: dict[str, str]) -> DataFrame:
    """Whether stored sheet rows still equal the ranges of the workbooks they came from, cell for cell.

    One row per workbook and sheet of ``ranges``. Rows are paired one to one,
    so a row stored twice fails. Empty text counts as no cell. The sides are
    stacked and counted per row, so whole rows are shuffled once.
    """
    sheet = ["workbook", "sheet_name"]
    areas = {name: CellRange.parse(text) for name, text in ranges.items()}

    def shaped(area: CellRange) -> Column:
        """The range's cells of a stored row: missing ones NULL, as in the files."""
        columns = F.sequence(F.lit(area.first_column), F.lit(area.last_column))
        return F.transform(columns, lambda i: F.nullif(F.try_element_at("cells", i), F.lit("")))

    cells, inside = F.lit(None).cast("array<string>"), F.lit(False)
    for name, area in areas.items():
        cells = F.when(F.col("sheet_name") == name, shaped(area)).otherwise(cells)
        inside |= (F.col("sheet_name") == name) & F.col("row_number").between(area.first_row, area.last_row)
    files = read_workbooks(stored.sparkSession, folder, ranges).where(F.col("sheet_name").isin(list(ranges)))
    files = files.withColumn("cells", F.transform("cells", lambda x: F.nullif(x, F.lit(""))))
    kept = stored.where(inside).select(*sheet, "row_number", cells.alias("cells"))
    sides = files.select(*sheet, "row_number", "cells", F.lit(1).alias("n"), F.lit(0).alias("m")).union(kept.select("*", F.lit(0), F.lit(1)))
    per_row = sides.groupBy(*sheet, "row_number", "cells").agg(F.sum("n").alias("n"), F.sum("m").alias("m"))
    counts = per_row.groupBy(*sheet).agg(
        F.sum("n").alias("workbook_rows"),
        F.sum("m").alias("stored_rows"),
        F.sum(F.greatest(F.col("n") - F.col("m"), F.lit(0))).alias("only_in_workbook"),
        F.sum(F.greatest(F.col("m") - F.col("n"), F.lit(0))).alias("only_in_stored"),
    )
    same = (F.col("only_in_workbook") == 0) & (F.col("only_in_stored") == 0)
    return counts.withColumn("status", F.when(same, F.lit("PASS")).otherwise(F.lit("FAIL")))
