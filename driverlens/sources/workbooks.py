"""Workbooks (.xlsx) turned into rows of cell texts.

A folder of workbooks is read with Spark's ``binaryFile`` source; each task
opens its own files with the standard ``zipfile`` and ``xml.etree``
modules and emits one row per sheet row: (path, sheet, row_no, cells).
Shared strings, inline strings and sparse rows are handled; numbers and
serial dates stay as the text stored in the cell, for the typed steps to
parse.  ``price_cells`` shapes the rows of monthly price sheets into the
six-cell layout that :func:`driverlens.operators.enrich.price_sheet_table`
reads.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driverlens.session import ship_package

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG = "{http://schemas.openxmlformats.org/package/2006/relationships}"

ROWS_SCHEMA = "path string, sheet string, row_no int, cells array<string>"
_CELL_REF = re.compile(r"^([A-Z]+)(\d+)$")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{MAIN}t"))


def workbook_rows(data: bytes, sheet: str | None = None) -> Iterator[tuple[str, int, list]]:
    """(sheet name, zero-based row number, cell texts) of every row of every sheet, or of one named sheet."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        names = set(z.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in root.iter(f"{MAIN}si")]
        rels = {}
        if "xl/_rels/workbook.xml.rels" in names:
            for r in ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels")).iter(f"{PKG}Relationship"):
                target = r.get("Target", "")
                rels[r.get("Id")] = target.lstrip("/") if target.startswith("/") else "xl/" + target
        book = ElementTree.fromstring(z.read("xl/workbook.xml"))
        for s in book.iter(f"{MAIN}sheet"):
            name = s.get("name")
            if sheet is not None and name != sheet:
                continue
            part = rels.get(s.get(f"{REL}id"))
            if part is None or part not in names:
                continue
            root = ElementTree.fromstring(z.read(part))
            for row in root.iter(f"{MAIN}row"):
                cells: dict[int, str | None] = {}
                for pos, c in enumerate(row.iter(f"{MAIN}c")):
                    m = _CELL_REF.match(c.get("r", ""))
                    col = _column_index(m.group(1)) if m else pos
                    kind = c.get("t")
                    v = c.find(f"{MAIN}v")
                    if kind == "s" and v is not None:
                        value = shared[int(v.text)]
                    elif kind == "inlineStr":
                        isv = c.find(f"{MAIN}is")
                        value = _text(isv) if isv is not None else None
                    else:
                        value = v.text if v is not None else None
                    cells[col] = value
                r_attr = row.get("r")
                row_no = int(r_attr) - 1 if r_attr else None
                width = max(cells) + 1 if cells else 0
                yield name, row_no, [cells.get(i) for i in range(width)]


def _decode(sheet: str | None):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for path, content in zip(b["path"], b["content"]):
                try:
                    for name, row_no, cells in workbook_rows(bytes(content), sheet):
                        out.append((path, name, row_no, cells))
                except (zipfile.BadZipFile, KeyError, ElementTree.ParseError, ValueError):
                    continue
            yield pd.DataFrame(out, columns=["path", "sheet", "row_no", "cells"])

    return run


def scan_workbooks(spark: SparkSession, path: str, sheet: str | None = None, skip_rows: int = 0) -> DataFrame:
    """Rows of every workbook under ``path`` (a folder or glob), for one named sheet or all sheets.

    ``skip_rows`` drops banner rows at the top of each sheet.  Files that
    are not readable workbooks give no rows.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path).select("path", "content")
    rows = files.mapInPandas(_decode(sheet), ROWS_SCHEMA)
    return rows.where(F.col("row_no") >= F.lit(skip_rows))


def price_cells(rows: DataFrame, width: int = 6) -> DataFrame:
    """Workbook rows in the landed price-sheet layout: sheet, row_no and cells c0..c5 as text."""
    return rows.select(
        "sheet", "row_no", *[F.try_element_at("cells", F.lit(i + 1)).alias(f"c{i}") for i in range(width)]
    )
