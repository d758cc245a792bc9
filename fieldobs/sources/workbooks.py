"""Reading ``.xlsx`` workbooks into a cell table ``(file, sheet, row, col, value)``.

Sheets differ in shape (columns in another order, extra identifier columns, one column per
sampling date), so workbooks are not read as tables: every non-blank cell becomes one row, 1-based,
with its text as stored (numbers in their stored spelling, shared strings resolved, formulas as
their cached value). Header matching, pivoting and typing are then Spark joins and aggregations over
the cell table.

Files are read with the ``binaryFile`` source and unpacked inside tasks, many workbooks at once. A
workbook is a zip archive, which cannot be split, so each one is unpacked by one task; its sheets
are streamed cell by cell and emitted in batches, so a large sheet is never held whole as rows.
The unpacking is a thin adapter over the standard library's ``zipfile`` and XML parser.
"""

from __future__ import annotations

import io
import posixpath
import re
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fieldobs.sources.tables import spread

CELLS = T.StructType([T.StructField("file", T.StringType()), T.StructField("sheet", T.IntegerType()),
                      T.StructField("row", T.IntegerType()), T.StructField("col", T.IntegerType()),
                      T.StructField("value", T.StringType())])

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_REF = re.compile(r"^([A-Z]+)([0-9]+)$")
BATCH_CELLS = 50_000


def _column_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n


def _text(element) -> str:
    """Concatenated text of a string item: plain ``<t>`` or rich-text runs."""
    return "".join(t.text or "" for t in element.iter(f"{_MAIN}t"))


def _sheet_paths(book: zipfile.ZipFile) -> list[str]:
    """Worksheet part names in workbook order."""
    rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship")}
    workbook = ET.fromstring(book.read("xl/workbook.xml"))
    paths = []
    for sheet in workbook.iter(f"{_MAIN}sheet"):
        target = targets[sheet.get(f"{_REL}id")]
        paths.append(target.lstrip("/") if target.startswith("/")
                     else posixpath.normpath(posixpath.join("xl", target)))
    return paths


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    root = ET.fromstring(book.read("xl/sharedStrings.xml"))
    return [_text(si) for si in root.iter(f"{_MAIN}si")]


def workbook_cells(name: str, content: bytes) -> Iterator[tuple]:
    """``(file, sheet, row, col, value)`` for every non-blank cell of one workbook."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        shared = _shared_strings(book)
        for sheet_no, part in enumerate(_sheet_paths(book), start=1):
            with book.open(part) as stream:
                for _, cell in ET.iterparse(stream):
                    if cell.tag != f"{_MAIN}c":
                        continue
                    match = _REF.match(cell.get("r", ""))
                    kind = cell.get("t", "n")
                    if kind == "inlineStr":
                        inline = cell.find(f"{_MAIN}is")
                        value = _text(inline) if inline is not None else None
                    else:
                        v = cell.find(f"{_MAIN}v")
                        value = v.text if v is not None else None
                        if kind == "s" and value is not None:
                            value = shared[int(value)]
                    cell.clear()
                    if match and value is not None and value != "":
                        yield (name, sheet_no, int(match.group(2)),
                               _column_number(match.group(1)), value)


def _cells_of_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            name = posixpath.basename(path)
            rows = []
            for cell in workbook_cells(name, content):
                rows.append(cell)
                if len(rows) >= BATCH_CELLS:
                    yield pd.DataFrame(rows, columns=CELLS.fieldNames())
                    rows = []
            if rows:
                yield pd.DataFrame(rows, columns=CELLS.fieldNames())


def scan_workbooks(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """The cell table of every workbook under ``path`` (recursively) whose name matches ``glob``.

    Each file is one input row. Spark packs small files into few scan tasks, so when there are
    fewer tasks than cores the files are first spread over the cores; a folder of many workbooks
    is unpacked in parallel.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", True).load(path).select("path", "content"))
    return spread(files).mapInPandas(_cells_of_files, CELLS)


