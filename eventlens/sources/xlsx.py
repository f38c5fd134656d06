"""Reading a folder of real workbook files (zipped XML spreadsheets) into
the cell table, in parallel across files.

``spark.read.format("binaryFile")`` lists the files and loads each as one
row; ``mapInPandas`` decodes them inside tasks, so the work spreads over the
cluster by file.  A workbook cannot be split, so parallelism comes from the
number of files.  The output has the schema of the stored cell table:
one row per stored cell with its raw text, ``s`` (text) or ``n`` (number)
type and ``date`` style for date-formatted numbers.

Decoding covers shared and inline strings, cached formula values, skipped
cells, every sheet in workbook order, date number formats (built-in and
custom) and both date systems: day numbers counted from 1904 are turned into
those counted from 1900.  Booleans are text cells, ``TRUE`` or ``FALSE``.

Files that are no readable workbook, such as the lock files of an editor,
yield no cells; :func:`unreadable_files` lists them with the reason.
"""

from __future__ import annotations

import io
import re
import zipfile
import zlib
from typing import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.session import ship_package

CELL_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("file_name", T.StringType()),
    T.StructField("sheet_name", T.StringType()), T.StructField("sheet_index", T.IntegerType()),
    T.StructField("row_index", T.IntegerType()), T.StructField("col_index", T.IntegerType()),
    T.StructField("cell_type", T.StringType()), T.StructField("value", T.StringType()),
    T.StructField("style", T.StringType()),
])

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL_ID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
# Built-in number formats that display dates (ids 14-22 and 45-47).
DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
# Days between the first days of the two date systems.
DAYS_1900_TO_1904 = 1462
_REF = re.compile(r"([A-Z]+)(\d+)")


def column_index(letters: str) -> int:
    """0-based column of a cell reference's letters (A=0, Z=25, AA=26)."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _is_date_code(code: str) -> bool:
    code = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code).lower()
    return "d" in code or "y" in code


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{MAIN}t"))


def parse_workbook(content: bytes) -> list[tuple]:
    """(sheet_name, sheet_index, row_index, col_index, cell_type, value,
    style) for every stored cell of a workbook."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    names = set(zf.namelist())
    shared = []
    if "xl/sharedStrings.xml" in names:
        shared = [_text(si) for si in ET.fromstring(zf.read("xl/sharedStrings.xml")).iter(f"{MAIN}si")]
    date_styles = set()
    if "xl/styles.xml" in names:
        styles = ET.fromstring(zf.read("xl/styles.xml"))
        custom = {int(f.get("numFmtId")): f.get("formatCode", "") for f in styles.iter(f"{MAIN}numFmt")}
        xfs = styles.find(f"{MAIN}cellXfs")
        for i, xf in enumerate(xfs if xfs is not None else []):
            fmt = int(xf.get("numFmtId", "0"))
            if fmt in DATE_FORMAT_IDS or (fmt in custom and _is_date_code(custom[fmt])):
                date_styles.add(i)
    rels = {r.get("Id"): r.get("Target") for r in
            ET.fromstring(zf.read("xl/_rels/workbook.xml.rels")).iter(f"{PKG_REL}Relationship")}
    workbook = ET.fromstring(zf.read("xl/workbook.xml"))
    properties = workbook.find(f"{MAIN}workbookPr")
    from_1904 = properties is not None and properties.get("date1904") in ("1", "true")
    out = []
    for sheet_index, sheet in enumerate(workbook.iter(f"{MAIN}sheet")):
        target = rels[sheet.get(REL_ID)].lstrip("/")
        target = target if target.startswith("xl/") else f"xl/{target}"
        root = ET.fromstring(zf.read(target))
        for row in root.iter(f"{MAIN}row"):
            for c in row.iter(f"{MAIN}c"):
                ref = _REF.match(c.get("r", ""))
                if not ref:
                    continue
                kind = c.get("t", "n")
                v = c.find(f"{MAIN}v")
                if kind == "inlineStr":
                    node = c.find(f"{MAIN}is")
                    value, cell_type = (None, None) if node is None else (_text(node), "s")
                elif v is None or v.text is None:
                    value, cell_type = None, None
                elif kind == "s":
                    value, cell_type = shared[int(v.text)], "s"
                elif kind == "b":
                    value, cell_type = ("TRUE" if v.text.strip() == "1" else "FALSE"), "s"
                elif kind in ("str", "e", "d"):
                    value, cell_type = v.text, "s"
                else:
                    value, cell_type = v.text, "n"
                if value is None:
                    continue
                style = "date" if cell_type == "n" and int(c.get("s", "0")) in date_styles else None
                if style and from_1904:
                    day = float(value) + DAYS_1900_TO_1904
                    value = str(int(day)) if day.is_integer() else repr(day)
                out.append((sheet.get("name"), sheet_index, int(ref.group(2)) - 1,
                            column_index(ref.group(1)), cell_type, value, style))
    return out


def _read(content: bytes) -> tuple[list[tuple], str | None]:
    """Cells of a file, or why it cannot be read."""
    try:
        return parse_workbook(content), None
    except (zipfile.BadZipFile, zlib.error, ET.ParseError, KeyError, ValueError, IndexError, RuntimeError) as error:
        return [], f"{type(error).__name__}: {error}"


def _cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for file_id, path, content in zip(pdf["file_id"], pdf["path"], pdf["content"]):
            rows = [(int(file_id), path, *cell) for cell in _read(bytes(content))[0]]
            yield pd.DataFrame.from_records(rows, columns=CELL_SCHEMA.fieldNames())


def _reasons(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        pdf["reason"] = [_read(bytes(content))[1] for content in pdf["content"]]
        yield pdf.loc[pdf["reason"].notna(), ["file_id", "path", "reason"]]


def _files(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    ship_package(spark)
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(path))
    return files.select(F.xxhash64("path").alias("file_id"), "path", "content")


def read_workbook_files(spark: SparkSession, path: str, pattern: str = "*.xlsx") -> DataFrame:
    """The cell table of every readable workbook under ``path``; ``file_id``
    is a 64-bit hash of the file's path."""
    return _files(spark, path, pattern).mapInPandas(_cells, CELL_SCHEMA)


def unreadable_files(spark: SparkSession, path: str, pattern: str = "*.xlsx") -> DataFrame:
    """file_id, path and reason of every file that is no readable workbook."""
    return _files(spark, path, pattern).mapInPandas(_reasons, "file_id long, path string, reason string")
