"""Workbook file decoding and incremental ingestion."""

import io
import zipfile

import pytest

from eventlens.sources.xlsx import column_index, parse_workbook

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _workbook(properties: str = "") -> bytes:
    """A small workbook made up for the test: shared and inline strings, a
    custom date format, a cached formula value and a skipped cell."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook {NS} {RNS}>{properties}<sheets><sheet name="Data" sheetId="1" r:id="rId1"/>'
                    '<sheet name="Notes" sheetId="2" r:id="rId2"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels",
                    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                    '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/>'
                    '<Relationship Id="rId2" Type="worksheet" Target="/xl/worksheets/sheet2.xml"/></Relationships>')
        zf.writestr("xl/sharedStrings.xml", f'<sst {NS}><si><t>date</t></si><si><r><t>Monthly </t></r>'
                    '<r><t xml:space="preserve">Average </t></r></si></sst>')
        zf.writestr("xl/styles.xml", f'<styleSheet {NS}><numFmts><numFmt numFmtId="170" formatCode="dd/mm/yyyy"/>'
                    '</numFmts><cellXfs><xf numFmtId="0"/><xf numFmtId="170"/><xf numFmtId="14"/>'
                    '<xf numFmtId="4"/></cellXfs></styleSheet>')
        zf.writestr("xl/worksheets/sheet1.xml", f'<worksheet {NS}><sheetData>'
                    '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c></row>'
                    '<row r="2"><c r="A2" s="1"><v>42036</v></c><c r="B2" s="3"><v>1.5</v></c>'
                    '<c r="C2"><f>B2*2</f><v>3</v></c></row>'
                    '<row r="3"><c r="A3" s="2"><v>42064</v></c><c r="AB3" t="inlineStr"><is><t>n/a</t></is></c>'
                    '<c r="B3"/><c r="D3" t="b"><v>1</v></c></row></sheetData></worksheet>')
        zf.writestr("xl/worksheets/sheet2.xml", f'<worksheet {NS}><sheetData><row r="1"><c r="A1" t="str">'
                    '<v>note</v></c></row></sheetData></worksheet>')
    return buf.getvalue()


def test_column_letters():
    assert [column_index(c) for c in ("A", "Z", "AA", "AB", "XFD")] == [0, 25, 26, 27, 16383]


def test_parse_workbook_cells():
    cells = {(c[1], c[2], c[3]): c for c in parse_workbook(_workbook())}
    assert cells[(0, 0, 0)][4:] == ("s", "date", None)
    assert cells[(0, 0, 2)][5] == "Monthly Average "
    assert cells[(0, 1, 0)][4:] == ("n", "42036", "date")
    assert cells[(0, 1, 1)][4:] == ("n", "1.5", None)
    assert cells[(0, 1, 2)][5] == "3"
    assert cells[(0, 2, 0)][6] == "date"
    assert cells[(0, 2, 27)][4:6] == ("s", "n/a")
    assert (0, 2, 1) not in cells
    assert cells[(0, 2, 3)][4:] == ("s", "TRUE", None)
    assert cells[(1, 0, 0)][0] == "Notes" and cells[(1, 0, 0)][4] == "s"


def test_day_numbers_counted_from_1904():
    cells = {(c[1], c[2], c[3]): c for c in parse_workbook(_workbook('<workbookPr date1904="1"/>'))}
    assert cells[(0, 1, 0)][4:] == ("n", str(42036 + 1462), "date")
    assert cells[(0, 1, 1)][5] == "1.5"


def test_read_workbook_files(spark, tmp_path):
    from eventlens.sources.xlsx import read_workbook_files, unreadable_files
    for name in ("a.xlsx", "b.xlsx"):
        (tmp_path / name).write_bytes(_workbook())
    (tmp_path / "ignored.txt").write_text("not a workbook")
    # made-up bytes of an editor's lock file, and a workbook cut short
    (tmp_path / "~$a.xlsx").write_bytes(b"someone")
    (tmp_path / "cut.xlsx").write_bytes(_workbook()[:400])
    df = read_workbook_files(spark, str(tmp_path))
    unreadable = {r.path.rsplit("/", 1)[1] for r in unreadable_files(spark, str(tmp_path)).collect()}
    assert unreadable == {"~$a.xlsx", "cut.xlsx"}
    assert df.count() == 2 * len(parse_workbook(_workbook()))
    assert df.select("file_id").distinct().count() == 2


def test_incremental_ingest_is_whole_file_and_once(spark, small, tmp_path):
    from pyspark.sql import functions as F

    from eventlens.sources import incremental, read_table
    from eventlens.sources import workbooks as wb
    from eventlens.sources.batches import store_batch
    cells = read_table(spark, small, "sheet_cells")
    ids = sorted(r.file_id for r in cells.select("file_id").distinct().collect())
    first = cells.where(F.col("file_id") == ids[0])
    table = str(tmp_path / "panel")
    for run, batch in enumerate((first, cells, cells, first)):
        incremental.ingest_new_files(spark, batch, table, run)
    # rows of a run that stopped before it listed its files
    store_batch(wb.ingest(cells), f"{table}/panel", "stopped")
    got = incremental.read_panel(spark, table)
    want = wb.ingest(cells)
    assert got.count() == want.count()
    handled = {r.file_id: (r.batch, r.reason) for r in incremental.handled_files(spark, table).collect()}
    assert handled.keys() == set(ids) and handled[ids[0]] == ("0", None)


def test_rejected_workbooks_are_handled_once(spark, tmp_path):
    from eventlens.sources import incremental
    # a made-up workbook with a repeated header
    cells = spark.createDataFrame([(1, "a.xlsx", "S", 0, r, c, "s", "x", None) for r in range(2) for c in range(2)],
                                  "file_id long, file_name string, sheet_name string, sheet_index int, row_index int, "
                                  "col_index int, cell_type string, value string, style string")
    for run in 0, 1:
        incremental.ingest_new_files(spark, cells, str(tmp_path), run)
    assert [tuple(r) for r in incremental.handled_files(spark, str(tmp_path)).collect()] == [(1, "a.xlsx", "duplicate_header", "0")]
    assert incremental.read_panel(spark, str(tmp_path)).isEmpty()
