"""Workbook decoding on small .xlsx files built in the test with zipfile.

The trip values are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import io
import zipfile
from xml.sax.saxutils import escape

import pytest

from haulmart import jobs
from haulmart.schema import TRIP_COLUMNS
from haulmart.sources import workbook

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"


def _col(n: int) -> str:
    s = ""
    while n:
        n, r = divmod(n - 1, 26)
        s = chr(65 + r) + s
    return s


def _cell(ref: str, value, style: int | None = None, shared: list | None = None) -> str:
    if value is None:
        return ""
    if isinstance(value, str):
        if shared is not None:
            shared.append(value)
            return f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>'
        return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
    s = f' s="{style}"' if style is not None else ""
    return f'<c r="{ref}"{s}><v>{value!r}</v></c>'


def make_book(headers, rows, date_cols=(), shared_strings=False, blank_rows=()) -> bytes:
    """An .xlsx with a title block, headers on row 4 from column B, data from row 5."""
    shared: list | None = [] if shared_strings else None
    xml_rows = [
        f'<row r="1">{_cell("A1", "Daily Hauling Report", shared=shared)}</row>',
        f'<row r="2">{_cell("A2", "generated for the test", shared=shared)}</row>',
        '<row r="3"/>',
        '<row r="4">' + "".join(_cell(f"{_col(i + 2)}4", h, shared=shared) for i, h in enumerate(headers)) + "</row>",
    ]
    r = 5
    for values in rows:
        while r in blank_rows:
            r += 1
        cells = []
        for i, v in enumerate(values):
            style = 1 if headers[i] in date_cols and isinstance(v, float) else None
            cells.append(_cell(f"{_col(i + 2)}{r}", v, style, shared))
        xml_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
        r += 1
    sheet = f'<?xml version="1.0"?><worksheet xmlns="{MAIN}"><sheetData>{"".join(xml_rows)}</sheetData></worksheet>'
    styles = (
        f'<?xml version="1.0"?><styleSheet xmlns="{MAIN}"><cellXfs count="2">'
        '<xf numFmtId="0"/><xf numFmtId="14" applyNumberFormat="1"/></cellXfs></styleSheet>'
    )
    wb = (
        f'<?xml version="1.0"?><workbook xmlns="{MAIN}" '
        'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
        '<sheets><sheet name="Trips" sheetId="1" r:id="rId1"/><sheet name="Note" sheetId="2" r:id="rId2"/></sheets></workbook>'
    )
    rels = (
        '<?xml version="1.0"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/>'
        '<Relationship Id="rId2" Type="worksheet" Target="worksheets/sheet2.xml"/></Relationships>'
    )
    note = f'<?xml version="1.0"?><worksheet xmlns="{MAIN}"><sheetData><row r="1">{_cell("A1", "note")}</row></sheetData></worksheet>'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", wb)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/styles.xml", styles)
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        z.writestr("xl/worksheets/sheet2.xml", note)
        if shared is not None:
            items = "".join(f"<si><t>{escape(s)}</t></si>" for s in shared)
            z.writestr("xl/sharedStrings.xml", f'<?xml version="1.0"?><sst xmlns="{MAIN}">{items}</sst>')
    return buf.getvalue()


HEADERS = list(TRIP_COLUMNS)


def _trip(date, driver="Budi", volume=10.0, remarks="r"):
    values = {c: None for c in TRIP_COLUMNS}
    values.update(
        operation_date=date,
        work_shift="day",
        material_group="ob",
        supervisor_name="ana",
        driver_name=driver,
        excavator_code="EX1",
        truck_code="T1",
        production_volume_bcm=volume,
        hauling_distance_m=1000.0,
        remarks=remarks,
    )
    return [values[c] for c in TRIP_COLUMNS]


def _books_frame(spark, books):
    rows = [(p, dt.datetime(2026, 6, 2), len(c), bytearray(c)) for p, c in books]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")


@pytest.mark.parametrize("shared_strings", [False, True])
def test_decode_iso_and_serial_dates(spark, shared_strings):
    iso = make_book(HEADERS, [_trip("2026-06-01"), _trip("2026-06-01", driver="N/A")], shared_strings=shared_strings)
    serial = make_book(
        HEADERS,
        [_trip(46174.0), _trip(46174.0, volume="5.35")],
        date_cols=("operation_date",),
        shared_strings=shared_strings,
        blank_rows=(6,),
    )
    rows = workbook.workbook_rows(_books_frame(spark, [("a.xlsx", iso), ("b.xlsx", serial)])).collect()
    by_key = {(r["path"], r["sheet_row"]): r for r in rows}
    assert sorted(by_key) == [("a.xlsx", 5), ("a.xlsx", 6), ("b.xlsx", 5), ("b.xlsx", 6), ("b.xlsx", 7)]
    assert by_key[("a.xlsx", 5)]["operation_date"] == "2026-06-01"
    assert by_key[("a.xlsx", 6)]["driver_name"] is None
    assert by_key[("b.xlsx", 5)]["operation_date"] == "2026-06-01"
    assert all(by_key[("b.xlsx", 6)][c] is None for c in TRIP_COLUMNS)
    assert by_key[("b.xlsx", 7)]["production_volume_bcm"] == 5.35
    assert by_key[("a.xlsx", 5)]["remarks"] == "r"
    assert by_key[("a.xlsx", 5)]["checker"] is None


def test_number_cells_in_text_columns():
    assert workbook.shortest_number_text(4399.0) == "4399"
    assert workbook.shortest_number_text(17.93) == "17.93"
    assert workbook._serial_text(45292.5, workbook._EPOCH_1900) == "2024-01-01 12:00:00"
    assert workbook._serial_text(45292.0, workbook._EPOCH_1900) == "2024-01-01"


def test_blank_rows_columns_and_drift(spark):
    headers = HEADERS + ["checker"]
    rows = [_trip("2026-06-01", remarks=None) + ["x"], _trip("2026-06-02", remarks=None) + [None]]
    book = make_book(headers, rows, blank_rows=(6,))
    books = _books_frame(spark, [("c.xlsx", book)])
    decoded = workbook.workbook_rows(books)
    assert decoded.count() == 3
    assert workbook.non_blank(decoded).count() == 2
    filled = {r["column_name"]: r["non_null"] for r in workbook.header_fill(books).collect()}
    assert filled["remarks"] == 0
    assert filled["checker"] == 1
    assert filled["operation_date"] == 2
    assert filled["sampling_status"] == 0


def test_row_hash_is_sha256_of_tab_joined_values():
    assert workbook.row_hash(["a", None, 4399.0]) == hashlib.sha256("a\t\\N\t4399".encode()).hexdigest()


@pytest.fixture(scope="module")
def exports_dir(spark, tmp_path_factory, small_tables_dir):
    """Two exports made up for the test: one without remarks, one with them empty and a checker."""
    trip = dict(zip(HEADERS, _trip("2026-06-01", volume=4399.0), strict=True))
    del trip["remarks"]
    first = make_book(list(trip), [list(trip.values())])
    second = make_book(
        [*HEADERS, "checker"],
        [[*_trip("2026-06-02", remarks=None), "x"], [*_trip("2026-06-02", volume=-2.0, remarks=None), None]],
        blank_rows=(6,),
    )
    folder = f"file://{tmp_path_factory.mktemp('exports')}"
    _books_frame(spark, [("a.xlsx", first), ("b.xlsx", second)]).write.parquet(f"{folder}/trip_workbooks.parquet")
    for name in (jobs.DWH_EQUIPMENT, jobs.DWH_ROUTE):
        jobs.read_table(spark, small_tables_dir, name).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_column_report_counts_values_of_all_books(spark, exports_dir):
    report = {r["column_name"]: (r["kept"], r["non_null"]) for r in jobs.drop_empty_columns_job(spark, exports_dir).collect()}
    assert set(report) == {*HEADERS, "checker"}
    assert report["remarks"] == report["material_code"] == (False, 0)
    assert report["checker"] == (True, 1) and report["operation_date"] == (True, 3)


def test_schema_drift_of_each_book(spark, exports_dir):
    rows = jobs.schema_drift_report_job(spark, exports_dir).collect()
    report = {(r["path"], r["column_name"]): (r["status"], r["non_null"]) for r in rows}
    assert len(rows) == len(report) == 2 * len(HEADERS) + 1
    assert report["a.xlsx", "remarks"] == ("missing", 0)
    assert report["b.xlsx", "remarks"] == ("empty", 0)
    assert report["b.xlsx", "checker"] == ("extra", 1)
    assert report["b.xlsx", "operation_date"] == ("ok", 2)


def test_lineage_names_file_row_time_and_content(spark, exports_dir):
    rows = {(r["path"], r["sheet_row"]): r for r in jobs.workbook_lineage_job(spark, exports_dir).collect()}
    assert sorted(rows) == [("a.xlsx", 5), ("b.xlsx", 5), ("b.xlsx", 7)]
    trip = dict(zip(HEADERS, _trip("2026-06-01"), strict=True)) | {
        "production_volume_bcm": "4399", "hauling_distance_m": "1000", "remarks": None, "checker": None
    }
    content = "\t".join("\\N" if v is None else v for v in trip.values())
    assert rows["a.xlsx", 5]["row_hash"] == hashlib.sha256(content.encode()).hexdigest()
    assert rows["a.xlsx", 5]["modification_time"] == dt.datetime(2026, 6, 2)
    assert len({r["row_hash"] for r in rows.values()}) == 3


def test_missing_columns_come_back_but_required_ones_must_be_there(spark, exports_dir, tmp_path):
    restored = jobs.restore_missing_columns_job(spark, exports_dir)
    assert restored.columns == ["path", "sheet_row", *TRIP_COLUMNS]
    assert {(r["path"], r["sheet_row"], r["remarks"]) for r in restored.collect()} == {
        ("a.xlsx", 5, None), ("b.xlsx", 5, None), ("b.xlsx", 7, None)
    }
    bare = make_book(HEADERS, [_trip("2026-06-01", volume=None)])
    _books_frame(spark, [("c.xlsx", bare)]).write.parquet(f"file://{tmp_path}/trip_workbooks.parquet")
    with pytest.raises(ValueError, match="c.xlsx"):
        jobs.restore_missing_columns_job(spark, f"file://{tmp_path}")


def test_backfill_gives_every_run_date_the_same_snapshot(spark, exports_dir):
    dates = ["2026-01-01", "2026-01-03"]
    rows = jobs.backfill_run_dates_job(spark, exports_dir, dates).collect()
    first, second = ({r["stage"]: r["rows"] for r in rows if r["run_date"].isoformat() == d} for d in dates)
    assert first == second and len(rows) == 2 * len(first)
    assert {s: first[s] for s in ("workbook_rows", "bronze", "rejected", "silver")} == {
        "workbook_rows": 4, "bronze": 3, "rejected": 1, "silver": 2
    }


def test_books_read_from_files(spark):
    import os

    from haulmart.session import new_work_dir

    folder = new_work_dir(spark, "test-books").removeprefix("file:")
    os.makedirs(f"{folder}/site/2026-06-01")
    with open(f"{folder}/site/2026-06-01/a.xlsx", "wb") as f:
        f.write(make_book(HEADERS, [_trip("2026-06-01"), _trip("2026-06-01", volume=3.5)]))
    with open(f"{folder}/site/notes.txt", "w") as f:
        f.write("not a workbook")
    books = workbook.read_workbook_files(spark, folder)
    rows = workbook.workbook_rows(workbook.spread_books(books, 2)).collect()
    assert len(rows) == 2
    assert sorted(r["production_volume_bcm"] for r in rows) == [3.5, 10.0]
    assert all(r["path"].endswith("a.xlsx") for r in rows)


def test_a_long_sheet_arrives_in_batches(spark, small_tables_dir):
    book = spark.read.parquet(f"{small_tables_dir}/trip_workbooks.parquet").first()
    whole = list(workbook.decode_rows(book["path"], bytes(book["content"])))
    parts = list(workbook.decode_rows(book["path"], bytes(book["content"]), batch_rows=7))
    assert len(whole) == 1 and len(parts) == -(-len(whole[0]["path"]) // 7) > 2
    for name, values in whole[0].items():
        assert [v for part in parts for v in part[name]] == values
    assert whole[0]["sheet_row"] == list(range(5, 5 + len(whole[0]["path"])))  # blank rows included
