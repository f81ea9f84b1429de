"""Spreadsheet exports (.xlsx) decoded in parallel on the executors.

Spark has no Excel source, so a workbook is read as bytes (the ``binaryFile``
source, or any table with ``path`` and ``content`` columns) and decoded inside
``mapInArrow``: each task unzips its books and streams the first sheet's XML
with ``iterparse``, so no book is ever read on the Spark driver and memory per
task is bounded by one book. A book cannot be split, so parallelism comes from
having many books; ``spread_books`` spreads a table of few large partitions
over the cluster first.

Layout of an export: the first sheet has a title row, a subtitle row and a
blank row; row 4 holds the headers (column A is empty); data rows start at row
5. Cell semantics follow the reader's rules:

- text cells give their exact text, except the missing-value tokens below;
- number cells under a text header give a date ('YYYY-MM-DD', or
  'YYYY-MM-DD HH:MM:SS' rounded to the second when fractional) if their style
  is a date format, else their shortest decimal text;
- the two numeric columns give the number, or text read as a decimal number,
  else NULL.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator, Sequence
from functools import partial
from xml.etree import ElementTree as ET

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from haulmart.schema import NUMERIC_COLUMNS, WORKBOOK_ROW_SCHEMA, WORKBOOK_VALUE_COLUMNS

# Cell texts that mean "no value", as the export reader treats them.
MISSING_TOKENS = frozenset(
    ["N/A", "NA", "NULL", "null", "n/a", "NaN", "nan", "None", "#N/A", "<NA>", ""]
)

HEADER_ROW = 4
FIRST_DATA_ROW = 5
# Decoded rows handed to Spark at a time.
BATCH_ROWS = 10_000

# Built-in number formats that display dates or times (ECMA-376, 18.8.30).
BUILTIN_DATE_FORMATS = frozenset(list(range(14, 23)) + list(range(27, 37)) + [45, 46, 47] + list(range(50, 59)))

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_DECIMAL = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
_CELL_REF = re.compile(r"^([A-Z]+)(\d+)$")
_EPOCH_1900 = dt.datetime(1899, 12, 30)
_EPOCH_1904 = dt.datetime(1904, 1, 1)


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _is_date_format(code: str) -> bool:
    """Whether a custom number format displays a date or time."""
    stripped = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code)
    return bool(re.search(r"[dmyhs]", stripped, re.IGNORECASE))


def shortest_number_text(value: float) -> str:
    """Shortest decimal text of a number: 4399.0 -> '4399', 17.93 -> '17.93'."""
    if value == int(value) and abs(value) < 1e16:
        return str(int(value))
    text = repr(value)
    if "e" in text or "E" in text:
        text = np.format_float_positional(value, trim="-")
    return text


def _serial_text(serial: float, epoch: dt.datetime) -> str:
    """Date text of a spreadsheet serial; time of day rounded to the second."""
    whole = int(serial // 1)
    seconds = round((serial - whole) * 86400)
    stamp = epoch + dt.timedelta(days=whole, seconds=seconds)
    if seconds == 0:
        return stamp.strftime("%Y-%m-%d")
    return stamp.strftime("%Y-%m-%d %H:%M:%S")


class _Book:
    """The parts of one workbook needed to read its first sheet."""

    def __init__(self, content: bytes):
        self.zip = zipfile.ZipFile(io.BytesIO(content))
        names = set(self.zip.namelist())
        workbook = ET.fromstring(self.zip.read("xl/workbook.xml"))
        pr = workbook.find(f"{_MAIN}workbookPr")
        date1904 = pr is not None and pr.get("date1904", "false").lower() in ("1", "true")
        self.epoch = _EPOCH_1904 if date1904 else _EPOCH_1900
        first = workbook.find(f"{_MAIN}sheets/{_MAIN}sheet")
        rel_id = first.get(f"{_REL}id")
        rels = ET.fromstring(self.zip.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship") if r.get("Id") == rel_id)
        self.sheet = target.lstrip("/") if target.startswith("/") else posixpath.normpath(f"xl/{target}")
        self.shared = self._shared_strings() if "xl/sharedStrings.xml" in names else []
        self.date_styles = self._date_styles() if "xl/styles.xml" in names else frozenset()

    def _shared_strings(self) -> list[str]:
        out = []
        root = ET.fromstring(self.zip.read("xl/sharedStrings.xml"))
        for si in root.iter(f"{_MAIN}si"):
            out.append("".join(t.text or "" for t in si.iter(f"{_MAIN}t")))
        return out

    def _date_styles(self) -> frozenset[int]:
        root = ET.fromstring(self.zip.read("xl/styles.xml"))
        custom = {}
        fmts = root.find(f"{_MAIN}numFmts")
        if fmts is not None:
            for f in fmts.iter(f"{_MAIN}numFmt"):
                custom[int(f.get("numFmtId"))] = f.get("formatCode", "")
        xfs = root.find(f"{_MAIN}cellXfs")
        dates = set()
        if xfs is not None:
            for i, xf in enumerate(xfs.iter(f"{_MAIN}xf")):
                fid = int(xf.get("numFmtId", "0"))
                if fid in BUILTIN_DATE_FORMATS or (fid in custom and _is_date_format(custom[fid])):
                    dates.add(i)
        return frozenset(dates)

    def cells(self) -> Iterator[tuple[int, int, object, bool]]:
        """(row, column, value, is_date) of every cell holding a value.

        Text is returned as ``str`` and numbers as ``float``; ``is_date`` tells
        that a number is styled as a date.
        """
        with self.zip.open(self.sheet) as stream:
            row_no = 0
            col_no = 0
            for event, el in ET.iterparse(stream, events=("start", "end")):
                tag = el.tag
                if tag == f"{_MAIN}row":
                    if event == "start":
                        r = el.get("r")
                        row_no = int(r) if r else row_no + 1
                        col_no = 0
                    else:
                        el.clear()
                    continue
                if event == "start":
                    continue
                if tag != f"{_MAIN}c":
                    continue
                ref = el.get("r")
                if ref:
                    m = _CELL_REF.match(ref)
                    col_no, row_no = _column_index(m.group(1)), int(m.group(2))
                else:
                    col_no += 1
                kind = el.get("t", "n")
                v = el.find(f"{_MAIN}v")
                value: object = None
                is_date = False
                if kind == "inlineStr":
                    is_el = el.find(f"{_MAIN}is")
                    if is_el is not None:
                        value = "".join(t.text or "" for t in is_el.iter(f"{_MAIN}t"))
                elif v is not None and v.text is not None:
                    if kind == "s":
                        value = self.shared[int(v.text)]
                    elif kind in ("str", "e"):
                        value = v.text
                    elif kind == "b":
                        value = "TRUE" if v.text.strip() in ("1", "true") else "FALSE"
                    elif kind == "d":
                        value = v.text.replace("T", " ").rstrip("Z")
                    else:
                        value = float(v.text)
                        is_date = int(el.get("s", "0")) in self.date_styles
                el.clear()
                if value is not None:
                    yield row_no, col_no, value, is_date


def _text_value(value: object, is_date: bool, epoch: dt.datetime) -> str | None:
    if isinstance(value, str):
        return None if value in MISSING_TOKENS else value
    number = float(value)
    return _serial_text(number, epoch) if is_date else shortest_number_text(number)


def _number_value(value: object) -> float | None:
    if isinstance(value, str):
        text = value.strip()
        return float(text) if _DECIMAL.match(text) else None
    return float(value)


def _sheet_rows(content: bytes) -> Iterator[tuple[int, dict[int, tuple[object, bool]], dict[int, str], dt.datetime]]:
    """Each filled data row in turn, as (row, cells by column, headers by column, date epoch).

    A book without data rows yields its headers once, with row 0.
    """
    book = _Book(content)
    headers: dict[int, str] = {}
    now, cells = 0, {}
    for row, col, value, is_date in book.cells():
        if row == HEADER_ROW:
            text = value if isinstance(value, str) else shortest_number_text(float(value))
            if text.strip():
                headers.setdefault(col, text.strip())
        elif row >= FIRST_DATA_ROW:
            if row != now and cells:
                yield now, cells, headers, book.epoch
                cells = {}
            now = row
            cells[col] = (value, is_date)
    yield now, cells, headers, book.epoch


def decode_rows(
    path: str,
    content: bytes,
    columns: Sequence[str] = WORKBOOK_VALUE_COLUMNS,
    batch_rows: int = BATCH_ROWS,
    hashed: bool = False,
) -> Iterator[dict[str, list]]:
    """Columnar rows of one book's first sheet, from row 5 to its last filled row.

    They come in batches of ``batch_rows``, so a long sheet is never held whole.
    """
    names = ["path", "sheet_row", *columns, *(["row_hash"] if hashed else [])]
    out: dict[str, list] = {c: [] for c in names}
    expected = FIRST_DATA_ROW
    for row, cells, headers, epoch in _sheet_rows(content):
        by_name = {name: col for col, name in sorted(headers.items(), reverse=True)}
        for r in range(expected, row + 1):  # rows that the sheet leaves out are blank
            found = cells if r == row else {}
            out["path"].append(path)
            out["sheet_row"].append(r)
            for c in columns:
                cell = found.get(by_name.get(c))
                if cell is None:
                    out[c].append(None)
                elif c in NUMERIC_COLUMNS:
                    out[c].append(_number_value(cell[0]))
                else:
                    out[c].append(_text_value(cell[0], cell[1], epoch))
            if hashed:
                out["row_hash"].append(row_hash([out[c][-1] for c in columns]))
            if len(out["path"]) == batch_rows:
                yield out
                out = {c: [] for c in names}
        expected = max(expected, row + 1)
    if out["path"]:
        yield out


HEADER_FILL_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("non_null", T.LongType(), False),
    ]
)


def decode_header_fill(path: str, content: bytes) -> Iterator[dict[str, list]]:
    """Every non-blank header of one book with its number of non-NULL cells."""
    filled: dict[int, int] = {}
    headers: dict[int, str] = {}
    for _, cells, headers, epoch in _sheet_rows(content):
        for col, (value, is_date) in cells.items():
            known = _number_value(value) if headers.get(col) in NUMERIC_COLUMNS else _text_value(value, is_date, epoch)
            filled[col] = filled.get(col, 0) + (known is not None)
    first = {name: col for col, name in sorted(headers.items(), reverse=True)}
    names = sorted(first, key=first.get)
    yield {"path": [path] * len(names), "column_name": names, "non_null": [filled.get(first[n], 0) for n in names]}


def _arrow_schema(schema: T.StructType) -> pa.Schema:
    kinds = {
        T.StringType: pa.string(),
        T.IntegerType: pa.int32(),
        T.LongType: pa.int64(),
        T.DoubleType: pa.float64(),
    }
    return pa.schema([pa.field(f.name, kinds[type(f.dataType)], f.nullable) for f in schema.fields])


def _per_book(decode, schema: T.StructType):
    arrow_schema = _arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch.column("path").to_pylist()
            contents = batch.column("content")
            for i, path in enumerate(paths):
                for columns in decode(path, contents[i].as_py()):
                    yield pa.RecordBatch.from_pydict(columns, schema=arrow_schema)

    return run


def spread_books(books: DataFrame, partitions: int | None = None) -> DataFrame:
    """Spread books over ``partitions`` tasks (default: the cluster's parallelism).

    Use it when the books come as a table with few, large partitions; a
    ``binaryFile`` scan of many files is already split by file.
    """
    n = partitions or books.sparkSession.sparkContext.defaultParallelism
    return books.repartition(n)


def workbook_rows(books: DataFrame, hashed: bool = False) -> DataFrame:
    """Decode every book's first sheet into one row per sheet row from row 5.

    ``books`` has ``path`` and ``content`` columns (as the ``binaryFile`` source
    gives). The result has ``path``, ``sheet_row``, the 18 trip columns and
    ``checker``; blank rows are kept, so (path, sheet_row) identifies a row.
    ``hashed`` adds the ``row_hash`` of the values.
    """
    extra = [T.StructField("row_hash", T.StringType(), False)] if hashed else []
    schema = T.StructType([*WORKBOOK_ROW_SCHEMA.fields, *extra])
    return books.select("path", "content").mapInArrow(_per_book(partial(decode_rows, hashed=hashed), schema), schema)


def header_fill(books: DataFrame) -> DataFrame:
    """(path, column_name, non_null) for every non-blank header of every book."""
    return books.select("path", "content").mapInArrow(
        _per_book(decode_header_fill, HEADER_FILL_SCHEMA), HEADER_FILL_SCHEMA
    )


def read_workbook_files(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Workbook files under ``path`` (a folder or a glob) as (path, modification_time,
    length, content) rows; only ``*.xlsx`` files are read."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.load(path)


def non_blank(rows: DataFrame, columns: Sequence[str] = WORKBOOK_VALUE_COLUMNS) -> DataFrame:
    """Decoded rows with at least one value; path and sheet row do not count."""
    return rows.dropna(how="all", subset=[c for c in columns if c in rows.columns])


def row_hash(values: Sequence[str | float | None]) -> str:
    """SHA-256 (lower-case hex) of a row's values joined by tab: NULL as \\N, numbers as their shortest decimal text."""
    texts = ("\\N" if v is None or v != v else v if isinstance(v, str) else shortest_number_text(v) for v in values)
    return hashlib.sha256("\t".join(texts).encode("utf-8")).hexdigest()
