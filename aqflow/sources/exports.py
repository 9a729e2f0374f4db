"""Raw station export files (Parquet, CSV or XLSX) read into the landed-export tables.

A station export is one file whose header row names the reading time and up to
18 measures, with units.  Files differ from each other: header order varies,
optional measures are missing, a measure may be text in one file and a number
in another, and a header may be misspelled.  One Spark schema for all would
fail or silently misalign columns, so each file's header row is read first:

* Parquet files without contradicting types, and CSV files with equally many headers, are one scan by
  Spark's own readers, which divide large files over many tasks;
* XLSX workbooks have no such reader.  ``mapInPandas`` parses each in one task with the standard
  library's zip and XML modules (first sheet).

Every value arrives as the text it was written as.  The result has the shape of
``export_rows`` (one row per data row, all measures as text, ``row_no`` its
position in the file) and ``export_files`` (one row per file with its header
row), so every load and report works the same on landed tables and on raw
folders.  The driver holds the list of files and their headers, never their rows.
"""

from __future__ import annotations

import datetime as dt
import io
import math
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from aqflow import config
from aqflow.sources.split_files import scan_csv_files, scan_parquet_files

SUFFIXES = ("parquet", "csv", "xlsx")
ROW_COLUMNS = ["source_file", "row_no", "ts_text"] + [f"{m}_text" for m in config.MEASURES] + ["remarks"]
ROWS_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("row_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in ROW_COLUMNS[2:]])
FILES_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("file_format", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("headers", T.ArrayType(T.StringType())),
])

# Parsing runs in Python workers; ship this module's functions by value so the
# workers need pandas and pyarrow but not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_XLSX_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"


def file_format(name: str) -> str | None:
    suffix = name.rsplit(".", 1)[-1].lower() if "." in name else ""
    return suffix if suffix in SUFFIXES else None


# ---- workbooks, each parsed inside one task -----------------------------------------------

def _plain(number: str) -> str:
    """A number's text without an exponent, which cleaning would refuse."""
    return format(Decimal(number), "f") if "e" in number.lower() else number


def _text(v) -> str | None:
    """A cell as text that cleaning accepts; None for a missing value.  Zoned times are given in UTC."""
    if v is None:
        return None
    if isinstance(v, float):
        if not math.isfinite(v):
            return "NaN"
        return str(int(v)) if v.is_integer() else _plain(repr(v))
    if isinstance(v, Decimal):
        return format(v, "f")
    if isinstance(v, dt.datetime):
        return (v.astimezone(dt.timezone.utc) if v.tzinfo else v).strftime("%Y-%m-%d %H:%M:%S")
    return str(v)


def _xml(zf: zipfile.ZipFile, name: str) -> ElementTree.Element:
    return ElementTree.fromstring(zf.read(name)) if name in zf.namelist() else ElementTree.Element("none")


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    """Numbers of the cell styles that show a date or time."""
    styles = _xml(zf, "xl/styles.xml")
    # Built-in number formats 14 to 22 and 45 to 47 are dates and times.
    dates = {*range(14, 23), *range(45, 48)}
    for fmt in styles.iterfind("m:numFmts/m:numFmt", _XLSX_NS):
        # Quoted text, bracketed colours and escaped letters say nothing about the kind.
        if re.search("[dmyhs]", re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", fmt.get("formatCode", "")), re.IGNORECASE):
            dates.add(int(fmt.get("numFmtId")))
    return {i for i, xf in enumerate(styles.iterfind("m:cellXfs/m:xf", _XLSX_NS)) if int(xf.get("numFmtId", 0)) in dates}


def _first_sheet(zf: zipfile.ZipFile, workbook: ElementTree.Element) -> str:
    first = workbook.find("m:sheets/m:sheet", _XLSX_NS)
    for rel in _xml(zf, "xl/_rels/workbook.xml.rels"):
        if first is not None and rel.get("Id") == first.get(_REL_NS):
            return posixpath.normpath(posixpath.join("/xl", rel.get("Target", ""))).lstrip("/")
    return "xl/worksheets/sheet1.xml"


def _xlsx_rows(data: bytes) -> Iterator[list[str | None]]:
    """Rows of the workbook's first sheet as text cells, read one at a time."""
    main = f"{{{_XLSX_NS['m']}}}"

    def joined(el: ElementTree.Element) -> str:
        return "".join(t.text or "" for t in el.iter(main + "t"))

    with zipfile.ZipFile(io.BytesIO(data)) as zf:
        workbook = _xml(zf, "xl/workbook.xml")
        shared = [joined(si) for si in _xml(zf, "xl/sharedStrings.xml").iterfind("m:si", _XLSX_NS)]
        dates = _date_styles(zf)
        options = workbook.find("m:workbookPr", _XLSX_NS)
        from_1904 = options is not None and options.get("date1904") in ("1", "true")
        day_zero = dt.datetime(1904, 1, 1) if from_1904 else dt.datetime(1899, 12, 30)
        with zf.open(_first_sheet(zf, workbook)) as sheet:
            for _, row in ElementTree.iterparse(sheet):
                if row.tag != main + "row":
                    continue
                cells: dict[int, str | None] = {}
                for c in row.iterfind("m:c", _XLSX_NS):
                    col = 0
                    for ch in re.match("[A-Z]*", c.get("r", "")).group():
                        col = col * 26 + ord(ch) - 64
                    kind, text = c.get("t", "n"), c.findtext("m:v", None, _XLSX_NS)
                    if kind == "inlineStr":
                        text = joined(c)
                    elif text and kind == "s":
                        text = shared[int(text)]
                    elif text and kind == "n":
                        if int(c.get("s", 0)) in dates:
                            text = _text(day_zero + dt.timedelta(seconds=round(float(text) * 86400)))
                        else:
                            text = _plain(text)
                    cells[col - 1 if col else len(cells)] = text
                yield [cells.get(i) for i in range(max(cells, default=-1) + 1)]
                row.clear()


def xlsx_table(data: bytes) -> tuple[list[str], list[list]]:
    """Header row and columns of cell texts of a workbook's first sheet."""
    rows = list(_xlsx_rows(data))
    if not rows:
        return [], []
    headers = ["" if h is None else str(h) for h in rows[0]]
    body = rows[1:]
    columns = [[r[i] if i < len(r) else None for r in body] for i in range(len(headers))]
    return headers, columns


def _rows_of(name: str, headers: list[str], columns: list[list]) -> pd.DataFrame:
    n = len(columns[0]) if columns else 0
    out = {"source_file": [name] * n, "row_no": list(range(n))}
    for c in ROW_COLUMNS[2:]:
        out[c] = [None] * n
    taken: set[str] = set()
    for h, values in zip(headers, columns):
        col = config.COLUMN_OF_HEADER.get(h)
        if col and col not in taken:
            taken.add(col)
            out[col] = [None if v is None else str(v) for v in values]
    frame = pd.DataFrame(out, columns=ROW_COLUMNS)
    return frame.astype({c: object for c in ROW_COLUMNS if c != "row_no"}).astype({"row_no": "int64"})


def _parse_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            name = path.rsplit("/", 1)[-1]
            headers, columns = xlsx_table(bytes(content))
            frame = _rows_of(name, headers, columns)
            if len(frame):
                yield frame


def xlsx_header(data: bytes) -> list[str]:
    """The header row of a workbook, reading no further."""
    return ["" if h is None else h for h in next(_xlsx_rows(data), [])]


def _parse_headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        recs = []
        for path, content, length, mtime in zip(batch["path"], batch["content"], batch["length"],
                                                batch["modificationTime"]):
            name = path.rsplit("/", 1)[-1]
            headers = xlsx_header(bytes(content))
            recs.append({"source_file": name, "file_format": file_format(name), "arrived_at": mtime,
                         "size_bytes": int(length), "headers": headers})
        yield pd.DataFrame(recs, columns=[f.name for f in FILES_SCHEMA.fields])


# ---- Spark jobs --------------------------------------------------------------------------

def list_export_files(spark: SparkSession, path: str, formats: tuple[str, ...] = SUFFIXES) -> DataFrame:
    """The export files at ``path`` (a file or a folder), as a ``binaryFile`` frame."""
    # Hadoop's patterns know no flag for case.
    glob = "*.{" + ",".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in f) for f in formats) + "}"
    reader = spark.read.format("binaryFile")
    if not re.search(r"\.(" + "|".join(formats) + r")$", path, re.IGNORECASE):
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path)


def _scan_workbooks(listing: DataFrame) -> tuple[DataFrame, DataFrame]:
    cores = listing.sparkSession.sparkContext.defaultParallelism
    spread = listing.repartition(cores, "path")
    return (spread.select("path", "content").mapInPandas(_parse_rows, ROWS_SCHEMA),
            spread.select("path", "content", "length", "modificationTime").mapInPandas(_parse_headers, FILES_SCHEMA))


def scan_exports(spark: SparkSession, path: str, formats: tuple[str, ...] = SUFFIXES) -> tuple[DataFrame, DataFrame]:
    """``(export_rows, export_files)`` of the raw export files at ``path``, a folder or one file.

    File names must be unique across the folder (the station is known only from the file name).
    """
    listing = list_export_files(spark, path, formats)
    found = listing.select("path", "length", "modificationTime").collect()
    if not found:
        raise FileNotFoundError(f"no export files ({', '.join(formats)}) at {path}")
    of_format = {fmt: [r["path"] for r in found if file_format(r["path"]) == fmt] for fmt in SUFFIXES}
    rows, headers = [], {}
    for fmt, scan in (("parquet", scan_parquet_files), ("csv", scan_csv_files)):
        scans, named = scan(spark, of_format[fmt])
        rows += scans
        headers |= named
    files = [spark.createDataFrame([(r["path"].rsplit("/", 1)[-1], file_format(r["path"]), r["modificationTime"], r["length"], headers[r["path"]])
                                    for r in found if r["path"] in headers], FILES_SCHEMA)]
    if of_format["xlsx"]:
        books, book_files = _scan_workbooks(list_export_files(spark, path, ("xlsx",)))
        rows.append(books)
        files.append(book_files)
    return union_exports(rows or [spark.createDataFrame([], ROWS_SCHEMA)]), union_exports(files)


def scan_parquet(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    return scan_exports(spark, path, ("parquet",))


def scan_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    return scan_exports(spark, path, ("csv",))


def scan_xlsx(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    return scan_exports(spark, path, ("xlsx",))


def union_exports(frames: list[DataFrame]) -> DataFrame:
    """Union by column name, keeping duplicates and filling absent columns with NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
