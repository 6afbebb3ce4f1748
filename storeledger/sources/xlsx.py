"""A minimal Office Open XML workbook codec for tabular sheets: text, numbers, dates, booleans and
stored formula results.  It runs inside Spark tasks on one workbook at a time.  Of the styling only date formats are read and written."""

from __future__ import annotations

import datetime as dt
import io
import re
import shutil
import tempfile
import zipfile
from collections.abc import Iterable, Iterator
from decimal import Decimal
from functools import lru_cache
from itertools import islice
from typing import BinaryIO
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
_REF = re.compile(r"([A-Z]+)(\d+)")
_ROW, _CELL, _VALUE, _TEXT, _SHARED = (f"{{{NS['m']}}}{tag}" for tag in ("row", "c", "v", "t", "si"))
IN_MEMORY = 4_000_000  # bytes of a sheet's XML that are kept in memory while it is written
_SPECIAL = re.compile("[&<>\r]")
DAY_ZERO = dt.datetime(1899, 12, 30)
FIRST_DAY = dt.datetime(1900, 3, 1)  # spreadsheets count a 29 February 1900, so earlier days have no certain number
DATE_FORMATS = {*range(14, 23), 45, 46, 47}  # ids of the built-in number formats for dates and times


@lru_cache(maxsize=None)
def _column(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def column_index(ref: str) -> int:
    """0-based column of a cell reference such as 'C7'."""
    return _column(_REF.match(ref).group(1))


def column_letters(index: int) -> str:
    out = ""
    index += 1
    while index:
        index, rem = divmod(index - 1, 26)
        out = chr(65 + rem) + out
    return out


def _number_text(v: str) -> str:
    """Numbers as stored; integral values without a trailing '.0'."""
    try:
        f = float(v)
    except ValueError:
        return v
    return str(int(f)) if f.is_integer() and "e" not in v.lower() and abs(f) < 1e15 else v


def _date_styles(styles: bytes) -> set[int]:
    """Cell styles whose number format shows a date or time."""
    root = ET.fromstring(styles)
    dates = set(DATE_FORMATS)
    for f in root.iterfind("m:numFmts/m:numFmt", NS):
        # Quoted text, escaped characters and colours aren't part of the pattern.
        pattern = re.sub(r'"[^"]*"|\\.|\[(?!h+\]|m+\]|s+\])[^\]]*\]', "", f.get("formatCode").lower())
        if re.search("[dmyhs]", pattern):
            dates.add(int(f.get("numFmtId")))
    return {i for i, xf in enumerate(root.iterfind("m:cellXfs/m:xf", NS)) if int(xf.get("numFmtId", 0)) in dates}


def _date_text(days: str, since_1904: bool) -> str:
    """A day number as ISO date, with the time if there is one."""
    try:
        at = dt.datetime(1904, 1, 1) if since_1904 else DAY_ZERO
        at += dt.timedelta(seconds=round(float(days) * 86400))
    except (ValueError, OverflowError):
        return days
    return at.date().isoformat() if at.time() == dt.time() else at.isoformat(" ")


def _each(xml: BinaryIO, tag: str) -> Iterator[ET.Element]:
    """The elements named ``tag``, one at a time; each leaves memory after its use."""
    parents: list[ET.Element] = []
    for event, element in ET.iterparse(xml, ("start", "end")):
        if event == "start":
            parents.append(element)
        else:
            parents.pop()
            if element.tag == tag:
                yield element
                parents[-1].clear()


def _cell_text(c: ET.Element, shared: list[str], dates: set[int], since_1904: bool) -> str | None:
    kind = c.get("t")
    if kind == "inlineStr":
        if len(c) == 1 and len(c[0]) == 1 and c[0][0].tag == _TEXT:  # plain text, as nearly all cells have it
            return c[0][0].text or ""
        return "".join(t.text or "" for t in c.iter(_TEXT))
    v = c.find(_VALUE)
    if v is None or kind == "e":
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind == "b":
        return "true" if v.text == "1" else "false"
    if kind in (None, "n"):
        return _date_text(v.text, since_1904) if v.text and int(c.get("s", 0)) in dates else _number_text(v.text or "")
    return v.text


def stream_sheets(data: bytes) -> Iterator[tuple[str, Iterator[tuple[int, list[str | None]]]]]:
    """(sheet name, rows) in workbook order, where the rows are an iterator of (row number, cells) that must be used before
    the next sheet is asked for; a sheet whose rows aren't asked for isn't read.  Cells keep their positions; blank and error
    cells are None; booleans read 'true'/'false', dates 'yyyy-mm-dd' with the time if they have one; formulas give their
    stored result."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        names = set(z.namelist())
        shared: list[str] = []
        if "xl/sharedStrings.xml" in names:
            with z.open("xl/sharedStrings.xml") as xml:
                shared.extend("".join(t.text or "" for t in si.iter(_TEXT)) for si in _each(xml, _SHARED))
        rels = {}
        if "xl/_rels/workbook.xml.rels" in names:
            for r in ET.fromstring(z.read("xl/_rels/workbook.xml.rels")).findall("rel:Relationship", NS):
                rels[r.get("Id")] = r.get("Target").lstrip("/").removeprefix("xl/")
        book = ET.fromstring(z.read("xl/workbook.xml"))
        dates = _date_styles(z.read("xl/styles.xml")) if "xl/styles.xml" in names else set()
        settings = book.find("m:workbookPr", NS)
        since_1904 = settings is not None and settings.get("date1904") in ("1", "true")

        def rows(part: str) -> Iterator[tuple[int, list[str | None]]]:
            with z.open(part) as xml:
                for row in _each(xml, _ROW):
                    cells = {column_index(c.get("r")): _cell_text(c, shared, dates, since_1904) for c in row if c.tag == _CELL}
                    width = max(cells) + 1 if cells else 0
                    yield int(row.get("r")), [cells.get(i) for i in range(width)]

        for sheet in book.find("m:sheets", NS).findall("m:sheet", NS):
            yield sheet.get("name"), rows("xl/" + rels[sheet.get(f"{{{NS['r']}}}id")])


def read_sheets(data: bytes) -> list[tuple[str, list[tuple[int, list[str | None]]]]]:
    """All sheets with all their rows at once; see ``stream_sheets``."""
    return [(name, list(rows)) for name, rows in stream_sheets(data)]


DATE_STYLE, TIME_STYLE = 1, 2  # positions in the cell formats below
STYLES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    f'<styleSheet xmlns="{NS["m"]}"><fonts count="1"><font/></fonts>'
    '<fills count="2"><fill><patternFill patternType="none"/></fill><fill><patternFill patternType="gray125"/></fill></fills>'
    '<borders count="1"><border/></borders><cellStyleXfs count="1"><xf/></cellStyleXfs>'
    '<cellXfs count="3"><xf numFmtId="0"/><xf numFmtId="14" applyNumberFormat="1"/><xf numFmtId="22" applyNumberFormat="1"/></cellXfs>'
    '</styleSheet>')


def _cell(ref: str, value) -> str:
    if value is None:
        return ""
    if type(value) is str:
        return _text_cell(ref, value)
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, Decimal) and value.is_finite():
        return f'<c r="{ref}"><v>{value:f}</v></c>'
    if isinstance(value, (int, float)):
        return f'<c r="{ref}"><v>{value}</v></c>'
    if isinstance(value, dt.date):
        timed = isinstance(value, dt.datetime)
        at = value if timed else dt.datetime(value.year, value.month, value.day)
        if at >= FIRST_DAY:
            days = (at - DAY_ZERO) / dt.timedelta(days=1)
            return f'<c r="{ref}" s="{TIME_STYLE if timed else DATE_STYLE}"><v>{days if timed else int(days)}</v></c>'
    return _text_cell(ref, str(value))


def _text_cell(ref: str, text: str) -> str:
    if _SPECIAL.search(text):
        text = escape(text, {"\r": "&#13;"})
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


class _FixedTimeZip(zipfile.ZipFile):
    """A zip archive whose entries all carry the same timestamp, so equal sheets give equal bytes."""

    def writestr(self, name, data, *args, **kwargs):
        super().writestr(self._entry(name), data, *args, **kwargs)

    @staticmethod
    def _entry(name: str) -> zipfile.ZipInfo:
        info = zipfile.ZipInfo(name, date_time=(1980, 1, 1, 0, 0, 0))
        info.compress_type = zipfile.ZIP_DEFLATED
        return info

    def write_lines(self, name: str, lines: Iterable[str]) -> None:
        """An entry made of many pieces of text.  Its size must be known before it is packed, so it is put together first,
        on disk if it is large."""
        with tempfile.SpooledTemporaryFile(IN_MEMORY) as whole:
            lines = iter(lines)
            while some := "".join(islice(lines, 1000)):
                whole.write(some.encode())
            info = self._entry(name)
            info.file_size = whole.tell()
            whole.seek(0)
            with self.open(info, "w") as entry:
                shutil.copyfileobj(whole, entry, 1 << 20)


def _sheet_lines(rows: Iterable[Iterable]) -> Iterator[str]:
    """The XML of a sheet, a row at a time."""
    yield ('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
           f'<worksheet xmlns="{NS["m"]}"><sheetData>')
    letters: list[str] = []
    for r, row in enumerate(rows, 1):
        row = list(row)
        letters.extend(column_letters(c) for c in range(len(letters), len(row)))
        yield f'<row r="{r}">' + "".join(_cell(f"{c}{r}", v) for c, v in zip(letters, row)) + "</row>"
    yield "</sheetData></worksheet>"


def write_workbook(sheets: list[tuple[str, list[list]]]) -> bytes:
    """The bytes of a workbook; see ``save_workbook``."""
    buf = io.BytesIO()
    save_workbook(buf, sheets)
    return buf.getvalue()


def save_workbook(out: BinaryIO, sheets: list[tuple[str, Iterable[Iterable]]]) -> None:
    """Write a workbook with one sheet per (name, rows).  Numbers, booleans, dates and times become cells of their kind, days before
    March 1900 and all else text, written inline.  The bytes depend only on the sheets, so a retried task writes the same file.
    Rows may come from an iterator; they are never held together."""
    with _FixedTimeZip(out, "w", zipfile.ZIP_DEFLATED) as z:
        overrides = "".join(
            f'<Override PartName="/xl/worksheets/sheet{i + 1}.xml" ContentType="application/'
            f'vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>' for i in range(len(sheets)))
        z.writestr("[Content_Types].xml", (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
            '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            '<Default Extension="xml" ContentType="application/xml"/>'
            '<Override PartName="/xl/workbook.xml" ContentType="application/'
            'vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
            '<Override PartName="/xl/styles.xml" ContentType="application/'
            'vnd.openxmlformats-officedocument.spreadsheetml.styles+xml"/>' + overrides + '</Types>'))
        z.writestr("xl/styles.xml", STYLES)
        z.writestr("_rels/.rels", (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            f'<Relationships xmlns="{NS["rel"]}"><Relationship Id="rId1" Type="http://schemas.openxmlformats.org/'
            'officeDocument/2006/relationships/officeDocument" Target="xl/workbook.xml"/></Relationships>'))
        sheet_xml = "".join(f'<sheet name="{escape(name)}" sheetId="{i + 1}" r:id="rId{i + 1}"/>'
                            for i, (name, _) in enumerate(sheets))
        z.writestr("xl/workbook.xml", (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            f'<workbook xmlns="{NS["m"]}" xmlns:r="{NS["r"]}"><sheets>{sheet_xml}</sheets></workbook>'))
        rel_xml = "".join(
            f'<Relationship Id="rId{i + 1}" Type="http://schemas.openxmlformats.org/officeDocument/2006/'
            f'relationships/worksheet" Target="worksheets/sheet{i + 1}.xml"/>' for i in range(len(sheets)))
        rel_xml += (f'<Relationship Id="rId{len(sheets) + 1}" Type="http://schemas.openxmlformats.org/officeDocument/2006/'
                    'relationships/styles" Target="styles.xml"/>')
        z.writestr("xl/_rels/workbook.xml.rels", (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            f'<Relationships xmlns="{NS["rel"]}">{rel_xml}</Relationships>'))
        for i, (_, rows) in enumerate(sheets):
            z.write_lines(f"xl/worksheets/sheet{i + 1}.xml", _sheet_lines(rows))
