"""Read the sheets of an XLSX file as text. Runs on the executors, one file at a time."""

import io
import posixpath
import re
import zipfile
from collections.abc import Callable, Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from xml.etree.ElementTree import Element, fromstring, iterparse

# Sheet size limits of the XLSX format.
MAX_ROWS = 1_048_576
MAX_COLUMNS = 16_384

# Ids of the built-in date and time number formats.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[[^\]]*\]')
_ESCAPED_CHARACTER = re.compile(r"_x(00[01][0-9A-Fa-f]|005[Ff])_")

Rows = Iterator[tuple[int, dict[int, str]]]


def read_first_sheet(content: bytes) -> Rows:
    """Yield each row number with its non-empty cells keyed by column number, both 1-based. Error cells are skipped."""
    for sheet in read_sheets(
        content, lambda timestamp: timestamp.isoformat(" ", "seconds")
    ):
        yield from sheet
        return
    raise ValueError("no sheet")


def read_sheets(
    content: bytes, format_datetime: Callable[[datetime], str]
) -> Iterator[Rows]:
    """Yield a row iterator for each sheet in workbook order, formatting date cells with ``format_datetime``."""
    with zipfile.ZipFile(io.BytesIO(content)) as package:
        yield from _Workbook(package, format_datetime).sheets()


class _Workbook:
    def __init__(
        self, package: zipfile.ZipFile, format_datetime: Callable[[datetime], str]
    ):
        self._package = package
        self._show_time = format_datetime
        path = self._links("")["officeDocument"]
        root = fromstring(package.read(path))
        rels = self._links(path)
        sheets = root.iterfind("{*}sheets/{*}sheet")
        rel_ids = (
            value
            for sheet in sheets
            for name, value in sheet.items()
            if name.endswith("}id")
        )
        self._sheet_paths = [rels.get(rel_id) for rel_id in rel_ids]
        self._namespace = root.tag.removesuffix("workbook")
        self._counts_from_1904 = any(
            p.get("date1904") in ("1", "true") for p in root.iterfind("{*}workbookPr")
        )
        self._date_styles = (
            self._read_date_styles(rels["styles"]) if "styles" in rels else set()
        )
        shared_strings = (
            self._stream(rels["sharedStrings"], "si") if "sharedStrings" in rels else ()
        )
        self._strings = [self._joined_runs(item) for item in shared_strings]

    def sheets(self) -> Iterator[Rows]:
        return map(self._rows, self._sheet_paths)

    def _rows(self, sheet_path: str) -> Rows:
        row_no, column_numbers = 0, {}
        for row in self._stream(sheet_path, "row"):
            previous_row_no = row_no
            row_no = int(row.get("r", row_no + 1))
            column_no, cells = 0, {}
            for cell in row:
                letters = cell.get("r", "").rstrip("0123456789")
                if letters not in column_numbers:
                    column_numbers[letters] = _parse_column_number(letters)
                column_no = column_numbers[letters] or column_no + 1
                if text := self._text(cell):
                    cells[column_no] = text
            if (
                not previous_row_no < row_no <= MAX_ROWS
                or max(cells, default=0) > MAX_COLUMNS
            ):
                raise ValueError("row out of order or cell outside the sheet")
            yield row_no, cells

    def _links(self, part: str) -> dict[str, str]:
        """Return the target paths of a part's relationships, keyed by both relationship id and type."""
        folder, name = posixpath.split(part)
        rels = {}
        for rel in fromstring(
            self._package.read(posixpath.join(folder, "_rels", f"{name}.rels"))
        ):
            target = posixpath.normpath(
                posixpath.join(folder, rel.get("Target"))
            ).lstrip("/")
            rels[rel.get("Id")] = rels[posixpath.basename(rel.get("Type"))] = target
        return rels

    def _stream(self, part: str, name: str) -> Iterator[Element]:
        tag = self._namespace + name
        with self._package.open(part) as source:
            for _, element in iterparse(source):
                if element.tag == tag:
                    yield element
                    element.clear()

    def _read_date_styles(self, part: str) -> set[str]:
        root = fromstring(self._package.read(part))
        is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
        for custom_format in root.iterfind("{*}numFmts/{*}numFmt"):
            symbols = _FORMAT_LITERALS.sub("", custom_format.get("formatCode")).lower()
            is_date_format[int(custom_format.get("numFmtId"))] = any(
                symbol in symbols for symbol in "ymdhs"
            )
        styles = enumerate(root.iterfind("{*}cellXfs/{*}xf"))
        return {
            str(index)
            for index, style in styles
            if is_date_format.get(int(style.get("numFmtId", 0)))
        }

    def _joined_runs(self, item: Element) -> str:
        text_tag = self._namespace + "t"
        text = "".join(
            [
                part.findtext(text_tag, "")
                for part in (item, *item.findall(self._namespace + "r"))
            ]
        )
        return (
            _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
            if "_x" in text
            else text
        )

    def _text(self, cell: Element) -> str | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(map(self._joined_runs, cell.findall(self._namespace + "is")))
        value = cell.findtext(self._namespace + "v")
        if not value or cell_type == "e":
            return None
        if cell_type == "s":
            return self._strings[int(value)]
        if cell_type == "n":
            return (
                self._serial_text(value)
                if cell.get("s", "0") in self._date_styles
                else _format_number(value)
            )
        if cell_type == "b":
            return str(value in ("1", "true"))
        return (
            self._show_time(datetime.fromisoformat(value).replace(tzinfo=None))
            if cell_type == "d"
            else value
        )

    def _serial_text(self, value: str) -> str:
        try:
            days = float(value)
            if self._counts_from_1904:
                epoch = datetime(1904, 1, 1)
            else:
                # Excel's 1900 date system wrongly treats 1900 as a leap year, with 29 February as day 60.
                epoch = datetime(1899, 12, 31 if 1 <= days < 60 else 30)
            return self._show_time(epoch + timedelta(seconds=round(days * 86_400)))
        except (OverflowError, ValueError):
            return _format_number(value)


def _parse_column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _format_number(raw_value: str) -> str:
    if raw_value.isdigit() and not raw_value.startswith("0"):
        return raw_value
    try:
        is_integer = (
            float(raw_value).is_integer()
            and Decimal(raw_value) == Decimal(raw_value).to_integral_value()
        )
    except ValueError:
        return raw_value
    return str(int(Decimal(raw_value))) if is_integer else raw_value
