"""Minimal XLSX parser for statements: reads the cells of the first sheet as text.

This module runs on executors and imports nothing from the package, so Spark can pickle it by value.
"""

from __future__ import annotations

import io
import math
import posixpath
import zipfile
import zlib
from collections import Counter
from collections.abc import Collection, Iterator
from contextlib import suppress
from datetime import date, datetime, timedelta
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# Spreadsheets store dates as the number of days since one of these epochs.
_DAY_ZERO = datetime(1899, 12, 30)
_DAY_ZERO_1904 = datetime(1904, 1, 1)

# XLSX cell type codes.
_NUMBER = "n"
_ERROR = "e"
_TEXT = ("s", "inlineStr", "str")

# Exceptions raised by a corrupt archive, a missing part or malformed XML.
READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def read_first_sheet(
    content: bytes, date_headers: Collection[str]
) -> Iterator[tuple[int, dict]]:
    """Yield the row number and `{header: text}` cells of each non-empty row below the header row.

    Numbers keep their raw text, except under `date_headers`, where they are formatted as timestamps. For duplicate
    headers, the first column is used. Error cells, such as #N/A, are returned as None.
    """
    for row_number, column_by_header, cell_values, cell_types in _iter_data_rows(
        content
    ):
        for column in map(column_by_header.get, date_headers):
            if cell_types.get(column) == _NUMBER:
                cell_values[column] = _format_date_serial(cell_values[column])
        yield row_number, {
            header: cell_values.get(column)
            for header, column in column_by_header.items()
        }


def counts_days_from_1904(content: bytes) -> bool:
    """Return whether a workbook uses the 1904 date system. Such dates are read unadjusted, 1,462 days early."""
    properties = _parse_workbook_xml(content).find("{*}workbookPr")
    return properties is not None and properties.get("date1904") in ("1", "true")


def inspect_workbook(
    content: bytes, amount_headers: Collection[str], date_header: str
) -> dict:
    """Report data that a load could null out, misdate or skip, and the date range in the workbook's date system."""
    uses_1904_dates = counts_days_from_1904(content)
    epoch_ordinal = (_DAY_ZERO_1904 if uses_1904_dates else _DAY_ZERO).toordinal()
    row_count = 0
    amount_type_counts = Counter()
    dates = set()
    for row_count, (_, column_by_header, cell_values, cell_types) in enumerate(
        _iter_data_rows(content), start=1
    ):
        amount_type_counts.update(
            cell_types.get(column_by_header.get(header)) for header in amount_headers
        )
        if cell_types.get(column := column_by_header.get(date_header)) == _NUMBER:
            with suppress(OverflowError, ValueError):
                dates.add(
                    date.fromordinal(
                        epoch_ordinal + math.floor(float(cell_values[column]))
                    )
                )
    return {
        "date_system": 1904 if uses_1904_dates else 1900,
        "other_tabs": len(_parse_workbook_xml(content).findall("{*}sheets/{*}sheet"))
        - 1,
        "data_rows": row_count,
        "error_amounts": amount_type_counts[_ERROR],
        "text_amounts": sum(amount_type_counts[cell_type] for cell_type in _TEXT),
        "first_day": min(dates, default=None),
        "last_day": max(dates, default=None),
    }


def _iter_data_rows(
    content: bytes,
) -> Iterator[tuple[int, dict[str, int], dict[int, str | None], dict[int, str]]]:
    """Yield the row number, header-to-column mapping and `_parse_cells` output for each non-empty data row."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        sheet_part, strings_part = _locate_parts(archive)
        shared = (
            [
                _parse_rich_text(item)
                for item in _iter_elements(archive, strings_part, "si")
            ]
            if strings_part
            else []
        )
        column_by_header: dict[str, int] = {}
        row_number = 0
        for row in _iter_elements(archive, sheet_part, "row"):
            row_number = int(row.get("r", row_number + 1))
            cell_values, cell_types = _parse_cells(row, shared)
            if row_number == 1:
                for column, header in sorted(cell_values.items()):
                    if header is not None:
                        column_by_header.setdefault(header, column)
            elif cell_values:
                yield row_number, column_by_header, cell_values, cell_types


def _parse_workbook_xml(content: bytes) -> Element:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        return ElementTree.fromstring(archive.read(_find_workbook_part(archive)))


def _find_workbook_part(archive: zipfile.ZipFile) -> str:
    return (
        _read_relationships(archive, "")["officeDocument"]
        if "_rels/.rels" in archive.namelist()
        else "xl/workbook.xml"
    )


def _locate_parts(archive: zipfile.ZipFile) -> tuple[str, str | None]:
    """Return the archive paths of the first sheet (not necessarily `sheet1.xml`) and the shared strings table.

    Some exporters omit the relationships for parts that use their default names.
    """
    workbook_part = _find_workbook_part(archive)
    default_strings_part = (
        "xl/sharedStrings.xml" if "xl/sharedStrings.xml" in archive.namelist() else None
    )
    parts = _read_relationships(archive, workbook_part)
    first_sheet = ElementTree.fromstring(archive.read(workbook_part)).findall(
        "{*}sheets/{*}sheet"
    )[0]
    attributes = {name.rpartition("}")[2]: value for name, value in first_sheet.items()}
    return parts[attributes["id"]], parts.get("sharedStrings", default_strings_part)


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the archive paths that `part` references, keyed by both relationship ID and relationship type."""
    folder, name = posixpath.split(part)
    targets = {}
    for relationship in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, relationship.attrib["Target"])
        ).lstrip("/")
        targets[relationship.attrib["Id"]] = targets[
            posixpath.basename(relationship.get("Type", ""))
        ] = target
    return targets


def _iter_elements(archive: zipfile.ZipFile, part: str, tag: str) -> Iterator[Element]:
    suffix = "}" + tag
    with archive.open(part) as xml:
        for _, element in ElementTree.iterparse(xml):
            if element.tag.endswith(suffix) or element.tag == tag:
                yield element
                element.clear()


def _parse_cells(
    row: Element, shared: list[str]
) -> tuple[dict[int, str | None], dict[int, str]]:
    """Return the text values and types of a row's non-empty cells, keyed by column number."""
    namespace = row.tag.removesuffix("row")
    cell_values, cell_types = {}, {}
    column = 0
    for cell in row:
        cell_ref = cell.get("r")
        cell_type = cell.get("t", _NUMBER)
        column = _column_number(cell_ref) if cell_ref else column + 1
        value = cell.findtext(namespace + "v")
        if (
            cell_type == "inlineStr"
            and (inline_string := cell.find(namespace + "is")) is not None
        ):
            cell_values[column] = _parse_rich_text(inline_string)
        elif cell_type == "s" and value:
            cell_values[column] = shared[int(value)]
        elif value or (cell_type == "str" and value is not None):
            cell_values[column] = None if cell_type == _ERROR else value
        else:
            continue
        cell_types[column] = cell_type
    return cell_values, cell_types


def _parse_rich_text(element: Element) -> str:
    """Return the plain text or concatenated rich text runs, excluding phonetic hints."""
    if len(element) == 1 and element[0].tag.endswith("}t"):
        return element[0].text or ""
    return "".join(
        node.text or ""
        for node in element.findall("{*}t") + element.findall("{*}r/{*}t")
    )


def _column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _format_date_serial(serial: str) -> str:
    """Format a date serial to the nearest millisecond. Invalid or out-of-range values are returned unchanged."""
    try:
        timestamp = _DAY_ZERO + timedelta(
            milliseconds=math.floor(float(serial) * 86_400_000 + 0.5)
        )
    except (OverflowError, ValueError):
        return serial
    return timestamp.isoformat(" ", "milliseconds")
