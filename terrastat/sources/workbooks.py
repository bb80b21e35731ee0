"""Sheets of landed spreadsheet workbooks (Office Open XML, ``.xlsx``).

A workbook is a ZIP of XML parts.  Each task unpacks one workbook with the
standard library, maps sheet names to their parts through the workbook's
relationships, resolves shared and inline strings, and emits the chosen
columns of the chosen sheets below the banner rows.  Sheets are parsed as
streams and handed on in batches of rows; what stays in memory is the packed
workbook and its shared strings.  Cells are returned as text; cast them by
column afterwards.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator, Sequence
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

# Rows parsed at a time.
BATCH_ROWS = 10_000

# Pass as ``sheets`` to read every sheet of every workbook.
ALL_SHEETS = ("*",)


def workbook_reader(names: Sequence[str], sheets: Sequence[str] | None, skip_rows: int):
    """A function ``(path, bytes) -> iterator of pandas frames`` reading one
    workbook.  Everything it needs is defined inside it, so Python workers
    run it without importing this package."""
    main = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
    doc_rel = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
    pkg_rel = "{http://schemas.openxmlformats.org/package/2006/relationships}"
    cell_ref = re.compile(r"^([A-Z]+)([0-9]+)$")
    out_cols = ["workbook", "sheet", "row_no"] + list(names)
    batch_rows = BATCH_ROWS

    def column_index(letters: str) -> int:
        n = 0
        for ch in letters:
            n = n * 26 + (ord(ch) - 64)
        return n - 1

    def text_of(node) -> str:
        return "".join(t.text or "" for t in node.iter(f"{main}t"))

    def elements(part, tag: str):
        """Elements ``tag`` of an XML stream, each dropped from memory after its use."""
        parents = []
        for event, node in ET.iterparse(part, events=("start", "end")):
            if event == "start":
                parents.append(node)
                continue
            parents.pop()
            if node.tag == main + tag:
                yield node
                parents[-1].clear()

    def shared_strings(zf: zipfile.ZipFile) -> list[str]:
        if "xl/sharedStrings.xml" not in zf.namelist():
            return []
        with zf.open("xl/sharedStrings.xml") as part:
            return [text_of(si) for si in elements(part, "si")]

    def sheet_parts(zf: zipfile.ZipFile) -> dict[str, str]:
        book = ET.fromstring(zf.read("xl/workbook.xml"))
        rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        target = {r.get("Id"): r.get("Target") for r in rels.iter(f"{pkg_rel}Relationship")}
        parts = {}
        for sheet in book.iter(f"{main}sheet"):
            t = target.get(sheet.get(f"{doc_rel}id"))
            if t is not None:
                parts[sheet.get("name")] = t.lstrip("/") if t.startswith("/") else posixpath.normpath(posixpath.join("xl", t))
        return parts

    def sheet_rows(part, shared: list[str]):
        next_row = 1
        for row in elements(part, "row"):
            r = int(row.get("r") or next_row)
            next_row = r + 1
            cells: dict[int, str] = {}
            col = 0
            for c in row.iter(f"{main}c"):
                m = cell_ref.match(c.get("r") or "")
                if m:
                    col = column_index(m.group(1))
                kind = c.get("t")
                v = c.find(f"{main}v")
                if kind == "s" and v is not None:
                    val = shared[int(v.text)]
                elif kind == "inlineStr":
                    node = c.find(f"{main}is")
                    val = text_of(node) if node is not None else None
                else:
                    val = v.text if v is not None else None
                if val is not None:
                    cells[col] = val
                col += 1
            yield r, cells

    def read_book(book: str, content: bytes):
        with zipfile.ZipFile(io.BytesIO(content)) as zf:
            shared = shared_strings(zf)
            parts = sheet_parts(zf)
            if sheets is None:
                chosen = list(parts)[:1]
            elif tuple(sheets) == ("*",):
                chosen = list(parts)
            else:
                chosen = [s for s in sheets if s in parts]
            for sheet in chosen:
                with zf.open(parts[sheet]) as part:
                    body = ((r, cells) for r, cells in sheet_rows(part, shared) if r > skip_rows)
                    header = {v.strip(): k for k, v in next((cells for _, cells in body if cells), {}).items()}
                    idx = [header.get(c) for c in names]
                    while rows := list(islice(body, batch_rows)):
                        out = [[book, sheet, r] + [cells.get(i) if i is not None else None for i in idx] for r, cells in rows]
                        yield pd.DataFrame(out, columns=out_cols)

    return read_book


def read_workbook_sheets(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    sheets: Sequence[str] | None = None,
    skip_rows: int = 0,
    glob: str = "*.xlsx",
) -> DataFrame:
    """Rows of the chosen sheets of every workbook under ``path``.

    The first ``skip_rows`` rows of a sheet are banner lines, blank ones included; the next
    row with cells is the header, matched to ``columns`` by name (trimmed).  Returns
    ``workbook, sheet, row_no`` (the sheet's own row number) and the columns
    as text.  ``sheets`` defaults to the first sheet of each workbook
    (:data:`ALL_SHEETS` reads all); a requested sheet that a workbook lacks
    gives no rows.
    """
    names = list(columns)
    schema = "workbook string, sheet string, row_no int" + "".join(
        ", `" + c.replace("`", "``") + "` string" for c in names
    )
    read_book = workbook_reader(names, sheets, skip_rows)

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for book, content in zip(pdf["path"], pdf["content"]):
                yield from read_book(book, bytes(content))

    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", True).load(path)
    return files.select("path", "content").mapInPandas(unpack, schema)
