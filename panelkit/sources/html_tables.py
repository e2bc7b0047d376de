"""Expanding the HTML tables of landed filing pages into rows of text cells.

This is the one place where Python runs per page: HTML is not something
Spark's built-in functions can parse.  The helper is deliberately small:
it decodes the bytes, scans the table tags with one compiled regular
expression (entities are decoded with ``html.unescape``), fills every grid
position a ``rowspan``/``colspan`` cell covers, and reports for each row
whether all of its own cells are ``th`` (or it sits in ``<thead>``).  Header resolution, label mapping and cleaning
happen afterwards in Spark.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa

# The label of the company-code column; its presence picks the page encoding.
KEY_LABEL = "公司代號"

# Encodings tried in order; the first whose text contains the key label wins,
# otherwise the last one is used.  Undecodable bytes are replaced.
ENCODINGS = ("big5", "utf-8")


def decode_page(content: bytes) -> str:
    text = ""
    for enc in ENCODINGS:
        text = content.decode(enc, errors="replace")
        if KEY_LABEL in text:
            break
    return text


def _span(value: str | None) -> int:
    try:
        n = int(str(value).strip())
    except (TypeError, ValueError):
        return 1
    return max(n, 1)


# Comments, scripts and styles carry no table text.
_SKIP = re.compile(r"<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>", re.S | re.I)
# The tags that shape a table; other tags are dropped and their text kept.  A "<"
# that no letter, "/" or "!" follows is text.
_TAG = re.compile(r"<(/?)(table|thead|tbody|tfoot|tr|td|th|br)\b([^>]*)>|</?[a-z!][^>]*>", re.I)
_ATTR = {k: re.compile(k + r"\s*=\s*[\"']?\s*([^\"'\s>]*)", re.I) for k in ("rowspan", "colspan")}


class _Table:
    __slots__ = ("rows", "row", "cell", "in_head")

    def __init__(self) -> None:
        self.rows: list[tuple[list[tuple[str, bool, int, int]], bool]] = []
        self.row: list[tuple[str, bool, int, int]] | None = None
        self.cell: list | None = None
        self.in_head = False

    def close_cell(self) -> None:
        if self.cell is not None and self.row is not None:
            text, is_th, rs, cs = self.cell
            self.row.append((html.unescape("".join(text)), is_th, rs, cs))
        self.cell = None

    def close_row(self) -> None:
        self.close_cell()
        if self.row is not None:
            self.rows.append((self.row, self.in_head))
        self.row = None


def _tables(text: str) -> list[_Table]:
    """Every ``<table>`` of a document (nested ones too), in order of their start tags."""
    text = _SKIP.sub("", text)
    stack: list[tuple[int, _Table]] = []
    done: dict[int, _Table] = {}
    count = 0
    pos = 0
    for m in _TAG.finditer(text):
        if stack and stack[-1][1].cell is not None and m.start() > pos:
            stack[-1][1].cell[0].append(text[pos:m.start()])
        pos = m.end()
        tag = m.group(2)
        if tag is None:
            continue
        tag, closing = tag.lower(), m.group(1) == "/"
        if tag == "table":
            if not closing:
                stack.append((count, _Table()))
                count += 1
            elif stack:
                idx, t = stack.pop()
                t.close_row()
                done[idx] = t
            continue
        if not stack:
            continue
        t = stack[-1][1]
        if tag == "thead":
            t.in_head = not closing
        elif tag in ("tbody", "tfoot"):
            t.in_head = False
        elif tag == "tr":
            t.close_row()
            if not closing:
                t.row = []
        elif tag in ("td", "th"):
            t.close_cell()
            if not closing:
                if t.row is None:
                    t.row = []
                attrs = m.group(3)
                spans = [_span(a.group(1)) if (a := _ATTR[k].search(attrs)) else 1 for k in ("rowspan", "colspan")]
                t.cell = [[], tag == "th", spans[0], spans[1]]
        elif tag == "br" and t.cell is not None:
            t.cell[0].append("\n")
    while stack:
        idx, t = stack.pop()
        t.close_row()
        done[idx] = t
    return [done[i] for i in sorted(done)]


def _grid(table: _Table) -> list[tuple[list[str | None], bool]]:
    """Rows with spanning cells copied into every position they cover."""
    out: list[tuple[list[str | None], bool]] = []
    pending: dict[tuple[int, int], str] = {}
    for r, (cells, in_head) in enumerate(table.rows):
        row: dict[int, str] = {}
        col = 0
        for text, _, rs, cs in cells:
            while (r, col) in pending or col in row:
                if (r, col) in pending:
                    row[col] = pending.pop((r, col))
                col += 1
            for dc in range(cs):
                row[col + dc] = text
                for dr in range(1, rs):
                    pending[(r + dr, col + dc)] = text
            col += cs
        for (pr, pc) in [k for k in pending if k[0] == r]:
            row[pc] = pending.pop((pr, pc))
        width = max(row) + 1 if row else 0
        all_th = bool(cells) and (in_head or all(is_th for _, is_th, _, _ in cells))
        out.append(([row.get(c) for c in range(width)], all_th))
    return out


def page_tables(content: bytes) -> list[tuple[int, list[tuple[bool, list[str | None]]]]]:
    """``(header_rows, rows)`` of every table of a page; a row is ``(all_th, cells)``.

    ``header_rows`` is the number of leading rows of the table that consist
    only of ``th`` cells (or sit in ``<thead>``).
    """
    out = []
    for table in _tables(decode_page(content)):
        rows = [(all_th, cells) for cells, all_th in _grid(table)]
        lead = next((i for i, (all_th, _) in enumerate(rows) if not all_th), len(rows))
        out.append((lead, rows))
    return out


# Table rows held before they are handed back: a batch of many large pages
# comes back in pieces, so a task's Python memory stays bounded.
ROWS_PER_BATCH = 50_000

TABLES = pa.list_(pa.struct([
    ("header_rows", pa.int32()),
    ("rows", pa.list_(pa.struct([("all_th", pa.bool_()), ("cells", pa.list_(pa.string()))]))),
]))


def expand_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``mapInArrow`` body: pages in, the same pages with their ``tables`` in place of ``content``."""
    for pages in batches:
        tables, rows, first = [], 0, 0
        for last, content in enumerate(pages["content"], 1):
            tables.append(page_tables(content.as_py()))
            rows += sum(len(t[1]) for t in tables[-1])
            if rows >= ROWS_PER_BATCH or last == len(pages):
                part = pages.slice(first, last - first).drop_columns(["content"])
                yield part.append_column("tables", pa.array(tables, TABLES))
                tables, rows, first = [], 0, last
