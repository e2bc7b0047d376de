"""A slow, independent filing-page ingest in plain Python, to check the Spark jobs against.

It parses HTML with the standard library's ``html.parser`` (the library uses
its own tag scanner) and applies the ingest rules row by row.
"""

from __future__ import annotations

import re
from decimal import Decimal
from html.parser import HTMLParser

KEY, REVENUE = "公司代號", "當月營收"


class Tables(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack, self.done, self.n = [], {}, 0

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.stack.append((self.n, {"rows": [], "row": None, "cell": None, "head": False}))
            self.n += 1
            return
        if not self.stack:
            return
        t = self.stack[-1][1]
        if tag == "thead":
            t["head"] = True
        elif tag in ("tbody", "tfoot"):
            t["head"] = False
        elif tag == "tr":
            self._row(t)
            t["row"] = []
        elif tag in ("td", "th"):
            self._cell(t)
            if t["row"] is None:
                t["row"] = []
            a = dict(attrs)

            def span(k):
                try:
                    return max(int(str(a.get(k)).strip()), 1)
                except ValueError:
                    return 1
            t["cell"] = [[], tag == "th", span("rowspan"), span("colspan")]
        elif tag == "br" and t["cell"] is not None:
            t["cell"][0].append("\n")

    def handle_endtag(self, tag):
        if not self.stack:
            return
        t = self.stack[-1][1]
        if tag == "table":
            self._row(t)
            i, t = self.stack.pop()
            self.done[i] = t
        elif tag in ("td", "th"):
            self._cell(t)
        elif tag == "tr":
            self._row(t)
        elif tag == "thead":
            t["head"] = False

    def handle_data(self, data):
        if self.stack and self.stack[-1][1]["cell"] is not None:
            self.stack[-1][1]["cell"][0].append(data)

    def close(self):
        # Tables left open (say, by an end tag mangled by undecodable bytes) end with the document.
        super().close()
        while self.stack:
            t = self.stack[-1][1]
            self._row(t)
            i, t = self.stack.pop()
            self.done[i] = t

    def _cell(self, t):
        if t["cell"] is not None and t["row"] is not None:
            text, th, rs, cs = t["cell"]
            t["row"].append(("".join(text), th, rs, cs))
        t["cell"] = None

    def _row(self, t):
        self._cell(t)
        if t["row"] is not None:
            t["rows"].append((t["row"], t["head"]))
        t["row"] = None


def grid(rows):
    out, taken = [], {}
    for r, (cells, head) in enumerate(rows):
        line, c = {}, 0
        for text, _, rs, cs in cells:
            while (r, c) in taken or c in line:
                if (r, c) in taken:
                    line[c] = taken.pop((r, c))
                c += 1
            for dc in range(cs):
                line[c + dc] = text
                for dr in range(1, rs):
                    taken[(r + dr, c + dc)] = text
            c += cs
        for k in [k for k in taken if k[0] == r]:
            line[k[1]] = taken.pop(k)
        width = max(line) + 1 if line else 0
        out.append(([line.get(i) for i in range(width)], bool(cells) and (head or all(th for _, th, _, _ in cells))))
    return out


def text_of(content: bytes) -> str:
    for enc in ("big5", "utf-8"):
        text = content.decode(enc, errors="replace")
        if KEY in text:
            return text
    return text


PLAIN = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)", re.ASCII)


def amount(cell):
    if cell is None:
        return None
    t = cell.strip().replace(",", "")
    return Decimal(t).quantize(Decimal("0.001")) if PLAIN.fullmatch(t) else None


def page_tables(content: bytes):
    """(has_table, body rows) of a page; body rows are (table_idx, row_idx, code_text, revenue_text, name)."""
    p = Tables()
    p.feed(text_of(content))
    p.close()
    has_table, body = False, []
    for ti in sorted(p.done):
        rows = grid(p.done[ti]["rows"])
        lead = 0
        while lead < len(rows) and rows[lead][1]:
            lead += 1
        labels = [(c or "").strip() for c in rows[lead - 1][0]] if lead else []
        start = lead
        if KEY not in labels:
            hits = [i for i in range(lead, len(rows)) if rows[i][0] and (rows[i][0][0] or "").strip() == KEY]
            if not hits:
                continue
            labels = [(c or "").strip() for c in rows[hits[0]][0]]
            start = hits[0] + 1
        if KEY not in labels or REVENUE not in labels:
            continue
        has_table = True
        ci, ri = labels.index(KEY), labels.index(REVENUE)
        ni = labels.index("公司名稱") if "公司名稱" in labels else None
        for r in range(start, len(rows)):
            cells = rows[r][0]

            def get(i):
                return cells[i] if i is not None and i < len(cells) else None
            code = get(ci)
            body.append((ti, r, None if code is None else code.strip(), get(ri), get(ni)))
    return has_table, body


def valid(code, revenue_text):
    return code is not None and re.fullmatch(r"[0-9]{4,6}", code) is not None and amount(revenue_text) is not None


def page_rows(content: bytes):
    """(table_idx, row_idx, code, name, revenue) of the valid body rows of a page."""
    for ti, r, code, rev, name in page_tables(content)[1]:
        if valid(code, rev):
            yield ti, r, code, None if name is None else name.strip(), amount(rev)


def _chosen(pages):
    usable = [p for p in pages if p["status"] == 200 and len(p["content"]) >= 500]
    parsed = {p["path"]: page_tables(p["content"]) for p in usable}
    best = {}
    for p in usable:
        if any(valid(c, rv) for _, _, c, rv, _ in parsed[p["path"]][1]):
            key = (p["period"], p["market"], p["suffix"])
            if key not in best or p["host_rank"] < best[key]["host_rank"]:
                best[key] = p
    return parsed, best


def rejections(pages):
    """(path, reason) of every page that contributes no rows."""
    parsed, best = _chosen(pages)
    out = []
    for p in pages:
        if p["status"] != 200:
            reason = "status"
        elif len(p["content"]) < 500:
            reason = "short"
        elif not parsed[p["path"]][0]:
            reason = "no_table"
        elif not any(valid(c, rv) for _, _, c, rv, _ in parsed[p["path"]][1]):
            reason = "no_rows"
        elif best[(p["period"], p["market"], p["suffix"])]["host_rank"] < p["host_rank"]:
            reason = "superseded"
        else:
            continue
        out.append((p["path"], reason))
    return sorted(out)


def quarantine(pages):
    """(path, code_text, revenue_text, reason) of the dropped body rows of chosen pages."""
    parsed, best = _chosen(pages)
    winners = {}
    for p in best.values():
        for ti, r, code, rev, _ in parsed[p["path"]][1]:
            if valid(code, rev):
                k = (p["period"], p["market"], code)
                order = (p["suffix"], ti, r)
                if k not in winners or order < winners[k][0]:
                    winners[k] = (order, (p["path"], ti, r))
    out = []
    for p in best.values():
        for ti, r, code, rev, _ in parsed[p["path"]][1]:
            if code is None or re.fullmatch(r"[0-9]{4,6}", code) is None:
                reason = "bad_code"
            elif amount(rev) is None:
                reason = "bad_revenue"
            elif winners[(p["period"], p["market"], code)][1] != (p["path"], ti, r):
                reason = "duplicate"
            else:
                continue
            out.append((p["path"], code, rev, reason))
    return sorted(out, key=repr)


def ingest(pages):
    """``pages``: dicts with path, host_rank, market, period, suffix, status, content."""
    found = {}
    for p in pages:
        if p["status"] != 200 or len(p["content"]) < 500:
            continue
        rows = list(page_rows(p["content"]))
        if rows:
            found[p["path"]] = (p, rows)
    chosen = {}
    for p, rows in found.values():
        key = (p["period"], p["market"], p["suffix"])
        if key not in chosen or p["host_rank"] < chosen[key][0]["host_rank"]:
            chosen[key] = (p, rows)
    best = {}
    for p, rows in chosen.values():
        for ti, ri, code, name, rev in rows:
            k = (p["period"], p["market"], code)
            order = (p["suffix"], ti, ri)
            if k not in best or order < best[k][0]:
                best[k] = (order, (p["period"], p["market"], code, name, rev, p["suffix"], p["host_rank"]))
    return sorted(v for _, v in best.values())
