"""Building small filing-page tables for tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

LABELS = ["公司代號", "公司名稱", "當月營收", "上月營收", "去年當月營收", "上月比較增減(%)", "去年同月增減(%)",
          "當月累計營收", "去年累計營收", "前期比較增減(%)", "備註"]

HOSTS = {1: "https://filings.example", 2: "https://filings-mirror.example"}


def one_row_header() -> str:
    return "<tr>" + "".join(f"<th>{label}</th>" for label in LABELS) + "</tr>"


def two_row_header() -> str:
    first = ("<tr><th rowspan=2>公司代號</th><th rowspan=2>公司名稱</th><th colspan=5>營業收入</th>"
             "<th colspan=3>累計營業收入</th><th rowspan=2>備註</th></tr>")
    second = "<tr>" + "".join(f"<th>{label}</th>" for label in LABELS[2:10]) + "</tr>"
    return first + second


def title_row_header() -> str:
    return ("<tr><th>營業收入統計表</th><th colspan=10>單位：仟元</th></tr>"
            "<tr>" + "".join(f"<td> {label} </td>" for label in LABELS) + "</tr>")


def body(rows: list[list[str]]) -> str:
    out = []
    for r in rows:
        cells = list(r) + ["-"] * (len(LABELS) - len(r))
        out.append("<tr>" + "".join(f"<td>{c}</td>" for c in cells) + "</tr>")
    return "".join(out)


def page(tables: list[str], encoding: str = "utf-8", pad: bool = True) -> bytes:
    meta = f'<meta charset="{encoding}">'
    html = f"<html><head>{meta}<title>營業收入</title></head><body>" + "".join(tables) + "</body></html>"
    if pad:
        html += "<!--" + " " * 500 + "-->"
    return html.encode(encoding)


def table(header: str, rows: list[list[str]], attrs: str = "") -> str:
    return f"<table {attrs}>{header}{body(rows)}</table>"


def path_of(host_rank: int, market: str, period: dt.date, suffix: int) -> str:
    return f"{HOSTS[host_rank]}/filings/monthly/{market}/rev_{period.year - 1911}_{period.month}_{suffix}.html"


def write_pages(folder: str, pages: list[dict]) -> None:
    """Write a ``filing_pages`` table; each dict has host_rank, market, period, suffix, status, content."""
    os.makedirs(folder, exist_ok=True)
    cols = {k: [] for k in ["path", "host_rank", "market", "period", "suffix", "status", "content", "fetched_at"]}
    for i, p in enumerate(pages):
        cols["path"].append(path_of(p["host_rank"], p["market"], p["period"], p["suffix"]))
        for k in ["host_rank", "market", "period", "suffix", "status", "content"]:
            cols[k].append(p[k])
        cols["fetched_at"].append(dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=i))
    schema = pa.schema([
        ("path", pa.string()), ("host_rank", pa.int32()), ("market", pa.string()), ("period", pa.date32()),
        ("suffix", pa.int32()), ("status", pa.int32()), ("content", pa.binary()),
        ("fetched_at", pa.timestamp("us", tz="UTC")),
    ])
    pq.write_table(pa.table(cols, schema=schema), os.path.join(folder, "filing_pages.parquet"))
