"""Writing small tables for tests (every row is made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

UTC = dt.timezone.utc


def write(folder: str, name: str, schema: pa.Schema, rows: list[tuple]) -> None:
    os.makedirs(folder, exist_ok=True)
    cols = list(zip(*rows)) if rows else [[] for _ in schema]
    table = pa.table({f.name: pa.array(list(c), type=f.type) for f, c in zip(schema, cols)}, schema=schema)
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


WATCHLIST = pa.schema([("entry_no", pa.int64()), ("code", pa.string()), ("market", pa.string()),
                       ("name_zh", pa.string()), ("name_ko", pa.string()), ("sector", pa.string())])
STORE = pa.schema([("date", pa.string()), ("code", pa.string()), ("name_zh", pa.string()), ("market", pa.string()),
                   ("revenue", pa.decimal128(20, 3)), ("name_ko", pa.string()), ("sector", pa.string())])
API = pa.schema([("request_id", pa.int64()), ("data_id", pa.string()), ("start_date", pa.string()),
                 ("fetched_at", pa.timestamp("us", tz="UTC")), ("http_status", pa.int32()), ("body", pa.string())])


def store_row(date, code, revenue, market="sii", name_zh="名", name_ko="N", sector="S"):
    return (date, code, name_zh, market, Decimal(str(revenue)), name_ko, sector)


def api_body(records: list[tuple[str, int, int, int]], status: int = 200) -> str:
    """A well-formed response body; records are ``(stock_id, year, month, revenue)``."""
    data = [{"date": f"{y}-{m:02d}-01", "stock_id": c, "country": "Taiwan", "revenue": r,
             "revenue_month": m, "revenue_year": y} for c, y, m, r in records]
    return json.dumps({"msg": "success", "status": status, "data": data})


def api_row(request_id, code, body, hours=0, http_status=200):
    return (request_id, code, "2024-01-01", dt.datetime(2024, 7, 1, tzinfo=UTC) + dt.timedelta(hours=hours),
            http_status, body)
