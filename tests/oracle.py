"""Compare a query with its DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb

TABLES = [
    "landed_pages", "oid_walk", "metric_samples", "scan_assets", "scan_findings", "directory_entries",
    "inv_devices", "inv_interfaces", "inv_addresses", "inv_vlans", "inv_vdisks", "job_runs",
]

SQL_DIR = Path(__file__).resolve().parents[1] / "invsync" / "plans"


def duckdb_rows(folder: str, name: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = Path(folder) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute((SQL_DIR / f"{name}.sql").read_text()).fetchall()


def normalise(rows) -> list[tuple]:
    def cell(v):
        if isinstance(v, float):
            return "nan" if math.isnan(v) else round(v, 9)
        if isinstance(v, (list, tuple)):
            return tuple(cell(x) for x in v)
        return v

    out = [tuple(cell(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))
