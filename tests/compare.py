"""Order-insensitive comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = (
    "jurisdictions",
    "market_docs",
    "odds_boards",
    "polls",
    "poll_averages",
    "forecast_toplines",
    "forecast_archives",
    "results",
)


def model_b_lines(folder: str, member: str) -> pd.DataFrame:
    """Every data line of every readable archive member, unpacked with plain Python."""
    import csv
    import io
    import zipfile

    import pyarrow.parquet as pq

    cols = ["state", "date", "projected_win_prob", "dem_average_low", "dem_average_mean", "dem_average_high",
            "projected_vote_low", "projected_vote_mean", "projected_vote_high"]
    out = []
    for rec in pq.read_table(os.path.join(folder, "forecast_archives.parquet")).to_pylist():
        try:
            z = zipfile.ZipFile(io.BytesIO(rec["content"]))
            if member not in z.namelist():
                continue
            text = z.read(member).decode("utf-8-sig")
        except Exception:
            continue
        for i, row in enumerate(csv.DictReader(io.StringIO(text))):
            out.append({"archive_id": rec["archive_id"], "published_at": rec["published_at"], "path": rec["path"], "line_no": i,
                        **{c: row.get(c) for c in cols}})
    return pd.DataFrame(out, columns=["archive_id", "published_at", "path", "line_no", *cols])


def duckdb_rows(folder: str, sql: str, extra: dict | None = None) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name, frame in (extra or {}).items():
        con.register(name, frame)
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return pd.DataFrame(cur.fetchall(), columns=cols)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9) + 0.0
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo is not None else v
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, dt.date):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(df: pd.DataFrame, cols) -> list[tuple]:
    out = []
    for rec in df[list(cols)].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns)


def assert_same(spark_df, folder: str, sql: str, tol: float = 1e-9, extra: dict | None = None, ordered: bool = False) -> None:
    expected = duckdb_rows(folder, sql, extra)
    got = spark_rows(spark_df)
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), f"rows: spark {len(got)} vs duckdb {len(expected)}"
    if ordered:
        g = [tuple(_norm(x) for x in r) for r in got.itertuples(index=False, name=None)]
        e = [tuple(_norm(x) for x in r) for r in expected[list(got.columns)].itertuples(index=False, name=None)]
    else:
        g, e = _rows(got, got.columns), _rows(expected, got.columns)
    for i, (a, b) in enumerate(zip(g, e)):
        for x, y, name in zip(a, b, got.columns):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= tol * max(1.0, abs(y)), f"row {i} col {name}: {a} vs {b}"
            else:
                assert x == y, f"row {i} col {name}: {a} vs {b}"
