"""Row-set comparison between Spark results and DuckDB reference SQL."""

import datetime
import decimal
import math
import os

import duckdb

TABLES = ("web_sessions", "shop_orders", "order_lines", "products", "campaigns",
          "ad_spend_daily", "shop_users", "budget_plan")


def duck(base: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((2, str(v)))
    return out


def same(a, b, rel=1e-7, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_rows_equal(spark_rows, duck_rows, context=""):
    s = sorted([tuple(_norm(v) for v in r) for r in spark_rows], key=_key)
    d = sorted([tuple(_norm(v) for v in r) for r in duck_rows], key=_key)
    assert len(s) == len(d), f"{context}: {len(s)} Spark rows vs {len(d)} reference rows"
    for i, (x, y) in enumerate(zip(s, d)):
        assert len(x) == len(y), f"{context}: column count {len(x)} vs {len(y)}"
        for j, (u, v) in enumerate(zip(x, y)):
            assert same(u, v), f"{context}: row {i} col {j}: {u!r} != {v!r}\n{x}\n{y}"
