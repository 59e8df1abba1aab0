"""Helpers shared by the tests: dataset folders, DuckDB views over a dataset
folder, and a row comparison that tolerates floating-point rounding."""

from __future__ import annotations

import datetime as dt
import math
import os
import time

TABLES = (
    "areas", "consumer_docs", "contract_docs", "reading_docs", "device_messages",
    "consumer_rows", "contract_rows", "consumption_rows",
)


def data_dir(scale: str = "sf0.001") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_session():
    # Python turns Spark timestamps into local datetimes; pin the local zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    from meterflow.session import build_session

    session = build_session(
        "meterflow-tests",
        master="local[4]",
        extra={
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def duck(root: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tolist"):
        return _norm(value.tolist())
    return value


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 6)))
        else:
            out.append((1, str(v)))
    return out


def rows_equal(actual, expected, rel=1e-9, abs_tol=1e-9) -> str | None:
    """None when the two row lists hold the same rows in any order, else a message."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    if len(a) != len(e):
        return f"row counts differ: {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        if len(ra) != len(re_):
            return f"widths differ: {ra} vs {re_}"
        for va, ve in zip(ra, re_):
            if isinstance(va, float) or isinstance(ve, float):
                if va is None or ve is None:
                    if va is not ve:
                        return f"{ra} != {re_}"
                elif math.isnan(va) and math.isnan(ve):
                    continue
                elif not math.isclose(va, ve, rel_tol=rel, abs_tol=abs_tol):
                    return f"{ra} != {re_}"
            elif va != ve:
                return f"{ra} != {re_}"
    return None


def assert_matches_sql(df, sql: str, root: str):
    actual = [tuple(r) for r in df.collect()]
    expected = duck(root).execute(sql).fetchall()
    problem = rows_equal(actual, expected)
    assert problem is None, problem
