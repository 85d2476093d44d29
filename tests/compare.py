"""Row-multiset comparison of a Spark result with a DuckDB result, tolerant to float rounding."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLE_NAMES = ["redes", "var_nombres", "areas_pluvio", "estaciones", "series", "observaciones", "valores_num", "recepciones",
               "series_percentiles_ref", "alturas_alerta", "tramos", "tramos_import", "mapa_features"]


def duckdb_rows(sql: str, tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return ("map", tuple(sorted((norm(k), norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(round(x, 4)) if isinstance(x, float) and math.isfinite(x)
                                            else repr(x)) for x in row)


def close(a, b, rel=1e-6, abs_tol=1e-6):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return a == b or math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, float) and isinstance(b, int) or isinstance(a, int) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def compare(spark_df, sql: str, tables_dir: str, rel=1e-6):
    """Return a list of differences (empty when the multisets of rows agree)."""
    cols, drows = duckdb_rows(sql, tables_dir)
    srows = [tuple(norm(x) for x in tuple(r)) for r in spark_df.collect()]
    drows = [tuple(norm(x) for x in r) for r in drows]
    problems = []
    if list(spark_df.columns) != cols:
        problems.append(f"columns differ: spark {spark_df.columns} vs sql {cols}")
    srows.sort(key=_key)
    drows.sort(key=_key)
    if len(srows) != len(drows):
        problems.append(f"row counts differ: spark {len(srows)} vs sql {len(drows)}")
    remaining = list(drows)
    unmatched = []
    for r in srows:
        for i, d in enumerate(remaining):
            if close(r, d, rel):
                del remaining[i]
                break
        else:
            unmatched.append(r)
    if unmatched:
        problems.append(f"{len(unmatched)} spark rows without a match, e.g. {unmatched[:3]}")
    if remaining:
        problems.append(f"{len(remaining)} sql rows without a match, e.g. {remaining[:3]}")
    return problems
