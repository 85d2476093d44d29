"""Approximate history thresholds over whole tables, checked for rank accuracy against the exact history."""

import math
import os

import duckdb
import pytest

from riverwatch import jobs
from tests.conftest import data_dir

HISTORY = """
SELECT o.series_id, CAST(v.valor AS DOUBLE) AS valor
FROM (SELECT DISTINCT id, series_id, timestart FROM read_parquet('{d}/observaciones.parquet')
      WHERE timestart < TIMESTAMPTZ '2026-11-24 00:00:00+00') o
JOIN read_parquet('{d}/valores_num.parquet') v ON v.obs_id = o.id
JOIN read_parquet('{d}/series.parquet') s ON s.id = o.series_id
WHERE v.valor IS NOT NULL AND NOT isnan(v.valor) AND NOT isinf(v.valor) AND v.valor <> -9999
  AND ((s.var_id = 2 AND s.proc_id = 1 AND s.unit_id = 11) OR (s.var_id = 4 AND s.proc_id IN (1, 2) AND s.unit_id = 10))
"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximate_thresholds_within_one_percent_of_rank(spark, scale):
    d = data_dir(scale)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    history = {}
    for sid, v in con.execute(HISTORY.format(d=os.path.abspath(d))).fetchall():
        history.setdefault(sid, []).append(v)
    got = {}
    for r in jobs.percentile_thresholds_approx(spark, d).collect():
        got.setdefault(r["series_id"], {})[r["percentil"]] = r
    assert set(got) == set(history)
    for sid, vals in history.items():
        n = len(vals)
        prev = math.inf
        for p in (5, 25, 50, 75, 95):
            r = got[sid][p]
            assert r["n"] == n and r["valor"] in vals
            lo = 1 + sum(1 for v in vals if v > r["valor"])
            hi = sum(1 for v in vals if v >= r["valor"])
            exact = max(1, math.ceil(p * n / 100))
            assert lo - 0.01 * n <= exact <= hi + 0.01 * n
            assert r["valor"] <= prev
            prev = r["valor"]
