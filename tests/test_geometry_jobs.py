"""Geodesic jobs over whole tables, checked against a plain-Python computation of the same rows.

The brute force reads the Parquet tables with pyarrow and measures lines with
an independent scalar implementation of Vincenty's inverse formula on WGS84.
"""

import math
import os

import pyarrow.parquet as pq
import pytest

from riverwatch import jobs
from tests.conftest import data_dir

A = 6378137.0
F_ = 1 / 298.257223563
B = A * (1 - F_)


def vincenty(lon1, lat1, lon2, lat2):
    if lon1 == lon2 and lat1 == lat2:
        return 0.0
    u1 = math.atan((1 - F_) * math.tan(math.radians(lat1)))
    u2 = math.atan((1 - F_) * math.tan(math.radians(lat2)))
    big_l = math.radians(lon2 - lon1)
    lam = big_l
    su1, cu1, su2, cu2 = math.sin(u1), math.cos(u1), math.sin(u2), math.cos(u2)
    for _ in range(200):
        sl, cl = math.sin(lam), math.cos(lam)
        ss = math.hypot(cu2 * sl, cu1 * su2 - su1 * cu2 * cl)
        if ss == 0:
            return 0.0
        cs = su1 * su2 + cu1 * cu2 * cl
        sigma = math.atan2(ss, cs)
        sa = cu1 * cu2 * sl / ss
        c2a = 1 - sa * sa
        c2sm = cs - 2 * su1 * su2 / c2a if c2a != 0 else 0.0
        c = F_ / 16 * c2a * (4 + F_ * (4 - 3 * c2a))
        prev = lam
        lam = big_l + (1 - c) * F_ * sa * (sigma + c * ss * (c2sm + c * cs * (-1 + 2 * c2sm * c2sm)))
        if abs(lam - prev) < 1e-12:
            break
    u_sq = c2a * (A * A - B * B) / (B * B)
    k1 = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
    k2 = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
    ds = k2 * ss * (c2sm + k2 / 4 * (cs * (-1 + 2 * c2sm * c2sm)
                                     - k2 / 6 * c2sm * (-3 + 4 * ss * ss) * (-3 + 4 * c2sm * c2sm)))
    return B * k1 * (sigma - ds)


def line_length(points):
    return sum(vincenty(p[0], p[1], q[0], q[1]) for p, q in zip(points, points[1:]))


def rows(tables_dir, name):
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-4)


SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_reach_length_check(spark, scale):
    d = data_dir(scale)
    got = {r["unid"]: r for r in jobs.reach_length_check(spark, d).collect()}
    want = {}
    for t in rows(d, "tramos"):
        if t["geom"] is None:
            continue
        length = line_length(t["geom"])
        rel = None if t["longitud"] is None or length == 0 else abs(t["longitud"] - length) / length
        want[t["unid"]] = (t["longitud"], length, rel)
    assert set(got) == set(want)
    for unid, (longitud, length, rel) in want.items():
        r = got[unid]
        assert close(r["length_m"], length) and close(r["rel_diff"], rel)
        assert (r["longitud"] is None) == (longitud is None)


@pytest.mark.parametrize("scale", SCALES)
def test_catchment_reach_summary(spark, scale):
    d = data_dir(scale)
    got = {r["unid"]: r for r in jobs.catchment_reach_summary(spark, d).collect()}
    reaches = rows(d, "tramos")
    areas = rows(d, "areas_pluvio")
    assert len(got) == len(areas)
    for a in areas:
        mine = [t for t in reaches if t["area_id"] == a["unid"]]
        r = got[a["unid"]]
        assert r["n_reaches"] == len(mine)
        assert r["n_named"] == sum(1 for t in mine if t["nombre"] is not None)
        assert close(r["total_length_m"], sum(line_length(t["geom"]) if t["geom"] else 0.0 for t in mine))


@pytest.mark.parametrize("scale", SCALES)
def test_station_reach_offset(spark, scale):
    d = data_dir(scale)
    got = {r["unid"]: r for r in jobs.station_reach_offset(spark, d).collect()}
    stations = {}
    for e in rows(d, "estaciones"):
        stations.setdefault(e["unid"], []).append(e)
    want = {}
    for t in rows(d, "tramos"):
        for e in stations.get(t["unid"], []):
            if e["geom"] is None or not t["geom"]:
                continue
            p = e["geom"]
            want[t["unid"]] = (min(vincenty(p["lon"], p["lat"], q[0], q[1]) for q in t["geom"]), len(t["geom"]))
    assert set(got) == set(want)
    for unid, (offset, n) in want.items():
        assert close(got[unid]["offset_m"], offset) and got[unid]["n_points"] == n


@pytest.mark.parametrize("scale", SCALES)
def test_longest_line(spark, scale):
    d = data_dir(scale)
    got = {r["estacion_id"]: r for r in jobs.longest_line(spark, d).collect()}
    best = {}
    for t in rows(d, "tramos_import"):
        if t["geom_type"] != "MultiLineString" or t["geom"] is None:
            continue
        for i, part in enumerate(t["geom"]):
            length = line_length(part) if part else 0.0
            key = (-length, i, (t["tramos"] is None, t["tramos"] or ""))
            if t["estacion_id"] not in best or key < best[t["estacion_id"]][0]:
                best[t["estacion_id"]] = (key, t["tramos"], part, length)
    assert set(got) == set(best)
    for sid, (_, name, part, length) in best.items():
        r = got[sid]
        assert close(r["length_m"], length)
        assert r["nombre"] == name and [list(p) for p in r["geom"]] == [list(p) for p in part]


@pytest.mark.parametrize("scale", SCALES)
def test_stations_reporting_approx_within_allowed_error(spark, scale):
    d = data_dir(scale)
    got = {r["day"]: r["n_stations"] for r in jobs.stations_reporting_approx(spark, d).collect()}
    exact = {r["day"]: r["n"] for r in spark.sql(f"""
        WITH o AS (SELECT DISTINCT id, series_id, timestart FROM parquet.`{d}/observaciones.parquet`
                   WHERE timestart <= TIMESTAMP '2026-12-01 00:00:00')
        SELECT to_date(o.timestart) AS day, count(DISTINCT s.estacion_id) AS n
        FROM o JOIN parquet.`{d}/valores_num.parquet` v ON v.obs_id = o.id
        JOIN parquet.`{d}/series.parquet` s ON s.id = o.series_id
        WHERE v.valor IS NOT NULL AND NOT isnan(v.valor) AND abs(v.valor) != double('inf') AND v.valor != -9999
        GROUP BY 1""").collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= (5 if n < 100 else 0.05 * n)


def _upstream_brute_force(links, lengths):
    """For every reach whose downstream walk ends: (count, total length) of the reaches whose walk passes it."""
    def walk(u):
        seen, path = {u}, [u]
        while links.get(path[-1]) is not None and links[path[-1]] in links:
            nxt = links[path[-1]]
            if nxt in seen:
                return None
            seen.add(nxt)
            path.append(nxt)
        return path
    out = {u: (0, 0.0) if walk(u) is not None else (None, None) for u in links}
    for u in links:
        path = walk(u)
        for v in (path or [])[1:]:
            out[v] = (out[v][0] + 1, out[v][1] + lengths[u])
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_reach_upstream_tree(spark, scale):
    d = data_dir(scale)
    reaches = {}
    for t in rows(d, "tramos"):
        reaches.setdefault(t["unid"], t)
    links = {u: t["out_id"] for u, t in reaches.items()}
    lengths = {u: line_length(t["geom"]) if t["geom"] else 0.0 for u, t in reaches.items()}
    want = _upstream_brute_force(links, lengths)
    got = {r["unid"]: (r["n_upstream"], r["upstream_length_m"]) for r in jobs.reach_upstream_tree(spark, d).collect()}
    assert set(got) == set(want)
    for u, (n, length) in want.items():
        assert got[u][0] == n and close(got[u][1], length)


@pytest.mark.parametrize("scale", SCALES)
def test_reach_load_returns_longest_lines_in_reach_layout(spark, scale):
    d = data_dir(scale)
    longest = {r["estacion_id"]: r for r in jobs.longest_line(spark, d).collect()}
    loaded = jobs.reach_load(spark, d).collect()
    assert len(loaded) == len(longest) == len({r["unid"] for r in loaded})
    for r in loaded:
        want = longest[r["unid"]]
        assert r["nombre"] == want["nombre"] and r["geom"] == want["geom"]
        assert (r["out_id"], r["in_id"], r["area_id"], r["longitud"], r["rio"]) == (None,) * 5
