"""Corner cases of the operators on small rows built here (all values are made up for the tests)."""

import math
import random
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from riverwatch.functions.classes import trend
from riverwatch.operators import latest as L
from riverwatch.operators import percentiles as P
from riverwatch.params import ReportParams

AS_OF = datetime(2026, 12, 1, tzinfo=timezone.utc)
NAN = float("nan")
INF = float("inf")


# --- request parameters ------------------------------------------------------------

def test_parameters_default_window_is_seven_days():
    p = ReportParams(as_of=AS_OF)
    assert p.lo == datetime(2026, 11, 24, tzinfo=timezone.utc) and p.hi == AS_OF


def test_each_date_bound_defaults_separately():
    p = ReportParams(as_of=AS_OF, timestart="2026-11-20")
    assert p.lo == datetime(2026, 11, 20, tzinfo=timezone.utc) and p.hi == AS_OF


@pytest.mark.parametrize("kw", [dict(timestart="2026-11-20 10:30"), dict(timeend="2026-11-28;drop"),
                                dict(tipo="H'"), dict(red_id="two"), dict(timestart="not a date")])
def test_bad_parameters_are_rejected(kw):
    with pytest.raises(ValueError):
        ReportParams(as_of=AS_OF, **kw)


# --- trend ---------------------------------------------------------------------------

@pytest.mark.parametrize("valor, prec, has_nan, expected", [
    (1.005, "1.01", False, "permanece"),     # shortest text 1.005 rounds half away from zero to 1.01
    (1.2, "1.10", False, "crece"),
    (1.0, "1.10", False, "baja"),
    (1.0, None, False, "baja"),
    (None, "1.00", False, "baja"),
    (NAN, "1.00", False, "crece"),
    (NAN, None, True, "permanece"),
    (NAN, None, False, "baja"),
    (INF, "1.00", False, "crece"),
    (-INF, "1.00", False, "baja"),
])
def test_trend_labels(spark, valor, prec, has_nan, expected):
    df = spark.createDataFrame([(valor, prec, has_nan)], "valor float, prec string, has_nan boolean")
    out = df.select(trend(F.col("valor"), F.col("prec").cast("decimal(38,2)"), F.col("has_nan"))).first()[0]
    assert out == expected


def test_preceding_mean_interval_edges(spark):
    # Latest valid reading at 2026-11-30 12:00; readings exactly 24 h and 48 h earlier.
    rows = [(1, 10, 2, datetime(2026, 11, 30, 12), 3.0),
            (1, 10, 2, datetime(2026, 11, 29, 12), 1.0),      # exactly 24 h before: included
            (1, 10, 2, datetime(2026, 11, 28, 12), 100.0),    # exactly 48 h before: excluded
            (1, 10, 2, datetime(2026, 11, 29, 0), 2.0),
            (1, 10, 2, datetime(2026, 11, 30, 13), None)]     # later but NULL: not the latest
    df = spark.createDataFrame(rows, "unid long, series_id long, var_id long, timestart timestamp, valor float")
    out = L.trend_by_series(df).collect()
    assert len(out) == 1
    r = out[0]
    assert r["date"] == datetime(2026, 11, 30, 12) and float(r["valor_precedente"]) == 1.5 and r["tendencia"] == "crece"


def test_nan_in_interval_gives_null_mean(spark):
    rows = [(1, 10, 2, datetime(2026, 11, 30, 12), 3.0), (1, 10, 2, datetime(2026, 11, 29, 6), NAN),
            (1, 10, 2, datetime(2026, 11, 29, 7), 2.0)]
    df = spark.createDataFrame(rows, "unid long, series_id long, var_id long, timestart timestamp, valor float")
    r = L.trend_by_series(df).first()
    assert r["valor_precedente"] is None and r["tendencia"] == "baja"


# --- percentile bands ------------------------------------------------------------------

def _band(spark, values, ref_rows):
    cand = spark.createDataFrame([("t", 1, 10, 2, v) for v in values],
                                 "tabla string, unid long, series_id long, var_id long, valor float")
    ref = spark.createDataFrame(ref_rows, "series_id long, percentil int, valor double")
    return P.percentile_band(cand, ref).first()


def test_float_compared_exactly_with_double_threshold(spark):
    # FLOAT 4.1 is 4.0999999..., below the DOUBLE threshold 4.1.
    r = _band(spark, [4.1], [(10, 5, 4.1), (10, 25, 3.0)])
    assert r["percentil"] == 25


def test_below_all_thresholds_with_and_without_5(spark):
    assert _band(spark, [0.5], [(10, 5, 4.0), (10, 25, 3.0)])["percentil"] == 100
    r = _band(spark, [0.5], [(10, 25, 3.0), (10, 50, 2.0)])
    assert r["percentil"] is None and r["condicion"] is None


def test_equal_thresholds_take_smallest_percentil_and_50_has_no_condition(spark):
    r = _band(spark, [2.5], [(10, 25, 2.0), (10, 50, 2.0), (10, 75, 1.0)])
    assert r["percentil"] == 25 and r["condicion"] == "aguas medias altas"
    r = _band(spark, [2.5], [(10, 50, 2.0), (10, 75, 1.0)])
    assert r["percentil"] == 50 and r["condicion"] is None


def test_unmatched_candidate_wins_and_nan_is_above_all(spark):
    r = _band(spark, [5.0, None], [(10, 5, 4.0)])
    assert r["valor"] is None and r["percentil"] is None
    assert _band(spark, [NAN], [(10, 5, 4.0), (10, 95, 1.0)])["percentil"] == 5


def test_thresholds_approx_within_rank_tolerance(spark):
    rnd = random.Random(7)
    rows = [(s, i, float(round(rnd.gauss(5, 2), 2))) for s in (1, 2, 3) for i in range(s * 700)]
    hist = spark.createDataFrame(rows, "series_id long, id long, valor double")
    approx = {(r["series_id"], r["percentil"]): r for r in P.thresholds_approx(hist).collect()}
    for s in (1, 2, 3):
        vals = sorted((v for sid, _, v in rows if sid == s), reverse=True)
        n = len(vals)
        prev = math.inf
        for p in P.PERCENTILES:
            r = approx[(s, p)]
            assert r["n"] == n
            exact_rank = max(1, math.ceil(p * n / 100))
            lo = 1 + sum(1 for v in vals if v > r["valor"])
            hi = sum(1 for v in vals if v >= r["valor"])
            assert lo - 0.01 * n <= exact_rank <= hi + 0.01 * n
            assert r["valor"] <= prev
            prev = r["valor"]


def test_exact_thresholds_of_a_dominant_series_split_over_partitions(spark):
    rnd = random.Random(11)
    # Series 1 holds most readings; many repeated values; series 3 has one reading.
    rows = [(1, i, float(rnd.randint(0, 3000)) / 10) for i in range(20000)]
    rows += [(2, 30000 + i, float(rnd.randint(0, 50))) for i in range(37)] + [(3, 40000, -1.5)]
    hist = spark.createDataFrame(rows, "series_id long, id long, valor double").repartition(16)
    got = {(r["series_id"], r["percentil"]): (r["valor"], r["n"]) for r in P.thresholds_from_history(hist).collect()}
    want = {}
    for s in (1, 2, 3):
        vals = sorted((v for sid, _, v in rows if sid == s), reverse=True)
        for p in P.PERCENTILES:
            want[(s, p)] = (vals[max(1, math.ceil(p * len(vals) / 100)) - 1], len(vals))
    assert got == want


# --- geodesy and reaches ------------------------------------------------------------------


def _walk(links, start):
    seen, cur, hops = {start}, start, 0
    while True:
        nxt = links.get(cur)
        if nxt is None or nxt not in links:
            return cur, hops, False
        if nxt in seen:
            return None, hops, True
        seen.add(nxt)
        cur, hops = nxt, hops + 1


# --- map refresh ----------------------------------------------------------------------------

FEATURES = [
    (0, '{"type":"Feature","properties":{"series_id":1,"var_id":2,"Estado":"x","nam":"Río Ñandú"},"geometry":null}'),
    (1, '{"type":"Feature","properties":{"series_id":" 2 ","var_id":4,"estado":"old"},"geometry":null}'),
    (2, '{"type":"Feature","properties":{"nam":"sin serie"},"geometry":null}'),
]
LAYERS = [("alturas", 0, 1, 3.5, 95), ("alturas", 1, 1, 9.0, 5), ("caudales", 0, 2, 100.0, 50),
          ("alturas", 2, 2, 1.0, 5)]


# --- map features: line import and layer files ------------------------------------------

def _features(spark, docs):
    import json
    return spark.createDataFrame([(i, d if isinstance(d, str) else json.dumps(d, ensure_ascii=False))
                                  for i, d in enumerate(docs)], "pos long, feature string")


def test_threshold_drift_statuses(spark):
    # Made-up thresholds: unchanged, drifted, from a stored 0, a key given twice, new and without history.
    stored = spark.createDataFrame([(1, 5, 10.0), (1, 25, 8.0), (2, 5, 0.0), (3, 5, 4.0), (3, 5, 5.0), (4, 5, 1.0)],
                                   "series_id long, percentil int, valor double")
    fresh = spark.createDataFrame([(1, 5, 10.5, 100), (1, 25, 6.0, 100), (2, 5, 0.5, 10), (3, 5, 5.0, 7),
                                   (5, 5, 2.0, 3)], "series_id long, percentil int, valor double, n long")
    got = {(r["series_id"], r["percentil"]): r for r in P.threshold_drift(stored, fresh).collect()}
    assert {k: r["status"] for k, r in got.items()} == {
        (1, 5): "ok", (1, 25): "drifted", (2, 5): "drifted", (3, 5): "ok", (4, 5): "no_history", (5, 5): "new"}
    assert got[(1, 25)]["rel_diff"] == -0.25 and got[(2, 5)]["rel_diff"] is None
    assert got[(3, 5)]["stored"] == 5.0 and got[(4, 5)]["recomputed"] is None and got[(5, 5)]["stored"] is None
