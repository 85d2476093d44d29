"""The two status reports written out in plain Python, reading by reading, for comparison with the Spark jobs.

Tables are lists of dicts. Values are Python floats that hold the stored FLOAT exactly.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import numpy as np

CONDITIONS = {100: "aguas bajas", 95: "aguas medias bajas", 75: "aguas medias", 25: "aguas medias altas", 5: "aguas altas"}
LABELS = {"e": "evacuación", "a": "alerta", "n": "normal", "b": "aguas bajas", "x": ""}
DAY = timedelta(days=1)


def valid(v):
    return v is not None and not math.isnan(v)


def shortest(v):
    return Decimal(str(np.float32(v)))


def round2(d):
    return d.quantize(Decimal("0.01"), ROUND_HALF_UP)


def value_text(v):
    return ("Infinity" if v > 0 else "-Infinity") if math.isinf(v) else str(round2(shortest(v)))


def time_text(t):
    return t.strftime("%Y-%m-%dT%H:%M:%S.") + f"{t.microsecond // 1000:03d}Z"


def long_rows(t, lo, hi, network=0, kind="X", discharge=True, named=True):
    """(unid, timestart, series_id, var_id, valor), every repeat of a join kept."""
    stations, series, values, reaches = defaultdict(list), defaultdict(list), defaultdict(list), defaultdict(int)
    for s in t["estaciones"]:
        if s["tipo"] is not None and kind in ("X", s["tipo"]):
            stations[s["unid"]] += [s] * sum(r["tabla_id"] == s["tabla"] and network in (0, r["id"]) for r in t["redes"])
    for s in t["series"]:
        level = (s["var_id"], s["proc_id"], s["unit_id"]) == (2, 1, 11)
        if level or discharge and s["var_id"] == 4 and s["proc_id"] in (1, 2) and s["unit_id"] == 10:
            series[s["id"]].append(s)
    for v in t["valores_num"]:
        values[v["obs_id"]].append(v["valor"])
    for r in t["tramos"]:
        reaches[r["unid"]] += r["nombre"] is not None or not named
    for o in t["observaciones"]:
        if o["series_id"] in series and o["timestart"] >= lo and o["timeend"] is not None and o["timeend"] <= hi:
            for s in series[o["series_id"]]:
                for v in values[o["id"]]:
                    for _ in range(len(stations[s["estacion_id"]]) * reaches[s["estacion_id"]]):
                        yield s["estacion_id"], o["timestart"], s["id"], s["var_id"], v


def preceding_mean(rows, date):
    """(mean of the readings 24 to 48 hours before, whether a NaN is among them)."""
    found = [v for at, v in rows if date - 2 * DAY < at <= date - DAY and v is not None]
    if not found or not all(map(math.isfinite, found)):
        return None, any(map(math.isnan, found))
    return round2(sum(map(shortest, found)) / len(found)), False


def trend(v, mean, nan):
    if v is None:
        return "baja"
    if math.isnan(v) and nan:
        return "permanece"
    if mean is None:
        return "baja"
    if math.isnan(v) or math.isinf(v):
        return "baja" if v < 0 else "crece"
    r = round2(shortest(v))
    return "crece" if r > mean else "permanece" if r == mean else "baja"


def band(t, series, v):
    """(threshold, percentil) of the greatest threshold not above the value."""
    own = [(r["valor"], r["percentil"]) for r in t["series_percentiles_ref"] if r["series_id"] == series]
    own += [(-math.inf, 100) for _, p in own if p == 5]
    below = [(a, -p) for a, p in own if v is not None and (math.isnan(v) or a <= v)]
    return (lambda best: (best[0], -best[1]))(max(below)) if below else None


def rank(match, v):
    """Order of the candidates for one report row: those without a band first, then the highest band and value."""
    high = -math.inf if v is None else math.inf if math.isnan(v) else v
    high = (v is None, not (v is not None and math.isnan(v)), -high)
    return (0, 0, 0, high) if match is None else (1, -match[0], match[1], high)


def summaries(rows):
    """Per (unid, series, variable): all (time, value) rows, the valid ones, and their texts in order."""
    groups = defaultdict(list)
    for unid, at, series, var, v in rows:
        groups[unid, series, var].append((at, v))
    for key, own in groups.items():
        good = [(at, v) for at, v in own if valid(v)]
        if good:
            pairs = sorted((at, value_text(v)) for at, v in good)
            yield key, own, max(good)[0], [[time_text(at), text] for at, text in pairs]


def condition_report(t, lo, hi, **request):
    stations, reaches = ({r["unid"]: r for r in t[name]} for name in ("estaciones", "tramos"))
    for (unid, series, var), rows, date, pairs in summaries(long_rows(t, lo, hi, **request)):
        choices = {repr(v): (band(t, series, v), v) for at, v in rows if at == date}
        match, v = min(choices.values(), key=lambda c: rank(*c))
        mean, nan = preceding_mean(rows, date)
        station, reach = stations[unid], reaches[unid]
        percentil = match and match[1]
        ref = {r["percentil"]: r["valor"] for r in t["series_percentiles_ref"] if r["series_id"] == series}
        yield {"unid": unid, "fecha": date - timedelta(hours=3), "valor": v, "valor_precedente": mean, "tendencia": trend(v, mean, nan),
               "nombre": reach["nombre"], "tabla": station["tabla"], "geom": station["geom"], "geom_tramo": reach["geom"],
               "cero_ign": station["cero_ign"], "series_id": series, "var_id": var, "timeseries": pairs, "timestart": pairs[0][0],
               "timeend": pairs[-1][0], "rio": station["rio"], "percentil": percentil, "condicion": CONDITIONS.get(percentil),
               "percentiles": sorted(ref) or None}


def alert(levels, v):
    at = {c: max((r["valor"] for r in levels if r["estado"] == c and r["valor"] is not None), default=None) for c in "aeb"}
    at = {c: x and float(np.float32(x)) for c, x in at.items()}
    high = None if v is None else math.inf if math.isnan(v) else v
    if high is not None:
        if high >= (math.inf if at["e"] is None else at["e"]):
            return "e", at
        if high >= (math.inf if at["a"] is None else at["a"]):
            return "a", at
        if not math.isnan(v) and v <= (-math.inf if at["b"] is None else at["b"]):
            return "b", at
    return ("n" if levels else "x"), at


def level_report(t, lo, hi, **request):
    rows = list(long_rows(t, lo, hi, discharge=False, named=False, **request))
    stations, reaches = ({r["unid"]: r for r in t[name]} for name in ("estaciones", "tramos"))
    found, own = defaultdict(list), defaultdict(list)
    for unid, at, _, _, v in rows:
        own[unid].append((at, v))
    for summary in summaries(rows):
        found[summary[0][0]].append(summary)
    for unid, summarised in found.items():
        best = None
        for date in {s[2] for s in summarised}:
            for v in {repr(v): v for at, v in own[unid] if at == date}.values():
                for (_, series, var), _, _, pairs in summarised:
                    match = band(t, series, v)
                    order = rank(match, v)
                    key = order[:3], series, -date.timestamp(), order[3]
                    if best is None or key < best[0]:
                        best = key, date, v, series, var, pairs, match
        _, date, v, series, var, pairs, match = best
        mean, nan = preceding_mean(own[unid], date)
        est, levels = alert([r for r in t["alturas_alerta"] if r["unid"] == unid], v)
        station, way = stations[unid], trend(v, mean, nan)
        yield {"unid": unid, "fecha": date - timedelta(hours=3), "valor": v, "valor_precedente": mean, "tendencia": way, "estado": LABELS[est],
               "est": est, "condicion": f"{way}:{est}", "nombre": station["nombre"], "tabla": station["tabla"], "geom": station["geom"],
               "geom_tramo": reaches[unid]["geom"], "cero_ign": station["cero_ign"], "series_id": series, "var_id": var,
               "timeseries": json.dumps(pairs, separators=(",", ":")), "nivel_de_alerta": levels["a"], "nivel_de_evacuacion": levels["e"],
               "nivel_de_aguas_bajas": levels["b"], "timestart": pairs[0][0], "timeend": pairs[-1][0], "rio": station["rio"],
               "percentil": match and match[1]}


def utc(day: str) -> datetime:
    return datetime.fromisoformat(day)
