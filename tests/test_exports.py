"""Published GeoJSON features read back equal the published layer they were written from."""

import json
import math

import pytest

from riverwatch import jobs
from tests.conftest import data_dir


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=1e-6)
    return a == b


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_geojson_export_round_trip(spark, scale):
    d = data_dir(scale)
    layer = {(r["tabla"], r["unid"], r["series_id"]): r for r in jobs.condition_layer(spark, d).collect()}
    features = [json.loads(r["feature"]) for r in jobs.geojson_export(spark, d).collect()]
    assert len(features) == len(layer)
    seen = set()
    for f in features:
        assert f["type"] == "Feature"
        p = f["properties"]
        key = (p["tabla"], p["unid"], p["series_id"])
        row = layer[key]
        seen.add(key)
        for name in ("tendencia", "nombre", "var_id", "timestart", "timeend", "rio", "percentil", "condicion"):
            assert p[name] == row[name], name
        for name in ("valor", "cero_ign"):
            assert _same(None if p[name] is None else float(p[name]), row[name]), name
        prec = row["valor_precedente"]
        assert (p["valor_precedente"] is None) == (prec is None)
        if prec is not None:
            assert math.isclose(float(p["valor_precedente"]), float(prec))
        want = row["percentiles"]
        got = p["percentiles"]
        assert (got is None) == (want is None)
        if want is not None:
            assert {int(k): float(v) for k, v in got.items()} == {k: float(v) for k, v in want.items()}
        if row["geom_tramo"] is None:
            assert f["geometry"] is None
        else:
            assert f["geometry"]["type"] == "MultiLineString"
            assert f["geometry"]["coordinates"] == [[list(pt) for pt in part] for part in row["geom_tramo"]]
    assert seen == set(layer)
