"""GeoJSON documents read piece by piece equal what a JSON parser reads at once."""

import json

import pytest

from riverwatch import jobs
from riverwatch.sources.map_file import read_document, read_feature_collection, write_document

# Made-up features with brackets, quotes and escapes inside strings, and with nested members.
FEATURES = [
    {"type": "Feature", "properties": {"nam": 'a } "b" \\', "Estado": None, "estado": "{[", "n": 1.50}, "geometry": None},
    {"type": "Feature", "properties": {}, "geometry": {"type": "LineString", "coordinates": [[-58.1, -34.0], [1, 2]]}},
    {"features": [{"features": [{}]}, []], "nam": "río   \\\"features\": [", "x": {"y": {"z": "}"}}},
] * 40


AROUND = [
    ('{"type":"FeatureCollection","features":', "}"),
    ('\n{ "crs": {"type": "name", "properties": {"name": "x"}}, "links": [{"a": [1]}, {"b": 2}], "bbox": [1, 2],\n "features" : ',
     ', "more": [{"c": {}}], "note": "\\"features\\": [{}]"}\n'),
]


@pytest.mark.parametrize("around", AROUND)
@pytest.mark.parametrize("indent", [None, 1])
def test_features_equal_those_of_a_parser(spark, tmp_path, around, indent):
    path = tmp_path / "map.geojson"
    path.write_text(around[0] + json.dumps(FEATURES, ensure_ascii=False, indent=indent) + around[1], encoding="utf-8")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")  # so that many tasks read the file
    try:
        rows = read_feature_collection(spark, str(path)).orderBy("pos").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [r["pos"] for r in rows] == list(range(len(FEATURES)))
    assert [json.loads(r["feature"]) for r in rows] == FEATURES


def test_documents_without_features(spark, tmp_path):
    (tmp_path / "none.json").write_text('{"type": "FeatureCollection", "features": []}')
    assert read_feature_collection(spark, str(tmp_path / "none.json")).count() == 0
    (tmp_path / "other.json").write_text('{"type": "Feature", "properties": {"features": [{}]}}')
    with pytest.raises(ValueError, match="no array"):
        read_feature_collection(spark, str(tmp_path / "other.json"))


@pytest.mark.parametrize("around", AROUND)
@pytest.mark.parametrize("features", [[], FEATURES])
def test_written_document_equals_the_one_read(spark, tmp_path, around, features):
    given, written = tmp_path / "given.geojson", tmp_path / "written.geojson"
    given.write_text(around[0] + json.dumps(features, ensure_ascii=False, indent=1) + around[1], encoding="utf-8")
    write_document(read_document(spark, str(given)), str(written))
    assert written.is_file() and json.loads(written.read_text(encoding="utf-8")) == json.loads(given.read_text(encoding="utf-8"))
    assert [p.name for p in tmp_path.iterdir() if p.is_dir()] == []
    with pytest.raises(FileExistsError):
        write_document(read_document(spark, str(given)), str(written))


def _collection(path, properties, **members):
    features = [{"type": "Feature", "properties": p, "geometry": {"type": "Point", "coordinates": [1.25, -3]}} for p in properties]
    path.write_text(json.dumps(members | {"type": "FeatureCollection", "features": features}, ensure_ascii=False), encoding="utf-8")
    return str(path)


def test_map_file_is_refreshed_from_layer_files(spark, tmp_path):
    levels = _collection(tmp_path / "levels.json", [{"series_id": 7, "valor": 1.23, "percentil": 5}, {"series_id": 7, "valor": 9, "percentil": None},
                                                    {"series_id": 8, "valor": None, "percentil": None}])
    discharges = _collection(tmp_path / "discharges.json", [{"series_id": 7, "valor": 250.5, "percentil": 95}])
    given = [{"series_id": 7, "var_id": 2, "nam": "Paraná }", "Valor": 3}, {"nam": "sin serie", "valor": 5, "estado": "x"},
             {"series_id": " 7 ", "var_id": 4, "valor": "old"}, {"series_id": 8, "var_id": None, "estado": 1}]
    source = _collection(tmp_path / "map.json", given, crs={"name": "ñ}"})
    rows = jobs.map_file_refresh(spark, source, levels, discharges, str(tmp_path / "new.json")).orderBy("pos").collect()
    text = (tmp_path / "new.json").read_text(encoding="utf-8")
    expected, states = json.loads((tmp_path / "map.json").read_text(encoding="utf-8")), [r["estado"] for r in rows]
    for k, valor in ((0, 1.23), (2, 250.5), (3, None)):
        expected["features"][k]["properties"] |= {"valor": valor, "estado": states[k]}
    assert json.loads(text) == expected and "Paraná" in text
    assert states[0] and states[2] and states[0] != states[2] and states[1] is None and states[3] == ""
    assert [(r["pos"], r["series_id"], r["n_properties"]) for r in rows] == [(0, 7, 6), (1, None, 3), (2, 7, 4), (3, 8, 4)]

    broken = _collection(tmp_path / "broken.json", [*given, {"series_id": 99, "var_id": 2}])
    with pytest.raises(Exception, match="99"):
        jobs.map_file_refresh(spark, broken, levels, discharges, str(tmp_path / "none.json"))
    assert not (tmp_path / "none.json").exists()
