"""Both status reports equal plain Python versions in every column, over the tables and over made-up ones full of ties."""

import random
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest

from riverwatch import jobs
from riverwatch.plans import condition, level
from riverwatch.schemas import TABLES
from riverwatch.sources.tables import Tables
from tests import plain_reports as plain
from tests.conftest import data_dir

NAMES = ("redes", "estaciones", "series", "observaciones", "valores_num", "tramos", "series_percentiles_ref", "alturas_alerta")
WEEK = plain.utc("2026-11-24"), plain.utc("2026-12-01")
REQUEST = plain.utc("2026-11-20"), plain.utc("2026-11-28")


def text(value):
    """A value as text in which equal ones are equal: rows as dicts, sets of percentiles for maps, times without zone."""
    if hasattr(value, "asDict"):
        value = value.asDict()
    if isinstance(value, datetime) and value.tzinfo:
        value = value.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        value = value or 0.0
    return repr(value)


def same(report, expected):
    rows = [r.asDict() for r in report.collect()]
    keys = [(r["tabla"], r["unid"], r["series_id"]) for r in rows]
    assert keys == sorted(keys)
    for r in rows:
        if "percentiles" in r:  # which of several values a repeated percentil keeps is open
            r["percentiles"] = r["percentiles"] and sorted(r["percentiles"])
    expected = {(r["tabla"], r["unid"], r["series_id"]): r for r in expected}
    assert set(keys) == set(expected) and len(keys) == len(expected)
    for key, row in zip(keys, rows, strict=True):
        for column in set(row) - {"variable"}:
            assert text(row[column]) == text(expected[key][column]), (key, column)
    return len(rows)


def stored(scale):
    found = {}
    for name in NAMES:
        rows = pq.read_table(f"{data_dir(scale)}/{name}.parquet").to_pylist()
        found[name] = [{k: v.astimezone(timezone.utc).replace(tzinfo=None) if isinstance(v, datetime) and v.tzinfo else v
                        for k, v in r.items()} for r in rows]
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reports_of_the_tables(spark, scale):
    tables = stored(scale)
    assert same(jobs.condition_report(spark, data_dir(scale)), plain.condition_report(tables, *WEEK)) > 0
    assert same(jobs.level_report(spark, data_dir(scale)), plain.level_report(tables, *WEEK)) > 0
    same(jobs.condition_report_params(spark, data_dir(scale)), plain.condition_report(tables, *REQUEST, network=2, kind="H"))
    same(jobs.level_report_params(spark, data_dir(scale)), plain.level_report(tables, *REQUEST, network=2, kind="H"))


def made_up(seed):
    """Made-up tables whose few instants and values meet every edge of the day before and many ties."""
    rng = random.Random(seed)
    stations = range(1, 13)
    value = lambda: rng.choice([None, float("nan"), float("inf"), 1.0, 1.0, 2.0, 2.0, 3.0, 3.0, 4.5])
    series = [(10 * s + k, s, *rng.choice([(2, 1, 11), (2, 1, 11), (4, 2, 10)])) for s in stations for k in range(2)]
    start = plain.utc("2026-11-28")
    seen = [(k, rng.choice(series)[0], start + rng.choice([timedelta(hours=12 * rng.randint(0, 5)), timedelta(hours=24, microseconds=1)]))
            for k in range(400)]
    return {
        "redes": [(1, "a"), (2, "b"), (3, "b")],
        "estaciones": [(s, rng.choice("ab"), rng.choice(["H", "M", None]), f"s{s}", None, 1.5, None) for s in stations],
        "series": series, "observaciones": [(k, s, at, at) for k, s, at in seen + seen[:9]],
        "valores_num": [(k, value()) for k, _, _ in seen],
        "tramos": [(s, rng.choice(["r", "r", None]), None, None, None, None, None, None) for s in stations],
        "series_percentiles_ref": [(s[0], p, float(rng.randint(1, 4))) for s in series if rng.random() < 0.8 for p in (5, 25, 50, 75, 95)
                                   if rng.random() < 0.8],
        "alturas_alerta": [(s, rng.choice("aebA"), rng.choice([None, 1.0, 2.0, 3.0])) for s in stations for _ in range(rng.randint(0, 4))]}


@pytest.mark.parametrize("seed", [1, 2])
def test_reports_of_tied_readings(spark, seed):
    raw = made_up(seed)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    aware = lambda v: v.replace(tzinfo=timezone.utc) if isinstance(v, datetime) else v
    tables = Tables.of(spark, **{name: spark.createDataFrame([tuple(map(aware, r)) for r in rows], TABLES[name]) for name, rows in raw.items()})
    rows = {name: [dict(zip(TABLES[name].fieldNames(), r, strict=True)) for r in found] for name, found in raw.items()}
    assert same(condition.condition_report(tables, jobs.default_params()), plain.condition_report(rows, *WEEK)) > 0
    assert same(level.level_report(tables, jobs.default_params()), plain.level_report(rows, *WEEK)) > 0
