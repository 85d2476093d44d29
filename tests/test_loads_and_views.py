"""Loads that write tables, and the stored level view, over copies of the smallest tables."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from riverwatch import jobs
from riverwatch.operators import history as H
from riverwatch.operators import observations as O
from riverwatch.plans.level import read_level_view
from tests.conftest import data_dir


def test_level_view_shows_readings_added_later(spark, tmp_path):
    folder = tmp_path / "tables"
    for file in Path(data_dir("sf0.001")).glob("*.parquet"):  # each table in a folder, so that files can be added
        (folder / file.name).mkdir(parents=True)
        shutil.copyfile(file, folder / file.name / "part-0.parquet")
    before = jobs.level_report_view(spark, str(folder)).first()
    # A made-up reading a minute before the reporting instant.
    spark.sql(f"select 9000000000000L id, {before['series_id']}L series_id, timestamp'2026-11-30 23:59:59Z' timestart, "
              "timestamp'2026-11-30 23:59:59Z' timeend").write.mode("append").parquet(f"{folder}/observaciones.parquet")
    spark.sql("select 9000000000000L obs_id, 77f valor").write.mode("append").parquet(f"{folder}/valores_num.parquet")
    here = (F.col("unid") == before["unid"]) & (F.col("tabla") == before["tabla"])
    assert read_level_view(spark).where(here).first()["valor"] == 77.0 != before["valor"]


def test_rejected_observations_are_written_with_their_reason(spark, tables_dir, tmp_path):
    _, checked = jobs._checked(spark, tables_dir, jobs.REPORT_AS_OF)
    O.write_checked_table(checked, str(tmp_path / "checked"))
    bad = O.read_checked_table(spark, str(tmp_path / "checked"), "quarantined")
    expected = jobs.observations_quarantine(spark, tables_dir).where("reason != 'orphan_value'")
    columns = ["obs_id", "series_id", "timestart", "timeend", "reason"]
    assert sorted(map(str, bad.select(columns).collect())) == sorted(map(str, expected.select(columns).collect()))
    assert bad.count() > 0


def test_steepest_rise_agrees_with_all_pairs(spark):
    day = 24 * 60
    # Minutes and values with ties, equal instants, readings exactly 24 hours apart and a quiet day.
    readings = {1: [(0, 5), (10, 1), (10, 2), (day, 5), (day + 10, 7), (day + 11, 9)],
                2: [(k * 97 % (5 * day), k * 31 % 17) for k in range(150)],
                3: [(0, 1), (2 * day + 1, 9)], 4: [(5, 4), (6, 3)]}
    start = 20_717 * 86_400
    rows = [(s, m, float(v)) for s, found in readings.items() for m, v in found]
    clean = spark.createDataFrame(rows, "series_id long, minute int, valor float").withColumn(
        "timestart", F.timestamp_seconds(F.col("minute") * 60 + start))
    series = spark.createDataFrame([(s, 1, 2, 1, 11) for s in readings],
                                   "id long, estacion_id long, var_id long, proc_id long, unit_id long")
    found = H.max_daily_rise(clean, series).select(
        "series_id", "max_rise", *((F.unix_seconds(t) - start) / 60 for t in ("t1", "t2")))
    out = {r["series_id"]: tuple(r)[1:] for r in found.collect()}
    best = {}
    for s, found in readings.items():
        pairs = [(a - b, -t2, -t1) for t2, a in found for t1, b in found if t1 < t2 <= t1 + day]
        if pairs:
            rise, t2, t1 = max(pairs)
            best[s] = (rise, -t1, -t2)
    assert out == best
