"""The physical plans keep the properties the jobs rely on at scale: pushed filters and pruned columns."""

import re

from riverwatch import jobs
from tests.conftest import data_dir


def _formatted(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def _scan(plan, table):
    """The formatted details of the Parquet scan of `table`."""
    blocks = re.split(r"\n\(\d+\) ", plan)
    found = [b for b in blocks if b.startswith("Scan parquet") and f"{table}.parquet" in b]
    assert found, f"no scan of {table}"
    return found[0]


def test_window_and_id_range_reach_the_scans(spark, capsys):
    plan = _formatted(jobs.observations_long(spark, data_dir("sf0.01")), capsys)
    obs = _scan(plan, "observaciones")
    assert "GreaterThanOrEqual(timestart," in obs and "LessThanOrEqual(timeend," in obs
    assert "ReadSchema: struct<id:bigint,series_id:bigint,timestart:timestamp,timeend:timestamp>" in obs
    values = _scan(plan, "valores_num")
    assert "GreaterThanOrEqual(obs_id," in values and "LessThanOrEqual(obs_id," in values
    assert "ReadSchema: struct<obs_id:bigint,valor:float>" in values


def test_series_selection_reaches_the_series_scan(spark, capsys):
    plan = _formatted(jobs.observations_long(spark, data_dir("sf0.01")), capsys)
    series = _scan(plan, "series")
    assert "PushedFilters: [" in series and "EqualTo(var_id,2)" in series


def test_condition_report_reads_the_windowed_rows_once(spark, capsys):
    # The report's branches all read the staged windowed rows; the raw observations and values are not rescanned.
    plan = _formatted(jobs.condition_report(spark, data_dir("sf0.01")), capsys)
    scans = [b for b in re.split(r"\n\(\d+\) ", plan) if b.startswith("Scan parquet")]
    assert not [b for b in scans if "observaciones.parquet" in b or "valores_num.parquet" in b]
    assert any(b.startswith("Scan ExistingRDD") for b in re.split(r"\n\(\d+\) ", plan))


def test_repeated_instants_are_found_before_the_join_with_values(spark, capsys):
    plan = _formatted(jobs.repeated_instants(spark, data_dir("sf0.01")), capsys)
    # In the tree, the join stands above what it reads.
    assert re.search(r"Join.*\+- .*Filter.*\+- .*Window.*Scan parquet", plan.split("\n(1) ")[0], re.DOTALL)
