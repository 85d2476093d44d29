"""Every job runs over the odd tables (NULLs, repeated rows and keys) and returns its declared columns."""

import pytest

from riverwatch import jobs
from tests.conftest import data_dir

COLUMNS = {
    "observations_load": ["obs_id", "series_id", "timestart", "timeend", "valor"],
    "observations_quarantine": ["obs_id", "series_id", "timestart", "timeend", "reason"],
    "observations_stream_load": ["obs_id", "series_id", "timestart", "timeend", "valor"],
    "map_features_parse": ["pos", "series_id", "var_id", "has_series_id", "n_properties", "geometry_type", "n_points"],
    "longest_line": ["estacion_id", "nombre", "geom", "length_m"],
    "reach_load": ["unid", "nombre", "out_id", "in_id", "area_id", "longitud", "geom", "rio"],
    "reach_length_check": ["unid", "longitud", "length_m", "rel_diff"],
    "catchment_reach_summary": ["unid", "nombre", "n_reaches", "n_named", "total_length_m"],
    "reach_downstream_path": ["unid", "terminal_unid", "hops", "loop"],
    "station_reach_offset": ["unid", "offset_m", "n_points"],
    "latest_value_stream": ["series_id", "last_time", "valor", "obs_id"],
    "alert_state_stream": ["unid", "last_time", "valor", "est"],
    "percentile_thresholds_approx": ["series_id", "percentil", "valor", "n"],
    "percentile_ref_refresh": ["series_id", "percentil", "valor", "source"],
    "stations_reporting_approx": ["day", "n_stations"],
    "condition_snapshot_merge": ["as_of", "tabla", "unid", "series_id", "valor", "valor_precedente", "tendencia",
                                 "percentil", "condicion"],
    "condition_layer": ["unid", "fecha", "valor", "valor_precedente", "tendencia", "nombre", "tabla", "geom",
                        "geom_tramo", "cero_ign", "series_id", "var_id", "timestart", "timeend", "rio", "percentil",
                        "condicion", "percentiles"],
    "condition_report_params": ["unid", "fecha", "valor", "valor_precedente", "tendencia", "nombre", "tabla", "geom",
                                "geom_tramo", "cero_ign", "series_id", "var_id", "variable", "timeseries",
                                "timestart", "timeend", "rio", "percentil", "condicion", "percentiles"],
    "geojson_export": ["feature"],
}


@pytest.mark.parametrize("name", sorted(COLUMNS))
def test_job_runs_on_odd_tables(spark, name):
    df = getattr(jobs, name)(spark, data_dir("odd"))
    rows = df.collect()
    assert df.columns == COLUMNS[name]
    assert isinstance(rows, list)


def test_every_job_is_registered():
    assert len(set(jobs.ALL_JOBS)) == len(jobs.ALL_JOBS)
    for name in jobs.ALL_JOBS:
        assert callable(getattr(jobs, name))
