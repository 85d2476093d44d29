"""Runnable jobs: each takes a Spark session and the folder holding the gauge tables.

Every job reads the tables it needs from `<tables_dir>/<name>.parquet` and
returns a DataFrame (lazy unless the job has to write). Reports use the
reporting instant `REPORT_AS_OF` unless another one is passed.
"""

from __future__ import annotations

import logging
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverwatch.operators import latest as L
from riverwatch.operators import observations as O
from riverwatch.operators import percentiles as P
from riverwatch.operators.alerts import alert_levels as _alert_levels, with_alert_state
from riverwatch.params import ReportParams
from riverwatch.plans import condition as C
from riverwatch.plans import level as LV
from riverwatch.functions.values import local_time as _local_time
from riverwatch.sources.tables import Tables
from riverwatch.operators import arrivals as A
from riverwatch.operators import discharge as D
from riverwatch.operators import floods as FL
from riverwatch.operators import forecast as FC
from riverwatch.operators import geometry as G
from riverwatch.operators import history as H
from riverwatch.operators import link_proposals as LP
from riverwatch.operators import quality as Q
from riverwatch.operators import river_network as W
from riverwatch.operators import spikes as SP
from riverwatch.operators import styles as S
from riverwatch.plans import mapstate as M
from riverwatch.plans.snapshots import ConditionHistory, ThresholdTable
from riverwatch.session import checkpoint_root, new_work_dir, stage, stored
from riverwatch.sources import geojson as GJ
from riverwatch.sources.map_file import read_document, read_feature_collection, write_document
from riverwatch.streaming import loads as ST
from riverwatch.streaming.notices import log_alert_notices
from riverwatch.schemas import TABLES

log = logging.getLogger("riverwatch")

# Reporting instant of the tables' observation period (end of the period, UTC).
REPORT_AS_OF = datetime(2026, 12, 1, tzinfo=timezone.utc)
# Request used by the parameterised report: network 2, hydrometric stations, 20–28 November.
EXAMPLE_REQUEST = dict(timestart="2026-11-20", timeend="2026-11-28", red_id=2, tipo="H")
# Start of the report window; thresholds are recomputed from readings before it.
HISTORY_END = datetime(2026, 11, 24, tzinfo=timezone.utc)


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    """The tables of a folder, in a session whose days, hours and time texts are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return Tables(spark, tables_dir)


def default_params(as_of: datetime = REPORT_AS_OF) -> ReportParams:
    return ReportParams(as_of=as_of)


def request_params(as_of: datetime = REPORT_AS_OF, **request) -> ReportParams:
    return ReportParams(as_of=as_of, **{**EXAMPLE_REQUEST, **request})


# ---------------------------------------------------------------------------
# Long rows
# ---------------------------------------------------------------------------

def observations_long(spark, tables_dir, as_of=REPORT_AS_OF):
    """Long level/discharge rows of named reaches over the default last seven days."""
    return O.long_rows(_t(spark, tables_dir), default_params(as_of))


def observations_params(spark, tables_dir, as_of=REPORT_AS_OF, **request):
    """Long rows restricted by the validated request parameters (checked before reading)."""
    params = request_params(as_of, **request)
    return O.long_rows(_t(spark, tables_dir), params)


def station_view(spark, tables_dir):
    return O.station_view(_t(spark, tables_dir))


def variable_lookup(spark, tables_dir, as_of=REPORT_AS_OF):
    t = _t(spark, tables_dir)
    rows = O.long_rows(t, default_params(as_of))
    return O.with_variable_name(rows, t).select("unid", "timestart", "series_id", "var_id", "variable", "valor")


# ---------------------------------------------------------------------------
# Per series
# ---------------------------------------------------------------------------

def _rows(spark, tables_dir, as_of):
    """Windowed long rows, materialised once for jobs that read them in several branches."""
    return stage(O.long_rows(_t(spark, tables_dir), default_params(as_of)))


def series_summary(spark, tables_dir, as_of=REPORT_AS_OF):
    return L.series_summary(O.long_rows(_t(spark, tables_dir), default_params(as_of)))


def series_timeseries(spark, tables_dir, as_of=REPORT_AS_OF):
    return L.series_timeseries(O.long_rows(_t(spark, tables_dir), default_params(as_of)))


def latest_by_series(spark, tables_dir, as_of=REPORT_AS_OF):
    return L.latest_by_series(_rows(spark, tables_dir, as_of))


def preceding_day_mean(spark, tables_dir, as_of=REPORT_AS_OF):
    return L.preceding_day_mean(_rows(spark, tables_dir, as_of)).select(
        *L.SERIES_KEYS, "date", "valor", "valor_precedente")


def trend(spark, tables_dir, as_of=REPORT_AS_OF):
    return L.trend_by_series(_rows(spark, tables_dir, as_of)).select(
        *L.SERIES_KEYS, "date", "valor", "valor_precedente", "tendencia")


def local_time(spark, tables_dir, as_of=REPORT_AS_OF):
    s = L.series_summary(O.long_rows(_t(spark, tables_dir), default_params(as_of)))
    return s.select("unid", "series_id", "date", _local_time(F.col("date")).alias("fecha"))


# ---------------------------------------------------------------------------
# Per station
# ---------------------------------------------------------------------------

def _station_rows(spark, tables_dir, as_of):
    return stage(O.station_level_rows(_t(spark, tables_dir), default_params(as_of)))


def latest_by_station(spark, tables_dir, as_of=REPORT_AS_OF):
    return L.latest_by_station(_station_rows(spark, tables_dir, as_of))


def preceding_day_mean_station(spark, tables_dir, as_of=REPORT_AS_OF):
    return L.preceding_day_mean_station(_station_rows(spark, tables_dir, as_of)).select(
        "unid", "date", "valor", "valor_precedente")


def trend_station(spark, tables_dir, as_of=REPORT_AS_OF):
    return L.trend_by_station(_station_rows(spark, tables_dir, as_of)).select(
        "unid", "date", "valor", "valor_precedente", "tendencia")


def alert_levels(spark, tables_dir):
    return _alert_levels(_t(spark, tables_dir).alturas_alerta)


def alert_state(spark, tables_dir, as_of=REPORT_AS_OF):
    t = _t(spark, tables_dir)
    latest = L.latest_by_station(stage(O.station_level_rows(t, default_params(as_of))))
    return with_alert_state(latest, t.alturas_alerta).select("unid", "date", "valor", "est", "estado")


# ---------------------------------------------------------------------------
# Percentiles
# ---------------------------------------------------------------------------

def percentile_thresholds(spark, tables_dir):
    return P.thresholds(_t(spark, tables_dir).series_percentiles_ref)


def percentile_band(spark, tables_dir, as_of=REPORT_AS_OF):
    t = _t(spark, tables_dir)
    rows = stage(O.long_rows_full(t, default_params(as_of)))
    cand = L.latest_by_series(rows).join(t.estaciones.select("unid", "tabla"), "unid")
    return P.percentile_band(cand, t.series_percentiles_ref).select(
        "tabla", "unid", "series_id", "var_id", "valor", "percentil", "condicion")


def percentile_dictionary(spark, tables_dir, as_of=REPORT_AS_OF):
    t = _t(spark, tables_dir)
    return P.percentile_dictionary(t.series_percentiles_ref, O.long_rows(t, default_params(as_of)))


# ---------------------------------------------------------------------------
# Reports
# ---------------------------------------------------------------------------

def condition_report(spark, tables_dir, as_of=REPORT_AS_OF):
    """Condition of every named reach with default parameters (the flagship report)."""
    return C.condition_report(_t(spark, tables_dir), default_params(as_of))


def condition_report_params(spark, tables_dir, as_of=REPORT_AS_OF, **request):
    params = request_params(as_of, **request)
    return C.condition_report(_t(spark, tables_dir), params, with_variable=True)


def condition_layer(spark, tables_dir, as_of=REPORT_AS_OF):
    return C.as_layer(condition_report(spark, tables_dir, as_of))


def latest_layers(spark, tables_dir, as_of=REPORT_AS_OF):
    return C.latest_layers(condition_report(spark, tables_dir, as_of))


def reach_condition_map(spark, tables_dir, as_of=REPORT_AS_OF):
    return C.reach_condition_map(condition_report(spark, tables_dir, as_of))


def river_condition_counts(spark, tables_dir, as_of=REPORT_AS_OF):
    return C.river_condition_counts(condition_report(spark, tables_dir, as_of))


def level_report(spark, tables_dir, as_of=REPORT_AS_OF):
    return LV.level_report(_t(spark, tables_dir), default_params(as_of))


def level_report_params(spark, tables_dir, as_of=REPORT_AS_OF, **request):
    """The station level report for a requested time range, network and station type (validated first)."""
    params = request_params(as_of, **request)
    return LV.level_report(_t(spark, tables_dir), params)


def level_report_view(spark, tables_dir, as_of=REPORT_AS_OF):
    return LV.register_level_view(spark, _t(spark, tables_dir), default_params(as_of))


def state_counts_by_network(spark, tables_dir, as_of=REPORT_AS_OF):
    return LV.state_counts_by_network(level_report(spark, tables_dir, as_of))


# ---------------------------------------------------------------------------
# Loading and checking observations
# ---------------------------------------------------------------------------



def _checked(spark, tables_dir, as_of):
    t = _t(spark, tables_dir)
    return t, O.checked_observations(t.observaciones, t.valores_num, t.series, as_of)


def observations_load(spark, tables_dir, as_of=REPORT_AS_OF):
    """Validate observations, drop exact repeats, write clean and quarantined rows, and return the clean ones."""
    t, checked = _checked(spark, tables_dir, as_of)
    target = new_work_dir(spark, "observations-checked")
    O.write_checked_table(checked, target)
    return O.read_checked_table(spark, target)


def observations_quarantine(spark, tables_dir, as_of=REPORT_AS_OF):
    t, checked = _checked(spark, tables_dir, as_of)
    return O.quarantined_observations(checked, t.observaciones, t.valores_num)


def _stream_paths(spark, tables_dir, label):
    work = new_work_dir(spark, label)
    # As a pattern, the path may name one file or a folder of them.
    return ST.StreamPaths(source=f"{tables_dir.rstrip('/')}/{{observaciones.parquet}}", checkpoint=f"{work}/checkpoint",
                          target=f"{work}/table")


def observations_stream_load(spark, tables_dir, as_of=REPORT_AS_OF):
    """Stream the observation files through validation and deduplication into the clean table."""
    t = _t(spark, tables_dir)
    paths = _stream_paths(spark, tables_dir, "observations-stream")
    ST.load_observations_stream(spark, paths, t.valores_num, t.series, as_of)
    return ST.loaded_clean(spark, paths.target)


def latest_value_stream(spark, tables_dir, as_of=REPORT_AS_OF):
    t = _t(spark, tables_dir)
    paths = _stream_paths(spark, tables_dir, "latest-value-stream")
    ST.latest_value_stream(spark, paths, t.valores_num, as_of)
    return ST.read_latest_values(spark, paths.target).select("series_id", "last_time", "valor", "obs_id")


def alert_state_stream(spark, tables_dir, as_of=REPORT_AS_OF):
    t = _t(spark, tables_dir)
    paths = _stream_paths(spark, tables_dir, "alert-state-stream")
    ST.alert_state_stream(spark, paths, t.valores_num, t.series, t.alturas_alerta, as_of)
    return ST.read_alert_states(spark, paths.target).select("unid", "last_time", "valor", "est")


def daily_stats_stream(spark, tables_dir, as_of=REPORT_AS_OF):
    t = _t(spark, tables_dir)
    paths = _stream_paths(spark, tables_dir, "daily-stats-stream")
    ST.daily_stats_stream(spark, paths, t.valores_num, as_of)
    return ST.read_daily_stats(spark, paths.target)


def series_quality(spark, tables_dir, as_of=REPORT_AS_OF):
    t = _t(spark, tables_dir)
    return Q.series_quality(t.observaciones, t.valores_num, as_of)


def repeated_instants(spark, tables_dir):
    t = _t(spark, tables_dir)
    return Q.repeated_instants(t.observaciones, t.valores_num)


def late_observations(spark, tables_dir):
    return Q.late_observations(_t(spark, tables_dir).observaciones)


def stale_series(spark, tables_dir, as_of=REPORT_AS_OF):
    t = _t(spark, tables_dir)
    return Q.stale_series(t.series, t.observaciones, t.valores_num, as_of)


def stations_without_network(spark, tables_dir):
    t = _t(spark, tables_dir)
    return Q.stations_without_network(t.estaciones, t.redes)


def network_table_conflicts(spark, tables_dir):
    t = _t(spark, tables_dir)
    return Q.network_table_conflicts(t.redes, t.estaciones)


def alert_level_consistency(spark, tables_dir):
    t = _t(spark, tables_dir)
    return Q.alert_level_consistency(t.alturas_alerta, t.series)


def percentile_consistency(spark, tables_dir):
    t = _t(spark, tables_dir)
    return Q.percentile_consistency(t.series_percentiles_ref, t.series)


def threshold_coverage(spark, tables_dir, as_of=REPORT_AS_OF):
    t = _t(spark, tables_dir)
    return Q.threshold_coverage(O.long_rows(t, default_params(as_of)), t.series_percentiles_ref)


def reach_coverage(spark, tables_dir):
    t = _t(spark, tables_dir)
    return Q.reach_coverage(t.series, t.tramos, t.tramos_import)


def network_coverage(spark, tables_dir, as_of=REPORT_AS_OF):
    t = _t(spark, tables_dir)
    return Q.network_coverage(t.redes, t.estaciones, t.series, t.observaciones, t.valores_num, as_of)


# ---------------------------------------------------------------------------
# History
# ---------------------------------------------------------------------------

def _clean(spark, tables_dir, as_of):
    t = _t(spark, tables_dir)
    return t, H.clean_readings(t.observaciones, t.valores_num, as_of)


def daily_series_stats(spark, tables_dir, as_of=REPORT_AS_OF):
    return H.daily_series_stats(_clean(spark, tables_dir, as_of)[1])


def hourly_means(spark, tables_dir, as_of=REPORT_AS_OF):
    return H.hourly_means(_clean(spark, tables_dir, as_of)[1])


def daily_condition_history(spark, tables_dir, as_of=REPORT_AS_OF):
    t, clean = _clean(spark, tables_dir, as_of)
    return H.daily_condition_history(clean, t.series_percentiles_ref)


def alert_episodes(spark, tables_dir, as_of=REPORT_AS_OF):
    t, clean = _clean(spark, tables_dir, as_of)
    return H.alert_episodes(clean, t.series, t.alturas_alerta)


def flood_events(spark, tables_dir, as_of=REPORT_AS_OF):
    """Alert episodes of neighbouring stations joined into floods."""
    t, clean = _clean(spark, tables_dir, as_of)
    return FL.flood_events(H.alert_episodes(clean, t.series, t.alturas_alerta), t.alturas_alerta, t.tramos)


def level_spikes(spark, tables_dir, as_of=REPORT_AS_OF):
    """Level readings far off from those around them."""
    t, clean = _clean(spark, tables_dir, as_of)
    return SP.level_spikes(clean, t.series)


def max_daily_rise(spark, tables_dir, as_of=REPORT_AS_OF):
    t, clean = _clean(spark, tables_dir, as_of)
    return H.max_daily_rise(clean, t.series)


def series_gaps(spark, tables_dir, as_of=REPORT_AS_OF):
    return H.series_gaps(_clean(spark, tables_dir, as_of)[1])


def stations_reporting_approx(spark, tables_dir, as_of=REPORT_AS_OF):
    t, clean = _clean(spark, tables_dir, as_of)
    return H.stations_reporting_approx(clean, t.series)


def _history(spark, tables_dir):
    t = _t(spark, tables_dir)
    return t, P.history_values(t.observaciones, t.valores_num, t.series, HISTORY_END)


def percentile_thresholds_from_history(spark, tables_dir):
    return P.thresholds_from_history(_history(spark, tables_dir)[1])


def percentile_thresholds_approx(spark, tables_dir):
    return P.thresholds_approx(_history(spark, tables_dir)[1])


def series_percentile_drift(spark, tables_dir):
    """Stored thresholds against thresholds recomputed from history, to find outdated references."""
    t, hist = _history(spark, tables_dir)
    return P.threshold_drift(t.series_percentiles_ref, P.thresholds_from_history(hist))


def percentile_ref_refresh(spark, tables_dir):
    """Merge recomputed thresholds into a copy of the threshold table kept in the shared work folder."""
    t, hist = _history(spark, tables_dir)
    store = ThresholdTable(spark, new_work_dir(spark, "thresholds"))
    store.initialise(t.series_percentiles_ref, "initial")
    store.refresh(P.thresholds_from_history(hist).select("series_id", "percentil", "valor"), "refresh")
    return store.read()


# ---------------------------------------------------------------------------
# Warnings, and what was known when
# ---------------------------------------------------------------------------

def alert_notices_stream(spark, tables_dir):
    """Replay the reception log as a stream and return the log of alert state changes."""
    t = _t(spark, tables_dir)
    work = new_work_dir(spark, "alert-notices")
    return log_alert_notices(t, t.path("recepciones"), f"{work}/checkpoint", f"{work}/log", close=True)


def upstream_alerts(spark, tables_dir, as_of=REPORT_AS_OF):
    """Stations in alert or evacuation state upstream of every reach."""
    states = stage(level_report(spark, tables_dir, as_of).groupBy("unid").agg(F.max("est").alias("est")))
    return W.upstream_alerts(_t(spark, tables_dir).tramos, states)


def condition_revisions(spark, tables_dir, as_of=REPORT_AS_OF):
    """Days whose water condition was changed by readings that arrived after the day's end."""
    t, clean = _clean(spark, tables_dir, as_of)
    return A.condition_revisions(clean, t.recepciones, t.series_percentiles_ref)


def flood_travel_time(spark, tables_dir, as_of=REPORT_AS_OF):
    """Hours from each gauge to the next one downstream."""
    t, clean = _clean(spark, tables_dir, as_of)
    return W.flood_travel_time(t.tramos, t.series, H.hourly_means(clean))


def rating_curve(spark, tables_dir, as_of=REPORT_AS_OF):
    """Discharge as a power of level at each station."""
    t, clean = _clean(spark, tables_dir, as_of)
    return D.rating_curves(t.series, stored(H.hourly_means(clean)))


def discharge_verification(spark, tables_dir, as_of=REPORT_AS_OF):
    """Errors of computed and forecast discharges against observed ones."""
    t, clean = _clean(spark, tables_dir, as_of)
    return D.discharge_verification(t.series, stored(H.hourly_means(clean)))


def level_forecast(spark, tables_dir, as_of=REPORT_AS_OF):
    """Forecast and outcome of each level series' mean on the seven days before `as_of`."""
    t, clean = _clean(spark, tables_dir, as_of)
    last = as_of.date() - timedelta(days=1)
    return FC.level_forecast(stored(clean), t.series, last - timedelta(days=6), last)


def reporting_delay(spark, tables_dir):
    """How long the level and discharge readings of each network take to arrive."""
    t = _t(spark, tables_dir)
    return A.reporting_delay(t.redes, t.estaciones, O.series_of_kinds(t.series), t.observaciones, t.recepciones)


# ---------------------------------------------------------------------------
# Geometry
# ---------------------------------------------------------------------------

def longest_line(spark, tables_dir):
    return G.longest_line(_t(spark, tables_dir).tramos_import)


def reach_load(spark, tables_dir, target=None):
    """Build reach rows from the imported geometries, append them to the reach table `target` and return that table.

    Nothing is appended if a reach is in the table already. Without `target`, a new table in the work folder is filled.
    """
    t = _t(spark, tables_dir)
    rows = G.reach_rows(G.longest_line(t.tramos_import))
    if target is None:
        target = new_work_dir(spark, "reaches")
        spark.createDataFrame([], TABLES["tramos"]).write.mode("overwrite").parquet(target)
    G.append_reaches(rows, target, spark)
    return spark.read.schema(TABLES["tramos"]).parquet(target)


def reach_unique_check(spark, tables_dir):
    t = _t(spark, tables_dir)
    return G.reach_unique_check(t.tramos, t.tramos_import)


def reach_fk_check(spark, tables_dir):
    t = _t(spark, tables_dir)
    return G.reach_fk_check(t.tramos, t.estaciones, t.areas_pluvio)


def reach_geometry_check(spark, tables_dir):
    t = _t(spark, tables_dir)
    return G.reach_geometry_check(t.tramos, t.tramos_import)


def reach_length_check(spark, tables_dir):
    return G.reach_length_check(_t(spark, tables_dir).tramos)


def catchment_reach_summary(spark, tables_dir):
    t = _t(spark, tables_dir)
    return G.catchment_reach_summary(t.areas_pluvio, t.tramos)


def reach_downstream_path(spark, tables_dir):
    checkpoint_root(spark)
    return G.reach_downstream_path(_t(spark, tables_dir).tramos, spark)


def reach_upstream_tree(spark, tables_dir):
    """Per reach: the number of reaches draining into it and their total geodesic length."""
    checkpoint_root(spark)
    return G.reach_upstream(_t(spark, tables_dir).tramos, spark)


def reach_link_proposals(spark, tables_dir):
    """For each reach without a working downstream link, the nearest reach it could drain into."""
    return LP.link_proposals(_t(spark, tables_dir).tramos)


def station_reach_offset(spark, tables_dir):
    t = _t(spark, tables_dir)
    return G.station_reach_offset(t.estaciones, t.tramos)


# ---------------------------------------------------------------------------
# Classes, maps and exports
# ---------------------------------------------------------------------------

def percentile_classes(spark, tables_dir):
    return S.percentile_classes(_t(spark, tables_dir).series_percentiles_ref)


def state_classes(spark, tables_dir):
    return S.state_classes(S.percentile_classes(_t(spark, tables_dir).series_percentiles_ref))


def map_file_load(spark, path):
    """The features of the GeoJSON document at `path`, one a row, with the id and name that identify them."""
    whole = F.parse_json("feature")
    return read_feature_collection(spark, path).select(
        "pos", F.try_variant_get(whole, "$.properties.gid", "long").alias("gid"),
        F.try_variant_get(whole, "$.properties.nam", "string").alias("nam"), "feature")


def map_features_parse(spark, tables_dir):
    parsed = GJ.parse_features(_t(spark, tables_dir).mapa_features)
    M.log_missing_series(parsed)
    return parsed.select("pos", "series_id", "var_id", "has_series_id", "n_properties", "geometry_type", "n_points")


def reach_import_from_map(spark, tables_dir):
    """Reach import rows rebuilt from the reach map: one per feature, lines promoted to one-part multi-lines.

    The station of a feature is that of the series it names (NULL when it
    names none or an unknown one); the reach name is the TRAMOS property.
    """
    t = _t(spark, tables_dir)
    lines = GJ.import_line_features(t.mapa_features, {"series_id": ("series_id", "bigint"),
                                                      "tramos": ("TRAMOS", "string")})
    stations = t.series.select(F.col("id").alias("series_id"), "estacion_id")
    return lines.join(stations, "series_id", "left").select("pos", "estacion_id", "tramos", "geom_type", "geom")


def map_state(spark, tables_dir, as_of=REPORT_AS_OF):
    """Refresh the map features from the latest-value layers, write them as GeoJSON and return them.

    Fails on a feature without a match before anything is written.
    """
    t = _t(spark, tables_dir)
    layers = C.latest_layers(C.condition_report(t, default_params(as_of)))
    M.log_missing_series(GJ.parse_features(t.mapa_features))
    refreshed = stage(M.refresh_map(t.mapa_features, layers))
    GJ.write_features(refreshed.orderBy("pos").select("feature"), new_work_dir(spark, "reach-map-geojson"))
    return refreshed


def map_refresh_check(spark, tables_dir, as_of=REPORT_AS_OF):
    """Every map feature that the refresh would leave out or stop at, and why."""
    t = _t(spark, tables_dir)
    return M.refresh_faults(t.mapa_features, C.latest_layers(C.condition_report(t, default_params(as_of))))


def map_file_refresh(spark, map_path, levels_path, discharges_path, target):
    """Refresh the map at `map_path` from two latest-value layers, write it to the new file `target`, and return what it says.

    All files are GeoJSON FeatureCollections. Everything but the features' `valor` and `estado` stays as it is. Fails on a
    feature without a match before anything is written.
    """
    document = read_document(spark, map_path)
    levels, discharges = (GJ.read_layer_features(read_feature_collection(spark, path), layer)
                          for path, layer in ((levels_path, "alturas"), (discharges_path, "caudales")))
    M.log_missing_series(GJ.parse_features(document.features))
    refreshed = stored(M.refresh_map(document.features, levels.unionByName(discharges)).select("pos", "feature"))
    write_document(document._replace(features=refreshed), target)
    written = GJ.parse_features(read_feature_collection(spark, target))
    of_series = lambda name, kind: F.when(F.col("has_series_id"), F.try_variant_get("_v", f"$.properties.{name}", kind)).alias(name)
    return written.select("pos", "series_id", of_series("valor", "float"), of_series("estado", "string"), "n_properties")


def geojson_export(spark, tables_dir, as_of=REPORT_AS_OF):
    """Write the published condition layer as one GeoJSON feature per line; return the written lines."""
    layer = condition_layer(spark, tables_dir, as_of)
    target = new_work_dir(spark, "condition-layer-geojson")
    GJ.write_features(GJ.layer_features(layer, "geom_tramo", point="geom"), target)
    return spark.read.text(target).select(F.col("value").alias("feature"))


def condition_snapshot_merge(spark, tables_dir):
    """Store condition reports of three reference days (the last one run twice) and return the history."""
    t = _t(spark, tables_dir)
    history = ConditionHistory(spark, new_work_dir(spark, "condition-history"))
    runs = [datetime(2026, 11, 29, tzinfo=timezone.utc), datetime(2026, 11, 30, tzinfo=timezone.utc),
            REPORT_AS_OF, REPORT_AS_OF]
    for i, as_of in enumerate(runs):
        history.store(C.condition_report(t, default_params(as_of)), as_of, f"run{i:04d}")
    return history.read()


# Every job runnable as job(spark, tables_dir), in the order of the sections above.
ALL_JOBS = (
    "observations_long", "observations_params", "station_view", "variable_lookup", "series_summary",
    "series_timeseries", "latest_by_series", "preceding_day_mean", "trend", "local_time", "latest_by_station",
    "preceding_day_mean_station", "trend_station", "alert_levels", "alert_state", "percentile_thresholds",
    "percentile_band", "percentile_dictionary", "condition_report", "condition_report_params", "condition_layer",
    "latest_layers", "reach_condition_map", "river_condition_counts", "level_report", "level_report_params",
    "level_report_view",
    "state_counts_by_network", "observations_load", "observations_quarantine", "observations_stream_load",
    "latest_value_stream", "alert_state_stream", "daily_stats_stream", "series_quality", "repeated_instants",
    "late_observations", "stale_series", "stations_without_network", "network_table_conflicts",
    "alert_level_consistency", "percentile_consistency", "threshold_coverage", "reach_coverage", "network_coverage",
    "daily_series_stats", "hourly_means", "daily_condition_history", "alert_episodes", "flood_events", "level_spikes", "max_daily_rise",
    "series_gaps", "stations_reporting_approx", "percentile_thresholds_from_history",
    "percentile_thresholds_approx", "series_percentile_drift", "percentile_ref_refresh", "longest_line", "reach_load",
    "reach_unique_check", "reach_fk_check", "reach_geometry_check", "reach_length_check", "catchment_reach_summary",
    "reach_downstream_path", "reach_upstream_tree", "reach_link_proposals", "station_reach_offset", "percentile_classes", "state_classes",
    "alert_notices_stream", "upstream_alerts", "condition_revisions", "flood_travel_time", "rating_curve",
    "discharge_verification", "reporting_delay", "level_forecast", "map_refresh_check",
    "map_features_parse", "reach_import_from_map", "map_state", "geojson_export", "condition_snapshot_merge",
)
