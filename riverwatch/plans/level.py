"""Station level report: latest level, trend, alert state and levels, percentile band, recent series.

One row per (network table, station). Station level rows mix every level
series of the station: the latest instants come from each series, the
reading and the preceding-day mean from all level rows of the station.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverwatch.functions.values import local_time
from riverwatch.operators import latest as L
from riverwatch.operators.alerts import with_alert_state
from riverwatch.operators.observations import station_level_rows
from riverwatch.operators.percentiles import band_order, pick_first, with_band
from riverwatch.params import ReportParams
from riverwatch.session import stage
from riverwatch.sources.tables import Tables

LEVEL_REPORT_COLUMNS = ["unid", "fecha", "valor", "valor_precedente", "tendencia", "estado", "est", "condicion",
                        "nombre", "tabla", "geom", "geom_tramo", "cero_ign", "series_id", "var_id", "timeseries",
                        "nivel_de_alerta", "nivel_de_evacuacion", "nivel_de_aguas_bajas", "timestart", "timeend",
                        "rio", "percentil"]


def station_trend(rows: DataFrame) -> DataFrame:
    latest = L.latest_by_station(rows)
    return L.trend_by_station(rows, latest)


def level_report(t: Tables, params: ReportParams, via_view: bool = False, recompute: bool = False) -> DataFrame:
    """The report; with `recompute`, as a plan that holds no rows and reads the tables whenever it runs."""
    rows = station_level_rows(t, params, via_view, narrow_values=not recompute)
    if not recompute:
        rows = stage(rows)
    summary = L.series_summary(rows)
    series_text = L.series_timeseries(rows)
    states = with_alert_state(station_trend(rows), t.alturas_alerta)
    per_series = (summary.select("unid", "series_id", "var_id", "timestart", "timeend")
                  .join(series_text.select("unid", "series_id", "var_id",
                                           F.col("timeseries_json").alias("timeseries")),
                        ["unid", "series_id", "var_id"]))
    cand = states.join(per_series, "unid", "inner")
    cand = cand.join(t.estaciones.select("unid", "tabla"), "unid", "inner")
    banded = with_band(cand, t.series_percentiles_ref)
    chosen = pick_first(banded, ["tabla", "unid"],
                        band_order([F.col("series_id").asc(), F.col("date").desc()]))
    st = t.estaciones.select("unid", "nombre", "geom", "cero_ign", "rio")
    reach = t.tramos.select("unid", F.col("geom").alias("geom_tramo"))
    out = (chosen.join(st, "unid", "inner").join(reach, "unid", "inner")
           .withColumn("fecha", local_time(F.col("date")))
           .withColumn("condicion", F.concat(F.col("tendencia"), F.lit(":"), F.col("est")))
           .withColumn("nivel_de_alerta", F.col("nivel_de_alerta").cast("double"))
           .withColumn("nivel_de_evacuacion", F.col("nivel_de_evacuacion").cast("double"))
           .withColumn("nivel_de_aguas_bajas", F.col("nivel_de_aguas_bajas").cast("double")))
    return out.select(*LEVEL_REPORT_COLUMNS).orderBy("tabla", "unid")


def register_level_view(spark: SparkSession, t: Tables, params: ReportParams,
                        name: str = "ultimas_alturas_tramos") -> DataFrame:
    """Register the level report (stations read through the station view) as a temporary view, and read it.

    The view stores the plan, not rows, so every read recomputes it from the tables. `read_level_view` also sees files
    that were added to or replaced in the tables since.
    """
    level_report(t, params, via_view=True, recompute=True).createOrReplaceTempView(name)
    return read_level_view(spark, name)


def read_level_view(spark: SparkSession, name: str = "ultimas_alturas_tramos") -> DataFrame:
    """The report of the view over the tables' files as they are now."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def state_counts_by_network(report: DataFrame) -> DataFrame:
    per = report.groupBy("tabla", "est").agg(F.count(F.lit(1)).alias("n"))
    tot = report.groupBy("tabla").agg(F.count(F.lit(1)).alias("_total"))
    return per.join(tot, "tabla").select("tabla", "est", "n", (F.col("n") / F.col("_total")).alias("share"))
