"""Reach condition report: latest value, trend, percentile band, thresholds and recent series.

One row per (network table, station, series) for every named reach with a
level or discharge gauge. The long rows are aggregated per series with
partial aggregation; the latest instant is a one-row-per-series table joined
back, and the band lookup searches a small per-series threshold array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverwatch.functions.classes import range_class
from riverwatch.functions.values import local_time
from riverwatch.operators import latest as L
from riverwatch.operators.observations import long_rows_full, with_variable_name
from riverwatch.operators.ordering import positions
from riverwatch.operators.percentiles import percentile_band, percentile_dictionary
from riverwatch.params import ReportParams
from riverwatch.session import stage
from riverwatch.sources.tables import Tables

REPORT_COLUMNS = ["unid", "fecha", "valor", "valor_precedente", "tendencia", "nombre", "tabla", "geom", "geom_tramo",
                  "cero_ign", "series_id", "var_id", "timeseries", "timestart", "timeend", "rio", "percentil",
                  "condicion", "percentiles"]

# Published attributes of the map layer, in order, with their declared types.
LAYER_SCHEMA = [
    ("unid", "bigint"), ("fecha", "timestamp_ntz"), ("valor", "float"), ("valor_precedente", "decimal(38,2)"),
    ("tendencia", "string"), ("nombre", "string"), ("tabla", "string"),
    ("geom", "struct<lon:double,lat:double>"), ("geom_tramo", "array<array<array<double>>>"),
    ("cero_ign", "float"), ("series_id", "bigint"), ("var_id", "bigint"), ("timestart", "string"),
    ("timeend", "string"), ("rio", "string"), ("percentil", "int"), ("condicion", "string"),
    ("percentiles", "map<int,double>"),
]


def condition_candidates(t: Tables, rows: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """Latest readings of each series with preceding-day mean, trend and the station's table name.

    `dates` (latest valid instant per series) may come from the series summary, saving an aggregate.
    """
    if dates is None:
        dates = L.latest_instants(rows)
    latest = L.latest_readings(rows, dates).select(*L.SERIES_KEYS, "date", "valor")
    anchor = L.SERIES_KEYS + ["date"]
    stats = L.interval_stats(rows, latest.select(*anchor), L.SERIES_KEYS, anchor)
    cand = L.with_trend(latest.join(stats, anchor, "left"))
    stations = t.estaciones.select("unid", "tabla")
    return cand.join(stations, "unid", "inner")


def condition_report(t: Tables, params: ReportParams, with_variable: bool = False) -> DataFrame:
    rows = stage(long_rows_full(t, params))
    summary = L.series_summary(rows)
    series_text = L.series_timeseries(rows)
    band = percentile_band(condition_candidates(t, rows, summary.select(*L.SERIES_KEYS, "date")),
                           t.series_percentiles_ref)
    dictionary = percentile_dictionary(t.series_percentiles_ref, rows)
    st = t.estaciones.select("unid", "geom", "cero_ign", "rio")
    reach = t.tramos.select("unid", "nombre", F.col("geom").alias("geom_tramo"))
    out = (band.join(st, "unid", "inner")
           .join(reach, "unid", "inner")
           .join(summary.select(*L.SERIES_KEYS, "timestart", "timeend"), L.SERIES_KEYS, "inner")
           .join(series_text.select(*L.SERIES_KEYS, "timeseries"), L.SERIES_KEYS, "inner")
           .join(dictionary.select("series_id", "percentiles"), "series_id", "left")
           .withColumn("fecha", local_time(F.col("date"))))
    cols = list(REPORT_COLUMNS)
    if with_variable:
        out = with_variable_name(out, t)
        cols.insert(cols.index("var_id") + 1, "variable")
    return out.select(*cols).orderBy("tabla", "unid", "series_id")


def as_layer(report: DataFrame) -> DataFrame:
    """The report in its published form: 18 declared attributes, reach line as a one-part multi-line."""
    multi = F.when(F.col("geom_tramo").isNull(), F.lit(None)).otherwise(F.array(F.col("geom_tramo")))
    df = report.withColumn("geom_tramo", multi)
    return df.select(*[F.col(name).cast(typ).alias(name) for name, typ in LAYER_SCHEMA])


def latest_layers(report: DataFrame) -> DataFrame:
    """The level and discharge latest-value layers, positions in report order, no row cap."""
    layer = F.when(F.col("var_id") == 4, F.lit("caudales")).otherwise(F.lit("alturas"))
    df = report.select(layer.alias("layer"), "tabla", "unid", "series_id", "valor", "percentil")
    return positions(df, "layer", ["tabla", "unid", "series_id"]).select(
        "layer", "pos", "series_id", "valor", "percentil")


def reach_condition_map(report: DataFrame) -> DataFrame:
    clase, color = range_class(F.col("percentil"))
    return report.select("tabla", "unid", "series_id", "geom_tramo", "percentil", "condicion",
                         clase.alias("clase"), color.alias("color"))


def river_condition_counts(report: DataFrame) -> DataFrame:
    return (report.groupBy("rio", "var_id", "condicion", "tendencia")
            .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("unid").alias("n_stations")))
