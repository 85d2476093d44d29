"""Long observation rows: networks ⋈ stations ⋈ series ⋈ observations ⋈ values ⋈ reaches.

The dimension side (networks, stations, series, reaches) is small next to the
observations; it is joined first so that Spark can broadcast it behind its
size check, and only series in scope reach the one large shuffle join of
observations with values on the observation id. The time window is a plain
predicate on `timestart`/`timeend` and is pushed into the Parquet scan.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverwatch.functions.values import ts_lit
from riverwatch.params import ReportParams
from riverwatch.sources.tables import Tables

LEVEL = "level"
DISCHARGE = "discharge"


def level_series(s: DataFrame) -> Column:
    """Observed water level in metres."""
    return (s["var_id"] == 2) & (s["proc_id"] == 1) & (s["unit_id"] == 11)


def discharge_series(s: DataFrame) -> Column:
    """Observed or computed discharge in m³/s."""
    return (s["var_id"] == 4) & s["proc_id"].isin(1, 2) & (s["unit_id"] == 10)


def series_of_kinds(series: DataFrame, kinds=(LEVEL, DISCHARGE)) -> DataFrame:
    cond = None
    for kind in kinds:
        c = level_series(series) if kind == LEVEL else discharge_series(series)
        cond = c if cond is None else (cond | c)
    return series.filter(cond)


def station_view(t: Tables) -> DataFrame:
    """Each station paired with every network publishing its table (exact text match)."""
    r = t.redes.select(F.col("id").alias("redid"), F.col("tabla_id"))
    e = t.estaciones.select(F.col("unid").alias("sitecode"), "tabla", "tipo")
    return (e.join(r, e["tabla"] == r["tabla_id"], "inner")
            .select("sitecode", "redid", "tipo"))


def station_networks(t: Tables, params: ReportParams, via_view: bool = False) -> DataFrame:
    """(unid, tabla) once per network that publishes the station, after the network and type filters.

    A NULL station type never passes, also with the 'any type' parameter.
    """
    if via_view:
        v = station_view(t)
        v = v.filter(F.col("redid").isNotNull() if params.all_networks else F.col("redid") == params.red_id)
        v = v.filter(F.col("tipo").isNotNull() if params.all_types else F.col("tipo") == params.tipo)
        e = t.estaciones.select("unid", "tabla")
        return v.join(e, v["sitecode"] == e["unid"]).select("unid", "tabla")
    r = t.redes
    r = r.filter(r["id"].isNotNull() if params.all_networks else r["id"] == params.red_id)
    e = t.estaciones
    e = e.filter(e["tipo"].isNotNull() if params.all_types else e["tipo"] == params.tipo)
    return (e.join(r.select("tabla_id"), e["tabla"] == r["tabla_id"], "inner")
            .select("unid", "tabla"))


def series_scope(t: Tables, params: ReportParams, kinds=(LEVEL, DISCHARGE), require_named_reach: bool = True,
                 via_view: bool = False) -> DataFrame:
    """Series in scope with their station, one row per series (network multiplicity kept apart)."""
    nets = station_networks(t, params, via_view).select("unid").distinct()
    reaches = t.tramos
    if require_named_reach:
        reaches = reaches.filter(reaches["nombre"].isNotNull())
    reaches = reaches.select(F.col("unid").alias("r_unid"))
    s = series_of_kinds(t.series, kinds).select(F.col("id").alias("series_id"),
                                               F.col("estacion_id").alias("unid"), "var_id")
    return (s.join(nets, "unid", "left_semi")
            .join(reaches, s["unid"] == reaches["r_unid"], "left_semi"))


def values_in_id_range(values: DataFrame, obs: DataFrame) -> DataFrame:
    """Values whose obs_id lies within the id range of `obs`: an exact superset for the join on the id.

    Observation ids grow as readings are loaded, so a time window of
    observations spans a narrow id range. Its bounds, found by one small
    aggregate over the already filtered observation scan, reach the Parquet
    scan of the values as literals; row-group statistics skip older values
    and only the rest enters the shuffle join.
    """
    lo, hi = obs.agg(F.min("id"), F.max("id")).first()
    if lo is None:
        return values.filter(F.lit(False))
    return values.filter(F.col("obs_id").between(lo, hi))


def long_rows_full(t: Tables, params: ReportParams, kinds=(LEVEL, DISCHARGE), require_named_reach: bool = True,
                   via_view: bool = False, narrow_values: bool = True) -> DataFrame:
    """Long rows with their network table name and observation id; every join multiplicity kept.

    `narrow_values` looks up the id range of the window's observations now; a plan that is kept for later readings
    must not.
    """
    scope = series_scope(t, params, kinds, require_named_reach, via_view)
    o = t.observaciones
    o = o.filter((o["timestart"] >= ts_lit(params.lo)) & (o["timeend"] <= ts_lit(params.hi)))
    o = o.join(scope, "series_id", "inner")
    v = values_in_id_range(t.valores_num, o) if narrow_values else t.valores_num
    rows = o.join(v, o["id"] == v["obs_id"], "inner")
    nets = station_networks(t, params, via_view)
    return (rows.join(nets, "unid", "inner")
            .select("unid", "tabla", o["id"].alias("obs_id"), "timestart", "series_id", "var_id", "valor"))


def long_rows(t: Tables, params: ReportParams, **kw) -> DataFrame:
    """Long level and discharge rows: unid, timestart, series_id, var_id, valor."""
    return long_rows_full(t, params, **kw).select("unid", "timestart", "series_id", "var_id", "valor")


def station_level_rows(t: Tables, params: ReportParams, via_view: bool = False,
                       narrow_values: bool = True) -> DataFrame:
    """Level rows of stations having a reach (named or not), with network multiplicity."""
    return long_rows_full(t, params, kinds=(LEVEL,), require_named_reach=False, via_view=via_view,
                          narrow_values=narrow_values)


def with_variable_name(rows: DataFrame, t: Tables) -> DataFrame:
    """Label rows with their variable's name; rows of an unknown variable are dropped."""
    names = t.var_nombres.select(F.col("id").alias("var_id"), F.col("nombre").alias("variable"))
    return rows.join(names, "var_id", "inner")


# ---------------------------------------------------------------------------
# Loading raw observations: validation and quarantine
# ---------------------------------------------------------------------------

REASONS = ("unknown_series", "no_value", "bad_interval", "future")


def checked_observations(obs: DataFrame, values: DataFrame, series: DataFrame, as_of: datetime) -> DataFrame:
    """Distinct observations with their value and the first failed check (NULL when all pass).

    Exact repeated rows count once. Series ids and value ids are checked by
    semi/outer joins, never collected.
    """
    o = obs.dropDuplicates(["id"])
    known = series.select(F.col("id").alias("s_id")).distinct()
    v = values.select("obs_id", "valor", F.lit(True).alias("has_value"))
    j = (o.join(known, o["series_id"] == known["s_id"], "left")
         .join(v, o["id"] == v["obs_id"], "left"))
    reason = (F.when(F.col("s_id").isNull(), F.lit("unknown_series"))
              .when(F.col("has_value").isNull(), F.lit("no_value"))
              .when(F.col("timeend").isNotNull() & (F.col("timeend") < F.col("timestart")), F.lit("bad_interval"))
              .when(F.col("timestart") > ts_lit(as_of), F.lit("future")))
    return j.select(o["id"].alias("obs_id"), "series_id", "timestart", "timeend", "valor", reason.alias("reason"))


def quarantined_observations(checked: DataFrame, obs: DataFrame, values: DataFrame) -> DataFrame:
    """Failed observations plus values that belong to no observation ('orphan_value')."""
    bad = checked.filter(F.col("reason").isNotNull()).select("obs_id", "series_id", "timestart", "timeend", "reason")
    ids = obs.select(F.col("id")).distinct()
    orphans = (values.join(ids, values["obs_id"] == ids["id"], "left_anti")
               .select("obs_id", F.lit(None).cast("bigint").alias("series_id"),
                       F.lit(None).cast("timestamp").alias("timestart"),
                       F.lit(None).cast("timestamp").alias("timeend"), F.lit("orphan_value").alias("reason")))
    return bad.unionByName(orphans)


def write_checked_table(checked: DataFrame, path: str) -> None:
    """Write checked observations in one pass: `status=clean` and, with their reason, `status=quarantined`.

    Both parts are partitioned by UTC day, so reports can prune by date. Rows are range-partitioned by (status, day,
    id): a busy day is split over several tasks and quiet days share one, and adaptive execution sizes the partitions,
    so files stay near the target size at any volume.
    """
    (checked.withColumn("status", F.when(F.col("reason").isNull(), "clean").otherwise("quarantined"))
     .withColumn("day", F.to_date("timestart"))
     .repartitionByRange("status", "day", "obs_id")
     .write.mode("overwrite").partitionBy("status", "day").parquet(path))


def read_checked_table(spark: SparkSession, path: str, status: str = "clean") -> DataFrame:
    """The clean or the quarantined observations that `write_checked_table` wrote."""
    fields = "obs_id long, series_id long, timestart timestamp, timeend timestamp, valor float, reason string"
    rows = spark.read.schema(f"{fields}, status string, day date").parquet(path).where(F.col("status") == status)
    return rows.drop("status", "day", *(["reason"] if status == "clean" else []))
