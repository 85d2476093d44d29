"""Analytics over the whole observation history, from clean readings.

Clean readings are distinct observation ids with a finite value other than
the placeholder, not stamped after the reporting instant. Ordered
operations over a series (gaps, 24-hour rises, alert episodes) are cut into
per-day chunks so that a series with most of the rows is still spread over
many tasks; only small per-day or per-run summaries are ordered per series.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverwatch.functions.classes import condition
from riverwatch.functions.values import is_clean, ts_lit
from riverwatch.operators.observations import level_series
from riverwatch.operators.percentiles import band_match, threshold_arrays

MICROS_PER_DAY = 86400 * 1_000_000


def clean_readings(obs: DataFrame, values: DataFrame, as_of: datetime) -> DataFrame:
    """(id, series_id, timestart, valor) of clean readings; exact repeated rows count once."""
    o = (obs.filter(F.col("timestart") <= ts_lit(as_of))
         .select("id", "series_id", "timestart").dropDuplicates(["id"]))
    v = values.filter(is_clean(F.col("valor")))
    return o.join(v, o["id"] == v["obs_id"]).select("id", "series_id", "timestart", "valor")


def daily_series_stats(clean: DataFrame) -> DataFrame:
    return (clean.groupBy("series_id", F.to_date("timestart").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), F.min("valor").alias("min"), F.max("valor").alias("max"),
                 F.avg(F.col("valor").cast("double")).alias("mean"),
                 F.min("timestart").alias("first_time"), F.max("timestart").alias("last_time")))


def hourly_means(clean: DataFrame) -> DataFrame:
    return (clean.groupBy("series_id", F.date_trunc("hour", "timestart").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("valor").cast("double")).alias("mean")))


def daily_condition_history(clean: DataFrame, ref: DataFrame) -> DataFrame:
    """Percentile band of each series' last clean reading of each UTC day (ties: greatest id)."""
    c = clean.join(ref.select("series_id").distinct(), "series_id", "left_semi")
    last = (c.groupBy("series_id", F.to_date("timestart").alias("day"))
            .agg(F.max(F.struct("timestart", "id", "valor")).alias("_l"))
            .select("series_id", "day", F.col("_l")["valor"].alias("valor")))
    j = last.join(threshold_arrays(ref), "series_id", "left")
    m = band_match(F.col("valor"), F.col("bands"))
    return j.select("series_id", "day", "valor", m["percentil"].alias("percentil")).withColumn(
        "condicion", condition(F.col("percentil")))


def series_gaps(clean: DataFrame, min_hours: float = 24.0) -> DataFrame:
    """Gaps longer than `min_hours` between consecutive distinct clean instants of a series.

    Within one UTC day no gap exceeds a day, so for the default bound only the
    last instant of a day and the first instant of the next day with readings
    can enclose a gap; the scan runs over per-day summaries.
    """
    days = (clean.groupBy("series_id", F.to_date("timestart").alias("_day"))
            .agg(F.min("timestart").alias("_first"), F.max("timestart").alias("_last")))
    w = Window.partitionBy("series_id").orderBy("_day")
    j = days.withColumn("gap_start", F.lag("_last").over(w)).filter(F.col("gap_start").isNotNull())
    hours = (F.unix_micros("_first") - F.unix_micros("gap_start")) / F.lit(3600e6)
    out = j.select("series_id", "gap_start", F.col("_first").alias("gap_end"), hours.alias("hours"))
    if min_hours < 24.0:
        raise ValueError("gaps shorter than a day need instant-level scanning")
    return out.filter(F.col("hours") > F.lit(min_hours))


def level_series_ids(series: DataFrame) -> DataFrame:
    return series.filter(level_series(series)).select(F.col("id").alias("series_id"), F.col("estacion_id").alias("unid"))


def max_daily_rise(clean: DataFrame, series: DataFrame) -> DataFrame:
    """Steepest rise v(t2) - v(t1) with t1 < t2 <= t1 + 24 h per level series (ties: earliest t2, then t1).

    Each reading is placed in the chunk of its own UTC day and copied, moved
    by 24 hours, into the next day's chunk. The earlier readings within 24
    hours of a t2 are then those before it on its own day and the moved ones
    not before it, so two running minima find the lowest in linear time.
    """
    c = clean.join(level_series_ids(series).select("series_id"), "series_id", "left_semi")
    c = c.select("series_id", "timestart", F.col("valor").cast("double").alias("valor"),
                 F.to_date("timestart").alias("_day"))
    us = F.unix_micros("timestart")
    own = c.withColumns({"_chunk": F.col("_day"), "_us": us, "_own": F.lit(True)})
    moved = c.withColumns({"_chunk": F.date_add("_day", 1), "_us": us + MICROS_PER_DAY, "_own": F.lit(False)})
    chunk, start = Window.partitionBy("series_id", "_chunk"), Window.unboundedPreceding
    reading = F.struct(F.col("valor").alias("v"), F.col("timestart").alias("t"))
    same_day = F.min(F.when(F.col("_own"), reading)).over(chunk.orderBy("_us").rangeBetween(start, -1))
    day_before = F.min(F.when(~F.col("_own"), reading)).over(
        chunk.orderBy(F.desc("_us")).rangeBetween(start, Window.currentRow))
    pairs = (own.unionByName(moved).withColumns({"_same": same_day, "_before": day_before})
             .withColumn("_b", F.least("_same", "_before")).filter(F.col("_own") & F.col("_b").isNotNull())
             .select("series_id", (F.col("valor") - F.col("_b")["v"]).alias("rise"),
                     F.col("_b")["t"].alias("t1"), F.col("timestart").alias("t2")))
    # Greatest rise, then earliest t2, then earliest t1: maximise (rise, -t2, -t1).
    key = F.struct(F.col("rise"), (-F.unix_micros("t2")).alias("nt2"), (-F.unix_micros("t1")).alias("nt1"),
                   F.col("t1"), F.col("t2"))
    g = pairs.groupBy("series_id").agg(F.max(key).alias("_k"))
    return g.select("series_id", F.col("_k")["rise"].alias("max_rise"), F.col("_k")["t1"].alias("t1"),
                    F.col("_k")["t2"].alias("t2"))


def alarm_levels(alturas: DataFrame) -> DataFrame:
    """(unid, A): greatest alert level of each station that has one."""
    return (alturas.groupBy("unid").agg(F.max(F.when(F.col("estado") == "a", F.col("valor"))).alias("A"))
            .filter(F.col("A").isNotNull()))


def alert_episodes(clean: DataFrame, series: DataFrame, alturas: DataFrame) -> DataFrame:
    """Maximal runs of consecutive clean readings at or above the station's alert level.

    Runs are first found inside per-(series, hour) chunks, so even a series
    reporting every millisecond orders at most an hour of readings in one
    task; runs touching a chunk edge are then stitched across consecutive
    chunks with readings, over a table of runs rather than of readings.
    """
    s = level_series_ids(series).join(alarm_levels(alturas), "unid")
    r = clean.join(s, "series_id").withColumn("_chunk", F.date_trunc("hour", "timestart")).withColumn(
        "_above", F.col("valor").cast("double") >= F.col("A"))
    wd = Window.partitionBy("series_id", "_chunk").orderBy("timestart", "id")
    r = (r.withColumn("_prev_above", F.lag("_above").over(wd))
         .withColumn("_start", F.col("_above") & ~F.coalesce(F.col("_prev_above"), F.lit(False)))
         .withColumn("_run", F.sum(F.col("_start").cast("int")).over(wd)))
    runs = (r.filter("_above").groupBy("series_id", "unid", "_chunk", "_run")
            .agg(F.min(F.struct("timestart", "id")).alias("_s"), F.max(F.struct("timestart", "id")).alias("_e"),
                 F.count(F.lit(1)).alias("n"), F.max("valor").alias("peak")))
    edges = r.groupBy("series_id", "_chunk").agg(
        F.min(F.struct("timestart", "id")).alias("_dfirst"), F.max(F.struct("timestart", "id")).alias("_dlast"))
    wchunks = Window.partitionBy("series_id").orderBy("_chunk")
    edges = edges.withColumn("_prev_chunk", F.lag("_chunk").over(wchunks))
    runs = runs.join(edges, ["series_id", "_chunk"])
    runs = (runs.withColumn("_at_start", F.col("_s") == F.col("_dfirst"))
            .withColumn("_at_end", F.col("_e") == F.col("_dlast")))
    wr = Window.partitionBy("series_id").orderBy("_chunk", "_run")
    runs = (runs.withColumn("_prev_end", F.lag("_at_end").over(wr))
            .withColumn("_prev_run_chunk", F.lag("_chunk").over(wr)))
    joins_prev = (F.col("_at_start") & F.coalesce(F.col("_prev_end"), F.lit(False))
                  & (F.col("_prev_run_chunk") == F.col("_prev_chunk")))
    runs = runs.withColumn("_episode", F.sum((~joins_prev).cast("int")).over(wr))
    ep = runs.groupBy("series_id", "unid", "_episode").agg(
        F.min("_s").alias("_s"), F.max("_e").alias("_e"), F.sum("n").alias("n"), F.max("peak").alias("peak"))
    return ep.select("series_id", "unid", F.col("_s")["timestart"].alias("start_time"),
                     F.col("_e")["timestart"].alias("end_time"), F.col("n").cast("bigint").alias("n"), "peak")


def stations_reporting_approx(clean: DataFrame, series: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct stations with a clean reading per UTC day (HyperLogLog++, relative error `rsd`)."""
    s = series.select(F.col("id").alias("series_id"), "estacion_id")
    j = clean.join(s, "series_id")
    return (j.groupBy(F.to_date("timestart").alias("day"))
            .agg(F.approx_count_distinct("estacion_id", rsd).cast("bigint").alias("n_stations")))
