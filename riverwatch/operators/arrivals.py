"""What was known when: readings by the moment at which they arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverwatch.functions.classes import condition
from riverwatch.operators.ordering import running_totals
from riverwatch.operators.percentiles import band_match, threshold_arrays
from riverwatch.session import stored

# Observations and receptions that one task brings together.
TASK_ROWS = 1_000_000


def first_arrivals(receptions: DataFrame) -> DataFrame:
    """(obs_id, arrived): an observation arrives when it is first received."""
    return receptions.groupBy("obs_id").agg(F.min("recibido").alias("arrived"))


def condition_revisions(clean: DataFrame, receptions: DataFrame, ref: DataFrame) -> DataFrame:
    """Days whose water condition, as known when the day ended, was changed or first supplied by late readings.

    Both states of knowledge come from one aggregate: a day's last reading of all that arrived, and of those that arrived
    by its end. Observations that were never received count in neither.
    """
    known = clean.join(ref.select("series_id").distinct(), "series_id", "left_semi")
    known = known.join(first_arrivals(receptions), F.col("id") == F.col("obs_id")).withColumn("day", F.to_date("timestart"))
    reading = F.struct("timestart", "id", "valor")
    in_time = F.col("arrived") <= F.date_add("day", 1).cast("timestamp")
    days = known.groupBy("series_id", "day").agg(
        F.max(F.when(in_time, reading))["valor"].alias("valor_then"), F.max(reading)["valor"].alias("valor_now"))
    days = days.join(threshold_arrays(ref), "series_id", "left")
    for when in ("then", "now"):
        days = days.withColumn(f"percentil_{when}", band_match(F.col(f"valor_{when}"), F.col("bands"))["percentil"])
        days = days.withColumn(f"condicion_{when}", condition(F.col(f"percentil_{when}")))
    changed = F.col("valor_then").isNull() | ~F.col("percentil_then").eqNullSafe(F.col("percentil_now"))
    return days.where(changed).select("series_id", "day", *(f"{c}_{when}" for when in ("then", "now")
                                                            for c in ("valor", "percentil", "condicion")))


def reporting_delay(networks: DataFrame, stations: DataFrame, series: DataFrame, obs: DataFrame, receptions: DataFrame) -> DataFrame:
    """Per network, how long the readings of its `series` take to arrive: median, 95th percentile, and number over a day.

    Delays are counted by value and ranked over many tasks, so a network with most of the readings is no bottleneck.
    """
    tables = series.select(F.col("id").alias("series_id"), F.col("estacion_id").alias("unid")).join(
        stations.select("unid", "tabla"), "unid").join(networks.select(F.col("tabla_id").alias("tabla")).distinct(), "tabla")
    unknown = lambda kind, name: F.lit(None).cast(kind).alias(name)
    events = obs.select("id", "series_id", "timestart", unknown("timestamp", "recibido")).union(receptions.where("obs_id is not null").select(
        "obs_id", unknown("long", "series_id"), unknown("timestamp", "timestart"), "recibido"))
    # Parted by id before anything is grouped, so no task holds more than its share, however large the tables.
    seen = events.repartition(1 + (obs.count() + receptions.count()) // TASK_ROWS, "id").groupBy("id").agg(
        F.first("series_id", True).alias("series_id"), F.first("timestart", True).alias("timestart"), F.min("recibido").alias("arrived"))
    delay = F.unix_micros("arrived") - F.unix_micros("timestart")
    delays = stored(seen.join(tables.select("series_id", "tabla"), "series_id")
                    .groupBy("tabla", delay.alias("delay")).agg(F.count(F.lit(1)).alias("rows")))
    ranked = running_totals(delays.where("delay is not null"), "tabla", ["delay"], "rows")
    at = lambda percent: F.min(F.when(F.col("upto") * 100 >= F.col("n") * percent, F.col("delay"))) / 3.6e9
    quantiles = ranked.groupBy("tabla").agg(at(50).alias("median_hours"), at(95).alias("p95_hours"))
    totals = delays.groupBy("tabla").agg(
        F.sum("rows").alias("n_obs"), F.sum(F.when(F.col("delay").isNull(), F.col("rows"))).alias("n_unlogged"),
        F.sum(F.when(F.col("delay") > 24 * 3_600_000_000, F.col("rows"))).alias("n_over_day"))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return networks.join(totals.join(quantiles, "tabla", "left"), F.col("tabla_id") == F.col("tabla"), "left").select(
        "id", "tabla_id", count("n_obs"), count("n_unlogged"), "median_hours", "p95_hours", count("n_over_day"))
