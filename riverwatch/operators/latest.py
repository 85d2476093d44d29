"""Per-series summaries, latest readings and preceding-day means over long rows.

Everything here is a grouped aggregate with map-side partial aggregation, so a
series holding a large share of the rows is combined on many tasks before its
single final row is formed. The latest instant of each series is a small table
(one row per series) joined back to the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverwatch.functions.classes import trend
from riverwatch.functions.values import as_decimal, is_infinite, is_valid, iso_text, two_decimal_text

SERIES_KEYS = ["unid", "series_id", "var_id"]
DAY = 86400


def latest_instants(rows: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Greatest timestart with a valid value, per series; series without one are absent."""
    valid = is_valid(F.col("valor"))
    return (rows.groupBy(*keys)
            .agg(F.max(F.when(valid, F.col("timestart"))).alias("date"))
            .filter(F.col("date").isNotNull()))


def series_summary(rows: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Latest valid instant, first/last valid instants as UTC text and the number of valid rows."""
    valid_rows = rows.filter(is_valid(F.col("valor")))
    return (valid_rows.groupBy(*keys)
            .agg(F.max("timestart").alias("date"),
                 F.min("timestart").alias("_first"),
                 F.count(F.lit(1)).alias("n_valid"))
            .select(*keys, "date", iso_text(F.col("_first")).alias("timestart"),
                    iso_text(F.col("date")).alias("timeend"), "n_valid"))


def series_timeseries(rows: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Ordered [time text, two-decimal text] pairs of the valid rows of each series.

    Built in two levels: pairs are first collected and sorted per series and UTC
    day, then the sorted day chunks are ordered and concatenated per series, so
    no task sorts a whole series.
    """
    pairs = (rows.filter(is_valid(F.col("valor")))
             .select(*keys, F.to_date("timestart").alias("_day"),
                     F.struct(F.col("timestart").alias("t"), two_decimal_text(F.col("valor")).alias("v")).alias("p")))
    chunks = (pairs.groupBy(*keys, "_day")
              .agg(F.array_sort(F.collect_list("p")).alias("ps")))
    merged = (chunks.groupBy(*keys)
              .agg(F.array_sort(F.collect_list(F.struct(F.col("_day").alias("d"), F.col("ps")))).alias("cs")))
    flat = F.flatten(F.transform(F.col("cs"), lambda c: c["ps"]))
    ts = F.transform(flat, lambda p: F.array(iso_text(p["t"]), p["v"]))
    return (merged.select(*keys, ts.alias("timeseries"))
            .select(*keys, "timeseries", F.to_json("timeseries").alias("timeseries_json"),
                    F.size("timeseries").alias("n_points")))


def latest_readings(rows: DataFrame, dates: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Every row of a series at its latest valid instant, whatever its value, repeats kept."""
    j = rows.join(dates.select(*keys, "date"), keys, "inner")
    return j.filter(F.col("timestart") == F.col("date"))


def interval_stats(rows: DataFrame, anchors: DataFrame, keys, anchor_keys) -> DataFrame:
    """Mean of values in (date - 2 days, date - 1 day] per anchor, rounded to two decimals.

    `anchors` holds the anchor instants (`date`) keyed by `anchor_keys`; rows are
    matched on `keys`. The mean is NULL when the interval holds no non-NULL
    value or holds a NaN or infinite value; `interval_has_nan` tells whether a
    NaN was seen.
    """
    a = anchors.select(*anchor_keys).distinct()
    j = rows.join(a, keys, "inner").filter(
        (F.col("timestart") <= F.col("date") - F.expr("INTERVAL 1 DAY"))
        & (F.col("timestart") > F.col("date") - F.expr("INTERVAL 2 DAYS")))
    bad = F.isnan("valor") | is_infinite(F.col("valor"))
    agg = (j.groupBy(*anchor_keys)
           .agg(F.avg(as_decimal(F.col("valor"))).alias("_mean"),
                F.max(F.when(bad, F.lit(1)).otherwise(F.lit(0))).alias("_bad"),
                F.max(F.when(F.isnan("valor"), F.lit(1)).otherwise(F.lit(0))).alias("_nan")))
    out = agg.select(*anchor_keys,
                     F.when(F.col("_bad") == 1, F.lit(None)).otherwise(F.round("_mean", 2))
                     .cast("decimal(38,2)").alias("valor_precedente"),
                     (F.col("_nan") == 1).alias("interval_has_nan"))
    return a.join(out, anchor_keys, "left").select(
        *anchor_keys, "valor_precedente", F.coalesce("interval_has_nan", F.lit(False)).alias("interval_has_nan"))


def with_trend(df: DataFrame) -> DataFrame:
    return df.withColumn("tendencia", trend(F.col("valor"), F.col("valor_precedente"), F.col("interval_has_nan")))


# ---------------------------------------------------------------------------
# Series keyed reports (condition report)
# ---------------------------------------------------------------------------

def latest_by_series(rows: DataFrame) -> DataFrame:
    dates = latest_instants(rows)
    return latest_readings(rows, dates).select(*SERIES_KEYS, "date", "valor")


def preceding_day_mean(rows: DataFrame, latest: DataFrame | None = None) -> DataFrame:
    """Distinct latest readings of each series with the mean of the series 24–48 h earlier."""
    if latest is None:
        latest = latest_by_series(rows)
    distinct_latest = latest.select(*SERIES_KEYS, "date", "valor").distinct()
    stats = interval_stats(rows, distinct_latest, SERIES_KEYS, SERIES_KEYS + ["date"])
    return distinct_latest.join(stats, SERIES_KEYS + ["date"], "left")


def trend_by_series(rows: DataFrame) -> DataFrame:
    return with_trend(preceding_day_mean(rows))


# ---------------------------------------------------------------------------
# Station keyed reports (level report)
# ---------------------------------------------------------------------------

def latest_by_station(station_rows: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """Distinct (unid, date, valor): a level series' latest valid instant read at the station.

    The value may come from any level series of the station at that instant.
    """
    if dates is None:
        dates = latest_instants(station_rows)
    station_dates = dates.select(F.col("unid").alias("_d_unid"), "date").distinct()
    r = station_rows.select("unid", "timestart", "valor")
    j = r.join(station_dates, (F.col("unid") == F.col("_d_unid")) & (F.col("timestart") == F.col("date")))
    return j.select("unid", "date", "valor").distinct()


def preceding_day_mean_station(station_rows: DataFrame, latest: DataFrame | None = None) -> DataFrame:
    if latest is None:
        latest = latest_by_station(station_rows)
    stats = interval_stats(station_rows.select("unid", "timestart", "valor"),
                           latest.select("unid", "date"), ["unid"], ["unid", "date"])
    return latest.join(stats, ["unid", "date"], "left")


def trend_by_station(station_rows: DataFrame, latest: DataFrame | None = None) -> DataFrame:
    return with_trend(preceding_day_mean_station(station_rows, latest))
