"""Next day's mean level of every series, forecast from what was known before the day began."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverwatch.operators.history import level_series_ids


def _known_before(clean: DataFrame) -> DataFrame:
    """Per series and day with readings, what a forecast for the next day may use.

    `late` is how far the day's last reading lies from the day's mean, and `rise` how far the mean from the day before's.
    """
    days = clean.groupBy("series_id", F.to_date("timestart").alias("day")).agg(
        F.avg(F.col("valor").cast("double")).alias("mean"), F.max(F.struct("timestart", "id", "valor"))["valor"].cast("double").alias("last"))
    before = days.select("series_id", F.date_add("day", 1).alias("day"), F.col("mean").alias("earlier"))
    return days.join(before, ["series_id", "day"], "left").select(
        "series_id", "day", "mean", (F.col("last") - F.col("mean")).alias("late"),
        F.coalesce(F.col("mean") - F.col("earlier"), F.lit(0.0)).alias("rise"))


def _weights(pairs: DataFrame) -> tuple[float, float]:
    """Least-squares weights of `late` and `rise` for the change to the next day's mean, over all series together.

    Series are scaled by their own changes, so that no large river outweighs the others.
    """
    scale = pairs.groupBy("series_id").agg(F.sqrt(F.avg(F.col("change") ** 2 + F.col("late") ** 2 + F.col("rise") ** 2)).alias("size"))
    scaled = pairs.join(scale.where("size > 0"), "series_id")
    part = lambda a, b: F.sum(F.col(a) * F.col(b) / F.col("size") ** 2)
    ll, rr, lr, lc, rc = scaled.agg(part("late", "late"), part("rise", "rise"), part("late", "rise"), part("late", "change"),
                                    part("rise", "change")).first()
    bound = (ll or 0.0) * (rr or 0.0) - (lr or 0.0) ** 2
    if not bound > 1e-9 * (ll or 0.0) * (rr or 0.0):
        return (lc / ll if ll else 0.0), 0.0
    return (lc * rr - rc * lr) / bound, (rc * ll - lc * lr) / bound


def level_forecast(clean: DataFrame, series: DataFrame, first: date, last: date) -> DataFrame:
    """Forecasts for the days from `first` to `last`, beside persistence (the day before's mean) and what was observed.

    The river's movement at the end of a day goes on into the next one. How strongly, is learned from all series' days
    before `first`; a forecast for a day uses no reading of that day or later.
    """
    known = _known_before(clean.join(level_series_ids(series), "series_id", "left_semi"))
    outcome = known.select("series_id", "day", F.col("mean").alias("observed"))
    pairs = known.withColumn("day", F.date_add("day", 1)).join(outcome, ["series_id", "day"])
    late, rise = _weights(pairs.where(F.col("day") < F.lit(first)).withColumn("change", F.col("observed") - F.col("mean")))
    # Sums of doubles depend on their order in the last digits, which rounding hides.
    forecast: Column = F.round(F.col("mean") + late * F.col("late") + rise * F.col("rise"), 9)
    return pairs.where(F.col("day").between(F.lit(first), F.lit(last))).select(
        "series_id", "day", forecast.alias("forecast"), F.col("mean").alias("persistence"), "observed")
