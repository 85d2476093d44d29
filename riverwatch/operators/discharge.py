"""Discharge against level, and computed or forecast discharge against the observed one, from hourly means."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverwatch.operators.observations import discharge_series, level_series

MIN_POINTS = 3


def _paired(first: DataFrame, second: DataFrame, hourly: DataFrame, names: tuple[str, str], values: tuple[str, str]) -> DataFrame:
    """Means of every pair of series of one station in the hours that both have."""
    pairs = first.select(F.col("estacion_id").alias("unid"), F.col("id").alias(names[0])).join(
        second.select(F.col("estacion_id").alias("unid"), F.col("id").alias(names[1]), "proc_id"), "unid")
    one, other = (hourly.select(F.col("series_id").alias(name), "hour", F.col("mean").alias(value))
                  for name, value in zip(names, values, strict=True))
    return pairs.join(one, names[0]).join(other, [names[1], "hour"])


def _constant(value: str) -> Column:
    """Whether the greatest and least value of a group agree within 1e-9 of their size."""
    low, high = F.min(value), F.max(value)
    return high - low <= 1e-9 * F.greatest(F.abs(low), F.abs(high))


def rating_curves(series: DataFrame, hourly: DataFrame) -> DataFrame:
    """Discharge as a power of level, q = a * h^b, for each pair of series of a station: a line through the logarithms.

    Spark merges centred sums of squares, so long and nearly constant series keep their precision.
    """
    points = _paired(series.where(level_series(series)), series.where(discharge_series(series)), hourly,
                     ("level_series_id", "discharge_series_id"), ("h", "q")).where("h > 0 and q > 0")
    points = points.withColumns({"x": F.log("h"), "y": F.log("q")})
    fitted = points.groupBy("unid", "level_series_id", "discharge_series_id").agg(
        F.count(F.lit(1)).alias("n"), F.covar_pop("x", "y").alias("xy"), F.var_pop("x").alias("xx"), F.var_pop("y").alias("yy"),
        F.avg("x").alias("mean_x"), F.avg("y").alias("mean_y"), _constant("h").alias("flat_h"), _constant("q").alias("flat_q"))
    b = F.try_divide("xy", "xx")
    return fitted.where(F.col("n") >= MIN_POINTS).select(
        "unid", "level_series_id", "discharge_series_id", "n",
        F.when(~F.col("flat_h"), F.exp(F.col("mean_y") - b * F.col("mean_x"))).alias("a"), F.when(~F.col("flat_h"), b).alias("b"),
        F.when(~F.col("flat_h") & ~F.col("flat_q"), F.try_divide(F.col("xy") * F.col("xy"), F.col("xx") * F.col("yy"))).alias("r2"))


def discharge_verification(series: DataFrame, hourly: DataFrame) -> DataFrame:
    """How far computed (procedure 2) and forecast (3) discharges lie from those observed (1) at the same station.

    bias and rmse are in m³/s; nse, the Nash-Sutcliffe efficiency, is 1 for a perfect series and 0 for one that is no
    better than the observed mean.
    """
    discharge = series.where("var_id = 4 and unit_id = 10")
    hours = _paired(discharge.where("proc_id = 1"), discharge.where("proc_id in (2, 3)"), hourly,
                    ("observed_series_id", "series_id"), ("o", "s")).withColumn("error", F.col("s") - F.col("o"))
    scored = hours.groupBy("unid", "observed_series_id", "series_id", "proc_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("error").alias("bias"), F.avg(F.col("error") * F.col("error")).alias("square"),
        F.var_pop("o").alias("spread"), _constant("o").alias("flat"))
    return scored.select("unid", "observed_series_id", "series_id", "proc_id", "n", "bias", F.sqrt("square").alias("rmse"),
                         F.when(~F.col("flat"), 1 - F.try_divide("square", "spread")).alias("nse"))
