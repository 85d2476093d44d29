"""Labels and map style classes of the percentile bands and map states in use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverwatch.functions.classes import OPEN_BAND_PERCENTILE, condition, map_state, range_class, state_colour


def percentile_classes(ref: DataFrame) -> DataFrame:
    """Every percentile in use (plus the open band and NULL) with its report, map and style labels."""
    spark = ref.sparkSession
    extra = spark.createDataFrame([(OPEN_BAND_PERCENTILE,), (None,)], "percentil int")
    p = ref.select("percentil").unionByName(extra).distinct()
    clase, color = range_class(F.col("percentil"))
    return p.select("percentil", condition(F.col("percentil")).alias("condicion"),
                    map_state(F.col("percentil")).alias("estado_mapa"), clase.alias("clase"), color.alias("color"))


def state_classes(classes: DataFrame) -> DataFrame:
    s = classes.select("estado_mapa").distinct()
    return s.select("estado_mapa", F.upper("estado_mapa").alias("label"),
                    state_colour(F.col("estado_mapa")).alias("color"),
                    (F.col("estado_mapa") != F.lit("")).alias("visible"))
