"""Alert, evacuation and low-water levels of stations, and the alert state of a reading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverwatch.functions.classes import alert_code, alert_label


def alert_levels(alturas: DataFrame) -> DataFrame:
    """One row per station with levels: greatest value per exact code ('a', 'e', 'b') as FLOAT."""
    def level(code):
        return F.max(F.when(F.col("estado") == code, F.col("valor"))).cast("float")
    return (alturas.groupBy("unid")
            .agg(level("a").alias("nivel_de_alerta"), level("e").alias("nivel_de_evacuacion"),
                 level("b").alias("nivel_de_aguas_bajas"), F.count(F.lit(1)).alias("n_rows")))


def with_alert_state(readings: DataFrame, alturas: DataFrame) -> DataFrame:
    """Attach est / estado (and the levels) to readings keyed by station `unid`."""
    lv = alert_levels(alturas)
    j = readings.join(lv, "unid", "left")
    code = alert_code(F.col("valor"), F.col("nivel_de_evacuacion"), F.col("nivel_de_alerta"),
                      F.col("nivel_de_aguas_bajas"), F.col("n_rows").isNotNull())
    return j.withColumn("est", code).withColumn("estado", alert_label(F.col("est")))
