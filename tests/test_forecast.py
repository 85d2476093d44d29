"""The level forecast beats persistence, and nothing read later can change it."""

from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from riverwatch import jobs
from riverwatch.operators.forecast import level_forecast
from tests.conftest import data_dir


def test_forecast_beats_persistence(spark):
    for scale in ("sf0.01", "sf0.1"):
        out = jobs.level_forecast(spark, data_dir(scale))
        error = lambda c: F.sqrt(F.avg((F.col(c) - F.col("observed")) ** 2))
        n, ours, persistence = out.agg(F.count(F.lit(1)), error("forecast"), error("persistence")).first()
        assert n >= 100 and ours < persistence
        assert out.where("forecast is null or isnan(forecast) or abs(forecast) = double('inf')").count() == 0


def test_later_readings_do_not_change_a_forecast(spark):
    t, clean = jobs._clean(spark, data_dir("sf0.01"), jobs.REPORT_AS_OF)
    first, day = date(2026, 11, 24), datetime(2026, 11, 27, tzinfo=timezone.utc)
    forecasts = lambda rows: {(r["series_id"], r["forecast"]) for r in level_forecast(
        rows, t.series, first, date(2026, 11, 30)).where("day = '2026-11-27'").collect()}
    later = F.when(F.col("timestart") >= F.lit(day), F.col("valor") * 7).otherwise(F.col("valor")).cast("float")
    expected = forecasts(clean)
    assert expected and forecasts(clean.withColumn("valor", later)) == expected
