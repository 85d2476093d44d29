"""Expressions over reading values and instants."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")
# Readings carry this number when the gauge had no value to report.
PLACEHOLDER = -9999.0
# Precision used to hold a FLOAT reading read as its shortest decimal text.
DECIMAL_TYPE = "decimal(38,12)"
# UTC text of an instant with milliseconds, e.g. 2026-11-30T23:51:37.574Z.
ISO_MILLIS = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def ts_lit(value: datetime) -> Column:
    """A timestamp literal for a UTC instant (naive datetimes are taken as UTC)."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    text = value.astimezone(timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f+00:00")
    return F.lit(text).cast("timestamp")


def is_valid(valor: Column) -> Column:
    """A usable reading: not NULL and not NaN (infinities and placeholders count)."""
    return valor.isNotNull() & ~F.isnan(valor)


def is_clean(valor: Column) -> Column:
    """A clean reading: finite and not the placeholder value."""
    return (valor.isNotNull() & ~F.isnan(valor) & (valor != F.lit(INF)) & (valor != F.lit(-INF))
            & (valor != F.lit(PLACEHOLDER)))


def is_infinite(valor: Column) -> Column:
    return (valor == F.lit(INF)) | (valor == F.lit(-INF))


def as_decimal(valor: Column) -> Column:
    """A FLOAT reading as the decimal number of its shortest text (1.005 stays 1.005).

    NULL for NULL, NaN and infinities, which decimals cannot hold.
    """
    return valor.cast("string").try_cast(DECIMAL_TYPE)


def round2(valor: Column) -> Column:
    """Shortest-text decimal rounded half away from zero to two decimals."""
    return F.round(as_decimal(valor), 2)


def two_decimal_text(valor: Column) -> Column:
    """Reading as text with exactly two decimals ('1.20', '-9999.00'); infinities by name."""
    return (F.when(valor == F.lit(INF), F.lit("Infinity"))
            .when(valor == F.lit(-INF), F.lit("-Infinity"))
            .when(F.isnan(valor), F.lit("NaN"))
            .otherwise(round2(valor).cast("decimal(38,2)").cast("string")))


def iso_text(ts: Column) -> Column:
    """UTC text of an instant with truncated milliseconds."""
    return F.date_format(ts, ISO_MILLIS)


def local_time(ts: Column, offset_hours: int = -3) -> Column:
    """Local wall time at a fixed UTC offset, as a timestamp without time zone."""
    return F.to_timestamp_ntz(F.date_format(ts + F.expr(f"INTERVAL {offset_hours} HOURS"),
                                            "yyyy-MM-dd HH:mm:ss.SSSSSS"))
