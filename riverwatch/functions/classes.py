"""Business classifications: trend, percentile condition, map state, alert state, styles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riverwatch.functions.values import INF, round2

# Open band below the lowest (5 %) threshold.
OPEN_BAND_PERCENTILE = 100

# Water condition named by each exceedance percentile band (100 is the open band below the 5 % threshold).
CONDITION_LABELS = {
    100: "aguas bajas",
    95: "aguas medias bajas",
    75: "aguas medias",
    25: "aguas medias altas",
    5: "aguas altas",
}
# The map refresh also names the median band.
MAP_STATE_LABELS = {**CONDITION_LABELS, 50: "aguas medias"}

# Line style classes over the percentile: (upper bound inclusive, title, stroke colour); above 95 is the last class.
RANGE_CLASSES = [
    (5, "≤ 5", "#6fa8dc"),
    (25, "5–25", "#cfe2f3"),
    (75, "25–75", "#fff2cc"),
    (95, "75–95", "#f6b26b"),
]
TOP_RANGE_CLASS = ("> 95", "#ea9999")

# Map legend colours (r,g,b) of each map state label; the empty label is not drawn.
STATE_COLOURS = {
    "aguas bajas": "255,51,0",
    "aguas medias bajas": "255,173,9",
    "aguas medias": "255,249,139",
    "aguas medias altas": "1,251,255",
    "aguas altas": "3,68,233",
}

# Alert state codes and their report labels.
ALERT_LABELS = {"e": "evacuación", "a": "alerta", "n": "normal", "b": "aguas bajas"}


def _lookup(col: Column, table: dict) -> Column:
    expr = None
    for key, label in table.items():
        expr = (F.when(col == F.lit(key), F.lit(label)) if expr is None
                else expr.when(col == F.lit(key), F.lit(label)))
    return expr


def condition(percentil: Column) -> Column:
    """Report condition of a percentile band; NULL for other bands (50 included) and NULL."""
    return _lookup(percentil, CONDITION_LABELS).otherwise(F.lit(None).cast("string"))


def map_state(percentil: Column) -> Column:
    """Map state of a percentile band: '' for NULL; any unknown band fails the job."""
    expr = F.when(percentil.isNull(), F.lit(""))
    for key, label in MAP_STATE_LABELS.items():
        expr = expr.when(percentil == F.lit(key), F.lit(label))
    return expr.otherwise(F.raise_error(F.concat(F.lit("unknown percentile band: "),
                                                 percentil.cast("string"))).cast("string"))


def range_class(percentil: Column) -> tuple[Column, Column]:
    """(class title, colour) of the line style for a percentile; NULL for NULL."""
    title = F.when(percentil.isNull(), F.lit(None).cast("string"))
    colour = F.when(percentil.isNull(), F.lit(None).cast("string"))
    for bound, name, rgb in RANGE_CLASSES:
        title = title.when(percentil <= bound, F.lit(name))
        colour = colour.when(percentil <= bound, F.lit(rgb))
    return title.otherwise(F.lit(TOP_RANGE_CLASS[0])), colour.otherwise(F.lit(TOP_RANGE_CLASS[1]))


def state_colour(label: Column) -> Column:
    return _lookup(label, STATE_COLOURS).otherwise(F.lit(None).cast("string"))


def trend(valor: Column, precedente: Column, interval_has_nan: Column) -> Column:
    """Rising / steady / falling of a reading against the preceding-day mean.

    NaN and +Infinity rank above every number; a NaN reading whose preceding day
    also held a NaN is steady; a missing mean or reading means falling.
    """
    r = round2(valor)
    return (F.when(valor.isNull(), F.lit("baja"))
            .when(F.isnan(valor), F.when(F.coalesce(interval_has_nan, F.lit(False)), F.lit("permanece"))
                  .when(precedente.isNotNull(), F.lit("crece")).otherwise(F.lit("baja")))
            .when(precedente.isNull(), F.lit("baja"))
            .when(valor == F.lit(INF), F.lit("crece"))
            .when(valor == F.lit(-INF), F.lit("baja"))
            .when(r > precedente, F.lit("crece"))
            .when(r == precedente, F.lit("permanece"))
            .otherwise(F.lit("baja")))


def alert_code(valor: Column, evac: Column, alert: Column, low: Column, has_levels: Column) -> Column:
    """Alert state by precedence; missing evacuation/alert levels are +inf, a missing low level -inf."""
    e = F.coalesce(evac, F.lit(INF).cast("float"))
    a = F.coalesce(alert, F.lit(INF).cast("float"))
    b = F.coalesce(low, F.lit(-INF).cast("float"))
    return (F.when(valor >= e, F.lit("e"))
            .when(valor >= a, F.lit("a"))
            .when(valor <= b, F.lit("b"))
            .when(F.coalesce(has_levels, F.lit(False)), F.lit("n"))
            .otherwise(F.lit("x")))


def alert_label(code: Column) -> Column:
    return _lookup(code, ALERT_LABELS).otherwise(F.lit(""))
