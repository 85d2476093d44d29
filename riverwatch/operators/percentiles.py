"""Exceedance percentile thresholds: bands, dictionaries and recomputation from history.

A reading is placed in the band of the greatest threshold not above it. The
thresholds of each series are gathered into one small array (five or six
entries), joined to the readings on `series_id` and searched with `filter` /
`array_max`, so the band lookup never fans out into a range join.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverwatch.functions.classes import condition
from riverwatch.functions.values import INF, is_clean, ts_lit
from riverwatch.operators.observations import series_of_kinds
from riverwatch.operators.ordering import running_totals

# Exceedance percentiles kept in the threshold table, and the open band below the lowest threshold.
PERCENTILES = (5, 25, 50, 75, 95)
OPEN_BAND = 100


def thresholds(ref: DataFrame) -> DataFrame:
    """All stored thresholds plus (series_id, 100, -Infinity) for each percentile-5 row."""
    sentinel = (ref.filter(F.col("percentil") == 5)
                .select("series_id", F.lit(OPEN_BAND).cast("int").alias("percentil"),
                        F.lit(-INF).cast("double").alias("valor")))
    return ref.select("series_id", "percentil", "valor").unionByName(sentinel)


def threshold_arrays(ref: DataFrame) -> DataFrame:
    """One row per series: `bands` = array of (valor, percentil) thresholds including the open band."""
    return (thresholds(ref).groupBy("series_id")
            .agg(F.collect_list(F.struct(F.col("valor").alias("valor"),
                                         F.col("percentil").alias("percentil"))).alias("bands")))


def band_match(valor: Column, bands: Column) -> Column:
    """(threshold, percentil) of the greatest threshold <= valor, smallest percentil on ties; NULL if none.

    The FLOAT reading is compared exactly as a double; NaN ranks above every threshold.
    """
    hits = F.filter(bands, lambda b: b["valor"] <= valor.cast("double"))
    best = F.array_max(F.transform(hits, lambda b: F.struct(b["valor"].alias("t"), (-b["percentil"]).alias("np"))))
    return F.when(best.isNull(), F.lit(None)).otherwise(
        F.struct(best["t"].alias("threshold"), (-best["np"]).alias("percentil")))


def with_band(candidates: DataFrame, ref: DataFrame, key: str = "series_id") -> DataFrame:
    """Attach `threshold` and `percentil` of each candidate's band (NULL when unmatched)."""
    arr = threshold_arrays(ref).withColumnRenamed("series_id", key)
    j = candidates.join(arr, key, "left")
    m = band_match(F.col("valor"), F.col("bands"))
    return j.withColumn("_m", m).select(
        *[c for c in candidates.columns], F.col("_m")["threshold"].alias("threshold"),
        F.col("_m")["percentil"].alias("percentil"))


def band_order(extra: list[Column] | None = None) -> list[Column]:
    """Order of candidates for one report row: unmatched first (higher value first, NULL last),
    then greatest threshold, smallest percentil, then the extra keys, then highest value."""
    keys = [F.when(F.col("percentil").isNull(), F.lit(0)).otherwise(F.lit(1)).asc(),
            F.col("threshold").desc_nulls_last(), F.col("percentil").asc_nulls_last()]
    return keys + (extra or []) + [F.col("valor").desc_nulls_last()]


def pick_first(df: DataFrame, partition: list[str], order: list[Column]) -> DataFrame:
    """Keep the first row of each group by `order`; groups here are a handful of candidates."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def percentile_band(candidates: DataFrame, ref: DataFrame) -> DataFrame:
    """One row per (tabla, unid, series_id): the chosen latest reading with its band and condition."""
    banded = with_band(candidates, ref)
    chosen = pick_first(banded, ["tabla", "unid", "series_id"], band_order())
    return chosen.withColumn("condicion", condition(F.col("percentil")))


def percentile_dictionary(ref: DataFrame, series_ids: DataFrame) -> DataFrame:
    """Map percentil -> threshold for each series in `series_ids` that has thresholds.

    A percentil stored twice keeps its greatest value.
    """
    per_key = ref.groupBy("series_id", "percentil").agg(F.max("valor").alias("valor"))
    d = (per_key.join(series_ids.select("series_id").distinct(), "series_id", "left_semi")
         .groupBy("series_id")
         .agg(F.map_from_entries(F.collect_list(F.struct("percentil", "valor"))).alias("percentiles")))
    return d.select("series_id", "percentiles", F.size("percentiles").alias("n_keys"))


# ---------------------------------------------------------------------------
# Thresholds from history
# ---------------------------------------------------------------------------

def history_values(obs: DataFrame, values: DataFrame, series: DataFrame, before: datetime) -> DataFrame:
    """Clean readings (distinct ids, finite, not placeholder) of level/discharge series before `before`."""
    scope = series_of_kinds(series).select(F.col("id").alias("series_id"))
    o = (obs.filter(F.col("timestart") < ts_lit(before))
         .select("id", "series_id").dropDuplicates(["id"])
         .join(scope, "series_id", "left_semi"))
    v = values.filter(is_clean(F.col("valor")))
    return o.join(v, o["id"] == v["obs_id"]).select("series_id", "id", F.col("valor").cast("double").alias("valor"))


def thresholds_from_history(hist: DataFrame) -> DataFrame:
    """Exact thresholds: value at descending rank max(1, ceil(p * n / 100)) for each p.

    Readings are first reduced to (series, value, count) by a partial
    aggregate; the rank search then runs over distinct values with running
    totals that split a long series over many tasks.
    """
    counts = hist.groupBy("series_id", "valor").agg(F.count(F.lit(1)).alias("c"))
    ranked = running_totals(counts, "series_id", [F.col("valor").desc()], "c").withColumn(
        "start", F.col("upto") - F.col("c") + 1)
    ps = F.array(*[F.lit(p) for p in PERCENTILES])
    wanted = ranked.withColumn("percentil", F.explode(ps)).withColumn(
        "rank", F.greatest(F.lit(1), F.ceil(F.col("percentil") * F.col("n") / F.lit(100))).cast("bigint"))
    return (wanted.filter((F.col("rank") >= F.col("start")) & (F.col("rank") <= F.col("upto")))
            .select("series_id", F.col("percentil").cast("int").alias("percentil"), "valor",
                    F.col("n").cast("bigint").alias("n")))


def thresholds_approx(hist: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Sketch thresholds in one bounded-memory aggregate (Greenwald–Khanna summaries).

    The quantile of the negated values at fraction p/100 is the value at
    descending rank ceil(p * n / 100), within n / accuracy ranks.
    """
    fr = F.array(*[F.lit(p / 100.0) for p in PERCENTILES])
    agg = hist.groupBy("series_id").agg(
        F.percentile_approx(-F.col("valor"), fr, accuracy).alias("q"), F.count(F.lit(1)).alias("n"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in PERCENTILES]).alias("p"), F.col("q").alias("q"))
    return (agg.select("series_id", "n", F.explode(pairs).alias("z"))
            .select("series_id", F.col("z")["p"].cast("int").alias("percentil"),
                    (-F.col("z")["q"]).cast("double").alias("valor"), F.col("n").cast("bigint").alias("n")))


def refresh_reference(old: DataFrame, new: DataFrame) -> DataFrame:
    """Replace every recomputed series whole; keep the rows of all other series as stored."""
    recomputed = new.select("series_id").distinct()
    kept = (old.join(recomputed, "series_id", "left_anti")
            .select("series_id", "percentil", "valor", F.lit("kept").alias("source")))
    fresh = new.select("series_id", "percentil", "valor", F.lit("recomputed").alias("source"))
    return fresh.unionByName(kept)


def threshold_drift(stored: DataFrame, recomputed: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """Stored thresholds next to thresholds recomputed from history, per (series, percentil).

    A stored key given twice counts with its greatest value, as in the
    percentile dictionary. status: 'no_history' (nothing recomputed),
    'new' (nothing stored), 'drifted' (relative change above `tolerance`,
    or any change from a stored 0), else 'ok'.
    """
    s = stored.groupBy("series_id", "percentil").agg(F.max(F.col("valor").cast("double")).alias("stored"))
    r = recomputed.select("series_id", "percentil", F.col("valor").alias("recomputed"), "n")
    j = s.join(r, ["series_id", "percentil"], "full")
    diff = F.col("recomputed") - F.col("stored")
    rel = F.when(F.col("stored") != 0, diff / F.abs(F.col("stored")))
    status = (F.when(F.col("recomputed").isNull(), F.lit("no_history"))
              .when(F.col("stored").isNull(), F.lit("new"))
              .when((F.abs(rel) > F.lit(tolerance)) | ((F.col("stored") == 0) & (diff != 0)), F.lit("drifted"))
              .otherwise(F.lit("ok")))
    return j.select("series_id", F.col("percentil").cast("int").alias("percentil"), "stored", "recomputed", "n",
                    diff.alias("diff"), rel.alias("rel_diff"), status.alias("status"))
