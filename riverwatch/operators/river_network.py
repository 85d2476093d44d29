"""Early warning along the river network: alerts upstream, and how long a change of level takes to the next gauge."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverwatch.operators.geometry import jump, loops, reach_links
from riverwatch.operators.history import level_series_ids
from riverwatch.session import stage

# Longest travel time looked for between neighbouring gauges, and hours that two series must share to be compared.
MAX_LAG_HOURS = 72
MIN_SHARED_HOURS = 24


def _gathered(links: DataFrame, own: DataFrame, rounds: int) -> DataFrame:
    """For each reach of a forest, alerts at the reach itself and upstream of it: a, e, and the nearest (hops, unid).

    Each round doubles the distance looked at: a reach adds what the reaches 2^k links above it have gathered so far. No
    reach is told of every other one, and a river of any length takes a logarithmic number of rounds.
    """
    rows = stage(links.join(own, "unid"))
    for k in range(rounds):
        if rows.where("nxt is not null").isEmpty():
            break
        inflow = rows.where("nxt is not null").groupBy(F.col("nxt").alias("unid")).agg(
            F.sum("a").alias("more_a"), F.sum("e").alias("more_e"), F.min("near").alias("far"))
        ahead = rows.select(F.col("unid").alias("nxt"), F.col("nxt").alias("after"))
        far = F.when(F.col("far").isNotNull(), F.struct((F.col("far.hops") + 2**k).alias("hops"), F.col("far.unid").alias("unid")))
        rows = stage(rows.join(ahead, "nxt", "left").join(inflow, "unid", "left").select(
            "unid", F.col("after").alias("nxt"), (F.col("a") + F.coalesce("more_a", F.lit(0))).alias("a"),
            (F.col("e") + F.coalesce("more_e", F.lit(0))).alias("e"), F.least("near", far).alias("near")))
    return rows.select("unid", "a", "e", "near")


def upstream_alerts(reaches: DataFrame, states: DataFrame) -> DataFrame:
    """Per reach, how many reaches upstream are in alert ('a') and evacuation ('e') state, and the nearest of them.

    `states` has one row a station at most (unid, est). In a loop every reach lies upstream of all others: loops are cut
    into single reaches, what flows into each is gathered, and then passed around the loop once.
    """
    links = stage(reach_links(reaches))
    n = max(links.count(), 2)
    rounds = math.ceil(math.log2(n)) + 1
    alerting = F.col("est").isin("a", "e")
    own = stage(links.select("unid").join(states, "unid", "left").select(
        "unid", F.coalesce((F.col("est") == "a").cast("long"), F.lit(0)).alias("a"),
        F.coalesce((F.col("est") == "e").cast("long"), F.lit(0)).alias("e"),
        F.when(alerting, F.struct(F.lit(0).cast("long").alias("hops"), F.col("unid"))).alias("near")))
    walks, n_open = jump(links, rounds, until_stable=True)
    looped = loops(links.join(walks.where("not done").select("unid"), "unid", "left_semi"), n_open) if n_open else None
    forest = links if looped is None else links.join(looped.select("unid", F.lit(True).alias("cut")), "unid", "left").select(
        "unid", F.when(F.col("cut").isNull(), F.col("nxt")).alias("nxt"))
    gathered = stage(_gathered(forest, own, rounds))
    # What lies above a reach without the reach itself.
    above = forest.where("nxt is not null").join(gathered, "unid").groupBy(F.col("nxt").alias("unid")).agg(F.min("near").alias("far"))
    above = above.select("unid", F.when(F.col("far").isNotNull(), F.struct(
        (F.col("far.hops") + 1).alias("hops"), F.col("far.unid").alias("unid"))).alias("upper"))
    minus = own.select("unid", F.col("a").alias("own_a"), F.col("e").alias("own_e"))
    rows = gathered.join(above, "unid", "left").join(minus, "unid")
    if looped is not None:
        rows = _around_loops(rows, looped, links)
    return rows.select("unid", (F.col("a") - F.col("own_a")).alias("n_alert"), (F.col("e") - F.col("own_e")).alias("n_evacuation"),
                       F.col("upper.unid").alias("nearest_unid"), F.col("upper.hops").alias("nearest_hops"))


def _around_loops(rows: DataFrame, looped: DataFrame, links: DataFrame) -> DataFrame:
    """Let every reach of a loop (unid, loop, length) count what all reaches of the loop have gathered."""
    ring = looped.join(links, "unid").select("unid", F.when(F.col("unid") != F.col("loop"), F.col("nxt")).alias("nxt"))
    steps, _ = jump(ring, math.ceil(math.log2(max(ring.count(), 2))) + 1, until_stable=False)
    placed = looped.join(steps.select("unid", F.col("d").alias("left")), "unid")
    # From a reach with more links left to the loop's end, another is (its left - the other's left) links away.
    loop = Window.partitionBy("loop")
    behind, ahead = (loop.orderBy(order).rowsBetween(Window.unboundedPreceding, -1) for order in (F.desc("left"), F.col("left")))
    start = F.when(F.col("near").isNotNull(), F.struct((F.col("near.hops") + F.col("left")).alias("hops"), F.col("near.unid").alias("unid")))
    shifted = lambda found, by: F.when(found.isNotNull(), F.struct((found["hops"] + by).alias("hops"), found["unid"].alias("unid")))
    rows = rows.join(placed, "unid", "left").withColumn("start", start)
    inner = rows.where("loop is not null").withColumns({
        "a": F.sum("a").over(loop), "e": F.sum("e").over(loop),
        "upper": F.least("upper", shifted(F.min("start").over(behind), -F.col("left")),
                         shifted(F.min("start").over(ahead), F.col("length") - F.col("left")))})
    return rows.where("loop is null").unionByName(inner)


def _hour_arrays(hourly: DataFrame) -> DataFrame:
    """One row a series: its hours (since 1970) in order, and their means."""
    hour = F.expr("unix_seconds(hour) div 3600")
    pairs = F.sort_array(F.collect_list(F.struct(hour.alias("hour"), "mean")))
    return hourly.groupBy("series_id").agg(pairs.alias("pairs")).select(
        "series_id", F.transform("pairs", lambda x: x["hour"]).alias("hours"), F.transform("pairs", lambda x: x["mean"]).alias("means"))


def _best_lag(up_hours: np.ndarray, up: np.ndarray, down_hours: np.ndarray, down: np.ndarray) -> tuple[int, float, int] | None:
    """Lag with the greatest correlation, the smallest of equal ones; None if no lag has enough varied hours."""
    found = []
    for lag in range(MAX_LAG_HOURS + 1):
        at = np.searchsorted(down_hours, up_hours + lag)
        both = np.flatnonzero(down_hours[np.minimum(at, len(down_hours) - 1)] == up_hours + lag)
        if len(both) < MIN_SHARED_HOURS:
            continue
        sides = up[both], down[at[both]]
        if any(x.max() - x.min() <= 1e-9 * np.abs(x).max() for x in sides):
            continue
        x, y = (side - side.mean() for side in sides)
        found.append((lag, float(x @ y / np.sqrt((x @ x) * (y @ y))), len(both)))
    greatest = max((r for _, r, _ in found), default=0.0)
    return next((best for best in found if best[1] >= greatest - 1e-9), None)


def _travel_times(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ("up_hours", "up_means", "down_hours", "down_means")
    for batch in batches:
        found = [_best_lag(*(batch.column(c)[k].values.to_numpy() for c in names)) for k in range(len(batch))]
        kept = pa.array([k for k, best in enumerate(found) if best], pa.int64())
        lags, r, n = zip(*filter(None, found), strict=True) if len(kept) else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("up_series_id").take(kept), batch.column("down_series_id").take(kept), pa.array(lags, pa.int32()),
             pa.array(r, pa.float64()), pa.array(n, pa.int64())], names=["up_series_id", "down_series_id", "lag_hours", "r", "n"])


def flood_travel_time(reaches: DataFrame, series: DataFrame, hourly: DataFrame) -> DataFrame:
    """Hours that a change in level takes from each gauge to the next one downstream, from the best correlated lag.

    Every series' hourly means are gathered once (24 numbers a day), so no reading is copied for each lag.
    """
    levels = level_series_ids(series)
    pairs = reaches.where("unid != out_id").select("unid", "out_id").distinct()
    pairs = (pairs.join(levels.select("unid", F.col("series_id").alias("up_series_id")), "unid")
             .join(levels.select(F.col("unid").alias("out_id"), F.col("series_id").alias("down_series_id")), "out_id")
             .select("up_series_id", "down_series_id"))
    arrays = stage(_hour_arrays(hourly.join(levels, "series_id", "left_semi")))
    for side in ("up", "down"):
        pairs = pairs.join(arrays.select(F.col("series_id").alias(f"{side}_series_id"), F.col("hours").alias(f"{side}_hours"),
                                         F.col("means").alias(f"{side}_means")), f"{side}_series_id")
    return pairs.mapInArrow(_travel_times, "up_series_id long, down_series_id long, lag_hours int, r double, n long")
