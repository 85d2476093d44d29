"""Isotonic calibration of raw scores from counts per score bin."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 2000


class Calibration:
    """A non-decreasing map from raw scores in [low, high] to probabilities, one value per bin."""

    def __init__(self, low: float, high: float, table: np.ndarray | None = None):
        self.low, self.high = low, high
        self.table = np.full(BINS, 0.5) if table is None else table

    def of(self, raw: np.ndarray) -> np.ndarray:
        place = (np.asarray(raw, float) - self.low) / (self.high - self.low) * BINS
        return self.table[np.clip(np.floor(place), 0, BINS - 1).astype(int)]


def isotonic(scored: DataFrame, low: float, high: float) -> Calibration:
    """Calibration from rows (raw, label), label being 0 or 1, by pooling adjacent violators.

    Every pool counts one more row, half of it with label 1, so no bin gets exactly 0 or 1. Without rows all scores
    become 0.5. Only the counts per bin reach the driver.
    """
    place = F.floor((F.col("raw") - low) / (high - low) * BINS)
    rows = (scored.groupBy(F.greatest(F.lit(0), F.least(F.lit(BINS - 1), place)).cast("int").alias("bin"))
            .agg(F.sum("label").alias("ones"), F.count("label").alias("n")).collect())
    ones, n = np.zeros(BINS), np.zeros(BINS)
    for row in rows:
        ones[row["bin"]], n[row["bin"]] = row["ones"], row["n"]
    pools: list[list[float]] = []
    for k in np.flatnonzero(n).tolist():
        pools.append([ones[k], n[k], k])
        while len(pools) > 1 and pools[-2][0] / pools[-2][1] >= pools[-1][0] / pools[-1][1]:
            top = pools.pop()
            pools[-1] = [pools[-1][0] + top[0], pools[-1][1] + top[1], pools[-1][2]]
    if not pools:
        return Calibration(low, high)
    starts = np.array([p[2] for p in pools])
    share = np.array([(p[0] + 0.5) / (p[1] + 1) for p in pools])
    pool = np.searchsorted(starts, np.arange(BINS), "right") - 1
    return Calibration(low, high, np.maximum.accumulate(share)[np.maximum(pool, 0)])
