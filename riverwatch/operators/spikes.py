"""Level readings far off from those around them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverwatch.operators.history import MICROS_PER_DAY, level_series_ids

HALF_DAY = MICROS_PER_DAY // 2
# Readings that a task judges at a time; a day of one series is never cut.
BLOCK_ROWS = 200_000
# Fewer neighbours than this tell nothing about a reading.
MIN_NEIGHBOURS = 5
# Precision of reported levels: readings can't lie closer together than this without being equal.
LEVEL_PRECISION = 0.01
# Three standard deviations, estimated from the median deviation of normally spread readings.
DEVIATIONS = 3 * 1.4826

_RESULT = pa.schema([("obs_id", pa.int64()), ("series_id", pa.int64()), ("timestart", pa.timestamp("us", "UTC")),
                     ("valor", pa.float32()), ("median", pa.float64()), ("allowed", pa.float64())])


class _Levels:
    """Finds the k-th smallest level of any stretch of readings, for many stretches at once.

    Levels are numbered in ascending order. For each binary digit of these numbers, from the highest, the readings are
    parted by it in stable order (a wavelet matrix), so counts of ones lead from a stretch to its part in the next order.
    """

    def __init__(self, values: np.ndarray):
        self.values, self.numbers = np.unique(values, return_inverse=True)
        self.digits, numbers = [], self.numbers
        for digit in reversed(range(max(1, (len(self.values) - 1).bit_length()))):
            one = (numbers >> digit & 1).astype(bool)
            ones = np.zeros(len(numbers) + 1, np.int32)
            np.cumsum(one, out=ones[1:])
            self.digits.append((digit, ones, len(numbers) - int(ones[-1])))
            numbers = np.concatenate([numbers[~one], numbers[one]])

    def below(self, begin: np.ndarray, end: np.ndarray, number: np.ndarray) -> np.ndarray:
        """How many levels of each stretch have a smaller number."""
        found = np.zeros(len(begin), np.int64)
        for digit, ones, zeros in self.digits:
            a, b, one = ones[begin], ones[end], (number >> digit & 1).astype(bool)
            found += np.where(one, end - begin - (b - a), 0)
            begin, end = np.where(one, zeros + a, begin - a), np.where(one, zeros + b, end - b)
        return found

    def smallest(self, begin: np.ndarray, end: np.ndarray, k: np.ndarray) -> np.ndarray:
        """The level at place `k`, from 0, of each stretch in ascending order."""
        number = np.zeros(len(begin), np.int64)
        for digit, ones, zeros in self.digits:
            a, b = ones[begin], ones[end]
            rest = k - (end - begin - (b - a))
            one = rest >= 0
            number |= one.astype(np.int64) << digit
            k = np.where(one, rest, k)
            begin, end = np.where(one, zeros + a, begin - a), np.where(one, zeros + b, end - b)
        return self.values[number]


class _Neighbours:
    """The other readings in the windows of some readings."""

    def __init__(self, levels: _Levels, begin: np.ndarray, end: np.ndarray, own: np.ndarray):
        self.levels, self.begin, self.end, self.own, self.n = levels, begin, end, own, end - begin - 1

    def of(self, which: np.ndarray) -> _Neighbours:
        return _Neighbours(self.levels, self.begin[which], self.end[which], self.own[which])

    def smallest(self, k: np.ndarray) -> np.ndarray:
        return self.levels.smallest(self.begin, self.end, k + (k >= self.own))

    def median(self) -> np.ndarray:
        return (self.smallest((self.n - 1) // 2) + self.smallest(self.n // 2)) / 2

    def distance(self, middle: np.ndarray, count: np.ndarray) -> np.ndarray:
        """Distance from `middle` within which the nearest `count` levels lie. They follow each other in order."""
        low, high = np.zeros_like(self.n), self.n - count
        while (low < high).any():
            at = (low + high) // 2
            later = (low < high) & (middle - self.smallest(at) > self.smallest(np.minimum(at + count, self.n - 1)) - middle)
            low, high = np.where(later, at + 1, low), np.where(later, high, np.minimum(at, high))
        return np.maximum(middle - self.smallest(low), self.smallest(low + count - 1) - middle)

    def median_distance(self, middle: np.ndarray) -> np.ndarray:
        return (self.distance(middle, (self.n + 1) // 2) + self.distance(middle, self.n // 2 + 1)) / 2


def _spikes(rows: pa.Table) -> pa.RecordBatch:
    """Spikes among readings sorted by series, day and instant."""
    series, day, at, value, obs = (rows[name].to_numpy() for name in ("series_id", "day", "at", "valor", "id"))
    group = np.cumsum(np.concatenate([[0], (series[1:] != series[:-1]) | (day[1:] != day[:-1])]))
    # Instants of a group span two days, so windows of different groups lie apart.
    instant = group * (3 * MICROS_PER_DAY) + at - day * MICROS_PER_DAY + HALF_DAY
    row = np.flatnonzero(at // MICROS_PER_DAY == day)
    begin = np.searchsorted(instant, instant[row] - HALF_DAY, "left")
    end = np.searchsorted(instant, instant[row] + HALF_DAY, "right")
    enough = end - begin > MIN_NEIGHBOURS
    row, begin, end = row[enough], begin[enough], end[enough]
    levels = _Levels(value)
    near = _Neighbours(levels, begin, end, levels.below(begin, end, levels.numbers[row]))
    median = near.median()
    far = np.abs(value[row] - median) > DEVIATIONS * LEVEL_PRECISION
    row, median = row[far], median[far]
    allowed = DEVIATIONS * np.maximum(near.of(far).median_distance(median), LEVEL_PRECISION)
    spike = np.abs(value[row] - median) > allowed
    row = row[spike]
    columns = (obs[row], series[row], at[row], value[row].astype(np.float32), median[spike], allowed[spike])
    return pa.RecordBatch.from_arrays([pa.array(c).cast(f.type) for c, f in zip(columns, _RESULT, strict=True)], schema=_RESULT)


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting, size, limit = [], 0, BLOCK_ROWS
    for batch in batches:
        waiting.append(batch)
        size += len(batch)
        if size >= limit:
            rows = pa.Table.from_batches(waiting)
            series, day = rows["series_id"].to_numpy(), rows["day"].to_numpy()
            last = int(np.argmax((series == series[-1]) & (day == day[-1])))
            if last:
                yield _spikes(rows.slice(0, last))
            waiting = rows.slice(last).to_batches()
            size -= last
            limit = max(BLOCK_ROWS, 2 * size)
    if size:
        yield _spikes(pa.Table.from_batches(waiting))


def level_spikes(clean: DataFrame, series: DataFrame) -> DataFrame:
    """Readings of level series that lie far from the median of all others within 12 hours, with that median.

    A reading is in the windows of the 24 hours around it, so it goes to two days. Spark sorts each day of a series, and
    tasks judge many days at once; a task holds the readings of at least one day and the half days beside it.
    """
    def day(shift: int) -> Column:
        at = f"(unix_micros(timestart) + {shift})"
        return F.expr(f"({at} - pmod({at}, {MICROS_PER_DAY})) div {MICROS_PER_DAY}")

    rows = clean.join(level_series_ids(series), "series_id", "left_semi").select(
        "series_id", F.explode(F.array(day(-HALF_DAY), day(HALF_DAY))).alias("day"), F.unix_micros("timestart").alias("at"),
        F.col("valor").cast("double").alias("valor"), "id")
    return (rows.repartition("series_id", "day").sortWithinPartitions("series_id", "day", "at")
            .mapInArrow(_judged, "obs_id long, series_id long, timestart timestamp, valor float, median double, allowed double"))
