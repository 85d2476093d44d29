"""Level spikes against medians taken anew for every reading, where windows are dense, tied or short."""

import random
import time
from datetime import datetime, timedelta, timezone
from statistics import median

import pyarrow as pa

from riverwatch.operators import spikes
from riverwatch.operators.spikes import level_spikes


def test_spikes_equal_those_of_whole_windows(spark):
    rng = random.Random(5)
    start = datetime(2026, 9, 1, tzinfo=timezone.utc)
    rows, at = [], {1: start, 2: start, 3: start}
    for k in range(900):
        series = rng.choice([1, 1, 2, 3])
        # Steps of whole hours let many neighbours lie exactly 12 hours away, or at the same instant.
        at[series] += rng.choice([timedelta(0), timedelta(hours=1), timedelta(minutes=7), timedelta(hours=5 if series == 2 else 0)])
        rows.append((k, series, at[series], rng.choice([2.0, 2.0, 2.01, 2.5, 2.25]) + rng.choice([0] * 30 + [7, -3])))
    clean = spark.createDataFrame(rows, "id long, series_id long, timestart timestamp, valor float")
    series = spark.createDataFrame([(1, 7, 2, 1, 11), (2, 8, 2, 1, 11), (3, 9, 4, 1, 10)],
                                   "id long, estacion_id long, var_id long, proc_id long, unit_id long")
    expected = {}
    readings = clean.collect()
    for r in readings:
        near = [o["valor"] for o in readings if o["series_id"] == r["series_id"] and o["id"] != r["id"]
                and abs(o["timestart"] - r["timestart"]) <= timedelta(hours=12)]
        if r["series_id"] != 3 and len(near) >= 5:
            middle = median(near)
            allowed = 3 * 1.4826 * max(median(abs(v - middle) for v in near), 0.01)
            if abs(r["valor"] - middle) > allowed:
                expected[r["id"]] = (r["series_id"], r["timestart"], r["valor"], middle, allowed)
    found = level_spikes(clean, series).collect()
    assert len(expected) > 20 and len(found) == len(expected)
    assert {r["obs_id"]: tuple(r)[1:] for r in found} == expected


def test_a_dense_day_of_distinct_levels_takes_seconds(spark):
    """Made-up readings, one a second, none at the level of another."""
    clean = spark.range(60_000).selectExpr("id", "1L as series_id", "timestamp_seconds(1788220800 + id) as timestart",
                                           "cast(if(id = 777, 1e6, pmod(id * 7919, 60000)) as float) as valor")
    series = spark.createDataFrame([(1, 7, 2, 1, 11)], "id long, estacion_id long, var_id long, proc_id long, unit_id long")
    start = time.monotonic()
    assert [r["obs_id"] for r in level_spikes(clean, series).collect()] == [777]
    assert time.monotonic() - start < 60


def test_days_are_judged_whole_wherever_blocks_end(monkeypatch):
    rng = random.Random(3)
    hour = 3_600_000_000
    rows = [(series, day, day * 24 * hour + k * hour, rng.choice([1.0, 1.1, 1.2, 9.0]), k)
            for series in (1, 2) for day in range(4) for k in range(-12, 37)]
    table = pa.table(dict(zip(("series_id", "day", "at", "valor", "id"), zip(*rows), strict=True)))
    found = []
    for size in (1000, 20, 1):
        monkeypatch.setattr(spikes, "BLOCK_ROWS", size)
        found.append([r for batch in spikes._judged(iter(table.to_batches(max_chunksize=7))) for r in batch.to_pylist()])
    assert found[0] and found[0] == found[1] == found[2]
