"""Flood events against a plain search over pairs of episodes, on the tables and on made-up episodes."""

import random
from datetime import datetime, timedelta, timezone

import pytest

from riverwatch import jobs
from riverwatch.operators.floods import flood_events
from tests.conftest import data_dir

DAY = timedelta(days=1)


def searched(episodes, levels, links):
    """Events found by walking from episode to touching episode."""
    near = {frozenset(link) for link in links}

    def touch(a, b):
        apart = max(a["start_time"], b["start_time"]) - min(a["end_time"], b["end_time"])
        return apart <= DAY and frozenset((a["unid"], b["unid"])) in near | {frozenset([a["unid"]])}

    left, events = list(episodes), []
    while left:
        event, todo = [], [left.pop()]
        while todo:
            event.append(todo.pop())
            todo += [e for e in left if touch(event[-1], e)]
            left = [e for e in left if not touch(event[-1], e)]
        start = min(e["start_time"] for e in event)
        excess, unid = min((levels[e["unid"]] - e["peak"], e["unid"]) for e in event)
        events.append((min(e["series_id"] for e in event if e["start_time"] == start), start, max(e["end_time"] for e in event),
                       len(event), len({e["unid"] for e in event}), -excess, unid))
    return sorted(events)


def alarms(alturas):
    levels = {}
    for r in alturas.where("estado = 'a' and valor is not null").collect():
        levels[r["unid"]] = max(r["valor"], levels.get(r["unid"], r["valor"]))
    return levels


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_events_of_the_tables(spark, scale):
    folder = data_dir(scale)
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    links = [(r["unid"], r["out_id"]) for r in read("tramos").where("out_id is not null").collect()]
    expected = searched(jobs.alert_episodes(spark, folder).collect(), alarms(read("alturas_alerta")), links)
    assert sorted(tuple(r) for r in jobs.flood_events(spark, folder).collect()) == expected


@pytest.mark.parametrize("seed", [1, 2])
def test_events_spread_over_branching_rivers(spark, seed):
    rng = random.Random(seed)
    links = [(k, rng.choice([k + 1, k // 2, 1, k])) for k in range(2, 40)]
    start = datetime(2026, 9, 1, tzinfo=timezone.utc)
    rows = []
    for k in range(260):
        begin = start + timedelta(hours=rng.randrange(0, 1500, 12))
        rows.append((1000 + k, rng.randrange(1, 45), begin, begin + timedelta(hours=rng.choice([0, 5, 24, 60])), 1, rng.choice([5.0, 6.5])))
    episodes = spark.createDataFrame(rows, "series_id long, unid long, start_time timestamp, end_time timestamp, n long, peak float")
    alturas = spark.createDataFrame([(k, "a", 4.0 + k % 2) for k in range(1, 45)] + [(3, "e", 9.0), (3, "a", None)],
                                    "unid long, estado string, valor double")
    reaches = spark.createDataFrame(links + [(1, None), (41, 99)], "unid long, out_id long")
    found = flood_events(episodes, alturas, reaches)
    expected = searched(episodes.collect(), alarms(alturas), links)
    assert len(expected) > 10 and sorted(tuple(r) for r in found.collect()) == expected
    assert flood_events(episodes.limit(0), alturas, reaches).count() == 0
