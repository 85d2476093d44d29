"""Proposed links against the distances to all other reaches, on the tables and on made-up lines all over the Earth."""

import math
import random

import pytest

from riverwatch import jobs
from riverwatch.operators.link_proposals import link_proposals
from tests.conftest import data_dir
from tests.test_geometry_jobs import vincenty


def searched(reaches):
    """{unid: (nearest reach, distance)} from the distance of every pair."""
    links = {r["unid"]: r["out_id"] for r in reaches}
    whole = lambda p: p is not None and len(p) == 2 and None not in p and abs(p[0]) <= 180 and abs(p[1]) <= 90
    points = {r["unid"]: [tuple(p) for p in r["geom"] or [] if whole(p)] for r in reaches}

    def terminal(at):
        seen = set()
        while links[at] in links and at not in seen:
            seen.add(at)
            at = links[at]
        return None if at in seen else at

    terminals, found = {u: terminal(u) for u in links}, {}
    for r in (u for u in links if links[u] not in links and points[u]):
        found[r] = min(((min(vincenty(*e, *p) for e in {points[r][0], points[r][-1]} for p in points[u]), u)
                        for u in links if terminals[u] != r and points[u]), default=(None, None))[::-1]
    return found


def check(rows, expected):
    assert len(rows) == len(expected) and {r["unid"]: r["proposed_unid"] for r in rows} == {u: e[0] for u, e in expected.items()}
    for r in rows:
        distance = expected[r["unid"]][1]
        assert r["distance_m"] == distance or math.isclose(r["distance_m"], distance, rel_tol=1e-9, abs_tol=1e-4)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_proposals_for_the_tables(spark, scale):
    folder = data_dir(scale)
    expected = searched(spark.read.parquet(f"{folder}/tramos.parquet").collect())
    check(jobs.reach_link_proposals(spark, folder).collect(), expected)


SCHEMA = "unid long, out_id long, geom array<array<double>>"


def test_proposals_across_the_date_line_poles_and_oceans(spark):
    rng = random.Random(4)
    rows = [(1, None, [[179.99, 10.0], [179.9, 10.0]]), (2, None, [[-179.99, 10.0]]), (3, 3, [[0.0, 89.9]]), (4, 77, [[180.0, 89.8]]),
            (5, None, [[None, 1.0], [500.0, 1.0]]), (6, None, None), (7, None, [[20.0, -60.0], None, [21.0, -60.0], [21.0, 95.0]])]
    for k in range(10, 90):
        lon, lat = (rng.uniform(-70, -50), rng.uniform(-40, -20)) if k < 70 else (rng.uniform(-180, 180), rng.uniform(-85, 85))
        rows.append((k, rng.choice([None, k + 1, k + 1, k + 1, 10]), [[lon, lat], [lon + 0.1, lat], [lon + 0.1, lat + 0.2]]))
    rows.append((90, None, rows[20][2]))  # ties with another reach
    check(link_proposals(spark.createDataFrame(rows, SCHEMA)).collect(), searched([dict(zip(("unid", "out_id", "geom"), r)) for r in rows]))


def test_no_reach_to_propose(spark):
    rows = link_proposals(spark.createDataFrame([(1, None, [[0.0, 0.0]]), (2, 1, [[0.0, 1.0]]), (3, 1, None)], SCHEMA)).collect()
    assert [tuple(r) for r in rows] == [(1, None, None)]
    assert link_proposals(spark.createDataFrame([], SCHEMA)).count() == 0
