"""Alerts upstream against a walk from every reach, over made-up networks with and without loops."""

import random

import pytest

from riverwatch.operators.river_network import upstream_alerts


def walked(links, states):
    """Count and nearest of the alerting reaches whose walk leads to each reach."""
    found = {r: [0, 0, []] for r in links}
    for u in links:
        at, seen, hops = links[u], {u}, 1
        while at in links and at not in seen:
            if states.get(u) in ("a", "e"):
                found[at]["ae".index(states[u])] += 1
                found[at][2].append((hops, u))
            seen.add(at)
            at, hops = links[at], hops + 1
    return {(r, a, e, *(min(near)[::-1] if near else (None, None))) for r, (a, e, near) in found.items()}


@pytest.mark.parametrize("looped", [False, True])
def test_upstream_alerts_equal_those_of_every_walk(spark, looped):
    rng = random.Random(3)
    links = {k: rng.choice([k + 1, k + 1, k + rng.randint(1, 9), None, 999]) for k in range(150)}
    if looped:
        links |= {20: 3, 60: 60, 90: 85, 149: 120}
    states = {k: rng.choice("aenbx") for k in range(0, 150, 4)}
    reaches = spark.createDataFrame([*links.items(), *list(links.items())[:5]], "unid long, out_id long")
    out = upstream_alerts(reaches, spark.createDataFrame(list(states.items()), "unid long, est string")).collect()
    assert len(out) == len(links) and {tuple(r) for r in out} == walked(links, states)
