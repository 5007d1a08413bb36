"""Strongly connected groups against plain reachability on random graphs."""

from __future__ import annotations

import random

import pytest
from tessera.operators.circles import connected_groups
from tests.helpers import Jobs


def reachable(links):
    """For every page, the pages that one or more links lead to."""
    after = {}
    for a, b in links:
        after.setdefault(a, set()).add(b)
    found = {}
    for start in {p for link in links for p in link}:
        seen, todo = set(), [start]
        while todo:
            new = after.get(todo.pop(), set()) - seen
            seen |= new
            todo += new
        found[start] = seen
    return found


@pytest.mark.parametrize("seed,pages,n", [(1, 12, 14), (2, 40, 60), (3, 60, 66)])
def test_groups_match_reachability(spark, seed, pages, n):
    rng = random.Random(seed)
    links = [(rng.randrange(pages), rng.randrange(pages)) for _ in range(n)]
    links += [(100, 101), (101, 102), (102, 100), (102, 103), (103, 104), (104, 103), (105, 105), links[0]]
    after = reachable(links)
    expected = {p: min(q for q in after[p] if p in after[q]) for p in after if any(q != p and p in after[q] for q in after[p])}
    for ends in (("src", "dst"), ("dst", "src")):  # reversing all links changes nothing
        table = spark.createDataFrame([*links, (None, 1), (1, None)], f"{ends[0]} long, {ends[1]} long")
        assert {r.node: r.first for r in connected_groups(table).collect()} == expected


def test_a_long_circle_takes_few_jobs(spark):
    links = spark.createDataFrame([(i, (i + 1) % 40) for i in range(40)], "src long, dst long")
    with Jobs(spark) as jobs:
        groups = connected_groups(links).collect()
    assert {(r.node, r.first) for r in groups} == {(i, 0) for i in range(40)}
    assert jobs.n < 100
