"""Connected components against a plain union of sets."""

from __future__ import annotations

import random

import pytest

from kassa.llm.components import connected_components


def plain_roots(links):
    group = {}
    for a, b in links:
        if a != b:
            joined = group.get(a, {a}) | group.get(b, {b})
            group.update(dict.fromkeys(joined, joined))
    return sorted((node, min(joined)) for node, joined in group.items())


def shapes():
    rng = random.Random(4)
    ids = rng.sample(range(-10**6, 10**6), 300)
    return {
        "chain": list(zip(ids, ids[1:])),
        "groups": [(rng.randrange(400), rng.randrange(400)) for _ in range(250)],
        "star": [(150, i) for i in range(300)],
        "repeated": [(1, 2), (2, 1), (1, 2), (3, 3), (2, 5), (4, 5)],
        "none": [],
    }


@pytest.mark.parametrize("shape", shapes())
def test_roots_are_the_smallest_nodes_that_can_be_reached(spark, shape):
    links = shapes()[shape]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == plain_roots(links)


def test_long_chains_take_few_jobs(spark):
    """Each job leaves its plan and counters in the driver's memory."""
    ids = random.Random(4).sample(range(10**6), 1000)
    links = spark.createDataFrame(list(zip(ids, ids[1:])), "a long, b long")
    spark.sparkContext.setJobGroup("chain", "")
    try:
        assert {r.root for r in connected_components(links).collect()} == {min(ids)}
        jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("chain"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs < 60, jobs
