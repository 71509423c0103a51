"""Connected components: small graphs stay in one partition, and large ones give the same result."""

from __future__ import annotations

import pytest

from casefeed.operators import components

# A chain of 40 nodes, a star around node 100, and a pair; node 7 also links to itself.
LINKS = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(201, 200), (7, 7)]
ROOTS = {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {200: 200, 201: 200}


@pytest.mark.parametrize("small", [components.SMALL, 0])
def test_roots_are_the_smallest_nodes_in_reach(spark, monkeypatch, small):
    monkeypatch.setattr(components, "SMALL", small)
    found = components.connected_components(spark.createDataFrame(LINKS, "a long, b long")).collect()
    assert len(found) == len(ROOTS) and dict(found) == ROOTS


def test_rounds_over_few_links_start_few_tasks(spark):
    settings = {"spark.sql.shuffle.partitions": "50", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    sc = spark.sparkContext
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        links = spark.createDataFrame(LINKS, "a long, b long").coalesce(1)
        sc.setJobGroup("components", "components of few links")
        components.connected_components(links)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
        for name, value in before.items():
            spark.conf.set(name, value)
    tracker = sc.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup("components") for s in tracker.getJobInfo(job).stageIds}
    tasks = sum(info.numTasks for info in map(tracker.getStageInfo, stages) if info)
    assert 0 < tasks < 250  # the links are dealt to the 50 partitions once, not in every round
