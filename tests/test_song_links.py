"""Neighbours, versions and the artist network against plain versions on small made-up rows."""

import re

import numpy as np
import pytest

from tallyframe.operators.graph import pagerank


def test_links_stay_in_place_while_influence_moves(spark, monkeypatch):
    plans, whole = [], type(spark.range(1)).checkpoint
    monkeypatch.setattr(type(spark.range(1)), "checkpoint", lambda self: plans.append(self._jdf.queryExecution().executedPlan().toString()) or whole(self))
    pairs = [(k, k * k % 31 + 40, k % 3 + 1) for k in range(40)]
    links = spark.createDataFrame(pairs + [(b, a, w) for a, b, w in pairs], "a long, b long, weight long")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        pagerank(links)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    rounds = [plan.split("\n") for plan in plans if "Join" in plan]
    assert len(rounds) > 3
    for lines in rounds:
        depth = [re.search(r"[\w*]|$", line).start() for line in lines]
        at = next(i for i, line in enumerate(lines) if "Scan" in line and "weight" in line)
        while "Join" not in lines[at]:
            assert "Exchange" not in lines[at]
            at = max(i for i in range(at) if depth[i] < depth[at])
