"""Exact medians over tasks, and the table as it stood at some moment."""

from __future__ import annotations

import random
import statistics

from blockweave.operators.reorder import exact_medians
from blockweave.sources.observations import as_of, version_history


def test_medians_equal_those_of_lists(spark):
    rng = random.Random(4)
    rows = [(i, g, rng.choice([1.0, 1.0, rng.random(), -rng.random(), None]), float(i)) for g, n in (("a", 1), ("b", 2), ("c", 501), ("d", 1000)) for i in range(n)]
    rows.append((0, "a", None, None))
    found = exact_medians(spark.createDataFrame(rows, "id bigint, g string, x double, y double").repartition(5), ["g"], ["x", "y"], "id").collect()
    median = lambda g, at: statistics.median([r[at] for r in rows if r[1] == g and r[at] is not None] or [None])
    assert {r.g: (r.x, r.y) for r in found} == {g: (median(g, 2), median(g, 3)) for g in "abcd"}


def test_history_gives_the_version_known_at_a_moment(spark):
    versions = [(1, 10, "a"), (1, 20, "b"), (1, 20, "b"), (1, 30, "c"), (2, 25, "x")]
    history = version_history(spark.createDataFrame(versions, "obs_id int, ingested_at int, v string"))
    known = lambda t: sorted((r.obs_id, r.v) for r in as_of(history, t).collect())
    assert known(10) == [] and known(11) == [(1, "a")] and known(20) == [(1, "a")] and known(21) == [(1, "b")]
    assert known(30) == [(1, "b"), (2, "x")] and known(99) == [(1, "c"), (2, "x")]
