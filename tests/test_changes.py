"""Change-feed jobs checked against result SQL, plus the laws of the sync:
replaying or re-splitting the feed leaves the same copy, and a stopped sync
resumes without loss or double application."""

from __future__ import annotations

import pytest


def test_replays_are_searched_in_more_tasks_the_more_rows_there_are(spark, monkeypatch):
    from roomcast.operators import changes as operators

    rows = spark.range(400).selectExpr("if(id % 7 = 0, null, id % 90) AS key", "if(id % 2 = 0, 0.0D, -0.0D) AS price")
    monkeypatch.setattr(operators, "ROWS_PER_TASK", 10)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        replays = operators.replayed_rows(rows)
        assert replays.rdd.getNumPartitions() == 40
        got = {r["key"]: r["copies"] for r in replays.collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    want = {}
    for i in range(400):
        key = None if i % 7 == 0 else i % 90
        want[key] = want.get(key, 0) + 1
    assert got == {k: n for k, n in want.items() if n >= 2}
