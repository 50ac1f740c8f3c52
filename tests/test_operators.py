"""Operators that split work around hot keys, checked against brute force on
small rows built here (including a key that holds most of the rows)."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roomcast.functions import columns
from roomcast.operators import features
from roomcast.sources.tables import read_properties


def test_dense_row_numbers_are_a_permutation(spark):
    from roomcast.operators.split import dense_row_numbers

    df = spark.range(5000).select(F.format_string("K%06d", "id").alias("Booking_ID"))
    numbered, n = dense_row_numbers(df, rows_per_bucket=700)
    positions = sorted(r[0] for r in numbered.select("_pos").collect())
    assert n == 5000 and positions == list(range(5000))


def test_previous_per_key_matches_a_sorted_walk(spark):
    from roomcast.operators.changes import previous_per_key

    rng = random.Random(5)
    rows = []
    for v in range(2000):
        rows.append(("hot", v * 3, rng.randint(0, 9)))  # one key holds most rows, over every range
        if v % 7 == 0:
            rows.append((f"k{rng.randint(0, 40)}", v * 3 + 1, rng.randint(0, 9)))
    rows = list({(k, o): (k, o, p) for k, o, p in rows}.values())
    df = spark.createDataFrame(rows, "k string, o long, p int")
    got = {(r["k"], r["o"]): (None if r["_prev"] is None else (r["_prev"]["__order"], r["_prev"]["p"]))
           for r in previous_per_key(df, "k", "o", ["p"], buckets=16).collect()}
    want = {}
    by_key: dict = {}
    for k, o, p in sorted(rows, key=lambda x: (x[0], x[1])):
        want[(k, o)] = by_key.get(k)
        by_key[k] = (o, p)
    assert got == want


def test_change_state_ignores_replays_and_arrival_order(spark):
    from roomcast.operators.changes import table_state

    # Made-up change rows for the test: a replayed update, a late pre-image and a delete.
    rows = [
        ("a", 1, "insert", 1), ("a", 1, "update_preimage", 2), ("a", 5, "update_postimage", 2),
        ("a", 5, "update_postimage", 2), ("b", 2, "insert", 1), ("b", 2, "delete", 3),
        ("c", 7, "update_postimage", 4), ("c", 3, "insert", 1),
    ]
    df = spark.createDataFrame(rows, "k string, v int, _change_type string, _commit_version long")
    got = sorted(tuple(r) for r in table_state(df, "k", ["v"]).collect())
    assert got == [("a", 5), ("c", 7)]
    shuffled = df.orderBy(F.rand(3)).repartition(4)
    assert sorted(tuple(r) for r in table_state(shuffled, "k", ["v"]).collect()) == got


def test_lookups_of_one_hot_key_are_spread_over_tasks(spark):
    keys = spark.range(20_000).select("id", F.expr(
        "CASE WHEN id % 10 < 6 THEN 'hot' WHEN id % 10 = 6 THEN 'missing' WHEN id % 10 > 7 THEN concat('k', id % 5000) END").alias("k"))
    table = spark.range(5000).select(F.concat(F.lit("k"), "id").alias("k"), F.col("id").alias("f")).union(
        spark.createDataFrame([("hot", -1), (None, -2)], "k string, f long"))
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        rows = features.feature_spec_lookup(keys, table, "k", ["f"]).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    expected = lambda k: -1 if k == "hot" else None if k in (None, "missing") else int(k[1:])
    assert sorted(r["id"] for r in rows) == list(range(20_000))
    assert all(r["f"] == expected(r["k"]) for r in rows)
    per_task = Counter(r["task"] for r in rows)
    assert len(per_task) > 1 and max(per_task.values()) < 1.5 * len(rows) / len(per_task)


def test_projections_check_names_and_keep_the_key(spark):
    df = spark.createDataFrame([("a", 1, "Canceled")], "Booking_ID string, n int, booking_status string")
    assert columns.select_columns(df, ["n", "Booking_ID"]).columns == ["n", "Booking_ID"]
    assert columns.drop_columns(df, ["n"]).columns == ["Booking_ID", "booking_status"]
    for project in (columns.select_columns, columns.drop_columns):
        with pytest.raises(ValueError, match="missing"):
            project(df, ["missing"])
    inputs, target = columns.feature_label_split(df)
    assert inputs.columns == ["Booking_ID", "n"] and target.columns == ["Booking_ID", "booking_status"]
    assert inputs.join(target, "Booking_ID").collect() == df.collect()


def test_feature_table_properties_are_read_back(spark, tmp_path):
    path = f"file://{tmp_path}/features"
    features.write_feature_table(spark.createDataFrame([("a", 1)], "k string, f int"), path, "k", "made up for the test")
    assert read_properties(spark, path)["primary_key"] == "k"
    assert read_properties(spark, path + "-absent") == {}
