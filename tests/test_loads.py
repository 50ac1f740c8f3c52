"""Jobs over the appended loads, checked against result SQL in DuckDB, plus
the laws of the encoders, the sampler and the preparation load."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from roomcast.plans import loads as L
from tests.compare import assert_same_columns, assert_same_rows, spark_rows
from tests.conftest import duck_for

CASES = [
    (L.category_vocabulary, L.CATEGORY_VOCABULARY_SQL),
    (L.scaler_statistics, L.SCALER_STATISTICS_SQL),
    (L.one_hot_encode_categories, L.ONE_HOT_ENCODE_SQL),
    (L.standard_scale_numeric, L.STANDARD_SCALE_SQL),
    (L.feature_vectors, L.FEATURE_VECTORS_SQL),
    (L.build_feature_table, L.BUILD_FEATURE_TABLE_SQL),
    (L.build_training_set, L.BUILD_TRAINING_SET_SQL),
    (L.reload_training_version, L.RELOAD_TRAINING_VERSION_SQL),
    (L.load_rerun_duplicates, L.LOAD_RERUN_DUPLICATES_SQL),
    (L.status_changes_between_loads, L.STATUS_CHANGES_SQL),
    (L.split_leakage_keys, L.SPLIT_LEAKAGE_KEYS_SQL),
    (L.feature_table_changes, L.FEATURE_TABLE_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf_small", "odd_dir"])
def test_matches_result_sql(spark, request, where, job, sql):
    data_dir = request.getfixturevalue(where)
    con = duck_for(data_dir)
    df = job(spark, data_dir)
    assert_same_columns(df, con, sql)
    assert_same_rows(df, con, sql)


def test_one_hot_edge_cases(spark):
    from roomcast.operators.preprocess import fit_vocabulary, one_hot_array

    train = spark.createDataFrame([("b",), ("b",), ("a",), ("c",)], "x string")
    vocab = fit_vocabulary(train, ["x"])
    assert vocab["x"] == ["a", "b", "c"]
    rows = spark.createDataFrame([("a",), ("c",), ("z",), (None,)], "x string").select(one_hot_array("x", vocab["x"])).collect()
    assert [list(r[0]) for r in rows] == [[1, 0, 0], [0, 0, 1], [0, 0, 0], [0, 0, 0]]
    with_null = fit_vocabulary(spark.createDataFrame([("a",), (None,)], "x string"), ["x"])
    assert with_null["x"] == ["a", None]
    row = spark.createDataFrame([(None,)], "x string").select(one_hot_array("x", with_null["x"])).first()
    assert list(row[0]) == [0.0, 1.0]


def test_one_hot_with_a_large_vocabulary_of_long_texts(spark):
    """The values are joined, not written into the plan; nulls, unseen values and repeated rows keep their rows."""
    from roomcast.operators.preprocess import one_hot_encoded

    values = sorted(f"{i:04d}" + "x" * 1000 for i in range(1500))
    rows = [(1, values[0]), (2, values[-1]), (3, None), (4, "unseen"), (4, "unseen")]
    df = one_hot_encoded(spark.createDataFrame(rows, "id int, v string"), {"v": [*values, None]})
    assert len(df._jdf.queryExecution().optimizedPlan().toString()) < 20_000
    assert [(r.id, len(r.v), [i for i, x in enumerate(r.v) if x]) for r in df.orderBy("id").collect()] == [
        (1, 1501, [0]), (2, 1501, [1499]), (3, 1501, [1500]), (4, 1501, []), (4, 1501, [])]


def test_feature_arrays_do_not_write_the_vocabulary_into_the_plan(spark, sf_tiny, tmp_path):
    values = [f"{i:04d}" + "x" * 1000 for i in range(300)]
    row = spark.read.parquet(sf_tiny + "/booking_loads.parquet").where("split = 'train'").limit(1)
    many = row.crossJoin(spark.createDataFrame([(v,) for v in values], "v string"))
    many.withColumn("Booking_ID", F.col("v")).withColumn("room_type_reserved", F.col("v")).withColumn(
        "booking_status", F.lit("Canceled")).drop("v").write.parquet(str(tmp_path / "booking_loads.parquet"))
    (tmp_path / "model_configs.parquet").symlink_to(sf_tiny + "/model_configs.parquet")
    df = L.feature_vectors(spark, str(tmp_path))
    assert len(df._jdf.queryExecution().analyzed().toString()) < 50_000
    assert [r.features[1:301].index(1.0) for r in df.orderBy("Booking_ID").collect()] == list(range(300))


def test_scaler_edge_cases(spark):
    from roomcast.operators.preprocess import fit_scaler, standardised

    df = spark.createDataFrame([(1,), (2,), (3,), (None,)], "x int")
    stats = fit_scaler(df, ["x"])
    got = [r[0] for r in df.select(standardised("x", stats)).collect()]
    assert [None if v is None else round(v, 6) for v in got] == [-1.224745, 0.0, 1.224745, None]
    const = spark.createDataFrame([(5,), (5,), (5,)], "x int")
    stats = fit_scaler(const, ["x"])
    got = [r[0] for r in spark.createDataFrame([(5,), (7,)], "x int").select(standardised("x", stats)).collect()]
    assert got == [0.0, 2.0]


def test_scaled_training_columns_have_unit_variance(spark, sf_small):
    scaled = L.standard_scale_numeric(spark, sf_small)
    train_keys = L.current(spark, sf_small).where("split = 'train'").select("Booking_ID")
    row = scaled.join(train_keys, "Booking_ID").agg(
        F.avg("avg_price_per_room").alias("m"), F.var_pop("avg_price_per_room").alias("v")
    ).first()
    assert abs(row["m"]) < 1e-9 and abs(row["v"] - 1) < 1e-9


def test_feature_arrays_have_one_length(spark, odd_dir):
    lengths = L.feature_vectors(spark, odd_dir).select(F.size("features").alias("n")).distinct().collect()
    assert len(lengths) == 1


def test_request_sample_is_exact_and_faithful(spark, odd_dir):
    sample = L.make_request_sample(spark, odd_dir, n=1000)
    rows = sample.collect()
    assert len(rows) == 1000 and sorted(r["draw"] for r in rows) == list(range(1000))
    train = {r["Booking_ID"]: r.asDict() for r in L.current(spark, odd_dir).where("split = 'train'").collect()}
    for r in rows:
        (record,) = json.loads(r["body"])["dataframe_records"]
        src = train[r["Booking_ID"]]
        assert record == {k: src[k] for k in record}
        assert len(record) == 18


def test_sampling_three_rows_gives_exactly_the_draws(spark):
    from roomcast.operators.split import sample_with_replacement

    df = spark.createDataFrame([("a",), ("b",), ("c",)], "Booking_ID string")
    out = sample_with_replacement(df, 1000)
    assert out.count() == 1000
    assert {r[0] for r in out.select("Booking_ID").distinct().collect()} <= {"a", "b", "c"}


def test_prepare_splits_appends_numbered_loads(spark, odd_dir, tmp_path):
    out = str(tmp_path / "prep")
    first = L.prepare_splits(spark, odd_dir, out_dir=out)
    n = first.count()
    assert {r[0] for r in first.select("batch_id").distinct().collect()} == {1}
    assert first.where("split = 'test'").count() == -(-n * 2 // 10)
    assert first.select("update_timestamp_utc").distinct().count() == 1
    second = L.prepare_splits(spark, odd_dir, out_dir=out)
    assert {r[0] for r in second.select("batch_id").distinct().collect()} == {2}
    stored = spark.read.parquet(out + "/train").unionByName(spark.read.parquet(out + "/test"))
    assert stored.count() == 2 * n
    con = duck_for(odd_dir)
    from roomcast.plans.bookings import TRAIN_TEST_SPLIT_SQL
    from tests.compare import assert_same_rows as same

    same(first.select("Booking_ID", "split"), con, TRAIN_TEST_SPLIT_SQL)


def test_feature_table_rejects_duplicate_keys(spark, tmp_path):
    from roomcast.operators.features import write_feature_table
    from roomcast.operators.keys import KeyViolation

    df = spark.createDataFrame([("a", 1), ("a", 2)], "Booking_ID string, v int")
    with pytest.raises(KeyViolation):
        write_feature_table(df, str(tmp_path / "t"), "Booking_ID", "test")
    df = spark.createDataFrame([(None, 1)], "Booking_ID string, v int")
    with pytest.raises(KeyViolation):
        write_feature_table(df, str(tmp_path / "t2"), "Booking_ID", "test")


def test_float_price_reads_back_widened(spark, tmp_path):
    from roomcast.operators.features import build_feature_table

    df = spark.createDataFrame([("a", 0, 65.1)], "Booking_ID string, no_of_previous_cancellations int, avg_price_per_room double")
    ft = build_feature_table(df, "Booking_ID", L.FEATURE_CASTS)
    assert round(ft.select(F.col("avg_price_per_room").cast("double")).first()[0], 13) == 65.0999984741211


def test_lookup_keeps_rows_and_misses_give_nulls(spark):
    from roomcast.operators.features import feature_lookup

    df = spark.createDataFrame([("a",), ("a",), ("z",)], "Booking_ID string")
    feats = spark.createDataFrame([("a", 1)], "Booking_ID string, f int")
    out = sorted(feature_lookup(df, feats, "Booking_ID", ["f"]).collect(), key=lambda r: r[0])
    assert [(r[0], r[1]) for r in out] == [("a", 1), ("a", 1), ("z", None)]


def test_keyed_changes_turn_old_into_new(spark):
    from roomcast.operators.features import keyed_changes

    old = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "k string, v int")
    new = spark.createDataFrame([("a", 1), ("b", 9), ("d", 4)], "k string, v int")
    got = sorted(tuple(r) for r in keyed_changes(old, new, "k", ["v"]).collect())
    assert got == [("b", 2, "update_preimage"), ("b", 9, "update_postimage"), ("c", 3, "delete"), ("d", 4, "insert")]


@pytest.mark.parametrize("where", ["sf_tiny", "odd_dir"])
def test_feature_table_history(spark, request, tmp_path, where):
    from roomcast.operators.history import RecordedTable

    data_dir = request.getfixturevalue(where)
    got = L.feature_table_history(spark, data_dir, str(tmp_path))
    assert_same_rows(got, duck_for(data_dir), L.FEATURE_TABLE_HISTORY_SQL)
    table = RecordedTable(spark, str(tmp_path / "booking_features"), "Booking_ID", L.LOOKED_UP)
    for version in range(1, 5):     # the record alone gives every version, and so do the runs
        want = spark_rows(L.feature_table_rows(spark, data_dir, version))
        assert spark_rows(table.replay(version)) == want
        covered = got.where(f"first_version <= {version} AND coalesce(last_version, 99) >= {version}")
        assert spark_rows(covered.select("Booking_ID", *L.LOOKED_UP)) == want


@pytest.mark.parametrize("where", ["sf_tiny", "odd_dir"])
def test_append_named_split_tables(spark, request, where):
    data_dir = request.getfixturevalue(where)
    spark.sql(f"CREATE DATABASE named_{where}")
    got = L.append_named_split_tables(spark, data_dir, f"named_{where}")
    con = duck_for(data_dir)
    assert_same_columns(got, con, L.APPEND_NAMED_SPLIT_TABLES_SQL)
    assert_same_rows(got, con, L.APPEND_NAMED_SPLIT_TABLES_SQL)
    for name in ("train_set", "test_set"):
        table = spark.table(f"named_{where}.{name}")
        report = got.where(F.col("table_name") == name).agg(F.sum("rows"), F.sum("new_keys")).first()
        assert tuple(report) == (table.count(), table.select("Booking_ID").dropna().distinct().count())
        record = spark.table(f"named_{where}.{name}_changes").agg(F.sum("rows"), F.count("*")).first()
        assert tuple(record) == (report[0], 4)


def test_a_rebuilt_feature_table_records_its_changes(spark, odd_dir, tmp_path):
    first = L.build_feature_table(spark, odd_dir, str(tmp_path))
    assert spark_rows(L.build_feature_table(spark, odd_dir, str(tmp_path))) == spark_rows(first)
    table = L.recorded_feature_table(spark, str(tmp_path))
    assert table.latest() == 1 and table.changes().count() == first.count()     # the second build changed nothing
