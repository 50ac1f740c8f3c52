"""Model pipeline mechanics on small configurations: the encoding the trees see,
save/reload equality, registry reuse, feature-spec scoring and holdout quality."""

from __future__ import annotations

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from roomcast.operators.model import (
    ModelConfig,
    ModelRegistry,
    ensure_model,
    fit_classifier,
    predicted_class,
)
from roomcast.plans.loads import current

SMALL = ModelConfig(
    name="small",
    num_features=(
        "no_of_adults", "no_of_children", "no_of_weekend_nights", "no_of_week_nights", "required_car_parking_space",
        "arrival_year", "arrival_month", "arrival_date", "repeated_guest", "no_of_previous_cancellations",
        "no_of_previous_bookings_not_canceled", "avg_price_per_room", "no_of_special_requests",
    ),
    cat_features=("type_of_meal_plan", "room_type_reserved", "market_segment_type"),
    n_estimators=20,
    max_depth=4,
)


@pytest.fixture(scope="module")
def small_model(spark, sf_small):
    train = current(spark, sf_small).where("split = 'train'")
    model, info = fit_classifier(train, SMALL)
    return model, info


def test_encoding_matches_feature_arrays(spark, sf_small, small_model):
    """The vector the trees see equals the documented feature array with nulls as 0."""
    from roomcast.plans.loads import feature_vectors

    model, _ = small_model
    rows = current(spark, sf_small)
    assembled = rows
    for stage in model.stages[:-1]:
        assembled = stage.transform(assembled)
    got = assembled.select("Booking_ID", vector_to_array("features").alias("v"))
    want = feature_vectors(spark, sf_small).select("Booking_ID", F.transform("features", lambda x: F.coalesce(x, F.lit(0.0))).alias("w"))
    bad = got.join(want, "Booking_ID").where(F.size("v") != F.size("w")).count()
    assert bad == 0
    diff = got.join(want, "Booking_ID").select(
        F.aggregate(F.zip_with("v", "w", lambda a, b: F.abs(a - b)), F.lit(0.0), lambda acc, x: F.greatest(acc, x)).alias("d")
    ).agg(F.max("d")).first()[0]
    assert diff < 1e-9


def test_unseen_and_null_categories_give_zero_slots(spark, small_model):
    model, info = small_model
    vocab = info["vocabulary"]["market_segment_type"]
    schema = "Booking_ID string, type_of_meal_plan string, room_type_reserved string, market_segment_type string, " + ", ".join(
        f"{c} int" for c in SMALL.num_features
    )
    df = spark.createDataFrame([("x", "Meal Plan 9", None, "nowhere", *[1] * len(SMALL.num_features))], schema)
    for stage in model.stages[:-1]:
        df = stage.transform(df)
    v = df.select(vector_to_array("features")).first()[0]
    n_cat = sum(len(info["vocabulary"][c]) for c in SMALL.cat_features)
    null_slots = [i for i, x in enumerate(v[:n_cat]) if x != 0.0]
    # only a null entry learned for room_type_reserved may be set
    assert len(null_slots) <= 1 and (None in info["vocabulary"]["room_type_reserved"] or not null_slots)
    assert vocab  # the vocabulary was learned


def test_saved_model_predicts_the_same(spark, sf_small, small_model, tmp_path):
    from pyspark.ml import PipelineModel

    model, _ = small_model
    path = str(tmp_path / "m")
    model.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    test = current(spark, sf_small).where("split = 'test'")
    a = predicted_class(model, test).select("Booking_ID", "predicted_booking_status")
    b = predicted_class(loaded, test).select("Booking_ID", F.col("predicted_booking_status").alias("p2"))
    assert a.join(b, "Booking_ID").where("predicted_booking_status <> p2").count() == 0
    assert a.count() == test.count()


def test_small_model_beats_majority(spark, sf_small, small_model):
    """Even a 20-tree model learns something; the configured 500-tree bar is checked separately."""
    model, _ = small_model
    test = current(spark, sf_small).where("split = 'test'")
    scored = predicted_class(model, test).withColumn("label", (F.col("booking_status") == "Canceled").cast("int"))
    row = scored.agg(
        F.avg((F.col("label") == F.col("predicted_booking_status")).cast("double")).alias("acc"), F.avg("label").alias("pos")
    ).first()
    assert row["acc"] > max(row["pos"], 1 - row["pos"])


def test_registry_reuses_a_fitted_version(spark, odd_dir, tmp_path):
    reg = ModelRegistry(spark, str(tmp_path / "registry"))
    tiny = ModelConfig("tiny", ("no_of_adults", "avg_price_per_room"), ("market_segment_type",), n_estimators=2, max_depth=2)
    train = current(spark, odd_dir).where("split = 'train'")
    first = ensure_model(reg, "tiny", train, tiny, {"note": "first"})
    again = ensure_model(reg, "tiny", train.repartition(3), tiny, {"note": "second"})
    assert (first.version, again.version) == (1, 1)
    other = ensure_model(reg, "tiny", train.where("no_of_adults > 1"), tiny)
    assert other.version == 2
    assert reg.load("tiny", 1, from_storage=True).model is not None


def test_feature_spec_round_trip_scores_rows_without_features(spark, odd_dir, tmp_path):
    from roomcast.operators.features import FeatureSpec, write_feature_table
    from roomcast.plans.loads import LOOKED_UP, engineered_spec, feature_table_rows
    from roomcast.plans.models import engineered_rows

    path = str(tmp_path / "features")
    write_feature_table(feature_table_rows(spark, odd_dir), path, "Booking_ID", "test table")
    spec = FeatureSpec.from_json(engineered_spec(path).to_json())
    rows = current(spark, odd_dir).where("split = 'test'").drop(*LOOKED_UP)
    built = engineered_rows(spark, rows, spec)
    assert built.count() == rows.count()
    assert set(LOOKED_UP + ["no_of_nights"]) <= set(built.columns)
    assert "split" not in built.columns


@pytest.fixture(scope="module")
def quick_dir(spark, sf_tiny, tmp_path_factory):
    """The small tables with a configuration of few trees, so that whole jobs can be tested."""
    folder = tmp_path_factory.mktemp("quick")
    for name in ("bookings", "booking_loads"):
        (folder / f"{name}.parquet").symlink_to(f"{sf_tiny}/{name}.parquet")
    configs = spark.read.parquet(f"{sf_tiny}/model_configs.parquet")
    configs.withColumn("n_estimators", F.lit(4)).withColumn("max_depth", F.lit(3)).write.parquet(str(folder / "model_configs.parquet"))
    return str(folder)


def test_rare_values_share_an_input_and_still_count(spark):
    """Width follows the common values; a split can still tell rare values apart, unseen ones are like no value."""
    n = 4000
    value = F.when(F.col("id") < 60, F.concat(F.lit("rare "), F.col("id"))).otherwise(F.concat(F.lit("common "), F.col("id") % 3))
    cancelled = F.when(F.col("id") < 60, F.col("id") % 2 == 0).otherwise(F.col("id") % 10 == 0)
    rows = spark.range(n).select(F.col("id").cast("string").alias("Booking_ID"), value.alias("market_segment_type"),
                                 F.when(cancelled, "Canceled").otherwise("Not_Canceled").alias("booking_status"))
    config = ModelConfig("rare", (), ("market_segment_type",), n_estimators=10, max_depth=4, max_bins=32, min_gain=0.0)
    model, info = fit_classifier(rows, config)
    assert len(info["vocabulary"]["market_segment_type"]) == 63
    assert model.stages[-1].numFeatures == 3 + 2    # 60 rare values in bundles of up to 31
    scored = predicted_class(model, rows.where("market_segment_type LIKE 'rare%'"))
    assert scored.where("predicted_booking_status = int(booking_status = 'Canceled')").count() == 60
    unseen = predicted_class(model, rows.limit(1).withColumn("market_segment_type", F.lit("unseen")))
    assert unseen.first()["predicted_booking_status"] == 0


def test_rounds_that_change_nothing_are_not_run(spark):
    """The model is that of all rounds, found in fewer jobs than it has rounds."""
    from pyspark.ml.classification import GBTClassifier

    value, cancelled = F.concat(F.lit("v"), F.col("id") % 3), F.col("id") % 5 < F.col("id") % 3 + 1
    rows = spark.range(600).select(F.col("id").cast("string").alias("Booking_ID"), value.alias("market_segment_type"),
                                   F.when(cancelled, "Canceled").otherwise("Not_Canceled").alias("booking_status"))
    config = ModelConfig("settled", (), ("market_segment_type",), n_estimators=240, max_depth=3, min_gain=0.02)
    spark.sparkContext.setJobGroup("settled", "fit")
    try:
        model, _ = fit_classifier(rows, config)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    trees = model.stages[-1]
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("settled")) < 150
    assert trees.getNumTrees == len(trees.treeWeights) == trees.getMaxIter() == 240 and trees.trees[0].depth > 0
    encoded = rows.withColumn("label", (F.col("booking_status") == "Canceled").cast("double"))
    for stage in model.stages[:-1]:
        encoded = stage.transform(encoded)
    every_round = GBTClassifier(maxIter=240, maxDepth=3, stepSize=0.3, seed=42, maxBins=256, minInfoGain=0.02).fit(encoded)
    first, second = ({r[0]: r[1] for r in m.transform(encoded).select("market_segment_type", vector_to_array("probability")[1]).distinct().collect()}
                     for m in (trees, every_round))
    assert first == pytest.approx(second, abs=1e-8) and len(first) == 3


def test_depth_matters(spark, sf_small):
    from dataclasses import replace

    train = current(spark, sf_small).where("split = 'train'")
    nodes = {}
    for depth in (6, 10):
        model, _ = fit_classifier(train, replace(SMALL, n_estimators=3, max_depth=depth))
        nodes[depth] = model.stages[-1].totalNumNodes
    assert nodes[10] > nodes[6] > 3 * 15


def test_tuning_and_calibration(spark, quick_dir):
    from roomcast.plans import models as M

    rows = M.tune_basic_model(spark, quick_dir).orderBy("candidate").collect()
    best = max(rows, key=lambda r: (r["validation_accuracy"], -r["candidate"]))
    assert len(rows) == 3 and [r["chosen"] for r in rows] == [r is best for r in rows]
    assert [r["test_accuracy"] is not None for r in rows] == [r is best for r in rows]
    held_back = current(spark, quick_dir).where("split = 'train' AND substr(md5('42:' || Booking_ID), 1, 1) IN ('0', '1', '2')").count()
    assert {r["validation_rows"] for r in rows} == {held_back}
    bands = M.prediction_calibration(spark, quick_dir).orderBy("band").collect()
    assert [b["band"] for b in bands] == list(range(10))
    assert sum(b["rows"] for b in bands) == current(spark, quick_dir).where("split = 'test'").count()
    assert all(b["rows"] == 0 or b["band"] / 10 <= b["mean_probability"] <= (b["band"] + 1) / 10 for b in bands)
