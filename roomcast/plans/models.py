"""Model jobs: training and evaluating the boosted-tree cancellation models,
saving and reloading numbered versions, publishing the keyed predictions table,
scoring with feature lookups, scoring request logs, and quality reports.

Fitting 500 trees is by far the most expensive step, so models live in a
registry in the shared workspace: a job that needs the model fitted on the
same rows with the same parameters loads that version instead of fitting it
again.  Independent models (configuration variants, dataset versions) are fitted
concurrently from threads; Spark schedules their jobs side by side.

Each job takes ``(spark, data_dir)``; jobs that write use a fresh run folder.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomcast.functions.columns import label_flag, utc_day
from roomcast.operators.cleaning import clean_bookings, current_loads
from roomcast.operators.changes import CHANGE, VERSION
from roomcast.operators.features import FeatureSpec, apply_spec, keyed_changes, write_feature_table
from roomcast.operators.history import RecordedTable
from roomcast.operators.metrics import binary_metrics
from roomcast.operators.model import (
    ModelConfig,
    ModelRegistry,
    RegisteredModel,
    data_fingerprint,
    ensure_model,
    fit_classifier,
    predicted_class,
    read_model_configs,
)
from roomcast.operators.requests import conform_records
from roomcast.operators.split import train_test_split
from roomcast.plans.loads import LOOKED_UP, engineered_spec, feature_table_rows, training_base
from roomcast.plans.requests import counted_records, scoring_log
from roomcast.session import models_root, new_run_dir, workspace_root
from roomcast.sources.schemas import KEY, PREDICTION_VALUES, PREDICTIONS, TARGET
from roomcast.sources.tables import max_value, path_exists, read_path, read_table
from roomcast.streaming.sync import KeyedCopy

MODEL_PREFIX = "cancellation_"


def registry(spark: SparkSession) -> ModelRegistry:
    return ModelRegistry(spark, models_root(spark))


def configs(spark: SparkSession, data_dir: str) -> dict[str, ModelConfig]:
    return read_model_configs(read_table(spark, data_dir, "model_configs"))


def loads_current(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    return current_loads(read_table(spark, data_dir, "booking_loads"), version=version)


def dataset_version(spark: SparkSession, data_dir: str, version: int | None = None) -> int | None:
    """Highest load number read (a scan of one column, no cleaning pass)."""
    loads = read_table(spark, data_dir, "booking_loads")
    if version is not None:
        loads = loads.where(F.col("batch_id") <= version)
    return max_value(loads, "batch_id")


def input_signature(spark: SparkSession, data_dir: str) -> list[list[str]]:
    fields = [f for f in read_table(spark, data_dir, "bookings").schema.fields if f.name != TARGET]
    return [[f.name, f.dataType.simpleString()] for f in fields]


# ---------------------------------------------------------------- fitting
def fit_on_loads(spark: SparkSession, data_dir: str, config_name: str = "basic", version: int | None = None) -> RegisteredModel:
    """The model of a configuration fitted on current-loads train rows (up to ``version``)."""
    cfg = configs(spark, data_dir)[config_name]
    if cfg.fe_features and config_name == "engineered":
        return engineered_model(spark, data_dir, version)
    cur = loads_current(spark, data_dir, version)
    train = cur.where(F.col("split") == "train")
    meta = {
        "config_name": config_name,
        "dataset_version": dataset_version(spark, data_dir, version),
        "input_signature": input_signature(spark, data_dir),
        "training_data": "current loads",
    }
    return ensure_model(registry(spark), MODEL_PREFIX + config_name, train, cfg, meta, extra={"loads_up_to": version})


def feature_table_for(spark: SparkSession, data_dir: str, version: int | None = None) -> str:
    """Path of the keyed booking feature table built from the loads; written once per content."""
    rows = feature_table_rows(spark, data_dir, version)
    n, h = data_fingerprint(rows)
    digest = hashlib.sha1(f"{n}:{h}".encode()).hexdigest()[:16]
    path = f"{workspace_root(spark)}/feature_tables/booking_features/{digest}"
    if not path_exists(spark, path):
        write_feature_table(rows, path, KEY, "previous cancellations and room price per booking")
    return path


def engineered_rows(spark: SparkSession, rows: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Load rows with the two features looked up from the feature table and the stay length."""
    return apply_spec(spark, training_base(rows), spec, label=TARGET)


def engineered_model(spark: SparkSession, data_dir: str, version: int | None = None) -> RegisteredModel:
    """The engineered model, saved with its lookups and stay-length function."""
    cfg = configs(spark, data_dir)["engineered"]
    path = feature_table_for(spark, data_dir, version)
    spec = engineered_spec(path)
    cur = loads_current(spark, data_dir, version)
    train = engineered_rows(spark, cur.where(F.col("split") == "train"), spec)
    meta = {
        "config_name": "engineered",
        "dataset_version": dataset_version(spark, data_dir, version),
        "feature_spec": spec.to_json(),
        "input_signature": input_signature(spark, data_dir),
        "training_data": "current loads with feature lookups",
    }
    return ensure_model(registry(spark), MODEL_PREFIX + "engineered", train, cfg, meta, extra={"feature_table": path})


def score_with_spec(spark: SparkSession, model: RegisteredModel, rows: DataFrame) -> DataFrame:
    """Score rows that lack the looked-up features: the model's saved spec fetches them."""
    spec = FeatureSpec.from_json(model.meta["feature_spec"])
    return predicted_class(model.model, engineered_rows(spark, rows, spec))


def _test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return loads_current(spark, data_dir).where(F.col("split") == "test")


def _labelled(scored: DataFrame) -> DataFrame:
    return scored.withColumn("label", label_flag(TARGET))


def _metrics_row(scored: DataFrame) -> dict:
    m = binary_metrics(_labelled(scored), "label", "predicted_booking_status").first()
    return m.asDict() if m else {}


# ---------------------------------------------------------------- jobs
def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the configured boosted trees (500 trees, depth 6, rate 0.3) on assembled training features.

    Returns one row describing the fitted ensemble.
    """
    reg = fit_on_loads(spark, data_dir, "basic")
    gbt = reg.model.stages[-1]
    cfg = configs(spark, data_dir)["basic"]
    row = (
        "basic", reg.version, int(gbt.getNumTrees), int(gbt.totalNumNodes), int(gbt.numFeatures),
        int(reg.meta.get("train_rows", 0)), float(cfg.eta), int(cfg.max_depth),
    )
    return spark.createDataFrame(
        [row], "config_name string, model_version int, trees int, total_nodes int, features int, train_rows bigint, eta double, max_depth int"
    )


def predict_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 0/1 cancellation class for every current test row from the fitted basic model."""
    reg = fit_on_loads(spark, data_dir, "basic")
    scored = predicted_class(reg.model, _test_rows(spark, data_dir))
    return _labelled(scored).select(KEY, "label", "predicted_booking_status")


def _train_and_record(spark: SparkSession, data_dir: str, config_name: str) -> DataFrame:
    reg = fit_on_loads(spark, data_dir, config_name)
    cfg = configs(spark, data_dir)[config_name]
    test = _test_rows(spark, data_dir)
    if config_name == "engineered":
        scored = score_with_spec(spark, reg, test.drop(*LOOKED_UP))
    else:
        scored = predicted_class(reg.model, test)
    m = _metrics_row(scored)
    train_rows = int(reg.meta.get("train_rows", 0))
    metrics = {"accuracy": m.get("accuracy"), "precision": m.get("precision"), "test_rows": m.get("rows"), "train_rows": train_rows}
    # Save the fitted preprocessing and trees together as a new numbered version with its record.
    saved = registry(spark).register(reg.name, reg.model, dict(reg.meta, metrics=metrics), reg.path)
    row = (
        config_name, train_rows, int(m.get("rows") or 0), m.get("accuracy"), m.get("precision"),
        float(cfg.eta), int(cfg.n_estimators), int(cfg.max_depth), saved.meta.get("dataset_version"),
    )
    return spark.createDataFrame(
        [row],
        "config_name string, train_rows bigint, test_rows bigint, accuracy double, precision double, eta double, "
        "n_estimators int, max_depth int, dataset_version int",
    )


def train_basic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit preprocessing and trees on current train loads, evaluate on test loads, save a new version."""
    return _train_and_record(spark, data_dir, "basic")


def train_engineered_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate the engineered model (stay length, feature-table lookups), saved with its lookups."""
    return _train_and_record(spark, data_dir, "engineered")


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the basic model, reload that version from storage, and score current test loads with it."""
    reg = fit_on_loads(spark, data_dir, "basic")
    saved = registry(spark).register(reg.name, reg.model, reg.meta)
    reloaded = registry(spark).load(saved.name, saved.version, from_storage=True)
    scored = predicted_class(reloaded.model, _test_rows(spark, data_dir))
    return _labelled(scored).select(KEY, "label", "predicted_booking_status")


def score_with_feature_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score test rows lacking the looked-up features with the engineered model and its saved spec."""
    reg = fit_on_loads(spark, data_dir, "engineered")
    reloaded = registry(spark).load(reg.name, reg.version, from_storage=True)
    rows = _test_rows(spark, data_dir).drop(*LOOKED_UP)
    return _labelled(score_with_spec(spark, reloaded, rows)).select(KEY, "label", "predicted_booking_status")


def published_columns(scored: DataFrame, *more: str) -> DataFrame:
    """The columns of the predictions table, in their types, from scored load rows."""
    return scored.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in PREDICTIONS.fields], *more)


def publish_predictions_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score all current loads with a saved model version and publish the keyed predictions table, recording its changes."""
    out_dir = out_dir or new_run_dir(spark, "publish_predictions_table")
    reg = fit_on_loads(spark, data_dir, "basic")
    model = registry(spark).load(reg.name, reg.version, from_storage=True)
    table = RecordedTable(spark, f"{out_dir}/booking_predictions", KEY, PREDICTION_VALUES,
                          f"cancellation predictions of model {model.name} version {model.version}")
    return table.replace_latest(published_columns(predicted_class(model.model, loads_current(spark, data_dir))))


def refresh_published_predictions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bring the published predictions up to the newest load, scoring only bookings that are new or whose inputs changed.

    The model is that of the load before.  Returns the row changes, which are also appended to ``<out_dir>/changes``
    under the newest load's number; the keyed table is ``<out_dir>/booking_predictions``.
    """
    out_dir = out_dir or new_run_dir(spark, "refresh_published_predictions")
    last_two = read_table(spark, data_dir, "booking_loads").select("batch_id").distinct().orderBy(F.desc("batch_id")).limit(2).collect()
    if len(last_two) < 2:
        raise ValueError("a refresh needs an earlier load that the table was published from")
    new, old = (r["batch_id"] for r in last_two)
    reg = fit_on_loads(spark, data_dir, "basic", old)
    model = registry(spark).load(reg.name, reg.version, from_storage=True).model
    cfg = configs(spark, data_dir)["basic"]
    inputs = [*cfg.cat_features, *cfg.numeric_inputs]
    published = KeyedCopy(spark, f"{out_dir}/booking_predictions", KEY, PREDICTION_VALUES)

    def record(changes: DataFrame, version: int) -> DataFrame:
        path = f"{out_dir}/changes/{VERSION}={version}"
        changes.write.mode("overwrite").parquet(path)
        stored = read_path(spark, path, changes.schema)
        published.add(stored.withColumn(VERSION, F.lit(version).cast("long")))
        return stored

    before, after = loads_current(spark, data_dir, old), loads_current(spark, data_dir, new)
    if not published.table.commits():
        record(published_columns(predicted_class(model, before)).withColumn(CHANGE, F.lit("insert")), old)
    changed = keyed_changes(before, after, KEY, inputs, CHANGE)
    fresh = F.col(CHANGE).isin("insert", "update_postimage")
    scored = published_columns(predicted_class(model, changed.where(fresh)), CHANGE)
    # What the table held is read from it, not scored again.
    kept = published.live().join(changed.where(~fresh).select(KEY, CHANGE), KEY).select(scored.columns)
    return record(scored.unionByName(kept), new)


REGULARISATIONS = (0.0, 0.001, 0.003)    # least gain of a split; 0 is no regularisation


def tune_basic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose how much a split must gain on held-back training rows, then refit the choice and test it once.

    Bookings whose key hashes into three sixteenths are held back, so the choice is the same on every run.
    """
    cfg = configs(spark, data_dir)["basic"]
    cur = loads_current(spark, data_dir)
    held_back = F.md5(F.concat(F.lit("42:"), KEY)).substr(1, 1) < "3"
    train = cur.where(F.col("split") == "train")
    fitted = _fit_many(spark, data_dir, [(fit_classifier, train.where(~held_back), replace(cfg, min_gain=g)) for g in REGULARISATIONS])
    results = [_metrics_row(predicted_class(model, train.where(held_back))) for model, _ in fitted]
    accuracy = [m.get("accuracy") or 0.0 for m in results]
    best = accuracy.index(max(accuracy))
    meta = {"config_name": "basic", "dataset_version": dataset_version(spark, data_dir), "input_signature": input_signature(spark, data_dir)}
    chosen = ensure_model(registry(spark), MODEL_PREFIX + "basic", train, replace(cfg, min_gain=REGULARISATIONS[best]), meta,
                          extra={"loads_up_to": None})
    test = _metrics_row(predicted_class(chosen.model, cur.where(F.col("split") == "test")))
    registry(spark).register(chosen.name, chosen.model, dict(
        chosen.meta, settings={"min_gain": REGULARISATIONS[best]}, metrics={"validation_accuracy": accuracy[best], "test_accuracy": test.get("accuracy")}), chosen.path)
    rows = [(i, f"least gain of a split {g}", int(m.get("rows") or 0), m.get("accuracy"), i == best, test.get("accuracy") if i == best else None)
            for i, (g, m) in enumerate(zip(REGULARISATIONS, results))]
    return spark.createDataFrame(
        rows, "candidate int, settings string, validation_rows bigint, validation_accuracy double, chosen boolean, test_accuracy double")


def _fit_many(spark: SparkSession, data_dir: str, tasks: list) -> list:
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        futures = [pool.submit(fn, *args) for fn, *args in tasks]
        return [f.result() for f in futures]


def compare_config_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """One model per stored configuration (fitted concurrently), with holdout accuracy and precision."""
    cfgs = configs(spark, data_dir)
    names = sorted(cfgs)
    models = _fit_many(spark, data_dir, [(fit_on_loads, spark, data_dir, n) for n in names])
    test = _test_rows(spark, data_dir)
    rows = []
    for name, reg in zip(names, models):
        scored = score_with_spec(spark, reg, test.drop(*LOOKED_UP)) if "feature_spec" in reg.meta else predicted_class(reg.model, test)
        m = _metrics_row(scored)
        c = cfgs[name]
        rows.append((name, int(reg.meta.get("train_rows", 0)), int(m.get("rows") or 0), m.get("accuracy"), m.get("precision"),
                     float(c.eta), int(c.n_estimators), int(c.max_depth)))
    return spark.createDataFrame(
        rows,
        "config_name string, train_rows bigint, test_rows bigint, accuracy double, precision double, eta double, n_estimators int, max_depth int",
    )


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted against observed cancellation shares of the test rows, in ten bands of the predicted probability."""
    reg = fit_on_loads(spark, data_dir, "basic")
    scored = _labelled(reg.model.transform(_test_rows(spark, data_dir))).select(
        "label", vector_to_array("probability")[1].alias("probability"))
    per_band = scored.groupBy(F.least(F.floor(F.col("probability") * 10), F.lit(9)).cast("int").alias("band")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("probability").alias("mean_probability"), F.avg("label").alias("cancelled_share"))
    bands = spark.range(10).select(F.col("id").cast("int").alias("band"))
    return bands.join(per_band, "band", "left").withColumn("rows", F.coalesce("rows", F.lit(0).cast("long")))


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The basic model's holdout accuracy and precision per market segment."""
    reg = fit_on_loads(spark, data_dir, "basic")
    scored = _labelled(predicted_class(reg.model, _test_rows(spark, data_dir)))
    return binary_metrics(scored, "label", "predicted_booking_status", ["market_segment_type"]).select(
        "market_segment_type", "rows", "accuracy", "precision"
    )


def model_version_prediction_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout bookings on which the basic and the engineered model disagree."""
    basic, engineered = _fit_many(spark, data_dir, [(fit_on_loads, spark, data_dir, "basic"), (fit_on_loads, spark, data_dir, "engineered")])
    test = _test_rows(spark, data_dir)
    b = _labelled(predicted_class(basic.model, test)).select(KEY, "label", F.col("predicted_booking_status").alias("basic_prediction"))
    e = score_with_spec(spark, engineered, test.drop(*LOOKED_UP)).select(KEY, F.col("predicted_booking_status").alias("engineered_prediction"))
    return b.join(e, KEY).where(F.col("basic_prediction") != F.col("engineered_prediction"))


def retrain_by_load_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the basic model on each dataset version (concurrently) and score all test loads."""
    top = max_value(read_table(spark, data_dir, "booking_loads"), "batch_id") or 0
    versions = list(range(1, top + 1))
    models = _fit_many(spark, data_dir, [(fit_on_loads, spark, data_dir, "basic", v) for v in versions])
    test = _test_rows(spark, data_dir)
    rows = []
    for v, reg in zip(versions, models):
        m = _metrics_row(predicted_class(reg.model, test))
        rows.append((v, int(reg.meta.get("train_rows", 0)), m.get("accuracy"), m.get("precision")))
    return spark.createDataFrame(rows, "batch_id int, train_rows bigint, accuracy double, precision double")


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the clean export, train the basic model on train rows, report holdout metrics in one row."""
    cfg = configs(spark, data_dir)["basic"]
    clean = clean_bookings(read_table(spark, data_dir, "bookings"))
    split = train_test_split(clean, KEY, cfg.test_size, cfg.seed)
    reg = ensure_model(
        registry(spark), MODEL_PREFIX + "basic_export", split.where(F.col("split") == "train"), cfg,
        {"config_name": "basic", "training_data": "clean export split", "input_signature": input_signature(spark, data_dir)},
    )
    scored = _labelled(predicted_class(reg.model, split.where(F.col("split") == "test")))
    m = binary_metrics(scored, "label", "predicted_booking_status")
    return m.select(
        F.lit(int(reg.meta.get("train_rows", 0))).cast("bigint").alias("train_rows"), F.col("rows").alias("test_rows"),
        "accuracy", "precision", "tn", "fp", "fn", "tp",
    )


# ---------------------------------------------------------------- request scoring
def conformed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted scoring records conformed to the input signature (request id, index, time, fields, flags)."""
    return conform_records(counted_records(scoring_log(spark, data_dir)))


def score_conformed(model: RegisteredModel, conformed: DataFrame) -> DataFrame:
    return predicted_class(model.model, conformed)


def score_request_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every counted scoring record with the saved basic model version; flag misfit records."""
    out_dir = out_dir or new_run_dir(spark, "score_request_log")
    reg = fit_on_loads(spark, data_dir, "basic")
    model = registry(spark).load(reg.name, reg.version, from_storage=True)
    conformed = conformed_requests(spark, data_dir)
    flagged = conformed.where((F.size("bad_fields") > 0) | (F.size("missing_fields") > 0))
    flagged.select("request_id", "record_index", "bad_fields", "missing_fields", "extra_fields").write.mode("overwrite").parquet(
        f"{out_dir}/signature_flags"
    )
    return score_conformed(model, conformed).select("request_id", "record_index", KEY, "predicted_booking_status")


def request_scores_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: scored request records and how many were predicted to cancel."""
    reg = fit_on_loads(spark, data_dir, "basic")
    scored = score_conformed(reg, conformed_requests(spark, data_dir))
    return scored.groupBy(utc_day("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("predicted_booking_status") == 1).alias("predicted_canceled")
    ).withColumn("canceled_share", F.col("predicted_canceled") / F.col("records"))

