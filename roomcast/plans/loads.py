"""Jobs over the appended train/test loads: current rows, preprocessing
statistics and encodings, the keyed feature table, the engineered training set,
load history reports, version reloads and request samples.

Each job takes ``(spark, data_dir)``; jobs that write use a fresh run folder.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomcast.functions.columns import cast_columns, records_to_json, stamp_load_time
from roomcast.functions.feature_functions import STAY_LENGTH, FeatureFunction
from roomcast.operators.cleaning import clean_bookings, current_loads
from roomcast.operators.features import (
    FeatureLookup,
    FeatureSpec,
    apply_spec,
    build_feature_table as feature_columns,
    keyed_changes,
    write_feature_table,
)
from roomcast.operators.history import RecordedTable, value_runs
from roomcast.operators.model import read_model_configs
from roomcast.operators.preprocess import (
    category_vocabulary as vocabulary_rows,
    feature_array,
    fit_preprocessing,
    one_hot_encoded,
    scaler_statistics as scaler_rows,
    standardised,
)
from roomcast.operators.split import find_split_cut, sample_with_replacement, split_label
from roomcast.session import new_run_dir
from roomcast.sources.schemas import BOOKINGS, BOOKING_COLUMNS, KEY, REQUEST_COLUMNS
from roomcast.sources.tables import append_named_table, append_table, dataset_as_of, max_value, path_exists, read_path, read_table

FEATURE_CASTS = {"no_of_previous_cancellations": "int", "avg_price_per_room": "float"}
LOOKED_UP = list(FEATURE_CASTS)

# ---------------------------------------------------------------- result SQL (DuckDB)
# Current loads, as DuckDB SQL over a view named ``booking_loads``; ``{version_filter}``
# narrows the loads read.
CURRENT_LOADS_SQL_TEMPLATE = """
{p}valid AS (
  SELECT * FROM booking_loads
  WHERE Booking_ID IS NOT NULL AND booking_status IN ('Canceled', 'Not_Canceled') {version_filter}
), {p}top AS (
  SELECT v.* FROM {p}valid v JOIN (SELECT Booking_ID, max(batch_id) AS mb FROM {p}valid GROUP BY Booking_ID) m
    ON v.Booking_ID = m.Booking_ID AND v.batch_id = m.mb
), {p}dist AS (SELECT DISTINCT * FROM {p}top),
{p}cur AS (SELECT * FROM {p}dist WHERE Booking_ID IN (SELECT Booking_ID FROM {p}dist GROUP BY Booking_ID HAVING count(*) = 1))"""
CURRENT_LOADS_SQL = CURRENT_LOADS_SQL_TEMPLATE.format(version_filter="", p="")

NUMERIC_BASIC = [
    "no_of_adults", "no_of_children", "no_of_weekend_nights", "no_of_week_nights", "required_car_parking_space",
    "arrival_year", "arrival_month", "arrival_date", "repeated_guest", "no_of_previous_cancellations",
    "no_of_previous_bookings_not_canceled", "avg_price_per_room", "no_of_special_requests",
]

SCALER_STATISTICS_SQL = "WITH" + CURRENT_LOADS_SQL + ", train AS (SELECT *, no_of_week_nights + no_of_weekend_nights AS no_of_nights FROM cur WHERE split = 'train')\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, stddev_pop({c}) AS std FROM train"
    for c in NUMERIC_BASIC + ["no_of_nights"]
)

CATEGORY_VOCABULARY_SQL = "WITH" + CURRENT_LOADS_SQL + """, long AS (
  SELECT 'type_of_meal_plan' AS column_name, type_of_meal_plan AS category FROM cur WHERE split = 'train'
  UNION SELECT 'room_type_reserved', room_type_reserved FROM cur WHERE split = 'train'
  UNION SELECT 'market_segment_type', market_segment_type FROM cur WHERE split = 'train'
)
SELECT column_name, CAST(row_number() OVER (PARTITION BY column_name ORDER BY category ASC NULLS LAST) - 1 AS INTEGER) AS position,
       category FROM long"""

BUILD_FEATURE_TABLE_SQL = "WITH" + CURRENT_LOADS_SQL + """
SELECT Booking_ID, CAST(no_of_previous_cancellations AS INTEGER) AS no_of_previous_cancellations,
       CAST(avg_price_per_room AS FLOAT) AS avg_price_per_room FROM cur"""

BUILD_TRAINING_SET_SQL = "WITH" + CURRENT_LOADS_SQL + """, ft AS (
  SELECT Booking_ID, CAST(no_of_previous_cancellations AS INTEGER) AS no_of_previous_cancellations,
         CAST(avg_price_per_room AS FLOAT) AS avg_price_per_room FROM cur)
SELECT c.Booking_ID, no_of_adults, no_of_children, CAST(no_of_weekend_nights AS INTEGER) AS no_of_weekend_nights,
       CAST(no_of_week_nights AS INTEGER) AS no_of_week_nights, type_of_meal_plan, required_car_parking_space,
       room_type_reserved, lead_time, arrival_year, arrival_month, arrival_date, market_segment_type, repeated_guest,
       no_of_previous_bookings_not_canceled, no_of_special_requests, booking_status,
       ft.no_of_previous_cancellations, ft.avg_price_per_room,
       CAST(no_of_week_nights + no_of_weekend_nights AS INTEGER) AS no_of_nights
FROM cur c LEFT JOIN ft ON c.Booking_ID = ft.Booking_ID WHERE c.split = 'train'"""

RELOAD_TRAINING_VERSION_SQL = "SELECT * FROM booking_loads WHERE split = 'train' AND batch_id <= 2"

LOAD_RERUN_DUPLICATES_SQL = """
SELECT Booking_ID, list_sort(list_distinct(list(batch_id))) AS batches, count(*) AS rows
FROM booking_loads WHERE Booking_ID IS NOT NULL GROUP BY Booking_ID HAVING count(DISTINCT batch_id) >= 2"""

STATUS_CHANGES_SQL = """
WITH r AS (SELECT * FROM booking_loads WHERE Booking_ID IS NOT NULL AND booking_status IS NOT NULL)
SELECT Booking_ID,
       min(booking_status) FILTER (WHERE batch_id = lo) AS first_status,
       max(booking_status) FILTER (WHERE batch_id = hi) AS last_status,
       list_sort(list_distinct(list(booking_status))) AS statuses
FROM (SELECT *, min(batch_id) OVER (PARTITION BY Booking_ID) AS lo, max(batch_id) OVER (PARTITION BY Booking_ID) AS hi FROM r)
GROUP BY Booking_ID HAVING count(DISTINCT booking_status) >= 2"""

APPEND_NAMED_SPLIT_TABLES_SQL = """
WITH named AS (
  SELECT split || '_set' AS table_name, batch_id, Booking_ID, min(batch_id) OVER (PARTITION BY split, Booking_ID) AS first_batch
  FROM booking_loads WHERE split IN ('train', 'test')
)
SELECT table_name, batch_id, count(*) AS rows, count(DISTINCT Booking_ID) AS keys,
       count(DISTINCT CASE WHEN first_batch = batch_id THEN Booking_ID END) AS new_keys
FROM named GROUP BY table_name, batch_id"""

SPLIT_LEAKAGE_KEYS_SQL = """
SELECT Booking_ID,
       list_sort(list_distinct(list(batch_id) FILTER (WHERE split = 'train'))) AS train_batches,
       list_sort(list_distinct(list(batch_id) FILTER (WHERE split = 'test'))) AS test_batches
FROM booking_loads WHERE Booking_ID IS NOT NULL GROUP BY Booking_ID
HAVING count(*) FILTER (WHERE split = 'train') > 0 AND count(*) FILTER (WHERE split = 'test') > 0"""

FEATURE_TABLE_CHANGES_SQL = (
    "WITH"
    + CURRENT_LOADS_SQL_TEMPLATE.format(version_filter="AND batch_id <= 2", p="old_")
    + ","
    + CURRENT_LOADS_SQL
    + """, o AS (SELECT Booking_ID, CAST(no_of_previous_cancellations AS INTEGER) AS pc, CAST(avg_price_per_room AS FLOAT) AS pr FROM old_cur),
n AS (SELECT Booking_ID, CAST(no_of_previous_cancellations AS INTEGER) AS pc, CAST(avg_price_per_room AS FLOAT) AS pr FROM cur)
SELECT n.Booking_ID, n.pc AS no_of_previous_cancellations, n.pr AS avg_price_per_room, 'insert' AS _change_type
  FROM n WHERE n.Booking_ID NOT IN (SELECT Booking_ID FROM o)
UNION ALL SELECT o.Booking_ID, o.pc, o.pr, 'delete' FROM o WHERE o.Booking_ID NOT IN (SELECT Booking_ID FROM n)
UNION ALL SELECT o.Booking_ID, o.pc, o.pr, 'update_preimage' FROM o JOIN n USING (Booking_ID)
  WHERE o.pc IS DISTINCT FROM n.pc OR o.pr IS DISTINCT FROM n.pr
UNION ALL SELECT n.Booking_ID, n.pc, n.pr, 'update_postimage' FROM o JOIN n USING (Booking_ID)
  WHERE o.pc IS DISTINCT FROM n.pc OR o.pr IS DISTINCT FROM n.pr"""
)

# Every version's table, then runs of versions without a change of the values.
FEATURE_TABLE_HISTORY_SQL = """
WITH valid AS (
  SELECT * FROM booking_loads WHERE Booking_ID IS NOT NULL AND booking_status IN ('Canceled', 'Not_Canceled')
), versions AS (
  SELECT batch_id AS v, row_number() OVER (ORDER BY batch_id) AS nth FROM (SELECT DISTINCT batch_id FROM booking_loads)
), top AS (
  SELECT t.v, t.nth, r.* FROM valid r JOIN versions t ON r.batch_id <= t.v
  QUALIFY r.batch_id = max(r.batch_id) OVER (PARTITION BY t.v, r.Booking_ID)
), tables AS (
  SELECT v, nth, Booking_ID, CAST(min(no_of_previous_cancellations) AS INTEGER) AS pc, CAST(min(avg_price_per_room) AS FLOAT) AS pr
  FROM (SELECT DISTINCT * FROM top) GROUP BY v, nth, Booking_ID HAVING count(*) = 1
), marked AS (
  SELECT *, CASE WHEN lag(nth) OVER w = nth - 1 AND lag(pc) OVER w IS NOT DISTINCT FROM pc
                      AND lag(pr) OVER w IS NOT DISTINCT FROM pr THEN 0 ELSE 1 END AS fresh
  FROM tables WINDOW w AS (PARTITION BY Booking_ID ORDER BY nth)
), runs AS (SELECT *, sum(fresh) OVER (PARTITION BY Booking_ID ORDER BY nth) AS run FROM marked)
SELECT Booking_ID, any_value(pc) AS no_of_previous_cancellations, any_value(pr) AS avg_price_per_room, min(v) AS first_version,
       CASE WHEN max(v) < (SELECT max(v) FROM versions) THEN max(v) END AS last_version
FROM runs GROUP BY Booking_ID, run"""


CATEGORICAL_BASIC = ["type_of_meal_plan", "room_type_reserved", "market_segment_type"]

_TRAIN_STATS_SQL = ", train_stats AS (SELECT " + ", ".join(
    f"avg({c}) AS m_{c}, CASE WHEN stddev_pop({c}) = 0 THEN 1 ELSE stddev_pop({c}) END AS s_{c}" for c in NUMERIC_BASIC
) + " FROM cur WHERE split = 'train')"
_VOCAB_SQL = ", vocab AS (SELECT " + ", ".join(
    f"(SELECT list(v ORDER BY v ASC NULLS LAST) FROM (SELECT DISTINCT {c} AS v FROM cur WHERE split = 'train')) AS v_{c}"
    for c in CATEGORICAL_BASIC
) + ")"


def _one_hot_sql(c: str) -> str:
    return f"list_transform(v_{c}, lambda x: CASE WHEN {c} IS NOT DISTINCT FROM x THEN 1.0 ELSE 0.0 END)"


def _scaled_sql(c: str) -> str:
    return f"(CAST({c} AS DOUBLE) - m_{c}) / s_{c}"


ONE_HOT_ENCODE_SQL = "WITH" + CURRENT_LOADS_SQL + _VOCAB_SQL + "\nSELECT Booking_ID, " + ", ".join(
    f"CAST({_one_hot_sql(c)} AS DOUBLE[]) AS {c}" for c in CATEGORICAL_BASIC
) + " FROM cur, vocab"

STANDARD_SCALE_SQL = "WITH" + CURRENT_LOADS_SQL + _TRAIN_STATS_SQL + "\nSELECT Booking_ID, " + ", ".join(
    f"{_scaled_sql(c)} AS {c}" for c in NUMERIC_BASIC
) + " FROM cur, train_stats"

FEATURE_VECTORS_SQL = "WITH" + CURRENT_LOADS_SQL + _TRAIN_STATS_SQL + _VOCAB_SQL + "\nSELECT Booking_ID, CAST(list_concat(" + ", ".join(
    _one_hot_sql(c) for c in CATEGORICAL_BASIC
) + ", [" + ", ".join(_scaled_sql(c) for c in NUMERIC_BASIC) + "]) AS DOUBLE[]) AS features FROM cur, train_stats, vocab"


# ---------------------------------------------------------------- helpers
def loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "booking_loads")


def current(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """Current rows of the loads (latest load per key, repeats once, conflicting keys dropped)."""
    return current_loads(loads(spark, data_dir), version=version)


def basic_config(spark: SparkSession, data_dir: str, name: str = "basic"):
    return read_model_configs(read_table(spark, data_dir, "model_configs"))[name]


# ---------------------------------------------------------------- preprocessing jobs
def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct training values of each categorical input, null last, with positions."""
    cfg = basic_config(spark, data_dir)
    train = current(spark, data_dir).where(F.col("split") == "train")
    return vocabulary_rows(train, list(cfg.cat_features))


def scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation of each numeric input and the stay length over training rows."""
    cfg = basic_config(spark, data_dir)
    train = current(spark, data_dir).where(F.col("split") == "train")
    train = train.withColumn("no_of_nights", F.col("no_of_week_nights") + F.col("no_of_weekend_nights"))
    return scaler_rows(train, list(cfg.num_features) + ["no_of_nights"])


def _fitted(spark: SparkSession, data_dir: str):
    cfg = basic_config(spark, data_dir)
    cur = current(spark, data_dir)
    train = cur.where(F.col("split") == "train")
    vocab, stats = fit_preprocessing(train, list(cfg.cat_features), list(cfg.num_features))
    return cfg, cur, vocab, stats


def one_hot_encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current row's categorical inputs as 0/1 slots over the training vocabulary."""
    cfg, cur, vocab, _ = _fitted(spark, data_dir)
    return one_hot_encoded(cur.select(KEY, *cfg.cat_features), vocab)


def standard_scale_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current row's numeric inputs standardised with training mean and population deviation."""
    cfg, cur, _, stats = _fitted(spark, data_dir)
    return cur.select(KEY, *[standardised(c, stats).alias(c) for c in cfg.num_features])


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current row's model input: one-hot blocks then standardised numeric inputs."""
    cfg, cur, vocab, stats = _fitted(spark, data_dir)
    encoded = one_hot_encoded(cur.select(KEY, *cfg.cat_features, *cfg.num_features), vocab)
    return encoded.select(KEY, feature_array(list(cfg.cat_features), list(cfg.num_features), stats).alias("features"))


# ---------------------------------------------------------------- feature table and training set
def feature_table_rows(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """Per current key: previous cancellations as int and room price as 32-bit float."""
    return feature_columns(current(spark, data_dir, version), KEY, FEATURE_CASTS)


FEATURE_TABLE_TEXT = "previous cancellations and room price per booking"


def recorded_feature_table(spark: SparkSession, out_dir: str) -> RecordedTable:
    return RecordedTable(spark, f"{out_dir}/booking_features", KEY, LOOKED_UP, FEATURE_TABLE_TEXT)


def build_feature_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace the keyed booking feature table (checked key), record what changed, and return it as stored."""
    table = recorded_feature_table(spark, out_dir or new_run_dir(spark, "build_feature_table"))
    return table.replace_latest(feature_table_rows(spark, data_dir))


def feature_table_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace the feature table after every load, and give each booking's values with the versions they held for."""
    out_dir = out_dir or new_run_dir(spark, "feature_table_history")
    table = recorded_feature_table(spark, out_dir)
    versions = sorted(r[0] for r in loads(spark, data_dir).select("batch_id").distinct().collect())    # one row per load
    for version, previous in zip(versions, [None, *versions]):
        table.replace(feature_table_rows(spark, data_dir, version), version, previous)
    changes = table.changes()
    if changes is None:
        raise ValueError("no load to build the feature table from")
    return value_runs(changes, KEY, LOOKED_UP, versions)


def _log_version(spark: SparkSession, out_dir: str, table: str, path: str, version: int | None = None) -> None:
    """Append one row to the folder's change record: table, version, rows, time."""
    rows = read_path(spark, path).count()
    now = datetime.now(timezone.utc)
    spark.createDataFrame([(table, version, rows, now)], "table string, version int, rows bigint, written_at timestamp") \
        .coalesce(1).write.mode("append").parquet(f"{out_dir}/_changes")


def engineered_spec(feature_table_path: str) -> FeatureSpec:
    """Lookups of the two stored features by key, plus the stay-length function."""
    stay = FeatureFunction(
        udf_name=STAY_LENGTH.name,
        output_name="no_of_nights",
        input_bindings={"no_of_week_nights": "no_of_week_nights", "no_of_weekend_nights": "no_of_weekend_nights"},
    )
    return FeatureSpec(
        lookups=[FeatureLookup(feature_table_path, tuple(LOOKED_UP), KEY)],
        functions=[(stay, STAY_LENGTH)],
        exclude_columns=["update_timestamp_utc", "split", "batch_id"],
    )


def training_base(rows: DataFrame) -> DataFrame:
    """Load rows without the looked-up features, night counts as int."""
    return cast_columns(rows.drop(*LOOKED_UP), {"no_of_weekend_nights": "int", "no_of_week_nights": "int"})


def build_training_set(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Engineered training set: train rows, two features looked up by key, stay length by function."""
    out_dir = out_dir or new_run_dir(spark, "build_training_set")
    path = f"{out_dir}/booking_features"
    write_feature_table(feature_table_rows(spark, data_dir), path, KEY, FEATURE_TABLE_TEXT)
    train = current(spark, data_dir).where(F.col("split") == "train")
    return apply_spec(spark, training_base(train), engineered_spec(path), label="booking_status")


# ---------------------------------------------------------------- load history
def reload_training_version(spark: SparkSession, data_dir: str, version: int = 2) -> DataFrame:
    """Training rows exactly as they stood at a dataset version (later loads are pruned)."""
    return dataset_as_of(loads(spark, data_dir), version).where(F.col("split") == "train")


def load_rerun_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings appended by two or more loads: their load numbers and row count."""
    rows = loads(spark, data_dir).where(F.col(KEY).isNotNull())
    per_key = rows.groupBy(KEY).agg(F.sort_array(F.collect_set("batch_id")).alias("batches"), F.count(F.lit(1)).alias("rows"))
    return per_key.where(F.size("batches") >= 2)


def status_changes_between_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings whose label differs between loads: first and last status and all statuses."""
    rows = loads(spark, data_dir).where(F.col(KEY).isNotNull() & F.col("booking_status").isNotNull())
    per_key = rows.groupBy(KEY).agg(
        F.min(F.struct("batch_id", "booking_status")).alias("_first"),
        F.max(F.struct("batch_id", "booking_status")).alias("_last"),
        F.sort_array(F.collect_set("booking_status")).alias("statuses"),
    )
    return per_key.where(F.size("statuses") >= 2).select(
        KEY, F.col("_first.booking_status").alias("first_status"), F.col("_last.booking_status").alias("last_status"), "statuses"
    )


def split_leakage_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings loaded as training rows in one load and as test rows in another."""
    rows = loads(spark, data_dir).where(F.col(KEY).isNotNull())
    per_key = rows.groupBy(KEY).agg(
        F.sort_array(F.collect_set(F.when(F.col("split") == "train", F.col("batch_id")))).alias("train_batches"),
        F.sort_array(F.collect_set(F.when(F.col("split") == "test", F.col("batch_id")))).alias("test_batches"),
    )
    return per_key.where((F.size("train_batches") > 0) & (F.size("test_batches") > 0))


def feature_table_changes(spark: SparkSession, data_dir: str, old_version: int = 2) -> DataFrame:
    """Feature-table row changes between the table built from loads up to a version and from all loads."""
    old = feature_table_rows(spark, data_dir, old_version)
    new = feature_table_rows(spark, data_dir)
    return keyed_changes(old, new, KEY, LOOKED_UP)


def make_request_sample(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 0) -> DataFrame:
    """``n`` current training rows drawn with replacement, each as a one-record request body."""
    train = current(spark, data_dir).where(F.col("split") == "train")
    drawn = sample_with_replacement(train, n, KEY, seed)
    return drawn.select("draw", KEY, records_to_json(REQUEST_COLUMNS).alias("body"))


# ---------------------------------------------------------------- named tables
def append_named_split_tables(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Append every load to the catalog tables ``train_set`` and ``test_set``, and report what each load added to them.

    The tables are in ``database``, by default a new one in this run's folder.  Per table and load: its rows, its different
    bookings, and those of them that no earlier load of the table holds.
    """
    if database is None:
        database = f"loads_{uuid.uuid4().hex[:12]}"
        spark.sql(f"CREATE DATABASE {database} LOCATION '{new_run_dir(spark, 'append_named_split_tables')}'")
    names = {"train": "train_set", "test": "test_set"}
    rows = loads(spark, data_dir).where(F.col("split").isin(*names))
    held = sorted(tuple(r) for r in rows.select("batch_id", "split").distinct().collect())     # two rows per load at most
    for version, split in held:
        load = rows.where((F.col("batch_id") == version) & (F.col("split") == split)).drop("split")
        append_named_table(load, f"{database}.{names[split]}", "batch_id", version)
    reports = [_added_by_load(spark.table(f"{database}.{names[split]}"), names[split]) for split in sorted({s for _, s in held})]
    if not reports:
        raise ValueError("no load has train or test rows")
    return reports[0] if len(reports) == 1 else reports[0].unionByName(reports[1])


def _added_by_load(table: DataFrame, name: str) -> DataFrame:
    per_key = table.groupBy("batch_id", KEY).agg(F.count(F.lit(1)).alias("rows"))
    first = F.min("batch_id").over(Window.partitionBy(KEY))     # over one row per load
    known = F.col(KEY).isNotNull()
    return per_key.withColumn("_first", first).groupBy(F.lit(name).alias("table_name"), "batch_id").agg(
        F.sum("rows").alias("rows"), F.count_if(known).alias("keys"), F.count_if(known & (F.col("_first") == F.col("batch_id"))).alias("new_keys"))


# ---------------------------------------------------------------- preparation load
def prepare_splits(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Split clean bookings, stamp the load time and append both splits as a new numbered load.

    Train rows go to ``<out_dir>/train`` and test rows to ``<out_dir>/test`` (created on
    first use, partitioned by ``batch_id``); the new load number is one more than the
    highest already stored and is recorded, with row counts, in ``<out_dir>/_changes``.
    """
    out_dir = out_dir or new_run_dir(spark, "prepare_splits")
    started = datetime.now(timezone.utc)
    clean = clean_bookings(read_table(spark, data_dir, "bookings"))
    _, _, cut = find_split_cut(clean, KEY, test_size, seed)
    train_path, test_path = f"{out_dir}/train", f"{out_dir}/test"
    previous = [max_value(read_path(spark, p), "batch_id") for p in (train_path, test_path) if path_exists(spark, p)]
    previous = [v for v in previous if v is not None]
    batch_id = (max(previous) + 1) if previous else 1
    load = stamp_load_time(clean.withColumn("split", split_label(cut, KEY, seed)), started).withColumn(
        "batch_id", F.lit(batch_id).cast("int")
    )
    append_table(load.where(F.col("split") == "train"), train_path, ["batch_id"])
    append_table(load.where(F.col("split") == "test"), test_path, ["batch_id"])
    _log_version(spark, out_dir, "train", train_path, batch_id)
    _log_version(spark, out_dir, "test", test_path, batch_id)
    cols = BOOKING_COLUMNS + ["split", "update_timestamp_utc", "batch_id"]
    both = read_path(spark, train_path).unionByName(read_path(spark, test_path))
    return both.where(F.col("batch_id") == batch_id).select(*[F.col(c) for c in cols]).select(
        *[F.col(f.name).cast(f.dataType) for f in BOOKINGS.fields], "split", "update_timestamp_utc", "batch_id"
    )
