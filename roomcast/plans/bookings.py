"""Jobs over the raw booking export: validation, the reproducible split, label
and rule checks, data-quality reports and request bodies.

Each job takes ``(spark, data_dir)``: the folder holding the input tables.
Jobs that write choose a fresh run folder in the shared workspace.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomcast.functions.columns import (
    category_normal_form,
    is_real_date,
    label_encode,
    label_flag,
    records_to_json,
)
from roomcast.functions.feature_functions import STAY_LENGTH, FeatureFunction, apply_function, register_function
from roomcast.operators.cleaning import clean_bookings, quarantine_groups, quarantine_rows
from roomcast.operators.keys import key_violations, require_primary_key
from roomcast.operators.metrics import binary_metrics, confusion_cells, rule_prediction
from roomcast.operators.split import train_test_split as split_rows
from roomcast.session import new_run_dir
from roomcast.sources.schemas import BOOKINGS, KEY, REQUEST_COLUMNS, TARGET
from roomcast.sources.tables import read_path, read_table, replace_table

CATEGORICAL = ["type_of_meal_plan", "room_type_reserved", "market_segment_type"]

# ---------------------------------------------------------------- result SQL (DuckDB)
# Clean bookings and the split, as DuckDB SQL over a view named ``bookings``.
CLEAN_BOOKINGS_SQL = """
valid AS (
  SELECT DISTINCT * FROM bookings
  WHERE Booking_ID IS NOT NULL AND booking_status IN ('Canceled', 'Not_Canceled')
), clean AS (
  SELECT * FROM valid
  WHERE Booking_ID IN (SELECT Booking_ID FROM valid GROUP BY Booking_ID HAVING count(*) = 1)
)"""

SPLIT_BOOKINGS_SQL = CLEAN_BOOKINGS_SQL + """, split AS (
  SELECT *, CASE WHEN row_number() OVER (ORDER BY md5(concat('42:', Booking_ID)), Booking_ID)
                      <= ceil(CAST(0.2 AS DOUBLE) * count(*) OVER ()) THEN 'test' ELSE 'train' END AS split
  FROM clean
)"""

INGEST_BOOKINGS_SQL = "WITH" + CLEAN_BOOKINGS_SQL + " SELECT * FROM clean"

TRAIN_TEST_SPLIT_SQL = "WITH" + SPLIT_BOOKINGS_SQL + " SELECT Booking_ID, split FROM split"

SPLIT_SIZES_SQL = "WITH" + SPLIT_BOOKINGS_SQL + """
SELECT split, count(*) AS rows, 19 AS columns FROM split GROUP BY split"""

LABEL_BALANCE_SQL = "WITH" + SPLIT_BOOKINGS_SQL + """
SELECT split, count(*) AS rows,
       CAST(sum(CASE WHEN booking_status = 'Canceled' THEN 1 ELSE 0 END) AS BIGINT) AS canceled,
       CAST(sum(CASE WHEN booking_status = 'Not_Canceled' THEN 1 ELSE 0 END) AS BIGINT) AS not_canceled,
       sum(CASE WHEN booking_status = 'Canceled' THEN 1 ELSE 0 END) / count(*) AS canceled_share
FROM split GROUP BY split"""

ENCODE_LABELS_SQL = "WITH" + CLEAN_BOOKINGS_SQL + """
SELECT Booking_ID, booking_status, CASE booking_status WHEN 'Canceled' THEN 1 ELSE 0 END AS label FROM clean"""

RULE_SQL_PART = """, scored AS (
  SELECT CASE WHEN booking_status = 'Canceled' THEN 1 ELSE 0 END AS label,
         CASE WHEN avg_price_per_room >= 160 AND no_of_special_requests < 3 THEN 1 ELSE 0 END AS pred
  FROM split WHERE split = 'test'
)"""

RULE_ACCURACY_PRECISION_SQL = "WITH" + SPLIT_BOOKINGS_SQL + RULE_SQL_PART + """
SELECT count(*) AS rows, avg(CASE WHEN label = pred THEN 1.0 ELSE 0.0 END) AS accuracy,
       coalesce(sum(CASE WHEN label = 1 AND pred = 1 THEN 1 ELSE 0 END) / nullif(sum(pred), 0), 0.0) AS precision
FROM scored"""

RULE_CONFUSION_MATRIX_SQL = "WITH" + SPLIT_BOOKINGS_SQL + RULE_SQL_PART + """, cells AS (
  SELECT a AS actual, p AS predicted FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) t(a, p)
)
SELECT actual, predicted,
       coalesce((SELECT count(*) FROM scored s WHERE s.label = actual AND s.pred = predicted)
                / (SELECT count(*) FROM scored), 0.0) AS share
FROM cells"""

UNSEEN_CATEGORY_ROWS_SQL = "WITH" + SPLIT_BOOKINGS_SQL + """, long AS (
  SELECT Booking_ID, split, 'type_of_meal_plan' AS column_name, type_of_meal_plan AS value FROM split
  UNION ALL SELECT Booking_ID, split, 'room_type_reserved', room_type_reserved FROM split
  UNION ALL SELECT Booking_ID, split, 'market_segment_type', market_segment_type FROM split
)
SELECT t.Booking_ID, t.column_name, t.value FROM long t
WHERE t.split = 'test' AND NOT EXISTS (
  SELECT 1 FROM long r WHERE r.split = 'train' AND r.column_name = t.column_name
    AND r.value IS NOT DISTINCT FROM t.value)"""

STAY_LENGTH_SQL = "WITH" + CLEAN_BOOKINGS_SQL + """
SELECT Booking_ID, no_of_week_nights, no_of_weekend_nights,
       CAST(no_of_week_nights + no_of_weekend_nights AS INTEGER) AS no_of_nights FROM clean"""

CANCELLATION_RATE_BY_SEGMENT_SQL = "WITH" + CLEAN_BOOKINGS_SQL + """
SELECT market_segment_type, arrival_year, count(*) AS bookings,
       CAST(sum(CASE WHEN booking_status = 'Canceled' THEN 1 ELSE 0 END) AS BIGINT) AS canceled,
       sum(CASE WHEN booking_status = 'Canceled' THEN 1 ELSE 0 END) / count(*) AS canceled_share
FROM clean GROUP BY market_segment_type, arrival_year"""

CANCELLATION_RATE_BY_LEAD_TIME_SQL = "WITH" + CLEAN_BOOKINGS_SQL + """
SELECT CAST(floor(lead_time / 30) * 30 AS INTEGER) AS lead_time_from, count(*) AS bookings,
       CAST(sum(CASE WHEN booking_status = 'Canceled' THEN 1 ELSE 0 END) AS BIGINT) AS canceled,
       sum(CASE WHEN booking_status = 'Canceled' THEN 1 ELSE 0 END) / count(*) AS canceled_share
FROM clean GROUP BY ALL"""

BOOKING_KEY_VIOLATIONS_SQL = """
WITH copies AS (SELECT *, count(*) AS c FROM bookings GROUP BY ALL),
per_key AS (SELECT Booking_ID, CAST(sum(c) AS BIGINT) AS row_count, count(*) AS distinct_rows
            FROM copies GROUP BY Booking_ID)
SELECT * FROM per_key WHERE row_count >= 2 OR Booking_ID IS NULL"""

QUARANTINE_SUMMARY_SQL = """
WITH tagged AS (
  SELECT *, CASE WHEN Booking_ID IS NULL THEN 'null_key'
                 WHEN booking_status IS NULL OR booking_status NOT IN ('Canceled', 'Not_Canceled') THEN 'bad_label' END AS pre
  FROM bookings
), rest AS (SELECT * EXCLUDE (pre) FROM tagged WHERE pre IS NULL),
copies AS (SELECT *, count(*) AS c FROM rest GROUP BY ALL),
variants AS (SELECT Booking_ID, count(*) AS v, sum(c) AS n FROM copies GROUP BY Booking_ID),
reasons AS (
  SELECT pre AS reason, count(*) AS rows FROM tagged WHERE pre IS NOT NULL GROUP BY pre
  UNION ALL SELECT 'conflicting_key', sum(n) FROM variants WHERE v > 1
  UNION ALL SELECT 'kept', count(*) FROM variants WHERE v = 1
  UNION ALL SELECT 'repeat', sum(n - 1) FROM variants WHERE v = 1
)
SELECT reason, CAST(sum(rows) AS BIGINT) AS rows FROM reasons GROUP BY reason HAVING sum(rows) > 0"""

INVALID_ARRIVAL_DATES_SQL = """
SELECT Booking_ID, arrival_year, arrival_month, arrival_date FROM bookings
WHERE arrival_year IS NOT NULL AND arrival_month IS NOT NULL AND arrival_date IS NOT NULL
  AND (arrival_month NOT BETWEEN 1 AND 12 OR arrival_date < 1 OR arrival_date > CASE
        WHEN arrival_month IN (1, 3, 5, 7, 8, 10, 12) THEN 31
        WHEN arrival_month IN (4, 6, 9, 11) THEN 30
        WHEN arrival_year % 4 = 0 AND (arrival_year % 100 <> 0 OR arrival_year % 400 = 0) THEN 29
        ELSE 28 END)"""

MODEL_INPUT_SIGNATURE_SQL = """
SELECT CAST(ordinal_position AS INTEGER) AS position, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' END AS type
FROM (SELECT row_number() OVER () AS ordinal_position, column_name, column_type AS data_type
      FROM (DESCRIBE bookings)) WHERE column_name <> 'booking_status'"""


# ---------------------------------------------------------------- jobs
def _bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bookings")


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_bookings(_bookings(spark, data_dir))


def split_bookings(spark: SparkSession, data_dir: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Clean bookings with their ``split`` column."""
    return split_rows(_clean(spark, data_dir), KEY, test_size, seed)


def ingest_bookings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the export, write the quarantine and the clean bookings table, return the clean table.

    Rejected rows (null key, a label other than exactly 'Canceled'/'Not_Canceled', or a key
    with differing rows) go to ``quarantine`` with their reason; exact repeats collapse.  The
    clean table replaces any earlier one and is checked for null and duplicate keys first.
    """
    out_dir = out_dir or new_run_dir(spark, "ingest_bookings")
    raw = spark.read.schema(BOOKINGS).parquet(f"{data_dir.rstrip('/')}/bookings.parquet")
    # Kept for the key check and the write, so the cleaning aggregation runs once.
    clean = clean_bookings(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        require_primary_key(clean, [KEY])
        replace_table(quarantine_rows(raw), f"{out_dir}/quarantine")
        replace_table(clean, f"{out_dir}/bookings", properties={"primary_key": KEY, "description": "clean booking export"})
    finally:
        clean.unpersist()
    return read_path(spark, f"{out_dir}/bookings", BOOKINGS)


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows per validation reason; the counts sum to the export's row count."""
    groups = quarantine_groups(_bookings(spark, data_dir))
    return groups.groupBy("reason").agg(F.sum("rows").cast("bigint").alias("rows"))


def booking_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking keys held by two or more rows, and the null key, with row and distinct-row counts."""
    return key_violations(_bookings(spark, data_dir), [KEY]).select(
        KEY, F.col("row_count").cast("bigint"), F.col("distinct_rows").cast("bigint")
    )


def encode_booking_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bookings with their label class (the fixed mapping; other text raises)."""
    clean = _clean(spark, data_dir)
    return clean.select(KEY, TARGET, label_encode(TARGET).alias("label"))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking key and split: 20% test with seed 42, exact size, independent of partitioning."""
    return split_bookings(spark, data_dir).select(KEY, "split")


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of the train and test splits."""
    clean = _clean(spark, data_dir)
    n_cols = len(clean.columns)
    split = split_rows(clean, KEY)
    return split.groupBy("split").agg(F.count(F.lit(1)).alias("rows")).withColumn("columns", F.lit(n_cols).cast("int"))


def label_balance_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled and kept bookings per split, with the cancelled share."""
    split = split_bookings(spark, data_dir)
    return (
        split.groupBy("split")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col(TARGET) == "Canceled").alias("canceled"),
            F.count_if(F.col(TARGET) == "Not_Canceled").alias("not_canceled"),
        )
        .withColumn("canceled_share", F.col("canceled") / F.col("rows"))
    )


def _rule_scored_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    split = split_bookings(spark, data_dir)
    return split.where(F.col("split") == "test").select(label_flag(TARGET).alias("label"), rule_prediction().alias("prediction"))


def rule_accuracy_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and precision of the fixed price/requests rule on test rows."""
    return binary_metrics(_rule_scored_test_rows(spark, data_dir)).select("rows", "accuracy", "precision")


def rule_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule's confusion matrix on test rows, each cell a share of all test rows."""
    return confusion_cells(_rule_scored_test_rows(spark, data_dir))


def _long_categories(df: DataFrame, cols: list[str], keep: list[str]) -> DataFrame:
    """One row per input row and categorical column: ``column_name``, ``value``."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
    return df.select(*keep, F.inline(pairs))


def unseen_category_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows whose category value (null included) never occurs in training rows."""
    split = split_bookings(spark, data_dir)
    long = _long_categories(split, CATEGORICAL, [KEY, "split"])
    seen = long.where(F.col("split") == "train").select("column_name", "value").distinct()
    test = long.where(F.col("split") == "test")
    cond = (test["column_name"] == seen["column_name"]) & test["value"].eqNullSafe(seen["value"])
    return test.join(seen, cond, "left_anti").select(KEY, "column_name", "value")


def stay_length_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the typed stay-length function and apply it by binding columns by name."""
    call_name = register_function(spark, STAY_LENGTH)
    spec = FeatureFunction(
        udf_name=call_name,
        output_name="no_of_nights",
        input_bindings={"no_of_weekend_nights": "no_of_weekend_nights", "no_of_week_nights": "no_of_week_nights"},
    )
    clean = _clean(spark, data_dir)
    return apply_function(clean, spec, STAY_LENGTH, call_name).select(
        KEY, "no_of_week_nights", "no_of_weekend_nights", "no_of_nights"
    )


def bookings_to_request_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean booking as a one-record scoring request body (nulls written as JSON null)."""
    clean = _clean(spark, data_dir)
    return clean.select(KEY, records_to_json(REQUEST_COLUMNS).alias("body"))


def invalid_arrival_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows whose arrival year, month and day are not a real calendar date."""
    b = _bookings(spark, data_dir)
    present = F.col("arrival_year").isNotNull() & F.col("arrival_month").isNotNull() & F.col("arrival_date").isNotNull()
    return b.where(present & ~is_real_date("arrival_year", "arrival_month", "arrival_date")).select(
        KEY, "arrival_year", "arrival_month", "arrival_date"
    )


def category_text_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category spellings that differ only in case, surrounding spaces or Unicode form.

    Values are counted per distinct spelling first; only distinct spellings go through
    the normal form, so the Python step sees a small fraction of the rows.
    """
    b = _bookings(spark, data_dir)
    per_value = (
        _long_categories(b, CATEGORICAL, [])
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    normal = per_value.withColumn("normal_form", category_normal_form(F.col("value")))
    grouped = normal.groupBy("column_name", "normal_form").agg(
        F.sort_array(F.collect_list("value")).alias("variants"), F.sum("n").cast("bigint").alias("rows")
    )
    return grouped.where(F.size("variants") >= 2).select("column_name", "normal_form", "variants", "rows")


def cancellation_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellation share of clean bookings per market segment and arrival year."""
    clean = _clean(spark, data_dir)
    return (
        clean.groupBy("market_segment_type", "arrival_year")
        .agg(F.count(F.lit(1)).alias("bookings"), F.count_if(F.col(TARGET) == "Canceled").alias("canceled"))
        .withColumn("canceled_share", F.col("canceled") / F.col("bookings"))
    )


def cancellation_rate_by_lead_time(spark: SparkSession, data_dir: str, band_days: int = 30) -> DataFrame:
    """Cancellation share of clean bookings per lead-time band (days from booking to arrival).

    Lead time is carried in every booking but is not a configured model input; this report
    shows how strongly cancellations depend on it.  A missing lead time is its own band.
    """
    clean = _clean(spark, data_dir)
    band = (F.floor(F.col("lead_time") / F.lit(band_days)) * F.lit(band_days)).cast("int")
    return (
        clean.groupBy(band.alias("lead_time_from"))
        .agg(F.count(F.lit(1)).alias("bookings"), F.count_if(F.col(TARGET) == "Canceled").alias("canceled"))
        .withColumn("canceled_share", F.col("canceled") / F.col("bookings"))
    )


DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def price_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Room-price deciles per room type (approximate, rank error at most rows / accuracy)."""
    clean = _clean(spark, data_dir)
    return clean.groupBy("room_type_reserved").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("avg_price_per_room").alias("priced"),
        F.percentile_approx("avg_price_per_room", DECILES, accuracy).alias("deciles"),
    )


def model_input_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns a scoring request must carry, in training-row order, with their types."""
    fields = [f for f in _bookings(spark, data_dir).schema.fields if f.name != TARGET]
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "position int, column_name string, type string")
