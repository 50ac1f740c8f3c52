"""Declared schemas of the booking tables, their load history, the predictions change feed
and the serving logs.  Jobs read with these schemas instead of inferring types."""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "Booking_ID"
TARGET = "booking_status"

# Fields of the booking export, in the export's column order (target last).
BOOKING_FIELDS: list[tuple[str, T.DataType]] = [
    ("Booking_ID", T.StringType()),
    ("no_of_adults", T.IntegerType()),
    ("no_of_children", T.IntegerType()),
    ("no_of_weekend_nights", T.IntegerType()),
    ("no_of_week_nights", T.IntegerType()),
    ("type_of_meal_plan", T.StringType()),
    ("required_car_parking_space", T.IntegerType()),
    ("room_type_reserved", T.StringType()),
    ("lead_time", T.IntegerType()),
    ("arrival_year", T.IntegerType()),
    ("arrival_month", T.IntegerType()),
    ("arrival_date", T.IntegerType()),
    ("market_segment_type", T.StringType()),
    ("repeated_guest", T.IntegerType()),
    ("no_of_previous_cancellations", T.IntegerType()),
    ("no_of_previous_bookings_not_canceled", T.IntegerType()),
    ("avg_price_per_room", T.DoubleType()),
    ("no_of_special_requests", T.IntegerType()),
    ("booking_status", T.StringType()),
]

BOOKINGS = T.StructType([T.StructField(n, t, True) for n, t in BOOKING_FIELDS])
BOOKING_COLUMNS = [n for n, _ in BOOKING_FIELDS]
# The 18 fields of a scoring request: every export column except the target.
REQUEST_FIELDS = [(n, t) for n, t in BOOKING_FIELDS if n != TARGET]
REQUEST_COLUMNS = [n for n, _ in REQUEST_FIELDS]

# Train and test loads: integers widened to bigint, plus load time, split and load number.
BOOKING_LOADS = T.StructType(
    [T.StructField(n, T.LongType() if isinstance(t, T.IntegerType) else t, True) for n, t in BOOKING_FIELDS]
    + [
        T.StructField("update_timestamp_utc", T.TimestampType(), True),
        T.StructField("split", T.StringType(), True),
        T.StructField("batch_id", T.IntegerType(), True),
    ]
)

# Columns of the keyed predictions table.
PREDICTION_FIELDS: list[tuple[str, T.DataType]] = [
    ("Booking_ID", T.StringType()),
    ("no_of_weekend_nights", T.IntegerType()),
    ("no_of_week_nights", T.IntegerType()),
    ("no_of_previous_cancellations", T.IntegerType()),
    ("avg_price_per_room", T.FloatType()),
    ("predicted_booking_status", T.IntegerType()),
]
PREDICTION_COLUMNS = [n for n, _ in PREDICTION_FIELDS]
PREDICTION_VALUES = PREDICTION_COLUMNS[1:]
PREDICTIONS = T.StructType([T.StructField(n, t, True) for n, t in PREDICTION_FIELDS])

PREDICTION_CHANGES = T.StructType(
    list(PREDICTIONS.fields)
    + [
        T.StructField("_change_type", T.StringType(), True),
        T.StructField("_commit_version", T.LongType(), True),
        T.StructField("_commit_timestamp", T.TimestampType(), True),
    ]
)

REQUEST_LOG = T.StructType(
    [
        T.StructField("request_id", T.StringType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("status_code", T.IntegerType(), True),
        T.StructField("execution_ms", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

MODEL_CONFIGS = T.StructType(
    [
        T.StructField("config_name", T.StringType(), True),
        T.StructField("num_features", T.ArrayType(T.StringType()), True),
        T.StructField("cat_features", T.ArrayType(T.StringType()), True),
        T.StructField("fe_features", T.ArrayType(T.StringType()), True),
        T.StructField("target", T.StringType(), True),
        T.StructField("eta", T.DoubleType(), True),
        T.StructField("n_estimators", T.IntegerType(), True),
        T.StructField("max_depth", T.IntegerType(), True),
        T.StructField("test_size", T.DoubleType(), True),
        T.StructField("seed", T.IntegerType(), True),
    ]
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "bookings": BOOKINGS,
    "booking_loads": BOOKING_LOADS,
    "prediction_changes": PREDICTION_CHANGES,
    "scoring_requests": REQUEST_LOG,
    "lookup_requests": REQUEST_LOG,
    "model_configs": MODEL_CONFIGS,
}


def simple_type_name(dtype: T.DataType) -> str:
    """Short SQL type name: 'string', 'int', 'bigint', 'double', 'float', ..."""
    return dtype.simpleString()
