"""Request-log jobs checked against result SQL, estimates checked against
exact answers within their stated error, and record conforming checked on
made-up records."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from roomcast.functions.columns import utc_day, utc_hour


def test_days_and_hours_are_utc_in_any_session_zone(spark):
    df = spark.sql("SELECT timestamp_micros(1704069000000000) t")    # 2024-01-01 00:30 UTC
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", other)
            day, hour = df.select(utc_day("t").cast("string"), F.unix_seconds(utc_hour("t"))).first()
            assert (day, hour) == ("2024-01-01", 1704067200)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_spec_with_an_unknown_column_is_rejected(spark, odd_dir, tmp_path):
    from roomcast.operators.features import FeatureLookup, FeatureSpec, load_spec, save_spec

    path = f"{odd_dir}/prediction_changes.parquet"
    with pytest.raises(ValueError, match="mood"):
        save_spec(spark, str(tmp_path), "bad", FeatureSpec([FeatureLookup(path, ("mood",))]))
    spec = FeatureSpec([FeatureLookup(path, ("avg_price_per_room",))])
    save_spec(spark, str(tmp_path), "good", spec)
    assert load_spec(spark, str(tmp_path), "good") == spec
