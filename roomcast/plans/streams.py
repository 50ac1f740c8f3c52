"""Streaming jobs: hourly traffic counts, continuous request scoring and
continuous feature-lookup answers.

Each job reads its logs as streams with their declared schemas, runs until the
available input is consumed (``availableNow``), and returns the result tables.
Run with a processing-time trigger instead, the same code keeps them current;
checkpoints and committed outputs make every job resumable after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomcast.plans.models import fit_on_loads, registry
from roomcast.session import new_run_dir
from roomcast.sources.schemas import KEY, PREDICTION_VALUES
from roomcast.sources.tables import table_path
from roomcast.streaming.requests import (
    answers_table,
    hourly_counts,
    hourly_counts_table,
    lookup_answers,
    refresh_lookup_answers,
    request_answers,
    scoring_answers,
    start_hourly_counts,
    start_request_answers,
)
from roomcast.streaming.sync import KeyedCopy, start_change_sync, stream_glob


def requests_per_hour_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-endpoint hourly rows, distinct requests and errors, maintained from both logs as streams."""
    out_dir = out_dir or new_run_dir(spark, "requests_per_hour_stream")
    table = hourly_counts_table(spark, f"{out_dir}/hourly")
    logs = {
        "scoring": stream_glob(table_path(data_dir, "scoring_requests")),
        "lookup": stream_glob(table_path(data_dir, "lookup_requests")),
    }
    start_hourly_counts(spark, logs, table, f"{out_dir}/_checkpoint").awaitTermination()
    return hourly_counts(table)


def score_requests_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score scoring requests as they arrive with the saved basic model; one prediction per record."""
    out_dir = out_dir or new_run_dir(spark, "score_requests_stream")
    reg = fit_on_loads(spark, data_dir, "basic")
    model = registry(spark).load(reg.name, reg.version, from_storage=True)
    table = answers_table(spark, f"{out_dir}/scores")
    start_request_answers(
        spark, stream_glob(table_path(data_dir, "scoring_requests")), table, f"{out_dir}/rejects",
        f"{out_dir}/_checkpoint", scoring_answers(model.model),
    ).awaitTermination()
    return request_answers(table)


def serve_lookups_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Answer lookup requests as they arrive against the predictions copy kept current from the change feed."""
    out_dir = out_dir or new_run_dir(spark, "serve_lookups_stream")
    copy = KeyedCopy(spark, f"{out_dir}/predictions_copy", KEY, PREDICTION_VALUES)
    start_change_sync(
        spark, stream_glob(table_path(data_dir, "prediction_changes")), copy, f"{out_dir}/_sync_checkpoint"
    ).awaitTermination()
    table = answers_table(spark, f"{out_dir}/lookups")
    refresh_lookup_answers(table, copy, PREDICTION_VALUES)    # those of an earlier run, if their keys have changed
    start_request_answers(
        spark, stream_glob(table_path(data_dir, "lookup_requests")), table, f"{out_dir}/rejects",
        f"{out_dir}/_checkpoint", lookup_answers(copy.live(), PREDICTION_VALUES), copy.table.version,
    ).awaitTermination()
    return request_answers(table)
