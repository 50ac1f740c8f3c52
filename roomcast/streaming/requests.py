"""Streaming jobs over the serving logs: hourly traffic counts, request scoring
and feature-lookup answers, each kept in a bucketed table by ``foreachBatch``.

Late rows simply fall into their own hour or request when they arrive.  A retry
or a late earlier attempt of a request replaces that request's answers, so each
request id is answered once, from its earliest row (ties: smallest body).
A batch writes only the rows of its own requests; readers merge them with the earlier ones.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roomcast.functions.columns import utc_hour
from roomcast.operators.model import predicted_class
from roomcast.operators.requests import conform_records, explode_records, record_string, with_envelope
from roomcast.sources.schemas import KEY, REQUEST_LOG
from roomcast.streaming.state import BucketedTable
from roomcast.streaming.sync import CHANGED_IN, KeyedCopy

ATTEMPT = ["received_at", "body", "status_code", "execution_ms"]
COUNTED = ["endpoint", "hour", "request_id"]


def read_log_stream(spark: SparkSession, path: str, endpoint: str | None = None) -> DataFrame:
    stream = spark.readStream.schema(REQUEST_LOG).parquet(path)
    return stream if endpoint is None else stream.withColumn("endpoint", F.lit(endpoint))


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ---------------------------------------------------------------- hourly counts
def hourly_counts_table(spark: SparkSession, root: str) -> BucketedTable:
    """One row per (endpoint, hour, request id) with its row and error counts."""
    def summed(rows: DataFrame, keys: list[str]) -> DataFrame:
        return rows.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in ("rows", "errors")])

    return BucketedTable(spark, root, COUNTED, summed)


def start_hourly_counts(spark: SparkSession, logs: dict[str, str], table: BucketedTable, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Count rows, distinct requests and errors per endpoint and hour as log rows arrive; each batch is added once."""
    streams = [read_log_stream(spark, path, endpoint) for endpoint, path in logs.items()]
    stream = streams[0]
    for s in streams[1:]:
        stream = stream.unionByName(s)

    def handle(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy("endpoint", utc_hour("received_at").alias("hour"), "request_id").agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(F.col("status_code") >= 400).alias("errors")
        )
        table.update(partial, (checkpoint, int(batch_id)))

    return _run(stream, handle, checkpoint, available_now)


def hourly_counts(table: BucketedTable) -> DataFrame:
    counts = table.read()
    if counts is None:
        return table.spark.createDataFrame([], "endpoint string, hour timestamp, rows bigint, requests bigint, errors bigint")
    return counts.groupBy("endpoint", "hour").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("requests"), F.sum("errors").cast("bigint").alias("errors")
    )


# ---------------------------------------------------------------- per-request answers
def answers_table(spark: SparkSession, root: str) -> BucketedTable:
    """One row per request id: the attempt that counts, and the answers to its records."""
    return BucketedTable(spark, root, ["request_id"], _counting_attempt)


def _answered(attempts: DataFrame, answer, source_version: int) -> DataFrame:
    """Attempts (``request_id`` and ``attempt``) with the answers to their records, from version ``source_version`` of the answering data."""
    records = explode_records(with_envelope(attempts.select("request_id", "attempt.body")), ["request_id"])
    answers = answer(records)
    others = [c for c in answers.columns if c != "request_id"]
    per_request = answers.groupBy("request_id").agg(F.sort_array(F.collect_list(F.struct(*others))).alias("answers"))
    return attempts.select("request_id", "attempt", F.lit(source_version).cast("long").alias("source_version")).join(
        per_request, "request_id", "left")


def _counting_attempt(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The earliest attempt of each request, with its newest answers."""
    newest = F.struct("attempt", (-F.col("source_version")).alias("_age"), "answers")
    return rows.groupBy(*keys).agg(F.min(newest).alias("s")).select(
        *keys, "s.attempt", (-F.col("s._age")).alias("source_version"), "s.answers")


def start_request_answers(spark: SparkSession, path: str, table: BucketedTable, rejects_dir: str, checkpoint: str,
                          answer, source_version: int = 0, available_now: bool = True) -> StreamingQuery:
    """Answer each request's records once; ``answer(records)`` maps exploded records to answer rows.

    Bodies that are not a valid request envelope go to ``rejects_dir``, one folder per batch.
    """
    stream = read_log_stream(spark, path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        with_envelope(batch).where(~F.col("valid")).drop("records").write.mode("overwrite").parquet(
            f"{rejects_dir}/batch={int(batch_id)}"
        )
        first = batch.groupBy("request_id").agg(F.min(F.struct(*ATTEMPT)).alias("attempt"))
        table.update(_answered(first, answer, source_version))

    return _run(stream, handle, checkpoint, available_now)


def request_answers(table: BucketedTable) -> DataFrame:
    """One row per answered record."""
    stored = table.read()
    if stored is None:
        raise ValueError("no request was answered yet")
    return stored.select("request_id", F.inline("answers"))


def refresh_lookup_answers(table: BucketedTable, copy: KeyedCopy, features: list[str]) -> None:
    """Answer again the requests that asked for a key which has changed in ``copy`` since they were answered."""
    stored = table.read()
    if stored is None:
        return
    asked = stored.select("request_id", "source_version", F.explode(f"answers.{KEY}").alias(KEY))
    changed = copy.state().select(KEY, CHANGED_IN)
    stale = asked.join(changed, KEY).where(F.col(CHANGED_IN) > F.col("source_version")).select("request_id").distinct()
    attempts = stored.select("request_id", "attempt").join(stale, "request_id", "left_semi")
    table.update(_answered(attempts, lookup_answers(copy.live(), features), copy.table.version))


def scoring_answers(model: PipelineModel):
    """Answer scoring records: conform to the signature, then score with ``model``."""

    def answer(records: DataFrame) -> DataFrame:
        scored = predicted_class(model, conform_records(records))
        return scored.select("request_id", "record_index", KEY, "predicted_booking_status")

    return answer


def lookup_answers(live: DataFrame, features: list[str]):
    """Answer lookup records from the live keyed copy ``live`` (exact key match, misses null)."""

    def answer(records: DataFrame) -> DataFrame:
        keys = records.select("request_id", "record_index", record_string("record", KEY).alias(KEY))
        return keys.join(live.select(KEY, *features), KEY, "left").select("request_id", "record_index", KEY, *features)

    return answer
