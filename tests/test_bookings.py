"""Jobs over the booking export, checked against result SQL in DuckDB on the
regular tables and on the small table full of nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roomcast.plans import bookings as B
from tests.compare import assert_same_columns, assert_same_rows
from tests.conftest import duck_for

CASES = [
    (B.ingest_bookings, B.INGEST_BOOKINGS_SQL),
    (B.train_test_split, B.TRAIN_TEST_SPLIT_SQL),
    (B.split_sizes, B.SPLIT_SIZES_SQL),
    (B.label_balance_by_split, B.LABEL_BALANCE_SQL),
    (B.encode_booking_labels, B.ENCODE_LABELS_SQL),
    (B.rule_accuracy_precision, B.RULE_ACCURACY_PRECISION_SQL),
    (B.rule_confusion_matrix, B.RULE_CONFUSION_MATRIX_SQL),
    (B.unseen_category_rows, B.UNSEEN_CATEGORY_ROWS_SQL),
    (B.stay_length_function, B.STAY_LENGTH_SQL),
    (B.cancellation_rate_by_segment, B.CANCELLATION_RATE_BY_SEGMENT_SQL),
    (B.cancellation_rate_by_lead_time, B.CANCELLATION_RATE_BY_LEAD_TIME_SQL),
    (B.booking_key_violations, B.BOOKING_KEY_VIOLATIONS_SQL),
    (B.quarantine_summary, B.QUARANTINE_SUMMARY_SQL),
    (B.invalid_arrival_dates, B.INVALID_ARRIVAL_DATES_SQL),
    (B.model_input_signature, B.MODEL_INPUT_SIGNATURE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf_small", "odd_dir"])
def test_matches_result_sql(spark, request, where, job, sql):
    data_dir = request.getfixturevalue(where)
    con = duck_for(data_dir)
    df = job(spark, data_dir)
    assert_same_columns(df, con, sql)
    assert_same_rows(df, con, sql)


def test_split_is_exact_and_partition_independent(spark, sf_small):
    clean = B._clean(spark, sf_small)
    from roomcast.operators.split import train_test_split

    a = train_test_split(clean, test_size=0.2)
    b = train_test_split(clean.repartition(3), test_size=0.2)
    n = clean.count()
    assert a.where("split = 'test'").count() == -(-n * 2 // 10)
    assert a.select("Booking_ID", "split").exceptAll(b.select("Booking_ID", "split")).count() == 0


def test_split_of_1001_rows_gives_201_test_rows(spark):
    df = spark.range(1001).select(F.format_string("K%05d", "id").alias("Booking_ID"))
    from roomcast.operators.split import train_test_split

    out = train_test_split(df, test_size=0.2)
    assert out.where("split = 'test'").count() == 201
    assert out.where("split = 'train'").count() == 800


def test_label_encoding_rejects_other_text(spark):
    from roomcast.functions.columns import label_encode

    ok = spark.createDataFrame([("Canceled",), ("Not_Canceled",)], "booking_status string")
    assert [r[0] for r in ok.select(label_encode()).collect()] == [1, 0]
    for bad in ["canceled", None, "0"]:
        df = spark.createDataFrame([(bad,)], "booking_status string")
        with pytest.raises(Exception):
            df.select(label_encode()).collect()


def test_quarantine_counts_sum_to_export_rows(spark, odd_dir):
    total = B._bookings(spark, odd_dir).count()
    summary = B.quarantine_summary(spark, odd_dir)
    assert summary.agg(F.sum("rows")).first()[0] == total


def test_request_bodies_parse_back_to_the_booking(spark, odd_dir):
    import json

    bodies = {r[0]: json.loads(r[1]) for r in B.bookings_to_request_bodies(spark, odd_dir).collect()}
    clean = {r["Booking_ID"]: r.asDict() for r in B._clean(spark, odd_dir).collect()}
    assert bodies.keys() == clean.keys()
    for key, body in bodies.items():
        (record,) = body["dataframe_records"]
        expected = {k: v for k, v in clean[key].items() if k != "booking_status"}
        assert record == expected


def test_category_variants_group_case_space_and_unicode(spark, odd_dir):
    import unicodedata

    import duckdb

    con = duck_for(odd_dir)
    got = {(r[0], r[1]): (tuple(r[2]), r[3]) for r in B.category_text_variants(spark, odd_dir).collect()}
    want: dict = {}
    for col in B.CATEGORICAL:
        rows = con.sql(f"SELECT {col}, count(*) FROM bookings WHERE {col} IS NOT NULL GROUP BY 1").fetchall()
        groups: dict = {}
        for value, n in rows:
            nf = unicodedata.normalize("NFKC", value).strip().lower()
            vs, total = groups.get(nf, ([], 0))
            groups[nf] = (vs + [value], total + n)
        for nf, (vs, total) in groups.items():
            if len(vs) >= 2:
                want[(col, nf)] = (tuple(sorted(vs)), total)
    assert got == want
    assert isinstance(con, duckdb.DuckDBPyConnection)


def test_price_deciles_within_rank_error(spark, odd_dir):
    import math

    con = duck_for(odd_dir)
    for room, rows, priced, deciles in B.price_quantiles(spark, odd_dir).collect():
        cond = "room_type_reserved IS NULL" if room is None else "room_type_reserved = $r"
        params = {} if room is None else {"r": room}
        prices = sorted(
            p for (p,) in con.execute(
                "WITH" + B.CLEAN_BOOKINGS_SQL + f" SELECT avg_price_per_room FROM clean WHERE {cond} AND avg_price_per_room IS NOT NULL",
                params,
            ).fetchall()
        )
        assert priced == len(prices)
        if not prices:
            assert deciles is None
            continue
        n = len(prices)
        for i, v in enumerate(deciles):
            q = (i + 1) / 10
            target = math.ceil(q * n)
            ranks = [j + 1 for j, p in enumerate(prices) if p == v]
            assert ranks and min(abs(r - target) for r in ranks) <= math.ceil(0.01 * n)


def test_quarantine_table_holds_only_rejected_rows(spark, odd_dir):
    from roomcast.operators.cleaning import quarantine_rows

    raw = B._bookings(spark, odd_dir)
    rows = quarantine_rows(raw)
    summary = {r["reason"]: r["rows"] for r in B.quarantine_summary(spark, odd_dir).collect()}
    got = {r["reason"]: r["count"] for r in rows.groupBy("reason").count().collect()}
    assert got == {k: v for k, v in summary.items() if k not in ("kept", "repeat")}
    clean_keys = B._clean(spark, odd_dir).select("Booking_ID")
    assert rows.where("reason = 'conflicting_key'").join(clean_keys, "Booking_ID").count() == 0
