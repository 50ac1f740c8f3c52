"""The corpus pipeline from raw documents to packed sequences, on small invented rows."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from test_text_operators import prose

SOUNDS = {"aa": "ka lo mi ne ru ta vo si", "bb": "sch rund ach eif ost ung zwei berg"}


def test_each_stage_takes_effect(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    rows = [(i, prose(i, 120, SOUNDS[lang]), lang) for i in range(40) for lang in [list(SOUNDS)[i % 2]]]
    item = prose(99, 40, SOUNDS["aa"])
    rows += [(40, rows[3][1], "bb"), (41, rows[4][1].replace(rows[4][1].split()[60], "other", 1), "aa"),    # copies
             (42, prose(98, 60, SOUNDS["aa"]) + " " + item, "aa"),                                          # a benchmark passage
             (43, None, None), (44, "12 34 !", None), (45, "", "aa")]                                       # no language
    docs = spark.createDataFrame([(i, t, lang, "made up", len(t or "")) for i, t, lang in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} == set(range(40))
    sequences = {}
    for r in packed:
        sequences[r["sequence_id"]] = sequences.get(r["sequence_id"], 0) + r["length"]
    assert max(sequences.values()) <= 1024
