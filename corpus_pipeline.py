"""From raw documents to packed training sequences, one stored stage at a time.

Each stage takes the documents that its predecessor kept and decides about all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomcast.llm.common import read_input, staged
from roomcast.llm.decontamination import without_benchmark
from roomcast.llm.language_id import UNDETERMINED, fit_language_model, predict_language
from roomcast.llm.near_duplicates import keep_one_per_class
from roomcast.llm.packing import pack_documents
from roomcast.llm.surrogates import replace_personal_data

LEAST_CONFIDENCE = 0.5    # below it no language is more probable than all others together


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language is uncertain."""
    judged = predict_language(docs, fit_language_model(docs), out="_language")
    sure = (judged["_language.lang"] != UNDETERMINED) & (judged["_language.score"] >= LEAST_CONFIDENCE)
    return judged.where(sure).select(docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return keep_one_per_class(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return without_benchmark(docs, read_input(spark, data_dir, "benchmark"))


def replace_identities(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put surrogates in place of personal data."""
    return replace_personal_data(docs, key="corpus", out="_replaced").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every piece of every remaining document its place in a training sequence."""
    return pack_documents(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_distinct),
    ("benchmark decontamination", drop_benchmark),
    ("personal data", replace_identities),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is written and read again."""
    docs = read_input(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), "pipeline-" + name.replace(" ", "-"))
    return docs
