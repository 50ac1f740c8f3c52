"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies come from every training document.  The classifier is
trained with follow-the-regularised-leader (elastic-net penalties keep weights
sparse) on a bounded sample of labelled documents, and a temperature fitted on
held-back documents turns its scores into calibrated probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomcast.llm.common import id_remainder, read_input

SLOTS = 1 << 15                   # hashed n-grams of one to three characters
SAMPLE_PER_LANGUAGE = 1000        # bound on the labelled documents that the classifier is fitted on
UNDETERMINED = "und"


def ngram_counts(text: str) -> np.ndarray:
    """How often each hashed 1-, 2- and 3-gram of lower-cased letters occurs; other characters count as one blank."""
    if text.isascii():
        codes = np.frombuffer(text.lower().encode(), dtype=np.uint8).astype(np.uint32)
        letters = (codes >= 97) & (codes <= 122)
    else:
        lowered = text.lower()
        codes = np.frombuffer(lowered.encode("utf-32-le", "replace"), dtype=np.uint32)
        kinds, where = np.unique(codes, return_inverse=True)
        letters = np.array([chr(c).isalpha() for c in kinds], dtype=bool)[where]
    codes = np.where(letters, codes, np.uint32(32))
    codes = codes[np.r_[True, letters[1:] | letters[:-1]][:len(codes)]]     # runs of other characters shrink to one blank
    grams, counts = np.zeros(len(codes), dtype=np.uint32), np.zeros(SLOTS, dtype=np.int64)
    for n in range(min(3, len(codes))):
        grams = (grams[:len(codes) - n] * np.uint32(0x9E3779B1)) ^ (codes[n:] * np.uint32(0x85EBCA6B))
        counts += np.bincount((grams ^ (grams >> np.uint32(15))) & np.uint32(SLOTS - 1), minlength=SLOTS)
    return counts


def tfidf(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The occupied slots and their unit-length TF-IDF values; term frequencies are damped by a square root."""
    at = np.flatnonzero(counts)
    value = np.sqrt(counts[at]) * idf[at]
    return at, value / max(np.sqrt(value @ value), 1e-12)


@dataclass
class LanguageModel:
    """Languages, slot weights, intercepts, document frequencies' weights and the calibration temperature."""

    languages: list[str]
    weights: np.ndarray
    idf: np.ndarray
    temperature: float = 1.0

    def scores(self, counts: np.ndarray) -> np.ndarray:
        at, value = tfidf(counts, self.idf)
        return value @ self.weights[at] + self.weights[-1]

    def predict(self, text: str | None) -> tuple[str, float]:
        """Most probable language and its probability; ``und`` with probability 1 for a text without letters."""
        if not self.languages or text is None or not any(map(str.isalpha, text)):
            return UNDETERMINED, 1.0
        p = softmax(self.scores(ngram_counts(text)) / self.temperature)
        return self.languages[int(p.argmax())], float(p.max())


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_ftrl(rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int, epochs: int = 3, alpha: float = 1.0,
             beta: float = 1.0, l1: float = 0.02, l2: float = 0.1) -> np.ndarray:
    """Weights (slots + intercept, classes) by follow-the-regularised-leader with L1 and L2 penalties."""
    z, n = np.zeros((SLOTS + 1, classes)), np.zeros((SLOTS + 1, classes))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(epochs):
        for at, value, label in rows:
            at, value = np.r_[at, SLOTS], np.r_[value, 1.0]
            w = weights(at)
            error = softmax(value @ w)
            error[label] -= 1
            gradient = value[:, None] * error
            squared = n[at] + gradient ** 2
            z[at] += gradient - (np.sqrt(squared) - np.sqrt(n[at])) / alpha * w
            n[at] = squared
    return weights(slice(None))


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature with the smallest log loss on held-back rows."""
    grid = np.geomspace(0.05, 20, 121)
    loss = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def _frequency_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = np.zeros(SLOTS, dtype=np.int64)
    for batch in batches:
        for text in batch["text"]:
            total += ngram_counts(text or "") > 0
    at = np.flatnonzero(total)
    yield pd.DataFrame({"slot": at, "n": total[at]})


def _count_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for lang, order, text in zip(batch["lang"], batch["order"], batch["text"]):
            counts = ngram_counts(text or "")
            at = np.flatnonzero(counts)
            rows.append((lang, order, at.astype("<u2").tobytes(), counts[at].astype("<u4").tobytes()))
        yield pd.DataFrame(rows, columns=["lang", "order", "at", "counts"])


def fit_language_model(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                       per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from labelled documents; rows with a null text or language are ignored.

    Counts cover all of them.  The classifier sees about ``per_language`` documents of each language, chosen
    by a hash of the id; every fifth of these is held back for the temperature.  Without any labelled
    document the model answers ``und``.
    """
    labelled = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where(
        "lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r[0]: r[1] for r in labelled.groupBy("lang").count().collect()}    # one row per language
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((SLOTS + 1, 1)), np.ones(SLOTS))
    frequency = np.zeros(SLOTS)
    for r in labelled.select("text").mapInPandas(_frequency_batches, "slot int, n long").groupBy("slot").agg(
            F.sum("n")).collect():                                             # at most SLOTS rows
        frequency[r[0]] = r[1]
    idf = np.log((1 + sum(sizes.values())) / (1 + frequency)) + 1
    order = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 40)) / float(1 << 40)
    share = F.lit(0.0)
    for lang, size in sizes.items():
        share = F.when(F.col("lang") == lang, min(1.0, per_language / size)).otherwise(share)
    sample = labelled.withColumn("order", order).where(F.col("order") < share).select("lang", "order", "text")
    rows = sample.mapInPandas(_count_batches, "lang string, order double, at binary, counts binary").collect()
    rows.sort(key=lambda r: (r["order"] / min(1.0, per_language / sizes[r["lang"]]), r["lang"]))
    known = []
    for r in rows:
        counts = np.zeros(SLOTS)
        counts[np.frombuffer(r["at"], dtype="<u2")] = np.frombuffer(r["counts"], dtype="<u4")
        known.append((*tfidf(counts, idf), languages.index(r["lang"])))
    held = known[4::5]
    model = LanguageModel(languages, fit_ftrl([k for i, k in enumerate(known) if i % 5 != 4], len(languages)), idf)
    if held:
        scores = np.array([v @ model.weights[at] + model.weights[-1] for at, v, _ in held])
        model.temperature = fit_temperature(scores, np.array([label for *_, label in held]))
    return model


def predict_language(docs: DataFrame, model: LanguageModel, text_col: str = "text", out: str = "language") -> DataFrame:
    """Add column ``out``: a struct of ``lang`` and ``score``, from whole texts.

    A text that is null or has no letter gives ``und`` with score 1.  A column named ``out`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)    # SLOTS weights per language

    @F.pandas_udf("lang string, score double")
    def predicted(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([shared.value.predict(t) for t in batch], columns=["lang", "score"])

    return docs.withColumn(out, predicted.asNondeterministic()(F.col(text_col)))    # evaluated once per row


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """In which language is each document?  Learned from the two thirds of labelled documents outside the held-out fold."""
    docs = read_input(spark, data_dir, "documents")
    held_out = id_remainder("doc_id", 3) == 1
    model = fit_language_model(docs.where(~held_out))
    return predict_language(docs.select("doc_id", "text", held_out.alias("held_out")), model).select(
        "doc_id", "held_out", F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))
