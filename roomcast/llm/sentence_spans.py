"""Remove passages that repeat across documents, by hashing runs of consecutive sentences.

From every sentence on, the shortest run of at least three sentences and 20 words
is hashed.  Runs with equal words are brought together over all documents; the first
one (smallest document id, then position) stays, and the sentences that any other
covers are removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomcast.llm.common import WordHashes, mix, read_input, run_hashes, staged

SENTENCES = 3          # least sentences in a run
WORDS = 20             # least words in a run
LONGEST = 12           # a longer sentence counts as several, so unpunctuated text has runs too
WINDOW = 8             # a long sentence has a cut among any so many words; 50 repeated words then hold a whole run
PARTS = re.compile(r"(\w+)")
SENTENCE = re.compile(r"[^.!?\n]*[.!?\n]+\s*|[^.!?\n]+$")


def sliding(function: np.ufunc, values: np.ndarray) -> np.ndarray:
    """``np.minimum`` or ``np.maximum`` over every ``WINDOW`` (a power of two) neighbours."""
    step = 1
    while step < WINDOW:
        values = function(values[:-step], values[step:])
        step *= 2
    return values


def cut(text: str, hashes: WordHashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the sentences of a text begin and the last one ends, the number of words before each place, and all word hashes.

    A long sentence is cut before the word with the smallest hash of every ``WINDOW`` words.  So equal
    words are cut alike, whatever comes before them, except for the first and last few.
    """
    parts = PARTS.split(text)          # what is between the words, and the words
    words = parts[1::2]
    starts = np.cumsum(np.fromiter(map(len, parts), dtype=np.int64, count=len(parts)))[:-1:2]
    hashed = mix(np.fromiter(map(hashes.__getitem__, map(str.lower, words)), dtype=np.uint64, count=len(words)))
    places = np.array([0, *(m.end() for m in SENTENCE.finditer(text))])
    sentence = np.searchsorted(places, starts, side="right")
    if len(words) > LONGEST:
        long = np.bincount(sentence)[sentence] > LONGEST
        whole = long[:1 - WINDOW] & (sentence[:1 - WINDOW] == sentence[WINDOW - 1:])
        least = np.where(whole, sliding(np.minimum, hashed), 0)
        # A word is the lowest of some window if it equals the highest of the minima around it.
        around = sliding(np.maximum, np.pad(least, WINDOW - 1))
        lowest = np.flatnonzero((hashed == around) & (around > 0))
        lowest = lowest[(lowest > 0) & (sentence[lowest] == sentence[lowest - 1])]     # not before a sentence's first word
        places = np.union1d(places, starts[lowest])
    return places, np.searchsorted(starts, places), hashed


def sentences(text: str, hashes: WordHashes | None = None) -> list[str]:
    """The text cut after sentence ends, line breaks and within long sentences; nothing is lost."""
    places = cut(text, WordHashes() if hashes is None else hashes)[0].tolist()
    return [text[a:b] for a, b in zip(places, places[1:])]


def sentence_runs(text: str | None, hashes: WordHashes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where the sentences begin and the last one ends, and hash, first and end sentence of the run that starts at each."""
    places, at, hashed = cut(text or "", hashes)
    first = np.flatnonzero(np.diff(at) > 0)
    end = np.maximum(np.searchsorted(at, at[first] + WORDS), first + SENTENCES)
    first, end = first[end < len(at)], end[end < len(at)]
    return places, run_hashes(hashed, at[first], at[end]).view(np.int64), first, end


def _run_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hashes = WordHashes()
    for batch in batches:
        rows = [sentence_runs(t, hashes) for t in batch["text"]]
        yield pd.concat([batch[["id", "version"]].reset_index(drop=True), pd.DataFrame(rows, columns=["places", "run", "first", "end"])], axis=1)


def without_spans(text: str, places: np.ndarray, spans: list) -> tuple[str, int]:
    """The text without the sentences that any span covers, and the number of these."""
    change = np.zeros(len(places), dtype=np.int64)
    for span in spans:
        change[span["first"]] += 1
        change[span["end"]] -= 1
    gone = np.cumsum(change)[:-1] > 0
    edges = np.flatnonzero(np.diff(np.r_[True, gone, True]))      # kept stretches begin and end here
    kept = "".join(text[a:b] for a, b in places[edges].reshape(-1, 2).tolist())
    return kept, int(gone.sum())


def _removal_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [(text, 0) if spans is None else without_spans(text, places, spans)
                for text, places, spans in zip(batch["text"], batch["places"], batch["spans"])]
        yield pd.concat([batch[["id", "n_sentences"]].reset_index(drop=True),
                         pd.DataFrame(rows, columns=["text", "n_removed"])], axis=1)


def remove_repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``<id_col>``, the remaining ``<text_col>``, ``n_sentences`` and ``n_removed``.

    Case and punctuation do not matter for equality.  Repeats within a document count too.  A document that is
    all repeats ends up with an empty text; null and empty texts stay.  Rows with a null id are left out.
    Rows with the same id and text count as one document and are treated alike; the same id with another text is another document.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("version"), F.col(text_col).alias("text"))
    cuts = staged(texts.mapInPandas(
        _run_batches, "id long, version long, places array<int>, run array<long>, first array<int>, end array<int>"), "sentence-spans")
    runs = cuts.select("id", "version", F.inline(F.arrays_zip("run", "first", "end")))
    # Most runs occur once.  Their hashes alone are counted first, so that only repeated runs are sent on with their places.
    repeated = staged(runs.groupBy("run").count().where("count > 1").select("run"), "sentence-spans")
    matches = staged(runs.join(repeated, "run"), "sentence-spans")
    kept = matches.groupBy("run").agg(F.min(F.struct("id", "version", "first")).alias("kept"))
    later = matches.join(kept, "run").where("struct(id, version, first) != kept")
    spans = later.groupBy("id", "version").agg(F.collect_list(F.struct("first", "end")).alias("spans"))    # bounded by the text
    lost = cuts.select("id", "version", F.size("places").alias("n"), "places").dropDuplicates(["id", "version"]).join(
        spans, ["id", "version"], "left").select("id", "version", (F.col("n") - 1).alias("n_sentences"), F.when(F.col("spans").isNotNull(), F.col("places")).alias("places"), "spans")
    return texts.join(lost, ["id", "version"]).mapInPandas(
        _removal_batches, "id long, n_sentences int, text string, n_removed int").select(
        F.col("id").alias(id_col), F.col("text").alias(text_col), "n_sentences", "n_removed")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document, or an earlier part of it, already holds."""
    return remove_repeated_spans(read_input(spark, data_dir, "documents"))
