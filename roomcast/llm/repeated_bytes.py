"""Remove long byte strings that occur more than once, by blockwise sorting with a difference cover.

Sorting every suffix of a corpus at once takes many times its size.  Only
suffixes whose first 400 bytes recur matter here, and a difference cover finds them:
a set of places modulo ``PERIOD`` such that, wherever two equal strings start, some
shift below ``PERIOD`` puts both on covered places.  Ranks are first worked out for
the covered places alone.  Suffixes near a covered place whose rank is shared are
then sorted by their first 400 bytes, one bucket at a time, so no task ever holds
more than its bucket.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomcast.llm.common import broadcast_if_small, mix, read_input, run_hashes, staged

LENGTH = 400                      # bytes of a string that counts as repeated
PERIOD, STEP = 288, 24            # of the difference cover; STEP is about the root of twice the period
CHUNK = 2 << 20                   # bytes hashed at a time; a task holds several 8-byte numbers for each
BUCKET_BYTES = 8 << 20            # bytes of text per bucket
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
ENTRIES = "bucket int, keys binary, docs binary, places binary, known_docs binary, known_places binary"
PLACES = "part int, docs binary, counts binary, places binary"
MARKS = "id long, marks binary"


def difference_cover(period: int = PERIOD, step: int = STEP) -> np.ndarray:
    """Places modulo ``period`` among which every difference occurs: a short run and every ``step``-th place."""
    return np.union1d(np.arange(step // 2 + 1), np.arange(0, period, step))


def packed(places: np.ndarray) -> bytes:
    """Places as differences, byte by byte of equal weight, so that their many zero bytes compress."""
    steps = np.diff(places.astype("<u4"), prepend=np.uint32(0)).astype("<u4")
    return steps.view(np.uint8).reshape(-1, 4).T.tobytes()


def unpacked(data: list[bytes]) -> np.ndarray:
    """The places of several packed strings."""
    steps = [np.frombuffer(d, dtype=np.uint8).reshape(4, -1).T.copy().view("<u4").ravel() for d in data]
    return np.concatenate([np.cumsum(x, dtype=np.uint32) for x in steps] or [np.array([], dtype=np.uint32)])


def _chunks(batch: pd.DataFrame) -> Iterator[tuple[np.ndarray, list[bytes], pd.DataFrame]]:
    """Documents in groups of about CHUNK bytes: their ids, bytes and rows."""
    data = [(t or "").encode() for t in batch["text"]]
    group = np.cumsum([len(d) for d in data]) // CHUNK if data else np.array([])
    for g in np.unique(group):
        at = np.flatnonzero(group == g)
        yield batch["id"].to_numpy()[at], [data[i] for i in at], batch.iloc[at]


def _entries(select: Callable[[int, object], np.ndarray], length: int, buckets: int, key: type):
    """Hash the selected places of each document and deal them to buckets.

    Keys that recur within a chunk are reported at once and sent on only once per chunk, so a string
    that is everywhere does not fill its bucket.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, data, rows in _chunks(batch):
                marks = rows["marks"] if "marks" in rows else [None] * len(data)
                places = [select(len(d), m) for d, m in zip(data, marks)]
                docs = np.repeat(ids.astype(np.int64), [len(p) for p in places])
                if not len(docs):
                    continue
                start = np.cumsum([0, *(len(d) for d in data)])[:-1]
                offset = np.repeat(start, [len(p) for p in places])
                places = np.concatenate(places)
                at = places + offset
                hashed = run_hashes(BYTE_VALUES[np.frombuffer(b"".join(data), dtype=np.uint8)], at, at + length)
                order = np.argsort(hashed)
                same = hashed[order][1:] == hashed[order][:-1]
                known = np.zeros(len(order), dtype=bool)
                known[order] = np.r_[same, False] | np.r_[False, same]
                sent = np.ones(len(order), dtype=bool)
                sent[order[1:][same]] = False
                bucket = (hashed >> np.uint64(40)) % np.uint64(buckets)
                by_bucket = np.argsort(bucket, kind="stable")
                ends = np.searchsorted(bucket[by_bucket], np.arange(buckets + 1))
                out = []
                for b in range(buckets):
                    at = by_bucket[ends[b]:ends[b + 1]]
                    if len(at):
                        s, k = at[sent[at]], at[known[at]]
                        out.append((b, hashed[s].astype(key).tobytes(), docs[s].tobytes(), packed(places[s]),
                                    docs[k].tobytes(), packed(places[k])))
                yield pd.DataFrame(out, columns=["bucket", "keys", "docs", "places", "known_docs", "known_places"])
    return run


def _per_document(docs: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different documents in order, how many places each has, and all places ordered by document and place."""
    order = np.lexsort((places, docs))
    ids, counts = np.unique(docs, return_counts=True)
    return ids, counts, places[order]


def _shared(key: type, parts: int):
    """Sort one bucket; report the places of every key that occurs more than once.

    A bucket meets most documents, so a row for each would be far more rows than documents.  They are
    dealt to ``parts`` by their ids instead, and a row holds all that the bucket found in one part.
    """
    def run(bucket: pd.DataFrame) -> pd.DataFrame:
        joined = lambda c, kind: np.frombuffer(b"".join(bucket[c]), dtype=kind)
        keys, docs, places = joined("keys", key), joined("docs", np.int64), unpacked(bucket["places"])
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        found = order[np.r_[same, False] | np.r_[False, same]] if len(order) else order
        docs = np.r_[docs[found], joined("known_docs", np.int64)]
        places = np.r_[places[found], unpacked(bucket["known_places"])]
        part = mix(docs.view(np.uint64)) % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        found, starts = np.unique(part[order], return_index=True)
        rows = []
        for p, at in zip(found, np.split(order, starts[1:])):
            ids, counts, ordered = _per_document(docs[at], places[at])
            rows.append((int(p), ids.tobytes(), counts.astype(np.uint32).tobytes(), packed(ordered)))
        return pd.DataFrame(rows, columns=["part", "docs", "counts", "places"])
    return run


def _gathered(part: pd.DataFrame) -> pd.DataFrame:
    """What all buckets found in the documents of one part, a row per document."""
    ids = np.frombuffer(b"".join(part["docs"]), dtype=np.int64)
    counts = np.frombuffer(b"".join(part["counts"]), dtype=np.uint32)
    ids, counts, places = _per_document(np.repeat(ids, counts), unpacked(part["places"]))
    return pd.DataFrame({"id": ids, "marks": [packed(p) for p in np.split(places, np.cumsum(counts)[:-1])]})


def _covered_places(n: int, _: object) -> np.ndarray:
    """Covered places of a text of ``n`` bytes that have a whole comparison string behind them."""
    width = LENGTH - PERIOD + 1
    if n < LENGTH:
        return np.array([], dtype=np.int64)
    places = (np.arange(0, n, PERIOD)[:, None] + difference_cover()).ravel()
    return places[places <= n - width]


def _marked(n: int, marks: object) -> np.ndarray:
    return np.unique(unpacked([marks])).astype(np.int64) if marks is not None else np.array([], np.int64)


def _candidates(n: int, marks: object) -> np.ndarray:
    """Every place less than a period before a covered place whose rank is shared."""
    open_at = np.zeros(n + 1, dtype=np.int64)
    at = _marked(n, marks)
    np.add.at(open_at, np.maximum(at - PERIOD + 1, 0), 1)
    np.add.at(open_at, np.minimum(at + 1, n), -1)
    return np.flatnonzero(np.cumsum(open_at)[:max(0, n - LENGTH + 1)] > 0)


def _cut_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc, text, marks, copied in zip(batch["id"], batch["text"], batch["marks"], batch["copied"]):
            data = np.frombuffer((text or "").encode(), dtype=np.uint8)
            starts = np.zeros(len(data) + LENGTH + 1, dtype=np.int64)
            if copied is True and len(data) >= LENGTH:
                starts[0], starts[len(data)] = 1, -1
            else:
                at = _marked(len(data), marks)
                starts[at] += 1
                starts[at + LENGTH] -= 1
            gone = np.cumsum(starts)[:len(data)] > 0
            spans = int((gone[1:] & ~gone[:-1]).sum() + gone[:1].sum())
            rows.append((doc, len(data), int(gone.sum()), spans, data[~gone].tobytes()))
        yield pd.DataFrame(rows, columns=["id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``<id_col>, n_bytes, n_removed, n_spans`` and ``kept``, the remaining UTF-8 bytes.

    Removes each byte covered by a 400-byte string that also starts anywhere else, in any document, overlaps
    included; every occurrence goes.  A cut may fall within a character.  Null texts count as empty; texts under
    400 bytes stay whole.  Rows with a null id are left out, and ids must be unique.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    prints = staged(texts.select("id", F.sha2("text", 256).alias("print"), F.octet_length("text").alias("n")), "repeated-bytes")
    buckets = max(12, math.ceil((prints.agg(F.sum("n")).first()[0] or 0) / BUCKET_BYTES))
    groups = prints.where(F.col("n") >= LENGTH).groupBy("print").agg(F.min("id").alias("kept"), F.count("*").alias("c")).where("c > 1")
    copies = staged(prints.join(broadcast_if_small(staged(groups, "repeated-bytes")), "print").select(
        "id", F.lit(True).alias("copied"), (F.col("id") != F.col("kept")).alias("extra")), "repeated-bytes")
    # Equal texts recur as a whole; one of them stands for all in the search.
    searched = texts.join(broadcast_if_small(copies.where("extra").select("id")), "id", "left_anti")

    def shared(entries: DataFrame, key: type) -> DataFrame:
        found = staged(entries.groupBy("bucket").applyInPandas(_shared(key, buckets), PLACES), "repeated-bytes")
        return found.groupBy("part").applyInPandas(_gathered, MARKS)

    ranked = searched.mapInPandas(_entries(_covered_places, LENGTH - PERIOD + 1, buckets, np.uint32), ENTRIES)
    near = shared(ranked, np.uint32)
    sorted_ = searched.join(near, "id").mapInPandas(_entries(_candidates, LENGTH, buckets, np.uint64), ENTRIES)
    repeated = shared(sorted_, np.uint64)
    return texts.join(repeated, "id", "left").join(broadcast_if_small(copies.select("id", "copied")), "id", "left").mapInPandas(
        _cut_batches, "id long, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_col)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document recurs elsewhere, and a checksum of what is left without it."""
    cut = remove_repeated_bytes(read_input(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
