"""Packing tokenised documents into training sequences by vector best-fit.

A piece asks for tokens, one document slot and attention cost (its length
squared); a sequence offers a capacity of each.  Pieces of one length ask for the
same, so the plan is made on the histogram of lengths, longest first: it is
exact best-fit decreasing over all pieces, yet its size depends on the sequence
length and not on the number of documents.  Spark then numbers the pieces of each
length and looks their places up in the plan.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomcast.llm.common import read_input, staged

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}    # strings that are one token wherever they stand
SEPARATOR = 2             # token id that ends every document
NUMBERING_BUCKETS = 256   # parallel counters per piece length


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds, and how much each kind of leftover counts when a sequence is chosen."""

    tokens: int = 1024
    documents: int = 1024
    attention: int = 1024 * 1024
    weights: tuple[float, float, float] = (1.0, 1e-3, 1e-3)
    choose: str = "residual_norm"    # or "dot_product"


def plan_sequences(histogram: dict[int, int], capacity: Capacity) -> list[tuple[int, int, int, int, int, int]]:
    """Vector best-fit decreasing over piece lengths.

    Returns runs ``(length, first_rank, end_rank, copies, first_sequence, offset)``: pieces of that
    length with ranks in the range fill consecutive sequences, ``copies`` to each, from ``offset`` on.
    ``residual_norm`` picks the sequence with the smallest weighted leftover after placing the piece,
    ``dot_product`` the one whose leftover best matches the demand.  A piece that exceeds a capacity is an error.
    """
    full = np.array([capacity.tokens, capacity.documents, capacity.attention], dtype=float)
    weights = np.array(capacity.weights)
    left: dict[tuple[int, int, int], list[list[int]]] = {}    # leftover -> ranges of open sequences
    runs, opened = [], 0
    for length in sorted(histogram, reverse=True):
        demand = (length, 1, length * length)
        if any(d > c for d, c in zip(demand, full)):
            raise ValueError(f"a piece of {length} tokens exceeds the capacity of a sequence")
        rank, todo = 0, histogram[length]
        while todo:
            keys = np.array(list(left), dtype=float).reshape(-1, 3)
            fits = np.flatnonzero((keys >= demand).all(axis=1))
            if len(fits):
                if capacity.choose == "residual_norm":
                    score = (weights * ((keys[fits] - demand) / full) ** 2).sum(axis=1)
                else:
                    score = -(weights * keys[fits] * demand / full ** 2).sum(axis=1)
                room = tuple(int(x) for x in keys[fits[np.argmin(score)]])
            else:
                room = (capacity.tokens, capacity.documents, capacity.attention)
                most = min(r // d for r, d in zip(room, demand) if d)
                left.setdefault(room, []).append([opened, -(-todo // most)])
                opened += -(-todo // most)
            copies = min(todo, *(r // d for r, d in zip(room, demand) if d))
            start, free = left[room][-1]
            used = min(free, todo // copies)
            runs.append((length, rank, rank + used * copies, copies, start, capacity.tokens - room[0]))
            if used == free:
                left[room].pop()
                if not left[room]:
                    del left[room]
            else:
                left[room][-1] = [start + used, free - used]
            rest = tuple(r - copies * d for r, d in zip(room, demand))
            if rest[0] > 0 and rest[1] > 0:
                left.setdefault(rest, []).append([start, used])
            rank, todo = rank + used * copies, todo - used * copies
    return runs


def place_pieces(pieces: DataFrame, capacity: Capacity = Capacity(), order_by: tuple[str, ...] = ("doc_id", "piece"),
                 length_col: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset``: the sequence a piece goes to and the tokens before it there.

    ``order_by`` names columns that tell pieces apart.  An empty table gives an empty result; a null or
    zero length is an error.  ``pieces`` is read twice, so pass a stored table.
    """
    lengths = {r[0]: r[1] for r in pieces.groupBy(length_col).count().collect()}    # at most capacity.tokens rows
    if any(not n for n in lengths):
        raise ValueError("every piece needs a length of at least one token")
    runs = plan_sequences(lengths, capacity)
    plan = pieces.sparkSession.createDataFrame(
        runs, "_length long, _from long, _to long, _copies long, _sequence long, _start long")
    slot = F.pmod(F.xxhash64(*order_by), F.lit(NUMBERING_BUCKETS))
    within = Window.partitionBy(length_col, "_slot").orderBy(*order_by)
    numbered = pieces.withColumn("_slot", slot).withColumn("_number", F.row_number().over(within) - 1)
    before = (
        pieces.groupBy(F.col(length_col).alias("_l"), slot.alias("_s")).agg(F.count("*").alias("_n"))
        .withColumn("_before", F.sum("_n").over(Window.partitionBy("_l").orderBy("_s")) - F.col("_n")))
    ranked = numbered.join(F.broadcast(before.drop("_n")),    # at most capacity.tokens * NUMBERING_BUCKETS rows
                           (F.col(length_col) == F.col("_l")) & (F.col("_slot") == F.col("_s")))
    rank = F.col("_before") + F.col("_number")
    nth = rank - F.col("_from")
    return ranked.join(                                       # a few runs per length, whatever the input
        F.broadcast(plan), (F.col(length_col) == F.col("_length")) & (rank >= F.col("_from")) & (rank < F.col("_to"))
    ).select(*pieces.columns, (F.col("_sequence") + F.floor(nth / F.col("_copies"))).cast("long").alias("sequence_id"),
             (F.col("_start") + F.pmod(nth, F.col("_copies")) * F.col(length_col)).cast("long").alias("offset"))


def load_encoding(rank_file: str) -> dict[bytes, int]:
    """The byte strings of a rank file (base64 token, id per line)."""
    with open(rank_file, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}


def tokenised_pieces(docs: DataFrame, rank_file: str, max_tokens: int = 1024, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Encode whole texts, end each with the separator and cut those above ``max_tokens``.

    Returns ``doc_id, piece, start, length, ids``; ``ids`` holds unsigned 32-bit little-endian token ids.
    Only a document's first piece may be shorter than ``max_tokens`` if it has several.  A null text counts
    as empty and gives the separator alone.  The string of a special token becomes that token.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(load_encoding(rank_file))    # one fixed vocabulary

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks.value, special_tokens=SPECIAL)
        for batch in batches:
            rows = []
            for doc, text in zip(batch["id"], batch["text"]):
                ids = np.array([*encoding.encode(text or "", allowed_special="all"), SEPARATOR], dtype="<u4")
                cuts = [0, *range((len(ids) - 1) % max_tokens + 1, len(ids) + 1, max_tokens)]
                rows += [(doc, i, a, b - a, ids[a:b].tobytes()) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(
        encode, f"doc_id {docs.schema[id_col].dataType.simpleString()}, piece int, start long, length long, ids binary")


def pack_documents(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Every piece of every document with its place in sequences of at most 1024 tokens, and a checksum of its ids."""
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = tokenised_pieces(docs, rank_file).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return place_pieces(staged(pieces, "packing"), order_by=("doc_id", "piece", "ids_crc32"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """In which training sequence, and where in it, does each piece of each document go?"""
    return pack_documents(read_input(spark, data_dir, "documents"))
