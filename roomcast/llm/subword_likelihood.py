"""Likelihood of documents under a subword lattice.

A word can be cut into pieces of an existing vocabulary in many ways.  Its
probability is the sum over all of them, worked out by a forward recursion in log
space, and a document's is the product over its words and its end.  A word that
occurs in training is one more edge of its lattice, from end to end, with its discounted
frequency; the discount is what the pieces share.  Piece scores start from the order of
the vocabulary and are re-estimated from the counts of all training words.  Words are
counted and scored once each, not once per occurrence.

Documents of different kinds, such as languages, use different words.  Each kind has its own
word frequencies, which fall back on those of all documents, and a document's probability
is the sum over the kinds it may be of; the label of a document is not used to score it.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomcast.llm.common import id_remainder, read_input, staged

START = "▁"           # marks the first piece of a word
PASSES = 2                 # re-estimations of the piece scores
FREQUENT = 200_000         # words this frequent on average or more are looked up in memory; there are no more than that
KINDS = 8                  # most common kinds with frequencies of their own; all further ones share another
LATTICE = 20_000_000       # most places times places of the words whose lattice edges are kept at once
PRIME = np.uint64(0x100000001B3)


def tokens_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return (text or "").encode().lower().split()


class PieceLattice:
    """Vocabulary pieces with their log probabilities; characters outside the vocabulary fall back to one shared score."""

    def __init__(self, pieces: list[str], scores: np.ndarray | None = None):
        self.pieces = pieces
        known = {self.key(p[:n]): -1 for p in pieces for n in range(1, len(p))}    # beginnings of pieces
        known |= {self.key(p): i for i, p in enumerate(pieces)}
        self.keys = np.array(sorted(known), dtype=np.uint64)
        self.ids = np.array([known[int(k)] for k in self.keys])
        self.scores = scores if scores is not None else self.normalised(1.0 / (np.arange(len(pieces) + 1) + 10.0))

    @staticmethod
    def normalised(weights: np.ndarray) -> np.ndarray:
        return np.log(weights / weights.sum())

    @staticmethod
    def key(piece: str) -> int:
        h = 0
        for c in piece:
            h = ((h ^ ord(c)) * int(PRIME) + 1) & ((1 << 64) - 1)
        return h

    def edges(self, codes: np.ndarray, backward: bool = False) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Start, end, words and pieces of all lattice edges of equally long words; the last piece stands for unknown characters.

        Edges come in the order of their starts, or from the last start to the first.
        """
        n, length = codes.shape
        for i in reversed(range(length)) if backward else range(length):
            rows, h = np.arange(n), np.zeros(n, dtype=np.uint64)
            for j in range(i + 1, length + 1):
                h = (h ^ codes[rows, j - 1]) * PRIME + np.uint64(1)
                at = np.minimum(np.searchsorted(self.keys, h), len(self.keys) - 1)
                begins = self.keys[at] == h
                pieces = np.where(begins, self.ids[at], -1)
                if j == i + 1:
                    pieces[pieces < 0] = len(self.pieces)
                hit = pieces >= 0
                if hit.any():
                    yield i, j, rows[hit], pieces[hit]
                rows, h = rows[begins], h[begins]          # only what may grow into a longer piece
                if not len(rows):
                    break

    def forward(self, codes: np.ndarray, edges: Iterable) -> np.ndarray:
        reach = np.full((codes.shape[1] + 1, len(codes)), -np.inf)
        reach[0] = 0
        for i, j, words, pieces in edges:
            reach[j, words] = np.logaddexp(reach[j, words], reach[i, words] + self.scores[pieces])
        return reach

    def likelihoods(self, words: list[str], counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Natural log probability of each word, and the expected number of uses of each piece, weighted by ``counts``."""
        out, used = np.zeros(len(words)), np.zeros(len(self.pieces) + 1)
        lengths = np.array([len(w) for w in words])
        for length in np.unique(lengths):
            at = np.flatnonzero(lengths == length)
            for part in np.array_split(at, min(len(at), -(-len(at) * (length + 1) ** 2 // LATTICE))):    # bounds memory
                text = "".join(START + words[k] for k in part)
                codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").reshape(len(part), -1).astype(np.uint64)
                # The edges of a very long word are searched again on the way back, not kept.
                edges = list(self.edges(codes)) if (length + 1) ** 2 <= LATTICE else None
                reach = self.forward(codes, self.edges(codes) if edges is None else edges)
                out[part] = reach[-1]
                if counts is not None:
                    back = np.full_like(reach, -np.inf)
                    back[-1] = 0
                    for i, j, rows, pieces in self.edges(codes, True) if edges is None else sorted(edges, key=lambda e: -e[0]):
                        step = self.scores[pieces] + back[j, rows]
                        share = np.exp(reach[i, rows] + step - reach[-1, rows]) * counts[part[rows]]
                        used += np.bincount(pieces, share, minlength=len(used))
                        back[i, rows] = np.logaddexp(back[i, rows], step)
        return out, used


def vocabulary(model_file: str) -> list[str]:
    """The ordinary pieces of a stored vocabulary, most basic first; upper-case ASCII cannot occur and is left out."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return [p for p in pieces if p == p.translate({c: c + 32 for c in range(65, 91)})]


def discounting(words: int, kinds: int, once: int, twice: int) -> tuple[float, float]:
    """The leaving-one-out discount of word counts, and the share of all words that it sets free."""
    discount = once / (once + 2 * twice) if once and twice else 0.5
    return discount, discount * kinds / words if words else 1.0


def log_whole(counts: np.ndarray, discount: float, words: int) -> np.ndarray:
    """Natural log of the discounted frequency of whole words; minus infinity for unseen ones."""
    with np.errstate(divide="ignore"):
        return np.log(np.maximum(counts - discount, 0) / max(words, 1))


def score_documents(docs: DataFrame, trains: str, model_file: str, id_col: str = "doc_id", text_col: str = "text",
                    kind_col: str | None = None) -> DataFrame:
    """One row per document: ``<id_col>, n_tokens, n_known, train_tokens, base_score, score``.

    Learns from the documents that satisfy the SQL condition ``trains`` and scores all, whole.  ``score`` is the log10
    probability of the document under the subword lattice, ``base_score`` under smoothed word frequencies; both count the
    end of the document.  ``kind_col`` names a label of training documents that tells kinds of text apart; a null label is
    a kind of its own.  A null text counts as empty: its only token is the end.  Ids must be unique and not null.
    """
    spark = docs.sparkSession
    kind = F.coalesce(F.col(kind_col).cast("string"), F.lit("")) if kind_col else F.lit("")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), kind.alias("kind"),
                        F.coalesce(F.expr(trains), F.lit(False)).alias("trains"))
    n_docs = texts.agg(F.count_if("trains")).first()[0]
    common = texts.where("trains").groupBy("kind").count().orderBy(F.desc("count"), "kind").limit(KINDS).collect()
    place = {r["kind"]: i for i, r in enumerate(common)}
    sizes = [r["count"] for r in common] + [n_docs - sum(r["count"] for r in common)]
    if not sizes[-1] and common:
        sizes.pop()
    per_kind = [f"n{i}" for i in range(len(sizes))]

    def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Words of each batch with their number in the training documents of each kind."""
        for batch in batches:
            seen: list[Counter] = [Counter() for _ in sizes]
            words: set[bytes] = set()
            for text, kind, trains in zip(batch["text"], batch["kind"], batch["trains"]):
                tokens = tokens_of(text)
                if trains:
                    seen[place.get(kind, len(sizes) - 1)].update(tokens)
                else:
                    words.update(tokens)
            words = list(words.union(*seen))
            yield pd.DataFrame({"word": words} | {c: [s[w] for w in words] for c, s in zip(per_kind, seen)})

    counted = texts.mapInPandas(count_words, "word binary, " + ", ".join(f"{c} long" for c in per_kind))
    counted = counted.groupBy("word").agg(*[F.sum(c).alias(c) for c in per_kind])
    counted = staged(counted.withColumn("n", sum(F.col(c) for c in per_kind)), "likelihood")
    numbers = counted.agg(*[f for c in ["n", *per_kind] for f in (
        F.coalesce(F.sum(c), F.lit(0)), *[F.count_if(F.col(c) > 0), F.count_if(F.col(c) == 1), F.count_if(F.col(c) == 2)])]).first()
    (words, kinds, once, twice), *of_kind = [numbers[i:i + 4] for i in range(0, len(numbers), 4)]
    total, distinct = words + n_docs, kinds + bool(n_docs)
    discount, freed = discounting(words, kinds, once, twice)
    smoothed = lambda c: np.log10((c + 0.5) / (total + 0.5 * (distinct + 1)))

    lattice = PieceLattice(vocabulary(model_file))
    end = np.log10((n_docs + 0.5) / (total + 1))              # share of tokens that end a document
    for _ in range(PASSES):
        shared = spark.sparkContext.broadcast(lattice)        # one score per vocabulary piece

        def expected(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            used = np.zeros(len(shared.value.pieces) + 1)
            for batch in batches:
                words = [w.decode("utf-8", "replace") for w in batch["word"]]
                used += shared.value.likelihoods(words, batch["n"].to_numpy(dtype=float))[1]
            yield pd.DataFrame({"piece": np.arange(len(used)), "used": used})

        used = np.full(len(lattice.pieces) + 1, 0.01)
        seen = counted.where("n > 0").select("word", "n").mapInPandas(expected, "piece int, used double")
        for r in seen.groupBy("piece").agg(F.sum("used")).collect():      # one row per vocabulary piece
            used[r[0]] += r[1]
        lattice = PieceLattice(lattice.pieces, PieceLattice.normalised(used))
    shared = spark.sparkContext.broadcast(lattice)
    scores = [f"score{i}" for i in range(len(sizes))]

    def score_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pieces = shared.value.likelihoods([w.decode("utf-8", "replace") for w in batch["word"]])[0]
            overall = np.logaddexp(pieces + np.log(freed), log_whole(batch["n"].to_numpy(), discount, words))
            out = {"word": batch["word"], "often": batch["n"] * FREQUENT >= total, "known": batch["n"] > 0, "base": smoothed(batch["n"])}
            for name, c, (n, *rest) in zip(scores, per_kind, of_kind):
                less, rest_share = discounting(n, *rest)
                own = np.logaddexp(overall + np.log(rest_share), log_whole(batch[c].to_numpy(), less, n))
                out[name] = own / np.log(10) + np.log10(1 - 10 ** end)
            yield pd.DataFrame(out)

    scored = staged(counted.mapInPandas(score_words, "word binary, often boolean, known boolean, base double, " + ", ".join(
        f"{s} double" for s in scores)), "likelihood")
    often = scored.where("often").select("word", "known", "base", *scores).toPandas()    # at most FREQUENT words by their definition
    frequent = spark.sparkContext.broadcast(
        ({bytes(w): i for i, w in enumerate(often["word"])}, often.drop(columns="word").to_numpy(dtype=float)))

    def score_frequent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A row per document with the sums over frequent words, and one for each of its other words."""
        rows_of, values = frequent.value
        for batch in batches:
            ids, words, times, sums = [], [], [], []
            for doc, text in zip(batch["id"], batch["text"]):
                seen = Counter(tokens_of(text))
                at = np.fromiter((rows_of.get(w, -1) for w in seen), dtype=np.int64, count=len(seen))
                n = np.fromiter(seen.values(), dtype=np.int64, count=len(seen))
                rare = [w for w, i in zip(seen, at.tolist()) if i < 0]
                ids += [doc] * (len(rare) + 1)
                words += [None, *rare]
                times += [int(n.sum()) + 1, *n[at < 0].tolist()]
                sums += [n[at >= 0] @ values[at[at >= 0]], *[None] * len(rare)]
            yield pd.DataFrame({"id": ids, "word": words, "times": times, "sums": sums})

    id_type = docs.schema[id_col].dataType.simpleString()
    parts = texts.select("id", "text").mapInPandas(score_frequent, f"id {id_type}, word binary, times long, sums array<double>")
    values = ["known", "base", *scores]
    joined = parts.join(scored.where("NOT often").drop("often"), "word", "left")
    rare = F.col("word").isNotNull()
    summed = joined.groupBy("id").agg(F.sum(F.when(~rare, F.col("times"))).alias("n_tokens"), *[
        F.sum(F.when(rare, F.col("times") * F.col(v).cast("double")).otherwise(F.col("sums")[i])).alias(v) for i, v in enumerate(values)])
    joint = [F.col(s) + float(np.log10((n + 0.5) / (n_docs + 0.5 * len(sizes)))) for s, n in zip(scores, sizes)]
    best = F.array_max(F.array(*joint))
    return summed.select(
        F.col("id").alias(id_col), "n_tokens", (F.col("known") + int(bool(n_docs))).cast("long").alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"), (F.col("base") + float(smoothed(n_docs))).alias("base_score"),
        (best + F.log10(sum(F.pow(F.lit(10.0), j - best) for j in joint)) + float(end)).alias("score"))


def document_likelihoods(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """How probable is each document, judged by the four fifths of documents outside the held-out fold?"""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_input(spark, data_dir, "documents").withColumn("held_out", id_remainder("doc_id", 5) == 1)
    scores = score_documents(docs, "NOT held_out", model_file, kind_col="lang")
    return scores.withColumn("held_out", id_remainder("doc_id", 5) == 1)
