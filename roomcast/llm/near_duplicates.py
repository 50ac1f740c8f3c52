"""Near-duplicate documents by order MinHash and banded word alignment.

A sketch takes the few smallest hashes of a document's five-word runs, each
labelled with its occurrence number, and keeps them in text order.  Two texts
share a sketch only if they hold the same runs in the same order, which follows
edit similarity more closely than plain set similarity.  Documents that share a
sketch are first compared with the smallest document of that bucket by a banded
alignment of their words.  Where a bucket still holds several classes, its members
are compared across these classes within tasks of bounded size, which join classes
as they find matches and return only the joining links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomcast.llm.common import WordHashes, mix, read_input, run_hashes, staged
from roomcast.llm.components import connected_components

RUN = 5            # words per run
SKETCHES = 20      # independent sketches per document
KEPT = 4           # runs kept per sketch
SIMILARITY = 0.8   # least share of words that align
OUTLINE = 16384    # bits of a document's outline
BLOCK = 400        # members of a bucket that are compared with as many others in one task
BLOCK_WORDS = 2_000_000    # words that these members hold together


def with_occurrence(values: np.ndarray) -> np.ndarray:
    """Hashes of the values, each labelled with how often it occurred before."""
    n = len(values)
    order = np.argsort(values, kind="stable")
    first = np.r_[True, values[order][1:] != values[order][:-1]]
    starts = np.flatnonzero(first)
    occurrence = np.empty(n, dtype=np.uint64)
    occurrence[order] = np.arange(n) - np.repeat(starts, np.diff(np.r_[starts, n]))
    return mix(values + occurrence * np.uint64(0x9E3779B97F4A7C15))


def order_sketches(words: np.ndarray, run: int = RUN, sketches: int = SKETCHES, kept: int = KEPT) -> np.ndarray:
    """Order-MinHash sketches of a sequence of word hashes, one 64-bit value each.

    At a run similarity of 0.8 two texts share a given sketch with probability 0.4, hence at
    least one of 20 with 0.99997.  A text shorter than one run counts as a single run.
    """
    n = max(1, len(words) - run + 1)
    runs = np.zeros(n, dtype=np.uint64)
    for t in range(min(run, len(words))):
        runs = mix(runs + words[t:t + n] + np.uint64(t + 1))
    labelled = with_occurrence(runs)
    seeds = mix(np.arange(1, sketches + 1, dtype=np.uint64))
    out = []
    step = max(1, 2_000_000 // n)          # bounds memory on very long texts
    for i in range(0, sketches, step):
        hashed = mix(labelled[None, :] ^ seeds[i:i + step, None])
        if n > kept:
            at = np.sort(np.argpartition(hashed, kept - 1, axis=1)[:, :kept], axis=1)
        else:
            at = np.broadcast_to(np.arange(n), (len(hashed), n))
        value = np.zeros(len(hashed), dtype=np.uint64)
        for c in range(at.shape[1]):
            value = mix(value + labelled[at[:, c]])
        out.append(value)
    return np.concatenate(out)


def banded_distance(a: np.ndarray, b: np.ndarray, limit: int) -> int | None:
    """Word edit distance of two sequences, or None if it exceeds ``limit``.

    Only cells at most ``limit`` places off the diagonal are followed, in a narrow band first where few edits are likely.
    """
    if abs(len(a) - len(b)) > limit:
        return None
    both, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    shared = np.minimum(*(np.bincount(x, minlength=len(both)) for x in (at[:len(a)], at[len(a):]))).sum()
    least = max(len(a), len(b)) - int(shared)
    if least > limit:
        return None
    rows, columns = at[:len(a)].tolist(), at[len(a):].tolist()
    band = min(limit, max(abs(len(a) - len(b)), 2 * least) + 16)
    while True:
        d = _distance_within(rows, columns, band)
        if d <= band or band == limit:
            return d if d <= limit else None
        band = min(limit, 4 * band)


def _distance_within(a: list[int], b: list[int], band: int) -> int:
    """Edit distance if it is at most ``band``, else some larger number.

    One bit per row of the band says whether the table rises or falls there; a whole column is one step on integers
    (bit-parallel dynamic programming).  The band moves down a row with every column.  Rows above the
    first and below the last word match nothing.
    """
    places: dict[int, int] = {}
    for i, word in enumerate(a, band + 1):
        places[word] = places.get(word, 0) | 1 << i
    every = (1 << 2 * band + 1) - 1
    rises, falls, last = every >> band << band, 0, 1 << 2 * band     # of the rows that the next column holds
    below = len(b) + band - len(a)      # rows between the last word and the end of the band in the last column
    lowest = band                       # value at the band's lower end, which never falls
    for j, word in enumerate(b, 1):
        equal = places.get(word, 0) >> j & every
        level = ((equal & rises) + rises ^ rises | equal | falls) & every
        if not level & last:
            lowest += 1
            if lowest - below > band:
                return lowest - below
        right_up, right_down = falls | every & ~(level | rises), level & rises
        level >>= 1
        rises, falls = right_down | every & ~(level | right_up), level & right_up
    tail = (1 << below) - 1 << 2 * band - below
    return lowest - (rises & tail).bit_count() + (falls & tail).bit_count()


def alignment_similarity(a: np.ndarray, b: np.ndarray, floor: float = SIMILARITY) -> float:
    """1 minus the word edit distance over the longer length; 0 if that is below ``floor``."""
    longest = max(len(a), len(b))
    if not longest:
        return 1.0
    d = banded_distance(a, b, int((1 - floor) * longest + 1e-9))
    return 0.0 if d is None else 1 - d / longest


def _sketch_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hashes = WordHashes()
    for batch in batches:
        rows = []
        for doc, text in zip(batch["id"], batch["text"]):
            words = hashes.of(text)
            if len(words):
                a, b = (int(mix(words + np.uint64(s)).dot(mix(np.arange(len(words), dtype=np.uint64) + np.uint64(s))))
                        for s in (1, 2))
                rows.append((doc, f"{len(words)}:{a:x}:{b:x}", len(words), words.tobytes(), order_sketches(words).view(np.int64)))
        yield pd.DataFrame(rows, columns=["id", "same", "n_words", "words", "sketch"])


def _align_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        score = [alignment_similarity(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64))
                 for a, b in zip(batch["words_a"], batch["words_b"])]
        yield pd.DataFrame({"leader": batch["leader"], "id": batch["id"], "similarity": score})


def outline(words: np.ndarray) -> bytes:
    """A bitmap of the words and their occurrence numbers; one edited word clears at most one bit and sets at most one."""
    bits = np.zeros(OUTLINE, dtype=bool)
    bits[with_occurrence(words) % np.uint64(OUTLINE)] = True
    return np.packbits(bits).tobytes()


def _join_classes(met: pd.DataFrame) -> pd.DataFrame:
    """Links that join classes, found by comparing the visitors of a block with its residents, likely matches first.

    A pair is left to the first part of the sketch that both share, and pairs with the bucket's leader are known already.
    """
    met = met[met["id"] != met["leader"]].sort_values("id")
    part = int(met["part"].iloc[0]) if len(met) else 0
    words = [np.frombuffer(w, np.uint64) for w in met["words"]]
    ids, classes, lengths, outside = (met[c].to_numpy() for c in ("id", "class_id", "n_words", "outside"))
    visitors, residents = np.flatnonzero(met["visiting"]), np.flatnonzero(~met["visiting"])
    pairs = []
    if len(visitors) and len(residents):
        bits = np.stack([np.frombuffer(outline(w), np.uint64) for w in words])
        earlier = np.stack(met["sketch"].to_list())[:, :part]
        there = bits[residents]
        for i in visitors:
            new = (classes[residents] != classes[i]) & (~outside[residents] | (ids[residents] < ids[i]))
            new &= ~(earlier[residents] == earlier[i]).any(axis=1)
            apart = np.maximum(np.bitwise_count(bits[i] & ~there).sum(axis=1, dtype=np.int64),
                               np.bitwise_count(there & ~bits[i]).sum(axis=1, dtype=np.int64))
            longest = np.maximum(lengths[residents], lengths[i])
            for at in np.flatnonzero(new & (apart <= (1 - SIMILARITY) * longest + 1e-9)):
                pairs.append((apart[at] / longest[at], i, residents[at]))
    parent = {c: c for c in classes.tolist()}

    def root(c: int) -> int:
        while parent[c] != c:
            parent[c] = c = parent[parent[c]]
        return c

    for _, i, j in sorted(pairs):
        a, b = sorted((root(int(classes[i])), root(int(classes[j]))))
        if a != b and alignment_similarity(words[i], words[j]) >= SIMILARITY:
            parent[b] = a
    return pd.DataFrame([(root(c), c) for c in parent if root(c) != c], columns=["a", "b"], dtype="int64")


def _links_across_classes(members: DataFrame, bodies: DataFrame) -> DataFrame:
    """Links ``a, b`` between classes that share a bucket: all pairs of its members in different classes are decided.

    ``members`` has ``part, value, id, n_words, class_id``.  Members outside a bucket's largest class visit all of its
    blocks.  All others stay in their own block, which is stored once per block of visitors.
    """
    by_class = members.groupBy("part", "value", "class_id").agg(
        F.count("*").alias("n"), F.sum("n_words").alias("w"), F.min("id").alias("leader"))
    mixed = by_class.groupBy("part", "value").agg(
        F.sum("n").alias("n"), F.sum("w").alias("w"), F.min("leader").alias("leader"), F.count("*").alias("classes"),
        F.max(F.struct("n", "class_id")).alias("largest")).where("n > 2 AND classes > 1")    # of two, one was the leader
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK, F.col("w") / BLOCK_WORDS)).cast("int")
    mixed = mixed.select("part", "value", "leader", F.col("largest.class_id").alias("largest"), blocks.alias("blocks"),
                         F.ceil(blocks * (1 - F.col("largest.n") / F.col("n"))).cast("int").alias("groups"))
    dealt = members.join(staged(mixed, "near-duplicates"), ["part", "value"]).withColumn("outside", F.expr("class_id != largest"))
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    place = lambda x, y, visiting: F.struct(x.cast("int").alias("x"), y.cast("int").alias("y"), F.lit(visiting).alias("visiting"))
    stays = F.transform(every("groups"), lambda x: place(x, F.pmod(F.xxhash64("id"), "blocks"), False))
    visits = F.transform(every("blocks"), lambda y: place(F.pmod(F.xxhash64("id", F.lit(1)), "groups"), y, True))
    dealt = dealt.withColumn("at", F.explode(F.when(F.col("outside"), F.concat(stays, visits)).otherwise(stays)))
    met = dealt.select("part", "value", "id", "class_id", "leader", "outside", "at.*").join(bodies.hint("merge"), "id")
    return met.groupBy("part", "value", "x", "y").applyInPandas(_join_classes, "a long, b long")


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document id: ``<id_col>`` and ``class_id``, the smallest id of its class.

    Texts with equal words form one class at once, whatever their number, and only one of
    them takes part in the search.  In each sketch bucket the members are compared with the
    smallest one.  Members that are then still in different classes are compared with each
    other, until every pair of a bucket has matched, is in one class or is known to differ.

    A text that is null or has no word is a class of its own.  Rows with the same id count as
    one document; rows with a null id are left out.  An empty table gives an empty result.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"),
                                                        F.col(text_col).alias("text"))
    sketched = staged(texts.mapInPandas(
        _sketch_batches, "id long, same string, n_words long, words binary, sketch array<long>"), "near-duplicates")
    one_row = staged(sketched.groupBy("id").agg(F.min("same").alias("same")), "near-duplicates")
    distinct = one_row.groupBy("same").agg(F.min("id").alias("id"))
    distinct = staged(sketched.drop("words").join(distinct, ["id", "same"], "left_semi").dropDuplicates(["id"]), "near-duplicates")
    members = distinct.select("id", "n_words", F.posexplode("sketch").alias("part", "value"))
    leaders = members.groupBy("part", "value").agg(F.min("id").alias("leader"), F.count("*").alias("n"))
    leaders = staged(leaders.where("n > 1").drop("n"), "near-duplicates")    # a stored side lets Spark split a large bucket
    met = staged(members.join(leaders, ["part", "value"]), "near-duplicates")
    searched = distinct.join(met.select("id").distinct(), "id", "left_semi").select("id", "same")
    bodies = staged(sketched.join(searched, ["id", "same"], "left_semi").drop("same").dropDuplicates(["id"]), "near-duplicates")

    pairs = met.where("id != leader").select("leader", "id").distinct()
    for end, words in (("leader", "words_b"), ("id", "words_a")):    # by shuffle at every size
        pairs = pairs.join(bodies.select(F.col("id").alias(end), F.col("words").alias(words)).hint("merge"), end)
    scored = staged(pairs.mapInPandas(_align_batches, "leader long, id long, similarity double"), "near-duplicates")
    first = connected_components(scored.where(F.col("similarity") >= SIMILARITY), "leader", "id").select(
        F.col("node").alias("id"), F.col("component").alias("class_id"))
    members = met.join(first, "id", "left").withColumn("class_id", F.coalesce("class_id", "id"))
    across = staged(_links_across_classes(members.drop("leader"), bodies), "near-duplicates")
    final = connected_components(across, "a", "b").select(F.col("node").alias("class_id"), "component")
    merged = distinct.select("id", "same").join(first, "id", "left").withColumn("class_id", F.coalesce("class_id", "id"))
    merged = merged.join(final, "class_id", "left").select("same", F.coalesce("component", "class_id").alias("class_id"))
    classed = one_row.join(merged, "same").select("id", "class_id")
    wordless = texts.select("id").distinct().join(classed, "id", "left_anti").select("id", F.col("id").alias("class_id"))
    return classed.unionByName(wordless).select(F.col("id").alias(id_col), "class_id")


def keep_one_per_class(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without those that are near duplicates of a kept one; each class keeps its smallest id.

    All columns stay.  Rows with a null id are kept; rows that repeat a kept id are kept too.
    """
    classes = near_duplicate_classes(docs, id_col, text_col)
    extra = classes.where(F.col(id_col) != F.col("class_id")).select(id_col)
    return docs.join(extra, id_col, "left_anti").select(docs.columns)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat each other?  Every document with its class of near duplicates."""
    return near_duplicate_classes(read_input(spark, data_dir, "documents"))
