"""Find benchmark passages in documents, with DataFrame functions only.

A benchmark item is looked for in windows of its own length in words.  Places
that hold enough of an item's five-word shingles give the windows; each window
and item gets a 64-bit SimHash of its shingles.  Fingerprints are cut into eight
blocks, and an item is stored under every block value that differs in at most two
bits, so an equi-join finds all fingerprints within 23 bits.  Exact similarity of
the shingles, weighted by how often they occur, decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomcast.llm.common import broadcast_if_small, read_input, staged

SHINGLE = 5
SIMILARITY = 0.8
BLOCKS = 8                                                      # of eight bits each
NEAR_MASKS = [m for m in range(256) if m.bit_count() <= 2]      # 37 ways to differ in at most two bits
RADIUS = 3 * BLOCKS - 1                                         # beyond it, every block may differ in three bits


def words_of(text: Column) -> Column:
    """Lower-cased runs of letters and digits; empty for a null text."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def shingles_of(words: Column) -> Column:
    """64-bit hash of every five consecutive words; fewer words make one shingle."""
    last = F.greatest(F.size(words) - SHINGLE, F.lit(0))
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(F.slice(words, i + 1, SHINGLE)))


def simhash(shingles: Column) -> Column:
    """64-bit fingerprint: each bit is the majority of that bit over all shingles."""
    bits = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda b: F.when(F.aggregate(
        shingles, F.lit(0), lambda total, h: total + F.getbit(h, b).cast("int") * 2 - 1) > 0,
        F.call_function("shiftleft", F.lit(1).cast("long"), b)).otherwise(F.lit(0).cast("long")))
    return F.aggregate(bits, F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b))


def block_values(fingerprint: Column) -> Column:
    return F.transform(F.sequence(F.lit(0), F.lit(BLOCKS - 1)), lambda i: F.call_function(
        "shiftrightunsigned", fingerprint, i * 8).bitwiseAND(F.lit(255)))


def weighted_similarity(a: Column, b: Column) -> Column:
    """Shared over total shingles, each counted as often as it occurs."""
    times = lambda xs, x: F.size(F.filter(xs, lambda y: y == x))
    shared = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, x: n + F.least(times(a, x), times(b, x)))
    return shared / (F.size(a) + F.size(b) - shared)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document and benchmark item it holds: ``<id_col>, <item_col>, start_word, n_words, similarity``.

    The best window counts, the earliest among equals.  Case and punctuation do not matter.  Null ids, and items
    or documents without words, match nothing; repeated items with the same id count once.  No benchmark or no
    documents give an empty result.
    """
    items = benchmark.where(F.col(item_col).isNotNull()).select(
        F.col(item_col).alias("item"), words_of(F.col(item_text_col)).alias("w")).where("size(w) > 0").distinct()
    items = items.select("item", F.size("w").alias("size"), shingles_of(F.col("w")).alias("item_shingles"))
    items = staged(items.withColumn("item_print", simhash(F.col("item_shingles"))), "decontamination")
    placed = staged(items.select("item", "size", F.size("item_shingles").alias("n_item"),
                                 F.posexplode("item_shingles").alias("at", "shingle")), "decontamination")

    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), words_of(F.col(text_col)).alias("words"))
    hits = texts.select("id", F.posexplode(shingles_of(F.col("words"))).alias("pos", "shingle")).join(
        broadcast_if_small(placed), "shingle")
    starts = hits.groupBy("id", "item", "size", "n_item", F.greatest(F.col("pos") - F.col("at"), F.lit(0)).alias("start")).agg(
        F.count_distinct("pos").alias("n"))
    # A window of equal length that is similar enough holds at least this share of the item's shingles.
    enough = starts.groupBy("id", "item").agg(F.sum("n").alias("n"), F.first("n_item").alias("n_item"), F.first(
        "size").alias("size"), F.collect_set("start").alias("starts")).where(F.col("n") >= SIMILARITY * F.col("n_item"))
    windows = staged(enough.select("id", "size", F.explode("starts").alias("start")).distinct(), "decontamination")

    cut = texts.join(broadcast_if_small(windows), "id")
    begin = F.greatest(F.lit(0), F.least("start", F.size("words") - F.col("size")))
    cut = cut.select("id", "size", begin.alias("start"), shingles_of(F.slice("words", begin + 1, F.col("size"))).alias("shingles"))
    cut = staged(cut.distinct().withColumn("print", simhash(F.col("shingles"))), "decontamination")

    near = items.select("*", F.posexplode(block_values(F.col("item_print"))).alias("block", "exact")).select(
        "item", "size", "item_shingles", "item_print", "block",
        F.explode(F.transform(F.lit(NEAR_MASKS), lambda m: m.cast("long").bitwiseXOR(F.col("exact")))).alias("value"))
    keys = cut.select("id", "size", "start", "print", F.posexplode(block_values(F.col("print"))).alias("block", "value"))
    pairs = keys.join(near.select("item", "size", "item_print", "block", "value"), ["size", "block", "value"]).where(
        F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS).select("id", "size", "start", "item").distinct()
    scored = pairs.join(cut, ["id", "size", "start"]).join(items.select("item", "size", "item_shingles"), ["item", "size"])
    scored = scored.withColumn("similarity", weighted_similarity(F.col("shingles"), F.col("item_shingles")))
    best = scored.where(F.col("similarity") >= SIMILARITY).groupBy("id", "item").agg(
        F.max(F.struct("similarity", (-F.col("start")).alias("start"), "size")).alias("best"))
    return best.select(F.col("id").alias(id_col), F.col("item").alias(item_col), (-F.col("best.start")).alias("start_word"),
                       F.col("best.size").alias("n_words"), F.col("best.similarity").alias("similarity"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that hold no benchmark item, with all their columns; rows with a null id stay."""
    found = benchmark_matches(docs, benchmark, id_col, text_col).select(id_col).distinct()
    return docs.join(found, id_col, "left_anti").select(docs.columns)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark items, and where?"""
    return benchmark_matches(read_input(spark, data_dir, "documents"), read_input(spark, data_dir, "benchmark"))
