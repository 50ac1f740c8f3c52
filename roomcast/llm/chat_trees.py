"""Chat training data as prefix trees: turns that conversations share are kept once.

Conversations with the same first turns become one tree.  Its tokens form one sequence in
depth-first order, in which a shared turn stands once.  The sequence is stored in branches, one for each
different conversation: the tokens that no earlier conversation of the tree has brought.  A
branch names the position of its first token in the conversation and the stretches of the sequence
that its tokens attend to besides earlier tokens of the branch, so training on a tree
gives each conversation the context it would have alone.

Depth-first order is the order of the conversations' paths (the digests of their turns), so Spark's range
partitioning finds it; a tree of any size is spread over many tasks.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomcast.llm.common import staged
from roomcast.llm.packing import SPLIT, load_encoding

OPENS, SPOKEN_BY, CLOSES = "[INST]", "[/INST]", "</s>"     # a turn: [INST]role[/INST]text</s>
TURN = re.compile(r"\[INST\](.*?)\[/INST\](.*?)</s>", re.DOTALL)
# A control string inside a role or text gets a backslash after its first character, and one more if it has some.
ESCAPABLE = r"(<(?=\\*/s>)|\[(?=\\*/?INST\]))"
ESCAPED = re.compile(r"<\\(?=\\*/s>)|\[\\(?=\\*/?INST\])")
DIGEST = 32     # characters per turn in a conversation's path


class ChatTrees(NamedTuple):
    """``branches`` holds the trees' tokens, ``members`` says which branch ends each conversation."""

    branches: DataFrame
    members: DataFrame


def escaped(text: Column) -> Column:
    """The text with its control strings changed so that they mark no turn; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), ESCAPABLE, r"$1\\")


def unescaped(text: str) -> str:
    return ESCAPED.sub(lambda found: found[0][0], text)


def _encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def _tokenise(ranks, learned_role: str):
    """The tokens of the turns that a conversation does not share with the one before it."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = _encoding(ranks.value).encode_ordinary
        for batch in batches:
            rows = []
            for part, place, path, before, turns in zip(*(batch[c] for c in ("part", "place", "path", "before", "turns"))):
                shared = len(os.path.commonprefix([path, before or ""])) // DIGEST
                prefixes, key = [], b""
                for at in range(0, len(path), DIGEST):
                    key = hashlib.md5(key + path[at:at + DIGEST].encode()).digest()
                    prefixes.append(key)
                ids, learned, ends = [], [], []
                for turn in turns[shared:]:
                    for piece, learns in ((OPENS + turn["role"] + SPOKEN_BY, False),
                                          (turn["text"], turn["role"] == learned_role), (CLOSES, False)):
                        new = encode(piece)
                        ids += new
                        learned += [learns] * len(new)
                    ends.append(len(ids))
                rows.append((path[:DIGEST], part, place, len(ids), ids, learned, ends, prefixes[:shared], prefixes[shared:]))
            yield pd.DataFrame(rows, columns=["tree", "part", "place", "length", "ids", "learned", "ends", "above", "own"])
    return run


def chat_trees(turns: DataFrame, rank_file: str | None = None, learned_role: str = "assistant", id_col: str = "conv_id",
               turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> ChatTrees:
    """Merge conversations that begin with the same turns and tokenise each different beginning once.

    ``branches``, one row per different conversation:

    * ``tree``, ``start``, ``length``: the branch's place in its tree's depth-first sequence, without gaps or overlaps;
    * ``ids``, ``learned``: its tokens, and whether each belongs to a text of ``learned_role`` (the loss mask);
    * ``position``: position id of its first token in the conversation; the others count on;
    * ``attends``: stretches ``[start, end)`` of the sequence, in order, that hold the conversation so far.  Each begins
      where a branch begins.  A token attends to them and to the earlier tokens of its branch.

    ``members`` has ``<id_col>, tree, start`` for every conversation, equal ones included.

    Rows with a null id form one conversation.  Turns with equal numbers stand in order of role and text, a null number
    comes first, and repeated rows stay.  Null roles and texts count as empty.  An empty table gives empty results.
    """
    spark = turns.sparkSession
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = spark.sparkContext.broadcast(load_encoding(rank_file))    # one fixed vocabulary
    said = turns.select(F.col(id_col).alias("conversation"), F.col(turn_col).alias("turn"),
                        escaped(F.col(role_col)).alias("role"), escaped(F.col(text_col)).alias("text"))
    said = said.withColumn("digest", F.md5(F.concat_ws(SPOKEN_BY, "role", "text")))
    told = said.groupBy("conversation").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text", "digest"))).alias("turns"))
    told = staged(told.withColumn("path", F.array_join("turns.digest", "")), "chat-trees")
    # Equal conversations meet before the sort, so that no path is too frequent to be divided.
    different = told.groupBy("path").agg(F.first("turns").alias("turns")).select(
        "path", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))
    ordered = staged(different.repartitionByRange("path").withColumn("part", F.spark_partition_id()), "chat-trees")
    last = ordered.groupBy("part").agg(F.max("path").alias("last"))    # one row per part
    carried = last.select("part", F.lag("last").over(Window.orderBy("part")).alias("carried"))
    by_path = Window.partitionBy("part").orderBy("path")
    follows = ordered.join(carried, "part").select(
        "part", F.row_number().over(by_path).alias("place"), "path", "turns",
        F.coalesce(F.lag("path").over(by_path), "carried").alias("before"))
    tokens = staged(follows.mapInPandas(
        _tokenise(ranks, learned_role), "tree string, part int, place int, length long, ids array<int>, "
        "learned array<boolean>, ends array<long>, above array<binary>, own array<binary>"), "chat-trees")

    in_part = Window.partitionBy("tree", "part").orderBy("place")
    sums = tokens.groupBy("tree", "part").agg(F.sum("length").alias("sum"))    # a row per tree, and more for trees over several parts
    earlier = sums.select("tree", "part", (F.sum("sum").over(Window.partitionBy("tree").orderBy("part")) - F.col("sum")).alias("earlier"))
    placed = staged(tokens.join(earlier, ["tree", "part"]).withColumn(
        "start", F.sum("length").over(in_part) - F.col("length") + F.col("earlier")), "chat-trees")

    owned = placed.select(F.explode(F.arrays_zip("own", "ends")).alias("o"), F.col("start").alias("from")).select(
        F.col("o.own").alias("prefix"), "from", (F.col("from") + F.col("o.ends")).alias("to"))
    needed = placed.select("tree", "start", F.explode("above").alias("prefix"))
    stretches = needed.join(owned, "prefix").groupBy("tree", "start", "from").agg(F.max("to").alias("to"))
    attends = stretches.groupBy("tree", "start").agg(
        F.sort_array(F.collect_list(F.struct(F.col("from").alias("start"), F.col("to").alias("end")))).alias("attends"),
        F.sum(F.col("to") - F.col("from")).alias("position"))
    branches = placed.join(attends, ["tree", "start"], "left").select(
        "tree", "start", "length", F.coalesce("position", F.lit(0).cast("long")).alias("position"),
        F.coalesce("attends", F.array().cast("array<struct<start:bigint,end:bigint>>")).alias("attends"), "ids", "learned",
        F.element_at("own", -1).alias("leaf"))
    branches = staged(branches, "chat-trees")

    # The last prefix of a path names its branch.
    leaf = F.aggregate("turns.digest", F.lit(b""), lambda key, digest: F.unhex(F.md5(F.concat(key, digest.cast("binary")))))
    members = told.select(F.col("conversation").alias(id_col), leaf.alias("leaf")).join(
        branches.select("leaf", "tree", "start"), "leaf").drop("leaf")
    return ChatTrees(branches.drop("leaf"), members)


def _read_batches(ranks):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        decode = _encoding(ranks.value).decode
        for batch in batches:
            rows = []
            for tree, start, stretches in zip(batch["tree"], batch["start"], batch["stretches"]):
                ids = np.concatenate([s["ids"] for s in stretches])
                learned = np.concatenate([s["learned"] for s in stretches]).astype(bool)
                text = decode(ids.tolist())
                edges = np.flatnonzero(np.diff(np.r_[False, learned, False]))
                rows.append((tree, start, text, [{"role": unescaped(r), "text": unescaped(t)} for r, t in TURN.findall(text)],
                             [unescaped(decode(ids[a:b].tolist())) for a, b in edges.reshape(-1, 2)]))
            yield pd.DataFrame(rows, columns=["tree", "start", "formatted", "turns", "learned"])
    return run


def read_conversations(branches: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Each branch's whole conversation, put together from the stretches its tokens attend to.

    Returns ``tree, start, formatted`` (the text of all tokens), ``turns`` (roles and texts as they were written) and
    ``learned`` (the texts under the loss mask).
    """
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = branches.sparkSession.sparkContext.broadcast(load_encoding(rank_file))    # one fixed vocabulary
    itself = F.array(F.struct(F.col("start"), (F.col("start") + F.col("length")).alias("end")))
    wanted = branches.select("tree", F.col("start").alias("branch"), F.explode(F.concat("attends", itself)).alias("s")).select(
        "tree", "branch", "s.start", (F.col("s.end") - F.col("s.start")).cast("int").alias("n"))
    found = wanted.join(branches.select("tree", "start", "ids", "learned"), ["tree", "start"]).select(
        "tree", "branch", F.struct("start", F.slice("ids", F.lit(1), F.col("n")).alias("ids"),
                                   F.slice("learned", F.lit(1), F.col("n")).alias("learned")).alias("stretch"))
    whole = found.groupBy("tree", F.col("branch").alias("start")).agg(F.sort_array(F.collect_list("stretch")).alias("stretches"))
    return whole.mapInPandas(_read_batches(ranks), "tree string, start long, formatted string, "
                             "turns array<struct<role:string,text:string>>, learned array<string>")
