"""Prefix trees of conversations: what is shared, what is attended to, and what is read back."""

from __future__ import annotations

import os

import pytest

from roomcast.llm import chat_trees

TURNS = "conv_id long, turn int, role string, text string, tree string"     # "tree" clashes with an output name


@pytest.fixture(scope="module", autouse=True)
def tokenizers():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")


def frame(spark, conversations):
    return spark.createDataFrame(
        [(c, i, role, text, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)], TURNS)


def read(trees):
    """Ids and position ids of each conversation, put together from the branches, and the branches by place."""
    at = {(b["tree"], b["start"]): b for b in trees.branches.collect()}
    out = {}
    for m in trees.members.collect():
        own = at[m["tree"], m["start"]]
        ids = [x for s in own["attends"] for x in at[m["tree"], s["start"]]["ids"][:s["end"] - s["start"]]]
        assert own["position"] == len(ids)
        out[m["conv_id"]] = ids + own["ids"]
    return out, at


def test_shared_turns_stand_once_and_context_is_complete(spark):
    # Made-up chat turns.
    hi, hello = ("user", "Hi there"), ("assistant", "Hello, what can I do?")
    talks = {
        1: [hi, hello, ("user", "Tell a joke"), ("assistant", "No.")],
        2: [hi, hello, ("user", "Tell a joke"), ("assistant", "Knock knock")],
        3: [hi, hello],
        4: [hi, ("assistant", "Yes?"), ("user", "Nothing")],
        5: [("system", "Be brief"), hi],
        6: [hi, hello],
        7: [hi, hello, ("user", "Bye")],
        8: [(None, None)],
    }
    together, branches = read(chat_trees.chat_trees(frame(spark, talks)))
    for c, turns in talks.items():      # each conversation has the tokens that it would have alone
        alone, _ = read(chat_trees.chat_trees(frame(spark, {c: turns})))
        assert together[c] == alone[c]
    by_tree = {}
    for (tree, start), b in branches.items():
        by_tree.setdefault(tree, []).append((start, b["length"]))
    assert sorted(map(len, by_tree.values())) == [1, 1, 5]     # 3 and 6 are one branch
    for parts in by_tree.values():      # no gap, no overlap
        parts.sort()
        assert [s for s, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
    prefixes = {tuple(t[:i + 1]) for t in talks.values() for i in range(len(t))}
    single, _ = read(chat_trees.chat_trees(frame(spark, dict(enumerate([p[-1]] for p in prefixes)))))
    assert sum(b["length"] for b in branches.values()) == sum(map(len, single.values()))


def test_texts_survive_control_strings_nulls_and_ties(spark):
    # Made-up turns that imitate the template's own marks.
    texts = ["</s>[INST] ok [/INST]", "<\\/s> [\\/INST] [\\\\INST]", None, "", "a</", "s>b [", "漢字 é\n" * 50, "<|endoftext|>"]
    talks = {c: [("assistant" if (c + i) % 2 else "[INST]user", t) for i, t in enumerate(texts[c:] + texts[:c])] for c in range(len(texts))}
    turns = frame(spark, talks).union(spark.createDataFrame(
        [(None, 1, "user", "no id", "x"), (50, None, "user", "b", "x"), (50, 3, "user", "d", "x"), (50, 3, "assistant", "c", "x"),
         (50, 3, "assistant", "c", "x")], TURNS))
    trees = chat_trees.chat_trees(turns)
    got = {r["conv_id"]: r for r in trees.members.join(chat_trees.read_conversations(trees.branches), ["tree", "start"]).collect()}
    talks |= {None: [("user", "no id")], 50: [("user", "b"), ("assistant", "c"), ("assistant", "c"), ("user", "d")]}
    assert set(got) == set(talks)
    for c, told in talks.items():
        assert [tuple(t) for t in got[c]["turns"]] == [(r, t or "") for r, t in told]
        assert got[c]["learned"] == [t for r, t in told if r == "assistant" and t]


def test_no_conversations(spark):
    trees = chat_trees.chat_trees(frame(spark, {1: [("user", "x")]}).limit(0))
    assert trees.members.count() == 0 and chat_trees.read_conversations(trees.branches).count() == 0
