"""Conversation tries against a plain count of all openings, on small made-up chats."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from quire.llm import tries
from quire.llm.tries import ordered_turns, prefix_trie

CHATS = "conv_id bigint, turn bigint, role string, text string"
FIGURES = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256")


def _openings(chats: dict[int, tuple]) -> set[tuple]:
    """Figures of every opening, counted one conversation and one prefix at a time."""
    members, children, leaves, saved = defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int)
    for conv_id, path in chats.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
    for path in members:
        if path:
            children[path[:-1]] += 1
    for path, ids in members.items():
        for depth in range(len(path) + 1):
            saved[path[:depth]] += (len(ids) - 1) * len(path[-1][1].encode()) if path else 0
            leaves[path[:depth]] += path not in children
    ended = lambda path: ",".join(str(i) for i in sorted(members[path]) if chats[i] == path)
    return {(min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids), children.get(path, 0), leaves[path], saved[path],
             sha256(ended(path).encode()).hexdigest()) for path, ids in members.items()}


def _trie(spark, rows, conversations=None):
    found = prefix_trie(ordered_turns(spark.createDataFrame(rows, CHATS)), conversations)
    return [tuple(r[c] for c in FIGURES) for r in found.collect()]


@pytest.mark.parametrize("shard", [3, 4096])
def test_openings_of_random_chats(spark, monkeypatch, shard):
    monkeypatch.setattr(tries, "SHARD_CONVERSATIONS", shard)
    rng = random.Random(5)
    chats = {i * 7 - 100: tuple((rng.choice(["user", "assistant"]), rng.choice(["a", "bé", ""])) for _ in range(rng.randrange(6))) for i in range(150)}
    chats |= {5000 + i: (("user", "hello"), ("assistant", "hi")) for i in range(60)}
    rows = [(c, t, *turn) for c, path in chats.items() for t, turn in enumerate(path)]
    rng.shuffle(rows)
    found = _trie(spark, rows, spark.createDataFrame([(c,) for c in chats] * 2, "conv_id bigint"))
    assert len(found) == len(set(found)) and set(found) == _openings(chats)


def test_nulls_ties_and_repeated_turns(spark):
    rows = [(1, 2, "user", "z"), (1, None, None, None), (1, 2, "user", "a"), (2, 0, "", ""), (2, 5, "user", "a"), (2, 5, "user", "a"), (None, 1, "user", "lost")]
    assert set(_trie(spark, rows)) == _openings({1: (("", ""), ("user", "a"), ("user", "z")), 2: (("", ""), ("user", "a"), ("user", "a"))})


def test_role_and_text_are_kept_apart(spark):
    assert len(_trie(spark, [(1, 0, "ab", "c"), (2, 0, "a", "bc"), (3, 0, "1:a", "bc")])) == 4


def test_long_chats_and_texts(spark):
    chats = {1: tuple(("user", str(i % 3)) for i in range(3000)), 2: tuple(("user", str(i % 3)) for i in range(2999)) + (("user", "x" * 2_000_000),)}
    assert set(_trie(spark, [(c, t, *turn) for c, path in chats.items() for t, turn in enumerate(path)])) == _openings_of_two(chats)


def _openings_of_two(chats):
    """Figures of two chats that part at their last turn, without the square of their length that ``_openings`` takes."""
    shared = len(chats[1]) - 1
    left = [len(text.encode()) for _, text in chats[1][:shared]]
    nothing = sha256(b"").hexdigest()
    found = {(1, d, 1 if d else None, 2, 2 if d == shared else 1, 2, sum(left[max(d - 1, 0):]), nothing) for d in range(shared + 1)}
    return found | {(c, shared + 1, 1, 1, 0, 1, 0, sha256(str(c).encode()).hexdigest()) for c in chats}


def test_no_rows_and_clashing_columns(spark):
    assert _trie(spark, []) == []
    rows = spark.createDataFrame([(1, 0, "user", "a", 9, b"n")], CHATS + ", position int, node binary")
    assert prefix_trie(ordered_turns(rows)).count() == 2
