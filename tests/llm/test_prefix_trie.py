"""The conversation trie against plain counting of prefixes."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from ledgerlens.llm import prefix_trie as T

SCHEMA = "conv_id long, turn int, role string, text string, node int, path string"


def brute_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Every node from the members of every prefix."""
    members = defaultdict(list)
    for key in sorted(conversations):
        for depth in range(len(conversations[key]) + 1):
            members[tuple(conversations[key][:depth])].append(key)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for prefix in members:
        if prefix:
            children[prefix[:-1]] += 1
    for prefix, own in members.items():
        for depth in range(len(prefix) + 1):
            leaves[prefix[:depth]] += children[prefix] == 0
            saved[prefix[:depth]] += (len(own) - 1) * len(prefix[-1][1]) if prefix else 0
    return {
        (
            own[0], len(prefix), members[prefix[:-1]][0] if prefix else None, len(own), children[prefix], leaves[prefix],
            saved[prefix], hashlib.sha256(",".join(str(k) for k in own if len(conversations[k]) == len(prefix)).encode()).hexdigest(),
        )
        for prefix, own in members.items()
    }


def nodes(found) -> list[tuple]:
    columns = ("first_member", "depth", "parent_first_member", "members", "children", "leaves", "saved", "ends_sha256")
    return [tuple(row[name] for name in columns) for row in found.collect()]


def made_up(size: int, seed: int) -> dict[int, list[tuple[str, str]]]:
    """Invented turns from a small vocabulary, so that many conversations begin or are alike, and one is long."""
    draw = random.Random(seed)
    say = lambda: (draw.choice(("user", "")), draw.choice(("", "a", "né", "long answer")))
    found = {draw.randrange(10**6): [say() for _ in range(draw.choice((0, 1, 1, 2, 3, 5)))] for _ in range(size)}
    return found | {-5: [("user", "a")] * 200, 10**9: [("user", "a")] * 150 + [("", "b")], 10**10: [("user", "a")] * 150}


@pytest.mark.parametrize("turns", [1 << 16, 60])
def test_trie_equals_counted_prefixes(spark, monkeypatch, turns):
    monkeypatch.setattr(T, "SHARD_TURNS", turns)
    monkeypatch.setattr(T, "LISTED_IDS", 3)
    conversations = made_up(300, turns)
    rows = [(key, i, role or None, text or None, 1, "x") for key, own in conversations.items() for i, (role, text) in enumerate(own)]
    rows += [(key, None, None, None, 1, "x") for key, own in conversations.items() if not own] + [(None, 1, "user", "none", 1, "x")]
    random.Random(1).shuffle(rows)
    found = nodes(T.prefix_trie(spark.createDataFrame(rows, SCHEMA)))
    assert len(found) == len(set(found))
    assert set(found) == brute_trie(conversations)


def test_null_turns_come_first_and_repeated_rows_count(spark):
    rows = [(1, 5, "user", "b"), (1, None, "user", "a"), (1, 7, None, None), (1, 7, None, None), (2, 0, "user", "a"), (2, 1, "user", "b")]
    found = nodes(T.prefix_trie(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")))
    assert set(found) == brute_trie({1: [("user", "a"), ("user", "b"), ("", ""), ("", "")], 2: [("user", "a"), ("user", "b")]})


def test_no_conversations_no_nodes(spark):
    assert T.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_matching_parentheses():
    draw = random.Random(3)
    for size in (1, 31, 32, 33, 2000):
        bits, stack, match = [1], [0], {}
        opened = 1
        while stack:
            if opened < size and (len(stack) == 1 or draw.random() < 0.52):
                stack.append(len(bits))
                bits.append(1)
                opened += 1
            else:
                match[stack.pop()] = len(bits)
                bits.append(0)
        opens = np.flatnonzero(bits)
        assert T.Parentheses(np.array(bits)).find_close(opens).tolist() == [match[at] for at in opens]
