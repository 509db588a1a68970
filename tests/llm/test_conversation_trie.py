"""The conversation trie against plain Python. All chat turns are made up for the tests."""

import collections
import hashlib
import random

import pytest

from clickforge.llm import conversation_trie

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, depth string"


def expected(conversations):
    members = collections.defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        turns = tuple((role or "", text or "") for role, text in turns or ())
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append((conv_id, len(turns)))
    children = collections.Counter(node[:-1] for node in members if node)
    leaves, saved = collections.Counter(), collections.Counter()
    for node, who in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(who) - 1) * len(node[-1][1].encode()) if node else 0
    return sorted(
        (who[0][0], len(node), members[node[:-1]][0][0] if node else -1, len(who), children[node], leaves[node],
         saved[node], hashlib.sha256(",".join(str(c) for c, n in who if n == len(node)).encode()).hexdigest())
        for node, who in members.items())


@pytest.mark.parametrize("per_shard, turns_per_shard", [(4096, 65536), (7, 40), (1, 1)])
def test_trie(spark, per_shard, turns_per_shard):
    draw = random.Random(5)
    conversations = {c * 3 - 50: [(draw.choice(["user", None]), draw.choice(["é", "hello", None, ""]))
                                  for _ in range(draw.choice([0, 1, 2, 3, 6]))] for c in range(120)}
    conversations[7] = None
    conversations[1000] = [("user", "on and on")] * 300
    conversations[1001] = [("user", "on and on")] * 299 + [("user", "x" * 100_000)]
    rows = [(c, turns, "x") for c, turns in conversations.items()] + [(1000, conversations[1000], "y"), (None, [], None)]
    data = spark.createDataFrame(rows, SCHEMA).repartition(6)
    got = conversation_trie.prefix_trie(data, per_shard, turns_per_shard).collect()
    assert sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in got) == expected(conversations)


def test_no_conversations(spark):
    assert conversation_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
