"""The conversation trie against brute force. All turns are made up for the tests."""

import random
from collections import Counter
from hashlib import sha256

import pytest

from wxlake.llm import prefix_trie

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, row string, depth int"


def brute_force(conversations):
    nodes = {}
    for conv, turns in conversations:
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append((conv, d == len(turns)))
    children = Counter(k[:-1] for k in nodes if k)
    leaves, saved = Counter(), Counter()
    for key, members in nodes.items():
        for d in range(len(key) + 1):
            leaves[key[:d]] += not children[key]
            saved[key[:d]] += (len(members) - 1) * (len(key[-1][1].split()) if key else 0)
    return Counter(
        (min(m)[0], len(k), min(nodes[k[:-1]])[0] if k else None, len(m), children[k], leaves[k], saved[k],
         sha256(",".join(str(c) for c, ends in sorted(m) if ends).encode()).hexdigest())
        for k, m in nodes.items())


@pytest.mark.parametrize("crowd", [prefix_trie.CROWD, 7, 1])
def test_nodes_of_all_beginnings(spark, crowd):
    rng = random.Random(6)
    made = [(i, [(rng.choice(["user", "assistant"]), rng.choice(["", "a b", "É c d"])) for _ in range(rng.randrange(6))]) for i in range(-20, 120)]
    made += [(200 + i, made[3][1] + [("user", "again and again")] * 40) for i in range(12)] + [(5, made[9][1]), (5, made[9][1])]
    rows = [(c, t, "clash", 1) for c, t in made]
    odd = [(300, None, "x", 1), (301, [(None, "a b"), None], "x", 1), (None, [("user", "no id")], "x", 1)]
    known = made + [(300, []), (301, [("", "a b"), ("", "")])]
    got = prefix_trie.conversation_trie(spark.createDataFrame(rows + odd, SCHEMA).repartition(3), crowd)
    assert Counter(map(tuple, got.collect())) == brute_force(known)


def test_no_conversations_have_no_beginnings(spark):
    assert prefix_trie.conversation_trie(spark.createDataFrame([], SCHEMA)).isEmpty()
