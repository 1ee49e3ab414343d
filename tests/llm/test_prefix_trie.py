"""The prefix tree of conversations against plain counting, on small made-up chats."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from speakline.llm.prefix_trie import build_prefix_trie, digest_members
from speakline.llm.radix_tree import RadixTree

TURNS = "conv_id bigint, turn bigint, role string, text string, node int, depth string"  # the last two clash with names of the result


@pytest.mark.parametrize(("width", "letters"), [(1, 256), (2, 60), (3, 20), (4, 2)])
def test_tree_counts_every_beginning(width, letters):
    draw = random.Random(width)
    keys = [b"".join(draw.randrange(letters).to_bytes(width) for _ in range(draw.randrange(5))) for _ in range(3000)]
    keys += [keys[7] + bytes(width * 40), keys[7] + bytes(width * 40)]
    tree, want, ends = RadixTree(width), defaultdict(list), defaultdict(list)
    for i, key in enumerate(keys):
        tree.add(key, i, (1, i))
        ends[key].append(i)
        for end in range(0, len(key) + 1, width):
            want[key[:end]].append(i)
    found = {}
    for name, above, depth, part, node, last in tree.parts(b"", lambda above, part: above + part):
        assert name not in found and len(name) == depth * width and (above is None or above + part == name)
        found[name] = (node.sums, node.least, node.ends if last else [])
    assert found == {k: ([len(m), sum(m)], m[0], ends.get(k, [])) for k, m in want.items()}


def counted(chats):
    """Every node, by plain counting: chats maps conv_id to its list of (role, text)."""
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in sorted(chats.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))
    below = {}
    for node in sorted(members, key=len, reverse=True):
        saved = (len(members[node]) - 1) * len(node[-1][1].encode().split()) if node else 0
        under = [below[c] for c in children[node]]
        below[node] = (sum(x for x, _ in under) if under else 1, saved + sum(s for _, s in under))
    return [
        (members[n][0], len(n), members[n[:-1]][0] if n else None, len(members[n]), len(children[n]), *below[n],
         sha256(",".join(str(c) for c in members[n] if len(chats[c]) == len(n)).encode()).hexdigest())
        for n in members
    ]


@pytest.mark.parametrize("at_once", [3, 100_000])
def test_nodes_are_those_of_plain_counting(spark, at_once):
    draw = random.Random(at_once)
    say = ["yes", "no  and\tno", "", None, "é\x85x y"]
    chats = {c * 70_000 - 5: [(draw.choice(["user", "assistant", None]), draw.choice(say[: 2 + c % 4])) for _ in range(draw.randrange(6))] for c in range(80)}
    chats |= {c: [("user", "hello there")] * 2 for c in range(100, 130)} | {7: [("user", "again and again")] * 300}
    rows = [(c, None if i == 0 else i * 3, r, t, 1, "x") for c, turns in chats.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody's", 1, "x")], TURNS).repartition(5)
    ids = spark.createDataFrame([(c,) for c in [*chats, None]], "conv_id bigint")
    nodes, ends = build_prefix_trie(turns, ids, at_once)
    joined = nodes.join(digest_members(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_words", "sha256"
    )
    nothing = sha256(b"").hexdigest()
    found = [(*r[:-1], r[-1] or nothing) for r in joined.collect()]
    want = counted({c: [(r or "", t or "") for r, t in turns] for c, turns in chats.items()})
    assert sorted(found, key=repr) == sorted(want, key=repr)


def test_no_conversations(spark):
    nodes, ends = build_prefix_trie(spark.createDataFrame([], TURNS))
    assert nodes.count() == 0 and digest_members(ends).count() == 0
