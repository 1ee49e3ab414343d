"""The tree of everything that conversations have in common at their beginning.

A conversation becomes the row of its turns' ids, 16 bytes each. Every task puts its conversations into adaptive radix
trees and reports each beginning of whole turns that it met, with what it counted there; the reports are then added up by
beginning. So copies and common openings are merged before anything is shuffled, and none has to meet in one task.

What lies below a node needs no second tree walk across tasks. A node belongs to its smallest member, and the nodes of
one conversation form a chain that ends with it. Sums below a node are those of the rest of its own chain, and of all
other chains that its members have; each such chain is added to the nodes above it in a second pass like the first.
"""

from __future__ import annotations

from functools import partial
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from speakline.llm.radix_tree import RadixTree
from speakline.session import configure, write_table

WIDTH = 16
AT_ONCE = 100_000
"""Turns in one tree of a task, some 600 bytes of memory each."""
TOP = bytes(WIDTH)

WORD = r"[^\x20\x09-\x0D]+"
BEGINNINGS = "node binary, parent binary, depth bigint, words bigint, conv_id bigint, n_convs bigint, ends array<bigint>"


def _below(name: bytes, part: bytes) -> bytes:
    return blake2b(name + part, digest_size=WIDTH).digest()


def _keys(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """The ids and word counts of each conversation's turns, in order."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn_id = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text)))
    turn = F.struct("turn", turn_id.alias("id"), F.regexp_count(text, F.lit(WORD)).alias("words"))
    rows = turns.select(F.col("conv_id").cast("bigint"), turn.alias("x"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("bigint")), allowMissingColumns=True)
    return rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("x")).alias("turns"))


def _trees(batches, most, values):
    """(tree, words of each turn id) for slices of conversations of some `most` turns; `values` gives a batch's values for each row."""
    tree, words, size = RadixTree(WIDTH), {}, 0
    for batch in batches:
        turns = batch["turns"]
        bounds = turns.offsets.to_numpy()
        ids = turns.values.field("id").to_pylist()
        counts = turns.values.field("words").to_pylist()
        rows = zip(batch["conv_id"].to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist(), values(batch), strict=True)
        for conv_id, first, last, (depth, own) in rows:
            last = last if depth is None else first + depth
            tree.add(b"".join(ids[first:last]), conv_id, own)
            words.update(zip(ids[first:last], counts[first:last], strict=True))
            size += last - first + 1
            if size > most:
                yield tree, words
                tree, words, size = RadixTree(WIDTH), {}, 0
    yield tree, words


def _count(batches, most):
    for tree, words in _trees(batches, most, lambda batch: [(None, (1,))] * batch.num_rows):
        rows = [
            {"node": name, "parent": above, "depth": depth, "words": words.get(part, 0), "conv_id": node.least,
             "n_convs": node.sums[0], "ends": node.ends if last else []}
            for name, above, depth, part, node, last in tree.parts(TOP, _below)
        ]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([
            ("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("words", pa.int64()),
            ("conv_id", pa.int64()), ("n_convs", pa.int64()), ("ends", pa.list_(pa.int64())),
        ]))


def _add_above(batches, most):
    def values(batch):
        return [(top - 1, (n, saved)) for top, n, saved in zip(*(batch[c].to_pylist() for c in ("top", "n_leaves", "saved_words")), strict=True)]

    for tree, _ in _trees(batches, most, values):
        found = [(name, *node.sums) for name, _, _, _, node, _ in tree.parts(TOP, _below)]
        names, leaves, saved = zip(*found, strict=True) if found else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.binary()), pa.array(leaves, pa.int64()), pa.array(saved, pa.int64())], ["node", "leaves_below", "saved_below"]
        )


def build_prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, at_once: int = AT_ONCE) -> tuple[DataFrame, DataFrame]:
    """(the nodes of the prefix tree of conversations, the node where each conversation ends).

    `turns` holds conv_id, turn, role and text; a conversation's turns are ordered by `turn`, null first, and those of one
    number by their contents. Null roles and texts count as empty, repeated rows as repeated turns, and rows without
    conv_id belong to no conversation. Conversations without turns can be named in `conversations` (conv_id). Extra columns are ignored.

    Each different sequence of first turns is a node, the empty one (without `parent`) included: `depth` is its number of turns,
    `conv_id` the smallest conversation that begins so and `n_convs` how many do, `parent_conv_id` the parent's
    conv_id, `n_children` the number of nodes right below it and `n_leaves` that of nodes without children at or below it.
    `saved_words` is how many words need not be stored or computed again when conversations share what is at or below it: a node's
    last turn is needed once instead of `n_convs` times. An empty table has no nodes. A task
    holds the ids, not the texts, of some `at_once` turns, or of one conversation that has more.
    """
    configure(turns.sparkSession)
    keys = write_table(_keys(turns, conversations), "conversation-keys")
    found = write_table(keys.mapInArrow(partial(_count, most=at_once), BEGINNINGS), "beginnings")
    nodes = found.groupBy("node").agg(
        *(F.first(c).alias(c) for c in ("parent", "depth", "words")), F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs")
    )
    nodes = write_table(nodes, "nodes")
    children = nodes.where("parent is not null").groupBy("parent").agg(F.count("*").alias("n_children")).withColumnRenamed("parent", "node")
    counted = nodes.join(children, "node", "left").fillna(0, ["n_children"])
    rest = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    top = Window.partitionBy("conv_id")
    chains = write_table(counted.select(
        "node", "parent", "depth", "conv_id", "n_convs", "n_children", F.min("depth").over(top).alias("top"),
        F.sum((F.col("n_children") == 0).cast("bigint")).over(rest).alias("n_leaves"),
        F.sum((F.col("n_convs") - 1) * F.col("words")).over(rest).alias("saved_words"),
    ), "chains")
    tops = chains.where("depth = top")
    above = keys.join(tops.where("top > 0").select("conv_id", "top", "n_leaves", "saved_words"), "conv_id").mapInArrow(
        partial(_add_above, most=at_once), "node binary, leaves_below bigint, saved_below bigint"
    )
    above = above.groupBy("node").agg(F.sum("leaves_below").alias("leaves_below"), F.sum("saved_below").alias("saved_below"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    # Only the top of a chain has a parent in another one.
    parents = tops.select("node", "parent").join(parents, "parent").select("node", "parent_conv_id")
    whole = chains.join(above, "node", "left").join(parents, "node", "left").select(
        "node", "parent", "depth", "conv_id",
        F.when(F.col("depth") > F.col("top"), F.col("conv_id")).otherwise(F.col("parent_conv_id")).alias("parent_conv_id"),
        "n_convs", "n_children", (F.col("n_leaves") + F.coalesce("leaves_below", F.lit(0))).alias("n_leaves"),
        (F.col("saved_words") + F.coalesce("saved_below", F.lit(0))).alias("saved_words"),
    )
    return whole, found.select("node", F.explode("ends").alias("conv_id"))


def digest_members(members: DataFrame) -> DataFrame:
    """The SHA-256 of the ids of each node's conversations (node, conv_id), in ascending order and parted by commas.

    Ids travel in texts of up to 65,536, in order, so a node may have any number of them.
    """
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    parts = members.groupBy("node", F.shiftright("conv_id", 16).alias("part")).agg(ids.alias("ids"))

    def digest(batches):
        node, running = None, sha256()
        for batch in batches:
            done = []
            for own, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist(), strict=True):
                if own == node:
                    running.update(b"," + ids.encode())
                    continue
                if node is not None:
                    done.append((node, running.hexdigest()))
                node, running = own, sha256(ids.encode())
            yield _digests(done)
        if node is not None:
            yield _digests([(node, running.hexdigest())])

    return parts.repartition("node").sortWithinPartitions("node", "part").mapInArrow(digest, "node binary, sha256 string")


def _digests(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())], ["node", "sha256"])
