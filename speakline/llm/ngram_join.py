"""Near-duplicate texts by the Jaccard similarity of their word n-grams, exactly and without comparing all pairs.

1. Every n-gram is looked up once in the whole corpus. A text can only have a partner if at least the
   threshold's share of its n-grams also occurs elsewhere; nearly all unique texts end here.
2. Texts with equal sets become one. Of the others, any two that are similar share one of their rarest
   n-grams, so texts that such n-grams chain together form the groups within which to compare.
3. The sets of a group are stored in a prefix tree over a common order of n-grams. Each set walks down the tree
   once, so sets with a common beginning share its overlap, and leaves a branch as soon as what
   remains can't reach the threshold. Large groups are dealt into tiles and compared tile by tile.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speakline.llm.batches import begin_task, by_size, prune_joins
from speakline.llm.components import Forest, components
from speakline.llm.row_ids import number_rows
from speakline.llm.shingles import mixed, shingle_sets
from speakline.session import write_table

WORDS = 5
PERCENT = 75
SLICE = 1 << 20
TILE_SHINGLES = 400_000
"""N-grams in a tile of a large group, on average."""


class PrefixTree:
    """Sets of small numbers, stored as ascending sequences that share their beginnings."""

    def __init__(self, sets: list[np.ndarray]):
        self.order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes())
        ordered = [sets[i] for i in self.order]
        labels, starts, parents, depths, sizes, ends = [], [], [], [], [], []
        path: list[tuple[int, int]] = [(-1, 0)]  # (node, numbers up to its end)
        at = 0
        for i, own in enumerate(ordered):
            shared = 0
            if i:
                most = min(len(own), len(ordered[i - 1]))
                differs = np.flatnonzero(own[:most] != ordered[i - 1][:most])
                shared = int(differs[0]) if differs.size else most
            while path[-1][1] > shared:
                node, length = path.pop()
                if path[-1][1] < shared:  # the branch leaves within this node: cut it in two
                    parents.append(parents[node])
                    starts.append(starts[node])
                    depths.append(0)
                    ends.append(starts[node] + shared - path[-1][1])
                    sizes.append(0)
                    parents[node], starts[node] = len(parents) - 1, ends[-1]
                    path.append((len(parents) - 1, shared))
            parents.append(path[-1][0])
            starts.append(at)
            labels.append(own[shared:])
            at += len(own) - shared
            ends.append(at)
            depths.append(0)
            sizes.append(len(own))
            path.append((len(parents) - 1, len(own)))
            self.leaves = getattr(self, "leaves", [])
            self.leaves.append(len(parents) - 1)
        self.labels = np.concatenate(labels) if labels else np.zeros(0, np.int64)
        self.starts, self.ends = np.array(starts, np.int64), np.array(ends, np.int64)
        self._levels(np.array(parents, np.int64), [len(s) for s in ordered])

    def _levels(self, parents: np.ndarray, sizes: list[int]) -> None:
        """Nodes in the order of their depth; for each, its children and the smallest and largest set below it."""
        children: list[list[int]] = [[] for _ in range(len(parents) + 1)]
        for node, parent in enumerate(parents.tolist()):
            children[parent].append(node)
        self.top = np.array(children[-1], np.int64)
        self.n_children = np.array([len(c) for c in children[:-1]], np.int64)
        self.children = np.array([c for own in children[:-1] for c in own], np.int64)
        self.first_child = np.cumsum(self.n_children) - self.n_children
        self.smallest, self.largest = np.full(len(parents), 1 << 60), np.zeros(len(parents), np.int64)
        self.holds = np.full(len(parents), -1)
        for place, (leaf, size) in enumerate(zip(self.leaves, sizes, strict=True)):
            self.holds[leaf] = self.order[place]
            self.smallest[leaf] = self.largest[leaf] = size
        below, level = [self.top], self.top
        while level.size:
            level = self._below(level)[0]
            below.append(level)
        for level in reversed(below):
            up = parents[level]
            inner = up >= 0
            np.minimum.at(self.smallest, up[inner], self.smallest[level[inner]])
            np.maximum.at(self.largest, up[inner], self.largest[level[inner]])

    def _below(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(all children of `nodes`, the place in `nodes` of each one's parent)."""
        counts = self.n_children[nodes]
        parent = np.repeat(np.arange(len(nodes)), counts)
        nth = np.arange(len(parent)) - np.repeat(np.cumsum(counts) - counts, counts)
        return self.children[self.first_child[nodes][parent] + nth], parent

    def similar(self, present: np.ndarray, size: int, percent: int) -> np.ndarray:
        """The sets whose Jaccard similarity to a set is `percent` or more; `present` flags its `size` numbers."""
        nodes, found = self.top, []
        overlap, passed = np.zeros(len(nodes), np.int64), np.zeros(len(nodes), np.int64)
        while nodes.size:
            lengths = self.ends[nodes] - self.starts[nodes]
            sums = np.concatenate([[0], np.cumsum(lengths)])
            at = np.arange(sums[-1]) + np.repeat(self.starts[nodes] - sums[:-1], lengths)
            hits = np.concatenate([[0], np.cumsum(present[self.labels[at]])])
            overlap, passed = overlap + hits[sums[1:]] - hits[sums[:-1]], passed + lengths
            # Similar means (100 + percent) * overlap >= percent * (both sizes).
            own = self.holds[nodes]
            similar = (own >= 0) & ((100 + percent) * overlap >= percent * (passed + size))
            found.append(own[similar])
            most = overlap + np.minimum(self.largest[nodes] - passed, size - overlap)
            alive = np.flatnonzero((100 + percent) * most >= percent * (self.smallest[nodes] + size))
            below, parent = self._below(nodes[alive])
            nodes, overlap, passed = below, overlap[alive][parent], passed[alive][parent]
        return np.concatenate(found) if found else np.zeros(0, np.int64)


def join_sets(stored: list[np.ndarray], asked: list[np.ndarray], percent: int):
    """For each set of `asked`, the places of the different sets of `stored` that are similar to it."""
    both = [*stored, *asked]
    values, places, counts = np.unique(np.concatenate(both), return_inverse=True, return_counts=True)
    common_first = np.empty(len(values), np.int64)
    common_first[np.argsort(-counts, kind="stable")] = np.arange(len(values))
    parts = np.split(common_first[places], np.cumsum([len(s) for s in both])[:-1])
    tree = PrefixTree([np.sort(p) for p in parts[: len(stored)]])
    present = np.zeros(len(values), bool)
    for own in parts[len(stored) :]:
        present[own] = True
        yield tree.similar(present, len(own), percent)
        present[own] = False


def _looked_up(docs: DataFrame, words: int) -> DataFrame:
    """Each doc_id with the size of its set and how many of its n-grams occur in other texts too.

    N-grams meet in buckets by their hash, and the counts go back to the slice of a partition that asked. They travel
    as packed arrays, with those that a slice holds several times sent once, so neither frequent n-grams nor
    frequent texts weigh on a single bucket.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = "bucket int, slice bigint, docs binary, counts binary, shingles binary"

    def deal(batches):
        slice_id = TaskContext.get().partitionId() << 32
        for batch in by_size(batches, "text", SLICE):
            sets, slice_id = shingle_sets(batch["text"].to_pylist(), words), slice_id + 1
            sizes = np.array([len(s) for s in sets])
            shingles, doc = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
            order = np.argsort(shingles)
            again = np.concatenate([[False], shingles[order][1:] == shingles[order][:-1]])[: len(order)]
            here = again | np.append(again[1:], False)[: len(order)]  # held by several texts of this slice
            repeated = np.zeros(len(shingles), bool)
            repeated[order[here]] = True
            heard = np.bincount(doc[repeated], minlength=len(sets))
            doc[order[here & ~again]] = len(sets)  # one is sent on, for no text
            sent = np.ones(len(shingles), bool)
            sent[order[again]] = False
            shingles, doc = shingles[sent], doc[sent]
            bucket = ((shingles >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
            order = np.argsort(bucket * (len(sets) + 1) + doc)
            bucket, doc, shingles = bucket[order], doc[order], shingles[order].astype(np.uint32)
            bounds = np.searchsorted(bucket, np.arange(buckets + 1))
            rows = [(-1 - slice_id % buckets, slice_id, batch["doc_id"].to_numpy().tobytes(), sizes.tobytes(), heard.tobytes())]
            for b in np.flatnonzero(np.diff(bounds)).tolist():
                own, counts = np.unique(doc[bounds[b] : bounds[b + 1]], return_counts=True)
                own[own == len(sets)] = -1
                packed = own.astype(np.int32).tobytes(), counts.astype(np.int32).tobytes(), shingles[bounds[b] : bounds[b + 1]].tobytes()
                rows.append((b, slice_id, *packed))
            kinds = [pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
            columns = [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["bucket", "slice", "docs", "counts", "shingles"])

    def look_up(table: pa.Table) -> pa.Table:
        begin_task()
        if table["bucket"][0].as_py() < 0:
            return table.drop_columns(["bucket"]).rename_columns(["slice", "docs", "sizes", "shared"])
        docs, counts = ([np.frombuffer(x, np.int32) for x in table[c].to_pylist()] for c in ("docs", "counts"))
        shingles = np.frombuffer(b"".join(table["shingles"].to_pylist()), np.uint32)
        order = np.argsort(shingles)
        again = shingles[order][1:] == shingles[order][:-1]
        shared = np.zeros(len(shingles) + 1, np.int64)
        shared[1:][order[np.append(again, False) | np.insert(again, 0, False)]] = 1
        ends = np.cumsum(np.concatenate(counts))
        found = np.diff(np.cumsum(shared)[np.concatenate([[0], ends])]).astype(np.int32)
        answers = []
        for slice_id, own, n in zip(table["slice"].to_pylist(), docs, np.split(found, np.cumsum([len(d) for d in docs])[:-1]), strict=True):
            kept = (n > 0) & (own >= 0)
            if kept.any():
                answers.append((slice_id, own[kept].tobytes(), None, n[kept].tobytes()))
        kinds = [pa.int64(), pa.binary(), pa.binary(), pa.binary()]
        columns = zip(*answers, strict=True) if answers else [[]] * 4
        return pa.table([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], ["slice", "docs", "sizes", "shared"])

    def add_up(table: pa.Table) -> pa.Table:
        asked = table.filter(pc.is_valid(table["sizes"])).to_pylist()[0]
        shared = np.frombuffer(asked["shared"], np.int64).copy()
        for row in table.filter(pc.is_null(table["sizes"])).to_pylist():
            shared[np.frombuffer(row["docs"], np.int32)] += np.frombuffer(row["shared"], np.int32)
        return pa.table({"doc_id": np.frombuffer(asked["docs"], np.int64), "size": np.frombuffer(asked["sizes"], np.int64), "shared": shared})

    met = docs.mapInArrow(deal, schema).groupBy("bucket").applyInArrow(look_up, "slice bigint, docs binary, sizes binary, shared binary")
    added = met.groupBy("slice").applyInArrow(add_up, "doc_id bigint, size bigint, shared bigint")
    return added.groupBy("doc_id").agg(F.max("size").alias("size"), F.sum("shared").alias("shared"))


def _sets(docs: DataFrame, words: int) -> DataFrame:
    def sets(batches):
        for batch in by_size(batches, "text", SLICE):
            found = shingle_sets(batch["text"].to_pylist(), words)
            keys = [(int(s.sum(dtype=np.uint64)) << 64 | int(mixed(s).sum(dtype=np.uint64))).to_bytes(16) for s in found]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(keys, pa.binary()), pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64()))],
                ["doc_id", "key", "shingles"],
            )

    return docs.mapInArrow(sets, "doc_id bigint, key binary, shingles array<bigint>")


def _groups(sets: DataFrame, percent: int) -> DataFrame:
    """The group of every set that may be similar to another: `doc_id` and `component`.

    With n-grams in order of how many sets hold them, two similar sets share one among the first
    size - ceil(percent * size) + 1 of each. Those that a single set holds come first and link nothing.
    """
    held = sets.select("doc_id", F.explode("shingles").alias("shingle"))
    common = held.groupBy("shingle").agg(F.count("*").alias("n_sets")).where("n_sets > 1")
    first = F.size("common") + 1 - F.expr(f"(size * {percent} + 99) div 100")  # after those that one set holds
    rare = (
        held.join(common, "shingle").groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("n_sets", "shingle"))).alias("common"))  # one text's n-grams at most
        .join(sets.select("doc_id", F.size("shingles").alias("size")), "doc_id")
        .where(first > 0).select("doc_id", F.explode(F.slice("common", F.lit(1), first.cast("int"))).alias("x"))
        .select("doc_id", F.col("x.shingle").alias("shingle"))
    )
    rare = write_table(rare, "rare-shingles")
    centres = rare.groupBy("shingle").agg(F.min("doc_id").alias("to"), F.count("*").alias("n")).where("n > 1")
    return components(rare.join(centres, "shingle").select("doc_id", "to").distinct()).withColumnRenamed("node", "doc_id")


def link_texts(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Link the texts of `docs` (doc_id, text) whose sets of word n-grams are `percent` similar or more.

    One row per doc_id: `n_shingles`, the size of its set, and `component_id`, the smallest doc_id that links
    lead to, its own included. A text of fewer than `words` words has them all as its only n-gram; null texts and texts
    without words have none and link with nothing. Rows that repeat a doc_id count as one document, rows without one
    are left out, and extra columns are ignored.
    """
    prune_joins(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("bigint"), "text").where("doc_id is not null")
    sizes = write_table(_looked_up(docs, words), "shingle-counts")
    maybe = sizes.where(f"size > 0 and 100 * shared >= {percent} * size").select("doc_id")
    sets = write_table(_sets(docs.join(maybe, "doc_id"), words), "shingle-sets")
    classes = write_table(sets.groupBy("key").agg(F.min("doc_id").alias("first")), "equal-sets")
    different = sets.join(classes, (sets["doc_id"] == classes["first"]) & (sets["key"] == classes["key"])).select("doc_id", "shingles").dropDuplicates(["doc_id"])
    different = write_table(different, "different-sets")
    groups = write_table(_groups(different, percent), "similar-groups")

    grouped = different.join(groups, "doc_id").withColumnRenamed("component", "group")
    weights = grouped.groupBy("group").agg(F.ceil(F.sum(F.size("shingles")) / TILE_SHINGLES).cast("int").alias("n_tiles"))
    dealt = grouped.join(weights, "group").withColumn("tile", F.pmod(F.xxhash64("doc_id"), "n_tiles").cast("int"))
    sent = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1))).select(
        "group", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), "tile", "doc_id", "shingles"
    )

    def compare(pair: pa.Table) -> pa.Table:
        begin_task()
        pair = pair.sort_by("doc_id")
        doc_ids, tile, low, high = (pair[c].to_numpy() for c in ("doc_id", "tile", "low", "high"))
        stored, asked = np.flatnonzero(tile == low), np.flatnonzero(tile == high)
        forest, sets = Forest(len(doc_ids)), [s.values.to_numpy() for s in pair["shingles"]]
        if len(stored) and len(asked):
            for i, found in zip(asked.tolist(), join_sets([sets[i] for i in stored], [sets[i] for i in asked], percent), strict=True):
                for j in stored[found].tolist():
                    forest.join(i, j)
        roots = forest.roots()
        linked = roots != np.arange(len(doc_ids))
        return pa.table({"doc_id": doc_ids[linked], "to": doc_ids[roots[linked]]})

    links = sent.groupBy("group", "low", "high").applyInArrow(compare, "doc_id bigint, to bigint")
    found = components(links).withColumnRenamed("node", "first")
    members = sets.join(classes, "key").join(found, "first", "left").groupBy("doc_id").agg(F.min(F.coalesce("component", "first")).alias("found"))
    return sizes.join(members, "doc_id", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("found", "doc_id").alias("component_id")
    )


def link_documents(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """`link_texts` with an answer for every row of `docs`, also where ids are repeated or missing.

    Texts that share a doc_id are documents of their own. `component_id` is then the doc_id of the first of a
    group, in order of doc_id; rows without one come last, so it is null only where no member has one.
    """
    rows, row_id, ids_differ = number_rows(docs.select("doc_id", "text"))
    links = link_texts(rows.select(F.col(row_id).alias("doc_id"), "text"), words, percent)
    if ids_differ:
        return links
    ids = rows.select(F.col(row_id).alias("row"), F.col("doc_id").cast("bigint").alias("own_id"))
    firsts = ids.withColumnsRenamed({"row": "component_id", "own_id": "first_id"})
    named = links.withColumnRenamed("doc_id", "row").join(ids, "row").join(firsts, "component_id")
    return named.select(F.col("own_id").alias("doc_id"), "n_shingles", F.col("first_id").alias("component_id"))
