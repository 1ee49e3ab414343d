"""Near-duplicate embeddings by exact cosine, with most of the work done on 8-bit vectors.

Vectors are dealt into tiles and tiles are compared in pairs. The product of two quantised tiles gives every
cosine up to an error that is bounded for each vector; only pairs that could reach the threshold within that
bound are computed again in double precision. A pair of tiles reports how many links each vector has and
enough of the links to connect what belongs together, never all pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speakline.llm.components import Forest, components
from speakline.session import configure, write_table

TILE = 1024
"""Vectors in a tile, on average."""
RECHECKED = 1 << 15
"""Pairs computed in double precision at once."""


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(8-bit codes, scale of each row, length of each row's error) of the rows brought to length 1."""
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scale = np.abs(units).max(1) / 127
    codes = np.rint(units / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(units - codes * scale[:, None], axis=1)


def linked_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """The rows of `a` and `b` whose cosine is `threshold` or more."""
    (code_a, scale_a, error_a), (code_b, scale_b, error_b) = quantise(a), quantise(b)
    # Sums of 8-bit products stay whole numbers in single precision up to about 1,000 dimensions.
    exact = np.float32 if a.shape[1] < 1000 else np.float64
    near = (code_a.astype(exact) @ code_b.astype(exact).T).astype(np.float64) * scale_a[:, None] * scale_b
    # |u.v - u'.v'| <= |u'||v - v'| + |u - u'||v|, where u' and v' are what the codes stand for.
    near += (1 + error_a[:, None]) * error_b + error_a[:, None]
    i, j = np.nonzero(near >= threshold - 1e-9)
    unit_a, unit_b = a / np.linalg.norm(a, axis=1, keepdims=True), b / np.linalg.norm(b, axis=1, keepdims=True)
    linked = np.zeros(len(i), bool)
    for at in range(0, len(i), RECHECKED):
        part = slice(at, at + RECHECKED)
        linked[part] = np.einsum("nd,nd->n", unit_a[i[part]], unit_b[j[part]]) >= threshold
    return i[linked], j[linked]


def link_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Link the `vectors` (vec_id, embedding, label) of one label whose cosine is `threshold` or more.

    One row per vector: `n_links`, how many others it is linked with; `component_id`, the smallest vec_id that links
    lead to, its own included; `kept`, whether that is its own. Vectors without label or vec_id, null or zero
    vectors, and those with null or non-finite components link with nothing, nor do vectors of different
    length. Equal vectors are compared once, for all their copies. Extra columns are ignored.
    """
    configure(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = finite & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    all_rows = vectors.select("vec_id", "embedding", "label")
    rows = all_rows.where(usable)
    classes = write_table(
        rows.groupBy("label", "embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")), "vectors"
    )
    kind = F.struct("label", F.size("embedding").alias("size"))
    tiles = classes.withColumn("kind", kind).groupBy("kind").agg(F.ceil(F.count("*") / TILE).cast("int").alias("n_tiles"))
    dealt = classes.withColumn("kind", kind).join(tiles, "kind").withColumn("tile", F.pmod(F.xxhash64("first"), "n_tiles").cast("int"))
    # Each tile goes to the pairs that it is part of: with itself, and once with every other of its kind.
    others = F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1)).alias("other")
    sent = dealt.select("kind", "tile", others, "first", "copies", "embedding").select(
        "kind", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), "tile", "first", "copies", "embedding"
    )

    def compare(pair: pd.DataFrame) -> pd.DataFrame:
        pair = pair.sort_values("first", ignore_index=True)
        low = np.flatnonzero(pair["tile"] == pair["low"])
        high = np.flatnonzero(pair["tile"] == pair["high"])
        if not len(low) or not len(high):
            return pd.DataFrame({"first": [], "n": [], "root": []})
        values = np.stack(pair["embedding"].to_numpy()).astype(np.float64)
        i, j = linked_pairs(values[low], values[high], threshold)
        i, j = low[i], high[j]
        if pair["low"][0] == pair["high"][0]:
            i, j = i[i < j], j[i < j]
        copies, forest = pair["copies"].to_numpy(), Forest(len(pair))
        n = np.bincount(i, copies[j], len(pair)) + np.bincount(j, copies[i], len(pair))
        for a, b in zip(i.tolist(), j.tolist(), strict=True):
            forest.join(a, b)
        found, first = n > 0, pair["first"].to_numpy()
        return pd.DataFrame({"first": first[found], "n": n[found].astype(np.int64), "root": first[forest.roots()[found]]})

    found = write_table(
        sent.groupBy("kind", "low", "high").applyInPandas(compare, "first bigint, n bigint, root bigint"), "vector-links"
    )
    reached = components(found.select("first", "root")).withColumnRenamed("node", "first")
    counts = found.groupBy("first").agg(F.sum("n").alias("n"))
    answers = classes.join(counts, "first", "left").join(reached, "first", "left").select(
        "label", "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first").alias("component_id"),
    )
    linked = rows.join(answers, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = all_rows.where(~F.coalesce(usable, F.lit(False))).select("vec_id", F.lit(0).cast("bigint"), "vec_id")
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
