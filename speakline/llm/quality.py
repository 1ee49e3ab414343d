"""A small byte-level convolutional network that scores the quality of texts.

Learned filters slide over a text's bytes. Their strongest answers within each of a row of half-
overlapping chunks decide that chunk's score, and the mean over all chunks gives one probability for the
whole document, however long. The network is trained with numpy on a bounded sample of labelled text and
applied in Arrow batches.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speakline.llm.batches import by_size, joined
from speakline.session import configure

STEP = 4
"""Bytes from one filter position to the next; a filter spans two steps."""
EMBEDDING, FILTERS, HIDDEN = 8, 48, 16
HALF_CHUNK = 64
"""Filter positions in half a chunk."""
CHUNK_BYTES = 2 * HALF_CHUNK * STEP

TRAINING_DOCUMENTS = 6_000
"""The network learns from about so many labelled documents at most, and from `EXCERPTS` chunks of each."""
EXCERPTS = 3
TRAINING_STEPS, BATCH, RATE = 2_500, 96, 6e-3

SLICE = 1 << 18
"""Bytes of text that a task scores at once."""

SCORED = "doc_id bigint, score double"


@dataclass
class Network:
    embedding: np.ndarray  # a row for each byte
    filters: np.ndarray  # (2 * STEP * EMBEDDING, FILTERS)
    bias: np.ndarray
    mixer: np.ndarray  # (FILTERS + 2, HIDDEN): the last rows are for how full the chunk is, and for 1
    weights: np.ndarray
    offset: np.ndarray

    @staticmethod
    def fresh(seed: int = 7) -> Network:
        draw = np.random.default_rng(seed)
        size = 2 * STEP * EMBEDDING
        return Network(
            draw.normal(0, 1, (256, EMBEDDING)).astype(np.float32),
            draw.normal(0, size**-0.5, (size, FILTERS)).astype(np.float32),
            np.zeros(FILTERS, np.float32), draw.normal(0, FILTERS**-0.5, (FILTERS + 2, HIDDEN)).astype(np.float32),
            draw.normal(0, 0.3, HIDDEN).astype(np.float32), np.zeros(1, np.float32),
        )

    def responses(self, data: np.ndarray) -> np.ndarray:
        """Each filter's answer at every step but the last of `data`, whose size is a multiple of STEP."""
        steps = self.embedding[data].reshape(-1, STEP * EMBEDDING)
        first, second = np.split(self.filters, 2)
        answers = steps @ first
        answers[:-1] += (steps @ second)[1:]
        return answers[:-1]

    def score(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The probability of each text; text i is data[bounds[i]:bounds[i + 1]]."""
        sizes = np.diff(bounds)
        steps = -(-sizes // STEP) + 1  # at least one step of zeros ends each text
        begins = np.concatenate([[0], np.cumsum(steps)])
        padded = np.zeros((begins[-1] + 1) * STEP, np.uint8)
        padded[np.arange(len(data)) + np.repeat(begins[:-1] * STEP - bounds[:-1], sizes)] = data
        answers = self.responses(padded)
        answers[begins[1:] - 1] = -np.inf  # these reach into the next text
        answers[begins[:-1][sizes == 0]] = 0
        halves = -(-steps // HALF_CHUNK)
        row = np.repeat(np.arange(len(sizes)), halves)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(halves) - halves, halves)
        pooled = np.maximum.reduceat(answers, begins[row] + nth * HALF_CHUNK)
        full = np.minimum(steps[row] - 1 - nth * HALF_CHUNK, HALF_CHUNK) / (2 * HALF_CHUNK)
        same = np.flatnonzero(row[1:] == row[:-1])
        alone = np.flatnonzero(halves == 1)
        single = np.searchsorted(row, alone)
        logits = self._mix(
            np.concatenate([np.maximum(pooled[same], pooled[same + 1]), pooled[single]]),
            np.concatenate([full[same] + full[same + 1], full[single]]),
        )[-1]
        owner = np.concatenate([row[same], alone])
        mean = np.bincount(owner, logits, len(sizes)) / np.bincount(owner, minlength=len(sizes))
        return 1 / (1 + np.exp(-np.clip(mean, -30, 30)))

    def _mix(self, pooled: np.ndarray, full: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(inputs of the mixer, its outputs, logits) of chunks, from each filter's strongest answer."""
        full = full.astype(np.float32)[:, None]
        inputs = np.concatenate([np.maximum(pooled + self.bias, 0), full, np.ones_like(full)], 1)
        hidden = np.tanh(inputs @ self.mixer)
        return inputs, hidden, hidden @ self.weights + self.offset

    def gradients(self, data: np.ndarray, sizes: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Of the mean log loss over chunks: `data` has a row for each, `sizes` how many of its bytes are text."""
        n, steps = len(data), data.shape[1] // STEP
        answers = np.concatenate([self.responses(data.ravel()), np.zeros((1, FILTERS), np.float32)]).reshape(n, steps, FILTERS)
        used = -(-sizes // STEP)
        answers[np.arange(steps) >= used[:, None]] = -np.inf
        at = answers.argmax(1)
        pooled = np.take_along_axis(answers, at[:, None], 1)[:, 0]
        inputs, hidden, logits = self._mix(pooled, used / (2 * HALF_CHUNK))
        error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels) / n
        to_hidden = error[:, None] * self.weights * (1 - hidden**2)
        back = (to_hidden @ self.mixer[:FILTERS].T) * (inputs[:, :FILTERS] > 0)
        seen = data[np.arange(n)[:, None, None], at[..., None] * STEP + np.arange(2 * STEP)]  # (n, FILTERS, bytes)
        filters = np.einsum("nf,nfk->kf", back, self.embedding[seen].reshape(n, FILTERS, -1))
        to_bytes = back[..., None, None] * self.filters.T.reshape(1, FILTERS, 2 * STEP, EMBEDDING)
        embedding = np.stack([np.bincount(seen.ravel(), to_bytes[..., e].ravel(), 256) for e in range(EMBEDDING)], 1)
        return [embedding, filters, back.sum(0), inputs.T @ to_hidden, hidden.T @ error, error.sum(keepdims=True)]


def train(excerpts: list[bytes], labels: list[int], seed: int = 7) -> Network:
    """Fit a network to chunks of text with the labels 0 and 1 (Adam, `TRAINING_STEPS` steps)."""
    net, draw = Network.fresh(seed), np.random.default_rng(seed)
    if not excerpts:
        return net
    sizes = np.array([min(len(text), CHUNK_BYTES - STEP) for text in excerpts])
    data = np.zeros((len(excerpts), CHUNK_BYTES), np.uint8)
    for row, text, size in zip(data, excerpts, sizes, strict=True):
        row[:size] = np.frombuffer(text[:size], np.uint8)
    wanted = np.array(labels, np.float32)
    values = [net.embedding, net.filters, net.bias, net.mixer, net.weights, net.offset]
    means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, TRAINING_STEPS + 1):
        rows = draw.integers(0, len(data), BATCH)
        short = np.where(draw.random(BATCH) < 0.3, draw.integers(16, CHUNK_BYTES, BATCH), CHUNK_BYTES)
        kept = np.minimum(sizes[rows], short)  # some are cut, as short texts are rare among the labelled
        batch = data[rows] * (np.arange(CHUNK_BYTES) < kept[:, None])
        rate = RATE * (1 - step / (TRAINING_STEPS + 1)) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        for value, mean, square, gradient in zip(values, means, squares, net.gradients(batch, kept, wanted[rows]), strict=True):
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient**2 - square)
            value -= rate * mean / (np.sqrt(square) + 1e-7)
    return net


def learn_quality(docs: DataFrame, labels: DataFrame, label: str = "quality") -> Network:
    """Train on the documents (doc_id, text) that `labels` (doc_id and a 0/1 column) marks.

    A hash of the ids picks the sample of about `TRAINING_DOCUMENTS`, and `EXCERPTS` chunks are taken from
    places spread over each text. Rows without label or text are left out; without any, the network is
    untrained.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    share = TRAINING_DOCUMENTS / max(known.count(), 1)
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    last = F.greatest(F.length("text") - CHUNK_BYTES, F.lit(0))
    parts = [F.substring("text", (last * (i / max(EXCERPTS - 1, 1))).cast("int") + 1, F.lit(CHUNK_BYTES)) for i in range(EXCERPTS)]
    found = (
        docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").where("length(text) > 0")
        .select("doc_id", "label", F.array_distinct(F.array(*parts)).alias("parts")).toPandas().sort_values("doc_id")
    )
    rows = [(p.encode(), y) for parts, y in zip(found["parts"], found["label"], strict=True) for p in parts]
    return train([p for p, _ in rows], [y for _, y in rows])


def score_quality(docs: DataFrame, network: Network) -> DataFrame:
    """The probability that each whole text of `docs` (doc_id, text; others are ignored) is of good quality.

    Null and empty texts get the score of no input at all. Equal texts get equal scores.
    """
    configure(docs.sparkSession)

    def score(batches):
        for batch in by_size(batches, "text", SLICE):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(network.score(*joined(batch["text"])))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(score, SCORED)


def keep_good(docs: DataFrame, network: Network, least: float = 0.5) -> DataFrame:
    """The rows of `docs` whose text scores `least` or more, with all their columns."""
    configure(docs.sparkSession)

    def keep(batches):
        for batch in by_size(batches, "text", SLICE):
            yield batch.filter(pa.array(network.score(*joined(batch["text"])) >= least))

    return docs.mapInArrow(keep, docs.schema)
