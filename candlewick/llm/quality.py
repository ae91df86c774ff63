"""Quality classifier: random-indexing word vectors, pooled, and a small neural network.

Random indexing gives every word a fixed sparse random vector.  A word's own vector is the
sum of the random vectors of its neighbours over the whole corpus, so words used alike
point the same way.  A document is described by the mean and spread of its word vectors,
and a network with one hidden layer turns that into a probability, whose temperature is
set on labelled documents that the network was not trained on.

Words are hashed to a fixed number of rows, so the vectors have one size for any corpus.
Every task sums up its own share and sends a few megabytes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.llm.common import held_out, labelled_sample, read_table, text_batches

ROWS = 1 << 14
DIMENSIONS = 32
NONZERO = 4
PARTS = 64
PER_CLASS = 5000
HIDDEN = 32
KEEP_AT = 0.7
BATCH_BYTES = 1 << 20

# Blank everything but letters, digits and bytes beyond ASCII; or everything but punctuation.
_SOLID = [48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128 for b in range(256)]
_WORDS = bytes(b if _SOLID[b] else 32 for b in range(256))
_MARKS = bytes(32 if _SOLID[b] else b for b in range(256))


def tokens(text: str | None) -> np.ndarray:
    """Row numbers of the words of a text, then of its runs of punctuation; case is kept."""
    data = (text or "").encode("utf-8")
    found = data.translate(_WORDS).split() + data.translate(_MARKS).split()
    return np.fromiter(map(zlib.crc32, found), np.uint32, len(found)) % ROWS


def random_vectors() -> tuple[np.ndarray, np.ndarray]:
    """The places and signs of the nonzero entries of every row's random vector."""
    draw = np.random.default_rng(20)
    return draw.integers(0, DIMENSIONS, (ROWS, NONZERO)), draw.choice([-1, 1], (ROWS, NONZERO))


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Unit context vectors of all word rows, summed over every text of ``docs``."""
    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, sign = random_vectors()
        total = np.zeros(ROWS * DIMENSIONS)
        for table, _ in text_batches(batches, BATCH_BYTES):
            # A neighbour of row 0 with sign 0 keeps texts apart.
            found = [tokens(t) for t in table["text"].to_pylist()]
            words = np.concatenate([np.append(f, 0) for f in found]).astype(np.int64)
            real = np.ones(len(words))
            real[np.cumsum([len(f) + 1 for f in found]) - 1] = 0
            both = real[1:] * real[:-1]
            for word, other in ((words[1:], words[:-1]), (words[:-1], words[1:])):
                for k in range(NONZERO):
                    total += np.bincount(word * DIMENSIONS + place[other, k], sign[other, k] * both, len(total))
        yield pa.RecordBatch.from_pydict({
            "part": pa.array(range(PARTS), pa.int32()),
            "sums": pa.array([part.tobytes() for part in np.split(total, PARTS)], pa.binary())})

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, sums in zip(batch["part"].to_pylist(), batch["sums"].to_pylist()):
                totals[part] = totals.get(part, 0) + np.frombuffer(sums)
        yield pa.RecordBatch.from_pydict({
            "part": pa.array(list(totals), pa.int32()), "sums": pa.array([t.tobytes() for t in totals.values()], pa.binary())})

    schema = "part int, sums binary"
    parts = docs.select("text").mapInArrow(contexts, schema).repartition(PARTS, "part").mapInArrow(add_up, schema)
    out = np.zeros((PARTS, ROWS * DIMENSIONS // PARTS))
    for part, sums in parts.collect():  # 4 MB for any corpus
        out[part] = np.frombuffer(sums)
    vectors = out.reshape(ROWS, DIMENSIONS)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(texts: list[str | None], vectors: np.ndarray) -> np.ndarray:
    """Mean and standard deviation of the word vectors of each text, and its log length."""
    found = [tokens(t) for t in texts]
    sizes = np.array([len(f) for f in found])
    out = np.zeros((len(texts), 2 * DIMENSIONS + 1), np.float64)
    some = np.flatnonzero(sizes)
    if len(some):
        begin = np.cumsum(sizes[some]) - sizes[some]
        each = vectors[np.concatenate([found[k] for k in some])]
        mean = np.add.reduceat(each, begin, axis=0) / sizes[some, None]
        square = np.add.reduceat(each * each, begin, axis=0) / sizes[some, None]
        out[some, :DIMENSIONS], out[some, DIMENSIONS:-1] = mean, np.sqrt(np.maximum(square - mean * mean, 0))
    out[:, -1] = np.log1p(sizes)
    return out


@dataclass
class Network:
    """A two-layer network over standardised inputs, with calibrated probabilities."""

    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        first, bias, second, shift = self.layers
        return np.maximum((inputs - self.centre) / self.scale @ first + bias, 0) @ second + shift

    def probability(self, inputs: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(inputs) / self.temperature, -40, 40)))


def train(inputs: np.ndarray, labels: np.ndarray, weights: np.ndarray, steps: int = 1500) -> Network:
    """Fit the network with Adam on four fifths of the rows and its temperature on the rest."""
    draw = np.random.default_rng(6)
    scale = inputs.std(axis=0) + 1e-3
    net = Network(inputs.mean(axis=0), scale, [
        draw.normal(0, inputs.shape[1] ** -0.5, (inputs.shape[1], HIDDEN)), np.zeros(HIDDEN),
        draw.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(())])
    check = np.arange(len(inputs)) % 5 == 4
    x, y, w = ((inputs - net.centre) / scale)[~check], labels[~check], weights[~check] / weights[~check].mean()
    speed, size = [np.zeros_like(p) for p in net.layers], [np.zeros_like(p) for p in net.layers]
    for step in range(1, steps + 1):
        rows = draw.integers(0, len(x), 256)
        hidden = np.maximum(x[rows] @ net.layers[0] + net.layers[1], 0)
        error = (1 / (1 + np.exp(-np.clip(hidden @ net.layers[2] + net.layers[3], -40, 40))) - y[rows]) * w[rows] / len(rows)
        back = np.outer(error, net.layers[2]) * (hidden > 0)
        slopes = [x[rows].T @ back + 1e-4 * net.layers[0], back.sum(axis=0), hidden.T @ error, error.sum()]
        for k, slope in enumerate(slopes):
            speed[k] = 0.9 * speed[k] + 0.1 * slope
            size[k] = 0.999 * size[k] + 0.001 * slope ** 2
            net.layers[k] = net.layers[k] - 0.003 * (speed[k] / (1 - 0.9 ** step)) / (np.sqrt(size[k] / (1 - 0.999 ** step)) + 1e-8)
    if check.any():
        logits, sign = net.logits(inputs[check]), 2 * labels[check] - 1
        losses = {t: (weights[check] * np.logaddexp(0, -sign * logits / t)).sum() for t in np.geomspace(0.5, 8, 25)}
        net.temperature = float(min(losses, key=losses.get))
    return net


def learn(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> tuple[np.ndarray, Network | None]:
    """Word vectors over all documents, and the network fitted on labelled ones.

    The network sees at most ``per_class`` documents of each class, none of them held out.
    Without labelled documents of both classes there is no network.
    """
    vectors = word_vectors(docs)
    held = docs.sparkSession.sparkContext.broadcast(vectors)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pooled(batch["text"].to_pylist(), held.value)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "label": batch["label"], "weight": batch["weight"],
                "pooled": pa.array([r.tobytes() for r in rows], pa.binary())})

    sample = docs.select("doc_id", "text").join(F.broadcast(labelled_sample(labels, "quality", per_class)), "doc_id")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = sample.select("doc_id", "text", "label", "weight").mapInArrow(
        describe, f"doc_id {id_type}, label int, weight double, pooled binary").collect()
    rows.sort(key=lambda r: (zlib.crc32(str(r.doc_id).encode()), r.pooled))
    if len({r.label for r in rows}) < 2:
        return vectors, None
    return vectors, train(np.stack([np.frombuffer(r.pooled) for r in rows]), np.array([r.label for r in rows], float),
                          np.array([r.weight for r in rows]))


def score(docs: DataFrame, vectors: np.ndarray, network: Network | None, column: str = "score") -> DataFrame:
    """``docs`` with a column ``column``: the probability that a document is of good quality.

    An earlier column of that name is replaced.  Null, empty and blank texts are scored like
    any other, as texts without words.  Without a network every score is 0.5.
    """
    held = docs.sparkSession.sparkContext.broadcast((vectors, network))
    docs = docs.drop(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, net = held.value
        for table, _ in text_batches(batches, BATCH_BYTES):
            rows = pooled(table["text"].to_pylist(), words)
            scores = net.probability(rows) if net else np.full(len(rows), 0.5)
            yield from table.append_column(column, pa.array(scores)).to_batches()

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(column, T.DoubleType())]))


def quality_report(spark: SparkSession, tables_dir: str, keep_at: float = KEEP_AT) -> DataFrame:
    """Quality score and verdict of every document, with its fold."""
    docs = read_table(spark, tables_dir, "documents")
    scored = score(docs.select("doc_id", "text"), *learn(docs, read_table(spark, tables_dir, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= keep_at).cast("int").alias("predicted"))
