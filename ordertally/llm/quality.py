"""Quality scores from a factorisation machine.

A text is a sparse vector of hashed words, statistics of its structure and its
length.  The model holds a weight and a short factor per feature; two features
interact by the inner product of their factors.  The sum over all pairs is half
of "square of the sum minus sum of the squares", so a text is scored in time
linear in its features.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertally.llm.blocks import blocks, texts_of

#: Slots for hashed words.  The features of structure and length follow.
WORD_SLOTS = 1 << 16
FACTORS = 8
#: Labelled documents that the model learns from, at most.
SAMPLE = 6_000
EPOCHS, BATCH, STEP = 6, 64, 0.05

_SYMBOLS = re.compile(r"[^\w\s]")
_UPPER = re.compile(r"[A-Z]")


def structure(text: str, words: list[str], distinct: int) -> list[float]:
    """Statistics of a text, each from 0 to 1, and a constant."""
    size, count = max(1, len(text)), max(1, len(words))
    return [1.0,
            len(_SYMBOLS.findall(text)) / size,
            len(_UPPER.findall(text)) / size,
            distinct / count,
            min(1.0, len(text) / count / 40),
            min(1.0, text.count("\n") / count * 10),
            min(1.0, np.log1p(len(text)) / 16),
            float(not words)]


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of a whole text.  Distinct words share a length of 1."""
    words = text.split()
    distinct = set(words)
    slots = np.fromiter((zlib.crc32(w.encode("utf-8", "replace")) % WORD_SLOTS for w in distinct), np.int64, len(distinct))
    own = structure(text, words, len(distinct))
    return (np.append(slots, WORD_SLOTS + np.arange(len(own))),
            np.append(np.full(len(slots), 1 / np.sqrt(max(1, len(slots)))), own))


@dataclass
class Machine:
    """Bias, weights and factors; scores are log odds."""
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, slots: np.ndarray, values: np.ndarray) -> float:
        scaled = self.factors[slots] * values[:, None]
        pairs = 0.5 * ((scaled.sum(axis=0)**2).sum() - (scaled**2).sum())
        return float(self.bias + self.weights[slots] @ values + pairs)


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, seed: int = 7) -> Machine:
    """Minimise log loss by adaptive gradient steps.  Without both labels, the model is their share alone."""
    size = WORD_SLOTS + len(structure("", [], 0))
    draw = np.random.default_rng(seed)
    share = (labels.sum() + 1) / (len(labels) + 2)
    machine = Machine(float(np.log(share / (1 - share))), np.zeros(size), draw.normal(0, 0.01, (size, FACTORS)))
    if len(set(labels.tolist())) < 2:
        machine.factors[:] = 0
        return machine
    seen_weights, seen_factors = np.full(size, 1e-6), np.full((size, FACTORS), 1e-6)
    for _ in range(EPOCHS):
        order = draw.permutation(len(rows))
        for start in range(0, len(order), BATCH):
            chosen = order[start:start + BATCH]
            slots = np.concatenate([rows[i][0] for i in chosen])
            values = np.concatenate([rows[i][1] for i in chosen])
            lengths = np.array([len(rows[i][0]) for i in chosen])
            starts = np.cumsum(lengths) - lengths
            scaled = machine.factors[slots] * values[:, None]
            sums = np.add.reduceat(scaled, starts)
            odds = (machine.bias + np.add.reduceat(machine.weights[slots] * values, starts)
                    + 0.5 * ((sums**2).sum(axis=1) - np.add.reduceat((scaled**2).sum(axis=1), starts)))
            error = np.repeat(1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels[chosen], lengths) / len(chosen)
            slopes = (error * values)[:, None] * (np.repeat(sums, lengths, axis=0) - scaled)
            used, at = np.unique(slots, return_inverse=True)
            slope = np.bincount(at, error * values, len(used))
            pull = np.stack([np.bincount(at, slopes[:, f], len(used)) for f in range(FACTORS)], axis=1)
            seen_weights[used] += slope**2
            seen_factors[used] += pull**2
            machine.weights[used] -= STEP * slope / np.sqrt(seen_weights[used])
            machine.factors[used] -= STEP * pull / np.sqrt(seen_factors[used])
    return machine


def learn(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Machine:
    """Fit the model to at most ``sample`` labelled documents, those with the smallest hashes of their ids.

    ``labels`` holds ``doc_id`` and ``quality``, 1 for good and 0 for bad; others are left out.
    """
    chosen = (labels.filter(F.col("quality").isin(0, 1)).select("doc_id", "quality")
              .join(documents.select("doc_id"), "doc_id", "left_semi")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches, "text", 16_000_000):
            rows = [features(text) for text in texts_of(part, "text")]
            yield pa.record_batch({"quality": part.column("quality"),
                                   "slots": pa.array([r[0].astype(np.int32).tobytes() for r in rows], pa.binary()),
                                   "sizes": pa.array([r[1].astype(np.float32).tobytes() for r in rows], pa.binary())})

    # The sample has a fixed bound, so its ids and labels can go to every executor.
    found = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .select("text", F.col("quality").cast("int")).mapInArrow(run, "quality int, slots binary, sizes binary").collect())
    rows = [(np.frombuffer(r["slots"], np.int32).astype(np.int64), np.frombuffer(r["sizes"], np.float32).astype(float))
            for r in found]
    return fit(rows, np.array([r["quality"] for r in found], float))


def score(documents: DataFrame, machine: Machine) -> DataFrame:
    """Replace ``text`` by ``score``, the probability from 0 to 1 that it is good; other columns stay.

    A column named ``score`` is replaced.  A null text counts as empty, and an
    empty text gets the score of its structure alone.
    """
    kept = documents.drop("score")
    schema = kept.drop("text").schema.add("score", "double")
    shared = kept.sparkSession.sparkContext.broadcast(machine)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches, "text", 16_000_000):
            odds = np.array([shared.value.score(*features(text)) for text in texts_of(part, "text")])
            yield part.drop_columns(["text"]).append_column("score", pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30)))))

    return kept.mapInArrow(run, schema)
