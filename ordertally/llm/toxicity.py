"""Toxicity scores from a sparse logistic regression, learnt by FTRL-proximal.

A text is the set of its words, of the stems of its words, of the runs of two and
three words, and of the pairs of words with one or two others between them, each
hashed to a slot.  Stems are the first letters of longer words, since a word can
have many endings.
Every slot has a learning rate of its own, which falls with the slopes it has
seen, and an L1 penalty keeps a weight at zero until the evidence for it is
strong.  Few weights are left in the end, so the model is small enough to be sent
to every executor.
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

SLOTS = 1 << 22
#: Labelled documents that the model learns from, at most.
SAMPLE = 6_000
EPOCHS = 8
#: Learning rate, its damping, and the penalties on the size and the square of a weight.
ALPHA, BETA, L1, L2 = 2.0, 1.0, 8.0, 0.1
#: Texts of the sample that a slot must occur in to get a weight.
MIN_TEXTS = 3

_WORD = re.compile(r"\w+")
#: Places, from the first word on, of the words of each kind of feature.
SHAPES = [(0,), (0, 1), (0, 1, 2), (0, 2), (0, 3)]
#: Letters of the stems taken from each longer word.
STEMS = (3, 4, 5, 7)


def features(text: str) -> np.ndarray:
    """Distinct slots of a whole text.  Letter case and what stands between words don't matter."""
    found = _WORD.findall(text.lower())
    words = np.fromiter((zlib.crc32(w.encode("utf-8", "replace")) for w in found), np.uint64, len(found))
    stems = {w[:size] for w in set(found) for size in STEMS if len(w) > size}
    hashed = np.fromiter((zlib.crc32(b"-" + s.encode("utf-8", "replace")) for s in stems), np.uint64, len(stems))
    slots = [hashed % np.uint64(SLOTS)]
    for kind, shape in enumerate(SHAPES):
        count = max(0, len(words) - shape[-1])
        mixed = np.full(count, kind + 1, np.uint64)
        for place in shape:
            mixed = (mixed ^ words[place:place + count]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        slots.append(mixed % np.uint64(SLOTS))
    return np.unique(np.concatenate(slots)).astype(np.int32)


@dataclass
class Model:
    """A bias and the weights that aren't zero, by slot in ascending order."""
    bias: float
    slots: np.ndarray
    weights: np.ndarray

    def score(self, slots: np.ndarray) -> float:
        """Log odds of a text with these slots."""
        at = np.searchsorted(self.slots, slots)
        known = at < len(self.slots)
        at, slots = at[known], slots[known]
        return self.bias + float(self.weights[at[self.slots[at] == slots]].sum())


def fit(rows: list[np.ndarray], labels: np.ndarray, seed: int = 7, epochs: int = EPOCHS) -> Model:
    """Learn from one text after the other.  Without both labels, the model is their share alone."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    bias = float(np.log(share / (1 - share)))
    if len(set(labels.tolist())) < 2:
        return Model(bias, np.empty(0, np.int32), np.empty(0))
    texts = np.zeros(SLOTS, np.int32)
    for row in rows:
        texts[row] += 1
    used = np.flatnonzero(texts >= MIN_TEXTS)
    numbers = np.full(SLOTS, -1, np.int32)
    numbers[used] = np.arange(len(used))
    # The last place is the bias, which no penalty holds back.
    rows = [np.append(places[places >= 0], len(used)) for places in (numbers[row] for row in rows)]
    pull, seen = np.zeros(len(used) + 1), np.zeros(len(used) + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        penalty = np.where(at == len(used), 0.0, L1)
        held = np.abs(pull[at]) <= penalty
        return np.where(held, 0.0, (np.sign(pull[at]) * penalty - pull[at]) / ((BETA + np.sqrt(seen[at])) / ALPHA + L2))

    draw = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in draw.permutation(len(rows)):
            at = rows[i]
            now = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(bias + now.sum(), -30, 30))) - labels[i]
            pull[at] += slope - (np.sqrt(seen[at] + slope**2) - np.sqrt(seen[at])) / ALPHA * now
            seen[at] += slope**2
    final = weights(np.arange(len(used) + 1))
    kept = np.flatnonzero(final[:-1])
    return Model(bias + float(final[-1]), used[kept], final[kept])


def learn(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit the model to at most ``sample`` labelled documents, those with the smallest hashes of their ids.

    ``labels`` holds ``doc_id`` and ``toxic``, 1 for toxic and 0 for clean; others are left out.
    """
    chosen = (labels.filter(F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
              .join(documents.select("doc_id"), "doc_id", "left_semi")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches, "text", 16_000_000):
            yield pa.record_batch({
                "toxic": part.column("toxic"),
                "slots": pa.array([features(text).tobytes() for text in texts_of(part, "text")], pa.binary())})

    # The sample has a fixed bound, so its ids and labels can go to every executor.
    found = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .select("text", F.col("toxic").cast("int")).mapInArrow(run, "toxic int, slots binary").collect())
    return fit([np.frombuffer(r["slots"], np.int32) for r in found], np.array([r["toxic"] for r in found], float))


def score(documents: DataFrame, model: Model) -> DataFrame:
    """Replace ``text`` by ``score``, the probability from 0 to 1 that it is toxic; other columns stay.

    A column named ``score`` is replaced.  A text that is null, empty or without
    words gets the score of the bias alone.
    """
    kept = documents.drop("score")
    schema = kept.drop("text").schema.add("score", "double")
    shared = kept.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches, "text", 16_000_000):
            odds = np.array([shared.value.score(features(text)) for text in texts_of(part, "text")])
            yield part.drop_columns(["text"]).append_column("score", pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30)))))

    return kept.mapInArrow(run, schema)
