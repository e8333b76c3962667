"""Nearest neighbours by inner product, with an adaptive scan over dimensions.

Vectors are rotated at random, so that any leading block of columns is a fair
sample of the whole.  A query visits the lists (k-means cells) whose centres have
the greatest inner product with it, so that long vectors come first, and reads their vectors one column block at a time.  After each block a hypothesis
test compares the distance so far with the best results found: a candidate that
would have to be very unlucky to be among them is abandoned.  What survives all
blocks is scored exactly on the original vectors.

Equal vectors are searched once.  Vectors are dealt at random into cells of
bounded size, and every query visits every cell.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors that k-means sees.
SAMPLE = 20_000
#: Vectors per list, and the most lists there can be.
LIST_SIZE, MOST_LISTS = 128, 1_024
#: Share of the lists that a query visits.  Vectors without clusters need a large one.
PROBED = 0.8
#: Vectors per cell, which one task holds.
CELL = 16_384
#: Columns read between two tests, and how unlikely a candidate must be to be dropped.
COLUMNS, SURE = 16, 2.1


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the rows that can be compared.

    Left out are vectors that are null, empty, all zero or hold a null, an
    infinity or a NaN, and those of another length than most.
    """
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sound = (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
             .filter(~odd & F.exists("embedding", lambda x: x != 0)))
    length = sound.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return sound.filter(F.size("embedding") == (length["n"] if length else 0))


def fit_lists(sample: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``lists`` k-means cells."""
    centres = sample[np.linspace(0, len(sample) - 1, lists).astype(int)]
    for _ in range(rounds):
        own = nearest_lists(sample, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, sample)
        sizes = np.bincount(own, minlength=lists)[:, None]
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres)
    return centres


def nearest_lists(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmax(vectors @ centres.T - 0.5 * (centres**2).sum(axis=1), axis=1)


class Cell:
    """Vectors of one cell, rotated and ordered by list."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, centres: np.ndarray, rotation: np.ndarray):
        own = nearest_lists(vectors, centres)
        order = np.argsort(own, kind="stable")
        self.lists, self.ids, self.vectors = own[order], ids[order], vectors[order]
        rotated = self.vectors @ rotation
        starts = range(0, rotated.shape[1], COLUMNS)
        self.columns = [np.ascontiguousarray(rotated[:, i:i + COLUMNS]) for i in starts]
        self.squares = [(block**2).sum(axis=1) for block in self.columns]
        self.norms = (self.vectors**2).sum(axis=1)
        self.centres, self.rotation = centres, rotation
        self.bounds = np.searchsorted(self.lists, np.arange(len(centres) + 1))

    def search(self, query: np.ndarray, count: int, probed: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of up to ``count`` vectors with the greatest inner product."""
        near = np.argsort(-(self.centres @ query), kind="stable")
        near = near[:max(1, int(np.ceil(probed * len(near))))]
        sizes = np.cumsum(self.bounds[near + 1] - self.bounds[near])
        first = near[:int(np.searchsorted(sizes, 4 * count)) + 1]
        seen = np.concatenate([np.arange(self.bounds[i], self.bounds[i + 1]) for i in first])
        scores = self.vectors[seen] @ query
        visited = np.zeros(len(self.centres), bool)
        visited[near[len(first):]] = True
        rest = np.flatnonzero(visited[self.lists])
        if len(rest) and len(seen) >= count:
            # A score over the threshold means a squared distance under `limit`.
            threshold = np.partition(scores, -count)[-count]
            limit = self.norms + (query @ query - 2 * threshold)
            turned = query @ self.rotation
            so_far, read = np.zeros(len(rest)), 0
            for block, squares in zip(self.columns, self.squares):
                part = turned[read:read + COLUMNS]
                read += len(part)
                # The first block is read as a whole, as most candidates are still in.
                products = (block @ part)[rest] if read == len(part) else block[rest] @ part
                so_far += squares[rest] - 2 * products + part @ part
                slack = (1 + SURE / np.sqrt(read) * (read < len(query)))**2 * read / len(query)
                kept = so_far <= limit[rest] * slack + 1e-9
                rest, so_far = rest[kept], so_far[kept]
        seen, scores = np.append(seen, rest), np.append(scores, self.vectors[rest] @ query)
        best = np.lexsort((self.ids[seen], -scores))[:count]
        return self.ids[seen[best]], scores[best]


def _best(rows: DataFrame, group: str, count: int) -> DataFrame:
    """The ``count`` rows of each group with the greatest score, ties to the smaller id, with their ``rank``."""
    order = Window.partitionBy(group).orderBy(F.desc("score"), "vec_id")
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 20, probed: float = PROBED) -> DataFrame:
    """The ``count`` nearest ``vectors`` of each of the ``queries``, by inner product.

    Both hold ``vec_id`` (unique) and ``embedding``; a query is never its own
    result.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, in
    double precision.  Ties go to the smaller id.  Rows that :func:`usable`
    leaves out take no part; with fewer candidates than ``count`` all are
    returned, and an empty table gives no rows.  Other columns are dropped.
    """
    vectors, queries = usable(vectors), usable(queries)
    wanted = count + 1  # one may be the query itself
    same = Window.partitionBy("embedding").orderBy("vec_id")
    copies = vectors.withColumn("copy", F.row_number().over(same)).filter(F.col("copy") <= wanted)
    distinct = vectors.groupBy("embedding").agg(F.min("vec_id").alias("id"))
    asked = queries.groupBy("embedding").agg(F.min("vec_id").alias("id"))

    total = distinct.count()
    sample = np.array([row["embedding"] for row in distinct.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()])
    if not total:
        sample = np.ones((1, 1))
    centres = fit_lists(sample, min(max(1, total // LIST_SIZE), MOST_LISTS, len(sample)))
    rotation = np.linalg.qr(np.random.default_rng(5).normal(size=(sample.shape[1],) * 2))[0]
    cells = max(1, -(-total // CELL))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, cell, ids, held = None, None, [], []
        for batch in batches:
            own = batch.column("cell").to_numpy()
            asks = batch.column("asks").to_numpy(zero_copy_only=False)
            names = batch.column("id").to_numpy()
            values = np.asarray(batch.column("embedding").flatten()).reshape(len(own), -1)
            found = []
            for row in range(len(own)):
                if own[row] != number:
                    number, cell, ids, held = own[row], None, [], []
                if not asks[row]:
                    ids.append(names[row])
                    held.append(values[row])
                elif ids:
                    cell = cell or Cell(np.array(ids), np.array(held), centres, rotation)
                    for vec_id, score in zip(*cell.search(values[row], wanted, probed)):
                        found.append((names[row], vec_id, score))
            columns = list(zip(*found)) or [(), (), ()]
            yield pa.record_batch([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                                   pa.array(columns[2], pa.float64())], names=["asked", "vec_id", "score"])

    dealt = distinct.select(F.pmod(F.xxhash64("id"), F.lit(cells)).alias("cell"), F.lit(False).alias("asks"),
                            "id", "embedding")
    everywhere = asked.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(cells - 1).cast("long"))).alias("cell"),
                              F.lit(True).alias("asks"), "id", "embedding")
    found = (dealt.union(everywhere).repartition("cell").sortWithinPartitions("cell", "asks", "id")
             .mapInArrow(run, "asked long, vec_id long, score double"))

    alike = distinct.join(copies, "embedding").select("id", F.col("vec_id").alias("copy_id"))
    rows = (_best(found, "asked", wanted).withColumnRenamed("vec_id", "id").join(alike, "id")
            .select("asked", F.col("copy_id").alias("vec_id"), "score"))
    answers = _best(rows, "asked", wanted).drop("rank")
    askers = queries.join(asked, "embedding").select(F.col("vec_id").alias("query_id"), F.col("id").alias("asked"))
    ranked = _best(askers.join(answers, "asked").filter("vec_id != query_id"), "query_id", count)
    return ranked.select("query_id", "rank", "vec_id", "score")
