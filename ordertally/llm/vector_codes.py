"""Compression of vectors to one small code per part, with codebooks learnt by Lloyd's rounds.

Vectors become whole numbers and are cut into parts.  Every part position has a
codebook, and a part belongs to its nearest entry.  Members live with their
owner, a (position, entry, salt) key, and stay there: a round sends the new
codebooks to the members, and only parts whose nearest entry changed are
shuffled, to their new owner.  Arrivals are written as a new generation beside
the older ones, which are never written again.  Whether a part has left its
owner follows from the codebooks since it came, so no list of departures is kept.

Codebooks hold positions * entries parts and are the only thing that passes
through the driver.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertally.llm.blocks import blocks
from ordertally.llm.saved import workspace

SCALE = 4_096
POSITIONS, ENTRIES, ROUNDS = 8, 16, 6
#: Vectors per salt, so that an entry that nearly all parts choose still has many owners.
OWNER_VECTORS = 100_000
#: Bytes of parts that a task looks at together.
BLOCK_BYTES = 8_000_000
#: Greatest whole number of a component; squared distances and their sums over a vector then fit 64 bits.
LARGEST = 1 << 25

MEMBERS_SCHEMA = "position int, entry int, salt int, members long, total array<long>, parts binary"


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is there and has finite components only."""
    return vectors.filter(F.col(column).isNotNull() & (F.size(column) > 0) & F.forall(
        column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))


def whole_numbers(column: pa.Array, positions: int) -> np.ndarray:
    """Vectors as an array of (vector, position, component), each component floor(4096 x)."""
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    if not len(lengths):
        return np.empty((0, positions, 0), np.int64)
    if (lengths != lengths[0]).any() or lengths[0] % positions:
        raise ValueError(f"vectors must have one length, a multiple of {positions}")
    scaled = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    if (np.abs(scaled) > LARGEST).any():
        raise ValueError(f"components must lie within +-{LARGEST // SCALE}")
    return scaled.astype(np.int64).reshape(len(lengths), positions, -1)


def nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry and squared distance of the nearest entry of each part; ties go to the first."""
    distances = np.stack([((parts - entry) ** 2).sum(axis=1) for entry in book], axis=1)
    found = distances.argmin(axis=1)
    return found, distances[np.arange(len(parts)), found]


def _grouped(position: int, entries: np.ndarray, parts: np.ndarray, salt: int) -> Iterator[tuple]:
    """A row of members for each entry that occurs."""
    for entry in np.unique(entries).tolist():
        own = parts[entries == entry]
        yield position, entry, salt, len(own), own.sum(axis=0), own.astype(np.int32).tobytes()


def _rows(found: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.binary()]
    columns = zip(*found) if found else [[]] * len(kinds)
    return pa.record_batch([pa.array(column, kind) for column, kind in zip(columns, kinds)],
                           names=[field.split()[0] for field in MEMBERS_SCHEMA.split(", ")])


def _first_members(vectors: DataFrame, column: str, books: np.ndarray, salts: int) -> DataFrame:
    """All parts, packed by owner."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = TaskContext.get().partitionId()
        for batch in filter(len, batches):
            parts, found = whole_numbers(batch.column(0), len(books)), []
            for position, book in enumerate(books):
                own = parts[:, position]
                found += _grouped(position, nearest(own, book)[0], own, turn % salts)
            turn += 1
            yield _rows(found)

    return vectors.select(column).mapInArrow(run, MEMBERS_SCHEMA)


def _movers(generations: list[DataFrame], history: list[np.ndarray], salts: int) -> DataFrame:
    """Parts that leave their owner under the last codebooks of ``history``, packed by new owner.

    ``generations[g]`` holds the parts that came to their owner under
    ``history[g]``.  A row without parts tells by how much an owner's total falls.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = TaskContext.get().partitionId()
        for part in blocks(batches, "parts", BLOCK_BYTES):
            owned, leaving, found = defaultdict(list), defaultdict(list), []
            for row in part.to_pylist():
                owned[row["generation"], row["position"], row["entry"], row["salt"]].append(row["parts"])
            for (generation, position, entry, salt), stored in owned.items():
                parts = np.frombuffer(b"".join(stored), np.int32).reshape(-1, history[0].shape[2]).astype(np.int64)
                for books in history[generation + 1:-1]:
                    parts = parts[nearest(parts, books[position])[0] == entry]
                now, _ = nearest(parts, history[-1][position])
                gone = now != entry
                if gone.any():
                    found.append((position, entry, salt, -int(gone.sum()), -parts[gone].sum(axis=0), None))
                    leaving[position].append((now[gone], parts[gone]))
            for position, groups in leaving.items():
                entries, parts = map(np.concatenate, zip(*groups))
                found += _grouped(position, entries, parts, turn % salts)
            turn += 1
            yield _rows(found)

    resident = [members.filter("parts IS NOT NULL").withColumn("generation", F.lit(i)) for i, members in enumerate(generations)]
    return reduce(DataFrame.union, resident).drop("total").mapInArrow(run, MEMBERS_SCHEMA)


def learn(vectors: DataFrame, column: str = "embedding", order: str = "vec_id", positions: int = POSITIONS,
          entries: int = ENTRIES, rounds: int = ROUNDS, owner_vectors: int = OWNER_VECTORS) -> np.ndarray:
    """Codebooks as an array of (position, entry, component).

    They start as the parts of the vectors that come first by ``order`` (fewer
    entries, if there are fewer vectors).  Each round assigns every part to the
    nearest entry, ties to the first, and replaces an entry by the mean of its
    parts, rounded down; an entry without parts stays.  Vectors that are null,
    empty or hold a null or non-finite component take no part.  Other vectors
    of unequal lengths, and components beyond 8,192, are errors.
    """
    if entries > 256:
        raise ValueError("an entry must fit two hex digits")
    kept = usable(vectors, column)
    first = [row[0] for row in kept.select(column, order).orderBy(order, column).limit(entries).collect()]
    books = whole_numbers(pa.array(first, pa.list_(pa.float64())), positions).transpose(1, 0, 2)
    if not first:
        return books
    salts = -(-kept.count() // owner_vectors)
    counts, totals = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
    generations, history = [], [books]
    with workspace(vectors.sparkSession, "code_members") as save:
        for _ in range(rounds):
            moved = _movers(generations, history, salts) if generations else _first_members(kept, column, books, salts)
            generations.append(save(moved.repartition("position", "entry", "salt").sortWithinPartitions("position", "entry", "salt")))
            changes = (generations[-1].select("position", "entry", "members", F.posexplode("total").alias("at", "value"))
                       .groupBy("position", "entry", "at").agg(F.sum("members").alias("members"), F.sum("value").alias("value")))
            for row in changes.collect():
                totals[row["position"], row["entry"], row["at"]] += row["value"]
                if row["at"] == 0:
                    counts[row["position"], row["entry"]] += row["members"]
            books = np.where(counts[..., None] > 0, totals // np.maximum(counts, 1)[..., None], history[-1])
            history.append(books)
    return books


def encode(vectors: DataFrame, books: np.ndarray, column: str = "embedding") -> DataFrame:
    """Replace the vectors by ``code``, two hex digits per part, and ``error``, the summed squared distances.

    Rows that :func:`learn` leaves out are dropped; other columns stay, and
    columns of those two names are replaced.
    """
    kept = usable(vectors.drop("code", "error"), column)
    schema = kept.drop(column).schema.add("code", "string").add("error", "long")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            parts = whole_numbers(batch.column(column), len(books))
            found = [nearest(parts[:, position], book) for position, book in enumerate(books)]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            errors = np.sum([distance for _, distance in found], axis=0)
            yield (batch.drop_columns([column]).append_column("code", pa.array([code.tobytes().hex() for code in codes], pa.string()))
                   .append_column("error", pa.array(errors, pa.int64())))

    return kept.mapInArrow(run, schema)


def digest(books: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers with commas between them."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
