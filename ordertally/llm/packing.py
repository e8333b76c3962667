"""Hierarchical packing of token sequences into windows of several lengths.

Every document is cut into full windows of the longest length, and what is
left over is routed to the shortest window that holds it.  Windows are packed
from the longest tier down: each starts with a piece of its own tier, and its
gap is filled with the largest shorter pieces that fit, the last one cut to
measure.  So windows come out full, and cuts stay rare.  The windows of each
length are then dealt into step groups of equal size and similar attention cost.

Packing runs inside each partition of the input.  Only lengths and views of
the ids of one block of texts, and a bounded number of ids from before, are held.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertally.llm.blocks import blocks, texts_of
from ordertally.llm.merge_replay import Block, vocabulary_of_merges

#: Window lengths, longest first; each a power of two.
WINDOWS = (1024, 512, 256, 128)
#: Bytes of text that are encoded together.
BLOCK_BYTES = 16_000_000
#: Ids that may wait before pieces too short for any tier fill windows of the shortest one.
WAITING = 65_536
#: Tokens that one training step takes.
STEP_TOKENS = 65_536

PACKED_SCHEMA = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
                 "window int, step_group long, ids binary")


class Piece(NamedTuple):
    """A run of one document's ids."""
    doc_id: int
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        return (self._replace(ids=self.ids[:length]),
                self._replace(start=self.start + length, ids=self.ids[length:]))


class Pool:
    """Pieces by length, with a bit set for each length present."""

    def __init__(self):
        self.by_length: dict[int, list[Piece]] = defaultdict(list)
        self.present = 0
        self.total = 0

    def add(self, piece: Piece) -> None:
        length = len(piece.ids)
        self.by_length[length].append(piece)
        self.present |= 1 << length
        self.total += length

    def longest(self, limit: int | None = None) -> int:
        """The greatest length present, of those up to ``limit`` if given; 0 if there is none."""
        found = self.present if limit is None else self.present & ((2 << limit) - 1)
        return max(0, found.bit_length() - 1)

    def take(self, length: int) -> Piece:
        pieces = self.by_length[length]
        piece = pieces.pop()
        if not pieces:
            self.present &= ~(1 << length)
        self.total -= length
        return piece

    def fill(self, window: int) -> list[Piece]:
        """Take pieces that fill a window exactly.  The pool must hold as many ids."""
        found, gap = [], window
        while gap:
            length = self.longest(gap)
            if length:
                piece = self.take(length)
            else:
                shortest = (self.present & -self.present).bit_length() - 1
                piece, rest = self.take(shortest).cut(gap)
                self.add(rest)
            found.append(piece)
            gap -= len(piece.ids)
        return found


def pack_pool(pool: Pool, windows: tuple[int, ...], last: bool) -> Iterator[tuple[int, list[Piece]]]:
    """Full windows from the pool, longest first.

    A window starts with a piece of its own tier.  Only the shortest windows also take
    shorter pieces alone, once many of them wait.  What can't fill a window
    stays in the pool, unless this is the ``last``
    call: then long pieces are cut down to shorter windows, and the rest, less
    than the shortest window, makes a window that is not full.
    """
    for window in windows:
        waiting = WAITING if window == windows[-1] else float("inf")
        while pool.total >= window and (last or pool.total > waiting or pool.longest() > window // 2):
            yield window, pool.fill(window)
    if last and pool.total:
        yield windows[0], pool.fill(pool.total)


def step_groups(costs: np.ndarray, size: int) -> np.ndarray:
    """Deal windows into groups of up to ``size`` so that each gets its share of costly ones."""
    groups = -(-len(costs) // size)
    turn = np.arange(len(costs)) % (2 * groups)
    dealt = np.empty(len(costs), np.int64)
    dealt[np.argsort(-costs, kind="stable")] = np.where(turn < groups, turn, 2 * groups - 1 - turn)
    return dealt


def pack(documents: DataFrame, tokenizer_file: str, windows: tuple[int, ...] = WINDOWS,
         step_tokens: int = STEP_TOKENS, end_id: int = 0, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Pack all documents into windows; one row per piece of a document.

    ``tokenizer_file`` is the JSON file of a byte-level BPE tokenizer, read on
    each executor; every document ends with ``end_id``.  ``start`` counts the
    document's ids before the piece, ``offset`` those before it in its window
    ``sequence_id``; ``window`` is the length to pad to, which is needed at
    most once per partition.  ``ids`` are unsigned little-endian 32-bit numbers.
    Up to ``block_bytes`` of text are encoded together: fewer take less memory and
    more time.

    A null or empty text is just its end id.  Repeated rows are packed each for
    itself.  Other columns are dropped.  An empty table gives no rows.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        vocabulary = vocabulary_of_merges(tokenizer_file)
        base = TaskContext.get().partitionId() << 36
        pool, sequence, group = Pool(), base, base

        def rows(packed: list[tuple[int, list[Piece]]]) -> pa.RecordBatch:
            nonlocal sequence, group
            costs = np.array([sum(len(p.ids) ** 2 for p in pieces) for _, pieces in packed])
            lengths = np.array([window for window, _ in packed])
            groups = np.empty(len(packed), np.int64)
            for window in np.unique(lengths):
                own = np.flatnonzero(lengths == window)
                groups[own] = group + step_groups(costs[own], max(1, step_tokens // int(window)))
                group = int(groups[own].max()) + 1
            found = []
            for (window, pieces), step in zip(packed, groups.tolist()):
                offset = 0
                for p in pieces:
                    found.append((p.doc_id, p.start, len(p.ids), p.doc_tokens, sequence, offset, window, step,
                                  p.ids.tobytes()))
                    offset += len(p.ids)
                sequence += 1
            kinds = [pa.int64()] * 6 + [pa.int32(), pa.int64(), pa.binary()]
            return pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*found), kinds)],
                                   names=[field.split()[0] for field in PACKED_SCHEMA.split(", ")])

        for part in blocks(batches, "text", block_bytes):
            packed = []
            doc_ids = part.column("doc_id").to_pylist()
            for doc_id, ids in zip(doc_ids, Block(vocabulary, texts_of(part, "text")).ids()):
                rest = Piece(doc_id, 0, np.append(ids, end_id).astype("<u4"), len(ids) + 1)
                while len(rest.ids) >= windows[0]:
                    whole, rest = rest.cut(windows[0])
                    packed.append((windows[0], [whole]))
                if len(rest.ids):
                    pool.add(rest)
            packed += pack_pool(pool, windows, last=False)
            if packed:
                yield rows(packed)
        if pool.total:
            yield rows(list(pack_pool(pool, windows, last=True)))

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PACKED_SCHEMA)
