"""Fill-in-the-middle training texts, cut through a learned rank index.

Cuts are drawn in code points, but texts are stored as UTF-8, where a code
point takes one to four bytes.  The index tells at which byte a code point
starts.  Since that offset grows almost in a straight line, a few segments with
a bounded error predict it for all texts of a block, and one small residual per
code point makes the prediction exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertally.llm.blocks import blocks

#: Greatest distance, in bytes, between a segment and an offset that it covers; with rounding, a residual fits a byte.
ERROR = 120
#: Bytes of text that share an index.
BLOCK_BYTES = 4_000_000
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"


class Markers(NamedTuple):
    """What stands before each part of a rearranged text."""
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


def segments(offsets: np.ndarray, error: float = ERROR) -> tuple[np.ndarray, np.ndarray]:
    """First ranks and slopes of lines that stay within ``error`` of all offsets.

    A line starts at the offset of its first rank.  Every further offset narrows
    the slopes that it may have; when none is left, the next line starts.
    """
    first, slopes = [], []
    start, size = 0, len(offsets)
    while start < size:
        at, low, high, width = start + 1, -np.inf, np.inf, 256
        while at < size:
            ranks = np.arange(at, min(size, at + width))
            rise, run = offsets[ranks] - offsets[start], ranks - start
            lows = np.maximum(np.maximum.accumulate((rise - error) / run), low)
            highs = np.minimum(np.minimum.accumulate((rise + error) / run), high)
            fitting = int(np.searchsorted(lows > highs, True))
            if fitting:
                low, high = float(lows[fitting - 1]), float(highs[fitting - 1])
            at += fitting
            if fitting < len(ranks):
                break
            width = min(2 * width, 65_536)
        first.append(start)
        slopes.append((low + high) / 2 if at > start + 1 else 0.0)
        start = at
    return np.array(first, np.int64), np.array(slopes)


class RankIndex:
    """Where each code point of a block of UTF-8 texts starts; the last rank is the block's end."""

    def __init__(self, data: np.ndarray):
        offsets = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        self.first, self.slopes = segments(offsets)
        self.bases = offsets[self.first]
        self.residuals = np.zeros(len(offsets), np.int8)
        self.residuals = (offsets - self.offsets(np.arange(len(offsets)))).astype(np.int8)

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        """Byte offsets of the given code points: predicted, then corrected."""
        line = np.searchsorted(self.first, ranks, side="right") - 1
        predicted = self.bases[line] + np.rint(self.slopes[line] * (ranks - self.first[line])).astype(np.int64)
        return predicted + self.residuals[ranks]


def draws(doc_id: object, seed: int) -> list[int]:
    """Four numbers below 2^32 that depend on nothing but the id and the seed."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4)]


def rearrange(documents: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20,
              markers: Markers = Markers()) -> DataFrame:
    """Cut every text in three at two random places and put the middle last.

    ``text`` is replaced by ``n``, its code points, ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``; other columns stay, and columns of those
    names are replaced.  Forms: ``psm`` is prefix, suffix, middle; ``spm`` is
    suffix, prefix, middle; ``plain`` is the text as it was, with null lengths.
    A text that is null (taken as empty), empty or holds a marker stays plain.
    The cuts depend only on ``doc_id``, so repeated rows come out equal.
    """
    made = ("n", "form", "prefix_chars", "middle_chars", "output")
    kept = documents.drop(*made)
    schema = kept.drop("text").schema
    for name, kind in zip(made, ("long", "string", "long", "long", "string")):
        schema = schema.add(name, kind)
    before, between, last = (m.encode() for m in markers)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches, "text", BLOCK_BYTES):
            texts = pc.fill_null(part.column("text"), "").cast(pa.large_binary())
            bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
            data = memoryview(texts.buffers()[2] or b"")[bounds[0]:bounds[-1]]
            bounds = bounds - bounds[0]
            symbols = np.frombuffer(data, np.uint8)
            index = RankIndex(symbols)
            counts = np.concatenate([[0], np.cumsum((symbols & 0xC0) != 0x80, dtype=np.int64)])[bounds]
            lengths = np.diff(counts)
            drawn = np.array([draws(doc_id, seed) for doc_id in part.column("doc_id").to_pylist()], np.int64)
            cuts = np.sort(drawn[:, :2] % (lengths[:, None] + 1), axis=1)
            places = index.offsets(counts[:-1, None] + cuts)

            found = []
            for i, (start, end) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                text = bytes(data[start:end])
                if not text or drawn[i, 2] % 100 >= 100 - plain_percent or any(m.encode() in text for m in markers):
                    found.append((int(lengths[i]), PLAIN, None, None, text))
                    continue
                one, two = (places[i] - start).tolist()
                prefix, suffix = before + text[:one], between + text[two:]
                swapped = drawn[i, 3] % 100 < suffix_first_percent
                output = (suffix + prefix if swapped else prefix + suffix) + last + text[one:two]
                found.append((int(lengths[i]), SUFFIX_FIRST if swapped else PREFIX_FIRST,
                              int(cuts[i, 0]), int(cuts[i, 1] - cuts[i, 0]), output))
            part = part.drop_columns(["text"])
            for name, kind, values in zip(made, (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()), zip(*found)):
                part = part.append_column(name, pa.array(values, kind))
            yield part

    return kept.mapInArrow(run, schema)


def restore(output: Column, form: Column, markers: Markers = Markers()) -> Column:
    """The text that :func:`rearrange` was given, from its output and form alone."""
    def part(text: Column, marker: str, number: int) -> Column:
        return F.split_part(text, F.lit(marker), F.lit(number))

    head, middle = part(output, markers.middle, 1), part(output, markers.middle, 2)
    prefix_first = F.concat(part(part(head, markers.suffix, 1), markers.prefix, 2), middle, part(head, markers.suffix, 2))
    suffix_first = F.concat(part(head, markers.prefix, 2), middle, part(part(head, markers.prefix, 1), markers.suffix, 2))
    return F.when(form == PREFIX_FIRST, prefix_first).when(form == SUFFIX_FIRST, suffix_first).otherwise(output)
