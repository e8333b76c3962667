"""Near-duplicate documents by min-max hashing, with every link confirmed on full shingle sets.

1. Each text becomes a set of word shingles, a digest of the set, and the band
   keys and a short form of its min-max signature.
2. Equal sets are one class from here on, so exact copies cost nothing more.
3. Classes that share a band, and whose signatures leave a true link possible, are
   candidates.  Their groups are the connected components of such pairs, found
   without listing all of them.
4. The sets of a group meet in one task, or, for a large group, in one task
   per pair of its blocks.  All similarities are computed there, and only a
   spanning forest of the true links comes out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertally.llm.blocks import blocks, texts_of
from ordertally.llm.components import connected_components
from ordertally.llm.saved import saved
from ordertally.llm.shingles import MinMaxBands, fingerprint, shingle_set
from ordertally.llm.split import split_by_ids

#: 60 permutations give 120 values, in 24 bands of 5.  A pair of similarity
#: 0.8 shares no band with probability 0.00007.
PERMUTATIONS, ROWS = 60, 5
#: Classes that share a band are compared by signature in one task, up to so many.
FAMILY = 4_096
#: Share of signature values in which a class may differ from the one that stands for it, and standard
#: deviations by which the signatures of a true link may be less alike than the sets.
CLOSE, DEVIATIONS = 0.1, 5
#: Classes of a group that are compared in one task, at most twice as many.
BLOCK = 512


def sketches(documents: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``digest`` of the set, ``bands`` and ``marks`` of every document."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = MinMaxBands(PERMUTATIONS, ROWS)
        for part in blocks(batches, "text", 16_000_000):
            sizes, digests, keys, marks = [], [], [], []
            for text in texts_of(part, "text"):
                found = shingle_set(text, shingle_words)
                sizes.append(len(found))
                digests.append(fingerprint(found) if len(found) else None)
                signature = bands.signature(found) if len(found) else None
                keys.append(None if signature is None else bands.keys(signature).view(np.int64))
                marks.append(None if signature is None else bands.marks(signature).tobytes())
            yield pa.record_batch({"doc_id": part.column("doc_id"), "n_shingles": pa.array(sizes, pa.int64()),
                                   "digest": pa.array(digests, pa.binary()),
                                   "bands": pa.array(keys, pa.list_(pa.int64())), "marks": pa.array(marks, pa.binary())})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, digest binary, bands array<long>, marks binary")


class Family:
    """Classes that share a band, linked where a true link is possible.

    The first class stands for those that differ from it in few marks, and so on.
    Distances between marks obey the triangle inequality: if two classes may be
    linked, the later one is not far from the one that stands for the earlier.
    So each class is only compared with those that stand for others.
    """

    def __init__(self, far: float):
        self.far = far
        self.marks = np.empty((16, 2 * PERMUTATIONS), np.uint8)
        self.names, self.groups = [], np.empty(0, np.int64)

    def add(self, name: int, marks: bytes) -> list[tuple[int, int]]:
        """Links of a further class that join it, and groups so far apart, to each other."""
        own, size = np.frombuffer(marks, np.uint8), len(self.names)
        apart = np.count_nonzero(self.marks[:size] != own, axis=1) / len(own)
        joined, first = np.unique(self.groups[apart <= self.far], return_index=True)
        links = [(name, self.names[i]) for i in np.flatnonzero(apart <= self.far)[first]]
        if len(joined) > 1:
            self.groups[np.isin(self.groups, joined)] = joined[0]
        if not np.any(apart <= CLOSE):
            if size == len(self.marks):
                self.marks = np.concatenate([self.marks, np.empty_like(self.marks)])
            self.marks[size] = own
            self.names.append(name)
            self.groups = np.append(self.groups, joined[0] if len(joined) else size)
        return links


def likely_links(classes: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between ``classes`` that share a band and may reach ``percent``, enough to connect them all.

    Very many classes that share a band are linked without a look at their signatures.
    """
    alike = percent / 100
    far = CLOSE + 1 - alike + DEVIATIONS * np.sqrt(alike * (1 - alike) / (2 * PERMUTATIONS))
    in_bands = classes.select("class", F.explode("bands").alias("band"))
    shared = in_bands.groupBy("band").agg(F.min("class").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    part = F.when(F.col("n") > FAMILY, F.pmod(F.xxhash64("class"), F.ceil(F.col("n") / FAMILY)))
    columns = ["band", "part", "class", "first", "marks"]
    # Marks are only sent where a band is shared.
    members = (in_bands.join(shared, "band").withColumn("part", part)
               .join(classes.select("class", "marks"), "class").select(columns))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        band, family = None, None
        for batch in batches:
            links = []
            for own, part, name, first, marks in zip(*(batch.column(c).to_pylist() for c in columns)):
                if part is not None:
                    links.append((name, first))
                    continue
                if own != band:
                    band, family = own, Family(far)
                links += family.add(name, marks)
            yield pa.record_batch({"a": pa.array([a for a, _ in links], pa.int64()),
                                   "b": pa.array([b for _, b in links], pa.int64())})

    return (members.repartition("band", "part").sortWithinPartitions("band", "part", "class")
            .mapInArrow(run, "a long, b long"))


def _links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Matrix of the pairs of sets whose intersection is at least ``percent`` of their union."""
    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    _, element, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    column = np.cumsum(shared) - 1
    kept = shared[element]
    owners, element = owners[kept], column[element[kept]]
    order = np.argsort(element, kind="stable")
    owners, element = owners[order], element[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 4_096
    for start in range(0, int(shared.sum()), width):
        low, high = np.searchsorted(element, [start, start + width])
        present = np.zeros((len(sets), width), np.float32)
        present[owners[low:high], element[low:high] - start] = 1
        common += present @ present.T
    common = common.astype(np.int64)
    return 100 * common >= percent * (sizes[:, None] + sizes - common)


def spanning_links(ids: np.ndarray, linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that join the same ids as ``linked``, one fewer than the ids of each component."""
    open_rows = np.ones(len(ids), bool)
    for start in range(len(ids)):
        if not open_rows[start]:
            continue
        open_rows[start] = False
        front = [start]
        while front:
            row = front.pop()
            found = np.flatnonzero(linked[row] & open_rows)
            open_rows[found] = False
            front.extend(found.tolist())
            yield from ((int(ids[row]), int(ids[other])) for other in found)


def confirmed_links(members: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """True links ``a``, ``b`` inside each ``cell`` of ``members``, whose rows hold ``doc_id`` and ``text``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, ids, sets = None, [], []

        def links() -> pa.RecordBatch:
            pairs = list(spanning_links(np.array(ids), _links(sets, percent))) if len(ids) > 1 else []
            return pa.record_batch({"a": pa.array([a for a, _ in pairs], pa.int64()),
                                    "b": pa.array([b for _, b in pairs], pa.int64())})

        for batch in batches:
            for own, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("cell", "doc_id", "text"))):
                if own != cell:
                    yield links()
                    cell, ids, sets = own, [], []
                ids.append(doc_id)
                sets.append(shingle_set(text, shingle_words))
        yield links()

    return (members.select("cell", "doc_id", "text").repartition("cell").sortWithinPartitions("cell", "doc_id")
            .mapInArrow(run, "a long, b long"))


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The near-duplicate component of every document.

    Two documents are linked if the intersection of their shingle sets is at
    least ``percent`` hundredths of the union.  Returns ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that links
    lead to.  A text with fewer words than a shingle is one shingle; a text that
    is null or has no word has none and stays alone.  Repeated rows come back
    as often as they came; if they differ in text, the id links their
    components.  Other columns are dropped.
    """
    sketched = saved(sketches(documents, shingle_words), "sketches")
    classes = (sketched.filter("digest IS NOT NULL").groupBy("digest")
               .agg(F.min("doc_id").alias("class"), F.first("bands").alias("bands"), F.first("marks").alias("marks")))
    classes = saved(classes, "classes")
    groups = connected_components(likely_links(classes, percent))

    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    cells = (groups.join(sizes, "component")
             .select("component", "blocks", F.col("node").alias("doc_id"), own.alias("own"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .filter("blocks = 1 OR own != other")
             .select("doc_id", F.struct("component", F.least("own", "other").alias("low"),
                                        F.greatest("own", "other").alias("high")).alias("cell")))
    texts = documents.select(F.col("doc_id").cast("long"), "text").filter("text IS NOT NULL")
    candidates, _ = split_by_ids(texts, groups.select(F.col("node").alias("doc_id")))
    links = confirmed_links(candidates.join(cells, "doc_id"), shingle_words, percent)
    linked = connected_components(links)

    labels = (classes.select("digest", "class").join(linked, F.col("class") == F.col("node"), "left")
              .select("digest", F.coalesce("component", "class").alias("component_id")))
    return (sketched.select("doc_id", "n_shingles", "digest").join(labels, "digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
