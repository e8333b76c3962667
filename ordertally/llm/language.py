"""Language identification by compression.

For each language a raw zstandard dictionary is filled with excerpts of its
documents.  A text is encoded once with each dictionary, and the language whose
dictionary leaves the fewest bytes wins.  Long texts are encoded in chunks, so
that the dictionary stays in reach to the end.  Whole bytes often tie on short
texts, so a narrow lead is measured again, more finely.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertally.llm.blocks import blocks, texts_of

#: Per language, the dictionary takes one excerpt from each of so many samples ...
EXCERPTS = 96
#: ... and so many characters of each.
EXCERPT_CHARS = 1_000
CHUNK_BYTES = 4_096
#: Lead over the second language, as a share of the text's encoded size, below which a text is rejected.
MARGIN = 0.002
UNKNOWN = "und"
#: Shortest match and search strategy of an encoding.
USUAL = (3, zstandard.STRATEGY_GREEDY)
#: Those whose sizes are added up where the usual one gives a narrow lead ...
FINER = [(3, zstandard.STRATEGY_BTOPT), (4, zstandard.STRATEGY_GREEDY), (5, zstandard.STRATEGY_LAZY2), (6, zstandard.STRATEGY_GREEDY)]
#: ... over the text written so many times, since a very short one is stored as it is.
REPEATS = 4


def learn(labelled: DataFrame, excerpts: int = EXCERPTS, excerpt_chars: int = EXCERPT_CHARS) -> dict[str, bytes]:
    """Dictionary content of each value of ``lang``, the most frequent language first.

    Documents are dealt into ``excerpts`` samples by a hash of their text, and
    the document with the smallest hash of each sample gives an excerpt, from a
    place that another hash draws.  So a
    language costs at most ``excerpts * excerpt_chars`` characters, whatever
    the size of the corpus.  Rows without a language or without letters teach nothing.
    """
    place = F.xxhash64("text")
    start = F.pmod(F.hash("text"), F.greatest(F.length("text") - excerpt_chars, F.lit(0)) + 1) + 1
    found = (labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
             .select("lang", F.substring("text", start, F.lit(excerpt_chars)).alias("excerpt"), place.alias("place"))
             .groupBy("lang", F.pmod("place", F.lit(excerpts)).alias("sample"))
             .agg(F.min_by("excerpt", "place").alias("excerpt"), F.count("*").alias("documents"))
             .orderBy("lang", "sample").collect())
    seen = Counter()
    content: dict[str, bytes] = {}
    for row in found:
        seen[row["lang"]] += row["documents"]
        content[row["lang"]] = content.get(row["lang"], b"") + row["excerpt"].lower().encode() + b"\n"
    return {lang: content[lang] for lang, _ in seen.most_common()}


def _compressor(content: bytes, min_match: int, strategy: int) -> zstandard.ZstdCompressor:
    """Encodes with raw content as its dictionary; short matches count, as syllables tell languages apart."""
    settings = zstandard.ZstdCompressionParameters.from_level(
        3, min_match=min_match, strategy=strategy, search_log=4, write_content_size=False)
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)


def _sizes(text: str, compressors: list[zstandard.ZstdCompressor]) -> list[int]:
    data = text.lower().encode()
    chunks = [data[i:i + CHUNK_BYTES] for i in range(0, len(data), CHUNK_BYTES)]
    return [sum(len(c.compress(chunk)) for chunk in chunks) for c in compressors]


def _lead(sizes: np.ndarray) -> tuple[int, float]:
    """The place of the smallest size, and its lead over the second as a share of that."""
    best = int(np.argmin(sizes))
    second = float(np.min(np.delete(sizes, best), initial=2 * sizes[best]))
    return best, (second - float(sizes[best])) / second


def identify(documents: DataFrame, dictionaries: dict[str, bytes], margin: float = MARGIN) -> DataFrame:
    """Replace ``text`` by ``lang_pred``, ``score`` and ``rejected``; other columns stay.

    ``score`` is the share by which the winner beats the second language, from
    0 to 1.  A text is ``rejected`` if that lead is under ``margin``, or if it is
    null or has no letter; only the latter get ``und`` and score 0.  Columns
    of the same names are replaced.  Ties go to the language that comes first in
    ``dictionaries``.
    """
    made = ("lang_pred", "score", "rejected")
    kept = documents.drop(*made)
    schema = kept.drop("text").schema.add("lang_pred", "string").add("score", "double").add("rejected", "boolean")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = list(dictionaries)
        compressors = [_compressor(dictionaries[name], *USUAL) for name in names]
        finer = []
        for part in blocks(batches, "text", 16_000_000):
            found = []
            for text in texts_of(part, "text"):
                if not names or not any(map(str.isalpha, text)):
                    found.append((UNKNOWN, 0.0, True))
                    continue
                best, lead = _lead(np.array(_sizes(text, compressors)))
                if lead < margin:
                    finer = finer or [[_compressor(dictionaries[name], *way) for name in names] for way in FINER]
                    best, lead = _lead(np.sum([_sizes((text + "\n") * REPEATS, way) for way in finer], axis=0))
                found.append((names[best], lead, lead < margin))
            columns = zip(*found)
            part = part.drop_columns(["text"])
            for name, kind, values in zip(made, (pa.string(), pa.float64(), pa.bool_()), columns):
                part = part.append_column(name, pa.array(values, kind))
            yield part

    return kept.mapInArrow(run, schema)


def held_out(doc_id: Column) -> Column:
    """True for the third of all documents that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1
