"""Token counts of a corpus without making token ids.

A subword model whose pieces hold a space only at their front never joins two
words, so a text has as many tokens as its words together.  Each distinct word
of a block of texts is run through the model once; the counts are joined to
every text's word frequencies and summed.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from ordertally.llm.blocks import blocks, texts_of
from ordertally.llm.merge_replay import Codes

#: The model writes a space as this letter, and reads the letter as a space.
SPACE = "▁"
#: Bytes of text that share one table of distinct words.
BLOCK_BYTES = 16_000_000

_WORD = re.compile(f"[ {SPACE}]+[^ {SPACE}]*")


@lru_cache(maxsize=2)
def _model(path: str) -> sentencepiece.SentencePieceProcessor:
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    crossing = re.compile(f"[^{SPACE}]{SPACE}|\n.|.\n", re.S)
    if any(crossing.search(model.id_to_piece(i)) for i in range(model.get_piece_size())):
        raise ValueError(f"{path} has pieces that run across words, so words can't be counted apart")
    return model


def words(text: str) -> list[str]:
    """Cut a text into words, each without the one space that the model puts before it."""
    if not text:
        return []
    if "  " in text or SPACE in text or text[0] == " " or text[-1] == " ":
        return [word[1:] for word in _WORD.findall(" " + text)]
    return text.split(" ")


def _pieces(model: sentencepiece.SentencePieceProcessor, distinct: list[str]) -> np.ndarray:
    """Tokens of each word.  The line break before a word keeps the model's own leading space off it."""
    alone = len(model.encode("\n"))
    found = np.empty(len(distinct), np.int64)
    for start in range(0, len(distinct), 10_000):
        ids = model.encode(["\n " + word for word in distinct[start:start + 10_000]], num_threads=1)
        found[start:start + len(ids)] = [len(row) - alone for row in ids]
    return found


def count_tokens(documents: DataFrame, model_file: str) -> DataFrame:
    """Replace ``text`` by ``n_tokens``, the tokens that the model in ``model_file`` gives it.

    All other columns stay; one that is named ``n_tokens`` is replaced.  A null
    or empty text has no tokens.  Begin and end tokens are not counted, and the
    names of special tokens inside a text count as ordinary text.
    """
    kept = documents.drop("n_tokens")
    schema = kept.drop("text").schema.add("n_tokens", "long")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        model = _model(model_file)
        for part in blocks(batches, "text", BLOCK_BYTES):
            codes = Codes()
            frequencies = [np.unique(codes.of(words(text)), return_counts=True) for text in texts_of(part, "text")]
            pieces = _pieces(model, list(codes))
            totals = [int(pieces[word] @ times) for word, times in frequencies]
            yield part.drop_columns(["text"]).append_column("n_tokens", pa.array(totals, pa.int64()))

    return kept.mapInArrow(run, schema)
