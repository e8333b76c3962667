"""Byte-level BPE for a whole block of texts at once, by replaying merges in rank order.

A block's distinct words are laid end to end as one sequence of byte tokens.
An inverted index lists, for every merge rank, the positions whose token pair
that merge joins.  The ranks are replayed from the lowest up; each merge
rewrites all of its positions in one step and re-indexes only the pairs that
touch them.  Texts are then read off the word table, so a word that occurs a
million times in a block is merged once.

Texts are cut into words before each single space that a non-space character
follows.  The split pattern of the vocabulary always has a boundary there, so
words can be encoded apart.
"""

from __future__ import annotations

import base64
import heapq
import json
import re
from collections.abc import Iterable, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertally.llm.blocks import blocks, texts_of

# Split pattern that belongs to the 50k byte-level vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_WORD_START = re.compile(r" (?=\S)")
_LOOSE_SPACE = re.compile(r" (?:\s|\Z)")


class Ragged:
    """Rows of different lengths in one flat array."""

    def __init__(self, flat: np.ndarray, lengths: np.ndarray):
        self.flat = flat
        self.lengths = lengths.astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def take(self, rows: np.ndarray) -> np.ndarray:
        """The given rows, concatenated."""
        lengths = self.lengths[rows]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        return self.flat[np.repeat(self.starts[rows] - (ends - lengths), lengths) + np.arange(total)]

    def sums(self, rows: "Ragged") -> np.ndarray:
        """For each row of ``rows`` (row numbers into this one), the summed lengths."""
        total = np.concatenate([[0], np.cumsum(self.lengths[rows.flat])])
        return total[rows.starts + rows.lengths] - total[rows.starts]


class Codes(dict):
    """Numbers keys in the order in which they are first looked up."""

    def __missing__(self, key):
        self[key] = code = len(self)
        return code

    def of(self, keys: Sequence) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, keys), np.int32, len(keys))


def words(text: str) -> list[str]:
    """Cut a text at every space that starts a word, and drop those spaces.

    The first word comes with a leading space, which no other word can have, to
    tell that it had none.
    """
    parts = text.split(" ")
    if _LOOSE_SPACE.search(text):
        parts = _WORD_START.split(text)
    parts[0] = " " + parts[0]
    return parts


def pieces(word: str, split: regex.Pattern) -> list[str]:
    """Cut one of the :func:`words` by the split pattern."""
    if word.isalpha():
        return [" " + word]
    if word[:-1].isalpha() and word[-1] in ".,;:!?":
        return [" " + word[:-1], word[-1]]
    return split.findall(word[1:] if word[:1] == " " else " " + word)


class Vocabulary:
    """Token bytes, the merge that joins each token pair, and how whole words are looked up.

    ``pairs`` maps ``left id * size + right id`` to the merge's rank and to
    the id it makes.  ``whole`` holds words that are tokens as they stand,
    whatever the merges would give; it is empty for vocabularies without that
    rule.  ``special`` maps strings that are cut out of a text first to their ids.
    """

    def __init__(self, tokens: list[bytes], pairs: dict[tuple[int, int], tuple[int, int]],
                 whole: dict[bytes, int], special: dict[str, int]):
        self.tokens = Ragged(np.frombuffer(b"".join(tokens), np.uint8), np.array([len(t) for t in tokens]))
        self.size = len(tokens)
        self.whole = whole
        self.special = special
        self.special_split = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        single = {t: i for i, t in enumerate(tokens) if len(t) == 1}
        self.byte_ids = np.array([single[bytes([b])] for b in range(256)], np.int32)
        keys = np.array([a * self.size + b for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        made = np.array(list(pairs.values()), np.int64)[order]
        self.ranks = np.append(made[:, 0], -1).astype(np.int32)
        self.made = np.zeros(int(self.ranks.max()) + 1, np.int32)
        self.made[made[:, 0]] = made[:, 1]
        self.split = regex.compile(SPLIT_PATTERN)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge that joins each pair, or -1."""
        key = left.astype(np.int64) * self.size + right
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.ranks[at], np.int32(-1))


def _byte_letters() -> dict[str, int]:
    """Printable letters that stand for bytes in the vocabulary's JSON file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def vocabulary_of_ranks(path: str) -> Vocabulary:
    """Read a file of base64 tokens and ranks.  A pair joins if its joined bytes are a token."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    pairs = {}
    for token, rank in ranks.items():
        for cut in range(1, len(token)):
            left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
            if left is not None and right is not None:
                pairs[left, right] = rank, rank
    return Vocabulary(tokens, pairs, ranks, {})


@lru_cache(maxsize=2)
def vocabulary_of_merges(path: str) -> Vocabulary:
    """Read a tokenizer's JSON file: its merges in order, and its special tokens."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    letters = _byte_letters()
    special = {t["content"]: t["id"] for t in stored["added_tokens"]}
    ids = stored["model"]["vocab"]
    tokens = [b""] * (max([*ids.values(), *special.values()]) + 1)
    for token, number in ids.items():
        tokens[number] = token.encode() if token in special else bytes(letters[c] for c in token)
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in stored["model"]["merges"]]
    pairs = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(merges)}
    return Vocabulary(tokens, pairs, {}, special)


def replay(vocabulary: Vocabulary, symbols: np.ndarray, lengths: np.ndarray) -> Ragged:
    """Apply every merge, in rank order, to words laid end to end.

    ``symbols`` holds the byte tokens of all words, ``lengths`` the bytes of
    each word.  Returns the token ids of each word.
    """
    size = len(symbols)
    if not size:
        return Ragged(symbols, lengths)
    token = np.append(symbols, np.int32(-1))
    ends = np.cumsum(lengths)
    following = np.arange(1, size + 2, dtype=np.int32)
    following[ends[lengths > 0] - 1] = size
    following[size] = size
    previous = np.arange(-1, size, dtype=np.int32)
    previous[(ends - lengths)[lengths > 0]] = size
    previous[size] = size
    # The rank at each position is that of the pair it starts; -1 if none joins it.
    rank = np.full(size + 1, -1, np.int32)
    inner = np.flatnonzero(following[:size] < size)
    rank[inner] = vocabulary.rank(token[inner], token[inner + 1])

    index: dict[int, list[np.ndarray]] = {}
    heap: list[int] = []

    def add(positions: np.ndarray) -> None:
        """Index positions by the rank of the pair that starts there."""
        ranks = rank[positions]
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        starts = np.flatnonzero(np.diff(ranks, prepend=-1))
        for value, start, end in zip(ranks[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(ranks)]):
            if value in index:
                index[value].append(positions[start:end])
            else:
                index[value] = [positions[start:end]]
                heapq.heappush(heap, value)

    add(np.flatnonzero(rank >= 0))
    while heap:
        now = heapq.heappop(heap)
        lists = index.pop(now)
        at = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
        at = at[rank[at] == now]
        right = following[at]
        if len(at) > 1 and (token[at[0]] == token[right[0]] or np.any(right[:-1] == at[1:])):
            # In a run such as "aaa" pairs overlap; the leftmost of two goes first.
            run = np.cumsum(np.append(True, right[:-1] != at[1:]))
            first = np.searchsorted(run, run)
            at = at[(np.arange(len(at)) - first) % 2 == 0]
            right = following[at]
        if not len(at):
            continue
        after = following[right]
        token[at] = vocabulary.made[now]
        token[right] = -1
        rank[right] = -1
        following[at] = after
        previous[after] = at
        previous[size] = size
        before = previous[at]
        touched = np.concatenate([before, at])
        touched = touched[touched < size]
        left_of = token[touched]
        right_of = token[following[touched]]
        fresh = np.where((right_of >= 0) & (left_of >= 0), vocabulary.rank(left_of, right_of), np.int32(-1))
        rank[touched] = fresh
        touched = touched[fresh >= 0]
        if len(touched):
            add(touched)
    alive = token[:size] >= 0
    kept = np.concatenate([[0], np.cumsum(alive)])
    return Ragged(token[:size][alive], kept[ends] - kept[ends - lengths])


class Block:
    """The ids of several texts, read off a table of their distinct words."""

    def __init__(self, vocabulary: Vocabulary, texts: Iterable[str]):
        codes = Codes()
        self.texts = []
        for text in texts:
            if vocabulary.special_split is None:
                found = words(text)
            else:
                found = []
                for i, part in enumerate(vocabulary.special_split.split(text)):
                    found += [(part,)] if i % 2 else words(part)
            self.texts.append(codes.of(found))
        distinct = Codes()
        parts = [[word] if isinstance(word, tuple) else pieces(word, vocabulary.split) for word in codes]
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        of_words = Ragged(distinct.of(list(chain.from_iterable(parts))), lengths)
        del codes, parts
        ids = self._encode(vocabulary, list(distinct))
        self.words = Ragged(ids.take(of_words.flat), ids.sums(of_words))

    @staticmethod
    def _encode(vocabulary: Vocabulary, distinct: list) -> Ragged:
        """Ids of each distinct piece: known outright, or found by merging."""
        encoded = [b"" if isinstance(piece, tuple) else piece.encode("utf-8", "replace") for piece in distinct]
        known = {i: vocabulary.special[piece[0]] for i, piece in enumerate(distinct) if isinstance(piece, tuple)}
        if vocabulary.whole:
            find = vocabulary.whole.get
            known |= {i: number for i, piece in enumerate(encoded) if (number := find(piece)) is not None}
            encoded = [b"" if i in known else piece for i, piece in enumerate(encoded)]
        symbols = vocabulary.byte_ids[np.frombuffer(b"".join(encoded), np.uint8)]
        merged = replay(vocabulary, symbols, np.fromiter(map(len, encoded), np.int64, len(encoded)))
        if not known:
            return merged
        at = np.fromiter(known, np.int64, len(known))
        lengths = merged.lengths.copy()
        lengths[at] = 1
        flat = np.empty(int(lengths.sum()), np.int32)
        starts = np.cumsum(lengths) - lengths
        single = np.zeros(len(flat), bool)
        single[starts[at]] = True
        flat[starts[at]] = list(known.values())
        flat[~single] = merged.flat
        return Ragged(flat, lengths)

    def ids(self) -> Iterable[np.ndarray]:
        """Token ids of each text, in order."""
        return (self.words.take(text) for text in self.texts)


#: Bytes of text whose words are merged together; a task's memory follows this bound.
BLOCK_BYTES = 4_000_000


def encode(documents: DataFrame, rank_file: str, decoded: bool = False) -> DataFrame:
    """Token ids of every text: ``doc_id``, ``n_tokens`` and ``ids`` (unsigned little-endian 32-bit).

    ``rank_file`` holds base64 tokens with their ranks and is read on each
    executor.  A null or empty text has no ids.  No special tokens are
    looked for or added.  Other columns are dropped; repeated rows are encoded
    each for itself.  With ``decoded``, the ids are turned back in the same pass, as
    :func:`decode` does it.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        vocabulary = vocabulary_of_ranks(rank_file)
        for part in blocks(batches, "text", BLOCK_BYTES):
            ids = [row.astype("<u4") for row in Block(vocabulary, texts_of(part, "text")).ids()]
            encoded = pa.record_batch({"doc_id": part.column("doc_id"), "n_tokens": pa.array(map(len, ids), pa.int64()),
                                       "ids": pa.array([row.tobytes() for row in ids], pa.binary())})
            yield _with_decoded(encoded, vocabulary) if decoded else encoded

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids binary" + ", decoded binary" * decoded)


def _with_decoded(encoded: pa.RecordBatch, vocabulary: Vocabulary) -> pa.RecordBatch:
    """Add the bytes that ``ids`` stand for."""
    decoded = [vocabulary.tokens.take(np.frombuffer(ids or b"", "<u4")).tobytes() for ids in encoded.column("ids").to_pylist()]
    return encoded.append_column("decoded", pa.array(decoded, pa.binary()))


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Add ``decoded``, the bytes that the tokens in ``ids`` stand for, to the columns of ``encoded``."""
    schema = encoded.drop("decoded").schema.add("decoded", "binary")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for part in blocks(batches, "ids", BLOCK_BYTES):
            yield _with_decoded(part, vocabulary_of_ranks(rank_file))

    return encoded.drop("decoded").mapInArrow(run, schema)
