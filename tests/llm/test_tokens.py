"""Encoding, counting and packing against the tokenizer libraries."""

import os

import numpy as np
import pytest
import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ordertally.llm import merge_replay, packing, piece_counts
from tests.llm.samples import ODD_TEXTS, documents

FOLDER = os.environ.get("TOKENIZER_DIR", "")
RANKS, MERGES, PIECES = (os.path.join(FOLDER, n) for n in
                         ("byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def library():
    ranks = merge_replay.vocabulary_of_ranks(RANKS).whole
    return tiktoken.Encoding("own", pat_str=merge_replay.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@settings(max_examples=200, deadline=None)
@given(texts=st.lists(st.text(alphabet=st.sampled_from("aabet hinrsTHE  \n\t.,'1é🙂 "), max_size=60), min_size=1))
def test_merge_replay_equals_the_library(library, texts):
    found = merge_replay.Block(merge_replay.vocabulary_of_ranks(RANKS), texts).ids()
    assert [ids.tolist() for ids in found] == [library.encode_ordinary(t) for t in texts]


def test_encode_and_decode_round_trip(spark, library):
    encoded = merge_replay.encode(documents(spark, ODD_TEXTS), RANKS)
    rows = {r["doc_id"]: r for r in merge_replay.decode(encoded, RANKS).collect()}
    for i, text in enumerate(ODD_TEXTS):
        ids = np.frombuffer(rows[i]["ids"], "<u4").tolist()
        assert ids == library.encode_ordinary(text or "")
        assert rows[i]["n_tokens"] == len(ids)
        assert rows[i]["decoded"].decode() == (text or "")


def test_counts_equal_the_library(spark):
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    rows = piece_counts.count_tokens(documents(spark, ODD_TEXTS), PIECES).collect()
    assert {r["doc_id"]: r["n_tokens"] for r in rows} == {i: len(model.encode(t or "")) for i, t in enumerate(ODD_TEXTS)}
    assert {r["score"] for r in rows} == {"kept"}


@pytest.mark.parametrize("block_bytes", [packing.BLOCK_BYTES, 100])
def test_packing_places_every_id_once(spark, block_bytes):
    tokenizer = Tokenizer.from_file(MERGES)
    rows = packing.pack(documents(spark, ODD_TEXTS).repartition(2), MERGES, block_bytes=block_bytes).toPandas()
    for i, text in enumerate(ODD_TEXTS):
        own = rows[rows.doc_id == i].sort_values("start")
        ids = np.concatenate([np.frombuffer(b, "<u4") for b in own.ids])
        assert ids.tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert own.start.tolist() == (own.length.cumsum() - own.length).tolist()
        assert set(own.doc_tokens) == {len(ids)}
    loose = 0
    for _, window in rows.sort_values("offset").groupby("sequence_id"):
        assert window.offset.tolist() == (window.length.cumsum() - window.length).tolist()
        loose += window.length.sum() != window.window.iloc[0]
    assert loose <= 2  # one per partition


def test_step_groups_balance_costs():
    costs = np.arange(64)**2
    groups = packing.step_groups(costs, 16)
    assert np.bincount(groups).tolist() == [16] * 4
    sums = np.bincount(groups, costs)
    assert sums.max() < 1.1 * sums.min()


def test_empty_tables(spark):
    empty = documents(spark, ["x"]).limit(0)
    assert merge_replay.encode(empty, RANKS).count() == 0
    assert piece_counts.count_tokens(empty, PIECES).count() == 0
    assert packing.pack(empty, MERGES).count() == 0


def test_pieces_go_to_windows_of_their_tier():
    pool = packing.Pool()
    for i in range(6_000):
        length = (40, 100, 100, 100, 400, 900)[i % 6]
        pool.add(packing.Piece(i, 0, np.zeros(length, "<u4"), length))
    made = [window for window, _ in packing.pack_pool(pool, packing.WINDOWS, last=False)]
    assert {1024, 512, 128} <= set(made) and pool.total <= packing.WAITING


def test_short_documents_are_packed_as_they_come():
    pool, held = packing.Pool(), []
    for i in range(20_000):
        pool.add(packing.Piece(i, 0, np.zeros(40, "<u4"), 40))
        if i % 1_000 == 999:
            assert all(sum(len(p.ids) for p in pieces) == window for window, pieces in packing.pack_pool(pool, packing.WINDOWS, last=False))
            held.append(pool.total)
    assert max(held) <= packing.WAITING
