"""Codebooks and codes against Lloyd's rounds on one machine."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordertally.llm import vector_codes as V

SCHEMA = "vec_id long, embedding array<float>, code string"


def plain_rounds(vectors, positions=8, entries=16, rounds=6):
    """Codebooks, codes and errors with every part held in one array."""
    whole = np.floor(np.array(vectors, np.float32).astype(float) * 4096).astype(int).reshape(len(vectors), positions, -1)
    books = [whole[:entries, p].copy() for p in range(positions)]

    def assigned(p):
        far = ((whole[:, p, None] - books[p][None]) ** 2).sum(axis=2)
        return far.argmin(axis=1), far.min(axis=1)

    for _ in range(rounds):
        for p in range(positions):
            own, _ = assigned(p)
            books[p] = np.array([whole[own == e, p].sum(axis=0) // (own == e).sum() if (own == e).any() else books[p][e]
                                 for e in range(len(books[p]))])
    found = [assigned(p) for p in range(positions)]
    return np.array(books), ["".join(f"{own[i]:02x}" for own, _ in found) for i in range(len(vectors))], sum(far for _, far in found)


@pytest.mark.parametrize("size, owner_vectors", [(700, 100_000), (700, 90), (5, 100_000)])
def test_codes_equal_plain_rounds(spark, size, owner_vectors):
    draw = np.random.default_rng(3)
    vectors = draw.normal(0, 0.4, (size, 16)).astype(np.float32)
    vectors[size // 2:] = vectors[size // 2]  # half of all rows are copies, so entries stay unused and ties occur
    odd = [(-3, None, None), (-2, [], None), (-1, [float("nan")] * 16, None), (-4, [None] * 16, None), (-5, [float("-inf")] * 16, None)]
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)] + odd
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    books = V.learn(frame, owner_vectors=owner_vectors)
    expected, codes, errors = plain_rounds(vectors)
    assert np.array_equal(books, expected)
    found = {r["vec_id"]: (r["code"], r["error"]) for r in V.encode(frame, books).collect()}
    assert found == {i: (codes[i], errors[i]) for i in range(size)}


def test_empty_and_unusable_tables(spark):
    empty = spark.createDataFrame([(1, None, "x")], SCHEMA)
    books = V.learn(empty)
    assert books.shape[:2] == (8, 0) and V.encode(empty, books).count() == 0
    uneven = spark.createDataFrame([(1, [1.0] * 8, "x"), (2, [1.0] * 16, "x")], SCHEMA)
    with pytest.raises(Exception, match="one length"):
        V.learn(uneven)
