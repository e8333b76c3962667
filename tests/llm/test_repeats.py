"""Repeated lines, near duplicates, fingerprints and neighbours against brute force."""

import random

import numpy as np

from ordertally.llm import near_duplicates, repeated_lines, spot_signatures, vector_search
from ordertally.llm.components import connected_components
from ordertally.llm.shingles import shingle_set
from tests.llm.samples import ODD_TEXTS, documents, prose


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (201, 200), (200, 201)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)} | {200: 200, 201: 200}


def test_near_duplicates_equal_all_pairs(spark):
    draw, texts = random.Random(3), list(ODD_TEXTS)
    for group in range(6):
        words = prose(50 + group, 120).split()
        for _ in range(8):
            edited = [prose(draw.random(), 1) if draw.random() < 0.015 else w for w in words]
            texts.append(" ".join(edited))
    sets = [set(shingle_set(t or "", 3).tolist()) for t in texts]
    want = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and 100 * len(a & b) >= 85 * len(a | b):
                    want[i] = want[j] = min(want[i], want[j])
    rows = near_duplicates.near_duplicates(documents(spark, texts), 3, 85).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == dict(enumerate(want))
    assert {r["doc_id"]: r["n_shingles"] for r in rows} == {i: len(s) for i, s in enumerate(sets)}


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    words = prose(9, 200).split()
    texts = [" ".join(words[:i * 8] + ["new"] + words[i * 8:]) for i in range(20)]
    rows = near_duplicates.near_duplicates(documents(spark, texts), 3, 85).collect()
    assert {r["component_id"] for r in rows} == {0}


def test_texts_that_share_a_passage_form_no_group(spark):
    shared = prose(4, 92)
    texts = [f"{shared} {prose(1_000 + i, 100)}" for i in range(400)] + [f"{shared} {prose(1_000, 99)} end"]
    classes = near_duplicates.sketches(documents(spark, texts), 3).withColumnRenamed("doc_id", "class")
    links = near_duplicates.likely_links(classes, 80).collect()
    assert {tuple(row) for row in links} == {(400, 0)}


def test_very_common_bands_are_linked_without_signatures(spark, monkeypatch):
    words = prose(9, 200).split()
    classes = near_duplicates.sketches(documents(spark, [" ".join([*words, f"end{i}"]) for i in range(30)]), 3)
    for most in (4, 4_096):
        monkeypatch.setattr(near_duplicates, "FAMILY", most)
        found = connected_components(near_duplicates.likely_links(classes.withColumnRenamed("doc_id", "class"), 80))
        assert {r["component"] for r in found.collect()} == {0} and found.count() == 30


def test_repeated_runs_of_lines(spark):
    a, b, c, d = (prose(i, 20) for i in range(4))
    one = prose(7, 60)
    texts = ["\n".join([a, b, c, "own start"]), "\n".join(["other", a, b, "", c, "end"]), "\n".join([a, b]),
             "\n".join([b, c, d]), one, f"x\n{one}\n{a}", one, None, "", "\n\n"]
    rows = {r["doc_id"]: r for r in repeated_lines.drop_repeated_lines(documents(spark, texts)).collect()}
    assert rows[1]["text"] == "other\nend" and rows[1]["deleted_lines"] == 3
    assert rows[5]["text"] == f"x\n{a}" and rows[6]["text"] == ""
    assert all(rows[i]["text"] == texts[i] for i in (0, 2, 3, 4, 7, 8, 9))
    twice = documents(spark, [one]).union(documents(spark, [one]))
    assert [r["text"] for r in repeated_lines.drop_repeated_lines(twice).collect()] == [one, one]
    assert repeated_lines.drop_repeated_lines(twice.limit(0)).count() == 0


def test_white_space_within_lines_does_not_matter(spark):
    words = prose(11, 60).split()
    tabbed = "\n".join("\t".join(words[i:i + 10]) for i in range(0, 60, 10))
    padded = "\r\n".join("  " + " \t  ".join(words[i:i + 10]) + " \f" for i in range(0, 60, 10))
    wide = "total" + " " * 60 + "sum"
    texts = [tabbed, f"x\n{tabbed}\ny  z", f"u\n \t\n{padded}\nv\t\tw", wide, f"{wide}\nend"]
    rows = {r["doc_id"]: r for r in repeated_lines.drop_repeated_lines(documents(spark, texts)).collect()}
    assert [rows[i]["deleted_lines"] for i in range(5)] == [0, 6, 6, 0, 0]
    assert rows[1]["text"] == "x\ny  z" and rows[2]["text"] == "u\n \t\nv\t\tw"
    assert all(rows[i]["text"] == texts[i] for i in (0, 3, 4))


def test_fingerprints_and_successors(spark):
    text = "the house of the old miller was on a hill and the river ran to the sea with all of his boats"
    texts = [text, text + " today", text, prose(4, 80), None, ""]
    marked = spot_signatures.with_next(spot_signatures.fingerprints(documents(spark, texts)), ["text", "signatures"])
    rows = {r["doc_id"]: r for r in marked.select(
        "*", spot_signatures.likeness(marked["signatures"], marked["next_signatures"]).alias("near")).collect()}
    assert [rows[i]["next_text"] for i in range(6)] == ["", *[t or "" for t in texts[:5]]]
    assert rows[0]["signatures"] == rows[2]["signatures"] and rows[4]["near"] == 0
    assert 0.6 < rows[2]["near"] < 1 and rows[5]["near"] == 1


def test_similar_fingerprints_equal_all_pairs(spark):
    draw, texts = random.Random(5), [None, "", "a", "b c"]
    for group in range(5):
        words = prose(80 + group, 60).split()
        texts += [" ".join(words[:draw.randint(25, 60)] + prose(draw.random(), draw.randint(1, 12)).split()) for _ in range(9)]
    texts += texts[10:12] * 2
    marked = spot_signatures.fingerprints(documents(spark, texts))
    sets = {r["doc_id"]: frozenset(r["signatures"]) for r in marked.collect()}
    first = {}
    for i in sorted(sets):
        first.setdefault(sets[i], i)
    for at_least in (0.3, 0.5, 0.8, 1.0):
        want = {(first[s], i): 1.0 for i, s in sets.items() if first[s] != i}
        want |= {(i, j): len(a & b) / len(a | b) for a, i in first.items() for b, j in first.items()
                 if i < j and len(a & b) / len(a | b) >= at_least}
        found = spot_signatures.pairs_alike(marked, at_least).collect()
        assert len(found) == len(want) and {(r["doc_id"], r["like_id"]): r["likeness"] for r in found} == want


def test_neighbours_find_nine_in_ten(spark):
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(1500, 32))
    vectors[700:720] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(2000, None), (2001, [0.0] * 32), (2002, [float("nan")] * 32), (2003, [1.0]), (2004, [None] * 32)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest(table, table.filter("vec_id % 50 = 0"), 20).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        best = [i for i in np.lexsort((np.arange(1500), -scores)) if i != query][:20]
        hits += len(set(best) & set(own.vec_id))
        assert own["rank"].tolist() == list(range(1, 21))
        assert np.allclose(own.score, scores[own.vec_id], rtol=0, atol=1e-9)
    assert len(found) == 600 and hits >= 540
    assert vector_search.nearest(table.limit(0), table, 20).count() == 0


def test_neighbours_of_uneven_length_are_found():
    draw = np.random.default_rng(8)
    vectors = draw.normal(size=(8000, 32)) * draw.lognormal(sigma=0.8, size=(8000, 1))
    centres = vector_search.fit_lists(vectors, 62)
    cell = vector_search.Cell(np.arange(8000), vectors, centres, np.linalg.qr(draw.normal(size=(32, 32)))[0])
    hits = sum(len(set(np.argsort(-(vectors @ query))[:20]) & set(cell.search(query, 20, vector_search.PROBED)[0]))
               for query in vectors[:100])
    assert hits >= 1800
