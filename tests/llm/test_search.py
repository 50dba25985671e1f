"""Ranked search against scoring every document in Python."""

from __future__ import annotations

import random

import numpy as np
import pytest
from plain import ranked

from feedlens.llm import search

DOCS, ITEMS = "doc_id long, text string, score int, item long", "item_id string, text string, rank int"


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    rng = random.Random(4)
    words = [f"w{int(300 * rng.random() ** 3)}" for _ in range(4000)] + ["Straße", "日本", "it's", "A1-b2"]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 3, 40, 200]))) for _ in range(400)]
    return list(enumerate([None, "", " .,- ", texts[7], texts[7], texts[7] * 30, *texts]))


@pytest.mark.parametrize("segment", [search.SEGMENT, 500])
def test_ranking_equals_scoring_every_document(spark, monkeypatch, texts, segment):
    monkeypatch.setattr(search, "SEGMENT", segment)
    queries = {"a": texts[10][1], "b": "W1 w1 w2, w299", "c": texts[40][1], "d": "STRASSE Straße straße 日本", "e": "unknown", "f": "w0"}
    items = [(k, q, 1) for k, q in queries.items()] + [("a", queries["a"], 1), (None, None, 1), ("g", None, 1)]
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in texts], DOCS).repartition(3)
    got: dict[str, list] = {}
    for r in search.rank_documents(docs, spark.createDataFrame(items, ITEMS)).orderBy("item_id", "rank").collect():
        got.setdefault(r["item_id"], []).append((r["doc_id"], r["score"]))
        assert r["rank"] == len(got[r["item_id"]])
    assert got == {k: want for k, q in queries.items() if (want := ranked(texts, q))}


def test_queries_of_several_passes_and_missing_ids(spark, monkeypatch):
    monkeypatch.setattr(search, "QUERY_BYTES", 4)
    docs = spark.createDataFrame([(None, "red sea"), (3, "red sea"), (2, "blue"), (3, "red sea"), (4, "x"), (5, "y"), (6, "z")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "red"), (2, "blue"), (3, "sea"), (4, "sea blue")], "item_id long, text string")
    got = [(r["item_id"], r["rank"], r["doc_id"]) for r in search.rank_documents(docs, items, top=3).orderBy("item_id", "rank").collect()]
    assert got == [(1, 1, 3), (1, 2, 3), (1, 3, None), (2, 1, 2), (3, 1, 3), (3, 2, 3), (3, 3, None), (4, 1, 2), (4, 2, 3), (4, 3, 3)]


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([("a", "b")], "item_id string, text string")
    assert search.rank_documents(docs, items).isEmpty() and search.rank_documents(docs, items.limit(0)).isEmpty()
    assert search.rank_documents(spark.createDataFrame([(1, "b")], docs.schema), items.limit(0)).isEmpty()


def test_blocks_hold_similar_documents_and_are_skipped_only_below_their_bound():
    rng = np.random.default_rng(1)
    group = np.arange(400) // 100  # documents of a group have term 0 and ten terms of their own
    terms = np.stack([np.zeros(400, np.int64), *(1 + 10 * group + k for k in range(10))], axis=1).ravel()
    parts = rng.integers(500, 1000, len(terms))
    segment = search.Segment(np.arange(400), np.full(400, 11), terms, parts, 41)
    blocks = search.Blocks(segment, segment.owners[segment.lists[0] : segment.lists[1]])
    assert sorted(blocks.docs) == list(range(400))
    assert all(len(set(group[docs])) == 1 for docs in np.split(blocks.docs, blocks.starts[1:]))
    query = np.zeros(41, np.int64)
    query[[0, 5, 6, 7]] = 1
    scores = (parts * query[terms]).reshape(400, 11).sum(axis=1)
    for least in (500, 1500, 3000):
        reached = blocks.reaching(query, least)
        assert set(np.flatnonzero(scores >= least)) <= set(reached) and (least < 3000 or len(reached) < 200)


def test_a_document_is_projected_once_for_all_lists(monkeypatch):
    looked_up, entries = [], search.Segment.entries
    monkeypatch.setattr(search.Segment, "entries", lambda self, docs: looked_up.append(len(docs)) or entries(self, docs))
    segment = search.Segment(np.arange(200), np.full(200, 3), np.tile([0, 1, 2], 200), np.arange(1, 601), 3)
    for term in range(3):
        search.Blocks(segment, segment.owners[segment.lists[term] : segment.lists[term + 1]])
    assert sum(looked_up) == 200 + 3 * 200  # the projection, and the summaries of each list
