"""Ranked lexical search of a whole corpus for a set of queries.

Each task indexes its documents in segments of bounded size. A term's posting list is clustered by
the similarity of its documents, and each cluster is a block with a summary: for every term the
largest part of a score that a document of the block gets from it. A query adds up the summary for
its own terms; only if that bound can't reach the best documents so far is the block skipped, so the
ranking is exact. A segment's index covers the terms of the queries, since no others add to a score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.session import materialize

#: Entries (a term of a document) that one segment indexes.
SEGMENT = 1_000_000
#: Documents of a block, on average.
BLOCK = 64
#: Numbers of the random projection by which documents are compared.
SKETCH = 16
#: Bytes of query text that one pass over the documents searches for.
QUERY_BYTES = 16_000_000
#: Stands for a missing document id, which comes last among equals.
LAST = (1 << 63) - 1

_WORD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """ASCII letters and digits and all other characters beyond ASCII form terms; only A to Z are lower-cased."""
    return (text or "").encode("utf-8", "replace").translate(_WORD).split()


class Blocks:
    """A posting list as clusters of similar documents with their summaries."""

    def __init__(self, segment: Segment, docs: np.ndarray):
        cluster = np.zeros(len(docs), np.int64)
        if len(docs) > BLOCK:
            sketch = segment.sketches[docs]
            centres = sketch[:: BLOCK]
            for k in range(0, len(docs), 1024):
                cluster[k : k + 1024] = np.argmax(sketch[k : k + 1024] @ centres.T, axis=1)
        order = np.argsort(cluster, kind="stable")
        self.docs = docs[order]
        self.starts = np.flatnonzero(np.diff(cluster[order], prepend=-1))
        block = np.repeat(np.arange(len(self.starts)), np.diff(np.append(self.starts, len(docs))))
        at, sizes = segment.entries(self.docs)
        key = np.repeat(block, sizes) * segment.n_terms + segment.terms[at]
        order = np.argsort(key)
        key = key[order]
        first = np.flatnonzero(np.diff(key, prepend=-1))
        self.most = np.maximum.reduceat(segment.parts[at][order], first)
        self.terms = key[first] % segment.n_terms
        self.summaries = np.flatnonzero(np.diff(key[first] // segment.n_terms, prepend=-1))

    def reaching(self, query: np.ndarray, least: int) -> np.ndarray:
        """Documents of the blocks whose summary allows a score of ``least``."""
        open_ = np.add.reduceat(self.most * query[self.terms], self.summaries) >= least
        return self.docs[np.repeat(open_, np.diff(np.append(self.starts, len(self.docs))))]


class Segment:
    """An index of some documents, given as entries that follow one another document by document.

    ``parts`` are what each entry's term adds to a score for each time that a query has it.
    """

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, parts: np.ndarray, n_terms: int):
        self.ids, self.sizes, self.terms, self.parts, self.n_terms = ids, sizes, terms, parts, n_terms
        self.begins = np.cumsum(sizes) - sizes
        order = np.argsort(terms, kind="stable")
        self.owners = np.repeat(np.arange(len(ids)), sizes)[order]
        self.lists = np.append(0, np.cumsum(np.bincount(terms, minlength=n_terms)))
        self.most = np.zeros(n_terms, np.int64)
        np.maximum.at(self.most, terms, parts)
        self.blocks: dict[int, Blocks] = {}

    def entries(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the documents' entries, and how many each has."""
        sizes = self.sizes[docs]
        return np.repeat(self.begins[docs] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum()), sizes

    @cached_property
    def sketches(self) -> np.ndarray:
        """A random projection of unit length for each document; similar documents have similar ones."""
        axes = np.random.default_rng(5).standard_normal((self.n_terms, SKETCH), np.float32)
        out = np.empty((len(self.ids), SKETCH), np.float32)
        for k in range(0, len(out), 1024):
            at, sizes = self.entries(np.arange(k, min(k + 1024, len(out))))
            out[k : k + 1024] = np.add.reduceat(axes[self.terms[at]] * self.parts[at, None].astype(np.float32), np.cumsum(sizes) - sizes)
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)

    def search(self, query: np.ndarray, own: np.ndarray, best: tuple[np.ndarray, np.ndarray], top: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``top`` scores and ids among ``best`` and this segment's documents.

        ``query`` holds how often the query has each term, ``own`` the terms it has. Lists are taken from the
        largest possible part of a score down, until the rest together can't reach the best.
        """
        reach = self.most[own] * query[own]
        order = np.argsort(-reach)
        left = np.cumsum(reach[order][::-1])[::-1]
        seen = np.zeros(len(self.ids), bool)
        for term, possible in zip(own[order].tolist(), left.tolist()):
            least = int(best[0][-1]) if len(best[0]) == top else 1
            if possible < least:
                break
            if term not in self.blocks:
                self.blocks[term] = Blocks(self, self.owners[self.lists[term] : self.lists[term + 1]])
            docs = self.blocks[term].reaching(query, least)
            docs = docs[~seen[docs]]
            if len(docs):
                seen[docs] = True
                at, sizes = self.entries(docs)
                scores = np.add.reduceat(self.parts[at] * query[self.terms[at]], np.cumsum(sizes) - sizes)
                able = scores >= least
                scores, ids = np.append(best[0], scores[able]), np.append(best[1], self.ids[docs[able]])
                order = np.lexsort((ids, -scores))[:top]
                best = scores[order], ids[order]
        return best


def _segments(batches: Iterator[pa.RecordBatch], terms: dict[bytes, int], weights: np.ndarray, n_docs: int, n_all: int) -> Iterator[Segment]:
    ids: list[int] = []
    sizes: list[int] = []
    lengths: list[int] = []
    found: list[int] = []
    times: list[int] = []

    def close() -> Segment:
        tf, own = np.array(times, np.int64), np.array(found, np.int64)
        rate = 1_000_000_000 * tf // (1000 * tf + 12 * np.repeat(np.array(lengths, np.int64), sizes))
        segment = Segment(np.array(ids, np.int64), np.array(sizes, np.int64), own, weights[own] * rate, len(weights))
        for column in (ids, sizes, lengths, found, times):
            column.clear()
        return segment

    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            words = terms_of(text.as_py())
            count = Counter(words)
            if own := [(terms[w], count[w]) for w in count.keys() & terms.keys()]:
                ids.append(LAST if doc_id is None else doc_id)
                sizes.append(len(own))
                lengths.append(100 - 25 + 25 * len(words) * n_docs // n_all)
                found.extend(t for t, _ in own)
                times.extend(n for _, n in own)
            if len(found) >= SEGMENT:
                yield close()
    if found:
        yield close()


def _frequencies(docs: DataFrame, terms: dict[bytes, int]) -> tuple[np.ndarray, int, int]:
    """How many documents have each term, how many have any, and how many terms all have with repeats."""
    n = len(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n + 2, np.int64)
        for batch in batches:
            for text in batch["text"]:
                words = terms_of(text.as_py())
                total[[terms[w] for w in terms.keys() & set(words)]] += 1
                total[n:] += bool(words), len(words)
        own = np.flatnonzero(total)
        yield pa.record_batch([pa.array(own), pa.array(total[own])], ["term", "n"])

    total = np.zeros(n + 2, np.int64)
    for term, found in docs.select("text").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n")).collect():
        total[term] = found
    return total[:n], int(total[n]), int(total[n + 1])


def _search(docs: DataFrame, items: list[tuple[int, str]], top: int) -> DataFrame:
    """``item``, ``doc_id`` and ``score`` of each task's best documents for some queries (number and text)."""
    counts = [(number, Counter(terms_of(text))) for number, text in items]
    terms = {w: k for k, w in enumerate(sorted(set().union(*(c.keys() for _, c in counts))))}
    frequency, n_docs, n_all = _frequencies(docs, terms)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in frequency.tolist()], np.int64)
    queries = [(number, np.array([terms[w] for w in c], np.int64), np.array([*c.values()], np.int64)) for number, c in counts if c]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.empty(0, np.int64)
        best = {number: (none, none) for number, *_ in queries}
        query = np.zeros(len(terms), np.int64)
        for segment in _segments(batches, terms, weights, n_docs, n_all):
            for number, own, times in queries:
                query[own] = times
                best[number] = segment.search(query, own, best[number], top)
                query[own] = 0
        for number, (scores, ids) in best.items():
            if len(ids):
                yield pa.record_batch([pa.array(np.full(len(ids), number)), pa.array(ids), pa.array(scores)], ["item", "doc_id", "score"])

    return docs.mapInArrow(run, "item bigint, doc_id bigint, score bigint")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 20) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``top`` documents for each item, the highest score first.

    A term's weight falls with the number of documents that have it, and counts for less with each
    repeat and in long documents; only scores above 0 count, and equal ones rank by document id,
    a missing id last. Every row of ``docs`` is a document. Rows of one item id, also a missing one,
    are one query of all their different texts. Queries are searched in passes of bounded size.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    texts = items.groupBy("item_id").agg(F.array_join(F.sort_array(F.collect_set("text")), " ").alias("query"))
    texts = materialize(texts.select(F.monotonically_increasing_id().alias("item"), "item_id", "query"), "queries")
    passes = int((texts.agg(F.sum(F.octet_length("query"))).first()[0] or 0) // QUERY_BYTES) + 1
    found = None
    for k in range(passes):
        some = [tuple(r) for r in texts.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == k).select("item", "query").collect()]
        if some or found is None:
            best = materialize(_search(docs, some, top), "best-documents")
            found = best if found is None else found.union(best)
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    ranked = found.withColumn("rank", place).where(F.col("rank") <= top).join(texts.select("item", "item_id"), "item")
    return ranked.select("item_id", "rank", F.when(F.col("doc_id") != LAST, F.col("doc_id")).alias("doc_id"), "score")
