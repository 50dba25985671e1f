"""Groups of near-duplicate documents by consistent weighted sampling.

A document is a set of five-word shingles with TF-IDF weights: they grow with the logarithm of how
often the text has the shingle, and with the rarity of its words. Improved consistent weighted sampling draws shingles so that
two documents draw the same one with a probability equal to their weighted Jaccard similarity.
Bands of samples bring similar documents into one bucket, and every link is verified on the whole
texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.columns import slices, text_function
from feedlens.llm.components import components
from feedlens.llm.words import MIX, word_hashes
from feedlens.session import materialize

SHINGLE = 5
SIMILAR = 0.8
#: Of two documents that are 0.8 similar, one in 5,000 pairs shares none of the bands.
BANDS, ROWS = 12, 3
#: Members of a bucket whose sketches one task compares with as many others at a time.
BLOCK = 2048
#: Equal samples from which a pair is verified. Of two documents that are 0.8 similar, one in 2,500 pairs has fewer.
ALIKE = 20
#: Shingles are also dealt into this many cells by hash, and a sketch keeps one byte of each cell's least.
PLACES = 1024
#: Share of equal cells from which a pair is verified: four standard deviations below ``SIMILAR``.
CLOSE = 0.75
#: Word frequencies are counted in this many cells by a hash of the word, so their table never grows.
CELLS = 1 << 14
#: Sets of random variables that the sampler draws from.
VARIABLES = 1 << 16
#: How much a shingle's weight depends on its frequency in the text and on the rarity of its words.
#: Low, so that a repeated passage or a few odd words don't outweigh the rest of a text.
RARITY = 0.1


def word_rarity(texts: DataFrame) -> np.ndarray:
    """For each cell, a weight from 0 to 1: the inverse document frequency of its words, scaled.

    Tasks count the documents of each cell for themselves, so they pass on ``CELLS`` rows at most.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, np.int64)
        for batch in batches:
            for part in slices(batch["text"]):
                hashes, sizes = word_hashes([t or "" for t in part.to_pylist()])
                once = np.sort(np.repeat(np.arange(len(sizes)), sizes) * CELLS + (hashes % np.uint64(CELLS)).view(np.int64))
                once = once[np.append(True, once[1:] != once[:-1])[: len(once)]]
                total += np.bincount(once % CELLS, minlength=CELLS)
        cells = np.flatnonzero(total)
        yield pa.record_batch([pa.array(cells), pa.array(total[cells])], ["cell", "n"])

    counts = texts.select("text").mapInArrow(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    frequency = np.zeros(CELLS)
    for cell, n in counts:
        frequency[cell] = n
    idf = np.log((1 + frequency.max()) / (1 + frequency))
    return (idf / max(idf.max(), 1e-9)).astype(np.float32)


def weighted_shingles(texts: list[str], rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of all texts, text after text, their weights, and how many each text has.

    A shingle is a hash of 48 bits. A text of fewer words than ``SHINGLE`` has one, of all its words.
    """
    hashes, sizes = word_hashes(texts)
    owner = np.repeat(np.arange(len(texts)), sizes)
    rare = rarity[(hashes % np.uint64(CELLS)).view(np.int64)]
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(hashes))  # words from here to the end of the text
    begins = np.flatnonzero((left >= SHINGLE) | (left == np.repeat(sizes, sizes)))
    shingles, weight = np.zeros(len(begins), np.uint64), np.zeros(len(begins), np.float32)
    span = np.minimum(left[begins], SHINGLE)
    for k in range(SHINGLE):
        inside = k < span
        at = np.where(inside, begins + k, begins)
        shingles = np.where(inside, (shingles ^ hashes[at]) * MIX, shingles)
        shingles ^= shingles >> np.uint64(29)
        weight += np.where(inside, rare[at], 0) / span
    key = owner[begins].astype(np.uint64) << np.uint64(48) | shingles >> np.uint64(16)
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
    count = np.diff(np.append(first, len(key))).astype(np.float32)
    weights = (1 - RARITY + RARITY * weight[order[first]]) * (1 + RARITY * np.log(count))
    key = key[first]
    return key & np.uint64((1 << 48) - 1), weights, np.bincount((key >> np.uint64(48)).view(np.int64), minlength=len(texts))


def similarity(a: tuple[np.ndarray, ...], b: tuple[np.ndarray, ...]) -> float:
    """Weighted Jaccard: the sum of the smaller weights over the sum of the larger ones."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = float(np.minimum(a[1][i], b[1][j]).sum())
    whole = float(a[1].sum() + b[1].sum()) - shared
    return shared / whole if whole else 1.0


class Sampler:
    """Improved consistent weighted sampling with random variables looked up by hash."""

    def __init__(self, samples: int = BANDS * ROWS):
        rng = np.random.default_rng(7)
        self.step = rng.gamma(2, 1, VARIABLES).astype(np.float32)
        self.per_step = 1 / self.step
        self.offset = rng.random(VARIABLES, np.float32)
        self.cost = np.log(rng.gamma(2, 1, VARIABLES)).astype(np.float32)
        self.keys = rng.integers(1, 1 << 63, samples, np.uint64) | np.uint64(1)

    def draw(self, shingles: np.ndarray, weights: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """A row of samples for each of the sets that begin at ``starts``; none may be empty."""
        log_weight, place = np.log(weights), np.arange(len(shingles), dtype=np.int64)
        out = np.empty((len(starts), len(self.keys)), np.uint64)
        for k, key in enumerate(self.keys):
            i = ((shingles * key) >> np.uint64(48)).view(np.int64)
            step, offset = self.step[i], self.offset[i]
            level = np.floor(log_weight * self.per_step[i] + offset)
            cost = self.cost[i] - step * (level - offset + 1)
            order = cost.view(np.int32)
            order = order ^ (order >> 31 & 0x7FFFFFFF)  # sorts as the floats do
            least = np.minimum.reduceat(order.astype(np.int64) << 32 | place, starts) & 0xFFFFFFFF
            out[:, k] = shingles[least] + level[least].astype(np.int64).astype(np.uint64) * MIX
        return out


def signature(text: Column | str, rarity: np.ndarray) -> Column:
    """The keys of each whole text's ``bands`` and a ``sketch``, one byte for each sample and cell; no keys without words."""

    def setup():
        sampler = Sampler()

        def work(texts: list[str]) -> pa.Array:
            shingles, weights, sizes = weighted_shingles(texts, rarity)
            full = np.flatnonzero(sizes)
            rows: list[np.ndarray | list] = [[]] * len(texts)
            sketches = [b""] * len(texts)
            if len(full):
                drawn = sampler.draw(shingles, weights, (np.cumsum(sizes) - sizes)[full])
                keys = np.zeros((len(full), BANDS), np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)
                for r in range(ROWS):
                    keys = (keys ^ drawn[:, r::ROWS]) * MIX
                    keys ^= keys >> np.uint64(31)
                cells = np.repeat(np.arange(len(texts)), sizes) * PLACES + (shingles * np.uint64(PLACES) >> np.uint64(48)).view(np.int64)
                least = np.flatnonzero(np.append(True, cells[1:] != cells[:-1]))  # shingles are sorted within a text
                places = np.zeros((len(texts), PLACES), np.uint8)
                places.reshape(-1)[cells[least]] = shingles[least] % np.uint64(255) + np.uint64(1)
                sketch = np.hstack([(drawn * MIX >> np.uint64(56)).astype(np.uint8), places[full]])
                for k, row, one in zip(full, keys.view(np.int64), sketch):
                    rows[k], sketches[k] = row, one.tobytes()
            return pa.StructArray.from_arrays([pa.array(rows, pa.list_(pa.int64())), pa.array(sketches, pa.binary())], ["bands", "sketch"])

        return work

    return text_function(setup, "struct<bands: array<bigint>, sketch: binary>")(text)


def _similar(a: Column | str, b: Column | str, rarity: np.ndarray) -> Column:
    def judge(left: list[str], right: list[str]) -> list[bool]:
        texts = list(dict.fromkeys(left + right))  # a text mostly occurs in many pairs
        shingles, weights, sizes = weighted_shingles(texts, rarity)
        cuts = np.cumsum(sizes)[:-1]
        known = dict(zip(texts, zip(np.split(shingles, cuts), np.split(weights, cuts))))
        return [similarity(known[x], known[y]) >= SIMILAR for x, y in zip(left, right)]

    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for left, right in batches:
            out: list[bool] = []
            for part in slices(left):
                for few in slices(right.slice(len(out), len(part))):
                    out += judge(left.slice(len(out), len(few)).to_pylist(), few.to_pylist())
            yield pa.array(out, pa.bool_())

    run.__annotations__ = {"batches": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "boolean").asNondeterministic()(a, b)


def _verify(pairs: DataFrame, texts: DataFrame, rarity: np.ndarray) -> DataFrame:
    """The pairs ``a``, ``b`` of digests with the column ``similar``, judged on the whole texts."""
    sides = pairs.join(texts.select(F.col("digest").alias("a"), F.col("text").alias("a_text")), "a")
    sides = sides.join(texts.select(F.col("digest").alias("b"), F.col("text").alias("b_text")), "b")
    return materialize(sides.select("a", "b", _similar("a_text", "b_text", rarity).alias("similar")), "links")


def _look_alike(sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Places of the ``others`` with ``ALIKE`` equal samples and a share of ``CLOSE`` equal cells."""
    samples = BANDS * ROWS
    near = np.flatnonzero(np.count_nonzero(others[:, :samples] == sketch[:samples], axis=1) >= ALIKE)
    cells, own = others[near, samples:], sketch[samples:]
    equal = np.count_nonzero((cells == own) & (own > 0), axis=1)
    return near[equal >= CLOSE * np.count_nonzero(cells | own, axis=1)]


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs between two blocks of a bucket that look alike but have no common class yet.

    A pair that shares several buckets comes from the first of its common bands only.
    """
    for batch in batches:
        found: tuple[list[str], list[str]] = ([], [])
        for band, left, right in zip(batch["band"].to_pylist(), batch["left"], batch["right"]):
            sides, keys = [], []
            for block in (left.values, right.values):
                sketches = np.frombuffer(b"".join(block.field("sketch").to_pylist()), np.uint8)
                sides.append((block.field("digest").to_pylist(), block.field("class_id").to_numpy(), sketches.reshape(len(block), -1)))
                keys.append(block.field("bands").flatten().to_numpy().reshape(len(block), -1))
            (a, a_class, a_sketch), (b, b_class, b_sketch) = sides
            for one in np.unique(a_class):
                x, y = np.flatnonzero(a_class == one), np.flatnonzero(b_class != one)
                if len(x) <= len(y):
                    pairs = [(i, j) for i in x for j in y[_look_alike(a_sketch[i], b_sketch[y])]]
                else:
                    pairs = [(i, j) for j in y for i in x[_look_alike(b_sketch[j], a_sketch[x])]]
                if pairs:
                    i, j = np.array(pairs).T
                    common = np.argmax(keys[0][i] == keys[1][j], axis=1)
                    here = keys[0][i, common] == band
                    found[0].extend(a[k] for k in i[here])
                    found[1].extend(b[k] for k in j[here])
        yield pa.record_batch([pa.array(side, pa.string()) for side in found], ["a", "b"])


def _across_classes(members: DataFrame, classes: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of digests that share a bucket and look alike, but are in different classes.

    Buckets are cut into blocks of about ``BLOCK`` members, and each task takes two blocks of one
    bucket, so neither a task nor the rows between tasks grow with the largest bucket's pairs.
    """
    members = members.join(classes, "digest")
    mixed = members.groupBy("band").agg(F.count("*").alias("n"), F.min("class_id").alias("least"), F.max("class_id").alias("most"))
    members = members.join(mixed.where("least != most").select("band", "n"), "band")
    members = members.join(sketches, "digest")
    block = F.pmod(F.xxhash64("digest"), F.ceil(F.col("n") / BLOCK)).alias("block")
    blocks = members.groupBy("band", block).agg(F.collect_list(F.struct("digest", "class_id", "bands", "sketch")).alias("left"))
    blocks = materialize(blocks, "blocks")
    others = blocks.withColumnsRenamed({"block": "other", "left": "right"})
    found = blocks.join(others, "band").where("block <= other").select("band", "left", "right").mapInArrow(_alike, "a string, b string")
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest id among the document and all it is linked to.

    Equal texts, null counting as empty, are one class whatever their length; other texts are
    linked by a similarity of ``SIMILAR``. In each bucket the texts are first compared with its
    leader, the one that most other buckets of the same texts share, as the original of many edited
    copies does. That joins most of a large group at little cost. Then all pairs of a bucket
    that are still in different classes are compared by their sketches, and those alike are verified,
    so no link between two classes is left out for the size of a bucket.
    Rows without an id are left out. An id that occurs with several texts gets its smallest class.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where("doc_id is not null")
    rarity = word_rarity(docs)
    signed = docs.select("doc_id", F.md5(F.col("text").cast("binary")).alias("digest"), signature("text", rarity).alias("signature"))
    signed = materialize(signed.select("doc_id", "digest", "signature.*"), "signatures")
    first = signed.groupBy("digest").agg(F.min("doc_id").alias("first"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch"))
    names = first.select("digest", "first")
    buckets = first.select("digest", F.explode("bands").alias("band"))
    sizes = buckets.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = buckets.join(sizes, "band")
    known = members.groupBy("digest").agg(F.sum("n").alias("weight"))
    members = materialize(members.join(known, "digest").select("band", "digest", "weight"), "buckets")
    texts = docs.withColumn("digest", F.md5(F.col("text").cast("binary"))).join(members.select("digest").distinct(), "digest", "left_semi")
    texts = materialize(texts.groupBy("digest").agg(F.first("text").alias("text")), "bucket-texts")

    def classes(links: DataFrame) -> DataFrame:
        ends = links.join(names.withColumnsRenamed({"digest": "a", "first": "x"}), "a").join(names.withColumnsRenamed({"digest": "b", "first": "y"}), "b")
        linked = components(ends.where("x != y").select(F.col("x").alias("a"), F.col("y").alias("b")))
        return names.join(linked, F.col("first") == F.col("node"), "left").select("digest", F.coalesce("component", "first").alias("class_id"))

    leaders = members.groupBy("band").agg(F.max(F.struct("weight", "digest"))["digest"].alias("a"))
    led = members.join(leaders, "band").where("digest != a").select("a", F.col("digest").alias("b")).distinct()
    compared = _verify(led, texts, rarity)
    links = compared.where("similar").select("a", "b")
    done = compared.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    rest = _across_classes(members.select("band", "digest"), classes(links), first.select("digest", "bands", "sketch")).join(done, ["a", "b"], "left_anti")
    links = links.union(_verify(rest, texts, rarity).where("similar").select("a", "b"))
    return signed.select("doc_id", "digest").join(classes(links), "digest").groupBy("doc_id").agg(F.min("class_id").alias("class_id"))
