"""Find benchmark passages in documents by Wu-Manber search over words.

A window is ten consecutive words of a benchmark item, or the whole of a shorter item. All
windows of one length are searched together: the last two words under the cursor form a block,
the shift table says how far the nearest window end can be, and only a shift of zero leads to the
bucket of windows with this block at the end and the same first word, which are then compared
word by word. One cursor runs in each stretch of text, and numpy moves all cursors at once.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.columns import text_function

WINDOW = 10
STRETCH = 256
#: Benchmark text that is sent to the executors at a time; a larger benchmark is searched in blocks.
BLOCK_BYTES = 16_000_000
_TABLE_BITS = 20
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def words_of(text: str) -> list[bytes]:
    """Lower-cased runs of letters, digits and all characters beyond ASCII, as UTF-8."""
    return text.encode("utf-8", "replace").translate(_LOWER).split()


class Windows:
    """All windows of one length, with the tables of the search."""

    def __init__(self, windows: dict[tuple[int, ...], set[str]]):
        self.items = [sorted(items) for items in windows.values()]
        self.words = np.array(list(windows), np.int64)
        self.length = self.words.shape[1]
        self.block = min(2, self.length)
        self.shift = np.full(1 << _TABLE_BITS, self.length - self.block + 1, np.int64)
        for end in range(self.block, self.length + 1):
            np.minimum.at(self.shift, self._block(self.words, end - 1), self.length - end)
        bucket = self._bucket(self.words, self.length - 1, 0)
        self.order = np.argsort(bucket, kind="stable")
        self.buckets = bucket[self.order]

    def _block(self, words: np.ndarray, last: np.ndarray | int) -> np.ndarray:
        code = words[..., last] * 0x9E3779B1
        if self.block == 2:
            code = code + words[..., last - 1] * 0x85EBCA77
        return (code ^ code >> 15) & (1 << _TABLE_BITS) - 1

    def _bucket(self, words: np.ndarray, last: np.ndarray | int, first: np.ndarray | int) -> np.ndarray:
        return self._block(words, last) << 32 | words[..., first]

    def search(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts of all occurrences in ``words`` and the number of the window found at each."""
        at = np.arange(self.length - 1, len(words), STRETCH)
        ends = np.minimum(at + STRETCH, len(words))
        hits = []
        while len(at):
            shift = self.shift[self._block(words, at)]
            hits.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            more = at < ends
            at, ends = at[more], ends[more]
        last = np.concatenate(hits) if hits else np.empty(0, np.int64)
        first = last - self.length + 1
        bucket = self._bucket(words, last, first)
        low, high = np.searchsorted(self.buckets, bucket), np.searchsorted(self.buckets, bucket, "right")
        starts, found = [], []
        while (left := low < high).any():  # the next window of every bucket that has one
            first, low, high = first[left], low[left], high[left]
            tried = self.order[low]
            same = (words[first[:, None] + np.arange(self.length)] == self.words[tried]).all(axis=1)
            starts.append(first[same])
            found.append(tried[same])
            low = low + 1
        empty = np.empty(0, np.int64)
        return np.concatenate([empty, *starts]), np.concatenate([empty, *found])


def compile_windows(items: list[tuple[str, str]]) -> tuple[dict[bytes, int], list[Windows]]:
    """Word numbers from 1 and the windows by length, from (item id, text) pairs."""
    numbers: dict[bytes, int] = {}
    by_length: dict[int, dict[tuple[int, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        ids = [numbers.setdefault(w, len(numbers) + 1) for w in words_of(text)]
        length = min(WINDOW, len(ids))
        for i in range(len(ids) - length + 1 if ids else 0):
            by_length[length][tuple(ids[i : i + length])].add(item)
    return numbers, [Windows(windows) for windows in by_length.values()]


def _overlap(text: Column | str, items: list[tuple[str, str]]) -> Column:
    def setup():
        numbers, groups = compile_windows(items)
        kind = pa.struct([("n_words", pa.int64()), ("hits", pa.list_(pa.int32())), ("items", pa.list_(pa.string()))])

        def work(texts: list[str]) -> pa.Array:
            split = [words_of(t) for t in texts]
            # 0 is a word that no item has; one follows each text, so that no window crosses its end
            ids = np.fromiter(chain.from_iterable(map(numbers.get, chain(w, (None,)), repeat(0)) for w in split), np.int64)
            begins = np.cumsum([0, *(len(w) + 1 for w in split)])
            rows = [{"n_words": len(w), "hits": set(), "items": set()} for w in split]
            for group in groups:
                starts, found = group.search(ids)
                for row, start, k in zip(np.searchsorted(begins, starts, "right") - 1, starts, found):
                    rows[row]["hits"].update(range(start - begins[row], start - begins[row] + group.length))
                    rows[row]["items"].update(group.items[k])
            return pa.array([r | {"hits": sorted(r["hits"]), "items": sorted(r["items"])} for r in rows], kind)

        return work

    return text_function(setup, "struct<n_words:bigint,hits:array<int>,items:array<string>>")(text)


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, column: str = "benchmark_overlap") -> DataFrame:
    """Add a struct to each document: its number of words, the words hit and the items found.

    ``hits`` are the positions of words inside any occurrence of a window, ``items`` the ids, as
    text, of the items that these windows come from. A null text has no words; items without
    words or without an id are left out, and repeated ids count as one item. A benchmark over
    ``BLOCK_BYTES`` is searched block by block, so what an executor holds stays bounded.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-size // BLOCK_BYTES) or 1
    parts = []
    for k in range(n):
        block = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == k)
        parts.append(_overlap("text", [tuple(r) for r in block.collect()]))
    found = docs.withColumn("__found", F.array(*parts))
    union = lambda name: F.array_sort(F.array_distinct(F.flatten(F.transform("__found", lambda p: p[name]))))
    result = F.struct(F.col("__found")[0]["n_words"].alias("n_words"), union("hits").alias("hits"), union("items").alias("items"))
    return found.withColumn(column, result).drop("__found")
