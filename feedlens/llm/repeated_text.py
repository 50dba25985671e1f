"""Remove text that an earlier document already has, byte for byte.

A suffix array of a corpus finds every long repeat, but one entry for each byte is many times the
size of the text. This index samples suffixes instead: of the ``LENGTH - GRAM + 1`` short strings
in each window of ``LENGTH`` bytes, the one with the smallest hash is its anchor. Equal windows
have equal anchors wherever they stand, so no repeat is missed. Neighbouring windows that share
their anchor form a run, and a run is one entry.

Each batch of documents gets a sorted array of its entries. The index is split by anchor into
shards, and a shard is a family of sorted arrays whose sizes grow geometrically: a new array joins
as the smallest, and arrays of like size are merged. The merge scan finds the entries that both
have; the document with the smaller id keeps the text. Runs that share an anchor and the bytes on
one side of it, but differ at an edge, are settled the same way, window by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.columns import slices
from feedlens.session import materialize

LENGTH, GRAM = 50, 16
#: Every window has this many bytes to the left or to the right of its anchor.
FLANK = (LENGTH - GRAM) // 2
#: Index entries of one shard, on average. A task needs about 150 bytes for each while it merges.
SHARD = 1_000_000
#: Text bytes for one entry of a whole text; in random text half the windows of an anchor fit between two.
ENTRY_BYTES = (LENGTH - GRAM + 2) // 2

_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(2).integers(1, 1 << 63, 256, np.uint64)
_MIX = np.uint64(0xD6E8FEB86659FD93)
#: Bytes that are hashed together.
_BLOCK = 1 << 20
#: Of a hash and a place in a block, the bits that hold the place.
_PLACE = np.uint64((1 << 24) - 1)
#: An entry: hashes of its anchor, of its whole text and of the bytes on each side of the anchor (0 where the run
#: doesn't reach so far), its document, its first window and how many it has.
_ENTRY = np.dtype([("shard", np.uint32), ("anchor", np.uint32), ("code", np.uint64), ("left", np.uint16), ("right", np.uint16), ("doc", np.int64), ("row", np.int64), ("start", np.int32), ("n", np.int32)])
_PARTS = ("anchor", "code", "left", "right", "step", "n", "doc", "row", "size")
_PACKED = "shard int, settled boolean, " + ", ".join(f"{c} binary" for c in _PARTS)
_FOUND = "doc bigint, row bigint, start int, n int, settled boolean"


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ hashes >> np.uint64(32)) * _MIX
    return hashes ^ hashes >> np.uint64(29)


def _join(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Hashes of strings of two parts, from those of the first and of the second, ``size`` bytes long."""
    return a[: len(b)] * np.uint64(pow(_BASE, size, 1 << 64)) + b


def _window_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all strings of ``GRAM`` and of ``LENGTH`` bytes, by their first byte."""
    by_size = {1: _VALUES[data]}
    for size in (2, 4, 8, 16):
        half = by_size[size // 2]
        by_size[size] = _join(half, half[size // 2 :], size // 2)
    gram = by_size[16]
    long = _join(_join(gram, gram[16:], 16), gram[32:], 16)
    return _mixed(gram), _mixed(_join(long, by_size[2][48:], 2))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[: len(values) - (width - size)], values[width - size :])


def _entries(data: list[bytes], docs: np.ndarray, rows: np.ndarray, offsets: np.ndarray, single: bool) -> np.ndarray:
    """The runs of windows in all strings, or each window by itself; ``offsets`` are the strings' places in their texts."""
    sizes = np.array([len(d) for d in data], np.int64)
    begins = np.cumsum(sizes) - sizes
    inside = np.ones(int(sizes.sum()), bool)
    for begin, size in zip(begins, sizes):
        inside[max(begin, begin + size - LENGTH + 1) : begin + size] = False
    windows = np.flatnonzero(inside)
    if not len(windows):
        return np.empty(0, _ENTRY)
    gram, long = _window_hashes(np.frombuffer(b"".join(data), np.uint8))
    out = np.zeros(len(windows), _ENTRY)
    if single:
        first, count, anchor, text = np.arange(len(windows)), 1, long[windows], long[windows]
    else:
        at = (_least(gram & ~_PLACE | np.arange(len(gram), dtype=np.uint64), LENGTH - GRAM + 1)[windows] & _PLACE).view(np.int64)
        first = np.flatnonzero(np.append(True, (at[1:] != at[:-1]) | (windows[1:] != windows[:-1] + 1)))
        count = np.diff(np.append(first, len(windows)))
        begin, at = windows[first], at[first]
        end = begin + count - 1
        anchor, text = gram[at], _mixed(long[begin] * np.uint64(3) + long[end] + count.astype(np.uint64))
        out = out[: len(first)]
        for side, reaches, place in (("left", begin <= at - FLANK, at - FLANK), ("right", end >= at - FLANK, at + FLANK)):
            out[side] = np.where(reaches, gram[np.clip(place, 0, len(gram) - 1)] >> np.uint64(48) | np.uint64(1), 0)
    owner = np.searchsorted(begins + sizes, windows[first], "right")
    out["shard"], out["anchor"], out["code"] = anchor & np.uint64(0xFFFFFFFF), anchor >> np.uint64(32), text
    out["doc"], out["row"], out["n"] = docs[owner], rows[owner], count
    out["start"] = windows[first] - begins[owner] + offsets[owner]
    return out


def _blocks(texts: list[tuple[bytes, int, int, list[dict] | None]]) -> Iterator[np.ndarray]:
    """Entries of whole texts, or of the windows of given runs, from strings of bounded size.

    A text longer than a block is cut into strings that overlap, so that each window is in one.
    """
    waiting, size = [], 0
    single = any(runs is not None for *_, runs in texts)
    for data, doc, row, runs in texts:
        spans = [(r["start"], r["n"]) for r in runs] if single else [(at, _BLOCK) for at in range(0, max(len(data) - LENGTH + 1, 0), _BLOCK)]
        for start, n in spans:
            waiting.append((data[start : start + n + LENGTH - 1], doc, row, start))
            size += len(waiting[-1][0])
            if size >= _BLOCK:
                yield _entries(*_columns(waiting), single)
                waiting, size = [], 0
    if waiting:
        yield _entries(*_columns(waiting), single)


def _columns(strings: list[tuple[bytes, int, int, int]]) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    data, *rest = zip(*strings)
    return list(data), *(np.array(c, np.int64) for c in rest)


def _groups(values: np.ndarray) -> np.ndarray:
    """Where each group of equal neighbours begins."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])


def merge(arrays: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """One sorted array of what stays in the index, and the entries that an earlier document has."""
    whole = np.concatenate(arrays)
    whole = whole[np.argsort(whole["code"], kind="stable")]
    if not len(whole):
        return whole, whole
    first = _groups(whole["code"])
    owner = np.repeat(np.minimum.reduceat(whole["doc"], first), np.diff(np.append(first, len(whole))))
    later = whole["doc"] > owner
    return whole[~later], whole[later]


class Levels:
    """The sorted arrays of a shard, the largest first."""

    def __init__(self) -> None:
        self.arrays: list[np.ndarray] = []

    def add(self, array: np.ndarray) -> Iterator[np.ndarray]:
        """Add a batch; gives the entries found to repeat an earlier document."""
        self.arrays.append(array)
        while len(self.arrays) > 1 and len(self.arrays[-2]) < 2 * len(self.arrays[-1]):
            yield self._merge_last(2)

    def _merge_last(self, n: int) -> np.ndarray:
        kept, later = merge(self.arrays[-n:])
        self.arrays[-n:] = [kept]
        return later

    def finish(self) -> Iterator[np.ndarray]:
        if len(self.arrays) > 1:
            yield self._merge_last(len(self.arrays))

    def open_runs(self) -> np.ndarray:
        """After ``finish``: runs that may share a window with another document's, but not the whole text."""
        whole = self.arrays[0]
        several = np.zeros(len(whole), bool)
        for side in ("left", "right"):
            some = np.flatnonzero(whole[side])
            key = whole["anchor"][some].astype(np.uint64) << np.uint64(16) | whole[side][some]
            order = np.argsort(key, kind="stable")
            some, first = some[order], _groups(key[order])
            if len(some):
                docs = whole["doc"][some]
                shared = np.minimum.reduceat(docs, first) != np.maximum.reduceat(docs, first)
                several[some[np.repeat(shared, np.diff(np.append(first, len(some))))]] = True
        return whole[several]


def _pack(entries: np.ndarray, shards: int, settled: bool, single: bool) -> Iterator[dict]:
    """A row for each shard; settled entries go to any shard.

    Entries are put in text order, so that a document is named once and the steps from start to
    start are small; the steps' bytes are stored plane by plane, where most are 0 and compress.
    The anchor of a single window is part of its code.
    """
    shard = (entries["row"] if settled else entries["shard"].astype(np.int64)) % shards
    order = np.lexsort((entries["start"], entries["row"], entries["doc"], shard))
    for part in np.split(order, _groups(shard[order])[1:]):
        if len(part):
            own = entries[part]
            first = np.flatnonzero(np.append(True, (own["doc"][1:] != own["doc"][:-1]) | (own["row"][1:] != own["row"][:-1])))
            step = np.diff(own["start"], prepend=np.int32(0)).astype(np.int32).view(np.uint8).reshape(-1, 4).T
            code, sides = own["code"][: 0 if settled else None], own[: 0 if settled or single else None]
            values = sides["anchor"], code, sides["left"], sides["right"], np.ascontiguousarray(step), own["n"].astype(np.uint8), own["doc"][first], own["row"][first], np.diff(np.append(first, len(own))).astype(np.int32)
            yield {"shard": int(shard[part[0]]), "settled": settled} | {k: v.tobytes() for k, v in zip(_PARTS, values)}


def _unpack(row: dict) -> np.ndarray:
    kinds = np.uint32, np.uint64, np.uint16, np.uint16, np.uint8, np.uint8, np.int64, np.int64, np.int32
    anchor, code, left, right, step, n, doc, text, size = (np.frombuffer(row[c], kind) for c, kind in zip(_PARTS, kinds))
    out = np.zeros(len(n), _ENTRY)
    out["start"] = np.cumsum(np.ascontiguousarray(step.reshape(4, -1).T).view(np.int32).ravel())
    out["n"], out["doc"], out["row"] = n, np.repeat(doc, size), np.repeat(text, size)
    if len(code):
        out["code"] = code
    if len(anchor):
        out["anchor"], out["left"], out["right"] = anchor, left, right
    return out


def _settle(texts: DataFrame, shards: int) -> DataFrame:
    """Index all texts, or only the windows of their ``runs``, if they have that column.

    Gives the entries that an earlier document has (``settled``) and, of whole texts, open runs.
    """
    windows = "runs" in texts.columns

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("shard", pa.int32()), ("settled", pa.bool_()), *((c, pa.binary()) for c in _PARTS)])
        for batch in batches:
            at = 0
            for part in slices(batch["text"]):
                rest = batch.slice(at, len(part))
                at += len(part)
                runs = rest["runs"].to_pylist() if windows else [None] * len(part)
                rows = zip((t.as_py().encode("utf-8", "replace") for t in part), rest["doc"].to_pylist(), rest["row"].to_pylist(), runs)
                own = list(_blocks(list(rows)))
                if own:
                    kept, later = merge(own)  # copies within a batch leave it as one entry
                    yield pa.RecordBatch.from_pylist([*_pack(kept, shards, False, windows), *_pack(later, shards, True, windows)], schema)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(found: np.ndarray, settled: bool) -> pa.RecordBatch:
            columns = [pa.array(np.ascontiguousarray(found[c])) for c in ("doc", "row", "start", "n")]
            return pa.record_batch([*columns, pa.array(np.full(len(found), settled))], ["doc", "row", "start", "n", "settled"])

        def close() -> Iterator[pa.RecordBatch]:
            if levels.arrays:
                yield from (rows(found, True) for found in levels.finish())
                if not windows:
                    yield rows(levels.open_runs(), False)

        shard, levels = None, Levels()
        for batch in batches:
            for row in batch.to_pylist():
                if row["shard"] != shard:
                    yield from close()
                    shard, levels = row["shard"], Levels()
                if row["settled"]:
                    yield rows(_unpack(row), True)
                else:
                    yield from (rows(found, True) for found in levels.add(_unpack(row)))
        yield from close()

    return texts.mapInArrow(index, _PACKED).repartition(shards, "shard").sortWithinPartitions("shard").mapInArrow(scan, _FOUND)


def cut(data: bytes, runs: list[dict]) -> tuple[bytes, int]:
    """The bytes outside all windows of the runs, and how many stretches were removed."""
    change = np.zeros(len(data) + 1, np.int32)
    np.add.at(change, [r["start"] for r in runs], 1)
    np.add.at(change, [r["start"] + r["n"] - 1 + LENGTH for r in runs], -1)
    gone = np.cumsum(change)[:-1] > 0
    spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
    return np.frombuffer(data, np.uint8)[~gone].tobytes(), spans


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``kept`` (the bytes left, as binary) and ``n_spans`` for every document.

    A byte goes if it lies in a string of ``LENGTH`` bytes that also starts in a document with a
    smaller id; strings are judged on the texts as given. Null texts count as empty, a null id as
    the largest, and documents with one id leave each other's text alone.
    """
    text = F.coalesce("text", F.lit(""))
    last = F.lit((1 << 63) - 1)
    texts = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), last).alias("doc"), F.xxhash64(text).alias("row"), text.alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    runs = materialize(_settle(texts, int(size // (ENTRY_BYTES * SHARD)) + 1), "repeated-runs")
    windows = runs.where("not settled").agg(F.sum("n")).first()[0] or 0
    of_doc = lambda found: found.groupBy("doc", "row").agg(F.collect_list(F.struct("start", "n")).alias("runs"))
    edges = _settle(texts.join(of_doc(runs.where("not settled")), ["doc", "row"]), int(windows // SHARD) + 1)
    found = of_doc(runs.where("settled").unionByName(edges))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py().encode("utf-8", "replace") for t in batch["text"]]
            kept, spans = zip(*(cut(t, r.as_py() or []) for t, r in zip(texts, batch["runs"]))) if texts else ((), ())
            columns = [pa.array(map(len, texts), pa.int64()), pa.array(kept, pa.binary()), pa.array(spans, pa.int64())]
            yield pa.record_batch([batch["doc"], *columns], ["doc", "n_bytes", "kept", "n_spans"])

    cleaned = texts.join(found, ["doc", "row"], "left").select("doc", "text", "runs").mapInArrow(remove, "doc bigint, n_bytes bigint, kept binary, n_spans bigint")
    return cleaned.select(F.when(F.col("doc") != last, F.col("doc")).alias("doc_id"), "n_bytes", "kept", "n_spans")
