"""Byte-level BPE by prefix dynamic programming.

The BPE encoding of a byte string has one valid last token for each of its prefixes: the token
that ends there and stands next to the last token of the prefix before it exactly as the merge
rules would leave the two. Storing these last tokens makes encoding a walk backwards, an append a
continuation of the table, and an edit a new start from the last unchanged prefix.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from copy import copy
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlens.llm.columns import text_function

#: How the rank files' tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same for texts of ASCII characters only, where it needs no Unicode tables.
SPLIT_ASCII = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+"""

#: Encoded pieces, and pairs of tokens, that a task remembers: about 30 MB of each.
REMEMBERED = 150_000
#: Bytes of text that are split at a time; their pieces take about 20 times as much memory.
SPLIT_BYTES = 1_000_000


class PrefixEncoder:
    """The merge rules of a vocabulary, given as the bytes of each token in order of rank."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.ranks: dict[bytes, int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.merges: dict[tuple[int, int], int] = {}
        self.split_pairs: dict[tuple[int, int], bool] = {}
        self.longest = 1
        for rank, token in enumerate(tokens):
            if len(token) > 1:  # with the ranks so far it is still two tokens: those that merge into it
                left, right = self.encode(token)
                self.parts[rank] = left, right
                self.merges[left, right] = rank
                self.longest = max(self.longest, len(token))
            self.ranks[token] = rank
            self.split_pairs.clear()  # the new token may merge what earlier ones left apart

    @classmethod
    def from_ranks(cls, ranks: bytes) -> PrefixEncoder:
        """The rules of a rank file."""
        return cls(read_tokens(ranks))

    def stays_split(self, left: int, right: int) -> bool:
        """Whether the merge rules leave these two neighbours as they are.

        Undoes the merges inside both, latest first. If the two tokens that then meet at the
        border could have merged earlier than the merge just undone, they would have.
        """
        parts, merges, before = self.parts, self.merges, len(self.tokens)
        while True:
            if merges.get((left, right), before) < before:
                return False
            if left in parts and (left > right or right not in parts):
                before, left = left, parts[left][1]
            elif right in parts:  # of equal merges the left one comes first
                before, right = right + 1, parts[right][0]
            else:
                return True

    def extend(self, data: bytes, last: list[int]) -> list[int]:
        """Fill ``last``, the last tokens of the first ``len(last)`` prefixes of ``data``, up to its end."""
        rank, longest, known = self.ranks.get, self.longest, self.split_pairs
        if len(known) > REMEMBERED:
            known.clear()
        for end in range(len(last) + 1, len(data) + 1):
            for start in range(end - 1, max(0, end - longest) - 1, -1):  # most last tokens are short
                token = rank(data[start:end])
                if token is None:
                    continue
                if start:
                    pair = last[start - 1], token
                    apart = known.get(pair)
                    if apart is None:
                        apart = known[pair] = self.stays_split(*pair)
                    if not apart:
                        continue
                last.append(token)
                break
            else:
                raise ValueError("the vocabulary lacks a single byte")
        return last

    def read(self, last: list[int]) -> list[int]:
        """The tokens of the whole string, from the last tokens of its prefixes."""
        out, end = [], len(last)
        while end:
            out.append(last[end - 1])
            end -= len(self.tokens[out[-1]])
        return out[::-1]

    def encode(self, data: bytes) -> list[int]:
        return self.read(self.extend(data, []))

    def encode_all(self, pieces: list[bytes]) -> Iterator[tuple[bytes, list[int]]]:
        """Encode many strings; neighbours in sorted order share the table of their common start."""
        before, last = b"", []
        for piece in sorted(pieces):
            same = 0
            for a, b in zip(before, piece):
                if a != b:
                    break
                same += 1
            before, last = piece, self.extend(piece, last[:same])
            yield piece, self.read(last)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class EncodedText:
    """A text with its tokens, which appends and edits change only near the place they touch.

    ``pieces`` are the parts that the split pattern gives, ``tables`` the last tokens of the
    prefixes of each.
    """

    def __init__(self, encoder: PrefixEncoder, text: str = "", split: str = SPLIT):
        self.encoder, self.find = encoder, regex.compile(split).findall
        self.pieces: list[str] = []
        self.tables: list[list[int]] = []
        self.replace(0, 0, text)

    @property
    def ids(self) -> list[int]:
        return [i for table in self.tables for i in self.encoder.read(table)]

    def append(self, more: str) -> None:
        end = sum(map(len, self.pieces))
        self.replace(end, end, more)

    def replace(self, start: int, end: int, new: str) -> None:
        """Put ``new`` in place of the characters from ``start`` to ``end``.

        The split pattern looks one character ahead at most, and a piece starts anew wherever
        the one before it ends: pieces before the last two that end ahead of ``start`` stay, and
        those after ``end`` stay from the first border that old and new text share.
        """
        at, first = 0, 0
        while first < len(self.pieces) and at + len(self.pieces[first]) < start:
            at += len(self.pieces[first])
            first += 1
        for _ in range(min(2, first)):
            first -= 1
            at -= len(self.pieces[first])
        old = self.pieces[first:]
        rest = "".join(old)
        text = rest[: start - at] + new + rest[end - at :]
        shift, borders, place = len(new) - (end - start), {}, at
        for k, piece in enumerate(old):
            if place >= end:
                borders[place + shift] = first + k
            place += len(piece)
        fresh, keep, place = [], len(self.pieces), at
        for piece in self.find(text):
            if place >= start + len(new) and place in borders:
                keep = borders[place]
                break
            fresh.append(piece)
            place += len(piece)
        tables = []
        for k, piece in enumerate(fresh):
            data, known = piece.encode(), []
            if first + k < len(self.pieces):  # continue the table of the piece that stood here
                was = self.pieces[first + k].encode()
                same = next((i for i, (a, b) in enumerate(zip(was, data)) if a != b), min(len(was), len(data)))
                known = self.tables[first + k][:same]
            tables.append(self.encoder.extend(data, known))
        self.pieces[first:keep] = fresh
        self.tables[first:keep] = tables


def read_tokens(ranks: bytes) -> list[bytes]:
    """The bytes of each token in order of rank, from a rank file: a line for each token with its bytes in base64 and its rank."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return [base64.b64decode(token) for token, _ in sorted(pairs, key=lambda p: int(p[1]))]


_ENCODERS: dict[int, PrefixEncoder] = {}


def _encoder(ranks: bytes) -> PrefixEncoder:
    """The vocabulary's encoder, which each Python worker builds once, with memories that end with the task."""
    key = hash(ranks)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = PrefixEncoder.from_ranks(ranks)
    encoder = copy(_ENCODERS[key])
    encoder.split_pairs = {}
    return encoder


def _text_encoder(encoder: PrefixEncoder) -> Callable[[list[str]], list[np.ndarray]]:
    """A function that gives the token ids of whole texts."""
    known: dict[str, bytes] = {}
    find, find_ascii = regex.compile(SPLIT).findall, re.compile(SPLIT_ASCII).findall

    def work(texts: list[str]) -> list[np.ndarray]:
        split = [(find_ascii if t.isascii() else find)(t) for t in texts]
        new = set(chain.from_iterable(split)).difference(known)
        if len(known) + len(new) > REMEMBERED:
            known.clear()
            new = set(chain.from_iterable(split))
        for piece, ids in encoder.encode_all([p.encode() for p in new]):
            known[piece.decode()] = np.array(ids, np.int32).tobytes()
        return [np.frombuffer(b"".join(map(known.__getitem__, pieces)), np.int32) for pieces in split]

    return work


def _ids_array(rows: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int32), *rows])))


def encode(text: Column | str, ranks: bytes) -> Column:
    """The token ids of each whole text, as ``array<int>``; none for a null or empty text."""

    def setup():
        work = _text_encoder(_encoder(ranks))
        return lambda texts: _ids_array(work(texts))

    return text_function(setup, "array<int>", SPLIT_BYTES)(text)


def encode_and_decode(text: Column | str, ranks: bytes) -> Column:
    """The token ids of each whole text and the bytes that they stand for, as ``struct<ids, decoded>``, in one step."""

    def setup():
        encoder = _encoder(ranks)
        work, tokens = _text_encoder(encoder), encoder.tokens

        def both(texts: list[str]) -> pa.Array:
            rows = work(texts)
            decoded = pa.array([b"".join(map(tokens.__getitem__, row.tolist())) for row in rows], pa.binary())
            return pa.StructArray.from_arrays([_ids_array(rows), decoded], ["ids", "decoded"])

        return both

    return text_function(setup, "struct<ids: array<int>, decoded: binary>", SPLIT_BYTES)(text)


def decode(ids: Column | str, ranks: bytes) -> Column:
    """The bytes that token ids stand for; empty for null or no ids."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = read_tokens(ranks)
        for batch in batches:
            yield pa.array([b"".join(map(tokens.__getitem__, row.values.to_pylist())) if row.is_valid else b"" for row in batch], pa.binary())

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "binary").asNondeterministic()(ids)
