"""The prefix trie against one built in Python. All turns are made up for the tests."""

from __future__ import annotations

import random

import pytest
from plain import trie

from feedlens.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def built(spark, said: dict[int, list[tuple[str | None, str | None]]], extra: list[int] = ()) -> dict:
    rows = [(c, None if k == 0 else 3 * k, role, text, "clash") for c, turns in said.items() for k, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "")], SCHEMA).repartition(5)
    ids = spark.createDataFrame([(i,) for i in extra], "conv_id long") if extra else None
    return {(r["conv_id"], r["depth"]): tuple(r)[2:] for r in conversations.prefix_trie(turns, ids).collect()}


def plainly(said: dict[int, list[tuple[str | None, str | None]]], extra: list[int] = ()) -> dict:
    return trie({c: [] for c in extra} | {c: [(r or "", t or "") for r, t in turns] for c, turns in said.items()})


@pytest.fixture(scope="module")
def said() -> dict[int, list]:
    rng = random.Random(8)
    turn = lambda: (rng.choice(["user", None, ""]), rng.choice(["hi", "größer", "", None, "ok"]))
    said = {c: [turn() for _ in range(rng.randint(1, 6))] for c in range(-3, 60)}
    long = [("user", f"turn {k}") for k in range(300)]
    said |= {c: long[: rng.choice([5, 150, 299, 300])] + [turn() for _ in range(rng.randint(0, 3))] for c in range(70, 100)}
    return said | {200_000 * c: long[:7] for c in range(1, 9)}


@pytest.mark.parametrize("local", [conversations.LOCAL_TURNS, 200, 2])
def test_trie_equals_one_built_turn_by_turn(spark, monkeypatch, said, local):
    monkeypatch.setattr(conversations, "LOCAL_TURNS", local)
    assert built(spark, said, [5, 1000, 1001]) == plainly(said, [5, 1000, 1001])


def test_single_and_missing_conversations(spark):
    assert built(spark, {7: [("user", "hello")]}) == plainly({7: [("user", "hello")]})
    assert built(spark, {}) == {} and built(spark, {}, [4, 9]) == plainly({}, [4, 9])
