"""SimHash groups against comparing all fingerprints in Python."""

from __future__ import annotations

import random

import numpy as np
import pytest
from plain import fingerprint, reachable
from pyspark.sql import functions as F

from feedlens.llm import fingerprints


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def test_groups_of_texts(spark):
    rng = random.Random(6)
    words = lambda n: rng.choices(["the", "Of", "straße", "ÉTÉ", "日本", "a", "x1"], k=n)
    long = words(4000)
    edited = [long[:k] + ["new"] + long[k + 1 :] for k in rng.sample(range(4000), 12)]
    texts = [None, "", "\n \t", "one", "ONE", "one two", "one two three", *(" ".join(w) for w in (long, *edited, words(30), words(30))), "z " * 90_000]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    got = fingerprints.fingerprint_groups(spark.createDataFrame(rows, "doc_id long, text string, component_id string").repartition(3)).collect()
    prints = [fingerprint(t or "") for t in texts]
    want = reachable(prints)
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in got} == {i: (f"{prints[i]:016x}", want[i]) for i in range(len(texts))}
    assert want[:5] == [0, 0, 0, 3, 3] and want[7] == want[8]


def test_the_hash_is_that_of_spark(spark):
    assert signed(fingerprint("one two three")) == spark.range(1).select(F.xxhash64(F.lit("one two three"))).first()[0]


@pytest.mark.parametrize("bucket", [fingerprints.BUCKET, 3])
def test_links_connect_all_that_close_pairs_connect(spark, monkeypatch, bucket):
    monkeypatch.setattr(fingerprints, "BUCKET", bucket)
    rng = random.Random(7)
    prints = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(240):  # chains and clusters around the first ones
        prints.append(rng.choice(prints) ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(1, 4))}))
    prints = list(dict.fromkeys(prints))
    links = fingerprints.close_links(spark.createDataFrame([(signed(p),) for p in prints], "print long")).collect()
    place = {signed(p): k for k, p in enumerate(prints)}
    group = list(range(len(prints)))
    for a, b in links:
        assert ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 2
        low, high = sorted((group[place[a]], group[place[b]]))
        group = [low if g == high else g for g in group]
    assert group == reachable(prints)


def test_a_large_group_gives_few_links():
    center = np.int64(12345)
    prints = np.array([center ^ np.int64(1 << a) ^ np.int64(1 << b) for a in range(40) for b in range(a)], np.int64)
    assert len(fingerprints.spanning_links(prints)) == len(prints) - 1


def test_rows_without_id_and_empty_tables(spark):
    rows = [(None, "a b c d"), (5, "a b c d"), (5, "a b c d"), (2, None), (None, "quite another text")]
    got = fingerprints.fingerprint_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in got.collect()) == [(0, 0), (0, 5), (2, 2), (5, 5), (5, 5)]
    assert fingerprints.fingerprint_groups(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
