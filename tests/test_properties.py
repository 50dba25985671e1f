"""Properties: results do not depend on partitioning, and write policies are idempotent."""

from __future__ import annotations

import datetime as dt
import json
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedlens.operators import incremental as inc
from feedlens.plans.warehouse import Warehouse

UTC = dt.timezone.utc
WORDS = ["good", "bad", "very", "not", "news", "fine", "awful", "no"]


def _staging(spark, seed, n=120):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        link = f"https://{rng.choice('abc')}.example/{rng.randint(0, 40)}"
        published = rng.choice(["2025-10-0%dT08:00:00Z" % rng.randint(1, 9), "junk", None,
                                "Mon, 06 Oct 2025 23:30:00 -0400"])
        payload = json.dumps({"title": " ".join(rng.choice(WORDS) for _ in range(rng.randint(0, 5))),
                              "summary": rng.choice([None, "<p>good</p> bad"]), "link": link,
                              "published": published, "source": rng.choice(["A", "B", None])})
        load = dt.datetime(2025, 10, 1, tzinfo=UTC) + dt.timedelta(hours=rng.randint(0, 200))
        rows.append((str(rng.randint(1, 30)), payload, load))
    return spark.createDataFrame(rows, "id string, rss_entry string, load_timestamp timestamp")


def _lexicon(spark):
    rows = [("good", "0.6", None), ("bad", "-0.6", None), ("fine", "0.1", None), ("awful", "-0.9", None),
            ("very", None, "1.5")]
    return spark.createDataFrame(rows, "word string, polarity string, intensity string").select(
        "word", F.col("polarity").cast("decimal(4,3)").alias("polarity"),
        F.col("intensity").cast("decimal(4,3)").alias("intensity"))


@settings(max_examples=3, deadline=None)
@given(seed=st.integers(0, 10_000), parts=st.integers(1, 9))
def test_daily_report_does_not_depend_on_partitioning(spark, seed, parts):
    staging = _staging(spark, seed)
    lex = _lexicon(spark)
    one = sorted(map(tuple, Warehouse(staging.coalesce(1), lex).daily.collect()))
    many = sorted(map(tuple, Warehouse(staging.repartition(parts), lex).daily.collect()))
    assert one == many
    a1 = sorted(map(tuple, Warehouse(staging.coalesce(1)).articles.collect()), key=repr)
    a2 = sorted(map(tuple, Warehouse(staging.repartition(parts, "id")).articles.collect()), key=repr)
    assert a1 == a2


@settings(max_examples=5, deadline=None)
@given(stored=st.dictionaries(st.sampled_from("abcdef"), st.integers(0, 9), max_size=6),
       updates=st.dictionaries(st.sampled_from("abcdefgh"), st.integers(0, 9), max_size=6))
def test_upsert_and_insert_are_idempotent(spark, stored, updates):
    schema = "k string, v int"
    t = spark.createDataFrame(list(stored.items()), schema)
    u = spark.createDataFrame(list(updates.items()), schema)
    once = inc.upsert(t, u, "k")
    twice = inc.upsert(spark.createDataFrame(once.collect(), schema), u, "k")
    assert sorted(once.collect()) == sorted(twice.collect())
    assert dict(map(tuple, once.collect())) == {**stored, **updates}
    ins = inc.insert_new(t, u, "k")
    assert dict(map(tuple, ins.collect())) == {**updates, **stored}
