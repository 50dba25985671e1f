"""Groups of near-duplicate documents by SimHash.

A document's fingerprint has 64 bits, each the majority among the hashes of its three-word shingles,
so texts that share most shingles differ in few bits. Fingerprints are cut into blocks. Two that
differ in ``DISTANCE`` bits agree on all but ``DISTANCE`` blocks, so joining on every choice of that
many blocks misses no close pair, and the pairs that meet are verified by counting bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.columns import text_function
from feedlens.llm.components import components
from feedlens.session import materialize

SHINGLE, SEED = 3, 42
#: Bits in which linked fingerprints may differ.
DISTANCE = 2
#: With three of five blocks equal, a key has 38 bits or more, so that few unlike fingerprints share it.
BLOCKS = 5
#: Different fingerprints of one key that a task compares with each other. Larger groups are linked through points between them.
BUCKET = 2048
#: Hashes whose bits are counted together.
_COUNTED = 1 << 16


def fingerprint_of(text: str) -> int:
    """The 64 bits that more than half of the shingles' hashes have set; 0 for a text without words.

    Words lie between ASCII white space, A to Z count as lower case, a repeated shingle counts each
    time, and a text of fewer words than ``SHINGLE`` has one shingle of them all.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(SHINGLE)))) if len(words) > SHINGLE else [b" ".join(words)]
    hashed = xxhash.xxh64_intdigest
    hashes = np.array([hashed(s, SEED) for s in shingles], "<u8")
    votes = sum(np.unpackbits(hashes[k : k + _COUNTED].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64) for k in range(0, len(hashes), _COUNTED))
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of each whole text as a signed ``bigint``; a null text counts as empty."""

    def setup():
        return lambda texts: pa.array(np.array([fingerprint_of(t) for t in texts], np.uint64).view(np.int64))

    return text_function(setup, "bigint")(text)


def block_masks() -> list[int]:
    """The bits of every choice of ``BLOCKS - DISTANCE`` blocks, as signed numbers."""
    edges = [64 * k // BLOCKS for k in range(BLOCKS + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [int(np.uint64(sum(chosen)).view(np.int64)) for chosen in combinations(blocks, BLOCKS - DISTANCE)]


def spanning_links(prints: np.ndarray) -> list[tuple[int, int]]:
    """Close pairs of different fingerprints: not all, but enough to connect all that close pairs connect."""
    rest, links = prints.view(np.uint64), []
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            close = np.bitwise_count(rest ^ one) <= DISTANCE
            found = rest[close]
            if len(found):
                rest = rest[~close]
                links.extend((int(one.view(np.int64)), x) for x in found.view(np.int64).tolist())
                reached.extend(found)
    return links


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        links = [link for prints in batch["prints"] for link in spanning_links(prints.values.to_numpy())]
        yield pa.record_batch([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])


def _through_points(prints: DataFrame) -> DataFrame:
    """Links among very many fingerprints, in proportion to their number.

    Two fingerprints differ in at most two bits exactly if some point differs from each in one bit
    at most. No point has more than 65 such neighbours.
    """
    near = F.array(F.lit(0).cast("bigint"), *(F.lit(int(np.uint64(1 << k).view(np.int64))) for k in range(64)))
    points = prints.select("print", F.explode(near).alias("bit")).select("print", F.col("print").bitwiseXOR(F.col("bit")).alias("point"))
    around = points.groupBy("point").agg(F.collect_list("print").alias("prints")).where(F.size("prints") > 1)
    return around.select(F.array_min("prints").alias("a"), F.explode("prints").alias("b")).where("a != b")


def close_links(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect the different fingerprints of the column ``print`` as all close pairs would."""
    keys = F.array(*(F.struct(F.lit(k).alias("choice"), F.col("print").bitwiseAND(F.lit(mask)).alias("bits")) for k, mask in enumerate(block_masks())))
    keyed = prints.select("print", F.explode(keys).alias("key")).select("print", "key.*")
    sizes = keyed.groupBy("choice", "bits").agg(F.count("*").alias("n")).where("n > 1")
    shared = materialize(keyed.join(sizes, ["choice", "bits"]), "fingerprint-blocks")
    buckets = shared.where(F.col("n") <= BUCKET).groupBy("choice", "bits").agg(F.collect_list("print").alias("prints"))
    found = buckets.select("prints").mapInArrow(_compare, "a bigint, b bigint")
    return found.union(_through_points(shared.where(F.col("n") > BUCKET).select("print").distinct())).distinct()


def fingerprint_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` for every row.

    The component is the smallest id that links lead to, the document's own included. Equal
    fingerprints are linked, so all texts without words are one component. Rows without an id get
    the component of their fingerprint, null if no row in it has an id.
    """
    signed = materialize(docs.select("doc_id", fingerprint("text").alias("print")), "fingerprints")
    first = signed.groupBy("print").agg(F.min("doc_id").alias("first"))
    linked = components(close_links(first.select("print")))
    named = first.join(linked, F.col("print") == F.col("node"), "left").select("print", "first", F.coalesce("component", "print").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = named.join(smallest, "component").select("print", "component_id")
    return signed.join(classes, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
