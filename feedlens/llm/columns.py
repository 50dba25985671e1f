"""Column functions that run a Python function over Arrow arrays of whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

#: Bytes of text that one call of a function gets at most, unless a single text is longer.
CALL_BYTES = 4_000_000


def slices(array: pa.Array, most: int = CALL_BYTES) -> Iterator[pa.Array]:
    """Cut an array of strings or binaries where its bytes would exceed ``most``."""
    total = start = 0
    for i, size in enumerate(pc.fill_null(pc.binary_length(array), 0).to_pylist()):
        if total + size > most and i > start:
            yield array.slice(start, i - start)
            total, start = 0, i
        total += size
    if len(array) > start:
        yield array.slice(start)


def text_function(setup: Callable[[], Callable[[list[str]], pa.Array]], returns: DataType | str, most: int = CALL_BYTES):
    """A column function of one string column; a null text counts as an empty one.

    ``setup`` runs once in each task and gives the function that turns a list of texts into an
    array of equal length; a call gets ``most`` bytes of text, unless a single one is longer. The result is marked non-deterministic so that Spark never runs it
    twice for a column that is used twice.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = setup()
        for batch in batches:
            done = [work([t or "" for t in part.to_pylist()]) for part in slices(batch, most)]
            yield pa.concat_arrays(done) if done else work([])

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, returns).asNondeterministic()
