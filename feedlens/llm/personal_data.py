"""Find and replace personal data, and the words that give it away.

Addresses, numbers and the like are found by their form. Words beside them can disclose them just
as well: the corpus shows which share of a word's mentions stand beside the same e-mail address or
number. Where a word leaves hardly any doubt about the entity, it is as good as the entity and goes
too. Only Spark SQL functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.session import materialize

#: What each kind looks like. Possessive quantifiers keep long runs from being tried again and again.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "term")
SPAN = "struct<kind:string,start:int,end:int,value:string>"
#: Bits of doubt about an entity that a revealing word may leave, and the separate mentions that prove it.
DOUBT = 0.5
MENTIONS = 3
#: Words on either side of an entity that are looked at.
NEAR = 8
#: Characters on either side in which those words are looked for.
REACH = 120
#: Characters of the blocks that long texts are cut from.
BLOCK = 1024


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running totals of an array: each round combines an element with the one twice as far before it."""
    rounds = F.sequence(F.lit(0), F.ceil(F.log2(F.size(values) + 1)).cast("int"))

    def double(done: Column, k: Column) -> Column:
        earlier = lambda i: F.get(done, i - F.call_function("shiftleft", F.lit(1), k))
        return F.transform(done, lambda v, i: F.coalesce(combine(v, earlier(i)), v))

    return F.aggregate(rounds, values, double)


def _matches(text: Column, pattern: Column, kind: str) -> Column:
    """All matches in order, placed by the lengths of the parts between them."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("value"))
    size = lambda part: F.length(part["gap"]) + F.coalesce(F.length(part["value"]), F.lit(0))

    def span(part: Column, end: Column) -> Column:
        start = end - F.length(part["value"])
        return F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), part["value"].alias("value"))

    placed = _let(parts, lambda p: _let(F.transform(p, size), lambda sizes: F.zip_with(p, _running(sizes, lambda a, b: a + b), span)))
    return F.filter(placed, lambda s: s["value"].isNotNull()).cast(f"array<{SPAN}>")


def _blocks(text: Column) -> Column:
    """The text in blocks, so that a part of it is found without reading all that is before it."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))


def _part(blocks: Column, start: Column, end: Column) -> Column:
    """The characters from ``start`` up to ``end`` of a text in blocks."""
    first = F.floor(start / BLOCK).cast("int")
    held = F.array_join(F.slice(blocks, first + 1, F.floor(end / BLOCK).cast("int") - first + 1), "")
    return F.substring(held, start - first * BLOCK + 1, end - start)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the check digit fits: from the right, every second digit counts double."""
    digits = F.split(F.reverse(_digits(value)), "")
    double = lambda d, i: F.when(i % 2 == 0, d).otherwise(F.when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(F.transform(F.filter(digits, lambda d: d != ""), lambda d, i: double(d.cast("int"), i)), F.lit(0), lambda a, d: a + d) % 10 == 0


def base_spans(text: Column | str) -> Column:
    """E-mail addresses, IP addresses, card and phone numbers of a whole text, by kind and place."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    part = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
    valid = {
        "email": lambda s: F.lit(True),
        "ip": lambda s: s["value"].rlike(rf"^{part}(?:\.{part}){{3}}$"),
        "card": lambda s: F.length(_digits(s["value"])).between(16, 19) & _luhn(s["value"]),
        "phone": lambda s: F.length(_digits(s["value"])).between(8, 15),
    }
    clue = {"email": "@", "ip": ".", "phone": "+"}
    none = F.array().cast(f"array<{SPAN}>")
    found = []
    for kind, pattern in PATTERNS.items():
        # most texts lack the character that a kind can't do without, or any long enough run
        may = F.contains(text, F.lit(clue[kind])) if kind != "card" else text.rlike(r"[0-9](?:[\x20-]?[0-9]){15}")
        found.append(F.when(may, F.filter(_matches(text, F.lit(pattern), kind), valid[kind])).otherwise(none))
    return F.concat(*found)


def _document(docs: DataFrame) -> Column:
    """A key of documents by text and id; those with equal keys hold the same personal data."""
    return F.concat_ws("-", F.md5(docs["text"]), docs["doc_id"].cast("string"))


def revealing_terms(docs: DataFrame) -> DataFrame:
    """``document`` and ``terms``: the words that disclose an entity of the document.

    A word counts as near an entity within ``NEAR`` words. It needs ``MENTIONS`` mentions beside
    the entity that differ in their surroundings, and these have to be so large a share of all its
    mentions that at most ``DOUBT`` bits remain unknown about the entity. The size of the corpus
    has no part in it. All mentions count once for each surrounding, so that copies of a document
    neither prove nor hide anything. A sketch counts those of words, which are many.
    """
    word = r"\p{L}{3,}+"
    words = lambda part: F.regexp_extract_all(F.lower(part), F.lit(word), F.lit(0))

    def surroundings(blocks: Column, span: Column) -> Column:
        before = _part(blocks, F.greatest(span["start"] - REACH, F.lit(0)), span["start"])
        after = _part(blocks, span["end"], span["end"] + REACH)
        return F.struct(F.xxhash64(span["value"]).alias("entity"), words(before).alias("before"), words(after).alias("after"))

    held = docs.select(_document(docs).alias("document"), "text", base_spans("text").alias("spans")).where(F.size("spans") > 0)
    held = held.select("document", F.explode(_let(_blocks(F.col("text")), lambda b: F.transform("spans", lambda s: surroundings(b, s)))).alias("s"))
    around = F.concat(F.slice("s.before", F.greatest(F.size("s.before") - NEAR + 1, F.lit(1)), NEAR), F.slice("s.after", 1, NEAR))
    near = materialize(held.select("document", "s.entity", around.alias("around")), "surroundings-of-personal-data")
    beside = near.select("entity", F.xxhash64("around").alias("place"), F.explode(F.array_distinct("around")).alias("term"))
    # mentions in one surrounding are combined first, so that thousands of copies are one row
    pairs = beside.distinct().groupBy("entity", "term").agg(F.count("*").alias("together")).where(F.col("together") >= MENTIONS)
    pairs = materialize(pairs, "words-beside-personal-data")
    place = lambda i: F.xxhash64(*(F.get("words", i + k) for k in (-2, -1, 1, 2)))
    mentions = docs.select(words(F.col("text")).alias("words")).select(
        F.explode(F.transform("words", lambda w, i: F.struct(w.alias("term"), place(i).alias("place")))).alias("m")
    )
    # only words that stand beside an entity often enough are counted over the corpus
    counted = mentions.select("m.*").join(pairs.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.approx_count_distinct("place").alias("mentions"))
    telling = pairs.join(counted, "term").where(F.log2(F.col("mentions") / F.col("together")) <= DOUBT).select("entity", "term")
    return near.select("document", "entity").distinct().join(telling, "entity").groupBy("document").agg(F.sort_array(F.collect_set("term")).alias("terms"))


def find_personal_data(docs: DataFrame, column: str = "personal_data") -> DataFrame:
    """Add all spans of each whole text: those found by form, then revealing terms (``term``).

    Spans are sorted by kind and place; starts and ends are code points, ends exclusive. A null
    text has none. Documents without an id, or with that of another, are treated like all others.
    All columns of ``docs`` stay.
    """
    terms = revealing_terms(docs).select(F.col("document").alias("__document"), F.col("terms").alias("__terms"))
    text = F.coalesce("text", F.lit(""))
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("__terms", "|"), F.lit(r")(?!\p{L})"))
    found = F.concat(base_spans("text"), F.when(F.col("__terms").isNotNull(), _matches(text, pattern, "term")).otherwise(F.array().cast(f"array<{SPAN}>")))
    return docs.join(terms, _document(docs) == F.col("__document"), "left").withColumn(column, found).drop("__document", "__terms")


def replace_spans(text: Column | str, spans: Column | str) -> Column:
    """The text with every span replaced by its kind in brackets.

    Spans that overlap are replaced as one, by the kind of the first; of those that start together
    the longest is the first.
    """
    text = F.col(text) if isinstance(text, str) else text
    placed = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("back"), s["kind"].alias("kind"))))

    def fill(blocks: Column, spans: Column, ends: Column) -> Column:
        """Each span that starts past all earlier ones brings the text before it, and its kind."""
        done = lambda i: F.coalesce(F.get(ends, i - 1), F.lit(0))
        put = lambda s, i: F.when(s["start"] >= done(i), F.concat(_part(blocks, done(i), s["start"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise("")
        rest = _part(blocks, F.element_at(ends, -1), F.size(blocks) * BLOCK)
        return F.concat(F.array_join(F.transform(spans, put), ""), rest)

    reached = lambda spans: _running(F.transform(spans, lambda s: -s["back"]), F.greatest)
    filled = _let(_blocks(text), lambda b: _let(placed, lambda p: _let(reached(p), lambda ends: fill(b, p, ends))))
    return F.when(F.size(spans) > 0, filled).otherwise(text)
