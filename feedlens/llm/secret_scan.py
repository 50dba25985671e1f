"""Find credentials in whole texts: fixed shapes, and strings too random to be words.

Shapes are key assignments, access key ids and long hexadecimal strings. Beside them, every long
token-like string is read with a sliding window. The window's Shannon entropy follows from the
counts of its characters, which change by one in and one out at each step; where it reaches the
threshold of the string's character class, and no allow-list pattern matches the string, the
windows form a span of kind ``entropy``. Long words and identifiers have nearly the entropy of
random letters, but their letters follow each other in common pairs; strings made of such pairs
need a higher entropy. Addresses and file paths are judged part by part, and names made of words and
numbers are none.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from math import log2

import pyarrow as pa
from pyspark.sql import Column

from feedlens.llm.columns import text_function

KINDS = ("assign", "access", "hex", "entropy")
SPANS = "array<struct<kind:string,start:int,end:int>>"

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
#: Letter pairs that make up four fifths of running text; of random letters they make up a fifth.
_PAIRS = frozenset(
    """ab ac ad ai al am an ap ar as at be bl ca ce ch ck cl co ct da de di ea ec ed ee ef ei el em en ep er es et ex fa fi fo fr ft ge gs ha he
    hi ho ic ie ig il im in io is it ke la le lf li ll lo ls lt lu ma me mo mp na nc nd ne ng no ns nt ob oc od ol om on op or os ot ou pa pe
    pl po pr pt ra re rg ri rn ro rr rs rt ry sc se si so sp ss st su ta te th ti to tr ts tu ty ue ul um un ur us ut va ve wi xt""".split()
)
#: Share of common pairs from which a string reads like words.
WORDLIKE = 0.5


def reads_like_words(text: str) -> bool:
    """Whether at least half of the adjacent letters are common pairs."""
    text = text.lower()
    pairs = [a + b for a, b in zip(text, text[1:]) if a.isalpha() and b.isalpha()]
    return sum(pair in _PAIRS for pair in pairs) >= WORDLIKE * len(pairs)


def is_name(text: str) -> bool:
    """Whether a text is words and numbers joined by hyphens or underscores, as in the addresses of stories."""
    pieces = [p for p in re.split("[-_]+", text) if p]
    return len(pieces) > 1 and all(p.isdigit() or p.isalpha() and (len(p) < 4 or reads_like_words(p)) for p in pieces)


def parts_of(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """The parts between slashes of an address or a path; any other string is one part.

    In a path most pieces read like words. Random strings may hold a slash too, but theirs don't.
    """
    found = text[start:end]
    if "/" not in found:
        return [(start, end)]
    pieces = [p for p in re.split("[/_+-]+", found) if len(p) > 2 and not p.isdigit()]
    words = sum(p.isalpha() and reads_like_words(p) for p in pieces)
    if 2 * words <= len(pieces) and "://" not in text[max(0, start - 300) : start].rpartition(" ")[2]:
        return [(start, end)]
    return [(start + m.start(), start + m.end()) for m in re.finditer("[^/]+", found)]


@dataclass(frozen=True)
class EntropyRules:
    """Window length in characters, bits a character for each class, and what is never a secret.

    ``one_case``, ``two_cases`` and ``one_case_digits`` are reached by 98 of 100 random strings of
    26 letters, 52 letters, and 26 letters with digits, in one window of 20 characters. ``letters``
    and ``mixed`` hold for strings that read like words, ``mixed`` also for both cases with digits.
    """

    window: int = 20
    hexadecimal: float = 3.0
    letters: float = 4.2
    mixed: float = 3.8
    one_case: float = 3.28
    two_cases: float = 3.64
    one_case_digits: float = 3.45
    allow: tuple[str, ...] = (
        r"(?i)example|sample|dummy|placeholder|changeme",
        r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",  # a UUID names something; it opens nothing
        r"^[0-9+/_=-]+$",
    )

    def threshold(self, text: str) -> float:
        if re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", text):
            return self.hexadecimal
        only_letters = re.fullmatch(r"[A-Za-z+/_=-]+", text)
        one_case = text.islower() or text.isupper()
        if reads_like_words(text) or not only_letters and not one_case:
            return self.letters if only_letters else self.mixed
        if only_letters:
            return self.one_case if one_case else self.two_cases
        return self.one_case_digits


def random_runs(text: str, window: int, threshold: float) -> list[tuple[int, int]]:
    """The parts of ``text`` covered by windows whose entropy reaches ``threshold``."""
    cost = [0.0] + [n * log2(n) for n in range(1, window + 1)]
    counts: dict[str, int] = defaultdict(int)
    total, runs = 0.0, []
    for i, char in enumerate(text):
        total += cost[counts[char] + 1] - cost[counts[char]] if i < window else 0.0
        if i < window:
            counts[char] += 1
        else:
            out = text[i - window]
            total += cost[counts[out] - 1] - cost[counts[out]]
            counts[out] -= 1
            total += cost[counts[char] + 1] - cost[counts[char]]
            counts[char] += 1
        if i >= window - 1 and log2(window) - total / window >= threshold:
            start = i - window + 1
            if runs and start <= runs[-1][1]:
                runs[-1] = runs[-1][0], i + 1
            else:
                runs.append((start, i + 1))
    return runs


def find_secrets(text: str, rules: EntropyRules = EntropyRules()) -> list[tuple[str, int, int]]:
    """All spans (kind, start, end) of a text in code points, by start and then kind.

    Spans of one kind don't overlap; an entropy span is left out where a shape covers it.
    """
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    shapes = list(found)
    for m in _CANDIDATE.finditer(text):
        if any(re.search(pattern, m[0]) for pattern in rules.allow):
            continue
        for begin, stop in parts_of(text, *m.span()):
            part = text[begin:stop]
            if len(part) < rules.window or is_name(part):
                continue
            for start, end in random_runs(part, rules.window, rules.threshold(part)):
                start, end = start + begin, end + begin
                if not any(a <= start and end <= b for _, a, b in shapes):
                    found.append(("entropy", start, end))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def secret_spans(text: Column | str, rules: EntropyRules = EntropyRules()) -> Column:
    """The secrets of each whole text as an array of spans; empty for a null or empty text."""

    def setup():
        fields = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

        def work(texts: list[str]) -> pa.Array:
            rows = [[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t, rules)] for t in texts]
            return pa.array(rows, pa.list_(fields))

        return work

    return text_function(setup, SPANS)(text)
