"""What the corpus jobs return, stated plainly for one text at a time in Python."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import xxhash


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def listed(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def secrets(text: str) -> list[tuple[str, int, int]]:
    key = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in w) for w in ("password", "passwd", "secret", "token", "api_?key"))
    found = [(m.start(), 0, "assign", m.end()) for m in re.finditer(rf"""({key})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def luhn(digits: str) -> bool:
    return sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def personal_data(text: str) -> list[tuple[str, int, int]]:
    digits = lambda s: re.sub("[^0-9]", "", s)
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and luhn(digits(s))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15),
    ]
    return [(kind, *m.span()) for kind, pattern, valid in kinds for m in re.finditer(pattern, text) if valid(m[0])]


def measures(text: str) -> tuple[int, ...]:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    count = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def benchmark_words(text: str) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def benchmark_hits(text: str, items: list[tuple[str, str]]) -> tuple[int, int, list[str]]:
    """n_words, n_hit and the ids of the items found."""
    words, hit, found = benchmark_words(text), set(), set()
    starts: dict[str, list[int]] = {}
    for i, w in enumerate(words):
        starts.setdefault(w, []).append(i)
    for item, item_text in items:
        own = benchmark_words(item_text or "")
        size = min(10, len(own))
        for a in range(len(own) - size + 1) if own else ():
            for i in starts.get(own[a], ()):
                if words[i : i + size] == own[a : a + size]:
                    hit.update(range(i, i + size))
                    found.add(item)
    return len(words), len(hit), sorted(found)


def repeated_bytes(rows: list[tuple[int, str | None]], size: int = 50) -> dict[int, tuple[int, int, int, str]]:
    """doc_id to n_bytes, n_removed, n_spans and the digest of what is kept."""
    first: dict[bytes, int] = {}
    out = {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - size + 1):
            if first.setdefault(data[i : i + size], doc_id) < doc_id:
                gone[i : i + size] = b"\1" * size
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out[doc_id] = len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), sha(kept)
    return out


def fingerprint(text: str) -> int:
    """The SimHash of three-word shingles, bit by bit."""
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def reachable(prints: list[int], distance: int = 2) -> list[int]:
    """For each fingerprint, the first place that links of so few bits lead to."""
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= distance and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def ranked(docs: list[tuple[int, str | None]], query: str, top: int = 20) -> list[tuple[int, int]]:
    """doc_id and score of the best documents."""
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs, n_all = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    scores = []
    for doc_id, count in counted:
        m = 100 - 25 + 25 * count.total() * n_docs // max(n_all, 1)
        score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1000000000 * count[t] // (1000 * count[t] + 12 * m)) for t in terms(query) if count[t])
        scores.append((-score, doc_id))
    return [(doc_id, -score) for score, doc_id in sorted(scores)[:top] if score]


def trie(conversations: dict[int, list[tuple[str, str]]]) -> dict[tuple[int, int], tuple]:
    """conv_id and depth of each node to parent, n_convs, n_children, n_leaves, saved_tokens and ends_sha256."""
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv_id)
    own = {node: ((len(ids) - 1) * len(node[-1][1].encode()) if node else 0) for node, ids in members.items()}
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node in members:
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += own[node]
    ends = {node: ",".join(str(i) for i in ids if len(conversations[i]) == len(node)) for node, ids in members.items()}
    return {(ids[0], len(node)): (members[node[:-1]][0] if node else None, len(ids), children[node], leaves[node], saved[node], sha(ends[node])) for node, ids in members.items()}
