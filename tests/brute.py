"""Plain-Python versions of the name and set computations, used as test oracles.

They run on the small tables only; the library never uses them.
"""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict

import regex

DELETED = regex.compile(r"[\x00-\x1f\x21-\x2f\x3a-\x40\x5b\x5d-\x60\x7b-\x9f]+")
SPACES = regex.compile(r"\p{Z}+")


def normalize(s: str) -> str:
    return DELETED.sub("", s.lower())


def token_key(s: str) -> str:
    return " ".join(sorted(set(t for t in SPACES.split(normalize(s)) if t)))


def ngram_key(s: str, n: int = 6) -> str:
    t = "".join(ch for ch in normalize(s) if ch not in " \t\n\r\x0b\x0c")
    if len(t) < n:
        return "(blank)"
    return "".join(sorted(set(t[i:i + n] for i in range(len(t) - n + 1))))


def rolling_signature(key: str, n: int = 60) -> list[int]:
    out = []
    for i in range(1, n + 1):
        def h(c):
            return (3 * ord(c) + 11 * i) % 90679 + 1
        a = h(key[0])
        for c in key[1:]:
            a = (a << (h(c) + 2)) % 659 + 1
        out.append(a)
    return out


def similar(names: list[str], keyf, bands: int = 20, rows: int = 3, skip_empty: bool = True):
    keyed = {nm: keyf(nm) for nm in set(names)}
    if skip_empty:
        keyed = {nm: k for nm, k in keyed.items() if k}
    sig = {k: rolling_signature(k) for k in set(keyed.values())}
    buckets = defaultdict(set)
    for nm, k in keyed.items():
        for b in range(bands):
            buckets[(b, tuple(sig[k][b * rows:(b + 1) * rows]))].add(nm)
    shared = Counter()
    for members in buckets.values():
        for a, b in itertools.combinations(sorted(members), 2):
            shared[(a, b)] += 1
    lone = Counter()
    for (b, _), members in buckets.items():
        if len(members) == 1:
            lone[next(iter(members))] += 1
    return shared, lone
