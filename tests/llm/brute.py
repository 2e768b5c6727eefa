"""Plain single-machine versions of the corpus operators, for comparison on small inputs."""

from __future__ import annotations

import re
from collections import Counter

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def fingerprint(text):
    own = words(lowered(text))
    shingles = [" ".join(own[i : i + 3]) for i in range(max(1, len(own) - 2))] if own else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(rows, radius=2):
    """{row number: smallest id reachable} by comparing all pairs of distinct fingerprints."""
    prints = [fingerprint(text) for _, text in rows]
    distinct = sorted(set(prints))
    parent = {p: p for p in distinct}

    def root(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for i, a in enumerate(distinct):
        for b in distinct[:i]:
            if (a ^ b).bit_count() <= radius:
                parent[root(a)] = root(b)
    smallest = {}
    for (doc_id, _), p in zip(rows, prints, strict=True):
        known = [x for x in (smallest.get(root(p)), doc_id) if x is not None]
        smallest[root(p)] = min(known) if known else None
    return [(doc_id, p, smallest[root(p)]) for (doc_id, _), p in zip(rows, prints, strict=True)]


def measures(text):
    own = words(text)
    windows = [tuple(own[i : i + 3]) for i in range(len(own) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    covered = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
    lines = (text or "").split("\n")
    repeats = sum(bool(words(line)) and line in lines[:i] for i, line in enumerate(lines))
    return len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), repeats, len(covered)


def without_repeats(rows, window=20):
    """{id: (words, removed words, remaining text)}, reading documents by id."""
    seen, result = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        own = words(text)
        covered = set()
        for i in range(len(own) - window + 1):
            key = tuple(own[i : i + window])
            if key in seen:
                covered.update(range(i, i + window))
            seen.add(key)
        result[doc_id] = len(own), len(covered), " ".join(w for i, w in enumerate(own) if i not in covered)
    return result


def targets(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    """{source: target} by handing the excess over the limits out again until none is left."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, full = share * sum(sizes.values()), set()
    while True:
        left = total - sum(most * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in order if s not in full)
        over = {s for s in order if s not in full and left * weight[s] / open_weight >= most * sizes[s]}
        if not over:
            return {s: most * sizes[s] if s in full else left * weight[s] / open_weight for s in order}
        full |= over
