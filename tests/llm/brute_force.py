"""Plain-Python models of the corpus reports: one row at a time, no shared code with the library."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import defaultdict

import xxhash

UPPER = {i: i + 32 for i in range(65, 91)}
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").translate(UPPER))


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


LICENSE_PHRASES = {"gnu general public license": "gpl", "apache license": "apache",
                   "cc by": "cc-by", "mit license": "mit"}


def license_row(doc_id, text):
    found, w = [], words(text)
    for phrase, label in LICENSE_PHRASES.items():
        p = phrase.split()
        found += [(i, label) for i in range(len(w)) if w[i:i + len(p)] == p]
    starts = [i for i, _ in found]
    return (doc_id, len(w), len(found), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in found})))


def fingerprint(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER))
    if not w:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(w[i:i + 3]).encode(), 42) for i in range(max(1, len(w) - 2))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def near_duplicate_rows(docs):
    prints = [(doc_id, fingerprint(text)) for doc_id, text in docs]
    ids = defaultdict(list)
    for doc_id, value in prints:
        ids[value].append(doc_id)
    root = {value: value for value in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    values = list(ids)
    for i, a in enumerate(values):
        for b in values[:i]:
            if (a ^ b).bit_count() <= 3:
                root[find(a)] = find(b)
    least = {}
    for value in values:
        least[find(value)] = min(least.get(find(value), math.inf), *ids[value])
    return [(doc_id, f"{value:016x}", least[find(value)]) for doc_id, value in prints]


def url_row(page_id, url):
    host = path = ""
    if url is not None and "://" in url:
        rest = re.split("[?#]", url.split("://", 1)[1])[0]
        host, slash, path = rest.partition("/")
        host, path = host.translate(UPPER), slash + path
    best = None
    for rule, verdict in (("net/", "block"), ("example.net/en/", "allow"),
                          ("example.com/de/", "block"), ("org/fr/", "allow")):
        at = rule.index("/")
        if (host == rule[:at] or host.endswith("." + rule[:at])) and path.startswith(rule[at:]):
            best = max(best or ("", ""), (rule, verdict), key=lambda r: len(r[0]))
    return (page_id, host, path, *(best or (None, "allow")))


ASSIGN = re.compile(r"""((?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]"""
                    r"""|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def secret_row(doc_id, text):
    text = text or ""
    kinds = {"assign": [m.span() for m in ASSIGN.finditer(text) if len(m[2]) >= 12],
             "access": [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18],
             "hex": [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]}
    spans = sorted((a, i, b, kind) for i, (kind, own) in enumerate(kinds.items()) for a, b in own)
    return (doc_id, *map(len, kinds.values()), sha(",".join(f"{k}:{a}:{b}" for a, _, b, k in spans)))


def contamination_rows(docs, items):
    runs = defaultdict(set)
    for item_id, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            runs[tuple(w[i:i + 10])].add(item_id)
    sizes = {len(run) for run in runs}
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                own = runs.get(tuple(w[i:i + size]))
                if own:
                    found |= own
                    hit.update(range(i, i + size))
        yield (doc_id, len(w), len(hit), len(found), sha(",".join(sorted(map(str, found)))), bool(hit))


def neighbour_rows(rows, k=5):
    usable = {i: [math.floor(256 * float(x)) for x in v] for i, v in rows
              if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    for query_id in usable:
        if query_id % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(usable[query_id], v)), i)
                            for i, v in usable.items() if i != query_id)
            yield from ((query_id, rank + 1, i, -score) for rank, (score, i) in enumerate(scores[:k]))


def crc(text):
    return zlib.crc32((text or "").encode())
