"""Plain versions of the corpus operators over small Python lists, to compare results with."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def quality(text: str | None) -> tuple:
    """Words, their characters, symbols, repeated lines and words in repeated windows of 8."""
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    count = Counter(windows)
    hit = {j for i, w in enumerate(windows) if count[w] > 1 for j in range(i, i + 8)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len(hit), len(words) < 20 or 100 * len(hit) > 30 * len(words))


def leaks(text: str | None, items: list[tuple]) -> tuple:
    """Words, words inside item windows of 10, and the ids of the items found."""
    words = PLAIN_WORD.findall(lower(text or ""))
    hit, found = set(), set()
    for item, body in items:
        parts = PLAIN_WORD.findall(lower(body or ""))
        width = min(10, len(parts))
        windows = {tuple(parts[i:i + width]) for i in range(len(parts) - width + 1)} if parts else set()
        for i in range(len(words) - width + 1 if windows else 0):
            if tuple(words[i:i + width]) in windows:
                hit.update(range(i, i + width))
                found.add(str(item))
    return len(words), len(hit), len(found), sha(",".join(sorted(found)))


def simhash(text: str | None) -> int:
    words = WORD.findall(lower(text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints: dict[int, int], bits: int) -> dict[int, int]:
    """The smallest id reachable over fingerprints at most ``bits`` bits apart."""
    root = {i: i for i in prints}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(prints)
    for n, i in enumerate(ids):
        for j in ids[n + 1:]:
            if (prints[i] ^ prints[j]).bit_count() <= bits:
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def repeats(texts: dict[int, str | None], width: int = 13) -> dict[int, tuple]:
    """Words, removed words and a digest of the kept ones, for each id."""
    first: dict[tuple, int] = {}
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    for i in sorted(words):
        for k in range(len(words[i]) - width + 1):
            first.setdefault(tuple(words[i][k:k + width]), i)
    out = {}
    for i, w in words.items():
        gone = {j for k in range(len(w) - width + 1) if first[tuple(w[k:k + width])] < i for j in range(k, k + width)}
        out[i] = len(w), len(gone), sha(" ".join(x for j, x in enumerate(w) if j not in gone))
    return out


ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def secrets(text: str | None) -> tuple:
    """Counts of assignments, access ids and hexadecimal strings, and a digest of their spans."""
    text = text or ""
    found = [[m.span() for m in ASSIGN.finditer(text) if len(m[2]) >= 8],
             [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16],
             [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]]
    every = sorted((a, kind, b) for kind, spans in enumerate(found) for a, b in spans)
    names = "assign", "access", "hex"
    return (*map(len, found), sha(",".join(f"{names[k]}:{a}:{b}" for a, k, b in every)))


def common_lines(docs: dict, least: int) -> dict:
    """Per document: lines, dropped lines and a digest of the lines that fewer than ``least`` documents have."""
    split = {i: (t or "").split("\n") for i, t in docs.items()}
    keys = {i: [lower(x.strip("\t\n\x0b\x0c\r ")) for x in lines] for i, lines in split.items()}
    count = Counter(k for found in keys.values() for k in set(found) if k)
    kept = {i: [x for x, k in zip(lines, keys[i]) if count[k] < least] for i, lines in split.items()}
    return {i: (len(lines), len(lines) - len(kept[i]), sha("\n".join(kept[i]))) for i, lines in split.items()}


def vector_codes(rows: list[tuple], parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[dict, list]:
    """Codes, errors and final codebooks for ``(id, vector, label)`` rows, in plain whole numbers."""
    good = sorted((i, [math.floor(1024 * x) for x in v], label) for i, v, label in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(good[0][1]) // parts
    cut = [[v[p * width:(p + 1) * width] for _, v, _ in good] for p in range(parts)]
    books = [part[:entries] for part in cut]

    def nearest(point: list, book: list) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(point, e)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            held = [[] for _ in book]
            for point in cut[p]:
                held[nearest(point, book)[1]].append(point)
            books[p] = [[sum(x) // len(points) for x in zip(*points)] if points else e for points, e in zip(held, book)]
    found = {}
    for at, (i, _, label) in enumerate(good):
        near = [nearest(cut[p][at], books[p]) for p in range(parts)]
        found[i] = ("".join(f"{k:02x}" for _, k in near), sum(d for d, _ in near), label)
    labels = Counter()
    for _, error, label in found.values():
        labels[label] += error
    return {i: (code, error, labels[label]) for i, (code, error, label) in found.items()}, books


def collocations(docs: list[tuple], least: int = 10, most: int = 2000) -> list[tuple]:
    """The ranked phrases of two and three words for ``(text, lang)`` rows."""
    count, words_of = Counter(), Counter()
    for text, lang in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            words_of[lang or "und"] += len(words)
            count.update((lang or "und", *words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    found = {}
    for (lang, *w), a in count.items():
        if len(w) > 1 and a >= least:
            cuts = [(10**6 * a * a // (count[lang, *w[:k]] * count[lang, *w[k:]]), k) for k in range(1, len(w))]
            score, k = min(cuts)
            found[lang, *w] = (score, a, count[lang, *w[:k]], count[lang, *w[k:]])
    for (lang, *w), (_, a, *_) in list(found.items()):
        if len(w) == 3:
            for inner in ((lang, *w[:2]), (lang, *w[1:])):
                if inner in found and 100 * a >= 50 * found[inner][1]:
                    del found[inner]
    out = []
    for lang in words_of:
        ranked = sorted((-s, -a, " ".join(w).encode(), left, r) for (x, *w), (s, a, left, r) in found.items() if x == lang)
        out += [(lang, i, p.decode(), -a, left, r, words_of[lang], -s) for i, (s, a, p, left, r) in enumerate(ranked[:most], 1)]
    return out
