"""Plain, slow versions of the corpus operators' rules, one document at a time."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

WORD = re.compile(r"[^\x20\x09-\x0D]+")
NAME_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def quality_figures(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(runs)
    repeated = {i + k for i, r in enumerate(runs) if seen[r] > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated),
            len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def shingle_set(text: str | None, width: int) -> set:
    words = WORD.findall((text or "").translate(LOWER))
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


def near_components(docs: list[tuple], width: int) -> dict:
    """doc_id -> (size of its shingle set, smallest doc_id reachable)."""
    sets = {i: shingle_set(t, width) for i, t in docs}
    holders: dict = {}
    for i, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(i)
    common = Counter((a, b) for h in holders.values() for k, a in enumerate(h) for b in h[k + 1:])
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for (a, b), n in common.items():
        if 100 * n >= 80 * (len(sets[a]) + len(sets[b]) - n):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {i: (len(sets[i]), find(i)) for i in sets}


def without_repeats(docs: list[tuple], length: int = 200) -> dict:
    """doc_id -> (bytes, removed bytes, spans, digest of the rest)."""
    raws = [(i, (t or "").encode()) for i, t in docs]
    seen = Counter(raw[s:s + length] for _, raw in raws for s in range(len(raw) - length + 1))
    out = {}
    for i, raw in raws:
        covered = bytearray(len(raw))
        done = 0
        for s in range(len(raw) - length + 1):
            if seen[raw[s:s + length]] > 1:
                at = max(s, done)
                done = s + length
                covered[at:done] = b"\1" * (done - at)
        kept = bytes(x for x, c in zip(raw, covered) if not c)
        spans = len(re.findall(b"\1+", covered))
        out[i] = (len(raw), sum(covered), spans, hashlib.sha256(kept).hexdigest())
    return out


def license_places(text: str | None) -> tuple:
    words = NAME_WORD.findall((text or "").translate(LOWER))
    places, labels = [], set()
    for label, phrase in (("mit", "mit license"), ("apache", "apache license"),
                          ("gpl", "general public license")):
        phrase = phrase.split()
        for i in range(len(words)):
            if words[i:i + len(phrase)] == phrase:
                places.append(i)
                labels.add(label)
    return (len(words), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(labels)))


def spelling_words(docs: list[tuple]) -> Counter:
    """Counts of words of 7 letters or more that occur twice, after the made-up typing errors."""
    seen: Counter = Counter()
    for i, text in docs:
        for run in re.findall(r"[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(LOWER)
            h = zlib.crc32(f"{i}:{run}".encode())
            at = h % len(run) if h % 31 == 0 else len(run)
            seen[run[:at] + run[at + 1:]] += 1
    return Counter({w: n for w, n in seen.items() if n > 1 and len(w) > 6})


def spelling_table(counts: Counter) -> dict:
    """word -> (form, root, n, near words, count of the form)."""
    near: dict = {w: set() for w in counts}
    masks: dict = {}
    for word in counts:
        for i in range(len(word)):
            masks.setdefault((word[:i], word[i + 1:]), []).append(word)
            shorter = word[:i] + word[i + 1:]
            if shorter in counts:
                near[word].add(shorter)
                near[shorter].add(word)
    for group in masks.values():
        for word in group:
            near[word].update(x for x in group if x != word)
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        forms[word] = best if best and counts[best] >= 10 * counts[word] else None
    out = {}
    for word, form in forms.items():
        root = word
        while forms[root]:
            root = forms[root]
        out[word] = (form, root, counts[word], len(near[word]), counts[form] if form else None)
    return out


def aligned_tokens(docs: list[tuple], encode_a, bytes_a, encode_b, bytes_b) -> dict:
    """doc_id -> the eight figures of two tokenizations, byte by byte."""
    links, figures = {}, {}
    for i, text in docs:
        raw = (" " + text).encode() if text else b""
        sides = [(encode_a(" " + text), bytes_a), (encode_b(text), bytes_b)] if text else []
        if not text or any(b"".join(map(spell, ids)) != raw for ids, spell in sides):
            links[i], figures[i] = [], (0, 0, 0, "")
            continue
        owners, ends = [], []
        for ids, spell in sides:
            owner = [k for k, t in enumerate(ids) for _ in spell(t)]
            owners.append(owner)
            ends.append({p + 1 for p in range(len(raw)) if p + 1 == len(raw) or owner[p + 1] != owner[p]})
        a, b = sides[0][0], sides[1][0]
        links[i] = [(a[x], b[y]) for x, y in dict.fromkeys(zip(*owners))]
        groups, start = [], 0
        for end in sorted(ends[0] & ends[1]):
            groups.append("|".join(",".join(str(ids[k]) for k in dict.fromkeys(owner[start:end]))
                                   for ids, owner in zip((a, b), owners)))
            start = end
        figures[i] = (len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest())
    held = Counter(pair for found in links.values() for pair in set(found))
    top: dict = {}
    for (a, _), n in held.items():
        top[a] = max(n, top.get(a, 0))
    return {i: (*figures[i][:3], len(found), sum(held[p] == top[p[0]] for p in found),
                sum(held[p] for p in found), figures[i][3]) for i, found in links.items()}
