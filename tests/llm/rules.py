"""The rules of the corpus operators, stated in plain Python over small rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def spaced(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def benchmark_hits(docs, items, window=13):
    """{doc: (words, hit words, item ids)}"""
    word = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows = defaultdict(set)
    for item, text in items:
        words = re.findall(word, lower(text))
        size = min(window, len(words))
        for i in range(len(words) - size + 1) if words else ():
            windows[tuple(words[i : i + size])].add(str(item))
    out = {}
    for doc, text in docs:
        words, hit, found = re.findall(word, lower(text)), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if items_here := windows.get(tuple(words[i : i + size])):
                    found |= items_here
                    hit |= set(range(i, i + size))
        out[doc] = (len(words), len(hit), sorted(found))
    return out


def without_known(docs, window=13):
    """{doc: (words, removed words, kept text)}"""
    first, out = {}, {}
    for doc, text in docs:
        words = spaced(text)
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            first[key] = min(first.get(key, doc), doc)
    for doc, text in docs:
        words, hit = spaced(text), set()
        for i in range(len(words) - window + 1):
            if first[tuple(words[i : i + window])] < doc:
                hit |= set(range(i, i + window))
        out[doc] = (len(words), len(hit), " ".join(w for i, w in enumerate(words) if i not in hit))
    return out


def similar_groups(docs, size, percent):
    """{doc: (n-grams, least linked id)}"""
    sets = {}
    for doc, text in docs:
        words = spaced(lower(text))
        grams = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}
        sets[doc] = grams if len(words) >= size else ({tuple(words)} if words else set())
    group = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    return {doc: (len(sets[doc]), group[doc]) for doc in sets}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def hash_tree(leaves):
    """Top digest of the leaves, and for each the digests beside it on its way up, as (left, right)."""
    proofs, nodes = [[] for _ in leaves], [(leaf, [i]) for i, leaf in enumerate(leaves)]
    while len(nodes) > 1:
        level = []
        for a, b in zip(nodes[::2], [*nodes[1::2], None]):
            for i in a[1]:
                proofs[i].append(("", b[0] if b else ""))
            for i in b[1] if b else ():
                proofs[i].append((a[0], ""))
            level.append((sha(a[0] + b[0]), a[1] + b[1]) if b else (sha(a[0]), a[1]))
        nodes = level
    return nodes[0][0], proofs


def manifest(leaves):
    """Sorted (id, leaf, subroot, root, proof) for rows (group, id, leaf)."""
    groups = defaultdict(list)
    for group, key, leaf in leaves:
        groups[group].append((key is not None, key, leaf))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [hash_tree([x[2] for x in sorted(groups[g])]) for g in names]
    root, above = hash_tree([t[0] for t in trees]) if trees else ("", [])
    out = []
    for name, (top, proofs), more in zip(names, trees, above):
        out += [(x[1], x[2], top, root, p + more) for x, p in zip(sorted(groups[name]), proofs)]
    return sorted(out, key=repr)


def divergence(docs, min_docs, k):
    """{(lang, source, part, item, value, rank)} for rows (text, lang, source)."""
    counts, lang_counts, holders = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        counts[lang or "", source or ""].update(terms)
        lang_counts[lang or ""].update(terms)
        holders[lang or ""].update(set(terms))
    out = set()
    for lang, source in counts:
        kept = [t for t, n in holders[lang].items() if n >= min_docs]

        def shares(found, kept=kept):
            total = sum(found[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (found[t] + 1) // total for t in kept}

        p, usual = shares(counts[lang, source]), shares(lang_counts[lang])
        others = {s: shares(counts[lang, s]) for x, s in counts if x == lang and s != source}
        pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), s.encode()) for s, q in others.items()]
        terms = [(-((p[t] - usual[t]) ** 2 // usual[t]), t.encode()) for t in kept if counts[lang, source][t] and p[t] > usual[t]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:k])):
            out |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


def plain_identifiers(text):
    """(kind, start, end) by kind, then start."""
    def luhn(digits):
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0

    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    return [(kind, *m.span()) for kind, (pattern, holds) in kinds.items() for m in re.finditer(pattern, text) if holds(m)]
