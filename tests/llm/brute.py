"""Plain-Python versions of what the corpus operators compute."""

import re


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def near_duplicates(texts, width, percent):
    """doc id -> (set size, smallest id reachable)."""
    sets = {}
    for doc, text in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets[doc] = {tuple(w[k:k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    label = {d: d for d in sets}
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b])
             >= percent * len(sets[a] | sets[b])]
    for a, b in pairs:
        old, new = max(label[a], label[b]), min(label[a], label[b])
        label = {d: new if x == old else x for d, x in label.items()}
    return {d: (len(s), label[d]) for d, s in sets.items()}
