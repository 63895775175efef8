"""Plain versions of the text operators, for small inputs."""

import hashlib
import random
import re
from itertools import combinations

import xxhash

SPACE_WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ASCII_LOWER = {i: i + 32 for i in range(65, 91)}


def made_up_texts(count: int, seed: int, vocabulary: int = 60, longest: int = 80) -> list[str]:
    """Random texts, some of which quote passages of others."""
    rng = random.Random(seed)
    texts = []
    for _ in range(count):
        words = [f"w{rng.randrange(vocabulary)}" for _ in range(rng.randrange(longest))]
        if texts and rng.random() < 0.6:
            source = rng.choice(texts).split()
            start = rng.randrange(len(source) + 1)
            at = rng.randrange(len(words) + 1)
            words[at:at] = source[start:start + rng.randrange(40)]
        texts.append(" ".join(words))
    return texts


def repeats(rows, length=13):
    """``(id, words, removed, digest of the kept words)`` for rows with distinct ids."""
    words = {i: SPACE_WORD.findall(t or "") for i, t in rows}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - length + 1):
            first.setdefault(tuple(words[i][k:k + length]), i)
    out = set()
    for i, w in words.items():
        gone = {j for k in range(len(w) - length + 1) if first[tuple(w[k:k + length])] < i for j in range(k, k + length)}
        kept = " ".join(x for j, x in enumerate(w) if j not in gone)
        out.add((i, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return out


def simhash(text):
    words = SPACE_WORD.findall((text or "").translate(ASCII_LOWER))
    hashes = [xxhash.xxh64(" ".join(words[i:i + 3]).encode(), 42).intdigest()
              for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def close(values, bits=2):
    return {(a, b) for a, b in combinations(sorted(values), 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= bits}


def benchmark_hits(rows, items, length=10):
    """``{id: (hit words, sorted items)}`` for the rows that share a window."""
    windows = {}
    for name, text in items:
        w = PLAIN_WORD.findall((text or "").translate(ASCII_LOWER))
        size = min(length, len(w))
        for i in range(len(w) - size + 1) if w else ():
            windows.setdefault(tuple(w[i:i + size]), set()).add(str(name))
    out = {}
    for i, text in rows:
        w, hit, found = PLAIN_WORD.findall((text or "").translate(ASCII_LOWER)), set(), set()
        for size in {len(k) for k in windows}:
            for k in range(len(w) - size + 1):
                if tuple(w[k:k + size]) in windows:
                    hit.update(range(k, k + size))
                    found |= windows[tuple(w[k:k + size])]
        if hit:
            out[i] = len(hit), sorted(found)
    return out
