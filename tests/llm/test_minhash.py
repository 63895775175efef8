"""Min-max hashing against comparing every pair of shingle sets."""

import random

import numpy as np
import pytest

from emporium.llm import minhash

from tests.llm import brute_force

DOCS = "doc_id bigint, text string"


def plain_groups(rows, words_each, percent):
    """``{id: (set size, smallest id reachable)}`` for rows with distinct ids."""
    sets = {}
    for i, text in rows:
        words = brute_force.SPACE_WORD.findall((text or "").translate(brute_force.ASCII_LOWER))
        count = max(1, len(words) - words_each + 1) if words else 0
        sets[i] = {tuple(words[k:k + words_each]) for k in range(count)}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if group[b] < group[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0:
                    group[a], changed = group[b], True
    return {i: (len(sets[i]), group[i]) for i in sets}


def edited(text, rng, changes):
    words = text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"n{rng.randrange(1000)}"
    return " ".join(words)


@pytest.mark.parametrize("block_weight", [minhash.BLOCK_WEIGHT, 1500])
def test_groups(spark, monkeypatch, block_weight):
    monkeypatch.setattr(minhash, "BLOCK_WEIGHT", block_weight)  # small blocks split the group of near copies
    rng = random.Random(block_weight)
    base = [" ".join(f"w{rng.randrange(400)}" for _ in range(size)) for size in (90, 120, 40, 9)]
    texts = [edited(rng.choice(base), rng, rng.randrange(5)) for _ in range(110)]
    texts += [*brute_force.made_up_texts(40, 6), None, "", " \n", "One two", "one TWO", "É é", "é É", "a " * 50, "a a a a"]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    for words_each, percent in ((3, 85), (5, 80)):
        got = minhash.near_duplicates(spark.createDataFrame(rows, DOCS), shingle_words=words_each, percent=percent).collect()
        assert len(got) == len(rows)
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == plain_groups(rows, words_each, percent)


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(1)
    signer = minhash.Signer(200)
    pool = rng.integers(0, 1 << 63, 400).astype(np.uint64)
    (low_a, high_a), (low_b, high_b) = signer.values(pool[:300]), signer.values(pool[100:])
    assert abs(np.mean(low_a == low_b) - 0.5) < 0.08 and abs(np.mean(high_a == high_b) - 0.5) < 0.08


def test_odd_rows(spark):
    rows = [(3, "same text here now", 1), (3, "same text here now", 1), (None, "same text here now", 2), (None, "alone", 3),
            (8, "x " * 300_000 + "end", 4), (7, "x " * 200_000 + "end", 5), (9, None, 6)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, set_id int")
    got = sorted(((r.doc_id, r.n_shingles, r.component_id) for r in minhash.near_duplicates(docs).collect()), key=repr)
    assert got == sorted([(3, 1, 3), (3, 1, 3), (None, 1, 3), (None, 1, None), (8, 2, 7), (7, 2, 7), (9, 0, 9)], key=repr)
    assert minhash.near_duplicates(docs.limit(0)).collect() == []
