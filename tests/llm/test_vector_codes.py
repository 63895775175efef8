"""Vector codes against a plain version with Python's own integers, and odd rows."""

import hashlib
import math
import random

import numpy as np
import pytest

from emporium.llm import vector_codes
from emporium.session import work_dir


def plain_codes(rows, parts=8, entries=16, rounds=6):
    """``({id: (code, error)}, codebooks)`` for rows ``(id, vector)`` of equal length with distinct ids."""
    kept = sorted((i, [math.floor(4096 * x) for x in v]) for i, v in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    size = len(kept[0][1]) // parts
    cut = {i: [v[p * size:(p + 1) * size] for p in range(parts)] for i, v in kept}
    books = [[cut[i][p] for i, _ in kept[:entries]] for p in range(parts)]

    def assign(part, book):
        return min((sum((x - y) ** 2 for x, y in zip(part, entry)), e) for e, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for i in cut:
                members.setdefault(assign(cut[i][p], book)[1], []).append(cut[i][p])
            for e, found in members.items():
                book[e] = [sum(column) // len(found) for column in zip(*found)]
    out = {}
    for i in cut:
        best = [assign(part, book) for part, book in zip(cut[i], books)]
        out[i] = "".join(f"{e:02x}" for _, e in best), sum(d for d, _ in best)
    return out, books


@pytest.mark.parametrize("size", [8, 24, 40])
def test_codes_and_codebooks(spark, size):
    rng = random.Random(size)
    rows = [(i, [rng.choice((-0.5, 0.0, 0.25)) + rng.gauss(0, 0.1) for _ in range(size)]) for i in range(150)]
    rows += [(200 + i, rows[3][1]) for i in range(20)]
    rows += [(-1, None), (-2, [None] * size), (-3, [math.nan] * size), (-4, [math.inf] + [0.0] * (size - 1))]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    coded, books = vector_codes.compress(frame)
    expected, expected_books = plain_codes(rows)
    assert {r.vec_id: (r.code, r.error) for r in coded.collect()} == expected
    assert books.tolist() == expected_books


def test_distances_are_exact_at_the_limit():
    rows = np.array([[vector_codes.LIMIT] * 128, [-vector_codes.LIMIT] * 128])
    best, distance = vector_codes.nearest(rows, rows[::-1])
    assert best.tolist() == [1, 0] and distance.tolist() == [0, 0]
    best, distance = vector_codes.nearest(rows[:1], rows[1:])
    assert distance.tolist() == [128 * (2 * vector_codes.LIMIT) ** 2]


def test_odd_rows(spark):
    rows = [(2, [0.5] * 9, "a", 1), (2, [0.5] * 9, "a", 1), (None, [1e30, -1e30], None, 2), (7, [], "b", 3)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, error string, _id int")
    coded, books = vector_codes.compress(frame)
    assert coded.columns == ["vec_id", "_id", "code", "error"]
    assert sorted(tuple(r) for r in coded.collect() if r.vec_id) == [(2, 1, "00" * 8, 0)] * 2
    assert books.shape == (8, 3, 2)
    coded, books = vector_codes.compress(frame.limit(0))
    assert coded.collect() == [] and books.size == 0


def test_embeddings_report(spark):
    rng = random.Random(9)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(16)], rng.choice((None, 1, 2))) for i in range(60)] + [(99, None, 1)]
    folder = work_dir(spark, "tables")
    spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int").write.parquet(
        f"{folder}/embeddings.parquet")
    codes, books = plain_codes([(i, v) for i, v, _ in rows])
    by_label = {}
    for i, _, label in rows:
        by_label[label] = by_label.get(label, 0) + codes.get(i, (None, 0))[1]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    got = vector_codes.compress_embeddings_job(spark, folder).collect()
    assert {tuple(r) for r in got} == {(i, *codes[i], by_label[label], digest) for i, _, label in rows if i in codes}
