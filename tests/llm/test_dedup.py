"""Repeated passages, near-duplicates and benchmark passages against plain versions on made-up texts."""

import random

from emporium.llm import decontaminate, simhash, substring

from tests.llm import brute_force

DOCS = "doc_id bigint, text string"


def test_repeated_passages(spark):
    texts = [*brute_force.made_up_texts(120, 1), None, "", " \n", "a " * 60, "a " * 30, "x\ty\x0bz   é"]
    rows = list(enumerate(texts))
    got = substring.remove_repeats(spark.createDataFrame(rows, DOCS))
    assert {(r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in got.collect()} == brute_force.repeats(rows)


def test_repeated_passages_odd_rows(spark):
    passage = " ".join(f"p{i}" for i in range(20))
    rows = [(5, passage + "\n\nown words", 1, "a"), (5, passage, 2, "b"), (None, passage, 3, None), (None, passage, 3, None),
            (9, "start\n" + passage + " end", 4, "c")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_words int, chunk string")
    got = sorted(((r.doc_id, r.text, r.n_removed, r.chunk) for r in substring.remove_repeats(docs).collect()), key=repr)
    assert got == sorted([(5, rows[0][1], 0, "a"), (5, passage, 0, "b"), (None, "", 20, None), (None, "", 20, None),
                          (9, "start\nend", 20, "c")], key=repr)
    assert substring.remove_repeats(docs.limit(0)).collect() == []


def test_fingerprints_and_groups(spark):
    texts = [*brute_force.made_up_texts(60, 2, vocabulary=5), None, "", "One two", "one TWO", "É é"]
    rows = list(enumerate(texts))
    got = simhash.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    expected = {i: brute_force.simhash(t) for i, t in rows}
    assert {r.doc_id: r.fingerprint for r in got} == {i: f"{f:016x}" for i, f in expected.items()}
    group = {i: i for i in expected}
    for _ in group:  # smallest ids spread over links
        for a in group:
            group[a] = min(group[b] for b in group if (expected[a] ^ expected[b]).bit_count() <= 2)
    assert {r.doc_id: r.component_id for r in got} == group
    assert sum(r.keeper for r in got) == len(set(group.values()))


def test_close_pairs_in_crowded_blocks(spark, monkeypatch):
    rng = random.Random(3)
    start = rng.getrandbits(63)
    values = {start ^ sum(1 << rng.randrange(20) for _ in range(3)) for _ in range(150)} | {0, -1, -2}
    frame = spark.createDataFrame([(v,) for v in values], "fp bigint")
    for crowd in (256, 4):
        monkeypatch.setattr(simhash, "CROWD", crowd)
        assert {(r.a, r.b) for r in simhash.close_pairs(frame).collect()} == brute_force.close(values)


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "same text here now", "x"), (3, "same text here now", "x"), (1, "same text here now", "y"),
            (None, "same text here now", "z"), (4, "another one that differs a lot", None), (None, "no id but own words", "q")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, fp string")
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((tuple(r) for r in kept.collect()), key=repr) == sorted([rows[2], rows[4], rows[5]], key=repr)


def test_benchmark_passages(spark):
    texts = [*brute_force.made_up_texts(100, 4, vocabulary=30), None, "", "THE end", "W1-w2/w3"]
    rows = list(enumerate(texts))
    rng = random.Random(5)
    items = [(i, " ".join(t.split()[:rng.choice((3, 12, 25))]).upper()) for i, t in enumerate(rng.sample(texts[:100], 12))]
    items += [(50, None), (51, "..."), (52, "the END!"), (52, "the END!"), (53, "w1")]
    got = decontaminate.benchmark_overlap(spark.createDataFrame(rows, DOCS),
                                          spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert {r.doc_id: (r.n_hit, r.item_ids) for r in got} == brute_force.benchmark_hits(rows, items)


def test_benchmark_odd_rows(spark):
    quote = " ".join(f"q{i}" for i in range(12))
    rows = [(1, quote, "a"), (1, quote, "a"), (None, quote, "b"), (None, "clean", "c"), (2, None, "d")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, hits string")
    items = spark.createDataFrame([(None, quote)], "item_id bigint, text string")
    assert {(r.doc_id, r.hits) for r in decontaminate.without_benchmark(docs, items).collect()} == {(None, "c"), (2, "d")}
    assert decontaminate.without_benchmark(docs, items.limit(0)).count() == 5
    assert decontaminate.benchmark_overlap(docs.limit(0), items).collect() == []
