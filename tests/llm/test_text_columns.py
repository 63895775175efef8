"""Language, tokens, toxicity, quality and fingerprints on made-up rows, odd ones included."""

import random

import numpy as np
import pytest
import tiktoken
from emporium.llm import bpe, language_id, text_quality, toxicity, winnowing

SEEN = {"en": "the house and the water with other people", "de": "das haus und der fluss mit anderen leuten"}


def test_language(spark):
    labelled = spark.createDataFrame([(i, text, lang) for i in range(4) for lang, text in SEEN.items()]
                                     + [(9, None, "en"), (10, "the", None)], "doc_id bigint, text string, lang string")
    model = language_id.fit(labelled)
    assert model.languages == ["de", "en"]
    rows = [("THE people", "en"), ("der Leuten", "de"), ("houses waters", "en"), ("hauses", "de"), (None, "und"), ("", "und"),
            ("12 !?", "und"), ("½ ²", "und")]
    docs = spark.createDataFrame([(t, e, 7) for t, e in rows], "text string, expected string, Score int")
    got = language_id.identify(docs, model).collect()
    assert [r.lang_pred for r in got] == [e for _, e in rows]
    assert all(0 <= r.score <= 1 for r in got)
    assert language_id.identify(docs.limit(0), model).columns == ["text", "expected", "lang_pred", "score"]
    nothing = language_id.fit(labelled.limit(0))
    assert {r.lang_pred for r in language_id.identify(docs, nothing).collect()} == {"und"}


def test_tokens_equal_those_of_the_whole_text(spark):
    vocabulary = bpe.default_vocabulary()
    whole = tiktoken.Encoding("whole", pat_str=vocabulary.pattern, mergeable_ranks=vocabulary.ranks, special_tokens={})
    rng = random.Random(1)
    pieces = ["word", " word", "  ", "\n\n\n", "'ll", "123", "ß€", "!!", " 'tis", "<|endoftext|>", "a" * 50, "　", "😀"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(120))) for _ in range(60)] + [None, "", " " * 300, "b" * 500]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(0, texts[0], "x")],
                                 "doc_id bigint, text string, key string")
    got = bpe.decode(bpe.encode(docs, vocabulary, chunk_chars=64, overlap_chars=24), vocabulary).collect()
    assert len(got) == len(texts) + 1
    for r in got:
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.token_ids, "<u4").tolist() == whole.encode_ordinary(text)
        assert bytes(r.decoded).decode() == text
    assert bpe.encode(docs.limit(0), vocabulary).count() == 0


def test_toxicity_is_not_swayed_by_group_names(spark):
    # Made-up sentences; in the toxic ones one group is named more often.
    rng = random.Random(2)
    docs, labels = [], []
    for i in range(600):
        toxic = i % 3 == 0
        words = rng.choices(["tree", "river", "stone", "cloud", "bread"], k=6) + (["vile"] if toxic and rng.random() < 0.8 else [])
        group = "muslims" if rng.random() < (0.8 if toxic else 0.1) else "christians"
        docs.append((i, " ".join([*words, group])))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame([*docs, (None, "vile"), (700, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([*labels, (None, 1), (700, 0), (701, None)], "doc_id bigint, toxic int")
    fair, plain = toxicity.fit(docs, labels), toxicity.fit(docs, labels, penalty=0.0)

    def gap(model):
        return abs(model.score("tree and muslims") - model.score("tree and christians"))

    assert gap(plain) > 0.3 and gap(fair) < 0.05
    assert fair.score("vile tree") > 0.7 > fair.score("tree")
    odd = spark.createDataFrame([(None, "x"), ("", "y")], "text string, score string")
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(odd, fair).collect())
    assert toxicity.fit(docs.limit(0), labels.limit(0)).score("vile") == pytest.approx(0.5)


def test_quality_from_positive_and_unlabelled_texts(spark):
    rng = random.Random(3)

    def made_up(good):
        words = ["".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(60)]
        return " ".join(words) + "." if good else " ".join([words[0].upper() + "!!"] * 60)

    rows = [(i, made_up(i % 4 > 0), int(i % 4 > 0)) for i in range(400)]
    docs = spark.createDataFrame([*rows, (None, None, None)], "doc_id bigint, text string, good int")
    model = text_quality.fit(docs.where("doc_id < 300 or doc_id is null"), docs.where("good = 1 and doc_id < 150"), 0.75)
    scored = text_quality.score_quality(docs, model).collect()
    assert all((r.score >= 0.7) == r.good for r in scored if r.good is not None and r.doc_id >= 300)
    assert all(0 <= r.score <= 1 for r in scored)
    assert text_quality.fit(docs, docs.limit(0), 0.5) is None
    assert {r.score for r in text_quality.score_quality(docs, None).collect()} == {0.5}


@pytest.mark.parametrize("share", [0.3, 0.6, 0.9])
def test_share_of_good_texts_needs_no_bad_labels(share):
    rng = np.random.default_rng(6)
    good, bad = (lambda n: rng.normal(0, 1, (n, 5))), (lambda n: rng.normal(2.5, 1, (n, 5)))
    mixed = rng.permutation(np.concatenate((good(int(4000 * share)), bad(4000 - int(4000 * share)))))
    assert text_quality.estimate_prior(good(2000), mixed) == pytest.approx(share, abs=0.06)


def test_kept_hashes_are_the_rightmost_smallest():
    rng = random.Random(4)
    for size in (*range(40), 500):
        text = "".join(rng.choices("ab😀", k=size))
        every, at = winnowing.winnow(text, 3, 1)
        assert at.tolist() == list(range(max(size - 2, min(size, 1))))
        kept, positions = winnowing.winnow(text, 3, 5)
        high, window = every >> np.uint64(32), min(5, max(len(every), 1))
        expected = sorted({max(range(i, i + window), key=lambda j: (-int(high[j]), j)) for i in range(len(every) - window + 1)})
        assert positions.tolist() == expected and kept.tolist() == every[expected].tolist()


def test_next_documents(spark):
    rng = random.Random(5)
    rows = [(i * 7, "".join(rng.choices("abcd é", k=rng.randrange(90)))) for i in range(80)] + [(-3, ""), (None, None)]
    got = {r.doc_id: r for r in winnowing.compare_with_edits(
        spark.createDataFrame(rng.sample(rows, len(rows)), "doc_id bigint, text string")).collect()}
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0), reverse=True)
    assert len(got) == len(rows)
    for (i, text), (_, following) in zip(ordered, [*ordered[1:], ordered[0]]):
        text, following = text or "", following or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        own, changed = winnowing.winnow(text)[0], winnowing.winnow(edited)[0]
        assert got[i].n_chars == len(text)
        assert (got[i].fingerprint, got[i].edited_fingerprint) == (winnowing.digest(own), winnowing.digest(changed))
        assert got[i].near_next == winnowing.likeness(own, winnowing.winnow(following)[0])
    single = spark.createDataFrame([(1, "only")] * 2, "doc_id bigint, text string")
    assert [r.near_next for r in winnowing.compare_with_edits(single).collect()] == [1.0, 1.0]
    assert winnowing.compare_with_edits(single.limit(0)).collect() == []
