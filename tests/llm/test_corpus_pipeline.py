"""The corpus pipeline over a folder of made-up tables."""

import corpus_pipeline
from emporium.session import work_dir


def test_stages_keep_clean_documents(spark):
    folder = work_dir(spark, "tables")
    own = {i: " ".join(f"{'abcdefghij'[i]}{'abcdefghij'[j % 10]}{'klmnopqrst'[j // 10]}" for j in range(60)) for i in range(6)}
    passage = " ".join(own[0].split()[10:40])
    rows = [(0, own[0], "en"), (1, own[1], None), (2, own[1], "en"), (3, own[2] + "\n" + passage, "en"), (4, "123 456", "en"),
            (5, None, "en"), (6, own[3], "en"), (7, own[4], "en"), (7, own[4], "en")]
    spark.createDataFrame([(i, t, lang, None, len(t or "")) for i, t, lang in rows],
                          "doc_id bigint, text string, lang string, source string, n_chars bigint") \
        .write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, " ".join(own[3].split()[5:20]))], "item_id bigint, text string") \
        .write.parquet(f"{folder}/benchmark.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert sorted(got) == [0, 1, 3, 7]
    assert got[3].text.split() == own[2].split() and got[3].n_chars == len(got[3].text)
    assert all(r.token_ids for r in got.values())


def test_documents_without_any_language_label_are_kept(spark):
    folder = work_dir(spark, "tables")
    texts = ["the quick brown fox jumps over a lazy dog", "viele kleine Wellen schlagen leise ans Ufer", "123 456", None, ""]
    spark.createDataFrame([(i, t, None, None, len(t or "")) for i, t in enumerate(texts)],
                          "doc_id bigint, text string, lang string, source string, n_chars bigint") \
        .write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert {r.doc_id: r.text for r in corpus_pipeline.run(spark, folder).collect()} == dict(enumerate(texts[:2]))


def test_languages_are_filled_in_and_columns_of_any_name_are_kept(spark):
    folder = work_dir(spark, "tables")
    english = ["the quick brown fox jumps over a lazy dog", "the dog sleeps and the fox runs over the hill"]
    german = ["viele kleine Wellen schlagen leise ans Ufer", "die kleinen Wellen schlagen viele Male ans Ufer"]
    clashing = ["score", "lang_pred", "n_words", "n_removed", "kept_sha256", "rest", "fp", "text_hash", "n_hit", "none"]
    rows = [(i, text, lang, None, 0, *[f"{c}{i}" for c in clashing]) for i, (text, lang) in enumerate(
        [(english[0], "en"), (german[0], "de"), (english[1], None), (german[1], None), ("½ 3", None)])]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, "
                          + ", ".join(f"{c} string" for c in clashing)).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert {i: r.lang for i, r in got.items()} == {0: "en", 1: "de", 2: "en", 3: "de"}
    assert all(r[c] == f"{c}{i}" for i, r in got.items() for c in clashing)
