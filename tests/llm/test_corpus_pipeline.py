import os

import corpus_pipeline
from areapulse.llm.common import documents


def test_every_stage_takes_odd_and_empty_tables(spark, odd_docs, odd_dir, scratch):
    for name, table in (("odd", odd_docs), ("empty", odd_docs.limit(0))):
        for stage, apply in corpus_pipeline.STAGES[:-1]:
            apply(spark, table, odd_dir).write.parquet(path := os.path.join(scratch, name, stage))
            assert spark.read.parquet(path).columns == table.columns
        assert "doc_id" in corpus_pipeline.STAGES[-1][1](spark, table, odd_dir).columns


def test_texts_of_uncertain_language_stay(spark):
    # made-up languages, and a word of none of them
    texts = {"aa": "karo mitu nero kami", "bb": "schung verein keitung", "cc": "plof wug zyx"}
    rows = [(i, t, lang) for i, (lang, t) in enumerate([*texts.items()] * 8)]
    docs = spark.createDataFrame([*rows, (100, "Ööö", None), (101, "123", None)], "doc_id long, text string, lang string")
    kept = {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert kept == {*range(len(rows)), 100}


def test_near_copies_with_unclear_ids_go(spark):
    # made-up texts of many words; a changed word at the end leaves a near copy
    one, two = (" ".join(f"{name}{i}" for i in range(3_000)) for name in "ab")
    rows = [(None, one), (None, one + " x"), (None, one), (5, two), (5, two + " x"), (None, two), (7, "c"), (None, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    assert sorted((r["doc_id"] or 0, r["text"][0]) for r in kept) == [(0, "a"), (0, "d"), (5, "b"), (7, "c")]


def test_run_packs_what_the_stages_keep(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = corpus_pipeline.run(spark, folder).collect()
    docs = {r["doc_id"]: r["text"] for r in documents(spark, folder).collect()}
    kept = {r["doc_id"] for r in rows}
    assert 0.5 * len(docs) < len(kept) < len(docs)
    assert len({docs[d] for d in kept}) == len(kept)
