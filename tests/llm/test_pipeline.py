"""The corpus pipeline as a whole and stage by stage, on invented documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

# The last columns have names that the stages use themselves.
DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, score string, found_id int, drop_lines int, dropped_lines string"
WORDS = {"aa": "tok mip rusa lem dor nuk", "bb": "élan çava être déjà voilà été"}


def invented(seed, lang, words=60):
    return " ".join(f"{word}{k % 7}" for k, word in enumerate(random.Random(seed).choices(WORDS[lang].split(), k=words)))


def documents(spark, rows):
    return spark.createDataFrame([(i, text, lang, "s", None if text is None else len(text), "old", 7, 8, "nine") for i, text, lang in rows], DOCUMENT)


def others(frame):
    return {tuple(row)[-4:] for row in frame.collect()}


def test_unlabelled_documents_stay(spark, scratch_dir):
    rows = [(1, "some words", None), (2, "12 %", None), (3, None, None), (None, "more words", None)]
    kept = corpus_pipeline.keep_known_languages(spark, documents(spark, rows), scratch_dir)
    assert sorted((r.doc_id or 0, r.lang) for r in kept.collect()) == [(0, None), (1, None)]


def test_unwanted_languages_leave(spark, scratch_dir):
    rows = [(k, invented(k, "ab"[k % 2] * 2), "ab"[k % 2] * 2 if k % 5 else None) for k in range(100)]
    frame = documents(spark, rows)
    kept = corpus_pipeline.keep_known_languages(spark, frame, scratch_dir, languages=["aa"])
    assert {(r.doc_id, r.lang) for r in kept.collect()} == {(k, "aa") for k in range(0, 100, 2)}
    assert kept.columns == frame.columns and others(kept) == {("old", 7, 8, "nine")}


@pytest.mark.parametrize("copies", [0, 1])
def test_all_stages(spark, scratch_dir, copies):
    passage = "one two three four five six seven eight nine ten eleven"
    line = invented(500, "aa", 20)
    rows = [(k, f"{invented(k, 'aa', 80)}\n{invented(k + 900, 'bb', 40)}", "aa") for k in range(1, 21)]
    rows += [(30, rows[0][1].replace("tok1", "tok1 x", 1), "aa"), (31, f"{invented(31, 'bb')} {passage}", "bb"), (32, None, None),
             (33, f"{line}\n{invented(33, 'aa')}", None), (34, f"{line}\n{invented(34, 'aa')}", None), (35, "--", "bb")]
    frame = documents(spark, rows * copies)
    frame.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, passage), (2, "tok1"), (3, None)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = frame
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.staged(stage(spark, docs, scratch_dir), "stage")
        assert docs.columns == frame.columns
    texts = {r.doc_id: r.text for r in docs.collect()}
    packed = corpus_pipeline.run(spark, scratch_dir).collect()
    assert {r.doc_id for r in packed} == set(texts)
    if copies:
        assert set(texts) == {*range(1, 21), 33, 34}
        assert texts[34] == rows[-2][1].split("\n")[1] and texts[33] == rows[-3][1]
        assert others(docs) == {("old", 7, 8, "nine")}
