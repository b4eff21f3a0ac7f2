"""The pipeline from documents to token ids."""

from __future__ import annotations

import corpus_pipeline
from texts import frame, prose

from sensorlogs.llm import jobs


def test_each_stage_takes_effect(spark, data_root, scratch):
    texts = [prose(i + 1, 120) for i in range(20)] + ["too short", prose(3, 120), None]
    item = prose(60, 40)
    texts[7] += " " + item
    docs = frame(spark, texts).selectExpr("doc_id", "'menu\n' || text as text", "'en' as lang", "'s' as source", "0L as n_chars")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in rows} == set(range(20)) - {7}
    from sensorlogs.llm import bpe_chunks
    first = next(r for r in rows if r.doc_id == 0)
    ranks = jobs.tokenizer_file("byte_bpe_50k.tiktoken")
    assert bpe_chunks.decode(ranks, bytes(first.ids)).decode() == texts[0]


def test_one_document_of_each_group_whatever_its_id(spark):
    rows = [(None, prose(1, 120)), (5, prose(2, 120)), (5, prose(2, 120)), (5, prose(3, 120)), (4, prose(3, 120)),
            (None, prose(4, 120)), (None, prose(4, 120)), (9, prose(4, 120))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([rows[0], rows[1], rows[4], rows[7]], key=str)


def test_odd_tables(spark, data_root):
    ids = {r.doc_id for r in jobs.documents(spark, f"{data_root}/odd").collect()}
    assert {r.doc_id for r in corpus_pipeline.run(spark, f"{data_root}/odd").collect()} < ids


def test_clashing_columns_and_odd_ids_survive_each_stage(spark, scratch):
    """Two clean rows without id, one id for a leaking and a clean text, and extra columns."""
    item = prose(60, 40)
    rows = [(None, prose(1, 120)), (None, prose(2, 120)), (7, prose(3, 120)), (7, f"{prose(4, 120)} {item}"), (None, f"{prose(5, 120)} {item}")]
    rows = [(i, t, "en", "s", 0, "mine", -1, k) for k, (i, t) in enumerate(rows)]
    names = "doc_id long, text string, lang string, source string, n_chars long, kept string, n_words long, n_lines_dropped long"
    docs = spark.createDataFrame(rows, names)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    left = {"decontamination": rows[:3]}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, scratch)
        assert out.columns == docs.columns
        got = [(*r[:4], 0, *r[5:]) for r in out.collect()]
        assert sorted(got, key=str) == sorted(left.get(name, rows), key=str), name
