"""Boilerplate lines against SQL over the same tables, and made-up hosts."""

from __future__ import annotations

import compare
import duckdb
from texts import ODD_TEXTS, frame, prose

from sensorlogs.llm import jobs, line_frequency


def test_matches_sql(spark, data_root):
    for scale in ("sf0.01", "odd"):
        tables = f"{data_root}/{scale}"
        con = duckdb.connect()
        con.execute(f"create view documents as select * from '{tables}/documents.parquet'")
        compare.assert_same_bag(jobs.boilerplate_free_documents(spark, tables), con,
                                line_frequency.BOILERPLATE_FREE_TEXTS)


def test_lines_common_on_one_host_only(spark):
    rows = [(i, f"menu\nown {i}\n\nmenu", "a", 0) for i in range(12)]
    rows += [(100 + i, f"own {i}\nmenu" if i == 0 else f"only {i}", "b", 0) for i in range(12)]
    rows += [(200 + i, "a copy\nof one page", "c", 0) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_lines_dropped int")
    out = {r.doc_id: (r.text, r.n_lines_dropped) for r in line_frequency.drop_boilerplate_lines(docs).collect()}
    assert out[3] == ("own 3\n", 2)
    assert out[100] == ("own 0\nmenu", 0)
    assert out[205] == ("a copy\nof one page", 0)


def left_of(spark, texts: list[str]) -> list[str]:
    """What stays of one host's pages."""
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    return [r.text for r in line_frequency.drop_boilerplate_lines(docs).orderBy("doc_id").collect()]


def test_footer_of_one_section(spark):
    clean = [f"own {i}\nmore {i}" + "\nquoted" * (i >= 396) for i in range(400)]
    assert left_of(spark, [t + "\nfooter" * (i < 12) for i, t in enumerate(clean)]) == clean


def test_small_hosts(spark):
    for pages in (5, 50):
        clean = [f"own {i}" + "\nquoted" * (i >= pages - 2) for i in range(pages)]
        assert left_of(spark, [t + "\nmenu" * (i < 3) for i, t in enumerate(clean)]) == clean


def test_copies_with_other_words_count_once(spark):
    words = prose(1, 150).split()
    copies = [" ".join([*words[:i], f"changed{i}", *words[i + 1:]]) + "\nlast line of the copied text" for i in range(60)]
    clean = copies + [prose(i, 40) for i in range(100, 200)]
    assert left_of(spark, [t + "\nfooter" * (i % 20 == 0) for i, t in enumerate(clean)]) == clean


def test_odd_texts_stay(spark):
    out = line_frequency.drop_boilerplate_lines(frame(spark, ODD_TEXTS)).orderBy("doc_id").collect()
    assert [r.text for r in out] == ODD_TEXTS
    assert line_frequency.drop_boilerplate_lines(frame(spark, ["a"]).limit(0)).count() == 0
