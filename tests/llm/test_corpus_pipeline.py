"""The stages on small documents made for each case, and the whole run."""

import corpus_pipeline
from ledgerlens.llm import jobs


def test_each_stage_keeps_clean_documents(spark):
    clean = [f"Document {i} tells of {i * 7} things, none of which the others know; word{i} and item{i * 3}." for i in range(12)]
    copy = " ".join(f"w{i}" for i in range(200))
    rows = [(i, f"{text}\nAll rights reserved.", None, "s") for i, text in enumerate(clean)]
    rows += [(20, "12 34 !!", None, "s"), (21, copy, "en", "s"), (22, copy + " more", "en", "s"), (23, None, "en", "s"), (24, "All rights reserved.", "en", "s")]
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == columns
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert texts.keys() == {*range(12), 21}
    assert [texts[i] for i in range(1, 12)] == clean[1:]
    assert texts[0].endswith("reserved.")


def test_documents_without_any_language(spark):
    """Without a language to learn from, only documents without a letter go."""
    rows = [(1, "A clean text.", None), (2, "été", None), (3, "12 34 !!", None), (4, None, "en"), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert sorted(map(tuple, kept.collect())) == rows[:2]


def test_near_copies_without_an_id(spark):
    """Documents without an id are in no group and stay, equal ones too."""
    text = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(1, text), (2, text), (None, text), (None, text), (None, None)], "doc_id long, text string")
    kept = [r.doc_id for r in corpus_pipeline.without_near_copies(spark, docs, "").collect()]
    assert sorted(kept, key=str) == [1, None, None, None]


def test_whole_run(spark, tables_dir):
    packed = corpus_pipeline.run(spark, tables_dir)
    given = jobs.table(spark, tables_dir, "documents").count()
    assert 0.5 * given < packed.select("doc_id").distinct().count() < given
