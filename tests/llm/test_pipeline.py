"""The corpus pipeline on small tables made up for the tests."""

import os
import random

import pytest

import corpus_pipeline
from tidemark.llm.common import table

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, row string, start long"


def prose(seed, words=60):
    draw = random.Random(seed)
    return " ".join(f"word{draw.randrange(4000)}" for _ in range(words))


def junk(seed):
    return " ".join(f"{w}$$$" for w in prose(seed).split())


@pytest.fixture()
def folder(spark, scratch):
    """Good and bad documents, copies, a benchmark passage, an address, and odd rows."""
    texts = {i: junk(i) if i % 3 == 0 else prose(i) for i in range(240)}
    texts |= {1000: texts[1], 1001: f"{prose(5000)} {prose(7000, 12)} {prose(5001)}", 1002: f"{prose(6000)} a.b@c.example", 1003: prose(8000, 5000)}
    rows = [(i, t, "en", "s", len(t), None, None) for i, t in texts.items()]
    rows += [(None, prose(9000), None, None, None, None, None)] * 2 + [(1004, None, None, None, None, "x", 7)]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i % 3 > 0), None) for i in range(240)] + [(None, 1, 0), (3, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    items = [(1, prose(7000, 12)), (None, None), (2, "")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_each_stage_takes_effect_and_keeps_the_columns(spark, folder):
    start = table(spark, folder, "documents")
    quality, copies, benchmark, redact, _ = (stage for _, stage in corpus_pipeline.STAGES)
    ids = lambda frame: {r.doc_id for r in frame.select("doc_id").collect()}
    good = quality(spark, start, folder)
    assert ids(good) & set(range(240)) == {i for i in range(240) if i % 3} and {1000, 1001, 1002, 1003} <= ids(good)
    single = copies(spark, start, folder)
    assert ids(start) - ids(single) == {1000} and single.where("doc_id is null").count() == 1
    assert ids(start) - ids(benchmark(spark, start, folder)) == {1001}
    clean = redact(spark, start, folder)
    assert clean.count() == start.count() and clean.where("doc_id = 1002").first().text.endswith(" [email]")
    for frame in good, single, clean:
        assert frame.columns == start.columns


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_all_stages_together(spark, folder, scratch):
    packed = corpus_pipeline.run(spark, folder).collect()
    kept = {r.doc_id for r in packed}
    assert {i for i in range(240) if i % 3} | {1002, 1003, None} <= kept
    assert not kept & {*range(0, 240, 3), 1000, 1001}
    assert max(r.offset + r.length for r in packed) <= 2048


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_empty_tables(spark, scratch):
    schemas = {"documents": DOCUMENTS, "labels": "doc_id long, quality int", "benchmark": "item_id long, text string"}
    for name, schema in schemas.items():
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
