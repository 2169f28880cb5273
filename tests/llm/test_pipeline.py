from __future__ import annotations

from collections import Counter

import corpus_pipeline
from invented_prose import prose


def test_stages_drop_what_they_should_and_keep_the_columns(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small)
        assert kept.schema.names == docs.schema.names
        dropped = docs.count() - kept.count()
        assert (0 if name == "near dedup" else 1) <= dropped < 200, name
        docs = spark.createDataFrame(kept.collect(), docs.schema)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_rows_are_judged_by_id_and_text(spark, small, make_docs):
    one, two, three = (prose(n, 80) for n in (1, 2, 3))
    docs = make_docs([(1, one), (2, one), (1, two), (3, three), (3, three), (None, three), (None, None), (4, ""), (None, None)])
    stages = dict(corpus_pipeline.STAGES)
    kept = stages["exact dedup"](spark, docs, small)
    assert kept.columns == docs.columns
    assert Counter((row.doc_id, row.text) for row in kept.collect()) == Counter([(2, one), (1, two), (3, three), (4, "")])
    near = make_docs([(5, one), (6, one), (5, two), (None, three)])
    assert Counter((row.doc_id, row.text) for row in stages["near dedup"](spark, near, small).collect()) == Counter(
        [(5, one), (5, two), (None, three)])
    leak = spark.read.parquet(f"{small}/benchmark.parquet").first().text
    clean = stages["decontamination"](spark, make_docs([(7, leak), (7, one), (None, leak), (None, two)]), small)
    assert Counter((row.doc_id, row.text) for row in clean.collect()) == Counter([(7, one), (None, two)])
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), small).count() == 0, name
