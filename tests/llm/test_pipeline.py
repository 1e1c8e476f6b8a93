"""Stages of the corpus pipeline on small made-up texts."""

import corpus_pipeline


def test_texts_four_fifths_alike_are_near_duplicates(spark):
    # 96 shingles each, of which 86 are shared: a similarity of 0.81.
    words = [f"w{k}" for k in range(100)]
    other = [f"new{k}" if k in (20, 60) else w for k, w in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(other)), (3, "something else")], "doc_id bigint, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()} == {1, 3}
