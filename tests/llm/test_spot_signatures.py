"""Spot signatures of made-up texts with hidden common words, and with none."""

from pyspark.sql import functions as F

from tracegraph.llm.spot_signatures import likeness, signatures


def test_texts_without_common_words_stay_comparable(spark):
    words = [f"sana{k}" for k in range(40)]
    edited = words[:20] + ["muu"] + words[21:]
    rows = [(" ".join(words), " ".join(edited)), ("the%%% cat sat, (of) old age", "the cat sat, of old age")]
    found = spark.createDataFrame(rows, "a string, b string").select(likeness(signatures(F.col("a")), signatures(F.col("b"))).alias("x")).collect()
    # Two of 39 pairs differ on each side.
    assert [r.x for r in found] == [37 / 41, 1.0]
