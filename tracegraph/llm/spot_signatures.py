"""Document fingerprints from chains of content words that follow common words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracegraph.functions.staging import materialize
from tracegraph.operators.components import cut

# Very frequent function words of English, German, French and Spanish.
COMMON_WORDS = (
    "a an and are as at be by for from in is it of on or that the this to was were will with "
    "als auf aus das dem den der des die ein eine für im ist mit nicht sich sie und von zu "
    "au aux avec ce dans des du elle en est et il la le les par pas pour que qui sur un une "
    "al con de del el las lo los no para por se su una y"
).split()

# The same as a pattern, with words of one first letter together.
_COMMON = "|".join(f"{first}(?:{'|'.join(sorted({w[1:] for w in COMMON_WORDS if w[0] == first}, reverse=True))})"
                   for first in sorted({w[0] for w in COMMON_WORDS}))

# What may surround a common word: anything but letters, their marks, digits and space.
_SYMBOLS = r"[^\p{L}\p{M}\p{N} ]*"

_SPACE = r"[\x20\x09-\x0D]+"


def signatures(text: F.Column) -> F.Column:
    """Distinct hashes of a text's spot signatures, sorted.

    A run of common words marks the content word after it. Each marked word
    and the next content word, common words left out, make one signature.
    Symbols around a common word do not hide it. In a text without any marked
    word each pair of neighbouring words is a signature, so an edit changes
    only the pairs it touches. A single word is its own signature, and a text
    without words has none.
    """
    words = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), _SPACE, " "))
    # Each common word, with the space before it, becomes one mark.
    marked = F.regexp_replace(F.concat(F.lit(" "), words, F.lit(" ")), f" {_SYMBOLS}(?:{_COMMON}){_SYMBOLS}(?= )", "\u0001")
    chains = F.regexp_extract_all(marked, F.lit("\u0001 (?=([^ \u0001]+\u0001*(?: [^ \u0001]+)?))"), F.lit(1))
    pairs = F.regexp_extract_all(F.concat(F.lit(" "), words), F.lit(" (?=([^ ]+ [^ ]+))"), F.lit(1))
    chains = F.when(F.size(chains) > 0, chains).when(words.contains(" "), pairs).when(words != "", F.array(words)).otherwise(F.array().cast("array<string>"))
    return F.array_sort(F.array_distinct(F.transform(chains, lambda x: F.hash(F.translate(x, "\u0001", "")))))


def likeness(a: F.Column, b: F.Column, least: float = 0.0) -> F.Column:
    """Jaccard similarity of two signature sets; 1 for two empty ones.

    Sets whose sizes alone rule out a similarity of ``least`` count as 0
    without being compared.
    """
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    return F.when(large == 0, 1.0).when(small < least * large, 0.0).otherwise(shared / (small + large - shared))


def as_text(found: F.Column) -> F.Column:
    """A signature set as a string: eight hexadecimal digits per signature."""
    return F.lower(F.array_join(F.transform(found, lambda x: F.lpad(F.hex(x.cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), ""))


def fingerprints(docs: DataFrame) -> DataFrame:
    """Spot signatures of ``docs`` (doc_id, text): doc_id, signatures, one row per input row.

    Equal texts have equal signatures. A null text counts as empty and has
    none. Other columns of ``docs`` are not read.
    """
    return docs.select("doc_id", signatures(F.col("text").cast("string")).alias("signatures"))


def _ring(docs: DataFrame) -> DataFrame:
    """(doc_id, taker, taker_half): each document's neighbour above it, and half the neighbour's length.

    The taker of the largest doc_id is the smallest one. Ids are ordered in
    ranges, one per partition; only one row per range is ordered as a whole.
    """
    ids = docs.filter(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("n_chars").alias("n_chars"))
    ids = cut(ids.repartitionByRange("doc_id").withColumn("range", F.spark_partition_id()))
    entry = F.struct("doc_id", "n_chars")
    ranges = ids.groupBy("range").agg(F.min(entry).alias("least"))
    onwards = Window.orderBy("range")
    whole = onwards.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranges = ranges.select("range", F.coalesce(F.lead("least").over(onwards), F.first("least").over(whole)).alias("after"))
    above = F.lead(entry).over(Window.partitionBy("range").orderBy("doc_id"))
    return (ids.withColumn("above", above).join(ranges, "range")
            .withColumn("above", F.coalesce("above", "after"))
            .select("doc_id", F.col("above.doc_id").alias("taker"), F.expr("above.n_chars div 2").alias("taker_half")))


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint each of ``docs`` (doc_id, text), an edited form of it, and compare it with the next document.

    The next document is that of the next smaller doc_id, and the largest one
    follows the smallest. The edited text has its last half (rounded down)
    replaced by as many code points from the start of the next document, or by
    all of it. Returns doc_id, n_chars, edited_text, signatures,
    edited_signatures and next_signatures.

    A null text counts as empty. A doc_id on several rows is compared once for
    each of them, and for each row of its next document. Rows without a doc_id
    are left out. Other columns of ``docs`` are not read.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select("doc_id", text.alias("text"))
    ring = cut(_ring(docs.select("doc_id", F.length("text").cast("bigint").alias("n_chars"))))
    signed = materialize(docs.filter(F.col("doc_id").isNotNull())
                         .select("doc_id", "text", signatures(F.col("text")).alias("signatures"))).join(ring, "doc_id")
    lent = signed.select(F.col("taker").alias("doc_id"), F.expr("left(text, cast(taker_half as int))").alias("borrowed"),
                         F.col("signatures").alias("next_signatures"))
    edited = F.concat(F.expr("left(text, length(text) - length(text) div 2)"), "borrowed")
    both = materialize(signed.join(lent, "doc_id").select(
        "doc_id", F.length("text").cast("bigint").alias("n_chars"), edited.alias("edited_text"), "signatures", "next_signatures"))
    return materialize(both.withColumn("edited_signatures", signatures(F.col("edited_text"))))


def fingerprint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every row of the documents table, and its likeness to an edited text and to the next one."""
    compared = compare_with_next(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return compared.select(
        "doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"),
        as_text(F.col("signatures")).alias("fingerprint"), as_text(F.col("edited_signatures")).alias("edited_fingerprint"),
        likeness(F.col("signatures"), F.col("edited_signatures")).alias("near_edited"),
        likeness(F.col("signatures"), F.col("next_signatures")).alias("near_next"))
