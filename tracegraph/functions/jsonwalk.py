"""Walking PROV-JSON one level at a time.

Every level is parsed with ``from_json(..., 'map<string,string>')``: objects
become ordered (key, text) entries, strings their content, numbers their
shortest text, nested values compact JSON and JSON null a SQL null. Parsing
one level at a time keeps a malformed member from hiding its siblings.

The text of an entry no longer tells a string from another value: the string
"{}" and an empty object look alike. Where that matters, the string tokens of
the enclosing text get a tag in front and are parsed once more. Only texts in
which the two could be mixed up pay for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracegraph.functions.codec import within_limits_udf

TEXT_MAP = "map<string,string>"

VERTEX_SECTIONS = ["entity", "activity"]
EDGE_SECTIONS = ["used", "wasGeneratedBy", "wasInformedBy", "wasDerivedFrom"]

# Endpoint keys. In used, wasInformedBy and wasDerivedFrom any source key and
# any destination key is accepted, the last one in the record winning; in
# wasGeneratedBy only prov:activity (source) and prov:entity (destination).
SOURCE_KEYS = ["prov:entity", "prov:informant", "prov:usedEntity"]
DESTINATION_KEYS = ["prov:activity", "prov:informed", "prov:generatedEntity"]
GENERATED_SOURCE_KEY = "prov:activity"
GENERATED_DESTINATION_KEY = "prov:entity"
TYPE_KEY = "prov:type"

# A JSON string with its content as group 1, and the start of one that holds object text.
STRING_TOKEN = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
OBJECT_IN_STRING = r'"[ \uFEFF]*+[{\\]'

# Put before the text of a string that could pass for an object. No object text starts with it.
STRING_MARK = "\u0000"


def raw_entries(text: Column) -> Column:
    """Ordered (key, value) entries of a JSON object text, repeats kept; null if
    not an object."""
    return F.map_entries(F.from_json(text, TEXT_MAP))


def tagged_entries(text: Column) -> Column:
    """The entries of an object text with an "s" before every key and every string value."""
    return raw_entries(F.regexp_replace(text, STRING_TOKEN, '"s$1"'))


def unmarked(value: Column) -> Column:
    """``value`` without the mark that ``with_entries`` may have put before it."""
    return F.when(F.startswith(value, F.lit(STRING_MARK)), F.substring(value, 2, 2**31 - 1)).otherwise(value)


def readable(df: DataFrame, text_col: str) -> DataFrame:
    """Replace documents in ``text_col`` that hold numbers or nesting beyond Spark's limits by ones that it can read.

    The documents must be valid JSON objects. ``text_col`` is parsed for this,
    and the parse is kept as ``<text_col>__entries`` for ``with_entries``.
    """
    parsed = f"{text_col}__entries"
    df = df.withColumn(parsed, raw_entries(F.col(text_col)))
    short = f"{text_col}__short"
    df = df.withColumn(short, within_limits_udf(F.when(F.col(parsed).isNull(), F.col(text_col))))
    return (df.withColumn(parsed, F.coalesce(parsed, raw_entries(F.col(short))))
            .withColumn(text_col, F.coalesce(short, text_col)).drop(short))


def with_entries(df: DataFrame, text_col: str, out_col: str, mark_strings: bool = False) -> DataFrame:
    """Add ``out_col``: the entries of ``text_col`` with repeated keys collapsed.

    The text is parsed in its own projection, so the parse runs once even
    though the de-duplication refers to its result several times. With
    ``mark_strings``, strings that could pass for an object start with
    ``STRING_MARK``, so parsing them as an object gives null.
    """
    raw_col, parsed = f"{out_col}__raw", f"{text_col}__entries"
    staged = df.withColumnRenamed(parsed, raw_col) if parsed in df.columns else df.withColumn(raw_col, raw_entries(F.col(text_col)))
    if mark_strings:
        marked = F.zip_with(F.col(raw_col), tagged_entries(F.col(text_col)), lambda entry, tagged: F.struct(
            entry["key"].alias("key"),
            F.when(F.startswith(tagged["value"], F.lit("s")), F.concat(F.lit(STRING_MARK), entry["value"]))
            .otherwise(entry["value"]).alias("value")))
        staged = staged.withColumn(raw_col, F.when(F.col(text_col).rlike(OBJECT_IN_STRING), marked)
                                   .otherwise(F.col(raw_col)))
    return staged.withColumn(out_col, last_wins(F.col(raw_col))).drop(raw_col)


def last_wins(raw: Column) -> Column:
    """Keep only the last occurrence of each key, at that occurrence's position.

    Entries with a repeated key are sorted by key and position; the last of a
    key is the one before another key. No lambda refers to the whole array,
    because the optimizer may copy its definition there and run it per entry.
    """
    keys = F.transform(raw, lambda e: e["key"])
    placed = F.array_sort(F.transform(raw, lambda e, i: F.struct(e["key"].alias("key"), i.alias("at"), e["value"].alias("value"))))
    pairs = F.zip_with(placed, F.slice(placed, 2, F.size(raw)), lambda e, following: F.struct(
        e["at"].alias("at"), e["key"].alias("key"), e["value"].alias("value"), (following["key"] == e["key"]).alias("repeated")))
    lasts = F.array_sort(F.filter(pairs, lambda e: ~F.coalesce(e["repeated"], F.lit(False))))
    return F.when(F.size(F.array_distinct(keys)) == F.size(raw), raw).otherwise(
        F.transform(lasts, lambda e: F.struct(e["key"].alias("key"), e["value"].alias("value"))))


def value_of(ents: Column, key) -> Column:
    """Value of ``key`` (a name or a column) in deduplicated entries, or null."""
    key_col = F.lit(key) if isinstance(key, str) else key
    return F.try_element_at(F.filter(ents, lambda e: e["key"] == key_col), F.lit(1))["value"]


def last_of(ents: Column, keys: list[str]) -> Column:
    """The entry among ``keys`` that occurs last, or null."""
    return F.try_element_at(F.filter(ents, lambda e: e["key"].isin(keys)), F.lit(-1))


def attribute_map(ents: Column, structural: Column) -> Column:
    """Non-structural entries as a map; JSON null becomes the text 'null'."""
    kept = F.filter(ents, lambda e: ~F.array_contains(structural, e["key"]))
    return F.map_from_entries(F.transform(
        kept, lambda e: F.struct(e["key"].alias("key"),
                                 F.coalesce(e["value"], F.lit("null")).alias("value"))))


def looks_like_non_string(value: Column) -> Column:
    """Values whose text could come from a JSON number, boolean, object or array."""
    return value.rlike(r"^(-?[0-9][0-9.eE+-]*\z|true\z|false\z|\{|\[)")


def is_json_string(record_text: Column, key: Column, value: Column) -> Column:
    """Whether the last ``key`` of the record itself holds a JSON string.

    Only values that could be something else are checked against the text.
    """
    held = F.try_element_at(F.filter(tagged_entries(record_text), lambda e: e["key"] == F.concat(F.lit("s"), key)),
                            F.lit(-1))["value"]
    return F.when(value.isNull() | ~looks_like_non_string(value), F.lit(True)).otherwise(
        F.coalesce(F.startswith(held, F.lit("s")), F.lit(False)))
