"""Typed tables instead of attribute maps: one per vertex type and per relation type."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracegraph.functions.timeparse import parse_announcement_date
from tracegraph.operators.components import cut

RECORD_COLUMNS = {"vertex": ["machine_id", "received_at", "section", "id"],
                  "edge": ["machine_id", "received_at", "section", "edge_id", "src", "dst"]}

NULL_TEXT = "null"


def _is_number(value: Column, most_digits: int | None = None) -> Column:
    """Numbers in JSON spelling without exponent; a text such as 0644 is none."""
    number = value.rlike(r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?\z")
    return number & (F.length(F.regexp_replace(value, "[^0-9]", "")) <= most_digits) if most_digits else number


def _fits(value: Column) -> dict[str, Column]:
    """Whether a text fits each type; the first type that all values fit is a column's type."""
    return {"boolean": value.isin("true", "false"),
            "bigint": _is_number(value) & ~value.contains(".") & value.try_cast("bigint").isNotNull(),
            "double": _is_number(value, 15),
            "timestamp": parse_announcement_date(value).isNotNull()}


def column_catalogue(records: DataFrame) -> DataFrame:
    """Type of every attribute key of every record type: kind, w3c_type, key, data_type, n_records, n_nulls.

    ``records`` holds kind, w3c_type and attributes. The text 'null' counts as
    a null. "All values fit" is a minimum, so rows are reduced before the shuffle.
    """
    values = records.select("kind", "w3c_type", F.explode("attributes"))
    value = F.when(F.col("value") != NULL_TEXT, F.col("value"))
    fits = _fits(F.col("value"))
    found = values.withColumn("value", value).groupBy("kind", "w3c_type", "key").agg(
        F.count(F.lit(1)).alias("n_records"), F.count_if(F.col("value").isNull()).alias("n_nulls"),
        *[F.min(F.when(F.col("value").isNotNull(), fit)).alias(name) for name, fit in fits.items()])
    data_type = F.coalesce(*[F.when(F.col(name), name) for name in fits], F.lit("string"))
    return found.select("kind", "w3c_type", "key", data_type.alias("data_type"), "n_records", "n_nulls")


def _typed(key: str, data_type: str) -> Column:
    text = F.try_element_at("attributes", F.lit(key))
    value = F.when(text != NULL_TEXT, text)
    return parse_announcement_date(value) if data_type == "timestamp" else value.cast(data_type)


def column_names(keys: list[str], taken: list[str]) -> dict[str, str]:
    """A column name for each key: the key itself, numbered if only letter case tells it from another column."""
    used, names = {t.lower() for t in taken}, {}
    for key in sorted(keys):
        name, n = key, 1
        while name.lower() in used:
            n += 1
            name = f"{key}~{n}"
        used.add(name.lower())
        names[key] = name
    return names


def table_folder(root: str, kind: str, w3c_type: str) -> str:
    """Folder of the table of one record type below ``root``."""
    return f"{root.rstrip('/')}/{kind}/type={quote(w3c_type, safe='')}"


def write_typed_tables(vertices: DataFrame, edges: DataFrame, root: str) -> DataFrame:
    """Write one typed Parquet table per vertex and relation type below ``root``; returns their column catalogue.

    Each table has a row per record, repeats kept, with the record's own columns
    and one column per attribute key. Records are first laid out by type, so
    that a table's write reads nothing else. Types and their keys are a small
    vocabulary; the catalogue of one type at a time is read by the driver.
    """
    spark = vertices.sparkSession
    both = vertices.withColumn("kind", F.lit("vertex")).unionByName(edges.withColumn("kind", F.lit("edge")), allowMissingColumns=True)
    both = both.select("kind", "w3c_type", "attributes", *dict.fromkeys(c for columns in RECORD_COLUMNS.values() for c in columns))
    staged = f"{root.rstrip('/')}/_records"
    both.write.partitionBy("kind", "w3c_type").parquet(staged)
    # Given with the schema, types that look like numbers stay text.
    records = spark.read.schema(both.schema).parquet(staged)
    catalogue = cut(column_catalogue(records))
    for kind, w3c_type in catalogue.select("kind", "w3c_type").distinct().sort("kind", "w3c_type").toLocalIterator():
        own = (F.col("kind") == kind) & (F.col("w3c_type") == w3c_type)
        types = {r["key"]: r["data_type"] for r in catalogue.filter(own).collect()}
        names = column_names(list(types), RECORD_COLUMNS[kind])
        (records.filter(own).select(*RECORD_COLUMNS[kind], *[_typed(key, types[key]).alias(name) for key, name in names.items()])
         .write.parquet(table_folder(root, kind, w3c_type)))
    return catalogue
