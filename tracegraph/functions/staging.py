"""Plan boundaries for expensive derived columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def materialize(df: DataFrame) -> DataFrame:
    """Make every column of ``df`` the output of a one-row generator.

    Catalyst pushes a filter on a derived column down through projections by
    substituting the column's expression, so a later ``filter(reason IS NULL)``
    would re-run JSON parsing and identifier decoding inside the filter. A
    filter cannot move below a generator that produces the columns it reads,
    so after this step filters test the values already computed. It costs one
    struct per row and no shuffle.
    """
    cols = df.columns
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in cols])))).toDF(*cols)


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate (a total, a maximum) to every row.

    The aggregate is broadcast and joined on a constant key, so the plan is a
    hash join against one row, never a pairing of data rows.
    """
    key = "__scalar_key"
    return (df.withColumn(key, F.lit(1))
            .join(F.broadcast(one_row.withColumn(key, F.lit(1))), key).drop(key))
