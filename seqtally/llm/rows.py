"""Row helpers shared by the text operators: scratch tables, row identity, global numbering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from seqtally.session import fresh_folder


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared scratch folder and read back: computed once, short lineage."""
    spark = df.sparkSession
    path = fresh_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores appended for as long as ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def row_identity(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """A bigint that names a document by its id and text.

    Rows that agree in both are one document to every operator that uses it,
    so repeated rows and missing ids need no special case.
    """
    return F.xxhash64(F.col(id_column), F.col(text_column))


def numbered(df: DataFrame, order: list[str], purpose: str, into: str = "row_number") -> DataFrame:
    """``df`` plus the column ``into``: 0, 1, 2, ... over all rows in ``order``.

    Rows are range partitioned and sorted, so no task sees more than its own
    range; only one count per partition is brought together to offset them.
    Rows equal in ``order`` get adjacent numbers in any order.
    """
    at = F.monotonically_increasing_id()  # partition in the upper 31 bits, position in the lower 33
    part, place, before = (free_name(df, name) for name in ("_range", "_at", "_before"))
    placed = written(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn(part, F.shiftright(at, 33))
        .withColumn(place, at.bitwiseAND((1 << 33) - 1)),
        purpose,
    )
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy(part)
        .count()
        .select(part, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias(before))
    )
    # One row per partition, whatever the input size.
    return placed.join(F.broadcast(offsets), part).select(*df.columns, (F.col(before) + F.col(place)).alias(into))
