"""Numbers that tell the rows of a table apart, also where its ids don't."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speakline.session import write_table


def free_name(taken: Iterable[str], name: str) -> str:
    """`name`, with as many underscores after it as it takes to differ from the column names `taken`."""
    known = {column.lower() for column in taken}
    while name.lower() in known:
        name += "_"
    return name


def number_rows(docs: DataFrame) -> tuple[DataFrame, str, bool]:
    """(`docs` with a column of numbers that no two rows share, its name, whether these are just the doc_ids).

    Where a doc_id is null or repeated, the rows are numbered in the order of doc_id, those without one last,
    and stored, so that every later read sees the same numbers. The column is called `row_id`, or a name like it that `docs` lacks.
    """
    doc_id, row_id = F.col("doc_id").cast("bigint"), free_name(docs.columns, "row_id")
    ids = docs.select(doc_id.alias("doc_id")).groupBy("doc_id").count()
    if ids.where("doc_id is null or count > 1").isEmpty():
        return docs.withColumn(row_id, doc_id), row_id, True
    # The first numbers only spread rows of one id over the sorted partitions.
    ordered = docs.withColumn(row_id, F.monotonically_increasing_id()).orderBy(doc_id.asc_nulls_last(), row_id)
    return write_table(ordered.withColumn(row_id, F.monotonically_increasing_id()), "numbered"), row_id, False
