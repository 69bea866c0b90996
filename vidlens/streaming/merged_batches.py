"""Tables written batch by batch that stay quick to read.

Batch number n (from 1) is stored together with the batches before it that its number
covers: as many in all as the lowest set bit of n, so batch 12 holds 9 to 12 and batch 8
holds 1 to 8. A reader needs one part for each set bit of the last number, 10 for a
thousand batches, and a row is written again only as often as the number has digits.

No part is ever changed or deleted. A batch that runs again after a failure reads the
same earlier parts and replaces its own, so nothing is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def covering_parts(last: int, after: int = 0) -> list[int]:
    """Numbers of the parts that together hold the batches ``after`` + 1 to ``last``."""
    parts = []
    while last > after:
        parts.append(last)
        last -= last & -last
    return parts


def _part_path(table: str, number: int) -> str:
    return f"{table}/batch_id={number - 1}"


def _last_complete(spark: SparkSession, table: str) -> int:
    """Number of the last batch that was written to its end, 0 if there is none."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{table}/batch_id=*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    return max((int(f.getPath().getParent().getName().removeprefix("batch_id=")) + 1 for f in found or []), default=0)


def read_merged(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """Rows of all complete batches, merged within each part but not between parts."""
    parts = covering_parts(_last_complete(spark, table))
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[_part_path(table, p) for p in parts])


def merging_writer(table: str, schema: str, prepare: Callable[[DataFrame], DataFrame],
                   merge: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that stores ``prepare(batch)`` merged with the parts its number covers.

    ``merge`` gets rows of ``schema`` and returns such rows; merging twice must change nothing.
    The stream must have no state of its own, so that its batches are numbered without gaps.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        number = batch_id + 1
        rows = prepare(batch)
        earlier = covering_parts(number - 1, after=number - (number & -number))
        if earlier:
            stored = batch.sparkSession.read.schema(schema).parquet(*[_part_path(table, p) for p in earlier])
            rows = merge(rows.unionByName(stored))
        rows.write.mode("overwrite").parquet(_part_path(table, number))
    return write
