"""Distributed dense ranking of distinct keys.

Numbering rows 0..n-1 in sort order with ``row_number`` over an unpartitioned
window moves every row into one task. Instead the rows are range-partitioned on
the sort key (Spark samples the key to balance the partitions), sorted inside each
partition, numbered locally, and shifted by the sizes of all earlier partitions.
Only one count per partition ever reaches the small offset table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidlens.session import cut_lineage

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits


def rank_distinct(df: DataFrame, key: str, rank_col: str = "dim",
                  partitions: int | None = None) -> DataFrame:
    """Add ``rank_col``: the 0-based position of each row in ascending order of ``key``.

    ``key`` must be unique in ``df`` (for example a distinct vocabulary). The
    result is materialised in the shared checkpoint folder, so the numbering is
    computed once and stays stable for every later use.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(n, F.col(key)).sortWithinPartitions(key)
               .withColumn("_mid", F.monotonically_increasing_id()))
    local = ordered.select(
        "*",
        F.shiftright("_mid", _LOCAL_BITS).alias("_part"),
        (F.col("_mid") - F.shiftleft(F.shiftright("_mid", _LOCAL_BITS), _LOCAL_BITS)).alias("_local"),
    ).drop("_mid")
    local = cut_lineage(local)
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: a tiny table, so a single-task running sum is cheap.
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    offsets = F.broadcast(offsets.fillna(0, ["_offset"]))
    return (local.join(offsets, "_part")
            .select(*df.columns, (F.col("_offset") + F.col("_local")).alias(rank_col)))
