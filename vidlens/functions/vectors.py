"""Column expressions that turn sparse (dim, value) entries into dense arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sorted_entries(entries: Column) -> Column:
    """Entries sorted by dim (an empty array for null)."""
    return F.array_sort(F.coalesce(entries, F.array()))


def dense_from_sorted(entries: Column, size: Column) -> Column:
    """Dense ``array<double>`` of ``size`` elements from (dim, value) structs sorted by dim.

    ``entries`` must be a column reference, not an expression: the lambda reads
    the previous element, and a column is read in constant time while an
    expression would be evaluated again for every element. Each entry
    contributes the zeros of the gap before it and then its value, and zeros pad
    the tail, so the work is linear in the vector size and stays in the JVM.
    """
    def piece(e: Column, i: Column) -> Column:
        previous_end = F.when(i == 0, F.lit(0)).otherwise(entries[i - 1]["dim"] + 1)
        gap = (e["dim"] - previous_end).cast("int")
        return F.concat(F.array_repeat(F.lit(0.0), gap), F.array(e["value"].cast("double")))

    body = F.flatten(F.transform(entries, piece))
    tail = (size - F.size(body)).cast("int")
    return F.when(size <= 0, F.array().cast("array<double>")).otherwise(
        F.concat(body, F.array_repeat(F.lit(0.0), F.greatest(tail, F.lit(0)))))
