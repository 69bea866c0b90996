"""Row-wise text operators as Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Bytes of text that a task turns into Python objects at a time (one longer text still goes whole).
SLICE_BYTES = 4_000_000


def text_slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch whose texts hold about ``SLICE_BYTES`` bytes."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    start = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > SLICE_BYTES:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += size
    if start < batch.num_rows:
        yield batch.slice(start)


def with_text_columns(df: DataFrame, text: str, setup: Callable[[], Callable[[list], dict]],
                      added: str, keep: list[str] | None = None) -> DataFrame:
    """Add columns computed from the text column, in the same pass over the rows.

    ``setup`` runs once in each task and returns a function from a list of texts
    (None for null) to the added columns by name; ``added`` is their schema.
    ``keep`` names the input columns to carry along (all if None). An input
    column named like an added one is replaced, whatever its letter case.
    """
    fields = StructType.fromDDL(added)
    new = {f.name.lower() for f in fields}
    kept = [f for f in df.schema if (keep is None or f.name in keep) and f.name.lower() not in new]
    names = [f.name for f in kept]
    read = names + [text] * (text not in names)
    schema = StructType(kept + list(fields))
    types = {f.name: f.type for f in to_arrow_schema(fields)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = setup()
        for batch in batches:
            for part in text_slices(batch, text):
                made = compute(part.column(text).to_pylist())
                arrays = [part.column(n) for n in names]
                arrays += [pa.array(made[n], type=t) for n, t in types.items()]
                yield pa.RecordBatch.from_arrays(arrays, names=names + list(types))

    return df.select(*[df[n] for n in read]).mapInArrow(run, schema)
