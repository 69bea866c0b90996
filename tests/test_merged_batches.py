"""Tables merged batch by batch: every batch read once, from few parts."""

from __future__ import annotations

from pyspark.sql import functions as F

from vidlens.streaming.merged_batches import covering_parts, merging_writer, read_merged


def test_parts_cover_every_batch_once():
    held = lambda part: range(part - (part & -part) + 1, part + 1)
    for last in range(300):
        parts = covering_parts(last)
        assert sorted(b for p in parts for b in held(p)) == list(range(1, last + 1))
        assert len(parts) == last.bit_count()


def test_replayed_and_broken_batches(spark, tmp_out):
    schema = "key long, n long"
    merge = lambda rows: rows.groupBy("key").agg(F.max("n").alias("n"))
    write = merging_writer(tmp_out, schema, merge, merge)
    assert read_merged(spark, tmp_out, schema).count() == 0
    for batch in (0, 1, 2, 2, 3, 4, 5, 5, 6):  # some run twice
        write(spark.createDataFrame([(batch % 3, batch), (10 + batch, 1)], schema), batch)
    # A batch that was cut off has no mark of success and doesn't count.
    spark.createDataFrame([(99, 99)], schema).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{tmp_out}/batch_id=7")
    found = {r.key: r.n for r in merge(read_merged(spark, tmp_out, schema)).collect()}
    assert found == {0: 6, 1: 4, 2: 5} | {10 + b: 1 for b in range(7)}
    parts = {path.split("/")[-2] for path in read_merged(spark, tmp_out, schema).inputFiles()}
    assert parts == {"batch_id=6", "batch_id=5", "batch_id=3"}
