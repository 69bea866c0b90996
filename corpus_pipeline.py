"""From raw documents to token ids: the stages of a training corpus, in order.

Every stage takes the documents that the one before kept, written as Parquet and
read back, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlens.llm.benchmark_leaks import without_leaks
from vidlens.llm.byte_pairs import encode_documents
from vidlens.llm.line_rules import clean_lines
from vidlens.llm.near_duplicates import keep_one_of_each
from vidlens.llm.queries import held_out
from vidlens.llm.toxicity import score_toxicity
from vidlens.session import cut_lineage
from vidlens.sources.tables import read_table


def packed(docs: DataFrame) -> DataFrame:
    """Id and text, with all other columns in ``row``, where no name can clash."""
    return docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("row"), "doc_id", "text")


def unpacked(kept: DataFrame, columns: list[str]) -> DataFrame:
    """The documents' own columns again."""
    return kept.select(*["text" if c == "text" else F.col("row")[c].alias(c) for c in columns])


def drop_poor_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the line rules keep, without the lines that failed."""
    judged = clean_lines(packed(docs)).where("kept").withColumn("text", F.col("clean_text"))
    kept = unpacked(judged, docs.columns)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents not predicted to be toxic."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "toxic")
    return unpacked(score_toxicity(packed(docs), labels, ~held_out()).where("predicted = 0"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any benchmark passage."""
    return unpacked(without_leaks(packed(docs), read_table(spark, sf_dir, "benchmark")), docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every remaining document, and whether they decode to its text again."""
    encoded = encode_documents(docs, keep=["doc_id", "lang", "source", "text"], decoded=True)
    same = F.col("decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return encoded.select("doc_id", "lang", "source", "n_tokens", "token_ids", same.alias("round_trip"))


STAGES = [
    ("quality_rules", drop_poor_lines),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("byte_pairs", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
