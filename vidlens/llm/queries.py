"""Named queries over the document, page, label and benchmark tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlens.llm.benchmark_leaks import find_leaks
from vidlens.llm.byte_pairs import encode_documents
from vidlens.llm.host_trust import judge_urls
from vidlens.llm.line_rules import clean_lines
from vidlens.llm.main_text import extract_pages
from vidlens.llm.near_duplicates import near_duplicate_classes
from vidlens.llm.quality_model import score_quality
from vidlens.llm.ranked_search import search_documents
from vidlens.llm.shards import assign_shards
from vidlens.llm.toxicity import score_toxicity
from vidlens.llm.web_archives import read_archives, write_archives
from vidlens.llm.whitening import whiten
from vidlens.llm.word_language import label_languages
from vidlens.session import work_path
from vidlens.sources.tables import read_table

SHARDS = 24
URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
             ("block", "net/es/"), ("block", "net/fr/")]


def held_out() -> Column:
    """Every third document by checksum of its id: kept from training, to measure accuracy on."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the texts and languages that aren't held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    found = label_languages(docs, ~F.coalesce(held_out(), F.lit(False)), keep=["doc_id"])
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near-duplicates of every document; the class is named for its least id."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in documents, with their place and edits."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from heuristics without labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_quality(docs, keep=["doc_id"])


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics of every document and whether the line rules keep it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return clean_lines(docs, keep=["doc_id"], cleaned=False)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and digest of the bytes they decode to."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_documents(docs, keep=["doc_id"], decoded=True).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_pages(read_table(spark, data_dir, "pages").select("page_id", "url", "html"), keep=["page_id", "url"])


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by host rules and link-graph trust."""
    return judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, and its shard once there is one more."""
    placed = assign_shards(read_table(spark, data_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that aren't held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    scored = score_toxicity(docs, labels, ~held_out(), keep=["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, by shared terms."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return search_documents(docs, read_table(spark, data_dir, "benchmark"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web page's record after writing all pages as WARC archives and reading them back."""
    folder = work_path(spark, "web-archives")
    write_archives(read_table(spark, data_dir, "pages"), folder)
    return read_archives(spark, folder, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the four largest principal components, scaled to unit variance."""
    return whiten(read_table(spark, data_dir, "embeddings"))
