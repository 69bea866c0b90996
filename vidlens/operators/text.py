"""Title tokenising, vocabulary, word counts and channel vectors.

Titles split into tokens on ASCII white space, underscores and slashes; a token
becomes a word by deleting every character outside a kept set and lower-casing,
and words shorter than three characters are dropped. The vocabulary is the set of
distinct words; a word's position in ascending byte order is its vector
dimension. Counts stay sparse ``(channel, word, n)`` rows; dense vectors are only
built for export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidlens.config import MIN_WORD_LENGTH, TOKEN_SPLIT_REGEX, WORD_KEEP, WORD_KEEP_AS_CODED
from vidlens.functions.ranking import rank_distinct
from vidlens.functions.vectors import dense_from_sorted, sorted_entries
from vidlens.session import cut_lineage

RANGE_CHANNELS = 1024  # channels whose running totals are summed in one group


def split_titles(videos: DataFrame) -> DataFrame:
    """Raw title tokens: line_id, channel, pos (0-based among non-empty tokens), token."""
    tokens = F.filter(F.split(F.col("title"), TOKEN_SPLIT_REGEX), lambda t: t != "")
    return videos.select("line_id", "channel", F.posexplode(tokens).alias("pos", "token"))


def split_titles_keeping(videos: DataFrame) -> DataFrame:
    """Title tokens with every other column of ``videos`` kept (title dropped)."""
    tokens = F.filter(F.split(F.col("title"), TOKEN_SPLIT_REGEX), lambda t: t != "")
    keep = [c for c in videos.columns if c != "title"]
    return videos.select(*keep, F.posexplode(tokens).alias("pos", "token"))


def normalize_word(token: F.Column, keep: str = WORD_KEEP) -> F.Column:
    """Delete characters outside ``keep`` (a regex class body), then lower-case."""
    return F.lower(F.regexp_replace(token, f"[^{keep}]", ""))


def title_words(tokens: DataFrame, keep: str = WORD_KEEP,
                min_length: int = MIN_WORD_LENGTH) -> DataFrame:
    """Words from tokens: line_id, channel, pos, word; keeps words of ``min_length`` or more.

    Columns other than ``token`` pass through unchanged.

    ``keep=WORD_KEEP_AS_CODED`` reproduces the original tokeniser, which kept only
    A to Z and lower-case a.
    """
    word = normalize_word(F.col("token"), keep)
    keep_cols = [c for c in tokens.columns if c != "token"]
    return (tokens.select(*keep_cols, word.alias("word"))
            .where(F.length("word") >= min_length))


def title_words_as_coded(tokens: DataFrame) -> DataFrame:
    """Words as the original tokeniser produced them."""
    return title_words(tokens, keep=WORD_KEEP_AS_CODED)


def vocabulary(words: DataFrame) -> DataFrame:
    """Distinct words of all titles: word."""
    return words.select("word").distinct()


def index_vocabulary(vocab: DataFrame) -> DataFrame:
    """word, dim: dim is the 0-based rank of the word in ascending byte order."""
    return rank_distinct(vocab.select("word"), "word", "dim")


def index_tokens(words: DataFrame, indexed_vocab: DataFrame) -> DataFrame:
    """Attach each word's dimension: line_id, pos, channel, word, dim."""
    return words.join(indexed_vocab, "word").select("line_id", "pos", "channel", "word", "dim")


def channel_word_counts(words: DataFrame) -> DataFrame:
    """Raw term frequency: channel, word, n (map-side combined before the shuffle)."""
    return words.groupBy("channel", "word").agg(F.count(F.lit(1)).alias("n"))


def sparse_vectors(counts: DataFrame, indexed_vocab: DataFrame) -> DataFrame:
    """Counts as sparse vector entries: channel, dim, value (double)."""
    return counts.join(indexed_vocab, "word").select(
        "channel", "dim", F.col("n").cast("double").alias("value"))


def dense_vectors(entries: DataFrame, channels: DataFrame, size: F.Column) -> DataFrame:
    """One dense vector per channel of ``channels``: channel, vector (zeros where absent).

    ``size`` is the vector length (the vocabulary size), usually a scalar subquery.
    A channel's entries are bounded by the vocabulary, whatever its number of videos.
    """
    grouped = entries.groupBy("channel").agg(
        F.collect_list(F.struct(F.col("dim").cast("long").alias("dim"),
                                F.col("value").alias("value"))).alias("_entries"))
    ordered = (channels.select("channel").join(grouped, "channel", "left")
               .select("channel", sorted_entries(F.col("_entries")).alias("_sorted")))
    return ordered.select("channel", dense_from_sorted(F.col("_sorted"), size).alias("vector"))


def vocabulary_size(indexed_vocab: DataFrame) -> F.Column:
    """The number of vocabulary words as a scalar subquery column."""
    return indexed_vocab.select(F.count(F.lit(1))).scalar()


def video_channels(videos: DataFrame) -> DataFrame:
    """Distinct channels having at least one parsed video."""
    return videos.select("channel").distinct()


def channel_vectors(videos: DataFrame, indexed_vocab: DataFrame, counts: DataFrame) -> DataFrame:
    """Dense word-count vector of every channel with videos, in vocabulary order."""
    entries = sparse_vectors(counts, indexed_vocab)
    return dense_vectors(entries, video_channels(videos), vocabulary_size(indexed_vocab))


def rank_channels(channels: DataFrame) -> DataFrame:
    """channel, rank: 0-based position of each distinct channel in byte order."""
    return rank_distinct(channels.select("channel"), "channel", "rank")


def cumulative_word_counts(counts: DataFrame, channels: DataFrame) -> DataFrame:
    """Running totals of each word over channels in byte order of name: channel, word, n.

    This is what the original vector job emitted, because its counts were never
    reset between channels. A running total of c over ranks [r_j, r_next) is emitted for
    every channel rank in that span, so only rows with n > 0 are produced.

    Totals are summed in two levels: over whole ranges of ``RANGE_CHANNELS`` channels, then
    within each range. So a word that every channel uses is spread over many tasks.
    """
    ranked = rank_channels(channels)
    n_channels = ranked.select(F.count(F.lit(1))).scalar()
    by_rank = cut_lineage(counts.join(ranked, "channel").select(
        "word", "rank", "n", F.floor(F.col("rank") / RANGE_CHANNELS).alias("_range")))
    over = Window.partitionBy("word").orderBy("_range")
    ranges = (by_rank.groupBy("word", "_range").agg(F.sum("n").alias("_all"), F.min("rank").alias("_first"))
              .select("word", "_range",
                      F.coalesce(F.sum("_all").over(over.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
                      F.coalesce(F.lead("_first").over(over), n_channels).alias("_end")))
    within = Window.partitionBy("word", "_range").orderBy("rank")
    spans = by_rank.join(ranges, ["word", "_range"]).select(
        "word", "rank",
        (F.col("_before") + F.sum("n").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))).alias("n"),
        F.coalesce(F.lead("rank").over(within), "_end").alias("_next"))
    grid = spans.select("word", "n", F.explode(F.sequence("rank", F.col("_next") - 1)).alias("rank"))
    return grid.join(ranked, "rank").select("channel", "word", "n")
