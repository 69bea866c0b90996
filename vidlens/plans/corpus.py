"""Shared building blocks of the jobs: videos, words, vocabulary and vectors.

Everything is a lazy DataFrame but the word counts, the list of channels and the
vocabulary numbering: every vector job reuses them, so they are written once.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from vidlens.config import WORD_KEEP
from vidlens.operators import engagement, parsing, text
from vidlens.session import cut_lineage
from vidlens.sources import tables


@dataclass
class Corpus:
    """The parsed videos of one data folder and everything derived from their titles."""

    spark: SparkSession
    data_dir: str
    keep: str = WORD_KEEP
    stored_lines: DataFrame | None = None  # line_id, file_name, line, instead of the table of lines

    @cached_property
    def lines(self) -> DataFrame:
        if self.stored_lines is not None:
            return self.stored_lines
        return tables.video_lines(self.spark, self.data_dir)

    @cached_property
    def videos(self) -> DataFrame:
        return parsing.parse_video_lines(self.lines)

    @cached_property
    def metrics(self) -> DataFrame:
        return engagement.video_metrics(self.videos)

    @cached_property
    def tokens(self) -> DataFrame:
        return text.split_titles(self.videos)

    @cached_property
    def words(self) -> DataFrame:
        return text.title_words(self.tokens, keep=self.keep)

    @cached_property
    def vocabulary(self) -> DataFrame:
        return text.vocabulary(self.words)

    @cached_property
    def indexed_vocabulary(self) -> DataFrame:
        return text.index_vocabulary(text.vocabulary(self.stored_counts))

    @cached_property
    def counts(self) -> DataFrame:
        return text.channel_word_counts(self.words)

    @cached_property
    def stored_counts(self) -> DataFrame:
        """The word counts, written once: vocabulary, numbering and vectors all start from them."""
        return cut_lineage(self.counts)

    @cached_property
    def channels(self) -> DataFrame:
        """Every channel with a video, words or not; written once."""
        return cut_lineage(text.video_channels(self.videos))

    @cached_property
    def entries(self) -> DataFrame:
        """Sparse vectors: channel, dim, value."""
        return text.sparse_vectors(self.stored_counts, self.indexed_vocabulary)

    @cached_property
    def vectors(self) -> DataFrame:
        return text.dense_vectors(self.entries, self.channels, text.vocabulary_size(self.indexed_vocabulary))

    @cached_property
    def cumulative_counts(self) -> DataFrame:
        return text.cumulative_word_counts(self.stored_counts, self.channels)

    @cached_property
    def cumulative_entries(self) -> DataFrame:
        return text.sparse_vectors(self.cumulative_counts, self.indexed_vocabulary)

    @cached_property
    def cumulative_vectors(self) -> DataFrame:
        return text.dense_vectors(self.cumulative_entries, self.channels,
                                  text.vocabulary_size(self.indexed_vocabulary))
