"""Named queries over a folder of stored tables.

Every function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a lazy DataFrame with the query's documented columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlens.config import DEFAULT_K, DEFAULT_MAX_ITER, DEFAULT_SEED, WORD_KEEP_AS_CODED
from vidlens.functions.lines import channel_from_file_name
from vidlens.operators import (approx, categories, clustering, engagement, manifest, parsing,
                               quality, responses, similarity, success, text)
from vidlens.plans import jobs
from vidlens.plans.corpus import Corpus
from vidlens.session import work_path
from vidlens.sources import files, tables


# Parsing and engagement -------------------------------------------------------------

def parse_video_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Video records of every parsable collected line."""
    return Corpus(spark, data_dir).videos


def malformed_video_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collected lines that are not video records, with the reason, written apart from the videos."""
    return jobs.quarantine_lines(spark, data_dir, work_path(spark, "quarantine"))


def video_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each video's views, comments and like/dislike ratio."""
    return Corpus(spark, data_dir).metrics.select("line_id", "channel", "views", "comments", "ratio")


def channel_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean views, comments and ratio per channel."""
    return engagement.channel_averages(Corpus(spark, data_dir).metrics)


def global_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean views, comments and ratio over all videos."""
    return engagement.global_averages(Corpus(spark, data_dir).metrics)


def channel_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel means plus the flagged global row."""
    return engagement.channel_statistics(Corpus(spark, data_dir).metrics)


def _metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return Corpus(spark, data_dir).metrics.select("line_id", "channel", "views", "comments", "ratio")


def with_channel_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every video with its channel's means."""
    return engagement.with_channel_averages(_metrics(spark, data_dir))


def with_global_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every video with the global means."""
    return engagement.with_global_averages(_metrics(spark, data_dir))


def above_channel_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles beating their channel's means on views, comments and ratio."""
    corpus = Corpus(spark, data_dir)
    metrics = corpus.videos.select("line_id", "channel", "views", "comments", "title",
                                   engagement.ratio(F.col("likes"), F.col("dislikes")).alias("ratio"))
    return engagement.above_channel_average(
        engagement.with_channel_averages(metrics)).select("line_id", "channel", "title")


def _above_global(spark: SparkSession, data_dir: str, thresholds: str) -> DataFrame:
    corpus = Corpus(spark, data_dir)
    metrics = corpus.videos.select("line_id", "channel", "views", "comments", "title",
                                   engagement.ratio(F.col("likes"), F.col("dislikes")).alias("ratio"))
    return engagement.above_global_average(
        engagement.with_global_averages(metrics), thresholds).select("line_id", "channel", "title")


def above_global_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles beating the global means, each metric against its own mean."""
    return _above_global(spark, data_dir, "per_metric")


def above_global_average_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles beating the global mean views on all three metrics, as originally coded."""
    return _above_global(spark, data_dir, "views")


# Text ------------------------------------------------------------------------------

def split_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw title tokens with their positions."""
    return Corpus(spark, data_dir).tokens


def title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised title words of three characters or more."""
    return Corpus(spark, data_dir).words


def title_words_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title words under the original tokeniser's character test."""
    return Corpus(spark, data_dir, keep=WORD_KEEP_AS_CODED).words


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct title words."""
    return Corpus(spark, data_dir).vocabulary


def vocabulary_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct title words under the original tokeniser."""
    return Corpus(spark, data_dir, keep=WORD_KEEP_AS_CODED).vocabulary


def channel_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term frequency of each word per channel."""
    return Corpus(spark, data_dir).counts


def index_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary words with their vector dimension."""
    return Corpus(spark, data_dir).indexed_vocabulary


def index_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title words with their vector dimension."""
    corpus = Corpus(spark, data_dir)
    return text.index_tokens(corpus.words, corpus.indexed_vocabulary)


def channel_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense word-count vector per channel."""
    return Corpus(spark, data_dir).vectors


def cumulative_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running word totals over channels in name order, as the original job emitted."""
    return Corpus(spark, data_dir).cumulative_counts


def cumulative_channel_vectors_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense vectors of the running totals, the original clustering input."""
    return Corpus(spark, data_dir).cumulative_vectors


# Jobs that write files -----------------------------------------------------------------

def compact_channel_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compacted (file name, line) store of every collected line."""
    return jobs.compact_channel_lines(spark, data_dir, work_path(spark, "compacted_lines"))


def read_compacted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The compacted store, written and read back."""
    path = work_path(spark, "compacted_lines")
    jobs.compact_channel_lines(spark, data_dir, path)
    return files.read_compacted_lines(spark, path)


def channel_statistics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The averages report as written (read back)."""
    return jobs.channel_statistics_report(spark, data_dir, work_path(spark, "channel_statistics"))


def read_channel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written averages report loaded back as names and three doubles."""
    path = work_path(spark, "channel_statistics")
    jobs.channel_statistics_report(spark, data_dir, path)
    return files.read_channel_stats(spark, path)


def above_average_title_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected titles of both scopes, written per scope and channel."""
    return jobs.above_average_title_export(spark, data_dir, work_path(spark, "selected_titles"))


def read_selected_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Written title folders read back with scope and channel from the layout."""
    path = work_path(spark, "selected_titles")
    jobs.above_average_title_export(spark, data_dir, path)
    return files.read_titles(spark, path)


def vocabulary_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted vocabulary with dimensions, written one word per line."""
    return jobs.vocabulary_export(spark, data_dir, work_path(spark, "vocabulary"))


def channel_vector_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense channel vectors, written as labelled count lines."""
    return jobs.channel_vector_export(spark, data_dir, work_path(spark, "vectors"))


def read_channel_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Written labelled vectors read back as double arrays."""
    path = work_path(spark, "vectors")
    jobs.channel_vector_export(spark, data_dir, path)
    return files.read_vectors(spark, path)


def kmeans_sweep_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means for every k from 2 to n-2, with labels of every round and a score log."""
    return jobs.kmeans_sweep_export(spark, data_dir, work_path(spark, "kmeans_sweep"))


def elbow_curve_as_coded(spark: SparkSession, data_dir: str, seeds_by_k: dict[int, list[str]] | None = None) -> DataFrame:
    """The original elbow curve: fixed seeds over running-total vectors."""
    return jobs.elbow_curve_as_coded(spark, data_dir, work_path(spark, "elbow_as_coded"), seeds_by_k=seeds_by_k)


def export_channel_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed videos written as per-channel files and parsed back."""
    return jobs.export_channel_files(spark, data_dir, work_path(spark, "channel_files"))


def ingest_stored_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel videos after ingesting the latest stored responses, with files rewritten."""
    path = work_path(spark, "channel_files")
    jobs.export_channel_files(spark, data_dir, path)
    return jobs.ingest_stored_responses(spark, data_dir, path).select(
        "channel", "source", "video_id", "line_id", "views", "likes", "dislikes", "comments", "title")


def engagement_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected titles recomputed over the videos after ingest."""
    return jobs.engagement_report_refresh(spark, data_dir, work_path(spark, "engagement_refresh"))


# Manifest ------------------------------------------------------------------------------

def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifest.read_manifest(tables.manifest_lines(spark, data_dir))


def read_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest entries (channel, reference)."""
    return _entries(spark, data_dir)


def classify_channel_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest entries with their reference kind."""
    return manifest.classify_channel_refs(_entries(spark, data_dir))


def pending_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed channels with no collected video yet."""
    return manifest.pending_channels(_entries(spark, data_dir), Corpus(spark, data_dir).videos)


def manifest_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every channel name in the manifest, the files or the responses."""
    return manifest.manifest_coverage(_entries(spark, data_dir), Corpus(spark, data_dir).videos,
                                      tables.channel_responses(spark, data_dir))


def case_colliding_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel names differing only in letter case."""
    lines = tables.video_lines(spark, data_dir)
    names = (_entries(spark, data_dir).select("channel")
             .unionByName(lines.select(channel_from_file_name(F.col("file_name")).alias("channel")))
             .unionByName(tables.channel_responses(spark, data_dir).select("channel")))
    return manifest.case_colliding_channels(names)


# Stored responses ----------------------------------------------------------------------

def channel_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploads playlist, video count and page count of every looked-up channel."""
    return responses.channel_uploads(tables.channel_responses(spark, data_dir))


def distinct_video_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct listed video ids per channel."""
    return responses.distinct_video_ids(tables.playlist_pages(spark, data_dir))


def batch_video_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed video ids packed into requests of 50."""
    return responses.batch_video_ids(tables.playlist_pages(spark, data_dir))


def videos_from_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per returned video and fetch."""
    return responses.videos_from_responses(tables.video_batches(spark, data_dir))


def latest_video_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each video's most recent record."""
    return responses.latest_video_snapshot(tables.video_batches(spark, data_dir))


def incomplete_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Announced, listed and returned video counts per collected channel."""
    return responses.incomplete_collections(tables.channel_responses(spark, data_dir),
                                            tables.playlist_pages(spark, data_dir),
                                            tables.video_batches(spark, data_dir))


def response_problem_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problem counts of the stored responses per table."""
    return responses.response_problem_counts(tables.channel_responses(spark, data_dir),
                                             tables.playlist_pages(spark, data_dir),
                                             tables.video_batches(spark, data_dir))


def unfetched_video_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed ids no stored response returned, packed into requests."""
    return responses.unfetched_video_ids(tables.playlist_pages(spark, data_dir),
                                         tables.video_batches(spark, data_dir))


def video_counter_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counter changes of videos fetched more than once."""
    return responses.video_counter_growth(tables.video_batches(spark, data_dir))


def channel_refresh_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Old files versus latest collections."""
    return responses.channel_refresh_delta(Corpus(spark, data_dir).videos,
                                           jobs.ingested_videos(spark, data_dir))


def resume_channel_collection(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Videos of a lasting store after adding the listed channels that it lacked."""
    return jobs.resume_channel_collection(spark, data_dir, store or work_path(spark, "channel_store"))


# Quality and profiles ------------------------------------------------------------------

def _selected(corpus: Corpus) -> DataFrame:
    metrics = corpus.videos.select("line_id", "channel", "views", "comments", "title",
                                   engagement.ratio(F.col("likes"), F.col("dislikes")).alias("ratio"))
    return engagement.above_channel_average(engagement.with_channel_averages(metrics))


def repeated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles occurring twice or more within a channel."""
    return quality.repeated_titles(Corpus(spark, data_dir).videos)


def counter_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of unavailable counters per channel."""
    return quality.counter_availability(Corpus(spark, data_dir).videos)


def channel_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, lines and parsed lines per channel."""
    corpus = Corpus(spark, data_dir)
    return quality.channel_files(corpus.lines, corpus.videos)


def channel_engagement_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-channel profile of engagement and vocabulary."""
    corpus = Corpus(spark, data_dir)
    return quality.channel_engagement_profile(engagement.channel_averages(corpus.metrics),
                                              _selected(corpus), corpus.counts)


def selected_title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word use in selected titles against all titles."""
    corpus = Corpus(spark, data_dir)
    return quality.selected_title_words(corpus.words, _selected(corpus))


def title_vs_performance_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagement and selection rate by title word count."""
    corpus = Corpus(spark, data_dir)
    return quality.title_vs_performance_by_length(corpus.metrics, corpus.words, _selected(corpus))


def category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channels, engagement and successful titles per category of the manifest."""
    corpus = Corpus(spark, data_dir)
    return categories.category_report(tables.manifest_lines(spark, data_dir), corpus.metrics, _selected(corpus))


# Approximate aggregates ----------------------------------------------------------------

def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct words overall and per channel."""
    return approx.approx_vocabulary_size(Corpus(spark, data_dir).words)


def approx_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of views per channel."""
    return approx.approx_view_quantiles(Corpus(spark, data_dir).videos)


def approx_distinct_video_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct listed ids per channel; 0 if all its pages are empty."""
    pages = tables.playlist_pages(spark, data_dir)
    listed = responses.page_items(pages).select("channel", "video_id")
    return approx.approx_distinct_ids(listed.unionByName(
        pages.select("channel", F.lit(None).cast("string").alias("video_id"))))


def selected_title_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel and fetch day, how many videos beat the day's means of their channel."""
    return engagement.daily_selection(responses.video_items(tables.video_batches(spark, data_dir)))


# Similarity ----------------------------------------------------------------------------

def similar_channels_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five most cosine-similar channels of every channel."""
    return similarity.similar_channels_topk(Corpus(spark, data_dir).entries)


def approx_similar_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearly all channel pairs with cosine similarity of at least 0.8, without comparing all pairs."""
    return similarity.hashed_similar_pairs(Corpus(spark, data_dir).entries, 0.8)


def similar_channel_pairs_lsh(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    """Channel pairs above a cosine threshold, found by hashing and verified by exact cosines."""
    return similarity.hashed_similar_pairs(Corpus(spark, data_dir).entries, threshold)


def recommend_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a channel's viewers may watch next: the most viewed selected titles of its most similar channels."""
    corpus = Corpus(spark, data_dir)
    return similarity.recommended_titles(similarity.similar_channels_topk(corpus.entries), _selected(corpus))


def recommend_for_viewers(spark: SparkSession, data_dir: str, history: DataFrame) -> DataFrame:
    """Ten successful titles for each viewer in ``history`` (user_id, line_id), from the channels closest to what they watched."""
    corpus = Corpus(spark, data_dir)
    return similarity.titles_for_viewers(history, corpus.videos, corpus.words, corpus.stored_counts, _selected(corpus))


def predict_title_success(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Chance of every title to beat its channel's means, learned from the words of other titles."""
    videos = Corpus(spark, data_dir).videos.withColumn("ratio", engagement.ratio(F.col("likes"), F.col("dislikes")))
    judged = engagement.with_channel_averages(videos).withColumn("succeeded", engagement.beats_channel())
    return success.cross_scores(judged.select("line_id", "channel", "title", "succeeded"),
                                model_path or work_path(spark, "title_model"))


# Clustering ----------------------------------------------------------------------------

# ``seeds`` names the starting channels of one k, ``seeds_by_k`` those of several. Without
# them, each k starts from channels chosen by a hash.

SWEEP_KS = (2, 3, 4, 5, 6, 8, 10, 12, 16)


def _seeds(corpus: Corpus, seeds_by_k: dict[int, list[str]] | None, ks: tuple[int, ...], seed: int = DEFAULT_SEED) -> DataFrame:
    """k, cluster, channel from the caller's names, else hashed ones for each of ``ks`` that has enough channels."""
    if seeds_by_k:
        return clustering.seeds_frame(corpus.spark, seeds_by_k)
    n = corpus.channels.count()
    return clustering.hashed_seeds(corpus.channels, sorted({min(k, n) for k in ks} if len(ks) == 1 else
                                                           {k for k in ks if k <= n}), seed)


def _one_start(corpus: Corpus, seeds: list[str] | None, k: int = DEFAULT_K, seed: int = DEFAULT_SEED) -> DataFrame:
    return _seeds(corpus, {len(seeds): seeds} if seeds else None, (k,), seed)


def initial_centroids(spark: SparkSession, data_dir: str, seeds: list[str] | None = None, k: int = DEFAULT_K,
                      seed: int = DEFAULT_SEED) -> DataFrame:
    """k starting centres: the vectors of k distinct channels, labelled 0 to k-1.

    The channels are those in ``seeds``, else a choice by hash that ``seed`` decides; if
    there are fewer than k channels, all of them.
    """
    if k < 2:
        raise ValueError("k must be 2 or more")
    corpus = Corpus(spark, data_dir)
    return _one_start(corpus, seeds, k, seed).join(corpus.vectors, "channel").select(
        F.col("cluster").cast("int"), "channel", "vector")


def _round_one(corpus: Corpus, seeds: list[str] | None):
    entries = corpus.entries
    norms = clustering.point_norms(entries, corpus.channels)
    cents = clustering.seed_centroids(entries, _one_start(corpus, seeds))
    return entries, norms, cents


def centroid_distances(spark: SparkSession, data_dir: str, seeds: list[str] | None = None) -> DataFrame:
    """Squared distance of every channel to every seed centre."""
    entries, norms, cents = _round_one(Corpus(spark, data_dir), seeds)
    return clustering.centroid_distances(entries, norms, cents).select(
        "channel", F.col("cluster").cast("int"), "d2")


def assign_clusters(spark: SparkSession, data_dir: str, seeds: list[str] | None = None) -> DataFrame:
    """Nearest seed centre of every channel."""
    entries, norms, cents = _round_one(Corpus(spark, data_dir), seeds)
    return clustering.assign_clusters(entries, norms, cents).select(
        "channel", F.col("cluster").cast("int"), "d2")


def update_centroids(spark: SparkSession, data_dir: str, seeds: list[str] | None = None) -> DataFrame:
    """Centres moved to their members' means after one assignment to the seeds."""
    corpus = Corpus(spark, data_dir)
    entries, norms, cents = _round_one(corpus, seeds)
    labels = clustering.assign_clusters(entries, norms, cents)
    moved = clustering.update_centroids(entries, labels, cents)
    members = labels.groupBy("k", "cluster").agg(F.count(F.lit(1)).alias("n_members"))
    size = text.vocabulary_size(corpus.indexed_vocabulary)
    means = clustering.centre_vectors(moved).select(
        F.col("cluster").alias("channel"), "dim", "value")
    vectors = text.dense_vectors(means, moved.sizes.select(F.col("cluster").alias("channel")), size)
    return (vectors.select(F.col("channel").alias("cluster"), "vector")
            .join(members.select("cluster", "n_members"), "cluster", "left")
            .select(F.col("cluster").cast("int"),
                    F.coalesce("n_members", F.lit(0)).cast("bigint").alias("n_members"), "vector"))


def changed_assignments(spark: SparkSession, data_dir: str, seeds: list[str] | None = None) -> DataFrame:
    """Channels whose cluster changes between the first and the second k-means round."""
    corpus = Corpus(spark, data_dir)
    entries, norms, cents = _round_one(corpus, seeds)
    first = clustering.assign_clusters(entries, norms, cents)
    moved = clustering.update_centroids(entries, first, cents)
    second = clustering.assign_clusters(entries, norms, moved)
    return clustering.changed_assignments(second, first).select(
        "channel", F.col("previous_cluster").cast("int"), F.col("cluster").cast("int"))


def _kmeans(corpus: Corpus, seeds: list[str] | None, move_centroids: bool = True, k: int = DEFAULT_K, seed: int = DEFAULT_SEED,
            max_iter: int = DEFAULT_MAX_ITER) -> clustering.KMeansResult:
    return clustering.kmeans(corpus.entries, corpus.channels, _one_start(corpus, seeds, k, seed),
                             max_iter=max_iter, move_centroids=move_centroids)


def kmeans(spark: SparkSession, data_dir: str, seeds: list[str] | None = None, k: int = DEFAULT_K, seed: int = DEFAULT_SEED,
           max_iter: int = DEFAULT_MAX_ITER) -> DataFrame:
    """Lloyd's k-means until no label changes, or for ``max_iter`` rounds; starts as in :func:`initial_centroids`."""
    result = _kmeans(Corpus(spark, data_dir), seeds, k=k, seed=seed, max_iter=max_iter)
    return result.assignments.select("channel", F.col("cluster").cast("int"),
                                     F.col("iteration").cast("int"), "d2")


def kmeans_fixed_centroids(spark: SparkSession, data_dir: str, seeds: list[str] | None = None) -> DataFrame:
    """The original clustering whose centres never move: scored against the seeds."""
    result = _kmeans(Corpus(spark, data_dir), seeds, move_centroids=False)
    return clustering.clustering_score(result.assignments).select(
        F.col("k").cast("int"), F.lit(2).alias("iterations"), "avg_sq_distance")


def clustering_score(spark: SparkSession, data_dir: str, seeds: list[str] | None = None) -> DataFrame:
    """Mean squared distance to the final centre of a k-means run."""
    result = _kmeans(Corpus(spark, data_dir), seeds)
    return clustering.clustering_score(result.assignments).select(
        F.col("k").cast("int"), "n_channels", "avg_sq_distance")


def assignment_history(spark: SparkSession, data_dir: str, seeds: list[str] | None = None) -> DataFrame:
    """Every round's labels of a k-means run, written partitioned by k and iteration."""
    result = _kmeans(Corpus(spark, data_dir), seeds)
    path = work_path(spark, "assignments")
    files.write_assignments(result.history, path)
    return files.read_assignments(spark, path).select(
        F.col("k").cast("int"), F.col("iteration").cast("int"), "channel",
        F.col("cluster").cast("int"))


def cluster_top_words(spark: SparkSession, data_dir: str, seeds: list[str] | None = None) -> DataFrame:
    """Ten heaviest words of every final k-means centre."""
    corpus = Corpus(spark, data_dir)
    result = _kmeans(corpus, seeds)
    means = clustering.centre_vectors(result.centroids)
    return clustering.top_words(means, corpus.indexed_vocabulary, 10).select(
        F.col("cluster").cast("int"), F.col("rank").cast("int"), "word", "weight")


def kmeans_sweep_scores(spark: SparkSession, data_dir: str,
                        seeds_by_k: dict[int, list[str]] | None = None) -> DataFrame:
    """Elbow curve for a list of k: rounds used, empty clusters and mean squared distance."""
    corpus = Corpus(spark, data_dir)
    result = clustering.kmeans(corpus.entries, corpus.channels, _seeds(corpus, seeds_by_k, SWEEP_KS),
                               max_iter=DEFAULT_MAX_ITER)
    scores = clustering.clustering_score(result.assignments)
    used = result.assignments.groupBy("k").agg(
        F.count_distinct("cluster").alias("_used"), F.max("iteration").alias("iterations"))
    return scores.join(used, "k").select(
        F.col("k").cast("int"), F.col("iterations").cast("int"),
        (F.col("k") - F.col("_used")).cast("int").alias("n_empty"), "avg_sq_distance")


def channel_cluster_summary(spark: SparkSession, data_dir: str, seeds_by_k: dict[int, list[str]] | None = None,
                            k: int | None = None) -> DataFrame:
    """Size, mean engagement and top words of each cluster of one k of a sweep.

    ``seeds_by_k`` gives each k its starting channels (hashed ones if not given);
    ``k`` is the one to describe, else that with the lowest mean squared distance
    for its number of clusters.
    """
    corpus = Corpus(spark, data_dir)
    seeds = _seeds(corpus, seeds_by_k, SWEEP_KS)
    result = clustering.kmeans(corpus.entries, corpus.channels, seeds, max_iter=DEFAULT_MAX_ITER)
    scores = {r["k"]: r["avg_sq_distance"] for r in clustering.clustering_score(result.assignments).collect()}
    chosen = k if k is not None else min(scores, key=lambda x: (scores[x] * x, x), default=0)
    if scores and chosen not in scores:
        raise ValueError(f"k={chosen} is not part of the sweep")
    members = result.assignments.where(F.col("k") == chosen).select("channel", "cluster")
    words = clustering.top_words(clustering.centre_vectors(result.centroids).where(F.col("k") == chosen),
                                 corpus.indexed_vocabulary, 10)
    words = words.groupBy("cluster").agg(F.transform(
        F.array_sort(F.collect_list(F.struct("rank", "word"))), lambda x: x["word"]).alias("top_words"))
    return (seeds.where(F.col("k") == chosen).select("cluster", F.col("channel").alias("seed_channel"))
            .join(engagement.group_averages(corpus.metrics, members, "cluster"), "cluster", "left")
            .join(words, "cluster", "left")
            .select(F.col("cluster").cast("int"), "seed_channel",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_channels", "n_videos")],
                    "avg_views", "avg_comments", "avg_ratio",
                    F.coalesce("top_words", F.array().cast("array<string>")).alias("top_words")))


def refresh_channel_clusters(spark: SparkSession, data_dir: str, seeds: list[str] | None = None,
                             start_path: str | None = None, out_path: str | None = None) -> DataFrame:
    """Which channels move to another cluster, or join one, once the stored responses are ingested."""
    return jobs.refresh_channel_clusters(spark, data_dir, out_path or work_path(spark, "channel_centres"), seeds, start_path)


def score_log_append(spark: SparkSession, data_dir: str, runs: int = 2,
                     seeds_by_k: dict[int, list[str]] | None = None, path: str | None = None) -> DataFrame:
    """Scores of several k appended by ``runs`` runs to the log at ``path``; returns the whole log."""
    corpus = Corpus(spark, data_dir)
    seeds = _seeds(corpus, seeds_by_k, SWEEP_KS)
    path = path or work_path(spark, "score_log")
    for _ in range(runs):
        result = clustering.kmeans(corpus.entries, corpus.channels, seeds,
                                   max_iter=DEFAULT_MAX_ITER)
        files.append_scores(clustering.clustering_score(result.assignments)
                            .select(F.col("k").cast("int"), "avg_sq_distance"), path)
    return files.read_scores(spark, path)


def assign_new_channels(spark: SparkSession, data_dir: str, seeds: list[str] | None = None) -> DataFrame:
    """Place newly collected channels in the nearest cluster learned from channels on file."""
    corpus = Corpus(spark, data_dir)
    result = _kmeans(corpus, seeds)
    model_path = work_path(spark, "kmeans_model")
    clustering.save_centroids(result.centroids, model_path)
    model = clustering.load_centroids(spark, model_path)
    snapshot = responses.latest_video_snapshot(tables.video_batches(spark, data_dir))
    new = snapshot.join(corpus.channels, "channel", "left_anti")
    titled = new.select(F.monotonically_increasing_id().alias("line_id"), "channel", "title")
    words = text.title_words(text.split_titles(titled))
    entries = text.sparse_vectors(text.channel_word_counts(words), corpus.indexed_vocabulary)
    channels = new.select("channel").distinct()
    norms = clustering.point_norms(entries, channels)
    labels = clustering.assign_clusters(entries, norms, model)
    return labels.select("channel", F.col("cluster").cast("int"), "d2")
