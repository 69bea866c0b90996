"""End-to-end jobs: from the stored tables to written reports and stores.

Each job takes the tables' folder and an output location, writes its files and
returns the rows it wrote (or read back), so a caller can check or chain them.
Writers replace only what they own: a job's output folder, or single channel
partitions under dynamic partition overwrite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlens.config import DEFAULT_K, DEFAULT_SEED
from vidlens.operators import clustering, engagement, manifest, parsing, responses, running_totals, text
from vidlens.operators.gram import block_products
from vidlens.operators.kernel_kmeans import sweep_kmeans
from vidlens.plans.corpus import Corpus
from vidlens.session import cut_lineage
from vidlens.sources import files, tables


def compact_channel_lines(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Merge every collected line into one compacted store; returns the rows written."""
    compacted = parsing.compact_lines(tables.video_lines(spark, data_dir))
    files.write_compacted_lines(compacted, out_path)
    return compacted


def channel_statistics_report(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Write the averages report (channel rows and the global row) and read it back."""
    # One row per channel: materialised once, then validated, written and read back.
    stats = cut_lineage(engagement.channel_statistics(Corpus(spark, data_dir).metrics))
    files.write_channel_stats(stats, out_path)
    return files.read_channel_stats(spark, out_path)


def selected_titles(corpus: Corpus) -> DataFrame:
    """scope, channel, line_id, title: channel-scope and global-scope selections together."""
    metrics = corpus.videos.select("line_id", "channel", "views", "comments", "title",
                                   engagement.ratio(F.col("likes"), F.col("dislikes")).alias("ratio"))
    by_channel = engagement.above_channel_average(engagement.with_channel_averages(metrics))
    by_global = engagement.above_global_average(engagement.with_global_averages(metrics))
    return (by_channel.select(F.lit("Channel").alias("scope"), "channel", "line_id", "title")
            .unionByName(by_global.select(F.lit("Global").alias("scope"), "channel", "line_id",
                                          "title")))


def above_average_title_export(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Write the selected titles per scope and channel; returns the selection, made once."""
    titles = cut_lineage(selected_titles(Corpus(spark, data_dir)))
    files.write_titles(titles, out_path)
    return titles


def vocabulary_export(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Write the sorted vocabulary; returns word, dim."""
    indexed = Corpus(spark, data_dir).indexed_vocabulary
    files.write_vocabulary(indexed, out_path)
    return indexed


def channel_vector_export(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Write the labelled dense vectors; returns them as read back (channel, vector)."""
    vectors = Corpus(spark, data_dir).vectors
    files.write_vectors(vectors, out_path)
    return files.read_vectors(spark, out_path)


def sweep_ks(n: int) -> list[int]:
    """Every k from 2 to n - 2 (none when n < 4), the range of the original sweep."""
    return list(range(2, n - 1))


def sweep_seeds(corpus: Corpus, seed: int = DEFAULT_SEED,
                seeds_by_k: dict[int, list[str]] | None = None) -> DataFrame | None:
    """k, cluster, channel for every k of the sweep: the caller's channels, or hashed ones for a k without."""
    given = seeds_by_k or {}
    ks = sweep_ks(corpus.channels.count())
    if not ks:
        return None
    hashed = clustering.hashed_seeds(corpus.channels, ks, seed).where(~F.col("k").isin(list(given)))
    return hashed.unionByName(clustering.seeds_frame(corpus.spark, given)) if given else hashed


def kmeans_sweep(entries: DataFrame, channels: DataFrame, seeds: DataFrame,
                 move_centroids: bool = True) -> clustering.KMeansResult:
    """k-means for every k in ``seeds`` (k, cluster, channel), on the channels' inner products."""
    # Rounds join and group on integer channel ids (ranks by name) rather than names.
    ids = cut_lineage(text.rank_channels(channels).select("channel", F.col("rank").alias("cid")))
    seeds = seeds.join(ids, "channel").select("k", "cluster", F.col("cid").alias("channel"))
    entries = entries.join(ids, "channel").select(F.col("cid").alias("channel"), "dim", "value")
    products = block_products(entries, ids.select(F.col("cid").alias("channel")))
    result = sweep_kmeans(products, seeds, move_centroids)
    names = ids.select(F.col("cid").alias("channel"), F.col("channel").alias("_name"))

    def named(df: DataFrame) -> DataFrame:
        return df.join(names, "channel").drop("channel").withColumnRenamed("_name", "channel")

    return clustering.KMeansResult(named(result.assignments), named(result.history), None,
                                   result.iterations)


def kmeans_sweep_export(spark: SparkSession, data_dir: str, out_dir: str,
                        seed: int = DEFAULT_SEED, seeds_by_k: dict[int, list[str]] | None = None) -> DataFrame:
    """k-means for k = 2 .. n-2 with every round's labels kept and one score line per k.

    Writes ``assignments/`` (k=/iteration= partitions) and appends to ``scores/``.
    Returns k, channel, cluster, avg_sq_distance of the final rounds.
    """
    corpus = Corpus(spark, data_dir)
    seeds = sweep_seeds(corpus, seed, seeds_by_k)
    if seeds is None:
        return spark.createDataFrame([], "k int, channel string, cluster int, avg_sq_distance double")
    result = kmeans_sweep(corpus.entries, corpus.channels, seeds)
    files.write_assignments(result.history, f"{out_dir}/assignments")
    scores = clustering.clustering_score(result.assignments)
    files.append_scores(scores.select("k", "avg_sq_distance"), f"{out_dir}/scores")
    return (result.assignments.join(scores.select("k", "avg_sq_distance"), "k")
            .select(F.col("k").cast("int"), "channel", F.col("cluster").cast("int"),
                    "avg_sq_distance"))


def elbow_curve_as_coded(spark: SparkSession, data_dir: str, out_dir: str,
                         seed: int = DEFAULT_SEED, seeds_by_k: dict[int, list[str]] | None = None) -> DataFrame:
    """The original score log: fixed seed centres over running-total vectors, k = 2 .. n-2.

    Hashed seeds of a smaller k are the first ones of a larger k, so all k are scored at once.
    """
    corpus = Corpus(spark, data_dir)
    n, given = corpus.channels.count(), seeds_by_k or {}
    ks = sweep_ks(n)
    scores = spark.createDataFrame([], "k int, avg_sq_distance double")
    if not ks:
        return scores
    if not set(ks) <= set(given):
        centres = clustering.hashed_seeds(corpus.channels, ks[-1:], seed).select("cluster", "channel")
        nearest = running_totals.nearest_so_far(corpus.entries, corpus.channels, centres)
        scores = running_totals.scores_by_length(nearest, n, ks).where(~F.col("k").isin(list(given)))
    if given:
        result = kmeans_sweep(corpus.cumulative_entries, corpus.channels, clustering.seeds_frame(spark, given), move_centroids=False)
        scores = scores.unionByName(clustering.clustering_score(result.assignments).select(F.col("k").cast("int"), "avg_sq_distance"))
    scores = cut_lineage(scores)
    files.append_scores(scores, f"{out_dir}/scores")
    return scores


def ingested_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Videos after ingesting the stored responses (see :func:`responses.ingest_stored_responses`)."""
    return responses.ingest_stored_responses(tables.video_batches(spark, data_dir),
                                             Corpus(spark, data_dir).videos)


def ingest_stored_responses(spark: SparkSession, data_dir: str, files_dir: str) -> DataFrame:
    """Rewrite the channel files of collected channels from their latest responses.

    ``files_dir`` holds one ``channel=<name>`` folder per channel. Only the
    folders of channels in the stored responses are replaced (dynamic partition
    overwrite); every other channel's folder is left untouched. A rerun writes
    the same files. A collected channel without any video keeps no old video.
    Returns every channel's videos after the ingest.
    """
    videos = cut_lineage(ingested_videos(spark, data_dir))
    collected = videos.where(F.col("source") == "responses")
    emptied = (tables.video_batches(spark, data_dir).select("channel").distinct()
               .join(collected.select("channel").distinct(), "channel", "left_anti"))
    files.write_channel_files(collected, files_dir, emptied)
    return videos


def quarantine_lines(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Write the lines that are no video records, with the reason, and return what was written."""
    lines = parsing.malformed_video_lines(Corpus(spark, data_dir).lines)
    lines.write.mode("overwrite").parquet(out_path)
    return spark.read.schema(lines.schema).parquet(out_path)


def export_channel_files(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write parsed videos as per-channel five-field files and read them back."""
    videos = Corpus(spark, data_dir).videos
    files.write_channel_files(videos, out_dir)
    return files.read_channel_videos(spark, out_dir).select(
        "channel", "views", "likes", "dislikes", "comments", "title")


def resume_channel_collection(spark: SparkSession, data_dir: str, store: str) -> DataFrame:
    """Add the stored responses of listed channels that the store of channel files lacks.

    A new store first takes the videos on file. Channels in the store stay as they
    are. A channel's folder appears whole or not at all, so after a stop the next
    run adds what is missing; a store that stopped during its first load starts
    again. Returns every video in the store.
    """
    corpus = Corpus(spark, data_dir)
    if not files.is_loaded(spark, store):
        files.write_channel_files(corpus.videos, store)
        files.mark_loaded(spark, store)
    present = files.read_channel_videos(spark, store).select("channel").distinct()
    listed = manifest.read_manifest(tables.manifest_lines(spark, data_dir)).select("channel").distinct()
    lacking = cut_lineage(listed.join(present, "channel", "left_anti"))
    collected = responses.run_videos(tables.video_batches(spark, data_dir).join(lacking, "channel", "left_semi"))
    files.write_channel_files(collected, store)
    return files.read_channel_videos(spark, store).select("channel", "views", "likes", "dislikes", "comments", "title")


def analyse_channel_folder(spark: SparkSession, folder: str, out_dir: str, k: int | None = None,
                           seeds: list[str] | None = None) -> DataFrame:
    """The whole analysis of a collector's folder of channel text files.

    Writes under ``out_dir``: ``lines`` (the files in one store), ``stats``,
    ``titles``, ``vocabulary``, ``vectors``, ``assignments`` (labels of every k from 2
    to n-2 and every round), and appends to ``scores``. Returns one row per channel
    with its means, numbers of selected titles and words, and its cluster for
    ``k``, whose clusters are numbered by the names of their starting channels.
    """
    raw = files.read_channel_text_files(spark, folder)
    raw.select(F.monotonically_increasing_id().alias("line_id"), "file_name", "line").write.mode("overwrite").parquet(
        f"{out_dir}/lines")
    corpus = Corpus(spark, folder, stored_lines=spark.read.parquet(f"{out_dir}/lines"))
    stats = cut_lineage(engagement.channel_statistics(corpus.metrics))
    files.write_channel_stats(stats, f"{out_dir}/stats")
    titles = cut_lineage(selected_titles(corpus))
    files.write_titles(titles, f"{out_dir}/titles")
    files.write_vocabulary(corpus.indexed_vocabulary, f"{out_dir}/vocabulary")
    files.write_vectors(corpus.vectors, f"{out_dir}/vectors")
    clusters = _folder_clusters(corpus, out_dir, k, seeds)
    selected = titles.where("scope = 'Channel'").groupBy("channel").agg(F.count(F.lit(1)).alias("n_selected"))
    words = corpus.stored_counts.groupBy("channel").agg(F.count(F.lit(1)).alias("n_words"))
    return (stats.where(~F.col("is_global")).join(selected, "channel", "left").join(words, "channel", "left")
            .join(clusters, "channel", "left")
            .select("channel", "n_videos", "avg_views", "avg_comments", "avg_ratio",
                    F.coalesce("n_selected", F.lit(0)).cast("long").alias("n_selected"),
                    F.coalesce("n_words", F.lit(0)).cast("long").alias("n_words"), "cluster",
                    F.coalesce("is_seed", F.lit(False)).alias("is_seed")))


def _folder_clusters(corpus: Corpus, out_dir: str, k: int | None, seeds: list[str] | None) -> DataFrame:
    """channel, cluster, is_seed for one k, after clustering for every k and logging the scores."""
    ks = sweep_ks(corpus.channels.count())
    if not ks:
        return corpus.spark.createDataFrame([], "channel string, cluster int, is_seed boolean")
    if seeds is None:
        k = min(DEFAULT_K, ks[-1]) if k is None else k
        seeds = [row["channel"] for row in clustering.hashed_seeds(corpus.channels, [k], DEFAULT_SEED).collect()]
    if len(seeds) not in ks or k not in (None, len(seeds)):
        raise ValueError(f"k must be from 2 to {ks[-1]}, with as many starting channels")
    start = {len(seeds): sorted(seeds, key=str.encode)}
    result = kmeans_sweep(corpus.entries, corpus.channels, sweep_seeds(corpus, seeds_by_k=start))
    files.write_assignments(result.history, f"{out_dir}/assignments")
    files.append_scores(clustering.clustering_score(result.assignments), f"{out_dir}/scores")
    return result.assignments.where(F.col("k") == len(seeds)).select(
        "channel", F.col("cluster").cast("int"), F.col("channel").isin(seeds).alias("is_seed"))


def engagement_report_refresh(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Averages and channel-scope selections over the videos after ingest.

    Rewrites ``stats/`` (the averages report) and ``titles/`` (selected titles per
    channel). Returns channel, source, video_id, line_id, title of the selection.
    """
    videos = ingested_videos(spark, data_dir).withColumn("_row", F.monotonically_increasing_id())
    videos = cut_lineage(videos)
    metrics = videos.select("_row", "channel", "source", "video_id", "line_id", "views", "comments",
                            "title",
                            engagement.ratio(F.col("likes"), F.col("dislikes")).alias("ratio"))
    stats = cut_lineage(engagement.channel_statistics(metrics))
    files.write_channel_stats(stats, f"{out_dir}/stats")
    selected = cut_lineage(engagement.above_channel_average(engagement.with_channel_averages(metrics)))
    files.write_titles(selected.select(F.lit("Channel").alias("scope"), "channel",
                                       F.col("_row").alias("line_id"), "title"),
                       f"{out_dir}/titles")
    return selected.select("channel", "source", "video_id", "line_id", "title")


def refresh_channel_clusters(spark: SparkSession, data_dir: str, out_path: str, seeds: list[str] | None = None,
                             start_path: str | None = None) -> DataFrame:
    """Cluster the channels again after ingesting the stored responses, from the earlier centres.

    The earlier centres are those kept at ``start_path`` by another run, else those of a
    k-means run over the videos on file from the channels in ``seeds`` (by default
    hashed ones). The new centres are kept at ``out_path``. Centres are stored by word, so
    they fit any later vocabulary. Returns channel, is_seed, old_cluster, new_cluster and d2,
    the squared distance to the new centre, for every channel before or after.
    """
    corpus = Corpus(spark, data_dir)
    ks = sweep_ks(corpus.channels.count())
    if not ks:
        return spark.createDataFrame([], "channel string, is_seed boolean, old_cluster int, new_cluster int, d2 double")
    by_word = lambda counts: cut_lineage(counts.select("channel", F.col("word").alias("dim"), F.col("n").cast("double").alias("value")))
    before = by_word(corpus.stored_counts)
    if start_path:
        centres, seeds = clustering.load_centroids(spark, start_path), []
        old = clustering.assign_clusters(before, clustering.point_norms(before, corpus.channels), centres)
    else:
        if seeds is None:
            seeds = [r["channel"] for r in clustering.hashed_seeds(corpus.channels, [min(DEFAULT_K, ks[-1])], DEFAULT_SEED).collect()]
        if len(seeds) not in ks:
            raise ValueError(f"there must be 2 to {ks[-1]} starting channels")
        start = clustering.seeds_frame(spark, {len(seeds): sorted(seeds, key=str.encode)})
        first = clustering.kmeans(before, corpus.channels, start)
        old, centres = first.assignments, first.centroids
    videos = cut_lineage(ingested_videos(spark, data_dir).select("line_id", "channel", "title"))
    after = by_word(text.channel_word_counts(text.title_words(text.split_titles(videos))))
    result = clustering.kmeans(after, text.video_channels(videos), centres)
    clustering.save_centroids(result.centroids, out_path)
    new = result.assignments.select("channel", F.col("cluster").cast("int").alias("new_cluster"), "d2")
    return (old.select("channel", F.col("cluster").cast("int").alias("old_cluster")).join(new, "channel", "full")
            .select("channel", F.col("channel").isin(seeds).alias("is_seed"), "old_cluster", "new_cluster", "d2"))
