"""Ingest of stored API responses: channel lookups, playlist pages and video batches.

Nothing here calls a network; the input is responses already stored as JSON.
Per-key "latest record" choices use ``max_by`` aggregates, which combine map-side,
so a channel holding a large share of the rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidlens.config import PAGE_SIZE, REQUEST_BATCH_SIZE
from vidlens.functions.ranking import rank_distinct
from vidlens.functions.responses import (CHANNEL_BODY, COUNTER_FIELDS, PAGE_BODY, VIDEO_BODY,
                                         counter, parse_body)
from vidlens.session import cut_lineage

VIDEO_COLUMNS = ["channel", "video_id", "fetched_at", "title", "views", "likes", "dislikes",
                 "comments"]


def channel_uploads(responses: DataFrame) -> DataFrame:
    """channel, fetched_at, playlist_id, video_count, page_count from each channel's latest lookup."""
    latest = (responses.where(F.col("body").isNotNull())
              .groupBy("channel")
              .agg(F.max("fetched_at").alias("fetched_at"),
                   F.max_by("body", "fetched_at").alias("body")))
    first = F.get(parse_body(F.col("body"), CHANNEL_BODY)["items"], 0)
    video_count = first["statistics"]["videoCount"].try_cast("bigint")
    return latest.select(
        "channel", "fetched_at",
        first["contentDetails"]["relatedPlaylists"]["uploads"].alias("playlist_id"),
        video_count.alias("video_count"),
        ((video_count + (PAGE_SIZE - 1)) / PAGE_SIZE).cast("bigint").alias("page_count"),
    )


def page_items(pages: DataFrame) -> DataFrame:
    """channel, video_id of every item of every stored playlist page."""
    items = parse_body(F.col("body"), PAGE_BODY)["items"]
    return (pages.select("channel", F.explode(items).alias("item"))
            .select("channel", F.col("item")["snippet"]["resourceId"]["videoId"].alias("video_id"))
            .where(F.col("video_id").isNotNull()))


def distinct_video_ids(pages: DataFrame) -> DataFrame:
    """channel, video_id: distinct ids listed by each channel's pages (case-sensitive)."""
    return page_items(pages).distinct()


def batch_ids(ids: DataFrame, size: int = REQUEST_BATCH_SIZE) -> DataFrame:
    """channel, batch, n_ids, ids: each channel's sorted distinct ids cut into groups of ``size``.

    Positions come from one distributed ranking of (channel, video_id), shifted by
    each channel's first rank, instead of a per-channel window that would put a
    channel with most ids into a single task.
    """
    keyed = ids.select("channel", "video_id", F.struct("channel", "video_id").alias("_key"))
    ranked = rank_distinct(keyed, "_key", "_rank").select("channel", "video_id", "_rank")
    starts = cut_lineage(ranked.groupBy("channel").agg(F.min("_rank").alias("_start")))
    positioned = ranked.join(starts, "channel").select(
        "channel", "video_id",
        ((F.col("_rank") - F.col("_start")) / size).cast("int").alias("batch"))
    return positioned.groupBy("channel", "batch").agg(
        F.count(F.lit(1)).cast("int").alias("n_ids"),
        F.array_join(F.array_sort(F.collect_list("video_id")), ",").alias("ids"))


def batch_video_ids(pages: DataFrame, size: int = REQUEST_BATCH_SIZE) -> DataFrame:
    """Request batches of every channel's distinct listed video ids."""
    return batch_ids(distinct_video_ids(pages), size)


def video_items(batches: DataFrame) -> DataFrame:
    """Every item of every stored video batch: channel, video_id, fetched_at, title, counters.

    Rows stored twice give their items twice; see :func:`videos_from_responses`.
    """
    items = parse_body(F.col("body"), VIDEO_BODY)["items"]
    exploded = batches.select("channel", "batch_no", "fetched_at", F.explode(items).alias("item"))
    stats = F.col("item")["statistics"]
    return exploded.select(
        "channel", F.col("item")["id"].alias("video_id"), "fetched_at", "batch_no",
        F.col("item")["snippet"]["title"].alias("title"),
        *[counter(stats[field]).alias(name) for name, field in COUNTER_FIELDS],
    )


def videos_from_responses(batches: DataFrame) -> DataFrame:
    """One record per distinct (channel, video_id, fetched_at)."""
    return video_items(batches).dropDuplicates(["channel", "video_id", "fetched_at"]).select(
        *VIDEO_COLUMNS)


def latest_records(videos: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per key, the record with the greatest fetched_at (an upsert by key)."""
    keys = keys or ["channel", "video_id"]
    values = [c for c in videos.columns if c not in keys]
    latest = videos.groupBy(*keys).agg(
        F.max_by(F.struct(*values), "fetched_at").alias("_r"))
    return latest.select(*keys, *[F.col("_r")[c].alias(c) for c in values])


def latest_video_snapshot(batches: DataFrame) -> DataFrame:
    """Every collected video's record from its most recent fetch."""
    return latest_records(videos_from_responses(batches)).select(*VIDEO_COLUMNS)


def incomplete_collections(responses: DataFrame, pages: DataFrame, batches: DataFrame) -> DataFrame:
    """channel, expected, listed, returned, missing_page for channels with an uploads playlist."""
    uploads = channel_uploads(responses).where(F.col("playlist_id").isNotNull()).select(
        "channel", F.col("video_count").alias("expected"))
    listed = distinct_video_ids(pages).groupBy("channel").agg(F.count(F.lit(1)).alias("listed"))
    returned = (videos_from_responses(batches).select("channel", "video_id").distinct()
                .groupBy("channel").agg(F.count(F.lit(1)).alias("returned")))
    parsed = pages.select("channel", "page_token",
                          parse_body(F.col("body"), PAGE_BODY)["nextPageToken"].alias("next"))
    tokens = parsed.where(F.col("page_token").isNotNull()).select(
        "channel", F.col("page_token").alias("token")).distinct()
    nexts = parsed.where(F.col("next").isNotNull()).select(
        "channel", F.col("next").alias("token")).distinct()
    missing = (nexts.join(tokens, ["channel", "token"], "left_anti").select("channel").distinct()
               .select("channel", F.lit(True).alias("missing_page")))
    return (uploads.join(listed, "channel", "left").join(returned, "channel", "left")
            .join(missing, "channel", "left")
            .select("channel", "expected",
                    F.coalesce("listed", F.lit(0)).alias("listed"),
                    F.coalesce("returned", F.lit(0)).alias("returned"),
                    F.coalesce("missing_page", F.lit(False)).alias("missing_page")))


def _stack(table_name: str, counts: DataFrame) -> DataFrame:
    """One-row counts (a column per problem) as rows table_name, problem, n."""
    pairs = [F.struct(F.lit(c).alias("problem"), F.col(c).cast("long").alias("n"))
             for c in counts.columns]
    return (counts.select(F.explode(F.array(*pairs)).alias("s"))
            .select(F.lit(table_name).alias("table_name"), "s.problem", "s.n"))


def _copies(table_name: str, df: DataFrame) -> DataFrame:
    """Rows identical to an earlier row: the sum over groups of equal rows of (copies - 1)."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
    return _stack(table_name, groups.agg(F.sum(F.col("_c") - 1).alias("stored_twice")))


def _body_problems(df: DataFrame, shape: str, extra: dict | None = None) -> DataFrame:
    items = parse_body(F.col("body"), shape)["items"]
    exprs = {"null_body": F.sum(F.col("body").isNull().cast("long")),
             "empty_items": F.sum((F.size(items) == 0).cast("long"))}
    exprs.update(extra or {})
    return df.agg(*[e.alias(name) for name, e in exprs.items()])


def response_problem_counts(responses: DataFrame, pages: DataFrame, batches: DataFrame) -> DataFrame:
    """table_name, problem, n for every problem kind found (n > 0).

    null_body, empty_items and stored_twice for every table; no_video_count for
    channel lookups with items but no video count; absent_counter and
    empty_counter over all items of all video batches.
    """
    channel_items = parse_body(F.col("body"), CHANNEL_BODY)["items"]
    no_count = (F.size(channel_items) > 0) & F.get(channel_items, 0)["statistics"]["videoCount"].isNull()
    parts = [
        _stack("channel_responses", _body_problems(
            responses, CHANNEL_BODY, {"no_video_count": F.sum(no_count.cast("long"))})),
        _copies("channel_responses", responses),
        _stack("playlist_pages", _body_problems(pages, PAGE_BODY)),
        _copies("playlist_pages", pages),
        _stack("video_batches", _body_problems(batches, VIDEO_BODY)),
        _copies("video_batches", batches),
    ]
    items = batches.select(F.explode(parse_body(F.col("body"), VIDEO_BODY)["items"]).alias("item"))
    stats = F.col("item")["statistics"]
    absent = sum(stats[field].isNull().cast("long") for _, field in COUNTER_FIELDS)
    empty = sum(F.coalesce((stats[field] == ""), F.lit(False)).cast("long")
                for _, field in COUNTER_FIELDS)
    parts.append(_stack("video_batches", items.agg(F.sum(absent).alias("absent_counter"),
                                                   F.sum(empty).alias("empty_counter"))))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.where(F.col("n") > 0)


def latest_runs(batches: DataFrame) -> DataFrame:
    """The rows of each channel's latest collection run.

    The run starts at the latest fetch of the channel's batch 0; every row of the
    channel fetched at or after that time belongs to it.
    """
    starts = (batches.where(F.col("batch_no") == 0).groupBy("channel")
              .agg(F.max("fetched_at").alias("_start")))
    return batches.join(cut_lineage(starts), "channel").where(
        F.col("fetched_at") >= F.col("_start")).drop("_start")


def run_videos(batches: DataFrame) -> DataFrame:
    """Videos of each channel's latest run: one per item id, from its latest fetch."""
    items = video_items(latest_runs(batches)).drop("batch_no")
    return latest_records(items)


def ingest_stored_responses(batches: DataFrame, videos: DataFrame) -> DataFrame:
    """Channel videos after ingest: the latest run's videos for collected channels, file lines otherwise.

    Columns: channel, source, video_id, line_id, views, likes, dislikes, comments, title.
    """
    collected = run_videos(batches)
    from_responses = collected.select(
        "channel", F.lit("responses").alias("source"), "video_id",
        F.lit(None).cast("bigint").alias("line_id"),
        "views", "likes", "dislikes", "comments", "title")
    collected_channels = batches.select("channel").distinct()
    from_lines = (videos.join(collected_channels, "channel", "left_anti")
                  .select("channel", F.lit("lines").alias("source"),
                          F.lit(None).cast("string").alias("video_id"), "line_id",
                          "views", "likes", "dislikes", "comments", "title"))
    return from_responses.unionByName(from_lines)


def unfetched_video_ids(pages: DataFrame, batches: DataFrame,
                        size: int = REQUEST_BATCH_SIZE) -> DataFrame:
    """Listed ids that no stored video response returned yet, packed into requests."""
    returned = videos_from_responses(batches).select("channel", "video_id").distinct()
    pending = distinct_video_ids(pages).join(returned, ["channel", "video_id"], "left_anti")
    return batch_ids(pending, size)


def video_counter_growth(batches: DataFrame) -> DataFrame:
    """Counter changes between the first and the latest fetch of videos fetched twice or more."""
    videos = videos_from_responses(batches)
    record = F.struct("views", "likes", "comments")
    grown = videos.groupBy("channel", "video_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("fetched_at").alias("first_at"), F.max("fetched_at").alias("last_at"),
        F.min_by(record, "fetched_at").alias("_first"), F.max_by(record, "fetched_at").alias("_last"))

    def delta(name: str):
        first, last = F.col("_first")[name], F.col("_last")[name]
        return F.when((first == -1) | (last == -1), F.lit(None)).otherwise(last - first)

    return grown.where(F.col("_n") >= 2).select(
        "channel", "video_id", "first_at", "last_at",
        delta("views").alias("views_delta"), delta("likes").alias("likes_delta"),
        delta("comments").alias("comments_delta"))


def channel_refresh_delta(videos: DataFrame, ingested: DataFrame) -> DataFrame:
    """Old file versus latest collection for channels having both."""
    old = videos.select("channel", "title", "views")
    new = ingested.where(F.col("source") == "responses").select("channel", "title", "views")
    old_stats = old.groupBy("channel").agg(F.count(F.lit(1)).alias("n_old"),
                                           F.sum("views").alias("views_old"))
    new_stats = new.groupBy("channel").agg(F.count(F.lit(1)).alias("n_new"),
                                           F.sum("views").alias("views_new"))
    old_titles = old.groupBy("channel", "title").agg(F.count(F.lit(1)).alias("o"))
    new_titles = new.groupBy("channel", "title").agg(F.count(F.lit(1)).alias("w"))
    diff = (old_titles.join(new_titles, ["channel", "title"], "full")
            .groupBy("channel").agg(
                F.sum(F.greatest(F.coalesce("w", F.lit(0)) - F.coalesce("o", F.lit(0)), F.lit(0)))
                .alias("titles_added"),
                F.sum(F.greatest(F.coalesce("o", F.lit(0)) - F.coalesce("w", F.lit(0)), F.lit(0)))
                .alias("titles_removed")))
    return (old_stats.join(new_stats, "channel").join(diff, "channel")
            .select("channel", "n_old", "n_new", "views_old", "views_new",
                    F.col("titles_added").cast("bigint"), F.col("titles_removed").cast("bigint")))
