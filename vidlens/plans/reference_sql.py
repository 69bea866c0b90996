"""Reference SQL (DuckDB dialect) for queries whose result SQL can state exactly.

Each constant computes one query's rows over the stored tables registered as
views under their table names. They are written independently of the Spark
operators, by plain string splitting and window functions, and the tests compare
both results row for row.
"""

# Parsed videos: split on the literal separator and rejoin the tail as the title.
_VIDEOS = r"""
WITH clean AS (
  SELECT line_id, file_name, line_no,
         CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS line
  FROM video_lines
), parts AS (
  SELECT line_id, file_name, line_no, line, string_split(line, ' | ') AS p FROM clean
), fields AS (
  SELECT line_id, file_name, line_no, line, len(p) AS n_parts,
         CASE WHEN regexp_full_match(trim(p[1], ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(p[1], ' ') AS BIGINT) END AS views,
         CASE WHEN regexp_full_match(trim(p[2], ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(p[2], ' ') AS BIGINT) END AS likes,
         CASE WHEN regexp_full_match(trim(p[3], ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(p[3], ' ') AS BIGINT) END AS dislikes,
         CASE WHEN regexp_full_match(trim(p[4], ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(p[4], ' ') AS BIGINT) END AS comments,
         CASE WHEN len(p) >= 5 THEN array_to_string(p[5:], ' | ') END AS title
  FROM parts
), videos AS (
  SELECT line_id, split_part(file_name, '.', 1) AS channel, views, likes, dislikes, comments, title
  FROM fields
  WHERE n_parts >= 5 AND views IS NOT NULL AND likes IS NOT NULL
    AND dislikes IS NOT NULL AND comments IS NOT NULL
), metrics AS (
  SELECT line_id, channel, views, comments, title,
         likes::DOUBLE / (CASE WHEN dislikes = 0 THEN 1 ELSE dislikes END)::DOUBLE AS ratio
  FROM videos
), chan AS (
  SELECT channel, count(*) AS n_videos,
         sum(views::HUGEINT)::DOUBLE / count(*) AS avg_views,
         sum(comments::HUGEINT)::DOUBLE / count(*) AS avg_comments,
         avg(ratio) AS avg_ratio
  FROM metrics GROUP BY channel
), overall AS (
  SELECT count(*) AS n_videos,
         sum(views::HUGEINT)::DOUBLE / count(*) AS avg_views,
         sum(comments::HUGEINT)::DOUBLE / count(*) AS avg_comments,
         avg(ratio) AS avg_ratio
  FROM metrics HAVING count(*) > 0
), tokens AS (
  SELECT line_id, channel, unnest(range(len(t))) AS pos, unnest(t) AS token
  FROM (SELECT line_id, channel,
               list_filter(regexp_split_to_array(title, '[ \t\n\x0B\f\r_/]+'), lambda x: x <> '') AS t
        FROM videos)
), words AS (
  SELECT line_id, channel, pos, lower(regexp_replace(token, '[^A-Za-z0-9]', '', 'g')) AS word
  FROM tokens
  WHERE length(lower(regexp_replace(token, '[^A-Za-z0-9]', '', 'g'))) >= 3
), words_as_coded AS (
  SELECT line_id, channel, pos, lower(regexp_replace(token, '[^A-Za]', '', 'g')) AS word
  FROM tokens
  WHERE length(lower(regexp_replace(token, '[^A-Za]', '', 'g'))) >= 3
), vocab AS (
  SELECT word, (row_number() OVER (ORDER BY word) - 1)::BIGINT AS dim
  FROM (SELECT DISTINCT word FROM words)
)
"""

PARSED_VIDEOS_SQL = _VIDEOS + """
SELECT line_id, channel, views, likes, dislikes, comments, title FROM videos
"""

MALFORMED_LINES_SQL = _VIDEOS + r"""
SELECT line_id, file_name, line_no,
       CASE WHEN regexp_full_match(line, '[\s]*') THEN 'blank'
            WHEN n_parts < 5 THEN 'too_few_fields'
            ELSE 'bad_counter' END AS reason
FROM fields
WHERE NOT (n_parts >= 5 AND views IS NOT NULL AND likes IS NOT NULL
           AND dislikes IS NOT NULL AND comments IS NOT NULL)
"""

VIDEO_METRICS_SQL = _VIDEOS + """
SELECT line_id, channel, views, comments, ratio FROM metrics
"""

CHANNEL_AVERAGES_SQL = _VIDEOS + """
SELECT channel, n_videos, avg_views, avg_comments, avg_ratio FROM chan
"""

GLOBAL_AVERAGES_SQL = _VIDEOS + """
SELECT n_videos, avg_views, avg_comments, avg_ratio FROM overall
"""

CHANNEL_STATISTICS_SQL = _VIDEOS + """
SELECT channel, false AS is_global, n_videos, avg_views, avg_comments, avg_ratio FROM chan
UNION ALL
SELECT NULL AS channel, true AS is_global, n_videos, avg_views, avg_comments, avg_ratio FROM overall
"""

WITH_CHANNEL_AVERAGES_SQL = _VIDEOS + """
SELECT m.line_id, m.channel, m.views, m.comments, m.ratio, c.avg_views, c.avg_comments, c.avg_ratio
FROM metrics m JOIN chan c USING (channel)
"""

WITH_GLOBAL_AVERAGES_SQL = _VIDEOS + """
SELECT m.line_id, m.channel, m.views, m.comments, m.ratio,
       g.avg_views AS g_views, g.avg_comments AS g_comments, g.avg_ratio AS g_ratio
FROM metrics m, overall g
"""

ABOVE_CHANNEL_AVERAGE_SQL = _VIDEOS + """
SELECT m.line_id, m.channel, m.title
FROM metrics m JOIN chan c USING (channel)
WHERE m.views > c.avg_views AND m.comments > c.avg_comments AND m.ratio > c.avg_ratio
"""

ABOVE_GLOBAL_AVERAGE_SQL = _VIDEOS + """
SELECT m.line_id, m.channel, m.title
FROM metrics m, overall g
WHERE m.views > g.avg_views AND m.comments > g.avg_comments AND m.ratio > g.avg_ratio
"""

ABOVE_GLOBAL_AVERAGE_AS_CODED_SQL = _VIDEOS + """
SELECT m.line_id, m.channel, m.title
FROM metrics m, overall g
WHERE m.views > g.avg_views AND m.comments > g.avg_views AND m.ratio > g.avg_views
"""

SPLIT_TITLES_SQL = _VIDEOS + """
SELECT line_id, channel, pos::INTEGER AS pos, token FROM tokens
"""

TITLE_WORDS_SQL = _VIDEOS + """
SELECT line_id, channel, pos::INTEGER AS pos, word FROM words
"""

TITLE_WORDS_AS_CODED_SQL = _VIDEOS + """
SELECT line_id, channel, pos::INTEGER AS pos, word FROM words_as_coded
"""

VOCABULARY_SQL = _VIDEOS + """
SELECT DISTINCT word FROM words
"""

VOCABULARY_AS_CODED_SQL = _VIDEOS + """
SELECT DISTINCT word FROM words_as_coded
"""

CHANNEL_WORD_COUNTS_SQL = _VIDEOS + """
SELECT channel, word, count(*) AS n FROM words GROUP BY channel, word
"""

INDEX_VOCABULARY_SQL = _VIDEOS + """
SELECT word, dim FROM vocab
"""

INDEX_TOKENS_SQL = _VIDEOS + """
SELECT w.line_id, w.pos::INTEGER AS pos, w.channel, w.word, v.dim
FROM words w JOIN vocab v USING (word)
"""

# Manifest ------------------------------------------------------------------------------

_MANIFEST_CTES = r"""
mt AS (
  SELECT line_id, regexp_replace(line, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS t
  FROM manifest_lines
), mf AS (
  SELECT line_id, t, string_split(t, ',') AS p FROM mt
), entries AS (
  SELECT line_id, channel, channel_ref FROM (
    SELECT line_id,
           regexp_replace(p[1], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS channel,
           regexp_replace(p[2], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS channel_ref
    FROM mf
    WHERE t <> '' AND NOT starts_with(t, '#') AND len(p) = 2)
  WHERE channel <> '' AND channel_ref <> ''
)
"""

READ_MANIFEST_SQL = "WITH " + _MANIFEST_CTES + """
SELECT line_id, channel, channel_ref FROM entries
"""

CLASSIFY_CHANNEL_REFS_SQL = "WITH " + _MANIFEST_CTES + """
SELECT line_id, channel, channel_ref,
       CASE WHEN starts_with(channel_ref, 'UC') THEN 'id' ELSE 'username' END AS ref_kind
FROM entries
"""

PENDING_CHANNELS_SQL = _VIDEOS + ", " + _MANIFEST_CTES + """
, firsts AS (SELECT channel, arg_min(channel_ref, line_id) AS channel_ref FROM entries GROUP BY channel)
SELECT channel, channel_ref,
       CASE WHEN starts_with(channel_ref, 'UC') THEN 'id' ELSE 'username' END AS ref_kind
FROM firsts WHERE channel NOT IN (SELECT channel FROM videos)
"""

MANIFEST_COVERAGE_SQL = _VIDEOS + ", " + _MANIFEST_CTES + """
, names AS (SELECT channel FROM entries UNION SELECT channel FROM videos
            UNION SELECT channel FROM channel_responses)
, listed AS (SELECT channel, count(*) AS n FROM entries GROUP BY channel)
, loaded AS (SELECT channel, count(*) AS n FROM videos GROUP BY channel)
, fetched AS (SELECT DISTINCT channel FROM channel_responses)
SELECT n.channel, coalesce(l.n, 0) AS n_listings, coalesce(v.n, 0) AS n_videos,
       f.channel IS NOT NULL AS has_responses,
       CASE WHEN l.n IS NULL THEN 'unlisted' WHEN coalesce(v.n, 0) > 0 THEN 'loaded'
            WHEN f.channel IS NOT NULL THEN 'collected' ELSE 'pending' END AS status
FROM names n LEFT JOIN listed l USING (channel) LEFT JOIN loaded v USING (channel)
LEFT JOIN fetched f USING (channel)
"""

CATEGORY_REPORT_SQL = _VIDEOS + ", " + _MANIFEST_CTES + r"""
, heads AS (
  SELECT line_id, regexp_replace(regexp_replace(t, '^#+[ \t\n\x0B\f\r]*', ''), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS category
  FROM mt WHERE starts_with(t, '#') AND NOT contains(t, ',') AND ltrim(t, '#') <> ''
), members AS (
  SELECT DISTINCT coalesce((SELECT arg_max(h.category, h.line_id) FROM heads h WHERE h.line_id < e.line_id), '') AS category, channel
  FROM entries e
), sel AS (SELECT m.channel, count(*) AS n FROM metrics m JOIN chan c USING (channel)
           WHERE m.views > c.avg_views AND m.comments > c.avg_comments AND m.ratio > c.avg_ratio GROUP BY m.channel)
SELECT n.category, count(DISTINCT m.channel) AS n_channels, count(DISTINCT v.channel) AS n_loaded, count(v.line_id) AS n_videos,
       avg(v.views) AS avg_views, avg(v.comments) AS avg_comments, avg(v.ratio) AS avg_ratio,
       coalesce((SELECT sum(sel.n) FROM sel JOIN members k USING (channel) WHERE k.category = n.category), 0)::BIGINT AS n_selected
FROM (SELECT category FROM heads UNION SELECT category FROM members) n
LEFT JOIN members m USING (category) LEFT JOIN metrics v USING (channel)
GROUP BY n.category
"""

# Stored responses ----------------------------------------------------------------------

CHANNEL_UPLOADS_SQL = """
WITH latest AS (
  SELECT channel, max(fetched_at) AS fetched_at, arg_max(body, fetched_at) AS body
  FROM channel_responses WHERE body IS NOT NULL GROUP BY channel
)
SELECT channel, fetched_at,
       json_extract_string(body, '$.items[0].contentDetails.relatedPlaylists.uploads') AS playlist_id,
       TRY_CAST(json_extract_string(body, '$.items[0].statistics.videoCount') AS BIGINT) AS video_count,
       CAST(ceil(TRY_CAST(json_extract_string(body, '$.items[0].statistics.videoCount') AS BIGINT) / 50.0) AS BIGINT) AS page_count
FROM latest
"""

_PAGE_IDS = """
WITH items AS (
  SELECT channel, unnest(CAST(json_extract(body, '$.items') AS JSON[])) AS item FROM playlist_pages
), ids AS (
  SELECT DISTINCT channel, json_extract_string(item, '$.snippet.resourceId.videoId') AS video_id
  FROM items WHERE json_extract_string(item, '$.snippet.resourceId.videoId') IS NOT NULL
)
"""

DISTINCT_VIDEO_IDS_SQL = _PAGE_IDS + "SELECT channel, video_id FROM ids\n"

BATCH_VIDEO_IDS_SQL = _PAGE_IDS + """
, pos AS (SELECT channel, video_id,
                 (row_number() OVER (PARTITION BY channel ORDER BY video_id) - 1) // 50 AS batch FROM ids)
SELECT channel, batch::INTEGER AS batch, count(*)::INTEGER AS n_ids,
       string_agg(video_id, ',' ORDER BY video_id) AS ids
FROM pos GROUP BY channel, batch
"""

_VIDEO_RECORDS = """
WITH items AS (
  SELECT channel, fetched_at, batch_no, unnest(CAST(json_extract(body, '$.items') AS JSON[])) AS item
  FROM video_batches
), records AS (
  SELECT channel, json_extract_string(item, '$.id') AS video_id, fetched_at, batch_no,
         json_extract_string(item, '$.snippet.title') AS title,
         coalesce(TRY_CAST(nullif(json_extract_string(item, '$.statistics.viewCount'), '') AS BIGINT), -1) AS views,
         coalesce(TRY_CAST(nullif(json_extract_string(item, '$.statistics.likeCount'), '') AS BIGINT), -1) AS likes,
         coalesce(TRY_CAST(nullif(json_extract_string(item, '$.statistics.dislikeCount'), '') AS BIGINT), -1) AS dislikes,
         coalesce(TRY_CAST(nullif(json_extract_string(item, '$.statistics.commentCount'), '') AS BIGINT), -1) AS comments
  FROM items
), distinct_records AS (
  SELECT DISTINCT channel, video_id, fetched_at, title, views, likes, dislikes, comments FROM records
), latest AS (
  SELECT channel, video_id, max(fetched_at) AS fetched_at,
         arg_max(title, fetched_at) AS title, arg_max(views, fetched_at) AS views,
         arg_max(likes, fetched_at) AS likes, arg_max(dislikes, fetched_at) AS dislikes,
         arg_max(comments, fetched_at) AS comments
  FROM distinct_records GROUP BY channel, video_id
)
"""

VIDEOS_FROM_RESPONSES_SQL = _VIDEO_RECORDS + """
SELECT channel, video_id, fetched_at, title, views, likes, dislikes, comments FROM distinct_records
"""

LATEST_VIDEO_SNAPSHOT_SQL = _VIDEO_RECORDS + """
SELECT channel, video_id, fetched_at, title, views, likes, dislikes, comments FROM latest
"""

VIDEO_COUNTER_GROWTH_SQL = _VIDEO_RECORDS + """
SELECT channel, video_id, min(fetched_at) AS first_at, max(fetched_at) AS last_at,
       CASE WHEN arg_min(views, fetched_at) = -1 OR arg_max(views, fetched_at) = -1 THEN NULL
            ELSE arg_max(views, fetched_at) - arg_min(views, fetched_at) END AS views_delta,
       CASE WHEN arg_min(likes, fetched_at) = -1 OR arg_max(likes, fetched_at) = -1 THEN NULL
            ELSE arg_max(likes, fetched_at) - arg_min(likes, fetched_at) END AS likes_delta,
       CASE WHEN arg_min(comments, fetched_at) = -1 OR arg_max(comments, fetched_at) = -1 THEN NULL
            ELSE arg_max(comments, fetched_at) - arg_min(comments, fetched_at) END AS comments_delta
FROM distinct_records GROUP BY channel, video_id HAVING count(DISTINCT fetched_at) >= 2
"""

UNFETCHED_VIDEO_IDS_SQL = _PAGE_IDS + """
, returned AS (
  SELECT DISTINCT channel, json_extract_string(item, '$.id') AS video_id
  FROM (SELECT channel, unnest(CAST(json_extract(body, '$.items') AS JSON[])) AS item FROM video_batches)
), pending AS (
  SELECT channel, video_id FROM ids
  WHERE NOT EXISTS (SELECT 1 FROM returned r WHERE r.channel = ids.channel AND r.video_id = ids.video_id)
), pos AS (SELECT channel, video_id,
                 (row_number() OVER (PARTITION BY channel ORDER BY video_id) - 1) // 50 AS batch FROM pending)
SELECT channel, batch::INTEGER AS batch, count(*)::INTEGER AS n_ids,
       string_agg(video_id, ',' ORDER BY video_id) AS ids
FROM pos GROUP BY channel, batch
"""

INGEST_STORED_RESPONSES_SQL = _VIDEOS + """
, items AS (
  SELECT b.channel, b.fetched_at, unnest(CAST(json_extract(b.body, '$.items') AS JSON[])) AS item
  FROM video_batches b
  JOIN (SELECT channel, max(fetched_at) AS start FROM video_batches WHERE batch_no = 0 GROUP BY channel) s
    ON s.channel = b.channel AND b.fetched_at >= s.start
), recs AS (
  SELECT channel, fetched_at, json_extract_string(item, '$.id') AS video_id,
         json_extract_string(item, '$.snippet.title') AS title,
         coalesce(TRY_CAST(nullif(json_extract_string(item, '$.statistics.viewCount'), '') AS BIGINT), -1) AS views,
         coalesce(TRY_CAST(nullif(json_extract_string(item, '$.statistics.likeCount'), '') AS BIGINT), -1) AS likes,
         coalesce(TRY_CAST(nullif(json_extract_string(item, '$.statistics.dislikeCount'), '') AS BIGINT), -1) AS dislikes,
         coalesce(TRY_CAST(nullif(json_extract_string(item, '$.statistics.commentCount'), '') AS BIGINT), -1) AS comments
  FROM items
), runs AS (
  SELECT channel, video_id, arg_max(views, fetched_at) AS views, arg_max(likes, fetched_at) AS likes,
         arg_max(dislikes, fetched_at) AS dislikes, arg_max(comments, fetched_at) AS comments,
         arg_max(title, fetched_at) AS title
  FROM recs GROUP BY channel, video_id
)
SELECT channel, 'responses' AS source, video_id, NULL::BIGINT AS line_id, views, likes, dislikes, comments, title
FROM runs
UNION ALL
SELECT channel, 'lines' AS source, NULL AS video_id, line_id, views, likes, dislikes, comments, title
FROM videos WHERE channel NOT IN (SELECT DISTINCT channel FROM video_batches)
"""

# Quality -------------------------------------------------------------------------------

REPEATED_TITLES_SQL = _VIDEOS + """
, same AS (SELECT channel, title, count(*) AS c FROM videos
           GROUP BY channel, title, views, likes, dislikes, comments)
SELECT channel, title, sum(c)::BIGINT AS n, sum(CASE WHEN c >= 2 THEN c ELSE 0 END)::BIGINT AS n_lines_identical
FROM same GROUP BY channel, title HAVING sum(c) >= 2
"""

COUNTER_AVAILABILITY_SQL = _VIDEOS + """
SELECT channel, count(*) AS n_videos,
       count(*) FILTER (WHERE views = -1) AS views_na, count(*) FILTER (WHERE likes = -1) AS likes_na,
       count(*) FILTER (WHERE dislikes = -1) AS dislikes_na,
       count(*) FILTER (WHERE comments = -1) AS comments_na,
       count(*) FILTER (WHERE dislikes = 0) AS zero_dislikes
FROM videos GROUP BY channel
"""

CHANNEL_FILES_SQL = _VIDEOS + """
, lines AS (SELECT split_part(file_name, '.', 1) AS channel, count(DISTINCT file_name) AS n_files,
                   count(*) AS n_lines FROM video_lines GROUP BY 1)
SELECT l.channel, l.n_files, l.n_lines,
       (SELECT count(*) FROM videos v WHERE v.channel = l.channel) AS n_parsed
FROM lines l
"""

CHANNEL_ENGAGEMENT_PROFILE_SQL = _VIDEOS + """
, sel AS (SELECT m.channel, count(*) AS n FROM metrics m JOIN chan c USING (channel)
          WHERE m.views > c.avg_views AND m.comments > c.avg_comments AND m.ratio > c.avg_ratio
          GROUP BY m.channel)
, w AS (SELECT channel, count(*) AS n_tokens, count(DISTINCT word) AS n_words FROM words GROUP BY channel)
SELECT c.channel, c.n_videos, c.avg_views, c.avg_comments, c.avg_ratio,
       coalesce(sel.n, 0) AS n_selected, coalesce(sel.n, 0) / c.n_videos AS share_selected,
       coalesce(w.n_tokens, 0) AS n_tokens, coalesce(w.n_words, 0) AS n_words
FROM chan c LEFT JOIN sel USING (channel) LEFT JOIN w USING (channel)
"""

SELECTED_TITLE_WORDS_SQL = _VIDEOS + """
, sel AS (SELECT m.line_id FROM metrics m JOIN chan c USING (channel)
          WHERE m.views > c.avg_views AND m.comments > c.avg_comments AND m.ratio > c.avg_ratio)
SELECT word, count(*) AS n_all,
       count(*) FILTER (WHERE line_id IN (SELECT line_id FROM sel)) AS n_selected,
       count(DISTINCT channel) FILTER (WHERE line_id IN (SELECT line_id FROM sel)) AS n_channels_selected
FROM words GROUP BY word
"""

TITLE_VS_PERFORMANCE_BY_LENGTH_SQL = _VIDEOS + """
, sel AS (SELECT m.line_id FROM metrics m JOIN chan c USING (channel)
          WHERE m.views > c.avg_views AND m.comments > c.avg_comments AND m.ratio > c.avg_ratio)
, nw AS (SELECT line_id, count(*) AS n FROM words GROUP BY line_id)
, per AS (SELECT m.line_id, m.views, m.ratio, coalesce(nw.n, 0) AS n_words,
                 CASE WHEN m.line_id IN (SELECT line_id FROM sel) THEN 1.0 ELSE 0.0 END AS s
          FROM metrics m LEFT JOIN nw USING (line_id))
SELECT n_words::BIGINT AS n_words, count(*) AS n_videos, sum(views::HUGEINT)::DOUBLE / count(*) AS avg_views,
       avg(ratio) AS avg_ratio, avg(s) AS share_selected
FROM per GROUP BY n_words
"""

CHANNEL_VECTOR_SUMS_SQL = _VIDEOS + """
SELECT v.channel, coalesce(w.n, 0)::DOUBLE AS total
FROM (SELECT DISTINCT channel FROM videos) v
LEFT JOIN (SELECT channel, count(*) AS n FROM words GROUP BY channel) w USING (channel)
"""

CUMULATIVE_WORD_COUNTS_SQL = _VIDEOS + """
, counts AS (SELECT channel, word, count(*) AS n FROM words GROUP BY channel, word)
, chans AS (SELECT DISTINCT channel FROM videos)
, firsts AS (SELECT word, min(channel) AS first FROM counts GROUP BY word)
, grid AS (SELECT c.channel, f.word FROM chans c JOIN firsts f ON c.channel >= f.first)
SELECT g.channel, g.word,
       sum(coalesce(k.n, 0)) OVER (PARTITION BY g.word ORDER BY g.channel
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS n
FROM grid g LEFT JOIN counts k ON k.channel = g.channel AND k.word = g.word
"""
