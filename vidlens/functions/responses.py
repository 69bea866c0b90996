"""Shapes of stored video-platform API responses and counter parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Channel lookup: the uploads playlist and the announced video count of the first item.
CHANNEL_BODY = ("struct<items: array<struct<id: string, contentDetails: struct<relatedPlaylists: "
                "struct<uploads: string>>, statistics: struct<videoCount: string>>>>")

# Page of an uploads playlist: the next page token and the listed video ids.
PAGE_BODY = ("struct<nextPageToken: string, items: array<struct<snippet: struct<resourceId: "
             "struct<videoId: string>>>>>")

# Video lookup: id, title and the four counters of each returned video.
VIDEO_BODY = ("struct<items: array<struct<id: string, snippet: struct<title: string>, statistics: "
              "struct<viewCount: string, likeCount: string, dislikeCount: string, "
              "commentCount: string>>>>")

# Counter fields of a video item, in the order views, likes, dislikes, comments.
COUNTER_FIELDS = (("views", "viewCount"), ("likes", "likeCount"), ("dislikes", "dislikeCount"),
                  ("comments", "commentCount"))


def parse_body(body: Column, shape: str) -> Column:
    """Parse a JSON body into the given struct shape (null for a null or broken body)."""
    return F.from_json(body, shape)


def counter(value: Column) -> Column:
    """A decimal-string counter as a long; an absent or empty counter is -1."""
    return F.coalesce(F.nullif(value, F.lit("")).try_cast("bigint"), F.lit(-1).cast("bigint"))
