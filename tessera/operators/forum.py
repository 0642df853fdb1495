"""Forum ingest and forum tables: routing, normalization, media extraction and joins.

Broker messages (``topic, partition, offset, kafka_ts, key, value``) carry
JSON records tagged by ``content_type``. Each value is parsed once into a
``VARIANT`` (``try_parse_json``), which keeps numbers sent as text, booleans
and nested objects apart, and every field is then read with
``try_variant_get`` under a declared target type. Gallery metadata, whose key
order matters, is decoded with ``from_json`` into a map, which keeps the order
written in the message.

The same functions serve the batch table and the streaming source.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.time import utc_date, utc_wallclock
from tessera.operators.core import materialize
from tessera.functions.text import clean_forum_text
from tessera.functions.time import iso_utc
from tessera.operators.core import bucketize

ROUTED_TOPICS = ["forum.posts", "forum.comments", "forum.updates"]
RAW_POSTS_TOPIC = "forum.raw_posts"
CONTENT_TYPES = ["post", "comment", "post_update"]
DEAD_LETTER = "dead_letter"
# Image links: file extensions and image hosts recognized in a post's URL.
IMAGE_EXTENSIONS = [".jpg", ".jpeg", ".png", ".gif", ".webp", ".bmp"]
IMAGE_HOSTS = ["i.redd.it", "i.imgur.com", "preview.redd.it"]
DELETED_AUTHORS = ["", "None", "[deleted]"]
PERMALINK_PREFIX = "https://forum.example"

MEDIA_SCHEMA = ("struct<is_gallery:boolean,"
                "media_metadata:map<string,struct<status:string,s:struct<u:string,gif:string>>>,"
                "preview:struct<images:array<struct<source:struct<url:string>>>>>")


# ------------------------------------------------------------------ loose field access

def _path(field: str) -> str:
    return f"$['{field}']"


def vstr(v: Column, field: str) -> Column:
    """Field as text (numbers and booleans as written); NULL when missing or null."""
    return F.try_variant_get(v, _path(field), "string")


def vlong(v: Column, field: str) -> Column:
    """Number or numeric text as a whole number, fraction truncated; NULL when missing."""
    return F.coalesce(F.try_variant_get(v, _path(field), "long"),
                      F.try_variant_get(v, _path(field), "double").try_cast("long"))


def vdouble(v: Column, field: str) -> Column:
    return F.try_variant_get(v, _path(field), "double")


def vtruthy(v: Column, field: str) -> Column:
    """Python truthiness of a field: false when missing, null, false, 0 or empty, else true."""
    sub = F.try_variant_get(v, _path(field), "variant")
    typ = F.schema_of_variant(sub)
    as_text = F.try_variant_get(sub, "$", "string")
    as_num = F.try_variant_get(sub, "$", "double")
    return (
        F.when(sub.isNull() | (typ == "VOID"), F.lit(False))
        .when(typ == "BOOLEAN", F.try_variant_get(sub, "$", "boolean"))
        .when(typ == "STRING", as_text != "")
        .when(typ.startswith("OBJECT") | typ.startswith("ARRAY"), ~as_text.isin("{}", "[]"))
        .otherwise(F.coalesce(as_num != 0, F.lit(True)))
    )


# ------------------------------------------------------------------ routing

def parse_messages(messages: DataFrame) -> DataFrame:
    """Add ``v`` (the parsed value), ``is_object`` and ``content_type``.

    The parsed value comes out of a one-element ``explode``, which later filters are not pushed through. They would
    otherwise parse every message again for each field they look at.
    """
    is_object = F.col("v").isNotNull() & F.col("value").rlike(r"^[ \t\n\r]*\{")
    return (messages.select("*", F.explode(F.array(F.try_parse_json("value"))).alias("v")).withColumn("is_object", is_object)
            .withColumn("content_type", F.when(F.col("is_object"), vstr(F.col("v"), "content_type"))))


def route_messages(messages: DataFrame, topics=ROUTED_TOPICS) -> DataFrame:
    """Route by ``content_type``; unreadable or unknown messages go to the dead letter with a reason."""
    parsed = parse_messages(messages.where(F.col("topic").isin(list(topics))))
    routed = F.coalesce(F.col("is_object") & F.col("content_type").isin(CONTENT_TYPES), F.lit(False))
    return parsed.select(
        "*",
        F.when(F.col("is_object"), vstr(F.col("v"), "id")).alias("id"),
        F.when(routed, F.col("content_type")).otherwise(F.lit(DEAD_LETTER)).alias("route"),
        F.when(~F.col("is_object"), F.lit("bad_json")).when(~routed, F.lit("unknown_type")).alias("reason"),
    )


def route_report(routed: DataFrame) -> DataFrame:
    return routed.select("topic", "partition", "offset", "id", "route", "reason")


def dead_letters(routed: DataFrame) -> DataFrame:
    return routed.where(F.col("route") == DEAD_LETTER).select("topic", "partition", "offset", "kafka_ts", "key",
                                                              "value", "reason")


# ------------------------------------------------------------------ normalization

def _author(v: Column) -> Column:
    a = vstr(v, "author")
    return F.when(a.isNull() | a.isin(DELETED_AUTHORS), F.lit("[deleted]")).otherwise(a)


def _long0(v: Column, f: str) -> Column:
    return F.coalesce(vlong(v, f), F.lit(0)).cast("long")


def _double0(v: Column, f: str) -> Column:
    return F.coalesce(vdouble(v, f), F.lit(0.0))


KEYS = ["topic", "partition", "offset"]

POST_COLUMNS = ["id", "title", "selftext", "author", "score", "num_comments", "total_awards_received", "gilded",
                "upvote_ratio", "is_self", "is_video", "over_18", "spoiler", "stickied", "edited", "locked",
                "archived", "subreddit", "subreddit_normalized", "subreddit_id", "created_utc", "url", "permalink",
                "domain", "image_urls", "image_count", "media_type", "has_media", "ingested_at"]


def post_fields(v: Column) -> list[Column]:
    """Cleaned fields of a post: text cleaning, author and numeric defaults, flags, media defaults."""
    flags = ["is_self", "is_video", "over_18", "spoiler", "stickied", "edited", "locked", "archived"]
    return [
        vstr(v, "id").alias("id"),
        clean_forum_text(F.coalesce(vstr(v, "title"), F.lit(""))).alias("title"),
        clean_forum_text(F.coalesce(vstr(v, "selftext"), F.lit(""))).alias("selftext"),
        _author(v).alias("author"),
        *[_long0(v, f).alias(f) for f in ("score", "num_comments", "total_awards_received", "gilded")],
        _double0(v, "upvote_ratio").alias("upvote_ratio"),
        *[vtruthy(v, f).alias(f) for f in flags],
        vstr(v, "subreddit").alias("subreddit"),
        F.lower(F.coalesce(vstr(v, "subreddit"), F.lit(""))).alias("subreddit_normalized"),
        *[vstr(v, f).alias(f) for f in ("subreddit_id", "created_utc", "url", "permalink", "domain")],
        F.coalesce(F.try_variant_get(v, _path("image_urls"), "array<string>"),
                   F.array().cast("array<string>")).alias("image_urls"),
        _long0(v, "image_count").alias("image_count"),
        F.coalesce(vstr(v, "media_type"), F.lit("text")).alias("media_type"),
        vtruthy(v, "has_media").alias("has_media"),
        vstr(v, "ingested_at").alias("ingested_at"),
    ]


def normalize_posts(routed: DataFrame) -> DataFrame:
    """Cleaned post records."""
    return routed.where(F.col("route") == "post").select(*KEYS, "kafka_ts", *post_fields(F.col("v")))


COMMENT_COLUMNS = ["id", "body", "post_title", "post_id", "depth", "is_top_level", "author", "score",
                   "total_awards_received", "gilded", "controversiality", "is_submitter", "stickied", "edited",
                   "is_deleted", "subreddit", "subreddit_normalized", "link_id", "parent_id", "created_utc",
                   "ingested_at"]


def comment_fields(v: Column) -> list[Column]:
    """Cleaned fields of a comment; ``is_deleted`` looks at the cleaned body, so a URL-only body counts."""
    body = clean_forum_text(F.coalesce(vstr(v, "body"), F.lit("")))
    title = vstr(v, "post_title")
    return [
        vstr(v, "id").alias("id"),
        body.alias("body"),
        F.when(title.isNotNull() & (title != ""), clean_forum_text(title)).otherwise(title).alias("post_title"),
        F.coalesce(vstr(v, "post_id"), F.lit("")).alias("post_id"),
        _long0(v, "depth").alias("depth"),
        vtruthy(v, "is_top_level").alias("is_top_level"),
        _author(v).alias("author"),
        *[_long0(v, f).alias(f) for f in ("score", "total_awards_received", "gilded", "controversiality")],
        *[vtruthy(v, f).alias(f) for f in ("is_submitter", "stickied", "edited")],
        body.isin("", "[deleted]", "[removed]").alias("is_deleted"),
        vstr(v, "subreddit").alias("subreddit"),
        F.lower(F.coalesce(vstr(v, "subreddit"), F.lit(""))).alias("subreddit_normalized"),
        *[vstr(v, f).alias(f) for f in ("link_id", "parent_id", "created_utc", "ingested_at")],
    ]


def normalize_comments(routed: DataFrame) -> DataFrame:
    """Cleaned comment records."""
    return routed.where(F.col("route") == "comment").select(*KEYS, "kafka_ts", *comment_fields(F.col("v")))


UPDATE_COLUMNS = ["id", "subreddit", "created_utc", "updated_at", "original_score", "updated_score", "score_growth",
                  "original_num_comments", "updated_num_comments", "original_upvote_ratio", "updated_upvote_ratio"]


def update_fields(v: Column) -> list[Column]:
    """Fields of a post update: whole-number metrics and ratios with zero defaults."""
    return [
        *[vstr(v, f).alias(f) for f in ("id", "subreddit", "created_utc", "updated_at")],
        *[_long0(v, f).alias(f) for f in ("original_score", "updated_score", "score_growth",
                                          "original_num_comments", "updated_num_comments")],
        *[_double0(v, f).alias(f) for f in ("original_upvote_ratio", "updated_upvote_ratio")],
    ]


def normalize_updates(routed: DataFrame) -> DataFrame:
    """Post-update records."""
    return routed.where(F.col("route") == "post_update").select(*KEYS, "kafka_ts", *update_fields(F.col("v")))


# Route -> topic of the cleaned messages, and the fields that cleaning sets.
PROCESSED_TOPICS = {"post": "forum.posts.processed", "comment": "forum.comments.processed",
                    "post_update": "forum.updates.processed"}
CLEANED_FIELDS = {"post": (post_fields, POST_COLUMNS), "comment": (comment_fields, COMMENT_COLUMNS),
                  "post_update": (update_fields, UPDATE_COLUMNS)}


def processed_messages(routed: DataFrame) -> DataFrame:
    """Every routed message as a keyed JSON message for the processed topic of its type.

    The value is the message's own object with the cleaned fields put in; all others stay as they were sent.
    """
    v, target, value = F.col("v"), F.lit(None).cast("string"), F.lit(None).cast("string")
    sent = v.cast("map<string,variant>")
    for route, (fields, names) in CLEANED_FIELDS.items():
        cleaned = F.to_variant_object(F.struct(*fields(v), F.lit(True).alias("_cleaned"))).cast("map<string,variant>")
        others = F.map_filter(sent, lambda name, _: ~name.isin(*names, "_cleaned"))
        target = F.when(F.col("route") == route, PROCESSED_TOPICS[route]).otherwise(target)
        value = F.when(F.col("route") == route, F.to_json(F.map_concat(others, cleaned))).otherwise(value)
    return routed.where(F.col("route") != DEAD_LETTER).select(
        *KEYS, target.alias("target_topic"), F.coalesce("id", F.lit("")).alias("key"), value.alias("value"))


def publishable_posts(posts: DataFrame) -> DataFrame:
    """Post records as keyed JSON messages: key = post id, value = the record plus type and marker."""
    body = F.struct(*[F.col(c) for c in POST_COLUMNS], F.lit("post").alias("content_type"),
                    F.lit(True).alias("_cleaned"))
    return posts.select(*KEYS, F.col("id").alias("key"), F.to_json(body, {"ignoreNullFields": "false"}).alias("value"))


def replay_first(messages: DataFrame, topic: str = "forum.posts") -> DataFrame:
    """First arriving message per non-empty id, arrival order being (kafka_ts, partition, offset).

    ``min_by`` is a plain aggregate, so copies of a hot id are merged map-side.
    """
    parsed = parse_messages(messages.where(F.col("topic") == topic))
    with_id = parsed.where(F.col("is_object")).withColumn("id", vstr(F.col("v"), "id")) \
        .where(F.col("id").isNotNull() & (F.col("id") != ""))
    order = F.struct("kafka_ts", "partition", "offset")
    row = F.struct("topic", "partition", "offset", "kafka_ts", "value")
    first = with_id.groupBy("id").agg(F.min_by(row, order).alias("_m"))
    return first.select("id", "_m.topic", "_m.partition", "_m.offset", "_m.kafka_ts", "_m.value")


# ------------------------------------------------------------------ raw API posts

def extract_image_urls(raw: DataFrame, hosts=IMAGE_HOSTS) -> DataFrame:
    """Add ``image_urls``: direct link, valid gallery items, else previews; first-seen order, no repeats."""
    v = F.col("v")
    url = vstr(v, "url")
    media = F.from_json(F.col("value"), MEDIA_SCHEMA)
    low = F.lower(url)
    direct_hit = F.lit(False)
    for ext in IMAGE_EXTENSIONS:
        direct_hit = direct_hit | low.endswith(ext)
    for host in hosts:
        direct_hit = direct_hit | url.contains(host)
    direct = F.when(url.isNotNull() & direct_hit, F.array(url)).otherwise(F.array().cast("array<string>"))
    items = F.filter(F.map_entries(media["media_metadata"]),
                     lambda e: (e["value"]["status"] == "valid") & e["value"]["s"].isNotNull())
    picked = F.transform(items, lambda e: F.replace(F.coalesce(F.nullif(e["value"]["s"]["u"], F.lit("")),
                                                               e["value"]["s"]["gif"]), F.lit("&amp;"), F.lit("&")))
    gallery = F.when(vtruthy(v, "is_gallery"), F.coalesce(picked, F.array().cast("array<string>"))) \
        .otherwise(F.array().cast("array<string>"))
    first = F.filter(F.concat(direct, gallery), lambda x: x.isNotNull() & (x != ""))
    previews = F.transform(media["preview"]["images"],
                           lambda i: F.replace(i["source"]["url"], F.lit("&amp;"), F.lit("&")))
    previews = F.filter(F.coalesce(previews, F.array().cast("array<string>")), lambda x: x.isNotNull() & (x != ""))
    urls = F.array_distinct(F.when(F.size(first) > 0, first).otherwise(previews))
    return raw.withColumn("image_urls", urls)


def media_type(v: Column, image_urls: Column) -> Column:
    return (F.when(vtruthy(v, "is_gallery"), "gallery").when(vtruthy(v, "is_video"), "video")
            .when(F.size(image_urls) > 0, "image").when(vtruthy(v, "is_self"), "text").otherwise("link"))


def raw_posts(messages: DataFrame) -> DataFrame:
    """Messages of the raw API post topic, parsed, with their image list."""
    parsed = parse_messages(messages.where(F.col("topic") == RAW_POSTS_TOPIC))
    return extract_image_urls(parsed)


def epoch_to_iso(seconds: Column) -> Column:
    """Epoch seconds (possibly fractional) as ISO 8601 UTC text, microseconds rounded half to even."""
    whole = F.floor(seconds)
    micros = F.bround((seconds - whole) * 1_000_000, 0).cast("long")
    return iso_utc(F.timestamp_micros(whole.cast("long") * 1_000_000 + micros))


def flatten_posts(raw: DataFrame, permalink_prefix: str = PERMALINK_PREFIX) -> DataFrame:
    """Flat post rows from landed API records."""
    v = F.col("v")
    edited = F.when(vtruthy(v, "edited"), F.lit(True)).otherwise(F.lit(False))
    author = vstr(v, "author")
    return raw.select(
        *KEYS,
        vstr(v, "id").alias("id"), vstr(v, "title").alias("title"),
        F.coalesce(vstr(v, "selftext"), F.lit("")).alias("selftext"),
        F.when(author.isNull() | (author == ""), F.lit("[deleted]")).otherwise(author).alias("author"),
        vstr(v, "subreddit").alias("subreddit"),
        epoch_to_iso(vdouble(v, "created_utc")).alias("created_utc"),
        vstr(v, "url").alias("url"),
        F.concat(F.lit(permalink_prefix), vstr(v, "permalink")).alias("permalink"),
        vlong(v, "score").alias("score"), vlong(v, "num_comments").alias("num_comments"),
        vdouble(v, "upvote_ratio").alias("upvote_ratio"),
        F.try_variant_get(v, _path("is_self"), "boolean").alias("is_self"),
        F.try_variant_get(v, _path("is_video"), "boolean").alias("is_video"),
        edited.alias("edited"),
        "image_urls",
        F.size("image_urls").alias("image_count"),
        (F.size("image_urls") > 0).alias("has_media"),
        media_type(v, F.col("image_urls")).alias("media_type"),
    )


# ------------------------------------------------------------------ landed tables

def one_post_per_id(posts: DataFrame, cols=None) -> DataFrame:
    """Landed posts reduced to one row per id (copies differ only in ``ingested_at``): the earliest landing.

    ``cols`` names the columns the caller needs; only those are read, since a
    struct inside ``min_by`` would otherwise keep every column of the scan.
    """
    if cols is not None:
        posts = posts.select("id", *[c for c in dict.fromkeys([*cols, "ingested_at"]) if c != "id"])
    cols = [c for c in posts.columns if c != "id"]
    picked = posts.groupBy("id").agg(F.min_by(F.struct(*cols), F.col("ingested_at")).alias("_p"))
    return picked.select("id", *[F.col(f"_p.{c}").alias(c) for c in cols])


def latest_snapshots(updates: DataFrame) -> DataFrame:
    """Each post's snapshot with the latest ``updated_at`` (ties: larger score, then comment count)."""
    cols = [c for c in updates.columns if c != "id"]
    order = F.struct("updated_at", "updated_score", "updated_num_comments")
    picked = updates.groupBy("id").agg(F.max_by(F.struct(*cols), order).alias("_u"))
    return picked.select("id", *[F.col(f"_u.{c}").alias(c) for c in cols])


def join_posts_updates(posts: DataFrame, updates: DataFrame, latest_only: bool = False) -> DataFrame:
    """Every landed post row with every snapshot of its id (left join)."""
    snaps = latest_snapshots(updates) if latest_only else updates
    u = snaps.select(
        F.col("id").alias("_uid"), "updated_at", "updated_score", "updated_upvote_ratio", "updated_num_comments",
        (F.col("updated_score") - F.coalesce(F.col("original_score"), F.lit(0))).alias("score_growth"),
    )
    p = posts.select("id", "title", "subreddit", "created_utc", "score", "num_comments", "upvote_ratio", "ingested_at")
    return p.join(u, p["id"] == u["_uid"], "left").drop("_uid")


def join_comments_posts(comments: DataFrame, posts: DataFrame, how: str = "left") -> DataFrame:
    """Comments with their post's title, score, subreddit and media fields (columns compared, not a literal)."""
    p = one_post_per_id(posts, ["title", "score", "subreddit", "media_type", "has_media"]).select(
        F.col("id").alias("_pid"), F.col("title").alias("post_title_orig"), F.col("score").alias("post_score"),
        F.col("subreddit").alias("post_subreddit"), F.col("media_type").alias("post_media_type"),
        F.col("has_media").alias("post_has_media"))
    c = comments.select("id", "post_id", "body", "score")
    return c.join(p, c["post_id"] == p["_pid"], how).drop("_pid")


def metric_deltas(posts: DataFrame, updates: DataFrame) -> DataFrame:
    """Original (post) against snapshot metrics for snapshots of landed posts, with the score growth."""
    p = one_post_per_id(posts, ["score", "num_comments", "upvote_ratio"]).select(
        F.col("id").alias("_pid"),
        F.coalesce(F.col("score"), F.lit(0)).alias("original_score"),
        F.coalesce(F.col("num_comments"), F.lit(0)).alias("original_num_comments"),
        F.coalesce(F.col("upvote_ratio"), F.lit(0.0)).alias("original_upvote_ratio"))
    u = updates.select("id", "updated_at", "updated_score", "updated_num_comments", "updated_upvote_ratio")
    j = u.join(p, u["id"] == p["_pid"], "inner")
    return j.select("id", "updated_at", "original_score", "original_num_comments", "original_upvote_ratio",
                    "updated_score", "updated_num_comments", "updated_upvote_ratio",
                    (F.col("updated_score") - F.col("original_score")).alias("score_growth"))


def link_comments(comment_messages: DataFrame, posts: DataFrame) -> DataFrame:
    """Comments on the stream linked to landed posts; top level when the parent is the post itself."""
    parsed = parse_messages(comment_messages.where(F.col("topic") == "forum.comments"))
    c = parsed.where(F.col("is_object") & (F.col("content_type") == "comment")).select(
        *KEYS, vstr(F.col("v"), "id").alias("id"), vstr(F.col("v"), "post_id").alias("post_id"),
        vstr(F.col("v"), "parent_id").alias("parent_id"), vstr(F.col("v"), "created_utc").alias("created_utc"))
    p = one_post_per_id(posts, ["title", "subreddit"]).select(F.col("id").alias("_pid"), F.col("title").alias("post_title"),
                                                              "subreddit")
    j = c.join(p, c["post_id"] == p["_pid"], "inner")
    return j.select(*KEYS, "id", "post_id", "post_title", "subreddit",
                    (F.col("parent_id") == F.concat(F.lit("t3_"), F.col("post_id"))).alias("is_top_level"),
                    "created_utc")


def popularity_band(score: Column) -> Column:
    return bucketize(score, [10, 100, 1000], ["Low", "Medium", "High", "Viral"], closed="right_closed")


def discussion_band(comments: Column) -> Column:
    return bucketize(comments, [5, 50], ["Few", "Some", "Many"], closed="right_closed")


def popularity_bands(updates: DataFrame) -> DataFrame:
    return updates.select("id", "updated_at", "updated_score", "updated_num_comments",
                          popularity_band(F.col("updated_score")).alias("popularity_band"),
                          discussion_band(F.col("updated_num_comments")).alias("discussion_band"))


def first_posts_on_stream(messages: DataFrame) -> DataFrame:
    """Post messages (objects typed ``post`` with a non-empty id), the earliest per id."""
    parsed = parse_messages(messages.where(F.col("topic") == "forum.posts"))
    posts = parsed.where(F.col("is_object") & (F.col("content_type") == "post")) \
        .withColumn("id", vstr(F.col("v"), "id")).where(F.col("id").isNotNull() & (F.col("id") != ""))
    order = F.struct("kafka_ts", "partition", "offset")
    row = F.struct(vstr(F.col("v"), "subreddit").alias("subreddit"),
                   vstr(F.col("v"), "created_utc").alias("created_utc"))
    first = posts.groupBy("id").agg(F.min_by(row, order).alias("_p"))
    return first.select("id", "_p.subreddit", "_p.created_utc")


def user_interactions(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Who replies to whom: distinct comments per pair of authors; deleted authors and missing parents are left out."""
    def entries(rows: DataFrame, prefix: str) -> DataFrame:
        return rows.select(F.concat(F.lit(prefix), "id").alias("parent_id"), F.col("author").alias("replied_to"))

    known = entries(comments, "t1_").unionByName(entries(posts, "t3_")).where("replied_to != '[deleted]'").distinct()
    replies = comments.where("author != '[deleted]'").select("id", "author", "parent_id")
    return replies.join(known, "parent_id").groupBy("author", "replied_to").agg(F.count_distinct("id").alias("replies"))


def comment_threads(comments: DataFrame) -> DataFrame:
    """Size, longest reply chain and authors of every discussion thread.

    Each comment points to its parent; every round a pointer takes over the one of
    the comment it points to, so chains halve until all point to the start of their
    thread. What no longer changes then leads into a circle and is left out.
    """
    rows = comments.where("id is not null").groupBy("id").agg(
        F.min(F.struct("ingested_at", "parent_id", "post_id", "author")).alias("c")).select("id", "c.*")
    parents = rows.select(F.concat(F.lit("t1_"), "id").alias("parent_id"), F.col("id").alias("parent"))
    first = F.col("parent").isNull()
    state = materialize(rows.join(parents, "parent_id", "left").select(
        "id", "post_id", "author", F.coalesce("parent", "id").alias("up"),
        F.when(first, 0).otherwise(1).cast("long").alias("level"), first.alias("arrived")), "threads")
    before, under_way = None, state.where("not arrived").count()
    while under_way != before:
        above = state.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("level").alias("more"),
                             F.col("arrived").alias("there"))
        state = materialize(state.join(above, "up").select(
            "id", "post_id", "author", F.col("next").alias("up"), (F.col("level") + F.col("more")).alias("level"),
            F.col("there").alias("arrived")), "threads")
        before, under_way = under_way, state.where("not arrived").count()
    return state.where("arrived").groupBy(F.col("up").alias("root_id")).agg(
        F.max(F.when(F.col("level") == 0, F.col("post_id"))).alias("post_id"), F.count(F.lit(1)).alias("comments"),
        F.max("level").cast("int").alias("max_level"),
        F.count_distinct(F.when(F.col("author") != "[deleted]", F.col("author"))).alias("authors"))


def keyword_trends(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Posts and comments of each UTC day that hold a word, and their share of the day's documents."""
    def words(text: str) -> F.Column:
        kept = F.when(~F.col(text).isin("[deleted]", "[removed]"), clean_forum_text(F.col(text)))
        return F.regexp_extract_all(F.lower(F.coalesce(kept, F.lit(""))), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))

    day = utc_date(F.try_to_timestamp(F.col("created_utc"))).alias("day")
    docs = posts.select(F.lit("post").alias("kind"), "id", day, F.concat(words("title"), words("selftext")).alias("words")) \
        .unionByName(comments.select(F.lit("comment").alias("kind"), "id", day, words("body").alias("words")))
    totals = docs.select("kind", "id", "day").distinct().groupBy(F.col("day").alias("_day")).agg(
        F.count(F.lit(1)).alias("documents"))
    held = docs.select("kind", "id", "day", F.explode(F.array_distinct("words")).alias("word")).distinct()
    mentions = held.groupBy("day", "word").agg(F.count(F.lit(1)).alias("mentions"))
    return mentions.join(totals, F.col("day").eqNullSafe(F.col("_day"))).select(
        "day", "word", "mentions", (F.col("mentions") / F.col("documents")).alias("share"))


def author_activity(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """How much, where and when each author posts and comments; deleted authors are left out.

    Records landed twice count once. Contributions without a readable time count
    everywhere but in ``active_days`` and ``busiest_hour``. Ties go to the first
    community by name and to the earlier hour.
    """
    when = utc_wallclock(F.try_to_timestamp(F.col("created_utc")))
    fields = ["id", "author", F.col("subreddit_normalized").alias("community"), F.to_date(when).alias("day"), F.hour(when).alias("hour")]
    made = posts.select(F.lit("post").alias("kind"), *fields).unionByName(comments.select(F.lit("comment").alias("kind"), *fields)) \
        .where(F.col("author") != "[deleted]").distinct()

    def busiest(col: str, name: str) -> DataFrame:
        sizes = made.where(F.col(col).isNotNull()).groupBy("author", col).agg(F.count_distinct("kind", "id").alias("n"))
        return sizes.groupBy("author").agg(F.min_by(col, F.struct(-F.col("n"), F.col(col))).alias(name))

    totals = made.groupBy("author").agg(
        F.count_distinct(F.when(F.col("kind") == "post", F.col("id"))).alias("posts"),
        F.count_distinct(F.when(F.col("kind") == "comment", F.col("id"))).alias("comments"),
        F.count_distinct("community").alias("communities"), F.count_distinct("day").alias("active_days"))
    return totals.join(busiest("community", "main_community"), "author", "left").join(busiest("hour", "busiest_hour"), "author", "left") \
        .select("author", "posts", "comments", "communities", "main_community", "active_days", "busiest_hour")


CORRELATED = ["image_count", "num_comments", "score", "text_length", "title_length", "updated_num_comments", "updated_score",
              "upvote_ratio"]


def engagement_correlations(posts: DataFrame, updates: DataFrame) -> DataFrame:
    """Pearson correlation of every two measures of a post and its latest snapshot.

    Posts landed twice with the same measures count once. A pair uses the posts that
    have both measures; NaN counts as missing. The correlation is NULL for fewer
    than two posts or a measure that never changes.
    """
    latest = latest_snapshots(updates.select("id", "updated_at", "updated_score", "updated_num_comments"))
    examples = posts.select("id", "score", "num_comments", "upvote_ratio", "image_count", F.length("title").alias("title_length"),
                            F.length("selftext").alias("text_length")).join(latest, "id", "left")
    filled = [F.nullif(F.col(c).cast("double"), F.lit(float("nan"))).alias(c) for c in CORRELATED]
    pairs = [(a, b) for i, a in enumerate(CORRELATED) for b in CORRELATED[i + 1:]]
    both = examples.select("id", *filled).distinct().select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("measure_a"), F.lit(b).alias("measure_b"), F.col(a).alias("a"), F.col(b).alias("b"))
        for a, b in pairs])).alias("pair")).select("pair.*").where("a is not null and b is not null")
    varies = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    found = both.groupBy("measure_a", "measure_b").agg(
        F.count(F.lit(1)).alias("posts"),
        F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.corr("a", "b")))).alias("correlation"))
    return posts.sparkSession.createDataFrame(pairs, "measure_a string, measure_b string").join(
        found, ["measure_a", "measure_b"], "left").fillna(0, ["posts"])


def reaction_emotions(comments: DataFrame, model: Callable[[pd.Series], pd.Series]) -> DataFrame:
    """The emotion that most comments of a post show; ties go to the first by name.

    ``model`` names the emotion of each text of a batch. It gets every distinct
    comment once, in lower case and without URLs.
    """
    @F.pandas_udf("string")
    def emotion(texts: pd.Series) -> pd.Series:
        return model(texts)

    text = F.lower(F.regexp_replace(F.coalesce("body", F.lit("")), r"https?://\S*", ""))
    shown = comments.select("post_id", "id", text.alias("text")).distinct().select("post_id", "id", emotion("text").alias("emotion"))
    sizes = shown.groupBy("post_id", "emotion").agg(F.count_distinct("id").alias("n"))
    top = sizes.groupBy("post_id").agg(F.min(F.struct((-F.col("n")).alias("less"), "emotion")).alias("top"))
    totals = comments.groupBy(F.col("post_id").alias("_post")).agg(F.count_distinct("id").alias("comments"))
    return top.join(totals, F.col("post_id").eqNullSafe(F.col("_post"))).select(
        "post_id", "comments", F.col("top.emotion").alias("dominant_emotion"), (-F.col("top.less")).alias("emotion_comments"))
