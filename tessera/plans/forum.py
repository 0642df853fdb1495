"""Batch jobs over the forum tables: ``forum_stream`` (raw broker messages), ``forum_posts``,
``forum_comments`` and ``post_updates`` (records already landed by the ingest).

The streaming ingest itself is :func:`tessera.streaming.jobs.forum_stream_ingest`.
``*_SQL`` constants restate what DuckDB can express over the same views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.scorers import reaction_model
from tessera.functions.text import clean_forum_text as clean_text_expr
from tessera.operators import forum as Fo
from tessera.session import scratch_path
from tessera.sources.files import sql_query
from tessera.sources.tables import read_table


def _stream(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "forum_stream")


def _routed(spark, base):
    return Fo.route_messages(_stream(spark, base))


def route_forum_messages(spark, base):
    return Fo.route_report(_routed(spark, base))


def normalize_posts(spark, base):
    return Fo.normalize_posts(_routed(spark, base)).select(*Fo.KEYS, *Fo.POST_COLUMNS)


def normalize_comments(spark, base):
    return Fo.normalize_comments(_routed(spark, base)).select(*Fo.KEYS, *Fo.COMMENT_COLUMNS)


def normalize_updates(spark, base):
    return Fo.normalize_updates(_routed(spark, base)).select(*Fo.KEYS, *Fo.UPDATE_COLUMNS)


def replay_unique_messages(spark, base):
    return Fo.replay_first(_stream(spark, base))


def clean_forum_text(spark, base):
    """Cleaned body of every landed comment."""
    c = read_table(spark, base, "forum_comments")
    return c.select("id", "body", clean_text_expr(F.col("body")).alias("body_clean"))


def flatten_raw_posts(spark, base):
    return Fo.flatten_posts(Fo.raw_posts(_stream(spark, base)))


def extract_image_urls(spark, base):
    raw = Fo.raw_posts(_stream(spark, base))
    return raw.select(*Fo.KEYS, Fo.vstr(F.col("v"), "id").alias("id"), "image_urls")


def classify_media(spark, base):
    raw = Fo.raw_posts(_stream(spark, base))
    return raw.select(*Fo.KEYS, Fo.vstr(F.col("v"), "id").alias("id"),
                      Fo.media_type(F.col("v"), F.col("image_urls")).alias("media_type"))


def join_posts_updates(spark, base, latest_only: bool = False):
    return Fo.join_posts_updates(read_table(spark, base, "forum_posts"), read_table(spark, base, "post_updates"),
                                 latest_only)


def join_comments_posts(spark, base, how: str = "left"):
    return Fo.join_comments_posts(read_table(spark, base, "forum_comments"), read_table(spark, base, "forum_posts"),
                                  how)


def metric_deltas(spark, base):
    return Fo.metric_deltas(read_table(spark, base, "forum_posts"), read_table(spark, base, "post_updates"))


def link_comments(spark, base):
    return Fo.link_comments(_stream(spark, base), read_table(spark, base, "forum_posts"))


def popularity_bands(spark, base):
    return Fo.popularity_bands(read_table(spark, base, "post_updates"))


def pending_posts(spark, base, ledger: str | None = None):
    """Posts on the stream whose comments were never fetched; then record them in the ledger.

    The ledger is an append-only Parquet table of ``(post_id, total_comments,
    run_at)``; processed ids are those of the landed comments plus every id the
    ledger already holds. The pending list is written first, so the returned
    rows do not change when the ledger grows.
    """
    ledger = ledger or scratch_path(spark, "comment-ledger")
    comments = read_table(spark, base, "forum_comments")
    done = comments.select(F.col("post_id").alias("_done"))
    try:
        done = done.unionByName(spark.read.parquet(ledger).select(F.col("post_id").alias("_done")))
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
    posts = Fo.first_posts_on_stream(_stream(spark, base))
    pending = posts.join(done.distinct(), posts["id"] == F.col("_done"), "left_anti")
    run_dir = scratch_path(spark, "pending-posts")
    pending.write.mode("overwrite").parquet(run_dir)
    result = spark.read.parquet(run_dir)
    totals = comments.groupBy("post_id").agg(F.count(F.lit(1)).alias("total_comments"))
    entries = result.join(totals, result["id"] == totals["post_id"], "left").select(
        result["id"].alias("post_id"), F.coalesce(F.col("total_comments"), F.lit(0)).alias("total_comments"),
        F.current_timestamp().alias("run_at"))
    entries.write.mode("append").parquet(ledger)
    return result


def publish_keyed_json(spark, base, out: str | None = None):
    """Cleaned post records published as JSON messages keyed by post id (JSON files sink); returns them."""
    out = out or scratch_path(spark, "published-posts")
    msgs = Fo.publishable_posts(Fo.normalize_posts(_routed(spark, base)))
    msgs.write.mode("overwrite").json(out)
    return spark.read.schema("topic string, partition int, offset bigint, key string, value string").json(out)


# ---------------------------------------------------------------- DuckDB SQL

ROUTE_CTE = r"""
r0 AS (
  SELECT topic, "partition", "offset", value,
         (json_valid(value) AND regexp_matches(value, '^[ \t\n\r]*\{')) AS is_object
  FROM forum_stream WHERE topic IN ('forum.posts', 'forum.comments', 'forum.updates')
), routed AS (
  SELECT topic, "partition", "offset", value, is_object,
    CASE WHEN is_object THEN json_extract_string(value, '$.id') END AS id,
    CASE WHEN is_object AND json_extract_string(value, '$.content_type') IN ('post', 'comment', 'post_update')
         THEN json_extract_string(value, '$.content_type') ELSE 'dead_letter' END AS route
  FROM r0
)"""

ROUTE_FORUM_MESSAGES_SQL = f"""WITH {ROUTE_CTE}
SELECT topic, "partition", "offset", id, route,
  CASE WHEN NOT is_object THEN 'bad_json' WHEN route = 'dead_letter' THEN 'unknown_type' END AS reason
FROM routed"""


def _num0(field: str) -> str:
    return (f"CAST(coalesce(trunc(TRY_CAST(json_extract_string(value, '$.{field}') AS DOUBLE)), 0) AS BIGINT)"
            f" AS {field}")


def _ratio0(field: str) -> str:
    return f"coalesce(TRY_CAST(json_extract_string(value, '$.{field}') AS DOUBLE), 0.0) AS {field}"


NORMALIZE_UPDATES_SQL = f"""WITH {ROUTE_CTE}
SELECT topic, "partition", "offset", id, json_extract_string(value, '$.subreddit') AS subreddit,
  json_extract_string(value, '$.created_utc') AS created_utc, json_extract_string(value, '$.updated_at') AS updated_at,
  {_num0("original_score")}, {_num0("updated_score")}, {_num0("score_growth")}, {_num0("original_num_comments")},
  {_num0("updated_num_comments")}, {_ratio0("original_upvote_ratio")}, {_ratio0("updated_upvote_ratio")}
FROM routed WHERE route = 'post_update'"""

REPLAY_UNIQUE_MESSAGES_SQL = r"""
WITH p AS (
  SELECT *, json_extract_string(value, '$.id') AS id FROM forum_stream
  WHERE topic = 'forum.posts' AND json_valid(value) AND regexp_matches(value, '^[ \t\n\r]*\{')
)
SELECT id, topic, "partition", "offset", kafka_ts, value FROM p WHERE id IS NOT NULL AND id <> ''
QUALIFY row_number() OVER (PARTITION BY id ORDER BY kafka_ts, "partition", "offset") = 1"""

JOIN_POSTS_UPDATES_SQL = """
SELECT p.id, p.title, p.subreddit, p.created_utc, p.score, p.num_comments, p.upvote_ratio, p.ingested_at,
       u.updated_at, u.updated_score, u.updated_upvote_ratio, u.updated_num_comments,
       u.updated_score - coalesce(u.original_score, 0) AS score_growth
FROM forum_posts p LEFT JOIN post_updates u ON p.id = u.id"""

POSTS_ONE_CTE = """
p1 AS (SELECT * FROM forum_posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at) = 1)"""

JOIN_COMMENTS_POSTS_SQL = f"""WITH {POSTS_ONE_CTE}
SELECT c.id, c.post_id, c.body, c.score, p.title AS post_title_orig, p.score AS post_score,
       p.subreddit AS post_subreddit, p.media_type AS post_media_type, p.has_media AS post_has_media
FROM forum_comments c LEFT JOIN p1 p ON c.post_id = p.id"""

METRIC_DELTAS_SQL = f"""WITH {POSTS_ONE_CTE}
SELECT u.id, u.updated_at, coalesce(p.score, 0) AS original_score, coalesce(p.num_comments, 0) AS original_num_comments,
       coalesce(p.upvote_ratio, 0.0) AS original_upvote_ratio, u.updated_score, u.updated_num_comments,
       u.updated_upvote_ratio, u.updated_score - coalesce(p.score, 0) AS score_growth
FROM post_updates u JOIN p1 p ON u.id = p.id"""

LINK_COMMENTS_SQL = rf"""WITH {POSTS_ONE_CTE},
c AS (
  SELECT topic, "partition", "offset", json_extract_string(value, '$.id') AS id,
         json_extract_string(value, '$.post_id') AS post_id, json_extract_string(value, '$.parent_id') AS parent_id,
         json_extract_string(value, '$.created_utc') AS created_utc
  FROM forum_stream
  WHERE topic = 'forum.comments' AND json_valid(value) AND regexp_matches(value, '^[ \t\n\r]*\{{')
    AND json_extract_string(value, '$.content_type') = 'comment'
)
SELECT c.topic, c."partition", c."offset", c.id, c.post_id, p.title AS post_title, p.subreddit,
       c.parent_id = 't3_' || c.post_id AS is_top_level, c.created_utc
FROM c JOIN p1 p ON c.post_id = p.id"""

POPULARITY_BANDS_SQL = """
SELECT id, updated_at, updated_score, updated_num_comments,
  CASE WHEN updated_score IS NULL THEN NULL WHEN updated_score <= 10 THEN 'Low' WHEN updated_score <= 100 THEN 'Medium'
       WHEN updated_score <= 1000 THEN 'High' ELSE 'Viral' END AS popularity_band,
  CASE WHEN updated_num_comments IS NULL THEN NULL WHEN updated_num_comments <= 5 THEN 'Few'
       WHEN updated_num_comments <= 50 THEN 'Some' ELSE 'Many' END AS discussion_band
FROM post_updates"""

PENDING_POSTS_SQL = r"""
WITH p AS (
  SELECT *, json_extract_string(value, '$.id') AS id FROM forum_stream
  WHERE topic = 'forum.posts' AND json_valid(value) AND regexp_matches(value, '^[ \t\n\r]*\{')
    AND json_extract_string(value, '$.content_type') = 'post'
), f AS (
  SELECT id, json_extract_string(value, '$.subreddit') AS subreddit,
         json_extract_string(value, '$.created_utc') AS created_utc
  FROM p WHERE id IS NOT NULL AND id <> ''
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY kafka_ts, "partition", "offset") = 1
)
SELECT * FROM f WHERE id NOT IN (SELECT post_id FROM forum_comments WHERE post_id IS NOT NULL)"""


def forum_dead_letters(spark, base):
    """Messages of the routed topics that could not be routed, with the reason."""
    return Fo.dead_letters(_routed(spark, base))


def latest_post_snapshots(spark, base):
    """Landed posts with only their latest metric snapshot, the base the engagement models train on."""
    return join_posts_updates(spark, base, latest_only=True)


FORUM_DEAD_LETTERS_SQL = f"""WITH {ROUTE_CTE}
SELECT r.topic, r."partition", r."offset", s.kafka_ts, s.key, r.value,
  CASE WHEN NOT r.is_object THEN 'bad_json' ELSE 'unknown_type' END AS reason
FROM routed r JOIN forum_stream s ON r.topic = s.topic AND r."partition" = s."partition" AND r."offset" = s."offset"
WHERE r.route = 'dead_letter'"""

LATEST_POST_SNAPSHOTS_SQL = """
WITH u AS (
  SELECT * FROM post_updates
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, updated_score DESC NULLS LAST,
                                                   updated_num_comments DESC NULLS LAST) = 1
)
SELECT p.id, p.title, p.subreddit, p.created_utc, p.score, p.num_comments, p.upvote_ratio, p.ingested_at,
       u.updated_at, u.updated_score, u.updated_upvote_ratio, u.updated_num_comments,
       u.updated_score - coalesce(u.original_score, 0) AS score_growth
FROM forum_posts p LEFT JOIN u ON p.id = u.id"""


def user_interactions(spark, base):
    return Fo.user_interactions(read_table(spark, base, "forum_comments"), read_table(spark, base, "forum_posts"))


USER_INTERACTIONS_SQL = """
WITH k AS (SELECT 't1_' || id AS parent_id, author AS replied_to FROM forum_comments
           UNION SELECT 't3_' || id, author FROM forum_posts)
SELECT author, replied_to, count(DISTINCT id) AS replies FROM forum_comments JOIN k USING (parent_id)
WHERE author <> '[deleted]' AND replied_to <> '[deleted]' GROUP BY ALL"""

# Posts, comments and active authors per community and UTC day, over the views forum_posts and forum_comments.
DAILY_ACTIVITY_STATEMENT = """
WITH entries AS (
  SELECT subreddit_normalized, created_utc, author, id AS post, CAST(NULL AS STRING) AS comment FROM forum_posts
  UNION ALL SELECT subreddit_normalized, created_utc, author, NULL, id FROM forum_comments)
SELECT subreddit_normalized,
       CAST(convert_timezone(current_timezone(), 'UTC', CAST(try_to_timestamp(created_utc) AS TIMESTAMP_NTZ)) AS DATE) AS day,
       count(DISTINCT post) AS posts, count(DISTINCT comment) AS comments, count(DISTINCT nullif(author, '[deleted]')) AS authors
FROM entries GROUP BY 1, 2"""


def community_daily_activity(spark, base, statement: str = DAILY_ACTIVITY_STATEMENT):
    """Answer an analyst's SQL text over the landed posts and comments; by default each community's daily activity."""
    return sql_query(spark, {name: read_table(spark, base, name) for name in ("forum_posts", "forum_comments")}, statement)


COMMUNITY_DAILY_ACTIVITY_SQL = """
WITH e AS (
  SELECT subreddit_normalized, created_utc, author, id AS p, NULL AS c FROM forum_posts
  UNION ALL SELECT subreddit_normalized, created_utc, author, NULL, id FROM forum_comments)
SELECT subreddit_normalized, CAST(TRY_CAST(created_utc AS TIMESTAMPTZ) AS DATE) AS day, count(DISTINCT p) AS posts,
       count(DISTINCT c) AS comments, count(DISTINCT CASE WHEN author <> '[deleted]' THEN author END) AS authors
FROM e GROUP BY ALL"""


def keyword_trends(spark, base):
    return Fo.keyword_trends(read_table(spark, base, "forum_posts"), read_table(spark, base, "forum_comments"))


def comment_threads(spark, base):
    return Fo.comment_threads(read_table(spark, base, "forum_comments"))


COMMENT_THREADS_SQL = """
WITH RECURSIVE one AS (
  SELECT id, parent_id, post_id, author FROM forum_comments WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at NULLS FIRST, parent_id NULLS FIRST,
                             post_id NULLS FIRST, author NULLS FIRST) = 1),
t AS (
  SELECT id AS root_id, post_id, id, author, 0 AS level FROM one
  WHERE parent_id IS NULL OR parent_id NOT IN (SELECT 't1_' || id FROM one)
  UNION ALL SELECT t.root_id, t.post_id, o.id, o.author, t.level + 1 FROM t JOIN one o ON o.parent_id = 't1_' || t.id)
SELECT root_id, post_id, count(*) AS comments, max(level) AS max_level,
       count(DISTINCT CASE WHEN author <> '[deleted]' THEN author END) AS authors
FROM t GROUP BY root_id, post_id"""


def author_activity(spark, base):
    """How much, where and when every author contributes."""
    return Fo.author_activity(read_table(spark, base, "forum_posts"), read_table(spark, base, "forum_comments"))


AUTHOR_ACTIVITY_SQL = """
WITH made AS (
  SELECT DISTINCT kind, id, author, community, CAST(t AS DATE) AS day, CAST(hour(t) AS INT) AS hour FROM (
    SELECT 'p' AS kind, id, author, subreddit_normalized AS community, TRY_CAST(created_utc AS TIMESTAMPTZ) AS t FROM forum_posts
    UNION ALL SELECT 'c', id, author, subreddit_normalized, TRY_CAST(created_utc AS TIMESTAMPTZ) FROM forum_comments)
  WHERE author <> '[deleted]'),
places AS (
  SELECT author, community FROM made WHERE community IS NOT NULL GROUP BY author, community
  QUALIFY row_number() OVER (PARTITION BY author ORDER BY count(DISTINCT (kind, id)) DESC, community) = 1),
hours AS (
  SELECT author, hour FROM made WHERE hour IS NOT NULL GROUP BY author, hour
  QUALIFY row_number() OVER (PARTITION BY author ORDER BY count(DISTINCT (kind, id)) DESC, hour) = 1)
SELECT author, count(DISTINCT CASE WHEN kind = 'p' THEN id END) AS posts, count(DISTINCT CASE WHEN kind = 'c' THEN id END) AS comments,
       count(DISTINCT made.community) AS communities, any_value(places.community) AS main_community,
       count(DISTINCT day) AS active_days, any_value(hours.hour) AS busiest_hour
FROM made LEFT JOIN places USING (author) LEFT JOIN hours USING (author) GROUP BY author"""


def engagement_correlations(spark, base):
    """What goes along with a high score or many comments."""
    return Fo.engagement_correlations(read_table(spark, base, "forum_posts"), read_table(spark, base, "post_updates"))


ENGAGEMENT_CORRELATIONS_SQL = """
WITH latest AS (
  SELECT * FROM post_updates
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, updated_score DESC NULLS LAST,
                                                   updated_num_comments DESC NULLS LAST) = 1),
examples AS (
  SELECT DISTINCT p.id, score, num_comments, upvote_ratio, image_count, length(title) AS title_length,
         length(selftext) AS text_length, updated_score, updated_num_comments
  FROM forum_posts p LEFT JOIN latest USING (id)),
numbered AS (SELECT row_number() OVER () AS example, * EXCLUDE (id) FROM examples),
long AS (
  SELECT example, unnest([
    {'measure': 'image_count', 'x': image_count::DOUBLE}, {'measure': 'num_comments', 'x': num_comments::DOUBLE},
    {'measure': 'score', 'x': score::DOUBLE}, {'measure': 'text_length', 'x': text_length::DOUBLE},
    {'measure': 'title_length', 'x': title_length::DOUBLE}, {'measure': 'updated_num_comments', 'x': updated_num_comments::DOUBLE},
    {'measure': 'updated_score', 'x': updated_score::DOUBLE}, {'measure': 'upvote_ratio', 'x': upvote_ratio::DOUBLE}], recursive := true)
  FROM numbered),
filled AS (SELECT example, measure, CASE WHEN NOT isnan(x) THEN x END AS x FROM long),
pairs AS (
  SELECT a.measure AS measure_a, b.measure AS measure_b, a.x AS x, b.x AS y
  FROM filled a JOIN filled b ON a.example = b.example AND a.measure < b.measure)
SELECT measure_a, measure_b, count(*) FILTER (x IS NOT NULL AND y IS NOT NULL) AS posts,
       CASE WHEN min(x) FILTER (y IS NOT NULL) < max(x) FILTER (y IS NOT NULL)
             AND min(y) FILTER (x IS NOT NULL) < max(y) FILTER (x IS NOT NULL) THEN corr(x, y) END AS correlation
FROM pairs GROUP BY ALL"""


def post_reaction_emotions(spark, base, model=reaction_model):
    """The emotion that dominates the comments of each post; ``model`` names the emotion of each text of a batch."""
    return Fo.reaction_emotions(read_table(spark, base, "forum_comments"), model)


POST_REACTION_EMOTIONS_SQL = r"""
WITH texts AS (SELECT post_id, id, lower(regexp_replace(coalesce(body, ''), 'https?://\S*', '', 'g')) AS t FROM forum_comments),
points AS (
  SELECT post_id, id, unnest([
    {'e': 'anger', 'n': contains(t, 'hate')::INT + contains(t, 'stupid')::INT},
    {'e': 'disgust', 'n': contains(t, 'awful')::INT + contains(t, 'stale')::INT},
    {'e': 'fear', 'n': contains(t, 'fear')::INT + contains(t, 'worst')::INT},
    {'e': 'joy', 'n': contains(t, 'love')::INT + contains(t, 'happy')::INT},
    {'e': 'sadness', 'n': contains(t, 'pain')::INT + contains(t, 'disappointed')::INT},
    {'e': 'surprise', 'n': contains(t, 'amazing')::INT + contains(t, 'wonderful')::INT},
    {'e': 'neutral', 'n': 0}]) AS p, row_number() OVER () AS r
  FROM texts),
shown AS (SELECT post_id, id, p.e AS e FROM points QUALIFY row_number() OVER (PARTITION BY r ORDER BY p.n DESC, p.n = 0 AND p.e <> 'neutral', p.e) = 1),
sizes AS (SELECT post_id, e, count(DISTINCT id) AS n FROM shown GROUP BY ALL),
totals AS (SELECT post_id, count(DISTINCT id) AS comments FROM forum_comments GROUP BY ALL)
SELECT s.post_id, comments, e AS dominant_emotion, n AS emotion_comments
FROM sizes s JOIN totals t ON s.post_id IS NOT DISTINCT FROM t.post_id
QUALIFY row_number() OVER (PARTITION BY s.post_id ORDER BY n DESC, e) = 1"""
