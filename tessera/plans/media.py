"""Image jobs over fetched post images.

The input of every job is a DataFrame of fetched downloads (``post_id,
image_index, url, status, content_type, content, created_utc``), one row per
image URL of a landed post; :func:`image_requests` lists those URLs from
``forum_posts``. Fetching itself is a network client outside Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import forum as Fo
from tessera.operators import media as M
from tessera.session import scratch_path
from tessera.sources.tables import read_table


def image_requests(spark: SparkSession, base: str) -> DataFrame:
    """One row per image URL of each landed post (one row per post id), with its index and the post date."""
    posts = Fo.one_post_per_id(read_table(spark, base, "forum_posts"), ["created_utc", "image_urls"])
    urls = F.from_json(F.col("image_urls"), "array<string>")
    return posts.select("id", "created_utc", F.posexplode(F.coalesce(urls, F.array().cast("array<string>")))
                        .alias("image_index", "url")).withColumnRenamed("id", "post_id")


def store_post_images(spark: SparkSession, base: str, fetched: DataFrame, root: str | None = None) -> DataFrame:
    """Store usable downloads under the post date; returns each post's stored paths in index order."""
    root = root or scratch_path(spark, "images")
    paths = M.store_media(fetched, root)
    out = scratch_path(spark, "image-paths")
    paths.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def _stored(spark: SparkSession, fetched: DataFrame) -> DataFrame:
    root = scratch_path(spark, "images")
    M.store_media(fetched, root).write.format("noop").mode("overwrite").save()
    return spark.read.parquet(root)


def list_media_files(spark: SparkSession, base: str, fetched: DataFrame) -> DataFrame:
    root = scratch_path(spark, "images")
    M.store_media(fetched, root).write.format("noop").mode("overwrite").save()
    return M.list_media(spark, root)


def post_image_stats(spark: SparkSession, base: str, fetched: DataFrame) -> DataFrame:
    return M.image_stats(_stored(spark, fetched))


def classify_post_images(spark: SparkSession, base: str, fetched: DataFrame, model=M.colour_model,
                         labels=M.COLOUR_LABELS) -> DataFrame:
    return M.classify_images(_stored(spark, fetched), model, list(labels))


def embed_post_images(spark: SparkSession, base: str, fetched: DataFrame,
                      network=M.colour_histogram_network) -> DataFrame:
    """Image vectors joined back to their posts by key (post id and path), never by position."""
    vectors = M.embed_images(_stored(spark, fetched), network)
    posts = Fo.one_post_per_id(read_table(spark, base, "forum_posts"), ["subreddit", "media_type"]).select(
        F.col("id").alias("post_id"), "subreddit", "media_type")
    return vectors.join(posts, "post_id", "left")
